SELECT * FROM g_top5_physicians_by_city ORDER BY city ASC NULLS FIRST, state ASC NULLS FIRST, rank_in_city
