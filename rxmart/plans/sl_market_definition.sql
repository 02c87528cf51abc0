-- One market per cleaned code; the name that sorts first wins.
SELECT market_code, min(market_name) AS market_name
FROM (SELECT upper(trim(MKT_CD, ' ')) AS market_code, upper(trim(MKT_NM, ' ')) AS market_name
      FROM market_definition WHERE MKT_CD IS NOT NULL AND MKT_NM IS NOT NULL)
GROUP BY market_code
