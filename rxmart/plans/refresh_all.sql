SELECT * FROM ingest_bronze
UNION ALL SELECT * FROM build_conformed
UNION ALL SELECT * FROM build_reports
