"""rxmart: prescription-sales analytics on Apache Spark.

The package turns seven raw extracts (geography, markets, products, prescribers,
addresses, ZIP-to-territory bridge and wide monthly sales) into conformed tables
and sales reports. Every step is a DataFrame function, so Spark's optimizer plans
the scans, joins and shuffles.

Layout:
    functions/  column expressions (text cleaning, quarters, shares, money sums)
    operators/  reusable DataFrame operators (dedup, unpivot, lookups, top-n)
    sources/    extract readers, delimited/JSON readers, table storage
    plans/      conformed tables, reports, analytics and data-quality jobs
    streaming/  Structured Streaming variants of the sales ingest and market share
    jobs        one entry point per job, taking (spark, data_dir)
"""

__version__ = "0.1.0"
