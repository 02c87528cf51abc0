"""Table-building plans: conformed tables, reports, analytics and data quality."""
