"""Occupational employment and wage statistics on Spark.

The package turns archived JSON time-series responses of a labour-statistics
API into validated, year-partitioned tables, derives hourly wages and a
wage-skew label, applies keyed upserts, retention and refresh auditing, and
answers snapshot, summary and top-k reports with DataFrames and Spark SQL.

Layout:
  functions/  column expressions (codes, values, wages, responses, runs)
  sources/    table readers and writers, attempt ingestion, JDBC
  operators/  DataFrame-to-DataFrame operators (dimension, facts, responses,
              reports, refresh log, analytics)
  plans/      composite jobs: refresh replay, upsert, maintenance, SQL views
  streaming/  Structured Streaming versions of the ingestion and run metrics
  jobs        one function per named query, taking (spark, table_root)
"""

__version__ = "0.1.0"
