"""tabforge: tabular analytics and predictive modelling on Spark.

The library loads raw tables (Parquet or CSV), profiles, filters and
aggregates them, repairs missing values, encodes and scales features,
makes repeatable splits, and trains, evaluates and saves linear, logistic
and random-forest models.  Every step is a DataFrame, SQL or MLlib
operation, so the same code runs on a laptop and on a large cluster.

Subpackages
-----------
sources    readers for tables and CSV exports, model save and load
functions  column expressions: seeded key hashes, bins, recoding maps
operators  DataFrame-to-DataFrame operators and MLlib pipeline stages
plans      end-to-end jobs: modelling workflows, ingest and upsert
streaming  Structured Streaming ingest and rolling totals
queries    the named reporting queries, each taking (spark, table_dir)
"""

__all__ = ["session"]
