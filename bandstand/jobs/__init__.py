"""Ready-to-run jobs: each is ``job(spark, tables_dir) -> DataFrame`` over the raw tables
stored as ``<tables_dir>/<table>.parquet``."""
