"""Raw tables stored as one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "song_files",
    "listen_events",
    "event_rows",
    "arrivals",
    "city_demographics",
    "airport_codes",
    "code_lines",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``tables_dir``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
