"""Profiles of the raw tables: sizes and file counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandstand.operators.quality import combine
from bandstand.sources.tables import RAW_TABLES, read_table


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column count of each raw input table, in one job."""
    parts = []
    for name in RAW_TABLES:
        df = read_table(spark, tables_dir, name)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
            )
        )
    return combine(parts)


FILE_TREES = ("song_files", "listen_events", "event_rows")


def source_file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of source files and records of each raw file tree."""
    parts = []
    for name in FILE_TREES:
        df = read_table(spark, tables_dir, name)
        parts.append(
            df.agg(F.count_distinct("file_name").alias("files"), F.count(F.lit(1)).alias("records")).select(
                F.lit(name).alias("table_name"), "files", "records"
            )
        )
    return combine(parts)
