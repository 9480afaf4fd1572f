"""Writers: Parquet datasets, query-keyed tables, quoted CSV, and typed-table conformance.

Every writer that replaces data first checks the target folder: it must be absent or hold
only files Spark writes for a dataset (``part-*`` files, commit markers, ``key=value``
partition folders). A folder with anything else is refused, so a mistyped location can never
be emptied by an overwrite.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A file name Spark writes inside a dataset folder, below any key=value partition folders.
_DATASET_FILE = r"^(?:[^/]+=[^/]*/)*(?:part-[^/]*|_SUCCESS|_committed_[^/]*|_started_[^/]*|\.[^/]*\.crc)\z"


class UnsafeOverwriteError(RuntimeError):
    """Raised instead of replacing a folder that does not hold a Spark dataset."""


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Refuse to replace ``path`` unless it is absent or holds only Spark dataset files."""
    from bandstand.sources.files import list_files

    try:
        files = list_files(spark, path).select("file_name")
        foreign = [r.file_name for r in files.where(~F.col("file_name").rlike(_DATASET_FILE)).take(3)]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return  # nothing there yet
    if foreign:
        raise UnsafeOverwriteError(
            f"refusing to replace {path}: it holds files that are not part of a dataset, e.g. {foreign}"
        )


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """Write a Parquet dataset, optionally split into folders by ``partition_by``.

    Partitioned writes go through a rebalance on the partition columns: rows of one folder
    meet in few tasks (few files), while adaptive execution splits a folder holding most rows.
    """
    if mode == "overwrite":
        check_replaceable(df.sparkSession, path)
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode(mode).parquet(path)


def write_small_folders(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace a Parquet dataset that is split into very many small folders.

    Such a write costs time per folder, not per byte, so tasks are not merged by size: each of the session's
    shuffle partitions takes a range of the folders. A folder holding many rows is shared by several ranges.
    The tasks also move their own files into place, which would otherwise be left to the driver, one by one.
    """
    check_replaceable(df.sparkSession, path)
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rest = [c for c in df.columns if c not in partition_by]
    ranged = df.repartitionByRange(tasks, *partition_by, *rest).write.mode("overwrite").partitionBy(*partition_by)
    ranged.option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(path)


def write_keyed_table(
    df: DataFrame, path: str, cluster_by: Sequence[str], sort_by: Sequence[str], mode: str = "overwrite"
) -> None:
    """Lay a table out for lookups by its partition key.

    Rows are range-partitioned and sorted on ``cluster_by + sort_by``, so a hot key is split and
    each file covers a narrow key range and Parquet min/max statistics let a key filter skip
    most files and row groups; within a partition key rows come back in clustering order.
    """
    if mode == "overwrite":
        check_replaceable(df.sparkSession, path)
    (
        df.repartitionByRange(*cluster_by, *sort_by)
        .sortWithinPartitions(*cluster_by, *sort_by)
        .write.mode(mode)
        .parquet(path)
    )


# CSV options for fully quoted text that reads back unchanged: quotes are doubled, blanks kept,
# '' stays '' and never becomes NULL.
QUOTED_CSV_WRITE = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "encoding": "UTF-8",
}
QUOTED_CSV_READ = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "\u0000",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_quoted_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a header line and rows with every field in double quotes."""
    if mode == "overwrite":
        check_replaceable(df.sparkSession, path)
    df.write.mode(mode).options(**QUOTED_CSV_WRITE).csv(path)


def read_quoted_csv(spark, path: str, schema) -> DataFrame:
    """Read files written by ``write_quoted_csv`` back with the given all-text schema."""
    return spark.read.options(**QUOTED_CSV_READ).schema(schema).csv(path)


def conform_to_table(
    df: DataFrame,
    not_null: Sequence[str] = (),
    max_chars: Mapping[str, int] | None = None,
    casts: Mapping[str, str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those a typed table accepts and those it refuses.

    Returns ``(accepted, refused)``; refused rows carry ``violated``, the first rule they break.
    Lengths count Unicode characters, as ``VARCHAR(n)`` does.
    """
    casts = dict(casts or {})
    typed = df.select(*[F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c) for c in df.columns])
    rules: list[tuple[str, Column]] = []
    for c in not_null:
        rules.append((f"{c} is NULL", F.col(c).isNull()))
    for c, n in (max_chars or {}).items():
        rules.append((f"{c} longer than {n} characters", F.char_length(F.col(c)) > n))
    violated = F.lit(None).cast("string")
    for label, cond in reversed(rules):
        violated = F.when(cond, F.lit(label)).otherwise(violated)
    tagged = typed.withColumn("violated", violated)
    accepted = tagged.where(F.col("violated").isNull()).drop("violated")
    refused = tagged.where(F.col("violated").isNotNull())
    return accepted, refused


def namespace_reset(spark, database: str, location: str, drop: bool = False) -> None:
    """Create (optionally after dropping) a catalog database stored at ``location``."""
    if drop:
        spark.sql(f"DROP DATABASE IF EXISTS `{database}` CASCADE")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def tables_reset(spark, database: str, location: str, ddl: Mapping[str, str], drop: bool = False) -> None:
    """Create each typed Parquet table of ``ddl`` (name -> column list) if it is absent.

    Tables are external, at ``location/<name>``, so a later session re-registers the same data.
    """
    namespace_reset(spark, database, location)
    for name, cols in ddl.items():
        check_replaceable(spark, f"{location.rstrip('/')}/{name}")
        if drop:
            spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({cols}) USING parquet "
            f"LOCATION '{location.rstrip('/')}/{name}'"
        )
