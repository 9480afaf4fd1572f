"""Merge batches into stored tables one by one, as a recurring load does.

The input is first reduced, in one aggregation over all batches, to at most one row per
(batch, key) - the only row a merge can use from a batch - and that reduced input is written
once, split into one folder per batch, so each step reads only its own folder. Each step then
rewrites only the parts of the table that hold the batch's keys. Only the batch labels (one per
day or file group, not per row) and the numbers of those parts reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandstand.pipelines.keyed_store import KeyedStore
from bandstand.session import WorkFolder


def merge_batches(store: KeyedStore, batches: DataFrame, batch_col: str, update: Sequence[str] = ()) -> DataFrame:
    """Merge ``batches`` into ``store`` in the order of their labels, and return the table.

    ``batches`` holds at most one row for each label in ``batch_col`` (text) and key. Rows with an empty or NULL
    label are the first batch.
    """
    spark = batches.sparkSession
    with WorkFolder(spark, "batches") as work:
        batches.write.partitionBy(batch_col).parquet(f"{work.path}/rows")
        # the declared schema keeps the labels as text (no partition type inference)
        by_batch = spark.read.schema(batches.schema).parquet(f"{work.path}/rows")
        touched = by_batch.groupBy(batch_col).agg(F.collect_set(store.bucket_of()).alias("touched")).orderBy(batch_col)
        for label, buckets in touched.collect():
            store.merge(by_batch.where(F.col(batch_col).eqNullSafe(F.lit(label))), update, touched=buckets)
    return store.read()


def date_in_name(col: str = "file_name"):
    """The first yyyy-MM-dd date in a file name, as text."""
    return F.regexp_extract(F.col(col), r"(\d{4}-\d{2}-\d{2})", 1)
