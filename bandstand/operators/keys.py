"""Generated keys.

``serial_key`` numbers rows 1..n in a total order without a single-task sort: rows are
range-partitioned and sorted on the order columns, each row takes its position inside its
partition, the partition sizes (one small row per partition) give each partition its offset,
and the offset is added back through a broadcast join whose size is bounded by the partition
count. The range-partitioned rows are checkpointed first, so the positions and the partition
sizes come from the same materialised data even if an executor is lost and work is redone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS_BITS = 33  # monotonically_increasing_id keeps the in-partition position in the low 33 bits


def serial_key(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str = "serial_id",
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: dense numbers ``start, start+1, ...`` following ``order``.

    ``order`` must be a total order over the rows (ties get an arbitrary but consistent order).
    ``start`` continues a table (its largest id plus one). ``num_partitions`` defaults to the
    session's shuffle partitions; size it so that one key range fits in a task.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(num_partitions, *order_cols) if num_partitions else df.repartitionByRange(*order_cols)
    ranged = (
        ranged.sortWithinPartitions(*order_cols)
        .withColumn("_sk_part", F.spark_partition_id())
        .withColumn("_sk_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _POS_BITS) - 1)))
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_sk_part").agg(F.count(F.lit(1)).alias("_sk_n"))
    before = Window.orderBy("_sk_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_sk_part", F.coalesce(F.sum("_sk_n").over(before), F.lit(0)).alias("_sk_off"))
    return (
        ranged.join(F.broadcast(offsets), "_sk_part")
        .withColumn(name, (F.col("_sk_off") + F.col("_sk_pos") + F.lit(start)).cast("bigint"))
        .drop("_sk_part", "_sk_pos", "_sk_off")
    )


def unique_key(df: DataFrame, name: str = "id") -> DataFrame:
    """Add unique, gapped bigint ids without any shuffle (values depend on partitioning)."""
    return df.withColumn(name, F.monotonically_increasing_id())
