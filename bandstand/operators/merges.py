"""Keyed merges expressed as pure functions from (table, batch) to the new table.

Each merge reduces the batch to at most one row per key with ``min_by``/``max_by`` (partial
aggregation runs map-side, so a hot key costs one row per input partition), then combines it
with the table by key. Callers persist the result to a new location or checkpoint it before
overwriting the table they read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _order_struct(order: Sequence[str]):
    return F.struct(*[F.col(c) for c in order])


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row that comes first in ``order``."""
    agg = df.groupBy(*key).agg(F.min_by(F.struct(*values), _order_struct(order)).alias("_v"))
    return agg.select(*key, *[F.col("_v")[v].alias(v) for v in values])


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row that comes last in ``order``."""
    agg = df.groupBy(*key).agg(F.max_by(F.struct(*values), _order_struct(order)).alias("_v"))
    return agg.select(*key, *[F.col("_v")[v].alias(v) for v in values])


def insert_if_absent(
    target: DataFrame,
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    broadcast_batch: bool = False,
) -> DataFrame:
    """Insert the first row per key of ``rows`` whose key is not yet in ``target``.

    Existing rows are never changed, so applying the same batch twice changes nothing.
    ``broadcast_batch`` (for a batch whose size the caller has checked) broadcasts the batch
    keys, so the table is only read, never shuffled, to find the absent keys.
    """
    values = [c for c in target.columns if c not in key]
    first = first_per_key(rows, key, order, values)
    if not broadcast_batch:
        new = first.join(target.select(*key), list(key), "left_anti")
    else:
        # the table's keys are filtered against the broadcast batch keys in place; only the
        # few keys both hold meet the batch in the anti join
        present = target.select(*key).join(F.broadcast(first.select(*key)), list(key), "left_semi")
        new = first.join(present, list(key), "left_anti")
    return target.unionByName(new.select(*target.columns))


def upsert_columns(
    target: DataFrame,
    rows: DataFrame,
    key: Sequence[str],
    update: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Insert new keys from their first row; for existing keys change only ``update`` columns.

    New and updated keys take the ``update`` values of their last row in the batch. A NULL
    update is applied: the choice goes by a presence flag, not by ``coalesce``.
    """
    keep = [c for c in target.columns if c not in key and c not in update]
    batch = rows.groupBy(*key).agg(
        F.min_by(F.struct(*keep), _order_struct(order)).alias("_first"),
        F.max_by(F.struct(*update), _order_struct(order)).alias("_last"),
    )
    t = target.withColumn("_in_t", F.lit(True))
    b = batch.withColumn("_in_b", F.lit(True))
    j = t.join(b, list(key), "full_outer")
    cols = []
    for c in target.columns:
        if c in key:
            cols.append(F.col(c))
        elif c in update:
            cols.append(F.when(F.col("_in_b"), F.col("_last")[c]).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.when(F.col("_in_t"), F.col(c)).otherwise(F.col("_first")[c]).alias(c))
    return j.select(*cols)


def upsert_last_wins(
    target: DataFrame,
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    broadcast_batch: bool = False,
) -> DataFrame:
    """Replace or insert each key with its last row in the batch (last write wins).

    ``broadcast_batch`` (for a batch whose size the caller has checked) broadcasts the batch
    keys, so the table rows it replaces are filtered out in place instead of shuffling the table.
    """
    values = [c for c in target.columns if c not in key]
    last = last_per_key(rows, key, order, values)
    keys = F.broadcast(last.select(*key)) if broadcast_batch else last.select(*key)
    kept = target.join(keys, list(key), "left_anti")
    return kept.unionByName(last.select(*target.columns))
