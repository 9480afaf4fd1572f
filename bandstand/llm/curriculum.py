"""Mixing sources into one training order, with weights that change over training.

A source's weight runs from a first to a last value. Its integral sets the source's share of all
words; a source too small for its share is repeated up to a limit, and the others take over the rest.
A document's place in its source's stream of words, repeats included, is inverted through the
cumulative demand into a position between 0 and 1, and documents are range-sorted by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandstand.session import WorkFolder

WORD = r"[^\x20\x09-\x0D]+"
PARTS = 4096  # parts of a source, numbered apart, so that no task gets a whole source


def running(value: str, window: Window) -> Column:
    """Sum of ``value`` over the rows before this one."""
    return F.coalesce(F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def share_out(sources: DataFrame, max_repeats: float) -> DataFrame:
    """Add ``target`` to rows (source, source_size, weight): shares of all words by weight.

    A target stops at ``max_repeats`` times its source, and what it leaves is shared by weight among
    the rest. In order of that limit over weight, sources are full up to the first whose limit is no
    less than what one unit of weight would get there; all from there on get that much.
    """
    sources = sources.withColumn("most", max_repeats * F.col("source_size"))
    order = Window.orderBy(F.col("most") / F.col("weight"), "source")
    left = F.sum("source_size").over(Window.partitionBy()) - running("most", order)
    weights = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = F.when(F.col("most") >= F.col("unit") * F.col("weight") * (1 - 1e-12), F.struct(F.col("most") / F.col("weight"), "unit"))
    level = F.min(level).over(Window.partitionBy()).getField("unit")
    return (
        sources.withColumn("unit", left / weights)
        .withColumn("target", F.least("most", F.coalesce(level * F.col("weight"), "most")))
        .drop("most", "unit")
    )


def position(done: Column, first: Column, last: Column) -> Column:
    """When a source with a weight going evenly from ``first`` to ``last`` has met the share ``done`` of its demand."""
    root = F.sqrt(first * first + (last * last - first * first) * done)
    return done * (first + last) / (first + root)


def copies(max_repeats: int) -> Column:
    """Where the copies of a document lie that begin before ``repeats``; ``place`` is where the first one lies, from 0 to 1."""
    return F.filter(F.array(*[F.col("place") + k for k in range(max_repeats)]), lambda at: at < F.col("repeats"))


def assign(docs: DataFrame, schedule: DataFrame, max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """Give ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken`` and ``positions``.

    ``size`` is the number of words, ``taken`` the words that the mix takes of the document, and
    ``positions`` has one entry for each copy. ``schedule`` has a row (source, first, last) with positive
    weights for each source, NULL included; a source without one raises an error. Documents are drawn
    by a keyed hash, so reruns agree. Those above a hundredth of their source are drawn apart, up to
    their share of the target, and the small ones fill what is left, so that a take ends among small
    ones and long documents are as likely to be in it. Both kinds spread over the whole order. NULL or
    empty text is never taken. One row comes out for each row of ``docs``; other columns are ignored.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    with WorkFolder(spark, "mix") as work:
        sized = work.stage(docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("draw")))
        totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        planned = schedule.select(F.col("source").alias("planned"), "first", "last", ((F.col("first") + F.col("last")) / 2).alias("weight"))
        totals = totals.join(planned, F.col("source").eqNullSafe(F.col("planned")), "left").drop("planned")
        missing = F.raise_error(F.concat(F.lit("no schedule for source "), F.coalesce("source", F.lit("NULL")))).cast("double")
        totals = work.stage(share_out(totals.withColumn("weight", F.coalesce("weight", missing)), max_repeats)).withColumnRenamed("source", "of")

        placed = sized.join(totals, F.col("source").eqNullSafe(F.col("of"))).drop("of")
        large = F.col("size") * 100 > F.col("source_size")
        columns = [*placed.columns, "place", "repeats"]

        # Large documents, at most 99 of a source. A drawn point inside each decides on which side of the end it falls.
        point = F.pmod(F.xxhash64("doc_id", F.lit(seed), F.lit("point")), F.lit(1 << 30)) / (1 << 30)
        few = placed.where(large).withColumn("inside", running("size", Window.partitionBy("source").orderBy("draw", "doc_id")))
        few = few.withColumn("place", (F.col("inside") + F.col("size") * point) / F.sum("size").over(Window.partitionBy("source")))
        few = work.stage(few.withColumn("repeats", F.col("target") / F.col("source_size")).select(columns))
        held = few.groupBy(F.col("source").alias("of")).agg(
            F.sum("size").alias("large_size"), F.sum(F.col("size") * F.size(copies(max_repeats))).alias("large_taken")
        )

        # Small documents fill what the large ones leave of the target.
        rest = placed.where(~large).withColumn("part", F.pmod("draw", F.lit(PARTS)))
        parts = rest.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
        whole = Window.partitionBy("source")
        parts = parts.withColumn("before", running("part_size", whole.orderBy("part"))).withColumn("small_size", F.sum("part_size").over(whole))
        parts = parts.join(held, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
        parts = parts.select(F.col("source").alias("of"), F.col("part").alias("of_part"), "before", "small_size", F.coalesce("large_taken", F.lit(0)).alias("large_taken"))
        rest = rest.withColumn("inside", running("size", Window.partitionBy("source", "part").orderBy("draw", "doc_id")))
        rest = rest.join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
        rest = rest.withColumn("place", F.try_divide(F.col("before") + F.col("inside") + F.col("size") / 2, "small_size"))
        left = F.try_divide(F.col("target") - F.col("large_taken"), "small_size")
        placed = rest.withColumn("repeats", F.least(left, F.lit(float(max_repeats)))).select(columns).unionByName(few)

        taken = F.when(F.col("size") > 0, copies(max_repeats)).otherwise(F.array().cast("array<double>"))
        positions = F.transform(taken, lambda at: position(at / F.col("repeats"), F.col("first"), F.col("last")))
        out = placed.withColumn("positions", positions).withColumn("taken", F.size("positions") * F.col("size"))
        return out.select("doc_id", "source", "size", "source_size", "target", F.col("taken").cast("bigint"), "positions").checkpoint()


def mix(docs: DataFrame, schedule: DataFrame, max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """The documents in training order: each row of ``docs``, all columns unchanged, once for each copy taken."""
    plan = assign(docs, schedule, max_repeats, seed).where("taken > 0").dropDuplicates(["doc_id"])
    plan = plan.select(F.col("doc_id").alias("__planned_id"), F.explode("positions").alias("__position"))
    placed = docs.join(plan, docs["doc_id"].eqNullSafe(plan["__planned_id"]))
    return placed.repartitionByRange("__position").sortWithinPartitions("__position", "__planned_id").select(*[docs[c] for c in docs.columns])


def alternating_schedule(docs: DataFrame) -> DataFrame:
    """A schedule that weighs the sources 5, 2 and 1 in turn, in the order of their names, NULL last.

    Over training the heavy ones fade a little and the light ones grow, at equal means.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) % 3
    weights = {1: (6.0, 4.0), 2: (2.0, 2.0), 0: (0.5, 1.5)}
    pick = lambda i: F.element_at(F.create_map(*[F.lit(x) for r, w in weights.items() for x in (r, w[i])]), rank)
    return docs.select("source").distinct().select("source", pick(0).alias("first"), pick(1).alias("last"))
