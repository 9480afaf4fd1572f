"""A Merkle manifest of a dataset: one root for all rows, and for each row a witness that leads to it.

Rows are the leaves of a tree for each group (such as a source), in key order, and the groups' roots are the
leaves of one last tree. Leaves are appended to a tree in turn. A leaf's witness starts empty and is extended
whenever a run of siblings above it is completed. Trees are cut into aligned blocks of leaves that tasks build
on their own; the roots of the blocks are then appended to the next tree in the same way.

A digest is the lowercase hex sha256 of its inputs in order, where digests count as hex text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandstand.session import WorkFolder

WIDTH = 3
BLOCK_HEIGHT = 8
STEP = pa.struct([("left", pa.string()), ("right", pa.string())])
STEPS = "array<struct<left: string, right: string>>"


def leaf_digest(*columns: Column) -> Column:
    """The digest of a row: of each value its UTF-8 byte count, ':' and the value as text; '-' for a NULL."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


class OpenTree:
    """A tree that grows by one leaf at a time and keeps a witness for each leaf.

    ``witnesses[i]`` lists, level by level, the digests left and right of the node above leaf ``i``.
    """

    def __init__(self, width: int = WIDTH):
        self.width, self.open, self.witnesses = width, [[]], []

    def append(self, digest: str) -> None:
        at = len(self.witnesses)
        self.witnesses.append([])
        self._add(0, (digest, at, at + 1))

    def _add(self, level: int, node: tuple[str, int, int]) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append(node)
        if len(self.open[level]) == self.width:
            self._join(level)

    def _join(self, level: int) -> None:
        """Replace a run of siblings by the node above them, and extend the witnesses under each."""
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _, _ in run]
        for k, (_, first, last) in enumerate(run):
            step = ("".join(digests[:k]), "".join(digests[k + 1 :]))
            for witness in self.witnesses[first:last]:
                witness.append(step)
        self._add(level + 1, (sha256("".join(digests).encode()).hexdigest(), run[0][1], run[-1][2]))

    def close(self, height: int | None = None) -> str:
        """Join what is open into one root: at ``height``, or as soon as one node is left."""
        level = 0
        while level < height if height is not None else sum(map(len, self.open)) > 1:
            if self.open[level]:
                self._join(level)
            level += 1
        return next(run[0][0] for run in self.open if run)


def _build_blocks(height: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add witness and block root to rows (tree, block, place, digest) that arrive block by block."""
    held, now, tree = [], None, OpenTree()

    def finish() -> pa.RecordBatch:
        # Only a tree's first block can be its only one, and then the tree ends where one node is left.
        root = tree.close(height if now[1] else None)
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        steps = [[{"left": a, "right": b} for a, b in w] for w in tree.witnesses]
        more = [pa.array(steps, pa.list_(STEP)), pa.array([root] * len(steps))]
        return pa.RecordBatch.from_arrays([*rows.columns, *more], [*rows.schema.names, "steps", "block_root"])

    for batch in batches:
        start, digests = 0, batch.column("digest").to_pylist()
        for i, block in enumerate(zip(batch.column("tree").to_pylist(), batch.column("block").to_pylist())):
            if block != now:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield finish()
                held, now, tree, start = [], block, OpenTree(), i
            tree.append(digests[i])
        if batch.num_rows > start:
            held.append(batch.slice(start))
    if held:
        yield finish()


def _climb(leaves: DataFrame, work: WorkFolder, height: int) -> DataFrame:
    """Add ``steps`` and ``root`` to leaves (tree, place, digest, ...); places count from 0 in each tree."""
    block = F.floor(F.col("place") / WIDTH**height).cast("bigint")
    rows = leaves.withColumn("block", block).repartition("tree", "block").sortWithinPartitions("tree", "block", "place")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    rows = work.stage(rows.mapInArrow(partial(_build_blocks, height), f"{kinds}, steps {STEPS}, block_root string"))
    if rows.where("block > 0").isEmpty():
        return rows.withColumnRenamed("block_root", "root").drop("block")
    tops = rows.where(F.col("place") % WIDTH**height == 0)
    tops = _climb(tops.select("tree", F.col("block").alias("place"), F.col("block_root").alias("digest")), work, height)
    tops = tops.select(F.col("tree").alias("t"), F.col("place").alias("b"), F.col("steps").alias("more"), "root")
    found = rows.join(tops, F.col("tree").eqNullSafe(F.col("t")) & (F.col("block") == F.col("b")))
    return found.withColumn("steps", F.concat("steps", "more")).drop("t", "b", "more", "block", "block_root")


def _place_in_tree(rows: DataFrame, order: list[str], work: WorkFolder) -> DataFrame:
    """Add ``place``, each row's number in its tree by ``order``, without sorting a tree in one task."""
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = work.stage(ordered.withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33).alias("part")
    parts = ordered.groupBy("tree", part).agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    before = F.sum("n").over(Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(F.col("tree").alias("t"), F.col("part").alias("p"), (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"))
    placed = ordered.join(parts, F.col("tree").eqNullSafe(F.col("t")) & (F.shiftright("at", 33) == F.col("p")))
    return placed.withColumn("place", F.col("at") + F.col("shift")).drop("t", "p", "at", "shift")


def build(leaves: DataFrame, work: WorkFolder, tree: str, key: str, digest: str = "leaf", block_height: int = BLOCK_HEIGHT) -> DataFrame:
    """Add ``subroot``, ``root`` and ``steps`` to rows that have a ``digest``, one tree for each value of ``tree``.

    Leaves ascend by ``key`` (NULL first), rows with the same key by digest. Trees ascend by name, NULL first.
    ``steps`` is the witness: the digests left and right of each node from the leaf to the root. Equal rows are
    leaves of their own, all other columns are kept, and an empty table gives an empty manifest. One task holds a
    block of ``WIDTH ** block_height`` leaves at a time.
    """
    row = F.struct(*(f"`{c}`" for c in leaves.columns)).alias("row")
    inner = leaves.select(F.col(tree).alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest"), row)
    inner = _climb(_place_in_tree(inner, ["key", "digest"], work), work, block_height)
    roots = inner.where("place = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest"))
    roots = _climb(_place_in_tree(roots, ["name"], work), work, block_height)
    roots = roots.select("name", F.col("steps").alias("more"), F.col("root").alias("top"))
    found = inner.join(roots, F.col("tree").eqNullSafe(F.col("name")))
    return found.select("row.*", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("steps", "more").alias("steps"))


def fold(digest: Column, steps: Column) -> Column:
    """The root that a leaf's digest and its witness lead to."""
    return F.aggregate(steps, digest, lambda d, s: F.sha2(F.concat(s["left"], d, s["right"]), 256))


def witness_digest(steps: Column) -> Column:
    """The digest of all siblings in a witness, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), ""), 256)
