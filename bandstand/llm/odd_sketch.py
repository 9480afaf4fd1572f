"""Near-duplicate documents by MinHash, with odd sketches to vet candidate pairs.

A document is the set of its word windows. MinHash samples, grouped in bands, bring similar documents
into common buckets. An odd sketch folds the same samples into a bitmap of parities: the bits in
which two sketches differ tell how many samples differ, which is precise where similarity is high.
A second odd sketch folds the whole set: sets differ in at least as many windows as these bits do, which
rules out pairs of short documents for certain. Pairs that pass are confirmed on their full sets, and
confirmed links are joined into components.

Only components matter, not every pair inside them. Copies with equal sets are one candidate. In each
bucket all documents are first held against the bucket's most central one; pairs of others are tried
only where that leaves a bucket with several components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandstand.llm.common import mix64, per_batch, windows, words
from bandstand.llm.components import components
from bandstand.session import WorkFolder

SHINGLE = 5
BANDS, ROWS = 32, 6  # a pair at 0.85 shares no bucket in 3 of 10 million cases, at 0.8 in 6 of 100,000
SAMPLES = 2 * BANDS * ROWS  # half of them serve the sketch alone
LONGS = 16  # 64-bit parts of a sketch
BROADCAST_IDS = 5_000_000  # more candidates than this meet their texts by a shuffle
GROUP_SHINGLES = 100_000
CACHED_WORDS = 300_000


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h


class Shingles:
    """Turns texts into sorted sets of 64-bit window hashes."""

    def __init__(self, size: int = SHINGLE):
        self.size, self.known = size, WordHashes()

    def of(self, text: str | None) -> np.ndarray:
        found = words(text)
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        hashes = np.fromiter(map(self.known.__getitem__, found), np.uint64, len(found))
        return np.unique(windows(hashes, min(self.size, len(found)))) if found else hashes


def sample(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash samples, one row for each non-empty set."""
    sizes = np.array([len(s) for s in sets])
    joined, starts = np.concatenate(sets), np.cumsum(sizes) - sizes
    keys = mix64(np.arange(1, 2 * SAMPLES + 1)).reshape(2, SAMPLES)
    out = np.empty((len(sets), SAMPLES), np.uint64)
    for k, (flip, factor) in enumerate(zip(keys[0], keys[1] | np.uint64(1))):
        out[:, k] = np.minimum.reduceat((joined ^ flip) * factor, starts)
    return out


def fold_samples(samples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket keys (one for each band) and odd sketches, both as signed 64-bit integers."""
    salted = mix64(samples + np.arange(SAMPLES, dtype=np.uint64))
    keys = np.zeros((len(samples), BANDS), np.uint64)
    for r in range(ROWS):
        keys = mix64(keys + salted[:, r : BANDS * ROWS : ROWS])
    return keys.view(np.int64), parities(salted.ravel(), np.repeat(np.arange(len(samples)), SAMPLES), len(samples))


def parities(values: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """A bitmap for each row: whether an odd number of its values fall on a bit, as signed 64-bit integers."""
    bits = 64 * LONGS
    at = (values % np.uint64(bits)).astype(np.int64) + bits * rows
    odd = (np.bincount(at, minlength=bits * n_rows) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64).reshape(-1, LONGS)


def signatures(docs: DataFrame, key: str) -> DataFrame:
    """Give ``doc``, ``n_shingles``, ``digest`` and ``parity`` (of the whole set), ``bands`` and ``sketch`` of each row."""
    slim = docs.select(F.col(key).cast("bigint").alias("doc"), "text")

    def make():
        shingles = Shingles()

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            sizes, digests, group, held = [], [], [], 0
            bands, sketches, whole = (np.zeros((batch.num_rows, n), np.int64) for n in (BANDS, LONGS, LONGS))

            def flush() -> None:
                if group:
                    own, sets = [i for i, _ in group], [s for _, s in group]
                    bands[own], sketches[own] = fold_samples(sample(sets))
                    whole[own] = parities(np.concatenate(sets), np.repeat(np.arange(len(sets)), list(map(len, sets))), len(sets))
                    group.clear()

            for i, text in enumerate(batch.column(1)):
                found = shingles.of(text.as_py())
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                if len(found):
                    group.append((i, found))
                    held += len(found)
                if held >= GROUP_SHINGLES:
                    flush()
                    held = 0
            flush()
            lists = [pa.FixedSizeListArray.from_arrays(x.ravel(), x.shape[1]).cast(pa.list_(pa.int64())) for x in (bands, sketches, whole)]
            out = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), *lists]
            return pa.RecordBatch.from_arrays(out, ["doc", "n_shingles", "digest", "bands", "sketch", "parity"])

        return apply

    schema = "doc bigint, n_shingles bigint, digest binary, bands array<bigint>, sketch array<bigint>, parity array<bigint>"
    return slim.mapInArrow(per_batch(make), schema)


def differing_bits(a: str, b: str) -> Column:
    return sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(LONGS)), F.lit(0))


def may_link(similarity: float) -> Column:
    """Whether sizes, parities and sketches of rows (n_a, parity_a, sketch_a, n_b, ...) allow ``similarity``.

    The limit lies four standard deviations above the number of bits in which sketches at that
    similarity are expected to differ, so chance hides 3 of 100,000 links at the very threshold.
    """
    bits, flips = 64 * LONGS, 2 * SAMPLES * (1 - similarity)
    still = math.exp(-2 * flips / bits)  # a bit differs if an odd number of samples flip it
    spread = still * 2 * (SAMPLES * similarity * (1 - similarity)) ** 0.5
    limit = bits * (1 - still) / 2 + 4 * (spread**2 + bits * (1 - still**2) / 4) ** 0.5
    sizes = F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * F.lit(similarity - 1e-9)
    most = (F.col("n_a") + F.col("n_b")) * ((1 - similarity) / (1 + similarity)) + 1e-6  # windows in one set only
    return sizes & (differing_bits("parity_a", "parity_b") <= most) & (differing_bits("sketch_a", "sketch_b") <= int(limit))


def confirm(pairs: DataFrame, docs: DataFrame, key: str, percent: int, work: WorkFolder) -> DataFrame:
    """The pairs (a, b) whose full sets have 100 * intersection >= ``percent`` * union."""
    wanted = work.stage(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct())
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    slim = docs.select(F.col(key).cast("bigint").alias("doc"), "text").join(wanted, "doc", "left_semi")

    def make():
        shingles = Shingles()

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = [shingles.of(t.as_py()).tobytes() for t in batch.column(1)]
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["doc", "set"])

        return apply

    sets = slim.mapInArrow(per_batch(make), "doc bigint, set binary")
    both = pairs.select("a", "b").join(sets.toDF("b", "set_b"), "b").join(sets.toDF("a", "set_a"), "a")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "set_a", "set_b").mapInArrow(linked, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, percent: int = 80, key: str = "doc_id") -> DataFrame:
    """Give ``key``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``docs``.

    Two documents are linked where ``percent`` of the union of their word windows is common. A text
    of fewer than five words is one window; one without words is linked with nothing. The component is
    the smallest id reachable, and only that document is kept. Rows that share an id are one node; a
    NULL id gets a NULL component and is kept. Ids are whole numbers; other columns are ignored.
    """
    spark = docs.sparkSession
    with WorkFolder(spark, "near-duplicates") as work:
        signed = work.stage(signatures(docs, key))
        known = signed.where("n_shingles > 0 and doc is not null")
        copies = work.stage(known.groupBy("digest").agg(F.min("doc").alias("first"), F.count("doc").alias("copies")))
        same = known.join(copies.where("copies > 1"), "digest").select(F.col("doc").alias("a"), F.col("first").alias("b"))
        firsts = known.join(copies.select("digest", F.col("first").alias("doc")), ["digest", "doc"], "left_semi")

        entries = firsts.select("doc", F.explode("bands").alias("bucket"))
        sizes = entries.groupBy("bucket").agg(F.count("doc").alias("size")).where("size > 1")
        shared = work.stage(entries.join(sizes, "bucket"))
        central = shared.groupBy("doc").agg(F.sum(F.log("size")).alias("weight"))
        nodes = work.stage(firsts.select("doc", F.col("n_shingles").alias("n"), "sketch", "parity", "bands").join(central, "doc"))

        # First every document against the most central one of its buckets, the likeliest of them.
        placed = shared.join(nodes.select("doc", "weight"), "doc")
        hubs = placed.groupBy("bucket").agg(F.max(F.struct("weight", "doc")).getField("doc").alias("hub"))
        stars = shared.join(hubs, "bucket").where("doc != hub").select("doc", "hub").distinct()
        a, b = nodes.select(*(F.col(c).alias(f"{c}_a") for c in ("doc", "n", "sketch", "parity"))), nodes.select(
            *(F.col(c).alias(f"{c}_b") for c in ("doc", "n", "sketch", "parity"))
        )
        stars = stars.join(b, stars.hub == b.doc_b).join(a, F.col("doc") == a.doc_a).where(may_link(percent / 100))
        nearest = stars.groupBy("doc_a").agg(F.min(F.struct(differing_bits("sketch_a", "sketch_b"), "doc_b")).alias("hub"))
        pairs = work.stage(nearest.select(F.col("doc_a").alias("a"), F.col("hub.doc_b").alias("b")))
        links = work.stage(confirm(pairs, docs, key, percent, work))

        # Then pairs of different components in buckets that hold several.
        def labelled(found: DataFrame) -> DataFrame:
            known = nodes.select("doc").join(found.toDF("doc", "component"), "doc", "left")
            return known.select("doc", F.coalesce("component", "doc").alias("component"))

        found = components(links, work)
        placed = shared.select("bucket", "doc").join(labelled(found), "doc")
        mixed = placed.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
        placed = work.stage(placed.join(mixed.select("bucket"), "bucket").join(nodes.drop("weight"), "doc"))
        a, b = (placed.select("bucket", *(F.col(c).alias(f"{c}_{s}") for c in ("doc", "n", "sketch", "parity", "bands", "component"))) for s in "ab")
        first = F.array_min(F.array_intersect("bands_a", "bands_b")) == F.col("bucket")  # a pair comes from one bucket only
        open_pairs = a.join(b, "bucket").where(F.col("component_a") < F.col("component_b")).where(may_link(percent / 100) & first)
        open_pairs = work.stage(
            open_pairs.select(
                F.col("doc_a").alias("a"), F.col("doc_b").alias("b"), "component_a", "component_b",
                differing_bits("sketch_a", "sketch_b").alias("bits"),
            )
        )
        links, rest = found.toDF("a", "b"), open_pairs.select("a", "b")
        if open_pairs.count() > nodes.count():
            # So many are mostly pairs of the same components: the likeliest of each two may join them.
            best = open_pairs.groupBy("component_a", "component_b").agg(F.min(F.struct("bits", "a", "b")).alias("p"))
            links = links.union(confirm(work.stage(best.select("p.a", "p.b")), docs, key, percent, work))
            now = components(links, work)
            links, now = now.toDF("a", "b"), work.stage(labelled(now))
            rest = rest.join(now.toDF("a", "to_a"), "a").join(now.toDF("b", "to_b"), "b")
            rest = work.stage(rest.where("to_a != to_b").select("a", "b"))
        links = links.union(confirm(rest, docs, key, percent, work))

        found = components(links.union(same), work).toDF("doc", "component")
        label = F.coalesce("component", "doc")
        return (
            signed.select("doc", "n_shingles")
            .join(found, "doc", "left")
            .select(F.col("doc").alias(key), "n_shingles", label.alias("component_id"), F.coalesce(label == F.col("doc"), F.lit(True)).alias("kept"))
            .checkpoint()
        )


def keep_one_of_each(docs: DataFrame, percent: int = 80, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, without all but one document of each group."""
    drop = near_duplicates(docs, percent, key).where("not kept").select(F.col(key).alias("__dropped_id")).distinct()
    return docs.join(drop, docs[key] == drop["__dropped_id"], "left_anti")
