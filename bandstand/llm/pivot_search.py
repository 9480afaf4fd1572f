"""Exact search for the largest inner products, with bounds from a table of pivot distances.

By the triangle inequality the distances of a query and a candidate to a common pivot bound the distance
between the two, and the best of many pivots gives a tight bound. Candidates are tried in the order of
their bounds until the next one can no longer enter the top list. One more coordinate gives all
candidates of a block the same length, which makes the nearest vector the one with the largest product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandstand.session import WorkFolder

STEP = 1024  # candidates tried between two looks at the bound


def usable(vector: str) -> Column:
    """Neither NULL nor empty, and without NULL, NaN or infinite components."""
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(vector, fine)


class PivotTable:
    """A block of candidates with their distances to the pivots."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray):
        self.ids, self.vectors, self.pivots = ids, vectors, pivots
        self.length = (vectors**2).sum(1).max()
        self.apart = np.sqrt(np.maximum((pivots**2).sum(1)[:, None] + self.length - 2 * pivots @ vectors.T, 0))

    def best(self, query: np.ndarray, own_id: int, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and products of the k best candidates from ``least`` up, ties to smaller ids."""
        away = np.sqrt(((self.pivots - query) ** 2).sum(1))
        bound = np.abs(self.apart - away[:, None]).max(0)
        most = ((query**2).sum() + self.length - bound**2) / 2 + 1e-6 * (1 + self.length)
        open_ = np.nonzero(most >= least)[0]
        open_ = open_[np.argsort(-most[open_])]
        ids, products = np.zeros(0, np.int64), np.zeros(0)
        for at in range(0, len(open_), STEP):
            if most[open_[at]] < least:
                break
            part = open_[at : at + STEP]
            found = self.vectors[part] @ query
            fits = (found >= least) & (self.ids[part] != own_id)
            ids, products = np.append(ids, self.ids[part[fits]]), np.append(products, found[fits])
            top = np.lexsort((ids, -products))[:k]
            ids, products = ids[top], products[top]
            if len(ids) == k:
                least = max(least, products[-1])
        return ids, products


def top_products(
    vectors: DataFrame, queries: DataFrame, k: int = 20, pivots: int = 16, query_block: int = 20_000, sample: int = 5_000
) -> DataFrame:
    """Give ``query_id``, ``rank``, ``id`` and ``score`` of the k largest inner products of each query.

    Both tables have (id, vector) with whole ids. A row is no candidate of a query with its own id; ties go to
    smaller ids. Rows without an id and unusable vectors take no part, and neither do those of another length than
    the query's.
    Queries are taken in blocks of about ``query_block``, each against all rows. A first look at
    ``sample`` rows gives every query a score that its list reaches for sure, so that tasks pass on little.
    """
    spark = vectors.sparkSession
    with WorkFolder(spark, "search") as work:
        rows = work.stage(vectors.where(F.col("id").isNotNull() & usable("vector")).select("id", F.col("vector").cast("array<double>").alias("vector")))
        asked = work.stage(queries.where(F.col("id").isNotNull() & usable("vector")).select("id", F.col("vector").cast("array<double>").alias("vector")))
        blocks = -(-asked.count() // query_block)
        drawn = rows.orderBy(F.xxhash64("id"), "id").limit(sample).collect()
        known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in {len(r["vector"]) for r in drawn}:
            own = [r for r in drawn if len(r["vector"]) == size]
            known[size] = np.array([r["id"] for r in own]), np.array([r["vector"] for r in own])
        parts = []
        for block in range(blocks):
            own = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
            held = spark.sparkContext.broadcast((own, known))
            parts.append(work.stage(rows.mapInArrow(searcher(held, k, pivots), "query_id bigint, id bigint, score double")))
            held.destroy()
        if not parts:
            return spark.createDataFrame([], "query_id bigint, rank int, id bigint, score double")
        found = parts[0]
        for part in parts[1:]:
            found = found.union(part)
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
        return found.select("query_id", rank.alias("rank"), "id", "score").where(F.col("rank") <= k).checkpoint()


def searcher(held, k: int, pivots: int):
    """A function for ``mapInArrow`` that holds the broadcast queries against each batch of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, known = held.value
        asked = [(q["id"], np.array(q["vector"])) for q in queries]
        samples = {size: PivotTable(ids, x, x[:pivots]) for size, (ids, x) in known.items()}
        least = {}
        for n, (own_id, query) in enumerate(asked):
            scores = samples[len(query)].best(query, own_id, k, -np.inf)[1] if len(query) in samples else ()
            least[n] = scores[-1] if len(scores) == k else -np.inf
        for batch in batches:
            lists = batch.column(1)
            ids, sizes, values = batch.column(0).to_numpy(), np.diff(lists.offsets.to_numpy()), lists.values.to_numpy()
            starts = lists.offsets.to_numpy()[:-1]
            for size in np.unique(sizes).tolist():
                own = sizes == size
                x = values[starts[own][:, None] + np.arange(size)]
                table = PivotTable(ids[own], x, known[size][1][:pivots] if size in known else x[:pivots])
                out = [(i, *table.best(q, i, k, least[n])) for n, (i, q) in enumerate(asked) if len(q) == size]
                if out:
                    columns = [np.repeat([i for i, _, _ in out], [len(f) for _, f, _ in out]), *(np.concatenate([o[j] for o in out]) for j in (1, 2))]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "id", "score"])

    return run
