"""Document quality: plain counting rules, then gradient-boosted trees over the same statistics.

The trees are fitted to labelled documents and flattened into numpy arrays, so that a batch of
documents goes down all trees at once. Features with a known direction (more repetition is never
better) are constrained: raising such a feature can never raise the score.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandstand.llm.common import mix64, per_batch, windows

SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Feature and direction: -1 where a larger value may only lower the score, 0 where it is free.
FEATURES = {
    "log_words": 0,
    "mean_word_chars": 0,
    "symbols_per_word": -1,
    "dup_line_share": -1,
    "repeat_word_share": -1,
    "distinct_word_share": 0,
    "top_word_share": -1,
    "digit_share": -1,
    "upper_share": 0,
    "sentence_end_share": 0,
    "short_word_share": 0,
    "words_per_line": 0,
}
BLANKS = b" \t\n\v\f\r"


def repeated_words(ids: np.ndarray, window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words found at least twice, the first one included."""
    found, groups = np.unique(windows(mix64(ids), window), return_inverse=True)
    n = len(groups)
    if len(found) == n:
        return 0
    twice = np.bincount(groups)[groups] > 1
    edges = np.zeros(len(ids) + 1, np.int64)
    edges[:n] += twice
    edges[window:] -= twice
    return int((np.cumsum(edges[:-1]) > 0).sum())


def count(data: bytes, of: bytes) -> int:
    return len(data) - len(data.translate(None, of))


def measure(text: str | None) -> tuple[list[int], list[float]]:
    """The counts and the features of one whole text; NULL counts as empty."""
    text = text or ""
    data = text.encode()
    words = data.split()
    n = len(words)
    known: dict[bytes, int] = {}
    ids = np.array([known.setdefault(w, len(known)) for w in words], np.int64)
    lines = Counter(line for line in data.split(b"\n") if line.strip())
    symbols, chars = count(data, SYMBOLS), len(text) - count(data, BLANKS)
    dup, repeat, n_lines = sum(lines.values()) - len(lines), repeated_words(ids), max(1, sum(lines.values()))
    per, sizes = 1 / max(1, n), np.fromiter(map(len, words), np.int64, n)
    features = [
        np.log1p(n),
        chars * per,
        symbols * per,
        dup / n_lines,
        repeat * per,
        len(known) * per,
        np.bincount(ids).max() * per if n else 0,
        count(data, b"0123456789") / max(1, chars),
        count(data, UPPER) / max(1, chars),
        count(data, b".!?") * per,
        float((sizes <= 3).sum()) * per if n else 0,
        n / n_lines,
    ]
    return [n, chars, symbols, dup, repeat], features


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Plain rules: too few words, or over a fifth of them in repeated windows."""
    return (counts[:, 0] < 10) | (100 * counts[:, 4] > 20 * counts[:, 0])


@dataclass
class Trees:
    """All trees in flat arrays; a leaf points to itself, so every row takes ``depth`` steps."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    start: float = 0.0

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that each row is good."""
        node, rows = np.repeat(self.roots[None, :], len(x), 0), np.arange(len(x))[:, None]
        for _ in range(self.depth):
            node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
        return 1 / (1 + np.exp(-self.start - self.value[node].sum(1)))


@dataclass
class Fitting:
    """Growing trees on binned features; ``directions`` has -1, 0 or 1 for each feature."""

    edges: list[np.ndarray]
    directions: list[int]
    rate: float
    l2: float = 1.0
    least: float = 2.0
    nodes: list[list[float]] = field(default_factory=list)

    def grow(self, bins, grad, hess, own, depth, low=-np.inf, high=np.inf) -> int:
        """Add the subtree of rows ``own``, whose leaves lie in [low, high]; returns its node."""
        at, g, h = len(self.nodes), grad[own].sum(), hess[own].sum()
        leaf = float(np.clip(-g / (h + self.l2), low, high))
        self.nodes.append([0, np.inf, at, at, self.rate * leaf])
        best, split = 1e-6, None
        for f in range(bins.shape[1]) if depth else ():
            size = len(self.edges[f]) + 1
            gl = np.cumsum(np.bincount(bins[own, f], grad[own], size))[:-1]
            hl = np.cumsum(np.bincount(bins[own, f], hess[own], size))[:-1]
            a, b = np.clip(-gl / (hl + self.l2), low, high), np.clip((gl - g) / (h - hl + self.l2), low, high)
            gain = -(gl * a + (hl + self.l2) * a * a / 2) - ((g - gl) * b + (h - hl + self.l2) * b * b / 2)
            gain += g * leaf + (h + self.l2) * leaf * leaf / 2
            allowed = (hl >= self.least) & (h - hl >= self.least) & (self.directions[f] * (b - a) >= 0)
            gain = np.where(allowed, gain, -np.inf)
            if len(gain) and gain.max() > best:
                k = int(gain.argmax())
                best, split = gain[k], (f, k, a[k], b[k])
        if split:
            f, k, a, b = split
            goes, mid, way = bins[own, f] <= k, (a + b) / 2, self.directions[f]
            bounds = {0: ((low, high), (low, high)), 1: ((low, mid), (mid, high)), -1: ((mid, high), (low, mid))}[way]
            left = self.grow(bins, grad, hess, own[goes], depth - 1, *bounds[0])
            right = self.grow(bins, grad, hess, own[~goes], depth - 1, *bounds[1])
            self.nodes[at] = [f, self.edges[f][k], left, right, 0.0]
        return at


def fit_trees(x: np.ndarray, good: np.ndarray, directions: list[int], trees: int = 60, depth: int = 3, rate: float = 0.2) -> Trees:
    """Boosted trees for the log-odds of ``good``; both classes weigh the same."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, 65)[1:-1])) for c in x.T]
    bins = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)], 1)
    share = np.clip(good.mean(), 1e-6, 1 - 1e-6)
    weight, raw = np.where(good, 0.5 / share, 0.5 / (1 - share)), np.zeros(len(x))
    fitting, roots = Fitting(edges, directions, rate), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-raw))
        roots.append(fitting.grow(bins, weight * (p - good), weight * p * (1 - p), np.arange(len(x)), depth))
        f, t, le, ri, v = np.array(fitting.nodes).T
        model = Trees(f.astype(int), t, le.astype(int), ri.astype(int), v, np.array(roots[-1:]), depth)
        q = model.score(x)
        raw += np.log(q / (1 - q))
    model.roots = np.array(roots)
    return model


def learn(docs: DataFrame, labels: DataFrame, max_labelled: int = 10_000) -> Trees | None:
    """Fit the trees to ``labels`` (doc_id, quality 1 or 0) of ``docs``.

    At most ``max_labelled`` labelled documents are used, in the order of a hash of their id. Without
    both good and bad ones there is nothing to learn, and the result is None.
    """
    drawn = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("good"))
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", F.col("good").cast("int").alias("good"))

    def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [measure(t)[1] for t in batch.column(0).to_pylist()]
        return pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column(1)], ["x", "good"])

    sample = sorted((r["x"], r["good"]) for r in rows.mapInArrow(per_batch(lambda: apply), "x array<double>, good int").collect())
    good = np.array([g > 0 for _, g in sample], bool)
    if not len(good) or good.all() or not good.any():
        return None
    return fit_trees(np.array([x for x, _ in sample]), good, list(FEATURES.values()))


def judge(texts: list[str | None], trees: Trees | None, min_score: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts, score and verdict of each text; without trees only the plain rules decide."""
    found = [measure(t) for t in texts]
    counts = np.array([c for c, _ in found], np.int64).reshape(-1, len(COUNTS))
    x = np.array([f for _, f in found], np.float64).reshape(-1, len(FEATURES))
    score = trees.score(x) if trees else np.ones(len(x))
    return counts, score, ~base_failed(counts) & (score >= min_score)


def assess(docs: DataFrame, trees: Trees | None, key: str = "doc_id", min_score: float = 0.5) -> DataFrame:
    """Give ``key``, the counts, ``base_failed``, ``score`` and ``kept`` of every whole text.

    NULL text counts as empty and fails the plain rules. One row comes out for each row of
    ``docs``, repeated ones too; other columns are ignored.
    """
    slim = docs.select(key, "text")

    def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, score, kept = judge(batch.column(1).to_pylist(), trees, min_score)
        out = [batch.column(0), *map(pa.array, counts.T.copy()), pa.array(base_failed(counts)), pa.array(score), pa.array(kept)]
        return pa.RecordBatch.from_arrays(out, [key, *COUNTS, "base_failed", "score", "kept"])

    schema = f"`{key}` {slim.schema[0].dataType.simpleString()}, " + ", ".join(f"{c} bigint" for c in COUNTS)
    return slim.mapInArrow(per_batch(lambda: apply), schema + ", base_failed boolean, score double, kept boolean")


def keep_good(docs: DataFrame, trees: Trees | None, min_score: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that pass the plain rules and the trees."""
    at = docs.columns.index("text")

    def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(judge(batch.column(at).to_pylist(), trees, min_score)[2]))

    return docs.mapInArrow(per_batch(lambda: apply), docs.schema)
