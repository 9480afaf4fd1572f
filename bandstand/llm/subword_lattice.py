"""Language-model scores that add up every segmentation of a text into vocabulary pieces.

The pieces and their first weights come from an existing vocabulary; the weights are then fitted to
the corpus, apart for each language. Every word learned from is an arc of its own in the lattice, beside
its pieces. A forward recursion in log space over all positions of a word sums over its segmentations, so
that a text's probability does not hang on one way to split it. A document is a mixture over the languages.

Memory grows with the number of languages only: words above a fixed share of their language's words are
held by every task. Counts of all other words stay in a table and reach the documents by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandstand.llm.common import Lookup, mix64, words
from bandstand.session import WorkFolder

HELD_WORDS = 300_000  # words a task remembers between batches
CODE_POINTS = 0x110000
CELLS = 2_000_000  # positions worked on at a time
KEPT_CELLS = 8_000_000  # word probabilities a task remembers, over all languages


@dataclass
class Vocabulary:
    """Pieces by a hash of their characters. Two numbers follow them: unknown character, end of text."""

    lookup: Lookup
    scores: np.ndarray
    longest: int

    @property
    def size(self) -> int:
        return len(self.scores)


def extend(hashes: np.ndarray, points: np.ndarray) -> np.ndarray:
    return mix64(hashes + points.astype(np.uint64) + np.uint64(1))


@lru_cache(2)
def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model. Its scores rank the pieces; a piece's first weight falls with its rank."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    pieces = [model.id_to_piece(i).replace("▁", " ") for i in plain]
    keys = np.zeros(len(pieces), np.uint64)
    for k in range(max(map(len, pieces))):
        own = np.array([i for i, p in enumerate(pieces) if len(p) > k])
        keys[own] = extend(keys[own], np.array([ord(pieces[i][k]) for i in own]))
    ranks = np.empty(len(pieces))
    ranks[np.argsort([-model.get_score(i) for i in plain], kind="stable")] = np.arange(len(pieces))
    weights = 1 / (np.append(ranks, [len(pieces), len(pieces)]) + 3)
    return Vocabulary(Lookup(keys, np.arange(len(pieces)), len(pieces)), np.log(weights / weights.sum()), max(map(len, pieces)))


class Lattice:
    """All segmentations of words under given log weights of the pieces."""

    def __init__(self, vocabulary: Vocabulary, scores: np.ndarray):
        """``scores`` has one row of log weights for each language."""
        self.vocabulary, self.unknown = vocabulary, vocabulary.size - 2
        self.scores = np.pad(scores, ((0, 0), (0, 1)), constant_values=-np.inf)  # the last entry: no such piece
        self.scores[:, self.unknown] -= np.log(CODE_POINTS)

    def arcs(self, points: np.ndarray) -> list[np.ndarray]:
        """Piece numbers by length: entry k holds the pieces of k + 1 characters from each position."""
        hashes, out = np.zeros(points.shape, np.uint64), []
        for k in range(min(self.vocabulary.longest, points.shape[1])):
            hashes = extend(hashes[:, : points.shape[1] - k], points[:, k:])
            found = self.vocabulary.lookup.find(hashes)
            out.append(np.where(found == self.unknown, self.vocabulary.size, found) if k else found)
        return out

    def forward(self, steps: list[np.ndarray], enter: float = 0.0, whole: np.ndarray | None = None) -> np.ndarray:
        """Log probability of what lies before each position, summed over all ways to get there.

        ``whole`` has the log weight of each row's arc from start to end, ``enter`` that of taking pieces instead.
        """
        n = steps[0].shape[1]
        done = np.full((steps[0].shape[0], n + 1), -np.inf)
        done[:, 0] = enter
        for j in range(1, n + 1):
            ways = [done[:, j - k] + steps[k - 1][:, j - k] for k in range(1, min(j, len(steps)) + 1)]
            ways = np.stack(ways if whole is None or j < n else [*ways, whole])
            top = ways.max(0)
            done[:, j] = top + np.log(np.exp(ways - top).sum(0))
        return done

    def blocks(self, found: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Indexes and code points of words of equal length, each with a blank before it."""
        texts = [" " + w.decode() for w in found]
        sizes, points = np.fromiter(map(len, texts), np.int64, len(texts)), np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        starts, order = np.cumsum(sizes) - sizes, np.argsort(sizes, kind="stable")
        for own in np.split(order, np.nonzero(np.diff(sizes[order]))[0] + 1) if texts else ():
            n = int(sizes[own[0]])
            for part in np.split(own, range(max(1, CELLS // n // 16), len(own), max(1, CELLS // n // 16))):
                yield part, points[starts[part][:, None] + np.arange(n)]

    def log_probabilities(self, found: list[bytes], enter: np.ndarray, whole: np.ndarray) -> np.ndarray:
        """Natural logarithms, one row for each language.

        ``whole`` has the log weights of the words' own arcs, ``enter`` those of spelling a word in pieces.
        """
        out = np.zeros((len(self.scores), len(found)))
        for own, points in self.blocks(found):
            arcs = self.arcs(points)
            for row, scores, first, arc in zip(out, self.scores, enter, whole):
                row[own] = self.forward([scores[a] for a in arcs], first, arc[own])[:, -1]
        return out

    def expected_counts(self, found: list[bytes], counts: np.ndarray, language: int = 0) -> np.ndarray:
        """How often each piece occurs in the words, over all segmentations by their probability."""
        out = np.zeros(self.vocabulary.size + 1)
        for own, points in self.blocks(found):
            arcs = self.arcs(points)
            steps, n = [self.scores[language][a] for a in arcs], points.shape[1]
            before = self.forward(steps)
            after = np.full(before.shape, -np.inf)
            after[:, n] = 0
            for j in range(n - 1, -1, -1):
                ways = np.stack([after[:, j + k] + steps[k - 1][:, j] for k in range(1, min(n - j, len(arcs)) + 1)])
                top = ways.max(0)
                after[:, j] = top + np.log(np.exp(ways - top).sum(0))
            weight = np.log(counts[own])[:, None] - before[:, -1:]
            for k, arc in enumerate(arcs, 1):
                out += np.bincount(arc.ravel(), np.exp(before[:, : n - k + 1] + steps[k - 1] + after[:, k:] + weight).ravel(), len(out))
        return out[:-1]


def fitted(expected: np.ndarray, vocabulary: Vocabulary, prior_pieces: float) -> np.ndarray:
    """New log weights: expected counts plus ``prior_pieces`` pieces dealt out by the vocabulary's own weights."""
    total = expected + prior_pieces * np.exp(vocabulary.scores)
    return np.log(total / total.sum())


def count_words(docs: DataFrame) -> DataFrame:
    """Give (``lang``, ``word``, ``count``) over all whole texts; NULL language counts as the empty one."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, own in counts.items():
                columns = [pa.array([lang] * len(own)), pa.array(list(own), pa.binary()), pa.array(list(own.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "count"])
            counts.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts.setdefault(lang or "", Counter()).update(words(text.as_py()))
            if sum(map(len, counts.values())) > HELD_WORDS:
                yield from flush()
        yield from flush()

    parts = docs.select(F.col("lang").cast("string"), "text").mapInArrow(partial, "lang string, word binary, count bigint")
    return parts.groupBy("lang", "word").agg(F.sum("count").alias("count"))


def by_language(by: pa.ListArray, languages: int) -> np.ndarray:
    """Lists of (language number, count) as a table with a row for each language and a column for each list."""
    out, sizes, values = np.zeros((languages, len(by))), by.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), by.flatten()
    out[values.field(0).to_numpy(), np.repeat(np.arange(len(by)), sizes)] = values.field(1).to_numpy()
    return out


@dataclass
class Model:
    """What every task needs to score texts. Rows of the arrays stand for languages."""

    vocabulary_path: str
    pieces: np.ndarray  # log weights
    frequent: dict[bytes, int]  # place in ``totals`` and ``by``
    totals: np.ndarray
    by: pa.ListArray  # (language number, count) where it is not zero
    words: np.ndarray  # words and ends learned from
    documents: np.ndarray
    spelled: np.ndarray  # share of words that is spelled out in pieces
    distinct: int

    @property
    def total(self) -> int:
        return int(self.words.sum())

    def base(self, count):
        """log10 of a token's smoothed share, from its count alone."""
        return np.log10((count + 0.5) / (self.total + 0.5 * (self.distinct + 1)))


DISCOUNT = 0.75  # taken off each word's count, to be spelled out in pieces


def learn(docs: DataFrame, vocabulary_path: str, work: WorkFolder, frequent_share: float = 2e-6, rounds: int = 2) -> tuple[Model, DataFrame]:
    """Fit the model to all of ``docs`` (lang, text); also give the table (``word``, ``count``, ``by``) of all words.

    ``by`` has the counts by language.
    A word is held by every task if it makes up ``frequent_share`` of its language's words, which at
    most 1 / ``frequent_share`` words of a language can do.
    """
    vocabulary = load_vocabulary(vocabulary_path)
    counted = work.stage(count_words(docs))
    sizes = {r["lang"]: (r["n"], r["distinct"]) for r in counted.groupBy("lang").agg(F.sum("count").alias("n"), F.count("word").alias("distinct")).collect()}
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang")
    documents = {r["lang"]: r["n"] for r in docs.groupBy(lang).agg(F.count(F.lit(1)).alias("n")).collect()}
    langs = sorted(documents) or [""]
    ends = np.array([documents.get(x, 0) for x in langs], float)
    learned, distinct = np.array([sizes.get(x, (0, 0)) for x in langs]).T
    n = learned + ends
    least = F.create_map(*[F.lit(x) for lang, size in zip(langs, n) for x in (lang, float(max(2, frequent_share * size)))])
    is_frequent = F.col("count") >= least[F.col("lang")]

    number = F.array_position(F.array(*map(F.lit, langs)), F.col("lang")) - 1
    totals = work.stage(counted.groupBy("word").agg(F.sum("count").alias("count"), F.max(is_frequent).alias("frequent"), F.collect_list(F.struct(number.alias("lang"), "count")).alias("by")))
    held = totals.where("frequent").select("word", "count", "by").toArrow().combine_chunks()
    frequent = {word: i for i, word in enumerate(held["word"].to_pylist())}
    by = pa.concat_arrays(held["by"].chunks) if frequent else pa.array([], held["by"].type)

    # Pieces are fitted to the discount, which is what they have to spell.
    spelled = counted.select("lang", "word", F.least(F.lit(DISCOUNT), "count").alias("count"))
    pieces = np.tile(vocabulary.scores, (len(langs), 1))
    for _ in range(rounds):
        pieces = refit(spelled, langs, pieces, vocabulary_path)
    share = 1 - (learned - DISCOUNT * distinct + ends) / np.maximum(n, 1)
    tokens = totals.count() + bool(ends.sum())
    return Model(vocabulary_path, pieces, frequent, held["count"].to_numpy(), by, n, ends, share, tokens), totals.select("word", "count", "by")


def refit(spelled: DataFrame, langs: list[str], pieces: np.ndarray, vocabulary_path: str) -> np.ndarray:
    """One round of fitting: expected piece counts of all words (lang, word, count), summed by Spark."""
    held = spelled.sparkSession.sparkContext.broadcast(pieces)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(vocabulary_path)
        lattice, sums = Lattice(vocabulary, held.value), np.zeros(held.value.shape)
        for batch in batches:
            own, found, counts = np.array(batch.column(0).to_pylist()), batch.column(1).to_pylist(), batch.column(2).to_numpy()
            for k, lang in enumerate(langs):
                at = np.nonzero(own == lang)[0]
                sums[k] += lattice.expected_counts([found[i] for i in at.tolist()], counts[at], k)
        at = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at[0]), pa.array(at[1]), pa.array(sums[at])], ["lang", "piece", "expected"])

    parts = spelled.mapInArrow(expect, "lang bigint, piece bigint, expected double")
    sums = np.zeros(pieces.shape)
    for row in parts.groupBy("lang", "piece").agg(F.sum("expected").alias("expected")).collect():
        sums[row["lang"], row["piece"]] = row["expected"]
    vocabulary = load_vocabulary(vocabulary_path)
    return np.stack([fitted(own, vocabulary, prior_pieces=1000) for own in sums])


class Scorer:
    """Scores texts under a model, in two steps: the words it holds, and the others once their counts are there."""

    def __init__(self, model: Model, own_words: float):
        self.model, self.own_words = model, own_words
        self.lattice = Lattice(load_vocabulary(model.vocabulary_path), model.pieces)
        self.size = np.maximum(model.words, 1)
        self.enter = np.log(np.maximum(model.spelled, 1e-300))
        self.end = (model.documents + 0.5) / (self.size + 0.5)
        self.shares = np.log10((model.documents + 0.5) / (model.documents + 0.5).sum())
        self.held = list(model.frequent)
        self.slots = np.full(len(self.held), -1)  # of held words in ``known``
        self.known = np.zeros((len(self.size), 0))

    def weigh(self, found: list[bytes], by: pa.ListArray) -> np.ndarray:
        """log10 probabilities of words with the counts ``by``, one row for each language."""
        with np.errstate(divide="ignore"):  # a word that a language lacks has no arc there
            whole = np.log(np.maximum(by_language(by, len(self.size)) - DISCOUNT, 0) / self.size[:, None])
        return self.lattice.log_probabilities(found, self.enter, whole) / np.log(10)

    def find(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """Places of the words of some texts, -1 for words not held; works out all new probabilities at once."""
        out = [np.fromiter(map(self.model.frequent.get, t, repeat(-1)), np.int64, len(t)) for t in texts]
        used = np.unique(np.concatenate(out))
        used = used[used >= 0]
        if self.known.size > KEPT_CELLS:
            self.slots[:], self.known = -1, self.known[:, :0]
        new = used[self.slots[used] < 0]
        if len(new):
            self.slots[new] = self.known.shape[1] + np.arange(len(new))
            more = self.weigh([self.held[i] for i in new.tolist()], self.model.by.take(pa.array(new)))
            self.known = np.concatenate([self.known, more], 1)
        return out

    def score(self, found: list[bytes], places: np.ndarray) -> tuple[np.ndarray, float, int, list[tuple[bytes, int]]]:
        """log10 probabilities, base score and number of the held words and the end; the other words.

        The probabilities by language come first, then those that also weigh the text's own usage.
        """
        at, own, n = places[places >= 0], self.own_words, len(found)
        order, before, place = np.argsort(at, kind="stable"), np.zeros(len(at)), np.arange(len(at))
        starts = np.append(True, np.diff(at[order]) > 0)[: len(at)]
        before[order] = place - np.maximum.accumulate(np.where(starts, place, 0)) if len(at) else 0
        words = self.known[:, self.slots[at]]
        adapted = np.log10(before + own * 10**words).sum(1) - np.log10(np.arange(n) + own).sum() + np.log10(own / (n + own))
        by = np.concatenate([words.sum(1), adapted]) + np.tile(self.shares + np.log10(self.end), 2)
        ends = int(self.model.documents.sum())
        base = self.model.base(self.model.totals[at]).sum() + self.model.base(ends)
        rare = Counter([found[i] for i in np.nonzero(places < 0)[0].tolist()])
        return by, float(base), len(at) + (ends > 0), list(rare.items())

    def score_counted(self, found: list[bytes], times: np.ndarray, by: pa.ListArray) -> np.ndarray:
        """What words with the counts ``by`` add to both log10 probabilities of texts that use them so many ``times``."""
        number: dict[bytes, int] = {}
        at = np.array([number.setdefault(w, len(number)) for w in found], np.int64)
        words = self.weigh(list(number), by.take(pa.array(np.unique(at, return_index=True)[1])))[:, at]
        adapted, own, before = np.zeros(words.shape), np.arange(len(found)), 0
        while len(own):
            adapted[:, own] += np.log10(before + self.own_words * 10 ** words[:, own])
            before += 1
            own = own[times[own] > before]
        return np.concatenate([words * times, adapted])


def mixture(by: Column) -> Column:
    """log10 of the sum of probabilities given as log10."""
    top = F.array_max(by)
    return top + F.log10(F.aggregate(by, F.lit(0.0), lambda total, x: total + F.pow(F.lit(10.0), x - top)))


def score(docs: DataFrame, model: Model, totals: DataFrame, work: WorkFolder, key: str = "doc_id", own_words: float = 1000) -> DataFrame:
    """Give ``key``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score`` and ``adapted_score`` of every whole text.

    Tokens are the words and one end. ``score`` is the log10 probability summed over the lattice; ``base_score``
    adds up the log10 of smoothed token shares, to compare it with. In ``adapted_score`` a word also grows
    likelier with every time that the text has used it: ``own_words`` is how many words of a text its own usage
    takes to weigh as much as the corpus. NULL text counts as empty. One row comes out for
    each row of ``docs``; other columns are ignored.
    """
    slim, held = docs.select(key, "text"), docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, row = Scorer(held.value, own_words), TaskContext.get().partitionId() << 40
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [words(t) for t in part.column(1).to_pylist()]
                by, bases, known, rare = zip(*map(scorer.score, texts, scorer.find(texts)))
                columns = [range(row, row + len(texts)), [len(t) + 1 for t in texts], known, bases, [x.tolist() for x in by]]
                columns = [part.column(0), *map(pa.array, columns), pa.array(rare, pa.map_(pa.binary(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, [key, "row", "n_tokens", "n_known", "base_score", "by_lang", "rare"])
                row += len(texts)

    sums = [f"sum_{i}" for i in range(2 * len(model.words))]

    def run_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(held.value, own_words)
        for batch in batches:
            rows, found, times, counts, by = batch.columns
            times, counts = times.to_numpy(), counts.fill_null(0).to_numpy()
            columns = [times * scorer.model.base(counts), np.where(counts > 0, times, 0), *scorer.score_counted(found.to_pylist(), times, by)]
            yield pa.RecordBatch.from_arrays([rows, *map(pa.array, columns)], ["row", "more", "also", *sums])

    kind = slim.schema[0].dataType.simpleString()
    scored = f"`{key}` {kind}, row bigint, n_tokens bigint, n_known bigint, base_score double, by_lang array<double>, rare map<binary,bigint>"
    scored = work.stage(slim.mapInArrow(run, scored))
    # A merge join sorts by word, so that a task works out the segmentations of a word about once.
    rare = scored.select("row", F.explode("rare").alias("word", "times")).join(totals.hint("merge"), "word", "left")
    rare = rare.select("row", "word", "times", "count", "by")
    rare = rare.mapInArrow(run_rare, ", ".join(["row bigint, more double, also bigint", *(f"{x} double" for x in sums)]))
    rare = rare.groupBy("row").agg(*(F.sum(x).alias(x) for x in ["more", "also", *sums]))
    by = F.array(*[F.col("by_lang")[i] + F.coalesce(x, F.lit(0.0)) for i, x in enumerate(sums)])
    found = scored.join(rare, "row", "left").withColumn("by", by)
    return found.select(
        key,
        "n_tokens",
        (F.col("n_known") + F.coalesce("also", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        mixture(F.slice("by", 1, len(model.words))).alias("score"),
        mixture(F.slice("by", len(model.words) + 1, len(model.words))).alias("adapted_score"),
    )
