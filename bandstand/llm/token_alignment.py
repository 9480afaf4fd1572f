"""Which ids of two tokenizers cover the same bytes of a text, and how often each pair does in a corpus.

A text is cut where tokens of both tokenizers end. Inside such a group every pair of tokens whose bytes
overlap is a link. Neither tokenizer joins letters across a blank or a line break, so a word is aligned once
for each task and looked up from then on.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, groupby, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandstand.llm.common import Numbers, put, runs
from bandstand.session import WorkFolder

#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VISIBLE = r"\w!-~¡-¬®-¿‐-‧‰-⁞"
#: Where neither tokenizer can join what stands before and after, whatever else the text holds.
BREAK = re.compile(rf"(?<=[{VISIBLE}])(?=[ \n][{VISIBLE}])")
HELD_CHARS = 9_000_000  # of words that a task remembers
PAIR = 1 << 15  # a pair of ids is one number: the byte-level id times this, plus the piece id
COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def align(a_ids: list[int], a_ends: list[int], b_ids: list[int], b_ends: list[int]) -> tuple[list[tuple[int, ...]], list[int], list[int]]:
    """Cut two lists of ids where both end.

    Gives the groups as (first a, end of a, first b, end of b), all links, and how many there are up to each
    group's end.
    """
    a_at, b_at = {end: i for i, end in enumerate(a_ends, 1)}, {end: i for i, end in enumerate(b_ends, 1)}
    groups, links, link_ends, a, b = [], [], [], 0, 0
    for end in sorted(a_at.keys() & b_at.keys()):
        i, j = a_at[end], b_at[end]
        if i == a + 1:
            links += [a_ids[a] * PAIR + y for y in b_ids[b:j]]
        elif j == b + 1:
            links += [x * PAIR + b_ids[b] for x in a_ids[a:i]]
        else:
            x, y = a, b
            while x < i and y < j:  # the token that ends first has no further link
                links.append(a_ids[x] * PAIR + b_ids[y])
                x, y = (x + 1, y) if a_ends[x] <= b_ends[y] else (x, y + 1)
        groups.append((a, i, b, j))
        link_ends.append(len(links))
        a, b = i, j
    return groups, links, link_ends


def is_plain(word: str) -> bool:
    """Whether a word, without a line break before it, starts and ends with visible characters."""
    edges = word[word[:1] == "\n" :][:1] + word[-1:]
    return len(edges) == 2 and edges.isprintable() and " " not in edges


class Pair:
    """A byte-level BPE (A) and a SentencePiece BPE (B), with the bytes of every token."""

    def __init__(self, byte_path: str, piece_path: str):
        with open(byte_path, encoding="utf-8") as file:
            held = json.load(file)
        special = {t["id"] for t in held["added_tokens"]}
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in plain]
        letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
        ranks = {bytes(letters[c] for c in t): i for t, i in held["model"]["vocab"].items() if i not in special}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if len(pieces) > PAIR or any("\n" in p or "▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the piece model must have at most 32,768 pieces, none of which spans words")
        self.a_bytes = {i: t for t, i in ranks.items()}
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def encode(self, texts: list[str]) -> tuple[list[int], list[int], list[int], list[int]] | None:
        """Ids and byte ends of texts that follow each other, each starting with a blank or a line break.

        None if the tokens of one side do not give the text back.
        """
        whole = "".join(texts)
        a_ids, b_ids = self.a.encode_ordinary(whole), []
        parts = ["".join(texts[i : i + 50]) for i in range(0, len(texts), 50)]
        # The model puts a blank before each text. It stands for the text's own, or is left out again.
        for part, ids in zip(parts, self.b.encode([p[1:] if p[0] == " " else p for p in parts], num_threads=1)):
            b_ids += ids if part[0] == " " else ids[1:]
        a_parts, b_parts = [self.a_bytes[i] for i in a_ids], [self.b_bytes[i] for i in b_ids]
        if not b"".join(a_parts) == b"".join(b_parts) == whole.encode():
            return None
        return a_ids, list(accumulate(map(len, a_parts))), b_ids, list(accumulate(map(len, b_parts)))


class PairCounts:
    """Looks up how often pairs of ids are linked, and which are the most frequent of their B id."""

    def __init__(self, pairs: np.ndarray, links: np.ndarray, best: np.ndarray):
        self.pairs, self.values = pairs, np.stack([best, links], 1).astype(np.int64)

    def held(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each pair stands, and whether it does."""
        at = np.minimum(np.searchsorted(self.pairs, pairs), max(0, len(self.pairs) - 1))
        return at, self.pairs[at] == pairs if len(self.pairs) else np.zeros(len(pairs), bool)

    def sums(self, pairs: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """(best, links) added up over the pairs before each end."""
        at, held = self.held(pairs)
        found = self.values[at] * held[:, None] if len(self.pairs) else np.zeros((len(pairs), 2), np.int64)
        totals = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(found, 0)])
        return totals[ends] - totals[ends - sizes]


class Aligner:
    """Aligns texts word by word and remembers the words.

    ``sums`` has a row of counts for each known word; ``links`` holds the words' links one after the other, up to
    ``ends``. The last two counts come from ``counts``, once they are known.
    """

    def __init__(self, pair: Pair):
        self.pair, self.counts, self.counted = pair, None, None
        self.clear()

    def clear(self) -> None:
        self.known, self.groups, self.chars, self.lost, self.n_links = Numbers(), [], 0, set(), 0
        self.sums, self.links, self.ends = np.zeros((0, 6), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def count_with(self, counts: PairCounts, name: str) -> None:
        """Take the last two counts of all words from ``counts``, which go by a ``name``."""
        if name != self.counted:
            self.counts, self.counted, n = counts, name, len(self.known)
            self.sums[:n, 4:] = counts.sums(self.links[: self.n_links], self.ends[:n], self.sums[:n, 3])

    @staticmethod
    def cut(text: str | None) -> list[str]:
        """Words of a text, each with the line break before it.

        The blank before a word is left out if the word starts and ends with visible characters. Such words
        are encoded alike wherever they stand.
        """
        if not text:
            return []
        blanks = text.replace("\n", " ")
        if blanks.isprintable() and "  " not in blanks and " " not in (blanks[0], blanks[-1]):
            return text.replace("\n", " \n").split(" ")
        return [w[1:] if w[0] == " " and w[1:2] != "\n" and is_plain(w[1:]) else w for w in BREAK.split(" " + text)]

    def number(self, texts: list[str | None]) -> list[np.ndarray]:
        """Numbers of each text's words."""
        get = self.known.__getitem__
        numbers = [np.fromiter(map(get, words), np.int64, len(words)) for words in map(self.cut, texts)]
        new, self.known.new = self.known.new, []
        for plain, run in groupby(new, is_plain):
            words, step = list(run), 5000 if plain else 1
            for i in range(0, len(words), step):
                self.learn(words[i : i + step])
        return numbers

    def learn(self, words: list[str]) -> None:
        """Align words that have just been numbered, in that order."""
        texts = [w if w[0] in " \n" else " " + w for w in words]
        found = self.pair.encode(texts)
        if found is None and len(words) > 1:
            self.learn(words[: len(words) // 2])
            self.learn(words[len(words) // 2 :])
            return
        first, sums = len(self.groups), np.zeros((len(words), 6), np.int64)
        self.chars += sum(map(len, words))
        if found is None:
            self.lost.add(first)
            self.groups.append("")
            self.ends, self.sums = put(self.ends, first, np.array([self.n_links])), put(self.sums, first, sums)
            return
        a_ids, a_ends, b_ids, b_ends = found
        groups, links, link_ends = align(*found)
        ends = np.cumsum([len(t.encode()) for t in texts])
        group_ends = np.searchsorted(np.array(a_ends)[[i - 1 for _, i, _, _ in groups]], ends, "right")
        a_texts, b_texts = list(map(str, a_ids)), list(map(str, b_ids))
        parts = [f"{','.join(a_texts[a:i])}|{','.join(b_texts[b:j])}" for a, i, b, j in groups]
        self.groups += [";".join(parts[a:b]) for a, b in pairwise([0, *group_ends.tolist()])]
        tops = [np.searchsorted(a_ends, ends, "right"), np.searchsorted(b_ends, ends, "right"), group_ends]
        tops.append(np.array(link_ends)[group_ends - 1])
        sums[:, :4] = np.diff(np.stack(tops, 1), axis=0, prepend=0)
        links, link_ends = np.array(links, np.int64), tops[3]
        if self.counts:
            sums[:, 4:] = self.counts.sums(links, link_ends, sums[:, 3])
        self.sums, self.ends = put(self.sums, first, sums), put(self.ends, first, self.n_links + link_ends)
        self.links = put(self.links, self.n_links, links)
        self.n_links += len(links)

    def links_of(self, words: np.ndarray) -> np.ndarray:
        """The links of the given words, word by word."""
        sizes = self.sums[words, 3]
        return self.links[runs(self.ends[words] - sizes, sizes)]

    def is_lost(self, words: np.ndarray) -> bool:
        return bool(self.lost) and not self.lost.isdisjoint(words.tolist())


@lru_cache(1)
def load_aligner(byte_path: str, piece_path: str) -> Aligner:
    """One for each worker process, so that later tasks find the words of earlier ones."""
    return Aligner(Pair(byte_path, piece_path))


def _text_slices(batches: Iterator[pa.RecordBatch], size: int = 200) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(i, size) for i in range(0, batch.num_rows, size))


def count_links(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """How many links of all texts hold each pair of ids: (``pair``, ``links``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, seen = load_aligner(byte_path, piece_path), np.zeros(0, np.int64)

        def found() -> pa.RecordBatch:
            words = np.nonzero(seen)[0]
            pairs, at = np.unique(aligner.links_of(words), return_inverse=True)
            links = np.bincount(at, np.repeat(seen[words], aligner.sums[words, 3]), len(pairs))
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(links.astype(np.int64))], ["pair", "links"])

        for batch in _text_slices(batches):
            if aligner.chars > HELD_CHARS:
                yield found()
                aligner.clear()
                seen = seen[:0]
            words = [w for w in aligner.number(batch.column(0).to_pylist()) if not aligner.is_lost(w)]
            more = np.bincount(np.concatenate([*words, seen[:0]]), minlength=len(aligner.known))
            more[: len(seen)] += seen
            seen = more
        yield found()

    pairs = docs.select("text").mapInArrow(run, "pair bigint, links bigint")
    return pairs.groupBy("pair").agg(F.sum("links").alias("links"))


def _frequent(pairs: DataFrame, held_pairs: int) -> DataFrame:
    """The pairs with the most links, about as many as ``held_pairs`` at most."""
    sizes = pairs.groupBy(F.floor(F.log2("links")).alias("power")).count().orderBy(F.desc("power")).collect()  # at most 63 rows
    least, total = 64, 0
    for power, size in sizes:
        total += size
        if total > held_pairs:
            break
        least = power
    return pairs.where(F.floor(F.log2("links")) >= least)


def align_texts(
    docs: DataFrame, byte_path: str, piece_path: str, work: WorkFolder, key: str = "doc_id", held_pairs: int = 4_000_000
) -> DataFrame:
    """Align every whole ``text`` and give ``key``, the counts and ``groups``.

    ``groups`` lists the ids, such as ``a1,a2|b1;a3|b2,b3``. ``n_a`` and ``n_b`` count tokens, ``n_links`` links,
    ``count_sum`` adds up how often the corpus links each link's pair of ids, and ``n_best`` counts the links whose
    pair is the most frequent of its B id. A text that is NULL, empty or not given back by both tokenizers has no
    tokens. Repeated rows are aligned each; other columns are ignored.

    Each task holds the ``held_pairs`` most frequent pairs. The links of all others are counted by a join.
    """
    pairs = work.stage(count_links(docs, byte_path, piece_path))
    highest = pairs.groupBy((F.col("pair") % PAIR).alias("b")).agg(F.max("links").alias("most"))
    pairs = pairs.join(highest, F.col("pair") % PAIR == F.col("b")).select("pair", "links", (F.col("links") == F.col("most")).alias("best"))
    pairs = work.stage(pairs)
    frequent = _frequent(pairs, held_pairs)
    held = frequent.toArrow().sort_by("pair")
    complete = held.num_rows == pairs.count()
    counts = docs.sparkSession.sparkContext.broadcast(PairCounts(*(held[c].to_numpy() for c in ("pair", "links", "best"))))
    name = uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(byte_path, piece_path)
        aligner.count_with(counts.value, name)
        for batch in _text_slices(batches):
            if aligner.chars > HELD_CHARS:
                aligner.clear()
            words = [w[:0] if aligner.is_lost(w) else w for w in aligner.number(batch.column(1).to_pylist())]
            sums = np.array([aligner.sums[w].sum(0) for w in words])
            groups = pa.array([";".join(map(aligner.groups.__getitem__, w.tolist())) for w in words])
            rest = [None] * len(words)
            if not complete:
                links = [aligner.links_of(w) for w in words]
                rest = [x[~counts.value.held(x)[1]] for x in links]
            columns = [batch.column(0), *map(pa.array, sums.T), groups, pa.array(rest, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, [key, *COUNTS, "groups", "rest"])

    kind = docs.schema[key].dataType.simpleString()
    kinds = ", ".join(f"{c} bigint" for c in COUNTS)
    found = docs.select(key, "text").mapInArrow(run, f"`{key}` {kind}, {kinds}, groups string, rest array<bigint>")
    if complete:
        return found.drop("rest")
    found = work.stage(found.withColumn("row", F.monotonically_increasing_id()))
    rare = found.select("row", F.explode("rest").alias("pair")).join(pairs, "pair")
    rare = rare.groupBy("row").agg(F.sum("links").alias("links"), F.count_if("best").alias("best"))
    found = found.join(rare, "row", "left").withColumn("count_sum", F.col("count_sum") + F.coalesce("links", F.lit(0)))
    return found.withColumn("n_best", F.col("n_best") + F.coalesce("best", F.lit(0))).select(key, *COUNTS, "groups")
