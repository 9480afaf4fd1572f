"""Token ids stored as Parquet list columns, laid out for selective reads.

Documents lie in ascending id order, in row groups and pages of a set size, with a running offset beside
the ids. Page indexes let a reader fetch a range of documents, and the lengths and offsets can be read
without the ids. Ids are dictionary-encoded, or delta-encoded for vocabularies with no frequent tokens.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bandstand.llm.common import Numbers, per_batch, put, runs

HELD_CHUNKS = 900_000
BREAK = "<|endoftext|>"  # a special token of the vocabulary, used to encode many chunks in one call
WORD_END = re.compile(rb"[.,;:!?](?<=[a-z].)(?![^ \n])")  # a mark between a word and a blank


class ChunkEncoder:
    """Encodes with a vocabulary that drops white space and case, so a chunk's ids never depend on its neighbours.

    A chunk is what stands between blanks and line breaks. A mark at the end of a word is a chunk of its own if the
    vocabulary splits there anyway, so that a word is not encoded again for each mark that may follow it. Known
    chunks have numbers; ``ids`` holds their ids one after the other, from ``starts`` on and as many as ``sizes``.
    A line break stands for the end of a text.
    """

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id = Tokenizer.from_file(path), end_id
        self.mark = self.tokenizer.token_to_id(BREAK)
        if self.tokenizer.encode("A b", add_special_tokens=False).ids != self.tokenizer.encode("a\nb", add_special_tokens=False).ids:
            raise ValueError("the vocabulary must drop white space and case")
        pieces = self.tokenizer.pre_tokenizer and self.tokenizer.pre_tokenizer.pre_tokenize_str("a.b,c;d:e!f?")
        self.splits_marks = [piece for piece, _ in pieces or []] == list("a.b,c;d:e!f?")
        self.clear()

    def clear(self) -> None:
        self.known, self.n_ids = Numbers(), 1
        self.known.update({"\n": 0, "": 1})
        self.ids, self.starts, self.sizes = np.array([self.end_id], np.int32), np.array([0, 1]), np.array([1, 0])

    def ids_of(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with ``end_id`` after it, and how many each text has."""
        if len(self.known) > HELD_CHUNKS:
            self.clear()
        get, numbers = self.known.__getitem__, []
        for text in texts:
            # Special tokens match in their own case only, so a text that may hold one keeps its case.
            text = text or ""
            if "<|" not in text:
                lower = text.encode().lower()
                text = (WORD_END.sub(rb" \g<0>", lower) if self.splits_marks else lower).decode()
            chunks = text.replace("\n", " ").split(" ")
            numbers.append(np.fromiter(map(get, [*chunks, "\n"]), np.int64, len(chunks) + 1))
        new, self.known.new = self.known.new, []
        for i in range(0, len(new), 200):  # longer calls take more time for each chunk
            self.learn(new[i : i + 200])
        chunks = np.concatenate(numbers)
        sizes = self.sizes[chunks]
        ends = np.cumsum([len(n) for n in numbers])
        return self.ids[runs(self.starts[chunks], sizes)], np.add.reduceat(sizes, np.append(0, ends[:-1]))

    def learn(self, chunks: list[str]) -> None:
        """Encode chunks that have just been numbered, in that order. Those with a special token go alone."""
        plain = [c for c in chunks if "<|" not in c and "|>" not in c]
        ids = np.array(self.ids_of(BREAK.join(["", *plain])), np.int32)
        marks = np.nonzero(ids == self.mark)[0]
        found = [np.delete(ids, marks)]
        sizes = dict(zip(plain, (np.diff(np.append(marks, len(ids))) - 1).tolist()))
        starts = dict(zip(plain, (marks - np.arange(len(marks))).tolist()))
        for chunk in chunks if len(plain) < len(chunks) else []:
            if chunk not in sizes:
                starts[chunk] = sum(map(len, found))
                found.append(np.array(self.ids_of(chunk), np.int32))
                sizes[chunk] = len(found[-1])
        first = self.known[chunks[0]]
        self.starts = put(self.starts, first, self.n_ids + np.array([starts[c] for c in chunks]))
        self.sizes = put(self.sizes, first, np.array([sizes[c] for c in chunks]))
        ids = np.concatenate(found)
        self.ids = put(self.ids, self.n_ids, ids)
        self.n_ids += len(ids)


@lru_cache(1)
def load_encoder(path: str, end_id: int) -> ChunkEncoder:
    """One for each worker process, so that later tasks find the chunks of earlier ones."""
    return ChunkEncoder(path, end_id)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    key: str = "doc_id",
    delta: bool = False,
    row_group_bytes: int = 32 << 20,
    page_rows: int = 1000,
) -> None:
    """Encode every whole text and write ``key``, ``part``, ``part_start``, ``n_tokens`` and ``token_ids``.

    ``end_id`` closes each document; a NULL or empty text has only that. ``part_start`` counts the ids
    before a document in its part, and parts follow each other in the order of ``key``, NULL first. Repeated
    rows are written each; other columns are ignored.
    """
    slim = docs.select(key, "text").repartitionByRange(key).sortWithinPartitions(key)

    def make():
        encoder, part, start = load_encoder(tokenizer_path, end_id), TaskContext.get().partitionId(), 0

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            nonlocal start
            texts = batch.column(1)
            found = [encoder.encode(texts[i : i + 1000].to_pylist()) for i in range(0, len(texts), 1000)]
            ids, sizes = map(np.concatenate, zip(*found))
            ends = np.cumsum(sizes)
            lists = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids)
            out = [batch.column(0), np.full(len(sizes), part, np.int32), start + ends - sizes, sizes]
            start += int(ends[-1])
            return pa.RecordBatch.from_arrays([out[0], *map(pa.array, out[1:]), lists], [key, "part", "part_start", "n_tokens", "token_ids"])

        return apply

    kind = slim.schema[0].dataType.simpleString()
    tokens = slim.mapInArrow(per_batch(make), f"`{key}` {kind}, part int, part_start bigint, n_tokens bigint, token_ids array<int>")
    writer = tokens.write.option("parquet.block.size", row_group_bytes).option("parquet.page.row.count.limit", page_rows)
    writer = writer.option("parquet.writer.version", "PARQUET_2_0").option("parquet.enable.dictionary", str(not delta).lower())
    writer.parquet(path)


def with_starts(tokens: DataFrame) -> DataFrame:
    """Add ``start``, the ids of all documents before each one, from the lengths alone."""
    parts = tokens.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))  # one row for each file
    return tokens.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("part_start")).drop("before")


def checksums(tokens: DataFrame, key: str = "doc_id") -> DataFrame:
    """Give ``key``, ``start``, ``n_tokens`` and ``ids_crc32``, the crc32 of the ids as little-endian 32-bit integers."""
    slim = tokens.select(key, "start", "token_ids")

    def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = batch.column(2)
        ids, ends = lists.values.to_numpy().astype("<u4"), lists.offsets.to_pylist()
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())],
            [key, "start", "n_tokens", "ids_crc32"],
        )

    kind = slim.schema[0].dataType.simpleString()
    return slim.mapInArrow(per_batch(lambda: apply), f"`{key}` {kind}, start bigint, n_tokens bigint, ids_crc32 bigint")
