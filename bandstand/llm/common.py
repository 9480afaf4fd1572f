"""Small helpers the text operators share."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def words(text: str | None) -> list[bytes]:
    """Words of a text with A-Z in lower case: runs of bytes that are not ASCII white space."""
    return text.encode().lower().split() if text else []


def fold(key: str, folds: int = 5) -> Column:
    """A stable fold number in ``[0, folds)`` from the crc32 of a column's text; NULL gives -1."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(-1)).cast("int")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def number_rows(stored: DataFrame, name: str) -> DataFrame:
    """Add the place of each row in a table just read from Parquet files, in the order of the files' names.

    It does not depend on how the rows were cut into files. Rows are not moved.
    """
    rows = stored.select("*", F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    files = stored.groupBy(F.col("_metadata.file_name").alias("__file")).agg(F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("__file", F.coalesce(before, F.lit(0)).alias("__before"))  # one row for each file
    placed = rows.join(F.broadcast(files), "__file")
    return placed.select(*stored.columns, (F.col("__before") + F.col("__row")).alias(name))


def per_batch(make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]]):
    """A function for ``mapInArrow`` that applies ``make()``, built once per task, to each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            if batch.num_rows:
                yield apply(batch)

    return run


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly over all 64-bit integers, one to one."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each window of ``size`` neighbouring word hashes."""
    n = len(hashes) - size + 1
    out = np.zeros(max(0, n), np.uint64)
    for k in range(size if n > 0 else 0):
        out = mix64(out + hashes[k : k + n])
    return out


class Lookup:
    """Finds the number held for each of many 64-bit keys at once; ``missing`` where there is none."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int):
        size = 1 << (8 * len(keys)).bit_length()
        self.mask, self.missing = np.uint64(size - 1), missing
        self.keys, self.values, self.used = np.zeros(size, np.uint64), np.full(size, missing, np.int64), np.zeros(size, bool)
        for key, at, value in zip(keys.tolist(), (mix64(keys) & self.mask).tolist(), values.tolist()):
            while self.used[at]:
                at = (at + 1) % size
            self.keys[at], self.values[at], self.used[at] = key, value, True

    def find(self, keys: np.ndarray) -> np.ndarray:
        at = (mix64(keys) & self.mask).astype(np.int64)
        out, going = self.values[at], np.nonzero((self.keys[at] != keys) & self.used[at])
        while going[0].size:
            at[going] = (at[going] + 1) & int(self.mask)
            out[going] = self.values[at[going]]
            more = (self.keys[at[going]] != keys[going]) & self.used[at[going]]
            going = tuple(g[more] for g in going)
        return np.where((self.keys[at] == keys) & self.used[at], out, self.missing)


class Numbers(dict):
    """Numbers words in the order in which they are first looked up, and lists those in ``new``."""

    def __init__(self):
        self.new = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number


def put(array: np.ndarray, at: int, more: np.ndarray) -> np.ndarray:
    """Write ``more`` from row ``at`` on, into a larger array if there is no room."""
    if at + len(more) > len(array):
        array = np.concatenate([array[:at], np.zeros((at + 2 * len(more), *array.shape[1:]), array.dtype)])
    array[at : at + len(more)] = more
    return array


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of several runs of neighbours, one run after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
