"""Document lengths of flat token files that have no index.

A flat file is a run of token ids in which one identifier ends each document. Files are cut into blocks
that are searched apart, all ids of a block at once. A document may begin blocks before the one that holds
its end, so a prefix scan over one row for each block carries the last end seen forward.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def document_lengths(spark: SparkSession, path: str, end_id: int, dtype: str = "<u2", block_bytes: int = 8 << 20) -> DataFrame:
    """Give ``file``, ``start`` and ``n_tokens`` (without the end) of every document in the files under ``path``.

    ``start`` is the place of a document's first id in its file. Ids after the last end are a document
    without one. Two ends in a row enclose an empty document; an empty file has none. ``path`` is on
    any file system that both Spark and Arrow read.
    """
    width = np.dtype(dtype).itemsize
    step = max(1, block_bytes // width) * width
    files = spark.read.format("binaryFile").load(path).select("path", "length").where(f"length >= {width}")
    blocks = files.select("path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(step))).alias("offset"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, length, offset in zip(*(c.to_pylist() for c in batch.columns)):
                uri = file.replace("file:/", "file:///", 1) if file.startswith("file:/") and not file.startswith("file://") else file
                system, name = FileSystem.from_uri(uri)
                with system.open_input_file(name) as source:
                    size = min(step, length - offset) // width * width
                    ids = np.frombuffer(source.read_at(size, offset), dtype)
                ends = np.flatnonzero(ids == end_id) + offset // width
                if offset + step >= length and ids[-1] != end_id:
                    ends = np.append(ends, length // width)
                columns = [pa.array([file]), pa.array([offset]), pa.array([ends], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["file", "offset", "ends"])

    found = blocks.repartition("path", "offset").mapInArrow(search, "file string, offset bigint, ends array<bigint>")
    before = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1))
    starts = F.transform(F.concat(F.array("carried"), F.slice("ends", F.lit(1), F.size("ends") - 1)), lambda end: end + 1)
    found = found.withColumn("carried", carried).where("size(ends) > 0")
    each = found.select("file", F.explode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))).alias("x"))
    return each.select("file", "x.start", (F.col("x.end") - F.col("x.start")).alias("n_tokens"))
