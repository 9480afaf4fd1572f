"""File-tree readers for JSON-lines and delimited text.

Two reading modes:

* **Numbered** (``read_json_lines``, ``read_csv_lines``): every record carries ``file_name`` (path
  relative to the root) and ``line_no`` (1-based). Record order inside a file decides which copy of a
  key comes first, so the merging loads need it. A large file is still read by many tasks: lines are
  numbered inside each block of a file, and the lines of the blocks before it are added.
* **Plain** (``read_json_tree``): Spark's JSON reader with a declared schema, for when line numbers are
  not needed; it reads the files once and keeps no copy. ``file_name`` is still attached.

Both take a declared schema: no inference job runs, and typing is explicit.

Opening a file costs far more than reading a record, so a tree of very many small files is better kept
**packed**: ``pack_lines`` stores the text of all files in a few large ones, in a folder whose name ends in
``.packed``. Every reader here takes such a folder in place of a tree and gives the same records.
"""

from __future__ import annotations

import fnmatch
from collections.abc import Callable
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _root_path(root: str) -> str:
    p = urlparse(root)
    path = p.path if p.scheme else root
    return path.rstrip("/")


def relative_name(file_path: Column, root: str) -> Column:
    """Path of a file relative to ``root`` (``_metadata.file_path`` is a URI)."""
    base = _root_path(root) + "/"
    start = F.locate(base, file_path) + F.lit(len(base))
    return file_path.substr(start, F.lit(1 << 30))


def _without_return(line: Column) -> Column:
    """A line without the carriage return that ends it in some files; few lines need the slow replacement."""
    return F.when(F.contains(line, F.lit("\r")), F.regexp_replace(line, "\r$", "")).otherwise(line)


PACKED = ".packed"
PACK_LINES = 10_000  # lines of a file that are kept in one row; a longer file takes several rows


def is_packed(root: str) -> bool:
    return root.rstrip("/").endswith(PACKED)


def pack_lines(lines: DataFrame, path: str) -> None:
    """Store the text of files as a packed tree at ``path``, whose name must end in ``.packed``.

    ``lines`` has file_name, line_no and line. A missing number becomes a blank line, and a number that
    occurs twice keeps one line.
    """
    if not is_packed(path):
        raise ValueError(f"the name of a packed tree ends in {PACKED}: {path}")
    first = F.floor((F.col("line_no") - 1) / PACK_LINES) * PACK_LINES + 1
    rows = F.array_sort(F.collect_set(F.struct("line_no", "line")))
    parts = lines.groupBy("file_name", first.cast("bigint").alias("first_line")).agg(rows.alias("_rows"))

    def with_breaks(row: Column, i: Column) -> Column:
        before = F.coalesce(F.get("_rows", i - 1)["line_no"], F.col("first_line"))
        breaks = (row["line_no"] - before).cast("int")
        return F.when((i > 0) & (breaks == 0), F.lit("")).otherwise(F.concat(F.repeat(F.lit("\n"), breaks), row["line"]))

    text = F.array_join(F.transform("_rows", with_breaks), "")
    parts.select("file_name", "first_line", text.alias("text")).write.parquet(path)


def _packed_files(spark: SparkSession, root: str, glob: str) -> DataFrame:
    parts = spark.read.schema("file_name string, first_line bigint, text string").parquet(root)
    return parts.where(F.substring_index("file_name", "/", -1).rlike(fnmatch.translate(glob))) if glob else parts


def _packed_lines(spark: SparkSession, root: str, glob: str) -> DataFrame:
    lines = _packed_files(spark, root, glob).select(
        "file_name", "first_line", F.posexplode(F.split("text", "\n", -1)).alias("_at", "line")
    )
    return lines.select(
        "file_name", (F.col("first_line") + F.col("_at")).alias("line_no"), _without_return(F.col("line")).alias("line")
    )


MAX_BROADCAST_BLOCKS = 1_000_000


def _numbered_lines(spark: SparkSession, root: str, glob: str, base: str | None = None) -> DataFrame:
    """Lines of all files with ``file_name`` and ``line_no``.

    The lines are checkpointed with their place among the rows of their task. So the blocks, the places and the
    counts come from one and the same read, whatever happens to executors later on. A packed tree needs no
    checkpoint, since each of its rows knows the number of its first line.
    """
    if is_packed(root):
        return _packed_lines(spark, root, glob)
    return _with_numbers(_placed_lines(spark, root, glob).checkpoint(), base or root).select("file_name", "line_no", "line")


def _placed_lines(spark: SparkSession, root: str, glob: str) -> DataFrame:
    """Lines of all files with their file, block and place among the rows of their task."""
    reader = spark.read.option("lineSep", "\n")
    if glob:
        reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
    return reader.text(root).select(
        _without_return(F.col("value")).alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_at"),
    )


def _with_numbers(lines: DataFrame, base: str) -> DataFrame:
    """Stored rows of ``_placed_lines``, one for each line, with ``file_name`` and ``line_no`` in place of their places."""
    blocks = lines.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    blocks = blocks.select("_path", "_block", (before - F.col("_first") + 1).alias("_shift")).checkpoint()
    if blocks.count() <= MAX_BROADCAST_BLOCKS:
        blocks = F.broadcast(blocks)
    return lines.join(blocks, ["_path", "_block"]).select(
        relative_name(F.col("_path"), base).alias("file_name"),
        (F.col("_at") + F.col("_shift")).alias("line_no"),
        *(c for c in lines.columns if c not in ("_path", "_block", "_at")),
    )


def list_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """One row per file under ``root`` matching ``glob``: file_name (relative) and size."""
    if is_packed(root):
        return _packed_files(spark, root, glob).groupBy("file_name").agg(F.sum(F.octet_length("text")).cast("bigint").alias("size"))
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
        .select(relative_name(F.col("path"), root).alias("file_name"), F.col("length").alias("size"))
    )


def read_json_lines(
    spark: SparkSession, root: str, schema: StructType, glob: str = "*.json", base: str | None = None
) -> DataFrame:
    """Records of every JSON-lines file under ``root`` with ``file_name`` and ``line_no``.

    Blank lines give no record. A line that is not valid JSON yields a record whose fields
    are all NULL; ``_line`` keeps its text so callers can set such records aside.
    ``root`` may also be a glob of files (then pass ``glob=""``); names are relative to ``base``.
    """
    lines = _numbered_lines(spark, root, glob, base).where(F.trim(F.col("line")) != "")
    parsed = lines.select(
        "file_name", "line_no", F.col("line").alias("_line"), F.from_json("line", schema).alias("_r")
    )
    return parsed.select("file_name", "line_no", *[F.col("_r")[f.name].alias(f.name) for f in schema.fields], "_line")


def stage_json_lines(
    spark: SparkSession, root: str, schema: StructType, stage: Callable[[DataFrame], DataFrame], glob: str = "*.json"
) -> DataFrame:
    """The records of ``read_json_lines``, without ``_line``, stored by ``stage``, which returns the stored table.

    The text is read once and not kept: records are parsed and stored with their places, and numbered from those.
    """
    if is_packed(root):
        return stage(read_json_lines(spark, root, schema, glob).drop("_line"))
    parsed = _placed_lines(spark, root, glob).select(
        "_path", "_block", "_at", (F.trim(F.col("line")) != "").alias("_filled"), F.from_json("line", schema).alias("_r")
    )
    stored = stage(parsed.select("_path", "_block", "_at", "_filled", *[F.col("_r")[f.name].alias(f.name) for f in schema.fields]))
    return _with_numbers(stored, root).where("_filled").drop("_filled")


def read_json_tree(spark: SparkSession, root: str, schema: StructType, glob: str = "*.json") -> DataFrame:
    """Splittable read of every JSON-lines file under ``root``, with ``file_name``."""
    if is_packed(root):
        return read_json_lines(spark, root, schema, glob).select(*schema.fieldNames(), "file_name")
    df = (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .json(root)
    )
    return df.select(*schema.fieldNames(), relative_name(F.col("_metadata.file_path"), root).alias("file_name"))


def read_json_glob(spark: SparkSession, pattern: str, schema: StructType | None = None) -> DataFrame:
    """Read JSON lines from a fixed-depth path glob such as ``root/song_data/*/*/*/*.json``.

    Without a schema Spark infers one, which costs a pass over the files; pass the declared
    schema in production. ``file_path`` keeps each record's source file.
    """
    r = spark.read if schema is None else spark.read.schema(schema)
    return r.json(pattern).withColumn("file_path", F.col("_metadata.file_path"))


# Options of the raw delimited files: RFC-4180 quoting with doubled quotes, blanks kept.
RAW_CSV = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv_lines(
    spark: SparkSession,
    root: str,
    fields: list[str],
    sep: str = ",",
    glob: str = "*.csv",
    empty_as: str | None = "",
) -> DataFrame:
    """Records of every headed CSV file under ``root``, all fields text, with file and line.

    Line 1 of each file is the header and gives no record. Records must not span lines.
    ``empty_as`` is what an empty field becomes ('' by default, as a text-only export means;
    None keeps Spark's NULL).
    """
    schema = ", ".join(f"`{f}` string" for f in fields)
    lines = _numbered_lines(spark, root, glob).where((F.col("line_no") > 1) & (F.col("line") != ""))
    opts = dict(RAW_CSV, sep=sep)
    parsed = lines.select("file_name", "line_no", F.from_csv(F.col("line"), schema, opts).alias("_r"))
    cols = []
    for f in fields:
        c = F.col("_r")[f]
        cols.append((F.coalesce(c, F.lit(empty_as)) if empty_as is not None else c).alias(f))
    return parsed.select("file_name", "line_no", *cols)


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str) -> DataFrame:
    """Splittable read of headed delimited text with a declared all-text schema."""
    return (
        spark.read.schema(schema)
        .options(header="true", sep=sep, **RAW_CSV)
        .option("recursiveFileLookup", "true")
        .csv(path)
    )


def read_json_by_name(
    spark: SparkSession, root: str, columns: list[tuple[str, str]], glob: str = "*.json"
) -> DataFrame:
    """Bulk load matching JSON keys to column names exactly, then casting to column types.

    Every key is read as text first, so a number sent as a string (or '') does not make the
    record corrupt; the cast afterwards turns text that does not parse into NULL.
    """
    text_schema = ", ".join(f"`{c}` string" for c, _ in columns)
    lines = _numbered_lines(spark, root, glob).where(F.trim(F.col("line")) != "")
    parsed = lines.select("file_name", "line_no", F.from_json("line", text_schema).alias("_r"))
    return parsed.select(
        "file_name", "line_no", *[F.col("_r")[c].try_cast(t).alias(c) for c, t in columns]
    )


def read_json_by_paths(
    spark: SparkSession,
    root: str,
    columns: list[tuple[str, str]],
    paths: list[str],
    glob: str = "*.json",
    readable: str | None = None,
) -> DataFrame:
    """Bulk load where the nth JSONPath (for example ``$.artist`` or ``$.meta.id``) feeds the
    nth column, whatever the key names; values are cast to the column types.

    Each line is parsed once, into a variant that all columns are taken from. ``readable`` names a further
    column that tells whether the line is JSON, and not just ``null``."""
    if len(paths) != len(columns):
        raise ValueError(f"{len(paths)} JSONPaths for {len(columns)} columns")
    lines = _numbered_lines(spark, root, glob).where(F.trim(F.col("line")) != "")
    records = lines.select("file_name", "line_no", F.try_parse_json("line").alias("_record"))
    values = [F.try_variant_get("_record", p, "string").try_cast(t).alias(c) for (c, t), p in zip(columns, paths)]
    if readable:
        values.append((F.col("_record").isNotNull() & ~F.is_variant_null("_record")).alias(readable))
    return records.select("file_name", "line_no", *values)


def read_numbered_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file (or folder of files) as (line_no, line), for code-list files."""
    return _numbered_lines(spark, path, "", None).select("line_no", "line")
