"""Staging loads: raw files read with declared schemas into replaced staging tables."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bandstand.functions.casts import WHOLE
from bandstand.operators.sinks import write_parquet
from bandstand.schemas import LOG_RECORD, SONG_RECORD, STAGED_EVENT_COLUMNS
from bandstand.session import WorkFolder
from bandstand.sources.files import list_files, read_json_by_name, read_json_by_paths, read_json_lines

log = logging.getLogger("bandstand")

SONG_STAGE_COLUMNS = [
    ("num_songs", "int"), ("artist_id", "string"), ("artist_latitude", "double"),
    ("artist_longitude", "double"), ("artist_location", "string"), ("artist_name", "string"),
    ("song_id", "string"), ("title", "string"), ("duration", "double"), ("year", "int"),
]


@dataclass
class StageReport:
    """What a staging load read and wrote; the event load also counts its records and those it set aside."""

    files_read: int
    staged_path: str
    rejects_path: str | None = None
    records: int | None = None
    rejected: int | None = None


def song_records(spark: SparkSession, song_root: str) -> DataFrame:
    """Every record of every song file (file_name, line_no and the catalog fields)."""
    return read_json_lines(spark, song_root, SONG_RECORD).drop("_line")


def typed_song_stage(records: DataFrame) -> DataFrame:
    return records.select(*[F.col(c).cast(t).alias(c) for c, t in SONG_STAGE_COLUMNS])


def stage_song_catalog(spark: SparkSession, song_root: str, staging_path: str) -> tuple[DataFrame, StageReport]:
    """Replace the song staging table with every record of every song file."""
    records = song_records(spark, song_root)
    files = list_files(spark, song_root, "*.json").count()
    log.info("song catalog: %d files read from %s", files, song_root)
    write_parquet(typed_song_stage(records), staging_path)
    return spark.read.parquet(staging_path), StageReport(files, staging_path)


def _user_id_text_ok(c):
    return (c == F.lit("")) | (c.rlike(WHOLE) & c.try_cast("int").isNotNull())


def typed_events(raw: DataFrame) -> DataFrame:
    """Log records typed for staging: userId '' gives NULL; other fields to their types."""
    cols = []
    for name, typ in STAGED_EVENT_COLUMNS:
        c = F.col(name)
        if name == "userId":
            c = F.when(c != F.lit(""), c.try_cast("int"))
        else:
            c = c.try_cast(typ) if typ != "string" else c
        cols.append(c.alias(name))
    return raw.select(*cols)


def _accepted() -> Column:
    return F.coalesce(_user_id_text_ok(F.col("userId")), F.lit(False))


def split_event_rejects(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted raw rows, rejects) where a reject's userId is neither '' nor an int."""
    rejects = raw.where(~_accepted()).select(
        "file_name", "line_no", F.lit("userId").alias("field"),
        F.coalesce(F.col("userId"), F.col("_line")).alias("value"),
    )
    return raw.where(_accepted()), rejects


def stage_event_log(
    spark: SparkSession, log_root: str, staging_path: str, rejects_path: str, glob: str = "*.json", base: str | None = None
) -> tuple[DataFrame, StageReport]:
    """Replace the event staging table with the typed records; write rejected records aside.

    Each record is parsed once. The pass that parses it also counts records and rejects.
    """
    seen = Observation("event log")
    with WorkFolder(spark, "event-log") as work:
        parsed = read_json_lines(spark, log_root, LOG_RECORD, glob=glob, base=base)
        counts = F.count(F.lit(1)).alias("records"), F.count_if(~_accepted()).alias("rejected")
        raw = work.stage(parsed.observe(seen, *counts))
        files = raw.select("file_name").distinct().count()
        accepted, rejects = split_event_rejects(raw)
        write_parquet(rejects, rejects_path)
        write_parquet(typed_events(accepted), staging_path)
    report = StageReport(files, staging_path, rejects_path, seen.get["records"], seen.get["rejected"])
    log.info("event log: %d files read from %s, %d of %d records set aside", files, log_root, report.rejected, report.records)
    return spark.read.parquet(staging_path), report


# The dated source path of the log tree: one folder per month, and files that have the day in their name.
DAILY_LOG_TEMPLATE = "log_data/{year:04d}/{month:02d}/*{date}*.json"


def daily_source_path(log_root: str, run_date: dt.date | str, template: str = DAILY_LOG_TEMPLATE) -> str:
    """The source path of one run date, filled into the template."""
    d = dt.date.fromisoformat(run_date) if isinstance(run_date, str) else run_date
    return f"{log_root.rstrip('/')}/" + template.format(year=d.year, month=d.month, day=d.day, date=d.isoformat())


def stage_daily_log(
    spark: SparkSession, log_root: str, run_date, staging_path: str, rejects_path: str
) -> tuple[DataFrame, StageReport]:
    """Stage only the files of one run date (late events inside them included)."""
    path = daily_source_path(log_root, run_date)
    return stage_event_log(spark, path, staging_path, rejects_path, glob="", base=log_root)


# Columns of the bulk-loaded event table; the nth path of a load fills the nth of them.
BULK_EVENT_COLUMNS = [
    ("artist", "string"), ("auth", "string"), ("firstname", "string"), ("gender", "string"),
    ("iteminsession", "int"), ("lastname", "string"), ("length", "decimal(18,0)"), ("level", "string"),
    ("location", "string"), ("method", "string"), ("page", "string"), ("registration", "decimal(18,0)"),
    ("sessionid", "int"), ("song", "string"), ("status", "int"), ("ts", "bigint"),
    ("useragent", "string"), ("userid", "int"),
]
MAX_TEXT = 256  # characters a text column holds
WHOLE_NUMBER = r"\A[+-]?[0-9]+(\.0*)?\z"
NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def bulk_load(
    spark: SparkSession, song_root: str, log_root: str, paths: list[str], staging: str
) -> DataFrame:
    """Replace ``staging_events`` and ``staging_songs`` under ``staging``; returns the staged events.

    ``paths`` lists one JSONPath for each event column. Songs load by key name. An event record is
    refused if it is not JSON, if a text is too long or if a number is unreadable or out of range;
    ``refused_events`` tells file, line, column and value. An empty userid gives NULL, and decimals are
    rounded half away from zero.
    """
    s = staging.rstrip("/")
    write_parquet(read_json_by_name(spark, song_root, SONG_STAGE_COLUMNS).drop("file_name", "line_no"), f"{s}/staging_songs")

    texts = [(c, "string") for c, _ in BULK_EVENT_COLUMNS]
    typed, faults = [], [F.when(~F.col("_readable"), F.struct(F.lit("").alias("column"), F.lit(None).cast("string").alias("value")))]
    for name, kind in BULK_EVENT_COLUMNS:
        text = F.col(name)
        if kind == "string":
            value, bad = text, F.char_length(text) > MAX_TEXT
        else:
            if name == "userid":
                text = F.nullif(text, F.lit(""))
            value = text.try_cast(kind)
            bad = text.isNotNull() & (value.isNull() | ~text.rlike(NUMBER if kind.startswith("decimal") else WHOLE_NUMBER))
        typed.append(value.alias(name))
        faults.append(F.when(bad, F.struct(F.lit(name).alias("column"), text.alias("value"))))
    with WorkFolder(spark, "bulk-load") as work:
        raw = read_json_by_paths(spark, log_root, texts, paths, readable="_readable")
        checked = work.stage(raw.select("file_name", "line_no", *typed, F.array_compact(F.array(*faults)).alias("_faults")))
        refused = checked.select("file_name", "line_no", F.explode("_faults").alias("f")).select("file_name", "line_no", "f.*")
        write_parquet(refused, f"{s}/refused_events")
        write_parquet(checked.where(F.size("_faults") == 0).drop("file_name", "line_no", "_faults"), f"{s}/staging_events")
    return spark.read.parquet(f"{s}/staging_events")
