"""The four star loads.

* ``star_upsert_load``   - songs before logs; songs, artists and time insert unseen keys only,
  users insert new ids and update only the level of existing ones, songplays append with ids
  continuing from the table's largest id.
* ``star_staged_load``   - raw files appended to staging tables, then all five tables appended
  from the staging tables (a second run appends everything again).
* ``star_lake_export``   - five Parquet datasets overwritten, some split into folders.
* ``star_checked_refresh`` - staging replaced, fact appended, dimensions emptied and reloaded,
  then null-key checks that fail the run.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bandstand.operators import quality
from bandstand.operators.sinks import tables_reset, write_parquet, write_small_folders
from bandstand.pipelines.keyed_store import BUCKET, KeyedStore
from bandstand.pipelines.staging import typed_events, typed_song_stage
from bandstand.pipelines.storage import append_table, read_or_empty
from bandstand.plans import star
from bandstand.schemas import LOG_RECORD, SONG_RECORD, STAGED_EVENT_COLUMNS
from bandstand.session import WorkFolder
from bandstand.sources.files import read_json_tree, stage_json_lines

log = logging.getLogger("bandstand")

STAR_TABLES = ("songplays", "users", "songs", "artists", "time")


@dataclass
class LoadReport:
    """Files read by a load."""

    song_files: int
    log_files: int


# ---------------------------------------------------------------- merging load

def star_upsert_load(
    spark: SparkSession, song_root: str, log_root: str, warehouse: str
) -> tuple[DataFrame, LoadReport]:
    """Merge song files, then log files, into the five tables under ``warehouse``.

    A merge rewrites only the parts of a dimension that hold keys of the batch.

    Returns the songplays table after the load and a report of the files read.
    """
    w = warehouse.rstrip("/")
    # Each input is parsed once and staged as Parquet in the checkpoint folder: the records
    # feed several tables, later reads prune columns, and a lost executor costs a re-read of
    # staged blocks rather than a re-parse of the raw files.
    with WorkFolder(spark, "merge-input") as work:
        records = stage_json_lines(spark, song_root, SONG_RECORD, work.stage)
        events = stage_json_lines(spark, log_root, LOG_RECORD, work.stage)
        return _merge_into_star(spark, records, events, w)


def _merge_into_star(spark: SparkSession, records: DataFrame, events: DataFrame, w: str) -> tuple[DataFrame, LoadReport]:
    n_song_files = records.select("file_name").distinct().count()
    n_log_files = events.select("file_name").distinct().count()
    log.info("merging load: %d song files, %d log files", n_song_files, n_log_files)

    # Songs and artists first: line 1 of each file, first by (file_name, line_no).
    first = star.first_song_records(records)
    song_rows = first.select(*star.SONG_COLUMNS, *star.CATALOG_ORDER).withColumn("year", F.col("year").cast("int"))
    artist_rows = first.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
        *star.CATALOG_ORDER,
    )
    songs = KeyedStore(spark, f"{w}/songs", song_rows.select(*star.SONG_COLUMNS).schema, ["song_id"])
    songs.merge(song_rows, order=star.CATALOG_ORDER)
    artists = KeyedStore(spark, f"{w}/artists", artist_rows.select(*star.ARTIST_COLUMNS).schema, ["artist_id"])
    artists.merge(artist_rows, order=star.CATALOG_ORDER)

    # Then the log.
    plays = star.plays(events)
    user_rows = (
        plays.withColumn("user_id", star.user_id())
        .where(F.col("user_id").isNotNull())
        .select("user_id", F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
                "gender", "level", *star.ARRIVAL_ORDER)
    )
    users = KeyedStore(spark, f"{w}/users", user_rows.select(*star.USER_COLUMNS).schema, ["user_id"])
    users.merge(user_rows, update=["level"], order=star.ARRIVAL_ORDER)
    time_rows = star.time_of_plays(events)
    KeyedStore(spark, f"{w}/time", time_rows.schema, ["start_time"]).merge(time_rows)

    existing = read_or_empty(spark, f"{w}/songplays", _fact_schema())
    next_id = existing.agg(F.coalesce(F.max("songplay_id"), F.lit(0)).alias("_next")).first()["_next"] + 1
    fact = star.songplays_first_match(events, None, songs=songs.read(), artists=artists.read(), start=next_id)
    append_table(fact, f"{w}/songplays")
    return spark.read.parquet(f"{w}/songplays"), LoadReport(n_song_files, n_log_files)


def _fact_schema() -> StructType:
    return StructType.fromDDL(
        "songplay_id bigint, start_time timestamp_ntz, user_id int, level string, song_id string, "
        "artist_id string, session_id bigint, location string, user_agent string"
    )


def star_tables(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    w = warehouse.rstrip("/")
    return {t: spark.read.parquet(f"{w}/{t}").drop(BUCKET) for t in STAR_TABLES}


def tables_not_empty(spark: SparkSession, warehouse: str) -> DataFrame:
    """Row count per star table; raises DataQualityError when any is empty."""
    return quality.raise_on_failure(quality.row_counts(star_tables(spark, warehouse)))


def star_upsert_rerun(spark: SparkSession, song_root: str, log_root: str, warehouse: str) -> DataFrame:
    """Run the merging load twice into the same tables; the dimensions must not change.

    Returns the songplays table after the second run (every play twice, ids k and n + k).
    """
    star_upsert_load(spark, song_root, log_root, warehouse)
    w = warehouse.rstrip("/")
    with WorkFolder(spark, "before-rerun") as work:
        before = {t: work.stage(spark.read.parquet(f"{w}/{t}")) for t in STAR_TABLES if t != "songplays"}
        fact, _ = star_upsert_load(spark, song_root, log_root, warehouse)
        for t, old in before.items():
            if not same_rows(old, spark.read.parquet(f"{w}/{t}")):
                raise quality.DataQualityError(f"table {t} changed on a rerun with the same inputs")
    return fact


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same rows equally often; both directions are compared in one aggregation."""
    both = a.withColumn("_n", F.lit(1)).unionByName(b.withColumn("_n", F.lit(-1)))
    return both.groupBy(*a.columns).agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0).isEmpty()


# ---------------------------------------------------------------- staged load

STAGED_EVENTS_DDL = ", ".join(f"{c} {t}" for c, t in STAGED_EVENT_COLUMNS)


def star_staged_load(spark: SparkSession, song_root: str, log_root: str, db: str) -> DataFrame:
    """Append raw files to staging, then append all five tables from the staging tables.

    Returns the song-play rows appended by this run. Ids are distinct across runs: each run's
    unique ids start above the table's largest id.
    """
    d = db.rstrip("/")
    events_raw = read_json_tree(spark, log_root, LOG_RECORD)
    append_table(typed_events(events_raw), f"{d}/staging_events")
    append_table(typed_song_stage(read_json_tree(spark, song_root, SONG_RECORD)), f"{d}/staging_songs")

    ev = spark.read.parquet(f"{d}/staging_events").withColumn("userId", F.col("userId").cast("string"))
    cat = spark.read.parquet(f"{d}/staging_songs")
    existing = read_or_empty(spark, f"{d}/songplays", _fact_schema())
    base = existing.agg(F.coalesce(F.max("songplay_id") + 1, F.lit(0)).alias("_b")).first()["_b"]
    fact = star.songplays_staged(ev, cat).withColumn("songplay_id", F.col("songplay_id") + F.lit(base))
    append_table(fact, f"{d}/songplays")
    append_table(star.users_distinct(ev), f"{d}/users")
    append_table(star.songs_rows(cat), f"{d}/songs")
    append_table(star.artists_rows(cat), f"{d}/artists")
    append_table(star.time_of_all_events(ev), f"{d}/time")
    return spark.read.parquet(f"{d}/songplays").where(F.col("songplay_id") >= base)


# ---------------------------------------------------------------- lake export

def star_lake_export(spark: SparkSession, song_root: str, log_root: str, output: str) -> DataFrame:
    """Overwrite five Parquet datasets from the raw JSON; returns the song-play rows written.

    songs are split by (year, artist_id), time and songplays by (year, month).
    """
    o = output.rstrip("/")
    # Both inputs are parsed once, with their declared schemas, and staged as Parquet: the
    # catalog feeds three datasets and the log two.
    with WorkFolder(spark, "lake-input") as work:
        catalog = work.stage(read_json_tree(spark, song_root, SONG_RECORD))
        events = work.stage(read_json_tree(spark, log_root, LOG_RECORD))
        write_small_folders(star.songs_distinct(catalog), f"{o}/songs", ["year", "artist_id"])
        write_parquet(star.artists_rows(catalog), f"{o}/artists")
        write_parquet(star.users_distinct(events, with_id=False), f"{o}/users")
        write_parquet(star.time_lake(events), f"{o}/time", partition_by=["year", "month"])
        # Ids are fixed before the shuffle of the partitioned write, so a redone task cannot repeat one.
        fact = work.stage(star.songplays_lake(events, catalog))
        write_parquet(fact, f"{o}/songplays", partition_by=["year", "month"])
    return spark.read.parquet(f"{o}/songplays")


# ---------------------------------------------------------------- checked refresh

REFRESH_CHECKS = [
    ("user_id", "songplays"),
    ("user_id", "users"),
    ("artist_id", "artists"),
    ("start_time", "time"),
    ("song_id", "songs"),
]


def refresh_tables(spark: SparkSession, song_root: str, log_root: str, database: str, location: str) -> None:
    """Create tables if absent, replace staging, append the fact and reload the dimensions.

    Tables live in catalog database ``database`` stored at ``location``.
    """
    tables_reset(spark, database, location, REFRESH_DDL)

    def q(t: str) -> str:
        return f"`{database}`.`{t}`"

    typed_events(read_json_tree(spark, log_root, LOG_RECORD)).write.insertInto(q("staging_events"), overwrite=True)
    typed_song_stage(read_json_tree(spark, song_root, SONG_RECORD)).write.insertInto(q("staging_songs"), overwrite=True)

    ev = spark.table(q("staging_events")).withColumn("userId", F.col("userId").cast("string"))
    cat = spark.table(q("staging_songs"))
    fact = star.songplays_hashed_keys(ev, cat)
    fact.write.insertInto(q("songplays"))
    star.users_distinct(ev).write.insertInto(q("users"), overwrite=True)
    star.songs_whole_seconds(cat).write.insertInto(q("songs"), overwrite=True)
    star.artists_distinct(cat).write.insertInto(q("artists"), overwrite=True)
    star.time_per_fact_row(spark.table(q("songplays"))).write.insertInto(q("time"), overwrite=True)


def star_checked_refresh(spark: SparkSession, song_root: str, log_root: str, database: str, location: str) -> DataFrame:
    """Refresh the tables, then check their keys.

    Returns the five null-key check rows; raises DataQualityError if any check fails.
    """
    refresh_tables(spark, song_root, log_root, database, location)
    checks = quality.combine(
        quality.null_count(spark.table(f"`{database}`.`{t}`"), c, t, check=c) for c, t in REFRESH_CHECKS
    )
    return quality.raise_on_failure(checks)


REFRESH_KEYS = {"songplays": "songplay_id", "users": "user_id", "songs": "song_id", "artists": "artist_id", "time": "start_time"}


def key_checks(database: str) -> dict[tuple[str, str, str], tuple[str, int]]:
    """(check, table, column) with its SQL and expected value: repeated keys, and plays without a dimension row."""
    checks = {}
    for table, key in REFRESH_KEYS.items():
        rows = f"SELECT count(*) AS n FROM `{database}`.`{table}` GROUP BY {key}"
        checks["repeated_key", table, key] = f"SELECT coalesce(sum(n - 1), 0) FROM ({rows})", 0
        if table != "songplays":
            checks["missing_parent", "songplays", key] = (
                f"SELECT count(*) FROM `{database}`.songplays f LEFT ANTI JOIN `{database}`.`{table}` d "
                f"ON f.{key} = d.{key} WHERE f.{key} IS NOT NULL"
            ), 0
    return checks


def refresh_key_audit(
    spark: SparkSession, song_root: str, log_root: str, database: str, location: str, strict: bool = False
) -> DataFrame:
    """Refresh the tables and compare each of ``key_checks`` with its expected value.

    Repeated keys are normal in these tables, so a mismatch is only reported, unless ``strict``
    asks for a DataQualityError.
    """
    refresh_tables(spark, song_root, log_root, database, location)
    results = quality.combine(
        quality.expected_values(spark, [(check, table, sql, expected)]).select(
            "check", "table_name", F.lit(column).alias("column_name"), "observed", "expected", "passed"
        )
        for (check, table, column), (sql, expected) in key_checks(database).items()
    )
    return quality.raise_on_failure(results) if strict else results


REFRESH_DDL = {
    "staging_events": STAGED_EVENTS_DDL,
    "staging_songs": "num_songs int, artist_id string, artist_latitude double, artist_longitude double, "
    "artist_location string, artist_name string, song_id string, title string, duration double, year int",
    "songplays": "songplay_id string, start_time timestamp_ntz, user_id int, level string, "
    "song_id string, artist_id string, session_id bigint, location string, user_agent string",
    "users": "user_id int, first_name string, last_name string, gender string, level string",
    "songs": "song_id string, title string, artist_id string, year int, duration decimal(18,0)",
    "artists": "artist_id string, name string, location string, latitude decimal(18,0), longitude decimal(18,0)",
    "time": "start_time timestamp_ntz, hour int, day int, week int, month string, year int, weekday string",
}
