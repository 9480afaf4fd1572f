"""Jobs of the song-play star schema over the raw ``song_files`` and ``listen_events`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandstand.operators.keys import serial_key
from bandstand.operators.merges import first_per_key
from bandstand.operators.sinks import conform_to_table, tables_reset, write_parquet
from bandstand.pipelines.batches import date_in_name, merge_batches
from bandstand.pipelines.keyed_store import KeyedStore
from bandstand.plans import listening, star
from bandstand.schemas import TIME_COLUMNS
from bandstand.session import work_dir
from bandstand.sources.tables import read_table


def _songs(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "song_files")


def _events(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "listen_events")


def songs_first_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song dimension of the merging load: first record per song id, line 1 of each file."""
    return star.songs_first_per_id(_songs(spark, tables_dir))


def artists_first_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist dimension of the merging load: first record per artist id, line 1 of each file."""
    return star.artists_first_per_id(_songs(spark, tables_dir))


def songs_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song dimension of the lake export: distinct catalog rows."""
    return star.songs_distinct(_songs(spark, tables_dir))


def songs_whole_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song dimension of the scheduled refresh: distinct rows, whole-second durations."""
    return star.songs_whole_seconds(_songs(spark, tables_dir))


def artists_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist dimension of the scheduled refresh: distinct rows, whole-degree coordinates."""
    return star.artists_distinct(_songs(spark, tables_dir))


def users_last_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User dimension of the merging load: first names, latest level."""
    return star.users_last_level(_events(spark, tables_dir))


def users_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User dimension as distinct play attributes."""
    return star.users_distinct(_events(spark, tables_dir))


def time_of_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar of distinct play instants (ms, Monday = 0)."""
    return star.time_of_plays(_events(spark, tables_dir))


def time_of_all_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar of distinct whole-second instants of all events (Sunday = 0)."""
    return star.time_of_all_events(_events(spark, tables_dir))


def songplays_first_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song-play fact with a dense serial key and at most one catalog match per play."""
    return star.songplays_first_match(_events(spark, tables_dir), _songs(spark, tables_dir))


def songplays_hashed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song-play fact of the scheduled refresh, keyed by an MD5 of session and second."""
    return star.songplays_hashed_keys(_events(spark, tables_dir), _songs(spark, tables_dir))


def time_per_fact_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar rows of the scheduled refresh, one per fact row."""
    return star.time_per_fact_row(songplays_hashed_keys(spark, tables_dir))


def user_plays(spark: SparkSession, tables_dir: str, user: int = 5) -> DataFrame:
    """One user's plays with the user's dimension row."""
    events, songs = _events(spark, tables_dir), _songs(spark, tables_dir)
    return star.user_plays(star.songplays_first_match(events, songs, user=user), star.users_last_level(events), user)


def plays_by_weekday(spark: SparkSession, tables_dir: str, below_user: int = 20) -> DataFrame:
    """Plays of users below an id threshold per weekday (Monday = 0), in weekday order.

    The count does not use the play key, so the fact is built without numbering it.
    """
    events, songs = _events(spark, tables_dir), _songs(spark, tables_dir)
    fact = star.songplays_first_match(events, songs, with_ids=False)
    return star.plays_by_weekday(fact, star.time_of_plays(events), below_user)


def top_played_songs(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The twenty most played songs of the merging load's fact, with title and artist name."""
    events, songs = _events(spark, tables_dir), _songs(spark, tables_dir)
    song_dim, artist_dim = star.songs_first_per_id(songs), star.artists_first_per_id(songs)
    fact = star.songplays_first_match(events, songs, songs=song_dim, artists=artist_dim, with_ids=False)
    return star.top_played_songs(fact, song_dim, artist_dim, k)


def daily_listening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays, distinct listeners and paid share per UTC day of the event log."""
    return star.daily_listening(_events(spark, tables_dir))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays, first and last play and seconds listened per listening session."""
    return star.session_summary(_events(spark, tables_dir))


def matched_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays that found both a song and an artist."""
    return star.matched_plays(songplays_first_match(spark, tables_dir))


# ---------------------------------------------------------------- batch merges and keys

def users_daily_merge(spark: SparkSession, tables_dir: str, stored_at: str | None = None) -> DataFrame:
    """Merge each day's plays into the stored user table in date order: new users inserted from their
    first play of the day, existing users take only the level of their last play.

    The table at ``stored_at`` is continued; by default a new one is started."""
    p = star.plays(_events(spark, tables_dir)).withColumn("user_id", star.user_id()).where(F.col("user_id").isNotNull())
    order = F.struct(*[F.col(c) for c in star.ARRIVAL_ORDER])
    # One row per (day, user): the first play's names and the last play's level.
    reduced = (
        p.withColumn("_batch", date_in_name())
        .groupBy("_batch", "user_id")
        .agg(
            F.min_by(F.struct(F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender"), order).alias("_f"),
            F.max_by(F.col("level"), order).alias("level"),
        )
        .select("_batch", "user_id", "_f.first_name", "_f.last_name", "_f.gender", "level")
    )
    columns = "user_id int, first_name string, last_name string, gender string, level string"
    users = KeyedStore(spark, stored_at or work_dir(spark, "users"), columns, ["user_id"])
    return merge_batches(users, reduced, "_batch", update=["level"])


def songs_insert_if_absent(spark: SparkSession, tables_dir: str, stored_at: str | None = None) -> DataFrame:
    """Merge sixteen batches of song files (by the character after 'song_data/', 0-9 then A-F)
    into the stored song table, inserting only song ids not already present.

    The table at ``stored_at`` is continued; by default a new one is started."""
    recs = star.first_song_records(_songs(spark, tables_dir)).select(*star.SONG_COLUMNS, *star.CATALOG_ORDER)
    recs = recs.withColumn("year", F.col("year").cast("int")).withColumn(
        "_batch", F.substring(F.substring_index(F.col("file_name"), "song_data/", -1), 1, 1)
    )
    reduced = first_per_key(recs, ["_batch", "song_id"], star.CATALOG_ORDER, star.SONG_COLUMNS[1:])
    columns = "song_id string, title string, artist_id string, year int, duration double"
    songs = KeyedStore(spark, stored_at or work_dir(spark, "songs"), columns, ["song_id"])
    return merge_batches(songs, reduced, "_batch")  # text order of the labels is the batch order: 0-9, then A-F


def play_serial_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense play numbers over (load date, arrival order), continuing across daily loads,
    computed with range partitions and per-partition offsets rather than one ordered task."""
    p = star.plays(_events(spark, tables_dir)).select(*star.ARRIVAL_ORDER).withColumn("_load", date_in_name())
    keyed = serial_key(p, ["_load", *star.ARRIVAL_ORDER], "songplay_id")
    return keyed.select("file_name", "line_no", "songplay_id")


def time_lake(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Calendar of distinct whole-second play instants (Sunday = 1), overwritten as a Parquet
    dataset split by year and month; returns the rows written."""
    out = output or work_dir(spark, "time")
    write_parquet(star.time_lake(_events(spark, tables_dir)), out, partition_by=["year", "month"])
    return spark.read.parquet(out).select(*TIME_COLUMNS)


def songs_conform_check(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Insert the refresh song rows into a typed table (VARCHAR(256) text, NOT NULL id) that
    refuses NULL ids and text over 256 characters; refused rows are written aside with the
    rule they break. Returns the rows the table accepted."""
    out = (output or work_dir(spark, "songs")).rstrip("/")
    db = "conform_" + out.rsplit("-", 1)[-1].replace("/", "_")
    tables_reset(spark, db, out, {"songs": SONGS_TYPED_DDL})
    rows = star.songs_whole_seconds(_songs(spark, tables_dir)).checkpoint(eager=True)
    accepted, refused = conform_to_table(
        rows, not_null=["song_id"], max_chars={"song_id": 256, "title": 256, "artist_id": 256}
    )
    write_parquet(refused, f"{out}/songs_refused")
    accepted.write.insertInto(f"`{db}`.`songs`", overwrite=True)
    return spark.table(f"`{db}`.`songs`")


# The typed song table of the scheduled refresh.
SONGS_TYPED_DDL = (
    "song_id varchar(256) NOT NULL, title varchar(256), artist_id varchar(256), year int, duration decimal(18,0)"
)


def event_log_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged event once, with its first place, number of deliveries and lateness in days."""
    return listening.event_log_once(_events(spark, tables_dir))


def user_level_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every period that a user spent on one subscription level."""
    return listening.user_level_history(_events(spark, tables_dir))


def weekly_artist_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artists ranked by listeners per calendar week, with the week before."""
    return listening.weekly_artist_chart(_events(spark, tables_dir))


def catalog_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Played songs that the catalog does not match, with the reason and the plays lost."""
    return listening.catalog_gap_report(_events(spark, tables_dir), _songs(spark, tables_dir))


def song_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays, thumbs and playlist additions per song, credited to the last play before them."""
    return listening.song_feedback(_events(spark, tables_dir))


def listener_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listeners of each starting week who return in each later week."""
    return listening.listener_retention(_events(spark, tables_dir))
