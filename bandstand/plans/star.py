"""The song-play star schema: songs, artists, users, time and the songplays fact.

Four loads build the schema with different semantics; the builders below take options so one
set of functions serves all of them (the README has a table of them):

* ``upsert``  - first record per song/artist id, one row per user with the latest level,
  millisecond times with Monday = 0, a dense serial play key and at most one song match.
* ``staged``  - catalog rows not deduplicated, distinct users, the time of *all* events in whole
  seconds with Sunday = 0, unique play keys and matching on whole-second durations.
* ``lake``    - distinct songs, whole-second play times with Sunday = 1, exact matching.
* ``refresh`` - distinct rows with whole-number durations and coordinates, a hashed play key,
  whole-second matching, and a time row per fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandstand.functions import (
    calendar_parts,
    epoch_millis,
    epoch_seconds,
    play_hash_key,
    strict_int,
    whole_decimal,
)
from bandstand.operators.keys import serial_key, unique_key
from bandstand.operators.lookup import first_match_lookup, left_match_join
from bandstand.operators.merges import first_per_key
from bandstand.schemas import SONGPLAY_COLUMNS

# Total arrival order of log events: event time, then position in the session, then the
# delivering file and line (which breaks ties between repeated deliveries).
ARRIVAL_ORDER = ["ts", "sessionId", "itemInSession", "file_name", "line_no"]
# Order of song records: the file listing order, then the line in the file.
CATALOG_ORDER = ["file_name", "line_no"]


def plays(events: DataFrame) -> DataFrame:
    """Song plays: events whose page is exactly 'NextSong'. Repeated deliveries stay."""
    return events.where(F.col("page") == F.lit("NextSong"))


def user_id(events_col: str = "userId"):
    """userId text as int; '' and anything that is not a whole number give NULL."""
    return strict_int(F.col(events_col))


def start_time(precision: str):
    if precision == "millis":
        return epoch_millis(F.col("ts"))
    if precision == "seconds":
        return epoch_seconds(F.col("ts"))
    raise ValueError("precision must be 'millis' or 'seconds'")


# ---------------------------------------------------------------- songs and artists

def first_song_records(song_files: DataFrame) -> DataFrame:
    """Only the first record of each song file counts in the merging load."""
    return song_files.where(F.col("line_no") == 1)


def _song_cols(song_files: DataFrame, whole_seconds: bool = False) -> DataFrame:
    dur = whole_decimal(F.col("duration")) if whole_seconds else F.col("duration")
    order = [c for c in CATALOG_ORDER if c in song_files.columns]
    return song_files.select(
        "song_id", "title", "artist_id", F.col("year").cast("int").alias("year"), dur.alias("duration"), *order
    )


def _artist_cols(song_files: DataFrame, whole_degrees: bool = False) -> DataFrame:
    lat, lon = F.col("artist_latitude"), F.col("artist_longitude")
    if whole_degrees:
        lat, lon = whole_decimal(lat), whole_decimal(lon)
    return song_files.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        *[c for c in CATALOG_ORDER if c in song_files.columns],
    )


SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_COLUMNS = ["artist_id", "name", "location", "latitude", "longitude"]


def songs_first_per_id(song_files: DataFrame) -> DataFrame:
    """One row per song id from line 1 of each file; the smallest (file_name, line_no) wins."""
    recs = _song_cols(first_song_records(song_files))
    return first_per_key(recs, ["song_id"], CATALOG_ORDER, SONG_COLUMNS[1:]).select(*SONG_COLUMNS)


def artists_first_per_id(song_files: DataFrame) -> DataFrame:
    """One row per artist id from line 1 of each file; the first spelling seen wins."""
    recs = _artist_cols(first_song_records(song_files))
    return first_per_key(recs, ["artist_id"], CATALOG_ORDER, ARTIST_COLUMNS[1:]).select(*ARTIST_COLUMNS)


def songs_rows(song_files: DataFrame, whole_seconds: bool = False) -> DataFrame:
    """Song columns of every catalog record, not deduplicated."""
    return _song_cols(song_files, whole_seconds).select(*SONG_COLUMNS)


def artists_rows(song_files: DataFrame, whole_degrees: bool = False) -> DataFrame:
    """Artist columns of every catalog record, not deduplicated."""
    return _artist_cols(song_files, whole_degrees).select(*ARTIST_COLUMNS)


def songs_distinct(song_files: DataFrame) -> DataFrame:
    """Distinct song rows over all records (NULLs compare equal)."""
    return songs_rows(song_files).distinct()


def songs_whole_seconds(song_files: DataFrame) -> DataFrame:
    """Distinct song rows with duration as decimal(18,0), rounded half away from zero."""
    return songs_rows(song_files, whole_seconds=True).distinct()


def artists_distinct(song_files: DataFrame, whole_degrees: bool = True) -> DataFrame:
    """Distinct artist rows; coordinates as whole degrees (decimal(18,0)) by default."""
    return artists_rows(song_files, whole_degrees).distinct()


# ---------------------------------------------------------------- users

USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]


def _user_plays(events: DataFrame, with_id: bool = True) -> DataFrame:
    return (
        plays(events)
        .withColumn("user_id", user_id())
        .where(F.col("user_id").isNotNull() | F.lit(not with_id))
        .withColumnsRenamed({"firstName": "first_name", "lastName": "last_name"})
    )


def users_last_level(events: DataFrame) -> DataFrame:
    """One row per user: names and gender of the first play, level of the last (arrival order)."""
    p = _user_plays(events)
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    agg = p.groupBy("user_id").agg(
        F.min_by(F.struct("first_name", "last_name", "gender"), order).alias("_f"),
        F.max_by(F.col("level"), order).alias("level"),
    )
    return agg.select("user_id", "_f.first_name", "_f.last_name", "_f.gender", "level")


def users_distinct(events: DataFrame, with_id: bool = True) -> DataFrame:
    """Distinct (user, names, gender, level) of plays; a level change gives a second row.

    ``with_id=False`` also keeps plays without a user id.
    """
    return _user_plays(events, with_id).select(*USER_COLUMNS).distinct()


# ---------------------------------------------------------------- time

def time_table(
    events: DataFrame,
    precision: str = "millis",
    weekday: str = "monday0",
    plays_only: bool = True,
) -> DataFrame:
    """Calendar dimension: one row per distinct start time with its UTC parts."""
    src = plays(events) if plays_only else events
    t = src.select(start_time(precision).alias("start_time")).distinct()
    return t.select("start_time", *calendar_parts(F.col("start_time"), weekday))


def time_of_plays(events: DataFrame) -> DataFrame:
    """Distinct play instants in milliseconds, Monday = 0."""
    return time_table(events, "millis", "monday0", plays_only=True)


def time_of_all_events(events: DataFrame) -> DataFrame:
    """Distinct whole-second instants of all events, Sunday = 0."""
    return time_table(events, "seconds", "sunday0", plays_only=False)


def time_lake(events: DataFrame) -> DataFrame:
    """Distinct whole-second play instants, Sunday = 1."""
    return time_table(events, "seconds", "sunday1", plays_only=True)


def time_per_fact_row(songplays: DataFrame) -> DataFrame:
    """One calendar row per fact row (not deduplicated); month and weekday (Sunday = 0) as text."""
    t = F.col("start_time")
    return songplays.select(
        "start_time",
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.weekofyear(t).alias("week"),
        F.month(t).cast("string").alias("month"),
        F.year(t).alias("year"),
        (F.dayofweek(t) - 1).cast("string").alias("weekday"),
    )


# ---------------------------------------------------------------- songplays

# Event columns the fact keeps besides the session and the time.
FACT_SOURCE_COLUMNS = ["userId", "level", "location", "userAgent"]


def _fact_columns(df: DataFrame, key_col, precision: str) -> DataFrame:
    return df.select(
        key_col.alias("songplay_id"),
        start_time(precision).alias("start_time"),
        user_id().alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").cast("bigint").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def songplays_first_match(
    events: DataFrame,
    song_files: DataFrame,
    songs: DataFrame | None = None,
    artists: DataFrame | None = None,
    start: int = 1,
    with_ids: bool = True,
    user: int | None = None,
) -> DataFrame:
    """One row per play with a dense serial key in arrival order and at most one song match.

    ``songs`` and ``artists`` default to the first-record dimensions of ``song_files``.
    ``start`` is the first id (the largest id of an existing table plus one, to continue it).
    With ``with_ids=False`` the key is left NULL, for queries whose result does not use it.
    ``user`` keeps only one user's plays, with the keys they have among all plays.
    """
    songs = songs if songs is not None else songs_first_per_id(song_files)
    artists = artists if artists is not None else artists_first_per_id(song_files)
    # Only the fact's columns, the match keys and the order travel through the numbering.
    p = plays(events).select(*FACT_SOURCE_COLUMNS, "song", "artist", "length", *ARRIVAL_ORDER)
    if user is not None:
        p = p.withColumn("_own", user_id() == user)
        if with_ids:
            # All plays are numbered, but only the user's carry more than their place in the order.
            carried = [c for c in p.columns if c not in ("ts", "sessionId")]
            row = F.when(F.col("_own"), F.struct("ts", "sessionId", *carried)).alias("_row")
            p = serial_key(p.select(*ARRIVAL_ORDER, row), ARRIVAL_ORDER, "_id", start).select("_id", "_row.*")
        mine = first_match_lookup(p.where("_own"), songs, artists)
        return _fact_columns(mine, F.col("_id") if with_ids else F.lit(None).cast("bigint"), "millis")
    matched = first_match_lookup(p, songs, artists).drop("song", "artist", "length")
    if with_ids:
        keyed = serial_key(matched, ARRIVAL_ORDER, "_id", start)
        return _fact_columns(keyed, F.col("_id"), "millis")
    return _fact_columns(matched, F.lit(None).cast("bigint"), "millis")


def songplays_matched(
    events: DataFrame, song_files: DataFrame, whole_seconds: bool, key: str = "hash"
) -> DataFrame:
    """One row per (play, matching catalog row), and one with NULL ids for an unmatched play.

    ``key='hash'`` gives the MD5 session-and-second key (repeats are expected);
    ``key='unique'`` gives distinct, gapped bigint ids.
    """
    j = left_match_join(plays(events), song_files, whole_seconds)
    if key == "hash":
        k = play_hash_key(F.col("sessionId"), start_time("seconds"))
        return _fact_columns(j, k, "seconds")
    if key == "unique":
        return _fact_columns(unique_key(j, "_id"), F.col("_id"), "seconds")
    raise ValueError("key must be 'hash' or 'unique'")


def songplays_hashed_keys(events: DataFrame, song_files: DataFrame) -> DataFrame:
    """Refresh fact: MD5 key, whole-second duration matching, catalog repeats fan out."""
    return songplays_matched(events, song_files, whole_seconds=True, key="hash")


def songplays_lake(events: DataFrame, song_files: DataFrame) -> DataFrame:
    """Lake fact: unique ids, exact matching, plus year and month of the start time."""
    f = songplays_matched(events, song_files, whole_seconds=False, key="unique")
    return f.withColumn("year", F.year("start_time")).withColumn("month", F.month("start_time"))


def songplays_staged(events: DataFrame, song_files: DataFrame) -> DataFrame:
    """Staged fact: unique ids, whole-second duration matching."""
    return songplays_matched(events, song_files, whole_seconds=True, key="unique")


# ---------------------------------------------------------------- analytical queries

def user_plays(songplays: DataFrame, users: DataFrame, user: int = 5) -> DataFrame:
    """One user's plays joined to their user row; the play's and the user's level both kept."""
    sp = songplays.where(F.col("user_id") == user).withColumnRenamed("level", "play_level")
    u = users.where(F.col("user_id") == user).select(
        "user_id", "first_name", "last_name", "gender", F.col("level").alias("user_level")
    )
    cols = [c if c != "level" else "play_level" for c in SONGPLAY_COLUMNS]
    return sp.join(u, "user_id").select(*cols, "first_name", "last_name", "gender", "user_level")


def plays_by_weekday(songplays: DataFrame, time: DataFrame, below_user: int = 20) -> DataFrame:
    """Plays of users with id below ``below_user`` per weekday, in weekday order."""
    sp = songplays.where(F.col("user_id") < below_user).select("start_time")
    return (
        sp.join(time.select("start_time", "weekday"), "start_time")
        .groupBy("weekday")
        .agg(F.count(F.lit(1)).alias("plays"))
        .orderBy("weekday")
    )


def matched_plays(songplays: DataFrame) -> DataFrame:
    """Plays that found both a song and an artist."""
    return songplays.where(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull())


def top_played_songs(songplays: DataFrame, songs: DataFrame, artists: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most played matched songs with title, artist name and play count.

    Plays are counted per song id first (partial aggregation map-side, so a hit song costs
    one row per input partition), then the few counted rows are joined to the dimensions.
    """
    counts = (
        songplays.where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    named = counts.join(songs.select("song_id", "title", "artist_id"), "song_id").join(
        artists.select("artist_id", F.col("name").alias("artist_name")), "artist_id", "left"
    )
    return (
        named.select("song_id", "title", "artist_name", "plays")
        .orderBy(F.col("plays").desc(), F.col("song_id").asc())
        .limit(k)
    )


def daily_listening(events: DataFrame) -> DataFrame:
    """Per UTC day of event time: plays, distinct listeners (non-empty user ids), paid plays
    and their share of the day's plays.

    The distinct count is planned as two aggregations (by day and user, then by day), both
    partial map-side, so a day or a user holding most events is not one task.
    """
    p = plays(events).select(
        F.to_date(epoch_millis(F.col("ts"))).alias("day"),
        F.when(F.col("userId") != F.lit(""), F.col("userId")).alias("listener"),
        (F.col("level") == F.lit("paid")).alias("paid"),
    )
    return p.groupBy("day").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("listener").alias("listeners"),
        F.count_if(F.col("paid")).alias("paid_plays"),
    ).withColumn("paid_share", F.col("paid_plays") / F.col("plays"))


def session_summary(events: DataFrame) -> DataFrame:
    """Per listening session: its user (of the first play), number of plays, first and last
    play time and seconds listened (sum of play lengths). One aggregation, partial map-side."""
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    p = plays(events).select(
        F.col("sessionId").alias("session_id"), user_id().alias("user_id"),
        epoch_millis(F.col("ts")).alias("t"), "length", order.alias("_o"),
    )
    return p.groupBy("session_id").agg(
        F.min_by("user_id", "_o").alias("user_id"),
        F.count(F.lit(1)).alias("plays"),
        F.min("t").alias("first_play"),
        F.max("t").alias("last_play"),
        F.sum("length").alias("listened_seconds"),
    )
