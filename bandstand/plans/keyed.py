"""Query-keyed tables over the delimited event export.

The extract keeps events that name an artist. Three tables are each laid out for one lookup;
a row written later with the same key replaces the earlier one (last write wins, by
``(file_name, line_no)``):

* ``plays_by_session``      - (session_id; item_in_session): the song at a step of a session.
* ``plays_by_user_session`` - (user_id, session_id; item_in_session): a user's playlist.
* ``listeners_by_song``     - (song_title; user_id): who listened to a title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandstand.functions.casts import readable
from bandstand.operators.merges import last_per_key
from bandstand.schemas import EVENT_CSV_FIELDS, EXTRACT_FIELDS

WRITE_ORDER = ["file_name", "line_no"]

# Columns, key, clustering columns and value columns of the three keyed tables.
KEYED_TABLES = {
    "plays_by_session": {
        "columns": "session_id bigint, item_in_session int, artist_name string, song_title string, song_length float",
        "partition": ["session_id"],
        "clustering": ["item_in_session"],
        "values": ["artist_name", "song_title", "song_length"],
    },
    "plays_by_user_session": {
        "columns": "user_id int, session_id bigint, item_in_session int, artist_name string, song_title string, "
        "first_name string, last_name string",
        "partition": ["user_id", "session_id"],
        "clustering": ["item_in_session"],
        "values": ["artist_name", "song_title", "first_name", "last_name"],
    },
    "listeners_by_song": {
        "columns": "song_title string, user_id int, first_name string, last_name string",
        "partition": ["song_title"],
        "clustering": ["user_id"],
        "values": ["first_name", "last_name"],
    },
}


def event_extract(event_rows: DataFrame, keep_order: bool = False) -> DataFrame:
    """Events whose artist is not '' (exact test; the page is not checked), eleven text fields.

    ``keep_order`` also keeps ``file_name`` and ``line_no``, the order the keyed tables need.
    """
    cols = list(EXTRACT_FIELDS) + (WRITE_ORDER if keep_order else [])
    return event_rows.where(F.col("artist") != F.lit("")).select(*cols)


NUMBERS = {"sessionId": "bigint", "itemInSession": "int", "userId": "int", "length": "float"}


def typed_extract(extract: DataFrame) -> DataFrame:
    """The extract with the keyed tables' names and types; text stays as read.

    Text that is not a number where one belongs stops the job with its file and line.
    """
    number = {c: F.col(c).try_cast(kind) for c, kind in NUMBERS.items()}  # the filter has seen that none fails
    return extract.where(readable(NUMBERS, WRITE_ORDER)).select(
        number["sessionId"].alias("session_id"),
        number["itemInSession"].alias("item_in_session"),
        number["userId"].alias("user_id"),
        F.col("artist").alias("artist_name"),
        F.col("song").alias("song_title"),
        number["length"].alias("song_length"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        *WRITE_ORDER,
    )


def keyed_table(typed: DataFrame, name: str) -> DataFrame:
    """One row per key of table ``name``, from the last-written row with that key."""
    spec = KEYED_TABLES[name]
    key = spec["partition"] + spec["clustering"]
    return last_per_key(typed, key, WRITE_ORDER, spec["values"]).select(*key, *spec["values"])


def plays_by_session(event_rows: DataFrame) -> DataFrame:
    return keyed_table(typed_extract(event_extract(event_rows, keep_order=True)), "plays_by_session")


def plays_by_user_session(event_rows: DataFrame) -> DataFrame:
    return keyed_table(typed_extract(event_extract(event_rows, keep_order=True)), "plays_by_user_session")


def listeners_by_song(event_rows: DataFrame) -> DataFrame:
    return keyed_table(typed_extract(event_extract(event_rows, keep_order=True)), "listeners_by_song")


# ---------------------------------------------------------------- lookups
# Defaults that depend on the data are computed as one-row aggregates and joined by key, so
# no value passes through the driver and the lookup stays one distributed query.

def session_item_lookup(table: DataFrame, session: int | None = None, item: int = 4) -> DataFrame:
    """The song at ``item`` of ``session``; by default the smallest session that has that item."""
    rows = table.where(F.col("item_in_session") == item)
    if session is None:
        pick = rows.agg(F.min("session_id").alias("_s"))
        rows = rows.join(pick, rows["session_id"] == pick["_s"])
    else:
        rows = rows.where(F.col("session_id") == session)
    return rows.select("artist_name", "song_title", "song_length")


def session_playlist(table: DataFrame, user: int = 5, session: int | None = None) -> DataFrame:
    """One user's songs in one session, in item order; by default the user's smallest session."""
    rows = table.where(F.col("user_id") == user)
    if session is None:
        pick = rows.agg(F.min("session_id").alias("_s"))
        rows = rows.join(pick, rows["session_id"] == pick["_s"])
    else:
        rows = rows.where(F.col("session_id") == session)
    return rows.select("item_in_session", "artist_name", "song_title", "first_name", "last_name").orderBy(
        "item_in_session"
    )


def most_listened_title(table: DataFrame) -> DataFrame:
    """One row: the title with the most listeners, the smallest title (binary order) on ties."""
    counts = table.groupBy("song_title").agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col("_n").desc(), F.col("song_title").asc()).limit(1).select(
        F.col("song_title").alias("_t")
    )


def song_listeners(table: DataFrame, title: str | None = None) -> DataFrame:
    """Every user who listened to ``title``, once per user, in user_id order."""
    if title is None:
        pick = most_listened_title(table)
        rows = table.join(pick, table["song_title"] == pick["_t"])
    else:
        rows = table.where(F.col("song_title") == title)
    return rows.select("user_id", "first_name", "last_name").orderBy("user_id")


# ---------------------------------------------------------------- bulk-load rejects

INT_FIELDS = {"itemInSession": "bigint", "sessionId": "bigint", "status": "bigint", "ts": "bigint", "userId": "int"}
DECIMAL_FIELDS = ("length", "registration")
_INT_TEXT = r"^[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def field_fails(name: str) -> F.Column:
    """True where a non-empty field does not parse as its column's type."""
    c = F.col(name)
    if name in INT_FIELDS:
        ok = c.rlike(_INT_TEXT) & c.try_cast(INT_FIELDS[name]).isNotNull()
    elif name in DECIMAL_FIELDS:
        ok = c.rlike(_DECIMAL_TEXT)
    else:
        return F.lit(False)
    return (c != F.lit("")) & ~ok


def event_row_rejects(event_rows: DataFrame) -> DataFrame:
    """One row per (record, field) whose text fails typing: file_name, line_no, field, value.

    Each record is checked in place and only failures are exploded, so clean data costs one
    filter pass with no shuffle.
    """
    checked = [f for f in EVENT_CSV_FIELDS if f in INT_FIELDS or f in DECIMAL_FIELDS]
    bad = F.array(
        *[
            F.when(field_fails(f), F.struct(F.lit(f).alias("field"), F.col(f).alias("value")))
            for f in checked
        ]
    )
    any_bad = F.lit(False)
    for f in checked:
        any_bad = any_bad | F.coalesce(field_fails(f), F.lit(False))
    return (
        event_rows.where(any_bad)
        .select("file_name", "line_no", F.explode(F.filter(bad, lambda s: s.isNotNull())).alias("_b"))
        .select("file_name", "line_no", "_b.field", "_b.value")
    )
