"""Jobs of the query-keyed tables over the raw ``event_rows`` table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandstand.operators.merges import last_per_key
from bandstand.operators.sinks import write_keyed_table
from bandstand.pipelines.batches import date_in_name, merge_batches
from bandstand.pipelines.keyed_load import extract_round_trip
from bandstand.pipelines.keyed_store import KeyedStore
from bandstand.plans import keyed
from bandstand.session import WorkFolder, work_dir
from bandstand.sources.tables import read_table


def _rows(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "event_rows")


def event_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that name an artist: eleven fields as text, exactly as read."""
    return keyed.event_extract(_rows(spark, tables_dir))


def stored(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """Write a keyed table in the order of its full key and return it as stored; lookups prune on the key."""
    spec, path = keyed.KEYED_TABLES[name], work_dir(spark, name)
    write_keyed_table(table, path, spec["partition"], spec["clustering"])
    return spark.read.parquet(path)


def plays_by_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table keyed by (session_id; item_in_session), stored in key order."""
    return stored(spark, keyed.plays_by_session(_rows(spark, tables_dir)), "plays_by_session")


def plays_by_user_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table keyed by (user_id, session_id; item_in_session), stored in key order."""
    return stored(spark, keyed.plays_by_user_session(_rows(spark, tables_dir)), "plays_by_user_session")


def listeners_by_song(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table keyed by (song_title; user_id), stored in key order."""
    return stored(spark, keyed.listeners_by_song(_rows(spark, tables_dir)), "listeners_by_song")


def session_item_lookup(spark: SparkSession, tables_dir: str, session: int | None = None, item: int = 4) -> DataFrame:
    """The song at one position of one session."""
    return keyed.session_item_lookup(plays_by_session(spark, tables_dir), session, item)


def session_playlist(spark: SparkSession, tables_dir: str, user: int = 5, session: int | None = None) -> DataFrame:
    """A user's songs within one session, in play order."""
    return keyed.session_playlist(plays_by_user_session(spark, tables_dir), user, session)


def song_listeners(spark: SparkSession, tables_dir: str, title: str | None = None) -> DataFrame:
    """Every user who listened to one title, once each, by user id."""
    return keyed.song_listeners(listeners_by_song(spark, tables_dir), title)


def event_row_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of delimited event records that fail typing, with file and line."""
    return keyed.event_row_rejects(_rows(spark, tables_dir))


def keyed_store(spark: SparkSession, name: str, path: str) -> KeyedStore:
    """The stored table ``name`` of :data:`keyed.KEYED_TABLES` at ``path``, in folders by its partition key."""
    spec = keyed.KEYED_TABLES[name]
    return KeyedStore(spark, path, spec["columns"], spec["partition"] + spec["clustering"], spec["partition"])


def merge_days(store: KeyedStore, typed: DataFrame, name: str) -> DataFrame:
    """Merge the daily files of a typed extract into a stored table in date order; later rows replace earlier ones."""
    values = keyed.KEYED_TABLES[name]["values"]
    days = typed.withColumn("_batch", date_in_name())
    return merge_batches(store, last_per_key(days, ["_batch", *store.key], keyed.WRITE_ORDER, values), "_batch", update=values)


def session_items_daily_upsert(spark: SparkSession, tables_dir: str, stored_at: str | None = None) -> DataFrame:
    """Upsert each day's extract into the stored (session_id, item_in_session) table, in date order,
    later rows replacing earlier ones; returns the final table.

    The table at ``stored_at`` is continued; by default a new one is started."""
    typed = keyed.typed_extract(keyed.event_extract(_rows(spark, tables_dir), keep_order=True))
    store = keyed_store(spark, "plays_by_session", stored_at or work_dir(spark, "session-items"))
    return merge_days(store, typed, "plays_by_session")


def keyed_store_answers(spark: SparkSession, tables_dir: str, stored_at: str | None = None) -> DataFrame:
    """Merge each day's events into the three stored keyed tables, then answer one lookup from each.

    The lookups are those of ``session_item_lookup``, ``session_playlist`` and ``song_listeners`` with their
    default parameters. Each first finds its key, then reads the one folder that holds it. ``lookup`` names the
    lookup that a row answers. The tables under ``stored_at`` are continued; by default new ones are started.
    """
    root = stored_at or work_dir(spark, "keyed-store")
    with WorkFolder(spark, "extract") as work:
        typed = work.stage(keyed.typed_extract(keyed.event_extract(_rows(spark, tables_dir), keep_order=True)))
        stores = {name: keyed_store(spark, name, f"{root}/{name}") for name in keyed.KEYED_TABLES}
        with ThreadPoolExecutor(len(stores)) as pool:  # small merges of different tables share the cluster
            list(pool.map(lambda name: merge_days(stores[name], typed, name), stores))
    items, users, songs = (stores[n] for n in ("plays_by_session", "plays_by_user_session", "listeners_by_song"))
    session = items.read().where("item_in_session = 4").agg(F.min("session_id")).first()[0]
    own = users.read().where("user_id = 5").agg(F.min("session_id")).first()[0]
    title = next((r[0] for r in keyed.most_listened_title(songs.read()).collect()), None)
    answers = {
        "session_item_lookup": keyed.session_item_lookup(items.find(session_id=session), session),
        "session_playlist": keyed.session_playlist(users.find(user_id=5, session_id=own), 5, own),
        "song_listeners": keyed.song_listeners(songs.find(song_title=title), title),
    }
    found = [rows.select(F.lit(name).alias("lookup"), "*") for name, rows in answers.items()]
    found = found[0].unionByName(found[1], allowMissingColumns=True).unionByName(found[2], allowMissingColumns=True)
    return found.select("lookup", "item_in_session", "artist_name", "song_title", "song_length", "user_id", "first_name", "last_name")


def extract_csv_round_trip(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the event extract as fully quoted CSV with a header and read it back."""
    return extract_round_trip(keyed.event_extract(_rows(spark, tables_dir)), output or work_dir(spark, "extract"))
