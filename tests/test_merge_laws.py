"""Laws of the batch merges on the odd tables (nulls, repeated rows and keys)."""

import os

from pyspark.sql import functions as F

from bandstand.jobs import keyed as KJ
from bandstand.jobs import star as SJ
from bandstand.operators.merges import insert_if_absent, upsert_columns, upsert_last_wins
from bandstand.pipelines.batches import date_in_name
from bandstand.plans import keyed as K
from bandstand.plans import star as S
from tests.conftest import data_root


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_daily_upserts_equal_the_keyed_table_and_last_batch_is_idempotent(spark):
    d = os.path.join(data_root(), "odd")
    final = KJ.session_items_daily_upsert(spark, d)
    assert _rows(final) == _rows(KJ.plays_by_session(spark, d))
    typed = K.typed_extract(K.event_extract(spark.read.parquet(f"{d}/event_rows.parquet"), keep_order=True))
    last_day = typed.select(F.max(date_in_name()).alias("d")).first().d
    last = typed.where(date_in_name() == last_day).select(
        "session_id", "item_in_session", "artist_name", "song_title", "song_length", "file_name", "line_no")
    again = upsert_last_wins(final, last, ["session_id", "item_in_session"], ["file_name", "line_no"])
    assert _rows(again) == _rows(final)


def test_user_merge_twice_in_a_row_changes_nothing(spark):
    d = os.path.join(data_root(), "odd")
    final = SJ.users_daily_merge(spark, d).checkpoint()
    p = S.plays(spark.read.parquet(f"{d}/listen_events.parquet")).withColumn("user_id", S.user_id())
    p = p.where(F.col("user_id").isNotNull())
    last_day = p.select(F.max(date_in_name()).alias("d")).first().d
    batch = p.where(date_in_name() == last_day).select(
        "user_id", F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender", "level",
        *S.ARRIVAL_ORDER)
    again = upsert_columns(final, batch, ["user_id"], ["level"], S.ARRIVAL_ORDER)
    assert _rows(again) == _rows(final)


def test_song_batches_equal_first_per_id_and_rerun_changes_nothing(spark):
    d = os.path.join(data_root(), "odd")
    final = SJ.songs_insert_if_absent(spark, d)
    assert _rows(final) == _rows(SJ.songs_first_per_id(spark, d))
    recs = S.first_song_records(spark.read.parquet(f"{d}/song_files.parquet"))
    batch = recs.where(F.col("file_name").startswith("song_data/0")).select(
        *S.SONG_COLUMNS, *S.CATALOG_ORDER).withColumn("year", F.col("year").cast("int"))
    assert _rows(insert_if_absent(final, batch, ["song_id"], S.CATALOG_ORDER)) == _rows(final)
