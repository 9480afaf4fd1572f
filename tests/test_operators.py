"""Operators: dense keys, merges, song matching, code decoding and quality checks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from bandstand.operators.keys import serial_key
from bandstand.operators.lookup import decode_codes, first_match_lookup, left_match_join
from bandstand.operators.merges import insert_if_absent, upsert_columns, upsert_last_wins


def test_serial_key_is_dense_and_follows_order_across_partitions(spark):
    # ties on "t" are broken by "k"; one hot value of "t" holds most rows
    rows = [(i % 7 if i % 3 else 5, i) for i in range(2000)]
    df = spark.createDataFrame(rows, "t int, k int").repartition(13)
    got = serial_key(df, ["t", "k"], "id", num_partitions=9).collect()
    assert sorted(r.id for r in got) == list(range(1, 2001))
    ref = {(r.t, r.k): r.rn for r in df.select("t", "k", F.row_number().over(Window.orderBy("t", "k")).alias("rn")).collect()}
    assert all(ref[(r.t, r.k)] == r.id for r in got)


def test_serial_key_start_continues_a_table(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "v int")
    assert [r.id for r in serial_key(df, ["v"], "id", start=101).orderBy("v").collect()] == [101, 102, 103]


def test_insert_if_absent_keeps_existing_and_first_new(spark):
    target = spark.createDataFrame([("S1", "old")], "song_id string, title string")
    rows = spark.createDataFrame(
        [("S1", "new", "f2", 1), ("S2", "second", "f3", 1), ("S2", "first", "f1", 1), ("S3", None, "f4", 1)],
        "song_id string, title string, file_name string, line_no int",
    )
    out = insert_if_absent(target, rows, ["song_id"], ["file_name", "line_no"])
    assert sorted(map(tuple, out.collect())) == [("S1", "old"), ("S2", "first"), ("S3", None)]
    again = insert_if_absent(out, rows, ["song_id"], ["file_name", "line_no"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))
    empty = rows.limit(0)
    assert insert_if_absent(target, empty, ["song_id"], ["file_name", "line_no"]).count() == 1


def test_upsert_columns_updates_level_only_and_applies_null(spark):
    # made-up users for the test
    target = spark.createDataFrame([(1, "Ann", "Lee", "free")], "user_id int, first_name string, last_name string, level string")
    batch = spark.createDataFrame(
        [
            (1, "Ann", "Changed", "paid", 1),
            (1, "Ann", "Changed", "free", 2),
            (2, "Bo", "Ng", "free", 1),
            (2, "Bo", "Ng", "paid", 2),
            (2, "Bo", "Later", "free", 3),
            (3, "Cy", "Ito", None, 1),
        ],
        "user_id int, first_name string, last_name string, level string, o int",
    )
    out = {r.user_id: tuple(r) for r in upsert_columns(target, batch, ["user_id"], ["level"], ["o"]).collect()}
    assert out[1] == (1, "Ann", "Lee", "free")
    assert out[2] == (2, "Bo", "Ng", "free")
    assert out[3] == (3, "Cy", "Ito", None)
    # an update to NULL is applied to an existing user
    nulls = spark.createDataFrame([(1, "Ann", "Lee", None, 9)], batch.schema)
    res = upsert_columns(target, nulls, ["user_id"], ["level"], ["o"]).first()
    assert res.level is None and res.last_name == "Lee"


def test_upsert_last_wins_replaces_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, 0, "a"), (1, 1, "b")], "s long, i int, v string")
    batch = spark.createDataFrame([(1, 1, "c", "f1", 1), (1, 1, "d", "f1", 2), (2, 0, "e", "f2", 1)],
                                  "s long, i int, v string, file_name string, line_no int")
    once = upsert_last_wins(target, batch, ["s", "i"], ["file_name", "line_no"])
    assert sorted(map(tuple, once.collect())) == [(1, 0, "a"), (1, 1, "d"), (2, 0, "e")]
    twice = upsert_last_wins(once, batch, ["s", "i"], ["file_name", "line_no"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


PLAY = "song string, artist string, length double, n int"


def test_first_match_lookup_at_most_one_match(spark):
    plays = spark.createDataFrame(
        [("Tide", "Ana", 200.1, 1), ("Tide", "Ana", 200.4, 2), ("None", "Ana", 1.0, 3), (None, "Ana", 200.1, 4)], PLAY
    )
    songs = spark.createDataFrame(
        [("S2", "Tide", "A1", 200.1), ("S1", "Tide", "A1", 200.1), ("S3", "Tide", "A2", 200.1)],
        "song_id string, title string, artist_id string, duration double",
    )
    # one artist id, two spellings: only "Ana" of A1 and A2 match
    artists = spark.createDataFrame([("A1", "Ana"), ("A2", "Ana")], "artist_id string, name string")
    got = {r.n: (r.song_id, r.artist_id) for r in first_match_lookup(plays, songs, artists).collect()}
    assert got == {1: ("S1", "A1"), 2: (None, None), 3: (None, None), 4: (None, None)}


def test_left_match_join_multiplies_and_rounds(spark):
    plays = spark.createDataFrame([("Tide", "Ana", 200.1, 1), ("Tide", "Ana", 200.4, 2), ("Gone", "Bo", 3.0, 3)], PLAY)
    cat = spark.createDataFrame(
        [("S1", "Tide", "A1", "Ana", 200.1), ("S1b", "Tide", "A1", "Ana", 200.1), ("S9", "Tide", "A1", "Ana", 200.9)],
        "song_id string, title string, artist_id string, artist_name string, duration double",
    )
    exact = sorted((r.n, r.song_id) for r in left_match_join(plays, cat).collect())
    assert exact == [(1, "S1"), (1, "S1b"), (2, None), (3, None)]
    whole = sorted((r.n, r.song_id or "") for r in left_match_join(plays, cat, whole_seconds=True).collect())
    assert whole == [(1, "S1"), (1, "S1b"), (2, "S1"), (2, "S1b"), (3, "")]


def test_decode_codes_raise_and_fallback(spark):
    labels = spark.createDataFrame([("NY", "New York"), ("99", "All Other Codes")], "code string, label string")
    df = spark.createDataFrame([(1.0, "NY"), (2.0, "ny"), (3.0, "ZZ")], "id double, st string")
    fb = {r.id: r.name for r in decode_codes(df, "st", labels, "name", unknown="fallback", fallback_code="99").collect()}
    assert fb == {1.0: "New York", 2.0: "All Other Codes", 3.0: "All Other Codes"}
    with pytest.raises(Exception, match="unknown st code: (ny|ZZ)"):
        decode_codes(df, "st", labels, "name", unknown="raise").collect()
    ok = df.where(F.col("st") == "NY")
    assert decode_codes(ok, "st", labels, "name").first().name == "New York"


def test_many_small_folders_are_shared_by_the_tasks(spark, scratch_dir):
    from pathlib import Path

    from bandstand.operators.sinks import write_small_folders

    rows = spark.range(400).selectExpr("id", "id % 200 AS folder")
    write_small_folders(rows, f"{scratch_dir}/t", ["folder"])
    files = list(Path(f"{scratch_dir}/t").glob("folder=*/part-*"))
    assert len({f.name.split("-")[1] for f in files}) > 4
    assert sorted(r.id for r in spark.read.parquet(f"{scratch_dir}/t").collect()) == list(range(400))
