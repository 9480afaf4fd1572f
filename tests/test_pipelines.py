"""Laws of the loads over small file trees the tests write: reruns, restarts, staging."""

import json
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from bandstand.operators.sinks import write_keyed_table
from bandstand.pipelines import staging, star_loads
from bandstand.plans import star
from bandstand.schemas import LOG_RECORD, SONG_RECORD
from bandstand.sources.files import _numbered_lines, pack_lines, read_json_tree
from bandstand.streaming import plays as streaming


def _write(path, recs):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("".join(json.dumps(r) + "\n" for r in recs))


def _song(sid, title, aid, name, dur):
    return {"num_songs": 1, "artist_id": aid, "artist_latitude": None, "artist_location": "", "artist_longitude": None,
            "artist_name": name, "duration": dur, "song_id": sid, "title": title, "year": 0}


def _play(ts, sess, item, song, artist, length, user="7", level="free"):
    # made-up listener for the test
    return {"artist": artist, "auth": "Logged In", "firstName": "Jo", "gender": "F", "itemInSession": item,
            "lastName": "Lee", "length": length, "level": level, "location": "Town, AA", "method": "PUT",
            "page": "NextSong", "registration": 1.0, "sessionId": sess, "song": song, "status": 200, "ts": ts,
            "userAgent": "agent", "userId": user}


def _trees(root):
    songs, logs = f"{root}/songs", f"{root}/logs"
    _write(f"{songs}/song_data/A/A/A/TR1.json", [_song("S1", "Tide", "A1", "Ana", 200.1)])
    _write(f"{songs}/song_data/A/A/B/TR2.json", [_song("S2", "Tide", "A1", "Ana", 200.4), _song("S9", "x", "A9", "y", 1.0)])
    day1 = [_play(1772330000000, 1, 0, "Tide", "Ana", 200.1), _play(1772330000500, 1, 1, "Tide", "Ana", 200.4)]
    day2 = [_play(1772416400000, 2, 0, "Gone", "Bo", 3.0, level="paid"), _play(1772330000900, 1, 2, "Tide", "Ana", 200.1)]
    _write(f"{logs}/log_data/2026/03/2026-03-01-events-000.json", day1)
    return songs, logs, day2


def test_merging_load_rerun_doubles_fact_and_keeps_dimensions(spark, scratch_dir):
    songs, logs, day2 = _trees(scratch_dir)
    _write(f"{logs}/log_data/2026/03/2026-03-02-events-000.json", day2)
    wh = f"{scratch_dir}/wh"
    fact, report = star_loads.star_upsert_load(spark, songs, logs, wh)
    assert (report.song_files, report.log_files) == (2, 2)
    first = sorted((r.songplay_id, r.song_id) for r in fact.collect())
    # arrival order is by ts: the late event of day 2 files comes third
    assert first == [(1, "S1"), (2, "S2"), (3, "S1"), (4, None)]
    again = star_loads.star_upsert_rerun(spark, songs, logs, f"{scratch_dir}/wh2")
    ids = sorted(r.songplay_id for r in again.collect())
    assert ids == list(range(1, 9))
    users = spark.read.parquet(f"{scratch_dir}/wh2/users").collect()
    assert [(u.user_id, u.level) for u in users] == [(7, "paid")]


def test_incremental_stream_resumes_and_equals_batch(spark, scratch_dir):
    songs, logs, day2 = _trees(scratch_dir)
    catalog = read_json_tree(spark, songs, SONG_RECORD)
    out, ckpt = f"{scratch_dir}/plays", f"{scratch_dir}/ckpt"
    streaming.incremental_play_load(spark, logs, catalog, out, ckpt).awaitTermination()
    assert spark.read.parquet(out).count() == 4  # two plays, each matching two catalog rows
    _write(f"{logs}/log_data/2026/03/2026-03-02-events-000.json", day2)
    streaming.incremental_play_load(spark, logs, catalog, out, ckpt).awaitTermination()
    streaming.incremental_play_load(spark, logs, catalog, out, ckpt).awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(out).collect()), key=repr)
    batch_events = spark.read.schema(streaming.LOG_RECORD).json(f"{logs}/{streaming.LOG_GLOB}")
    want = sorted(map(tuple, star.songplays_hashed_keys(batch_events, catalog).collect()), key=repr)
    assert got == want and len(got) == 7


def test_hit_song_in_a_stream_is_shared_by_several_tasks(spark, scratch_dir):
    songs, logs, _ = _trees(scratch_dir)
    for n in range(8):  # made-up plays, half of them of one song
        recs = [_play(1772330000000 + i, n, i, "Tide" if i % 2 else f"Other {i}", "Ana", 200.1) for i in range(400)]
        _write(f"{logs}/log_data/2026/03/2026-03-0{n + 1}-events-000.json", recs)
    low = {  # a few kilobytes already count as skewed
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2KB",
    }
    before = {k: spark.conf.get(k, None) for k in low}
    catalog, out = read_json_tree(spark, songs, SONG_RECORD), f"{scratch_dir}/plays"
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        streaming.incremental_play_load(spark, logs, catalog, out, f"{scratch_dir}/ckpt").awaitTermination()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    hits = spark.read.parquet(out).where("song_id is not null")
    by_task = [r["count"] for r in hits.groupBy("_metadata.file_name").count().collect()]
    assert sum(by_task) == 2 * 8 * 200 and max(by_task) < sum(by_task) / 2  # each play matches two catalog rows


def test_hourly_counts_stream_counts_late_events_once(spark, scratch_dir):
    _songs, logs, day2 = _trees(scratch_dir)
    sink, ckpt = f"{scratch_dir}/counts", f"{scratch_dir}/ckpt"
    streaming.hourly_play_counts(spark, logs, sink, ckpt).awaitTermination()
    _write(f"{logs}/log_data/2026/03/2026-03-02-events-000.json", day2)
    streaming.hourly_play_counts(spark, logs, sink, ckpt).awaitTermination()
    streaming.hourly_play_counts(spark, logs, sink, ckpt).awaitTermination()
    got = sorted((r.hour_start.hour, r.plays, r.listeners) for r in streaming.hourly_totals(spark, sink).collect())
    # three plays in one hour of day 1 (one of them arrived a day late), one play on day 2
    assert [(p, n) for _, p, n in got] == [(1, 1), (3, 1)]


def test_streams_one_file_per_batch_equal_one_batch(spark, scratch_dir):
    songs, logs, day2 = _trees(scratch_dir)
    _write(f"{logs}/log_data/2026/03/2026-03-02-events-000.json", day2)
    _write(f"{logs}/log_data/2026/04/2026-04-01-events-000.json", [_play(1772330000900, 1, 2, "Tide", "Ana", 200.1, user="8")])
    sink = f"{scratch_dir}/counts"
    streaming.hourly_play_counts(spark, logs, sink, f"{scratch_dir}/ck1", max_files_per_trigger=1).awaitTermination()
    assert spark.read.parquet(sink).select("batch_id").distinct().count() == 3
    got = sorted((r.plays, r.listeners) for r in streaming.hourly_totals(spark, sink).collect())
    assert got == [(1, 1), (4, 2)]
    catalog = read_json_tree(spark, songs, SONG_RECORD)
    out = f"{scratch_dir}/plays"
    streaming.incremental_play_load(spark, logs, catalog, out, f"{scratch_dir}/ck2", max_files_per_trigger=1).awaitTermination()
    batch_events = spark.read.schema(streaming.LOG_RECORD).json(f"{logs}/{streaming.LOG_GLOB}")
    want = sorted(map(tuple, star.songplays_hashed_keys(batch_events, catalog).collect()), key=repr)
    assert sorted(map(tuple, spark.read.parquet(out).collect()), key=repr) == want


def _sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_lake_export_writes_all_five_tables(spark, scratch_dir):
    songs, logs, _ = _trees(scratch_dir)
    fact = star_loads.star_lake_export(spark, songs, logs, f"{scratch_dir}/lake")
    catalog, events = read_json_tree(spark, songs, SONG_RECORD), read_json_tree(spark, logs, LOG_RECORD)
    want = {
        "songs": star.songs_distinct(catalog),
        "artists": star.artists_rows(catalog),
        "users": star.users_distinct(events, with_id=False),
        "time": star.time_lake(events),
    }
    for table, rows in want.items():
        stored = spark.read.parquet(f"{scratch_dir}/lake/{table}").select(*rows.columns)
        assert _sorted_rows(stored) == _sorted_rows(rows), table
    assert fact.count() == 2 and os.path.isdir(f"{scratch_dir}/lake/songs/year=0/artist_id=A1")


def test_staged_load_appends_again(spark, scratch_dir):
    songs, logs, _ = _trees(scratch_dir)
    db, tables = f"{scratch_dir}/db", ("songs", "artists", "users", "time", "songplays")
    first = star_loads.star_staged_load(spark, songs, logs, db).count()
    before = {t: _sorted_rows(spark.read.parquet(f"{db}/{t}")) for t in tables}
    assert [len(before[t]) for t in tables] == [3, 3, 1, 1, first]
    second = star_loads.star_staged_load(spark, songs, logs, db)
    ids = [r.songplay_id for r in spark.read.parquet(f"{db}/songplays").select("songplay_id").collect()]
    assert len(ids) == len(set(ids)) == first + second.count()
    for table in ("songs", "users"):  # staging now holds everything twice, and all of it is appended
        rows = _sorted_rows(spark.read.parquet(f"{db}/{table}"))
        assert set(rows) == set(before[table]) and len(rows) == (9 if table == "songs" else 2)


def test_keyed_tables_are_stored_in_key_order(spark, scratch_dir):
    rows = spark.createDataFrame([(s, i, f"t{s}") for s in range(40) for i in range(5)], "session_id bigint, item int, title string").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that this small table has several files
    try:
        write_keyed_table(rows, f"{scratch_dir}/t", ["session_id"], ["item"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = [pq.read_table(f).to_pylist() for f in Path(f"{scratch_dir}/t").glob("part-*.parquet")]
    keys = [[(r["session_id"], r["item"]) for r in f] for f in files]
    assert all(k == sorted(k) for k in keys) and len(keys) > 1
    ends = sorted((k[0], k[-1]) for k in keys)
    assert all(a[1] < b[0] for a, b in zip(ends, ends[1:]))


def _packed(spark, songs):
    packed = f"{songs}.packed"
    pack_lines(_numbered_lines(spark, songs, "*.json"), packed)
    return packed


def _upsert(spark, songs, logs, out):
    return star_loads.star_upsert_load(spark, songs, logs, out)[0]


def _not_empty(spark, songs, logs, out):
    star_loads.star_upsert_load(spark, songs, logs, out)
    return star_loads.tables_not_empty(spark, out)


def _refresh(load):
    return lambda spark, songs, logs, out: load(spark, songs, logs, "packed_" + os.path.basename(out).replace("-", "_"), out)


def _bulk(spark, songs, logs, out):
    staging.bulk_load(spark, songs, logs, [f"$.{name}" for name in LOG_RECORD.fieldNames()], out)
    return spark.read.parquet(f"{out}/staging_songs")


def _streamed(spark, songs, logs, out):
    catalog, report = staging.stage_song_catalog(spark, songs, f"{out}/songs")
    assert report.files_read == 2
    streaming.incremental_play_load(spark, logs, catalog, f"{out}/plays", f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/plays")


PACKED_LOADS = {
    "incremental_play_load": _streamed,
    "refresh_key_audit": _refresh(star_loads.refresh_key_audit),
    "staging_bulk_load": _bulk,
    "star_staged_load": star_loads.star_staged_load,
    "star_upsert_load": _upsert,
    "star_upsert_rerun": star_loads.star_upsert_rerun,
    "tables_not_empty": _not_empty,
    "star_checked_refresh": _refresh(star_loads.star_checked_refresh),
}


def test_tables_are_the_same_only_with_equal_rows_equally_often(spark):
    def table(*rows):
        return spark.createDataFrame(rows, "k int, v string")

    a = table((1, "x"), (1, "x"), (2, None))
    assert star_loads.same_rows(a, table((2, None), (1, "x"), (1, "x")))
    assert not star_loads.same_rows(a, table((1, "x"), (2, None)))
    assert not star_loads.same_rows(a, table((1, "x"), (1, "x"), (2, "")))
    assert not star_loads.same_rows(table((1, "x")), table())


@pytest.mark.parametrize("load", PACKED_LOADS)
def test_packed_catalog_loads_like_its_files(spark, scratch_dir, load):
    songs, logs, _ = _trees(scratch_dir)
    plain, packed = (
        PACKED_LOADS[load](spark, root, logs, f"{scratch_dir}/{name}_{load}_{os.path.basename(scratch_dir)[-8:]}")
        for name, root in (("plain", songs), ("packed", _packed(spark, songs)))
    )
    assert plain.columns == packed.columns
    ids = ["songplay_id"] if load == "star_staged_load" else []  # its ids are open
    assert sorted(map(repr, plain.drop(*ids).collect())) == sorted(map(repr, packed.drop(*ids).collect()))
