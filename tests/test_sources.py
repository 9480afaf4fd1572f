"""File-tree readers and the quoted CSV round trip, over small files the tests write."""

import json
import os

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bandstand.operators.sinks import read_quoted_csv, write_quoted_csv
from bandstand.pipelines.staging import split_event_rejects, typed_events
from bandstand.schemas import LOG_RECORD, SONG_RECORD
from bandstand.sources.files import (
    _numbered_lines,
    list_files,
    pack_lines,
    read_csv_lines,
    read_json_by_name,
    read_json_by_paths,
    read_json_lines,
    read_json_tree,
    stage_json_lines,
)


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_json_lines_keep_file_and_line_and_skip_other_files(spark, scratch_dir):
    root = os.path.join(scratch_dir, "songs")
    a = {"song_id": "S1", "title": "Tide ", "artist_id": "A1", "year": 0, "duration": 200.1, "num_songs": 1}
    b = {"song_id": "S2", "title": "Ünïcode, \"q\"", "artist_id": "A2", "year": 1999, "duration": 1.5, "num_songs": 1}
    _write(f"{root}/song_data/A/B/C/TR1.json", json.dumps(a) + "\n" + json.dumps(b) + "\n")
    _write(f"{root}/song_data/A/TR2.json", "\n" + json.dumps(b) + "\n{broken\n")
    _write(f"{root}/song_data/readme.txt", "not json\n")
    df = read_json_lines(spark, root, SONG_RECORD)
    got = sorted((r.file_name, r.line_no, r.song_id, r.title) for r in df.collect())
    assert got == [
        ("song_data/A/B/C/TR1.json", 1, "S1", "Tide "),
        ("song_data/A/B/C/TR1.json", 2, "S2", 'Ünïcode, "q"'),
        ("song_data/A/TR2.json", 2, "S2", 'Ünïcode, "q"'),
        ("song_data/A/TR2.json", 3, None, None),
    ]
    assert list_files(spark, root, "*.json").count() == 2
    tree = read_json_tree(spark, root, SONG_RECORD)
    assert sorted(tree.where("song_id is not null").select("file_name").distinct().toPandas().file_name) == [
        "song_data/A/B/C/TR1.json", "song_data/A/TR2.json"]


def test_records_are_parsed_and_stored_once_and_numbered_from_the_store(spark, scratch_dir):
    root, packed = os.path.join(scratch_dir, "songs"), os.path.join(scratch_dir, "songs.packed")
    a, b = json.dumps({"song_id": "S1", "title": "Tide ", "year": 0}), json.dumps({"song_id": "S2", "year": 5})
    _write(f"{root}/song_data/A/TR1.json", f"\n{a}\n  \n{b}\r\n{{broken\n\r\n{a}\n")  # the broken line is made up for the test
    _write(f"{root}/song_data/B/TR2.json", "".join(f"{a}\n\n" for _ in range(2_000)))
    pack_lines(_numbered_lines(spark, root, "*.json"), packed)
    want = sorted(map(repr, read_json_lines(spark, root, SONG_RECORD).drop("_line").collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")  # the large file is read in several blocks
    try:
        for tree in (root, packed):
            stored = []

            def stage(df):
                stored.append(f"{scratch_dir}/stored-{os.path.basename(tree)}")
                df.write.parquet(stored[-1])
                return spark.read.parquet(stored[-1])

            got = stage_json_lines(spark, tree, SONG_RECORD, stage)
            assert sorted(map(repr, got.select("file_name", "line_no", *SONG_RECORD.fieldNames()).collect())) == want
            assert len(stored) == 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_packed_tree_reads_like_its_files(spark, scratch_dir):
    root, packed = os.path.join(scratch_dir, "songs"), os.path.join(scratch_dir, "songs.packed")
    a, b = json.dumps({"song_id": "S1", "title": "Tide ", "year": 0}), json.dumps({"song_id": "S2", "title": "Ün\\n\"q\"", "year": 5})
    _write(f"{root}/song_data/A/TR1.json", f"{a}\n{b}\n")
    _write(f"{root}/song_data/A/TR2.json", f"\n\n{b}\r\n{{broken\n")
    _write(f"{root}/song_data/B/TR3.json", "\n" * 9_999 + f"{a}\n{b}\n" + "\n" * 15_000 + f"{a}\n")
    _write(f"{root}/song_data/readme.txt", "not json\n")
    lines = _numbered_lines(spark, root, "*")
    pack_lines(lines.where("line != ''").unionByName(lines.where("line_no = 1 and line != ''")), packed)
    reads = [
        lambda r: read_json_lines(spark, r, SONG_RECORD),
        lambda r: read_json_tree(spark, r, SONG_RECORD),
        lambda r: read_json_by_name(spark, r, [("song_id", "string"), ("year", "int")]),
        lambda r: read_json_by_paths(spark, r, [("id", "string")], ["$.song_id"]),
        lambda r: list_files(spark, r, "*.json").select("file_name"),
    ]
    for read in reads:
        plain, same = read(root), read(packed)
        assert plain.columns == same.columns
        assert sorted(map(repr, plain.collect())) == sorted(map(repr, same.collect()))
    assert list_files(spark, packed, "*.json").count() == 3


def test_user_id_as_number_text_and_empty(spark, scratch_dir):
    root = os.path.join(scratch_dir, "logs")
    recs = [{"userId": "7", "ts": 1}, {"userId": "", "ts": 2}, {"userId": "x7", "ts": 3}, {"userId": 7, "ts": 4},
            {"userId": "99999999999", "ts": 5}]
    _write(f"{root}/log_data/2026/03/2026-03-01-events-000.json", "\n".join(json.dumps(r) for r in recs) + "\n")
    raw = read_json_lines(spark, root, LOG_RECORD)
    ok, rejects = split_event_rejects(raw)
    assert sorted((r.ts, r.userId) for r in typed_events(ok).collect()) == [(1, 7), (2, None), (4, 7)]
    assert sorted((r.line_no, r.value) for r in rejects.collect()) == [(3, "x7"), (5, "99999999999")]


def test_csv_lines_keep_empty_text_quotes_and_blanks(spark, scratch_dir):
    root = os.path.join(scratch_dir, "csv")
    _write(f"{root}/event_data/2026-03-01-events-000.csv", 'a,b,c\n"x, y","say ""hi""",  pad  \n,,é\n')
    _write(f"{root}/event_data/more/2026-03-02-events-000.csv", "a,b,c\n1,2,3\n")
    df = read_csv_lines(spark, root, ["a", "b", "c"])
    got = sorted((r.file_name, r.line_no, r.a, r.b, r.c) for r in df.collect())
    assert got == [
        ("event_data/2026-03-01-events-000.csv", 2, "x, y", 'say "hi"', "  pad  "),
        ("event_data/2026-03-01-events-000.csv", 3, "", "", "é"),
        ("event_data/more/2026-03-02-events-000.csv", 2, "1", "2", "3"),
    ]


def test_quoted_csv_round_trip_is_exact(spark, scratch_dir):
    schema = StructType([StructField(n, StringType()) for n in ("a", "b")])
    rows = [("", "x"), ('q"uote', "com,ma"), ("  outer  ", "naïve ☃"), ("", "")]
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch_dir, "out")
    write_quoted_csv(df, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.endswith(".csv"))
    assert '"a","b"' in text and '"q""uote"' in text
    back = read_quoted_csv(spark, path, schema)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    assert back.where(F.col("a").isNull()).count() == 0


def test_load_by_name_and_by_paths(spark, scratch_dir):
    root = os.path.join(scratch_dir, "stage")
    _write(f"{root}/a/1.json", '{"userId": "7", "ts": 5, "x": {"y": "deep"}}\n{"userId": "", "ts": "6"}\n')
    cols = [("userId", "int"), ("ts", "bigint")]
    by_name = sorted((r.line_no, r.userId, r.ts) for r in read_json_by_name(spark, root, cols).collect())
    assert by_name == [(1, 7, 5), (2, None, 6)]
    got = read_json_by_paths(spark, root, [("who", "string"), ("when", "bigint")], ["$.x.y", "$.ts"]).collect()
    assert sorted(((r.who, r.when) for r in got), key=repr) == sorted([("deep", 5), (None, 6)], key=repr)


def test_load_by_paths_tells_readable_lines(spark, scratch_dir):
    """A flag is enough to refuse a line; writing each record back as text for that doubled the time of a load."""
    _write(f"{scratch_dir}/logs/1.json", '{"ts": 5}\nnot a record\nnull\n{}\n')  # made up for this test
    got = read_json_by_paths(spark, f"{scratch_dir}/logs", [("ts", "bigint")], ["$.ts"], readable="ok").collect()
    assert sorted((r.line_no, r.ts, r.ok) for r in got) == [(1, 5, True), (2, None, False), (3, None, False), (4, None, True)]


def test_overwrite_refuses_a_folder_that_is_not_a_dataset(spark, scratch_dir):
    import pytest

    from bandstand.operators.sinks import UnsafeOverwriteError, write_parquet

    target = os.path.join(scratch_dir, "notes")
    _write(f"{target}/todo.txt", "keep me\n")
    df = spark.createDataFrame([(1, "a")], "x int, y string")
    with pytest.raises(UnsafeOverwriteError):
        write_parquet(df, target)
    assert os.path.exists(f"{target}/todo.txt")
    ok = os.path.join(scratch_dir, "data")
    write_parquet(df, ok, partition_by=["x"])
    write_parquet(df, ok, partition_by=["x"])
    assert spark.read.parquet(ok).count() == 1


def test_fixed_depth_glob_with_and_without_schema(spark, scratch_dir):
    from bandstand.sources.files import read_json_glob

    root = os.path.join(scratch_dir, "g")
    _write(f"{root}/song_data/A/B/C/TR1.json", json.dumps({"song_id": "S1", "year": 1999}) + "\n")
    _write(f"{root}/song_data/A/B/TR0.json", json.dumps({"song_id": "S0", "year": 1}) + "\n")
    inferred = read_json_glob(spark, f"{root}/song_data/*/*/*/*.json")
    assert [(r.song_id, r.year) for r in inferred.collect()] == [("S1", 1999)]
    declared = read_json_glob(spark, f"{root}/song_data/*/*/*/*.json", SONG_RECORD)
    assert declared.first().title is None and declared.first().file_path.endswith("TR1.json")


def test_one_file_is_numbered_by_many_tasks(spark, scratch_dir):
    lines = [f'{{"a": {i}, "pad": "{"é" * (i % 90)}"}}' if i % 7 else "" for i in range(1, 3001)]
    for name, end in (("one.json", "\n"), ("two.json", "\r\n")):
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8", newline="") as file:
            file.write(end.join(lines))
    open(os.path.join(scratch_dir, "empty.json"), "w").close()
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = read_json_lines(spark, scratch_dir, StructType.fromDDL("a bigint"))
        assert found.select(F.spark_partition_id()).distinct().count() > 8
        got = sorted((r.file_name, r.line_no, r.a) for r in found.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(name, i, i) for name in ("one.json", "two.json") for i in range(1, 3001) if i % 7]
