"""The bulk load of staging tables and the key audit, over small made-up log and song files."""

import json
from decimal import Decimal

import pytest
from bandstand.pipelines import staging
from bandstand.schemas import LOG_RECORD, SONG_RECORD

PATHS = [f"$.{name}" for name in LOG_RECORD.fieldNames()]


@pytest.fixture
def trees(tmp_path):
    def write(events, songs):
        for name, fields, rows in (("logs", LOG_RECORD, events), ("songs", SONG_RECORD, songs)):
            lines = [r if isinstance(r, str) else json.dumps(dict.fromkeys(fields.fieldNames()) | r) for r in rows]
            (tmp_path / name).mkdir()
            (tmp_path / name / "a.json").write_text("\n".join(lines) + "\n")
        return str(tmp_path / "songs"), str(tmp_path / "logs")

    return write


def test_bulk_load_types_records_and_sets_refused_ones_aside(spark, trees, tmp_path):
    events = [
        {"userId": "", "length": 2.5, "song": "", "status": 200, "ts": 1540919166796, "registration": 1.5e12},
        {"userId": "7", "artist": "é" * 256, "length": -2.5},
        {"userId": "7", "artist": "é" * 257},
        {"userId": "7d", "itemInSession": 3_000_000_000},
        {"userId": "7"},
        {"userId": "7"},
        "not a record",
    ]
    songs, logs = trees(events, [{"song_id": "S", "year": 1999}])
    out = staging.bulk_load(spark, songs, logs, PATHS, str(tmp_path / "out"))
    assert [(f.name, f.dataType.simpleString()) for f in out.schema] == staging.BULK_EVENT_COLUMNS
    rows = sorted((r.userid or 0, r.length or Decimal(0), r.song, r.registration) for r in out.collect())
    assert rows[0] == (0, Decimal(3), "", Decimal(1_500_000_000_000))
    assert [r[:2] for r in rows[1:]] == [(7, Decimal(-3)), (7, Decimal(0)), (7, Decimal(0))]
    refused = spark.read.parquet(str(tmp_path / "out/refused_events")).collect()
    assert sorted((r.file_name, r.line_no, r.column) for r in refused) == [
        ("a.json", 3, "artist"), ("a.json", 4, "iteminsession"), ("a.json", 4, "userid"), ("a.json", 7, ""),
    ]
    assert [(r.song_id, r.year) for r in spark.read.parquet(str(tmp_path / "out/staging_songs")).collect()] == [("S", 1999)]
