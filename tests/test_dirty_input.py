"""Dirty input must be reported, kept or nulled, never lost. All rows are made up."""

import os

import pytest
from pyspark.sql import functions as F

from bandstand.functions import casts
from bandstand.jobs import star as jobs
from bandstand.operators.lookup import decode_codes
from bandstand.plans import arrivals, keyed
from bandstand.session import WorkFolder
from tests.conftest import data_root


def test_a_total_beyond_int_fails(spark):
    rows = spark.createDataFrame([("NY", 1.0, 2.0, 2016.0, 1.0, 2e9)] * 2, "us_state string, mode_transport double, visa_type double, year double, month double, col_one double")
    with pytest.raises(Exception, match="OVERFLOW"):
        arrivals.arrivals_monthly_dim(rows).collect()


def test_number_text(spark):
    texts = ["33d", "12f", "0x1p3", "1e3", " 33.8 ", "5\n", ".5", "NaN", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(casts.lenient_double(F.col("t")), casts.strict_int(F.col("t"))).collect()
    assert [r[0] for r in rows] == [None, None, None, 1000.0, 33.8, None, 0.5, None, None]
    assert {r[1] for r in rows} == {None}


def test_a_trailing_newline_is_a_reject(spark):
    row = {f: "" for f in keyed.EVENT_CSV_FIELDS} | {"file_name": "f", "line_no": 2, "sessionId": "123\n"}
    assert [r.field for r in keyed.event_row_rejects(spark.createDataFrame([row])).collect()] == ["sessionId"]


def test_an_unknown_code_stops_a_count(spark):
    rows = spark.createDataFrame([("A",), ("?",)], "c string")
    labels = spark.createDataFrame([("A", "a")], "code string, label string")
    with pytest.raises(Exception, match="unknown c code"):
        decode_codes(rows, "c", labels, "name").count()


def test_a_work_folder_leaves_nothing(spark):
    with WorkFolder(spark, "test") as work:
        assert work.stage(spark.range(3)).count() == 3
        path = work.path.removeprefix("file:")
        assert os.path.isdir(path)
    assert not os.path.exists(path)


def test_catalog_gaps_add_up_to_all_unmatched_plays(spark):
    folder = os.path.join(data_root(), "sf0.001")
    report = jobs.catalog_gap_report(spark, folder)
    missed = jobs.songplays_first_match(spark, folder).where("song_id is null").count()
    assert report.agg(F.sum("plays")).first()[0] == missed
    assert report.where("(reason = 'duration') = (nearest_gap is null) and reason != 'duration'").count() == 0
    assert report.count() == report.select("artist_name", "song_title", "reason").distinct().count()
