"""Physical plans: no Python evaluation in any table job, and filters reach the Parquet scan."""

import os

import pytest

from bandstand.jobs import arrivals as A
from bandstand.jobs import keyed as K
from bandstand.jobs import profile as P
from bandstand.jobs import star as S
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

LAZY_JOBS = {
    "plays_by_weekday": S.plays_by_weekday,
    "songs_first_per_id": S.songs_first_per_id,
    "users_last_level": S.users_last_level,
    "songplays_hashed_keys": S.songplays_hashed_keys,
    "time_per_fact_row": S.time_per_fact_row,
    "plays_by_session": K.plays_by_session,
    "song_listeners": K.song_listeners,
    "event_row_rejects": K.event_row_rejects,
    "airport_visitor_ratio": A.airport_visitor_ratio,
    "state_visitor_share": A.state_visitor_share,
    "code_label_table": A.code_label_table,
    "decode_address_states": A.decode_address_states,
    "table_profile": P.table_profile,
}


def _plan(df) -> str:
    import contextlib
    import io

    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(LAZY_JOBS))
def test_no_python_evaluation(spark, name):
    plan = _plan(LAZY_JOBS[name](spark, os.path.join(data_root(), "sf0.001")))
    assert not any(n in plan for n in PYTHON_NODES), plan


def test_play_filter_and_columns_reach_the_scan(spark):
    df = S.plays_by_weekday(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)" in plan
    # only the columns the count needs are read from the event log
    scan = [line for line in plan.splitlines() if "listen_events" in line and "ReadSchema" in line]
    assert scan and all("userAgent" not in line and "registration" not in line for line in scan)


def test_year_filter_reaches_the_arrivals_scan(spark):
    plan = _plan(A.state_visitor_mean_age(spark, os.path.join(data_root(), "sf0.001")))
    assert "EqualTo(i94yr,2016.0)" in plan
