"""Merges into stored tables, and lookups from them. All rows are made up."""

import os
import re
from pathlib import Path

import pytest

from bandstand.jobs import keyed as jobs
from bandstand.plans import keyed
from tests.conftest import data_root

COLUMNS = "k int, i int, name string, level string"


def files(path) -> dict[str, int]:
    return {str(f.relative_to(path)): f.stat().st_mtime_ns for f in Path(path).rglob("part-*")}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def folder_of(store, k):
    return {r[0] for r in store.spark.createDataFrame([(k,)], "k int").select(store.bucket_of()).collect()}


def test_answers_equal_the_lookups_and_continue_a_stored_table(spark, scratch_dir):
    d = os.path.join(data_root(), "odd")
    for _ in range(2):  # the second load starts from the stored tables
        found = jobs.keyed_store_answers(spark, d, f"{scratch_dir}/store")
        for name in ("session_item_lookup", "session_playlist", "song_listeners"):
            want = getattr(jobs, name)(spark, d)
            assert rows(found.where(f"lookup = '{name}'").select(*want.columns)) == rows(want)


@pytest.mark.parametrize("field, text", [("sessionId", "12x"), ("userId", ""), ("itemInSession", "3\n"), ("length", "long"), ("userId", "99999999999")])
def test_text_that_is_no_number_stops_even_a_count(spark, field, text):
    row = dict.fromkeys(keyed.EVENT_CSV_FIELDS, "1") | {"file_name": "day.csv", "line_no": 7, field: text}
    typed = keyed.typed_extract(keyed.event_extract(spark.createDataFrame([row]), keep_order=True))
    with pytest.raises(Exception, match=rf"(?s){field} is not a number: '{text}' file_name day.csv line_no 7"):
        typed.count()
