"""Fields of arriving log files, records set aside while staging, and counts before any play. All records are made up."""

import datetime as dt
import json
import os

from bandstand.pipelines import staging
from bandstand.pipelines.schema_watch import daily_fields, field_changes
from bandstand.plans import arrivals
from bandstand.streaming import plays


def write(folder, name, *records):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.writelines(f"{r if isinstance(r, str) else json.dumps(r)}\n" for r in records)


def test_field_changes(spark, scratch_dir):
    write(f"{scratch_dir}/logs/a", "2026-03-01-1.json", {"id": 1, "name": "x"}, {"id": 2}, {})
    write(f"{scratch_dir}/logs/b", "2026-03-03-1.json", {"id": "3", "Name": "y"}, "no record")
    write(f"{scratch_dir}/logs/b", "2026-03-04-1.json", {"id": "4", "Name": ""})
    write(f"{scratch_dir}/logs/b", "undated.json", {"other": 1})
    write(f"{scratch_dir}/logs/b/deeper", "2026-03-04-2.json", {"other": 1})
    found = field_changes(daily_fields(spark, f"{scratch_dir}/logs/*/*.json")).orderBy("file_date", "field").collect()
    assert [(r.file_date.day, *tuple(r)[1:]) for r in found] == [
        (1, "id", 3, 2, "number", None), (1, "name", 3, 1, "string", None),
        (3, "Name", 2, 1, "string", "new"), (3, "id", 2, 1, "string", "retyped"), (3, "name", 2, 0, None, "missing"),
        (4, "Name", 1, 1, "string", None), (4, "id", 1, 1, "string", None),
    ]
    assert found[0].file_date == dt.date(2026, 3, 1)


def test_rejects_are_counted_in_the_pass_that_stages(spark, scratch_dir):
    write(f"{scratch_dir}/logs", "2026-03-01-a.json", {"userId": "12\n"}, {"userId": "12"}, {"userId": ""}, "broken", {"userId": "x"})
    staged, report = staging.stage_event_log(spark, f"{scratch_dir}/logs", f"{scratch_dir}/events", f"{scratch_dir}/rejects")
    assert (report.files_read, report.records, report.rejected, staged.count()) == (1, 5, 3, 2)
    assert sorted(r.line_no for r in spark.read.parquet(f"{scratch_dir}/rejects").collect()) == [1, 4, 5]


def test_a_day_is_found_by_the_date_in_its_names(spark, scratch_dir):
    for name in ("app-2026-03-01.json", "2026-03-01-events-001.json", "2026-03-02-events-001.json"):
        write(f"{scratch_dir}/log_data/2026/03", name, {"userId": "1"})
    _, report = staging.stage_daily_log(spark, scratch_dir, "2026-03-01", f"{scratch_dir}/events", f"{scratch_dir}/rejects")
    assert report.files_read == 2


def test_hourly_counts_before_the_first_play(spark, scratch_dir):
    assert plays.hourly_totals(spark, f"{scratch_dir}/counts").count() == 0


def test_visitors_left_out_are_counted_by_port(spark):
    rows = [("AAA", 1.0, 2016.0, 2.0), ("AAA", 1.0, 2017.0, 1.0), ("SEA", 2.0, 2016.0, 9.0), ("BBB", 1.0, 2016.0, 4.0), ("CCC", 1.0, 2016.0, 5.0)]
    came = spark.createDataFrame(rows, "entry_point string, mode_transport double, year double, col_one double")
    ports = spark.createDataFrame([("AAA", "K1"), ("BBB", None), ("CCC", "closed")], "port_code string, ident string")
    airports = spark.createDataFrame([("K1", "large_airport", "One", "NY", "Town")], "ident string, airport_type string, airport_name string, us_state string, us_city_name string")
    cities = spark.createDataFrame([("NY", "Town", 0), ("NY", "Town", 10)], "us_state string, us_city_name string, total_pop int")
    found, left_out = arrivals.entry_airport_visitors(came, ports, airports, cities)
    assert sorted((r.year, r.total_visitors, r.ratio) for r in found.collect()) == [(2016, 2, 0.2), (2017, 1, 0.1)]
    assert sorted(map(tuple, left_out.collect())) == [("BBB", 4), ("CCC", 5)]
