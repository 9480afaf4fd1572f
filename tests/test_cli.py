"""The command line lists every table job with its one-line description."""

from bandstand.__main__ import main, table_jobs


def test_list_names_every_table_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    jobs = table_jobs()
    assert {"plays_by_weekday", "top_airport_ratios", "session_playlist", "table_profile"} <= set(jobs)
    assert all(name in out for name in jobs)


def test_unknown_job_is_refused(capsys):
    assert main(["run", "no_such_job", "/nowhere"]) == 2


def test_scale_conf_sizes_partitions_by_input():
    from bandstand.session import scale_conf

    small = scale_conf(10 << 20, 8)
    assert small["spark.sql.shuffle.partitions"] == "24"
    big = scale_conf(100 << 40, 8000)  # 100 TiB on 8000 cores
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (128 << 20)
    assert big["spark.sql.files.maxPartitionBytes"] == str(128 << 20)


def test_pipeline_command_runs_the_keyed_load(spark, scratch_dir, capsys):
    import os

    from bandstand.schemas import EVENT_CSV_FIELDS

    root = os.path.join(scratch_dir, "csv", "event_data")
    os.makedirs(root)
    row = dict.fromkeys(EVENT_CSV_FIELDS, "")
    # made-up event for the test
    row.update(artist="Ana", song="Tide", sessionId="1", itemInSession="0", userId="7", firstName="Jo", length="1.5")
    with open(os.path.join(root, "2026-03-01-events-000.csv"), "w") as fh:
        fh.write(",".join(EVENT_CSV_FIELDS) + "\n" + ",".join(row[f] for f in EVENT_CSV_FIELDS) + "\n")
    out = os.path.join(scratch_dir, "keyed")
    assert main(["pipeline", "keyed-tables", "--events-csv", os.path.dirname(root), "--out", out]) == 0
    assert "Tide" in capsys.readouterr().out
    assert spark.read.parquet(os.path.join(out, "plays_by_session")).count() == 1
