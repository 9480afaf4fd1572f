"""Run a table job from the command line.

    python -m bandstand list
    python -m bandstand run plays_by_weekday /data/raw --show 20
    python -m bandstand run songs_first_per_id /data/raw --output /lake/songs

    python -m bandstand pipeline star-upsert --songs /raw/songs --logs /raw/logs --out /lake/warehouse

Jobs read the raw tables stored as ``<tables_dir>/<table>.parquet``. Pipelines read file trees
and write their tables under ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from bandstand.jobs import arrivals, keyed, profile, star

JOB_MODULES = (arrivals, keyed, profile, star)


def table_jobs() -> dict:
    """Every ``job(spark, tables_dir)`` of the job modules, by name."""
    jobs = {}
    for mod in JOB_MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def _pipelines():
    from bandstand.pipelines import keyed_load, mart, star_loads

    return {
        "star-upsert": lambda spark, a: star_loads.star_upsert_load(spark, a.songs, a.logs, a.out)[0],
        "star-staged": lambda spark, a: star_loads.star_staged_load(spark, a.songs, a.logs, a.out),
        "star-lake": lambda spark, a: star_loads.star_lake_export(spark, a.songs, a.logs, a.out),
        "star-refresh": lambda spark, a: star_loads.star_checked_refresh(spark, a.songs, a.logs, a.database, a.out),
        "keyed-tables": lambda spark, a: keyed_load.keyed_tables_load(spark, a.events_csv, a.out),
        "arrivals-mart": lambda spark, a: mart.arrivals_mart_build(spark, a.arrivals, a.demographics, a.airports, a.out),
    }


PIPELINE_NAMES = ("star-upsert", "star-staged", "star-lake", "star-refresh", "keyed-tables", "arrivals-mart")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="bandstand", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the table jobs")
    run = sub.add_parser("run", help="run one table job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--output", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--checkpoint-dir", help="shared folder for checkpoints, if the session names none")
    pipe = sub.add_parser("pipeline", help="run one pipeline over file trees")
    pipe.add_argument("name", choices=PIPELINE_NAMES)
    pipe.add_argument("--out", required=True, help="folder the pipeline writes its tables under")
    for opt in ("songs", "logs", "events-csv", "arrivals", "demographics", "airports", "database"):
        pipe.add_argument(f"--{opt}")
    pipe.add_argument("--checkpoint-dir", help="shared folder for checkpoints, if the session names none")
    pipe.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    if args.cmd == "pipeline":
        from bandstand.session import builder

        b = builder()
        if args.checkpoint_dir:
            b = b.config("spark.checkpoint.dir", args.checkpoint_dir)
        if args.name == "star-refresh" and not args.database:
            parser.error("star-refresh needs --database")
        _pipelines()[args.name](b.getOrCreate(), args).show(args.show, truncate=False)
        return 0
    jobs = table_jobs()
    if args.cmd == "list":
        for name, fn in sorted(jobs.items()):
            print(f"{name:28s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'python -m bandstand list'", file=sys.stderr)
        return 2
    from bandstand.session import builder

    b = builder()
    if args.checkpoint_dir:
        b = b.config("spark.checkpoint.dir", args.checkpoint_dir)
    spark = b.getOrCreate()
    df = jobs[args.job](spark, args.tables_dir)
    if args.output:
        from bandstand.operators.sinks import write_parquet

        write_parquet(df, args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
