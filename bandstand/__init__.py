"""bandstand: music-listening star schemas and a visitor-arrivals mart, built as Spark jobs.

The package turns raw JSON-lines, CSV and Parquet inputs into checked, queryable tables:

* ``sources``   - readers for file trees, delimited text, code lists and raw tables.
* ``functions`` - column expressions (time parts, lenient casts, keys, text helpers).
* ``operators`` - reusable table operators: merges, dense keys, lookups, sinks, quality checks.
* ``plans``     - the table builders and analytical queries of both models.
* ``streaming`` - incremental loads and running counts over arriving log files.
* ``jobs``      - ready-to-run jobs of the form ``job(spark, tables_dir) -> DataFrame``.

Everything runs as built-in DataFrame operations, so Catalyst can push filters into scans,
prune columns and pick join strategies at run time.
"""

__version__ = "0.1.0"
