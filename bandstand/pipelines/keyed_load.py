"""The keyed-table load: every event CSV file -> quoted extract -> three query-keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from bandstand.operators.sinks import read_quoted_csv, write_keyed_table, write_quoted_csv
from bandstand.plans import keyed
from bandstand.schemas import EVENT_CSV_FIELDS, EXTRACT_FIELDS
from bandstand.sources.files import read_csv_lines

EXTRACT_SCHEMA = StructType([StructField(f, StringType(), True) for f in EXTRACT_FIELDS])


def extract_round_trip(extract: DataFrame, path: str) -> DataFrame:
    """Write the extract as fully quoted CSV with a header and read it back."""
    write_quoted_csv(extract.select(*EXTRACT_FIELDS), path)
    return read_quoted_csv(extract.sparkSession, path, EXTRACT_SCHEMA)


def keyed_tables_load(spark: SparkSession, csv_root: str, output: str) -> DataFrame:
    """Read every event CSV file under ``csv_root`` (headers skipped), keep events that name
    an artist, write the quoted extract and the three keyed tables under ``output``.

    Returns the extract as written (read back from the quoted CSV). The keyed tables are
    built from the extract with its file order, so a later row replaces an earlier one.
    """
    o = output.rstrip("/")
    rows = read_csv_lines(spark, csv_root, EVENT_CSV_FIELDS)
    ordered = keyed.event_extract(rows, keep_order=True).checkpoint(eager=True)
    extract = extract_round_trip(ordered, f"{o}/event_extract")
    typed = keyed.typed_extract(ordered)
    for name, spec in keyed.KEYED_TABLES.items():
        write_keyed_table(keyed.keyed_table(typed, name), f"{o}/{name}", spec["partition"], spec["clustering"])
    return extract
