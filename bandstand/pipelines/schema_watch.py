"""Watch the fields of arriving log files: what is new, missing or of another type than the day before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DAY = r"(\d{4}-\d{2}-\d{2})"


def daily_fields(spark: SparkSession, pattern: str) -> DataFrame:
    """The fields of each day's JSON lines: (file_date, field, records, present, json_type).

    ``pattern`` names the files at a fixed depth, such as ``root/*/*``; a file's day is the date in its path, and
    files without one are left out. Each line is parsed once, into a variant, and no field is declared. A field
    that is text in any record is 'string', every other one 'number'. A line that is no JSON object counts as a
    record without fields.
    """
    day = F.regexp_extract("_metadata.file_path", rf".*{DAY}", 1).try_cast("date")
    lines = spark.read.text(pattern).select(day.alias("file_date"), F.try_parse_json("value").alias("record"))
    fields = spark.sql(
        "SELECT file_date, pos, key AS field, schema_of_variant(value) AS kind "
        "FROM {lines}, LATERAL variant_explode_outer(record) WHERE file_date IS NOT NULL",
        lines=lines,
    )
    found = fields.groupBy("file_date", "field").agg(
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("_first"),  # each record has one first field
        F.count(F.lit(1)).alias("present"),
        F.when(F.count_if(F.col("kind") == "STRING") > 0, "string").otherwise("number").alias("json_type"),
    )
    records = F.sum("_first").over(Window.partitionBy("file_date")).alias("records")
    return found.select("file_date", "field", records, "present", "json_type")


def field_changes(daily: DataFrame) -> DataFrame:
    """One row for each day and field that the day or the one before it has, with what changed.

    ``change`` is 'new', 'missing', 'retyped' or NULL; on the first day it is NULL. Days without files are
    skipped. ``daily`` has a row for each day and field only, and is stored before it is compared with itself.
    """
    daily = daily.checkpoint()
    in_order = Window.orderBy("file_date")  # one row for each day
    days = daily.groupBy("file_date").agg(F.first("records").alias("records")).select(
        "*", F.lead("file_date").over(in_order).alias("next"), (F.row_number().over(in_order) == 1).alias("is_first")
    )
    daily = daily.where("field is not null").drop("records")
    before = daily.join(days, "file_date").where("next is not null").select(F.col("next").alias("file_date"), "field", F.col("json_type").alias("was"))
    both = daily.join(before, ["file_date", "field"], "full").join(days, "file_date")
    change = (
        F.when(F.col("is_first"), None)
        .when(F.col("was").isNull(), "new")
        .when(F.col("json_type").isNull(), "missing")
        .when(F.col("was") != F.col("json_type"), "retyped")
    )
    present = F.coalesce("present", F.lit(0)).alias("present")
    return both.select("file_date", "field", "records", present, "json_type", change.alias("change"))
