"""Streaming jobs over log files as they arrive.

* ``incremental_play_load`` appends refresh song-play rows for newly arrived log files. The
  file source records processed files in the checkpoint and the Parquet sink commits each
  micro-batch exactly once, so a stopped run resumes where it left off without losing or
  repeating rows. The catalog join is stream-static and stateless, so adaptive execution
  plans it per micro-batch and splits a hit song's plays over several tasks.
* ``hourly_play_counts`` writes each micro-batch's own play count per (UTC hour, user) to a
  folder of its batch id, replacing any partial earlier attempt of that batch; reading adds
  the batches up. The stream keeps no state, and a late event counts in its own hour whenever
  it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bandstand.functions import epoch_hour
from bandstand.pipelines.storage import read_or_empty
from bandstand.plans import star
from bandstand.schemas import LOG_RECORD

# Log files sit two folders below the log root (year, then month).
LOG_GLOB = "log_data/*/*/*.json"
# Files per micro-batch: a backlog after a long stop is worked off in bounded batches.
MAX_FILES_PER_TRIGGER = 500


def log_stream(spark: SparkSession, log_root: str, glob: str = LOG_GLOB, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Log records of arriving files, read with the declared schema."""
    r = spark.readStream.schema(LOG_RECORD)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.json(f"{log_root.rstrip('/')}/{glob}")


def incremental_play_load(
    spark: SparkSession,
    log_root: str,
    catalog: DataFrame,
    output: str,
    checkpoint: str,
    glob: str = LOG_GLOB,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Append refresh song plays (hashed keys, whole-second matching) for new log files.

    ``catalog`` is the static song catalog (raw song records). Runs until the files present
    at start are processed; call again later to pick up new files.
    """
    events = log_stream(spark, log_root, glob, max_files_per_trigger)
    fact = star.songplays_hashed_keys(events, catalog)
    return (
        fact.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def hourly_play_counts(
    spark: SparkSession,
    log_root: str,
    sink: str,
    checkpoint: str,
    glob: str = LOG_GLOB,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Write play counts per (UTC hour of event time, user) of each batch of arriving log files."""
    plays = star.plays(log_stream(spark, log_root, glob, max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("hour_start", "userId").agg(F.count(F.lit(1)).alias("plays"))
        (
            counts.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(sink)
        )

    return (
        plays.select(epoch_hour(F.col("ts")).alias("hour_start"), "userId")
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def hourly_totals(spark: SparkSession, sink: str) -> DataFrame:
    """Plays and distinct non-empty listeners per hour from the counts sink; no rows before the first play."""
    counts = read_or_empty(spark, sink, StructType.fromDDL("hour_start timestamp_ntz, userId string, plays bigint"))
    by_user = counts.groupBy("hour_start", "userId").agg(F.sum("plays").alias("plays"))
    return by_user.groupBy("hour_start").agg(
        F.sum("plays").cast("bigint").alias("plays"),
        F.count_if(F.col("userId").isNotNull() & (F.col("userId") != "")).cast("bigint").alias("listeners"),
    )
