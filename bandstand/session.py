"""Session settings and work folders.

The library never owns the session; these helpers only read its settings and return a
builder with the options the jobs are tuned for.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs assume. AQE re-plans joins at run time (a size-checked broadcast with a
# sort-merge fallback), splits skewed join partitions and coalesces small shuffle outputs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splits the plays of a hit song over several tasks in micro-batches too.
    "spark.sql.adaptive.streaming.stateless.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    # Small shuffles are not merged into one task: a write split into thousands of folders
    # stays spread over the cores. Large shuffles are still sized by the 64MB advisory size.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # checkpoint files of DataFrames that are no longer referenced are removed by Spark
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def builder(master: str | None = None, app_name: str = "bandstand") -> SparkSession.Builder:
    """Return a session builder carrying the recommended settings."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs cut lineage and keep intermediate tables there, never in a machine-local folder.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder "
        "(for example an object-store or HDFS path) before running bandstand jobs"
    )


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder, unique to this call."""
    return f"{checkpoint_dir(spark)}/bandstand-{name}-{uuid.uuid4().hex[:12]}"


def scale_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 128 << 20) -> dict[str, str]:
    """Partition settings for a run over ``input_bytes`` of input on ``total_cores`` cores.

    Shuffles start with enough partitions for ~``target_partition_bytes`` each (and at least
    three waves of tasks); adaptive execution then coalesces the small ones and splits skewed
    ones, so one setting serves the small dimension builds and the full-fact shuffles alike.
    File splits follow the same target size.
    """
    by_size = -(-input_bytes // target_partition_bytes)
    initial = max(3 * total_cores, by_size)
    return {
        "spark.sql.shuffle.partitions": str(initial),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(initial),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(min(target_partition_bytes, 256 << 20)),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
    }


class WorkFolder:
    """A folder for intermediate tables under the checkpoint folder, deleted when the block ends.

    ``with WorkFolder(spark, "load") as work: parsed = work.stage(parsed)`` writes a table once and
    reads it back, so later steps and redone tasks start from the same files.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.path, self.tables = spark, work_dir(spark, name), 0

    def __enter__(self) -> WorkFolder:
        return self

    def stage(self, df: DataFrame) -> DataFrame:
        self.tables += 1
        path = f"{self.path}/{self.tables}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, table: int) -> None:
        """Delete a staged table that is no longer needed, by its number from 1."""
        self._delete(f"{self.path}/{int(table)}")

    def _delete(self, folder: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def __exit__(self, *error) -> None:
        self._delete(self.path)
