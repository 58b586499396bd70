"""Helpers for broadcast, repartitioning and task sizing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartsift.storage import files

BROADCAST_SETTING = "spark.chartsift.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000

# A Parquet row group is read by a single task, and row groups are commonly written up to this default size.
SMALL_INPUT_SETTING = "spark.chartsift.smallInputBytesPerCore"
DEFAULT_SMALL_INPUT_BYTES = 128 * 1024 * 1024

# Multiline CSV files are not splittable on read, so a task should not write much more than this.
TASK_BYTES_SETTING = "spark.chartsift.outputBytesPerTask"
DEFAULT_TASK_BYTES = 64 * 1024 * 1024


def fits_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether a narrow table with ``row_count`` rows is small enough to broadcast."""
    return row_count <= int(
        spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )


def broadcast_if_small(df: DataFrame, max_row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the broadcast threshold. Otherwise joins shuffle it.

    Without a known upper bound in ``max_row_count`` this triggers a count, so ``df`` should be stored or checkpointed.
    """
    can_broadcast = fits_broadcast(
        df.sparkSession, df.count() if max_row_count is None else max_row_count
    )
    return df.hint("broadcast") if can_broadcast else df


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores. Return a large input unchanged.

    Text processing costs far more per byte than reading, so the shuffle pays off when there are few files.
    """
    return df.repartition(core_count(df.sparkSession)) if is_small_input(df) else df


def is_small_input(df: DataFrame) -> bool:
    """Return whether the input files of ``df`` are too few and too small to guarantee a partition per core."""
    if df.isStreaming:
        return False
    spark = df.sparkSession
    threshold_bytes = core_count(spark) * int(
        spark.conf.get(SMALL_INPUT_SETTING, str(DEFAULT_SMALL_INPUT_BYTES))
    )
    # Spark has already listed the files, so getting their total size needs neither a job nor another listing.
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    input_bytes = sum(
        int(node.stats().sizeInBytes())
        for node in sources
        if node.nodeName() == "LogicalRelation"
    )
    return 0 < input_bytes < threshold_bytes and files.count_input_files(
        df
    ) < core_count(spark)


def task_bytes(spark: SparkSession) -> int:
    """Return the target output size per task, in bytes, for large tables."""
    return int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))


def core_count(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism
