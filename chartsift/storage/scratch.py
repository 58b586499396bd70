"""Checkpoints and scratch space in the shared directory configured by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from chartsift.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may fall back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="chartsift-"))
    return configured_dir or sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None, prefix: str) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return (
        str(output_dir)
        if output_dir
        else files.join(
            get_shared_dir(spark), "chartsift", f"{prefix}-{uuid.uuid4().hex}"
        )
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, so it is computed once and survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_reset_stats(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and discard the optimizer's size estimate.

    A join's size estimate is the product of its inputs' estimates. When carried across iterations, its number of
    digits grows exponentially until query planning hangs.
    """
    spark = rows.sparkSession
    checkpointed_jdf = checkpoint(rows)._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            checkpointed_jdf.rdd(), checkpointed_jdf.schema()
        ),
        spark,
    )


def checkpoint_to_parquet(
    rows: DataFrame, prefix: str, output_dir: str | None = None
) -> DataFrame:
    """Checkpoint a DataFrame as Parquet, which provides compression and column pruning on later reads."""
    spark = rows.sparkSession
    output_dir = resolve_output_dir(spark, output_dir, prefix)
    rows.write.parquet(output_dir)
    return spark.read.schema(rows.schema).parquet(output_dir)
