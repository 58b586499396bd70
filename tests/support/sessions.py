"""Spark sessions and result comparison for tests."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from threading import Timer

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsift import get_session
from chartsift.operators.partitioning import BROADCAST_SETTING, SMALL_INPUT_SETTING

CORES = 4
# Force the code paths used for large tables.
LARGE_INPUT_SETTINGS = {
    SMALL_INPUT_SETTING: "0",
    BROADCAST_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# Also disable AQE, so any skew handling must come from the query plan itself.
NO_AQE_SETTINGS = LARGE_INPUT_SETTINGS | {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
}


def create_local_session(temp_dir: Path) -> SparkSession:
    spark = get_session(
        "chartsift-tests",
        {
            # Allow one failure per task so tests can exercise retries.
            "spark.master": f"local[{CORES}, 2]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(temp_dir),
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # A large UTC offset with daylight saving exposes timezone-dependent date arithmetic.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    previous = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def deadline(spark: SparkSession, seconds: float) -> Iterator[None]:
    """Cancel all running Spark jobs if the block takes longer than ``seconds``."""
    timer = Timer(seconds, spark.sparkContext.cancelAllJobs)
    timer.start()
    try:
        yield
    finally:
        timer.cancel()


def to_multiset(rows: DataFrame | Iterable[Iterable[object]]) -> Counter:
    """Convert rows to a multiset, rounding floats to ignore floating-point error."""
    local_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in local_rows
    )


def largest_partition_share(df: DataFrame) -> float:
    partition_sizes = Counter(
        partition_id for (partition_id,) in df.select(F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()
