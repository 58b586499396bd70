"""Write results as CSV or Parquet. Existing output is never overwritten."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Timestamp format used in output directory and table names.
TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"

# Standard CSV: quotes are escaped by doubling, backslashes are literal and surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Limit rows per file: multiline CSV is not splittable, so each file is read by a single task.
_CSV_FILE_ROWS = 1_000_000

Result = TypeVar("Result")


def new_timestamp() -> str:
    return datetime.now().strftime(TIMESTAMP_FORMAT)


def write_csv(rows: DataFrame, folder: str, separator: str = ",") -> DataFrame:
    """Write a directory of CSV files with headers and return a DataFrame that reads them back."""
    rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_CSV_FILE_ROWS).csv(
        folder, sep=separator
    )
    return read_csv(rows.sparkSession, folder, rows.schema, separator)


def read_csv(
    spark: SparkSession, folder: str, schema: StructType | str, separator: str = ","
) -> DataFrame:
    """Read the output of ``write_csv``, preserving values exactly."""
    # With the default nullValue, Spark would also read a quoted empty string as null.
    return spark.read.options(**_CSV_OPTIONS).csv(
        folder, schema, sep=separator, multiLine=True, nullValue="\0null\0"
    )


def write_parquet(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    rows.write.partitionBy(*partition_by).parquet(folder)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(folder).select(rows.columns)
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
