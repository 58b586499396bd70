"""File utilities built on the Hadoop FileSystem API, so they work on any file system that Spark can read."""

from __future__ import annotations

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Spark's marker, metadata and temporary files, plus partition directories, which are read despite a leading underscore.
_SPARK_INTERNAL_NAME_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_(?:common_)?metadata|\..*\.crc|_.*=.*"
)


def join(base_path: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(base_path).rstrip("/"), *segments])


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def count_input_files(df: DataFrame) -> int:
    """Return ``len(df.inputFiles())`` without copying the paths to Python."""
    return len(df._jdf.inputFiles())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def total_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def list_hidden_paths(spark: SparkSession, path: str) -> list[str]:
    """Recursively list the hidden files and directories that Spark's readers skip, excluding Spark's internal files."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.isDirectory(hadoop_path):
        return (
            [path]
            if hadoop_path.getName().startswith((".", "_")) and fs.exists(hadoop_path)
            else []
        )
    hidden_paths, glob_prefix = [], re.sub(
        r"[*?\[\]{}\\]", r"\\\g<0>", str(path).rstrip("/")
    )
    # Filter with globs in the JVM so that only hidden paths are copied to Python.
    while len(fs.globStatus(_get_filesystem_and_path(spark, f"{glob_prefix}/*")[1])):
        hidden_paths += (
            status.getPath().toString()
            for status in fs.globStatus(
                _get_filesystem_and_path(spark, f"{glob_prefix}/[._]*")[1]
            )
        )
        glob_prefix += "/[^._]*"
    return [
        hidden_path
        for hidden_path in hidden_paths
        if not _SPARK_INTERNAL_NAME_PATTERN.fullmatch(hidden_path.rpartition("/")[2])
    ]


def get_input_files_df(df: DataFrame) -> DataFrame:
    """Return ``df.inputFiles()`` as a DataFrame with a ``value`` column, without copying the paths to Python."""
    spark = df.sparkSession
    paths = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> None:
    """Write a small file atomically by renaming a temporary file. Fail if the target already exists."""
    fs, target_path = _get_filesystem_and_path(spark, join(folder, name))
    _, temp_path = _get_filesystem_and_path(spark, join(folder, f".{uuid.uuid4().hex}"))
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(join(folder, name))


def rename(spark: SparkSession, folder: str, name: str, new_name: str) -> None:
    fs, source_path = _get_filesystem_and_path(spark, join(folder, name))
    if not fs.rename(
        source_path, _get_filesystem_and_path(spark, join(folder, new_name))[1]
    ):
        raise OSError(f"cannot rename {join(folder, name)} to {new_name}")


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
