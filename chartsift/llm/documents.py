"""Shared helpers for corpus operators: standard document columns and model broadcasting."""

from __future__ import annotations

import pickle
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsift.operators.partitioning import repartition_if_small


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``, repartitioning small inputs to use every core."""
    return repartition_if_small(docs.select("doc_id", sanitize_text().alias("text")))


def get_column_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def identity() -> Column:
    """Build a composite key that disambiguates null or duplicate ids by text hash. Sorts by ``doc_id``, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("no_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a fixed-size model and its code once per Python worker, so executors need not install the package."""
    return spark.sparkContext.broadcast(_Pickled(cloudpickle.dumps(model)))


@dataclass
class _Pickled:
    data: bytes

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.data,)
