"""General DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartsift.functions.expressions import nested_literal
from chartsift.schema import HISTORICAL, INDEX


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_extracts(index_df: DataFrame, historical_df: DataFrame) -> DataFrame:
    """Union both extracts, adding a ``dataset`` column that identifies the source."""
    extracts = {INDEX: index_df, HISTORICAL: historical_df}
    return union_all(
        df.withColumn("dataset", F.lit(name)) for name, df in extracts.items()
    )


def create_local_table(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a DataFrame from configuration rows without requiring a Python worker."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(nested_literal(rows, f"array<struct<{schema}>>"))
    )


def with_pushdown_barrier(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent downstream filters from re-evaluating its expression.

    Predicate pushdown moves a filter below a projection by inlining the projected expression.
    The optimizer does not do this for generator output.
    """
    return df.withColumn(col_name, F.explode(F.array(expr)))


def compare_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row in ``before`` and ``after``. Nulls compare equal."""
    unioned = union_all(
        [
            before.withColumn("is_after", F.lit(False)),
            after.withColumn("is_after", F.lit(True)),
        ]
    )
    is_after = F.col("is_after")
    return unioned.groupBy(before.columns).agg(
        F.count_if(~is_after).alias("before"), F.count_if(is_after).alias("after")
    )


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per group, numbered from 1 in ``rank_col``.

    Spark applies the window group limit in each task before the shuffle, so groups can be arbitrarily large.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n)


def digest_agg(*columns: Column | str) -> Column:
    """Return an aggregate expression that computes an order-independent content hash of the rows."""
    values = [
        F.col(column) if isinstance(column, str) else column for column in columns
    ]
    # xxhash64 skips nulls, so also hash each column's null flag.
    row_hash = F.xxhash64(*values, *(value.isNull() for value in values))
    return F.md5(F.concat_ws(":", F.count("*"), F.sum(row_hash.cast("decimal(20, 0)"))))


def table_digest(df: DataFrame) -> str:
    return df.agg(digest_agg(*df.columns)).first()[0]
