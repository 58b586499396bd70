"""Partition a table evenly despite skew from heavily duplicated rows.

Identical rows hash to the same partition, and a random salt could reassign them when a task is retried. Instead they
are aggregated before the shuffle, shuffled as numbered bundles of bounded size, and exploded again afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartsift.operators.partitioning import broadcast_if_small
from chartsift.storage.scratch import checkpoint

_BUNDLES_PER_TASK = 16


@dataclass(frozen=True)
class TableStats:
    """A table's size and its hot keys, whose rows are duplicated often enough to cause skew."""

    total_bytes: int
    key: str
    # Each hot key with its number of rows `per_bundle`; None if there are no hot keys.
    crowds: DataFrame | None

    @classmethod
    def take(
        cls, df: DataFrame, key: str, row_bytes: Column, task_bytes: int
    ) -> TableStats:
        """Sum ``row_bytes`` and find the hot keys. The ``key`` column must be a non-null digest of the row's values."""
        bundle_bytes = max(1, task_bytes // _BUNDLES_PER_TASK)
        totals_df = df.groupBy(key).agg(
            F.count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
        )
        is_hot_key = (F.col("rows") > 1) & (F.col("bytes") > bundle_bytes)
        total_bytes, num_hot_keys = totals_df.agg(
            F.sum("bytes"), F.count_if(is_hot_key)
        ).first()
        if not num_hot_keys:
            return cls(total_bytes or 0, key, None)
        per_bundle = F.ceil(bundle_bytes / (F.col("bytes") / F.col("rows"))).alias(
            "per_bundle"
        )
        hot_keys_df = checkpoint(totals_df.filter(is_hot_key).select(key, per_bundle))
        return cls(total_bytes, key, broadcast_if_small(hot_keys_df, num_hot_keys))

    def bundled(self, df: DataFrame) -> DataFrame:
        """Collapse hot-key rows into bundles with a ``bundle`` number and ``copies`` count. Other rows get bundle 0."""
        default_cols = {"bundle": F.lit(0), "copies": F.lit(1)}
        if self.crowds is None:
            return df.withColumns(default_cols)
        counts_df = (
            df.join(self.crowds, self.key).groupBy(*df.columns, "per_bundle").count()
        )
        remaining = F.posexplode(
            F.sequence("count", F.lit(1), -F.col("per_bundle"))
        ).alias("bundle", "remaining")
        copies = F.least("remaining", "per_bundle").cast("int").alias("copies")
        bundles_df = counts_df.select("*", remaining).select(
            *df.columns, "bundle", copies
        )
        return (
            df.join(self.crowds, self.key, "left_anti")
            .withColumns(default_cols)
            .unionByName(bundles_df)
        )


def explode_bundles(bundles_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, preserving partitioning and order."""
    return bundles_df.withColumn(
        "copies", F.explode(F.sequence(F.lit(1), "copies"))
    ).drop("bundle", "copies")
