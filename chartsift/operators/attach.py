"""Join notes or their findings to the related encounters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartsift.operators.history import in_window
from chartsift.operators.joins import salted_join
from chartsift.operators.partitioning import fits_broadcast
from chartsift.schema import PATIENT_COL
from chartsift.storage.scratch import checkpoint

# Range join bin size. Smaller bins spread a high-volume patient over more join keys but replicate each window more.
_PERIOD_DAYS = 64


def range_join(
    windows: DataFrame,
    df: DataFrame,
    day: str = "note_date",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join each row of ``df`` to every window of the same patient that contains its ``day``, bounds inclusive.

    ``windows`` must have ``studyid``, ``start_date`` and ``end_date``, and share no other column with ``df``.
    The join key includes a coarse date bin, so each row is compared only with nearby windows and a
    high-volume patient is spread over several keys. If many windows can share a patient and a bin,
    pass columns of ``windows`` as ``spread_by`` to salt the join.
    """

    def to_date_bin(date_col: str) -> Column:
        return F.floor(F.unix_date(date_col) / _PERIOD_DAYS)

    valid_windows = windows.filter(F.col("start_date") <= F.col("end_date"))
    window_bins = valid_windows.withColumn(
        "period",
        F.explode(F.sequence(to_date_bin("start_date"), to_date_bin("end_date"))),
    )
    row_bins = df.withColumn("period", to_date_bin(day))
    if spread_by:
        key = F.struct(PATIENT_COL, "period")
        window_bins, row_bins = (
            side.dropna(subset=PATIENT_COL).withColumn("period", key)
            for side in (window_bins, row_bins)
        )
        candidates = salted_join(
            window_bins, row_bins.drop(PATIENT_COL), "period", spread_by
        )
    else:
        candidates = row_bins.join(window_bins, [PATIENT_COL, "period"])
    return candidates.filter(in_window(day)).drop("period")


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], *, slice_rows: int = 500
) -> DataFrame:
    """Perform a null-safe many-to-many inner join. Shared non-key columns get the suffixes ``_x`` and ``_y``.

    The output size for a key is the product of its row counts on both sides, which Spark cannot estimate
    from the input size. To avoid skew, a key with more than ``slice_rows`` rows on the left is salted into
    slices of about that size, and the matching right rows are replicated for each slice.
    """
    spark = left.sparkSession
    shared_cols = (set(left.columns) & set(right.columns)) - set(keys)
    left = left.withColumnsRenamed({name: f"{name}_x" for name in shared_cols})
    right = right.withColumnsRenamed({name: f"{name}_y" for name in shared_cols})
    output_cols = [
        *keys,
        *(name for name in left.columns + right.columns if name not in keys),
    ]

    # Wrap the keys in a struct so that nulls compare equal.
    left = left.withColumn("join_key", F.struct(*keys))
    right = right.withColumn("join_key", F.struct(*keys)).drop(*keys)
    slice_counts = left.groupBy("join_key").agg(
        F.ceil(F.count("*") / slice_rows).alias("slices")
    )
    hot_keys = checkpoint(slice_counts.filter(F.col("slices") > 1))
    hot_key_count = hot_keys.count()
    if hot_key_count == 0:
        return left.join(right, "join_key").select(output_cols)

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        df = df.join(
            F.broadcast(hot_keys) if fits_broadcast(spark, hot_key_count) else hot_keys,
            "join_key",
            "left",
        )
        # An explicit partition count stops adaptive query execution from coalescing the small input partitions.
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return (
            df.withColumn("slice_no", salt)
            .drop("slices")
            .repartition(num_partitions, "join_key", "slice_no")
        )

    # Duplicate rows hash to the same salt, so group them and distribute them in batches of at most `slice_rows`.
    num_slices = F.coalesce("slices", F.lit(1))
    batch_index = F.col("lot")
    row_counts = left.groupBy(left.columns).agg(F.count("*").alias("copies"))
    batches = row_counts.withColumn(
        "lot", F.explode(F.sequence(F.lit(0), F.ceil(F.col("copies") / slice_rows) - 1))
    )
    salted_left = salt_and_repartition(
        batches,
        (F.pmod(F.xxhash64(*left.columns), num_slices) + batch_index) % num_slices,
    )
    replicated_right = salt_and_repartition(
        right, F.explode(F.sequence(F.lit(0), num_slices - 1))
    )
    copy_index = F.explode(
        F.sequence(
            F.lit(1),
            F.least(F.col("copies") - batch_index * slice_rows, F.lit(slice_rows)),
        )
    )
    return (
        salted_left.withColumn("copy", copy_index)
        .join(replicated_right, ["join_key", "slice_no"])
        .select(output_cols)
    )
