"""Bloom filter, salted and broadcast joins for large or skewed inputs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartsift.operators.partitioning import fits_broadcast

FILTER_WORDS_SETTING = "spark.chartsift.keyFilterWords"
DEFAULT_FILTER_WORDS = 1 << 20

SALTS = 4096
_SALT = "_chartsift_salt"
_OTHER_SALT = "_chartsift_other_salt"
_OTHER_KEY = "_chartsift_key"
_HOT_KEY = "_chartsift_hot_key"
_KEY_ROWS = "_chartsift_key_rows"
_WORD = "_filter_word"
_BITS = "_filter_bits"


def bloom_filter_by_keys(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` may be in the single-column ``keys_df``, without shuffling ``df``.

    Uses a blocked Bloom filter that sets four bits per key in one 64-bit word. The filter is broadcast as a table
    of its non-zero words, capped at ``spark.chartsift.keyFilterWords`` rows regardless of the key count. There are
    no false negatives, and null keys are supported. The false positive rate is about 1% at five keys per word and
    rises as the filter fills up, so follow this with an exact join.
    """
    return df.join(*_build_bloom_filter(df, key, keys_df), "left_semi")


def with_bloom_filter_flag(
    df: DataFrame, flag_col: str, key: Column, keys_df: DataFrame
) -> DataFrame:
    """Add a boolean column flagging the rows that ``bloom_filter_by_keys`` would keep."""
    joined = df.join(*_build_bloom_filter(df, key, keys_df), "left")
    return joined.withColumn(flag_col, F.col(_BITS).isNotNull()).drop(_WORD, _BITS)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a null-safe join on ``key``, salting the hot keys of ``left`` with a hash of ``salt_cols``.

    A key is hot if it has more than ``1 / SALTS`` of the rows, so fewer than ``SALTS`` keys are broadcast at any
    input size. Only the hot-key rows of ``right`` are replicated, at most ``SALTS`` times. Finding hot keys takes
    an extra read of just the ``key`` column, so ``left`` should be a plain scan or materialized.
    """
    key_counts = left.groupBy(F.col(key).alias(_HOT_KEY)).agg(
        F.count("*").alias(_KEY_ROWS)
    )
    hot_keys = key_counts.filter(
        F.col(_KEY_ROWS) * SALTS > key_counts.agg(F.sum(_KEY_ROWS)).scalar()
    ).hint("broadcast")
    num_salts = F.least(F.coalesce(_KEY_ROWS, F.lit(1)), F.lit(SALTS))

    def add_salt(df: DataFrame, col_name: str, salt: Column) -> DataFrame:
        with_counts = df.join(hot_keys, F.col(key).eqNullSafe(F.col(_HOT_KEY)), "left")
        return with_counts.withColumn(col_name, salt).drop(_HOT_KEY, _KEY_ROWS)

    salted_left = add_salt(left, _SALT, F.pmod(F.xxhash64(*salt_cols), num_salts))
    replicated_right = add_salt(
        right, _OTHER_SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).withColumnRenamed(key, _OTHER_KEY)
    join_condition = F.col(key).eqNullSafe(F.col(_OTHER_KEY)) & (
        F.col(_SALT) == F.col(_OTHER_SALT)
    )
    return salted_left.join(replicated_right, join_condition, how).drop(
        _OTHER_KEY, _SALT, _OTHER_SALT
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    max_lookup_rows: int,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join on a non-null ``key``, broadcasting if ``max_lookup_rows`` is small enough and salting otherwise."""
    if fits_broadcast(df.sparkSession, max_lookup_rows):
        return df.join(lookup_df.hint("broadcast"), key, how)
    return salted_join(df, lookup_df, key, salt_cols, how)


def _build_bloom_filter(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, Column]:
    """Return the Bloom filter table and the join condition that tests for membership."""
    num_words = int(
        df.sparkSession.conf.get(FILTER_WORDS_SETTING, str(DEFAULT_FILTER_WORDS))
    )
    # Cast both sides to a common type, since equal values of different types can hash differently.
    common_type = (
        df.select(F.coalesce(key, F.lit(None).cast(keys_df.schema[0].dataType)))
        .schema[0]
        .dataType
    )

    def hash_to_index_and_mask(value: Column) -> tuple[Column, Column]:
        key_hash = F.xxhash64(value.cast(common_type))
        shifts = (
            F.shiftrightunsigned(key_hash, offset).cast("int")
            for offset in (40, 46, 52, 58)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), shift)
            for shift in shifts
        )
        return F.pmod(key_hash, F.lit(num_words)), reduce(
            lambda left, right: left.bitwiseOR(right), bits
        )

    word_index, mask = hash_to_index_and_mask(keys_df[0])
    bloom_filter = keys_df.groupBy(word_index.alias(_WORD)).agg(
        F.bit_or(mask).alias(_BITS)
    )
    word_index, mask = hash_to_index_and_mask(key)
    return bloom_filter.hint("broadcast"), (word_index == F.col(_WORD)) & (
        mask.bitwiseAND(F.bitwise_not(_BITS)) == 0
    )
