from pyspark.sql import functions as F

from chartsift.operators.joins import (
    FILTER_WORDS_SETTING,
    salted_join,
    bloom_filter_by_keys,
)
from tests.support.sessions import (
    NO_AQE_SETTINGS,
    to_multiset,
    largest_partition_share,
    settings,
)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).select(F.nullif("id", F.lit(7)).alias("key"))
    keys_df = df.filter((F.col("key") % 40 == 0) | F.col("key").isNull())
    with settings(spark, {FILTER_WORDS_SETTING: "100"}):
        matched_keys = {
            row.key for row in bloom_filter_by_keys(df, F.col("key"), keys_df).collect()
        }
    assert matched_keys >= {None, *range(0, 20_000, 40)}
    assert len(matched_keys) < 501 + 0.03 * 20_000


def test_salted_join_matches_unsalted_join_and_avoids_skew(spark):
    skewed_df = spark.range(3000).select(
        "id", F.when(F.col("id") % 5 == 0, F.col("id")).alias("key")
    )
    lookup_df = spark.createDataFrame(
        [(None, "hot"), (5, "five"), (6, "unused")], "key bigint, name string"
    )
    with settings(spark, NO_AQE_SETTINGS):
        joined_df = salted_join(skewed_df, lookup_df, "key", ["id"], "left")
        assert largest_partition_share(joined_df) < 0.25
        assert to_multiset(joined_df) == to_multiset(
            (n, None, "hot") if n % 5 else (n, n, {5: "five"}.get(n))
            for n in range(3000)
        )


def test_salted_join_scans_salt_source_column_once_and_matches_non_skewed_keys(
    spark, tmp_path
):
    key = F.when(F.col("id") % 3 > 0, F.col("id") % 5000).otherwise(-1).alias("key")
    spark.range(30_000).select(
        key, F.col("id").cast("string").alias("text")
    ).write.parquet(str(tmp_path / "rows"))
    skewed_df = spark.read.parquet(str(tmp_path / "rows"))
    lookup_df = spark.range(-1, 2500).select(
        F.col("id").cast("int").alias("key"), F.explode(F.lit([1, 2])).alias("value")
    )
    with settings(spark, NO_AQE_SETTINGS):
        joined_df = salted_join(skewed_df, lookup_df, "key", ["text"])
        assert (
            joined_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("text:string")
            == 1
        )
        assert largest_partition_share(joined_df) < 0.25
        assert to_multiset(joined_df) == to_multiset(skewed_df.join(lookup_df, "key"))
