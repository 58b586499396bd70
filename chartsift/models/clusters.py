"""Cluster cohort encounters by their label profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsift.operators.cohort import Cohort
from chartsift.operators.hits import matched_rules
from chartsift.operators.partitioning import broadcast_if_small
from chartsift.operators.profiles import (
    get_history_mentions,
    multi_hot_encode,
    build_label_profiles,
)
from chartsift.schema import ENCOUNTER_COL, LABEL_COL
from chartsift.sources.warehouse import Warehouse
from chartsift.storage import files
from chartsift.storage.outputs import write_parquet
from chartsift.storage.scratch import checkpoint, resolve_output_dir


def cluster_encounter_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_clusters: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Assign each cohort encounter a ``cluster_no`` using k-means on its index and historical labels.

    Each cluster's size and mean profile are written to ``clusters``.
    """
    warehouse = Warehouse(spark, data_dir)
    rule_book = warehouse.rule_book()
    index_mentions = checkpoint(
        matched_rules(warehouse.index_notes(), rule_book.labelled())
        .select(ENCOUNTER_COL, LABEL_COL)
        .distinct()
    )
    mentions = index_mentions.union(
        get_history_mentions(
            Cohort(index_mentions), warehouse.historical_notes(), rule_book
        )
    )
    profiles = checkpoint(build_label_profiles(mentions))

    # Collapse identical profiles into a single weighted point before clustering.
    profile_counts = checkpoint(
        profiles.groupBy("labels")
        .agg(F.count("*").alias("encounters"))
        .sortWithinPartitions("labels")
    )
    assignments = _assign_clusters(
        profile_counts, rule_book.label_names, num_clusters, seed
    )
    output_path = resolve_output_dir(spark, out_dir, "profile-clusters")
    write_parquet(
        _summarize_clusters(assignments, rule_book.label_names),
        files.join(output_path, "clusters"),
    )
    return profiles.join(broadcast_if_small(assignments), "labels").select(
        ENCOUNTER_COL, F.array_join("labels", ",").alias("labels"), "cluster_no"
    )


def _assign_clusters(
    profile_counts: DataFrame, label_names: Sequence[str], num_clusters: int, seed: int
) -> DataFrame:
    if profile_counts.isEmpty():
        return profile_counts.withColumn("cluster_no", F.lit(0))
    vectors = profile_counts.withColumn(
        "features", array_to_vector(multi_hot_encode("labels", label_names))
    )
    model = KMeans(
        k=num_clusters, seed=seed, weightCol="encounters", predictionCol="cluster_no"
    ).fit(vectors)
    return model.transform(vectors).drop("features")


def _summarize_clusters(
    assignments: DataFrame, label_names: Sequence[str]
) -> DataFrame:
    cluster_size = F.sum("encounters")
    label_rates = [
        F.sum(F.array_contains("labels", name).cast("int") * F.col("encounters"))
        / cluster_size
        for name in label_names
    ]
    mean_profile = F.map_from_arrays(
        F.lit(list(label_names)).cast("array<string>"),
        F.array(label_rates).cast("array<double>"),
    )
    return assignments.groupBy("cluster_no").agg(
        cluster_size.alias("encounters"), mean_profile.alias("mean_profile")
    )
