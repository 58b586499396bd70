"""Reports for reviewing hits and identifying false positives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsift.functions.context import (
    NEGATION_CONTEXT,
    NEGATION_CUES,
    is_negated,
    snippet,
)
from chartsift.operators.frames import top_n_per_group
from chartsift.operators.hits import annotate
from chartsift.schema import LABEL_COL, PATIENT_COL
from chartsift.sources.warehouse import Warehouse
from chartsift.storage.scratch import checkpoint


def copied_forward_hits(
    spark: SparkSession, data_dir: str, context: int = 30
) -> DataFrame:
    """Find snippets around labelled hits that are repeated verbatim in a patient's notes on multiple dates."""
    hits = _get_labelled_hits(spark, data_dir, context).filter(
        F.col(PATIENT_COL).isNotNull() & F.col("note_date").isNotNull()
    )
    snippet_stats = hits.groupBy(
        PATIENT_COL, LABEL_COL, snippet().alias("snippet")
    ).agg(
        F.count_distinct("note_date").alias("mention_dates"),
        F.min("note_date").alias("first_date"),
        F.max("note_date").alias("last_date"),
        F.count_distinct("note_id").alias("notes"),
    )
    return snippet_stats.filter(F.col("mention_dates") > 1)


def negated_hit_rates(
    spark: SparkSession,
    data_dir: str,
    cues: Sequence[str] = NEGATION_CUES,
    context: int = NEGATION_CONTEXT,
) -> DataFrame:
    """Compute the share of hits that follow a negation cue in the same sentence, per extract and label."""
    return (
        _get_labelled_hits(spark, data_dir, context)
        .groupBy("dataset", LABEL_COL)
        .agg(
            F.count("*").alias("hits"),
            F.count_if(is_negated(cues)).alias("negated_hits"),
        )
        .withColumn("negated_share", F.col("negated_hits") / F.col("hits"))
    )


def review_sample(
    spark: SparkSession, data_dir: str, per_label: int = 25, context: int = 40
) -> DataFrame:
    """Return a sample of hits for chart review, stratified by label, with ``stratum_size`` for weighting.

    Hits are ranked by the MD5 hash of ``note_id:rule_id:hit_pos``, so the sample is reproducible.
    """
    key_cols = ["note_id", "rule_id", "hit_pos"]
    hits = _get_labelled_hits(spark, data_dir, context)
    candidates = checkpoint(
        hits.select(LABEL_COL, *key_cols, snippet().alias("snippet")).distinct()
    )
    stratum_sizes = candidates.groupBy(LABEL_COL).agg(
        F.count("*").alias("stratum_size")
    )
    key_hash = F.md5(F.concat_ws(":", *key_cols))
    sample = top_n_per_group(
        candidates, LABEL_COL, [key_hash, F.col("snippet")], per_label, "draw_no"
    )
    return sample.join(stratum_sizes, LABEL_COL).select(
        LABEL_COL, "draw_no", *key_cols, "snippet", "stratum_size"
    )


def top_captures(spark: SparkSession, data_dir: str, per_label: int = 10) -> DataFrame:
    """Return the most frequent lowercased captures for each label, ranked by distinct note count."""
    capture_counts = (
        _get_labelled_hits(spark, data_dir)
        .groupBy(LABEL_COL, F.lower("capture").alias("wording"))
        .agg(
            F.count_distinct("note_id").alias("notes"),
            F.count_distinct(PATIENT_COL).alias("patients"),
        )
    )
    ranked = top_n_per_group(
        capture_counts,
        LABEL_COL,
        [F.desc("notes"), F.col("wording")],
        per_label,
        "place",
    )
    return ranked.select(LABEL_COL, "place", "wording", "notes", "patients")


def _get_labelled_hits(
    spark: SparkSession, data_dir: str, context: int = 0
) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    return annotate(
        warehouse.all_notes(), warehouse.rule_book().labelled(), context=context
    )
