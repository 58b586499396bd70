"""Reports on label distribution across encounters, patients and time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartsift.operators.cohort import Cohort
from chartsift.operators.frames import union_all
from chartsift.operators.hits import label_table, matched_rules
from chartsift.operators.profiles import (
    get_history_mentions,
    build_label_profiles,
    count_outcome_profiles,
)
from chartsift.schema import LABEL_COL, PATIENT_COL
from chartsift.sources.warehouse import Warehouse
from chartsift.storage import files
from chartsift.storage.outputs import write_parquet
from chartsift.storage.scratch import checkpoint, resolve_output_dir

# Each HyperLogLog sketch has 2^14 buckets: at most 16 kB, with a standard error below 1%.
_SKETCH_LG_CONFIG_K = 14


def label_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the encounters whose history contains each pair of labels, and compute the pair's ``lift``."""
    warehouse = Warehouse(spark, data_dir)
    rule_book = warehouse.rule_book()
    mentions = get_history_mentions(
        Cohort.find(warehouse.index_notes(), rule_book),
        warehouse.historical_notes(),
        rule_book,
    )
    # Pre-aggregate identical profiles so that pairs are generated per label combination, not per encounter.
    profiles = checkpoint(
        build_label_profiles(mentions)
        .groupBy("labels")
        .agg(F.count("*").alias("encounters"))
    )

    exploded = profiles.withColumn("label_a", F.explode("labels"))
    label_counts = exploded.groupBy("label_a").agg(F.sum("encounters").alias("with_a"))
    pairs = exploded.withColumn(
        "label_b", F.explode(F.filter("labels", lambda label: label > F.col("label_a")))
    )
    total_encounters = profiles.agg(F.sum("encounters")).scalar()
    return (
        pairs.groupBy("label_a", "label_b")
        .agg(F.sum("encounters").alias("with_both"))
        .join(label_counts, "label_a")
        .join(label_counts.toDF("label_b", "with_b"), "label_b")
        .select("label_a", "label_b", "with_a", "with_b", "with_both")
        .withColumn(
            "lift",
            _to_double("with_both")
            * total_encounters
            / (_to_double("with_a") * F.col("with_b")),
        )
    )


def label_outcome_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2x2 contingency table and smoothed odds ratio for each history label against later need for care."""
    warehouse = Warehouse(spark, data_dir)
    rule_book = warehouse.rule_book()
    cohort = Cohort.find(warehouse.index_notes(), rule_book)
    profiles = checkpoint(
        count_outcome_profiles(
            cohort,
            warehouse.historical_notes(),
            warehouse.table("encounter_outcomes"),
            rule_book,
        )
    )

    def count_cases(outcome: int) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("needed_care") == outcome, F.col("cases"))), F.lit(0)
        )

    def smooth(col_name: str) -> Column:
        return F.col(col_name) + 0.5

    by_label = profiles.withColumn(LABEL_COL, F.explode("labels")).groupBy(LABEL_COL)
    counts = by_label.agg(
        count_cases(1).alias("label_care"), count_cases(0).alias("label_no_care")
    )
    odds_ratio = (smooth("label_care") * smooth("other_no_care")) / (
        smooth("label_no_care") * smooth("other_care")
    )
    return (
        label_table(spark, rule_book)
        .join(counts, LABEL_COL, "left")
        .fillna(0)
        .withColumn(
            "other_care", profiles.agg(count_cases(1)).scalar() - F.col("label_care")
        )
        .withColumn(
            "other_no_care",
            profiles.agg(count_cases(0)).scalar() - F.col("label_no_care"),
        )
        .withColumn("odds_ratio", odds_ratio)
    )


def patient_label_episodes(
    spark: SparkSession, data_dir: str, max_gap_days: int = 30
) -> DataFrame:
    """Sessionize each patient's mentions of a label into episodes, splitting on gaps longer than ``max_gap_days``."""
    # Deduplication limits each window partition to one row per date, regardless of the number of notes.
    mention_dates = _get_dated_mentions(Warehouse(spark, data_dir)).distinct()
    window = Window.partitionBy(PATIENT_COL, LABEL_COL).orderBy("note_date")
    gap_days = F.datediff("note_date", F.lag("note_date").over(window))
    return (
        mention_dates.withColumn(
            "is_start", gap_days.isNull() | (gap_days > max_gap_days)
        )
        .withColumn("episode_no", F.count_if("is_start").over(window).cast("int"))
        .groupBy(PATIENT_COL, LABEL_COL, "episode_no")
        .agg(
            F.min("note_date").alias("first_date"),
            F.max("note_date").alias("last_date"),
            F.count("*").alias("mention_dates"),
        )
    )


def approx_patients_per_label(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct patients per label and month, plus a total per label in rows with a null month.

    One sketch per label and month is written to ``patient_sketches``; see ``estimate_patients_between``.
    """
    month = F.trunc("note_date", "month").alias("note_month")
    sketch = F.hll_sketch_agg(PATIENT_COL, _SKETCH_LG_CONFIG_K).alias("sketch")
    sketches = (
        _get_dated_mentions(Warehouse(spark, data_dir))
        .groupBy(LABEL_COL, month)
        .agg(sketch)
    )
    stored_sketches = write_parquet(
        sketches,
        files.join(resolve_output_dir(spark, out_dir, "patients"), "patient_sketches"),
    )
    monthly_counts = stored_sketches.select(
        LABEL_COL, "note_month", F.hll_sketch_estimate("sketch").alias("patients")
    )
    return union_all([monthly_counts, estimate_patients_between(stored_sketches)])


def estimate_patients_between(
    sketches: DataFrame, start_month: date | None = None, end_month: date | None = None
) -> DataFrame:
    """Estimate distinct patients per label over an inclusive range of months, using only the stored sketches."""
    if start_month is not None:
        sketches = sketches.filter(F.col("note_month") >= start_month.replace(day=1))
    if end_month is not None:
        sketches = sketches.filter(F.col("note_month") <= end_month)
    return sketches.groupBy(LABEL_COL).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("patients")
    )


def _get_dated_mentions(warehouse: Warehouse) -> DataFrame:
    notes = warehouse.all_notes().filter(
        F.col(PATIENT_COL).isNotNull() & F.col("note_date").isNotNull()
    )
    return matched_rules(notes, warehouse.rule_book().labelled()).select(
        PATIENT_COL, LABEL_COL, "note_date"
    )


def _to_double(col_name: str) -> Column:
    """Cast a count column to double to avoid integer overflow when multiplying large counts."""
    return F.col(col_name).cast("double")
