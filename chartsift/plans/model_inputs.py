"""Jobs that build model features and supporting evidence from a cohort's history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsift.functions.context import snippet
from chartsift.operators.cohort import Cohort
from chartsift.operators.extracts import LOOKBACK_DAYS
from chartsift.operators.features import (
    build_features,
    cohort_model_table,
    feature_matrix,
)
from chartsift.operators.history import drop_own_encounter
from chartsift.operators.hits import annotate, matched_rules
from chartsift.rules import RuleBook
from chartsift.schema import ENCOUNTER_COL, INDEX_ENCOUNTER_COL, LABEL_COL
from chartsift.sources.warehouse import Warehouse
from chartsift.storage.scratch import checkpoint


def build_model_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cohort encounter, with ``note_count`` and a date count for each of the 13 standard labels."""
    warehouse = Warehouse(spark, data_dir)
    tables = build_features(
        warehouse.index_notes(), warehouse.historical_notes(), warehouse.rule_book()
    )
    return feature_matrix(tables, RuleBook().label_names)


def label_recency_features(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = (30, 90, 180, 365)
) -> DataFrame:
    """Compute recency and mention date counts within each horizon (in days) per cohort encounter and label."""
    warehouse = Warehouse(spark, data_dir)
    rule_book = warehouse.rule_book()
    model_df = cohort_model_table(
        Cohort.find(warehouse.index_notes(), rule_book),
        warehouse.historical_notes(),
        rule_book,
    )
    encounters = warehouse.table("encounters").select(
        F.col(ENCOUNTER_COL).alias(INDEX_ENCOUNTER_COL), "enc_date"
    )
    days_before = F.datediff("enc_date", "note_date")
    return (
        model_df.join(encounters, INDEX_ENCOUNTER_COL)
        .filter(days_before.between(1, LOOKBACK_DAYS))
        .groupBy(INDEX_ENCOUNTER_COL, LABEL_COL)
        .agg(
            F.min(days_before).alias("days_since_last"),
            F.max(days_before).alias("days_since_first"),
            *(
                F.count_if(days_before <= horizon).alias(f"dates_{horizon}")
                for horizon in horizons
            ),
        )
    )


def label_onset_at_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each label of a cohort encounter as ``new`` at that encounter, ``continuing`` or ``history_only``."""
    warehouse = Warehouse(spark, data_dir)
    rule_book = warehouse.rule_book().labelled()
    index_labels = checkpoint(
        matched_rules(warehouse.index_notes(), rule_book)
        .select(ENCOUNTER_COL, LABEL_COL)
        .dropna()
        .distinct()
    )
    history_labels = (
        cohort_model_table(
            Cohort(index_labels), warehouse.historical_notes(), rule_book
        )
        .groupBy(F.col(INDEX_ENCOUNTER_COL).alias(ENCOUNTER_COL), LABEL_COL)
        .agg(
            F.count("note_date").alias("history_dates"),
            F.min("note_date").alias("first_history_date"),
        )
    )
    status = (
        F.when(F.col("history_dates").isNull(), "new")
        .when(F.col("at_index"), "continuing")
        .otherwise("history_only")
    )
    return (
        index_labels.withColumn("at_index", F.lit(True))
        .join(history_labels, [ENCOUNTER_COL, LABEL_COL], "full")
        .select(
            ENCOUNTER_COL,
            LABEL_COL,
            status.alias("status"),
            "history_dates",
            "first_history_date",
        )
        .fillna(0, "history_dates")
    )


def feature_evidence(
    spark: SparkSession, data_dir: str, context: int = 40
) -> DataFrame:
    """Return the number of supporting notes and rules, and the first snippet, for each ``nlp_model`` row."""
    warehouse = Warehouse(spark, data_dir)
    rule_book = warehouse.rule_book().labelled()
    cohort = Cohort.find(warehouse.index_notes(), rule_book)
    hits = annotate(
        cohort.screen(drop_own_encounter(warehouse.historical_notes())),
        rule_book,
        context=context,
        offsets=True,
    )
    group_cols = [INDEX_ENCOUNTER_COL, "note_date", LABEL_COL]
    evidence = hits.groupBy(*group_cols).agg(
        F.count_distinct("note_id").alias("notes"),
        F.size(F.collect_set("rule_id")).cast("bigint").alias("rules"),
        F.min(
            F.struct("note_id", "start_offset", "rule_id", snippet().alias("snippet"))
        ).alias("first"),
    )
    return cohort.select(evidence).select(
        *group_cols, "notes", "rules", "first.note_id", "first.rule_id", "first.snippet"
    )
