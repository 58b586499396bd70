"""Data quality checks for the input extracts before a run and for the feature tables before publishing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartsift.operators.extracts import LOOKBACK_DAYS
from chartsift.operators.features import build_features
from chartsift.operators.frames import union_all
from chartsift.operators.history import in_window, index_encounter, is_own_encounter
from chartsift.operators.patients import patient_groups
from chartsift.schema import (
    DATASETS,
    ENCOUNTER_COL,
    HISTORICAL,
    INDEX,
    LABEL_COL,
    PATIENT_COL,
    TEXT_COL,
    required_columns,
)
from chartsift.sources.warehouse import Warehouse

# The widths of the text columns in the model's target tables.
MAX_LABEL_LENGTH = 50
MAX_TEXT_LENGTH = 250


def check_input_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failing rows for each extract and check.

    Both extracts are checked for ``null_field``, ``no_text``, ``bad_window`` and ``repeated_row``. Index notes
    are also checked for ``several_patients`` in one encounter, and historical notes for ``own_encounter``,
    ``outside_window`` and an index encounter that is missing (``unknown_index``) or belongs to a different
    patient (``other_patient``).
    """
    notes = Warehouse(spark, data_dir).all_notes()
    return union_all([_run_row_checks(notes), _run_encounter_checks(notes)])


def check_output_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that violate the model's target table constraints, per feature table, encounter and ``violation``."""
    warehouse = Warehouse(spark, data_dir)
    features = build_features(
        warehouse.index_notes(), warehouse.historical_notes(), warehouse.rule_book()
    ).stacked()
    is_parent = F.col("table_name") == "nlp_positive"
    row_violations = {
        "null_id": F.col(ENCOUNTER_COL).isNull(),
        "null_date": ~is_parent & F.col("note_date").isNull(),
        "label_too_long": F.length(LABEL_COL) > MAX_LABEL_LENGTH,
        "text_too_long": F.length("text_string") > MAX_TEXT_LENGTH,
    }
    counts = features.groupBy("table_name", ENCOUNTER_COL).agg(
        F.count("*").alias("rows"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in row_violations.items()
        ),
    )
    # After the aggregation, each encounter has at most one row per table.
    parent_count = F.sum(F.when(is_parent, F.col("rows")).otherwise(0)).over(
        Window.partitionBy(ENCOUNTER_COL)
    )
    key_violations = {
        "repeated_id": is_parent & (parent_count > 1),
        "no_parent": parent_count == 0,
    }
    has_id = F.col(ENCOUNTER_COL).isNotNull()
    return (
        counts.withColumns(
            {
                name: F.when(has_id & condition, F.col("rows"))
                for name, condition in key_violations.items()
            }
        )
        .unpivot(
            ["table_name", ENCOUNTER_COL],
            [*row_violations, *key_violations],
            "violation",
            "bad_rows",
        )
        .filter(F.col("bad_rows") > 0)
    )


def link_patient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patient ids linked by shared encounters, using the smallest id in each group as the group id."""
    return patient_groups(Warehouse(spark, data_dir).all_notes())


def _run_row_checks(notes: DataFrame) -> DataFrame:
    # Compare rows by a hash of the note text to avoid shuffling the full text.
    hashed_notes = notes.withColumns(
        {"digest": F.sha2(TEXT_COL, 256), "has_text": F.col(TEXT_COL) != ""}
    ).drop(TEXT_COL)
    row_counts = hashed_notes.groupBy(hashed_notes.columns).agg(
        F.count("*").alias("copies")
    )

    def row_count_if(condition: Column) -> Column:
        return F.when(condition, F.col("copies"))

    checks = {
        (HISTORICAL, "own_encounter"): row_count_if(is_own_encounter()),
        (HISTORICAL, "outside_window"): row_count_if(
            ~in_window() & ~_any_null(["start_date", "end_date"])
        ),
    }
    for dataset in DATASETS:
        non_text_columns = [
            name for name in required_columns(dataset) if name != TEXT_COL
        ]
        checks |= {
            (dataset, "null_field"): row_count_if(_any_null(non_text_columns)),
            (dataset, "no_text"): row_count_if(~F.col("has_text").eqNullSafe(True)),
            (dataset, "bad_window"): row_count_if(
                F.datediff("end_date", "start_date") != LOOKBACK_DAYS - 1
            ),
            (dataset, "repeated_row"): F.col("copies") - 1,
        }
    return _aggregate_check_results(
        row_counts,
        {
            key: F.when(F.col("dataset") == key[0], failure_count)
            for key, failure_count in checks.items()
        },
    )


def _run_encounter_checks(notes: DataFrame) -> DataFrame:
    # Use a two-level aggregation over both extracts instead of joins, where one encounter could be a hot key.
    is_index = F.col("dataset") == INDEX
    encounter_patient_counts = (
        notes.withColumn("encounter", index_encounter())
        .dropna(subset="encounter")
        .groupBy("encounter", PATIENT_COL)
        .agg(
            F.count_if(is_index).alias("index_rows"),
            F.count_if(~is_index).alias("history_rows"),
        )
    )
    has_patient = F.col(PATIENT_COL).isNotNull()
    in_index = F.col("index_rows") > 0
    encounter_counts = encounter_patient_counts.groupBy("encounter").agg(
        F.count_if(has_patient & in_index).alias("patients"),
        F.sum(F.when(has_patient & ~in_index, F.col("history_rows"))).alias(
            "stranger_rows"
        ),
        F.sum("index_rows").alias("index_rows"),
        F.sum("history_rows").alias("history_rows"),
    )
    checks = {
        (INDEX, "several_patients"): F.when(F.col("patients") > 1, F.col("index_rows")),
        (HISTORICAL, "unknown_index"): F.when(~in_index, F.col("history_rows")),
        (HISTORICAL, "other_patient"): F.when(in_index, F.col("stranger_rows")),
    }
    return _aggregate_check_results(encounter_counts, checks)


def _aggregate_check_results(
    df: DataFrame, checks: Mapping[tuple[str, str], Column]
) -> DataFrame:
    results = [
        F.struct(
            F.lit(dataset).alias("dataset"),
            F.lit(name).alias("check_name"),
            F.coalesce(F.sum(failure_count), F.lit(0)).alias("bad_rows"),
        )
        for (dataset, name), failure_count in checks.items()
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def _any_null(columns: list[str]) -> Column:
    return F.greatest(*(F.col(name).isNull() for name in columns))
