"""Streaming jobs that incrementally update the feature tables as new extract data arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsift.operators.cohort import Cohort, cohort_ids
from chartsift.operators.features import index_table, model_table
from chartsift.operators.hits import annotate, matched_rules, with_rules
from chartsift.rules import RuleBook
from chartsift.schema import ENCOUNTER_COL, INDEX_ENCOUNTER_COL, PATIENT_COL
from chartsift.sources.warehouse import Warehouse
from chartsift.storage.tables import DELETED_COL, MergeTable
from chartsift.streaming.runner import StreamRun


def stream_nlp_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Annotate incoming index notes and append the resulting rows to ``nlp_index``."""
    warehouse = Warehouse(spark, data_dir)
    index_df = index_table(
        annotate(warehouse.stream("index_notes"), warehouse.rule_book().labelled())
    )
    return StreamRun.at(spark, out_dir, "index-stream", interval).append(
        index_df, "nlp_index"
    )


def stream_nlp_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append each row to ``nlp_model`` once both its historical note and a qualifying index note have arrived.

    Both streams are deduplicated before the join, so the join state holds one row per encounter on one
    side and at most one per date and label on the other, regardless of how many notes an encounter has.
    """
    warehouse = Warehouse(spark, data_dir)
    rule_book = warehouse.rule_book().labelled()
    cohort_df = cohort_ids(warehouse.stream("index_notes"), rule_book)
    candidates = model_table(
        matched_rules(warehouse.stream("historical_notes"), rule_book)
    )
    model_df = candidates.join(
        cohort_df, F.col(INDEX_ENCOUNTER_COL).eqNullSafe(F.col(ENCOUNTER_COL))
    ).drop(ENCOUNTER_COL)
    return StreamRun.at(spark, out_dir, "model-stream", interval).append(
        model_df, "nlp_model"
    )


def stream_nlp_positive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert into ``nlp_positive`` as historical notes arrive. The index notes, and thus the cohort, are static."""
    warehouse = Warehouse(spark, data_dir)
    rule_book = warehouse.rule_book()
    counts = running_counts(
        warehouse.stream("historical_notes"),
        Cohort.find(warehouse.index_notes(), rule_book),
        rule_book,
    )
    run = StreamRun.at(spark, out_dir, "positive-stream", interval)
    schema = f"{ENCOUNTER_COL} bigint, {PATIENT_COL} bigint, note_count bigint"
    return run.upsert(
        counts,
        MergeTable(
            spark, run.path("nlp_positive"), schema, [ENCOUNTER_COL, PATIENT_COL]
        ),
    ).drop(PATIENT_COL)


def running_counts(
    historical_notes: DataFrame, cohort: Cohort, rule_book: RuleBook
) -> DataFrame:
    """Aggregate ``nlp_positive`` by encounter and patient. ``is_deleted`` marks obsolete zero-count placeholders."""
    has_ids = F.col(PATIENT_COL).isNotNull() & F.col(INDEX_ENCOUNTER_COL).isNotNull()
    # Every note contributes to its encounter's zero-count placeholder, which has a null patient ID. A qualifying
    # note also contributes to its patient's row and permanently marks the placeholder as deleted.
    patient_keys = F.array_distinct(
        F.array(F.lit(None), F.when(F.col("counts"), F.col(PATIENT_COL)))
    )
    keyed_notes = (
        with_rules(cohort.screen(historical_notes), rule_book)
        .withColumn("counts", has_ids & (F.size("rules") > 0))
        .select(
            F.col(INDEX_ENCOUNTER_COL).alias(ENCOUNTER_COL),
            F.explode(patient_keys).alias(PATIENT_COL),
            "counts",
            "note_date",
        )
    )
    # Partial aggregation reduces notes to date sets (at most one entry per calendar day) before any shuffle or join.
    note_dates = F.collect_set(
        F.when(F.col(PATIENT_COL).isNotNull(), F.col("note_date"))
    )
    counts = keyed_notes.groupBy(ENCOUNTER_COL, PATIENT_COL).agg(
        F.size(note_dates).cast("bigint").alias("note_count"),
        (F.col(PATIENT_COL).isNull() & F.bool_or("counts")).alias(DELETED_COL),
    )
    return cohort.select(counts, ENCOUNTER_COL)
