"""Feature tables corrected for data quality issues found by the reports: negation, copied text and duplicate patient ids.

Compare these with the standard tables to measure each issue's impact on a model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsift.functions.context import NEGATION_CONTEXT, is_negated, snippet
from chartsift.operators.cohort import Cohort
from chartsift.operators.features import (
    FeatureTables,
    cohort_positive_table,
    index_table,
    aggregate_mentions,
    model_table,
)
from chartsift.operators.hits import annotate, matched_rules
from chartsift.operators.patients import patient_groups
from chartsift.rules import RuleBook
from chartsift.schema import INDEX_ENCOUNTER_COL, PATIENT_COL
from chartsift.sources.warehouse import Warehouse
from chartsift.storage.scratch import checkpoint


def features_without_negated_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stacked feature tables, excluding hits after a negation cue from both the features and the cohort."""
    warehouse = Warehouse(spark, data_dir)
    rule_book = warehouse.rule_book()
    history = warehouse.historical_notes()
    nlp_index = checkpoint(
        index_table(
            _find_non_negated_hits(warehouse.index_notes(), rule_book.labelled())
        )
    )
    cohort = Cohort(nlp_index)
    mentions = checkpoint(
        cohort.select(
            aggregate_mentions(
                _find_non_negated_hits(cohort.screen(history), rule_book)
            )
        )
    )
    return FeatureTables(
        cohort_positive_table(cohort, mentions, history),
        model_table(mentions),
        nlp_index,
    ).stacked()


def nlp_positive_without_copies(
    spark: SparkSession, data_dir: str, context: int = 30
) -> DataFrame:
    """Build ``nlp_positive`` with snippets copied between notes deduplicated to their earliest date."""
    warehouse = Warehouse(spark, data_dir)
    rule_book = warehouse.rule_book()
    history = warehouse.historical_notes()
    cohort = Cohort.find(warehouse.index_notes(), rule_book)
    hits = annotate(cohort.screen(history), rule_book, context=context)
    earliest_hits = hits.groupBy(PATIENT_COL, INDEX_ENCOUNTER_COL, snippet()).agg(
        F.min("note_date").alias("note_date")
    )
    return cohort_positive_table(cohort, earliest_hits, history)


def nlp_positive_linked_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``nlp_positive``, treating patient ids linked by shared encounters as one patient."""
    warehouse = Warehouse(spark, data_dir)
    rule_book = warehouse.rule_book()
    history = warehouse.historical_notes()
    cohort = Cohort.find(warehouse.index_notes(), rule_book)
    dates = (
        matched_rules(cohort.screen(history), rule_book)
        .select(PATIENT_COL, INDEX_ENCOUNTER_COL, "note_date")
        .distinct()
    )
    linked = dates.join(
        checkpoint(patient_groups(warehouse.all_notes())), PATIENT_COL
    ).withColumn(PATIENT_COL, F.col("group_id"))
    return cohort_positive_table(cohort, linked, history)


def _find_non_negated_hits(notes: DataFrame, rule_book: RuleBook) -> DataFrame:
    return annotate(notes, rule_book, context=NEGATION_CONTEXT).filter(~is_negated())
