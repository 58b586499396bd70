"""Build feature tables from a site's index and historical extracts, individually or as a full run."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsift.functions.expressions import let
from chartsift.operators.cohort import Cohort
from chartsift.operators.features import (
    FeatureTables,
    build_features,
    cohort_model_table,
    cohort_positive_table,
    index_table,
    aggregate_mentions,
    model_table,
)
from chartsift.operators.frames import union_all
from chartsift.operators.history import drop_own_encounter, filter_in_window
from chartsift.operators.hits import annotate, labelled, matched_rules
from chartsift.operators.summary import control_totals
from chartsift.plans.feature_job import Destination, FeatureRun, run_feature_job
from chartsift.rules import Cleaner, ReportingCleaner
from chartsift.schema import ENCOUNTER_COL, INDEX_ENCOUNTER_COL, LABEL_COL
from chartsift.sources.warehouse import Warehouse
from chartsift.storage.scratch import checkpoint, resolve_output_dir

# Lines containing these phrases describe relatives or negated findings.
_MISLEADING_PHRASES = ("family history", "denies")


def build_feature_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full job, write the three feature tables as CSV and return the written tables, stacked."""
    return _run(spark, data_dir, out_dir, context=0).tables.stacked()


def nlp_regex(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, context: int = 30
) -> DataFrame:
    """Run the job in debug mode, also writing and returning every labelled hit with its context and cleaned note."""
    if context <= 0:
        raise ValueError("the debugging table needs a positive context")
    return _run(spark, data_dir, out_dir, context).tables.nlp_regex


def nlp_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels and matched text for each index encounter."""
    warehouse = Warehouse(spark, data_dir)
    return index_table(
        annotate(warehouse.index_notes(), warehouse.rule_book().labelled())
    )


def nlp_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in each cohort encounter's history, by note date."""
    warehouse = Warehouse(spark, data_dir)
    rule_book = warehouse.rule_book()
    return cohort_model_table(
        Cohort.find(warehouse.index_notes(), rule_book),
        warehouse.historical_notes(),
        rule_book,
    )


def nlp_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the historical note dates with at least one hit, for each cohort encounter that has history."""
    warehouse = Warehouse(spark, data_dir)
    rule_book = warehouse.rule_book()
    history = warehouse.historical_notes()
    cohort = Cohort.find(warehouse.index_notes(), rule_book)
    return cohort_positive_table(
        cohort, matched_rules(cohort.screen(history), rule_book), history
    )


def nlp_positive_primary_care(
    spark: SparkSession, data_dir: str, department: str = "primary_care"
) -> DataFrame:
    """Count dates with a hit for every cohort encounter, using only other primary-care visits in its lookback window."""
    warehouse = Warehouse(spark, data_dir)
    rule_book = warehouse.rule_book()
    cohort = Cohort.find(warehouse.index_notes(), rule_book)
    history = drop_own_encounter(filter_in_window(warehouse.historical_notes()))
    visits = (
        warehouse.table("encounters")
        .filter(F.lower(F.trim("department")) == department)
        .select(ENCOUNTER_COL)
    )
    counts = (
        matched_rules(cohort.screen(history), rule_book)
        .select(INDEX_ENCOUNTER_COL, ENCOUNTER_COL, "note_date")
        .distinct()
        .join(visits, ENCOUNTER_COL)
        .groupBy(F.col(INDEX_ENCOUNTER_COL).alias(ENCOUNTER_COL))
        .agg(F.count_distinct("note_date").alias("note_count"))
    )
    return (
        cohort.encounters().join(counts, ENCOUNTER_COL, "left").fillna(0, "note_count")
    )


def build_features_with_all_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stacked feature tables, counting each hit under every label that applies to its rule."""
    warehouse = Warehouse(spark, data_dir)
    return build_features(
        warehouse.index_notes(),
        warehouse.historical_notes(),
        warehouse.rule_book(),
        label_mode="all",
    ).stacked()


def build_features_within_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stacked feature tables, keeping only the historical notes dated within their lookback window."""
    warehouse = Warehouse(spark, data_dir)
    return build_features(
        warehouse.index_notes(),
        warehouse.historical_notes(),
        warehouse.rule_book(),
        enforce_window=True,
    ).stacked()


@ReportingCleaner
def drop_misleading_lines(text: Column) -> Column:
    """Site-specific cleaner that drops lines about family history or denied symptoms and joins the rest with spaces."""

    def find_first_phrase(lowercase_line: Column) -> Column:
        return F.coalesce(
            *(
                F.when(lowercase_line.contains(phrase), phrase)
                for phrase in _MISLEADING_PHRASES
            )
        )

    def classify_line(line: Column) -> Column:
        reason = let(F.lower(line), find_first_phrase)
        return let(
            reason,
            lambda phrase: F.struct(
                F.when(phrase.isNull(), line).alias("kept"), phrase.alias("reason")
            ),
        )

    def build_result(lines: Column) -> Column:
        cleaned_text = F.array_join(lines["kept"], " ")
        reasons = F.array_compact(lines["reason"])
        return F.struct(cleaned_text.alias("text"), reasons.alias("reported"))

    return let(
        F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), classify_line),
        build_result,
    )


def build_features_with_site_cleaner(
    spark: SparkSession, data_dir: str, cleaner: Cleaner = drop_misleading_lines
) -> DataFrame:
    """Build the stacked feature tables using a site-specific cleaner instead of the standard cleaning."""
    warehouse = Warehouse(spark, data_dir)
    rule_book = replace(warehouse.rule_book(cleaning=False), cleaner=cleaner)
    return build_features(
        warehouse.index_notes(), warehouse.historical_notes(), rule_book
    ).stacked()


def audit_site_cleaner(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cleaner: Cleaner = drop_misleading_lines,
) -> DataFrame:
    """Run the full job with a site-specific cleaner and return the written counts of each name it reported."""
    warehouse = Warehouse(spark, data_dir)
    rule_book = replace(warehouse.rule_book(cleaning=False), cleaner=cleaner)
    destination = Destination(
        resolve_output_dir(spark, out_dir, "cleaner-audit"), tally_files=True
    )
    return run_feature_job(
        spark,
        warehouse.index_notes(),
        warehouse.historical_notes(),
        rule_book,
        destination,
    ).cleaning_tally


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the control totals of a debug run without extracting context or publishing output."""
    warehouse = Warehouse(spark, data_dir)
    rule_book = warehouse.rule_book()
    index_notes = warehouse.index_notes()
    history = warehouse.historical_notes()
    index_hits = annotate(index_notes, rule_book.labelled())
    index_hits = checkpoint(
        index_hits.groupBy(ENCOUNTER_COL, "note_date", LABEL_COL, "capture").count()
    )
    cohort = Cohort(index_hits)
    history_hits = checkpoint(
        cohort.select(aggregate_mentions(annotate(cohort.screen(history), rule_book)))
    )
    tables = FeatureTables(
        cohort_positive_table(cohort, history_hits, history),
        model_table(history_hits),
        index_table(index_hits),
        labelled(union_all([index_hits, history_hits])),
    )
    return control_totals(index_notes, history, tables)


def _run(
    spark: SparkSession, data_dir: str, out_dir: str | None, context: int
) -> FeatureRun:
    warehouse = Warehouse(spark, data_dir)
    sources = warehouse.index_notes(), warehouse.historical_notes()
    destination = Destination(resolve_output_dir(spark, out_dir, "features"))
    return run_feature_job(
        spark, *sources, warehouse.rule_book(), destination, context=context
    )
