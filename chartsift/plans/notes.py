"""Jobs that clean and select notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsift.functions.cleaning import PREFIX_LENGTH, find_exclusion_match
from chartsift.operators.cleaning import clean, cleaning_tally
from chartsift.operators.cohort import Cohort
from chartsift.operators.frames import with_pushdown_barrier
from chartsift.operators.history import (
    drop_own_encounter,
    index_encounter,
    filter_in_window,
)
from chartsift.plans.feature_job import publish_tally
from chartsift.schema import ENCOUNTER_COL, INDEX_ENCOUNTER_COL, NOTE_COLUMNS, TEXT_COL
from chartsift.sources.warehouse import Warehouse
from chartsift.storage.scratch import resolve_output_dir


def clean_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all notes from both extracts with the cleaned text used for rule matching."""
    warehouse = Warehouse(spark, data_dir)
    cleaned_notes = clean(
        warehouse.all_notes(), warehouse.rule_book(rules=False, labels=False)
    )
    return cleaned_notes.select(
        "dataset", "note_id", INDEX_ENCOUNTER_COL, ENCOUNTER_COL, TEXT_COL
    )


def list_excluded_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return excluded notes with the phrase that matched their prefix, so that a site can audit its exclusions."""
    warehouse = Warehouse(spark, data_dir)
    phrase = find_exclusion_match(
        F.col(TEXT_COL), warehouse.rule_book(rules=False, labels=False).cleaning
    )["pattern"]
    excluded_notes = with_pushdown_barrier(
        warehouse.all_notes(), "phrase", phrase
    ).dropna(subset="phrase")
    return excluded_notes.select(
        "dataset",
        "note_id",
        INDEX_ENCOUNTER_COL,
        "phrase",
        F.substring(TEXT_COL, 1, PREFIX_LENGTH).alias("opening"),
        F.length(TEXT_COL).alias("note_length"),
    )


def cleaning_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the notes affected by each cleaning pattern and write one tab-separated file per extract."""
    warehouse = Warehouse(spark, data_dir)
    steps = warehouse.rule_book(rules=False, labels=False).cleaning
    counts = cleaning_tally(warehouse.all_notes(), steps, by=["dataset"])
    return publish_tally(counts, resolve_output_dir(spark, out_dir, "cleaning-audit"))


def filter_history_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical notes within their lookback window, excluding notes from the index encounter itself."""
    history = Warehouse(spark, data_dir).historical_notes()
    return drop_own_encounter(filter_in_window(history)).select(
        "note_id", *NOTE_COLUMNS
    )


def select_cohort_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw notes for the cohort's encounters from both extracts."""
    warehouse = Warehouse(spark, data_dir)
    cohort = Cohort.find(warehouse.index_notes(), warehouse.rule_book())
    candidate_notes = cohort.screen(
        warehouse.all_notes().withColumn("encounter", index_encounter()), "encounter"
    )
    return cohort.select_notes(candidate_notes, "encounter").select(
        "dataset", "note_id", *NOTE_COLUMNS
    )
