"""Jobs that extract rule hits from notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsift.operators.attach import range_join, many_to_many_join
from chartsift.operators.cohort import Cohort
from chartsift.operators.extracts import index_windows
from chartsift.operators.hits import annotate, matching_labels, explode_hits, with_hits
from chartsift.operators.revisions import get_current_notes
from chartsift.schema import ENCOUNTER_COL, INDEX_ENCOUNTER_COL, LABEL_COL, PATIENT_COL
from chartsift.sources.warehouse import Warehouse
from chartsift.storage.scratch import checkpoint


def extract_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hits in the index notes, including unlabelled ones."""
    warehouse = Warehouse(spark, data_dir)
    hits = annotate(warehouse.index_notes(), warehouse.rule_book(labels=False))
    return hits.select(
        "note_id",
        PATIENT_COL,
        ENCOUNTER_COL,
        "note_date",
        "rule_id",
        "hit_pos",
        "concept",
        "term",
        "capture",
    )


def extract_hit_context(
    spark: SparkSession, data_dir: str, context: int = 50
) -> DataFrame:
    """Return each hit in the historical notes with its offset and surrounding text."""
    warehouse = Warehouse(spark, data_dir)
    hits = annotate(
        warehouse.historical_notes(),
        warehouse.rule_book(labels=False),
        context=context,
        offsets=True,
    )
    return hits.select(
        "note_id",
        INDEX_ENCOUNTER_COL,
        "rule_id",
        "hit_pos",
        "start_offset",
        "capture",
        "precontext",
        "postcontext",
    )


def annotate_cohort_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits in the cohort's history per note, rule and captured text, and list all matching labels."""
    warehouse = Warehouse(spark, data_dir)
    rule_book = warehouse.rule_book()
    cohort = Cohort.find(warehouse.index_notes(), rule_book)
    hits = annotate(cohort.screen(warehouse.historical_notes()), rule_book)
    group_cols = [
        INDEX_ENCOUNTER_COL,
        "note_id",
        "rule_id",
        "capture",
        "concept",
        "term",
    ]
    hit_counts = cohort.select_notes(
        checkpoint(
            hits.groupBy(*group_cols, LABEL_COL).agg(F.count("*").alias("occurrences"))
        )
    )
    return hit_counts.select(
        *group_cols,
        F.array_join(matching_labels(rule_book), ",").alias("all_labels"),
        LABEL_COL,
        "occurrences",
    )


def attach_hits_to_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join labelled index hits (``note_id_y``) to all index notes (``note_id_x``) on patient, encounter and dates."""
    warehouse = Warehouse(spark, data_dir)
    join_keys = [PATIENT_COL, ENCOUNTER_COL, "note_date", "start_date", "end_date"]
    hits = annotate(warehouse.index_notes(), warehouse.rule_book().labelled())
    return many_to_many_join(
        warehouse.index_notes().select(*join_keys, "note_id"),
        hits.select(*join_keys, "note_id", "rule_id", "hit_pos", "capture", LABEL_COL),
        join_keys,
    )


def attach_hits_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each hit in the feed's current notes to every flagged encounter whose window contains the note date."""
    warehouse = Warehouse(spark, data_dir)
    # Matching before deduplicating revisions scans a few superseded notes, but keeps note text out of the shuffle.
    notes = get_current_notes(
        with_hits(warehouse.table("note_feed"), warehouse.rule_book()).drop(
            ENCOUNTER_COL, "filed_at"
        )
    )
    hits_in_window = range_join(
        index_windows(warehouse.table("encounters")), explode_hits(notes)
    )
    days_before = F.datediff("enc_date", "note_date").alias("days_before")
    return hits_in_window.select(
        INDEX_ENCOUNTER_COL,
        "note_id",
        "rule_id",
        "hit_pos",
        PATIENT_COL,
        "note_date",
        days_before,
        "capture",
        LABEL_COL,
    )
