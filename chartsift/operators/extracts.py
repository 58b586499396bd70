"""Build the index and historical extracts from a health record system's encounters and notes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartsift.operators.attach import range_join
from chartsift.operators.history import drop_own_encounter
from chartsift.schema import ENCOUNTER_COL, INDEX_ENCOUNTER_COL, PATIENT_COL

LOOKBACK_DAYS = 365


def flagged_encounters(encounters: DataFrame) -> DataFrame:
    """Return the encounters that are flagged for the study and have a date."""
    return encounters.filter(F.col("is_index") & F.col("enc_date").isNotNull())


def index_windows(encounters: DataFrame) -> DataFrame:
    """Return each flagged encounter as ``index_pat_enc_csn_id``, with a one-year lookback window ending the day before."""
    return flagged_encounters(encounters).select(
        F.col(ENCOUNTER_COL).alias(INDEX_ENCOUNTER_COL),
        PATIENT_COL,
        "enc_date",
        F.date_sub("enc_date", LOOKBACK_DAYS).alias("start_date"),
        F.date_sub("enc_date", 1).alias("end_date"),
    )


def index_extract(windows: DataFrame, notes: DataFrame) -> DataFrame:
    """Return the notes of flagged encounters, taking the patient id from the encounter rather than the note."""
    return notes.drop(PATIENT_COL).join(
        windows.withColumnRenamed(INDEX_ENCOUNTER_COL, ENCOUNTER_COL), ENCOUNTER_COL
    )


def historical_extract(windows: DataFrame, notes: DataFrame) -> DataFrame:
    """Join each flagged encounter to the patient's notes in its lookback window, excluding its own notes."""
    return drop_own_encounter(range_join(windows, notes))


def deduplicated_history(windows: DataFrame, facts: DataFrame) -> DataFrame:
    """Build a ``historical_extract`` of patient-day facts, deduplicated across notes.

    Facts are deduplicated before the range join. Otherwise a patient with many notes and many encounters,
    such as a placeholder id, would produce their Cartesian product. A deduplicated fact keeps its encounter id
    only if all its source notes share it, since only then can it be excluded as the index encounter's own.
    """
    has_single_encounter = (F.min(ENCOUNTER_COL) == F.max(ENCOUNTER_COL)) & (
        F.count(ENCOUNTER_COL) == F.count("*")
    )
    deduped = facts.groupBy(facts.drop(ENCOUNTER_COL).columns).agg(
        F.when(has_single_encounter, F.min(ENCOUNTER_COL)).alias(ENCOUNTER_COL)
    )
    return historical_extract(windows, deduped)
