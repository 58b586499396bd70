"""Cohort selection: index encounters with a labelled hit in their own notes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartsift.operators.hits import matched_rules
from chartsift.operators.joins import (
    with_bloom_filter_flag,
    salted_join,
    bloom_filter_by_keys,
)
from chartsift.rules import RuleBook
from chartsift.schema import ENCOUNTER_COL, INDEX_ENCOUNTER_COL
from chartsift.storage.scratch import checkpoint


def cohort_ids(index_notes: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Return the distinct ``pat_enc_csn_id`` values of notes with a labelled hit. May include null."""
    return (
        matched_rules(index_notes, rule_book.labelled())
        .select(ENCOUNTER_COL)
        .distinct()
    )


class Cohort:
    """Filters other tables to the encounters in ``members``, using null-safe equality.

    Jobs filter history the same way regardless of cohort size: prefilter the notes with ``screen``, search the
    remaining notes, aggregate the findings, then apply an exact membership filter with ``select``.

    ``members`` may contain duplicate ids. It is read several times, so it should be materialized or checkpointed.
    """

    def __init__(self, members: DataFrame) -> None:
        self._ids = members.select(ENCOUNTER_COL)

    @classmethod
    def find(cls, index_notes: DataFrame, rule_book: RuleBook) -> Cohort:
        """Build the cohort by searching the index notes once and checkpointing the ids."""
        return cls(checkpoint(cohort_ids(index_notes, rule_book)))

    def encounters(self) -> DataFrame:
        """Return the cohort's distinct non-null encounter ids."""
        return self._ids.dropna().distinct()

    def screen(self, notes: DataFrame, key: str = INDEX_ENCOUNTER_COL) -> DataFrame:
        """Prefilter notes with a map-side Bloom filter, keeping all cohort rows and some false positives."""
        return bloom_filter_by_keys(notes, F.col(key), self._ids)

    def mark(self, notes: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column flagging the historical notes that ``screen`` would keep."""
        return with_bloom_filter_flag(
            notes, flag_col, F.col(INDEX_ENCOUNTER_COL), self._ids
        )

    def select(self, df: DataFrame, key: str = INDEX_ENCOUNTER_COL) -> DataFrame:
        """Keep exactly the rows whose ``key`` is in the cohort. Assumes ``df`` has no hot keys."""
        return df.join(
            self._ids.toDF("cohort_member"),
            F.col(key).eqNullSafe(F.col("cohort_member")),
            "left_semi",
        )

    def select_notes(
        self, prefiltered_notes: DataFrame, key: str = INDEX_ENCOUNTER_COL
    ) -> DataFrame:
        """Filter like ``select``, using a salted join to handle skew in notes that cannot be aggregated first."""
        return salted_join(
            prefiltered_notes,
            self._ids.distinct().toDF(key),
            key,
            prefiltered_notes.columns,
        )
