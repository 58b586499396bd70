"""Per-encounter label profiles. A profile is a sorted array of labels, so its size is bounded by the rule book."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartsift.functions.expressions import nested_literal
from chartsift.operators.cohort import Cohort
from chartsift.operators.history import drop_own_encounter
from chartsift.operators.hits import matched_rules
from chartsift.rules import RuleBook
from chartsift.schema import ENCOUNTER_COL, INDEX_ENCOUNTER_COL, LABEL_COL


def get_history_mentions(
    cohort: Cohort, history: DataFrame, rule_book: RuleBook
) -> DataFrame:
    """Return the distinct history labels keyed by cohort encounter id, excluding that encounter's own notes."""
    matches = matched_rules(
        cohort.screen(drop_own_encounter(history)), rule_book.labelled()
    )
    return cohort.select(
        matches.select(
            F.col(INDEX_ENCOUNTER_COL).alias(ENCOUNTER_COL), LABEL_COL
        ).distinct(),
        ENCOUNTER_COL,
    )


def build_label_profiles(mentions: DataFrame) -> DataFrame:
    """Collect the sorted, distinct ``labels`` for each non-null ``pat_enc_csn_id``."""
    return (
        mentions.dropna()
        .groupBy(ENCOUNTER_COL)
        .agg(F.sort_array(F.collect_set(LABEL_COL)).alias("labels"))
    )


def count_outcome_profiles(
    cohort: Cohort, history: DataFrame, outcomes: DataFrame, rule_book: RuleBook
) -> DataFrame:
    """Count cohort encounters (``cases``) by history ``labels`` and non-null ``needed_care``."""
    known_outcomes = cohort.select(outcomes.dropna(), ENCOUNTER_COL)
    cases = known_outcomes.join(
        build_label_profiles(get_history_mentions(cohort, history, rule_book)),
        ENCOUNTER_COL,
        "left",
    )
    labels = F.coalesce("labels", F.array()).alias("labels")
    return cases.groupBy(labels, "needed_care").agg(F.count("*").alias("cases"))


def multi_hot_encode(profile_col: str, labels: Sequence[str]) -> Column:
    """Encode a profile as a multi-hot array: 1 for each of ``labels`` it contains, otherwise 0."""
    return F.transform(
        nested_literal(labels, "array<string>"),
        lambda x: F.array_contains(profile_col, x).cast("double"),
    )
