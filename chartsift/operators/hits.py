"""Annotate notes: clean the text, match rules against it and label the hits.

Rules are embedded in the query plan, so matching runs map-side in the scan tasks and only
the findings are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsift.functions.expressions import nested_literal, of_column
from chartsift.functions.matching import (
    RULE_FIELDS,
    hits_in,
    labels_in,
    rule_fields,
    rules_in,
)
from chartsift.operators.cleaning import clean
from chartsift.operators.frames import create_local_table, with_pushdown_barrier
from chartsift.rules import Rule, RuleBook
from chartsift.schema import LABEL_COL, TEXT_COL


def annotate(
    notes: DataFrame, rule_book: RuleBook, *, context: int = 0, offsets: bool = False
) -> DataFrame:
    """Return one row per hit, with all note columns except the text plus the fields documented in ``hits_in``.

    ``concept_term`` is null if the rule has no label.
    """
    return explode_hits(with_hits(notes, rule_book, context=context, offsets=offsets))


def matched_rules(notes: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Return one row per note and matching rule, with ``rule_id`` and ``concept_term`` in place of the text.

    Cheaper than ``annotate``, because each rule's search stops at its first hit.
    """
    return with_rules(notes, rule_book).select("*", F.inline("rules")).drop("rules")


def with_hits(
    notes: DataFrame, rule_book: RuleBook, *, context: int = 0, offsets: bool = False
) -> DataFrame:
    """Replace each note's text with a ``hits`` array."""
    return with_findings(
        notes,
        rule_book,
        "hits",
        of_column(hits_in, TEXT_COL, rule_book, context=context, offsets=offsets),
    )


def with_rules(notes: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Replace each note's text with a ``rules`` array of the matching rules' ids and labels."""
    return with_findings(
        notes, rule_book, "rules", of_column(rules_in, TEXT_COL, rule_book)
    )


def with_labels(notes: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Replace each note's text with a ``labels`` array of its distinct labels."""
    return with_findings(
        notes, rule_book, "labels", of_column(labels_in, TEXT_COL, rule_book)
    )


def with_findings(
    notes: DataFrame, rule_book: RuleBook, output_col: str, findings_expr: Column
) -> DataFrame:
    """Replace each note's text with ``findings_expr``, which must depend only on the cleaned ``note_text``."""
    return with_pushdown_barrier(
        clean(notes, rule_book), output_col, findings_expr
    ).drop(TEXT_COL)


def explode_hits(notes: DataFrame) -> DataFrame:
    """Explode ``hits`` into one row per hit."""
    return notes.select("*", F.inline("hits")).drop("hits")


def labelled(hits: DataFrame) -> DataFrame:
    """Keep hits with a non-null label."""
    return hits.filter(F.col(LABEL_COL).isNotNull())


def matching_labels(rule_book: RuleBook) -> Column:
    """Look up all labels for the row's ``rule_id``, in step order."""
    labels = nested_literal(
        {str(rule.rule_id): rule_book.labels_of(rule) for rule in rule_book.rules},
        "map<string, array<string>>",
    )
    return labels[F.col("rule_id").cast("string")]


def explode_labels(hits: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Explode each hit into one row per label of its rule. Unlabelled hits are unchanged."""
    return hits.withColumn(LABEL_COL, F.explode_outer(matching_labels(rule_book)))


def reassign_hits(
    hits: DataFrame, source_rules: Sequence[Rule], rule_book: RuleBook
) -> DataFrame:
    """Remap hits from ``source_rules`` to the rules in ``rule_book`` without rescanning any text.

    Matching depends only on a rule's pattern, so each hit is mapped to every rule in ``rule_book`` with
    the same pattern and takes that rule's id, concept, term and label. Unmapped hits are dropped.
    """
    source_id_by_pattern = {rule.pattern: rule.rule_id for rule in source_rules}
    rule_mappings = [
        {
            "source_id": source_id_by_pattern[rule.pattern],
            **rule_fields(rule, rule_book),
        }
        for rule in rule_book.rules
        if rule.pattern in source_id_by_pattern
    ]
    mapping_df = create_local_table(
        hits.sparkSession, rule_mappings, f"source_id bigint, {RULE_FIELDS}"
    )
    source_hits = hits.drop("concept", "term", LABEL_COL).withColumnRenamed(
        "rule_id", "source_id"
    )
    # Safe to broadcast: the mapping has at most one row per rule.
    return source_hits.join(F.broadcast(mapping_df), "source_id").drop("source_id")


def rule_table(spark: SparkSession, rule_book: RuleBook) -> DataFrame:
    """Return all rules with their labels, for reports that must include rules with no hits."""
    return create_local_table(
        spark, [rule_fields(rule, rule_book) for rule in rule_book.rules], RULE_FIELDS
    )


def label_table(spark: SparkSession, rule_book: RuleBook) -> DataFrame:
    """Return all labels, for reports that must include labels with no hits."""
    return create_local_table(
        spark,
        [{LABEL_COL: name} for name in rule_book.label_names],
        f"{LABEL_COL} string",
    )
