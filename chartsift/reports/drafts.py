"""Reports that evaluate a draft rule file before it is deployed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsift.functions.expressions import nested_literal
from chartsift.functions.matching import rules_in
from chartsift.operators.cleaning import clean
from chartsift.operators.cohort import Cohort
from chartsift.operators.features import features_from_hits, aggregate_mentions
from chartsift.operators.frames import compare_rows
from chartsift.operators.hits import annotate, matched_rules, reassign_hits
from chartsift.rules import Rule, RuleBook
from chartsift.schema import ENCOUNTER_COL, TEXT_COL
from chartsift.sources.warehouse import Warehouse
from chartsift.storage.scratch import checkpoint


def draft_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that would be ``added`` to or ``removed`` from the stacked feature tables by the draft rules."""
    warehouse = Warehouse(spark, data_dir)
    current_book = warehouse.rule_book()
    return compare_rule_books(
        warehouse.index_notes(),
        warehouse.historical_notes(),
        current_book,
        current_book.with_rules(warehouse.draft_rules()),
    )


def compare_rule_books(
    index_notes: DataFrame,
    history: DataFrame,
    current_book: RuleBook,
    draft_book: RuleBook,
) -> DataFrame:
    """Diff the feature tables produced by two rule books with the same cleaning configuration.

    Rule book versions share most of their patterns, so the notes are scanned once for the union of both sets.
    """
    patterns = sorted(
        {
            rule.pattern
            for rule_book in (current_book, draft_book)
            for rule in rule_book.rules
        }
    )
    combined_book = current_book.with_rules(
        Rule(rule_id, "", "", pattern) for rule_id, pattern in enumerate(patterns)
    )
    labelled_patterns = {
        rule.pattern
        for rule_book in (current_book, draft_book)
        for rule in rule_book.labelled().rules
    }

    index_hits = annotate(
        index_notes,
        combined_book.with_rules(
            rule for rule in combined_book.rules if rule.pattern in labelled_patterns
        ),
    )
    index_hits = checkpoint(
        index_hits.select(ENCOUNTER_COL, "note_date", "rule_id", "capture").distinct()
    )
    history_hits = checkpoint(
        aggregate_mentions(
            matched_rules(Cohort(index_hits).screen(history), combined_book), "rule_id"
        )
    )

    def build_stacked_features(rule_book: RuleBook) -> DataFrame:
        hits = (
            reassign_hits(df, combined_book.rules, rule_book)
            for df in (index_hits, history_hits)
        )
        return features_from_hits(*hits, history).stacked()

    current_features = build_stacked_features(current_book)
    count_diff = (F.col("after") - F.col("before")).cast("int")
    changes = F.array_repeat(
        F.when(count_diff > 0, "added").otherwise("removed"), F.abs(count_diff)
    )
    return compare_rows(current_features, build_stacked_features(draft_book)).select(
        F.explode(changes).alias("change_kind"), *current_features.columns
    )


def estimate_draft_rule_yield(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate the share of historical notes that each draft rule matches, using a random sample."""
    warehouse = Warehouse(spark, data_dir)
    draft_book = warehouse.rule_book(rules=False, labels=False).with_rules(
        warehouse.draft_rules()
    )
    sample = clean(
        warehouse.historical_notes().select(TEXT_COL).sample(fraction, seed), draft_book
    )
    # Append a null rule ID to every note so that the sample size and hit counts come from the same sample.
    matched_rule_ids = F.array_append(
        rules_in(F.col(TEXT_COL), draft_book)["rule_id"], F.lit(None).cast("bigint")
    )
    counts = (
        sample.select(F.explode(matched_rule_ids).alias("rule_id"))
        .groupBy("rule_id")
        .count()
    )
    has_rule_id = F.col("rule_id").isNotNull()
    summary = counts.agg(
        F.coalesce(F.sum(F.when(~has_rule_id, F.col("count"))), F.lit(0)).alias(
            "sample_rows"
        ),
        F.map_from_entries(
            F.collect_list(F.when(has_rule_id, F.struct("rule_id", "count")))
        ).alias("matched"),
    )
    line_numbers = nested_literal(
        [rule.rule_id for rule in draft_book.rules], "array<bigint>"
    )
    hit_share = F.try_divide(
        F.coalesce(F.col("matched")[F.col("line_no")], F.lit(0)), "sample_rows"
    )
    by_rule = summary.withColumn("line_no", F.explode(line_numbers))
    return by_rule.select("line_no", "sample_rows", hit_share.alias("hit_share"))
