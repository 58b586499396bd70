"""Greedy set cover for selecting rules that cover a large set of items."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartsift.functions.expressions import nested_literal
from chartsift.storage.scratch import checkpoint


def greedy_set_cover(
    coverage: DataFrame, item_col: str, *, max_counts: int = 500_000
) -> list[tuple[int, int]]:
    """Repeatedly select the rule covering the most uncovered items until all are covered, breaking ties by lowest id.

    ``coverage`` has the columns ``item_col`` and ``rule_id``. Returns (rule id, newly covered item count) pairs.

    One Spark job per selection would be slow, so each job counts uncovered items by rule and by which of
    the top candidate rules also cover them. Those counts, at most ``max_counts`` of them, determine
    the next selections exactly as long as the best rule is one of the candidates.
    """
    rule_sets = coverage.groupBy(item_col).agg(
        F.sort_array(F.collect_set("rule_id")).alias("rules")
    )
    rule_sets = checkpoint(rule_sets.groupBy("rules").agg(F.count("*").alias("items")))

    selected: list[tuple[int, int]] = []
    gains = _rank_by_marginal_gain(_count_by_overlap(rule_sets, [], []))
    while gains:
        num_candidates = max(1, (max_counts // len(gains)).bit_length() - 1)
        candidate_ids = [rule_id for rule_id, _ in gains[:num_candidates]]
        counts = _count_by_overlap(
            rule_sets, [rule_id for rule_id, _ in selected], candidate_ids
        )
        while gains and gains[0][0] in candidate_ids:
            selected.append(gains[0])
            counts = [entry for entry in counts if gains[0][0] not in entry[1]]
            gains = _rank_by_marginal_gain(counts)
    return selected


def _count_by_overlap(
    rule_sets: DataFrame, selected_ids: Sequence[int], candidate_ids: Sequence[int]
) -> list[tuple[int, list[int], int]]:
    uncovered = rule_sets.filter(
        ~F.arrays_overlap("rules", nested_literal(selected_ids, "array<bigint>"))
    )
    overlap = F.array_intersect("rules", nested_literal(candidate_ids, "array<bigint>"))
    memberships = uncovered.select(
        F.explode("rules").alias("rule_id"), overlap.alias("overlap"), "items"
    )
    return [
        tuple(row)
        for row in memberships.groupBy("rule_id", "overlap").sum("items").collect()
    ]


def _rank_by_marginal_gain(
    counts: Sequence[tuple[int, list[int], int]],
) -> list[tuple[int, int]]:
    """Return each rule id with the number of uncovered items it would cover, highest first."""
    totals: Counter[int] = Counter()
    for rule_id, _, item_count in counts:
        totals[rule_id] += item_count
    return sorted(totals.items(), key=lambda gain: (-gain[1], gain[0]))
