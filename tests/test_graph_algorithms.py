import random
from collections import defaultdict

import pytest

from chartsift.operators.components import connected_components
from chartsift.operators.set_cover import greedy_set_cover
from chartsift.reports.rules import select_screening_rules
from tests.support import brute_force
from tests.support.sessions import LARGE_INPUT_SETTINGS, settings


def reference_greedy_set_cover(pairs):
    uncovered_by_rule = defaultdict(set)
    for item, rule_id in pairs:
        uncovered_by_rule[rule_id].add(item)
    selected_rules = []
    while any(uncovered_by_rule.values()):
        best_rule_id = min(
            uncovered_by_rule,
            key=lambda rule_id: (-len(uncovered_by_rule[rule_id]), rule_id),
        )
        selected_rules.append((best_rule_id, len(uncovered_by_rule[best_rule_id])))
        uncovered_by_rule = {
            rule_id: items - uncovered_by_rule[best_rule_id]
            for rule_id, items in uncovered_by_rule.items()
        }
    return selected_rules


@pytest.mark.parametrize(
    "chosen", [{}, LARGE_INPUT_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_connected_components_of_long_chain_star_and_cycle(spark, chosen):
    chain = list(range(1000, 1300))
    star = list(range(-50, 0))
    cycle = [2**63 - 1, -(2**63), 7]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, -1) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
        (9, 9),
    ]
    edges_df = spark.createDataFrame(edges * 2, "a bigint, b bigint")
    with settings(spark, chosen):
        components_df = connected_components(edges_df)
    nodes_by_component = defaultdict(list)
    for node, component in components_df.collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, cycle])
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize("max_counts", [1, 200, 500_000])
def test_greedy_set_cover_is_independent_of_batch_size(spark, max_counts):
    rng = random.Random(max_counts)
    pairs = [
        (rng.randrange(150), min(rng.randrange(20), rng.randrange(20)))
        for _ in range(400)
    ]
    coverage_df = spark.createDataFrame(pairs, "item bigint, rule_id bigint")
    assert greedy_set_cover(
        coverage_df, "item", max_counts=max_counts
    ) == reference_greedy_set_cover(pairs)


def test_screening_rules_cover_the_cohort(spark, odd_site):
    rule_book = odd_site.book()
    pairs = {
        (note["pat_enc_csn_id"], hit.rule_id)
        for note in odd_site.rows("index_notes")
        for hit in brute_force.hits(note["note_text"], rule_book)
        if hit.label and note["pat_enc_csn_id"] is not None
    }
    selected_rules = sorted(select_screening_rules(spark, odd_site.dir).collect())
    assert [
        (row.rule_id, row.newly_covered) for row in selected_rules
    ] == reference_greedy_set_cover(pairs)
    assert [row.pick_no for row in selected_rules] == list(
        range(1, len(selected_rules) + 1)
    )
    assert selected_rules[-1].covered_total == len(
        {encounter for encounter, _ in pairs}
    )
