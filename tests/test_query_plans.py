"""Test that the jobs' physical plans scale to large tables."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chartsift import Rule, Warehouse, build_features
from chartsift.operators import features
from chartsift.operators.cohort import Cohort
from chartsift.operators.extracts import deduplicated_history, index_windows
from chartsift.operators.features import cohort_model_table
from chartsift.operators.hits import matched_rules
from chartsift.operators.joins import FILTER_WORDS_SETTING
from chartsift.operators.partitioning import SMALL_INPUT_SETTING
from chartsift.plans.backfill import MonthlyBackfill
from chartsift.plans.features import nlp_index
from chartsift.plans.notes import filter_history_window
from chartsift.streaming.features import running_counts
from tests.support import brute_force
from tests.support.example import VISIT_DATE, make_historical_note, make_index_note
from tests.support.jobs import discover_jobs
from tests.support.sessions import (
    LARGE_INPUT_SETTINGS,
    CORES,
    NO_AQE_SETTINGS,
    to_multiset,
    largest_partition_share,
    settings,
)
from tests.support.sites import RULE_TABLES, Site

JOBS = discover_jobs()
REGEX_SEARCH_CALL = "regexp_extract_all("


def get_plan_nodes(df):
    """Return (name, output columns, expressions) for each physical plan operator, in pre-order."""

    def walk(node):
        name = (
            f"Exchange {node.outputPartitioning()}"
            if node.nodeName() == "Exchange"
            else node.nodeName()
        )
        yield name, node.output().mkString(", "), node.expressions().mkString(", ")
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i))

    return list(walk(df._jdf.queryExecution().executedPlan()))


@pytest.fixture(autouse=True)
def static_plans(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "nlp_index",
        "nlp_model",
        "nlp_positive",
        "nlp_positive_primary_care",
        "extract_hit_context",
        "attach_hits_in_window",
        "attach_hits_to_encounter",
        "model_features_as_filed",
        "feature_evidence",
        "cohort_attrition",
        "rule_overlap",
        "cleaning_impact",
        "patient_label_episodes",
    ],
)
def test_text_is_searched_once_in_the_jvm_and_never_shuffled(spark, small_site, name):
    plan = get_plan_nodes(JOBS[name](spark, small_site.dir))
    assert sum(expressions.count(REGEX_SEARCH_CALL) for _, _, expressions in plan) == 1
    assert not [
        columns
        for operator, columns, _ in plan
        if "Exchange" in operator and "note_text" in columns
    ]
    assert not [
        operator
        for operator, _, _ in plan
        if re.search("Python|Arrow|Cartesian|NestedLoop", operator)
    ]
    assert all(
        "_filter_bits" in columns
        for operator, columns, _ in plan
        if operator == "BroadcastExchange"
    )


@pytest.mark.parametrize(
    "chosen", [{SMALL_INPUT_SETTING: "0"}, LARGE_INPUT_SETTINGS], ids=["small", "large"]
)
def test_history_is_prefiltered_searched_and_aggregated_before_shuffle(
    spark, small_site, chosen
):
    warehouse = Warehouse(spark, small_site.dir)
    rule_book = warehouse.rule_book().with_rules(
        Rule(i, "MOOD", "anxiety", f"anxi{i}?") for i in range(500)
    )
    with settings(spark, chosen):
        plan = get_plan_nodes(
            cohort_model_table(
                Cohort.find(warehouse.index_notes(), rule_book),
                warehouse.historical_notes(),
                rule_book,
            )
        )
    (search_idx,) = [
        i
        for i, (_, _, expressions) in enumerate(plan)
        if REGEX_SEARCH_CALL in expressions
    ]
    scan_idx = next(
        i for i, (name, _, _) in enumerate(plan) if name.startswith("Scan parquet")
    )
    assert (
        "_filter_bits"
        in [
            expressions
            for name, _, expressions in plan[search_idx:scan_idx]
            if "Join" in name
        ][-1]
    )
    assert not [
        name
        for name, _, _ in plan[search_idx:scan_idx]
        if re.search("Exchange|Python|Arrow", name)
    ]
    assert [
        name
        for name, _, _ in plan[:search_idx]
        if re.search("Exchange|Aggregate", name)
    ][-1] == "HashAggregate"


def test_saturated_bloom_filter_does_not_change_results(spark, odd_site):
    expected = to_multiset(
        brute_force.compute_feature_rows(*odd_site.extracts(), odd_site.book())
    )
    with settings(spark, {FILTER_WORDS_SETTING: "1"}):
        assert (
            to_multiset(JOBS["build_feature_tables"](spark, odd_site.dir)) == expected
        )


def test_full_run_scans_each_text_column_once(spark, small_site, monkeypatch):
    plans, original_checkpoint = [], features.checkpoint
    monkeypatch.setattr(
        features,
        "checkpoint",
        lambda df: plans.append(get_plan_nodes(df)) or original_checkpoint(df),
    )
    warehouse = Warehouse(spark, small_site.dir)
    result = features.search_extracts(
        warehouse.index_notes(), warehouse.historical_notes(), warehouse.rule_book()
    )
    plans += [
        get_plan_nodes(result.tables.stacked()),
        get_plan_nodes(result.cleaning_tally),
    ]
    assert (
        sum(
            "Scan" in name and "note_text" in columns
            for plan in plans
            for name, columns, _ in plan
        )
        == 2
    )
    assert to_multiset(result.cleaning_tally) == to_multiset(
        JOBS["cleaning_audit"](spark, small_site.dir)
    )


def test_skewed_encounter_notes_are_preaggregated_or_spread_across_partitions(
    spark, small_site, tmp_path
):
    site = (
        Site(tmp_path / "in")
        .copy(small_site, *RULE_TABLES)
        .add("index_notes", [make_index_note(1, -1, "anxious")])
    )
    site.add(
        "historical_notes",
        [
            make_historical_note(1, -1, n, VISIT_DATE, "bullied") | {"note_id": n}
            for n in range(2000)
        ],
    )
    index_df = Warehouse(spark, site.dir).index_notes()
    history_df = Warehouse(spark, site.dir).historical_notes()
    with settings(spark, NO_AQE_SETTINGS):
        debug_df = build_features(
            index_df, history_df, site.book(), context=5
        ).nlp_regex
        for df in (JOBS["select_cohort_notes"](spark, site.dir), debug_df):
            assert largest_partition_share(df) < 0.25

        MonthlyBackfill(spark, str(tmp_path / "out")).prepare(index_df, history_df)
        assert (
            max(
                pq.read_metadata(file).num_rows
                for file in tmp_path.glob("out/data/*/notes/*.parquet")
            )
            < 500
        )

        plan = get_plan_nodes(running_counts(history_df, Cohort(index_df), site.book()))
        (search_idx,) = [
            i
            for i, (_, _, expressions) in enumerate(plan)
            if REGEX_SEARCH_CALL in expressions
        ]
        downstream_operators = [
            name
            for name, _, _ in plan[:search_idx]
            if re.search("Exchange|Aggregate|Join", name)
        ]
        assert downstream_operators[-1] == "ObjectHashAggregate"


def test_skewed_encounter_notes_with_null_ids_are_spread_across_partitions(
    spark, small_site, tmp_path
):
    site = (
        Site(tmp_path)
        .copy(small_site, *RULE_TABLES)
        .add("index_notes", [make_index_note(1, -1, "anxious")])
    )
    notes = [
        make_historical_note(1, -1, 7, VISIT_DATE, f"bullied {n} times")
        | {"note_id": None}
        for n in range(2000)
    ]
    site.add("historical_notes", notes)
    index_df = Warehouse(spark, site.dir).index_notes()
    history_df = Warehouse(spark, site.dir).historical_notes()
    with settings(spark, NO_AQE_SETTINGS):
        debug_df = build_features(
            index_df, history_df, site.book(), context=5
        ).nlp_regex
        for df in (JOBS["select_cohort_notes"](spark, site.dir), debug_df):
            assert largest_partition_share(df) < 0.25
            assert df.select("note_text").distinct().count() == 2001


def test_small_input_is_repartitioned_across_all_cores(spark, small_site):
    warehouse = Warehouse(spark, small_site.dir)
    for notes_df in (warehouse.index_notes(), warehouse.historical_notes()):
        plan = get_plan_nodes(matched_rules(notes_df, warehouse.rule_book()))
        (search_idx,) = [
            i
            for i, (_, _, expressions) in enumerate(plan)
            if REGEX_SEARCH_CALL in expressions
        ]
        upstream_exchange = next(
            operator for operator, _, _ in plan[search_idx:] if "Exchange" in operator
        )
        assert upstream_exchange == f"Exchange RoundRobinPartitioning({CORES})"


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_site):
    (columns,) = [
        columns
        for operator, columns, _ in get_plan_nodes(nlp_index(spark, small_site.dir))
        if "Scan" in operator
    ]
    assert re.findall(r"(\w+)#", columns) == [
        "pat_enc_csn_id",
        "note_date",
        "note_text",
    ]
    (pushed_filters,) = [
        filters
        for name, _, filters in get_plan_nodes(
            filter_history_window(spark, small_site.dir)
        )
        if "Scan" in name
    ]
    assert "isnotnull(note_date" in pushed_filters


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", ["review_sample", "top_captures"])
def test_top_n_limit_is_applied_per_partition_before_shuffle(spark, small_site, name):
    operators = [
        operator for operator, _, _ in get_plan_nodes(JOBS[name](spark, small_site.dir))
    ]
    assert operators.count("WindowGroupLimit") == 2


def test_placeholder_patient_id_does_not_cause_join_explosion(spark):
    def make_single_patient_df(num_rows, **columns):
        values = {"studyid": 1, **columns}
        return (
            spark.range(num_rows)
            .toDF("pat_enc_csn_id")
            .withColumns({key: F.lit(values[key]) for key in values})
        )

    visits_df = make_single_patient_df(20_000, enc_date=date(2024, 1, 2), is_index=True)
    facts_df = make_single_patient_df(
        1_000_000, note_date=date(2024, 1, 1), concept_term="anxiety"
    )
    assert deduplicated_history(index_windows(visits_df), facts_df).count() == 20_000
