"""Reports on each rule's contribution, for maintainers of the rule file."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsift.functions.expressions import of_column
from chartsift.functions.matching import (
    candidate_rules,
    has_hit,
    hits_in,
    find_full_match_rules,
)
from chartsift.functions.patterns import required_keywords
from chartsift.functions.spans import overlapping_pairs
from chartsift.operators.cohort import Cohort
from chartsift.operators.frames import create_local_table, union_all
from chartsift.operators.history import drop_own_encounter
from chartsift.operators.hits import annotate, matched_rules, rule_table, with_findings
from chartsift.operators.set_cover import greedy_set_cover
from chartsift.schema import (
    DATASETS,
    ENCOUNTER_COL,
    INDEX_ENCOUNTER_COL,
    LABEL_COL,
    PATIENT_COL,
    TEXT_COL,
    ASSERTION_STATUSES,
)
from chartsift.sources.warehouse import Warehouse
from chartsift.storage.scratch import checkpoint


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's label and hit, note and patient counts, including unmatched and unlabelled rules."""
    warehouse = Warehouse(spark, data_dir)
    rule_book = warehouse.rule_book()
    counts = (
        annotate(warehouse.all_notes(), rule_book)
        .groupBy("rule_id")
        .agg(
            *(
                F.count_if(F.col("dataset") == dataset).alias(f"{dataset}_hits")
                for dataset in DATASETS
            ),
            F.count_distinct("note_id").alias("notes"),
            F.count_distinct(PATIENT_COL).alias("patients"),
        )
    )
    return rule_table(spark, rule_book).join(counts, "rule_id", "left").fillna(0)


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rule pairs with overlapping hit spans, which may be candidates for merging or cause label conflicts."""
    warehouse = Warehouse(spark, data_dir)
    rule_book = warehouse.rule_book()

    def to_span(hit: Column) -> Column:
        end = hit["start_offset"] + F.length(hit["capture"])
        rule = F.struct(hit["rule_id"].alias("id"), hit[LABEL_COL].alias("label"))
        return F.struct(
            hit["start_offset"].alias("start"), end.alias("end"), rule.alias("rule")
        )

    spans = F.transform(of_column(hits_in, TEXT_COL, rule_book, offsets=True), to_span)
    pairs = with_findings(
        warehouse.all_notes(), rule_book, "pairs", overlapping_pairs(spans)
    ).select(F.inline("pairs"))
    rule_a = F.least("first.rule", "second.rule")
    rule_b = F.greatest("first.rule", "second.rule")
    is_same_span = (F.col("first.start") == F.col("second.start")) & (
        F.col("first.end") == F.col("second.end")
    )
    return pairs.groupBy(
        rule_a["id"].alias("rule_a"),
        rule_b["id"].alias("rule_b"),
        rule_a["label"].alias("label_a"),
        rule_b["label"].alias("label_b"),
    ).agg(F.count("*").alias("hit_pairs"), F.count_if(is_same_span).alias("same_spans"))


def rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cohort members and feature rows that would be lost by removing each rule.

    A single search covers all rules: a row depends on a rule only if no other rule produces
    the row, or no other rule keeps its encounter in the cohort.
    """
    warehouse = Warehouse(spark, data_dir)
    rule_book = warehouse.rule_book()
    labelled_rule_book = rule_book.labelled()
    rule_id_bounds = F.min("rule_id").alias("low"), F.max("rule_id").alias("high")
    sole_rule_id = F.when(F.col("low") == F.col("high"), F.col("low"))

    index_hits = annotate(warehouse.index_notes(), labelled_rule_book)
    index_rows = checkpoint(
        index_hits.groupBy(ENCOUNTER_COL, "note_date", LABEL_COL, "capture")
        .agg(*rule_id_bounds)
        .drop("capture")
    )
    cohort_members = index_rows.groupBy(ENCOUNTER_COL).agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )
    cohort_members = cohort_members.select(
        ENCOUNTER_COL, sole_rule_id.alias("member_rule")
    )
    model_rows = (
        matched_rules(
            Cohort(index_rows).screen(drop_own_encounter(warehouse.historical_notes())),
            labelled_rule_book,
        )
        .groupBy(INDEX_ENCOUNTER_COL, "note_date", LABEL_COL)
        .agg(*rule_id_bounds)
        .join(
            cohort_members, F.col(INDEX_ENCOUNTER_COL).eqNullSafe(F.col(ENCOUNTER_COL))
        )
    )
    losses = {
        "cohort_lost": cohort_members.select("member_rule"),
        "index_rows_lost": index_rows.select(sole_rule_id),
        "model_rows_lost": model_rows.select(
            F.explode(F.array_distinct(F.array(sole_rule_id, "member_rule")))
        ),
    }
    tagged_losses = union_all(
        rule_ids.toDF("rule_id").withColumn("loss", F.lit(name))
        for name, rule_ids in losses.items()
    )
    counts = tagged_losses.groupBy("rule_id").agg(
        *(F.count_if(F.col("loss") == name).alias(name) for name in losses)
    )
    return (
        rule_table(spark, rule_book)
        .select("rule_id")
        .join(counts, "rule_id", "left")
        .fillna(0)
    )


def rule_search_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much text each rule's pattern scans, to identify the rules that slow down large runs.

    A pattern is evaluated only on notes that contain its ``keywords``. With short or no keywords, it runs on
    many more notes than it matches; including a longer literal in the pattern reduces the cost.
    """
    warehouse = Warehouse(spark, data_dir)
    rule_book = warehouse.rule_book(labels=False)

    def evaluate_rule(rule: Column) -> Column:
        matched = has_hit(F.col(TEXT_COL), rule).alias("matched")
        return F.struct(
            rule["rule_id"].alias("rule_id"),
            F.length(TEXT_COL).alias("length"),
            matched,
        )

    evaluations = F.transform(
        of_column(candidate_rules, TEXT_COL, rule_book), evaluate_rule
    )
    costs = (
        with_findings(warehouse.all_notes(), rule_book, "trials", evaluations)
        .select(F.inline("trials"))
        .groupBy("rule_id")
        .agg(
            F.count("*").alias("notes_tried"),
            F.count_if("matched").alias("notes_matched"),
            F.sum("length").alias("characters_tried"),
        )
    )
    rule_keywords = [
        {
            "rule_id": rule.rule_id,
            "keywords": " ".join(map("|".join, required_keywords(rule.pattern))),
        }
        for rule in rule_book.rules
    ]
    return (
        create_local_table(spark, rule_keywords, "rule_id bigint, keywords string")
        .join(costs, "rule_id", "left")
        .fillna(0)
    )


def rule_precision_from_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count chart-review verdicts for the captures each rule fully matches, and compute the fraction affirmed."""
    warehouse = Warehouse(spark, data_dir)
    rule_book = warehouse.rule_book(labels=False, cleaning=False)
    # Captures are heavily duplicated, so aggregate them before matching.
    capture_counts = (
        warehouse.table("hit_reviews")
        .filter(F.col("verdict").isNotNull())
        .groupBy("capture")
        .agg(
            F.count("*").alias("reviews"),
            *(
                F.count_if(F.col("verdict") == status).alias(status)
                for status in ASSERTION_STATUSES
            ),
        )
    )
    rule_counts = (
        capture_counts.withColumn(
            "rule_id",
            F.explode(find_full_match_rules(F.col("capture"), rule_book)["rule_id"]),
        )
        .groupBy("rule_id")
        .agg(*(F.sum(name).alias(name) for name in ("reviews", *ASSERTION_STATUSES)))
    )
    all_rule_counts = (
        rule_table(spark, rule_book)
        .select("rule_id")
        .join(rule_counts, "rule_id", "left")
        .fillna(0)
    )
    return all_rule_counts.withColumn(
        "affirmed_share", F.try_divide("affirmed", "reviews")
    )


def select_screening_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small set of rules that covers every cohort encounter, using greedy set cover."""
    warehouse = Warehouse(spark, data_dir)
    notes = warehouse.index_notes().filter(F.col(ENCOUNTER_COL).isNotNull())
    selected_rules = greedy_set_cover(
        matched_rules(notes, warehouse.rule_book().labelled()), ENCOUNTER_COL
    )
    running_totals = accumulate(newly_covered for _, newly_covered in selected_rules)
    rows = [
        {
            "pick_no": rank,
            "rule_id": rule_id,
            "newly_covered": newly_covered,
            "covered_total": total,
        }
        for rank, ((rule_id, newly_covered), total) in enumerate(
            zip(selected_rules, running_totals), start=1
        )
    ]
    return create_local_table(
        spark,
        rows,
        "pick_no int, rule_id bigint, newly_covered bigint, covered_total bigint",
    )
