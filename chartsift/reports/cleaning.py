"""Reports on the impact of text cleaning and on candidates for new cleaning steps."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartsift.functions.cleaning import (
    find_exclusion_match,
    replace_newlines,
    strip_boilerplate,
)
from chartsift.functions.context import snippet
from chartsift.functions.expressions import let
from chartsift.functions.matching import hits_in
from chartsift.operators.cleaning import cleaned_text
from chartsift.operators.frames import create_local_table
from chartsift.operators.history import index_encounter
from chartsift.operators.hits import annotate, with_labels
from chartsift.operators.partitioning import broadcast_if_small, repartition_if_small
from chartsift.rules import CleaningStep
from chartsift.schema import DATASETS, LABEL_COL, PATIENT_COL, TEXT_COL
from chartsift.sources.warehouse import Warehouse
from chartsift.storage.scratch import checkpoint

TREATMENTS = ("flattened", "excluded", "cleaned")

# Merge sketches in two stages so that no single task has to read every partition's sketch.
_SKETCHES_PER_MERGE = 512


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits and encounters per extract and label at each cleaning stage.

    ``treatment`` is ``flattened`` (only newlines replaced), ``excluded`` (excluded notes also blanked)
    or ``cleaned`` (boilerplate also stripped).
    """
    warehouse = Warehouse(spark, data_dir)
    rule_book = warehouse.rule_book()
    variants = repartition_if_small(warehouse.all_notes()).select(
        "dataset",
        index_encounter().alias("encounter"),
        F.inline(_distinct_text_variants(F.col(TEXT_COL), rule_book.cleaning)),
    )
    group_cols = ["dataset", "treatment", LABEL_COL]
    counts = (
        variants.withColumn(
            LABEL_COL,
            F.explode(hits_in(F.col("text"), rule_book.labelled())[LABEL_COL]),
        )
        .withColumn("treatment", F.explode("treatments"))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("hits"),
            F.count_distinct("encounter").alias("encounters"),
        )
    )
    all_groups = [
        dict(zip(group_cols, values))
        for values in product(DATASETS, TREATMENTS, rule_book.label_names)
    ]
    return (
        create_local_table(
            spark, all_groups, ", ".join(f"{name} string" for name in group_cols)
        )
        .join(counts, group_cols, "left")
        .fillna(0)
    )


def boilerplate_candidates(
    spark: SparkSession, data_dir: str, context: int = 20, min_percent: float = 1
) -> DataFrame:
    """Find snippets around labelled hits that recur in the notes of at least ``min_percent`` of all patients."""
    warehouse = Warehouse(spark, data_dir)
    notes = warehouse.all_notes().filter(F.col(PATIENT_COL).isNotNull())
    snippet_counts = (
        annotate(notes, warehouse.rule_book().labelled(), context=context)
        .groupBy(LABEL_COL, F.lower(snippet()).alias("passage"))
        .agg(
            F.count_distinct(PATIENT_COL).alias("patients"),
            F.count_distinct("note_id").alias("notes"),
        )
    )
    return snippet_counts.filter(_is_widespread(notes, min_percent))


def exclusion_candidates(
    spark: SparkSession, data_dir: str, length: int = 40, min_percent: float = 1
) -> DataFrame:
    """Find common prefixes of notes that match no exclusion phrase, with total and labelled note counts."""
    warehouse = Warehouse(spark, data_dir)
    rule_book = warehouse.rule_book()
    notes = warehouse.all_notes().filter(F.col(PATIENT_COL).isNotNull())
    prefix = F.substring(TEXT_COL, 1, length)
    eligible_notes = notes.filter(
        (F.length(prefix) == length)
        & find_exclusion_match(F.col(TEXT_COL), rule_book.cleaning).isNull()
    )
    eligible_notes = eligible_notes.withColumn("opening", F.lower(prefix))

    # Find the common prefixes first, so that rule matching runs only on the few notes that have one.
    prefix_counts = eligible_notes.groupBy("opening").agg(
        F.count_distinct(PATIENT_COL).alias("patients")
    )
    common_prefixes = broadcast_if_small(
        checkpoint(prefix_counts.filter(_is_widespread(notes, min_percent)))
    )
    return (
        with_labels(eligible_notes.join(common_prefixes, "opening"), rule_book)
        .groupBy("opening", "patients", "note_id")
        .agg(F.bool_or(F.size("labels") > 0).alias("is_labelled"))
        .groupBy("opening", "patients")
        .agg(
            F.count("*").alias("notes"),
            F.count_if("is_labelled").alias("labelled_notes"),
        )
    )


def approx_note_length_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute percentiles of ``raw`` and ``cleaned`` note length per extract, accurate to within one row.

    Percentiles are derived from a histogram. There are few distinct note lengths, so the histogram is
    smaller than a quantile sketch per task would be, and it is aggregated in parallel.
    """
    warehouse = Warehouse(spark, data_dir)
    lengths = repartition_if_small(warehouse.all_notes()).select(
        "dataset",
        F.coalesce(F.length(TEXT_COL), F.lit(0)).alias("raw"),
        F.length(cleaned_text(warehouse.rule_book(rules=False, labels=False))).alias(
            "cleaned"
        ),
    )
    group_cols = ["dataset", "text_form"]
    histogram = (
        lengths.unpivot("dataset", ["raw", "cleaned"], "text_form", "length")
        .groupBy(*group_cols, "length")
        .count()
    )
    window = Window.partitionBy(*group_cols)
    return (
        histogram.withColumn(
            "reached",
            F.sum("count").over(window.orderBy("length"))
            * 100
            / F.sum("count").over(window),
        )
        .withColumn(
            "pct",
            F.explode(
                F.filter(
                    F.lit(list(percents)), lambda percent: percent <= F.col("reached")
                )
            ),
        )
        .groupBy(*group_cols, "pct")
        .agg(F.min("length").alias("note_length"))
    )


def approx_repeated_lines(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the most frequent lines in the historical notes in one pass, using a frequent-items sketch.

    The result includes every line with a relative frequency above ``min_share``, and none below half of that.
    Only the sketches are shuffled, not the lines, most of which are unique.
    """
    notes = repartition_if_small(
        Warehouse(spark, data_dir).historical_notes().select(TEXT_COL)
    )
    trimmed_line = F.btrim("line", F.lit(" \t\r"))
    lines = notes.select(F.explode(F.split(TEXT_COL, "\n")).alias("line")).select(
        trimmed_line.alias("line")
    )
    # The sketch overcounts by less than 4 / max_items_tracked of the total line count, a fifth of min_share.
    k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(20 / min_share)
    sketch = F.call_function(
        "approx_top_k_accumulate", "line", F.lit(max_items_tracked)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", "sketch", F.lit(max_items_tracked)
    )
    top_k = F.call_function("approx_top_k_estimate", merged_sketch, F.lit(k))
    summary = (
        lines.filter(F.col("line") != "")
        .withColumn("merger", F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE))
        .groupBy("merger")
        .agg(sketch.alias("sketch"), F.count("*").alias("lines"))
        # Group by a constant to skip the merge on empty input, where Spark would fail with a global aggregation.
        .groupBy(F.lit(True))
        .agg(top_k.alias("top"), F.sum("lines").alias("lines"))
    )
    frequent_lines = summary.select("lines", F.inline("top")).filter(
        F.col("count") >= F.col("lines") * min_share * 0.75
    )
    return frequent_lines.select(
        F.col("item").alias("line_text"), F.col("count").alias("occurrences")
    )


def _distinct_text_variants(text: Column, steps: Sequence[CleaningStep]) -> Column:
    """Return a note's text variants with the treatments that produce them, deduplicated so each is scanned once."""

    def deduplicate_variants(texts: Column) -> Column:
        def build_variant(variant_text: Column) -> Column:
            treatments = F.filter(
                F.lit(list(TREATMENTS)), lambda _, i: texts[i] == variant_text
            )
            return F.struct(variant_text.alias("text"), treatments.alias("treatments"))

        return F.transform(F.array_distinct(F.array_compact(texts)), build_variant)

    def apply_treatments(flattened_text: Column) -> Column:
        retained_text = F.when(
            find_exclusion_match(text, steps).isNull(), flattened_text
        )
        return let(
            retained_text,
            lambda retained: F.array(
                flattened_text, retained, strip_boilerplate(retained, steps)
            ),
        )

    return let(let(replace_newlines(text), apply_treatments), deduplicate_variants)


def _is_widespread(notes: DataFrame, min_percent: float) -> Column:
    total_patients = notes.agg(F.count_distinct(PATIENT_COL)).scalar()
    return (F.col("patients") >= 2) & (
        F.col("patients") * 100 >= total_patients * min_percent
    )
