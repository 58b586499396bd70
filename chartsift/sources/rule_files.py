"""Read and validate rule files: UTF-8 lines with a tab-separated concept, term and pattern.

There is no header, quoting or trimming, so quotes, backslashes and spaces in a pattern are read verbatim.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from chartsift.functions.labels import label_for
from chartsift.functions.parsing import without_byte_order_mark
from chartsift.functions.patterns import java_regex
from chartsift.rules import (
    MAX_RULES,
    STANDARD_LABEL_RULES,
    CleaningStep,
    LabelRule,
    Rule,
)
from chartsift.schema import LABEL_COL, InputError

log = logging.getLogger(__name__)

_NON_ERROR_STATUSES = ("accepted", "blank", "repeat")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a configuration file into a DataFrame of ``line_no`` (1-based) and ``line_text``."""
    text = F.regexp_replace(without_byte_order_mark(F.col("value")), r"\r?\n\z", "")
    lines = spark.read.text(str(path), wholetext=True).select(
        F.posexplode(F.split(text, r"\r?\n"))
    )
    return lines.select(
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        F.col("col").alias("line_text"),
    )


def validate_rule_lines(
    lines: DataFrame, label_rules: Iterable[LabelRule] = STANDARD_LABEL_RULES
) -> DataFrame:
    """Return one row per line with its parsed fields, validation ``status`` and, if accepted, its label.

    The status is the first that applies out of ``blank``, ``malformed``, ``invalid_pattern``,
    ``matches_empty`` and ``repeat``; otherwise it is ``accepted``.
    """
    fields = F.split("line_text", "\t")
    is_blank = F.btrim("line_text", F.lit(" \t")) == ""
    is_well_formed = ~is_blank & (F.size(fields) == 3) & ~F.array_contains(fields, "")
    parsed_lines = lines.withColumns(
        {
            name: F.when(is_well_formed, fields[i])
            for i, name in enumerate(Rule._fields[1:])
        }
    )

    regex = _to_spark_regex(F.col("pattern"))
    is_valid_regex = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), regex
    ).isNotNull()
    status = (
        F.when(is_blank, "blank")
        .when(~is_well_formed, "malformed")
        .when(~is_valid_regex, "invalid_pattern")
        .when(F.regexp_like(F.lit(""), regex), "matches_empty")
        .when(F.col("line_no") > F.col("first_copy"), "repeat")
        .otherwise("accepted")
    )
    label = F.when(
        F.col("status") == "accepted",
        label_for(F.col("concept"), F.col("term"), label_rules),
    )
    return (
        parsed_lines.withColumn(
            "first_copy", F.min("line_no").over(Window.partitionBy("line_text"))
        )
        .select("line_no", status.alias("status"), "concept", "term", "pattern")
        .withColumn(LABEL_COL, label)
    )


def build_accepted_rule_table(validated_lines: DataFrame) -> DataFrame:
    """Return the accepted lines with the schema of the ``regex_rules`` table."""
    accepted_lines = validated_lines.where(F.col("status") == "accepted")
    return accepted_lines.select(
        F.col("line_no").alias("rule_id"), "concept", "term", "pattern"
    )


def collect_accepted_rules(lines: DataFrame, *, strict: bool = False) -> list[Rule]:
    """Collect the accepted rules, using line numbers as ids. Log invalid lines, or raise if ``strict``."""
    validated_rows = collect_configuration(validate_rule_lines(lines, label_rules=()))
    if errors := ", ".join(
        f"{row.line_no} ({row.status})"
        for row in sorted(validated_rows)
        if row.status not in _NON_ERROR_STATUSES
    ):
        if strict:
            raise InputError(f"unusable rule lines: {errors}")
        log.warning("Skipping unusable rule lines: %s", errors)
    return [
        Rule(row.line_no, row.concept, row.term, row.pattern)
        for row in validated_rows
        if row.status == "accepted"
    ]


def read_rules(spark: SparkSession, path: str) -> list[Rule]:
    """Read a rule file. Invalid lines raise an error, because skipping them would silently lose mentions."""
    return collect_accepted_rules(read_lines(spark, path), strict=True)


def read_cleaning_steps(spark: SparkSession, path: str) -> list[CleaningStep]:
    """Read cleaning steps from a tab-separated file with a kind and a pattern on each line."""
    return _read_steps(spark, path, CleaningStep)


def read_label_rules(spark: SparkSession, path: str) -> list[LabelRule]:
    """Read label rules from a tab-separated file with a field, a keyword and a label on each line."""
    return _read_steps(spark, path, LabelRule)


def collect_configuration(df: DataFrame) -> list[Row]:
    """Collect a rule table to the driver, raising an error if it is too large to embed in a query plan."""
    rows = df.coalesce(1).take(MAX_RULES + 1)
    if len(rows) > MAX_RULES:
        raise InputError(f"more than {MAX_RULES} rules; split them over several runs")
    return rows


def _read_steps(
    spark: SparkSession, path: str, step_type: type[CleaningStep] | type[LabelRule]
) -> list:
    steps = []
    for line_no, text in collect_configuration(
        read_lines(spark, path).where(F.btrim("line_text") != "")
    ):
        fields = text.split("\t")
        if len(fields) != len(step_type._fields) - 1 or not all(fields):
            raise InputError(
                f"{path}, line {line_no}: expected {', '.join(step_type._fields[1:])}"
            )
        steps.append(step_type(line_no, *fields))
    return steps


def _to_spark_regex(pattern: Column) -> Column:
    def translate(python_pattern: str) -> str | None:
        try:
            return java_regex(python_pattern)
        except (re.error, OverflowError):
            return None

    def translate_batch(patterns: pd.Series) -> pd.Series:
        return patterns.map(translate, na_action="ignore")

    return F.pandas_udf(translate_batch, "string")(pattern)
