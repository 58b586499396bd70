"""Clean note text and report which cleaning patterns were applied."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartsift.functions.cleaning import clean_text, traced_cleaning
from chartsift.functions.expressions import nested_literal, of_column
from chartsift.operators.frames import with_pushdown_barrier
from chartsift.operators.partitioning import repartition_if_small
from chartsift.rules import CleaningStep, ReportingCleaner, RuleBook
from chartsift.schema import TEXT_COL


def cleaned_text(rule_book: RuleBook) -> Column:
    """Return ``note_text`` with the rule book's cleaning applied. The result is never null."""
    if rule_book.cleaner is not None:
        return F.coalesce(rule_book.cleaner(F.col(TEXT_COL)), F.lit(""))
    return of_column(clean_text, TEXT_COL, rule_book.cleaning)


def clean(notes: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Replace ``note_text`` with the cleaned text. Rows for excluded notes are retained."""
    return repartition_if_small(notes).withColumn(TEXT_COL, cleaned_text(rule_book))


def clean_and_report(notes: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Clean notes and add ``reported``: the patterns that affected each note, or the custom cleaner's report."""
    if rule_book.cleaner is None:
        patterns = nested_literal(
            {str(step.step): step.pattern for step in rule_book.cleaning},
            "map<string, string>",
        )
        outcome = of_column(traced_cleaning, TEXT_COL, rule_book.cleaning)
        reported = F.transform(
            "outcome.fired", lambda step: patterns[step.cast("string")]
        )
    elif isinstance(rule_book.cleaner, ReportingCleaner):
        outcome = rule_book.cleaner.outcome(F.col(TEXT_COL))
        reported = F.coalesce("outcome.reported", F.array())
    else:
        return with_empty_reports(clean(notes, rule_book))
    cleaned = with_pushdown_barrier(repartition_if_small(notes), "outcome", outcome)
    return cleaned.withColumns(
        {TEXT_COL: F.coalesce("outcome.text", F.lit("")), "reported": reported}
    ).drop("outcome")


def with_empty_reports(cleaned: DataFrame) -> DataFrame:
    return cleaned.withColumn("reported", F.array().cast("array<string>"))


def cleaning_tally(
    notes: DataFrame, steps: Sequence[CleaningStep], by: Sequence[str] = ()
) -> DataFrame:
    """Count the note rows each pattern blanked or changed as ``frequency``, grouped by ``by`` and ``pattern``.

    Patterns that affect no notes are omitted. The counts come from an aggregation, so unlike
    accumulators they remain correct when tasks are retried.
    """
    reports = clean_and_report(notes, RuleBook(cleaning=steps)).select(
        *by, F.explode("reported").alias("pattern")
    )
    return reports.groupBy(*by, "pattern").agg(F.count("*").alias("frequency"))
