"""Resolve note revisions from a change feed in which notes can be redelivered, updated, reassigned or deleted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame, key: Sequence[str] = ("note_id",), version: str = "revision"
) -> DataFrame:
    """Deduplicate to one row per key, keeping the highest version. Uses partial aggregation before the shuffle."""
    values = F.struct(*(name for name in df.columns if name not in key))
    latest = df.groupBy(*key).agg(F.max_by(values, version).alias("winner"))
    return latest.select(
        [name if name in key else f"winner.{name}" for name in df.columns]
    )


def get_current_notes(messages: DataFrame) -> DataFrame:
    """Return the latest revision of each note, unless that revision is a delete."""
    return get_latest_records(messages).filter(~F.col("is_deleted")).drop("is_deleted")


def build_revision_validity_periods(messages: DataFrame) -> DataFrame:
    """Return each revision that was current at the start of at least one day, with its validity period.

    ``known_from`` is the day after filing. ``known_until`` is the earliest filing date of any higher
    revision, or null if there is none. Deletes close a period but do not open one.
    """
    # Only a day's highest revision can be visible at midnight, so keep at most one row per note and day.
    daily_latest = get_latest_records(
        messages.withColumn("filed_on", F.to_date("filed_at")),
        key=("note_id", "filed_on"),
    )
    revision_window = Window.partitionBy("note_id").orderBy(F.desc("revision"))
    superseded_on = F.min("filed_on").over(
        revision_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    periods = daily_latest.withColumns(
        {"known_from": F.date_add("filed_on", 1), "known_until": superseded_on}
    )
    is_valid_period = F.col("known_until").isNull() | (
        F.col("known_from") <= F.col("known_until")
    )
    return periods.filter(is_valid_period & ~F.col("is_deleted")).drop(
        "filed_on", "is_deleted"
    )
