"""Expressions and filters that relate a note to its index encounter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartsift.schema import ENCOUNTER_COL, INDEX, INDEX_ENCOUNTER_COL


def index_encounter() -> Column:
    """Return the index encounter id for a row from either ``dataset``."""
    return F.when(F.col("dataset") == INDEX, F.col(ENCOUNTER_COL)).otherwise(
        F.col(INDEX_ENCOUNTER_COL)
    )


def in_window(date_col: str = "note_date") -> Column:
    """Check whether the date is in the row's window, bounds inclusive. Null if missing values leave it unknown."""
    return F.col(date_col).between(F.col("start_date"), F.col("end_date"))


def is_own_encounter() -> Column:
    """Check whether the note belongs to the index encounter itself. False if either id is null."""
    return F.coalesce(F.col(ENCOUNTER_COL) == F.col(INDEX_ENCOUNTER_COL), F.lit(False))


def filter_in_window(df: DataFrame) -> DataFrame:
    """Drop rows dated outside their window and rows with a null date or window bound."""
    return df.filter(in_window())


def drop_own_encounter(df: DataFrame) -> DataFrame:
    """Drop historical rows that belong to the index encounter itself."""
    return df.filter(~is_own_encounter())
