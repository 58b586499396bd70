"""Backfill the feature tables month by month, so an interrupted run can resume with little rework."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsift.operators.features import FeatureTables, build_features
from chartsift.operators.frames import (
    union_extracts,
    digest_agg,
    create_local_table,
    union_all,
)
from chartsift.operators.history import index_encounter
from chartsift.operators.joins import salted_join
from chartsift.rules import RuleBook
from chartsift.schema import (
    DATASETS,
    ENCOUNTER_COL,
    INDEX,
    INDEX_ENCOUNTER_COL,
    PATIENT_COL,
    TEXT_COL,
)
from chartsift.sources.warehouse import Warehouse
from chartsift.storage.journal import CommitLog
from chartsift.storage.outputs import run_concurrently, write_parquet
from chartsift.storage.scratch import checkpoint, resolve_output_dir

MONTH_COL = "index_month"
# Month key for encounters whose index notes have no date.
UNDATED = "undated"

_NOTE_FIELDS = (PATIENT_COL, INDEX_ENCOUNTER_COL, ENCOUNTER_COL, "note_date", TEXT_COL)
_MONTHS_SCHEMA = f"encounter bigint, {MONTH_COL} date"
_NOTES_SCHEMA = (
    "studyid bigint, index_pat_enc_csn_id bigint, pat_enc_csn_id bigint, note_date date, note_text string,"
    f" {MONTH_COL} date, dataset string"
)
_TABLE_SCHEMAS = {
    "nlp_positive": f"pat_enc_csn_id bigint, note_count bigint, {MONTH_COL} date",
    "nlp_model": f"index_pat_enc_csn_id bigint, note_date date, concept_term string, {MONTH_COL} date",
    "nlp_index": f"pat_enc_csn_id bigint, note_date date, concept_term string, text_string string, {MONTH_COL} date",
}


class MonthlyBackfill:
    """A resumable backfill that tracks its progress in a commit log.

    An encounter is assigned to the month of its earliest index note. Months are keyed by their first day,
    or ``undated``. A month is complete once a commit references the directory holding all three
    of its tables, so partial output from an interrupted run is never read. It becomes pending again when
    the rules or the digest of its notes change.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._journal = CommitLog(spark, folder)

    def prepare(self, index_notes: DataFrame, historical_notes: DataFrame) -> None:
        """Stage the notes of new or changed months, so that building a month reads only its own notes."""
        notes = union_extracts(index_notes, historical_notes)
        notes = notes.select(
            index_encounter().alias("encounter"), "dataset", *_NOTE_FIELDS
        )
        first_month = F.trunc(
            F.min(F.when(F.col("dataset") == INDEX, F.col("note_date"))), "month"
        ).alias(MONTH_COL)
        encounters = notes.groupBy("encounter").agg(
            first_month,
            digest_agg(*notes.columns).alias("digest"),
            F.bool_or(F.col("dataset") == INDEX).alias("known"),
        )
        encounters = checkpoint(encounters.filter("known"))
        digests = dict(
            encounters.groupBy(_month_name()).agg(digest_agg("digest")).collect()
        )

        state = {"months": {}, "done": {}} | self._journal.state
        unchanged = {
            month: entry
            for month, entry in state["months"].items()
            if entry["digest"] == digests.get(month)
        }
        if (
            self._journal.state
            and unchanged.keys() == digests.keys() == state["months"].keys()
        ):
            return
        staging_dir = self._journal.new_folder()
        changed = sorted(digests.keys() - unchanged.keys())
        month_lookup = encounters.filter(_in_months(changed)).select(
            "encounter", MONTH_COL
        )
        month_lookup = write_parquet(
            month_lookup, self._journal.path(staging_dir, "months")
        )
        # Each task writes one file, sorted by month so readers can skip other months using Parquet statistics.
        sorted_notes = salted_join(
            notes, month_lookup, "encounter", _NOTE_FIELDS
        ).sortWithinPartitions(MONTH_COL)
        sorted_notes.write.parquet(self._journal.path(staging_dir, "notes"))

        months = unchanged | {
            month: {"folder": staging_dir, "digest": digests[month]}
            for month in changed
        }
        completed = {
            month: entry for month, entry in state["done"].items() if month in unchanged
        }
        self._journal.commit("prepare", {"months": months, "done": completed})

    def pending(self, rule_book: RuleBook) -> list[str]:
        """Return the months that are incomplete or were built with different rules, earliest first."""
        state = self._journal.state
        rules_version = rule_book.edition
        return sorted(
            month
            for month in state["months"]
            if state["done"].get(month, {}).get("edition") != rules_version
        )

    def build(self, months: Sequence[str], rule_book: RuleBook) -> None:
        """Build or rebuild the given months, then commit them as complete. Other months are unaffected."""
        state = self._journal.state
        output_dir = self._journal.new_folder()
        completed = dict.fromkeys(
            months, {"folder": output_dir, "edition": rule_book.edition}
        )
        inputs = {month: state["months"][month] for month in months}
        notes = self._read(inputs, "notes", _NOTES_SCHEMA)
        month_lookup = self._read(inputs, "months", _MONTHS_SCHEMA)
        tables = build_features(
            *(
                notes.filter(F.col("dataset") == name).drop(MONTH_COL)
                for name in DATASETS
            ),
            rule_book,
        )

        def write_table(name: str, df: DataFrame) -> None:
            with_month = df.join(
                month_lookup, df[0].eqNullSafe(F.col("encounter"))
            ).drop("encounter")
            with_month.write.partitionBy(MONTH_COL).parquet(
                self._journal.path(output_dir, name)
            )

        run_concurrently(
            self._spark,
            [partial(write_table, name, df) for name, df in tables.by_name().items()],
        )
        self._journal.commit("build", {**state, "done": state["done"] | completed})

    def read(self) -> FeatureTables:
        """Read the feature tables for completed months, each with an ``index_month`` column."""
        completed = self._journal.state["done"]
        return FeatureTables(
            **{
                name: self._read(completed, name, schema)
                for name, schema in _TABLE_SCHEMAS.items()
            }
        )

    def _read(
        self,
        month_entries: Mapping[str, Mapping[str, str]],
        table_name: str,
        schema: str,
    ) -> DataFrame:
        """Read each month's rows from the ``folder`` recorded in its entry and union them."""
        months_by_folder: dict[str, list[str]] = {}
        for month, entry in month_entries.items():
            months_by_folder.setdefault(entry["folder"], []).append(month)
        dfs = [
            self._spark.read.schema(schema)
            .parquet(self._journal.path(folder, table_name))
            .filter(_in_months(months))
            for folder, months in months_by_folder.items()
        ]
        return union_all(dfs or [create_local_table(self._spark, [], schema)])


def backfill_features_by_month(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months_per_run: int = 8,
) -> DataFrame:
    """Backfill features from a site's extracts and return the persisted tables, stacked.

    Months are processed in batches of ``months_per_run``. Each batch reloads the committed state, just like a
    restart with the same ``out_dir``. A restart also rebuilds months whose notes have changed.
    """
    if months_per_run < 1:
        raise ValueError("months_per_run must be at least 1")
    warehouse = Warehouse(spark, data_dir)
    rule_book = warehouse.rule_book()
    backfill_dir = resolve_output_dir(spark, out_dir, "backfill")
    MonthlyBackfill(spark, backfill_dir).prepare(
        warehouse.index_notes(), warehouse.historical_notes()
    )
    while True:
        backfill = MonthlyBackfill(spark, backfill_dir)
        if not (pending := backfill.pending(rule_book)):
            return backfill.read().stacked(MONTH_COL)
        backfill.build(pending[:months_per_run], rule_book)


def _month_name() -> Column:
    return F.coalesce(F.col(MONTH_COL).cast("string"), F.lit(UNDATED))


def _in_months(months: Sequence[str]) -> Column:
    month_filter = F.col(MONTH_COL).isin(
        [date.fromisoformat(month) for month in months if month != UNDATED]
    )
    return (
        month_filter | F.col(MONTH_COL).isNull() if UNDATED in months else month_filter
    )
