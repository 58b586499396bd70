"""Incrementally update stored tables from batches of inserted, updated and deleted notes."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartsift.operators.attach import range_join
from chartsift.operators.extracts import deduplicated_history, index_windows
from chartsift.operators.features import model_table
from chartsift.operators.frames import compare_rows, digest_agg, table_digest
from chartsift.operators.hits import with_labels
from chartsift.operators.joins import with_bloom_filter_flag, bloom_filter_by_keys
from chartsift.operators.revisions import get_latest_records
from chartsift.rules import RuleBook
from chartsift.schema import ENCOUNTER_COL, INDEX_ENCOUNTER_COL, LABEL_COL, PATIENT_COL
from chartsift.sources.warehouse import Warehouse
from chartsift.storage import files
from chartsift.storage.scratch import checkpoint, resolve_output_dir
from chartsift.storage.tables import DELETED_COL, MergeTable

_NOTE_METADATA_SCHEMA = "note_id bigint, revision int, studyid bigint, pat_enc_csn_id bigint, note_date date"
_NOTE_ASSIGNMENT_KEY = ["note_id", PATIENT_COL, ENCOUNTER_COL]


class NoteTable:
    """Stores the current revision and text of every note. Tolerates duplicate and out-of-order batches."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = MergeTable(
            spark,
            folder,
            f"{_NOTE_METADATA_SCHEMA}, note_text string",
            ["note_id"],
            version="revision",
        )

    def has(self, batch_id: str) -> bool:
        return self._table.has(batch_id)

    def merge(self, batch_id: str, messages: DataFrame) -> None:
        """Upsert and delete notes, unless ``batch_id`` has already been merged."""
        self._table.merge(batch_id, get_latest_records(messages))

    def read(self) -> DataFrame:
        return self._table.read()


class NoteLabelTable:
    """Stores the labels of each note's latest revision, so updates never rerun rule matching on stored notes.

    A revision that reassigns a note leaves a tombstone under its previous patient and encounter. The rows for a
    single patient or encounter are therefore enough to determine its current notes. Each batch scans the table
    twice: once to ``resolve`` its own notes, and once for the ``current`` notes of affected patients or encounters.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"{_NOTE_METADATA_SCHEMA}, labels array<string>, rank bigint"
        self._table = MergeTable(
            spark, folder, schema, _NOTE_ASSIGNMENT_KEY, version="rank"
        )

    def has(self, batch_id: str) -> bool:
        return self._table.has(batch_id)

    def merge(self, batch_id: str, resolved: DataFrame) -> None:
        self._table.merge(batch_id, self._changes(resolved))

    def resolve(self, messages: DataFrame, rule_book: RuleBook) -> DataFrame:
        """Label a batch once and pair each stored or incoming version of its notes with the latest one (``winner``)."""
        stored = self._table.read_versions()
        ranked = with_labels(messages, rule_book).withColumn(
            "rank", 2 * F.col("revision").cast("bigint") + 1
        )
        incoming = checkpoint(get_latest_records(ranked.select(stored.columns)))
        note_ids = incoming.select("note_id")
        existing = bloom_filter_by_keys(stored, F.col("note_id"), note_ids).join(
            note_ids, "note_id", "left_semi"
        )
        versions = existing.unionByName(incoming).select(
            "note_id", F.struct("*").alias("version")
        )
        latest_version = F.max_by("version", "version.rank").over(
            Window.partitionBy("note_id")
        )
        return checkpoint(versions.select("version.*", latest_version.alias("winner")))

    def touched(self, resolved: DataFrame) -> DataFrame:
        """Return the old and new labelled versions of the batch's notes: everything the batch can add or remove."""
        return resolved.filter(F.size("labels") > 0).drop("winner")

    def current(
        self, resolved: DataFrame, keys_by_column: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Return the post-merge labelled notes of the given patients or encounters, plus Bloom filter false positives.

        ``keys_by_column`` maps ``studyid``, ``pat_enc_csn_id`` or both to a DataFrame of key values.
        """
        versions = self._table.read_versions().unionByName(self._changes(resolved))
        for column, keys in keys_by_column.items():
            versions = with_bloom_filter_flag(
                versions, f"wanted_{column}", F.col(column), keys
            )
        flags = [f"wanted_{column}" for column in keys_by_column]
        notes = get_latest_records(
            versions.filter(F.array_contains(F.array(*flags), True)).drop(*flags),
            version="rank",
        )
        return checkpoint(notes.filter(~F.col(DELETED_COL) & (F.size("labels") > 0)))

    def _changes(self, resolved: DataFrame) -> DataFrame:
        """Return each note's latest version, plus a tombstone ranked just below it for every other assignment."""
        is_current_assignment = F.col(PATIENT_COL).eqNullSafe(
            F.col(f"winner.{PATIENT_COL}")
        )
        is_current_assignment &= F.col(ENCOUNTER_COL).eqNullSafe(
            F.col(f"winner.{ENCOUNTER_COL}")
        )
        return resolved.dropDuplicates(_NOTE_ASSIGNMENT_KEY).select(
            *_NOTE_ASSIGNMENT_KEY,
            "winner.revision",
            "winner.note_date",
            F.when(is_current_assignment, F.col("winner.labels")).alias("labels"),
            (F.col("winner.rank") - (~is_current_assignment).cast("int")).alias("rank"),
            (F.col(f"winner.{DELETED_COL}") | ~is_current_assignment).alias(
                DELETED_COL
            ),
        )


class ModelTable:
    """Maintains ``nlp_model`` incrementally from a feed. Each batch rebuilds only the affected encounters."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        encounters: DataFrame,
        rule_book: RuleBook,
    ) -> None:
        self._notes = NoteLabelTable(spark, files.join(folder, "note_labels"))
        self._rows = MergeTable(
            spark,
            files.join(folder, "nlp_model"),
            f"{INDEX_ENCOUNTER_COL} bigint, note_date date, {LABEL_COL} string",
            [INDEX_ENCOUNTER_COL, "note_date", LABEL_COL],
        )
        self._windows = index_windows(encounters)
        self._book = rule_book

    def read(self, as_of: str | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot immediately after batch ``as_of``."""
        return self._rows.read(as_of)

    def merge(self, batch_id: str, messages: DataFrame) -> None:
        """Apply a batch of messages, unless ``batch_id`` has already been merged."""
        if self._notes.has(batch_id):
            return
        changes = self._notes.resolve(messages, self._book)
        windows = checkpoint(self._affected_windows(changes))
        stored = self._rows.read().join(windows, INDEX_ENCOUNTER_COL, "left_semi")
        compared = compare_rows(stored, self._rebuild(windows, changes))
        differences = compared.filter(F.col("before") != F.col("after")).withColumn(
            DELETED_COL, F.col("after") == 0
        )
        # Commit the notes last: after a failure between the merges, the old notes still identify the affected encounters.
        self._rows.merge(batch_id, differences)
        self._notes.merge(batch_id, changes)

    def _affected_windows(self, changes: DataFrame) -> DataFrame:
        notes = self._notes.touched(changes)
        patient_dates = notes.select(PATIENT_COL, "note_date").distinct()
        window_matches = range_join(self._windows, patient_dates).select(
            INDEX_ENCOUNTER_COL
        )
        return self._windows.join(
            window_matches.union(notes.select(ENCOUNTER_COL)).distinct(),
            INDEX_ENCOUNTER_COL,
            "left_semi",
        )

    def _rebuild(self, windows: DataFrame, changes: DataFrame) -> DataFrame:
        keys_by_column = {
            PATIENT_COL: windows.select(PATIENT_COL),
            ENCOUNTER_COL: windows.select(INDEX_ENCOUNTER_COL),
        }
        notes = self._notes.current(changes, keys_by_column)
        cohort_ids = notes.select(
            F.col(ENCOUNTER_COL).alias(INDEX_ENCOUNTER_COL)
        ).distinct()
        note_labels = notes.select(
            PATIENT_COL,
            ENCOUNTER_COL,
            "note_date",
            F.explode("labels").alias(LABEL_COL),
        )
        return model_table(
            deduplicated_history(
                windows.join(cohort_ids, INDEX_ENCOUNTER_COL, "left_semi"), note_labels
            )
        )


class PatientLabelSummary:
    """Maintains the count and the first and last dates of current notes per patient and label."""

    def __init__(self, spark: SparkSession, folder: str, rule_book: RuleBook) -> None:
        self._notes = NoteLabelTable(spark, files.join(folder, "note_labels"))
        schema = f"{PATIENT_COL} bigint, {LABEL_COL} string, notes bigint, first_date date, last_date date"
        self._rows = MergeTable(
            spark,
            files.join(folder, "patient_labels"),
            schema,
            [PATIENT_COL, LABEL_COL],
        )
        self._book = rule_book

    def read(self) -> DataFrame:
        return self._rows.read()

    def merge(self, batch_id: str, messages: DataFrame) -> None:
        """Recompute the aggregates affected by a batch, unless ``batch_id`` has already been merged."""
        if self._notes.has(batch_id):
            return
        changes = self._notes.resolve(messages, self._book)
        affected_labels = self._notes.touched(changes).select(
            PATIENT_COL, F.explode("labels").alias(LABEL_COL)
        )
        affected_keys = checkpoint(affected_labels.dropna().distinct())
        counts = (
            self._notes.current(
                changes, {PATIENT_COL: affected_keys.select(PATIENT_COL)}
            )
            .withColumn(LABEL_COL, F.explode("labels"))
            .groupBy(PATIENT_COL, LABEL_COL)
            .agg(
                F.count("*").alias("notes"),
                F.min("note_date").alias("first_date"),
                F.max("note_date").alias("last_date"),
            )
        )
        updates = affected_keys.join(
            counts, [PATIENT_COL, LABEL_COL], "left"
        ).withColumn(DELETED_COL, F.col("notes").isNull())
        # Commit the notes last: after a failure between the merges, the old notes still identify the affected keys.
        self._rows.merge(batch_id, updates)
        self._notes.merge(batch_id, changes)


def merge_note_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the feed into a stored notes table, one batch per filing month, and return the current notes.

    Each batch id combines the month with a digest of its messages, so a restart with the same ``out_dir``
    skips exactly the months whose messages have already been merged.
    """
    table = NoteTable(spark, resolve_output_dir(spark, out_dir, "notes"))
    feed = Warehouse(spark, data_dir).table("note_feed")
    with_month = feed.withColumn("month", F.date_format("filed_at", "yyyy-MM"))
    digests = (
        with_month.groupBy("month").agg(digest_agg("note_id", "revision")).collect()
    )
    batch_ids = {month: f"{month}_{digest}" for month, digest in sorted(digests)}
    pending = [
        month for month, batch_id in batch_ids.items() if not table.has(batch_id)
    ]

    # Partition the pending messages by month in one pass, so each merge reads only its own partition.
    staging_dir = resolve_output_dir(spark, None, "deliveries")
    with_month.filter(F.col("month").isin(pending)).write.partitionBy("month").parquet(
        staging_dir
    )
    for month in pending:
        table.merge(
            batch_ids[month],
            spark.read.schema(feed.schema).parquet(
                files.join(staging_dir, f"month={month}")
            ),
        )
    return table.read()


def upsert_feed_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2024, 4, 1),
) -> DataFrame:
    """Store the model table as of ``cutoff``, merge the messages filed since, and return a row-level diff.

    ``change_kind`` marks each row as ``inserted``, ``deleted`` or ``kept``. Restarts and runs with newly filed
    messages still compare against the baseline snapshot. Changes to the rules, the encounters or the
    messages before the cutoff invalidate that baseline, so a new table is created alongside the old one.
    """
    warehouse = Warehouse(spark, data_dir)
    feed = warehouse.table("note_feed")
    encounters = warehouse.table("encounters")
    rule_book = warehouse.rule_book()
    is_before_cutoff = F.col("filed_at") < F.lit(cutoff.isoformat()).cast(
        "timestamp_ntz"
    )
    digests = dict(
        feed.groupBy(is_before_cutoff).agg(digest_agg("note_id", "revision")).collect()
    )
    baseline_batch_id = f"before_{digests.get(True)}"
    update_batch_id = f"since_{digests.get(False)}"
    table_id = f"{baseline_batch_id}_{rule_book.edition}_{table_digest(index_windows(encounters))}"

    table = ModelTable(
        spark,
        files.join(resolve_output_dir(spark, out_dir, "feed-model"), table_id),
        encounters,
        rule_book,
    )
    table.merge(baseline_batch_id, feed.filter(is_before_cutoff))
    table.merge(update_batch_id, feed.filter(~is_before_cutoff))
    baseline = table.read(as_of=baseline_batch_id)
    change_kind = (
        F.when(F.col("before") == 0, "inserted")
        .when(F.col("after") == 0, "deleted")
        .otherwise("kept")
    )
    return compare_rows(baseline, table.read()).select(
        *baseline.columns, change_kind.alias("change_kind")
    )
