"""Streaming jobs that consume the note change feed from a health record system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsift.functions.cleaning import fired_steps
from chartsift.functions.expressions import nested_literal, of_column
from chartsift.operators.attach import range_join
from chartsift.operators.extracts import LOOKBACK_DAYS, index_windows
from chartsift.operators.history import drop_own_encounter
from chartsift.operators.hits import explode_hits, with_hits, with_labels
from chartsift.plans.feed_updates import PatientLabelSummary
from chartsift.schema import (
    ENCOUNTER_COL,
    INDEX_ENCOUNTER_COL,
    LABEL_COL,
    PATIENT_COL,
    TEXT_COL,
)
from chartsift.sources.warehouse import Warehouse
from chartsift.storage.tables import MergeTable
from chartsift.streaming.runner import StreamRun

# Deduplication key for feed messages.
_MESSAGE_KEY = ["note_id", "revision"]


def stream_annotate_notes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append each revision's labelled hits exactly once. Later updates and deletes do not retract them."""
    warehouse = Warehouse(spark, data_dir)
    messages = with_hits(
        _stream_note_upserts(warehouse), warehouse.rule_book().labelled()
    ).filter(F.size("hits") > 0)
    hits = explode_hits(messages.dropDuplicates(_MESSAGE_KEY))
    output_df = hits.select(
        *_MESSAGE_KEY,
        "rule_id",
        "hit_pos",
        PATIENT_COL,
        ENCOUNTER_COL,
        "note_date",
        "capture",
        LABEL_COL,
    )
    return StreamRun.at(spark, out_dir, "hit-stream", interval).append(
        output_df, "hits"
    )


def stream_label_trends(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count the new notes that mention each label, in four-week sliding windows that start every Monday."""
    warehouse = Warehouse(spark, data_dir)
    new_notes = _stream_note_upserts(warehouse).filter(
        (F.col("revision") == 1) & F.col("note_date").isNotNull()
    )
    labelled_notes = with_labels(new_notes, warehouse.rule_book()).filter(
        F.size("labels") > 0
    )
    # Windows are aligned to 1970-01-01, a Thursday, so a 4-day offset starts them on Monday.
    window = F.window(
        F.col("note_date").cast("timestamp_ntz"),
        "28 days",
        "7 days",
        startTime="4 days",
    )
    counts = (
        labelled_notes.select("note_id", "note_date", "labels")
        .dropDuplicates(["note_id"])
        .withColumn(LABEL_COL, F.explode("labels"))
        .groupBy(window, LABEL_COL)
        .agg(F.count("*").alias("notes"))
        .withColumns(
            {
                "period_start": F.to_date("window.start"),
                "period_end": F.date_sub(F.to_date("window.end"), 1),
            }
        )
    )
    run = StreamRun.at(spark, out_dir, "trend-stream", interval)
    schema = f"period_start date, {LABEL_COL} string, period_end date, notes bigint"
    return run.upsert(
        counts,
        MergeTable(
            spark, run.path("label_trends"), schema, ["period_start", LABEL_COL]
        ),
    )


def stream_cleaning_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """For each filing date and cleaning step, count all ``messages`` and those on which the step ``fired``."""
    warehouse = Warehouse(spark, data_dir)
    steps = warehouse.rule_book(rules=False, labels=False).cleaning
    messages = _stream_note_upserts(warehouse).select(
        *_MESSAGE_KEY,
        F.to_date("filed_at").alias("filed_day"),
        of_column(fired_steps, TEXT_COL, steps).alias("fired_steps"),
    )
    counts = (
        messages.dropDuplicates(_MESSAGE_KEY)
        .withColumn(
            "step",
            F.explode(nested_literal([step.step for step in steps], "array<bigint>")),
        )
        .groupBy("filed_day", "step")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.array_contains("fired_steps", F.col("step"))).alias("fired"),
        )
    )
    run = StreamRun.at(spark, out_dir, "audit-stream", interval)
    schema = "filed_day date, step bigint, messages bigint, fired bigint"
    return run.upsert(
        counts,
        MergeTable(spark, run.path("cleaning_audit"), schema, ["filed_day", "step"]),
    )


def stream_late_history_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Report notes in a flagged encounter's lookback window that were filed or changed on or after its date.

    Alerts are upserted with one row per late revision, so duplicate messages are handled without streaming state.
    """
    warehouse = Warehouse(spark, data_dir)
    encounters = index_windows(warehouse.table("encounters")).select(
        INDEX_ENCOUNTER_COL, PATIENT_COL, "enc_date"
    )
    # A message is late for encounters between its note date and filing date. This range is empty for most messages.
    delayed_messages = (
        warehouse.stream("note_feed", for_text_work=False)
        .select(
            *_MESSAGE_KEY,
            PATIENT_COL,
            ENCOUNTER_COL,
            "note_date",
            F.to_date("filed_at").alias("filed_on"),
        )
        .filter(F.col("filed_on") > F.col("note_date"))
        .withColumn("start_date", F.date_add("note_date", 1))
        .withColumn(
            "end_date", F.least("filed_on", F.date_add("note_date", LOOKBACK_DAYS))
        )
    )
    run = StreamRun.at(spark, out_dir, "alert-stream", interval)
    schema = (
        f"{INDEX_ENCOUNTER_COL} bigint, note_id bigint, revision int, days_late int"
    )
    alerts = MergeTable(
        spark, run.path("alerts"), schema, [INDEX_ENCOUNTER_COL, *_MESSAGE_KEY]
    )

    def upsert_alerts(batch_id: str, batch_df: DataFrame) -> None:
        late_df = drop_own_encounter(
            range_join(
                batch_df.distinct(), encounters, day="enc_date", spread_by=["note_id"]
            )
        )
        alerts.merge(
            batch_id,
            late_df.withColumn("days_late", F.datediff("filed_on", "enc_date")),
        )

    run.each_batch(delayed_messages, upsert_alerts)
    alerts_by_note = alerts.read().groupBy(INDEX_ENCOUNTER_COL, "note_id")
    return alerts_by_note.agg(
        F.count("*").alias("late_revisions"), F.min("days_late").alias("days_late")
    )


def stream_patient_label_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a per-patient label summary, retracting mentions when notes are edited, reassigned or deleted."""
    warehouse = Warehouse(spark, data_dir)
    run = StreamRun.at(spark, out_dir, "register-stream", interval)
    summary = PatientLabelSummary(spark, run.folder, warehouse.rule_book())
    run.each_batch(warehouse.stream("note_feed"), summary.merge)
    return summary.read()


def _stream_note_upserts(warehouse: Warehouse) -> DataFrame:
    return warehouse.stream("note_feed").filter(~F.col("is_deleted"))
