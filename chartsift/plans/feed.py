"""Jobs that read encounters and the note change feed from the source system instead of manually prepared extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsift.operators.extracts import (
    deduplicated_history,
    historical_extract,
    index_extract,
    index_windows,
)
from chartsift.operators.features import features_from_hits, model_table
from chartsift.operators.hits import explode_hits, with_hits, with_labels
from chartsift.operators.revisions import (
    get_current_notes,
    build_revision_validity_periods,
)
from chartsift.plans.feature_job import Destination, publish_tables
from chartsift.schema import (
    ENCOUNTER_COL,
    HISTORICAL,
    INDEX,
    LABEL_COL,
    PATIENT_COL,
    required_columns,
)
from chartsift.sources.warehouse import Warehouse
from chartsift.storage.outputs import new_timestamp, write_parquet
from chartsift.storage.scratch import checkpoint, resolve_output_dir

_EXTRACT_BUILDERS = {INDEX: index_extract, HISTORICAL: historical_extract}


def build_index_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``index_notes``: the current notes of each flagged encounter, with its lookback window."""
    return _write_extract(spark, data_dir, out_dir, INDEX)


def build_historical_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``historical_notes``: each flagged encounter joined to its patient's current notes from the preceding year."""
    return _write_extract(spark, data_dir, out_dir, HISTORICAL)


def build_features_from_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the feature tables directly from the feed and return them stacked.

    Rules are matched map-side and only the hits are joined to encounters, so each note is
    searched once regardless of how many windows contain it, and no note text is shuffled.
    """
    warehouse = Warehouse(spark, data_dir)
    windows = index_windows(warehouse.table("encounters"))
    notes = checkpoint(
        get_current_notes(
            with_hits(warehouse.table("note_feed"), warehouse.rule_book()).drop(
                "filed_at"
            )
        )
    )
    note_hits = notes.select(
        PATIENT_COL, ENCOUNTER_COL, "note_date", F.explode_outer("hits").alias("hit")
    )
    note_hits = note_hits.select(
        "*", F.col("hit").isNotNull().alias("has_hit"), f"hit.{LABEL_COL}"
    ).drop("hit")
    history = checkpoint(deduplicated_history(windows, note_hits))
    tables = features_from_hits(
        explode_hits(index_extract(windows, notes)), history.filter("has_hit"), history
    )
    return publish_tables(
        tables,
        Destination(resolve_output_dir(spark, out_dir, "feed-features")),
        new_timestamp(),
    ).stacked()


def model_features_as_filed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time history labels as of the start of each flagged encounter's date, ignoring later edits."""
    warehouse = Warehouse(spark, data_dir)
    revisions = build_revision_validity_periods(
        with_labels(warehouse.table("note_feed"), warehouse.rule_book())
    )
    label = F.explode("labels").alias(LABEL_COL)
    note_labels = revisions.select(
        PATIENT_COL, ENCOUNTER_COL, "note_date", label, "known_from", "known_until"
    )
    history = deduplicated_history(
        index_windows(warehouse.table("encounters")), note_labels
    )
    is_valid_at_encounter = F.col("enc_date").between(
        F.col("known_from"), F.coalesce("known_until", "enc_date")
    )
    return model_table(history.filter(is_valid_at_encounter))


def _write_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None, dataset: str
) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    notes = get_current_notes(warehouse.table("note_feed").drop("filed_at"))
    extract = _EXTRACT_BUILDERS[dataset](
        index_windows(warehouse.table("encounters")), notes
    )
    output_path = Warehouse(spark, resolve_output_dir(spark, out_dir, "extracts")).path(
        f"{dataset}_notes"
    )
    return write_parquet(
        extract.select("note_id", *required_columns(dataset)), output_path
    )
