"""Streaming ingestion of the CSV and SAS extracts that sites deliver."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsift.schema import NOTE_COLUMNS
from chartsift.sources.deliveries import (
    bad_records,
    check_headers,
    good_records,
    read_records,
    with_damage,
)
from chartsift.sources.warehouse import Warehouse
from chartsift.storage import files
from chartsift.storage.tables import AppendTable
from chartsift.streaming.runner import StreamRun

_FILE_SCHEMA = "file_id bigint, file_name string, dataset string"
_NOTES_SCHEMA = "file_id bigint, dataset string, " + ", ".join(
    f"{name} {dtype}" for name, dtype in NOTE_COLUMNS.items()
)
_QUARANTINE_SCHEMA = f"{_FILE_SCHEMA}, reason string, bad_value string, record string"
_LEDGER_SCHEMA = (
    f"{_FILE_SCHEMA}, status string, missing_columns string,"
    " good_records bigint, bad_records bigint, first_note_date date, last_note_date date"
)


class IntakeTables(NamedTuple):
    """Tables for valid records, quarantined records with rejection reasons, and a ledger with one row per file."""

    notes: AppendTable
    quarantine: AppendTable
    ledger: AppendTable

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> IntakeTables:
        schemas = (_NOTES_SCHEMA, _QUARANTINE_SCHEMA, _LEDGER_SCHEMA)
        return cls(
            *(
                AppendTable(spark, files.join(folder, name), ddl)
                for name, ddl in zip(cls._fields, schemas)
            )
        )

    def take_in(self, batch_id: str, deliveries: DataFrame) -> None:
        """Ingest a batch of delivered files. A file is added to the ledger only after its records are committed."""
        records = read_records(deliveries).persist()
        try:
            self.notes.append(batch_id, good_records(records))
            self.quarantine.append(batch_id, bad_records(records))
        finally:
            records.unpersist()
        committed_dfs = self.notes.read_last_batch(), self.quarantine.read_last_batch()
        self.ledger.append(
            batch_id, _entries(check_headers(deliveries), *committed_dfs)
        )


def stream_load_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest incoming files into the ``IntakeTables`` in ``out_dir`` and return the ledger.

    The stored ledger also includes each file's name and any missing columns that caused it to be rejected.
    """
    run = StreamRun.at(spark, out_dir, "intake-stream", interval)
    tables = IntakeTables.at(spark, run.folder)
    run.each_batch(Warehouse(spark, data_dir).stream("export_files"), tables.take_in)
    return tables.ledger.read().drop("file_name", "dataset", "missing_columns")


def _entries(
    header_checks: DataFrame, valid_df: DataFrame, invalid_df: DataFrame
) -> DataFrame:
    valid_stats = valid_df.groupBy("file_id").agg(
        F.count("*").alias("good_records"),
        F.min("note_date").alias("first_note_date"),
        F.max("note_date").alias("last_note_date"),
    )
    invalid_stats = invalid_df.groupBy("file_id").agg(F.count("*").alias("bad_records"))
    entries = (
        with_damage(header_checks, invalid_df)
        .join(valid_stats, "file_id", "left")
        .join(invalid_stats, "file_id", "left")
    )
    return entries.fillna(0, ["good_records", "bad_records"])
