"""Ingestion and validation jobs for files delivered by other sites and for new rule files."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartsift.operators.partitioning import repartition_if_small
from chartsift.plans.feature_job import Destination, FeatureRun, run_feature_job
from chartsift.rules import STANDARD_LABEL_RULES, LabelRule
from chartsift.schema import DATASETS
from chartsift.sources.deliveries import (
    CSV,
    SAS,
    bad_records,
    check_headers,
    load_deliveries,
    read_records,
)
from chartsift.sources.notes import delivered_notes
from chartsift.sources.options import InputOptions
from chartsift.sources.rule_files import (
    build_accepted_rule_table,
    read_lines,
    validate_rule_lines,
)
from chartsift.sources.warehouse import Warehouse
from chartsift.storage import files
from chartsift.storage.outputs import run_concurrently, write_parquet
from chartsift.storage.scratch import checkpoint, resolve_output_dir


def check_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's header and return its load status and any missing or extra columns."""
    checks = check_headers(_read_export_files(spark, data_dir))
    return checks.select(
        "file_id", "file_format", "status", "missing_columns", "extra_columns"
    )


def load_csv_notes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the delivered CSV files into one typed notes table, quarantining invalid records."""
    return load_deliveries(
        _read_export_files(spark, data_dir),
        resolve_output_dir(spark, out_dir, "csv-intake"),
        [CSV],
    ).notes


def load_sas_notes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the delivered SAS files into one typed notes table."""
    return load_deliveries(
        _read_export_files(spark, data_dir),
        resolve_output_dir(spark, out_dir, "sas-intake"),
        [SAS],
    ).notes


def quarantine_csv_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine and return the invalid CSV records that sites must resend. In strict mode, fail fast instead."""
    invalid_records = bad_records(
        read_records(
            repartition_if_small(_read_export_files(spark, data_dir)),
            [CSV],
            InputOptions(strict=strict),
        )
    )
    quarantine_dir = files.join(
        resolve_output_dir(spark, out_dir, "bad-records"), "quarantine"
    )
    return write_parquet(invalid_records, quarantine_dir).select(
        "file_id", "reason", "bad_value"
    )


def build_features_from_sas(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the feature job on the delivered SAS files and return the stacked output tables."""
    destination = Destination(resolve_output_dir(spark, out_dir, "sas-features"))
    return _run_on_deliveries(spark, data_dir, [SAS], destination).tables.stacked()


def export_cleaning_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the feature job on all delivered files and return the cleaning counts written alongside its tables."""
    destination = Destination(
        resolve_output_dir(spark, out_dir, "export-features"), tally_files=True
    )
    return _run_on_deliveries(spark, data_dir, [CSV, SAS], destination).cleaning_tally


def validate_rule_file(
    spark: SparkSession,
    path: str,
    label_rules: Iterable[LabelRule] = STANDARD_LABEL_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Return the validation status and label of each rule file line, and write accepted rules to ``regex_rules``."""
    validated_lines = checkpoint(
        validate_rule_lines(read_lines(spark, path), label_rules)
    )
    rules_dir = resolve_output_dir(spark, out_dir, "rules")
    write_parquet(
        build_accepted_rule_table(validated_lines),
        Warehouse(spark, rules_dir).path("regex_rules"),
    )
    return validated_lines


def _run_on_deliveries(
    spark: SparkSession, data_dir: str, formats: list[str], destination: Destination
) -> FeatureRun:
    intake = load_deliveries(
        _read_export_files(spark, data_dir),
        files.join(destination.outpath, "intake"),
        formats,
    )
    extracts = run_concurrently(
        spark, [partial(delivered_notes, intake, dataset) for dataset in DATASETS]
    )
    return run_feature_job(
        spark, *extracts, Warehouse(spark, data_dir).rule_book(), destination
    )


def _read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).table("export_files")
