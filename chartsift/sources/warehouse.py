"""Read a site's tables, stored as ``<folder>/<table>.parquet`` (a single file or a directory)."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from chartsift.operators.frames import union_extracts
from chartsift.operators.partitioning import core_count, is_small_input
from chartsift.rules import CleaningStep, LabelRule, Rule, RuleBook
from chartsift.schema import InputError
from chartsift.sources.rule_files import collect_accepted_rules, collect_configuration
from chartsift.storage import files

_NOTE_TAIL = (
    "note_date date, note_text string, start_date date, end_date date, note_type string"
)

SCHEMAS = {
    "index_notes": f"note_id bigint, studyid bigint, pat_enc_csn_id bigint, {_NOTE_TAIL}",
    "historical_notes": (
        f"note_id bigint, studyid bigint, index_pat_enc_csn_id bigint, pat_enc_csn_id bigint, {_NOTE_TAIL}"
    ),
    "encounters": (
        "pat_enc_csn_id bigint, studyid bigint, enc_date date, clinic string, department string, is_index boolean"
    ),
    "note_feed": (
        "note_id bigint, revision int, is_deleted boolean, studyid bigint, pat_enc_csn_id bigint,"
        " note_date date, note_text string, filed_at timestamp_ntz"
    ),
    "export_files": "file_id bigint, file_name string, dataset string, file_bytes binary",
    "encounter_outcomes": "pat_enc_csn_id bigint, needed_care int",
    "hit_reviews": (
        "review_id bigint, precontext string, capture string, postcontext string, verdict string, reviewed_on date"
    ),
    "deployed_model": "weight_id bigint, feature string, weight double",
    "regex_rules": "rule_id bigint, concept string, term string, pattern string",
    "label_rules": "step bigint, field string, keyword string, concept_term string",
    "cleaning_rules": "step bigint, kind string, pattern string",
    "draft_rule_lines": "line_no bigint, line_text string",
}

_RULE_TABLES = {
    "regex_rules": Rule,
    "label_rules": LabelRule,
    "cleaning_rules": CleaningStep,
}

# Micro-batch input limit per core, so that a backlog is processed in bounded batches.
_STREAM_BYTES_PER_CORE = 256 * 1024 * 1024


class Warehouse:
    """Reads the tables in a directory using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)

    def path(self, name: str) -> str:
        return files.join(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def index_notes(self) -> DataFrame:
        return self.table("index_notes")

    def historical_notes(self) -> DataFrame:
        return self.table("historical_notes")

    def all_notes(self) -> DataFrame:
        """Return the union of both extracts, with a ``dataset`` column identifying the source."""
        return union_extracts(self.index_notes(), self.historical_notes())

    def stream(self, name: str, *, for_text_work: bool = True) -> DataFrame:
        """Read a table as a file stream. If ``for_text_work`` is set, repartition a small table across all cores."""
        num_cores = core_count(self.spark)
        path = self.path(name)
        if not files.is_directory(self.spark, path):
            # A file stream requires a directory or a glob, so use a glob that matches only this file.
            path = re.sub(r"\.parquet$", "[.]parquet", path)
        reader = self.spark.readStream.schema(SCHEMAS[name])
        stream_df = reader.option(
            "maxBytesPerTrigger", num_cores * _STREAM_BYTES_PER_CORE
        ).parquet(path)
        return (
            stream_df.repartition(num_cores)
            if for_text_work and is_small_input(self.table(name))
            else stream_df
        )

    def rule_book(
        self, *, rules: bool = True, labels: bool = True, cleaning: bool = True
    ) -> RuleBook:
        """Load the site's rule tables in a single Spark job. Disabled components are left empty."""
        enabled_tables = [
            name
            for name, is_enabled in zip(_RULE_TABLES, (rules, labels, cleaning))
            if is_enabled
        ]
        # Read with the merged schema of all three tables; each row is null outside its own table's columns.
        columns = dict.fromkeys(
            column for name in _RULE_TABLES for column in SCHEMAS[name].split(", ")
        )
        rows = collect_configuration(
            self.spark.read.schema(", ".join(columns)).parquet(
                *map(self.path, enabled_tables)
            )
        )

        def parse_entries(entry_type: type) -> list:
            candidates = (
                entry_type(*(row[name] for name in entry_type._fields)) for row in rows
            )
            return [entry for entry in candidates if None not in entry]

        entry_lists = [
            parse_entries(entry_type) for entry_type in _RULE_TABLES.values()
        ]
        if incomplete_count := len(rows) - sum(map(len, entry_lists)):
            raise InputError(
                f"{incomplete_count} rows of {', '.join(enabled_tables)} have missing values"
            )
        return RuleBook(*entry_lists)

    def draft_rules(self) -> list[Rule]:
        """Return the accepted rules from the draft of the next rule file version."""
        return collect_accepted_rules(self.table("draft_rule_lines"))
