"""Directories of input tables for job tests. All notes and IDs are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from chartsift import CleaningStep, LabelRule, Rule, RuleBook
from chartsift.sources.warehouse import SCHEMAS
from tests.support.odd_files import make_edge_case_deliveries

RULE_TABLES = (
    "regex_rules",
    "label_rules",
    "cleaning_rules",
    "draft_rule_lines",
    "deployed_model",
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
_EDGE_CASE_TEXTS = (
    "",
    " ",
    "NA",
    "\n\r\n",
    "🙂 ANXIOUS🙂anxious, social\r\nanxiety\\",
    'Mixed anxiety and depression; "acting\xa0out"\tagain.',
    "Safety plan: " + "ring a friend, " * 30,
    "x" * 92 + "reminder depressed",
    "x" * 93 + "reminder depressed",
    "Defiant. Counseling is [[here]] open to all members. Denies insomnia.",
    "low mood " * 300,
)


class Site:
    """A directory of Parquet tables in the layout that ``Warehouse`` expects."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder
        self.dir = str(folder)

    def path(self, table: str) -> Path:
        return self.folder / f"{table}.parquet"

    def rows(self, table: str) -> list[dict]:
        return pq.read_table(self.path(table)).to_pylist()

    def extracts(self) -> tuple[list[dict], list[dict]]:
        return self.rows("index_notes"), self.rows("historical_notes")

    def add(self, table: str, rows: Iterable[Mapping[str, object]]) -> Site:
        """Append rows to a table as one Parquet file. Missing columns default to null."""
        columns = (column.split() for column in SCHEMAS[table].split(","))
        schema = pa.schema(
            [(name, _ARROW_TYPES[data_type]) for name, data_type in columns]
        )
        self.path(table).mkdir(parents=True, exist_ok=True)
        name = f"part-{len(os.listdir(self.path(table)))}.parquet"
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), self.path(table) / name
        )
        return self

    def copy(self, source: Site, *tables: str) -> Site:
        for table in tables:
            self.add(table, source.rows(table))
        return self

    def book(self) -> RuleBook:
        return RuleBook(
            [Rule(**row) for row in self.rows("regex_rules")],
            [LabelRule(**row) for row in self.rows("label_rules")],
            [CleaningStep(**row) for row in self.rows("cleaning_rules")],
        )


def make_edge_case_site(source: Site, folder: Path, files_per_table: int = 4) -> Site:
    """Copy ``source`` into multi-file tables, adding nulls, duplicate rows and keys, hot keys and edge-case text."""
    rng = random.Random(7)
    tables = {name: source.rows(name) for name in SCHEMAS if name not in RULE_TABLES}
    hot_encounter = next(
        row for row in tables["encounters"] if row["is_index"] and row["enc_date"]
    )

    def inject_edge_cases(rows: list[dict], non_nullable_columns: set[str]) -> None:
        for row in rows:
            row.update(
                {
                    name: None
                    for name in row
                    if name not in non_nullable_columns and rng.random() < 0.07
                }
            )
            if "note_text" in row and rng.random() < 0.2:
                row["note_text"] = rng.choice(_EDGE_CASE_TEXTS)
            if "note_text" in row and rng.random() < 0.3:
                row["studyid"] = hot_encounter["studyid"]
            if "index_pat_enc_csn_id" in row and rng.random() < 0.3:
                row["index_pat_enc_csn_id"] = hot_encounter["pat_enc_csn_id"]

    for name in ("index_notes", "historical_notes"):
        rows = tables[name]
        rows += [
            {**row, "note_text": rng.choice(_EDGE_CASE_TEXTS)}
            for row in rng.sample(rows, 15)
        ]
        inject_edge_cases(rows, {"note_id"})
        rows += [*rng.choices(rows, k=20), {"note_id": 1, "note_text": "depressed"}]

    feed = list(
        {(row["note_id"], row["revision"]): row for row in tables["note_feed"]}.values()
    )
    inject_edge_cases(feed, {"note_id", "revision", "is_deleted", "filed_at"})
    feed += _make_boundary_revisions(tables["encounters"], rng)
    tables["note_feed"] = feed + rng.choices(feed, k=30)
    inject_edge_cases(tables["encounters"], {"pat_enc_csn_id", "studyid"})
    inject_edge_cases(tables["encounter_outcomes"], {"pat_enc_csn_id"})
    inject_edge_cases(tables["hit_reviews"], {"review_id", "capture"})
    tables["hit_reviews"][0]["verdict"] = "illegible"
    tables["export_files"] += make_edge_case_deliveries()

    site = Site(folder).copy(source, *RULE_TABLES)
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(files_per_table):
            site.add(name, rows[part::files_per_table])
    return site


def _make_boundary_revisions(encounters: list[dict], rng: random.Random) -> list[dict]:
    """Generate notes on window boundaries, with out-of-order revisions near midnight of the visit or 2024-04-01."""
    index_visits = [row for row in encounters if row["is_index"] and row["enc_date"]]
    offsets = [
        timedelta(days=-2),
        timedelta(microseconds=-1),
        timedelta(0),
        timedelta(days=3),
    ]
    return [
        {
            "note_id": note_id,
            "revision": revision,
            "is_deleted": rng.random() < 0.25,
            "studyid": rng.choice([visit, visit, rng.choice(index_visits)])["studyid"],
            "pat_enc_csn_id": rng.choice([None, 5, visit["pat_enc_csn_id"]]),
            "note_date": visit["enc_date"]
            - timedelta(days=rng.choice([0, 1, 30, 365, 366])),
            "note_text": rng.choice(["depressed", "bullied", "insomnia", None]),
            "filed_at": datetime.combine(
                rng.choice([visit["enc_date"], date(2024, 4, 1)]), time()
            )
            + rng.choice(offsets),
        }
        for note_id, visit in enumerate(index_visits * 3)
        for revision in range(1, 5)
    ]
