"""Column names and types shared by all jobs."""

from __future__ import annotations

INDEX = "index"
HISTORICAL = "historical"
DATASETS = (INDEX, HISTORICAL)

PATIENT_COL = "studyid"
ENCOUNTER_COL = "pat_enc_csn_id"
INDEX_ENCOUNTER_COL = "index_pat_enc_csn_id"
TEXT_COL = "note_text"
LABEL_COL = "concept_term"

# Chart-review verdicts for a hit: a true mention, a negated mention, a mention of another person, or template text.
ASSERTION_STATUSES = ("affirmed", "negated", "other_person", "template")

# The note extract schema, in the order in which the library returns and validates the columns.
NOTE_COLUMNS = {
    PATIENT_COL: "bigint",
    INDEX_ENCOUNTER_COL: "bigint",
    ENCOUNTER_COL: "bigint",
    "note_date": "date",
    TEXT_COL: "string",
    "start_date": "date",
    "end_date": "date",
}


class InputError(ValueError):
    """Raised for invalid input. Messages identify files and columns but never include note text."""


def required_columns(dataset: str) -> list[str]:
    """Return the required columns for an extract. Only historical notes reference an index encounter."""
    if dataset not in DATASETS:
        raise ValueError(f"dataset must be one of {DATASETS}, not {dataset!r}")
    return [
        name
        for name in NOTE_COLUMNS
        if dataset == HISTORICAL or name != INDEX_ENCOUNTER_COL
    ]
