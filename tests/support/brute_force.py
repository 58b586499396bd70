"""Unoptimized Python reference implementations used to verify the Spark jobs."""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import date, timedelta
from typing import NamedTuple

import pandas as pd

from chartsift import CleaningStep, Rule, RuleBook


class Hit(NamedTuple):
    rule_id: int
    label: str | None
    hit_pos: int
    start: int
    capture: str


def clean(text: str | None, steps: Iterable[CleaningStep]) -> str:
    if text is None or any(
        step.kind == "exclude" and step.pattern in text[:100].lower() for step in steps
    ):
        return ""
    text = text.replace("\n", "  ")
    for step in steps:
        if step.kind == "strip":
            text = re.sub("(?i)" + r"\W+".join(step.pattern.split(" ")), " ", text)
    return text


def hits(raw_text: str | None, rule_book: RuleBook) -> Iterator[Hit]:
    text = clean(raw_text, rule_book.cleaning)
    for rule in rule_book.rules:
        matches = [
            match
            for match in re.finditer(rule.pattern, text, re.IGNORECASE)
            if match[0]
        ]
        for position, match in enumerate(matches):
            yield Hit(
                rule.rule_id,
                rule_book.label_of(rule),
                position,
                match.start(),
                match[0],
            )


def labels(raw_text: str | None, rule_book: RuleBook) -> set[str]:
    return {hit.label for hit in hits(raw_text, rule_book) if hit.label}


def compute_feature_rows(
    index_notes: list[dict], historical_notes: list[dict], rule_book: RuleBook
) -> list[tuple]:
    """Return the union of the ``nlp_index``, ``nlp_model`` and ``nlp_positive`` feature rows."""
    index_rows = {
        (
            "nlp_index",
            note["pat_enc_csn_id"],
            note["note_date"],
            hit.label,
            hit.capture,
            None,
        )
        for note in index_notes
        for hit in hits(note["note_text"], rule_book)
        if hit.label
    }
    cohort = {row[1] for row in index_rows}
    model_rows = set()
    hit_dates = defaultdict(set)
    encounters_with_history = set()
    for note in historical_notes:
        if (encounter := note["index_pat_enc_csn_id"]) not in cohort:
            continue
        encounters_with_history.add(encounter)
        for hit in hits(note["note_text"], rule_book):
            if None not in (note["studyid"], encounter):
                hit_dates[note["studyid"], encounter].add(note["note_date"])
            if hit.label and (encounter is None or encounter != note["pat_enc_csn_id"]):
                model_rows.add(
                    ("nlp_model", encounter, note["note_date"], hit.label, None, None)
                )
    counts = [
        (encounter, len(dates - {None})) for (_, encounter), dates in hit_dates.items()
    ]
    counts += [
        (encounter, 0)
        for encounter in encounters_with_history
        - {encounter for _, encounter in hit_dates}
    ]
    return [
        *index_rows,
        *model_rows,
        *(
            ("nlp_positive", encounter_id, None, None, None, count)
            for encounter_id, count in counts
        ),
    ]


def draft_rules(lines: list[dict]) -> list[Rule]:
    rules: dict[str, Rule] = {}
    for line in sorted(lines, key=lambda line: line["line_no"]):
        fields = line["line_text"].split("\t")
        try:
            if len(fields) == 3 and all(fields) and not re.search(fields[2], ""):
                rules.setdefault(line["line_text"], Rule(line["line_no"], *fields))
        except re.error:
            continue
    return list(rules.values())


def _convert_sas_value(value: object, data_type: str) -> object:
    if pd.isna(value):
        return None
    if data_type == "date":
        return (
            date(1960, 1, 1) + timedelta(days=value)
            if isinstance(value, float)
            else value.date()
        )
    return int(value) if data_type == "bigint" else value
