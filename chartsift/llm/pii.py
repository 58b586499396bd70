"""Find and redact personal data with built-in expressions alone.

A regular expression proposes spans, a validator confirms them, and the words around a span adjust its score.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartsift.functions.expressions import nested_literal, let, exclusive_prefix_sums
from chartsift.llm.checksums import (
    extract_digits,
    passes_luhn,
    passes_mod_97,
    passes_weighted_sum,
)
from chartsift.llm.documents import select_texts, sanitize_text
from chartsift.operators.partitioning import repartition_if_small

MIN_SCORE = 0.35
CONTEXT_CHARACTERS = 40
CUE_BONUS = 0.4
NEGATIVE_CUE_PENALTY = 0.3


class Recognizer(NamedTuple):
    kind: str
    # Repeats are possessive and anchored, so that no text makes the search quadratic or overflows its stack.
    pattern: str
    # A cheap pattern that any text with a match has.
    gate: str
    # Below MIN_SCORE, a span counts only with a cue nearby.
    score: float
    # Alternatives of whole words that make a span more, or less, likely to be personal.
    cues: str
    doubts: str = "example|sample|dummy"
    validator: Callable[[Column], Column] | None = None


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda part: part.rlike(r"^0*+(?:25[0-5]|2[0-4]\d|1\d\d|\d{0,2})$"),
    )


def _is_card_number(value: Column) -> Column:
    return F.length(extract_digits(value)).between(13, 19) & passes_luhn(value)


_EMAIL_USER = "[A-Za-z0-9._%+-]"
_PHONE_CUES = "phone|telephone|tel|mobile|cell|fax|call|telefon|téléphone|teléfono"

STANDARD_RECOGNIZERS = (
    Recognizer(
        "email",
        rf"(?:\G|(?<!{_EMAIL_USER})){_EMAIL_USER}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        gate="@",
        score=0.85,
        cues="e-?mail|mailto|contact|courriel|correo",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        gate=r"[0-9]\.[0-9]",
        score=0.7,
        cues="ip|ipv4|address|host|client|login",
        doubts="version|release|build|section|firmware",
        validator=_is_ip_address,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        gate=r"[0-9](?:[ -]?[0-9]){12}",
        score=0.75,
        cues="card|credit|debit|visa|mastercard|amex|kreditkarte|carte|tarjeta",
        doubts="isbn|imei|order|tracking|serial",
        validator=_is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        gate=r"\+[0-9]",
        score=0.7,
        cues=_PHONE_CUES,
        validator=lambda value: F.length(extract_digits(value)).between(9, 15),
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z]{4})?(?: (?=[A-Z]{0,3}[0-9])[A-Z0-9]{1,4}){3,8})\b",
        gate="[A-Z]{2}[0-9]{2}",
        score=0.85,
        cues="iban|account|bank|konto|compte|cuenta",
        validator=passes_mod_97,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])",
        gate="-[0-9]{2}-",
        score=0.5,
        cues="ssn|social security",
        doubts="part|order|invoice|serial",
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+-])(?<![0-9] )(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}(?![\w-])",
        gate="[0-9][.-][0-9]{4}",
        score=0.3,
        cues=_PHONE_CUES,
    ),
    Recognizer(
        "routing_number",
        r"\b[0-9]{9}\b",
        gate="[0-9]{9}",
        score=0.2,
        cues="routing|aba",
        validator=lambda value: passes_weighted_sum(value, [3, 7, 1] * 3, 10),
    ),
    Recognizer(
        "nhs_number",
        r"\b[0-9]{3} ?[0-9]{3} ?[0-9]{4}\b",
        gate="[0-9]{3} ?[0-9]{4}",
        score=0.2,
        cues="nhs|patient",
        validator=lambda value: passes_weighted_sum(value, range(10, 0, -1), 11),
    ),
    Recognizer(
        "secret",
        r"(?<![\w+/-])[\w+/-]{20,}+(?!@)",
        gate="[0-9][A-Za-z]",
        score=0.2,
        cues=r"\w*(?:token|secret|password|key)|bearer|credentials?",
        validator=lambda value: value.rlike("[0-9][A-Za-z]"),
    ),
)


def find_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = STANDARD_RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """The confirmed spans of a non-null text that reach ``min_score``, in the recognizers' order, then by start.

    A span has ``byte_start`` and ``byte_end`` in UTF-8, ``kind``, ``start`` and ``end`` in code points, and a
    ``score`` from 0 to 1; ends are exclusive. Each kind is matched by itself, leftmost first and without overlaps,
    and a match that fails its validator is dropped. A span's context ends at the next match of its kind.
    """
    table = nested_literal(
        [
            {
                "kind": each.kind,
                "pattern": each.pattern,
                "score": each.score,
                "cues": rf"(?iU)\b(?:{each.cues})\b",
                "doubts": rf"(?iU)\b(?:{each.doubts})\b",
            }
            for each in recognizers
        ],
        "array<struct<kind: string, pattern: string, score: double, cues: string, doubts: string>>",
    )

    def is_valid(kind: Column, value: Column) -> Column:
        checks = (
            F.when(kind == each.kind, each.validator(value))
            for each in recognizers
            if each.validator
        )
        return F.coalesce(*checks, F.lit(True))

    def in_text(whole: Column) -> Column:
        def of_kind(entry: Column) -> Column:
            matches = F.regexp_extract_all(whole, entry["pattern"], 0)
            gaps = F.split(whole, entry["pattern"], -1)
            spans = let(
                matches,
                lambda found: let(
                    gaps, lambda between: _build_spans(entry, found, between)
                ),
            )
            confirmed = F.filter(
                spans,
                lambda span: (span.score >= min_score) & is_valid(span.kind, span.text),
            )
            return F.transform(confirmed, lambda span: span.dropFields("text"))

        gated = F.array(
            *(
                F.when(whole.rlike(each.gate), number)
                for number, each in enumerate(recognizers)
            )
        )
        return F.flatten(
            F.transform(
                F.array_compact(gated), lambda number: let(table[number], of_kind)
            )
        )

    return let(text, in_text)


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind, as in ``<EMAIL>``. Overlapping spans share the first's tag."""

    def rewrite(data: Column, borders: Column) -> Column:
        def piece(depth: Column, at: Column) -> Column:
            kept_from = F.coalesce(F.get(borders, at - 1)["offset"], F.lit(0))
            kept = F.substring(
                data, kept_from + 1, borders[at]["offset"] - kept_from
            ).cast("string")
            return F.when(
                depth == 0,
                F.concat(kept, F.lit("<"), F.upper(borders[at]["kind"]), F.lit(">")),
            )

        rest = F.substr(data, F.element_at(borders, -1)["offset"] + 1).cast("string")
        return F.concat(
            F.array_join(
                F.transform(exclusive_prefix_sums(borders["step"]), piece), ""
            ),
            rest,
        )

    def apply(found: Column) -> Column:
        def borders(side: str, step: int) -> Column:
            mark = F.lit(step).alias("step")
            return F.transform(
                found,
                lambda span: F.struct(
                    span[side].alias("offset"), mark, span.kind.alias("kind")
                ),
            )

        in_order = F.sort_array(
            F.concat(borders("byte_start", 1), borders("byte_end", -1))
        )
        rewritten = let(
            text.cast("binary"),
            lambda data: let(in_order, lambda marks: rewrite(data, marks)),
        )
        return F.when(F.size(found) > 0, rewritten).otherwise(text)

    return let(spans, apply)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = STANDARD_RECOGNIZERS,
    *,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """``doc_id`` and the ``spans`` of ``find_spans`` for every row, in time linear in its text's length.

    A null or empty text has no spans. Rows with null or repeated ids each give a row, other columns are ignored,
    and an empty table gives no row.
    """
    spans = find_spans(F.col("text"), recognizers, min_score)
    return select_texts(docs).select("doc_id", F.explode(F.array(spans)).alias("spans"))


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = STANDARD_RECOGNIZERS,
    *,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Every row with all its columns and its ``text`` redacted. Null text stays null."""
    redacted = let(
        sanitize_text(),
        lambda text: redact(text, find_spans(text, recognizers, min_score)),
    )
    return repartition_if_small(docs).withColumn(
        "text", F.when(F.col("text").isNotNull(), redacted)
    )


def _build_spans(entry: Column, matches: Column, gaps: Column) -> Column:
    """Place and score the matches of one kind, given the gaps before, between and after them."""

    def starts(length: Callable[[Column], Column]) -> Column:
        strides = F.transform(
            matches, lambda match, at: length(gaps[at]) + length(match)
        )
        return F.transform(
            exclusive_prefix_sums(strides), lambda before, at: before + length(gaps[at])
        )

    def score(context: Column) -> Column:
        bonus = F.when(F.rlike(context, entry["cues"]), CUE_BONUS).otherwise(0.0)
        penalty = F.when(
            F.rlike(context, entry["doubts"]), NEGATIVE_CUE_PENALTY
        ).otherwise(0.0)
        return F.round(
            F.greatest(
                F.least(entry["score"] + bonus - penalty, F.lit(1.0)), F.lit(0.0)
            ),
            2,
        )

    def span(start: Column, at: Column) -> Column:
        match = matches[at]
        reach = F.lit(CONTEXT_CHARACTERS)
        return F.struct(
            start[0].alias("byte_start"),
            (start[0] + F.octet_length(match)).alias("byte_end"),
            entry["kind"].alias("kind"),
            start[1].alias("start"),
            (start[1] + F.length(match)).alias("end"),
            let(
                F.concat_ws(" ", F.right(gaps[at], reach), F.left(gaps[at + 1], reach)),
                score,
            ).alias("score"),
            match.alias("text"),
        )

    return F.transform(
        F.zip_with(
            starts(F.octet_length), starts(F.length), lambda a, b: F.array(a, b)
        ),
        span,
    )
