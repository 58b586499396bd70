"""Clean note text: blank excluded notes, flatten line breaks and strip boilerplate."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from chartsift.functions.expressions import nested_literal, let
from chartsift.functions.screening import candidate_patterns
from chartsift.rules import CleaningStep, ReportingCleaner

# Number of leading characters of a note that are searched for exclusion phrases.
PREFIX_LENGTH = 100
# Replacements for a line feed in a note and for a space in a boilerplate pattern, respectively.
LINE_BREAK = "  "
WORD_SEPARATOR = r"\W+"


def clean_text(text: Column, steps: Sequence[CleaningStep] = ()) -> Column:
    """Clean note text for rule matching. Null and excluded notes become ``''``."""
    should_blank = text.isNull() | find_exclusion_match(text, steps).isNotNull()
    return F.when(should_blank, "").otherwise(
        strip_boilerplate(replace_newlines(text), steps)
    )


def find_exclusion_match(text: Column, steps: Sequence[CleaningStep]) -> Column:
    """Return the first exclusion step that matches the lowercased prefix as ``(step, pattern)``, or null."""
    phrases = nested_literal(
        [step._asdict() for step in steps if step.kind == "exclude"],
        "array<struct<step bigint, pattern string>>",
    )
    return let(
        F.lower(F.substring(text, 1, PREFIX_LENGTH)),
        lambda prefix: F.get(
            F.filter(phrases, lambda phrase: F.contains(prefix, phrase["pattern"])), 0
        ),
    )


def replace_newlines(text: Column) -> Column:
    """Replace each LF with two spaces, leaving CR unchanged."""
    return F.replace(text, F.lit("\n"), F.lit(LINE_BREAK))


def strip_boilerplate(text: Column, steps: Sequence[CleaningStep]) -> Column:
    """Apply each strip pattern once, in order, replacing every match with one space."""
    return let(
        text,
        lambda initial: F.aggregate(
            _candidate_strip_patterns(initial, steps), initial, _apply_strip_pattern
        ),
    )


def fired_steps(text: Column, steps: Sequence[CleaningStep]) -> Column:
    """Return the numbers of the steps that affect a raw note: its exclusion step, or the strip steps that change it."""
    return traced_cleaning(text, steps)["fired"]


def traced_cleaning(text: Column, steps: Sequence[CleaningStep]) -> Column:
    """Compute ``clean_text`` and ``fired_steps`` in one pass, as a struct of ``text`` and ``fired``."""
    no_steps = F.array().cast("array<bigint>")

    def build_result(cleaned: Column, fired: Column) -> Column:
        return F.struct(cleaned.alias("text"), fired.alias("fired"))

    def strip_and_record(acc: Column, strip: Column) -> Column:
        def record_step(stripped: Column) -> Column:
            fired = F.when(
                stripped != acc["text"], F.array_append(acc["fired"], strip["step"])
            )
            return build_result(stripped, F.coalesce(fired, acc["fired"]))

        return let(_apply_strip_pattern(acc["text"], strip), record_step)

    def strip_all(flattened: Column) -> Column:
        return F.aggregate(
            _candidate_strip_patterns(flattened, steps),
            build_result(flattened, no_steps),
            strip_and_record,
        )

    def exclude_or_strip(exclusion: Column) -> Column:
        excluded = F.when(
            exclusion.isNotNull(), build_result(F.lit(""), F.array(exclusion["step"]))
        )
        return excluded.otherwise(let(replace_newlines(text), strip_all))

    return F.when(text.isNull(), build_result(F.lit(""), no_steps)).otherwise(
        let(find_exclusion_match(text, steps), exclude_or_strip)
    )


def python_cleaner(
    clean_fn: Callable[[str | None], str | tuple[str | None, Iterable[str]] | None],
) -> ReportingCleaner:
    """Wrap a site-specific Python function as a pandas UDF cleaner. It receives ``None`` for a null note.

    The function returns either the cleaned text or a tuple of the cleaned text and the names of the removed items.
    """

    def clean_note(text: str | None) -> tuple[str | None, list[str]]:
        result = clean_fn(None if pd.isna(text) else text)
        return (
            (result[0], list(result[1])) if isinstance(result, tuple) else (result, [])
        )

    def clean_batch(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(clean_note, texts), columns=["text", "reported"], dtype=object
        )

    return ReportingCleaner(
        lambda text: F.pandas_udf(clean_batch, "text string, reported array<string>")(
            text
        )
    )


def _apply_strip_pattern(text: Column, strip: Column) -> Column:
    return F.regexp_replace(text, strip["regex"], F.lit(" "))


def _candidate_strip_patterns(text: Column, steps: Sequence[CleaningStep]) -> Column:
    # Prefilter once for all steps: each match is replaced with a space, so stripping cannot create a new keyword.
    entries = [
        (step.pattern.replace(" ", WORD_SEPARATOR), {"step": step.step})
        for step in steps
        if step.kind == "strip"
    ]
    return candidate_patterns(text, entries, "step bigint")
