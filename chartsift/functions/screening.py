"""Prefilter patterns with substring checks, eliminating most of them before any regex runs on a text."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from chartsift.functions.expressions import nested_literal, contains_any, let
from chartsift.functions.patterns import java_regex, required_keywords
from chartsift.functions.repeats import MAX_NESTED_REPEATS, make_stack_safe
from chartsift.schema import InputError

# Long s and dotless i match "s" and "i" case-insensitively, but lowercasing leaves them unchanged;
# the combining dot is left over from lowercasing a dotted capital I.
_CASE_VARIANTS = "\u017f\u0131\u0307"
_CASE_VARIANTS_FOLDED = "si"


def candidate_patterns(
    text: Column, entries: Sequence[tuple[str, Mapping[str, object]]], fields: str
) -> Column:
    """Return the entries whose pattern could match ``text``, preserving their order.

    An entry pairs a pattern with its values for ``fields`` (a DDL column list with the id column first). The
    result is an array of structs with those fields, the pattern's required ``keywords`` and
    ``regex``, its Java translation for Spark's functions. The prefilter has no false negatives.

    A pattern that is invalid in Java, or unsafe on long text, raises ``InputError`` up front. Otherwise it
    could fail hours into a job, when a note contains its keywords.
    """
    compile_in_jvm = getattr(
        SparkSession.active()._jvm, "java.util.regex.Pattern"
    ).compile
    prepared = [
        {**values, **_prepare_pattern(pattern, compile_in_jvm)}
        for pattern, values in entries
    ]
    id_field = fields.split()[0]
    if unsafe_ids := [
        str(entry[id_field]) for entry in prepared if entry["regex"] is None
    ]:
        raise InputError(
            f"{id_field} {', '.join(unsafe_ids)}: a group of varying length is repeated without a small bound, which"
            f" overflows the stack on a long note; write a bound such as {{1,{MAX_NESTED_REPEATS}}}, or ++ or *+"
        )
    lookup = nested_literal(
        prepared,
        f"array<struct<{fields}, regex string, keywords array<array<string>>>>",
    )

    def has_keywords(folded: Column, entry: Column) -> Column:
        return F.forall(
            entry["keywords"],
            lambda choices: F.exists(choices, lambda word: F.contains(folded, word)),
        )

    return let(
        _fold_case(text),
        lambda folded: F.filter(lookup, lambda entry: has_keywords(folded, entry)),
    )


def _prepare_pattern(
    pattern: str, compile_in_jvm: Callable[[str], object]
) -> dict[str, object]:
    try:
        if regex := make_stack_safe(java_regex(pattern)):
            compile_in_jvm(regex)
    except (re.error, IllegalArgumentException) as error:
        raise InputError(f"invalid pattern {pattern!r}: {error}") from None
    return {"regex": regex, "keywords": required_keywords(pattern)}


def _fold_case(text: Column) -> Column:
    def normalize_variants(lowered: Column) -> Column:
        has_variants = contains_any(lowered, _CASE_VARIANTS)
        return F.when(
            has_variants, F.translate(lowered, _CASE_VARIANTS, _CASE_VARIANTS_FOLDED)
        ).otherwise(lowered)

    return let(F.lower(text), normalize_variants)
