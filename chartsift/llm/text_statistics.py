"""Counts that describe the make-up of a text, in built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartsift.functions.expressions import nested_literal, let

# A power of two, because window hashes are built by doubling.
REPEAT_WINDOW = 8

# Java's \s is ASCII white space.
_WORD = r"\S+"
# A word of running prose has letters, no capital but the first, and at most one ordinary mark after them.
_START_OF_OTHER_WORD = (
    r"(?<!\S)(?![(\"“«¿¡]?\p{L}[\p{Ll}\p{Lo}\p{M}'’，、。-]*+[.,;:?!)\"”»]?(?!\S))\S"
)
_SMALL_LETTERS_AND_SPACE = r"[\p{Ll}\s\p{Lo}\p{M}]+"


def text_statistics(text: Column) -> Column:
    """A struct of counts for a non-null text, whose words are separated by ASCII white space.

    ``n_words``, ``word_chars`` (code points in words), ``n_distinct_words``, ``n_short_words`` (of up to three
    code points), ``n_plain_words``, ``n_stutters`` (words equal to the one before), ``n_repeat_words`` (words in
    windows of eight that occur more than once), ``n_lines`` (with a word), ``n_dup_lines`` (of those, the ones
    equal to an earlier one), ``n_symbols`` (of ``#*$%&|<>``), ``n_non_letters`` (in words), ``n_capitals``,
    ``n_digits``, ``n_stops`` (full stops that end a word) and ``n_exclamations``.
    """

    def count(pattern: str, within: Column = text) -> Column:
        return F.regexp_count(within, F.lit(pattern))

    def counts(words: Column, parts: Column) -> Column:
        hashes = parts["hashes"]
        lines = parts["lines"]
        marks = parts["marks"]
        columns = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_distinct_words": F.size(F.array_distinct(hashes)),
            "n_short_words": F.size(F.filter(words, lambda word: F.length(word) <= 3)),
            "n_plain_words": F.size(words) - count(_START_OF_OTHER_WORD),
            "n_stutters": F.size(
                F.filter(hashes, lambda word, at: word == F.get(hashes, at - 1))
            ),
            "n_repeat_words": _count_repeated_words(words, hashes),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_symbols": count("[#*$%&|<>]", marks),
            "n_non_letters": count(r"\P{L}", marks),
            "n_capitals": count(r"\p{Lu}", marks),
            "n_digits": count("[0-9]", marks),
            "n_stops": count(r"\.(?!\S)"),
            "n_exclamations": count("!", marks),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in columns.items())
        )

    def from_words(words: Column) -> Column:
        # Most counts need only the words' hashes, or only the few characters that are not small letters.
        parts = F.struct(
            F.transform(words, lambda word: F.xxhash64(word)).alias("hashes"),
            F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD)).alias(
                "lines"
            ),
            F.regexp_replace(text, _SMALL_LETTERS_AND_SPACE, "").alias("marks"),
        )
        return let(parts, lambda bound: counts(words, bound))

    return let(F.regexp_extract_all(text, F.lit(_WORD), 0), from_words)


def _count_repeated_words(words: Column, word_hashes: Column) -> Column:
    """Hashes find the windows that may repeat, of which most texts have none. Their words then decide."""

    def doubled(hashes: Column, width: Column) -> Column:
        kept = F.size(hashes) - width
        return F.zip_with(
            F.slice(hashes, 1, kept),
            F.slice(hashes, width + 1, kept),
            lambda first, second: first.bitwiseXOR(
                F.call_function("shiftrightunsigned", second, width)
            ),
        )

    def keyed(key: Column, start: Column) -> Column:
        return F.struct(key.alias("key"), start.alias("start"))

    def starts_with_twins(entries: Column) -> Column:
        def twins(ordered: Column) -> Column:
            return F.filter(
                ordered,
                lambda each, at: each.key.isin(
                    *(F.get(ordered, at + by).key for by in (-1, 1))
                ),
            )

        return let(F.sort_array(entries), twins)["start"]

    def covered(starts: Column) -> Column:
        # The last start has no successor, and `least` skips the null.
        own_words = F.transform(
            starts,
            lambda start, at: F.least(
                F.get(starts, at + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(own_words, F.lit(0), lambda total, more: total + more)

    def from_hashes(hashes: Column) -> Column:
        suspects = starts_with_twins(F.transform(hashes, keyed))
        spelled = F.transform(
            suspects,
            lambda at: keyed(
                F.array_join(F.slice(words, at + 1, REPEAT_WINDOW), " "), at
            ),
        )
        exactly = let(F.sort_array(starts_with_twins(spelled)), covered)
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), exactly
        ).otherwise(0)

    widths = nested_literal(
        [1 << power for power in range(REPEAT_WINDOW.bit_length() - 1)], "array<int>"
    )
    window_hashes = F.aggregate(widths, word_hashes.cast("array<bigint>"), doubled)
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(window_hashes, from_hashes)
    ).otherwise(0)
