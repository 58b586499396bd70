"""Check-digit tests as built-in expressions. Separators in a value are ignored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartsift.functions.expressions import nested_literal


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """ISO/IEC 7812: with every second digit from the right doubled, the digit sum is a multiple of ten."""
    doubled = nested_literal([0, 2, 4, 6, 8, 1, 3, 5, 7, 9], "array<int>")
    terms = F.transform(
        F.reverse(_digit_array(value)),
        lambda n, at: F.when(at % 2 == 1, doubled[n]).otherwise(n),
    )
    return _array_sum(terms) % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """ISO 13616: with its first four characters moved to the end and A-Z read as 10-35, an IBAN is 1 modulo 97."""

    def shift_in(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.concat(F.substr(value, F.lit(5)), F.substring(value, 1, 4))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0), F.lit(0), shift_in
        )
        == 1
    )


def passes_weighted_sum(value: Column, weights: Sequence[int], modulus: int) -> Column:
    """Whether there is a digit per weight and their weighted sum is a multiple of the modulus."""
    terms = F.zip_with(
        _digit_array(value),
        nested_literal(list(weights), "array<int>"),
        lambda digit, weight: digit * weight,
    )
    return F.coalesce(_array_sum(terms) % modulus == 0, F.lit(False))


def _digit_array(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<int>")


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(
        numbers, F.lit(0).cast("bigint"), lambda so_far, number: so_far + number
    )
