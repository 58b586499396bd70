"""Label rows by their concept and term."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartsift.functions.expressions import nested_literal
from chartsift.rules import STANDARD_LABEL_RULES, LabelRule
from chartsift.schema import LABEL_COL


def label_for(
    concept: Column,
    term: Column,
    label_rules: Iterable[LabelRule] = STANDARD_LABEL_RULES,
) -> Column:
    """Return the label of the last matching label rule, or null. Comparisons are case-sensitive.

    This is the column equivalent of ``RuleBook.label_of``, for rules or hits stored in a DataFrame.
    """
    lookup = nested_literal(
        [rule._asdict() for rule in sorted(label_rules)],
        f"array<struct<field string, keyword string, {LABEL_COL} string>>",
    )

    def matches_rule(rule: Column) -> Column:
        keyword = rule["keyword"]
        return F.when(rule["field"] == "concept", concept == keyword).otherwise(
            F.contains(term, keyword)
        )

    return F.try_element_at(F.filter(lookup, matches_rule), F.lit(-1))[LABEL_COL]
