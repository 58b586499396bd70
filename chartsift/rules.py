"""Run configuration: note cleaning steps, search rules and label rules."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column

# Rules are embedded in the query plan and sent to every task, so their number is capped.
MAX_RULES = 100_000


class Rule(NamedTuple):
    """A regular expression in Python syntax, with the concept and term that its matches represent."""

    rule_id: int
    concept: str
    term: str
    pattern: str


class CleaningStep(NamedTuple):
    """A phrase that excludes a note (kind ``exclude``) or a boilerplate pattern (kind ``strip``)."""

    step: int
    kind: str
    pattern: str


class LabelRule(NamedTuple):
    """Assigns a label to rules whose ``concept`` equals the keyword or whose ``term`` contains it, per ``field``."""

    step: int
    field: str
    keyword: str
    concept_term: str

    def applies_to(self, rule: Rule) -> bool:
        return (
            rule.concept == self.keyword
            if self.field == "concept"
            else self.keyword in rule.term
        )


# Keyword mappings for the 13 labels of the mental-health model. Later steps take precedence.
STANDARD_LABEL_RULES = (
    LabelRule(1, "concept", "BEHAV_SYMPT", "BEHAV_SYMPT"),
    LabelRule(2, "concept", "ENV_STRESS", "ENV_STRESS"),
    LabelRule(3, "concept", "MH_REFERRAL", "MH_REFERRAL"),
    LabelRule(4, "term", "depres", "depression"),
    LabelRule(5, "term", "academ", "academic"),
    LabelRule(6, "term", "grade", "academic"),
    LabelRule(7, "term", "school", "academic"),
    LabelRule(8, "term", "add", "adhd"),
    LabelRule(9, "term", "adhd", "adhd"),
    LabelRule(10, "term", "attention", "adhd"),
    LabelRule(11, "term", "anger", "anger"),
    LabelRule(12, "term", "anx", "anxiety"),
    LabelRule(13, "term", "bully", "bully"),
    LabelRule(14, "term", "defia", "defiant"),
    LabelRule(15, "term", "oppositional", "defiant"),
    LabelRule(16, "term", "drug", "drug"),
    LabelRule(17, "term", "substance", "drug"),
    LabelRule(18, "term", "meds", "meds"),
    LabelRule(19, "term", "suic", "suicide"),
)

Cleaner = Callable[[Column], Column]


@dataclass(frozen=True)
class ReportingCleaner:
    """A site-specific cleaner that also reports what it removed, so that a run can count the removals.

    ``outcome`` takes the nullable raw text and returns a struct with the cleaned ``text`` and ``reported``,
    an array of arbitrary names with one entry per occurrence to count.
    """

    outcome: Callable[[Column], Column]

    def __call__(self, text: Column) -> Column:
        return self.outcome(text)["text"]


@dataclass(frozen=True)
class RuleBook:
    """Search rules, with the cleaning steps applied before matching and the label rules applied after.

    The lists may be in any order. Rules are deduplicated by concept, term and pattern, keeping
    the lowest id. A site-specific ``cleaner`` replaces the standard cleaning and its steps.
    """

    rules: Sequence[Rule] = ()
    label_rules: Sequence[LabelRule] = STANDARD_LABEL_RULES
    cleaning: Sequence[CleaningStep] = ()
    cleaner: Cleaner | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "rules", _deduplicate_rules(self.rules))
        object.__setattr__(self, "label_rules", tuple(sorted(self.label_rules)))
        object.__setattr__(self, "cleaning", tuple(sorted(self.cleaning)))
        if len(self.rules) > MAX_RULES:
            raise ValueError(
                f"more than {MAX_RULES} rules; split them over several runs"
            )
        _require_known(
            "label field",
            {label_rule.field for label_rule in self.label_rules},
            {"concept", "term"},
        )
        _require_known(
            "cleaning kind", {step.kind for step in self.cleaning}, {"exclude", "strip"}
        )

    @property
    def label_names(self) -> list[str]:
        """The distinct labels that the label rules can assign, in step order."""
        return list(
            dict.fromkeys(label_rule.concept_term for label_rule in self.label_rules)
        )

    @property
    def edition(self) -> str:
        """A hash of the configuration, used to detect stored results that were built with different rules."""
        if self.cleaner is not None:
            raise ValueError(
                "stored results cannot tell when a site cleaner changes; use cleaning steps"
            )
        return hashlib.sha256(
            json.dumps([self.rules, self.label_rules, self.cleaning]).encode()
        ).hexdigest()[:32]

    def labels_of(self, rule: Rule) -> list[str]:
        """Return all labels that apply to a rule, in step order."""
        return list(
            dict.fromkeys(
                label_rule.concept_term
                for label_rule in self.label_rules
                if label_rule.applies_to(rule)
            )
        )

    def label_of(self, rule: Rule) -> str | None:
        """Return the label for a rule's hits, taken from the last matching label rule, or None if none match."""
        return next(
            (
                label_rule.concept_term
                for label_rule in reversed(self.label_rules)
                if label_rule.applies_to(rule)
            ),
            None,
        )

    def with_rules(self, rules: Iterable[Rule]) -> RuleBook:
        """Return a copy with the given search rules and the same cleaning and labelling."""
        return replace(self, rules=tuple(rules))

    def labelled(self) -> RuleBook:
        """Return a copy with only the labelled rules, for jobs that would discard unlabelled hits anyway."""
        return self.with_rules(
            rule for rule in self.rules if self.label_of(rule) is not None
        )


def _deduplicate_rules(rules: Iterable[Rule]) -> tuple[Rule, ...]:
    unique_rules: dict[tuple[str, str, str], Rule] = {}
    for rule in sorted(rules):
        unique_rules.setdefault((rule.concept, rule.term, rule.pattern), rule)
    return tuple(unique_rules.values())


def _require_known(description: str, values: set[str], allowed: set[str]) -> None:
    if unknown := sorted(values - allowed):
        raise ValueError(
            f"unknown {description} {unknown}; expected one of {sorted(allowed)}"
        )
