"""Match a rule book against cleaned text.

Every function here operates on a single row, so matching needs no join or shuffle. Each rule is
matched independently, case-insensitively, left to right and without overlaps. Empty matches are not hits.
The text is evaluated once per candidate rule, so pass a plain column rather than an expensive expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartsift.functions.expressions import let, exclusive_prefix_sums
from chartsift.functions.screening import candidate_patterns
from chartsift.rules import Rule, RuleBook
from chartsift.schema import LABEL_COL

RULE_FIELDS = f"rule_id bigint, concept string, term string, {LABEL_COL} string"


def rule_fields(rule: Rule, book: RuleBook) -> dict[str, object]:
    """Return the ``RULE_FIELDS`` values that are copied from a rule to each of its hits."""
    return {
        "rule_id": rule.rule_id,
        "concept": rule.concept,
        "term": rule.term,
        LABEL_COL: book.label_of(rule),
    }


def hits_in(
    text: Column, book: RuleBook, *, context: int = 0, offsets: bool = False
) -> Column:
    """Return an array with one struct per hit: the rule's fields, ``hit_pos`` and ``capture``.

    ``hit_pos`` numbers a rule's hits from 0. A positive ``context`` adds up to that many characters
    on each side as ``precontext`` and ``postcontext``; ``offsets`` adds ``start_offset``.
    """
    if context < 0:
        raise ValueError(f"context must not be negative, got {context}")

    def find_rule_hits(rule: Column) -> Column:
        def build_hit(position: Column, *match_cols: Column) -> Column:
            rule_cols = [
                rule[name].alias(name)
                for name in ("rule_id", "concept", "term", LABEL_COL)
            ]
            return F.struct(*rule_cols, position.alias("hit_pos"), *match_cols)

        def extract_hits(segments: Column, starts: Column | None = None) -> Column:
            return F.transform(
                _match_indices(segments),
                lambda i, position: build_hit(
                    position, *_build_hit_fields(segments, i, context, starts)
                ),
            )

        def extract_hits_with_offsets(segments: Column) -> Column:
            return let(
                exclusive_prefix_sums(F.transform(segments, F.length)),
                lambda starts: extract_hits(segments, starts),
            )

        if context or offsets:
            return let(
                _split_at_matches(text, rule["regex"]),
                extract_hits_with_offsets if offsets else extract_hits,
            )
        return F.transform(
            _extract_captures(text, rule),
            lambda capture, position: build_hit(position, capture.alias("capture")),
        )

    return F.flatten(F.transform(candidate_rules(text, book), find_rule_hits))


def rules_in(text: Column, book: RuleBook) -> Column:
    """Return an array with the ``rule_id`` and ``concept_term`` of every rule that has a hit."""
    matched_rules = F.filter(
        candidate_rules(text, book), lambda rule: has_hit(text, rule)
    )
    return F.transform(
        matched_rules,
        lambda rule: F.struct(
            rule["rule_id"].alias("rule_id"), rule[LABEL_COL].alias(LABEL_COL)
        ),
    )


def labels_in(text: Column, book: RuleBook) -> Column:
    """Return the distinct labels of the hits in the text."""
    return F.array_distinct(rules_in(text, book.labelled())[LABEL_COL])


def find_full_match_rules(text: Column, book: RuleBook) -> Column:
    """Return an array with the ``RULE_FIELDS`` of every rule that matches the entire text."""

    def is_full_match(rule: Column) -> Column:
        return F.regexp_like(
            text, F.concat(F.lit(r"\A(?:"), rule["regex"], F.lit(r")\z"))
        )

    return F.filter(candidate_rules(text, book), is_full_match)


def candidate_rules(text: Column, book: RuleBook) -> Column:
    """Return an array with the ``RULE_FIELDS`` of the rules that pass the keyword prefilter. Only these are evaluated."""
    entries = [(rule.pattern, rule_fields(rule, book)) for rule in book.rules]
    return candidate_patterns(text, entries, RULE_FIELDS)


def has_hit(text: Column, rule: Column) -> Column:
    """Return whether an element of ``candidate_rules`` has a hit in the text."""
    # A pattern that requires a keyword cannot produce an empty match, so finding the first match is enough.
    keyword_rule_hit = F.when(
        F.size(rule["keywords"]) > 0, F.regexp_like(text, rule["regex"])
    )
    return keyword_rule_hit.otherwise(F.size(_extract_captures(text, rule)) > 0)


def _extract_captures(text: Column, rule: Column) -> Column:
    return F.array_remove(F.regexp_extract_all(text, rule["regex"], 0), "")


def _split_at_matches(text: Column, regex: Column) -> Column:
    """Split the text into alternating segments: gap, match, gap, match and so on."""

    def interleave(matches: Column, gaps: Column) -> Column:
        # Splitting omits the leading gap when the text begins with an empty match.
        gaps = F.when(F.size(gaps) > F.size(matches), gaps).otherwise(
            F.array_prepend(gaps, "")
        )
        return F.flatten(
            F.zip_with(
                gaps,
                matches,
                lambda gap, match: F.array(gap, F.coalesce(match, F.lit(""))),
            )
        )

    return let(
        F.regexp_extract_all(text, regex, 0),
        lambda matches: F.when(F.size(matches) == 0, matches).otherwise(
            let(F.split(text, regex), lambda gaps: interleave(matches, gaps))
        ),
    )


def _match_indices(segments: Column) -> Column:
    return F.array_compact(
        F.transform(
            segments, lambda segment, i: F.when((i % 2 == 1) & (segment != ""), i)
        )
    )


def _build_hit_fields(
    segments: Column, index: Column, context: int, starts: Column | None
) -> list[Column]:
    fields = [segments[index].alias("capture")]
    if starts is not None:
        fields.append(starts[index].alias("start_offset"))
    if context:
        # Any four consecutive segments contain at least one character, which bounds the segments needed.
        # Reading only those avoids rescanning a long note for each of its hits.
        max_segments = 4 * context
        num_before = F.least(index, F.lit(max_segments))
        fields += [
            F.right(
                F.array_join(F.slice(segments, index - num_before + 1, num_before), ""),
                F.lit(context),
            ).alias("precontext"),
            F.left(
                F.array_join(F.slice(segments, index + 2, max_segments), ""),
                F.lit(context),
            ).alias("postcontext"),
        ]
    return fields
