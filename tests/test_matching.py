import itertools
import random
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from chartsift import CleaningStep, InputError, Rule, RuleBook, annotate
from chartsift.functions.expressions import exclusive_prefix_sums
from chartsift.functions.spans import overlapping_pairs
from chartsift.operators.hits import matched_rules
from chartsift.reports.rules import rule_search_cost
from chartsift.sources.warehouse import Warehouse
from tests.support import brute_force
from tests.support.sessions import to_multiset

HIT_COLUMNS = [
    "note_id",
    "rule_id",
    "concept_term",
    "hit_pos",
    "start_offset",
    "capture",
    "precontext",
    "postcontext",
]


def make_rule_book(*patterns):
    return RuleBook(
        [
            Rule(rule_id, "MOOD", "anxiety", pattern)
            for rule_id, pattern in enumerate(patterns)
        ]
    )


def make_notes_df(spark, texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "note_id bigint, note_text string"
    )


def reference_hits(notes, rule_book, context):
    for note_id, raw_text in notes:
        text = brute_force.clean(raw_text, rule_book.cleaning)
        for hit in brute_force.hits(raw_text, rule_book):
            end = hit.start + len(hit.capture)
            yield note_id, *hit, text[max(0, hit.start - context) : hit.start], text[
                end : end + context
            ]


def assert_matches_reference(spark, texts, rule_book, context):
    notes_df = make_notes_df(spark, texts)
    expected = list(reference_hits(enumerate(texts), rule_book, context))
    assert to_multiset(
        annotate(notes_df, rule_book, context=context, offsets=True).select(HIT_COLUMNS)
    ) == to_multiset(expected)
    assert to_multiset(
        annotate(notes_df, rule_book).select(*HIT_COLUMNS[:4], "capture")
    ) == to_multiset((*row[:4], row[5]) for row in expected)
    assert to_multiset(
        matched_rules(notes_df, rule_book).select(HIT_COLUMNS[:3])
    ) == to_multiset({row[:3] for row in expected})


def test_offsets_count_code_points_and_context_is_truncated_at_text_boundaries(spark):
    hits_df = annotate(
        make_notes_df(spark, ["sad 😀 SADsad"]),
        make_rule_book("sad"),
        context=2,
        offsets=True,
    )
    assert [tuple(row) for row in hits_df.select(HIT_COLUMNS[3:]).collect()] == [
        (0, 0, "sad", "", " 😀"),
        (1, 6, "SAD", "😀 ", "sa"),
        (2, 9, "sad", "AD", ""),
    ]


@pytest.mark.parametrize("context", [1, 7])
def test_hits_match_reference_for_random_texts(spark, context):
    rng = random.Random(context)
    tokens = ["a", "A", "b", "ab", "c", " ", "\n", "\r", ".", "é", "É", "🙂", "_", "1"]
    texts = [
        None,
        *("".join(rng.choices(tokens, k=rng.randrange(40))) for _ in range(400)),
    ]
    patterns = [
        "a",
        "(a)(b)",
        "a+b?",
        r"\bab\b",
        "(?<=b)a",
        "a(?!b)",
        r"é\W+\w",
        "a.c",
        r"^\w",
        r"\W$",
        "🙂+",
    ]
    empty_match_patterns = ["b*", r"\b"]
    assert_matches_reference(
        spark, texts, make_rule_book(*patterns, *empty_match_patterns), context
    )


def test_keyword_prefilter_handles_unicode_case_folding(spark):
    texts = ["\u017fuicide", "SU\u0130C\u0130DE", "su\u0131c\u0131de", "ris\u212a"]
    assert_matches_reference(spark, texts, make_rule_book("suicide", "risk"), 3)
    assert (
        annotate(make_notes_df(spark, texts), make_rule_book("suicide", "risk")).count()
        == 4
    )


def test_finds_all_hits_in_long_note(spark):
    assert_matches_reference(
        spark,
        ["é sad, " * 30_000 + "low mood"],
        make_rule_book("sad", r"low\W+mood"),
        10,
    )


def test_hits_match_reference_for_large_rule_book(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeis", k=5)) for _ in range(1_500)]
    texts = [
        None,
        "",
        *(
            " ".join(rng.choices(words, k=12)).upper().replace("S", "\u017f", 1)
            for _ in range(40)
        ),
    ]
    patterns = [
        r"\d*",
        r"[ab]{4}",
        *(rf"{word}(?:\W+a\w+)?" for word in words),
        rf"{words[0]}\W+(?:a|b|c)",
    ]
    assert_matches_reference(spark, texts, make_rule_book(*patterns), 4)


def test_hits_match_reference_for_site_rules(spark, medium_site):
    rule_book = medium_site.book()
    notes = [
        (row["note_id"], row["note_text"])
        for row in medium_site.rows("historical_notes")
    ]
    hits_df = annotate(
        Warehouse(spark, medium_site.dir).historical_notes(),
        rule_book,
        context=50,
        offsets=True,
    )
    assert to_multiset(hits_df.select(HIT_COLUMNS)) == to_multiset(
        reference_hits(notes, rule_book, 50)
    )


@pytest.mark.parametrize("pattern", ["(sad", "(very )?(?(1)sad|low)"])
def test_invalid_pattern_fails_fast(spark, pattern):
    with pytest.raises(InputError, match="invalid pattern"):
        annotate(make_notes_df(spark, []), make_rule_book(pattern))


def test_repeated_groups_in_rules_and_strip_patterns_match_long_notes(spark):
    texts = [f"Plan:{phrase * 20_000}. End" for phrase in (" rest", " rest 🙂é")]
    patterns = [
        r"plan:(?:\w|\s)+",
        r"plan:(.|\n)*?end",
        r"plan:(?:[^.]|x){2,}\.",
        r"plan:(?:\W+\w+)+",
    ]
    assert_matches_reference(spark, texts, make_rule_book(*patterns), 5)
    assert_matches_reference(
        spark,
        texts,
        replace(
            make_rule_book("rest|end"), cleaning=[CleaningStep(1, "strip", patterns[0])]
        ),
        5,
    )


def test_patterns_with_stack_overflow_risk_fail_fast_with_rule_ids(spark):
    rule_book = make_rule_book(
        r"(?:very\W+){1,9}sad",
        r"(?:very\W+)+sad",
        r"(?:very\W+)++sad",
        r"(?:ab|ac)*?d",
        r"(?:ab)+c",
    )
    with pytest.raises(InputError, match="rule_id 1, 3: "):
        annotate(make_notes_df(spark, []), rule_book)


def test_search_cost_counts_notes_containing_rule_keywords(spark, odd_site):
    rule_book = odd_site.book()
    texts = [
        brute_force.clean(note["note_text"], rule_book.cleaning)
        for notes in odd_site.extracts()
        for note in notes
    ]
    costs = sorted(rule_search_cost(spark, odd_site.dir).collect())
    for rule, cost in zip(rule_book.rules, costs, strict=True):
        keyword_groups = [group.split("|") for group in cost.keywords.split()]
        candidates = [
            text
            for text in texts
            if all(
                any(word in text.lower() for word in group) for group in keyword_groups
            )
        ]
        matched = [
            text for text in texts if re.search(rule.pattern, text, re.IGNORECASE)
        ]
        assert cost == (
            rule.rule_id,
            cost.keywords,
            len(candidates),
            len(matched),
            sum(map(len, candidates)),
        )
    assert sum(cost.notes_tried for cost in costs) < len(texts) * len(costs) / 10


def test_exclusive_prefix_sums(spark):
    arrays = [list(range(size)) for size in (0, 1, 2, 63, 64, 65, 128, 1000)]
    df = spark.createDataFrame([(numbers,) for numbers in arrays], "numbers array<int>")
    sums_df = df.select(exclusive_prefix_sums(F.col("numbers")))
    assert [row[0] for row in sums_df.collect()] == [
        [0, *itertools.accumulate(numbers)][:-1] for numbers in arrays
    ]


def test_overlapping_pairs_returns_spans_sharing_a_character(spark):
    rng = random.Random(1)
    cases = [
        [
            (start := rng.randrange(20), start + rng.randrange(1, 6), name)
            for name in range(rng.randrange(9))
        ]
        for _ in range(200)
    ]
    spans_df = spark.createDataFrame(
        [(case,) for case in cases], "spans array<struct<start int, end int, name int>>"
    )
    for case, (pairs,) in zip(
        cases, spans_df.select(overlapping_pairs(F.col("spans"))).collect()
    ):
        expected = [
            (a, b) for a, b in itertools.combinations(sorted(case), 2) if b[0] < a[1]
        ]
        assert sorted((tuple(a), tuple(b)) for a, b in pairs) == expected
