import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartsift.functions.patterns import java_regex, required_keywords
from chartsift.functions.repeats import make_stack_safe

# Python regex constructs that Java rejects or interprets differently, each with an input that exposes the difference.
DIALECT_CASES = [
    (r"(?P<the_word>\w+) (?P=the_word)1", "very very1 sad"),
    (r"ba{,2}d", "bd baad baaad"),
    (r"[[a]+", "x[a[b"),
    (r"[]a]+", "x]ab"),
    (r"[^]a]+", "x]ab"),
    (r"[a&&b]+", "a&b c"),
    (r"sad\Z", "sad\n"),
    (r"{sad}|a{x}", "{sad} a{x}"),
    (r"sa(?#a comment)d", "sad"),
    (r"a\vb", "a\vb a\nb"),
    (r"\U0001F642+", "🙂🙂"),
    (r"\N{DEGREE SIGN}c", "37 °C"),
    (r"\101\0", "a\0"),
    (r"a[\b]", "a\b ab"),
    (r"(?x) low [ #] mood", "low mood low#mood lowmood"),
    (r"a.b", "a\rb a\nb a\u2028b"),
    (r"\bsi\b", "sión SI ñsi"),
    (r"á\w+\W\d", "ÁNIMÓ\xa0٣"),
    (r"(?:a|-|\]|&|\^|[^\w ])+", "A-]&^b !"),
    (r"(a|b)+c\1", "abca abcb"),
    (r"(?s)(?:.|x)+?b", "a\nb"),
    (r"(?x) (?: a | b )+ c  # not (a group", "ab c abc"),
    (r"x(?:ab|a)*", "xaabb xb"),
    (r"x(?:ab|a)*+", "xaabb xb"),
    (r"\\Z\[", "\\Z["),
]


@pytest.mark.filterwarnings("ignore:Possible (nested )?set:FutureWarning")
def test_translated_patterns_preserve_python_semantics(spark):
    translated = [
        (make_stack_safe(java_regex(pattern)), text) for pattern, text in DIALECT_CASES
    ]
    cases_df = spark.createDataFrame(translated, "regex string, text string")
    spark_matches = cases_df.select(
        F.regexp_extract_all("text", F.col("regex"), 0)
    ).collect()
    for (pattern, text), (matches,) in zip(DIALECT_CASES, spark_matches):
        assert matches == [
            match[0] for match in re.finditer(pattern, text, re.IGNORECASE)
        ], pattern


@pytest.mark.parametrize(
    ("pattern", "keywords"),
    [
        (r"(?:low|sad)\W+mood", [["mood"], ["low", "sad"]]),
        (r"\bADD\b", [["add"]]),
        (r"tantrums?|meltdowns?", [["meltdown", "tantrum"]]),
        (r"hopeless(?:ness)?", [["hopeless"]]),
        (r"(?:very\W+)+sad", [["very"], ["sad"]]),
        (r"ánimo", [["nimo"]]),
        (r"sad|\d+", []),
        (r"(?:sad)*", []),
        (r"(?!sad)\w+", []),
    ],
)
def test_required_keywords(pattern, keywords):
    assert required_keywords(pattern) == keywords


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "ab", "bc", " ", r"\W", ".", "[ab]", r"\b", ""]),
    lambda inner: st.one_of(
        st.builds("{}{}".format, inner, inner),
        st.builds("(?:{}|{})".format, inner, inner),
        st.builds(
            "({}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{0,1}", "+?"]),
        ),
        st.builds("(?!{})".format, inner),
    ),
    max_leaves=6,
)


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(PATTERNS, st.text("aAbBc ", max_size=8))
def test_every_match_contains_required_keywords(pattern, text):
    for match in re.finditer(pattern, text, re.IGNORECASE):
        assert all(
            any(keyword in match[0].lower() for keyword in choices)
            for choices in required_keywords(pattern)
        )
