import pytest
from pyspark.sql import functions as F

from chartsift import (
    STANDARD_LABEL_RULES,
    CleaningStep,
    InputError,
    LabelRule,
    Rule,
    RuleBook,
    Warehouse,
    read_rules,
)
from chartsift.functions.labels import label_for
from chartsift.plans.intake import validate_rule_file
from chartsift.rules import MAX_RULES
from chartsift.sources.rule_files import collect_configuration, read_cleaning_steps
from tests.support import brute_force
from tests.support.sessions import to_multiset
from tests.support.sites import Site

LABEL_CASES = [
    ("BEHAV_SYMPT", "anger at school", ["BEHAV_SYMPT", "academic", "anger"]),
    ("SUBSTANCE", "drug addiction", ["adhd", "drug"]),
    ("RISK", "danger to self", ["anger"]),
    ("MOOD", "Anxiety", []),
    ("env_stress", "money", []),
    ("MH_REFERRAL_2", "BEHAV_SYMPT", []),
    *(
        (entry.keyword, "x", [entry.concept_term])
        for entry in STANDARD_LABEL_RULES
        if entry.field == "concept"
    ),
    *(
        ("x", f"-{entry.keyword}-", [entry.concept_term])
        for entry in STANDARD_LABEL_RULES
        if entry.field == "term"
    ),
]


def test_labels_derive_from_concept_and_term_and_last_match_takes_precedence(spark):
    rule_book = RuleBook(label_rules=reversed(STANDARD_LABEL_RULES))
    cases_df = spark.createDataFrame(
        [case[:2] for case in LABEL_CASES], "concept string, term string"
    )
    spark_labels = cases_df.select(label_for(F.col("concept"), F.col("term"))).collect()
    for (concept, term, labels), (spark_label,) in zip(LABEL_CASES, spark_labels):
        rule = Rule(1, concept, term, "x")
        assert rule_book.labels_of(rule) == labels
        assert (
            rule_book.label_of(rule) == spark_label == (labels[-1] if labels else None)
        )
    assert len(rule_book.label_names) == 13


def test_label_matched_twice_is_listed_first_and_takes_precedence():
    label_rules = [
        LabelRule(1, "term", "a", "A"),
        LabelRule(2, "term", "b", "B"),
        LabelRule(3, "term", "c", "A"),
    ]
    rule_book = RuleBook(label_rules=label_rules)
    assert rule_book.labels_of(Rule(1, "x", "abc", "x")) == ["A", "B"]
    assert rule_book.label_of(Rule(1, "x", "abc", "x")) == "A"


def test_deduplicates_rules_keeping_lowest_id():
    rule_book = RuleBook(
        [Rule(9, "A", "t", "p"), Rule(4, "A", "t", "p"), Rule(7, "B", "t", "p")]
    )
    assert [rule.rule_id for rule in rule_book.rules] == [4, 7]


def test_rejects_invalid_cleaning_kind_or_label_field():
    with pytest.raises(ValueError, match="cleaning kind"):
        RuleBook(cleaning=[CleaningStep(1, "remove", "x")])
    with pytest.raises(ValueError, match="label field"):
        RuleBook(label_rules=[LabelRule(1, "capture", "x", "y")])


def test_warehouse_reads_rule_tables(spark, small_site):
    warehouse = Warehouse(spark, small_site.dir)
    assert warehouse.rule_book() == small_site.book()
    assert warehouse.rule_book().label_rules == STANDARD_LABEL_RULES
    assert warehouse.rule_book(labels=False, cleaning=False) == RuleBook(
        small_site.book().rules, label_rules=()
    )
    assert sorted(warehouse.draft_rules()) == brute_force.draft_rules(
        small_site.rows("draft_rule_lines")
    )


def test_rejects_rule_with_missing_values(spark, tmp_path):
    site = Site(tmp_path).add(
        "regex_rules", [{"rule_id": 1, "concept": "MOOD", "term": "sad"}]
    )
    with pytest.raises(InputError, match="missing values"):
        Warehouse(spark, site.dir).rule_book(labels=False, cleaning=False)


def test_rejects_oversized_rule_table_instead_of_collecting_it(spark):
    with pytest.raises(InputError, match="more than"):
        collect_configuration(spark.range(MAX_RULES * 1000))


def test_rule_file_validation_assigns_status_to_each_line(spark, tmp_path):
    lines = [
        ('MOOD\tanxiety\t"a"\\W+b\\b ', "accepted", "anxiety"),
        ("", "blank", None),
        (" \t \t ", "blank", None),
        ("MOOD\tanxiety", "malformed", None),
        ("MOOD\t\tx", "malformed", None),
        ("MOOD\tanxiety\tx\t", "malformed", None),
        ("MOOD\tanxiety\t(x", "invalid_pattern", None),
        ("MOOD\tanxiety\t(x", "invalid_pattern", None),
        ("MOOD\tanxiety\t(a)?(?(1)b|c)", "invalid_pattern", None),
        ("MOOD\tanxiety\tx*", "matches_empty", None),
        ('MOOD\tanxiety\t"a"\\W+b\\b ', "repeat", None),
        ("SLEEP\tinsomnio\t(?P<a_b>sueño){,2}x", "accepted", None),
    ]
    path = tmp_path / "rules.tsv"
    path.write_bytes("".join(f"{text}\r\n" for text, _, _ in lines).encode("utf-8-sig"))
    expected = [
        (
            line_number,
            status,
            *([None] * 3 if status in ("blank", "malformed") else text.split("\t")),
            label,
        )
        for line_number, (text, status, label) in enumerate(lines, start=1)
    ]
    assert to_multiset(
        validate_rule_file(spark, path, out_dir=tmp_path / "out")
    ) == to_multiset(expected)
    saved_rule_book = Warehouse(spark, tmp_path / "out").rule_book(
        labels=False, cleaning=False
    )
    assert saved_rule_book.rules == tuple(
        Rule(row[0], *row[2:5]) for row in expected if row[1] == "accepted"
    )


def test_read_rules_rejects_file_with_invalid_lines(spark, tmp_path):
    path = tmp_path / "rules.tsv"
    path.write_text("MOOD\tsad\tsad\n\nMOOD\tsad\tsad\n")
    assert read_rules(spark, path) == [Rule(1, "MOOD", "sad", "sad")]
    path.write_text("MOOD\tsad\tsad\nMOOD\tlow\t(low\n")
    with pytest.raises(InputError, match=r"2 \(invalid_pattern\)"):
        read_rules(spark, path)


def test_cleaning_steps_are_numbered_by_line(spark, tmp_path):
    path = tmp_path / "cleaning.tsv"
    path.write_text("exclude\twrong chart\n\nstrip\tsigned by \\w+ \n")
    assert read_cleaning_steps(spark, path) == [
        (1, "exclude", "wrong chart"),
        (3, "strip", "signed by \\w+ "),
    ]
    path.write_text("wrong chart\n")
    with pytest.raises(InputError, match="line 1"):
        read_cleaning_steps(spark, path)
