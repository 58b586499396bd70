import pytest
from pyspark.sql import functions as F

from chartsift import CleaningStep, RuleBook, python_cleaner
from chartsift.functions.cleaning import clean_text, fired_steps
from chartsift.operators.cleaning import clean, cleaning_tally
from chartsift.plans.notes import cleaning_audit
from tests.support.sessions import to_multiset

STEPS = [
    CleaningStep(1, "exclude", "wrong chart"),
    CleaningStep(2, "exclude", "chart (copy)"),
    CleaningStep(3, "exclude", "Voided"),
    CleaningStep(4, "strip", "<[a-z]*>"),
    CleaningStep(5, "strip", "plays chess"),
    CleaningStep(6, "strip", "a b"),
    CleaningStep(7, "strip", "<[a-z]*>"),
    CleaningStep(8, "strip", r"(?<=!)\s"),
]

# Each case is (synthetic note text, expected cleaned text, steps expected to fire).
CASES = [
    (None, "", []),
    ("", "", []),
    (" one\r\ntwo\n", " one\r  two  ", []),
    ("WRONG CHART plays chess", "", [1]),
    ("chart (copy), wrong chart", "", [1]),
    ("chart (copy)", "", [2]),
    ("chart copy", "chart copy", []),
    ("Voided", "Voided", []),
    ("wrong\nchart", "wrong  chart", []),
    ("🙂" * 89 + "wrong chart", "", [1]),
    ("🙂" * 90 + "wrong chart", "🙂" * 90 + "wrong chart", []),
    ("PLAYS -- chess, plays\nchess", " ,  ", [5]),
    ("plays <often> chess", " ", [4, 5]),
    ("aéb", "aéb", []),
    ("no! change", "no! change", []),
]


@pytest.fixture(scope="module")
def notes(spark):
    return spark.createDataFrame([(text,) for text, _, _ in CASES], "note_text string")


def test_cleaned_text_and_fired_steps(notes):
    text = F.col("note_text")
    assert (
        notes.select(text, clean_text(text, STEPS), fired_steps(text, STEPS)).collect()
        == CASES
    )


def test_clean_without_steps_only_replaces_nulls_and_line_feeds(notes):
    assert to_multiset(clean(notes, RuleBook())) == to_multiset(
        [(text or "").replace("\n", "  ")] for text, _, _ in CASES
    )


def test_cleaning_tally_counts_rows_not_matches(notes):
    counts = dict(cleaning_tally(notes.union(notes), STEPS).collect())
    assert counts == {
        "wrong chart": 6,
        "chart (copy)": 2,
        "plays chess": 4,
        "<[a-z]*>": 2,
    }


def test_python_cleaner_receives_none_and_overrides_default_cleaning(spark):
    cleaner = python_cleaner(
        lambda text: "missing" if text is None else text.upper() or None
    )
    rule_book = RuleBook(cleaning=STEPS, cleaner=cleaner)
    notes_df = spark.createDataFrame(
        [(None,), ("",), ("wrong chart\n",)], "note_text string"
    )
    assert [row.note_text for row in clean(notes_df, rule_book).collect()] == [
        "missing",
        "",
        "WRONG CHART\n",
    ]


def test_cleaning_audit_writes_one_tsv_per_extract(spark, small_site, tmp_path):
    audit_rows = cleaning_audit(spark, small_site.dir, tmp_path).collect()
    for dataset in ("index", "historical"):
        (file,) = (tmp_path / f"{dataset}.tsv").glob("part-*")
        header, *lines = file.read_text(encoding="utf-8").splitlines()
        assert header == "pattern\tfrequency"
        assert sorted(lines) == sorted(
            f"{row.pattern}\t{row.frequency}"
            for row in audit_rows
            if row.dataset == dataset
        )
