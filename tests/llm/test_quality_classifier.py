import random

import numpy as np
import pytest

from chartsift.llm.quality_classifier import grade_documents, train_ordinal_model
from chartsift.llm.queries import quality_grades
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    read_input_rows,
    generate_random_text,
    write_corpus,
)
from tests.support.sessions import to_multiset

RATED_SCHEMA = "doc_id bigint, text string, grade int"


def test_rejects_junk_and_toxic_and_keeps_clean_holdout_documents(
    spark, data_root, tmp_path
):
    rows = read_input_rows(data_root, "documents", "doc_id", "text", scale="sf0.1")
    labels = read_input_rows(
        data_root, "labels", "doc_id", "quality", "toxic", scale="sf0.1"
    )
    train_labels = [label for label in labels if label[0] % 4] + [
        (1, None, None),
        (None, 1, 0),
    ]
    corpus = write_corpus(tmp_path, documents=rows, labels=train_labels)
    graded = {row.doc_id: row for row in quality_grades(spark, corpus).collect()}
    assert len(graded) == len(rows)

    def get_holdout_predictions(*target_label):
        return [
            graded[doc_id]
            for doc_id, *label in labels
            if doc_id % 4 == 0 and tuple(label) == target_label
        ]

    toxic = get_holdout_predictions(1, 1)
    junk = get_holdout_predictions(0, 0)
    clean = get_holdout_predictions(1, 0)
    assert np.mean([row.kept for row in clean]) >= 0.98
    assert np.mean([row.kept for row in toxic]) <= 0.03
    assert np.mean([row.kept for row in junk]) <= 0.1
    mean_grades = [
        np.mean([row.expected_grade for row in group]) for group in (toxic, junk, clean)
    ]
    assert mean_grades == pytest.approx([0, 1, 2], abs=0.2)


def test_ordinal_model_learns_five_ordered_grades(spark):
    rng = random.Random(4)

    def make_labeled_row(doc_id):
        grade = rng.randrange(1, 6)
        words = generate_random_text(rng, 120).split() + rng.sample(
            [f"{n}spam" for n in range(40)], 6 * (5 - grade)
        )
        return doc_id, " ".join(rng.sample(words, len(words))), grade

    rows = [make_labeled_row(doc_id) for doc_id in range(1500)]
    model = train_ordinal_model(spark.createDataFrame(rows[300:], RATED_SCHEMA))
    assert model.grades.tolist() == [1, 2, 3, 4, 5]
    assert (np.diff(model.thresholds) > 0).all()
    graded = sorted(
        grade_documents(
            spark.createDataFrame(rows[:300], RATED_SCHEMA), model, min_grade=4
        ).collect()
    )
    assert (
        np.mean([abs(row.expected_grade - rows[row.doc_id][2]) for row in graded]) < 0.3
    )
    assert np.mean([row.kept == (rows[row.doc_id][2] >= 4) for row in graded]) > 0.95


@pytest.mark.parametrize(
    ("grades", "expected"), [([None], (None, None)), ([3], (3.0, 1.0)), ([0, 3], None)]
)
def test_edge_case_rows_with_missing_single_or_conflicting_grades(
    spark, tmp_path, grades, expected
):
    train_df = spark.createDataFrame(
        [(*row, grade) for row in EDGE_CASE_ROWS for grade in grades], RATED_SCHEMA
    )
    graded = grade_documents(
        documents(spark, tmp_path, EDGE_CASE_ROWS),
        train_ordinal_model(train_df),
        min_grade=2,
    ).collect()
    assert to_multiset([row.doc_id] for row in graded) == to_multiset(
        [doc_id] for doc_id, _ in EDGE_CASE_ROWS
    )
    assert not any(row.kept for row in graded if row.doc_id in (9001, 9002, 9003))
    assert all(
        row[1:3] == (expected or pytest.approx((1.5, 0.5), abs=0.3)) for row in graded
    )
