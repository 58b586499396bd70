import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartsift.llm.quality_rules import BAD, fit_label_model, score_quality
from chartsift.llm.queries import quality_verdicts
from chartsift.llm.text_statistics import text_statistics
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    read_input_rows,
    get_physical_plan,
    generate_random_text,
    split_on_whitespace,
    write_corpus,
)
from tests.support.sessions import to_multiset


def reference_quality_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_quality_metrics_match_python_reference(spark, data_root, tmp_path):
    rng = random.Random(5)
    fragments = ["a ", "a ", "a ", "b\n", "\n", "é🙂\r\n", "<#>\t"]
    rows = [*read_input_rows(data_root, "documents", "doc_id", "text"), *EDGE_CASE_ROWS]
    rows += [(5000 + n, "".join(rng.choices(fragments, k=n))) for n in range(300)] + [
        (1, "a " * 8),
        (2, "a " * 9),
    ]
    actual = quality_verdicts(spark, write_corpus(tmp_path, documents=rows)).collect()
    assert to_multiset(row[:7] for row in actual) == to_multiset(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )
    assert not any(row.kept for row in actual if row.base_failed)
    assert all(row.quality == 0 for row in actual if not row.n_words)


def test_verdicts_match_holdout_labels(spark, data_root):
    verdicts = {
        row.doc_id: row
        for row in quality_verdicts(spark, str(data_root / "sf0.01")).collect()
    }
    labels = read_input_rows(data_root, "labels", "doc_id", "quality")
    for quality in (0, 1):
        rows = [
            verdicts[doc_id]
            for doc_id, label in labels
            if label == quality and not verdicts[doc_id].base_failed
        ]
        assert np.mean([row.kept == quality for row in rows]) >= 0.95


def test_expectation_maximisation_recovers_rule_accuracies():
    rng = random.Random(6)
    accuracies = (0.95, 0.85, 0.75, 0.6, 0.9)

    def sample_votes():
        label = 1 if rng.random() < 0.7 else -1
        return tuple(
            0 if rng.random() < 0.3 else label if rng.random() < accuracy else -label
            for accuracy in accuracies
        )

    model = fit_label_model(
        list(Counter(sample_votes() for _ in range(30_000)).items()), len(accuracies)
    )
    assert (model.good_share, *model.accuracies) == pytest.approx(
        (0.7, *accuracies), abs=0.02
    )


def test_label_model_tolerates_single_bad_vote_and_ignores_duplicates(spark, tmp_path):
    rng = random.Random(7)
    rows = [(n, generate_random_text(rng, 200)) for n in range(60)]
    rows += [
        (100, generate_random_text(rng, 200) + "\nMenu\nMenu\nMenu"),
        (101, "!! ".join(generate_random_text(rng, 200).upper().split())),
    ]
    scored, model = score_quality(documents(spark, tmp_path / "once", rows))
    verdicts = {row.doc_id: row for row in scored.collect()}
    assert BAD in verdicts[100].votes
    assert [doc_id for doc_id, row in verdicts.items() if not row.kept] == [101]
    assert (
        score_quality(documents(spark, tmp_path / "copied", rows + rows[-1:] * 200))[1]
        == model
    )


def test_physical_plans_have_no_python_udfs(spark, tmp_path):
    docs = documents(spark, tmp_path, EDGE_CASE_ROWS[:2])
    for df in (docs.select(text_statistics(F.col("text"))), score_quality(docs)[0]):
        assert not re.search("Python|Arrow|Pandas", get_physical_plan(df))
