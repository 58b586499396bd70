import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chartsift.llm.language import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from chartsift.llm.queries import document_languages, read_table
from chartsift.llm.sampling import training_sample
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_input_rows, write_corpus
from tests.support.sessions import to_multiset


@pytest.fixture(scope="module")
def model(spark, data_root):
    return train_language_model(read_table(spark, data_root / "sf0.01", "documents"))


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_held_out_documents_are_classified_without_label_leakage(
    spark, data_root, tmp_path
):
    rows = read_input_rows(data_root, "documents", "doc_id", "text", "lang")
    predictions = {
        row.doc_id: row
        for row in document_languages(spark, str(data_root / "sf0.01")).collect()
    }
    assert all(
        row.held_out == is_held_out(doc_id) and 0 <= row.score <= 1
        for doc_id, row in predictions.items()
    )
    assert (
        np.mean(
            [
                predictions[doc_id].lang_pred == lang
                for doc_id, _, lang in rows
                if is_held_out(doc_id)
            ]
        )
        >= 0.98
    )
    assert np.mean([row.rejected for row in predictions.values()]) <= 0.02

    mislabelled = [
        (doc_id, text, "xx" if is_held_out(doc_id) else lang)
        for doc_id, text, lang in rows
    ]
    retrained_predictions = document_languages(
        spark, write_corpus(tmp_path, documents=mislabelled)
    ).collect()
    assert {
        row.doc_id: (row.lang_pred, row.score) for row in retrained_predictions
    } == {
        doc_id: (row.lang_pred, pytest.approx(row.score, abs=1e-5))
        for doc_id, row in predictions.items()
    }


def test_scores_are_calibrated_on_short_unseen_texts(model, data_root):
    rng = random.Random(2)
    rows = read_input_rows(data_root, "documents", "text", "lang", scale="sf0.1")[5000:]
    excerpts = [
        text[(start := rng.randrange(len(text))) : start + rng.randrange(5, 40)]
        for text, _ in rows
    ]
    predictions = replace(model, threshold=0.8).predict(pa.array(excerpts))
    correct = np.array(predictions.field("language").to_pylist()) == [
        lang for _, lang in rows
    ]
    scores = predictions.field("score").to_numpy()
    rejected = np.array(predictions.field("rejected").to_pylist())
    assert abs(scores.mean() - correct.mean()) < 0.05
    assert correct[~rejected].mean() > 0.97 > 0.85 > correct[rejected].mean()


def test_keeps_clean_documents_despite_label_noise(spark, data_root, tmp_path):
    rows = read_input_rows(data_root, "documents", "doc_id", "text", "lang")
    docs = documents(
        spark,
        tmp_path,
        [(n, text, lang if n % 10 else rows[n - 1][2]) for n, text, lang in rows],
    )
    assert drop_unidentified(docs, train_language_model(docs)).count() >= 0.99 * len(
        rows
    )


def test_rejects_unknown_script(model):
    predictions = model.predict(
        pa.array(
            ["Это предложение написано по-русски. " * 20, "这是一个中文句子。" * 20]
        )
    )
    assert [
        (row["language"] in model.languages, row["rejected"])
        for row in predictions.to_pylist()
    ] == [(True, True)] * 2


def test_long_text_is_classified_without_truncation(model, data_root):
    rows = read_input_rows(data_root, "documents", "text", "lang")
    english, german = (
        " ".join(text for text, lang in rows if lang == target_lang)
        for target_lang in ("en", "de")
    )
    texts = [f"{english[:100_000]} {german}", f"{german} {english[:100_000]}"]
    first, second = model.predict(pa.array(texts)).to_pylist()
    assert first == {
        "language": "de",
        "score": pytest.approx(second["score"], abs=1e-4),
        "rejected": False,
    }


def test_returns_one_prediction_per_edge_case_row(spark, model, tmp_path):
    docs = documents(spark, tmp_path, EDGE_CASE_ROWS)
    predictions = identify_languages(docs, model).collect()
    assert to_multiset([row.doc_id] for row in predictions) == to_multiset(
        [doc_id] for doc_id, _ in EDGE_CASE_ROWS
    )
    undetermined = [row for row in predictions if row.language == "und"]
    assert to_multiset(undetermined) == to_multiset(
        (doc_id, "und", 0.0, True) for doc_id in (9001, 9002, 9003, 9004, None)
    )
    filtered_docs = drop_unidentified(docs, model)
    assert filtered_docs.dtypes == docs.dtypes
    assert to_multiset(filtered_docs.select("doc_id")) == to_multiset(
        [row.doc_id] for row in predictions if not row.rejected
    )


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0.0, False)), ("en", ("en", 1.0, False))]
)
def test_model_trained_on_zero_or_one_language(spark, tmp_path, lang, expected):
    docs = documents(spark, tmp_path, [(1, "some words", lang), (2, None, "fr")])
    assert (
        identify_languages(docs, train_language_model(docs))
        .filter("doc_id = 1")
        .first()[1:]
        == expected
    )


def test_training_sample_respects_size_limits_and_keeps_rare_labels(spark):
    label = F.when(F.col("id") % 500 == 0, "rare").otherwise("common").alias("label")
    labelled_df = spark.range(10_000).select(
        label, F.lpad(F.col("id").cast("string"), 100, "x").alias("text")
    )
    row_limited = training_sample(labelled_df, 100, 10**9)
    byte_limited = training_sample(labelled_df, 10**6, 10_000)
    assert row_limited.equals(
        training_sample(labelled_df.union(labelled_df).repartition(5), 100, 10**9)
    )
    for sample in (row_limited, byte_limited):
        assert 50 <= len(sample) <= 100
        assert sample["label"].to_pylist().count("rare") == 20
