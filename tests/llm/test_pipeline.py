import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chartsift.llm import queries
from tests.llm.corpus import EDGE_CASE_ROWS, read_input_rows, write_corpus
from tests.support.jobs import running_ahead

WHOLE_TABLE_JOBS = {
    job.__name__: job
    for job in (
        queries.packed_pieces,
        queries.shard_manifest,
        queries.archived_captures,
        queries.document_languages,
        queries.benchmark_overlap,
        queries.quality_grades,
        queries.document_licenses,
        queries.quality_verdicts,
        queries.simhash_groups,
        queries.personal_data_spans,
        corpus_pipeline.run,
    )
}


def test_pipeline_applies_each_stage_and_retains_clean_documents(
    spark, data_root, tmp_path
):
    rows = read_input_rows(data_root, "documents", "doc_id", "text", "lang")
    benchmark_items = read_input_rows(data_root, "benchmark", "item_id", "text")
    english_texts = [
        text
        for _, text, lang in rows
        if lang == "en" and " the " in text and len(text) > 2000
    ]
    # One synthetic document for each of the first four stages.
    synthetic_rows = [
        (5001, "Это предложение написано по-русски."),
        (5002, english_texts[0].replace(" the ", "  The ")),
        (5003, f"{english_texts[1]} {benchmark_items[0][1]} {english_texts[2]}"),
        (5004, " ".join(reversed(english_texts[3].split())) + " made.up@example.org"),
    ]
    synthetic_rows = [
        (doc_id, text, None, len(text)) for doc_id, text in synthetic_rows
    ]
    corpus = write_corpus(
        tmp_path / "in",
        documents=[*rows, *synthetic_rows, *EDGE_CASE_ROWS],
        benchmark=benchmark_items,
    )

    docs = input_docs = queries.read_table(spark, corpus, "documents")
    retained_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, corpus).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_docs.dtypes
        retained_ids.append(
            sorted(
                row.doc_id
                for row in docs.filter("doc_id between 5001 and 5004").collect()
            )
        )
    assert retained_ids == [[5002, 5003, 5004], [5003, 5004], [5004], [5004]]
    redacted = docs.filter("doc_id = 5004").first()
    assert redacted.text.endswith(" <EMAIL>")
    assert redacted.n_chars == len(redacted.text)
    assert docs.count() > 0.85 * len(rows)

    pieces = corpus_pipeline.run(spark, corpus)
    assert (
        pieces.filter("start = 0")
        .select("doc_id")
        .exceptAll(docs.select("doc_id"))
        .isEmpty()
    )
    assert pieces.filter("start = 0").count() == docs.count()
    assert pieces.filter(F.length("ids") != 4 * F.col("length")).isEmpty()


@pytest.fixture(scope="module")
def empty_corpus_results(request, spark, tmp_path_factory):
    corpus = write_corpus(
        tmp_path_factory.mktemp("empty"),
        documents=[],
        pages=[],
        benchmark=[],
        labels=[],
    )
    with running_ahead(
        request, lambda name: WHOLE_TABLE_JOBS[name](spark, corpus).collect()
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", WHOLE_TABLE_JOBS)
def test_empty_tables_give_empty_results(empty_corpus_results, name):
    assert empty_corpus_results[name].result() == []
