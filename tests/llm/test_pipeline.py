import pytest
import sentencepiece

import corpus_pipeline
from eventlake.llm import queries
from eventlake.llm.piece_model import read_model
from tests.llm.corpus import (
    LONG_TEXT,
    create_df,
    generate_low_quality_text,
    generate_prose,
    read_rows,
    result,
    write_data_folder,
)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean = {n: generate_prose(n, 150 + n) for n in range(60)}
    low_quality = {n: generate_low_quality_text(n, 100) for n in range(100, 130)}
    duplicates = {200: clean[1], 201: clean[2] + " Appended."}
    contaminated = {
        300: f"{generate_prose(300, 100)}\n{generate_prose('question', 30)}"
    }
    # Fake credential for testing.
    with_secret = {400: f"{generate_prose(400, 300)} password=hunter2hunter2"}
    folder = write_data_folder(
        tmp_path,
        documents=(
            clean | low_quality | duplicates | contaminated | with_secret
        ).items(),
        labels=[(doc_id, int(doc_id in clean)) for doc_id in clean | low_quality],
        benchmark=[(1, generate_prose("question", 30))],
    )
    expected = clean | {400: f"{generate_prose(400, 300)} password=[REDACTED]"}
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    assert sorted(
        result(corpus_pipeline.run_pipeline(spark, folder), "doc_id", "text", "ids")
    ) == [
        (doc_id, text, reference_tokenizer.encode(text))
        for doc_id, text in expected.items()
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, odd_corpus, name, stage
):
    rows = read_rows(odd_corpus, "documents")
    docs = create_df(spark, "documents", rows)
    output_df = stage(spark, docs, odd_corpus)
    actual = result(output_df, "doc_id", "text")
    assert (9, LONG_TEXT) in actual
    assert {doc_id for doc_id, text in set(actual) - set(rows)} == (
        {200} if name == "secret_scan" else set()
    )
    assert actual.count((7, generate_prose(7, 80))) == (
        1 if name == "near_duplicates" else 2
    )
    assert (None, generate_prose(8, 60)) in actual
    assert (None, None) in actual or name == "quality_classifier"
    if name != "sentencepiece":
        assert output_df.dtypes == docs.dtypes


def test_redaction_updates_length_of_changed_texts_only(spark):
    # Fake credential for testing.
    rows = [("token=abcdef", 12), ("plain", 99), (None, None)]
    docs = spark.createDataFrame(rows, "text string, n_chars long")
    assert result(corpus_pipeline.redact(spark, docs, ""), "n_chars") == [
        (16,),
        (99,),
        (None,),
    ]


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert (
        corpus_pipeline.run_pipeline(spark, empty_corpus)
        .select("doc_id", "ids")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        queries.secret_spans,
        queries.piece_round_trips,
        queries.line_quality,
        queries.quality_scores,
        queries.token_counts,
        queries.benchmark_contamination,
    ],
)
def test_row_wise_queries_scan_once_without_hash_partitioning(spark, shop, query):
    plan = query(spark, shop)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == plan.count("FileScan") == 1
    assert "hashpartitioning" not in plan
