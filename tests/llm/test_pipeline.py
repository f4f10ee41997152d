"""Test the pipeline stages individually and end to end. The credential in the test data is fake."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import replace_words, prose, stored, with_extra_columns
from tests.support import to_multiset, collect_multiset

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = prose(50, 15)
EXTRA_COLUMNS = ["kept", "component", "blob", "secrets", "term", "n_words"]


@pytest.fixture
def side_tables(make):
    labels = [*((doc_id, 1) for doc_id in range(100, 170)), (1, 0)]
    return {
        "labels": make("doc_id long, quality int", *labels),
        "benchmark": make("item_id long, text string", (1, QUESTION)),
    }


def test_pipeline_applies_every_stage(spark, make, side_tables, tokenizer, tmp_path):
    clean_texts = {doc_id: prose(doc_id, 200) for doc_id in range(100, 170)}
    dirty_texts = {
        0: "too short",
        1: prose(1, 50).replace(" ", " | "),
        2: prose(2, 50).replace(" ", " | "),
        3: f"{prose(3, 40)} {QUESTION.upper()}. {prose(4, 40)}".replace(
            "É", "é"
        ).replace("Ñ", "ñ"),
        4: f"{prose(5, 40)} password=madeup12345",
        200: clean_texts[100],
        201: replace_words(clean_texts[101], 1, 2),
    }
    rows = [
        (doc_id, text, "en", "web", len(text))
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    input_dir = stored(tmp_path, documents=make(DOCUMENT_SCHEMA, *rows), **side_tables)

    result = corpus_pipeline.run(spark, input_dir)
    decoded = result.select(
        "doc_id", "n_chars", tokenizer.decode("token_ids").cast("string")
    )
    expected = clean_texts | {4: f"{prose(5, 40)} [ASSIGN]"}
    assert collect_multiset(decoded) == to_multiset(
        *((doc_id, len(text), text) for doc_id, text in expected.items())
    )


@pytest.mark.parametrize(
    "stage, rows", list(zip(corpus_pipeline.STAGES, [6, 9, 11, 11, 11]))
)
def test_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, odd_docs, side_tables, tmp_path, stage, rows
):
    docs = with_extra_columns(odd_docs, *EXTRA_COLUMNS).withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    result = stage[1](spark, docs, stored(tmp_path, **side_tables))
    token_dtypes = [("token_ids", "array<int>"), ("n_tokens", "bigint")]
    assert result.dtypes == docs.dtypes + (
        token_dtypes if stage == corpus_pipeline.STAGES[-1] else []
    )
    assert collect_multiset(result, *EXTRA_COLUMNS) == to_multiset(
        *[EXTRA_COLUMNS] * rows
    )


def test_rerun_resumes_after_last_completed_stage(
    spark, make, side_tables, tmp_path, monkeypatch
):
    started_stages = []

    def run_first_stage(spark, docs, sf_dir):
        started_stages.append("first")
        return docs.filter("doc_id > 0")

    def run_second_stage(spark, docs, sf_dir):
        started_stages.append("second")
        return docs.filter(
            F.assert_true(F.lit(started_stages.count("second") > 1), "stopped").isNull()
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", run_first_stage), ("second", run_second_stage)],
    )
    docs = make(DOCUMENT_SCHEMA, (0, "a", "en", "web", 1), (1, "b", "en", "web", 1))
    input_dir = stored(tmp_path, documents=docs, **side_tables)
    work_dir = str(tmp_path / "work")
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, input_dir, work_dir)
    for _ in range(2):
        assert collect_multiset(
            corpus_pipeline.run(spark, input_dir, work_dir), "doc_id"
        ) == to_multiset([1])
    assert started_stages == ["first", "second", "second"]

    docs.write.mode("append").parquet(f"{input_dir}/documents.parquet")
    assert collect_multiset(
        corpus_pipeline.run(spark, input_dir, work_dir), "doc_id"
    ) == to_multiset([1], [1])


def test_empty_corpus_produces_empty_output(spark, make, side_tables, tmp_path):
    input_dir = stored(tmp_path, documents=make(DOCUMENT_SCHEMA), **side_tables)
    assert corpus_pipeline.run(spark, input_dir).count() == 0
