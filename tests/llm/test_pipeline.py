"""Tests for the five-stage pipeline from raw documents to token IDs."""

import os

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import sorted_rows, documents, replace_random_words, random_text
from tests.support import to_arrow_table, write_tables
from tocsin.llm.jobs import load_vocabulary
from tocsin.session import materialize

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="no vocabularies"
)

BENCHMARK_ITEM = random_text("item", 25)


def write_documents(data_dir, rows):
    benchmark_table = to_arrow_table(
        [(0, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    pq.write_table(benchmark_table, data_dir / "benchmark.parquet")
    return write_tables(data_dir, documents=rows)


def test_removes_non_text_duplicate_and_contaminated_documents(
    spark, tmp_path, losing_executors
):
    story = random_text(0, 200)
    other_story = random_text(1, 200)
    texts = [
        None,
        "404",
        "A copy",
        "a COPY",
        story,
        replace_random_words(story, 0, 2),
        f"{other_story} {BENCHMARK_ITEM}",
        "Clean",
    ]
    data_dir = write_documents(
        tmp_path, [(doc_id, text, "en") for doc_id, text in enumerate(texts)]
    )
    tokens = {
        doc_id: load_vocabulary().encode(texts[doc_id]).tolist() for doc_id in (3, 4, 7)
    }
    expected = [(doc_id, ids, len(ids)) for doc_id, ids in tokens.items()]
    assert sorted_rows(corpus_pipeline.run(spark, data_dir)) == expected


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    def patch_stages(first_condition, second_condition):
        def make_filter(condition):
            return lambda spark, docs, data_dir: docs.filter(condition)

        stages = [
            ("first", make_filter(first_condition)),
            ("second", make_filter(second_condition)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)

    failing_condition = "assert_true(doc_id < 0, 'stopped') IS NULL"
    output_dir = str(tmp_path / "results")
    data_dir = write_documents(
        tmp_path, [(doc_id, "text", "en") for doc_id in range(3)]
    )
    argv = ["--data", data_dir, "--output", output_dir]
    patch_stages("doc_id > 0", failing_condition)
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main(argv)
    patch_stages(failing_condition, "doc_id > 2")
    corpus_pipeline.main(argv)
    assert capsys.readouterr().out.splitlines() == [
        "documents 3",
        "first 2",
        "second 0",
    ]
    with pytest.raises(ValueError, match="holds the results for"):
        corpus_pipeline.run(spark, str(tmp_path / "other"), output_dir)


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(
    spark, tmp_path, odd_rows
):
    docs = documents(spark, odd_rows).selectExpr("*", "if(doc_id > 2, 'en', NULL) lang")
    row_counts = []
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filters:
        filtered_df = materialize(
            stage(spark, docs, write_documents(tmp_path, [])), name
        )
        assert (
            filtered_df.dtypes == docs.dtypes and filtered_df.exceptAll(docs).isEmpty()
        )
        docs = filtered_df
        row_counts.append(docs.count())
    row_counts.append(tokenize(spark, docs, str(tmp_path)).count())
    assert row_counts == ([14, 11, 9, 9, 9] if odd_rows else [0] * 5)
