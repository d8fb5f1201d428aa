"""Tests for language identification with naive Bayes over hashed character n-grams."""

import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpora import sorted_rows, documents
from tests.support import create_df, records, read_table_records, write_tables
from tocsin.llm import jobs, language_id
from tocsin.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)

LABELLED_SCHEMA = "text string, lang string"
EXAMPLES = [("the cat", "en"), ("That hat", "en"), ("die Katze", "de"), ("кошка", "ru")]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*EXAMPLES, (None, "xx"), ("123", "xx"), ("no label", None)]
    return train_language_model(create_df(spark, rows, LABELLED_SCHEMA))


def ngrams(text):
    text = f" {text.lower()} "
    return [
        text[start : start + n] for n in (1, 2, 3) for start in range(len(text) - n + 1)
    ]


def test_scores_match_multinomial_naive_bayes_posteriors(model):
    ngram_counts = {lang: Counter() for _, lang in EXAMPLES}
    doc_counts = Counter()
    for text, lang in EXAMPLES:
        ngram_counts[lang].update(ngrams(text))
        doc_counts[lang] += 1
    known_ngrams = [
        gram
        for gram in ngrams("Kat")
        if any(gram in counts for counts in ngram_counts.values())
    ]
    joint = {
        lang: doc_counts[lang]
        * math.prod(
            (counts[gram] + 0.1) / (counts.total() + 0.1 * 2**18)
            for gram in known_ngrams
        )
        for lang, counts in ngram_counts.items()
    }
    best_lang = max(joint, key=joint.get)
    assert model.languages == ("de", "en", "ru")
    assert model.predict(pa.array(["Kat"])).to_pylist() == [
        {
            "lang_pred": best_lang,
            "score": pytest.approx(joint[best_lang] / sum(joint.values()), abs=1e-5),
        }
    ]


def test_counts_each_ngram_of_long_text_once(model):
    texts = ["ab" * 100_000, "", "x😀y"]
    totals = Counter()
    for rows, _, counts in model.hasher.counts(pa.array(texts)):
        for row, count in zip(rows, counts):
            totals[row] += count
    assert totals == {row: len(ngrams(text)) for row, text in enumerate(texts)}


def test_job_is_accurate_on_held_out_split(spark, sample_dir):
    docs_by_id = {
        row["doc_id"]: row for row in read_table_records(sample_dir, "documents")
    }
    predictions = records(jobs.languages(spark, sample_dir))
    assert sorted(row["doc_id"] for row in predictions) == sorted(docs_by_id)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in predictions
    )
    pairs = [(row, docs_by_id[row["doc_id"]]) for row in predictions if row["held_out"]]
    correct = [
        row["lang_pred"] == doc["lang"]
        for row, doc in pairs
        if doc["lang"] and doc["text"]
    ]
    assert sum(correct) >= 0.98 * len(correct)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    ids = [*range(20), None]
    train_mask = [
        doc_id is not None and zlib.crc32(b"%d" % doc_id) % 4 != 2 for doc_id in ids
    ]
    rows = [
        (n, "aaa", "seen") if is_train else (n, "zzz", "unseen")
        for n, is_train in zip(ids, train_mask)
    ]
    predictions = records(jobs.languages(spark, write_tables(tmp_path, documents=rows)))
    assert [row["lang_pred"] for row in predictions] == ["seen"] * len(ids)


def test_texts_without_letters_are_undetermined(spark, model, odd_rows):
    predictions = identify_languages(documents(spark, odd_rows), model).collect()
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in odd_rows
    ]
    assert sorted_rows(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == sorted_rows(expected)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1
        for row in predictions
    )


def test_filter_drops_texts_without_known_letters(spark, model):
    docs = documents(spark, ["that cat", "кошка", "42", None, "猫"])
    assert (
        sorted_rows(filter_by_language(docs, model, min_score=0.9))
        == sorted_rows(docs)[:2]
    )


def test_whitespace_does_not_inflate_score_for_unseen_script(spark, model):
    docs = documents(spark, ["that cat " * 200, "η γάτα και το καπέλο " * 200])
    (_, _, known_score), (_, language, unseen_score) = sorted_rows(
        identify_languages(docs, model)
    )
    assert known_score > 0.99 and unseen_score < 0.5 and language in model.languages
    assert sorted_rows(filter_by_language(docs, model)) == sorted_rows(docs)[:1]


def test_filter_keeps_requested_languages_and_evaluates_udf_once(spark, model, capsys):
    docs = documents(spark, ["кошка", "die Katze", "that cat", None])
    filtered_df = filter_by_language(docs, model, languages=["ru", "de"])
    filtered_df.explain()
    assert capsys.readouterr().out.count("predict_language(") == 1
    assert sorted_rows(filtered_df) == sorted_rows(docs)[:2]
    with pytest.raises(ValueError, match="fr"):
        filter_by_language(docs, model, languages=["fr"])


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_model = train_language_model(create_df(spark, [], LABELLED_SCHEMA))
    docs = documents(spark, ["cat", "42"])
    assert sorted_rows(identify_languages(docs, empty_model)) == [
        (0, "und", 0.0),
        (1, "und", 0.0),
    ]
    assert sorted_rows(filter_by_language(docs, empty_model)) == sorted_rows(docs)[:1]


def test_model_size_is_bounded_with_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_MODEL_CELLS", 10_000)
    rows = [(f"word{i}", f"l{i}") for i in range(50)]
    assert train_language_model(
        create_df(spark, rows, LABELLED_SCHEMA)
    ).log_likelihoods.shape == (50, 128)
