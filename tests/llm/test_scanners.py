"""Tests for the PII and secret scanners. All addresses, numbers and keys are synthetic."""

import base64
import hashlib
import random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import sorted_rows, documents
from tests.support import create_df, records
from tocsin.llm import jobs, pii_spans, secret_scan
from tocsin.llm.boosting import fit_trees
from tocsin.llm.pii import find_pii, train_pii_model
from tocsin.llm.pii_samples import generate_labelled_sentences
from tocsin.llm.secret_samples import generate_labelled_tokens
from tocsin.llm.secret_scan import find_secrets, train_randomness_model

PII_PARTS = [
    *"@@..+- ()_\n😀",
    "a",
    "b.c",
    "1",
    "255",
    "256",
    "0001",
    "1.2.3",
    "4242 4242",
    "4242",
]
OBFUSCATION_PARTS = [
    " at ",
    " At ",
    "[At]",
    "(AT)",
    "{at}",
    " Dot ",
    "[Dot]",
    "[.]",
    "com",
    ":",
    "Beef",
]
SECRET_PARTS = [
    *"=: \"'\n😀-",
    "Token",
    "toKen",
    "ſecret",
    "API_key",
    "AKIA",
    "A1B2C3",
    "0a" * 8,
]


@pytest.fixture(scope="session")
def pii_model(spark):
    return train_pii_model(generate_labelled_sentences(spark))


@pytest.fixture(scope="session")
def randomness(spark):
    return train_randomness_model(generate_labelled_tokens(documents(spark, [])))


def rule_spans(result_df):
    rows = result_df.collect()
    return sorted_rows(
        (row.doc_id, [span[:3] for span in row.spans if span.by_rule]) for row in rows
    )


def check_report(report_df, rows, reference_scanner, kinds):
    report_by_id = {row["doc_id"]: row for row in records(report_df)}
    assert len(report_by_id) == len(rows)
    for doc_id, text in rows:
        spans, row = reference_scanner(text), report_by_id[doc_id]
        formatted_spans = ["{}:{}:{}".format(*span) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == [span[0] for span in spans].count(kind)
            for kind in kinds
        )
        assert set(formatted_spans) <= set(row["spans"].split(","))
        assert any(map(str.isdigit, text or "")) or not row["spans"]
    assert any(row["spans"] for row in report_by_id.values())


@settings(max_examples=2_000)
@given(st.lists(st.sampled_from(PII_PARTS), max_size=25).map("".join))
def test_pii_rules_match_reference_patterns(text):
    rule_matches, _ = pii_spans.find_spans(text)
    assert sorted(span[:3] for span in rule_matches) == sorted(
        brute_force.personal_spans(text)
    )


@settings(max_examples=2_000)
@given(
    st.lists(st.sampled_from(PII_PARTS + OBFUSCATION_PARTS), max_size=25).map("".join)
)
@example("jane [At] example [Dot] com")
@example("first line\njane at example[.]com")
@example("dead:beef::cafe")
def test_line_prefilter_preserves_all_candidates(text):
    def find_candidates(line_ranges):
        return [
            span
            for bounds in line_ranges
            for span in pii_spans._find_candidates(text, *bounds)
        ]

    assert find_candidates(pii_spans._prefilter_lines(text)) == find_candidates(
        [(0, len(text))]
    )


def test_pii_job_matches_brute_force(spark, sample_dir, sample_rows):
    report_df = jobs.personal_data(spark, sample_dir)
    check_report(
        report_df, sample_rows, brute_force.personal_spans, pii_spans.RULE_KINDS
    )


def test_secrets_job_matches_brute_force(spark, sample_dir, sample_rows):
    report_df = jobs.secrets(spark, sample_dir)
    check_report(
        report_df, sample_rows, brute_force.secret_spans, secret_scan.RULE_KINDS
    )


def test_detects_spans_at_end_of_edge_case_rows(spark, odd_rows, pii_model, randomness):
    rows = [(n, text and f"{text} a@b.c_d@e.f token=12345678") for n, text in odd_rows]
    docs = documents(spark, rows)
    for result_df, reference_scanner in (
        (find_pii(docs, pii_model), brute_force.personal_spans),
        (find_secrets(docs, randomness), brute_force.secret_spans),
    ):
        assert rule_spans(result_df) == sorted_rows(
            (n, reference_scanner(text)) for n, text in rows
        )


@pytest.mark.parametrize("part", ["a", "1", "a@", "+1", "1.", ":", "a at "])
def test_span_search_scales_to_long_repetitive_input(part):
    rule_matches, candidates = pii_spans.find_spans(part * 200_000 + "@")
    assert len(rule_matches) + sum(1 for _ in candidates) <= 200_000


def test_boosted_trees_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 2, (9_000, 4)).astype(np.float32)
    true_probabilities = np.where(features[:, 0] != features[:, 1], 0.9, 0.2)
    labels = rng.random(len(features)) < true_probabilities
    model = fit_trees(features[:6_000], labels[:6_000], trees=20).calibrated(
        features[6_000:], labels[6_000:]
    )
    assert np.abs(model.probabilities(features) - true_probabilities).max() < 0.06


def test_pii_model_precision_and_recall_on_unseen_sentences(spark, pii_model):
    samples = records(generate_labelled_sentences(spark, 1_000, seed=1))
    true_positives = num_expected = num_predicted = 0
    for sample, spans in zip(samples, pii_model.scan([row["text"] for row in samples])):
        expected = {tuple(span.values()) for span in sample["spans"]}
        expected -= {span[:3] for span in spans if span.by_rule}
        predicted = {span[:3] for span in spans if not span.by_rule}
        true_positives += len(expected & predicted)
        num_expected = num_expected + len(expected)
        num_predicted = num_predicted + len(predicted)
    assert (
        true_positives >= 0.95 * num_expected and true_positives >= 0.95 * num_predicted
    )


def test_redacts_pii_based_on_context_and_format(spark, pii_model):
    redactions = {
        "Call me on (212) 555-0142 today.": "Call me on [PHONE] today.",
        "Phone: 2125550142": "Phone: [PHONE]",
        "Order number 2125550142": None,
        "Write to jo [at] example [dot] org, please": "Write to [EMAIL], please",
        "Card 4242 4242 4242 4242 11/29": "Card [CARD] 11/29",
        "SSN 078-05-1120 and jo@example.org": "SSN [SSN] and [EMAIL]",
        "Pay to GB82 WEST 1234 5698 7654 32 now": "Pay to [IBAN] now",
        "Seen from 2001:db8::8a2e:370:7334 and 192.0.2.7": "Seen from [IP] and [IP]",
        "On 2024-01-20 at 12:30:45 the total was 1 250 000.": None,
        "ISBN 978-3-16-148410-0, pages 1990-2004": None,
    }
    result_df = find_pii(documents(spark, redactions), pii_model).select(
        "doc_id", "redacted"
    )
    assert sorted_rows(result_df) == sorted_rows(
        enumerate(after or before for before, after in redactions.items())
    )


def test_models_without_training_data_fall_back_to_rules(spark):
    docs = documents(
        spark,
        ["jo@example.org, 212-555-0142, secret: hunter2hunter2 x9Qz7LmP2vXk8RtW4bNc"],
    )
    empty_model = train_pii_model(generate_labelled_sentences(spark, 0))
    assert [span.kind for span in find_pii(docs, empty_model).first().spans] == [
        "email"
    ]
    samples_df = create_df(
        spark, [(None, True), ("a", None)], "token string, is_random boolean"
    )
    empty_model = train_randomness_model(samples_df)
    assert [span.kind for span in find_secrets(docs, empty_model).first().spans] == [
        "assign"
    ]


def test_secret_rules_match_reference_patterns(spark, randomness):
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(SECRET_PARTS, k=40))) for doc_id in range(3_000)
    ]
    result_df = find_secrets(documents(spark, rows), randomness)
    assert rule_spans(result_df) == sorted_rows(
        (n, brute_force.secret_spans(text)) for n, text in rows
    )


def test_distinguishes_random_strings_from_unseen_identifiers(randomness):
    rng = random.Random(0)
    encoders = (
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    )
    keys = [
        encode(rng.randbytes(30)).decode() for encode in encoders for _ in range(250)
    ]
    modules = map(
        __import__, ("socket", "ssl", "pyarrow", "duckdb", "inspect", "os", "sqlite3")
    )
    identifiers = [
        name for module in modules for name in dir(module) if len(name) >= 20
    ]
    assert len(identifiers) > 200
    assert (randomness.log_ratio_per_char(keys) >= 0.5).mean() >= 0.99
    assert (randomness.log_ratio_per_char(identifiers) >= 0.5).mean() <= 0.01


def test_redacts_only_the_random_token(spark, randomness):
    text = "getDefaultConnectionTimeout(x9Qz7LmP2vXk8RtW4bNc5w==) in src/main/java/http_client"
    result = find_secrets(documents(spark, [text]), randomness).first()
    assert (
        result.redacted
        == "getDefaultConnectionTimeout([RANDOM]) in src/main/java/http_client"
    )
