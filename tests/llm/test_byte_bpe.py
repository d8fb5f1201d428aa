"""Tests that byte-level BPE encoding matches tiktoken and decodes back to the original bytes."""

import base64
import hashlib
import os
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import sorted_rows, documents
from tests.support import create_df
from tocsin.llm import jobs
from tocsin.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode_tokens, encode_texts


@pytest.fixture(scope="module")
def rank_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of vocabularies")
    return Path(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE)


@pytest.fixture(scope="module")
def library(rank_file):
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def cutting_everywhere(rank_file):
    return ByteBpe(rank_file, piece_chars=1)


@settings(deadline=None, max_examples=1_000)
@given(st.text(" \n\r\t\xa0\x1c\x85'stlre1٣.,!é中，😀", max_size=30))
def test_chunking_does_not_change_tokens(library, cutting_everywhere, text):
    assert cutting_everywhere.encode(text).tolist() == library.encode_ordinary(text)


def test_job_matches_tiktoken(spark, sample_dir, sample_rows, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc_id, text in sample_rows:
        token_ids = library.encode_ordinary(text or "")
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256_hex(" ".join(map(str, token_ids))),
                sha256_hex(text or ""),
            )
        )
    assert sorted_rows(jobs.token_round_trip(spark, sample_dir)) == sorted_rows(
        expected
    )


def test_round_trips_edge_case_rows(spark, odd_rows, rank_file, library):
    tokenizer = ByteBpe(rank_file)
    result_df = decode_tokens(
        encode_texts(documents(spark, odd_rows), tokenizer), tokenizer
    )
    texts = [(doc_id, text or "") for doc_id, text in odd_rows]
    expected = [
        (doc_id, library.encode_ordinary(text), text.encode()) for doc_id, text in texts
    ]
    assert sorted_rows(result_df) == sorted_rows(expected)


def test_round_trips_whitespace_run_too_long_for_tiktoken(rank_file):
    tokenizer = ByteBpe(rank_file)
    text = "a" + " \n" * 800_000 + " b"
    assert tokenizer.decode(tokenizer.encode(text)) == text.encode()


def test_decode_returns_raw_bytes_and_skips_nulls(spark, rank_file, library):
    lead_byte_token = library.encode_single_token(b"\xc3")
    tokens_df = create_df(
        spark,
        [(0, None), (1, [lead_byte_token, None])],
        "doc_id long, token_ids array<long>",
    )
    decoded_df = decode_tokens(tokens_df, ByteBpe(rank_file)).select(
        "doc_id", "decoded"
    )
    assert sorted_rows(decoded_df) == [(0, b""), (1, b"\xc3")]
