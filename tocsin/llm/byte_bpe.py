"""Byte-level BPE with the tiktoken library and a local rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.batches import Batches, map_batches
from tocsin.llm.arrays import (
    to_list_array,
    list_view,
    lengths_to_offsets,
    split_batches,
    chunk_slices,
)
from tocsin.llm.documents import select_texts
from tocsin.session import share

# Pre-tokenization pattern: each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_MATCH_ALL_PATTERN = r"(?s).+"

# Positions where a SPLIT_PATTERN match always ends, regardless of the text that follows: at the
# start of whitespace, and between a letter or digit and a character of another class.
_SAFE_BOUNDARY = re.compile(
    r"(?<=\S)[ \t\r\n]|(?<=[A-Za-z])[!-@]|(?<=[0-9])[!-/:-~]|(?<=[一-龥])[，。、]"
)

# The Unicode White_Space property, which is what \s matches in SPLIT_PATTERN.
_SPACE = r"[^\S\x1c-\x1f]"

_BATCH_BYTES = 1 << 20
_IDS_PER_CALL = 1 << 18


class ByteBpe:
    """A byte-level BPE tokenizer backed by a rank file, without special tokens.

    To bound memory use, texts are split into pieces of about ``piece_chars`` characters, at
    boundaries that cannot affect tokenization.
    """

    def __init__(self, rank_file: str | Path, piece_chars: int = 1 << 16):
        self._rank_lines = Path(rank_file).read_bytes()
        self._encodings: dict[str, tiktoken.Encoding] = {}
        self._piece_chars = piece_chars
        self._long_space = re.compile(
            f"(?<!{_SPACE}){_SPACE}{{{max(piece_chars, 2)},}}"
        )

    def encode(self, text: str) -> np.ndarray:
        ids = [
            self._encoding(pattern).encode_to_numpy(piece, disallowed_special=())
            for piece, pattern in self._pieces(text)
        ]
        return np.concatenate(ids).view(np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode ``ids`` to raw bytes, which may end in the middle of a character."""
        decode_bytes = self._encoding(SPLIT_PATTERN).decode_bytes
        return b"".join(
            decode_bytes(ids[chunk].tolist())
            for chunk in chunk_slices(len(ids), _IDS_PER_CALL)
        )

    def _pieces(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield each piece of ``text`` with the pre-tokenization pattern to apply to it."""
        start = 0
        while boundary := _SAFE_BOUNDARY.search(text, start + self._piece_chars):
            yield from self._around_long_spaces(text[start : boundary.start()])
            start = boundary.start()
        yield from self._around_long_spaces(text[start:])

    def _around_long_spaces(self, piece: str) -> Iterator[tuple[str, str]]:
        """Split out very long whitespace runs, which would overflow tiktoken's regex stack."""
        start = 0
        if len(piece) > 2 * self._piece_chars:
            for run in self._long_space.finditer(piece):
                end = run.end() - (run.end() < len(piece))
                yield piece[start : run.start()], SPLIT_PATTERN
                yield piece[run.start() : end], _MATCH_ALL_PATTERN
                start = end
        yield piece[start:], SPLIT_PATTERN

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            fields = self._rank_lines.split()
            ranks = dict(
                zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))
            )
            self._encodings[pattern] = tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
        return self._encodings[pattern]


def encode_texts(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Return ``(doc_id, token_ids)`` for every row. Null or empty text produces no tokens."""
    shared_tokenizer = share(docs.sparkSession, tokenizer)

    def encode_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            ids = [
                shared_tokenizer.value.encode(text)
                for text in batch["text"].to_pylist()
            ]
            token_ids = to_list_array(
                np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": token_ids})

    return map_batches(
        select_texts(docs), encode_batches, "doc_id bigint, token_ids array<int>"
    )


def decode_tokens(encoded_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Return ``(doc_id, token_ids, decoded)`` for every row, with ``decoded`` as raw bytes.

    Null lists are treated as empty and null IDs are skipped. An unknown ID raises an error.
    """
    shared_tokenizer = share(encoded_df.sparkSession, tokenizer)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            id_lists = batch["token_ids"]
            if id_lists.null_count or id_lists.flatten().null_count:
                non_null_ids = [
                    [id_ for id_ in ids or () if id_ is not None]
                    for ids in id_lists.tolist()
                ]
                id_lists = pa.array(non_null_ids, id_lists.type)
            ids, offsets = list_view(id_lists)
            decoded = [
                shared_tokenizer.value.decode(ids[start:end])
                for start, end in pairwise(offsets)
            ]
            yield batch.append_column("decoded", pa.array(decoded, pa.binary()))

    tokens_df = encoded_df.select(
        F.col("doc_id").cast("bigint"), F.col("token_ids").cast("array<int>")
    )
    return map_batches(
        tokens_df, decode_batches, "doc_id bigint, token_ids array<int>, decoded binary"
    )
