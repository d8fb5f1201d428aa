"""Jobs that run each operator on a full table in ``data_dir`` and report one row per input row.

The reports contain counts and digests so that runs can be compared without copying the corpus.
Call the operators directly to get the texts, spans and tokens.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.llm import pii_spans, secret_scan
from tocsin.llm.byte_bpe import ByteBpe, decode_tokens, encode_texts
from tocsin.llm.decontamination import find_contamination
from tocsin.llm.documents import read_corpus
from tocsin.llm.exact_dedup import find_exact_duplicates
from tocsin.llm.jaccard_join import jaccard_components
from tocsin.llm.language_id import identify_languages, train_language_model
from tocsin.llm.licenses import scan_licenses
from tocsin.llm.main_text import extract_main_text
from tocsin.llm.pii import find_pii, train_pii_model
from tocsin.llm.pii_samples import generate_labelled_sentences
from tocsin.llm.repeats import remove_repeats
from tocsin.llm.secret_samples import generate_labelled_tokens
from tocsin.llm.spans import summarize_spans

RANK_FILE = "byte_bpe_50k.tiktoken"


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, ignoring ASCII case, and which row is kept."""
    return find_exact_duplicates(read_corpus(spark, data_dir)).drop("suspected", "key")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster at 85% Jaccard similarity on four-word shingles."""
    components = jaccard_components(
        read_corpus(spark, data_dir), width=4, threshold=0.85
    )
    return components.select("doc_id", "n_shingles", "component_id")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans: emails, addresses, and card, phone or account numbers."""
    docs = read_corpus(spark, data_dir)
    model = train_pii_model(generate_labelled_sentences(spark))
    return summarize_spans(find_pii(docs, model), pii_spans.RULE_KINDS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the main text of each page in the ``pages`` table, and its length."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages", spread=False))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of keys, tokens and passwords in each document."""
    docs = read_corpus(spark, data_dir)
    model = secret_scan.train_randomness_model(generate_labelled_tokens(docs))
    return summarize_spans(
        secret_scan.find_secrets(docs, model), secret_scan.RULE_KINDS
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    vocabulary = load_vocabulary(tokenizer_dir)
    decoded = decode_tokens(
        encode_texts(read_corpus(spark, data_dir), vocabulary), vocabulary
    )
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which items of the ``benchmark`` table, if any, each document contains."""
    benchmark = read_corpus(spark, data_dir, "benchmark", spread=False)
    return find_contamination(read_corpus(spark, data_dir), benchmark).select(
        "doc_id",
        "contaminated",
        F.size("item_ids").cast("bigint").alias("n_items"),
        "containment",
        F.array_join(F.col("item_ids").cast("array<string>"), ",").alias("items"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing all duplicated 400-byte substrings.

    ``n_repeated_words`` counts the words in duplicated passages of more than 50 words, whether or
    not those passages have enough bytes to be removed.
    """
    return remove_repeats(read_corpus(spark, data_dir), length=400, words=51).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        _total_span_length("repeated_words").alias("n_repeated_words"),
    )


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and the sentences that matched."""
    matches = scan_licenses(read_corpus(spark, data_dir))
    return matches.withColumns(
        {name: F.array_join(name, ",") for name in ("licenses", "sentences")}
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split.

    Rows with a null id belong to neither the training split nor the holdout split.
    """
    docs = read_corpus(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~_is_holdout()))
    )
    held_out = F.coalesce(_is_holdout(), F.lit(False)).alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def load_vocabulary(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the standard vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return ByteBpe(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))


def _total_span_length(spans_col: str) -> Column:
    zero = F.lit(0).cast("bigint")
    return F.aggregate(spans_col, zero, lambda acc, span: acc + span.end - span.start)


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
