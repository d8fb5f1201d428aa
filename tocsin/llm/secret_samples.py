"""Synthetic training data for the secret scanner, for use when no labelled data is available.

Random strings need no manual labelling because they are generated the same way as real keys.
Ordinary identifiers are built in common naming styles from programming terms and from words in the
corpus, so that the corpus's languages are not classified as random.
"""

from __future__ import annotations

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.batches import Batches, map_batches
from tocsin.functions.hashing import uniform_hash

# Common key alphabets: hexadecimal, Base32, Base36, Base62, and standard and URL-safe Base64.
_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)

# Words that are common in source code, paths and configuration.
_PROGRAMMING_WORDS = """
    abstract access account adapter address amazon application array async attribute authentication
    backup base64 binary browser buffer builder cache callback channel check class client cluster
    column command component config connection context controller count create customer data
    database default delete dependency description directory document download element encoding
    environment error event exception executor export factory field file filter format framework
    function get global graph group handler header helper html http https image implementation
    index initialize input instance interface internal java job json key layout length library
    linux list listener loader local lookup manager mapping max memory message method min model
    module name network node number object offset option output package parser path payment
    platform policy project property provider proxy public python query queue reader register
    release remove request resource response result schema security server service session set
    sha256 size socket source sql status storage stream string system table template test thread
    timeout transaction type update user utf8 utils validate value version view widget window
    worker workflow wrapper writer x86 xml zone
""".split()

_SAMPLES_PER_SEED = 40
_PROGRAMMING_SEED_COUNT = 500


def generate_labelled_tokens(
    docs: DataFrame, sample_documents: int = 2_000, sample_words: int = 200
) -> DataFrame:
    """Generate ``(token, is_random)`` rows with equal numbers of synthetic keys and identifiers.

    About ``sample_documents`` texts are sampled from ``docs`` by hash, and each contributes up to
    ``sample_words`` words. The output is deterministic for a given corpus. If the corpus is empty,
    identifiers use only the built-in programming words.
    """
    sampled_docs = docs.filter(
        uniform_hash("doc_id", "text") < sample_documents / max(docs.count(), 1)
    )
    words = F.array_distinct(
        F.regexp_extract_all("text", F.lit(r"\b[A-Z]?[a-z]{2,40}\b"), 0)
    )
    vocabularies = sampled_docs.select(
        F.slice(words, 1, sample_words).alias("words")
    ).distinct()
    builtin_seeds = docs.sparkSession.range(_PROGRAMMING_SEED_COUNT).toDF("seed")
    seeds = vocabularies.withColumn("seed", F.xxhash64("words")).unionByName(
        builtin_seeds, True
    )
    return map_batches(seeds, _generate_samples, "token string, is_random boolean")


def _generate_samples(batches: Batches) -> Batches:
    for batch in batches:
        tokens = []
        for row in batch.to_pylist():
            rng = random.Random(row["seed"])
            for _ in range(_SAMPLES_PER_SEED):
                key = "".join(
                    rng.choices(rng.choice(_ALPHABETS), k=rng.randint(20, 64))
                )
                tokens += key, _generate_identifier(
                    rng, row["words"] or _PROGRAMMING_WORDS
                )
        yield pa.record_batch(
            {"token": tokens, "is_random": [True, False] * (len(tokens) // 2)}
        )


def _generate_identifier(rng: random.Random, words: list[str]) -> str:
    apply_case = rng.choice((str.lower, str.lower, str.title, str.title, str.upper))
    parts = [apply_case(word) for word in rng.choices(words, k=rng.randint(2, 6))]
    if rng.random() < 0.3:
        date = [
            str(rng.randint(1990, 2030)),
            *(f"{rng.randint(1, max_value):02}" for max_value in (12, 31)),
        ]
        numeric_options = (
            date,
            date[:1],
            [str(rng.randrange(100))],
            [apply_case(f"v{rng.randint(1, 9)}")],
        )
        insert_at = rng.randint(1, len(parts))
        parts[insert_at:insert_at] = rng.choice(numeric_options)
    if apply_case is str.title and rng.random() < 0.5:
        parts[0] = parts[0].lower()
    return rng.choice(("", "", "_", "_", "-", "/")).join(parts)
