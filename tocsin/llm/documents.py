"""Read corpus tables and join per-document results back to their source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.operators.joins import broadcast_if_small
from tocsin.session import configure, materialize_with_count
from tocsin.sources.tables import repartition_small_input, table_path
from tocsin.storage.files import Folder

KEY_FIELD = "key struct<doc_id: bigint, text_hash: bigint>"

# Estimated size of one key in a join's hash table.
KEY_BYTES = 96


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents", spread: bool = True
) -> DataFrame:
    """Read table ``name`` from ``data_dir``.

    If ``spread`` is set, a table too small to be split is repartitioned across the cores.
    """
    path = table_path(data_dir, name)
    df = configure(spark).read.parquet(path)
    return repartition_small_input(df, Folder(spark, path).size()) if spread else df


def sanitized_text() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)``, replacing null text with an empty string."""
    return docs.select(F.col("doc_id").cast("bigint"), sanitized_text())


def row_key(docs: DataFrame) -> Column:
    """Build a join key that identifies a row even if its ID is null or duplicated.

    Rows share a key only if they have the same ID and text.
    """
    doc_id = docs["doc_id"].cast("bigint").alias("doc_id")
    key = F.struct(doc_id, F.xxhash64(docs["text"]).alias("text_hash"))
    return key.cast(KEY_FIELD.removeprefix("key ")).alias("key")


def join_by_key(docs: DataFrame, keys: DataFrame, num_keys: int, how: str) -> DataFrame:
    """Semi- or anti-join ``docs`` to ``keys`` on the row key, broadcasting if ``num_keys`` is small."""
    keys = broadcast_if_small(keys.select("key"), num_keys * KEY_BYTES)
    return docs.join(keys, row_key(docs) == keys["key"], how)


def filter_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter ``docs`` using ``keep_flags``, which holds ``(key, kept)`` for each row.

    If several rows share a key and only one is marked as kept, one of them is retained.
    """
    dropped_keys, num_keys = materialize_with_count(
        keep_flags.filter("NOT kept").select("key").distinct(), "lost"
    )
    kept_df = join_by_key(docs, dropped_keys, num_keys, "anti")
    tied_keys = keep_flags.filter("kept").join(
        broadcast_if_small(dropped_keys, num_keys * KEY_BYTES), "key", "semi"
    )
    tied_keys, num_keys = materialize_with_count(tied_keys.select("key"), "tied")
    if not num_keys:
        return kept_df
    duplicates_df = join_by_key(docs, tied_keys, num_keys, "semi")
    deduplicated_df = duplicates_df.groupBy(row_key(duplicates_df)).agg(
        F.first(F.struct("*")).alias("row")
    )
    return kept_df.union(deduplicated_df.select("row.*"))
