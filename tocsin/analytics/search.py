"""Text and vector search over points, and keeping a collection in sync with the posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.analytics.feed import PLACEHOLDER_URL
from tocsin.functions.posts import POINT_KEY_COLUMNS, point_id
from tocsin.functions.text import empty_if_null, is_blank, strip
from tocsin.functions.times import DAY, TimestampLike, lookback_bounds
from tocsin.functions.vectors import is_valid_nonzero_vector
from tocsin.models.inference import TextModel, embed_titles
from tocsin.operators.filters import filter_time_range, filter_crisis_posts
from tocsin.operators.joins import hot_keys, salted_lookup, with_salt_counts
from tocsin.operators.ranking import first_per_key, top_distinct_titles
from tocsin.operators.similarity import hit_sort_order, vector_top_k
from tocsin.schemas import VECTOR_DIM
from tocsin.taxonomy import NO_CRISIS


def filter_non_empty_requests(requests: DataFrame) -> DataFrame:
    """Keep requests with non-empty query text, including whitespace-only queries."""
    return requests.filter(F.col("query_text") != "")


def encode_requests(requests: DataFrame, encoder: TextModel) -> DataFrame:
    """Return the non-empty requests with a ``query_vector`` embedding from ``encoder``."""
    return encoder.annotate(
        filter_non_empty_requests(requests), F.col("query_text"), "query_vector"
    )


def semantic_search(
    points: DataFrame,
    requests: DataFrame,
    encoder: TextModel,
    k: int = 5,
    point_key: str = "point_id",
    dim: int = VECTOR_DIM,
) -> DataFrame:
    """Return the ``k`` nearest points for each non-empty query.

    ``encoder`` must be the model that was used to embed the points.
    """
    return vector_top_k(points, encode_requests(requests, encoder), k, point_key, dim)


def search_distinct(
    points: DataFrame,
    requests: DataFrame,
    candidates: int = 20,
    k: int = 5,
    dim: int = VECTOR_DIM,
) -> DataFrame:
    """Return up to ``k`` distinct-title hits from each non-empty query's nearest ``candidates``."""
    nearest = vector_top_k(
        points, filter_non_empty_requests(requests), candidates, dim=dim
    )
    return top_distinct_titles(nearest, ["query_id"], hit_sort_order(), candidates, k)


def format_search_results(
    hits: DataFrame, digits: int, fill: bool = False
) -> DataFrame:
    """Format ranked hits for display. ``fill`` replaces null payload fields with placeholders."""
    results = hits.select(
        "query_id",
        "rank",
        "point_id",
        F.round("cosine", digits).alias("score"),
        "title",
        "crisis_type",
        "url",
    )
    placeholders = {
        "title": "(no title)",
        "crisis_type": NO_CRISIS,
        "url": PLACEHOLDER_URL,
    }
    return results.fillna(placeholders) if fill else results


def recent_crisis_points(
    points: DataFrame, posts: DataFrame, as_of: TimestampLike | None = None
) -> DataFrame:
    """Return crisis points posted in the 24 hours up to ``as_of``, with their ``event_time``.

    Payloads have no timestamp, so each point uses the latest event time for its source and id.
    """
    start, end = lookback_bounds(as_of, DAY)
    # Only the lower bound can be applied before aggregating: a post after the range must still
    # exclude its point.
    latest_times = (
        filter_time_range(posts, start)
        .groupBy("source", "id")
        .agg(F.max("event_time").alias("event_time"))
    )
    in_range = filter_time_range(latest_times, end=end)
    return salted_lookup(
        filter_crisis_posts(points), in_range, ["source", "id"], "point_id"
    )


def build_point_payloads(
    posts: DataFrame, *group_cols: str, **aggregations: Column
) -> DataFrame:
    """Build one payload and ``point_id`` per distinct titled post, using its latest label.

    The result also includes ``group_cols``, which must be equal across a post's duplicates, and
    ``aggregations`` computed over those duplicates.
    """
    latest_label = F.max_by(
        F.coalesce("crisis_type", F.lit(NO_CRISIS)), F.struct(*_recency_columns(posts))
    )
    return (
        _fill_identity_nulls(posts.filter(~is_blank("title")))
        .groupBy(*group_cols, *POINT_KEY_COLUMNS)
        .agg(
            latest_label.alias("crisis_type"),
            *(agg.alias(name) for name, agg in aggregations.items()),
        )
        .withColumn("point_id", point_id())
    )


def build_points(posts: DataFrame, encoder: TextModel) -> DataFrame:
    """Build points from labelled posts, deduplicating first so that each is embedded once."""
    return embed_titles(build_point_payloads(posts), encoder)


def build_missing_points(
    posts: DataFrame,
    points: DataFrame,
    encoder: TextModel,
    cached_vectors: DataFrame | None = None,
) -> DataFrame:
    """Build and embed points only for the posts that are missing from ``points``.

    Titles found in ``cached_vectors`` use the cached vector. Embedding runs after the last shuffle,
    and identical titles are adjacent in the output, so their vectors compress well when stored.
    """
    incoming = posts.select(*POINT_KEY_COLUMNS, "crisis_type", *_recency_columns(posts))
    existing = points.select(*POINT_KEY_COLUMNS, F.lit(True).alias("indexed"))
    combined = _fill_identity_nulls(
        incoming.unionByName(existing, allowMissingColumns=True)
    )
    combined = combined.filter(~is_blank("title")).withColumn("text", strip("title"))
    hot_titles = hot_keys(combined, "text")
    payloads = build_point_payloads(
        _repartition_by_salted_title(combined, hot_titles),
        "text",
        "salt",
        points=F.count("indexed"),
    )
    missing = payloads.filter("points = 0").drop("points")
    if cached_vectors is None:
        return embed_titles(missing.drop("text", "salt"), encoder)
    encoded = embed_titles(
        join_cached_vectors(missing, cached_vectors, hot_titles), encoder
    )
    return encoded.withColumn("vector", F.coalesce("known", "vector")).drop("known")


def get_cached_vectors(points: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Return ``(text, vector)`` for each stripped title that has a valid, non-zero vector."""
    valid_points = points.filter(
        ~is_blank("title") & is_valid_nonzero_vector("vector", dim)
    )
    title_vectors = valid_points.select(
        strip("title").alias("text"), "vector", "point_id"
    )
    return first_per_key(title_vectors, ["text"], ["point_id"]).drop("point_id")


def join_cached_vectors(
    payloads: DataFrame, cached_vectors: DataFrame, hot_titles: DataFrame
) -> DataFrame:
    """Left join cached vectors as the ``known`` column and drop the ``text`` and ``salt`` keys.

    Each vector is shuffled once, or once per salt if its text is in ``hot_titles``.
    """
    salt = F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt")
    salted_vectors = with_salt_counts(cached_vectors, hot_titles, "text").select(
        "text", salt, F.col("vector").alias("known")
    )
    return payloads.join(salted_vectors.hint("merge"), ["text", "salt"], "left").drop(
        "text", "salt"
    )


def compare_hits(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer join two search results, with each hit's rank and score in each (null if absent)."""
    compared_cols = "title", "rank", "score"
    old, new = (
        hits.selectExpr(
            "query_id",
            "point_id",
            *(f"{name} AS {side}_{name}" for name in compared_cols),
        )
        for side, hits in (("old", old), ("new", new))
    )
    title = F.coalesce("old_title", "new_title").alias("title")
    return old.join(new, ["query_id", "point_id"], "full").select(
        "query_id", "point_id", title, "old_rank", "old_score", "new_rank", "new_score"
    )


def _repartition_by_salted_title(df: DataFrame, hot_titles: DataFrame) -> DataFrame:
    """Repartition by ``text`` and a ``salt`` that splits hot titles but co-locates duplicates."""
    df, is_hot = with_salt_counts(df, hot_titles, "text"), F.col("salts") > 1
    # Deduplicate hot titles first: salting cannot fix skew caused by duplicates of a single post.
    dedup_order = [F.desc(name) for name in ("indexed", *_recency_columns(df))]
    deduped_hot_rows = first_per_key(df.filter(is_hot), POINT_KEY_COLUMNS, dedup_order)
    salt = F.pmod(F.xxhash64(*POINT_KEY_COLUMNS), "salts")
    return (
        df.filter(~is_hot)
        .union(deduped_hot_rows)
        .withColumn("salt", salt)
        .repartition("text", "salt")
    )


def _recency_columns(posts: DataFrame) -> list[str]:
    return [name for name in ("processing_time", "record_id") if name in posts.columns]


def _fill_identity_nulls(df: DataFrame) -> DataFrame:
    return df.withColumns({name: empty_if_null(name) for name in POINT_KEY_COLUMNS})
