"""Title embedding and vector search jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.analytics import search
from tocsin.functions.times import TimestampLike
from tocsin.models import inference
from tocsin.models.inference import Encoder
from tocsin.models.lexical import HashingEncoder
from tocsin.operators import similarity
from tocsin.plans import AS_OF
from tocsin.plans.common import ARCHIVED_ENCODER, load_collection, run_to_completion
from tocsin.session import new_scratch_path
from tocsin.sources.replay import TableReplay
from tocsin.sources.tables import read_table
from tocsin.storage.search_index import ClusteredIndex, TitleIndex
from tocsin.streaming.followers import MATCH_THRESHOLD, IndexUpdater, SearchAlerts

_DISPLAY_COLUMNS = ("title", "crisis_type", "url")

# Integer counts are exact as floats, so ties in cosine similarity are preserved.
_WORD_COUNT_ENCODER = HashingEncoder(normalize=False)


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five exact nearest neighbours of each query vector."""
    hits = similarity.vector_top_k(
        _read_points(spark, data_dir), _read_requests(spark, data_dir)
    )
    return search.format_search_results(hits, digits=4)


def dashboard_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five distinct titles from the 20 nearest neighbours of each text query."""
    hits = search.search_distinct(
        _read_points(spark, data_dir), _read_requests(spark, data_dir)
    )
    return search.format_search_results(hits, digits=2, fill=True)


def similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each query to every point whose similarity meets the match threshold."""
    points = read_table(spark, data_dir, "post_vectors").drop("url", "id")
    hits = similarity.similarity_join(
        points, _read_requests(spark, data_dir), MATCH_THRESHOLD
    )
    return hits.select(
        "query_id", "point_id", "score", "title", "crisis_type", "source"
    )


def recent_crisis_search(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Return each query's five nearest neighbours among crisis posts from the last day."""
    points = read_table(spark, data_dir, "post_vectors")
    recent_points = search.recent_crisis_points(
        points, read_table(spark, data_dir, "stored_posts"), as_of
    )
    hits = similarity.vector_top_k(
        recent_points.drop("url", "source", "id"), _read_requests(spark, data_dir)
    )
    return hits.select(
        "query_id", "rank", "point_id", "score", "title", "crisis_type", "event_time"
    )


def approximate_search(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Build or update the index in ``index_dir``; return five approximate neighbours per query."""
    index = ClusteredIndex(
        spark, index_dir or new_scratch_path(spark, "clustered-index")
    )
    if index.is_built():
        index.catch_up(_read_points(spark, data_dir))
    else:
        index.build(_read_points(spark, data_dir))
    return index.search(_read_requests(spark, data_dir)).select(
        "query_id", "rank", "point_id", "score"
    )


def stream_index_updates(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Stream pending upserts into the persisted index, then search it.

    Returns five hits per query. Each upserted point is also queried to show that it is searchable.
    """
    index = ClusteredIndex(
        spark, index_dir or new_scratch_path(spark, "clustered-index")
    )
    if not index.is_built():
        index.build(_read_points(spark, data_dir))
    upserts = TableReplay(spark, data_dir, "point_upserts", min_batches=3, spread=False)
    run_to_completion(IndexUpdater(index), upserts)

    upserted_points = index.read().filter(F.col("upsert_id").isNotNull())
    self_queries = upserted_points.selectExpr(
        "point_id AS query_id", "vector AS query_vector"
    )

    def format_hits(kind: str, hits: DataFrame) -> DataFrame:
        id_columns = F.lit(kind).alias("kind"), F.col("query_id").cast("string").alias(
            "search_id"
        )
        return hits.select(
            *id_columns, "rank", "point_id", "score", "title", "crisis_type"
        )

    request_hits = format_hits("request", index.search(_read_requests(spark, data_dir)))
    return request_hits.union(
        format_hits("written", index.search(self_queries, k=1, probes=2))
    )


def switch_encoder(
    spark: SparkSession, data_dir: str, encoder: Encoder = _WORD_COUNT_ENCODER
) -> DataFrame:
    """Migrate the collection to ``encoder`` and compare old and new hits for each text query."""
    collection = load_collection(spark, data_dir)
    requests = search.filter_non_empty_requests(_read_requests(spark, data_dir))
    old_hits = similarity.vector_top_k(collection.read(ARCHIVED_ENCODER), requests)
    collection.switch_encoder(encoder)
    new_hits = search.semantic_search(collection.read(encoder.name), requests, encoder)
    return search.compare_hits(old_hits, new_hits)


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the collection's upserts and return every match against a text query."""
    job = SearchAlerts(
        spark, new_scratch_path(spark, "search-alerts"), _read_requests(spark, data_dir)
    )
    run_to_completion(job, TableReplay(spark, data_dir, "point_upserts", spread=False))
    return job.read()


def embed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every stored title as an L2-normalized vector of hashed word counts."""
    posts = read_table(spark, data_dir, "stored_posts", spread=True)
    return inference.embed_titles(posts, HashingEncoder()).select("record_id", "vector")


def text_search(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Return the five most similar posts for each text query, using hashed word counts.

    Title vectors are persisted in ``index_dir``, so later searches encode only new posts.
    """
    index = TitleIndex(
        spark, index_dir or new_scratch_path(spark, "title-index"), _WORD_COUNT_ENCODER
    )
    index.add(read_table(spark, data_dir, "stored_posts"))
    requests = _read_requests(spark, data_dir)
    hits = search.semantic_search(
        index.read(), requests, _WORD_COUNT_ENCODER, index.hits, "record_id"
    )
    return hits.select("query_id", "rank", "record_id", "score", *_DISPLAY_COLUMNS)


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_vectors").select(
        "point_id", "vector", *_DISPLAY_COLUMNS
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_requests")
