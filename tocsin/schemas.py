"""Explicit DDL schemas for the inputs. Schemas are never inferred from the data."""

VECTOR_DIM = 384

# The six fields of a serialized post, in wire format order. All are nullable strings.
POST_FIELDS = ("id", "title", "timestamp", "author", "url", "source")

# Metadata stored with each point in the vector collection, in addition to its id and vector.
PAYLOAD_FIELDS = ("title", "url", "crisis_type", "source", "id")

POST_SCHEMA = ", ".join(f"{name} string" for name in POST_FIELDS)
PAYLOAD_SCHEMA = ", ".join(f"{name} string" for name in PAYLOAD_FIELDS)
POINT_SCHEMA = f"point_id string, vector array<float>, {PAYLOAD_SCHEMA}"

# Composite key that uniquely identifies a message by its position on the broker.
MESSAGE_KEY_FIELDS = ("topic", "partition_no", "msg_offset")
MESSAGE_KEY_SCHEMA = "topic string, partition_no bigint, msg_offset bigint"

INPUT_TABLES = {
    "reddit_submissions": """
        id string, title string, created_utc double, author string, permalink string,
        subreddit string, fetched_at timestamp""",
    "bluesky_pages": """
        fetch_id bigint, fetched_at timestamp, feed_name string,
        feed array<struct<
            feed_context: string,
            post: struct<
                uri: string, cid: string, indexed_at: string,
                author: struct<handle: string>, record: struct<text: string>>>>""",
    "rss_snapshots": "snapshot_id bigint, fetched_at timestamp, xml string",
    "topic_messages": f"{MESSAGE_KEY_SCHEMA}, arrived_at timestamp, value binary",
    "classifier_calls": """
        call_id bigint, batch_id bigint, called_at timestamp, http_status int,
        inputs array<string>, outputs array<string>""",
    "stored_posts": f"record_id bigint, {POST_SCHEMA}, processing_time timestamp, crisis_type string",
    "post_vectors": POINT_SCHEMA,
    "point_upserts": f"upsert_id bigint, sent_at timestamp, {POINT_SCHEMA}",
    "search_requests": "query_id bigint, query_text string, query_vector array<float>",
    "crisis_terms": "term string, crisis_type string",
    "stop_words": "word string, lang string",
    "documents": "doc_id bigint, text string, lang string",
}
