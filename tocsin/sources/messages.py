"""Encode and decode the wire format: one UTF-8 JSON object with six keys per post."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.posts import TOPICS, topic_for_source
from tocsin.operators.columns import compute_once
from tocsin.schemas import MESSAGE_KEY_FIELDS, POST_SCHEMA, POST_FIELDS

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def only_post_topics(messages: DataFrame) -> DataFrame:
    """Filter messages to the three post topics."""
    return messages.filter(F.col("topic").isin(*TOPICS))


def encode_posts(posts: DataFrame) -> DataFrame:
    """Serialize posts as unkeyed ``(topic, value)`` messages, including null fields.

    The topic is derived from ``source``. Posts from an unknown source have none and are dropped.
    """
    payload = F.to_json(F.struct(*POST_FIELDS), {"ignoreNullFields": "false"})
    messages = posts.select(
        topic_for_source().alias("topic"), payload.cast("binary").alias("value")
    )
    return messages.filter(F.col("topic").isNotNull())


def decode_posts(messages: DataFrame) -> DataFrame:
    """Add the six post fields and a ``status`` of ``ok``, ``empty`` or ``malformed``.

    No message is dropped. Unknown keys are ignored and missing ones are null. All six fields
    are null unless the entire value is a single JSON object.
    """
    with_sentinel = compute_once(messages, mark=F.sha2("value", 256))
    parsed = compute_once(
        with_sentinel, parsed=_parse_with_sentinels(F.col("value"), F.col("mark"))
    )
    leading, post, trailing = (F.get("parsed.items", index) for index in range(3))
    sentinels_match = (leading["id"] == F.col("mark")) & (
        trailing["id"] == F.col("mark")
    )
    is_valid = (
        F.col("parsed._corrupt_record").isNull() & post.isNotNull() & sentinels_match
    )
    status = (
        F.when(is_valid, "ok")
        .when(F.octet_length("value") > 0, "malformed")
        .otherwise("empty")
    ).alias("status")
    fields = (F.when(is_valid, post[name]).alias(name) for name in POST_FIELDS)
    return parsed.select(*messages.columns, status, *fields)


def format_tail_lines(messages: DataFrame) -> DataFrame:
    """Return a readable line for each decodable message.

    ``source_label`` is the post's source whenever that key is present, even if it is null, and
    falls back to the topic otherwise.
    """
    keys = F.json_object_keys(F.col("value").cast("string"))
    has_source = F.col("source").isNotNull() | F.array_contains(keys, "source")
    label = F.when(has_source, F.col("source")).otherwise(F.col("topic"))
    return (
        decode_posts(messages)
        .filter(F.col("status") == "ok")
        .select(
            *MESSAGE_KEY_FIELDS, label.alias("source_label"), "title", "author", "url"
        )
    )


def _parse_with_sentinels(value: Column, sentinel: Column) -> Column:
    """Parse ``[sentinel, value, sentinel]``, since ``from_json`` ignores trailing content.

    The sentinel is the value's own hash, which the value cannot contain, so the value cannot close
    the array or open another undetected. ``from_json`` also continues past some parse errors,
    which then show up only in the corrupt record column.
    """
    text = F.try_validate_utf8(value.cast("string"))
    parts = '{"items":[{"id":"', sentinel, '"},', text, ',{"id":"', sentinel, '"}]}'
    wrapped = F.concat(*map(F.lit, parts))
    return F.from_json(
        wrapped,
        f"items array<struct<{POST_SCHEMA}>>, _corrupt_record string",
        _STRICT_JSON_OPTIONS,
    )
