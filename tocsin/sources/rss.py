"""Parse downloaded RSS documents into entries and posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.posts import NEWS_SOURCE
from tocsin.functions.text import is_blank, null_if_empty, strip
from tocsin.functions.times import parse_feed_date, utc_to_iso
from tocsin.operators.columns import compute_once
from tocsin.operators.ranking import first_seen
from tocsin.schemas import POST_FIELDS

# Maps each entry column to the XML element of the item that it is read from.
ENTRY_ELEMENTS = {
    "guid": "guid",
    "link": "link",
    "title": "title",
    "published": "pubDate",
    "updated": "updated",
    "author": "author",
    "publisher": "source",
}

ARRIVAL_ORDER_COLUMNS = ("fetched_at", "snapshot_id", "position")
_BYTE_ORDER_MARK = "\ufeff"
_ITEM_SCHEMA = ", ".join(f"{element}: string" for element in ENTRY_ELEMENTS.values())
_DOCUMENT_SCHEMA = f"channel array<struct<item: array<struct<{_ITEM_SCHEMA}>>>>, _corrupt_record string"

# ``from_xml`` validates neither the root element's name nor the content that follows it.
_XML_MISC_PATTERN = r"(?>\s+|<\?.*?\?>|<!--.*?-->)*+"
_DOCTYPE_PATTERN = r"(?:<!DOCTYPE[^\[>]*(?:\[.*?\]\s*)?>)?"
_RSS_ROOT_PATTERN = (
    rf"(?s)\A{_XML_MISC_PATTERN}{_DOCTYPE_PATTERN}{_XML_MISC_PATTERN}<rss[\s>]"
)
_CDATA_OR_COMMENT_PATTERN = r"(?s)<!\[CDATA\[.*?\]\]>|<!--.*?-->"
_VALID_TRAILER_PATTERN = rf"(?s)\A{_XML_MISC_PATTERN}\z"

_QUOTED_VALUE_PATTERN = "\"[^\"]*+\"|'[^']*+'"
_XML_NAME_PATTERN = r"[^\s<>:=/!?]++"
_PREFIXED_TAG_PATTERN = rf"<{_XML_NAME_PATTERN}(?:\s++{_XML_NAME_PATTERN}(?:\s*+=\s*+(?:{_QUOTED_VALUE_PATTERN}))?)*+:(?:[^>\"']++|{_QUOTED_VALUE_PATTERN})*+>"
_ENTITY_DECLARATION_PATTERN = r"""(?s)<!ENTITY\s+([\w.-]+)\s+(["'])(.{0,1024}?)\2\s*>"""
_XML_TOKEN_PATTERN = rf"{_CDATA_OR_COMMENT_PATTERN}|&[\w.-]++;|[^<&]++|."


def parse_snapshot_items(snapshots: DataFrame) -> DataFrame:
    """Return one row per item, plus a row with a null ``position`` per document without items.

    Element text is unescaped and stripped; a missing element is null and an empty one is an empty
    string. A document is accepted or rejected as a whole: ``rejected`` holds the reason, or null.
    """
    xml = F.btrim("xml", F.lit(_BYTE_ORDER_MARK))
    parsed_df = compute_once(
        snapshots, document=F.from_xml(_expand_entities(xml), _DOCUMENT_SCHEMA)
    )
    rejection_reason = (
        F.when(is_blank("xml"), "empty")
        .when(F.col("document._corrupt_record").isNotNull(), "malformed")
        .when(
            ~xml.rlike(_RSS_ROOT_PATTERN) | F.col("document.channel").isNull(),
            "not_rss",
        )
        .when(~_ends_with_root(xml) | _has_undetected_xml_error(xml), "malformed")
    )
    item_array = F.flatten(F.array_compact("document.channel.item"))
    items_df = compute_once(parsed_df, rejected=rejection_reason).select(
        "snapshot_id",
        "fetched_at",
        "rejected",
        F.posexplode_outer(F.when(F.col("rejected").isNull(), item_array)).alias(
            "position", "item"
        ),
    )
    text_columns = (
        strip(F.col("item")[element]).alias(name)
        for name, element in ENTRY_ELEMENTS.items()
    )
    return items_df.select(*ARRIVAL_ORDER_COLUMNS, "rejected", *text_columns)


def entry_id() -> Column:
    """Return an entry's key across downloads: its guid, or its link if the guid is missing."""
    return F.coalesce(null_if_empty("guid"), "link")


def extract_rss_entries(snapshots: DataFrame) -> DataFrame:
    """Return all items of accepted documents with their ``entry_time``. Empty strings become null."""
    items_df = parse_snapshot_items(snapshots).filter(F.col("position").isNotNull())
    return items_df.select(
        "snapshot_id",
        "position",
        *(null_if_empty(name).alias(name) for name in ENTRY_ELEMENTS),
        parse_feed_date(F.col("published"), F.col("updated")).alias("entry_time"),
    )


def extract_rss_posts(snapshots: DataFrame) -> DataFrame:
    """Return a post for the first complete item of each id, from a table or an update-mode stream.

    Later edits of an item are ignored.
    """
    valid_df = extract_items_and_rejections(snapshots).filter(
        F.col("rejected").isNull()
    )
    return add_post_fields(
        first_seen(valid_df, ["item_key"], ARRIVAL_ORDER_COLUMNS)
    ).select(*POST_FIELDS)


def extract_items_and_rejections(snapshots: DataFrame) -> DataFrame:
    """Return each complete item with its id as ``item_key``, plus a row per ``rejected`` document."""
    is_rejected = F.col("rejected").isNotNull()
    is_complete = F.col("title").isNotNull() & F.col("link").isNotNull()
    return (
        parse_snapshot_items(snapshots)
        .filter(is_complete | is_rejected)
        .select(
            entry_id().alias("item_key"),
            F.when(is_rejected, F.col("snapshot_id")).alias("rejected_id"),
            *ARRIVAL_ORDER_COLUMNS,
            "rejected",
            "title",
            "published",
            "updated",
            F.coalesce(null_if_empty("author"), "publisher").alias("author"),
            F.col("link").alias("url"),
        )
    )


def add_post_fields(items_df: DataFrame) -> DataFrame:
    """Return the items with all six post fields. An unparseable date gives a null ``timestamp``."""
    with_time_df = compute_once(
        items_df, time=parse_feed_date(F.col("published"), F.col("updated"))
    )
    timestamp = utc_to_iso(F.col("time"))
    return with_time_df.withColumns(
        {"id": F.col("item_key"), "timestamp": timestamp, "source": F.lit(NEWS_SOURCE)}
    )


def _expand_entities(xml: Column) -> Column:
    """Expand the short internal entities that the document declares, which ``from_xml`` rejects.

    External and nested entities are left unresolved, so they make the document malformed.
    """

    def expand(entities: Column) -> Column:
        def resolve_token(token: Column) -> Column:
            entity_name = F.regexp_extract(token, r"\A&(.+);\z", 1)
            position = F.array_position(entities["names"], entity_name).cast("int")
            return F.coalesce(F.get(entities["texts"], position - 1), token)

        return F.array_join(
            F.transform(
                F.regexp_extract_all(xml, F.lit(_XML_TOKEN_PATTERN), 0), resolve_token
            ),
            "",
        )

    names, values = (
        F.regexp_extract_all(xml, F.lit(_ENTITY_DECLARATION_PATTERN), group)
        for group in (1, 3)
    )
    declarations = F.array(F.struct(names.alias("names"), values.alias("texts")))
    return F.when(
        xml.contains("<!ENTITY"), F.transform(declarations, expand)[0]
    ).otherwise(xml)


def _has_undetected_xml_error(xml: Column) -> Column:
    """Check for an illegal character, ``--`` in a comment or an undeclared namespace prefix."""

    def extract_outside_cdata(pattern: str) -> Column:
        matches = F.regexp_extract_all(
            xml, F.lit(rf"(?s)<!\[CDATA\[.*?\]\]>|{pattern}"), 1
        )
        return F.array_remove(matches, "")

    has_invalid_comment = F.exists(
        extract_outside_cdata("<!--(.*?-)->"), lambda body: body.contains("--")
    )
    tags = F.array_join(
        F.array_distinct(
            extract_outside_cdata(f"<!--.*?-->|({_PREFIXED_TAG_PATTERN})")
        ),
        "",
    )
    tags_without_values = F.regexp_replace(tags, _QUOTED_VALUE_PATTERN, "")
    used_prefixes = F.regexp_extract_all(
        tags_without_values, F.lit(r"[<\s](?!xml:|xmlns:)([^\s<>:=]+):"), 1
    )
    declared_prefixes = F.regexp_extract_all(
        tags_without_values, F.lit(r"\sxmlns:([^\s=]+)"), 1
    )
    return (
        xml.contains(chr(0xFFFE))
        | xml.contains(chr(0xFFFF))
        | (xml.contains("<!--") & has_invalid_comment)
        | (
            xml.rlike(_PREFIXED_TAG_PATTERN)
            & (F.size(F.array_except(used_prefixes, declared_prefixes)) > 0)
        )
    )


def _ends_with_root(xml: Column) -> Column:
    def has_valid_trailer(text: Column) -> Column:
        return F.get(F.split(text, r"</rss\s*>", 2), 1).rlike(_VALID_TRAILER_PATTERN)

    # The second, slower check runs only for the rare document that fails the first.
    without_cdata_or_comments = F.regexp_replace(xml, _CDATA_OR_COMMENT_PATTERN, "")
    return has_valid_trailer(xml) | has_valid_trailer(without_cdata_or_comments)
