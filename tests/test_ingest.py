"""Tests for Reddit, Bluesky and RSS ingestion, using reference implementations and edge cases."""

import itertools
import json
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests import plain
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    add_stream_file,
    records,
    get_shuffle_row_counts,
    run_reference_sql,
    read_table_records,
    values,
)
from tocsin.analytics import audit
from tocsin.functions.times import HOUR
from tocsin.models.batched import BatchedModel
from tocsin.models.lexical import StopWordDetector
from tocsin.plans.common import stop_word_detector
from tocsin.plans.ingest import jobs
from tocsin.plans.statements import render_sql
from tocsin.schemas import POST_FIELDS
from tocsin.sources import bluesky, rss
from tocsin.sources.messages import decode_posts
from tocsin.sources.tables import read_file_stream, read_table
from tocsin.sources.topics import FolderTopicStore
from tocsin.streaming.ingest import SOURCES, BlueskyIngest, RssIngest, start_ingests
from tocsin.streaming.recent import RecentKeyStore

DETECTOR = StopWordDetector({"en": {"the"}, "fr": {"le"}})


def read_feed_items(data_dir):
    """Return the items of all valid RSS snapshots in arrival order."""
    snapshots = read_table_records(data_dir, "rss_snapshots")
    return [
        {
            **snapshot,
            **item,
            "position": position,
            "id": item.get("guid") or item.get("link"),
        }
        for snapshot in sorted(
            snapshots, key=lambda row: (row["fetched_at"], row["snapshot_id"])
        )
        for position, item in enumerate(plain.rss_items(snapshot["xml"]) or [])
    ]


def item_time(item):
    return plain.parse_feed_time(item.get("pubDate") or item.get("updated"))


def expected_news(data_dir):
    complete_items = [
        item for item in read_feed_items(data_dir) if "title" in item and "link" in item
    ]
    return [
        {
            "topic": "google_news_posts",
            "id": first["id"],
            "title": first["title"],
            "timestamp": plain.format_utc_iso(item_time(first)),
            "author": first.get("author") or first.get("source"),
            "url": first["link"],
            "source": "Google News RSS",
        }
        for first, *_ in plain.group_by(
            complete_items, lambda item: item["id"]
        ).values()
    ]


def expected_posts(data_dir):
    social_posts = (
        run_reference_sql(data_dir, render_sql(name))
        for name in ("reddit_ingest", "bluesky_ingest")
    )
    return [
        post for posts in (*social_posts, expected_news(data_dir)) for post in posts
    ]


def floor_to_hour(time):
    return time and time.replace(minute=0, second=0, microsecond=0)


def page(page_id, feed_name, *items):
    feed = [
        {
            "feed_context": item.get("context"),
            "post": {
                "uri": item.get("uri", "at://did/post/key"),
                "cid": f"c{page_id}",
                "indexed_at": item.get("time", "2024-01-20T12:00:00.000Z"),
                "record": {"text": item.get("text", "the flood")},
            },
        }
        for item in items
    ]
    return (page_id, at(f"12:{page_id:02d}"), feed_name, feed)


def make_snapshot(snapshot_id, fetched_at, *entries):
    """Build an RSS snapshot row with one item per ``(link, title)`` pair."""
    items = (
        f"<item><link>{link}</link><title>{title}</title></item>"
        for link, title in entries
    )
    return (
        snapshot_id,
        fetched_at and at(fetched_at),
        f"<rss><channel>{''.join(items)}</channel></rss>",
    )


@pytest.fixture
def bounded_news(spark, tmp_path):
    """Return an RSS ingest job with a one-hour deduplication TTL and a function to run a batch."""
    key_store = RecentKeyStore(spark, tmp_path / "keys", HOUR)
    job = RssIngest(
        spark,
        FolderTopicStore(spark, tmp_path / "topics"),
        tmp_path / "rejected",
        key_store,
    )

    def run_batch(*snapshots):
        add_stream_file(tmp_path / "in", snapshots, "rss_snapshots")
        stream = read_file_stream(spark, f"{tmp_path}/in", "rss_snapshots", "parquet")
        job.start(stream, tmp_path / "checkpoint").awaitTermination()

    return job, run_batch


def test_rss_entries(spark, data_dir):
    expected = [
        {
            "snapshot_id": item["snapshot_id"],
            "position": item["position"],
            **{
                name: item.get(element) or None
                for name, element in rss.ENTRY_ELEMENTS.items()
            },
            "entry_time": item_time(item),
        }
        for item in read_feed_items(data_dir)
    ]
    assert_same_rows(records(jobs.rss_entries(spark, data_dir)), expected)


def test_rss_ingest(spark, data_dir):
    assert_same_rows(records(jobs.rss_ingest(spark, data_dir)), expected_news(data_dir))


def test_rss_feed_health(spark, data_dir):
    items_by_id = plain.group_by(read_feed_items(data_dir), lambda item: item["id"])
    new_ids = Counter(
        floor_to_hour(items[0]["fetched_at"])
        for item_id, items in items_by_id.items()
        if item_id
    )
    snapshots = read_table_records(data_dir, "rss_snapshots")
    expected = []
    for hour, rows in plain.group_by(
        snapshots, lambda row: floor_to_hour(row["fetched_at"])
    ).items():
        parsed = [plain.rss_items(row["xml"]) for row in rows]
        expected.append(
            {
                "hour_start": hour,
                "snapshots": len(rows),
                "rejected": parsed.count(None),
                "items": sum(len(items or []) for items in parsed),
                "new_ids": new_ids[hour],
            }
        )
    assert_same_rows(records(jobs.rss_feed_health(spark, data_dir)), expected)


def test_rss_story_lifetimes(spark, data_dir):
    expected = [
        {
            "id": item_id,
            "first_seen": items[0]["fetched_at"],
            "last_seen": items[-1]["fetched_at"],
            "snapshots": len({item["snapshot_id"] for item in items}),
            "best_position": min(item["position"] for item in items),
            "titles": len({item.get("title") for item in items} - {"", None}),
            "last_title": items[-1].get("title") or None,
        }
        for item_id, items in plain.group_by(
            read_feed_items(data_dir), lambda item: item["id"]
        ).items()
        if item_id
    ]
    assert_same_rows(records(jobs.rss_story_lifetimes(spark, data_dir)), expected)


def test_story_lifetimes_counts_distinct_non_null_snapshots_and_titles(spark):
    rows = [
        make_snapshot(
            1, "10:00", ("", "no id"), ("a", "old"), ("a", "new"), ("b", "only")
        ),
        make_snapshot(1, "11:00", ("a", "old")),
        make_snapshot(1, "11:00", ("a", "new")),
        make_snapshot(2, "09:00", ("c", "")),
        make_snapshot(2, "09:00", ("c", "")),
        make_snapshot(3, None, ("c", "untimed"), ("d", "untimed")),
        make_snapshot(None, "12:00", ("b", ""), ("e", "unnumbered")),
        make_snapshot(4, "13:00"),
        (5, at("13:00"), None),
    ]
    assert values(audit.story_lifetimes(create_df(spark, rows, "rss_snapshots"))) == [
        ("a", at("10:00"), at("11:00"), 1, 0, 2, "old"),
        ("b", at("10:00"), at("12:00"), 1, 0, 1, None),
        ("c", at("09:00"), at("09:00"), 2, 0, 1, None),
        ("d", None, None, 1, 1, 1, "untimed"),
        ("e", at("12:00"), at("12:00"), 0, 1, 1, "unnumbered"),
    ]


def test_story_lifetimes_shuffles_one_row_per_entry_title_and_entry_snapshot(spark):
    entries = [(link, "flood") for link in "abcde"]
    df = create_df(
        spark, [make_snapshot(n, "12:00", *entries) for n in range(3)], "rss_snapshots"
    )
    assert max(
        get_shuffle_row_counts(audit.story_lifetimes(df.repartition("fetched_at")))
    ) == 5 * (1 + 3)


def test_unified_ingest(spark, data_dir):
    assert_same_rows(
        records(jobs.unified_ingest(spark, data_dir)), expected_posts(data_dir)
    )


def test_sources_to_counts(spark, data_dir):
    classify = plain.make_keyword_labeller(data_dir)
    counts = Counter(
        (
            post["topic"],
            classify(post["title"]),
            floor_to_hour(plain.parse_iso_time(post["timestamp"])),
        )
        for post in expected_posts(data_dir)
    )
    expected = [
        {"topic": topic, "crisis_type": crisis_type, "date": date, "count": count}
        for (topic, crisis_type, date), count in counts.items()
        if crisis_type != "none"
    ]
    assert_same_rows(records(jobs.sources_to_counts(spark, data_dir)), expected)


def test_normalize_sources(spark, data_dir):
    expected = [
        {name: post[name] for name in POST_FIELDS} for post in expected_posts(data_dir)
    ]
    assert_same_rows(records(jobs.normalize_sources(spark, data_dir)), expected)


def test_uri_expires_only_when_unseen_for_longer_than_ttl(spark, tmp_path):
    key_store = RecentKeyStore(spark, tmp_path / "keys", HOUR)
    job = BlueskyIngest(
        FolderTopicStore(spark, tmp_path / "topics"), DETECTOR, key_store
    )
    page_ids = itertools.count()

    def ingest_and_count(uri, *times):
        _, _, feed_name, feed = page(
            0, "verified_news", {"uri": f"at://did/post/{uri}"}
        )
        add_stream_file(
            tmp_path / "in",
            [(next(page_ids), at(t), feed_name, feed) for t in times],
            "bluesky_pages",
        )
        stream = read_file_stream(spark, f"{tmp_path}/in", "bluesky_pages", "parquet")
        job.start(stream, tmp_path / "checkpoint").awaitTermination()
        return job.topics.read().count()

    assert ingest_and_count("a", "09:59", "10:01") == 1
    assert ingest_and_count("a", "11:01", "11:59", "12:59:01") == 2
    assert ingest_and_count("b", "18:00", "18:01") == 3
    assert ingest_and_count("late", "01:00") == 4
    assert values(key_store.last_seen.read()) == [("at://did/post/b", at("18:01"))]


def test_batch_is_reduced_before_caching_and_reads_state_once(bounded_news, tmp_path):
    job, run_batch = bounded_news
    state_table = job.recent.last_seen
    job.handle, state_table.read = Mock(wraps=job.handle), Mock(wraps=state_table.read)
    entries = [(link, "flood") for link in "abcde"]
    run_batch(
        *(make_snapshot(minute, f"12:{minute:02}", *entries) for minute in range(20))
    )
    assert job.handle.call_args.args[0].size == len(entries)
    assert state_table.read.call_count == 1
    assert values(state_table.read()) == [(link, at("12:19")) for link in "abcde"]
    assert (
        len(list(Path(tmp_path, "topics", "google_news_posts").glob("*/part-*"))) == 1
    )


def test_ingest_with_ttl_reports_all_invalid_snapshots_without_corrupting_state(
    bounded_news,
):
    job, run_batch = bounded_news
    # Synthetic invalid snapshots: null or truncated XML, some duplicated or missing ID and time.
    invalid = [(1, at("20:00"), None)] * 2 + [
        (1, at("20:01"), "<rss>"),
        (None, None, None),
    ]
    duplicates = [make_snapshot(2, "12:00", ("a", "first"))] * 2
    run_batch(
        *invalid,
        *duplicates,
        make_snapshot(3, None, ("a", "untimed"), ("b", "untimed")),
    )
    run_batch(make_snapshot(4, "21:00"))
    assert values(job.recent.last_seen.read()) == [("a", at("12:00"))]
    run_batch(
        make_snapshot(5, "09:00", ("a", "late")),
        make_snapshot(None, "12:30", ("b", "unnumbered")),
    )
    assert values(job.recent.last_seen.read()) == [
        ("a", at("12:00")),
        ("b", at("12:30")),
    ]
    assert values(decode_posts(job.topics.read()), "title") == ["first", "unnumbered"]
    assert values(job.rejections.read()) == [
        (None, None, "empty"),
        (1, at("20:00"), "empty"),
        (1, at("20:00"), "empty"),
        (1, at("20:01"), "malformed"),
    ]


def test_bounded_first_seen(spark, data_dir):
    detector = stop_word_detector(spark, data_dir)
    pages = read_table(spark, data_dir, "bluesky_pages")
    eligible_df = bluesky.extract_eligible_items(pages, detector)
    convertible_keys = set(
        values(bluesky.to_posts(eligible_df), *bluesky.ARRIVAL_ORDER)
    )
    occurrences = [
        ("bluesky_posts", key, arrival[0], title, tuple(arrival) in convertible_keys)
        for *arrival, key, title in values(
            eligible_df, *bluesky.ARRIVAL_ORDER, "item_key", "title"
        )
    ] + [
        ("google_news_posts", item["id"], item["fetched_at"], item["title"], True)
        for item in read_feed_items(data_dir)
        if "title" in item and "link" in item
    ]
    last_seen, expected = {}, set()
    for topic, key, time, title, is_post in occurrences:
        if is_post and (
            (topic, key) not in last_seen or time > last_seen[topic, key] + 6 * HOUR
        ):
            expected.add((topic, key, time, title))
        last_seen[topic, key] = time
    published = jobs.bounded_first_seen(spark, data_dir)
    assert values(published, "topic", "item_key", "fetched_at", "title") == sorted(
        expected
    )


def test_accepts_well_formed_xml_and_rejects_malformed_xml(spark):
    def make_document(item_xml, prolog="", attributes=""):
        return (
            f"{prolog}<rss{attributes}><channel><item>{item_xml}</item></channel></rss>"
        )

    # Synthetic documents, some deliberately malformed.
    entities = (
        '<!DOCTYPE rss [<!ENTITY co "A &amp; B"><!ENTITY file SYSTEM "file:///none">]>'
    )
    documents = [
        make_document(f"<title>{chr(0xFFFE)}</title>"),
        make_document("<title>a</title><dc:creator>b</dc:creator>"),
        make_document(
            "<title>a</title><dc:creator>b</dc:creator>",
            attributes=" xmlns:dc='urn:dc'",
        ),
        make_document("<title>a</title><b c='1' d:e='2'/>"),
        make_document("<title xml:lang='en'>Breaking: a b:c=d</title><b c=' d:e=f'/>"),
        make_document("<!-- a -- b --><title>a</title>"),
        make_document("<!-- a ---><title>a</title>"),
        make_document(
            "<!----><!-- <a:b> --><title><![CDATA[<!-- -- --><a:b>]]></title>"
        ),
        make_document("<title>&co;&lt;<![CDATA[&co;]]></title>", entities),
        make_document("<title>&file;</title>", entities),
        make_document("<title>&other;</title>", entities),
    ]
    df = create_df(
        spark,
        [(n, at("12:00"), xml) for n, xml in enumerate(documents)],
        "rss_snapshots",
    )
    parsed = enumerate(map(plain.rss_items, documents))
    expected = [
        (snapshot_id, items[0]["title"]) for snapshot_id, items in parsed if items
    ]
    assert values(rss.extract_rss_entries(df), "snapshot_id", "title") == expected
    assert [snapshot_id for snapshot_id, _ in expected] == [2, 4, 7, 8]


def test_decode_rejects_json_injection_into_parsing_wrapper(spark):
    # Synthetic payloads; only the last is a single valid JSON object.
    payloads = [
        b'{"id":"x"}],"items":[{},{"id":"y"}',
        b'{},{"id":"y"}]}',
        b"{},{}",
        b'{"id":"z"}',
    ]
    rows = [
        ("t", 0, offset, at("12:00"), value) for offset, value in enumerate(payloads)
    ]
    decoded = decode_posts(create_df(spark, rows, "topic_messages"))
    assert values(decoded, "status", "id") == [("malformed", None)] * 3 + [("ok", "z")]


@pytest.mark.parametrize(
    ("first_copy", "published"),
    [
        ({"context": "t-pets"}, [("c2", "Bluesky: Verified News")]),
        ({"context": "t-news", "text": "le flood"}, [("c2", "Bluesky: Verified News")]),
        ({"context": '{"type": "t-news"}'}, [("c1", "Bluesky: Whats Hot")]),
        ({"context": "t-news", "time": "yesterday"}, []),
    ],
)
def test_deduplication_considers_only_items_that_pass_filters(
    spark, first_copy, published
):
    pages = [page(2, "verified_news", {}), page(1, "whats_hot", first_copy)]
    posts = bluesky.bluesky_posts(create_df(spark, pages, "bluesky_pages"), DETECTOR)
    assert values(posts, "id", "source") == published


def test_language_is_detected_from_prefix_but_full_text_is_published(spark):
    english = "the " * 25 + "le " * 200
    french = "le  " * 25 + "the " * 200
    pages = [page(1, "verified_news", {"text": french}, {"text": english})]
    posts = bluesky.bluesky_posts(create_df(spark, pages, "bluesky_pages"), DETECTOR)
    assert values(posts, "title") == [english]


def test_language_detection_error_drops_only_affected_item(spark):
    detector = BatchedModel(
        lambda: lambda texts: [{"fine": "en"}[texts[0]]], batch_size=1
    )
    pages = [
        page(1, "verified_news", {"text": "breaks", "uri": "a/b/c"}, {"text": "fine"})
    ]
    posts = bluesky.bluesky_posts(create_df(spark, pages, "bluesky_pages"), detector)
    assert values(posts, "title") == ["fine"]


def test_reports_rejected_documents_and_publishes_valid_ones(spark, tmp_path):
    valid_xml = "<rss><channel><item><title/><link>l</link></item></channel></rss>"
    # Synthetic failures: a truncated download, an HTML error page and a null document.
    documents = [valid_xml[:-8], "<html><body>busy</body></html>", None, valid_xml]
    add_stream_file(
        tmp_path / "in",
        [(n, at("12:00"), xml) for n, xml in enumerate(documents)],
        "rss_snapshots",
    )
    job = RssIngest(
        spark, FolderTopicStore(spark, tmp_path / "topics"), tmp_path / "rejected"
    )
    stream = read_file_stream(spark, str(tmp_path / "in"), "rss_snapshots", "parquet")
    job.start(stream, tmp_path / "checkpoint").awaitTermination()

    reasons = values(job.rejections.read(), "snapshot_id", "rejected")
    assert reasons == [(0, "malformed"), (1, "not_rss"), (2, "empty")]
    (output_file,) = Path(tmp_path, "topics", "google_news_posts").glob("*/part-*")
    expected_values = ["l", "", None, None, "l", "Google News RSS"]
    assert list(json.loads(output_file.read_bytes()).items()) == list(
        zip(POST_FIELDS, expected_values)
    )


def test_failed_source_does_not_stop_others_and_can_resume(spark, tmp_path):
    submission = {
        "id": "r",
        "subreddit": "news",
        "permalink": "/",
        "fetched_at": at("12:00"),
    }
    add_stream_file(tmp_path / "reddit_submissions", [submission], "reddit_submissions")
    add_stream_file(
        tmp_path / "bluesky_pages", [page(1, "verified_news", {})], "bluesky_pages"
    )
    topics = FolderTopicStore(spark, tmp_path / "topics")
    streams = {
        name: read_file_stream(spark, f"{tmp_path}/{name}", name, "parquet")
        for name in SOURCES[:2]
    }

    def run_ingests(detector):
        paths = f"{tmp_path}/checkpoint", f"{tmp_path}/rejected"
        start_ingests(streams, topics, *paths, detector).awaitTermination()

    with pytest.raises(ExceptionGroup, match="Failed: bluesky_pages"):
        run_ingests(BatchedModel(lambda: 1 / 0))
    assert values(decode_posts(topics.read()), "id") == ["r"]
    run_ingests(DETECTOR)
    assert values(decode_posts(topics.read()), "id") == ["c1", "r"]
