"""Pure-Python, row-by-row reference implementations used to verify the Spark jobs."""

import json
import re
from collections import defaultdict
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from xml.etree import ElementTree

from tests.support import read_table_records
from tocsin.functions.posts import TOPICS
from tocsin.schemas import MESSAGE_KEY_FIELDS, POST_FIELDS
from tocsin.taxonomy import LABELS

ISO_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?"
RFC_PATTERN = r"(\w{3}, )?\d\d? \w{3} \d{4} \d\d:\d\d:\d\d( GMT| [+-]\d{4})?"


def title_key(title):
    return (title or "").strip().lower()


def words(text):
    return [word.lower() for word in re.findall(r"[^\W_]+", text or "")]


def is_crisis(label):
    return label not in (None, "", "none")


def parse_iso_time(text):
    return _parse_time(text, ISO_PATTERN, datetime.fromisoformat)


def parse_feed_time(text):
    return _parse_time(text, RFC_PATTERN, parsedate_to_datetime) or parse_iso_time(text)


def format_utc_iso(timestamp):
    return timestamp and timestamp.replace(tzinfo=UTC).isoformat()


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def make_keyword_labeller(data_dir):
    terms = {
        row["term"]: row["crisis_type"]
        for row in read_table_records(data_dir, "crisis_terms")
    }

    def label_title(title):
        crisis_type = next(
            (terms[word] for word in words(title) if word in terms), None
        )
        return crisis_type if crisis_type in LABELS else "none"

    return label_title


def labelled_messages(data_dir):
    label_title = make_keyword_labeller(data_dir)
    posts = []
    for message in read_table_records(data_dir, "topic_messages"):
        try:
            payload = {**json.loads(message["value"].decode())}
        except (AttributeError, TypeError, ValueError):
            payload = {}
        post = {name: message[name] for name in MESSAGE_KEY_FIELDS}
        post |= {
            name: None if payload.get(name) is None else str(payload[name])
            for name in POST_FIELDS
        }
        post |= {
            "event_time": parse_iso_time(post["timestamp"]),
            "crisis_type": label_title(post["title"]),
        }
        posts.append(post)
    return [post for post in posts if post["topic"] in TOPICS]


def rss_items(xml):
    """Parse RSS items into dicts of stripped element text, or return None if the feed is invalid."""
    try:
        root = ElementTree.fromstring(xml or "")
    except ElementTree.ParseError:
        return None
    if root.tag != "rss" or root.find("channel") is None:
        return None
    items = root.findall("channel/item")
    return [{child.tag: (child.text or "").strip() for child in item} for item in items]


def components(nodes, edges):
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack.extend(neighbours[node])
    return component_ids


def _parse_time(text, pattern, parser):
    try:
        parsed = parser(text) if re.fullmatch(pattern, text or "") else None
    except ValueError:
        return None
    return (
        parsed.astimezone(UTC).replace(tzinfo=None)
        if parsed and parsed.tzinfo
        else parsed
    )
