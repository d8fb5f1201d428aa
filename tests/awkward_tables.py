"""Small edge-case input tables with ties, boundary values, skewed keys and malformed records.

All content, including the deliberately corrupted messages and documents, is synthetic test data.
"""

import json
import math
import random
from datetime import timedelta

import numpy as np

from tests.support import at, padded_vector
from tocsin.schemas import VECTOR_DIM

HOT_TITLE = "Flood in the valley"
TITLES = [
    *[HOT_TITLE] * 8,
    "\t FLOOD in the valley\u00a0",
    "Flood  in the valley",
    'War and the riot of "Ørn" 🔥',
    "A storm warning for the software",
    "Hoax about the flood",
    "Blockade, then war",
    "Die Flut und der war in dem Tal",
    "la riot de la ville",
    "ri\not\r\nin the <b>square</b> & more",
    "ЗЕМЛЯ 大雨 flood_2024",
    "back\\slash \u2028 \x00 in the text",
    "der die das " * 9 + "the the the riot " * 40,
    "…",
    "\x1f\u3000\u0085",
    "\n",
    "",
    None,
]
LABELS = (
    ["war"] * 6
    + ["none"] * 4
    + ["crime", "pandemic", "War", "crime ", "None", "", None]
)
AUTHORS = ["wire"] * 5 + ["ann", "Ann", "bo", "cy", "None", "", None]
SOURCES = (
    ["r/news"] * 3
    + ["Google News RSS"] * 3
    + ["Bluesky: Whats Hot", "R/news", "", None]
)
URLS = ["https://example.com/1", "https://example.com/2", "", None]
BOUNDARY_TIMES = [
    "2024-01-20T12:30:45Z",
    "2024-01-20T12:30:45.000001+00:00",
    "2024-01-20T12:30:45.0000009",
    "2024-01-20T12:30:00",
    "2024-01-20T12:30:00.5Z",
    "2024-01-20T18:00:45+05:30",
    "2024-01-20T01:30:45-05:00",
    "2024-01-20T06:30:44.999999Z",
    "2024-01-20T00:30:00Z",
    "2024-01-20T00:29:59.999999Z",
    "2024-01-19T12:30:45Z",
    "2024-01-19T12:30:44.9Z",
    "2024-01-19T06:30:45Z",
    "2023-12-31T23:59:59-00:30",
]
BAD_TIMES = [
    "2024-02-30T10:00:00Z",
    "2024-01-20T24:00:00",
    "2024-01-20T10:00:60",
    "2024-01-20 10:00:00",
    "2024-01-20T10:00:00Z\n",
    "2024-01-20T10:00",
    "2024-01-20",
    "12:30:00",
    "",
    None,
]
BAD_MESSAGES = [
    None,
    b"",
    b" ",
    b"null",
    b"42",
    b'[{"id": "1"}]',
    b'{"id": "1", "title": "cut',
    b'{"id": "1"} and more',
    b'{"id": "1"}{"id": "2"}',
    b'{"id": "1"},{"id": "2"}',
    b'{"id": "1", "title": "no closing quote\n, "url": "u"}',
    b"{'id': '1'}",
    b'{"id": "\xff"}',
    b"{}",
    b' {"source": null, "Title": "war"}\n',
    b'{"id": 7, "meta": {"source": "relay"}, "title": "riot"}',
]
BAD_VECTORS = [
    [],
    [1.0] * 5,
    [1.0] * (VECTOR_DIM + 1),
    padded_vector(),
    padded_vector(math.nan),
    padded_vector(1, math.inf),
    padded_vector(1, -math.inf),
    [None, *padded_vector(1)[:-1]],
]
FEED_DATES = [
    "Sat, 20 Jan 2024 07:00:00 -0500",
    "Mon, 20 Jan 2024 07:00:00 GMT",
    "5 Jan 2024 23:59:59 +0530",
    " 20 Jan 2024 07:00:00\n",
    "2024-01-20T07:00:00.25+01:00",
    "30 Feb 2024 07:00:00 GMT",
    "20 Jan 2024 07:00:00 EST",
    "20 Jan 24 07:00:00 GMT",
    "soon",
    "",
]
BAD_DOCUMENTS = [
    None,
    "",
    "Too many requests",
    "<html><channel><item><title>t</title><link>l</link></item></channel></html>",
    "<rss/>",
    "<rss></rss>",
    "<rss><channel/></rss>",
    "<rss><channel> </channel></rss>",
    "<rss><channel><item><title>t</title><link>l</link></item><item><title>cut",
    "<rss><channel><item><title>t</title><link>l</link></item><item>a & b</item></channel></rss>",
    "<rss><channel><item><title>t</title><link>l</link></item></channel></rss> and more",
    "<rss><channel><item><title>t</title><link>twice</link></item></channel></rss>" * 2,
    "<rss><channel><item><title><![CDATA[</rss>]]></title></item></channel></rss><!-- </rss> -->",
    "<rss><channel><item><title>&nbsp;</title><link>l</link></item></channel></rss>",
]


def build(seed=0):
    rng = random.Random(seed)
    vectors = _random_vectors(np.random.default_rng(seed))
    points = [_random_point(rng, vectors, f"p{rng.random():.6f}") for _ in range(150)]
    points += [{**points[0], "point_id": point_id} for point_id in ("", "é", "￮", "🔥")]
    point_ids = [None, "new-1", "new-2", *(point["point_id"] for point in points[:8])]
    return {
        "reddit_submissions": [_random_submission(rng) for _ in range(40)] * 2,
        "bluesky_pages": [_random_page(rng, fetch_id) for fetch_id in range(30)],
        "rss_snapshots": _random_snapshots(rng),
        "topic_messages": _random_messages(rng),
        "classifier_calls": [_random_call(rng, call_id) for call_id in range(120)],
        "stored_posts": _random_stored_posts(rng),
        "post_vectors": points,
        "point_upserts": [
            {
                "upsert_id": i,
                "sent_at": _random_datetime(rng),
                **_random_point(rng, [*vectors, None], point_id),
            }
            for i, point_id in enumerate(rng.choices(point_ids, k=80))
        ],
        "search_requests": [
            {
                "query_id": query_id,
                "query_text": rng.choice(TITLES),
                "query_vector": vector,
            }
            for query_id, vector in enumerate([None, *vectors[::4], *BAD_VECTORS])
        ],
        "crisis_terms": [
            ("flood", "natural_disaster"),
            ("war", "war"),
            ("riot", "civil_unrest"),
            ("земля", "natural_disaster"),
            ("hoax", "rumour"),
            ("blockade", "War"),
        ],
        "stop_words": [
            (word, lang)
            for lang, words in {
                "en": "the in a and",
                "de": "der die in und",
                "fr": "la de a",
            }.items()
            for word in words.split()
        ],
        "documents": [
            {
                "doc_id": doc_id,
                "text": rng.choice(TITLES),
                "lang": rng.choice(["en", "de", None]),
            }
            for doc_id in range(60)
        ],
    }


def _random_datetime(rng):
    return at("00:00") + rng.randrange(40) * timedelta(minutes=20)


def _random_timestamp_string(rng):
    base_time = at("2024-01-19 00:00") + rng.randrange(90) * timedelta(minutes=30)
    jittered = base_time + timedelta(microseconds=rng.choice([0, 0, 0, 1, 20_000_000]))
    return rng.choice(
        [jittered.isoformat()] * 5 + [*map(rng.choice, (BOUNDARY_TIMES, BAD_TIMES))]
    )


def _random_post(rng):
    return {
        "id": rng.choice(
            [None, "", "hot", "hot", *(str(rng.randrange(90)) for _ in range(9))]
        ),
        "title": rng.choice(
            [*TITLES, *(f"Riot number {rng.randrange(60)}" for _ in range(9))]
        ),
        "timestamp": _random_timestamp_string(rng),
        "author": rng.choice(AUTHORS),
        "url": rng.choice(URLS),
        "source": rng.choice(SOURCES),
    }


def _random_stored_posts(rng):
    posts = [_random_post(rng) for _ in range(500)]
    posts += rng.choices(posts, k=60) + [{}] * 3
    rows = [
        {
            **post,
            "processing_time": _random_datetime(rng),
            "crisis_type": rng.choice(LABELS),
        }
        for post in posts
    ]
    for row in rows:
        row["processing_time"] -= rng.choice([0, 0, 2]) * timedelta(days=1)
        if row["processing_time"].hour in (0, 5, 13):
            row["crisis_type"] = "none"
    record_ids = rng.sample(range(-500, 500), len(rows))
    return [{**row, "record_id": record_id} for row, record_id in zip(rows, record_ids)]


def _random_messages(rng):
    payloads = [
        json.dumps(_random_post(rng), ensure_ascii=i % 2).encode() for i in range(200)
    ]
    offsets = rng.sample(
        [*range(262_000, 262_250), 0, 10**6, 10**12], 200 + len(BAD_MESSAGES)
    )
    return [
        {
            "topic": rng.choice(["reddit_posts"] * 6 + ["google_news_posts", "stray"]),
            "partition_no": rng.choice([0, 0, 0, 1]),
            "msg_offset": offset,
            "arrived_at": _random_datetime(rng),
            "value": value,
        }
        for offset, value in zip(offsets, payloads + BAD_MESSAGES)
    ]


def _random_submission(rng):
    epochs = [
        1705752000,
        1705752000.5,
        1705752000.0000006,
        1705752000.9999996,
        -0.25,
        -62135596800,
    ]
    invalid_epochs = [None, math.nan, math.inf, -1e300, 253402300800, -62135596801]
    return {
        "id": str(rng.randrange(20)),
        "title": rng.choice(TITLES),
        "created_utc": rng.choice(
            [*epochs, *epochs, 253402300799, 1710048600, *invalid_epochs]
        ),
        "author": rng.choice(AUTHORS),
        "permalink": "/r/news/comments/1/",
        "subreddit": rng.choice(
            ["news", "NEWS", "economics", "InternationalNews", "newsy", "law "]
        ),
        "fetched_at": _random_datetime(rng),
    }


def _random_page(rng, fetch_id):
    def make_item():
        uri = f"at://did:{rng.randrange(40)}/post/key"
        post = {
            "uri": rng.choice(
                [uri] * 6 + [f"{uri}/more", "at://did/short", "a/b/", None]
            ),
            "cid": rng.choice([str(rng.random()), None]),
            "indexed_at": _random_timestamp_string(rng),
            "author": rng.choice([{"handle": rng.choice(AUTHORS)}, None]),
            "record": rng.choice([{"text": rng.choice(TITLES)}] * 9 + [None]),
        }
        contexts = [
            "t-news",
            '{"type": "t-news"}',
            "T-News",
            '{"type": ""}',
            '{"type": 1}',
            None,
        ]
        complete_item = {"feed_context": rng.choice(contexts), "post": post}
        return rng.choice([complete_item] * 15 + [{"feed_context": "t-news"}, None])

    return {
        "fetch_id": fetch_id,
        "fetched_at": _random_datetime(rng) - rng.randrange(2) * timedelta(days=1),
        "feed_name": rng.choice(["whats_hot", "verified_news", "local_TV"]),
        "feed": rng.choice([[make_item() for _ in range(12)]] * 8 + [[], None]),
    }


def _random_snapshots(rng):
    def make_element(tag, texts, attributes=""):
        element = f"<{tag}{attributes}>{rng.choice(texts)}</{tag}>"
        return rng.choice([element] * 6 + [f"<{tag}{attributes}/>", ""])

    def make_item():
        titles = [
            "Riot &amp;amp; war",
            " <![CDATA[a &amp; <b>]]>\u00a0",
            "a <![CDATA[b]]> c",
            "007",
        ]
        titles += [
            "&#8220;Flood&#x1F525; &lt; &gt;",
            "one<!-- note --> two",
            "\n",
            "null",
        ]
        elements = [
            make_element("title", titles),
            make_element("link", [f"https://example.com/?a={rng.randrange(5)}&amp;b"]),
            make_element("guid", [f" g{rng.randrange(25)}"], ' isPermaLink="false"'),
            make_element("pubDate", FEED_DATES),
            make_element("updated", BOUNDARY_TIMES),
            make_element("description", ["<p>nested <title>markup</title></p>"]),
            make_element(
                "media:title", ["not the title"], ' xmlns:media="urn:example"'
            ),
            make_element("author", ["ann", " "]),
            make_element("source", ["Daily Example"], ' url="https://example.com"'),
        ]
        rng.shuffle(elements)
        return rng.choice(
            [f"<item>{''.join(elements)}</item>"] * 12 + ["<item/>", "<item> </item>"]
        )

    def make_document():
        prolog = rng.choice(
            ["", '<?xml version="1.0" encoding="UTF-8"?>\n<!-- page -->']
        )
        items = "\n".join(make_item() for _ in range(rng.randrange(1, 8)))
        return f'{prolog}<rss version="2.0"><channel><title>Page</title>{items}</channel></rss>\n'

    documents = [make_document() for _ in range(30)] + BAD_DOCUMENTS
    return [(i, _random_datetime(rng), xml) for i, xml in enumerate(documents)]


def _random_call(rng, call_id):
    responses = [
        "war",
        "storm WARNING",
        "natural disaster",
        "nonetheless a crime",
        "Crimes of war",
    ]
    num_inputs = rng.randrange(4)
    outputs = rng.choices(
        [*responses, "", None], k=rng.choice([num_inputs] * 4 + [0, num_inputs + 1])
    )
    return {
        "call_id": call_id,
        "batch_id": rng.choice([0, rng.randrange(25), rng.randrange(25)]),
        "called_at": _random_datetime(rng),
        "http_status": rng.choice([200, 200, 200, 500, 502, 503, 504, None, None]),
        "inputs": rng.choices(TITLES, k=num_inputs),
        "outputs": rng.choice([outputs] * 5 + [None]),
    }


def _random_vectors(rng):
    centroids = rng.normal(size=(6, VECTOR_DIM))
    clustered = [
        centroid + rng.normal(size=VECTOR_DIM) * 0.45
        for centroid in centroids
        for _ in range(6)
    ]
    valid_vectors = [
        vector.tolist()
        for vector in [
            *clustered,
            *[clustered[0]] * 15,
            clustered[1] * 4,
            -clustered[2],
        ]
    ]
    return valid_vectors + BAD_VECTORS


def _random_point(rng, vectors, point_id):
    label = rng.choice(LABELS)
    return {
        **_random_post(rng),
        "point_id": point_id,
        "vector": rng.choice(vectors),
        "crisis_type": label,
    }
