"""Tests for main text extraction from HTML pages. All pages are synthetic."""

import html
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    sorted_rows,
    replace_random_words,
    random_text,
)
from tests.support import create_df, read_table_records
from tocsin.llm import host_repeats, jobs, main_text

MARKUP_CASES = {
    "<p>a &amp; b&nbsp;&#233;\n <b>c</b>d<br>e</p><p> </p>": "a & b é cd\ne",
    "<title>t</title><style>p{}</style><script>'</p>'</script><!-- <p>c --><p>x &lt;y&gt;": "x <y>",
    "<header>h</header><nav>n</nav><p>x</p><aside>a</aside><form>f</form><footer>f</footer>": "x",
    "<p>teaser<article><header><h1>Title</h1></header><p>x</article><p>more": "Title\nx",
    "<article><p>x<div class=ad-slot>buy</div><p>y <span class=ad>buy</span>z</article>": "x\ny z",
    "<article>x<section id=comments><article>first!</article></section></article>": "x",
    "<div class=cookieNotice>ok?</div><p hidden>h<p style='display: none'>h<p class=ad>a<p>x": "x",
    "<form><nav>n</nav><main><p>x</p><aside>a</aside></main></form>": "x",
    "<body class=sidebar><div class='has-sidebar'><p>x</div>": "x",
    "<div><a>Home</a> | <a>News</a></div><p>see <a>this</a><p>***": "see this\n***",
    "<h1>T</h1><div>other</div><div class=post-content><ul><li>one<li>two</ul>": "T\none\ntwo",
    "</div></p>x < y <![bogus]><b": "x < y",
    "<div>" * 20_000 + "deep": "deep",
    "<div><h1>T</h1><p>text</p><div>more</div></div><div><p>first!<p>next</div>": (
        "T\ntext\nmore\nfirst!\nnext"
    ),
    "<div><div><h1>T</h1>by me</div><div>the article is much longer</div></div>aside": (
        "T\nby me\nthe article is much longer\naside"
    ),
    "<article>see</article><article><div><h1>T</h1>lead</div>x<article>c</article>": "T\nlead\nx",
    "<div class=content-sidebar-wrap><h1>T</h1>x<div class=sidebar>y</div></div>": "T\nx",
    "<main><form>f</form></main><footer><div class=content>f</div></footer>": "",
    "<article class=comments-open><h2 id=social-life>S</h2>x</article>y": "S\nx",
    "<h1 class=post-title>T</h1><div class=text>unmarked</div>See <a>more here</a>": "T\nunmarked",
    "<div><h1>T</h1><p>the real article</div><article>other</article>": "T\nthe real article",
    "<h1>T</h1><p>Comments<h3>2 Comments</h3><p>first!<p>next": "T\nComments",
    f"&#{'0' * 5_000}65;&#{'9' * 5_000};": "A\N{REPLACEMENT CHARACTER}",
    "plain text": "plain text",
    "<nav>only a menu</nav>": "",
    "": "",
}


def extract(spark, rows):
    pages_df = create_df(spark, rows, "page_id bigint, url string, html string")
    pages_df = pages_df.selectExpr(
        "*", *(f"0 AS `{name}`" for name in [*CONFLICTING_COLUMNS, "text"])
    )
    return sorted_rows(main_text.extract_main_text(pages_df))


def check_site(spark, pages, expected, url="https://example.org/{}"):
    rows = [(page_id, url.format(page_id), page) for page_id, page in enumerate(pages)]
    assert extract(spark, rows) == sorted_rows(
        (*row[:2], text) for row, text in zip(rows, expected)
    )


def templated(article, number):
    menu = random_text("menu", 12)
    notice = random_text("notice", 40)
    return f"<div>{menu}</div><div>Short</div><div>{article}</div><div>{notice} {number}</div>"


def test_extracts_text_from_single_page_markup(spark):
    check_site(
        spark, MARKUP_CASES, MARKUP_CASES.values(), url="https://host{}.example.org"
    )


def test_keeps_all_sections_of_an_article(spark):
    intro = random_text("opening", 60)
    body = random_text("rest", 90)
    first = f"<h1>T</h1><p>{intro}</p>"
    second = f"<h2>S</h2><p>{body}</p>"
    sections = f"<section>{first}</section><section>{second}</section>"
    pages = [
        f"<main>{sections}</main>outside",
        f"<div role=main>{sections}</div>outside",
        f"<div class=post-content>{sections}</div>outside",
        f"<main>{first}<article>{second}</article></main>outside",
        f"<article>{first}</article><div itemprop=articleBody>{second}</div>outside",
        sections,
    ]
    full_text = f"T\n{intro}\nS\n{body}"
    check_site(spark, pages, [full_text] * len(pages), url="https://host{}.example.org")


def test_removes_repeated_boilerplate_without_semantic_markup(spark):
    articles = [random_text(seed, 30) for seed in range(3)]
    check_site(spark, map(templated, articles, range(3)), articles)


@pytest.mark.parametrize("url", ["https://host{}.example.org", "no url {}"])
def test_repeats_across_hosts_are_not_boilerplate(spark, url):
    texts = [
        f"{random_text('shared', 20)}\n{random_text(seed, 30)}" for seed in range(3)
    ]
    check_site(spark, [text.replace("\n", "<p>") for text in texts], texts, url)


def test_removes_article_blocks_only_if_repeated_on_nearly_all_pages(spark):
    quote = random_text("quote", 20)
    promo = random_text("plug", 10)
    articles = [
        f"{random_text(n, 60)}\n{quote}" if n < 7 else random_text(n, 60)
        for n in range(10)
    ]
    pages = [
        f"<article><p>{text}<p>{promo}</article>".replace("\n", "<p>")
        for text in articles
    ]
    check_site(spark, pages, articles)


def test_preserves_text_of_duplicate_and_near_duplicate_pages(spark):
    check_site(spark, [f"<p>{random_text(0, 30)}"] * 6, [random_text(0, 30)] * 6)
    versions = [
        f"{random_text(0, 90)}\n{replace_random_words(random_text(1, 9), seed, 3)}"
        for seed in range(8)
    ]
    check_site(
        spark, [f"<article>{text}".replace("\n", "<p>") for text in versions], versions
    )


def test_sharding_a_large_host_removes_the_same_boilerplate(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(host_repeats, "SHARD_BYTES", 1_000)
    articles = [random_text(seed, 30) for seed in range(400)]
    check_site(spark, map(templated, articles, range(400)), articles)


def test_aggregates_repeat_counts_across_host_shards(
    spark, monkeypatch, losing_executors
):
    monkeypatch.setattr(host_repeats, "SHARD_BYTES", 1_000)
    dominant, frequent, at_threshold, below_threshold = (
        random_text(f"on {n} pages", 10) for n in (240, 239, 5, 4)
    )
    texts = [
        random_text(n, 30) + f"\n{below_threshold}" * (n % 100 == 1) for n in range(400)
    ]
    pages = [
        f"{dominant}\n" * (n >= 160)
        + text
        + f"\n{frequent}" * (n < 239)
        + f"\n{at_threshold}" * (n % 80 == 0)
        for n, text in enumerate(texts)
    ]
    check_site(spark, [page.replace("\n", "<p>") for page in pages], texts)


def test_removes_boilerplate_for_each_layout_of_a_host(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(host_repeats, "SHARD_BYTES", 1_000)
    articles = [random_text(seed, 30) for seed in range(30)]
    pages = [
        f"<div>{random_text(f'menu {n % 3}', 50)}</div><p>{text}"
        for n, text in enumerate(articles)
    ]
    title = random_text("title", 8)
    story = random_text("story", 90)
    versions = [f"{title}\n{story}\n{random_text(-n - 0.5, 9)}" for n in range(6)]
    pages += ["<h1>{}</h1><p>{}<p>{}".format(*text.split("\n")) for text in versions]
    untitled = [f"{story} {n}" for n in range(6)]
    check_site(spark, pages + untitled, articles + versions + untitled)


@pytest.mark.parametrize("shard_bytes", [host_repeats.SHARD_BYTES, 1])
def test_repeat_counts_match_brute_force(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(host_repeats, "SHARD_BYTES", shard_bytes)
    rng = random.Random(0)
    pages_per_host = {-1: 1, 0: 2, 1: 7, 2: 600}
    pages = [
        (host, rng.choices([0, 1, 65_535], k=rng.randint(0, 30)))
        for host, num_pages in pages_per_host.items()
        for _ in range(num_pages)
    ]
    counts = Counter(
        (host, trigram)
        for host, tokens in pages
        for trigram in set(zip(tokens, tokens[1:], tokens[2:]))
    )
    frequencies = [
        (host, count, count / pages_per_host[host])
        for (host, _), count in counts.items()
    ]
    rows = [
        (host, page_index, 1, np.array(tokens, host_repeats.TOKEN_DTYPE).tobytes())
        for page_index, (host, tokens) in enumerate(pages)
    ]
    tokens_df = create_df(
        spark, rows, "host bigint, lot bigint, size int, tokens binary"
    )
    actual_repeats = sorted_rows(
        host_repeats.find_repeats(tokens_df, 3, 0.35).drop("repeat")
    )
    assert actual_repeats == sorted_rows(
        row for row in frequencies if row[1] > 1 and row[2] >= 0.35
    )
    assert 0 < sum(host == 2 for host, *_ in actual_repeats) < 3**3
    actual_counts = sorted_rows(
        host_repeats.count_repeats(tokens_df, 3, 3).drop("repeat")
    )
    assert actual_counts == sorted_rows(row[:2] for row in frequencies if row[1] >= 3)


def test_extracts_text_from_edge_case_rows(spark, odd_rows):
    rows = [(n, None, text and f"<p>{html.escape(text)}") for n, text in odd_rows]
    expected = [(n, None, " ".join((text or "").split())) for n, text in odd_rows]
    assert extract(spark, rows) == sorted_rows(expected)


def test_job_returns_text_blocks_of_each_article(spark, sample_dir):
    expected = []
    for page in read_table_records(sample_dir, "pages"):
        article = "".join(re.findall("(?s)<article>(.*)</article>", page["html"] or ""))
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted_rows(jobs.page_texts(spark, sample_dir)) == sorted_rows(expected)
