"""Main text extraction from web pages, using a suffix array over each host's pages.

Long substrings shared by many distinct pages of a host are treated as the site template (see
``host_repeats``). Blocks covered by these repeats are removed and the unique text is kept.

Repeats cannot detect ads or comments that differ on every page, or any boilerplate on a
single-page host, so blocks that the markup places outside the article are removed as well.

Pages are parsed once, in their input partitions. Only their tokens (two bytes each) are shuffled
to build the suffix arrays.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import partial
from itertools import compress, pairwise, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.batches import Batches, batch_udf, map_batches
from tocsin.llm.arrays import to_binary_array, lengths_to_offsets
from tocsin.llm.host_repeats import (
    TOKEN_DTYPE,
    count_repeats,
    find_repeats,
    repeats_by_page,
    substring_hashes,
    join_host_repeats,
)
from tocsin.llm.html_blocks import Block, Region, extract_text_blocks
from tocsin.llm.shingles import word_hashes
from tocsin.operators.joins import broadcast_if_small, lookup
from tocsin.session import materialize, materialize_with_count

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]{1,255})"
_ROW_BYTES = 64

_PARSED_SCHEMA = """page_id bigint, url string, host bigint, lot bigint, size int, eligible array<int>,
    blocks array<struct<tag: string, region: int, article: int, is_furniture: boolean,
                        wrappers: int, text: string, link_share: float>>"""
_BLOCK_TYPES = "string", "int32", "int32", "bool", "int32", "string", "float32"

# A region with less than this share of the page's text is a teaser, unless the headline confirms it.
_MIN_ARTICLE_SHARE = 0.3

# Blocks with a higher link density are treated as navigation.
_MAX_LINK_DENSITY = 0.5
_MAX_ARTICLE_LINK_DENSITY = 0.9

# Subheadings that mark the end of the article and the start of the comments section.
_COMMENTS_HEADING = re.compile(
    r"(?i)(?:\d+ |readers?'? )?(?:comments?|replies|kommentare|commentaires|comentarios)"
    r"(?: \(\d+\))?:?|\d+ responses|leave a (?:comment|reply)"
)


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for classifying a block as part of a site template.

    Repeats of ``tokens`` tokens (words and block starts) must cover at least ``coverage`` of the
    block. Each repeat must occur on at least ``pages`` distinct pages regardless of host size, or
    on at least two pages and ``share`` of the host's pages. Inside a declared article, where
    quotations and stock phrases also repeat, ``article_pages`` and ``article_share`` apply instead.
    """

    tokens: int = 6
    coverage: float = 0.8
    share: float = 0.6
    article_pages: int = 5
    article_share: float = 0.9
    pages: int = 5

    def __post_init__(self):
        if not 0 < self.share <= self.article_share <= 1:
            raise ValueError(
                f"The shares must be above 0, at most 1 and in order, not {self}"
            )
        if self.pages < 2:
            raise ValueError(f"A repeat is on two pages or more, not {self.pages}")


def extract_main_text(
    pages: DataFrame, evidence: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return ``(page_id, url, text)`` for each ``(page_id, url, html)`` row, ignoring other columns.

    ``text`` contains the article's blocks in page order, one per line, and is empty if there is no
    article or the HTML is null. IDs may be null or duplicated. Duplicate articles count as one
    page, so they are not mistaken for a template. A page whose URL has no host is not compared
    with other pages.
    """
    html = F.make_valid_utf8(F.coalesce("html", F.lit(""))).alias("html")
    hostname = F.lower(F.regexp_extract("url", _HOST_PATTERN, 1))
    host = F.when(hostname != "", F.xxhash64(hostname)).alias("host")
    df = pages.select(F.col("page_id").cast("bigint"), "url", host, html)
    df = df.withColumns({"lot": F.xxhash64("html"), "size": F.octet_length("html")})

    article_hash = F.xxhash64(
        "host", F.transform("eligible", lambda idx: F.get("blocks", idx).text)
    )
    id_columns = {"article": article_hash, "row": F.monotonically_increasing_id()}
    parsed = materialize(
        map_batches(df, _parse_pages, _PARSED_SCHEMA).withColumns(id_columns),
        "parsed-pages",
    )

    deduplicated = _deduplicate_pages(parsed)
    repeats = find_repeats(deduplicated, evidence.tokens, evidence.share)
    is_article_repeat = (repeats.pages >= evidence.article_pages) & (
        repeats.share >= evidence.article_share
    )
    templates = repeats.groupBy("host").agg(
        F.collect_list("repeat").alias("repeats"),
        F.collect_list(F.when(is_article_repeat, F.col("repeat"))).alias(
            "article_repeats"
        ),
    )
    df = join_host_repeats(parsed, templates, "row", "left")
    df = df.join(_find_layout_repeats(parsed, deduplicated, evidence), "row", "left")
    return map_batches(
        df,
        partial(_extract_text_batches, evidence),
        "page_id bigint, url string, text string",
    )


def _parse_pages(batches: Batches) -> Batches:
    blocks_type = pa.list_(pa.struct(list(zip(Block._fields, _BLOCK_TYPES))))
    for batch in batches:
        pages = [extract_text_blocks(html) for html in batch["html"].to_pylist()]
        eligible = pa.array(map(_filter_blocks_by_markup, pages), pa.list_(pa.int32()))
        parsed = batch.drop_columns("html").append_column("eligible", eligible)
        yield parsed.append_column("blocks", pa.array(pages, blocks_type))


def _deduplicate_pages(parsed: DataFrame) -> DataFrame:
    """Keep one page per host and article, and return its token stream."""
    with_host = parsed.filter("host IS NOT NULL")
    articles = with_host.groupBy("article").agg(
        F.min_by("row", "lot").alias("first"), F.count("*").alias("copies")
    )
    duplicates, count = materialize_with_count(
        articles.filter("copies > 1"), "copied-articles"
    )
    streams = with_host.withColumn("tokens", _token_stream())
    streams = lookup(
        streams, duplicates, ["article"], "row", count * _ROW_BYTES, "left"
    )
    return streams.filter("first IS NULL OR first = row").select(
        "host", "lot", "size", "tokens"
    )


def _find_layout_repeats(
    parsed: DataFrame, deduplicated: DataFrame, evidence: TemplateThresholds
) -> DataFrame:
    """Return ``(row, layout_repeats)`` for pages with no declared article.

    Layout repeats are substrings found on at least ``evidence.pages`` distinct pages of the host.
    """
    is_undeclared = F.exists(
        "eligible", lambda idx: F.get("blocks", idx).region < Region.MAIN.value
    )
    undeclared = parsed.filter(F.col("host").isNotNull() & is_undeclared)
    hosts, count = materialize_with_count(
        undeclared.select("host").distinct(), "undeclared-hosts"
    )
    streams = lookup(deduplicated, hosts, ["host"], "lot", count * _ROW_BYTES)
    repeats = count_repeats(streams, evidence.tokens, evidence.pages)

    pages = undeclared.select("row", "host", _token_stream().alias("tokens"))
    page_repeats = materialize(
        repeats_by_page(pages, repeats, evidence.tokens), "page-repeats"
    )
    size_bytes = (
        page_repeats.agg(F.sum(_ROW_BYTES + 16 * F.size("repeats"))).first()[0] or 0
    )
    return broadcast_if_small(
        page_repeats.withColumnRenamed("repeats", "layout_repeats"), size_bytes
    )


def _token_stream() -> Column:
    @batch_udf("binary")
    def page_tokens(pages: pa.Array) -> pa.Array:
        tokens, block_token_offsets = _tokenize_pages(pages)
        return to_binary_array(tokens, block_token_offsets[_block_offsets(pages)])

    return page_tokens("blocks")


def _extract_text_batches(evidence: TemplateThresholds, batches: Batches) -> Batches:
    for batch in batches:
        fields = batch["blocks"].flatten().flatten()
        blocks = list(map(Block, *(np.asarray(field).tolist() for field in fields)))
        offsets = _block_offsets(batch["blocks"])
        has_repeats = pc.or_(
            batch["repeats"].is_valid(), batch["layout_repeats"].is_valid()
        )
        block_mask = np.repeat(np.asarray(has_repeats), np.diff(offsets))
        covered = np.zeros((2, len(blocks)), bool)
        covered[:, block_mask] = _flag_template_blocks(
            batch.filter(has_repeats), evidence
        )
        texts = [
            _select_main_text(blocks[start:end], eligible, *covered[:, start:end])
            for (start, end), eligible in zip(
                pairwise(offsets), batch["eligible"].to_pylist()
            )
        ]
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _select_main_text(
    page: list[Block],
    eligible: list[int],
    is_template: np.ndarray,
    is_layout: np.ndarray,
) -> str:
    non_template = [idx for idx in eligible if not is_template[idx]]
    unique = [idx for idx in non_template if not is_layout[idx]]
    # An article whose text mostly appears on other pages is a near-duplicate, not a template. With
    # no declared article, assume that only if the headline repeats or there is no unique text.
    if eligible and page[eligible[0]].region >= Region.MAIN:
        fallback = eligible
    elif not unique or (
        _has_headline(page, non_template) and not _has_headline(page, unique)
    ):
        fallback = non_template
    else:
        fallback = unique
    is_near_duplicate = 2 * _total_text_length(page, unique) < _total_text_length(
        page, fallback
    )
    indices = _drop_teasers(page, fallback if is_near_duplicate else unique)
    return "\n".join(page[idx].text for idx in indices)


def _filter_blocks_by_markup(page: list[Block]) -> list[int]:
    """Return the indices of the blocks that could be main text, based on markup alone."""
    wrapper_depth = _count_article_wrappers(
        [block for block in page if not block.is_furniture]
    )
    is_candidate = [
        not block.is_furniture and block.wrappers == wrapper_depth for block in page
    ]
    region = _find_article_region(list(compress(page, is_candidate)))

    def is_eligible(block: Block) -> bool:
        if block.tag == "h1":
            return block.region >= region or region == Region.NAMED
        is_prose = block.region and block.tag in ("h2", "h3", "p")
        max_link_density = (
            _MAX_ARTICLE_LINK_DENSITY
            if block.region == Region.ARTICLE
            else _MAX_LINK_DENSITY
        )
        return block.region >= region and (
            is_prose or block.link_share <= max_link_density
        )

    def is_before_comments(idx: int) -> bool:
        is_subheading = page[idx].tag in ("h2", "h3", "h4", "h5")
        return not (is_subheading and _COMMENTS_HEADING.fullmatch(page[idx].text))

    indices = [
        idx
        for idx, block in compress(enumerate(page), is_candidate)
        if is_eligible(block)
    ]
    start = next((pos for pos, idx in enumerate(indices) if page[idx].tag == "h1"), 0)
    return [*indices[:start], *takewhile(is_before_comments, indices[start:])]


def _count_article_wrappers(blocks: list[Block]) -> int:
    """Return the headline's wrapper depth if it has more text than all shallower depths, else 0."""
    wrapper_depth = min(
        (block.wrappers for block in blocks if block.tag == "h1"), default=0
    )
    inside_length = sum(
        len(block.text) for block in blocks if block.wrappers == wrapper_depth
    )
    outside_length = sum(
        len(block.text) for block in blocks if block.wrappers < wrapper_depth
    )
    return wrapper_depth if inside_length > outside_length else 0


def _find_article_region(blocks: list[Block]) -> Region:
    """Return the most explicitly declared region that is not just a teaser.

    A declared region containing the headline is never narrowed to a subregion without it.
    """
    total_length = sum(len(block.text) for block in blocks)
    headline_regions = [block.region for block in blocks if block.tag == "h1"]
    for region in (Region.ARTICLE, Region.MAIN, Region.NAMED):
        if Region.NAMED <= max(headline_regions, default=region) < region:
            continue
        region_length = sum(
            len(block.text) for block in blocks if block.region >= region
        )
        is_unambiguous = Region.MAIN <= region <= max(headline_regions, default=region)
        if region_length and (
            is_unambiguous or region_length >= _MIN_ARTICLE_SHARE * total_length
        ):
            return region
    return Region.UNMARKED


def _drop_teasers(page: list[Block], indices: list[int]) -> list[int]:
    """Drop ``<article>`` elements that are shorter than the text under the page's only headline.

    The HTML standard defines each ``<article>`` as self-contained. If the headline is directly in
    ``<main>`` or a named content region, they may be entries of that content, so all are kept.
    """
    headlines = [page[idx] for idx in indices if page[idx].tag == "h1"]
    if len(headlines) != 1 or headlines[0].region in (Region.NAMED, Region.MAIN):
        return indices
    article_lengths = Counter()
    for idx in indices:
        article_lengths[page[idx].article] += len(page[idx].text)
    main_length = article_lengths[headlines[0].article]
    teasers = {
        article
        for article, length in article_lengths.items()
        if article and length < main_length
    }
    return [idx for idx in indices if page[idx].article not in teasers]


def _has_headline(page: list[Block], indices: list[int]) -> bool:
    return any(page[idx].tag == "h1" for idx in indices)


def _total_text_length(page: list[Block], indices: list[int]) -> int:
    return sum(len(page[idx].text) for idx in indices)


def _flag_template_blocks(
    pages: pa.RecordBatch, evidence: TemplateThresholds
) -> tuple[np.ndarray, np.ndarray]:
    """Return two block masks: covered by host-wide repeats, and by those plus layout repeats."""
    tokens, block_token_offsets = _tokenize_pages(pages["blocks"])
    page_token_offsets = block_token_offsets[_block_offsets(pages["blocks"])]
    hashes = substring_hashes(
        pages["host"], tokens, page_token_offsets, evidence.tokens
    )

    def is_covered_by(*columns: str) -> np.ndarray:
        repeats = pa.concat_arrays([pages[name].flatten() for name in columns])
        cumulative_starts = np.cumsum(np.isin(hashes, repeats.unique()))
        cumulative_ends = np.pad(cumulative_starts, (evidence.tokens, 0))[
            : len(cumulative_starts)
        ]
        covered_counts = np.diff(
            lengths_to_offsets(cumulative_starts > cumulative_ends)[block_token_offsets]
        )
        return covered_counts >= evidence.coverage * np.diff(block_token_offsets)

    is_declared = pages["blocks"].flatten().field("region").to_numpy() >= Region.MAIN
    is_template = np.where(
        is_declared, is_covered_by("article_repeats"), is_covered_by("repeats")
    )
    return is_template, ~is_declared & is_covered_by("repeats", "layout_repeats")


def _tokenize_pages(pages: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens (one per block start and per word) and each block's token offset."""
    blocks = pages.flatten()
    tagged_text = pc.binary_join_element_wise(
        "<", blocks.field("tag"), "> ", blocks.field("text"), ""
    )
    hashes, offsets = word_hashes(tagged_text)
    return hashes.astype(TOKEN_DTYPE), offsets


def _block_offsets(pages: pa.Array) -> np.ndarray:
    return lengths_to_offsets(pages.value_lengths().to_numpy())
