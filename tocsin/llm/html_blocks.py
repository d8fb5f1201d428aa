"""Parse a web page into a sequence of text blocks annotated with metadata from the markup."""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags, grouped by how the parser handles them.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_RENDERED_TAGS = set(
    "script style title template noscript svg iframe object canvas audio video select button "
    "textarea".split()
)
_BOILERPLATE_TAGS = set("nav aside header footer menu dialog search".split())
_BLOCK_TAGS = _BOILERPLATE_TAGS | set(
    "address article blockquote body br caption center dd details div dl dt fieldset figcaption "
    "figure form h1 h2 h3 h4 h5 h6 hgroup hr html legend li main ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)

# Maps a start tag to the open elements that it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tokens in a class, id or role attribute that indicate boilerplate or main content.
_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog footer "
    "gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo related replies reply share sharing signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
_CONTENT_WORDS = set("article content entry main post story".split())
_STATE_WORDS = set("has with no open closed tag category".split())
_HEADING = re.compile("h[1-6]")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_TRUNCATED_MARKUP = re.compile("<[A-Za-z!/?]")
_HIDDEN_STYLE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")

# Truncate to eight digits (already out of range); thousands exceed Python's int conversion limit.
_NUMERIC_CHAR_REF = re.compile("&#0*([0-9]{1,8})[0-9]*")


class Region(IntEnum):
    """How strongly the markup indicates that a block is main content."""

    UNMARKED = 0
    NAMED = 1
    MAIN = 2
    ARTICLE = 3


class Block(NamedTuple):
    """A text block with metadata inherited from its ancestor elements.

    ``article`` is the index of the enclosing ``<article>``, or 0 outside one or in a declared
    ``articleBody``. ``is_furniture`` is true if an ancestor is boilerplate, such as a menu or an
    ad. ``wrappers`` counts enclosing forms and sidebars, which some sites wrap a whole page in.
    """

    tag: str = "body"
    region: Region = Region.UNMARKED
    article: int = 0
    is_furniture: bool = False
    wrappers: int = 0
    text: str = ""
    link_share: float = 0.0


class _Element(NamedTuple):
    """An open element and the block template (with no text yet) that its text belongs to."""

    tag: str
    block: Block = Block()
    shown: bool = True


def extract_text_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in document order, tolerating malformed HTML.

    Character references are decoded, and whitespace is trimmed and collapsed to single spaces.
    """
    parser = _BlockParser()
    parser.feed(_NUMERIC_CHAR_REF.sub(r"&#\1", html))
    if not _TRUNCATED_MARKUP.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._path = [_Element("")]
        self._open = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._articles = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            if tag != "br" and self._path[-1].block.tag == "p":
                self.handle_endtag("p")
            while self._path[-1].block.tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self.handle_endtag(self._path[-1].block.tag)
        if tag not in _VOID_TAGS:
            self._articles += tag == "article"
            self._path.append(
                _make_child_element(self._path[-1], tag, dict(attrs), self._articles)
            )
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open[tag]:
            if self._path[-1].tag in _BLOCK_TAGS:
                self.end_block()
            closed_tag = self._path.pop().tag
            self._open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if self._path[-1].shown:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._open["a"] else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; some versions of the base class reject it."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_density = self._link_chars / len(text)
            self.blocks.append(
                self._path[-1].block._replace(text=text, link_share=link_density)
            )
        self._parts, self._link_chars = [], 0


def _make_child_element(
    parent: _Element, tag: str, attributes: dict[str, str | None], article_id: int
) -> _Element:
    parent_block = parent.block
    if _HEADING.fullmatch(tag):
        attributes.pop(
            "id", None
        )  # Heading ids repeat the heading text, so may contain any word.
    tokens = (
        _tokenize_element_names(attributes)
        if attributes and tag not in ("html", "body")
        else set()
    )
    boilerplate_hints = tokens & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS
    is_visible = (
        parent.shown
        and tag not in _NON_RENDERED_TAGS
        and not (attributes and _is_hidden(attributes))
    )
    if tag not in _BLOCK_TAGS:
        return _Element(
            tag,
            parent_block,
            is_visible and (parent_block.tag == "pre" or not boilerplate_hints),
        )

    region = Region.NAMED if tokens & _CONTENT_WORDS else Region.UNMARKED
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        region = Region.ARTICLE
    elif tag == "main" or attributes.get("role") == "main":
        region = Region.MAIN
    if parent_block.region >= Region.MAIN or tokens & {"article", "entry", "post"}:
        boilerplate_hints.discard("header")
    # Per the HTML standard, a nested article is a comment on the outer one.
    is_comment = tag == "article" and parent_block.region == Region.ARTICLE
    article_id = article_id if tag == "article" else parent_block.article
    block = Block(
        tag,
        max(parent_block.region, region),
        0 if attributes.get("itemprop") == "articleBody" else article_id,
        parent_block.is_furniture or bool(boilerplate_hints) or is_comment,
        (
            0
            if region == Region.MAIN
            else parent_block.wrappers + (tag == "form" or "sidebar" in tokens)
        ),
    )
    return _Element(tag, block, is_visible)


def _tokenize_element_names(attributes: dict[str, str | None]) -> set[str]:
    """Tokenize the class, id and role values, skipping state modifiers such as ``has-sidebar``."""
    names = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    ).split()
    tokenized_names = (
        [token.lower() for token in _NAME_PART.findall(name)] for name in names
    )
    return {
        token
        for tokens in tokenized_names
        if _STATE_WORDS.isdisjoint(tokens)
        for token in tokens
    }


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    return bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
