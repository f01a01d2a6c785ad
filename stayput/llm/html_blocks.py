"""Flattens an HTML page into text blocks, each with its word count, link density and structural features."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from stayput.llm.texts import per_text

# Standard HTML tags, grouped by their role in text extraction.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
PROSE_TAGS = set("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
SIBLING_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
CONTAINER_TAGS = set(
    """address article body caption center details div dl fieldset figcaption figure hgroup hr html legend main ol
    section summary table tbody tfoot thead tr ul""".split()
)
BLOCK_TAGS = PROSE_TAGS | BOILERPLATE_TAGS | CONTAINER_TAGS | set(SIBLING_TAGS)

# Keywords in class, id or role attributes that indicate main content or boilerplate.
MAIN_CONTENT_NAMES = set("article content entry main post story".split())
BOILERPLATE_NAMES = set(
    """ad ads advert advertisement adverts alert alertdialog aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr header masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing side
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Names such as "has-sidebar" or "category-social" describe an element's contents, not its role.
MODIFIER_NAMES = set("category has no tag with without".split())

_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_UNFINISHED_MARKUP = re.compile(r"<[A-Za-z/!?]")

BLOCK_TYPE = (
    "struct<text: string, words: int, link_density: double,"
    " in_main: boolean, in_furniture: boolean, is_prose: boolean, is_headline: boolean>"
)


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    in_main: bool
    in_furniture: bool
    is_prose: bool
    is_headline: bool


class _Element(NamedTuple):
    """An open element, including the state inherited from its ancestors."""

    tag: str = ""
    block: str = ""
    unseen: bool = False
    in_link: bool = False
    in_main: bool = False
    furniture: str = ""


def text_blocks(html: Column | str) -> Column:
    """Return each page's text blocks in document order, or an empty array for null input."""
    return per_text(_split_pages, f"blocks array<{BLOCK_TYPE}>", html)["blocks"]


def split_blocks(html: str) -> list[Block]:
    """Split HTML at block element boundaries. Unclosed and unmatched tags are tolerated; a truncated tag is dropped."""
    parser = _BlockParser()
    parser.feed(_NUMERIC_CHAR_REF.sub(r"&#\1", html))
    if not _UNFINISHED_MARKUP.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.blocks


def _split_pages(pages: pa.Array) -> tuple[list[list[Block]]]:
    return ([split_blocks(html) for html in pages.to_pylist()],)


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._open_tags = Counter()
        self._parts = []
        self._linked_words = 0
        self._owner = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._open[-1].unseen:
            self.end_block()
        if tag in BLOCK_TAGS and self._open[-1].block == "p":
            self.handle_endtag("p")
        if self._open[-1].block in SIBLING_TAGS.get(tag, ()):
            self.handle_endtag(self._open[-1].block)
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            self._open.append(_create_element(self._open[-1], tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS and not self._open[-1].unseen:
            self.end_block()
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.unseen:
            return
        self._parts.append(data)
        if self._owner is None and not data.isspace():
            self._owner = element
        if element.in_link:
            self._linked_words += len(data.split())

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The standard library parser may fail on it."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if words := "".join(self._parts).split():
            owner = self._owner
            link_density = min(self._linked_words / len(words), 1.0)
            flags = (
                owner.in_main,
                bool(owner.furniture),
                owner.block in PROSE_TAGS,
                owner.block == "h1",
            )
            self.blocks.append(Block(" ".join(words), len(words), link_density, *flags))
        self._parts, self._linked_words, self._owner = [], 0, None


def _create_element(
    parent: _Element, tag: str, attributes: dict[str, str | None]
) -> _Element:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    is_hidden = (
        parent.unseen
        or tag in HIDDEN_TAGS
        or "hidden" in attributes
        or "display:none" in style
    )
    if tag not in BLOCK_TAGS:
        in_link = parent.in_link or tag == "a" and "href" in attributes
        return _Element(
            tag, parent.block, is_hidden, in_link, parent.in_main, parent.furniture
        )

    names = _names(attributes) if attributes and tag not in ("html", "body") else set()
    is_boilerplate = tag in BOILERPLATE_TAGS or not names.isdisjoint(BOILERPLATE_NAMES)
    is_main = not is_boilerplate and (
        tag in ("article", "main") or not names.isdisjoint(MAIN_CONTENT_NAMES)
    )
    # Some sites wrap the whole page in one form, or in a layout named after its sidebar.
    resets_boilerplate = is_main and (tag == "main" or parent.furniture == "form")
    boilerplate_tag = (
        ""
        if resets_boilerplate
        else parent.furniture or (tag if is_boilerplate else "")
    )
    return _Element(
        tag,
        tag,
        is_hidden,
        parent.in_link,
        parent.in_main or is_main and not boilerplate_tag,
        boilerplate_tag,
    )


def _names(attributes: dict[str, str | None]) -> set[str]:
    tokens = set()
    for name in " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role")
    ).split():
        parts = {part.lower() for part in _NAME_PART.findall(name)}
        if parts.isdisjoint(MODIFIER_NAMES):
            tokens |= parts
    return tokens
