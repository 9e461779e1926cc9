"""Extract the main text of web pages by scoring the container elements of each DOM tree.

Each paragraph is scored by length and comma count, and that score propagates to its ancestors with
decreasing weight. A container's score is discounted by its link density. The top-scoring container
is kept, along with any siblings that also look like prose. Pages are processed independently, so
no shuffle is needed.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from market_lake.llm.batches import with_batch_columns
from market_lake.llm.columns import to_valid_utf8

# HTML tags grouped by layout role.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "address caption dd dt figcaption li p pre summary".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | set(
    "article aside blockquote body center details dialog div dl fieldset figure footer form header "
    "hgroup hr html main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
# Open elements that each start tag implicitly closes. Every block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe widget".split()
)

# Fraction of a paragraph's points added to its container and the next four ancestors.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_TAG_SCORE_BONUS = {"article": 25, "main": 10}
_SIBLING_SCORE_RATIO = 0.2

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | <[!?][^>]*>?
      | <(?P<end>/)?(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_TOKEN_PATTERN = re.compile(r"(?:has|with|no)[-_][a-z]+|[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncate decimal entities to eight digits: that already exceeds the Unicode range, and Python
# raises an error when parsing integers with thousands of digits.
_DECIMAL_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add a ``text`` column with the article's text blocks in document order, one per line.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, hidden elements and reader
    comments are removed. Entities are decoded, and whitespace within a block, including ``<br>``,
    is collapsed to a single space. Null, empty and boilerplate-only pages yield an empty string.
    Malformed or deeply nested markup is parsed on a best-effort basis in linear time. Ties between
    containers are broken by document order.
    """

    def extract_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for batch in batches:
            yield (pa.array(map(main_text, batch.to_pylist()), pa.string()),)

    return with_batch_columns(
        pages, to_valid_utf8(html), extract_batches, "text string"
    )


def main_text(html: str) -> str:
    """Return the main text of a single HTML page."""
    page = _Page(html)
    if not page.blocks:
        return ""
    _score_nodes(page)
    content_nodes = _select_content_nodes(page)
    for node in page.nodes:
        is_link_list = node.tag not in _PARAGRAPH_TAGS and node.link_density > 0.8
        if node.parent in content_nodes and not is_link_list:
            content_nodes.add(node)
    return "\n".join(text for node, text in page.blocks if node in content_nodes)


@dataclass(eq=False)
class _Node:
    """A block-level element. After scoring, its character counts include its descendants."""

    tag: str
    parent: "_Node | None"
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0

    @property
    def link_density(self) -> float:
        return self.link_chars / self.chars if self.chars else 0.0

    @property
    def score(self) -> float:
        if not self.points:
            return 0.0
        return (self.points + _TAG_SCORE_BONUS.get(self.tag, 0)) * (
            1 - self.link_density
        )


class _Page:
    """A parsed page: block elements in document order, and text blocks paired with their nodes."""

    def __init__(self, html: str):
        self.nodes = [_Node("", None)]
        self.blocks: list[tuple[_Node, str]] = []
        # Stack of open elements as (tag, nearest block node, boilerplate reason or None).
        self._open: list[tuple[str, _Node, str | None]] = [("", self.nodes[0], None)]
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._link_chars = 0
        offset = 0
        for markup in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[offset : markup.start()])
            offset = markup.end()
            if markup["end"]:
                self._end(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["attributes"])
        self._add_text(html[offset:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1][2]:
            text = unescape(_DECIMAL_ENTITY_PATTERN.sub(r"&#\1", text))
            self._text.append(text)
            self._link_chars += len(text.strip()) if self._open_tags["a"] else 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            node = self._open[-1][1]
            node.chars += len(text)
            node.link_chars += min(self._link_chars, len(text))
            self.blocks.append((node, text))
        self._text, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                open_tag := self._open[-1][1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(open_tag)
        elif tag == "br":
            self._add_text(" ")
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        _, node, boilerplate_reason = self._open[-1]
        if tag in _BLOCK_TAGS:
            node = _Node(tag, node)
            self.nodes.append(node)
        # Some sites wrap the whole page in a form, and many put the headline in a header.
        is_headline = (
            boilerplate_reason == "header"
            and tag in _HEADING_TAGS
            and self._open_tags["article"]
        )
        if is_headline or (boilerplate_reason == "form" and tag in _TAG_SCORE_BONUS):
            boilerplate_reason = None
        self._open.append(
            (tag, node, boilerplate_reason or _classify_boilerplate(tag, attributes))
        )
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            if self._open[-1][0] in _BLOCK_TAGS:
                self._end_block()
            self._open_tags[self._open.pop()[0]] -= 1


def _classify_boilerplate(tag: str, attributes: str) -> str | None:
    if tag in _BOILERPLATE_TAGS:
        return tag
    if tag in ("html", "body", "main"):
        return None
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            return "hidden"
        if name in ("class", "role") or (name == "id" and tag not in _HEADING_TAGS):
            if keywords := _BOILERPLATE_KEYWORDS.intersection(
                map(str.lower, _NAME_TOKEN_PATTERN.findall(value))
            ):
                return min(keywords)
    return None


def _score_nodes(page: _Page) -> None:
    for node, text in page.blocks:
        points = min(len(text) / 25, 1) + min(len(text) / 100, 3) + text.count(",")
        container = node.parent if node.tag in _PARAGRAPH_TAGS else node
        for weight in _ANCESTOR_WEIGHTS:
            container.points += points * weight
            if not (container := container.parent):
                break
    for node in reversed(page.nodes[1:]):
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars


def _select_content_nodes(page: _Page) -> set[_Node]:
    top_node = max(page.nodes, key=lambda node: node.score)
    if not top_node.score:
        return set()
    # Expand to the enclosing <article>, or else to the outermost wrapper that adds no other text.
    article = top_node
    while article and article.tag != "article":
        article = article.parent
    threshold, top_node = top_node.score * _SIBLING_SCORE_RATIO, article or top_node
    while not article and top_node.parent and top_node.parent.chars == top_node.chars:
        top_node = top_node.parent

    def is_content(node: _Node) -> bool:
        if node.tag in _PARAGRAPH_TAGS:
            return not article or node.tag == "h1" or node.chars > 80
        return node.score >= threshold

    siblings = (node for node in page.nodes if node.parent is top_node.parent)
    return {top_node} | {
        node for node in siblings if node.link_density < 0.25 and is_content(node)
    }
