"""Main content extraction from HTML pages by scoring the elements of each DOM tree."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from epiloom.llm.frames import text_or_empty

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "p pre li dt dd figcaption caption address summary".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | set(
    """article aside blockquote body center details dialog div dl fieldset figure footer form header hgroup hr html
    main menu nav ol section table tbody td tfoot th thead tr ul""".split()
)
# Sentinel that matches any block tag on the stack of open elements. It cannot collide with a real tag name.
_ANY_BLOCK = {"<block>"}
# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "a": ({"a"}, _ANY_BLOCK),
}
_NON_TEXT_TAGS = set(
    "title script style noscript template iframe object svg canvas button select textarea dialog".split()
)
_BOILERPLATE_TAGS = set("nav aside header footer menu".split())
_BOILERPLATE_ROLES = set(
    "navigation banner contentinfo complementary search dialog alertdialog alert menu".split()
)
# Class and id keywords, in four groups: never part of the article, layout boilerplate (but also found
# on article wrappers), content, and generic words that carry no additional signal.
_NON_CONTENT_NAMES = set(
    """ad ads adv advert adverts advertisement advertising breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus gdpr navbar newsletter pager pagination popup promo replies signup sponsor sponsored
    subscribe""".split()
)
_LAYOUT_NAMES = set(
    """banner footer header masthead menu modal nav navigation notice related reply share sharing sidebar social
    toolbar widget""".split()
)
_CONTENT_NAMES = set("article body content entry main post story text".split())
_GENERIC_NAMES = (_NON_CONTENT_NAMES | _LAYOUT_NAMES | _CONTENT_NAMES).union(
    """area articles bar block bottom box buttons col column container global inner items left links list page posts
    primary right secondary section site stories top wrap wrapper""".split()
)
# Words after one of these qualifiers (e.g. has-sidebar) do not describe the element itself.
_QUALIFIERS = set("category has no tag with without".split())
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Score multipliers for elements whose class or id clearly indicates boilerplate, or only suggests it.
_UNLIKELY, _DOUBTFUL = 0.001, 0.2
_SHORT_TEXT_CHARS = 100
_CONTENT_FACTOR = 1.5
_SIBLING_SCORE_RATIO = 0.2


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's main content, one line per block. Does not shuffle.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are removed.
    Character references are decoded, whitespace within a block is collapsed, and ``<br>`` ends a
    block. Unclosed tags are handled roughly as in a browser.

    Null or empty pages, and pages with no content, yield an empty string. Pages of any length or depth
    are parsed in full, in linear time. Ties between containers go to the first one. Duplicate rows are
    preserved, empty input gives empty output, and an existing ``text`` column is overwritten.
    """

    @arrow_udf("string")
    def extract_text(markup: pa.Array) -> pa.Array:
        return pa.array(
            [html_to_main_text(page.as_py()) for page in markup], pa.string()
        )

    return pages.withColumn("text", extract_text(text_or_empty(html)))


def html_to_main_text(markup: str) -> str:
    """Return the text of a page's highest-scoring container and its qualifying siblings."""
    page = _Page(markup)
    blocks = _extract_article_blocks(page, trusts_names=True)
    if (
        sum(
            len(block.text)
            for block in blocks
            if block.element.tag not in _HEADING_TAGS
        )
        < _SHORT_TEXT_CHARS
    ):
        # Class and id hints may be misleading, so retry without them. The retry may extend an <article> but not replace it.
        fallback_blocks = _extract_article_blocks(page, trusts_names=False)
        if {block for block in blocks if block.element.in_article} <= set(
            fallback_blocks
        ):
            blocks = max(
                blocks,
                fallback_blocks,
                key=lambda candidate: sum(len(block.text) for block in candidate),
            )
    return "\n".join(block.text for block in blocks)


def _extract_article_blocks(page: _Page, trusts_names: bool) -> list[_Block]:
    blocks = _remove_boilerplate(page, trusts_names)
    selected = _expand_to_siblings(
        _find_best_container(page.elements, blocks), page.elements
    )
    for element in page.elements:
        element.kept = element in selected or element.parent.kept
    prose_positions = [
        block.element.place
        for block in blocks
        if block.element.kept and 4 * block.link_chars < len(block.text)
    ]
    first = min(prose_positions, default=0)
    last = max(prose_positions, default=0)
    for element in page.elements:
        is_menu = (
            _is_link_list(element)
            and not element.in_article
            and not first < element.place < last
        )
        element.kept = (element in selected or element.parent.kept) and not is_menu
    return [block for block in blocks if block.element.kept]


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: _Element | None = field(default=None, repr=False)
    unseen: bool = False
    is_content: bool = False
    place: int = 0
    # `weight` comes from the element's own tag and attributes; `factor` also accounts for its ancestors.
    weight: float = 1.0
    factor: float = 1.0
    in_link: bool = False
    in_article: bool = False
    holds_main: bool = False
    kept: bool = False
    chars: float = 0
    link_chars: float = 0
    n_links: int = 0
    score: float = 0.0

    @property
    def link_density(self) -> float:
        return min(self.link_chars / (self.chars or 1), 1.0)


@dataclass(eq=False, slots=True)
class _Block:
    element: _Element
    text: str
    link_chars: int
    n_links: int


class _Page(HTMLParser):
    """Non-recursive parser that collects a page's elements and text blocks in document order."""

    def __init__(self, markup: str):
        super().__init__()
        root = _Element("root", _Element("none"))
        self.elements, self.blocks = [root], []
        # The stack of open elements, and the stack depths at which each tag is open.
        self._open = [root]
        self._depths = defaultdict(lambda: [0])
        self._containers = [root]
        self._parts = []
        self._link_chars = 0
        self._n_links = 0
        # Browsers treat marked sections as comments, but some versions of HTMLParser raise on them.
        self.feed(markup.replace("<![", "<!-["))
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self._end_block()
        if tag in _BLOCK_TAGS:
            self._close({"p"}, _ANY_BLOCK)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag not in _VOID_TAGS:
            element = _build_element(tag, dict(attrs), self._open[-1])
            element.place = len(self.elements)
            self.elements.append(element)
            for key in _get_stack_keys(tag):
                self._depths[key].append(len(self._open))
            self._open.append(element)
            self._n_links += tag == "a"
            if tag in _BLOCK_TAGS:
                self._containers.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("body", "html"):
            boundary_tags = (
                set() if tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS else _ANY_BLOCK
            )
            self._close(_HEADING_TAGS if tag in _HEADING_TAGS else {tag}, boundary_tags)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._parts.append(data)
            self._link_chars += len(data.strip()) * element.in_link

    def _close(self, tags: set[str], boundary_tags: set[str]) -> None:
        """Close the innermost open element matching ``tags``, along with its open descendants."""
        depth = max(self._depths[tag][-1] for tag in tags)
        if not depth or any(
            self._depths[boundary][-1] > depth for boundary in boundary_tags
        ):
            return
        while len(self._open) > depth:
            element = self._open.pop()
            for key in _get_stack_keys(element.tag):
                self._depths[key].pop()
            if element.tag in _BLOCK_TAGS:
                self._end_block()
                self._containers.pop()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                _Block(self._containers[-1], text, self._link_chars, self._n_links)
            )
        self._parts, self._link_chars, self._n_links = [], 0, 0


def _get_stack_keys(tag: str) -> tuple[str, ...]:
    return (tag, *_ANY_BLOCK) if tag in _BLOCK_TAGS else (tag,)


def _build_element(
    tag: str, attributes: dict[str, str | None], parent: _Element
) -> _Element:
    element = _Element(
        tag, parent, parent.unseen or tag in _NON_TEXT_TAGS, tag in ("article", "main")
    )
    element.in_link, element.in_article = (
        parent.in_link or tag == "a",
        parent.in_article or tag == "article",
    )
    element.holds_main = tag in ("main", "h1") or (
        tag in _HEADING_TAGS and parent.tag == "header" and parent.in_article
    )
    if tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
        element.weight = 0.0
    elif tag == "form":
        element.weight = _UNLIKELY
    if attributes.keys() - {"href"} and tag not in ("html", "body"):
        for (
            class_or_id
        ) in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
            words = map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", class_or_id))
            keywords = set(takewhile(lambda word: word not in _QUALIFIERS, words))
            element.weight = min(element.weight, _get_class_weight(tag, keywords))
            element.is_content |= bool(keywords & _CONTENT_NAMES)
        is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
        element.is_content |= attributes.get("role") == "main"
        element.unseen |= is_hidden or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        element.unseen |= (
            element.weight < _DOUBTFUL and tag not in _BLOCK_TAGS and tag != "a"
        )
    return element


def _get_class_weight(tag: str, keywords: set[str]) -> float:
    """Return the weight for one class or id, allowing for section and heading ids often being title slugs."""
    is_generic = keywords <= _GENERIC_NAMES
    may_be_slug = tag == "section" or tag in _HEADING_TAGS
    if keywords & _NON_CONTENT_NAMES:
        return (
            _DOUBTFUL
            if may_be_slug and not is_generic and not keywords & {"comment", "comments"}
            else 0.0
        )
    if keywords & _LAYOUT_NAMES:
        return _UNLIKELY if is_generic and tag not in _HEADING_TAGS else _DOUBTFUL
    return 1.0


def _remove_boilerplate(page: _Page, trusts_names: bool) -> list[_Block]:
    """Filter out boilerplate and return the candidate article blocks.

    Each element's score is weighted by its class and id. Ancestors of the best container are never
    treated as boilerplate, regardless of their names. Other down-weighted elements are kept if they have
    low link density and either lie inside the article or the page uses similar names for its content.
    If ``trusts_names`` is false, only zero weights are applied.
    """
    for element in page.elements:
        element.factor = 1.0
    _compute_text_stats(page.elements, page.blocks)
    for element in page.elements:
        if element.holds_main and (
            element.in_article or 2 * element.chars > page.elements[0].chars
        ):
            element.weight = 1.0
        element.factor = element.parent.factor * (
            element.weight if trusts_names else element.weight > 0
        )
    if any(0 < element.weight < 1 for element in page.elements):
        best = ancestor = _find_best_container(page.elements, page.blocks)
        selected = _expand_to_siblings(best, page.elements)
        ancestors = set()
        while ancestor:
            ancestors.add(ancestor)
            ancestor = ancestor.parent
        baseline_weight = (
            min(ancestor.weight for ancestor in ancestors)
            if trusts_names
            else _UNLIKELY
        )
        for element in page.elements:
            element.kept = element.parent.kept or (
                element in selected and element.weight == 1
            )
            min_weight = (
                min(baseline_weight, _DOUBTFUL)
                if element.parent.kept
                else baseline_weight
            )
            should_keep = element in ancestors or element.weight == 1
            should_keep |= element.weight >= min_weight and element.link_density < 0.25
            element.factor = element.parent.factor * should_keep
    return [block for block in page.blocks if block.element.factor]


def _compute_text_stats(elements: list[_Element], blocks: list[_Block]) -> None:
    for element in elements:
        element.chars = element.link_chars = element.n_links = element.score = 0
    for block in blocks:
        block.element.chars += len(block.text) * block.element.factor
        block.element.link_chars += block.link_chars * block.element.factor
        block.element.n_links += block.n_links
    for element in reversed(elements):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.n_links += element.n_links
        element.parent.holds_main |= element.holds_main


def _find_best_container(elements: list[_Element], blocks: list[_Block]) -> _Element:
    """Return the top element, scored by its blocks' length and comma count and penalized by link density."""
    _compute_text_stats(elements, blocks)
    for block in blocks:
        n_commas = sum(map(block.text.count, ",，、،"))
        block_score = (
            min(len(block.text) / 25, 1) + n_commas + min(len(block.text) / 100, 3)
        )
        ancestor = (
            block.element.parent
            if block.element.tag in _PARAGRAPH_TAGS
            else block.element
        )
        for ancestor_weight in _ANCESTOR_WEIGHTS:
            if ancestor.parent is None:
                break
            ancestor.score += block_score * ancestor_weight * block.element.factor
            ancestor = ancestor.parent
    for element in elements:
        element.score *= (1 - 0.99 * element.link_density) * (
            _CONTENT_FACTOR if element.is_content else 1
        )
    return max(elements, key=lambda element: element.score)


def _expand_to_siblings(best: _Element, elements: list[_Element]) -> set[_Element]:
    """Return the ``<article>`` enclosing the best container, or else the container and its content siblings."""
    if best.in_article:
        while best.tag != "article":
            best = best.parent
        return {best}
    while best.parent.parent and best.parent.chars == best.chars:
        best = best.parent
    min_score = _SIBLING_SCORE_RATIO * max(element.score for element in elements)
    siblings = (element for element in elements if element.parent is best.parent)
    return {best} | {
        sibling
        for sibling in siblings
        if sibling.link_density < 0.25
        and (
            sibling.score >= min_score
            or sibling.holds_main
            or sibling.tag in _PARAGRAPH_TAGS
        )
    }


def _is_link_list(element: _Element) -> bool:
    return (
        element.tag not in _PARAGRAPH_TAGS
        and element.n_links >= 3
        and element.link_density > 0.75
    )
