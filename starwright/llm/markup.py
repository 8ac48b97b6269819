"""Parse an HTML page into text blocks, each with a hash of its enclosing element's subtree.

Parsing is single-pass and lenient, as in a browser: end tags may be missing or unmatched, and malformed markup never
raises an error.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_intdigest

# Block-level elements, which start a new text block, and void elements, which have no content.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead"
    " tr ul".split()
)
VOID = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)

# Open elements that each start tag implicitly closes, in addition to `p`.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent"
    " cookie cookies copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pager"
    " pagination popup promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe"
    " toolbar topbar widget".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_TOKEN = re.compile(
    rf"""((?:[^<]++|<(?![a-z/!?]))++)
    | <!--(?:-?>|.*?(?:-->|\Z))
    | <(iframe|noscript|script|style|textarea|title)(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\2\b[^>]*+>?|\Z))
    | <(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
    | <[^>]*+>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
# Python rejects integers with thousands of digits, so truncate to eight, which already exceeds the Unicode range.
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element, or an inline element with a semantic `mark`."""

    tag: str
    mark: str | None
    """`article`, `main`, `furniture` (boilerplate), `header`, or `suspect` (possible boilerplate, by name only)."""
    parent: Element | None
    path: int
    """Hash of the tag path from the root to this element."""
    subtree: int
    """Hash of the path and all descendant text and elements, excluding attributes."""
    length: int = 0
    has_headline: bool = False
    has_main: bool = False
    is_furniture: bool = False
    within: dict[str, Element] = field(default_factory=dict)
    """The outermost enclosing `article` and `main` elements."""
    interrupted: list[str] = field(default_factory=list)
    """The parent's buffered text, restored when this element closes."""


@dataclass(slots=True)
class Block:
    """A run of text between two block boundaries."""

    text: str
    element: Element
    is_link: bool


def extract_page_blocks(
    html: str, use_marks: bool = True
) -> list[tuple[str | None, int, int, bool]]:
    """Return each block's text, `subtree` hash, `path` hash and whether it is in a marked article, in document order.

    With `use_marks`, the text is null for blocks that the markup or page structure identifies as boilerplate.
    """
    page = _Page(html)
    if not use_marks:
        return [
            (block.text, block.element.subtree, block.element.path, False)
            for block in page.blocks
        ]
    _propagate_marks(page.elements)
    content = [
        block
        for block in page.blocks
        if not block.element.is_furniture and not block.is_link
    ]
    articles = _find_marked_elements(page.elements, content, "article")
    content_elements = _with_descendants(
        page.elements,
        articles
        or _find_article_container(page.elements, content)
        or _find_marked_elements(page.elements, content, "main")
        or page.elements[:1],
    )

    def classify_block(block: Block) -> tuple[str | None, int, int, bool]:
        element = block.element
        is_menu = block.is_link and not articles and element.tag != "h1"
        text = (
            block.text
            if element in content_elements and not element.is_furniture and not is_menu
            else None
        )
        return text, element.subtree, element.path, "article" in element.within

    return list(map(classify_block, page.blocks))


class _Page:
    """A parsed page, with its elements and text blocks in document order."""

    def __init__(self, html: str) -> None:
        self.elements = [Element("", None, None, 0, 0)]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._in_link = False
        self._after_break = False
        for text, _, closing_slash, tag, attributes in _TOKEN.findall(
            html.removeprefix("\ufeff")
        ):
            if text:
                self._add_text(
                    unescape(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text))
                    if "&" in text
                    else text
                )
            elif closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        while self._current.parent:
            self._close()
        self._end_block()

    def _add_text(self, text: str) -> None:
        self._pieces.append(text)
        self._after_break = self._after_break and text.isspace()
        if self._in_link:
            self._linked += len(text.strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            # Treat a single <br> as whitespace and two consecutive ones as a paragraph break.
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in BLOCK_TAGS:
            while self._current.tag == "p" or self._current.tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close()
            self._end_block()
        mark = _mark(tag, attributes)
        if tag not in VOID and (
            tag in BLOCK_TAGS or mark and not attributes.endswith("/")
        ):
            path_hash = _hash(tag, self._current.path)
            self._current = Element(
                tag,
                mark,
                self._current,
                path_hash,
                path_hash,
                0,
                tag == "h1",
                mark == "main",
            )
            self.elements.append(self._current)
            self._open[tag] += 1
            # Save the parent's buffer so the text around an inline element stays in one block.
            self._current.interrupted, self._pieces = self._pieces, []

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if depth := self._open[tag]:
            while self._open[tag] == depth:
                self._close()
        elif tag == "p":
            self._end_block()

    def _close(self) -> None:
        self._end_block()
        element = self._current
        parent = self._current.parent
        self._open[element.tag] -= 1
        self._current, self._pieces = parent, element.interrupted
        parent.subtree = _hash(str(element.subtree), parent.subtree)
        parent.length += element.length
        parent.has_headline |= element.has_headline
        parent.has_main |= (
            element.has_main or element.mark == "article" and element.has_headline
        )

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                Block(text, self._current, self._linked > 0.6 * len(text))
            )
            self._current.subtree = _hash(text, self._current.subtree)
            self._current.length += len(text)
        self._pieces, self._linked = [], 0


def _propagate_marks(elements: list[Element]) -> None:
    """Propagate each element's mark to its descendants."""
    for element in elements[1:]:
        parent, mark = element.parent, element.mark
        if mark == "header":
            mark = None if parent.within and element.has_headline else "suspect"
        if mark == "suspect":
            # Forms and classes like `sidebar-layout` can wrap the whole page, so they are not always boilerplate.
            wraps_page = (
                element.has_main
                or element.has_headline
                and 3 * element.length > 2 * elements[0].length
            )
            mark = None if wraps_page else "furniture"
        element.is_furniture = parent.is_furniture or mark == "furniture"
        element.within = (
            {mark: element, **parent.within}
            if mark in ("article", "main")
            else parent.within
        )


def _find_marked_elements(
    elements: list[Element], content: list[Block], mark: str
) -> list[Element]:
    """Return the outermost elements with `mark`, provided there is exactly one or they contain most of the text."""
    marked = [
        element
        for element in elements
        if element.within.get(mark) is element and not element.is_furniture
    ]
    marked_length = sum(
        len(block.text) for block in content if mark in block.element.within
    )
    return (
        marked
        if len(marked) == 1
        or 2 * marked_length > sum(len(block.text) for block in content)
        else []
    )


def _find_article_container(
    elements: list[Element], content: list[Block]
) -> list[Element]:
    """Find the innermost element, if any, containing a headline, at least two more blocks and most of the text."""
    text_lengths, block_counts = Counter(), Counter()
    for block in content:
        text_lengths[block.element] += len(block.text)
        block_counts[block.element] += 1
    total_length = text_lengths.total()
    for element in reversed(elements[1:]):
        if (
            element.has_headline
            and block_counts[element] > 2
            and 2 * text_lengths[element] > total_length
        ):
            return [element]
        text_lengths[element.parent] += text_lengths[element]
        block_counts[element.parent] += block_counts[element]
    return []


def _with_descendants(elements: list[Element], roots: list[Element]) -> set[Element]:
    subtree_elements = set(roots)
    for element in elements:
        if element.parent in subtree_elements:
            subtree_elements.add(element)
    return subtree_elements


@lru_cache(maxsize=1024)
def _mark(tag: str, attributes: str) -> str | None:
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    role = values.get("role", "").lower()
    hidden = "hidden" in values or _HIDDEN_STYLE.search(values.get("style", ""))
    if hidden or tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES:
        return "furniture"
    if "main" in (tag, role):
        return "main"
    # Skip heading ids, which repeat the heading text, and content descriptors like `has-comments` or `tag-social`.
    names = f"{values.get('class', '')} {'' if re.fullmatch('h[1-6]', tag) else values.get('id', '')}".split()
    relevant_names = (
        name
        for name in names
        if not name.startswith(("category-", "has-", "no-", "tag-", "with-"))
    )
    words = {
        word.lower().rstrip("0123456789")
        for name in relevant_names
        for word in _NAME_WORD.findall(name)
    }
    if tag == "form" or words & BOILERPLATE_WORDS:
        return "suspect"
    if "article" in (tag, role) or values.get("itemprop") == "articleBody":
        return "article"
    return "header" if tag == "header" or "header" in words else None


def _hash(text: str, seed: int) -> int:
    # Keep 63 bits so the hash fits in a signed bigint column.
    return xxh3_64_intdigest(text.encode(), seed) >> 1
