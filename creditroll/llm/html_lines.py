"""Parse HTML into text lines and blank separator lines.

Only content that is not visible as text is removed. Tag, class, id and role hints never remove text:
they separate a block and lower its weight. Text density then determines which blocks are kept (see
`html_text`).
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Sliding window size for text density. This many consecutive blank lines end a text region.
WINDOW_LINES = 3

# Tags grouped by how they affect the text inside and around them.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCK_TAGS = HEADING_TAGS | set(
    "address blockquote body br caption dd details dl dt figcaption figure hr li ol p pre summary "
    "table th tr ul".split()
)
CONTAINER_TAGS = set("article center div main section td".split())
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
WIDGET_TAGS = set("audio button canvas object select svg template video".split())

# Keywords in a class, id or role that suggest ads, boilerplate or main content.
ADVERT_WORDS = set(
    "ad ads advert advertisement advertising adverts sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | set(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies dialog disqus footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo related replies reply share sharing sidebar signup "
    "social subscribe toolbar topbar widget".split()
)
CONTENT_WORDS = set(
    "article blog content entry layout main post story wrap wrapper".split()
)

# Classes with these words describe the page's state or topic, e.g. `has-sidebar` or `tag-menu`.
STATE_WORDS = set("category has is no tag with without".split())

# Text weights for boilerplate, and for apparent boilerplate that might wrap the article.
BOILERPLATE_WEIGHT = 1 / 6
AMBIGUOUS_WEIGHT = 1 / 2

SENTENCE_END = re.compile("[.!?…。！？][\"'”’»)]?$")

_TAG = re.compile(
    r"""<(?:(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_BLOCK_TAGS = TEXT_BLOCK_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS
_NAME_HINT_TAGS = _BLOCK_TAGS - {"body", "th", "tr"}


@dataclass(slots=True, eq=False, repr=False)
class Box:
    """A layout tree node: the page root, a container, or a block with boilerplate hints.

    Boxes are numbered in pre-order, with descendants numbered up to `last`. Boxes with the same path
    of tags, classes and ids share a `layout` hash. `furniture` and `article` are the nearest
    enclosing boilerplate and article boxes.
    """

    parent: Box | None = None
    number: int = 0
    last: float = math.inf
    layout: int = 0
    has_class: bool = False
    has_blocks: bool = False
    weight: float = 1
    marks: frozenset[str] = frozenset()
    furniture: Box | None = None
    article: Box | None = None

    def holds(self, other: Box) -> bool:
        return self.number <= other.number <= self.last


class Line(NamedTuple):
    """A block of text. `length` excludes link text unless the block looks like prose."""

    text: str = ""
    length: int = 0
    tag: str = ""
    box: Box | None = None


def strip_markup(html: str) -> list[Line]:
    """Parse a page into lines, dropping scripts, styles, comments, controls and hidden elements."""
    parser, position = _PageParser(), 0
    while tag_match := _TAG.search(html, position):
        parser.add_text(html[position : tag_match.start()])
        position = tag_match.end()
        is_end_tag, tag, attributes = tag_match.groups("")
        tag = tag.lower()
        if is_end_tag:
            parser.close(tag)
        elif tag in RAW_TEXT_TAGS and not attributes.endswith("/"):
            position = _RAW_TEXT_END[tag].search(html, position).end()
        elif tag:
            parser.open(tag, attributes)
    parser.add_text(html[position:])
    parser.end_line()
    return parser.lines


class _Element(NamedTuple):
    tag: str
    block_tag: str
    box: Box
    is_hidden: bool = False
    is_link: bool = False


class _PageParser:
    """Collects lines from start and end tag events, tolerating malformed nesting.

    A container boundary emits one blank line if the container has only text, or two if it has child
    blocks. This keeps individually wrapped paragraphs together while separating layout sections.
    An article or boilerplate boundary emits a full window of blank lines.
    """

    def __init__(self):
        self.lines: list[Line] = []
        self.stack = [_Element("", "", Box(has_blocks=True))]
        self.open_tags: Counter[str] = Counter()
        self.parts: list[str] = []
        self.unlinked_length = self.links = self.boxes = 0

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self.stack[-1].is_hidden:
            self.parts.append(text := unescape(raw_text))
            self.unlinked_length += 0 if self.stack[-1].is_link else len(text.strip())

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._begin_block(tag)
        if tag in VOID_TAGS or (
            raw_attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        parent = self.stack[-1]
        is_link = tag == "a" and "href" in attributes
        is_hidden = (
            parent.is_hidden or tag in WIDGET_TAGS or _is_hidden(tag, attributes)
        )
        can_be_box = tag in _NAME_HINT_TAGS and not is_hidden
        box = self._box(tag, attributes, parent.box) if can_be_box else parent.box
        block_tag = tag if tag in _BLOCK_TAGS else parent.block_tag
        self.stack.append(
            _Element(tag, block_tag, box, is_hidden, parent.is_link or is_link)
        )
        self.open_tags[tag] += 1
        self.links += is_link

    def close(self, tag: str) -> None:
        """Close the innermost element with this tag, along with any unclosed descendants."""
        if tag in _BLOCK_TAGS:
            self.end_line()
        while self.open_tags[tag]:
            if self.stack[-1].tag in _BLOCK_TAGS:
                self.end_line()
            element = self.stack.pop()
            self.open_tags[element.tag] -= 1
            if element.box is not self.stack[-1].box:
                element.box.last = self.boxes
                self._add_edge(element.box, 1 + element.box.has_blocks)
            if element.tag == tag:
                return

    def end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            _, tag, box, *_ = self.stack[-1]
            is_paragraph = self.links <= 1 and (tag == "p" or tag in HEADING_TAGS)
            is_prose = is_paragraph or SENTENCE_END.search(text[-2:])
            # A heading in a nested header belongs to the container, unlike its bylines and buttons.
            if (
                tag in HEADING_TAGS
                and box.furniture
                and box.furniture.marks == {"header"}
            ):
                box = box.furniture.parent if box.furniture.parent.parent else box
            length = len(text) if is_prose else min(self.unlinked_length, len(text))
            self.lines.append(Line(text, length, tag, box))
        self.parts, self.unlinked_length, self.links = [], 0, 0

    def _begin_block(self, tag: str) -> None:
        self.end_line()
        if tag == "br":
            return
        # Implicitly close elements whose end tags are optional.
        self.close("p")
        if tag in ("li", "dd", "dt", "td", "th") and self.stack[-1].tag == tag:
            self.close(tag)
        if not (box := self.stack[-1].box).has_blocks:
            box.has_blocks = True
            self._add_edge(box, 1)

    def _box(self, tag: str, attributes: dict[str, str], parent: Box) -> Box:
        """Create a box for a container, article or boilerplate element; otherwise return `parent`."""
        words = _extract_name_words(tag, attributes)
        boilerplate_hints = frozenset(
            {tag} & BOILERPLATE_TAGS | words & BOILERPLATE_WORDS
        )
        is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
        if not (boilerplate_hints or is_article or tag in CONTAINER_TAGS):
            return parent
        self.boxes += 1
        box = Box(
            parent, self.boxes, has_class="class" in attributes, marks=boilerplate_hints
        )
        box.layout = hash((parent.layout, tag, *map(attributes.get, ("class", "id"))))
        box.article = (
            box if tag == "article" else parent.article or (box if is_article else None)
        )
        box.furniture, box.weight = parent.furniture, parent.weight
        # Following the HTML spec, treat a nested article as a comment on the outer article.
        if boilerplate_hints or (tag == "article" and parent.article):
            may_wrap_content = (
                tag in ("article", "form", "main") or words & CONTENT_WORDS
            )
            box.furniture = box
            box.weight *= AMBIGUOUS_WEIGHT if may_wrap_content else BOILERPLATE_WEIGHT
        self._add_edge(box, 1)
        return box

    def _add_edge(self, box: Box, num_blank_lines: int) -> None:
        """Emit blank lines at a box boundary, except for layout containers within an article."""
        if box is box.furniture or box is box.article:
            self.lines += [Line()] * WINDOW_LINES
        elif not box.article:
            self.lines += [Line()] * num_blank_lines


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether an element is hidden. Page-level tags are exempt, as scripts reveal them later."""
    if not attributes or tag in ("html", "body", "main"):
        return False
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def _extract_name_words(tag: str, attributes: dict[str, str]) -> set[str]:
    # Ignore heading ids because they repeat the heading text.
    attr_names = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    hint_words = set()
    for name in " ".join(
        attributes.get(attr_name, "") for attr_name in attr_names
    ).split():
        words = {word.lower() for word in _NAME_PART.findall(name)}
        hint_words |= words if words.isdisjoint(STATE_WORDS) else set()
    return hint_words
