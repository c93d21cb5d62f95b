"""Split a page into text lines using the standard library's streaming HTML parser.

A line is the text a browser would render as one block, regardless of line breaks in the source.
No DOM tree is built: each line only references its enclosing elements.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Block-level tags: prose elements, containers that group them, and tags that only break the line.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre".split()
)
CONTAINER_TAGS = frozenset("article body center div main section td".split())
_BREAK_TAGS = frozenset(
    "address aside br details dialog dl fieldset figure footer form header hgroup hr legend menu"
    " nav ol summary table tbody tfoot th thead tr ul".split()
)
_BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS | _BREAK_TAGS
# Void elements (no end tag), and elements whose text is not rendered as page content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template"
    " textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "dd": "dd dt",
    "dt": "dd dt",
    "li": "li",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright dialog footer header masthead menu"
    " modal nav navbar navigation newsletter notice pagination popup promo related replies reply"
    " share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" do not identify an element's role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"\S*(?<![a-z])(?:category|has|no|tag|with)[-_]\S*"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# These are not valid code points, and very long ones exceed Python's int conversion limit.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """An HTML element spanning the lines from ``first`` (inclusive) to ``stop`` (exclusive)."""

    tag: str
    classes: str
    parent: "Element | None"
    marks: frozenset[str]
    is_unseen: bool
    first: int
    stop: int = 0

    @property
    def kind(self) -> tuple["Element | None", str, str]:
        """A grouping key shared by siblings with the same tag and classes."""
        return self.parent, self.tag, self.classes


@dataclass(frozen=True)
class Line:
    """A block's text, its link character count, and the number of tags since the previous line."""

    text: str
    link_chars: int
    tags: int
    element: Element


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's lines and its block elements in document order, starting with the root."""
    parser = _LineParser()
    parser.feed(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", html))
    parser.close()
    return parser.lines, parser.elements


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("", "", None, frozenset(), False, 0)]
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._tags = self._link_chars = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        attributes = dict(attrs)
        if is_block:
            if not self._current.is_unseen:
                self._end_line()
            while self._current.tag in ("p", *_IMPLIED_END_TAGS.get(tag, "").split()):
                self._end_element()
        self._tags += 1
        if tag == "a":
            self._in_link = "href" in attributes
        if tag in _VOID_TAGS or tag == "html":
            return
        # Inside <pre>, classes such as "comment" are syntax highlighting, not boilerplate markers.
        markers = (
            frozenset()
            if self._open["pre"]
            else _find_boilerplate_markers(tag, attributes)
        )
        is_invisible = (
            tag in _INVISIBLE_TAGS
            or _is_hidden(attributes)
            or bool(markers and not is_block)
        )
        if is_block or is_invisible or self._current.is_unseen:
            is_invisible |= self._current.is_unseen
            classes = attributes.get("class") or ""
            self._current = Element(
                tag, classes, self._current, markers, is_invisible, len(self.lines)
            )
            self.elements.append(self._current)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        self._in_link &= tag != "a" and tag not in CONTAINER_TAGS
        if self._open[tag]:
            while self._end_element() != tag:
                continue

    def handle_data(self, data: str) -> None:
        if not self._current.is_unseen:
            self._parts.append(data)
            self._link_chars += len(data.strip()) * self._in_link

    def parse_html_declaration(self, i: int) -> int:
        # The base class fails on "<![" before an unknown keyword; browsers parse it as a comment.
        if self.rawdata.startswith("<![", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)

    def close(self) -> None:
        # If the page is truncated inside a tag or comment, avoid emitting that fragment as text.
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            super().close()
        while self._current.parent:
            self._end_element()
        self._end_line()
        self._current.stop = len(self.lines)

    def _end_element(self) -> str:
        element = self._current
        if not element.is_unseen:
            self._end_line()
        element.stop, self._current = len(self.lines), element.parent
        self._open[element.tag] -= 1
        return element.tag

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(Line(text, self._link_chars, self._tags, self._current))
            self._tags = 0
        self._parts, self._link_chars = [], 0


def _find_boilerplate_markers(
    tag: str, attributes: dict[str, str | None]
) -> frozenset[str]:
    markers = _BOILERPLATE_TAGS & {tag}
    if not attributes or tag in ("body", "main"):
        return markers
    # A heading's id is generated from its text, so it does not indicate the element's role.
    attr_names = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    attr_text = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(attributes.get(name) or "" for name in attr_names)
    )
    return markers | _BOILERPLATE_WORDS.intersection(
        map(str.lower, _NAME_WORD_PATTERN.findall(attr_text))
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
