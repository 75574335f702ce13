"""Convert a page's HTML parser events into lines of text, each with a tag count.

A line is the text between two block boundaries, regardless of line breaks in the source.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("article body center div form main section td".split())
_BLOCK_TAGS = (HEADINGS | CONTAINERS) | frozenset(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer"
    " header hgroup hr li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as text, followed by elements that hold page boilerplate.
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg"
    " template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = re.compile(
    r"(?<![a-z])(?:ad|advert|advertisement|advertising|alert|banner|breadcrumb|comment"
    r"|complementary|consent|contentinfo|cookie|dialog|disclaimer|footer|header|masthead|menu"
    r"|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|reply"
    r"|share|sidebar|social|sponsor|sponsored|subscribe|toolbar|widget)s?(?![a-z])"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
# Python rejects very long integer strings, and eight digits already exceed the Unicode range.
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{8})[0-9]*")
_COMMENT = re.compile(r"<!--(?:-?>|.*?(?:--[!\s]*+>|\Z))", re.DOTALL)
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}


@dataclass(eq=False)
class Element:
    """An HTML element used in line selection, spanning ``lines[first:end]``."""

    tag: str
    style_class: str
    parent: "Element | None"
    first: int
    end: int = 0
    is_furniture: bool = False
    is_unseen: bool = False
    holds_main: bool = False
    # The nearest block and container, and the outermost article. Each may be this element itself.
    block: "Element | None" = None
    container: "Element | None" = None
    article: "Element | None" = None


@dataclass(eq=False)
class Line:
    """A line of text, with counts of tags since the previous line and of characters in links."""

    text: str
    n_tags: int
    n_linked: int
    block: Element


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Parse a page into lines and block elements, tolerating unclosed, stray or misnested tags."""
    parser = _LineParser()
    parser.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html))
    parser.close()
    return parser.lines, parser.elements


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = Element("body", "", None, 0)
        root.block = root.container = root
        self.lines: list[Line] = []
        self.elements = [root]
        self._current = root
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._n_tags = self._n_linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in _BLOCK_TAGS or tag == "br":
            self._end_line()
        if tag in _BLOCK_TAGS and (
            self._current.block.is_unseen or not self._current.is_unseen
        ):
            while self._current.block.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close(self._current.block.tag)
        self._n_tags += 1
        if tag not in _VOID_TAGS:
            self._open(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if self._n_open[tag]:
            self._close(tag)
        elif tag in _BLOCK_TAGS:
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._current.is_unseen:
            self._parts.append(data)
            if self._n_open["a"]:
                self._n_linked += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def parse_comment(self, i: int, report: int = 1) -> int:
        """Skip a comment as browsers do: ``<!-->`` is complete, and an unclosed one runs to EOF."""
        return _COMMENT.match(self.rawdata, i).end()

    def close(self) -> None:
        """Finish parsing and discard any incomplete trailing tag.

        The base class may emit such a tag as text, and rescan to the end of input from each ``<``.
        """
        if _MARKUP_START.match(self.rawdata):
            self.rawdata = ""
        super().close()
        while self._current.parent is not None:
            self._close(self._current.tag)
        self._end_line()
        self._current.end = len(self.lines)

    def _open(self, tag: str, attrs: dict[str, str]) -> None:
        parent = self._current
        element = Element(tag, attrs.get("class", ""), parent, len(self.lines))
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.container = element if tag in CONTAINERS else parent.container
        element.article = parent.article or (element if tag == "article" else None)
        # Following the HTML standard, treat a nested article as a comment on the outer article.
        is_comment = tag == "article" and parent.article is not None
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS or is_comment or _has_boilerplate_attrs(attrs)
        )
        element.is_furniture = (
            is_boilerplate and tag in _BLOCK_TAGS and tag not in ("main", "h1")
        )
        is_inline_boilerplate = is_boilerplate and tag not in _BLOCK_TAGS
        element.is_unseen = (
            parent.is_unseen or is_inline_boilerplate or _is_hidden(tag, attrs)
        )
        if tag in _BLOCK_TAGS:
            self.elements.append(element)
        self._current = element
        self._n_open[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed descendants."""
        while True:
            element = self._current
            if element.tag in _BLOCK_TAGS:
                self._end_line()
            element.end = len(self.lines)
            self._current = element.parent
            self._current.holds_main |= element.holds_main or element.tag == "main"
            self._n_open[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if not self._parts or self._current.is_unseen:
            return
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(text, self._n_tags, self._n_linked, self._current.block)
            )
            self._n_tags = 0
        self._parts, self._n_linked = [], 0


def _has_boilerplate_attrs(attrs: dict[str, str]) -> bool:
    values = " ".join(attrs[name] for name in ("class", "id", "role") if name in attrs)
    return bool(
        values
        and _BOILERPLATE_WORDS.search(_CAMEL_CASE_BOUNDARY.sub(" ", values).lower())
    )


def _is_hidden(tag: str, attrs: dict[str, str]) -> bool:
    if tag in _HIDDEN_TAGS or "hidden" in attrs or attrs.get("aria-hidden") == "true":
        return True
    return "style" in attrs and _HIDDEN_STYLE.search(attrs["style"]) is not None
