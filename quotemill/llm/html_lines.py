"""Event-based HTML parsing that extracts one line of text per block element."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article body center div main section td".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure form hgroup hr li ol p pre summary "
    "table tbody tfoot th thead tr ul".split()
)
_BLOCK_TAGS = _HEADING_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS | _TEXT_BLOCK_TAGS
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright disclaimer footer header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
# Prefixes of modifier classes such as "has-sidebar" or "tag-cookies", which do not indicate boilerplate.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Container:
    """An element that groups blocks, spanning lines ``start`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    classes: str | None
    parent: "Container | None"
    start: int
    end: int = 0


class Line(NamedTuple):
    """The text of one block, with the number of tags since the previous line and the number of link characters.

    ``landmark`` is the enclosing ``article`` element, falling back to ``main``, if any. ``furniture`` flags definite
    boilerplate. ``suspicion`` counts the enclosing forms and elements with boilerplate-like names; it is a weaker
    signal because such an element may also wrap the whole page.
    """

    text: str
    tags: int
    link_chars: int
    furniture: bool
    suspicion: int
    heading: str | None
    container: Container
    landmark: Container | None


class _Element(NamedTuple):
    tag: str
    container: Container
    landmark: Container | None = None
    furniture: bool = False
    suspicion: int = 0
    unseen: bool = False
    in_article_header: bool = False


def parse_html_lines(html: str) -> list[Line]:
    """Parse a page into lines in document order, decoding character references and collapsing whitespace."""
    parser = _LineParser()
    # HTMLParser fails on unknown marked sections, which browsers treat as comments.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    return parser.lines


class _LineParser(HTMLParser):
    """HTML parser that tracks a stack of open elements and tolerates missing or unmatched end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self._stack = [_Element("", Container("body", None, None, 0))]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._tags = self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self._end_line()
            if tag != "br" and self._open["p"] and not self._stack[-1].unseen:
                self._close_through("p")
            while self._stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_through(self._stack[-1].tag)
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._stack.append(self._child(tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._open[tag]:
            self._close_through(tag)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._pieces.append(data)
            if self._open["a"]:
                self._link_chars += len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_line()
        self._close_through("")

    def _child(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        (
            _,
            container,
            landmark,
            is_boilerplate,
            suspect_count,
            is_skipped,
            in_article_header,
        ) = self._stack[-1]
        is_suspect = (
            tag == "form" or bool(attributes) and _has_boilerplate_name(tag, attributes)
        )
        if tag == "header" and landmark:
            in_article_header = True
        elif tag in _BOILERPLATE_TAGS:
            is_boilerplate = True
        elif (
            tag in _NON_TEXT_TAGS
            or (is_suspect and tag not in _BLOCK_TAGS)
            or (attributes and _is_hidden(tag, attributes))
        ):
            is_skipped = True
        if tag in _CONTAINER_TAGS:
            container = Container(
                tag, attributes.get("class"), container, len(self.lines)
            )
            if tag == "article":
                landmark = container
            elif not landmark and "main" in (tag, attributes.get("role")):
                landmark, suspect_count = container, 0
        return _Element(
            tag,
            container,
            landmark,
            is_boilerplate,
            suspect_count + is_suspect,
            is_skipped,
            in_article_header,
        )

    def _close_through(self, tag: str) -> None:
        while True:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self._end_line()
            element = self._stack.pop()
            self._open[element.tag] -= 1
            element.container.end = len(self.lines)
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            (
                tag,
                container,
                landmark,
                is_boilerplate,
                suspect_count,
                _,
                in_article_header,
            ) = self._stack[-1]
            heading = tag if tag in _HEADING_TAGS else None
            is_boilerplate = is_boilerplate or (in_article_header and not heading)
            line = Line(
                text,
                self._tags,
                self._link_chars,
                is_boilerplate,
                suspect_count,
                heading,
                container,
                landmark,
            )
            self.lines.append(line)
            self._tags = 0
        self._pieces, self._link_chars = [], 0


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    """Check whether an element is hidden. Ignore ``html`` and ``body``, which are only hidden until scripts run."""
    is_marked_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    )
    return bool(is_marked_hidden) and tag not in ("html", "body")


def _has_boilerplate_name(tag: str, attributes: dict[str, str | None]) -> bool:
    if tag in ("html", "body", "main", "h1"):
        return False
    names = " ".join(
        attributes.get(attribute) or "" for attribute in ("class", "id", "role")
    ).split()
    for name in names:
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        if not _BOILERPLATE_WORDS.isdisjoint(words) and words[0] not in _MODIFIER_WORDS:
            return True
    return False
