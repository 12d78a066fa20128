"""Text lines of an HTML page, each with how surely the markup calls it main text."""

from __future__ import annotations

import re
from html.parser import HTMLParser

DROPPED, OPEN, MAIN, ARTICLE = range(4)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("head script style noscript template iframe object svg math audio video canvas".split())
ASIDE = frozenset("nav footer aside form button select textarea dialog menu".split())
BLOCKS = frozenset(
    """address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Words in the class, id or role of an element that holds no main text.
ASIDE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice pagination popup promo promoted
    related search share sharing sidebar skip social sponsor sponsored subscribe toolbar widget""".split()
)
COMMENT_NAMES = frozenset(("comment", "comments", "reply", "replies"))
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _Lines(HTMLParser):
    """Collects (line, level); unclosed elements end with the element around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int]] = []
        self.elements: list[int] = []
        self.element = 0
        self.open: list[tuple[str, int | None]] = []
        self.count: dict[str, int] = {}
        self.text: list[str] = []

    @property
    def level(self) -> int | None:
        """The level of text here, None where no text is ever shown."""
        return self.open[-1][1] if self.open else OPEN

    def flush(self) -> None:
        line = " ".join("".join(self.text).split())
        self.text.clear()
        if line and self.level is not None:
            self.lines.append((line, self.level))
            self.elements.append(self.element)

    def _level_of(self, tag: str, attributes: dict[str, str | None]) -> int | None:
        level = self.level
        if level is None or tag in UNSEEN or "hidden" in attributes:
            return None
        marks = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
        names = {word.lower() for word in _NAME.findall(marks)}
        inside = max(level, ARTICLE if tag == "article" else MAIN if tag == "main" or attributes.get("role") == "main" else OPEN)
        aside = names & (COMMENT_NAMES if tag in ("article", "main") else ASIDE_NAMES if tag not in ("html", "body") else set())
        if level == DROPPED or aside or tag in ASIDE or (tag == "header" and level == OPEN):
            return DROPPED
        return inside

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
        elif tag == "br":
            self.text.append(" ")
        if tag not in VOID:
            if tag in ("p", "li") and self.open and self.open[-1][0] == tag:
                self._close(tag)
            around, level = self.level, self._level_of(tag, dict(attrs))
            self.element += (level or DROPPED) > (around or DROPPED)
            self.open.append((tag, level))
            self.count[tag] = self.count.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash before the end closes only elements that are empty anyway

    def _close(self, tag: str) -> None:
        while True:
            last, _ = self.open.pop()
            self.count[last] -= 1
            if last == tag:
                break

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        if self.count.get(tag):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if self.level is not None:
            self.text.append(data)


def _read(html: str | None) -> _Lines:
    page = _Lines()
    page.feed(html or "")
    page.close()
    page.flush()
    return page


def read_lines(html: str | None) -> list[tuple[str, int]]:
    """The page's blocks of text in order, white space turned into single spaces, with their levels.

    ARTICLE and MAIN: inside such an element. OPEN: the markup does not tell. DROPPED: in a menu,
    header, footer, sidebar, form, notice, advert or among reader comments. Scripts, styles and
    hidden parts give no lines.
    """
    return _read(html).lines


def read_parts(html: str | None) -> tuple[list[str], list[int]]:
    """The page's lines, and for each the number of the part of possible main text it belongs to, or -1.

    Only lines of the page's highest level can be main text. Where the markup names articles, a part is
    one article; elsewhere, every line is a part of its own.
    """
    page = _read(html)
    top = max((level for _, level in page.lines), default=DROPPED)
    numbers = range(len(page.lines)) if top == OPEN else page.elements
    parts = [part if level == top > DROPPED else -1 for (_, level), part in zip(page.lines, numbers, strict=True)]
    return [line for line, _ in page.lines], parts
