"""Extract the text lines of an HTML page, dropping boilerplate identified by its markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

# Tag categories: inline, void (no content), boilerplate (never main text), prose, and tags that
# implicitly close an open element of the same name.
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label
    mark nobr picture q rp rt ruby s samp small source span strike strong sub sup svg time tt u var
    wbr""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form menu nav object select svg template
    video""".split()
)
PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())

# ARIA roles and class or id keywords that indicate boilerplate.
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies footer masthead menu nav navbar navigation newsletter notice
    popup promo related share sidebar social sponsor sponsored subscribe""".split()
)
# Classes containing these words describe the layout or topic (e.g. "has-sidebar") and are ignored.
QUALIFIERS = frozenset("category has no tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<raw>iframe|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*>?|\Z)
    | <(?P<end>/?)(?P<name>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Numeric character references far outside the Unicode range, which Python can fail to parse.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")

# A higher priority means the element is a stronger signal of main text.
_CONTENT_PRIORITY = {"main": 1, "article": 2}


class Line(NamedTuple):
    """The text of a block element. `certain` is true for prose inside an `<article>`."""

    text: str
    certain: bool


class _Element(NamedTuple):
    name: str
    is_furniture: bool
    closeness: int
    is_prose: bool


def extract_text_lines(page: str | None) -> list[Line]:
    """Return candidate main-text blocks in order, with entities decoded and whitespace collapsed.

    If the page has text in an `<article>`, or failing that in `<main>`, only that text is returned.
    Unclosed and unmatched tags are tolerated. Runtime is linear in the length of the page.
    """
    page = page or ""
    extractor = _LineExtractor()
    position = 0
    for markup in _MARKUP_PATTERN.finditer(page):
        extractor.add_text(page[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            extractor.close(markup["name"].lower())
        elif markup["name"]:
            extractor.open(markup["name"].lower(), markup["attributes"])
    extractor.add_text(page[position:])
    extractor.end_line()
    return extractor.lines[max(extractor.lines)] if extractor.lines else []


class _LineExtractor:
    """Tracks the stack of open elements and groups text lines by content priority."""

    def __init__(self) -> None:
        self.lines: dict[int, list[Line]] = {}
        self._stack = [_Element("", False, 0, False)]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []

    def add_text(self, text: str) -> None:
        if text and not self._stack[-1].is_furniture:
            self._parts.append(
                html.unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", text))
            )

    def end_line(self) -> None:
        if self._parts and not self._stack[-1].is_furniture:
            text = " ".join("".join(self._parts).split())
            element = self._stack[-1]
            self._parts.clear()
            if text:
                is_content = (
                    element.is_prose
                    and element.closeness == _CONTENT_PRIORITY["article"]
                )
                self.lines.setdefault(element.closeness, []).append(
                    Line(text, is_content)
                )

    def open(self, name: str, attributes: str) -> None:
        if name not in INLINE_TAGS:
            self.end_line()
            if name not in VOID_TAGS and not self._n_open["svg"]:
                self.close("p")
        if name in VOID_TAGS or attributes.endswith("/") and name in BOILERPLATE_TAGS:
            return
        if name in IMPLICITLY_CLOSED_TAGS and self._stack[-1].name == name:
            self.close(name)
        parent = self._stack[-1]
        # Exempt <main>: some sites wrap the whole page in a form or a sidebar-named container.
        in_boilerplate = parent.is_furniture and name != "main"
        is_boilerplate = in_boilerplate or _is_boilerplate(
            name, attributes, parent.closeness > 0
        )
        priority = max(parent.closeness, _CONTENT_PRIORITY.get(name, 0))
        self._stack.append(
            _Element(
                name, is_boilerplate, priority, parent.is_prose or name in PROSE_TAGS
            )
        )
        self._n_open[name] += 1

    def close(self, name: str) -> None:
        remaining = max(self._n_open[name] - 1, 0)
        while self._n_open[name] > remaining:
            if self._stack[-1].name not in INLINE_TAGS:
                self.end_line()
            self._n_open[self._stack.pop().name] -= 1
        if name not in INLINE_TAGS:
            self.end_line()


def _is_boilerplate(name: str, attributes: str, in_main_text: bool) -> bool:
    """Check if an element is boilerplate. Headers in the main text hold the title and are kept."""
    if name in BOILERPLATE_TAGS or name == "header" and not in_main_text:
        return True
    if not attributes or name in ("html", "body", "main"):
        return False
    attrs = {
        key: value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    if "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")):
        return True
    labels = f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
    label_tokens = [set(re.findall("[a-z]+", label)) for label in labels]
    words = set().union(*(tokens for tokens in label_tokens if not tokens & QUALIFIERS))
    is_site_header = "header" in words and not in_main_text
    return (
        is_site_header
        or bool(words & BOILERPLATE_KEYWORDS)
        or attrs.get("role") in BOILERPLATE_ROLES
    )
