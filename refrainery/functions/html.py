"""Extract values from an HTML column.

Spark's ``xpath`` requires well-formed XML, so crawled pages are parsed with the standard library's lenient
HTML parser instead, one Arrow batch at a time. Selectors are ``xml.etree`` paths such as
``.//h2[@class='name']/a``. Values are returned raw and cleaned downstream in Spark.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Mapping
from html import unescape
from html.entities import html5
from html.parser import HTMLParser
from typing import Any, NamedTuple
from xml.etree.ElementTree import Element, SubElement

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Element categories from the HTML standard that determine where an unclosed element ends.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SCOPE_TAGS = frozenset("caption object table td template th".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote center dd details div dl dt fieldset figcaption figure footer form "
    "header hr li main menu nav ol p pre section summary table ul".split()
)
LIST_SCOPE_TAGS = SCOPE_TAGS | BLOCK_TAGS - {"address", "div", "p"}
# Start tag -> (tags it implicitly closes, scope boundary tags that stop the search).
IMPLIED_END_TAGS = {
    "a": ({"a"}, SCOPE_TAGS | BLOCK_TAGS),
    "dd": ({"dd", "dt"}, LIST_SCOPE_TAGS),
    "dt": ({"dd", "dt"}, LIST_SCOPE_TAGS),
    "li": ({"li"}, LIST_SCOPE_TAGS),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
NAMED_ENTITY = re.compile(r"&([a-zA-Z][a-zA-Z0-9]*[;=]?)")
OVERLONG_CODE_POINT = re.compile(r"&#[0-9]{100,};?")
UNFINISHED_MARKUP = re.compile(r"<[a-zA-Z!?]|</.")


class Page(HTMLParser):
    """An HTML page parsed into an element tree and a list of text nodes, both in document order."""

    CDATA_CONTENT_ELEMENTS = ("iframe", "script", "style", "textarea", "title")

    def __init__(self, html: str):
        super().__init__()
        self.root = Element("document")
        self.texts: list[tuple[Element | None, list[str]]] = []
        self.text_from: dict[Element, int] = {self.root: 0}
        self.text_until: dict[Element, int] = {}
        self._open = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._in_text = False
        self.feed(
            OVERLONG_CODE_POINT.sub("\N{REPLACEMENT CHARACTER}", html)
            .replace("\r\n", "\n")
            .replace("\r", "\n")
        )
        if not UNFINISHED_MARKUP.match(self.rawdata):
            self.close()

    def handle_starttag(self, tag, attrs):
        raw_tag = self.get_starttag_text()
        if (
            "&" in raw_tag
            and (escaped := NAMED_ENTITY.sub(_escape_unless_entity, raw_tag)) != raw_tag
        ):
            attrs = Page(escaped).root[0].items()
        if tag in IMPLIED_END_TAGS:
            self._end(*IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._end({"p"}, BLOCK_TAGS)
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            self._end(HEADING_TAGS, ())
        element = SubElement(
            self._open[-1], tag, {name: value or "" for name, value in reversed(attrs)}
        )
        self.text_from[element] = len(self.texts)
        self._in_text = False
        if tag == "br":
            self.texts.append((None, [" "]))
        if tag in VOID_TAGS:
            self.text_until[element] = len(self.texts)
        else:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self._innermost(("math", "svg")):
            self._end({tag}, ())

    def handle_endtag(self, tag):
        if tag == "br":
            self.texts.append((None, [" "]))
            self._in_text = False
        elif tag in SCOPE_TAGS or tag in ("tbody", "tfoot", "thead", "tr"):
            self._end({tag}, {"table"})
        elif tag in BLOCK_TAGS:
            self._end(HEADING_TAGS if tag in HEADING_TAGS else {tag}, SCOPE_TAGS)
        elif tag not in ("body", "html"):
            self._end({tag}, BLOCK_TAGS)

    def handle_data(self, data):
        parent = self._open[-1]
        if not self._in_text:
            self.texts.append((parent, []))
            self._in_text = True
        self.texts[-1][1].append(
            unescape(data) if parent.tag in ("textarea", "title") else data
        )

    def handle_comment(self, data):
        self._in_text = False

    handle_pi = handle_comment

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i, report)

    def _end(self, tags, boundary_tags):
        """Close the innermost open element in ``tags`` and its open descendants, unless one is a scope boundary."""
        depth = self._innermost(tags)
        if depth and (
            depth == len(self._open) - 1 or depth >= self._innermost(boundary_tags)
        ):
            while len(self._open) > depth:
                closed_element = self._open.pop()
                self._depths[closed_element.tag].pop()
                self.text_until[closed_element] = len(self.texts)
            self._in_text = False

    def _innermost(self, tags) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none, without scanning the stack."""
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )


def _escape_unless_entity(match: re.Match) -> str:
    """Escape non-entity ampersands so URL parameters like ``&copy=1`` and ``&region`` are preserved in attributes."""
    return match[0] if match[1] in html5 else f"&amp;{match[1]}"


def _select(scope: Element, selector: str) -> list[Element]:
    matches = set(scope.iterfind(selector))
    return (
        [element for element in scope.iter() if element in matches]
        if len(matches) > 1
        else list(matches)
    )


class Field(NamedTuple):
    """A field to extract from a page: its Arrow type and a function that reads it relative to a given element."""

    type: pa.DataType
    read: Callable[[Page, Element], Any]


def select_attributes(selector: str, name: str) -> Field:
    """Build a field that extracts the attribute ``name`` from every matching element that has it."""

    def read(page: Page, scope: Element) -> list[str]:
        return [
            element.get(name)
            for element in _select(scope, selector)
            if name in element.attrib
        ]

    return Field(pa.list_(pa.string()), read)


def select_own_texts(selector: str) -> Field:
    """Build a field that extracts the direct child text nodes of every matching element."""

    def read(page: Page, scope: Element) -> list[str]:
        matches = set(scope.iterfind(selector))
        return [
            "".join(fragments) for parent, fragments in page.texts if parent in matches
        ]

    return Field(pa.list_(pa.string()), read)


def select_full_text(selector: str) -> Field:
    """Build a field that extracts all text in the first match, or null if there is none. ``br`` becomes a space."""

    def read(page: Page, scope: Element) -> str | None:
        matches = _select(scope, selector)
        if not matches:
            return None
        nodes = page.texts[page.text_from[matches[0]] : page.text_until.get(matches[0])]
        return "".join(fragment for _, fragments in nodes for fragment in fragments)

    return Field(pa.string(), read)


def select_structs(selector: str, fields: Mapping[str, Field]) -> Field:
    """Build a field that extracts one struct per matching element, reading ``fields`` relative to that element."""
    item = _struct_field(fields)
    return Field(
        pa.list_(item.type),
        lambda page, scope: [item.read(page, e) for e in _select(scope, selector)],
    )


def _struct_field(fields: Mapping[str, Field]) -> Field:
    return Field(
        pa.struct([(name, field.type) for name, field in fields.items()]),
        lambda page, scope: {
            name: field.read(page, scope) for name, field in fields.items()
        },
    )


def extract(html: Column | str, fields: Mapping[str, Field]) -> Column:
    """Extract ``fields`` into a struct column, parsing each page once. Null is treated as an empty page."""
    return extract_by_kind(html, F.lit("any"), {"any": fields})


def extract_by_kind(
    html: Column | str, kind: Column | str, fields: Mapping[str, Mapping[str, Field]]
) -> Column:
    """Extract the ``fields`` for each page's ``kind`` into one combined struct. Fields of other kinds are null."""
    readers = {name: _struct_field(spec).read for name, spec in fields.items()}
    result_type = _struct_field(
        {name: field for spec in fields.values() for name, field in spec.items()}
    ).type

    @F.arrow_udf(from_arrow_type(result_type))
    def extract_fields(batch: pa.Array, kinds: pa.Array) -> pa.Array:
        pages = (Page(text or "") for text in batch.to_pylist())
        return pa.array(
            [
                readers[key](page, page.root)
                for page, key in zip(pages, kinds.to_pylist())
            ],
            result_type,
        )

    return extract_fields(html, kind)
