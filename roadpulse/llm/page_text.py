"""Render web pages as plain text, laid out as a reader sees them.

The page is read once while a stack of open elements is kept. End tags that authors leave out
are implied, elements that are never shown are skipped, blocks start new lines, list items get
bullets or numbers, and table cells are aligned in columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import read_corpus

# Quotes count after an equals sign only, and one that is never closed is an ordinary character.
# Nothing is read twice, so broken tags take no longer than others.
_MARKUP = re.compile(
    r"<!--(?:.*?-->|.*)|<[!?][^>]*>?"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>?", re.DOTALL)
_SPACE = re.compile(r"[ \t\n\f\r]+")
_ATTRIBUTE = re.compile(r"([^\s/=\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']\S*)))?|\"[^\"]*\"|'[^']*'")
_HIDING_STYLE = re.compile(r"(?<![\w-])display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"(?<![\w-])visibility\s*:\s*(visible|hidden|collapse)", re.I)
_NUMBER = re.compile(r"\s*(\d{1,9})")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements whose content is text up to their own end tag.
RAW = {"script", "style", "textarea", "title", "xmp", "noembed", "noframes"}
NEVER_SHOWN = {"head", "script", "style", "title", "template", "noscript", "iframe", "object", "datalist",
               "noembed", "noframes", "audio", "video", "canvas"}
#: Elements set off by an empty line, and those that only start a new line.
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "pre", "blockquote", "table", "figure", "hr"}
LINES = {"address", "article", "aside", "body", "caption", "dd", "details", "div", "dt", "fieldset", "figcaption", "footer",
         "form", "header", "html", "legend", "li", "main", "nav", "option", "section", "summary", "center"}
#: Start tags that end an open element of the given kinds, searched up to the given borders.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "option": ({"option"}, {"select"}), "td": ({"td", "th"}, {"tr", "table"}),
        "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}), "tbody": ({"thead", "tbody"}, {"table"}),
        "tfoot": ({"thead", "tbody"}, {"table"}), "body": ({"head"}, {"html"})}
_ENDS_PARAGRAPH = (SPACED | LINES) - {"html", "body", "option"}


def _attributes(written: str) -> dict[str, str]:
    """Names and values of a start tag's attributes; of a repeated name the first counts."""
    found = {}
    for name, *values in _ATTRIBUTE.findall(written):
        if name:
            found.setdefault(name.lower(), unescape("".join(values)))
    return found


def _hides(attributes: dict[str, str]) -> bool:
    return ("hidden" in attributes or attributes.get("type", "").strip().lower() == "hidden"
            or bool(_HIDING_STYLE.search(attributes.get("style", ""))))


class _Flow:
    """Text of one block context: the page, or one table cell."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.space, self.prefix = 0, False, ""

    def line(self, breaks: int) -> None:
        self.breaks, self.space = max(self.breaks, breaks), False

    def add(self, text: str, keep_spaces: bool) -> None:
        if not keep_spaces:
            text = _SPACE.sub(" ", text)
            if text[:1] == " ":
                text, self.space = text[1:], True
            if not text:
                return
        if self.breaks or not self.parts:
            self.parts.append("\n" * (self.breaks if self.parts else 0) + self.prefix)
            self.prefix = ""
        elif self.space:
            self.parts.append(" ")
        self.breaks, self.space = 0, False
        if not keep_spaces and text[-1:] == " ":
            text, self.space = text[:-1], True
        self.parts.append(text)

    def text(self) -> str:
        return "".join(self.parts)


class _Page:
    def __init__(self) -> None:
        self.open: list[tuple[str, bool, bool, int]] = []
        #: Where each kind of element is open, innermost last.
        self.places: dict[str, list[int]] = {}
        self.hidden, self.pre, self.visible = 0, 0, True
        self.flows, self.tables, self.lists = [_Flow()], [], []

    def start(self, tag: str, written: str) -> None:
        attributes = _attributes(written) if written else {}
        if tag in ENDS:
            self._imply(*ENDS[tag])
        if tag in _ENDS_PARAGRAPH:
            self._imply({"p"}, {"td", "th", "table", "li", "body", "div", "blockquote"})
        hides = tag in NEVER_SHOWN or _hides(attributes)
        if not self.hidden and not hides:
            self._lay_out(tag, attributes)
        if tag not in VOID:
            span = _NUMBER.match(attributes.get("colspan", "")) if tag in ("td", "th") else None
            self.places.setdefault(tag, []).append(len(self.open))
            self.open.append((tag, hides, self.visible, max(1, min(1000, int(span[1]))) if span else 1))
            self.hidden += hides
            # Children inherit visibility, but may set their own.
            own = _VISIBILITY.findall(attributes.get("style", ""))
            self.visible = own[-1].lower() == "visible" if own else self.visible

    def _lay_out(self, tag: str, attributes: dict[str, str]) -> None:
        flow = self.flows[-1]
        if tag == "br":
            flow.breaks, flow.space = flow.breaks + 1, False
        elif tag in SPACED:
            flow.line(1 if tag in ("ul", "ol") and self.lists else 2)
        elif tag in LINES:
            flow.line(1)
        if tag == "pre":
            self.pre += 1
        elif tag in ("ul", "ol"):
            first = _NUMBER.match(attributes.get("start", ""))
            self.lists.append(int(first[1]) if first else 1 if tag == "ol" else None)
        elif tag == "li":
            number = self.lists[-1] if self.lists else None
            flow.prefix = "  " * max(0, len(self.lists) - 1) + ("- " if number is None else f"{number}. ")
            if number is not None:
                self.lists[-1] += 1
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.flows.append(_Flow())

    def end(self, tag: str) -> None:
        borders = set() if tag in ("table", "body", "html") else {"td", "th", "table"} - {tag}
        if tag in ("tr", "tbody", "thead", "tfoot"):
            borders = {"table"}
        self._imply({tag}, borders)

    def _imply(self, tags: set[str], borders: set[str]) -> None:
        """Close the innermost open element of ``tags`` and all inside it, unless a border comes first."""
        innermost = lambda kinds: max((self.places[tag][-1] for tag in kinds if self.places.get(tag)), default=-1)
        at = innermost(tags)
        if at > innermost(borders - tags):
            while len(self.open) > at:
                self.close()

    def close(self) -> None:
        """Close the innermost open element."""
        tag, hides, self.visible, span = self.open.pop()
        self.places[tag].pop()
        self.hidden -= hides
        if self.hidden or hides:
            return
        if tag in ("td", "th") and self.tables and len(self.flows) > 1:
            self.tables[-1][-1].append((_SPACE.sub(" ", self.flows.pop().text()), span))
        elif tag == "table" and self.tables:
            self._write_table(self.tables.pop())
        elif tag == "pre":
            self.pre -= 1
        elif tag in ("ul", "ol") and self.lists:
            self.lists.pop()
        if tag in SPACED:
            self.flows[-1].line(1 if tag in ("ul", "ol") and self.lists else 2)
        elif tag in LINES:
            self.flows[-1].line(1)

    def _write_table(self, rows: list[list[tuple[str, int]]]) -> None:
        """Write rows of cells, each a text and the columns it spans, so that columns line up."""
        rows = [row for row in rows if any(text for text, _ in row)]
        widths = [0] * max((sum(span for _, span in row) for row in rows), default=0)
        for row in rows:
            column = 0
            for text, span in row:
                if span == 1:
                    widths[column] = max(widths[column], len(text))
                column += span
        for row in rows:
            cells, column = [], 0
            for text, span in row:
                cells.append(text.ljust(sum(widths[column:column + span]) + 2 * (span - 1)))
                column += span
            self.flows[-1].add("  ".join(cells).rstrip(), True)
            self.flows[-1].line(1)

    def text(self, text: str) -> None:
        if self.visible and not self.hidden:
            self.flows[-1].add(unescape(text) if "&" in text else text, self.pre > 0)


def render(html: str | None) -> str:
    """All text of a page that a reader would see; empty for a null or empty page."""
    if not html:
        return ""
    page, at, raw_end = _Page(), 0, None
    while at < len(html):
        tag = _MARKUP.search(html, at)
        if not tag:
            page.text(html[at:])
            break
        if tag.start() > at:
            page.text(html[at:tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            page.end(name)
            continue
        page.start(name, tag[3])
        if name in RAW:
            raw_end = re.compile(rf"</{re.escape(name)}(?=[\s/>])", re.I).search(html, at)
            page.text(html[at:raw_end.start() if raw_end else len(html)])
            at = raw_end.start() if raw_end else len(html)
    while page.open:
        page.close()
    return page.flows[0].text().strip("\n")


def extract_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """The visible text of every page: the id, text and n_chars.

    Null and empty pages have empty texts; repeated rows are rendered alike; an empty table
    gives no rows; other columns are ignored.
    """
    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([render(html.as_py()) for html in batch.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], [id_column, "text"])

    return (pages.select(F.col(id_column).cast("long"), html_column)
            .mapInArrow(rendered, f"{id_column} long, text string")
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of all web pages."""
    return extract_text(read_corpus(spark, tables_dir, "pages"))
