"""Render web pages to the text that a reader sees, with its layout.

A tree builder closes the elements whose end tags HTML lets authors omit.  The
tree is then laid out: invisible elements are left out, white space collapses as in
a browser, blocks stand on lines of their own and paragraphs apart, list items get
their bullets or numbers, and table cells are aligned in columns.

Any input gives a result: unknown tags are inline, unmatched end tags are ignored,
and what is open at the end is closed.  NULL pages give NULL, empty ones an empty text.
Both steps use stacks of their own, so deep nesting is no problem, and take time in
proportion to the page, however broken it is.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Quotes delimit a value only directly after the equals sign; elsewhere, and where unclosed, they are ordinary signs.
ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>"'][^\s>]*+)))?+""")
MARKUP = re.compile(rf"""<(?:!--(?:.*?-->|(?P<unclosed>)) | [!?][^>]*+> |
                        (?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
                        (?P<attributes>(?:[\s/]++|{ATTRIBUTE.pattern})*+)>)""", re.S | re.X)
NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
SPACE = re.compile(r"[ \t\n\r\f]+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is text up to their end tag.
RAW = frozenset("script style textarea title iframe noembed noframes".split())
INVISIBLE = frozenset("head title script style template noscript iframe noembed noframes datalist area param rp".split())
#: What an open head may hold; anything else ends it.
HEAD_CONTENT = frozenset("base link meta title style script noscript template".split())
#: Line breaks before and after: 1 starts a new line, 2 leaves an empty one.
BLOCKS = dict.fromkeys("address article aside div dd details dialog dt fieldset figcaption footer form header "
                       "legend li main nav section summary tr caption option body html center search".split(), 1)
BLOCKS |= dict.fromkeys("p h1 h2 h3 h4 h5 h6 ul ol dl menu pre blockquote figure table hr".split(), 2)
#: A start tag ends the innermost open element of the first set, unless one of the second lies between.
LISTS, TABLE = frozenset({"ul", "ol", "menu"}), frozenset({"table"})
IMPLIED_ENDS = {
    "li": ({"li"}, LISTS), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, TABLE), "th": ({"td", "th"}, TABLE), "tr": ({"tr"}, TABLE), "caption": ({"caption"}, TABLE),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "caption"}, TABLE)),
    "rt": ({"rt", "rp"}, {"ruby"}), "rp": ({"rt", "rp"}, {"ruby"}), "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"}),
}
ENDS_PARAGRAPH = frozenset(BLOCKS) - {"li", "dt", "dd", "tr", "caption", "option", "legend", "body", "html"}
#: An end tag or implied end does not reach beyond these.
SCOPES = frozenset({"table", "td", "th", "caption", "template", "button"})


@dataclass
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)

    @property
    def displayed(self) -> bool:
        own = self.attributes
        return not (self.tag in INVISIBLE or own and ("hidden" in own or NOT_DISPLAYED.search(own.get("style", ""))))

    def seen(self, around: bool) -> bool:
        """Whether its own text is visible, given whether that of the element around it is."""
        styles = VISIBILITY.findall(self.attributes.get("style", "")) if self.attributes else ()
        return styles[-1].lower() == "visible" if styles else around

    def number(self, name: str, default: int) -> int:
        value = self.attributes.get(name, "").strip()
        return int(value) if re.fullmatch("-?[0-9]{1,8}", value) else default


def build_tree(html: str) -> Element:
    root = Element("html")
    open_ = [root]
    #: Where the open elements of each tag stand, so that none has to be searched for.
    places: dict[str, list[int]] = defaultdict(list)

    def enter(element: Element) -> None:
        places[element.tag].append(len(open_))
        open_.append(element)

    def leave(down_to: int) -> None:
        while len(open_) > down_to:
            places[open_.pop().tag].pop()

    def close(tags: set[str] | frozenset[str], barriers: set[str] | frozenset[str]) -> None:
        last = max((places[tag][-1] for tag in tags if places.get(tag)), default=0)
        if last and last >= max((places[tag][-1] for tag in barriers if places.get(tag)), default=0):
            leave(last)

    def add_text(text: str) -> None:
        if open_[-1].tag == "head" and SPACE.sub("", text):
            leave(len(open_) - 1)
        open_[-1].children.append(unescape(text))

    at, last = 0, html.rfind(">") + 1 or html.find("<!--") + 4  # no tag ends after this place
    while match := MARKUP.search(html, at, last):
        if match.start() > at:
            add_text(html[at : match.start()])
        at = match.end()
        if match["unclosed"] is not None:
            return root
        tag = (match["tag"] or "").lower()
        if match["end"]:
            close({tag}, SCOPES - {tag} if tag not in ("table", "tr", "tbody", "thead", "tfoot") else TABLE - {tag})
        elif tag:
            if open_[-1].tag == "head" and tag not in HEAD_CONTENT:
                leave(len(open_) - 1)
            if tag in ENDS_PARAGRAPH:
                close({"p"}, SCOPES)
            if tag in IMPLIED_ENDS:
                close(*IMPLIED_ENDS[tag])
            found = ATTRIBUTE.findall(match["attributes"]) if match["attributes"] else ()
            element = Element(tag, {name.lower(): unescape(a or b or c) for name, a, b, c in found})
            open_[-1].children.append(element)
            if tag in RAW:
                end = re.compile(f"</{tag}(?=[\\s/>])", re.I).search(html, at)
                stop = end.start() if end else len(html)
                element.children.append(unescape(html[at:stop]) if tag in ("title", "textarea") else html[at:stop])
                at = stop
                enter(element)
            elif tag not in VOID:
                enter(element)
    rest = html[at:].partition("<!--")[0] if open_[-1].tag not in RAW else html[at:]
    add_text(rest)
    return root


class Flow:
    """Text that runs on, with line breaks and spaces held back until more text follows."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks = 0
        self.space = False
        self.indent = ""
        self.marker = ""

    def new_line(self, breaks: int) -> None:
        self.breaks, self.space = max(self.breaks, breaks), False

    def _begin(self) -> None:
        if self.breaks or not self.parts:
            start = self.indent
            if self.marker:
                start, self.marker = start[: -len(self.marker)] + self.marker, ""
            self.parts.append("\n" * self.breaks * bool(self.parts) + start)
        elif self.space:
            self.parts.append(" ")
        self.breaks, self.space = 0, False

    def add(self, text: str) -> None:
        words = SPACE.sub(" ", text)
        self.space = self.space or words[:1] == " "
        if own := words.strip(" "):
            self._begin()
            self.parts.append(own)
            self.space = words[-1] == " "

    def add_lines(self, lines: list[str]) -> None:
        for at, line in enumerate(lines):
            if at:
                self.breaks = max(self.breaks, 1)
            self._begin()
            self.parts.append(line)

    def text(self) -> str:
        return "".join(self.parts)


def align(rows: list[list[str]]) -> list[str]:
    """Lines of a table whose columns are two spaces apart; cells may have several lines."""
    cells = [[c.split("\n") for c in row] for row in rows]
    widths: list[int] = []
    for row in cells:
        widths += [0] * (len(row) - len(widths))
        widths[: len(row)] = [max(w, *map(len, c)) for w, c in zip(widths, row, strict=False)]
    lines = []
    for row in cells:
        for at in range(max(map(len, row), default=0)):
            lines.append("  ".join((c[at] if at < len(c) else "").ljust(w)
                                   for c, w in zip(row, widths, strict=False)).rstrip())
    return lines


class Grid:
    """The rows of a table; cells go to the next column that no cell from a row above still covers."""

    def __init__(self) -> None:
        self.rows: list[list[str]] = []
        self.covered: list[int] = []
        self.below: list[int] = []

    def new_row(self) -> None:
        self.covered, self.below = self.below, [max(rows - 1, 0) for rows in self.below]
        self.rows.append([])

    def add(self, text: str, columns: int, rows: int) -> None:
        if not self.rows:
            self.new_row()
        row = self.rows[-1]
        while len(row) < len(self.covered) and self.covered[len(row)]:
            row.append("")
        if rows > 1:
            self.below += [0] * (len(row) + columns - len(self.below))
            self.below[len(row) : len(row) + columns] = [rows - 1] * columns
        row += [text] + [""] * (columns - 1)


def render(root: Element) -> str:
    """The visible text of a tree."""
    flows, tables, lists, verbatim, seen = [Flow()], [], [], 0, [True]
    waiting: list[tuple[Element | str, bool]] = [(root, False)]
    while waiting:
        node, leaving = waiting.pop()
        flow = flows[-1]
        if isinstance(node, str):
            if not seen[-1]:
                continue
            if verbatim:
                flow.add_lines(node.expandtabs().split("\n"))
            else:
                flow.add(node)
            continue
        tag = node.tag
        cell = tag in ("td", "th") and bool(tables)
        breaks = 1 if lists and tag in LISTS else BLOCKS.get(tag, 0)
        if not leaving:
            if not node.displayed:
                continue
            visible = node.seen(seen[-1])
            if tag == "br":
                flow.breaks, flow.space = flow.breaks + 1, False
                continue
            if tag == "img":
                flow.add(node.attributes.get("alt", "") if visible else "")
                continue
            seen.append(visible)
            if breaks:
                flow.new_line(breaks)
            if tag in LISTS:
                lists.append([tag == "ol", node.number("start", 1)])
            elif tag == "li":
                if lists:
                    lists[-1][1] = node.number("value", lists[-1][1])
                marker = f"{lists[-1][1]}. " if lists and lists[-1][0] else "- "
                if lists:
                    lists[-1][1] += 1
                flow.indent += " " * len(marker)
                flow.marker = node.attributes["marker"] = marker
            elif tag in ("blockquote", "dd"):
                flow.indent += "  "
            elif tag == "pre":
                verbatim += 1
            elif tag == "table":
                tables.append(Grid())
            elif tag == "tr" and tables:
                tables[-1].new_row()
            elif cell:
                flows.append(Flow())
            waiting.append((node, True))
            waiting += [(child, False) for child in reversed(node.children)]
            continue
        seen.pop()
        if tag in LISTS:
            lists.pop()
        elif tag == "li":
            flow.indent = flow.indent[: -len(node.attributes["marker"])]
            flow.marker = ""
        elif tag in ("blockquote", "dd"):
            flow.indent = flow.indent[:-2]
        elif tag == "pre":
            verbatim -= 1
        elif cell:
            columns, rows = (min(max(node.number(name, 1), 1), 1000) for name in ("colspan", "rowspan"))
            tables[-1].add(flows.pop().text(), columns, rows)
            continue
        elif tag == "table":
            rows = [row for row in tables.pop().rows if any(row)]
            flow.new_line(1)
            flow.add_lines(align(rows))
        if breaks:
            flow.new_line(1 if lists and tag in LISTS else breaks)
    return flows[0].text()


def html_to_text(html: str | Column) -> Column:
    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pd.Series([None if p is None else render(build_tree(p)) for p in pages], dtype=object)

    return text(html)


def page_text_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The visible text of every page."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    return pages.select("page_id", "url", html_to_text("html").alias("text"))
