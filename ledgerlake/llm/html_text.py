"""The visible text of web pages, laid out as a browser would show it.

A tree builder reads tags, closes elements where HTML implies their end, and drops what is not
displayed. Every element is laid out when it closes: blocks start on lines of their own, paragraphs
and headings keep a blank line around them, list items get their mark and indentation, and the cells
of a table stand in aligned columns.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlake.llm.batches import map_texts

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(?P<close>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^\"'<>])*+)>", re.S
)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_SPACES = re.compile(r"[ \t\n\r\f]+")

SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr menu".split())
BLOCKS = SPACED | set(
    "html body article aside section nav header footer main div address fieldset form details summary "
    "figcaption li dt dd tr td th thead tbody tfoot caption legend center search hgroup option optgroup".split()
)
NOT_SHOWN = set("head title script style template noscript noframes iframe object video audio canvas svg datalist".split())
RAW = {"script", "style", "textarea", "title", "iframe", "noframes"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Open elements that a start tag ends, and the elements beyond which it does not look.
IMPLIED = {
    **dict.fromkeys(BLOCKS - set("li dt dd tr td th thead tbody tfoot caption option optgroup".split()), ({"p"}, {"td", "th", "li", "table", "button"})),
    "li": ({"li"}, {"ul", "ol", "menu", "table"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl", "table"})),
    **dict.fromkeys(("td", "th"), ({"td", "th", "caption"}, {"tr", "table"})),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"})),
    "option": ({"option"}, {"select", "optgroup", "datalist"}),
    "optgroup": ({"optgroup", "option"}, {"select"}),
}
#: Rows that a cell can reach over at most.
TALLEST = 65_534
#: Open elements up to which layout goes, as in browsers; what lies deeper is shown on lines of its own there.
DEEPEST = 512


class Cells(list):
    """A table cell's lines, with an empty cell for each further column it covers, and the rows it reaches over."""

    height = 1


@dataclass
class Element:
    """An open element: what it holds so far is text, or laid-out lines with whether blank lines surround them."""

    tag: str
    displayed: bool = True
    visible: bool = True
    keeps_spaces: bool = False
    items: list[str | tuple[list[str], bool]] = field(default_factory=list)
    rows: list[list[list[str]]] = field(default_factory=list)
    number: int = 1
    span: int = 1
    height: int = 1
    covered: dict[int, int] = field(default_factory=dict)  # columns that cells above reach into, and for how many rows
    too_deep: bool = False  # its content goes straight to the element around it

    def lines(self) -> list[str]:
        """The content laid out: lines of text, blocks apart from each other."""
        result: list[str] = []
        spaced = False
        text: list[str] = []

        def flush() -> None:
            nonlocal spaced
            whole = "".join(text)
            text.clear()
            parts = whole.split("\n") if self.keeps_spaces else [_SPACES.sub(" ", p).strip(" ") for p in whole.split("\x0b")]
            if not any(p.strip() for p in parts):
                return
            if result and spaced:
                result.append("")
            result.extend(parts)
            spaced = False

        for item in self.items:
            if isinstance(item, str):
                text.append(item)
                continue
            flush()
            lines, apart = item
            if lines:
                if result and (apart or spaced):
                    result.append("")
                result.extend(lines)
                spaced = apart
        flush()
        while result and not result[-1]:
            result.pop()
        return result


def _aligned(rows: list[list[list[str]]]) -> list[str]:
    """Table rows as lines, with cells padded to their column's width; a cell of several lines stands by itself."""
    widths: dict[int, int] = {}
    for row in rows:
        if all(len(cell) <= 1 for cell in row):
            for i, cell in enumerate(row):
                widths[i] = max(widths.get(i, 0), len("".join(cell)))
    lines: list[str] = []
    for row in rows:
        if all(len(cell) <= 1 for cell in row):
            lines.append("  ".join("".join(cell).ljust(widths[i]) for i, cell in enumerate(row)).rstrip())
        else:
            lines.extend(line for cell in row for line in cell)
    return lines


def _row(cells: list[Cells], group: Element) -> list[list[str]]:
    """The cells of a row in their columns; where a cell above reaches down, an empty one stands."""
    row: list[list[str]] = []
    empty: list[str] = []
    below = {column: rows - 1 for column, rows in group.covered.items() if rows > 1}
    for cell in cells:
        while len(row) in group.covered:
            row.append(empty)
        if cell.height > 1:
            below.update(dict.fromkeys(range(len(row), len(row) + len(cell)), cell.height - 1))
        row.extend(cell)
    group.covered = below
    return row


def _close(stack: list[Element]) -> None:
    """Lay out the innermost element and hand it to the one around it."""
    element, parent = stack.pop(), stack[-1]
    tag = element.tag
    if not element.displayed:
        return
    if element.too_deep:
        if tag in BLOCKS:
            parent.items.append("\x0b")
    elif tag not in BLOCKS:
        parent.items.extend(element.items)
        parent.rows.extend(element.rows)
    elif tag in ("td", "th"):
        cells = Cells([element.lines()] + [[]] * (element.span - 1))
        cells.height = element.height
        parent.rows.append(cells)
    elif tag == "tr":
        parent.rows.append(_row(element.rows, parent))
        if lines := element.lines():
            parent.items.append((lines, False))
    elif tag in ("thead", "tbody", "tfoot"):
        parent.rows.extend(element.rows)
        parent.items.extend(element.items)
    elif tag == "table":
        parent.items.append((element.lines() + _aligned(element.rows), True))
    else:
        lines = element.lines() + _aligned(element.rows)
        if tag == "li" and lines:
            mark = f"{parent.number}. " if parent.tag == "ol" else "- "
            parent.number += 1
            lines = [(mark if i == 0 else " " * len(mark)) + line if line else "" for i, line in enumerate(lines)]
        elif tag == "dd":
            lines = ["  " + line if line else "" for line in lines]
        blocks = [apart for item in element.items if not isinstance(item, str) for _, apart in [item]]
        apart = tag in SPACED or (tag != "li" and bool(blocks) and (blocks[0] or blocks[-1]))
        nested = tag in ("ul", "ol", "menu") and any(e.tag == "li" for e in stack)
        parent.items.append((lines, apart and not nested))


def _opened(tag: str, attributes: str, parent: Element) -> Element:
    given = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)} if attributes.strip(" /") else {}
    style = _SPACES.sub("", given.get("style", "")).lower()
    displayed = parent.displayed and tag not in NOT_SHOWN and "hidden" not in given and "display:none" not in style
    displayed = displayed and not (tag == "dialog" and "open" not in given)
    visible = "visibility:visible" in style or (parent.visible and "visibility:hidden" not in style and "visibility:collapse" not in style)
    element = Element(tag, displayed, visible, parent.keeps_spaces or tag in ("pre", "textarea"))
    if tag == "ol" and given.get("start", "").isdecimal():
        element.number = int(given["start"][:9])
    if given.get("colspan", "").isdecimal():
        element.span = min(max(int(given["colspan"][:4]), 1), 1000)
    if given.get("rowspan", "").isdecimal():
        element.height = min(int(given["rowspan"][:6]), TALLEST) or TALLEST  # 0: all rows that follow in its group
    return element


def visible_text(html: str) -> str:
    """All text that a page displays, with its layout kept in lines and spaces."""
    stack, at = [Element("#page")], 0
    open_tags: dict[str, int] = {}

    def add(text: str) -> None:
        top = stack[-1]
        if text and top.displayed and top.visible:
            top.items.append(unescape(text).replace("\x0b", " ") if "&" in text else text.replace("\x0b", " "))

    def close() -> None:
        open_tags[stack[-1].tag] -= 1
        _close(stack)

    last = html.rfind(">")  # no tag ends after it
    while at <= last and (token := _TOKEN.search(html, at)):
        add(html[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if token["close"]:
            if open_tags.get(tag):
                limits = {"td", "th", "table"} if tag not in BLOCKS else {"table"} if tag not in ("table", "html", "body") else set()
                for element in islice(reversed(stack), len(stack) - 1):
                    if element.tag == tag:
                        while stack[-1] is not element:
                            close()
                        close()
                        break
                    if element.tag in limits and element.displayed:
                        break
            continue
        ended, limits = IMPLIED.get(tag, ((), ()))
        if any(open_tags.get(e) for e in ended):
            outermost = None
            for element in islice(reversed(stack), len(stack) - 1):
                if element.tag in limits:
                    break
                if element.tag in ended:
                    outermost = element
            if outermost is not None:
                while stack[-1] is not outermost:
                    close()
                close()
        if tag == "br":
            add("\n" if stack[-1].keeps_spaces else "")
            if not stack[-1].keeps_spaces and stack[-1].displayed:
                stack[-1].items.append("\x0b")
        if tag in VOID:
            continue
        element, parent = _opened(tag, token["attributes"], stack[-1]), stack[-1]
        if len(stack) > DEEPEST and parent.displayed and element.displayed:
            element.too_deep, element.items, element.rows = True, parent.items, parent.rows
            if tag in BLOCKS:
                parent.items.append("\x0b")
        stack.append(element)
        open_tags[tag] = open_tags.get(tag, 0) + 1
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.I).search(html, at)
            if tag == "textarea":
                add(html[at : end.start() if end else len(html)])
            at = end.start() if end else len(html)
    add(html[at:])
    while len(stack) > 1:
        close()
    return "\n".join(stack[0].lines() + _aligned(stack[0].rows))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``text`` and ``n_chars`` per row of ``pages`` (``page_id``, ``html``).

    A null or empty page has an empty text. Repeated rows and null ids stay as they are; an empty table gives
    an empty result; other columns are ignored.
    """

    def rows(batch: pa.RecordBatch, sources: list[str]) -> pa.RecordBatch:
        texts = list(map(visible_text, sources))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())], ["page_id", "text", "n_chars"]
        )

    id_type = pages.schema["page_id"].dataType.simpleString()
    return map_texts(pages, rows, f"page_id {id_type}, text string, n_chars bigint", ("page_id", "html"))
