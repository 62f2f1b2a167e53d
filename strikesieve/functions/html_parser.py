"""Fallback table parser for HTML that the regex path can't handle: nested tables, hidden elements, row spans."""

import re
from html.parser import HTMLParser
from math import inf

# From the HTML standard: the elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Unicode whitespace, which unlike Python's definition excludes the four separator control characters.
_WHITESPACE_PATTERN = re.compile(r"[^\S\x1c-\x1f]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"(?:^|;)\s*display\s*:\s*none\s*(?:!\s*important\s*)?(?:;|$)", re.IGNORECASE
)
_SPAN_PATTERN = re.compile(r"\s*\+?([0-9]+)")


class _TableParser(HTMLParser):
    """Collects the sections of the first visible table with the given id, as (tag, rows of (attributes, text parts))."""

    def __init__(self, table_id: str):
        super().__init__()
        self.table_id = table_id
        self.sections = None
        self.open_tables = 0
        self.hidden_tag, self.open_hidden = None, 0
        self.rows = self.parts = None

    def handle_starttag(self, tag, attrs):
        attributes = dict(reversed(attrs))
        if self.open_hidden:
            self.open_hidden += tag == self.hidden_tag
        elif tag in ("script", "style") or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        ):
            self.hidden_tag, self.open_hidden = tag, int(tag not in _VOID_TAGS)
        elif tag == "table" and self.open_tables:
            self.open_tables += 1
        elif (
            tag == "table"
            and self.sections is None
            and attributes.get("id") == self.table_id
        ):
            self.sections, self.open_tables = [], 1
        elif tag == "br":
            self.handle_data(" ")
        elif self.open_tables == 1:
            self._open_part(tag, attributes)

    def _open_part(self, tag, attributes):
        if tag in ("thead", "tbody", "tfoot") or (tag == "tr" and self.rows is None):
            self.rows = []
            self.sections.append(("tbody" if tag == "tr" else tag, self.rows))
        if tag == "tr":
            self.rows.append([])
        elif tag in ("td", "th") and self.rows:
            self.parts = []
            self.rows[-1].append((attributes, self.parts))

    def handle_endtag(self, tag):
        if self.open_hidden:
            self.open_hidden -= tag == self.hidden_tag
            return
        if self.open_tables == 1 and tag in ("td", "th", "tr", "table"):
            self.parts = None
        if self.open_tables == 1 and tag in ("thead", "tbody", "tfoot"):
            self.rows = None
        if self.open_tables and tag == "table":
            self.open_tables -= 1

    def handle_data(self, data):
        if self.parts is not None and not self.open_hidden:
            self.parts.append(data)


def _parse_span(value: str | None, span_if_zero: float) -> float:
    span_match = value and _SPAN_PATTERN.match(value)
    return (float(span_match[1]) or span_if_zero) if span_match else 1


def _expand_cell_spans(
    rows: list, header_width: float, max_length: int
) -> list[list[str | None]]:
    """Expand a section's row and column spans into a grid of cell text, clipping column spans at `header_width`."""
    grid = [{} for _ in rows]
    for row_index, cells in enumerate(rows):
        start_col = 0
        for attributes, parts in cells:
            while start_col in grid[row_index]:
                start_col += 1
            text = (
                _WHITESPACE_PATTERN.sub(" ", "".join(parts)).strip(" ")[:max_length]
                or None
            )
            end_col = start_col + int(
                min(
                    _parse_span(attributes.get("colspan"), 1),
                    max(header_width - start_col, 1),
                )
            )
            for spanned_row in grid[
                row_index : row_index
                + int(min(_parse_span(attributes.get("rowspan"), inf), len(rows)))
            ]:
                for column in range(start_col, end_col):
                    spanned_row.setdefault(column, text)
            start_col = end_col
    return [
        [row.get(column) for column in range(max(row, default=-1) + 1)] for row in grid
    ]


def parse_table(html: str, table_id: str, max_length: int) -> dict | None:
    """Return the table's `headers` (None without a thead) and body and footer `records`, or None if not found."""
    parser = _TableParser(table_id)
    # Browsers treat "<![" as the start of a comment, but the standard library parser may reject it.
    parser.feed(html.replace("<![", "<!_["))
    parser.close()
    if parser.sections is None:
        return None
    sections = {"thead": [], "tbody": [], "tfoot": []}
    for tag, rows in parser.sections:
        sections[tag].append(rows)
    headers = (
        next(iter(_expand_cell_spans(sections["thead"][0][:1], inf, max_length)), [])
        if sections["thead"]
        else None
    )
    grids = (
        _expand_cell_spans(rows, len(headers or ()), max_length)
        for rows in sections["tbody"] + sections["tfoot"]
    )
    return {"headers": headers, "records": [row for grid in grids for row in grid]}
