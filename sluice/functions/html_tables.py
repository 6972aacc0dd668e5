"""Cells of every HTML table of a page, on the grid that row and column spans define.

Per-page helper for the web-page jobs, built on the standard library's ``html.parser``.
Tables are numbered in order of their opening tag (nested ones included); each ``<tr>`` is a
grid row; a cell with ``rowspan``/``colspan`` fills every slot it covers with its text. Cell
text has tags removed, entities decoded and white space (no-break space included) collapsed;
empty text becomes None.
"""

from __future__ import annotations

from html.parser import HTMLParser


MOST_COLUMNS = 1000  # the HTML standard's own limit of a colspan


def _span(attrs, name: str) -> int:
    for k, v in attrs:
        if k == name:
            try:
                return max(1, int(str(v).strip()))
            except ValueError:
                return 1
    return 1


class _Table:
    def __init__(self, index: int):
        self.index = index
        self.row = -1
        self.col = 0
        self.busy_until: dict[int, int] = {}  # by column: the first row that no cell above reaches
        self.cells: list[tuple[int, int, int, int, bool, str | None]] = []
        self.rows_seen = 0


class _Cell:
    def __init__(self, table: _Table, is_header: bool, rowspan: int, colspan: int):
        self.table, self.is_header, self.rowspan, self.colspan = table, is_header, rowspan, colspan
        self.parts: list[str] = []


class _Parser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.count = 0
        self.tables: list[_Table] = []
        self.stack: list[_Table] = []
        self.cells: list[_Cell] = []
        self.done: list[_Table] = []

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            t = _Table(self.count)
            self.count += 1
            self.stack.append(t)
            self.done.append(t)
        elif tag == "tr" and self.stack:
            self._close_cell(self.stack[-1])
            t = self.stack[-1]
            t.row += 1
            t.col = 0
            t.rows_seen = t.row + 1
        elif tag in ("td", "th") and self.stack:
            t = self.stack[-1]
            self._close_cell(t)
            if t.row < 0:
                t.row, t.rows_seen = 0, 1
            self.cells.append(_Cell(t, tag == "th", _span(attrs, "rowspan"),
                                    min(_span(attrs, "colspan"), MOST_COLUMNS)))

    def handle_endtag(self, tag):
        if tag in ("td", "th") and self.stack:
            self._close_cell(self.stack[-1])
        elif tag == "table" and self.stack:
            self._close_cell(self.stack[-1])
            self.stack.pop()

    def handle_data(self, data):
        for c in self.cells:
            c.parts.append(data)

    def _close_cell(self, table: _Table):
        if self.cells and self.cells[-1].table is table:
            c = self.cells.pop()
            text = " ".join("".join(c.parts).split()) or None
            while table.busy_until.get(table.col, 0) > table.row:
                table.col += 1
            for col in range(table.col, table.col + c.colspan):
                table.busy_until[col] = max(table.busy_until.get(col, 0), table.row + c.rowspan)
            table.cells.append((table.row, table.col, c.rowspan, c.colspan, c.is_header, text))
            table.col += c.colspan


def table_cells(html: str | None) -> list[tuple[int, int, int, bool, str | None, bool]]:
    """Every filled slot of a <tr>: ``(table_index, row_index, col_index, is_header, value, in_own_row)``.

    ``in_own_row`` is false where a cell of an earlier row spans into the slot. Where the spans of two cells
    overlap, the slot belongs to the first one.
    """
    if not html:
        return []
    p = _Parser()
    p.feed(html)
    p.close()
    for t in list(p.stack):
        p._close_cell(t)
    out = []
    for t in p.done:
        taken = set()
        for row, col, rowspan, colspan, is_header, text in t.cells:
            for r in range(row, min(row + rowspan, t.rows_seen)):
                free = [c for c in range(col, col + colspan) if (r, c) not in taken]
                taken.update((r, c) for c in free)
                out += [(t.index, r, c, is_header, text, r == row) for c in free]
    return out
