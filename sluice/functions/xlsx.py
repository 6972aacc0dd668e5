"""Cell values of one sheet of an XLSX workbook, read with ``zipfile`` and ``xml.etree``.

Per-file helper of the spreadsheet jobs. A value is the cell's text (shared, inline or formula
string) or, for a number, the value exactly as written in the file. Rows and columns count from
0. Stacked tables are then cut out of the grid by ``stacked_table``.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
import xml.etree.ElementTree as ET

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def sheet_cells(content: bytes, sheet: str) -> dict[tuple[int, int], str] | None:
    """``{(row, col): text}`` of the named sheet; None when the file or sheet cannot be read."""
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        rid = None
        for s in wb.iter(f"{{{_NS['m']}}}sheet"):
            if s.get("name") == sheet:
                rid = s.get(f"{{{_NS['r']}}}id")
        if rid is None:
            return None
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(f"{{{_NS['p']}}}Relationship") if r.get("Id") == rid)
        target = target.lstrip("/")
        path = target if target.startswith("xl/") else "xl/" + target
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.iter(f"{{{_NS['m']}}}si")]
        root = ET.fromstring(z.read(path))
    except (zipfile.BadZipFile, KeyError, StopIteration, ET.ParseError, OSError, EOFError, ValueError, zlib.error,
            NotImplementedError, RuntimeError):
        return None
    cells: dict[tuple[int, int], str] = {}
    for row_pos, row in enumerate(root.iter(f"{{{_NS['m']}}}row")):
        r_attr = row.get("r")
        row_index = int(r_attr) - 1 if r_attr else row_pos
        for col_pos, c in enumerate(row.iter(f"{{{_NS['m']}}}c")):
            m = _REF.match(c.get("r", ""))
            col = _col_index(m.group(1)) if m else col_pos
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                value = _text(c)
            elif kind == "s" and v is not None and v.text is not None:
                value = shared[int(v.text)] if int(v.text) < len(shared) else ""
            else:
                value = v.text if v is not None and v.text is not None else ""
            if value != "":
                cells[(row_index, col)] = value
    return cells


def stacked_table(cells: dict[tuple[int, int], str], table_number: int, table_gap: int, rows_to_skip: int):
    """Table ``table_number`` (from 1) of tables stacked down a sheet.

    Table 1's header is row ``rows_to_skip``; its data rows run to the first blank row or the
    end of the sheet; table k+1's header is at header(k) + rows(k) + table_gap + 1. Columns whose
    data cells are all empty are dropped. Returns ``[(row_number, column_name, value)]``.
    """
    if table_number < 1:
        raise ValueError("table_number counts from 1")
    last_row = max((r for r, _ in cells), default=-1)
    width = max((c for _, c in cells), default=-1) + 1
    header = rows_to_skip
    rows: list[int] = []
    for _ in range(table_number):
        rows = []
        r = header + 1
        while r <= last_row and any((r, c) in cells for c in range(width)):
            rows.append(r)
            r += 1
        current = header
        header = header + len(rows) + table_gap + 1
    out = []
    kept = [c for c in range(width) if any((r, c) in cells for r in rows)]
    for k, r in enumerate(rows, start=1):
        for c in kept:
            name = cells.get((current, c), f"Unnamed: {c}")
            out.append((k, name, cells.get((r, c))))
    return out
