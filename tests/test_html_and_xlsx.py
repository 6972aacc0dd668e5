"""HTML table grids and stacked spreadsheet tables, on documents written here (made up)."""

import io
import zipfile

from sluice.functions.html_tables import table_cells
from sluice.functions.xlsx import sheet_cells, stacked_table
from sluice.plans import web
from sluice.plans.web import cells_of, first_table_rows, version_key
from sluice.sources.tables import read_table

PAGE = """<html><body><p>intro</p><table>
<tr><th>Type</th><th>Client</th><th>Version</th><th>Min version</th><th>End version</th><th>Released</th><th>Download</th></tr>
<tr><td rowspan="2">Driver &amp; tools</td><td> JDBC&nbsp;&ndash; <a href="x">jdbc</a> </td><td>3.10</td><td>3.1</td>
    <td colspan="2">n/a</td><td></td></tr>
<tr><td>ODBC</td><td>9.9</td></tr>
</table><table><tr><td>decoy</td><td>2</td></tr></table></body></html>"""


def test_grid_spans_entities_and_empty_cells():
    cells = {(t, r, c): (h, v) for t, r, c, h, v, _ in table_cells(PAGE)}
    assert cells[(0, 1, 0)] == (False, "Driver & tools") and cells[(0, 2, 0)] == (False, "Driver & tools")
    assert cells[(0, 1, 1)][1] == "JDBC – jdbc"
    assert cells[(0, 1, 4)][1] == "n/a" and cells[(0, 1, 5)][1] == "n/a"
    assert cells[(0, 1, 6)][1] is None
    assert cells[(0, 2, 1)][1] == "ODBC" and cells[(0, 2, 2)][1] == "9.9"
    assert cells[(1, 0, 0)][1] == "decoy"
    assert table_cells("<html>no tables</html>") == []


def test_first_table_binding(spark):
    rows = [(1, *c) for c in table_cells(PAGE)]
    cells = spark.createDataFrame(rows, "page_id long, table_index int, row_index int, col_index int, "
                                        "is_header boolean, value string, in_own_row boolean")
    out = first_table_rows(cells).orderBy("row_number").collect()
    assert [(r.row_number, r.type, r.client, r.ver, r.endver, r.rel) for r in out] == [
        (1, "Driver & tools", "JDBC – jdbc", "3.10", "n/a", "n/a"), (2, "Driver & tools", "ODBC", "9.9", None, None)]


def test_version_order(spark):
    vals = ["9.10", "9.9", "3.0", "3", "10.0.1"]
    df = spark.createDataFrame([(v,) for v in vals], "v string").select("v", version_key(__import__(
        "pyspark.sql.functions", fromlist=["col"]).col("v")).alias("k"))
    keys = {r.v: r.k for r in df.collect()}
    assert keys["9.10"] > keys["9.9"] and keys["3.0"] == keys["3"] and keys["10.0.1"] > keys["9.10"]


def make_xlsx(rows, sheet="boats", extra_first=False) -> bytes:
    """A minimal workbook with inline strings and numbers (test input only)."""
    def cell(r, c, v):
        ref = f"{chr(65 + c)}{r + 1}"
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
    data = "".join(f'<row r="{r + 1}">' + "".join(cell(r, c, v) for c, v in enumerate(row) if v is not None) + "</row>"
                   for r, row in enumerate(rows))
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sheets = (f'<sheet name="notes" sheetId="2" r:id="rId2"/>' if extra_first else "") + \
        f'<sheet name="{sheet}" sheetId="1" r:id="rId1"/>'
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/><Relationship Id="rId2" Target="worksheets/sheet2.xml"/>'
            '</Relationships>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f"<workbook {ns} {rns}><sheets>{sheets}</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{data}</sheetData></worksheet>")
        z.writestr("xl/worksheets/sheet2.xml", f"<worksheet {ns}><sheetData></sheetData></worksheet>")
    return buf.getvalue()


def test_stacked_tables_example():
    rows = [["Report"], ["id", "name", "note"], [1, "skiff", None], [2, "ketch", None], [], ["port", "berths"],
            ["north", 12]]
    cells = sheet_cells(make_xlsx(rows, extra_first=True), "boats")
    assert stacked_table(cells, 1, 1, 1) == [(1, "id", "1"), (1, "name", "skiff"), (2, "id", "2"), (2, "name", "ketch")]
    assert stacked_table(cells, 2, 1, 1) == [(1, "port", "north"), (1, "berths", "12")]
    assert sheet_cells(make_xlsx(rows)[:100], "boats") is None
    assert sheet_cells(make_xlsx(rows), "other") is None


def test_rows_without_own_cells_are_no_data(spark):
    page = ("<table><tr><td rowspan=3>a</td><td>b</td></tr><tr><th>only a heading</th></tr>"
            "<tr><td>c</td></tr></table>")
    pages = spark.createDataFrame([(1, page)], "page_id long, html string")
    rows = first_table_rows(cells_of(pages)).orderBy("row_number").collect()
    assert [(r.type, r.client) for r in rows] == [("a", "b"), ("a", "c")]


def test_overlapping_spans_give_each_slot_once():
    html = "<table><tr><td>a<td rowspan=2>b<td>c<tr><td colspan=3>wide</table>"
    slots = {(row, col): value for _, row, col, _, value, _ in table_cells(html)}
    assert len(table_cells(html)) == len(slots) == 6
    assert slots[1, 1] == "b" and slots[1, 0] == slots[1, 2] == "wide"


def test_pages_join_their_cells_in_sql(spark, sf001):
    web.register_html_cells(spark)
    read_table(spark, sf001, "web_pages").createOrReplaceTempView("some_pages")
    joined = spark.sql("SELECT page_id, cell.* FROM some_pages, LATERAL html_cells(html) cell")
    expected = web.html_table_cells(spark, sf001)
    assert joined.columns == expected.columns and joined.count() == expected.count()
    assert joined.exceptAll(expected).isEmpty()
