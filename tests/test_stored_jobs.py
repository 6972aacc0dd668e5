"""Jobs that overwrite a stored table."""

from oracle import normalized
from sluice.plans import standings, workbooks
from sluice.sources.stored import read_stored
from sluice.sources.tables import read_table


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_standings_replace_the_stored_table(spark, data_root, tmp_path):
    table = str(tmp_path / "standings")
    before = standings.standings_flatten(spark, f"{data_root}/odd", table)
    earlier = _rows(before)
    after = standings.standings_flatten(spark, f"{data_root}/sf0.001", table)
    assert _rows(before) == earlier  # a reader from before keeps its version
    assert _rows(read_stored(spark, table)) == _rows(after) != earlier


def test_workbook_rows_and_unreadable_files(spark, sf001, tmp_path):
    # The damaged workbook is made up for the test.
    files = read_table(spark, sf001, "workbooks").select("path", "content").union(
        spark.createDataFrame([("damaged.xlsx", b"PK damaged")], "path string, content binary"))
    stored, unreadable = workbooks.load_excel_table(files, str(tmp_path / "boats"))
    good, bad = {r.path for r in stored.select("path").distinct().collect()}, {r.path for r in unreadable.collect()}
    assert "damaged.xlsx" in bad and not good & bad
    assert good | bad == {r.path for r in files.select("path").collect()}
    assert _rows(workbooks.excel_table(spark, sf001)) == _rows(stored)
    keys = stored.select("path", "row_number", "column_name")
    assert keys.distinct().count() == keys.count()
    second = workbooks.excel_second_table(spark, sf001)
    assert {r.column_name for r in second.select("column_name").distinct().collect()} == {"port", "berths"}
