"""Stacked tables from spreadsheet workbooks, one long-form row per (file, data row, column).

Each workbook is read by a per-file helper in ``mapInPandas``; files are spread over tasks and
an unreadable file (or one without the sheet) only gives a status row, never a failed job.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from sluice.functions.xlsx import sheet_cells, stacked_table
from sluice.session import materialise, new_run_dir, ship_package
from sluice.sources.stored import overwrite_table
from sluice.sources.tables import read_table

_ROWS = StructType([
    StructField("path", StringType()), StructField("row_number", IntegerType()),
    StructField("column_name", StringType()), StructField("value", StringType()),
    StructField("status", StringType()),
])


def _reader(sheet: str, table_number: int, table_gap: int, rows_to_skip: int):
    def read(batches):
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                cells = None if content is None else sheet_cells(bytes(content), sheet)
                if cells is None:
                    rows.append((path, None, None, None, "unreadable"))
                    continue
                rows += [(path, k, name, value, "ok")
                         for k, name, value in stacked_table(cells, table_number, table_gap, rows_to_skip)]
            yield pd.DataFrame(rows, columns=[f.name for f in _ROWS.fields])
    return read


def stacked_rows(files: DataFrame, sheet: str, table_number: int, table_gap: int, rows_to_skip: int) -> DataFrame:
    """Long-form rows of one stacked table per workbook, plus a status row per unreadable file."""
    if table_number < 1:
        raise ValueError("table_number counts from 1")
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInPandas(_reader(sheet, table_number, table_gap, rows_to_skip), _ROWS)


def load_excel_table(files: DataFrame, target: str, sheet: str = "boats", table_number: int = 1,
                     table_gap: int = 0, rows_to_skip: int = 0) -> tuple[DataFrame, DataFrame]:
    """Overwrite the table ``target`` with the chosen table of every workbook.

    Returns the stored rows and the paths of files that could not be read or lack the sheet.
    """
    rows = materialise(stacked_rows(files, sheet, table_number, table_gap, rows_to_skip))
    stored = overwrite_table(rows.filter(F.col("status") == "ok").drop("status"), target)
    return stored, rows.filter(F.col("status") != "ok").select("path")


def excel_table(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Table 1 of sheet ``boats`` with the default parameters (no gap, no skipped rows), as stored in ``target``."""
    files = read_table(spark, base, "workbooks", spread_rows=True)
    return load_excel_table(files, target or new_run_dir(spark, "workbook-table"))[0]


def excel_second_table(spark: SparkSession, base: str) -> DataFrame:
    """Table 2 of sheet ``boats``, one blank row between the stacked tables."""
    rows = stacked_rows(read_table(spark, base, "workbooks", spread_rows=True), "boats", 2, 1, 0)
    return rows.filter(F.col("status") == "ok").drop("status")
