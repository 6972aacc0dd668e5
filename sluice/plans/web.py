"""Tables of fetched web pages: every cell in long form, the first table bound to seven named
columns, and the newest listed client version per page.

Parsing is a per-page helper in ``mapInPandas``; binding cells to columns, numbering data rows
and picking the newest version are Spark aggregates keyed by page.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from sluice.functions.html_tables import table_cells
from sluice.session import ship_package
from sluice.sources.tables import read_table

VERSION_COLUMNS = ["type", "client", "ver", "minver", "endver", "rel", "download"]
_CELLS = StructType([
    StructField("page_id", LongType()), StructField("table_index", IntegerType()),
    StructField("row_index", IntegerType()), StructField("col_index", IntegerType()),
    StructField("is_header", BooleanType()), StructField("value", StringType()),
    StructField("in_own_row", BooleanType()),
])


def _parse_pages(batches):
    for pdf in batches:
        rows = []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            rows += [(page_id, *cell) for cell in table_cells(html)]
        yield pd.DataFrame(rows, columns=[f.name for f in _CELLS.fields])


def cells_of(pages: DataFrame) -> DataFrame:
    ship_package(pages.sparkSession)
    return pages.select("page_id", "html").mapInPandas(_parse_pages, _CELLS)


def register_html_cells(spark: SparkSession, name: str = "html_cells") -> None:
    """Make the cells of a page's tables a table function of SQL.

    ``SELECT page_id, cell.* FROM pages, LATERAL html_cells(html) cell`` joins every page with its cells. Rows have
    ``table_index``, ``row_index``, ``col_index``, ``is_header`` and ``value``.
    """
    ship_package(spark)

    class HtmlCells:
        def eval(self, html: str):
            for cell in table_cells(html):
                yield cell[:5]

    kind = "table_index int, row_index int, col_index int, is_header boolean, value string"
    spark.udtf.register(name, F.udtf(HtmlCells, returnType=kind))


def _page_cells(spark: SparkSession, base: str) -> DataFrame:
    return cells_of(read_table(spark, base, "web_pages", spread_rows=True))


def html_table_cells(spark: SparkSession, base: str) -> DataFrame:
    """Every filled grid slot of every table of every page."""
    return _page_cells(spark, base).drop("in_own_row")


def first_table_rows(cells: DataFrame) -> DataFrame:
    """Data rows (rows with at least one <td>) of each page's first table, slots 0-6 named."""
    first = cells.filter(F.col("table_index") == 0)
    slots = [F.max(F.when(F.col("col_index") == i, F.col("value"))).alias(name) for i, name in enumerate(VERSION_COLUMNS)]
    rows = first.groupBy("page_id", "row_index").agg(F.count_if(~F.col("is_header") & F.col("in_own_row")).alias("_td"), *slots) \
        .filter(F.col("_td") > 0)
    numbered = rows.withColumn("row_number", F.row_number().over(
        Window.partitionBy("page_id").orderBy("row_index")).cast("int"))
    return numbered.select("page_id", "row_number", *VERSION_COLUMNS)


def client_versions(spark: SparkSession, base: str) -> DataFrame:
    return first_table_rows(_page_cells(spark, base))


def version_key(ver: F.Column) -> F.Column:
    """Sortable key of a dotted version: integer parts, trailing zero parts removed, so that
    arrays compare like versions (9.10 > 9.9, 3.0 == 3)."""
    trimmed = F.regexp_replace(ver, r"(\.0+)+$", "")
    return F.transform(F.split(trimmed, r"\."), lambda p: p.try_cast("long"))


def latest_client_version(spark: SparkSession, base: str) -> DataFrame:
    """Newest dotted-integer version of each client on each page."""
    rows = client_versions(spark, base).filter(
        F.col("client").isNotNull() & F.col("ver").isNotNull() & F.col("ver").rlike(r"^[0-9]+(\.[0-9]+)*$"))
    order = F.struct(version_key(F.col("ver")).alias("k"), (-F.col("row_number")).alias("r"))
    best = rows.groupBy("page_id", "client").agg(
        F.max_by(F.struct("ver", "type", "rel"), order).alias("b"), F.count(F.lit(1)).alias("versions"))
    return best.select("page_id", "client", "b.ver", "b.type", "b.rel", "versions")
