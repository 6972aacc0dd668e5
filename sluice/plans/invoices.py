"""Invoice PDFs -> decoded text -> header fields and item lines -> spend reports.

Decoding is the only Python step: a pandas UDF over the file bytes (Arrow batches, one call
per batch, files spread over tasks). The bytes are dropped straight after decoding; a SHA-256
of each file is kept so copies can be recognised. The invoice grammar is positional and uses
Spark's regular-expression functions only, so it runs in generated JVM code:

* number: the digits of the first ``# `` followed by digits;
* balance: text after the first ``$`` up to the next capital letter, commas and blanks removed;
* sender: the line after the first line ending in digits, when those digits are the number;
* date: the line after the first line ending in ``To:``, parsed as ``Mon d, yyyy``;
* items (three-line rule): exactly the three lines after the first line ending in ``Amount``;
* items (all items): lines after that heading and before ``Total`` shaped like
  ``name quantity $unit $total``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sluice.functions.numbers import money
from sluice.functions.pdf import pdf_text as decode_pdf
from sluice.operators.ordering import top_rows, with_position
from sluice.session import materialise, ship_package
from sluice.sources.tables import read_table

HEADER_COLUMNS = ["invoice_number", "balance_due", "invoice_from", "invoice_date"]
ITEM_COLUMNS = ["item_quantity", "item_unit_cost", "item_name", "item_total_cost"]
ITEM_SHAPE = r"^.+ [0-9]+ \$[0-9][0-9,]*(\.[0-9]+)? \$[0-9][0-9,]*(\.[0-9]+)?$"

_DECODED = StructType([StructField("parsed_text", StringType()), StructField("status", StringType())])


@F.pandas_udf(_DECODED)
def _decode(content: pd.Series) -> pd.DataFrame:
    results = [decode_pdf(None if c is None else bytes(c)) for c in content]
    return pd.DataFrame({"parsed_text": [r[0] for r in results], "status": [r[1] for r in results]})


def decode_files(files: DataFrame) -> DataFrame:
    """Add ``parsed_text``, ``status`` and ``content_sha256``; drop the file bytes."""
    ship_package(files.sparkSession)
    decoded = files.withColumns({"_d": _decode(F.col("content")), "content_sha256": F.sha2(F.col("content"), 256)})
    # A one-row generator keeps filters on these columns above it, so each file is decoded once.
    return decoded.select(*[c for c in files.columns if c != "content"], "content_sha256", F.inline(F.array("_d")))


def _lf(text: F.Column) -> F.Column:
    return F.regexp_replace(text, r"\r\n?", "\n")


def header_fields(texts: DataFrame) -> DataFrame:
    """Add the four header fields to rows that have ``parsed_text``."""
    t = _lf(F.col("parsed_text"))
    number_text = F.regexp_extract(t, r"# ([0-9]+)", 1)
    sender_digits = F.regexp_extract(t, r"(?d)([0-9]+)\n([^\n]+)", 1)
    sender = F.regexp_extract(t, r"(?d)([0-9]+)\n([^\n]+)", 2)
    date_text = F.regexp_extract(t, r"(?d)To:\n([^\n]+)", 1)
    balance_text = F.regexp_extract(t, r"\$([^A-Z]+)", 1)
    return texts.withColumns({
        "invoice_number": F.nullif(number_text, F.lit("")).try_cast("long"),
        "balance_due": F.when(t.rlike(r"\$[^A-Z]"), money(balance_text)),
        "invoice_from": F.when((number_text != "") & (sender_digits == number_text), sender),
        "invoice_date": F.try_to_date(F.trim(date_text), "MMM d, yyyy"),
    })


def item_fields(line: F.Column) -> dict[str, F.Column]:
    """Fields of an item line: a name, then a whole number and a price, then the total."""
    parts = F.split(line, r" (?=[0-9]+ [$])", 2)  # before and from the quantity on
    prices = F.regexp_extract_all(line, F.lit(r"\$([^ ]+)"), 1)
    return {
        "item_quantity": F.split_part(F.get(parts, 1), F.lit(" "), F.lit(1)).try_cast("long"),
        "item_unit_cost": money(F.get(prices, 0)),
        "item_name": parts[0],
        "item_total_cost": money(F.get(prices, 1)),
    }


def three_line_items(headers: DataFrame) -> DataFrame:
    """The three-line rule: exactly the three lines after the first line ending in ``Amount``."""
    text_lines = F.split(_lf(F.col("parsed_text")), "\n")
    heading = F.array_min(F.transform(text_lines, lambda x, i: F.when(x.endswith("Amount"), i)))
    following = F.slice(text_lines, heading + 2, 3)
    lines = F.when(F.size(following) == 3, following)
    exploded = headers.select("*", F.posexplode(lines).alias("item_index", "line"))
    return exploded.withColumns(item_fields(F.col("line")))


def all_items(headers: DataFrame) -> DataFrame:
    """Every item-shaped line between the ``Amount`` heading and the ``Total`` line."""
    lines = F.split(_lf(F.col("parsed_text")), "\n")
    with_lines = headers.withColumn("_lines", lines)
    heading = F.array_min(F.transform("_lines", lambda x, i: F.when(x.endswith("Amount"), i)))
    with_bounds = with_lines.withColumn("_start", heading).filter(F.col("_start").isNotNull())
    total = F.array_min(F.transform("_lines", lambda x, i: F.when((x == "Total") & (i > F.col("_start")), i)))
    with_bounds = with_bounds.withColumn("_end", F.coalesce(total, F.size("_lines")))
    body = F.slice("_lines", F.col("_start") + 2, F.greatest(F.col("_end") - F.col("_start") - 1, F.lit(0)))
    exploded = with_bounds.select("*", F.posexplode(body).alias("item_index", "line")) \
        .filter(F.col("line").rlike(ITEM_SHAPE))
    return exploded.drop("_lines", "_start", "_end").withColumns(item_fields(F.col("line")))


def _decoded(spark: SparkSession, base: str) -> DataFrame:
    return decode_files(read_table(spark, base, "invoice_files", spread_rows=True))


def _headers(spark: SparkSession, base: str) -> DataFrame:
    return header_fields(_decoded(spark, base).filter(F.col("parsed_text").isNotNull()))


def pdf_text(spark: SparkSession, base: str) -> DataFrame:
    """Decoded text and status of every stored invoice file."""
    return _decoded(spark, base).select("path", "parsed_text", "status")


def invoice_headers(spark: SparkSession, base: str) -> DataFrame:
    return _headers(spark, base).select("path", *HEADER_COLUMNS)


def invoice_lines(spark: SparkSession, base: str) -> DataFrame:
    return three_line_items(_headers(spark, base)).select(*HEADER_COLUMNS, *ITEM_COLUMNS)


def invoice_lines_all_items(spark: SparkSession, base: str) -> DataFrame:
    return all_items(_headers(spark, base)).select(*HEADER_COLUMNS, *ITEM_COLUMNS)


def item_quantities(spark: SparkSession, base: str) -> DataFrame:
    """Units per item name (three-line rule), largest first with null totals first."""
    totals = invoice_lines(spark, base).groupBy("item_name").agg(F.sum("item_quantity").alias("total_quantity"))
    ranked = with_position(totals, [F.col("total_quantity").desc_nulls_first(), F.col("item_name").asc_nulls_last()],
                           dtype="int")
    return ranked.select("position", "item_name", "total_quantity")


def top_items_by_spend(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The item names with the highest spend; null totals sort first (descending order puts nulls first)."""
    totals = invoice_lines(spark, base).groupBy("item_name").agg(F.sum("item_total_cost").alias("total_cost"))
    ranked = top_rows(totals, [F.col("total_cost").desc_nulls_first(), F.col("item_name").asc_nulls_last()], k)
    return ranked.select("position", "item_name", "total_cost")


def monthly_spend(spark: SparkSession, base: str) -> DataFrame:
    lines = invoice_lines(spark, base)
    return lines.groupBy(F.trunc("invoice_date", "month").alias("month")).agg(
        F.sum("item_total_cost").alias("total_cost"))


def spend_by_sender_month(spark: SparkSession, base: str) -> DataFrame:
    """Spend per sender and month over real items, one file kept per invoice number (earliest
    modification time, then path); files without a number are all kept."""
    headers = materialise(_headers(spark, base))  # read more than once
    numbered = headers.filter(F.col("invoice_number").isNotNull())
    keep = numbered.groupBy("invoice_number").agg(
        F.min_by("path", F.struct("modification_time", "path")).alias("path"))
    kept = headers.join(keep.select("path"), "path", "left_semi").unionByName(
        headers.filter(F.col("invoice_number").isNull()))
    items = all_items(kept)
    return items.groupBy("invoice_from", F.trunc("invoice_date", "month").alias("month")).agg(
        F.countDistinct("invoice_number").alias("invoices"), F.count(F.lit(1)).alias("items"),
        F.sum("item_total_cost").alias("total_cost"))


def invoice_balance_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Invoices whose stated balance is missing or differs from the sum of their item totals."""
    headers = materialise(_headers(spark, base))  # read more than once
    sums = all_items(headers).groupBy("path").agg(F.sum("item_total_cost").alias("item_sum"),
                                                 F.count(F.lit(1)).alias("items"))
    joined = headers.select("path", "invoice_number", "balance_due").join(sums, "path", "left")
    joined = joined.withColumns({"item_sum": F.coalesce("item_sum", F.lit(0).cast("decimal(20,2)")),
                                 "items": F.coalesce("items", F.lit(0).cast("long"))})
    return joined.filter(F.col("balance_due").isNull() | (F.col("balance_due") != F.col("item_sum"))) \
        .select("path", "invoice_number", "balance_due", "item_sum", "items")


def duplicate_invoices(spark: SparkSession, base: str) -> DataFrame:
    """Invoice numbers found in two or more files, with the first file and whether all copies
    are byte-identical (compared by SHA-256)."""
    headers = _headers(spark, base).filter(F.col("invoice_number").isNotNull())
    groups = headers.groupBy("invoice_number").agg(
        F.count(F.lit(1)).alias("files"),
        F.min_by("path", F.struct("modification_time", "path")).alias("first_path"),
        (F.min("content_sha256") == F.max("content_sha256")).alias("same_content"))
    return groups.filter(F.col("files") >= 2)
