"""PDF decoding round trips and the invoice grammar, on invoices written here (made up)."""

import datetime as dt
from decimal import Decimal

from pdf_writer import make_pdf
from sluice.functions.pdf import pdf_text
from sluice.plans import invoices
from sluice.plans.invoices import all_items, decode_files, header_fields, three_line_items

INVOICE = ["INVOICE", "# 1042", "Harbor Supply", "Bill To:", "Mar 05, 2024", "$71.50", "Item Quantity Rate Amount",
           "red widget 2 $10.00 $20.00", "small ring 3 $0.50 $1.50", "blue bolt 1 $50.00 $50.00", "Total",
           "Thank you"]


def test_round_trip_plain_and_compressed():
    lines = ["a (paren) and \\ slash", "café – naïve", "plain"]
    assert pdf_text(make_pdf(lines)) == ("\n".join(lines), "ok")
    assert pdf_text(make_pdf(lines, compress=True)) == ("\n".join(lines), "ok")


def test_encrypted_truncated_and_other_files():
    assert pdf_text(make_pdf(["x"], encrypt=True)) == (None, "encrypted")
    good = make_pdf(["x"])
    assert pdf_text(good[: len(good) // 2]) == (None, "unreadable")
    assert pdf_text(b"hello world") == (None, "unreadable")
    assert pdf_text(None) == (None, "unreadable")


def _files(spark, docs):
    rows = [(f"inv/{i}.pdf", dt.datetime(2026, 1, 1, 0, 0, i), len(d), d) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length long, content binary")


def _texts(spark, lines_list):
    return header_fields(decode_files(_files(spark, [make_pdf(x) for x in lines_list]))
                         .filter("parsed_text is not null"))


def test_three_items_exact(spark):
    rows = three_line_items(_texts(spark, [INVOICE])).orderBy("item_index").collect()
    assert [(r.invoice_number, r.balance_due, r.invoice_from, r.invoice_date) for r in rows][0] == \
        (1042, Decimal("71.50"), "Harbor Supply", dt.date(2024, 3, 5))
    assert [(r.item_quantity, r.item_unit_cost, r.item_name, r.item_total_cost) for r in rows] == [
        (2, Decimal("10.00"), "red widget", Decimal("20.00")), (3, Decimal("0.50"), "small ring", Decimal("1.50")),
        (1, Decimal("50.00"), "blue bolt", Decimal("50.00"))]


def test_four_items_lose_the_fourth_and_two_items_take_the_footer(spark):
    four = INVOICE[:10] + ["green cap 4 $1,000.00 $4,000.00"] + INVOICE[10:]
    two = INVOICE[:9] + INVOICE[10:]
    texts = _texts(spark, [four, two])
    three = three_line_items(texts).orderBy("path", "item_index").collect()
    assert [r.item_name for r in three] == ["red widget", "small ring", "blue bolt", "red widget", "small ring", "Total"]
    assert three[-1].item_quantity is None and three[-1].item_total_cost is None
    every = all_items(texts).orderBy("path", "item_index").collect()
    assert [r.item_name for r in every] == ["red widget", "small ring", "blue bolt", "green cap", "red widget",
                                            "small ring"]
    assert every[3].item_unit_cost == Decimal("1000.00") and every[3].item_total_cost == Decimal("4000.00")


def test_no_heading_gives_no_items(spark):
    other = [x if x != "Item Quantity Rate Amount" else "Item Qty Rate Price" for x in INVOICE]
    texts = _texts(spark, [other])
    assert three_line_items(texts).count() == 0 and all_items(texts).count() == 0
    assert texts.collect()[0].invoice_number == 1042


def test_reports_over_stored_files(spark, tmp_path):
    wrong = ["$99.00" if x == "$71.50" else x for x in INVOICE]
    other = [x.replace("1042", "7") for x in INVOICE]
    _files(spark, [make_pdf(x) for x in (INVOICE, wrong, other)]).write.parquet(str(tmp_path / "invoice_files.parquet"))
    report = lambda job: [tuple(r) for r in job(spark, str(tmp_path)).collect()]
    assert report(invoices.item_quantities) == [(1, "small ring", 9), (2, "red widget", 6), (3, "blue bolt", 3)]
    assert report(invoices.top_items_by_spend) == [
        (1, "blue bolt", Decimal("150.00")), (2, "red widget", Decimal("60.00")), (3, "small ring", Decimal("4.50"))]
    month = dt.date(2024, 3, 1)
    assert report(invoices.monthly_spend) == [(month, Decimal("214.50"))]
    assert report(invoices.spend_by_sender_month) == [("Harbor Supply", month, 2, 6, Decimal("143.00"))]
    assert report(invoices.invoice_balance_mismatch) == [("inv/1.pdf", 1042, Decimal("99.00"), Decimal("71.50"), 3)]
    assert report(invoices.duplicate_invoices) == [(1042, 2, "inv/0.pdf", False)]
