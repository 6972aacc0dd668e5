"""Fetching from recorded exchanges (addresses, statements and replies made up for the tests)."""

import json

import pytest
from pyspark.sql import functions as F

from sluice.functions.sql_text import refusal
from sluice.plans import fetching
from sluice.sources.tables import read_table

EXCHANGE = "exchange_id long, url string, request string, status int, location string, body string, error string"


def test_reading_statements_are_told_from_writing_ones(spark):
    expected = {
        "select 'update; then delete' from t;\n": None, "-- merge; nightly\nselect 1": None, "/* drop; */ WITH a AS (select 1) select * from a": None,
        'select "delete", insert(a, 1, 2, \'x\') from t': None, "(select 1) union (select 2)": None, "select 'it''s; ok' x": None,
        "select $$ ; delete from t $$": None, "show tables": None, "select '--', 1 /* ' */ , 2": None,
        "select 1; delete from t": "several_statements", "select '--'; delete from t": "several_statements",
        "with c as (select 1) insert into t select * from c": "not_reading", "DELETE FROM t": "not_reading",
        "select * into t from s": "not_reading", "update t set a = 'select'": "not_reading", "call p()": "not_reading",
        "select 'a": "unclosed_quote_or_comment", "select 1 /* delete": "unclosed_quote_or_comment",
        "select '\\'; delete from t; --'": "ambiguous_quote", "-- only": "empty", " ; ": "empty", None: "empty",
    }
    table = spark.createDataFrame([(s,) for s in expected], "statement string")
    found = {r.statement: r.refused for r in table.select("statement", refusal(F.col("statement")).alias("refused")).collect()}
    assert found == expected


def test_redirects_are_followed_to_their_end(spark):
    to = lambda i, a, b: (i, a, None, 302, b, "", None)
    rows = [to(i, f"c{i}", f"c{i + 1}") for i in range(37)] + [(90, "c37", None, 200, None, "end", None), to(91, "x", "y"), to(92, "y", "z"),
            to(93, "z", "x"), to(94, "in", "x"), to(95, "self", "self"), to(96, "out", "nowhere"), (97, "bare", None, 302, None, "b", None),
            (98, "down", None, None, None, None, "refused"), (99, "c37", "{}", 500, None, "posted", None), to(1000, "again", "c36"),
            (5, "again", None, 404, None, "old", None)]
    names = ["c0", "c37", "x", "in", "self", "out", "bare", "down", "again", "unknown", "c0", None]
    urls = spark.createDataFrame([(n,) for n in names], "url string")
    found = {r.url: (r.final_url, r.redirects, r.status, r.body, r.error)
             for r in fetching.fetched_pages(urls, spark.createDataFrame(rows, EXCHANGE)).collect()}
    circle = (None, 0, None, None, "redirects in a circle")
    assert found == {
        "c0": ("c37", 37, 200, "end", None), "c37": ("c37", 0, 200, "end", None), "x": circle, "in": circle, "self": circle,
        "out": ("nowhere", 1, None, None, "no recorded reply"), "bare": ("bare", 0, 302, "b", None),
        "down": ("down", 0, None, None, "refused"), "again": ("c37", 2, 200, "end", None),
        "unknown": ("unknown", 0, None, None, "no recorded reply"), None: (None, 0, None, None, "no address")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_listed_address_has_one_result(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    replies = {}
    for r in sorted(read_table(spark, base, "http_exchanges").filter("request is null").collect(), key=lambda r: r.exchange_id):
        replies[r.url] = r
    found = fetching.url_fetch(spark, base).collect()
    urls = read_table(spark, base, "fetch_urls").collect()
    assert sorted((r.url_id, r.url) for r in found) == sorted((r.url_id, r.url) for r in urls)
    for row in found:
        at, seen = row.url, set()
        while (at in replies and replies[at].status in fetching.REDIRECTS and replies[at].location is not None
               and at not in seen):
            seen.add(at)
            at = replies[at].location
        if at in seen or at not in replies:
            assert row.status is None and row.error
        else:
            assert (row.final_url, row.redirects, row.status, row.body, row.error) == (
                at, len(seen), replies[at].status, replies[at].body, replies[at].error)


def test_statements_meet_their_recorded_replies(spark, sf001):
    recorded = {}
    for r in read_table(spark, sf001, "http_exchanges").filter("request is not null").orderBy("exchange_id").collect():
        recorded[r.url, json.dumps(json.loads(r.request), sort_keys=True)] = r
    asked = {r.request_id: r for r in read_table(spark, sf001, "sql_requests").collect()}
    found = {r.request_id: r for r in fetching.remote_sql_request(spark, sf001).collect()}
    assert found.keys() == asked.keys() and {r.refused for r in found.values()} == {None, "not_reading", "several_statements"}
    for request_id, row in found.items():
        a = asked[request_id]
        request = {"statement": a.statement, "timeout": 60, "warehouse": a.warehouse.upper(), "role": a.role.upper()}
        reply = recorded.get((fetching.SERVICE % a.account, json.dumps(request, sort_keys=True)))
        if row.refused:
            assert row.status is None and row.error == "not sent"
        elif reply is None:
            assert row.error == "no recorded reply"
        else:
            data = json.loads(reply.body).get("data") if reply.status == 200 else None
            assert (row.status, row.error, row.rows) == (reply.status, reply.error, data)
