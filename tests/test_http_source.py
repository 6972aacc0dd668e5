"""The HTTP request source, driven by an in-memory transport (replies made up for the test)."""

import json
import sys

from pyspark import cloudpickle

from sluice.sources.http import http_requests, sql_statement_requests, store_replies, url_requests


cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers get this module's transport by value


def fake_transport():
    def send(method, url, headers, body):
        if "down" in url:
            raise ConnectionError("no route")
        if method == "POST":
            return 200, json.dumps({"data": [["1", json.loads(body)["statement"]]]})
        return (404, "missing") if "missing" in url else (200, '{"ok": true}')
    return send


def test_replies_and_errors(spark, tmp_path):
    urls = spark.createDataFrame([(1, "http://a/ok"), (2, "http://a/missing"), (3, "http://down/x")],
                                 "request_id long, url string")
    stored = store_replies(http_requests(url_requests(urls), fake_transport), str(tmp_path / "replies"))
    got = {r.request_id: (r.status, r.body, r.error is not None) for r in stored.collect()}
    assert got == {1: (200, '{"ok": true}', False), 2: (404, "missing", False), 3: (None, None, True)}


def test_only_read_only_statements_are_sent(spark):
    stmts = spark.createDataFrame([(1, "select * from customer limit 10"), (2, "delete from customer"),
                                   (3, "  WITH x AS (select 1) select * from x"), (4, "select 1; delete from customer"),
                                   (5, "with x as (select 1) insert into t select * from x")], "request_id long, statement string")
    replies = http_requests(sql_statement_requests(stmts, "http://sql/api"), fake_transport).collect()
    sent = [r for r in replies if r.error is None]
    assert sorted(r.request_id for r in sent) == [1, 3] and len(replies) == 5
    assert all(r.status == 200 and json.loads(r.body)["data"] for r in sent)
