"""Send the HTTP requests listed in a table and keep every reply as a row.

Requests are rows (``request_id``, ``method``, ``url``, ``headers`` as a JSON object text,
``body``); Spark spreads them over tasks and each partition opens one client, made by a
``transport_factory``, so connections are reused within a partition. A failure becomes an
``error`` value on its row instead of failing the job. Because Spark may run a task again, the
replies should be stored (``store_replies``) before anything reads them, and only read-only
statements are ever sent to a SQL service.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.error
import urllib.request

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from sluice.functions.sql_text import refusal
from sluice.session import ship_package

REPLY_SCHEMA = StructType([
    StructField("request_id", LongType()), StructField("url", StringType()), StructField("status", IntegerType()),
    StructField("body", StringType()), StructField("error", StringType()),
    StructField("fetched_at", TimestampNTZType()),
])


def urllib_transport(timeout: float = 60.0):
    """A transport built on the standard library: ``send(method, url, headers, body) -> (status, text)``."""
    def send(method: str, url: str, headers: dict, body: str | None):
        data = None if body is None else body.encode("utf-8")
        request = urllib.request.Request(url, data=data, method=method, headers=headers)
        try:
            with urllib.request.urlopen(request, timeout=timeout) as reply:
                return reply.status, reply.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
    return send


def http_requests(requests: DataFrame, transport_factory=urllib_transport) -> DataFrame:
    """One reply row per request row (status, body text, error, time of the reply)."""
    ship_package(requests.sparkSession)

    def fetch(batches):
        send = transport_factory()
        for pdf in batches:
            rows = []
            for rid, method, url, headers, body in zip(pdf["request_id"], pdf["method"], pdf["url"],
                                                       pdf["headers"], pdf["body"]):
                status, text, error = None, None, None
                try:
                    if url is None:
                        raise ValueError("not sent: no address, or not a single read-only statement")
                    status, text = send(method or "GET", url, json.loads(headers) if headers else {}, body)
                except Exception as err:
                    error = f"{type(err).__name__}: {err}"
                rows.append((rid, url, status, text, error, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))
            yield pd.DataFrame(rows, columns=[f.name for f in REPLY_SCHEMA.fields])

    cols = requests.select("request_id", "method", "url", "headers", "body")
    return cols.mapInPandas(fetch, REPLY_SCHEMA)


def url_requests(urls: DataFrame) -> DataFrame:
    """GET requests for a table with ``request_id`` and ``url``."""
    return urls.select("request_id", F.lit("GET").alias("method"), "url",
                       F.lit(None).cast("string").alias("headers"), F.lit(None).cast("string").alias("body"))


def sql_statement_requests(statements: DataFrame, endpoint: Column | str, timeout_seconds: int = 60,
                           extra_headers: dict | None = None) -> DataFrame:
    """POST requests carrying read-only statements to a SQL-over-HTTP endpoint.

    ``statements`` has ``request_id`` and ``statement``, and ``warehouse`` and ``role`` if the service wants them; names
    are sent in capitals. The ``endpoint`` may differ by row. Only a single statement that reads is sent; others get no
    address, so that their reply is an error. Credentials belong in ``extra_headers`` supplied at run time,
    never in the table.
    """
    headers = json.dumps({"Content-Type": "application/json", "Accept": "application/json", **(extra_headers or {})})
    names = [F.upper(name).alias(name) for name in ("warehouse", "role") if name in statements.columns]
    body = F.to_json(F.struct(F.col("statement"), F.lit(timeout_seconds).alias("timeout"), *names))
    endpoint = F.lit(endpoint) if isinstance(endpoint, str) else endpoint
    return statements.select(
        "request_id", F.lit("POST").alias("method"), F.when(refusal(F.col("statement")).isNull(), endpoint).alias("url"),
        F.lit(headers).alias("headers"), body.alias("body"))


def canonical_json(text: str) -> Column:
    """A JSON text with its members in the order of their names and without spaces; other text as it is."""
    return F.coalesce(F.to_json(F.try_parse_json(text)), F.col(text))


def last_exchanges(exchanges: DataFrame) -> DataFrame:
    """The newest exchange for each address and request: ``url``, ``request`` in canonical form, and a struct ``reply``."""
    return exchanges.groupBy("url", F.coalesce(canonical_json("request"), F.lit("")).alias("request")).agg(
        F.max_by(F.struct("status", "location", "body", "error"), "exchange_id").alias("reply"))


def replayed_requests(requests: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Answer requests from recorded exchanges instead of sending them: ``request_id``, ``url``, ``status``, ``body``, ``error``.

    A request meets the newest exchange with its address whose posted text says the same, whatever the order
    of its JSON members. What was never asked before is an error, as is a request without an address.
    """
    asked = requests.select("request_id", "url", F.coalesce(canonical_json("body"), F.lit("")).alias("request"))
    error = F.when(F.col("url").isNull(), "not sent").when(F.col("reply").isNull(), "no recorded reply")
    return asked.join(last_exchanges(exchanges), ["url", "request"], "left").select(
        "request_id", "url", "reply.status", "reply.body", F.coalesce(error, "reply.error").alias("error"))


def store_replies(replies: DataFrame, path: str) -> DataFrame:
    """Write replies once and return the stored copy, so later reads never resend requests."""
    replies.write.mode("append").parquet(path)
    return replies.sparkSession.read.parquet(path)
