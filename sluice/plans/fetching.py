"""Fetch web addresses and remote query results for whole tables of requests.

The jobs here answer requests from recorded exchanges. ``sluice.sources.http.http_requests`` sends the same requests
over the network; both give replies of the same form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.json_fields import doc
from sluice.functions.sql_text import refusal
from sluice.session import materialise, new_run_dir
from sluice.sources.http import last_exchanges, replayed_requests, sql_statement_requests
from sluice.sources.stored import overwrite_table
from sluice.sources.tables import read_table

REDIRECTS = [301, 302, 303, 307, 308]
SERVICE = "https://%s.warehouse.example.test/api/v2/statements"


def redirect_ends(moved: DataFrame) -> DataFrame:
    """Where chains of redirects lead: ``url``, ``final_url`` and ``redirects``, how many there are on the way.

    ``moved`` has one row for each address that points to another (``url``, ``location``). Every round doubles the
    stretch that each address looks ahead, so chains of any length take few rounds. Once the stretch exceeds the
    number of redirects, what still points on runs in a circle and has a null ``final_url``.
    """
    ahead = materialise(moved.select("url", F.col("location").alias("to"), F.lit(1).cast("long").alias("steps")))
    total, reach = ahead.count(), 1
    while True:
        further = ahead.select(F.col("url").alias("to"), F.col("to").alias("next"), F.col("steps").alias("more"))
        joined = ahead.join(further, "to", "left")
        if reach > total or joined.filter("next is not null").isEmpty():
            return joined.select("url", F.when(F.col("next").isNull(), F.col("to")).alias("final_url"),
                                 F.when(F.col("next").isNull(), F.col("steps")).alias("redirects"))
        ahead = materialise(joined.select("url", F.coalesce("next", "to").alias("to"),
                                          (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")))
        reach *= 2


def fetched_pages(urls: DataFrame, exchanges: DataFrame) -> DataFrame:
    """The final reply for each distinct ``url``: ``final_url``, ``redirects``, ``status``, ``body`` and ``error``.

    Redirects are followed to their end. Addresses in a circle, or that end at an address without a recorded reply, have an
    ``error`` and no status. A redirect that names no address is the reply itself.
    """
    replies = materialise(last_exchanges(exchanges.filter("request is null")).select("url", "reply.*"))
    ends = redirect_ends(replies.filter(F.col("status").isin(REDIRECTS) & F.col("location").isNotNull()))
    found = (urls.select("url").distinct().join(ends.withColumn("_moved", F.lit(True)), "url", "left")
             .withColumn("final_url", F.when(F.col("_moved"), F.col("final_url")).otherwise(F.col("url"))))
    last = replies.select(F.col("url").alias("final_url"), "status", "body", "error", F.lit(True).alias("_known"))
    missing = F.when(F.col("url").isNull(), "no address").when(F.col("final_url").isNull(), "redirects in a circle").when(F.col("_known").isNull(), "no recorded reply")
    return found.join(last, "final_url", "left").select(
        "url", "final_url", F.coalesce("redirects", F.lit(0)).alias("redirects"), "status", "body",
        F.coalesce(missing, "error").alias("error"))


def url_fetch(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Fetch every listed address and store what came back: one row for each ``url_id``.

    An address that is listed several times is fetched once.
    """
    urls = read_table(spark, base, "fetch_urls")
    pages = fetched_pages(urls, read_table(spark, base, "http_exchanges"))
    listed = urls.withColumnRenamed("url", "_listed")
    rows = listed.join(pages, F.equal_null("_listed", "url"), "left").select("url_id", *pages.columns)
    return overwrite_table(rows, table or new_run_dir(spark, "pages"))


def remote_sql_request(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Put every listed statement to its account's SQL service and store each reply.

    Only single reading statements are sent; the others have the reason in ``refused``. ``rows`` is the result
    table of a successful reply, each row an array of texts. Equal requests are sent once.
    """
    asked = read_table(spark, base, "sql_requests")
    content = ["account", "statement", "warehouse", "role"]
    distinct = asked.groupBy(*content).agg(F.min("request_id").alias("request_id"))
    requests = sql_statement_requests(distinct, F.format_string(SERVICE, "account"))
    replies = replayed_requests(requests, read_table(spark, base, "http_exchanges").filter("request is not null"))
    answered = distinct.join(replies, "request_id").drop("request_id")
    rows = F.when(F.col("status") == 200, F.try_variant_get(doc("body"), "$.data", "array<array<string>>"))
    stored = asked.join(answered, content).select(
        "request_id", "account", "statement", refusal(F.col("statement")).alias("refused"), "status", rows.alias("rows"),
        F.when(rows.isNull(), F.col("body")).alias("body"), "error")
    return overwrite_table(stored, table or new_run_dir(spark, "remote-replies"))
