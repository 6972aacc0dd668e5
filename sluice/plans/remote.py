"""Stored replies of a SQL-over-HTTP service decoded into typed customer rows.

A result reply is a JSON object whose ``data`` member is an array of rows, each row an array of
eight strings in customer column order. Rows are read by position, so a short row or a JSON
null simply yields nulls. Replayed statements are kept in ``remote_customers`` and removed in
``remote_customers_latest``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.json_fields import doc, elements, is_array_at, is_object, rounded_long_at, text_at
from sluice.sources.tables import read_table

CUSTOMER_COLUMNS = ["c_custkey", "c_name", "c_address", "c_nationkey", "c_phone", "c_acctbal", "c_mktsegment",
                    "c_comment"]


def classify_remote_replies(replies: DataFrame) -> DataFrame:
    with_doc = replies.withColumn("_doc", doc("body"))
    v = F.col("_doc")
    # A one-row generator keeps filters on these columns above it, so the body is parsed once.
    flags = F.struct(v.alias("_parsed"), (is_object(v) & is_array_at(v, "$.data")).alias("has_data"))
    return with_doc.select(*replies.columns, F.inline(F.array(flags))).withColumnRenamed("_parsed", "_doc")


def customer_rows(classified: DataFrame) -> DataFrame:
    """One row per element of ``data`` with its position ``pos`` in the reply."""
    exploded = classified.filter("has_data").select(
        "reply_id", "sent_at", F.posexplode(elements(F.col("_doc"), "$.data")).alias("pos", "row"))
    r = F.col("row")
    return exploded.select(
        "reply_id", "sent_at", "pos",
        rounded_long_at(r, "$[0]").alias("c_custkey"),
        text_at(r, "$[1]").alias("c_name"),
        text_at(r, "$[2]").alias("c_address"),
        text_at(r, "$[3]").alias("c_nationkey"),
        text_at(r, "$[4]").alias("c_phone"),
        rounded_long_at(r, "$[5]").alias("c_acctbal"),
        text_at(r, "$[5]").try_cast("decimal(12,2)").alias("balance_cents"),
        text_at(r, "$[6]").alias("c_mktsegment"),
        text_at(r, "$[7]").alias("c_comment"))


def _replies(spark: SparkSession, base: str) -> DataFrame:
    return classify_remote_replies(read_table(spark, base, "remote_replies", spread_rows=True))


def remote_customers(spark: SparkSession, base: str) -> DataFrame:
    """Typed customer rows of every result reply, replays included."""
    return customer_rows(_replies(spark, base)).select("reply_id", *CUSTOMER_COLUMNS)


def remote_customers_latest(spark: SparkSession, base: str) -> DataFrame:
    """One current row per customer key: from the latest reply (then larger reply id), and within
    it the first element. Chosen with ``max_by`` so a key seen in many replies stays cheap."""
    rows = customer_rows(_replies(spark, base)).filter(F.col("c_custkey").isNotNull())
    order = F.struct("sent_at", "reply_id", (-F.col("pos")).alias("first"))
    payload = F.struct(*[c for c in CUSTOMER_COLUMNS if c != "c_custkey"], "balance_cents", "sent_at")
    best = rows.groupBy("c_custkey").agg(F.max_by(payload, order).alias("b"))
    return best.select("c_custkey", "b.c_name", "b.c_address", "b.c_nationkey", "b.c_phone", "b.c_acctbal",
                       "b.balance_cents", "b.c_mktsegment", "b.c_comment", "b.sent_at")


def remote_reply_errors(spark: SparkSession, base: str) -> DataFrame:
    """Replies without result rows, with the error code and message they carry."""
    bad = _replies(spark, base).filter(~F.col("has_data"))
    v = F.col("_doc")
    return bad.select("reply_id", "statement_handle", "status", text_at(v, "$.code").alias("code"),
                      text_at(v, "$.message").alias("message"))


def customer_remote_diff(spark: SparkSession, base: str) -> DataFrame:
    """Customers that only the local table or only the remote account has, or that differ, with the columns in which they do.

    Null equals null only. Balances are equal when less than half a cent apart.
    """
    local = read_table(spark, base, "customer").select("c_custkey", F.struct(
        "c_name", F.col("c_nationkey").cast("string").alias("c_nationkey"), "c_acctbal", "c_mktsegment").alias("l"))
    remote = remote_customers_latest(spark, base).select("c_custkey", F.struct(
        "c_name", "c_nationkey", F.col("balance_cents").alias("c_acctbal"), "c_mktsegment").alias("r"))

    def differs(name: str) -> F.Column:
        a, b = F.col(f"l.{name}"), F.col(f"r.{name}")
        if name == "c_acctbal":
            return F.coalesce(F.abs(a - b.cast("double")) >= 0.005, a.isNull() != b.isNull())
        return ~F.equal_null(a, b)

    names = F.array_compact(F.array(*(F.when(differs(c), F.lit(c)) for c in ("c_name", "c_nationkey", "c_acctbal", "c_mktsegment"))))
    status = (F.when(F.col("r").isNull(), "only_local").when(F.col("l").isNull(), "only_remote")
              .when(F.size(names) > 0, "different"))
    both = local.join(remote, "c_custkey", "full").withColumn("status", status).filter("status is not null")
    return both.select("c_custkey", "status", F.when(F.col("status") == "different", names).alias("fields"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_REMOTE_CTE = """
r AS (
  SELECT *, coalesce(json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY', false) AS has_data
  FROM remote_replies
),
e AS (
  SELECT reply_id, sent_at, unnest(json_extract(body, '$.data[*]')) AS row, generate_subscripts(json_extract(body, '$.data[*]'), 1) AS pos
  FROM r WHERE has_data
),
c AS (
  SELECT reply_id, sent_at, pos,
    round(TRY_CAST(json_extract_string(row, '$[0]') AS DECIMAL(38,10)), 0)::BIGINT AS c_custkey,
    json_extract_string(row, '$[1]') AS c_name, json_extract_string(row, '$[2]') AS c_address,
    json_extract_string(row, '$[3]') AS c_nationkey, json_extract_string(row, '$[4]') AS c_phone,
    round(TRY_CAST(json_extract_string(row, '$[5]') AS DECIMAL(38,10)), 0)::BIGINT AS c_acctbal,
    TRY_CAST(json_extract_string(row, '$[5]') AS DECIMAL(12,2)) AS balance_cents,
    json_extract_string(row, '$[6]') AS c_mktsegment, json_extract_string(row, '$[7]') AS c_comment
  FROM e
)
"""

REMOTE_CUSTOMERS_SQL = f"""
WITH {_REMOTE_CTE}
SELECT reply_id, c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment FROM c
"""

REMOTE_CUSTOMERS_LATEST_SQL = f"""
WITH {_REMOTE_CTE},
k AS (SELECT *, row_number() OVER (PARTITION BY c_custkey ORDER BY sent_at DESC, reply_id DESC, pos ASC) AS n
      FROM c WHERE c_custkey IS NOT NULL)
SELECT c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, balance_cents, c_mktsegment, c_comment, sent_at
FROM k WHERE n = 1
"""

REMOTE_REPLY_ERRORS_SQL = f"""
WITH {_REMOTE_CTE}
SELECT reply_id, statement_handle, status,
       CASE WHEN json_valid(body) THEN json_extract_string(body, '$.code') END AS code,
       CASE WHEN json_valid(body) THEN json_extract_string(body, '$.message') END AS message
FROM r WHERE NOT has_data
"""

CUSTOMER_REMOTE_DIFF_SQL = f"""
WITH latest AS ({REMOTE_CUSTOMERS_LATEST_SQL}),
b AS (
  SELECT coalesce(l.c_custkey, r.c_custkey) AS c_custkey, l.c_custkey IS NOT NULL AS is_local, r.c_custkey IS NOT NULL AS is_remote,
    list_filter([
      CASE WHEN l.c_name IS DISTINCT FROM r.c_name THEN 'c_name' END,
      CASE WHEN l.c_nationkey::VARCHAR IS DISTINCT FROM r.c_nationkey THEN 'c_nationkey' END,
      CASE WHEN (l.c_acctbal IS NULL) <> (r.balance_cents IS NULL) OR abs(l.c_acctbal - r.balance_cents::DOUBLE) >= 0.005 THEN 'c_acctbal' END,
      CASE WHEN l.c_mktsegment IS DISTINCT FROM r.c_mktsegment THEN 'c_mktsegment' END], lambda x: x IS NOT NULL) AS fields
  FROM customer l FULL JOIN latest r ON l.c_custkey = r.c_custkey
)
SELECT c_custkey, CASE WHEN NOT is_remote THEN 'only_local' WHEN NOT is_local THEN 'only_remote' ELSE 'different' END AS status,
       CASE WHEN is_local AND is_remote THEN fields END AS fields
FROM b WHERE NOT (is_local AND is_remote AND len(fields) = 0)
"""
