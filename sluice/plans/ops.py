"""Operational reports: task run history, the application log, the code stage listing and the
employee directory. Parameters such as ``now`` are explicit so a report can be reproduced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.timefns import (MICROS_PER_SECOND, boundaries_between, epoch_micros, floor_div,
                                      from_epoch_micros, ntz, parse_http_date)
from sluice.operators.ordering import top_rows, with_position
from sluice.sources.tables import read_table

TRACEBACK_MARK = "Traceback (most recent call last):"
RUN_COLUMNS = ["run_id", "name", "schema_name", "state", "scheduled_time", "query_start_time",
               "completed_time", "error_code", "error_message", "attempt_number"]


def _duration_micros() -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.col("query_start_time"), F.col("completed_time"))


def log_tail(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The newest log records (repeats included), newest first."""
    log = read_table(spark, base, "event_log", spread_rows=True)
    order = [F.col("ts").desc(), F.col("observed_ts").desc(), F.col("value").asc()]
    return top_rows(log, order, k).select("position", "scope", "record_type", "value",
                                          "resource_attributes", "ts")


def log_error_counts_hourly(spark: SparkSession, base: str) -> DataFrame:
    """LOG records per scope, severity and hour, exact repeated records counted once.

    Repeats are removed with ``distinct``, whose map-side partial aggregation collapses copies
    before the shuffle, so even a record repeated millions of times costs one row per task.
    """
    log = read_table(spark, base, "event_log", spread_rows=True).filter(F.col("record_type") == "LOG").distinct()
    scope_name = F.try_variant_get(F.try_parse_json("scope"), "$.name", "string")
    hour = from_epoch_micros(floor_div(epoch_micros("ts"), 3600 * MICROS_PER_SECOND)
                             * F.lit(3600 * MICROS_PER_SECOND))
    return log.groupBy(scope_name.alias("scope_name"), "severity", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value").contains(TRACEBACK_MARK)).alias("with_traceback"),
        F.max(F.length("value")).cast("int").alias("max_length"))


def task_duration_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of successful run durations per task."""
    runs = read_table(spark, base, "task_runs").filter(
        (F.col("state") == "SUCCEEDED") & F.col("query_start_time").isNotNull() & F.col("completed_time").isNotNull())
    seconds = _duration_micros() / F.lit(float(MICROS_PER_SECOND))
    q = F.percentile_approx(seconds, [0.5, 0.95], accuracy)
    return (runs.groupBy("schema_name", "name").agg(F.count(F.lit(1)).alias("runs"), q.alias("q"))
            .select("schema_name", "name", "runs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def employees_below(spark: SparkSession, base: str, limit: int = 100) -> DataFrame:
    """Table-returning procedure: employees whose id is below ``limit``; the limit is a bound
    parameter of the statement, never spliced into its text."""
    return spark.sql("SELECT employee_id AS id, title FROM {emp} WHERE employee_id < :limit",
                     args={"limit": limit}, emp=read_table(spark, base, "employees"))


def employees_by_title(spark: SparkSession, base: str) -> DataFrame:
    """Headcount, distinct managers and first hire per normalised title and department."""
    emp = read_table(spark, base, "employees")
    return emp.groupBy(F.lower(F.trim("title")).alias("title"), "department").agg(
        F.count(F.lit(1)).alias("employees"),
        F.countDistinct("manager_id").alias("managers"),
        F.min("hire_date").alias("first_hire"))


def task_failures_recent(spark: SparkSession, base: str) -> DataFrame:
    """Failed runs with the first line of their error, newest first."""
    failed = read_table(spark, base, "task_runs").filter(F.col("state") == "FAILED")
    first_line = F.split(F.col("error_message"), r"\r\n|\r|\n", 2)[0]
    ranked = with_position(failed.select("run_id", "name", "schema_name", "scheduled_time", "error_code",
                                         first_line.alias("first_line")),
                           [F.col("scheduled_time").desc(), F.col("run_id").desc()])
    return ranked.select("position", "run_id", "name", "schema_name", "scheduled_time", "error_code", "first_line")


def latest_files(spark: SparkSession, base: str) -> DataFrame:
    """Stage files newest first, with the HTTP-style modification time parsed."""
    listing = read_table(spark, base, "stage_listing").select(
        "name", "size", parse_http_date("last_modified").alias("last_modified"))
    ranked = with_position(listing, [F.col("last_modified").desc_nulls_last(), F.col("name").asc()])
    return ranked.select("position", "name", "size", "last_modified")


def stage_size_by_folder(spark: SparkSession, base: str) -> DataFrame:
    """File count, bytes and newest modification per stage folder and extension."""
    listing = read_table(spark, base, "stage_listing")
    name = F.col("name")
    folder = F.when(name.contains("/"), F.regexp_extract(name, r"^(.*)/[^/]*$", 1))
    segment = F.regexp_extract(name, r"([^/]*)$", 1)
    extension = F.when(segment.contains("."), F.lower(F.regexp_extract(segment, r"\.([^.]*)$", 1)))
    return listing.groupBy(folder.alias("folder"), extension.alias("extension")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").alias("total_size"),
        F.max(parse_http_date("last_modified")).alias("newest"))


def upcoming_runs(spark: SparkSession, base: str, now: str = "2026-04-01 00:00:00") -> DataFrame:
    """Whole seconds from ``now`` until each scheduled run (negative when already past)."""
    runs = read_table(spark, base, "task_runs").filter(F.col("state") == "SCHEDULED")
    now_c = ntz(now)
    return runs.select("run_id", boundaries_between(now_c, F.col("scheduled_time"), MICROS_PER_SECOND).alias("next_run"),
                       "scheduled_time", now_c.alias("now"), "name", "schema_name", "state")


def recent_runs(spark: SparkSession, base: str, now: str = "2026-04-01 00:00:00", k: int = 10) -> DataFrame:
    """The latest runs scheduled from one hour before ``now`` onward (future runs included)."""
    runs = read_table(spark, base, "task_runs").filter(
        F.col("scheduled_time") >= F.timestamp_add("HOUR", F.lit(-1), ntz(now)))
    ranked = top_rows(runs, [F.col("scheduled_time").desc(), F.col("run_id").desc()], k)
    return ranked.select("position", *RUN_COLUMNS)


def task_run_summary_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily run counts by state, mean duration and highest attempt per task."""
    runs = read_table(spark, base, "task_runs")
    micros = F.when(F.col("query_start_time").isNotNull() & F.col("completed_time").isNotNull(), _duration_micros())
    return runs.groupBy("schema_name", "name", F.to_date("scheduled_time").alias("run_date")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("state") == "SUCCEEDED").alias("succeeded"),
        F.count_if(F.col("state") == "FAILED").alias("failed"),
        F.count_if(F.col("state") == "SKIPPED").alias("skipped"),
        (F.avg(micros) / F.lit(float(MICROS_PER_SECOND))).alias("mean_seconds"),
        F.max("attempt_number").cast("int").alias("max_attempt"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

LOG_TAIL_SQL = """
SELECT row_number() OVER (ORDER BY ts DESC, observed_ts DESC, value ASC)::INTEGER AS position,
       scope, record_type, value, resource_attributes, ts
FROM event_log ORDER BY ts DESC, observed_ts DESC, value ASC LIMIT 10
"""

LOG_ERROR_COUNTS_HOURLY_SQL = """
WITH d AS (SELECT DISTINCT * FROM event_log WHERE record_type = 'LOG')
SELECT CASE WHEN json_valid(scope) THEN json_extract_string(scope, '$.name') END AS scope_name,
       severity, date_trunc('hour', ts) AS hour, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE contains(value, 'Traceback (most recent call last):'))::BIGINT AS with_traceback,
       max(length(value))::INTEGER AS max_length
FROM d GROUP BY 1, 2, 3
"""

EMPLOYEES_BELOW_SQL = "SELECT employee_id AS id, title FROM employees WHERE employee_id < 100"

EMPLOYEES_BY_TITLE_SQL = """
SELECT lower(trim(title)) AS title, department, count(*)::BIGINT AS employees,
       count(DISTINCT manager_id)::BIGINT AS managers, min(hire_date) AS first_hire
FROM employees GROUP BY 1, 2
"""

TASK_FAILURES_RECENT_SQL = """
SELECT row_number() OVER (ORDER BY scheduled_time DESC, run_id DESC)::BIGINT AS position, run_id, name,
       schema_name, scheduled_time, error_code, regexp_split_to_array(error_message, '\\r\\n|\\r|\\n')[1] AS first_line
FROM task_runs WHERE state = 'FAILED'
"""

LATEST_FILES_SQL = """
WITH p AS (SELECT name, size, strptime(regexp_replace(last_modified, '^[A-Za-z]+, *', ''), '%d %b %Y %H:%M:%S GMT') AS last_modified
           FROM stage_listing)
SELECT row_number() OVER (ORDER BY last_modified DESC NULLS LAST, name ASC)::BIGINT AS position, name, size, last_modified
FROM p
"""

STAGE_SIZE_BY_FOLDER_SQL = """
WITH p AS (
  SELECT name, size, strptime(regexp_replace(last_modified, '^[A-Za-z]+, *', ''), '%d %b %Y %H:%M:%S GMT') AS lm,
         regexp_extract(name, '([^/]*)$', 1) AS seg
  FROM stage_listing
)
SELECT CASE WHEN contains(name, '/') THEN regexp_extract(name, '^(.*)/[^/]*$', 1) END AS folder,
       CASE WHEN contains(seg, '.') THEN lower(regexp_extract(seg, '\\.([^.]*)$', 1)) END AS extension,
       count(*)::BIGINT AS files, sum(size)::BIGINT AS total_size, max(lm) AS newest
FROM p GROUP BY 1, 2
"""

UPCOMING_RUNS_SQL = """
SELECT run_id, (floor(epoch_us(scheduled_time) / 1000000) - floor(epoch_us(TIMESTAMP '2026-04-01 00:00:00') / 1000000))::BIGINT AS next_run,
       scheduled_time, TIMESTAMP '2026-04-01 00:00:00' AS now, name, schema_name, state
FROM task_runs WHERE state = 'SCHEDULED'
"""

RECENT_RUNS_SQL = """
SELECT row_number() OVER (ORDER BY scheduled_time DESC, run_id DESC)::INTEGER AS position, run_id, name, schema_name,
       state, scheduled_time, query_start_time, completed_time, error_code, error_message, attempt_number
FROM task_runs WHERE scheduled_time >= TIMESTAMP '2026-03-31 23:00:00'
ORDER BY scheduled_time DESC, run_id DESC LIMIT 10
"""

TASK_RUN_SUMMARY_DAILY_SQL = """
SELECT schema_name, name, CAST(scheduled_time AS DATE) AS run_date, count(*)::BIGINT AS runs,
       count(*) FILTER (WHERE state = 'SUCCEEDED')::BIGINT AS succeeded,
       count(*) FILTER (WHERE state = 'FAILED')::BIGINT AS failed,
       count(*) FILTER (WHERE state = 'SKIPPED')::BIGINT AS skipped,
       avg(epoch_us(completed_time) - epoch_us(query_start_time))
           FILTER (WHERE query_start_time IS NOT NULL AND completed_time IS NOT NULL) / 1000000.0 AS mean_seconds,
       max(attempt_number)::INTEGER AS max_attempt
FROM task_runs GROUP BY 1, 2, 3
"""
