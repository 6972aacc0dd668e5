"""Ad events: landed broker messages -> typed events -> daily campaign rollups and monitors.

All jobs read ``ad_messages`` (one row per delivered message, redeliveries included) and, where
campaigns matter, the small ``ad_campaigns`` dimension. The dimension join is left to the
planner: its file statistics put it far under the broadcast threshold, so it is broadcast and
the fact side is never shuffled for the join; if it ever grew past the threshold the planner
falls back to a shuffled join on ``ad_id``. Money is summed as exact decimals so that
results do not depend on partitioning or batch splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.numbers import exact_amount
from sluice.functions.payloads import EVENT_SHIFT_HOURS, QUARANTINE_COLUMNS, parse_messages, typed_events
from sluice.functions.timefns import (MICROS_PER_SECOND, boundaries_between, epoch_micros, floor_div,
                                      from_epoch_micros, ntz, shift_hours)
from sluice.sources.tables import read_table

RECORD_KEY = ["topic", "partition", "offset"]
ROLLUP_KEY = ["campaign", "channel", "ad_date"]
LATE_AFTER_SECONDS = 3600
AS_OF_OFFSETS = [0, 30, 60, 120, 300, 3600, 86400]


def messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ad_messages", spread_rows=True)


def campaigns(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ad_campaigns").select("ad_id", "campaign")


# ---------------------------------------------------------------- reusable transforms

def event_totals() -> list[Column]:
    return [F.sum("click").alias("total_clicks"), F.try_sum(exact_amount("cost")).alias("exact_cost"),
            F.count(F.lit(1)).alias("ads_served")]


def exact_rollup(events: DataFrame, campaign_map: DataFrame) -> DataFrame:
    """Join events to campaigns and total them per (campaign, channel, ad_date).

    Cost stays an exact decimal (``exact_cost``) for exact downstream sums. An ad listed
    twice in the dimension counts its events twice, as an inner join does.
    """
    joined = events.select("ad_id", "channel", "click", "cost", "orig_ts").join(campaign_map, "ad_id", "inner")
    return (
        joined.groupBy("campaign", "channel", F.to_date("orig_ts").alias("ad_date"))
        .agg(*event_totals())
    )


def finish_rollup(rollup: DataFrame) -> DataFrame:
    return rollup.select(*ROLLUP_KEY, "total_clicks", F.col("exact_cost").cast("double").alias("total_cost"),
                         "ads_served")


def campaign_rollup(events: DataFrame, campaign_map: DataFrame) -> DataFrame:
    return finish_rollup(exact_rollup(events, campaign_map))


def latency_ms(parsed: DataFrame) -> DataFrame:
    """Broker latency of messages with a numeric timestamp, in whole milliseconds.

    The event time is first rounded half away from zero to whole seconds.
    """
    ots_ms = (F.round(F.col("event_seconds"), 0) * F.lit(1000)).cast("long")
    cts_ms = floor_div(epoch_micros("create_time"), 1000)
    return parsed.withColumn("latency", cts_ms - ots_ms)


def _rounded_mean_over_100(total_abs, count) -> F.Column:
    return F.when(count > 0, F.round(total_abs.cast("decimal(38,0)") / (count * F.lit(100)), 0).cast("long"))


def deduplicated(parsed: DataFrame) -> DataFrame:
    """One row per broker record (topic, partition, offset); copies share every payload field."""
    return parsed.dropDuplicates(RECORD_KEY)


# ---------------------------------------------------------------- named jobs

def ad_events_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Landed messages that cannot become typed events, with the reason."""
    parsed = parse_messages(messages(spark, base))
    return parsed.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def ad_events(spark: SparkSession, base: str) -> DataFrame:
    """The typed ad-event table computed in one batch over the whole landing table."""
    from sluice.functions.payloads import EVENT_COLUMNS
    return typed_events(messages(spark, base)).select(*EVENT_COLUMNS)


def campaign_spend_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily clicks, cost and ads served per campaign and channel."""
    return campaign_rollup(typed_events(messages(spark, base)), campaigns(spark, base))


def ads_served_total(spark: SparkSession, base: str) -> DataFrame:
    """Sum of ads served over every rollup row; null when no event joins a campaign."""
    rollup = exact_rollup(typed_events(messages(spark, base)), campaigns(spark, base))
    return rollup.agg(F.sum("ads_served").cast("long").alias("ads_served"))


def ingest_backlog(spark: SparkSession, base: str, cursor: str = "2026-03-31 00:00:00") -> DataFrame:
    """Landed rows and rows after the consumer's cursor (ingest time), in one pass."""
    return messages(spark, base).agg(
        F.count(F.lit(1)).alias("table_count"),
        F.count_if(F.col("ingest_ts") > ntz(cursor)).alias("stream_count"))


def broker_latency(spark: SparkSession, base: str) -> DataFrame:
    """Rounded mean absolute event-to-broker gap in units of 100 ms."""
    parsed = latency_ms(parse_messages(messages(spark, base)).filter("has_timestamp"))
    cnt = F.count(F.lit(1))
    return parsed.agg(cnt.alias("cnt"), _rounded_mean_over_100(F.sum(F.abs("latency")), cnt).alias("lat"))


def end_to_end_latency(spark: SparkSession, base: str) -> DataFrame:
    """Mean whole seconds from event time to the typed row becoming available."""
    events = typed_events(messages(spark, base))
    diff = boundaries_between(F.col("orig_ts"), F.col("last_ts"), MICROS_PER_SECOND)
    return events.agg(F.avg(diff).cast("double").alias("e2elat"))


def ingest_channel_status(spark: SparkSession, base: str) -> DataFrame:
    """Ingest progress per broker topic partition."""
    return messages(spark, base).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("offset").alias("distinct_offsets"),
        F.max("offset").alias("max_offset"),
        F.max("create_time").alias("last_create_time"),
        F.max("ingest_ts").alias("last_ingest_ts"))


def ingest_stats(spark: SparkSession, base: str, now: str = "2026-03-15 12:00:00") -> DataFrame:
    """One-row health report. All counts come from a single scan with conditional aggregates."""
    now_c = ntz(now)
    parsed = latency_ms(parse_messages(messages(spark, base)))
    landed = F.col("ingest_ts") <= now_c
    typed = landed & F.col("reason").isNull()
    timed = landed & F.col("has_timestamp")
    diff = boundaries_between(F.col("orig_ts"), shift_hours("ingest_ts", EVENT_SHIFT_HOURS), MICROS_PER_SECOND)

    def landed_before(seconds: int):
        return F.count_if(F.col("ingest_ts") <= F.timestamp_add("SECOND", F.lit(-seconds), now_c))

    timed_count = F.count_if(timed)
    stats = parsed.agg(
        F.count_if(landed).alias("current_table"),
        F.count_if(typed).alias("model_table"),
        _rounded_mean_over_100(F.sum(F.when(timed, F.abs("latency"))), timed_count).alias("k2s_lat"),
        F.avg(F.when(typed, diff)).cast("double").alias("end2end_lat"),
        landed_before(30).alias("sec30_ago"),
        landed_before(60).alias("mins_ago"),
        landed_before(120).alias("two_mins_ago"),
        landed_before(300).alias("five_mins_ago"))
    return stats.select("current_table", "model_table", "k2s_lat", "end2end_lat", "sec30_ago", "mins_ago",
                        (F.col("current_table") - F.col("mins_ago")).alias("min_ago"),
                        "two_mins_ago", "five_mins_ago")


def landing_count_as_of(spark: SparkSession, base: str, now: str = "2026-03-15 12:00:00",
                        offsets: list[int] | None = None) -> DataFrame:
    """Row counts of the append-only landing table as it stood at past moments (one scan)."""
    offsets = offsets or AS_OF_OFFSETS
    now_c = ntz(now)
    counts = messages(spark, base).agg(*[
        F.count_if(F.col("ingest_ts") <= F.timestamp_add("SECOND", F.lit(-o), now_c)).alias(f"c{i}")
        for i, o in enumerate(offsets)])
    rows = F.array(*[F.struct(F.lit(o).cast("long").alias("offset_seconds"),
                              F.timestamp_add("SECOND", F.lit(-o), now_c).alias("as_of"),
                              F.col(f"c{i}").alias("row_count")) for i, o in enumerate(offsets)])
    return counts.select(F.inline(rows))


def ad_message_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One landed row per broker record, the earliest landed copy, with the number of copies.

    Copies landed at the same instant are told apart by create time, then a null key first, then
    value, so the choice is deterministic.
    """
    msgs = messages(spark, base)
    kept = F.min(F.struct("ingest_ts", "create_time", F.col("msg_key").isNotNull().alias("has_key"), "msg_key",
                          "value"))
    return (msgs.groupBy(*RECORD_KEY).agg(kept.alias("k"), F.count(F.lit(1)).alias("copies"))
            .select(*RECORD_KEY, "k.create_time", "k.msg_key", "k.value", "k.ingest_ts", "copies"))


def cost_per_click_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily spend, clicks and cost per click per campaign and channel."""
    rollup = campaign_spend_daily(spark, base)
    cpc = F.when((F.col("total_clicks") > 0) & F.col("total_cost").isNotNull(),
                 F.col("total_cost") / F.col("total_clicks"))
    return rollup.select(*ROLLUP_KEY, "total_clicks", "total_cost", cpc.alias("cpc"))


def unmapped_ad_activity(spark: SparkSession, base: str) -> DataFrame:
    """Ads with events but no row at all in the campaign dimension."""
    events = typed_events(messages(spark, base)).select("ad_id", "cost", "create_time")
    unmapped = events.join(campaigns(spark, base).select("ad_id"), "ad_id", "left_anti")
    return unmapped.groupBy("ad_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.try_sum(exact_amount("cost")).cast("double").alias("total_cost"),
        F.min("create_time").alias("first_seen"),
        F.max("create_time").alias("last_seen"))


def late_events_daily(spark: SparkSession, base: str) -> DataFrame:
    """Share of (deduplicated) events per event day that reached the broker over an hour late."""
    events = typed_events(messages(spark, base))
    late = (epoch_micros("create_time") - F.col("event_micros")) > F.lit(LATE_AFTER_SECONDS * MICROS_PER_SECOND)
    per_record = deduplicated(events.select(*RECORD_KEY, F.to_date("orig_ts").alias("ad_date"),
                                            late.alias("late")))
    daily = per_record.groupBy("ad_date").agg(F.count(F.lit(1)).alias("events"),
                                             F.count_if("late").alias("late_events"))
    return daily.withColumn("late_share", (F.col("late_events") / F.col("events")).cast("double"))


def ingest_rate_per_minute(spark: SparkSession, base: str) -> DataFrame:
    """Landed rows and payload bytes per minute of ingest time (batch form of the stream job)."""
    return per_minute_counts(messages(spark, base))


def per_minute_counts(msgs: DataFrame) -> DataFrame:
    minute = from_epoch_micros(floor_div(epoch_micros("ingest_ts"), 60 * MICROS_PER_SECOND)
                               * F.lit(60 * MICROS_PER_SECOND))
    return msgs.groupBy(minute.alias("minute_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length("value")).cast("long").alias("bytes"))


def broker_latency_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 of event-to-broker latency (ms) per partition.

    ``percentile_approx`` merges fixed-size sketches map-side, so a hot partition costs no more
    than any other; each answer is an observed value within 1/accuracy of its exact rank.
    """
    parsed = parse_messages(messages(spark, base)).filter("has_timestamp")
    lat = ((epoch_micros("create_time") - F.col("event_micros")) / F.lit(1000.0)).alias("latency_ms")
    q = F.percentile_approx(lat, [0.5, 0.95, 0.99], accuracy)
    return (parsed.groupBy("partition").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("partition", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


def daily_active_ads_approx(spark: SparkSession, base: str, sketch_bits: int = 14) -> DataFrame:
    """Approximate distinct ads per channel and day, from mergeable sketches of 2**``sketch_bits`` registers."""
    events = typed_events(messages(spark, base))
    return events.groupBy("channel", F.to_date("orig_ts").alias("ad_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("ad_id", sketch_bits)).cast("long").alias("active_ads"))


def top_campaigns_daily(spark: SparkSession, base: str, top: int = 3) -> DataFrame:
    """The campaigns with the highest spend on each day (after pre-aggregation to one row per
    campaign and day, so the ranking window only sees days x campaigns rows)."""
    rollup = exact_rollup(typed_events(messages(spark, base)), campaigns(spark, base))
    per_day = (rollup.filter(F.col("campaign").isNotNull())
               .groupBy("campaign", "ad_date").agg(F.sum("exact_cost").alias("exact_cost"))
               .filter(F.col("exact_cost").isNotNull()))
    order = Window.partitionBy("ad_date").orderBy(F.col("exact_cost").desc(), F.col("campaign").asc())
    ranked = per_day.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("ad_date", F.col("rank").cast("int"), "campaign",
                         F.col("exact_cost").cast("double").alias("cost"))


def channel_click_rate_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Weekly click-through rate per normalised channel over deduplicated events."""
    events = typed_events(messages(spark, base))
    per_record = deduplicated(events.select(
        *RECORD_KEY, F.lower(F.trim(F.col("channel"))).alias("channel"), "click",
        F.date_trunc("week", F.to_date("orig_ts")).cast("date").alias("week_start")))
    weekly = per_record.groupBy("week_start", "channel").agg(
        F.count(F.lit(1)).alias("served"), F.sum("click").alias("clicks"))
    return weekly.withColumn("ctr", (F.col("clicks") / F.col("served")).cast("double"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

TYPED_MESSAGES_CTE = """
parsed AS (
  SELECT m.*, CASE WHEN json_valid(value) THEN (CASE WHEN json_type(value) = 'OBJECT' THEN value END) END AS obj
  FROM ad_messages m
),
fields AS (
  SELECT *, json_type(obj, '$.ad_id') AS ad_t, json_type(obj, '$.timestamp') AS ts_t,
         json_type(obj, '$.cost') AS cost_t, json_type(obj, '$.click') AS click_t
  FROM parsed
),
msgs AS (
  SELECT topic, "partition", "offset", create_time, msg_key, value, ingest_ts,
    obj IS NOT NULL AND coalesce(ts_t IN ('BIGINT','UBIGINT','DOUBLE'), false) AS has_timestamp,
    CASE WHEN obj IS NULL THEN 'not_json'
         WHEN NOT coalesce(ad_t IN ('BIGINT','UBIGINT'), false) THEN 'no_ad_id'
         WHEN NOT coalesce(ts_t IN ('BIGINT','UBIGINT','DOUBLE'), false) THEN 'no_timestamp' END AS reason,
    CASE WHEN ad_t IN ('BIGINT','UBIGINT') THEN json_extract(obj, '$.ad_id')::BIGINT END AS ad_id,
    CASE WHEN cost_t IN ('BIGINT','UBIGINT','DOUBLE') THEN json_extract(obj, '$.cost')::DOUBLE
         WHEN cost_t = 'VARCHAR' THEN TRY_CAST(json_extract_string(obj, '$.cost') AS DOUBLE) END AS cost,
    json_extract_string(obj, '$.channel') AS channel,
    CASE WHEN click_t IN ('BIGINT','UBIGINT') THEN json_extract(obj, '$.click')::BIGINT END AS click,
    CASE WHEN ts_t IN ('BIGINT','UBIGINT','DOUBLE')
         THEN json_extract_string(obj, '$.timestamp')::DECIMAL(38,6) END AS event_seconds
  FROM fields
),
timed AS (
  SELECT *, (event_seconds * 1000000)::BIGINT AS event_micros,
         make_timestamp((event_seconds * 1000000)::BIGINT) - INTERVAL 8 HOUR AS orig_ts,
         ingest_ts - INTERVAL 8 HOUR AS last_ts
  FROM msgs
),
events AS (SELECT * FROM timed WHERE reason IS NULL)
"""

_ROLLUP_MICROS = """
rollup AS (
  SELECT c.campaign, e.channel, CAST(e.orig_ts AS DATE) AS ad_date,
         sum(e.click)::BIGINT AS total_clicks,
         sum(TRY_CAST(e.cost AS DECIMAL(38,12))) AS exact_cost,
         count(*)::BIGINT AS ads_served
  FROM events e JOIN ad_campaigns c ON c.ad_id = e.ad_id
  GROUP BY 1, 2, 3
)
"""

AD_EVENTS_QUARANTINE_SQL = f"""
WITH {TYPED_MESSAGES_CTE}
SELECT topic, "partition", "offset", ingest_ts, value, reason FROM timed WHERE reason IS NOT NULL
"""

AD_EVENTS_SQL = f"""
WITH {TYPED_MESSAGES_CTE}
SELECT topic, "partition", "offset", create_time, ad_id, cost, channel, click, orig_ts, last_ts FROM events
"""

CAMPAIGN_SPEND_DAILY_SQL = f"""
WITH {TYPED_MESSAGES_CTE}, {_ROLLUP_MICROS}
SELECT campaign, channel, ad_date, total_clicks, exact_cost::DOUBLE AS total_cost, ads_served
FROM rollup
"""

ADS_SERVED_TOTAL_SQL = f"""
WITH {TYPED_MESSAGES_CTE}, {_ROLLUP_MICROS}
SELECT sum(ads_served)::BIGINT AS ads_served FROM rollup
"""

INGEST_BACKLOG_SQL = """
SELECT count(*)::BIGINT AS table_count,
       count(*) FILTER (WHERE ingest_ts > TIMESTAMP '2026-03-31 00:00:00')::BIGINT AS stream_count
FROM ad_messages
"""

_LATENCY = """
lat AS (
  SELECT *, (epoch_ms(create_time) - (round(event_seconds, 0) * 1000)::BIGINT) AS latency
  FROM timed WHERE has_timestamp
)
"""

BROKER_LATENCY_SQL = f"""
WITH {TYPED_MESSAGES_CTE}, {_LATENCY}
SELECT count(*)::BIGINT AS cnt, round(avg(abs(latency) / 100))::BIGINT AS lat FROM lat
"""

END_TO_END_LATENCY_SQL = f"""
WITH {TYPED_MESSAGES_CTE}
SELECT avg(floor(epoch_us(last_ts) / 1000000) - floor(epoch_us(orig_ts) / 1000000))::DOUBLE AS e2elat
FROM events
"""

INGEST_CHANNEL_STATUS_SQL = """
SELECT topic, "partition", count(*)::BIGINT AS rows, count(DISTINCT "offset")::BIGINT AS distinct_offsets,
       max("offset") AS max_offset, max(create_time) AS last_create_time, max(ingest_ts) AS last_ingest_ts
FROM ad_messages GROUP BY 1, 2
"""

INGEST_STATS_SQL = f"""
WITH {TYPED_MESSAGES_CTE},
p AS (SELECT *, (epoch_ms(create_time) - (round(event_seconds, 0) * 1000)::BIGINT) AS latency,
             ingest_ts <= TIMESTAMP '2026-03-15 12:00:00' AS landed FROM timed),
s AS (
  SELECT count(*) FILTER (WHERE landed)::BIGINT AS current_table,
         count(*) FILTER (WHERE landed AND reason IS NULL)::BIGINT AS model_table,
         round(avg(abs(latency) / 100) FILTER (WHERE landed AND has_timestamp))::BIGINT AS k2s_lat,
         avg(floor(epoch_us(ingest_ts) / 1000000) - floor(epoch_us(orig_ts + INTERVAL 8 HOUR) / 1000000))
             FILTER (WHERE landed AND reason IS NULL)::DOUBLE AS end2end_lat,
         count(*) FILTER (WHERE ingest_ts <= TIMESTAMP '2026-03-15 11:59:30')::BIGINT AS sec30_ago,
         count(*) FILTER (WHERE ingest_ts <= TIMESTAMP '2026-03-15 11:59:00')::BIGINT AS mins_ago,
         count(*) FILTER (WHERE ingest_ts <= TIMESTAMP '2026-03-15 11:58:00')::BIGINT AS two_mins_ago,
         count(*) FILTER (WHERE ingest_ts <= TIMESTAMP '2026-03-15 11:55:00')::BIGINT AS five_mins_ago
  FROM p
)
SELECT current_table, model_table, k2s_lat, end2end_lat, sec30_ago, mins_ago,
       current_table - mins_ago AS min_ago, two_mins_ago, five_mins_ago FROM s
"""

LANDING_COUNT_AS_OF_SQL = """
WITH o(offset_seconds) AS (VALUES (0), (30), (60), (120), (300), (3600), (86400))
SELECT o.offset_seconds::BIGINT AS offset_seconds,
       TIMESTAMP '2026-03-15 12:00:00' - to_seconds(o.offset_seconds) AS as_of,
       (SELECT count(*) FROM ad_messages m
         WHERE m.ingest_ts <= TIMESTAMP '2026-03-15 12:00:00' - to_seconds(o.offset_seconds))::BIGINT AS row_count
FROM o
"""

AD_MESSAGE_DEDUP_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset"
                               ORDER BY ingest_ts, create_time, msg_key ASC NULLS FIRST, value) AS k,
         count(*) OVER (PARTITION BY topic, "partition", "offset") AS copies
  FROM ad_messages
)
SELECT topic, "partition", "offset", create_time, msg_key, value, ingest_ts, copies::BIGINT AS copies FROM r WHERE k = 1
"""

COST_PER_CLICK_DAILY_SQL = f"""
WITH {TYPED_MESSAGES_CTE}, {_ROLLUP_MICROS}
SELECT campaign, channel, ad_date, total_clicks, exact_cost::DOUBLE AS total_cost,
       CASE WHEN total_clicks > 0 AND exact_cost IS NOT NULL
            THEN (exact_cost::DOUBLE) / total_clicks END AS cpc
FROM rollup
"""

UNMAPPED_AD_ACTIVITY_SQL = f"""
WITH {TYPED_MESSAGES_CTE}
SELECT ad_id, count(*)::BIGINT AS events, sum(round(cost * 1000000)::BIGINT)::DOUBLE / 1000000.0 AS total_cost,
       min(create_time) AS first_seen, max(create_time) AS last_seen
FROM events WHERE ad_id NOT IN (SELECT ad_id FROM ad_campaigns WHERE ad_id IS NOT NULL)
GROUP BY 1
"""

LATE_EVENTS_DAILY_SQL = f"""
WITH {TYPED_MESSAGES_CTE},
r AS (
  SELECT DISTINCT topic, "partition", "offset", CAST(orig_ts AS DATE) AS ad_date,
         (epoch_us(create_time) - event_micros) > 3600000000 AS late
  FROM events
)
SELECT ad_date, count(*)::BIGINT AS events, count(*) FILTER (WHERE late)::BIGINT AS late_events,
       (count(*) FILTER (WHERE late))::DOUBLE / count(*) AS late_share
FROM r GROUP BY 1
"""

INGEST_RATE_PER_MINUTE_SQL = """
SELECT date_trunc('minute', ingest_ts) AS minute_start, count(*)::BIGINT AS rows,
       sum(octet_length(encode(value)))::BIGINT AS bytes
FROM ad_messages GROUP BY 1
"""

TOP_CAMPAIGNS_DAILY_SQL = f"""
WITH {TYPED_MESSAGES_CTE}, {_ROLLUP_MICROS},
d AS (
  SELECT campaign, ad_date, sum(exact_cost) AS exact_cost FROM rollup
  WHERE campaign IS NOT NULL GROUP BY 1, 2 HAVING sum(exact_cost) IS NOT NULL
),
r AS (SELECT *, row_number() OVER (PARTITION BY ad_date ORDER BY exact_cost DESC, campaign ASC) AS rank FROM d)
SELECT ad_date, rank::INTEGER AS rank, campaign, exact_cost::DOUBLE AS cost FROM r WHERE rank <= 3
"""

CHANNEL_CLICK_RATE_WEEKLY_SQL = f"""
WITH {TYPED_MESSAGES_CTE},
r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
         lower(trim(channel)) AS channel, click, CAST(date_trunc('week', CAST(orig_ts AS DATE)) AS DATE) AS week_start
  FROM events
)
SELECT week_start, channel, count(*)::BIGINT AS served, sum(click)::BIGINT AS clicks,
       sum(click)::DOUBLE / count(*) AS ctr
FROM r GROUP BY 1, 2
"""
