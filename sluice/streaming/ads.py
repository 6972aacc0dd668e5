"""Streaming ad-event ingest, the maintained daily campaign rollup and per-minute ingest rates.

* ``start_ad_events_ingest``: landing stream -> typed events + quarantine, every 15 s at most.
* ``start_campaign_rollup``: stream-static join with the campaign dimension (re-read each
  micro-batch) and a stateful aggregation in update mode; each batch merges the changed groups
  into a stored table, of which it rewrites the buckets that they fall into. There is no
  watermark, so an event days late still updates its own day. ``refresh_campaign_rollup``
  recomputes every group from all events and the current dimension.
* ``start_ingest_rate``: rows and bytes per minute of ingest time, maintained the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.payloads import EVENT_COLUMNS, EVENT_SHIFT_HOURS, QUARANTINE_COLUMNS, parse_messages, typed_events
from sluice.functions.timefns import shift_hours
from sluice.plans import ads as batch
from sluice.session import new_run_dir
from sluice.sources.tables import read_table, spread, stream_table
from sluice.sources.stored import create_stored, merge_rows, overwrite_table, read_stored
from sluice.streaming.common import CATCH_UP_TRIGGER, CONTINUOUS_TRIGGER, create_table, read_batches, run, write_batch

BUCKETS = 8
CONSUMED_SCHEMA = "file_path string"

ROLLUP_VALUES = ["total_clicks", "exact_cost", "ads_served"]
TOTALS_KEY = ["ad_id", "channel", "ad_date"]
_VALUES = "total_clicks long, exact_cost decimal(38,12), ads_served long"
TOTALS_SCHEMA = f"ad_id long, channel string, ad_date date, {_VALUES}"
ROLLUP_SCHEMA = f"campaign string, channel string, ad_date date, {_VALUES}"


def _trigger(writer, trigger: dict):
    return writer.trigger(**trigger)


def start_ad_events_ingest(spark: SparkSession, base: str, store: str, trigger: dict = CONTINUOUS_TRIGGER,
                           max_files_per_trigger: int | None = None):
    """Append typed events to ``<store>/events`` and invalid messages to ``<store>/quarantine``.

    ``<store>/consumed`` lists the landed files that the stream has read.
    """
    source = stream_table(spark, base, "ad_messages", max_files_per_trigger).select("*", "_metadata.file_path")
    create_table(spark, f"{store}/consumed", CONSUMED_SCHEMA)

    def each_batch(df: DataFrame, batch_id: int) -> None:
        parsed = parse_messages(spread(df)).persist()
        valid = parsed.filter(F.col("reason").isNull()).withColumn("last_ts", shift_hours("ingest_ts", EVENT_SHIFT_HOURS))
        write_batch(valid.select(*EVENT_COLUMNS), f"{store}/events", batch_id)
        write_batch(parsed.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS), f"{store}/quarantine", batch_id)
        write_batch(parsed.select("file_path").distinct(), f"{store}/consumed", batch_id)
        parsed.unpersist()

    writer = source.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{store}/_checkpoint/ingest")
    return _trigger(writer, trigger).start()


def read_events(spark: SparkSession, store: str) -> DataFrame:
    """The event table written by the ingest stream (all committed batches)."""
    return spark.read.option("basePath", f"{store}/events").parquet(f"{store}/events/batch_id=*").select(*EVENT_COLUMNS)


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.option("basePath", f"{store}/quarantine").parquet(
        f"{store}/quarantine/batch_id=*").select(*QUARANTINE_COLUMNS)


def pending_messages(spark: SparkSession, base: str, store: str) -> DataFrame:
    """Landed rows (``table_count``) and those that the ingest stream of ``store`` has yet to read (``stream_count``).

    The stream need not be running.
    """
    landed = read_table(spark, base, "ad_messages").groupBy("_metadata.file_path").count()
    consumed = read_batches(spark, f"{store}/consumed", CONSUMED_SCHEMA).select("file_path", F.lit(True).alias("done")).distinct()
    return landed.join(consumed, "file_path", "left").agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("table_count"),
        F.coalesce(F.sum(F.when(F.col("done").isNull(), F.col("count"))), F.lit(0)).alias("stream_count"))


def ad_events_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Run the ingest stream until it has consumed the landing table; return the event table."""
    store = new_run_dir(spark, "ad-events")
    run(start_ad_events_ingest(spark, base, store, CATCH_UP_TRIGGER))
    return read_events(spark, store)


# ---------------------------------------------------------------- maintained rollup

def start_campaign_rollup(spark: SparkSession, base: str, store: str, trigger: dict | None = None,
                          max_files_per_trigger: int | None = None, buckets: int = BUCKETS):
    """Maintain the daily campaign rollup from the landing stream (at most a minute behind).

    The stream keeps totals per ad, which no change of the campaign dimension touches. Each batch merges
    them into one stored table and joins the dimension as it is then.
    """
    events = typed_events(stream_table(spark, base, "ad_messages", max_files_per_trigger))
    totals = events.groupBy("ad_id", "channel", F.to_date("orig_ts").alias("ad_date")).agg(*batch.event_totals())
    create_stored(spark, f"{store}/totals", TOTALS_SCHEMA, buckets)
    create_stored(spark, f"{store}/rollup", ROLLUP_SCHEMA)

    def merge_changed(df: DataFrame, batch_id: int) -> None:
        merge_rows(df, f"{store}/totals", TOTALS_KEY, batch_id)
        refresh_campaign_rollup(spark, base, store)

    writer = (totals.writeStream.outputMode("update").foreachBatch(merge_changed)
              .option("checkpointLocation", f"{store}/_checkpoint/rollup"))
    return _trigger(writer, trigger or {"processingTime": "1 minute"}).start()


def refresh_campaign_rollup(spark: SparkSession, base: str, store: str) -> None:
    """Recompute every group from the stored totals with the current dimension."""
    joined = read_stored(spark, f"{store}/totals").join(batch.campaigns(spark, base), "ad_id")
    overwrite_table(joined.groupBy(*batch.ROLLUP_KEY).agg(
        F.sum("total_clicks").alias("total_clicks"), F.try_sum("exact_cost").alias("exact_cost"),
        F.sum("ads_served").alias("ads_served")), f"{store}/rollup")


def current_rollup(spark: SparkSession, store: str) -> DataFrame:
    """The stored rollup as of its last refresh."""
    return batch.finish_rollup(read_stored(spark, f"{store}/rollup"))


def campaign_spend_daily_stream(spark: SparkSession, base: str) -> DataFrame:
    """Run the maintained rollup until caught up with the landing table; return the stored rollup."""
    store = new_run_dir(spark, "campaign-rollup")
    run(start_campaign_rollup(spark, base, store, CATCH_UP_TRIGGER))
    return current_rollup(spark, store)


# ---------------------------------------------------------------- ingest rate

def start_ingest_rate(spark: SparkSession, base: str, store: str, trigger: dict = CONTINUOUS_TRIGGER,
                      max_files_per_trigger: int | None = None, buckets: int = BUCKETS):
    counts = batch.per_minute_counts(stream_table(spark, base, "ad_messages", max_files_per_trigger))
    create_stored(spark, f"{store}/minutes", counts.schema, buckets)

    def upsert_changed(df: DataFrame, batch_id: int) -> None:
        merge_rows(df, f"{store}/minutes", ["minute_start"], batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(upsert_changed)
              .option("checkpointLocation", f"{store}/_checkpoint/rate"))
    return _trigger(writer, trigger).start()


def current_ingest_rate(spark: SparkSession, store: str) -> DataFrame:
    return read_stored(spark, f"{store}/minutes")


def ingest_rate_per_minute_stream(spark: SparkSession, base: str) -> DataFrame:
    store = new_run_dir(spark, "ingest-rate")
    run(start_ingest_rate(spark, base, store, CATCH_UP_TRIGGER))
    return current_ingest_rate(spark, store)
