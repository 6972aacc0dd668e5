"""Streams equal the batch jobs across batch splits, restarts and late data."""

import os

import pytest

from oracle import normalized
from sluice.plans import ads, opportunities
from sluice.streaming import ads as ads_stream
from sluice.streaming import opportunities as opp_stream
from sluice.streaming.common import CATCH_UP_TRIGGER, create_table, read_batches, run


def _same(a, b):
    return normalized([tuple(r) for r in a.collect()]) == normalized([tuple(r) for r in b.collect()])


def _split_table(spark, src_base, name, dest_base, parts, order):
    """Land a table as several part files, in arrival order, under ``dest_base/name.parquet``."""
    df = spark.read.parquet(f"{src_base}/{name}.parquet")
    folder = f"{dest_base}/{name}.parquet"
    buckets = df.withColumn("_b", __import__("pyspark.sql.functions", fromlist=["ntile"]).ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(*order)))
    for b in range(1, parts + 1):
        buckets.filter(f"_b = {b}").drop("_b").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={b:03d}")
    return folder


def test_ingest_and_rollup_survive_restart(spark, sf001, tmp_path):
    base = str(tmp_path / "landing")
    os.makedirs(base)
    landing = _split_table(spark, sf001, "ad_messages", base, 4, ["ingest_ts"])
    spark.read.parquet(f"{sf001}/ad_campaigns.parquet").write.parquet(f"{base}/ad_campaigns.parquet")
    store = str(tmp_path / "store")
    # first run sees the first parts only, one file per micro-batch
    hidden = [p for p in sorted(os.listdir(landing)) if p.startswith("part=")][2:]
    for p in hidden:
        os.rename(f"{landing}/{p}", f"{tmp_path}/{p}")
    run(ads_stream.start_ad_events_ingest(spark, base, store, CATCH_UP_TRIGGER, max_files_per_trigger=1))
    run(ads_stream.start_campaign_rollup(spark, base, store, CATCH_UP_TRIGGER, max_files_per_trigger=1))
    read = ads.messages(spark, base).count()
    assert tuple(ads_stream.pending_messages(spark, base, store).first()) == (read, 0)
    for p in hidden:  # the rest arrives (late events included) and both streams restart
        os.rename(f"{tmp_path}/{p}", f"{landing}/{p}")
    total = ads.messages(spark, base).count()
    assert tuple(ads_stream.pending_messages(spark, base, store).first()) == (total, total - read)
    run(ads_stream.start_ad_events_ingest(spark, base, store, CATCH_UP_TRIGGER, max_files_per_trigger=1))
    run(ads_stream.start_campaign_rollup(spark, base, store, CATCH_UP_TRIGGER, max_files_per_trigger=1))
    assert _same(ads_stream.read_events(spark, store), ads.ad_events(spark, sf001))
    assert _same(ads_stream.read_quarantine(spark, store), ads.ad_events_quarantine(spark, sf001))
    assert _same(ads_stream.current_rollup(spark, store), ads.campaign_spend_daily(spark, sf001))
    ads_stream.refresh_campaign_rollup(spark, base, store)
    assert _same(ads_stream.current_rollup(spark, store), ads.campaign_spend_daily(spark, sf001))


def test_opportunity_stream_equals_batch(spark, sf001, tmp_path):
    base = str(tmp_path / "landing")
    os.makedirs(base)
    _split_table(spark, sf001, "opp_files", base, 3, ["modification_time", "path"])
    store = str(tmp_path / "store")
    run(opp_stream.start_opp_file_load(spark, base, store, CATCH_UP_TRIGGER, max_files_per_trigger=1))
    run(opp_stream.start_opportunity_upsert(spark, f"{store}/raw", store, CATCH_UP_TRIGGER, max_files_per_trigger=1))
    run(opp_stream.start_opp_file_load(spark, base, store, CATCH_UP_TRIGGER))
    assert _same(opp_stream.read_raw(spark, store), opportunities.opp_csv_load(spark, sf001))
    assert _same(opp_stream.read_rejects(spark, store), opportunities.opp_csv_rejects(spark, sf001))
    target = opp_stream.current_target(spark, store).select(*opportunities.TARGET_COLUMNS)
    assert _same(target, opportunities.opportunity_upsert_keyed(spark, sf001))


def test_unreadable_table_is_not_an_empty_one(spark, tmp_path):
    table = str(tmp_path / "commits")
    create_table(spark, table, "batch long")
    assert read_batches(spark, table, "batch long").isEmpty()
    create_table(spark, table, "batch long")
    with open(f"{table}/batch_id=-1/part-damaged.parquet", "w") as damaged:
        damaged.write("not a table")
    with pytest.raises(Exception):
        read_batches(spark, table, "batch long").collect()


def test_rollup_follows_a_changed_dimension(spark, tmp_path):
    base, store = str(tmp_path / "landing"), str(tmp_path / "store")

    def land(part, ad_id):
        value = f'{{"ad_id": {ad_id}, "timestamp": 1767225600, "cost": 1.5, "click": 1, "channel": "web"}}'
        (spark.createDataFrame([("ad_events", 0, part, value)], "topic string, partition int, offset long, value string")
         .selectExpr("*", "timestamp_ntz'2026-01-01 00:00:00' create_time", "'1' msg_key", "timestamp_ntz'2026-01-01 00:00:00' ingest_ts")
         .coalesce(1).write.parquet(f"{base}/ad_messages.parquet/part={part}"))

    def campaigns(name):
        spark.createDataFrame([(1, name)], "ad_id long, campaign string").write.mode("overwrite").parquet(
            f"{base}/ad_campaigns.parquet")

    def totals():
        return [(r.campaign, r.total_cost, r.ads_served) for r in ads_stream.current_rollup(spark, store).collect()]

    campaigns("spring")
    land(0, 1)
    run(ads_stream.start_campaign_rollup(spark, base, store, CATCH_UP_TRIGGER))
    assert totals() == [("spring", 1.5, 1)]
    campaigns("summer")
    ads_stream.refresh_campaign_rollup(spark, base, store)
    assert totals() == [("summer", 1.5, 1)]
    land(1, 1)
    run(ads_stream.start_campaign_rollup(spark, base, store, CATCH_UP_TRIGGER))
    assert totals() == [("summer", 3.0, 2)]
