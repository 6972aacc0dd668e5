"""Distributed positions, and plan properties the jobs rely on."""

from pyspark.sql import functions as F

from sluice.operators.ordering import top_rows, with_position
from sluice.plans import ads


def test_positions_match_a_sort(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 1000).alias("v"), "id")
    ranked = with_position(df, [F.col("v").desc(), F.col("id")]).orderBy("position").collect()
    expected = sorted(((r.v, r.id) for r in df.collect()), key=lambda x: (-x[0], x[1]))
    assert [(r.v, r.id) for r in ranked] == expected
    assert [r.position for r in ranked] == list(range(1, 5001))
    top = top_rows(df, [F.col("v").desc(), F.col("id")], 3).orderBy("position").collect()
    assert [(r.v, r.id) for r in top] == expected[:3]


def test_rollup_plan_broadcasts_dimension_without_python(spark, sf001):
    plan = ads.campaign_spend_daily(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_each_message_and_reply_is_parsed_once(spark, sf001, monkeypatch):
    from sluice.plans import remote, standings
    written, overwrite = [], standings.overwrite_table
    monkeypatch.setattr(standings, "overwrite_table", lambda rows, table: written.append(rows) or overwrite(rows, table))
    for job in (ads.campaign_spend_daily, ads.late_events_daily, standings.standings_flatten, remote.remote_customers):
        written.clear()
        # A job that stores its rows first parses in the plan of what it writes.
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in (job(spark, sf001), *written)]
        assert sum(plan.count("parseJson") for plan in plans) == 1, job.__name__


def test_positions_are_exact_on_wide_input(spark):
    wide = spark.range(0, 200_000, 1, 16).select(
        F.col("id"), (F.xxhash64("id") % 1000).alias("key"), F.repeat(F.sha2(F.col("id").cast("string"), 256), 4).alias("pad"))
    placed = with_position(wide, [F.col("key").desc(), F.col("id")])
    found = placed.agg(F.count("*"), F.countDistinct("position"), F.min("position"), F.max("position"),
                       F.countDistinct("id")).first()
    assert tuple(found) == (200_000, 200_000, 1, 200_000, 200_000)
