"""Typing of broker messages, on messages built here (made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F
from sluice.functions.numbers import exact_amount
from sluice.functions.payloads import FIELDS, TYPED_FIELDS, parse_messages, typed_events

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def _messages(spark, values):
    rows = [("ad_events", 0, i, T0, None, v, T0 + dt.timedelta(seconds=5)) for i, v in enumerate(values)]
    schema = ("topic string, partition int, offset long, create_time timestamp_ntz, msg_key string, value string, "
              "ingest_ts timestamp_ntz")
    return spark.createDataFrame(rows, schema)


def test_reasons_and_fields(spark):
    values = [
        '{"ad_id": 7, "cost": 0.5, "channel": " Video", "click": 1, "timestamp": 1767268800.123456}',
        '{"ad_id": 7, "cost": "0.25", "channel": "video", "timestamp": 1767268800}',
        '{"ad_id": "7", "timestamp": 1767268800}',
        '{"ad_id": 7.5, "timestamp": 1767268800}',
        '{"ad_id": null, "timestamp": 1767268800}',
        '{"ad_id": 7}',
        '{"ad_id": 7, "timestamp": "soon"}',
        '{"ad_id": 7, "cost',
        '[1, 2]',
        '{"ad_id": 8, "cost": "abc", "click": "1", "timestamp": 1767268800.5}',
    ]
    rows = parse_messages(_messages(spark, values)).orderBy("offset").collect()
    assert [r.reason for r in rows] == [None, None, "no_ad_id", "no_ad_id", "no_ad_id", "no_timestamp",
                                        "no_timestamp", "not_json", "not_json", None]
    first = rows[0]
    assert first.ad_id == 7 and first.cost == 0.5 and first.channel == " Video" and first.click == 1
    assert first.orig_ts == dt.datetime(2026, 1, 1, 4, 0, 0, 123456)
    assert rows[1].cost == 0.25 and rows[1].click is None
    assert rows[9].cost is None and rows[9].click is None


def test_typed_events_shift_both_times(spark):
    events = typed_events(_messages(spark, ['{"ad_id": 1, "timestamp": 1767268800}'])).collect()
    assert events[0].orig_ts == dt.datetime(2026, 1, 1, 4, 0, 0)
    assert events[0].last_ts == T0 + dt.timedelta(seconds=5) - dt.timedelta(hours=8)


def test_every_message_is_typed_or_rejected(spark):
    # Payloads made up for the test.
    reasons = {
        '{"ad_id": 1, "timestamp": 1767225600123456}': "no_timestamp",
        '{"ad_id": 1, "timestamp": 1767225600, "cost": "NaN"}': None,
        '{"ad_id": 1, "timestamp": 1767225600, "cost": 10000000000000}': None,
        '{"ad_id": 1, "timestamp": 1767225600, "cost": 0.0000001}': None,
        '{"ad_id": 1, "timestamp": 1767225600} trailing': "not_json",
        '{"ad_id": 1, "timestamp": 1767225600}{"ad_id": 2}': "not_json",
        '{"ad_id": 1, "timestamp": 1767225600}, {"ad_id": 2}': "not_json",
        '{"ad_id": 1, "timestamp": 1767225600}] x': "not_json",
        '{"ad_id": 1, "ad_id": 2, "timestamp": 1767225600}': "not_json",
        '{"ad_id": 1, "timestamp": 1767225600, "tags": [1, 2]}': None,
    }
    rows = spark.createDataFrame([(v,) for v in reasons], "value string")
    parsed = parse_messages(rows)
    assert {r.value: r.reason for r in parsed.collect()} == reasons
    total = parsed.agg(F.try_sum(exact_amount("cost")).cast("double")).first()[0]
    assert total == 10000000000000.0000001


def test_costs_need_the_form_of_a_number(spark):
    # Payloads made up for the test.
    costs = {"5d": None, "1.5f": None, "0x1p3": None, "NaN": None, "Infinity": None, "": None, " 1.5 ": 1.5, "1e2": 100.0, ".5": 0.5, "-2.": -2.0}
    values = [f'{{"ad_id": 1, "timestamp": 1767225600, "cost": "{text}"}}' for text in costs]
    assert [r.cost for r in parse_messages(_messages(spark, values)).orderBy("offset").collect()] == list(costs.values())


def test_every_field_is_read_once(spark):
    plan = typed_events(_messages(spark, ["{}"]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson(") == 1
    for field in FIELDS:
        assert plan.count(f"$.{field}") == 1, plan
    assert plan.count("schemaOfVariant(") == len(TYPED_FIELDS)
