"""Estimates lie near the exact values, and invoices are ingested once."""

import numpy as np
from pyspark.sql import functions as F

from sluice.functions.payloads import parse_messages
from sluice.functions.timefns import epoch_micros
from sluice.plans import ads, invoices, ops, web
from sluice.sources.tables import read_table
from sluice.streaming import invoices as invoice_stream
from sluice.streaming.common import CATCH_UP_TRIGGER, run


def test_distinct_ads_are_counted_within_a_few_percent(spark, sf001):
    found = ads.daily_active_ads_approx(spark, sf001).collect()
    assert found and all(r[-1] >= 1 for r in found)
    exact = parse_messages(ads.messages(spark, sf001)).filter("reason is null").select(F.countDistinct("ad_id")).first()[0]
    assert max(r[-1] for r in found) <= exact * 1.1


def test_latency_quantiles_have_nearly_the_rank_they_stand_for(spark, sf001):
    parsed = parse_messages(ads.messages(spark, sf001)).filter("has_timestamp")
    exact = {}
    for r in parsed.select("partition", epoch_micros("create_time").alias("created"), "event_micros").collect():
        exact.setdefault(r.partition, []).append((r.created - r.event_micros) / 1000)
    found = ads.broker_latency_quantiles(spark, sf001).collect()
    assert {r.partition: r.n for r in found} == {partition: len(values) for partition, values in exact.items()}
    for r in found:
        values = np.sort(exact[r.partition])
        for estimate, share in ((r.p50, 0.5), (r.p95, 0.95), (r.p99, 0.99)):
            first, last = np.searchsorted(values, estimate, "left"), np.searchsorted(values, estimate, "right")
            assert first < last and first - 2 <= share * len(values) <= last + 2


def test_task_quantiles_lie_between_the_extremes(spark, sf001):
    columns = ops.task_duration_quantiles(spark, sf001)
    numbers = [c for c, kind in columns.dtypes if kind in ("double", "bigint", "int", "float")]
    for row in columns.collect():
        values = [row[c] for c in numbers if c not in ("runs", "n", "count") and row[c] is not None]
        assert values == sorted(values)


def test_invoices_are_stored_once_over_restarts(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    invoice_stream.initial_load(spark, sf001, store)
    for _ in range(2):
        run(invoice_stream.start_invoice_stream(spark, sf001, store, CATCH_UP_TRIGGER))
    stored = invoice_stream.invoice_ingest(spark, sf001)
    paths = sorted(r.path for r in read_table(spark, sf001, "invoice_files").select("path").collect())
    assert sorted(r.relative_path for r in stored.collect()) == paths
    texts = {r.path: r.parsed_text for r in invoices.pdf_text(spark, sf001).collect()}
    assert {r.relative_path: r.parsed_text for r in stored.collect()} == texts


def test_newest_client_versions(spark, sf001):
    newest = {}
    for r in web.client_versions(spark, sf001).collect():
        parts = (r.ver or "").split(".")
        if r.client is not None and all(p.isascii() and p.isdigit() for p in parts):
            key = [int(p) for p in parts]
            while len(key) > 1 and key[-1] == 0:
                key.pop()
            newest.setdefault((r.page_id, r.client), []).append((key, -r.row_number, r.ver))
    found = {(r.page_id, r.client): (r.ver, r.versions) for r in web.latest_client_version(spark, sf001).collect()}
    assert found == {k: (max(v)[2], len(v)) for k, v in newest.items()} and np.mean([n for _, n in found.values()]) >= 1
