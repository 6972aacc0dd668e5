"""Landing of broker records across batches, a restart and a crash (records made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.plans import ads
from sluice.streaming import landing
from sluice.streaming.common import CATCH_UP_TRIGGER, run

RECORD = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def _send(spark, folder, offsets):
    rows = [(None if i % 3 else f"é{i}".encode(), b'{"ad_id": 1, "timestamp": 1767225600}' if i % 2 else b"not json",
             "ad_events", 0, i // 2, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=i), 0) for i in offsets]
    spark.createDataFrame(rows, RECORD).coalesce(1).write.mode("append").parquet(folder)


def test_every_record_lands_once(spark, tmp_path, monkeypatch):
    sent, base = str(tmp_path / "sent"), str(tmp_path / "base")
    stream = lambda: spark.readStream.schema(RECORD).option("maxFilesPerTrigger", 1).parquet(sent)
    _send(spark, sent, range(10))
    _send(spark, sent, range(10, 25))
    run(landing.start_landing(stream(), base, trigger=CATCH_UP_TRIGGER))
    _send(spark, sent, range(25, 40))
    write = landing.write_batch

    def crash(df, table, batch_id):
        write(df, table, batch_id)
        raise RuntimeError("stopped after the write")

    monkeypatch.setattr(landing, "write_batch", crash)
    with pytest.raises(Exception):
        run(landing.start_landing(stream(), base, trigger=CATCH_UP_TRIGGER))
    monkeypatch.undo()
    run(landing.start_landing(stream(), base, trigger=CATCH_UP_TRIGGER))
    found = sorted((r.create_time, r.partition, r.offset, r.msg_key, r.value) for r in landing.read_landed(spark, base).collect())
    assert found == [(dt.datetime(2026, 1, 1) + dt.timedelta(milliseconds=i), 0, i // 2, None if i % 3 else f"é{i}",
                      '{"ad_id": 1, "timestamp": 1767225600}' if i % 2 else "not json") for i in range(40)]
    assert landing.read_landed(spark, base).filter(F.col("ingest_ts").isNull()).isEmpty()
    assert ads.ad_events(spark, base).count() == 20  # other jobs read the landed table
