"""Streaming CSV load and keyed upsert of opportunities.

``start_opp_file_load`` polls the landed file listing (every minute, or until caught up) and
loads each new file version once: a ledger of loaded (path, modification time) pairs is kept
next to the raw table, and a replayed micro-batch rewrites only its own folders. Files are decoded
and written in parallel; versions are ordered by their columns, not by when they arrive.

``start_opportunity_upsert`` reads the raw table as a stream and merges every micro-batch into
the target with the keyed rules, from all records of the keys it touches. Target and history are divided into buckets
by key, and a merge reads and rewrites only those that its keys fall into. A batch whose id is already committed
is skipped, so a replay after a crash leaves the target unchanged. After a commit the consumed file versions are recorded in a
purge manifest (the staged rows themselves belong to the source table and are not deleted).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.plans import opportunities as opp
from sluice.session import new_run_dir
from sluice.sources.stored import bucket_of, create_stored, current_version, read_stored, replace_buckets
from sluice.sources.tables import spread, stream_table
from sluice.streaming.common import CATCH_UP_TRIGGER, batch_path, create_table, read_batches, run, write_batch

RAW_SCHEMA = ("path string, modification_time timestamp_ntz, row_number long, opp_id long, company_name string, "
              "close_date date, opp_stage string, opp_name string, opp_desc string, opp_amount long, prob decimal(4,0)")
LEDGER_SCHEMA = "path string, modification_time timestamp_ntz"
REJECT_SCHEMA = "path string, modification_time timestamp_ntz, row_number long, reason string, raw string"


def start_opp_file_load(spark: SparkSession, base: str, store: str, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None):
    source = stream_table(spark, base, "opp_files", max_files_per_trigger)
    for table, schema in (("ledger", LEDGER_SCHEMA), ("raw", RAW_SCHEMA), ("rejects", REJECT_SCHEMA)):
        create_table(spark, f"{store}/{table}", schema)

    def each_batch(df: DataFrame, batch_id: int) -> None:
        ledger = read_batches(spark, f"{store}/ledger", LEDGER_SCHEMA, exclude=batch_id).drop("batch_id")
        versions = opp.loaded_versions(spread(df)).join(ledger, opp.VERSION, "left_anti")
        records = opp.typed_records(opp.split_csv(versions)).persist()
        valid = records.filter(F.col("reason").isNull()).select(*opp.RAW_COLUMNS)
        write_batch(valid, f"{store}/raw", batch_id)
        write_batch(records.filter(F.col("reason").isNotNull())
                    .select("path", "modification_time", "row_number", "reason", "raw"), f"{store}/rejects", batch_id)
        write_batch(versions.select(*opp.VERSION), f"{store}/ledger", batch_id)
        records.unpersist()

    writer = source.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{store}/_checkpoint/load")
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()


def read_raw(spark: SparkSession, store: str) -> DataFrame:
    return read_batches(spark, f"{store}/raw", RAW_SCHEMA).drop("batch_id")


def read_rejects(spark: SparkSession, store: str) -> DataFrame:
    return read_batches(spark, f"{store}/rejects", REJECT_SCHEMA).drop("batch_id")


def opp_file_stream_load(spark: SparkSession, base: str) -> DataFrame:
    """Run the polling load until caught up; return the raw opportunity table."""
    store = new_run_dir(spark, "opp-load")
    run(start_opp_file_load(spark, base, store, CATCH_UP_TRIGGER))
    return read_raw(spark, store)


# ---------------------------------------------------------------- streaming keyed upsert

BUCKETS = 8

TARGET_SCHEMA = ("opp_id long, company_name string, close_date date, opp_stage string, opp_name string, "
                 "opp_desc string, opp_amount long, prob decimal(4,0), last_updated timestamp_ntz, "
                 "last_updated_by string")


def keyed_merge(target: DataFrame, history: DataFrame, raw_batch: DataFrame) -> DataFrame:
    """The target after one more batch of raw records.

    The batch's keys are merged anew from all their records in ``history``, which includes the batch.
    An older file version that arrives late therefore takes its place among the others.
    """
    touched = raw_batch.select("opp_id").distinct()
    merged = opp.keyed_target(opp.keyed_versions(history.join(touched, "opp_id", "left_semi")))
    return target.join(touched, "opp_id", "left_anti").unionByName(merged)


def current_target(spark: SparkSession, store: str) -> DataFrame:
    return read_stored(spark, f"{store}/target")


def start_opportunity_upsert(spark: SparkSession, raw_table: str, store: str, trigger: dict | None = None,
                             max_files_per_trigger: int | None = None, buckets: int = BUCKETS):
    reader = spark.readStream.schema(spark.createDataFrame([], RAW_SCHEMA).schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = reader.parquet(raw_table)
    create_stored(spark, f"{store}/target", TARGET_SCHEMA, buckets)

    def each_batch(df: DataFrame, batch_id: int) -> None:
        target = current_version(spark, f"{store}/target")
        if target.batch is None or batch_id > target.batch:
            bucket = bucket_of("opp_id", len(target.paths))
            (df.withColumn("bucket", bucket).write.mode("overwrite").partitionBy("bucket")
             .parquet(batch_path(f"{store}/history", batch_id)))
            rows = read_batches(spark, f"{store}/history", f"{RAW_SCHEMA}, bucket int")
            own = rows.filter(F.col("batch_id") == str(batch_id))
            touched = [r.bucket for r in own.select("bucket").distinct().collect()]
            history = rows.filter(F.col("bucket").isin(touched)).drop("batch_id", "bucket")
            merged = keyed_merge(read_stored(spark, f"{store}/target", touched), history, own)
            replace_buckets(merged, f"{store}/target", "opp_id", touched, batch_id)
        write_batch(df.select(*opp.VERSION).distinct(), f"{store}/purged", batch_id)

    writer = source.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{store}/_checkpoint/upsert")
    return writer.trigger(**(trigger or {"processingTime": "15 seconds"})).start()


def opportunity_stream_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Load the drops and run the streaming keyed merge until caught up; return the target."""
    store = new_run_dir(spark, "opp-upsert")
    run(start_opp_file_load(spark, base, store, CATCH_UP_TRIGGER))
    run(start_opportunity_upsert(spark, f"{store}/raw", store, CATCH_UP_TRIGGER))
    return current_target(spark, store).select(*opp.TARGET_COLUMNS)
