"""Invoice ingest: decode the files already present, then every newly arriving file.

The parsed-invoice table is keyed by path. The initial load decodes the present files; the
stream then watches the landed file table and each micro-batch decodes only paths the table
does not hold yet, so no file is stored twice across restarts or overlapping runs. File bytes
are dropped right after decoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.plans.invoices import decode_files
from sluice.session import new_run_dir
from sluice.sources.tables import read_table, spread, stream_table, table_path
from sluice.streaming.common import CATCH_UP_TRIGGER, create_table, read_batches, run, write_batch

PARSED_SCHEMA = "relative_path string, file_url string, parsed_text string"


def _stored(spark: SparkSession, store: str, exclude=None) -> DataFrame:
    return read_batches(spark, store, PARSED_SCHEMA, exclude).drop("batch_id")


def _parsed(files: DataFrame, locator: str) -> DataFrame:
    decoded = decode_files(files.select("path", "content"))
    return decoded.select(F.col("path").alias("relative_path"),
                          F.concat(F.lit(locator + "#"), F.col("path")).alias("file_url"), "parsed_text")


def _append_new(spark: SparkSession, files: DataFrame, store: str, batch_id, locator: str) -> None:
    have = _stored(spark, store, exclude=batch_id).select("relative_path")
    fresh = files.join(have, files.path == have.relative_path, "left_anti").dropDuplicates(["path"])
    write_batch(_parsed(fresh, locator), store, batch_id)


def initial_load(spark: SparkSession, base: str, store: str) -> None:
    create_table(spark, store, PARSED_SCHEMA)
    _append_new(spark, read_table(spark, base, "invoice_files"), store, "initial", table_path(base, "invoice_files"))


def start_invoice_stream(spark: SparkSession, base: str, store: str, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None):
    source = stream_table(spark, base, "invoice_files", max_files_per_trigger)
    locator = table_path(base, "invoice_files")
    create_table(spark, store, PARSED_SCHEMA)

    def each_batch(df: DataFrame, batch_id: int) -> None:
        _append_new(spark, spread(df), store, batch_id, locator)

    writer = source.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{store}/_checkpoint")
    return writer.trigger(**(trigger or {"processingTime": "15 seconds"})).start()


def invoice_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Initial load, then the stream until caught up; return the parsed-invoice table."""
    store = new_run_dir(spark, "invoice-ingest")
    initial_load(spark, base, store)
    run(start_invoice_stream(spark, base, store, CATCH_UP_TRIGGER))
    return _stored(spark, store)
