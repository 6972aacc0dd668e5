"""Land records from a message broker in the raw table that all ad jobs start from.

``records`` is a stream with the columns of Spark's Kafka source::

    records = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
               .option("subscribe", "ad_events").option("startingOffsets", "earliest").load())
    start_landing(records, "/data/landing")

Every record becomes one row as it is: nothing is parsed, filtered or removed, so that later jobs can decide what to
do with redelivered and malformed messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.timefns import from_epoch_micros
from sluice.sources.tables import table_path
from sluice.streaming.common import CONTINUOUS_TRIGGER, create_table, read_batches, write_batch

LANDED_SCHEMA = ("topic string, partition int, offset long, create_time timestamp_ntz, msg_key string, value string, "
                 "ingest_ts timestamp_ntz")


def landed_rows(records: DataFrame) -> DataFrame:
    """Broker records as rows of the raw table. Times are in UTC; key and value are read as UTF-8."""
    utc = lambda ts: from_epoch_micros(F.unix_micros(ts))
    return records.select(
        "topic", "partition", "offset", utc(F.col("timestamp")).alias("create_time"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"),
        utc(F.current_timestamp()).alias("ingest_ts"))


def start_landing(records: DataFrame, base: str, table: str = "ad_messages", trigger: dict = CONTINUOUS_TRIGGER):
    """Append a stream of broker records to ``<base>/<table>.parquet``.

    The stream's checkpoint lies beside the table and holds its offsets. A batch that is repeated after a crash
    replaces its own files, so no record is lost or landed twice.
    """
    spark, path = records.sparkSession, table_path(base, table)
    create_table(spark, path, LANDED_SCHEMA)

    def each_batch(df: DataFrame, batch_id: int) -> None:
        write_batch(landed_rows(df), path, batch_id)

    writer = records.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{base}/_checkpoints/{table}")
    return writer.trigger(**trigger).start()


def read_landed(spark: SparkSession, base: str, table: str = "ad_messages") -> DataFrame:
    return read_batches(spark, table_path(base, table), LANDED_SCHEMA).drop("batch_id")
