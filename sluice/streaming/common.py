"""Helpers shared by the streaming jobs: per-batch output folders and running to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

CONTINUOUS_TRIGGER = {"processingTime": "15 seconds"}
CATCH_UP_TRIGGER = {"availableNow": True}


def batch_path(table: str, batch_id) -> str:
    return f"{table}/batch_id={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id) -> None:
    """Write one micro-batch's rows; a replay of the same batch overwrites its own folder."""
    df.write.mode("overwrite").parquet(batch_path(table, batch_id))


def create_table(spark: SparkSession, table: str, schema: str) -> None:
    """Give a batch table an empty first batch, unless it has one.

    Readers can then tell an empty table from one that cannot be read, which fails.
    """
    spark.createDataFrame([], schema).write.mode("ignore").parquet(batch_path(table, -1))


def read_batches(spark: SparkSession, table: str, schema: str, exclude=None) -> DataFrame:
    """All rows of a created batch table, but for those of the batch ``exclude``."""
    rows = spark.read.option("basePath", table).schema(f"{schema}, batch_id string").parquet(f"{table}/batch_id=*")
    if exclude is not None:
        rows = rows.filter(F.col("batch_id") != F.lit(str(exclude)))
    return rows


def run(query: StreamingQuery) -> None:
    """Wait for a query started with the catch-up trigger and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
