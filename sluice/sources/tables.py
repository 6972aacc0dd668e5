"""Read the landed Parquet tables of a folder, in batch or as an append-only stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


SPREAD = "sluice.spreadPartitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal rows over as many partitions as the setting ``sluice.spreadPartitions`` says, if it is there.

    A Parquet row group can't be split, so a small table of one row group is decoded by a single task.
    The setting helps then. Large tables have many splits and need no such shuffle.
    """
    partitions = df.sparkSession.conf.get(SPREAD, None)
    return df if partitions is None or df.isStreaming else df.repartition(int(partitions))


def read_table(spark: SparkSession, base: str, name: str, spread_rows: bool = False) -> DataFrame:
    """Batch read of ``<base>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    df = spark.read.parquet(table_path(base, name))
    return spread(df) if spread_rows else df


def _is_single_file(spark: SparkSession, path: str) -> bool:
    listed = spark.read.format("binaryFile").load(path).select("path").limit(2).collect()
    return len(listed) == 1 and listed[0].path.rstrip("/").endswith(path.rstrip("/").split("/")[-1])


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as an append-only stream of new files.

    The table may be a folder of part files or a single Parquet file. A streaming file source
    watches a folder, so a single file is watched through its parent folder with a name filter.
    The schema is declared up front from the current data, as file streams require.
    """
    path = table_path(base, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_single_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base.rstrip("/"))
    return reader.parquet(path)
