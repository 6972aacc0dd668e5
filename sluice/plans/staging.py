"""Copy files from a remote server's folder into a stored stage, each version once.

The server's files come as a table with one row for each version of a file. The stage holds the newest version of
every file that was ever copied, in buckets by path. A run reads the content of new and changed files only and
rewrites only the buckets that they fall into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import new_run_dir
from sluice.sources.stored import create_stored, merge_rows, read_stored
from sluice.sources.tables import read_table

STAGE_SCHEMA = "path string, modification_time timestamp_ntz, length long, sha256 string, content binary"
VERSION = ["path", "modification_time", "length"]
BUCKETS = 16


def matching_versions(files: DataFrame, pattern: str, folder: str = "") -> DataFrame:
    """The newest version of each file right in ``folder`` whose name holds a match of ``pattern``, without content.

    The pattern may match anywhere in the name, and its letters count as written. Files in subfolders are left out.
    """
    inside = f"{folder.strip('/')}/" if folder.strip("/") else ""
    name = F.expr(f"substring(path, {len(inside) + 1})")
    chosen = files.filter(F.startswith("path", F.lit(inside)) & ~F.contains(name, F.lit("/")) & name.rlike(pattern))
    newest = chosen.groupBy("path").agg(F.max(F.struct("modification_time", "length")).alias("v"))
    return newest.select("path", "v.*")


def stage_files(files: DataFrame, stage: str, pattern: str, folder: str = "", buckets: int = BUCKETS) -> DataFrame:
    """Copy matching files that the stage lacks or has in another version; returns the stage's manifest.

    The manifest lists ``path``, ``modification_time``, ``length`` and ``sha256`` of every staged file. A file that
    has gone from the server stays staged.
    """
    spark = files.sparkSession
    create_stored(spark, stage, STAGE_SCHEMA, buckets)
    missing = matching_versions(files, pattern, folder).join(manifest(spark, stage), VERSION, "left_anti")
    copied = files.join(missing, VERSION, "left_semi").dropDuplicates(VERSION)
    merge_rows(copied.withColumn("sha256", F.sha2("content", 256)), stage, ["path"])
    return manifest(spark, stage)


def manifest(spark: SparkSession, stage: str) -> DataFrame:
    return read_stored(spark, stage).drop("content")


def remote_file_ingest(spark: SparkSession, base: str, pattern: str = "opp", stage: str | None = None) -> DataFrame:
    """Stage the opportunity drops of the remote server's root folder."""
    return stage_files(read_table(spark, base, "remote_files"), stage or new_run_dir(spark, "stage"), pattern)
