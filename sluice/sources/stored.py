"""Stored tables that change in one step and rewrite only what changed.

A table is divided into buckets by a hash of its key. Every bucket is a folder of Parquet files that never
changes once it is written. A commit lists the folder of each bucket, and readers follow the newest commit: they see the
table before a change or after it, never a mixture. A change writes new folders for the buckets it touches and
names the old ones for all others.

One writer at a time: of two that start from the same commit, the second fails. Folders that a run has written and
replaced itself are removed a few commits later, so that slow readers can finish. What earlier runs left stays.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

KEPT_COMMITS = 3  # for readers that began before the newest one
COMMIT = "number long, paths array<string>, schema string, batch long"
_BUCKET = "_bucket"


@dataclass
class Version:
    """The state of a table after a commit. A bucket without rows has no path."""
    number: int
    paths: list[str | None]
    schema: StructType
    batch: int | None


_OWN_FOLDERS: dict[str, dict[str, int]] = {}  # by table: folders written by this run, and the last commit that names them


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _commit_path(table: str, number) -> str:
    return f"{table}/commits/number={number}"


def _write_buckets(rows: DataFrame, table: str, key: str, buckets: int) -> dict[int, str]:
    """Write rows to a new folder; returns the folder of every bucket that has some."""
    spark, folder = rows.sparkSession, f"{table}/data/{uuid.uuid4().hex}"
    rows.withColumn(_BUCKET, bucket_of(key, buckets)).hint("rebalance", _BUCKET).write.partitionBy(_BUCKET).parquet(folder)
    found = spark.read.schema(f"{_BUCKET} int").parquet(folder).distinct().collect()  # one row for each bucket
    return {row[0]: f"{folder}/{_BUCKET}={row[0]}" for row in found}


def _write_commit(spark: SparkSession, table: str, version: Version, mode: str = "error") -> None:
    """Write a commit as one row in one file, which appears as a whole."""
    paths = F.array(*map(F.lit, version.paths)).cast("array<string>")
    (spark.range(0, 1, 1, 1).select(paths.alias("paths"), F.lit(version.schema.json()).alias("schema"),
                                    F.lit(version.batch).cast("long").alias("batch"))
     .write.mode(mode).parquet(_commit_path(table, version.number)))


def create_stored(spark: SparkSession, table: str, schema: str | StructType, buckets: int = 1) -> None:
    """Give a table an empty first commit, unless it has one."""
    kind = spark.createDataFrame([], schema).schema
    _write_commit(spark, table, Version(0, [None] * buckets, kind, None), "ignore")


def current_version(spark: SparkSession, table: str) -> Version:
    """The newest commit of a table. Fails if there is none."""
    commits = spark.read.option("basePath", f"{table}/commits").schema(COMMIT).parquet(f"{table}/commits")
    newest = commits.agg(F.max_by(F.struct(*commits.columns), "number").alias("v")).first().v
    return Version(newest.number, list(newest.paths), StructType.fromJson(json.loads(newest.schema)), newest.batch)


def _rows_at(spark: SparkSession, paths: list[str | None], schema: StructType) -> DataFrame:
    filled = [path for path in paths if path]
    return spark.read.schema(schema).parquet(*filled) if filled else spark.createDataFrame([], schema)


def read_stored(spark: SparkSession, table: str, buckets: list[int] | None = None) -> DataFrame:
    """The rows of a table as of its newest commit, or those of some of its buckets."""
    version = current_version(spark, table)
    return _rows_at(spark, [path for b, path in enumerate(version.paths) if buckets is None or b in buckets], version.schema)


def replace_buckets(rows: DataFrame, table: str, key: str, touched: list[int], batch: int | None = None) -> None:
    """Put ``rows`` in the place of everything that the ``touched`` buckets hold, in one step.

    ``batch`` is kept with the commit, so that a stream can tell what it has merged before.
    """
    version = current_version(rows.sparkSession, table)
    written = _write_buckets(rows.select(version.schema.names), table, key, len(version.paths))
    if not set(written) <= set(touched):
        raise ValueError("there are rows outside the touched buckets")
    paths = [written.get(b) if b in touched else path for b, path in enumerate(version.paths)]
    _commit(rows.sparkSession, table, version, paths, batch)


def merge_rows(changes: DataFrame, table: str, keys: list[str], batch: int | None = None) -> None:
    """Store new and changed rows by key. The table's buckets go by the first key column.

    A numbered batch that was merged before is skipped, so a stream may repeat it after a crash. Without changes
    there is no new commit.
    """
    spark, version = changes.sparkSession, current_version(changes.sparkSession, table)
    if batch is not None and version.batch is not None and batch <= version.batch:
        return
    changes = changes.select(version.schema.names).persist()
    touched = [r[0] for r in changes.select(bucket_of(keys[0], len(version.paths))).distinct().collect()]
    if touched:
        values = F.struct(*[name for name in version.schema.names if name not in keys])
        rows = read_stored(spark, table, touched).withColumn("_new", F.lit(0)).unionByName(changes.withColumn("_new", F.lit(1)))
        latest = rows.groupBy(*keys).agg(F.max_by(values, "_new").alias("_row")).select(*keys, "_row.*")
        replace_buckets(latest, table, keys[0], touched, batch)
    changes.unpersist()


def overwrite_table(rows: DataFrame, table: str, key: str | None = None, buckets: int = 1) -> DataFrame:
    """Replace all rows of a table in one step, creating it if need be; returns the stored rows.

    The schema may change. With a ``key`` the table can later be changed by buckets.
    """
    spark = rows.sparkSession
    try:
        before = current_version(spark, table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        before = Version(0, [None], rows.schema, None)
    if key is None:
        paths = [f"{table}/data/{uuid.uuid4().hex}"]
        rows.write.parquet(paths[0])
    else:
        written = _write_buckets(rows, table, key, buckets)
        paths = [written.get(b) for b in range(buckets)]
    before.schema = rows.schema
    _commit(spark, table, before, paths, None)
    return _rows_at(spark, paths, rows.schema)


def _commit(spark: SparkSession, table: str, before: Version, paths: list[str | None], batch: int | None) -> None:
    number = before.number + 1
    _write_commit(spark, table, Version(number, paths, before.schema, batch))
    own = _OWN_FOLDERS.setdefault(table, {})
    own[_commit_path(table, number)] = number
    for path in paths:
        if path and (path in own or path not in before.paths):
            own[path] = number
    for path in [path for path, last in own.items() if last <= number - KEPT_COMMITS]:
        _remove(spark, path)
        del own[path]


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
