"""Sales opportunities from CSV drops: load, quarantine, keyed and literal upserts, history.

File versions are rows of ``opp_files`` (path, modification time, bytes). A version is loaded
when its whole path matches ``.*csv.*``; versions apply in order of modification time, then
path. Records are split per file by a small helper (run in ``mapInPandas``, one task per group
of files); checking and typing every field is done by Spark expressions afterwards.

The keyed upsert needs no loop over batches: within one key, a record changes the target
exactly when its tracked values (stage, amount, probability, close date; null equal to null)
differ from the previous record of that key, because an unchanged record leaves the target
equal to itself. So a ``lag`` over each key's per-batch records decides every change at once.
The literal upsert reproduces a MERGE whose change test sits in its match condition; a batch
may fail as a whole. Keys meet only in such failures, so the keys that can cause one are replayed side
by side until all agree which batches fail, and the committed batches then give each key's rows in one pass.
"""

from __future__ import annotations

from itertools import batched, count, groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from sluice.functions.csv_records import data_records
from sluice.functions.timefns import epoch_micros
from sluice.operators.ordering import with_position
from sluice.session import materialise, new_run_dir, ship_package
from sluice.sources.tables import read_table

LOAD_PATTERN = r"^(?:.*csv.*)$"
PURGE_PATTERN = r"^(?:.*sftpdir/opp.*)$"
FIELDS = ["opp_id", "company_name", "close_date", "opp_stage", "opp_name", "opp_desc", "opp_amount", "prob"]
TRACKED = ["opp_stage", "opp_amount", "prob", "close_date"]
VERSION = ["path", "modification_time"]
INSERT_TAG = "TASK Insert:update_opp_task "
UPDATE_TAG = "TASK Update:update_opp_task "
TARGET_COLUMNS = FIELDS + ["last_updated", "last_updated_by"]

_RECORDS = StructType([
    StructField("path", StringType()), StructField("modification_time", TimestampNTZType()),
    StructField("row_number", LongType()), StructField("field_count", IntegerType()),
    StructField("raw", StringType()), StructField("fields", ArrayType(StringType())),
    StructField("cut_off", BooleanType()),
])


def _split_files(batches):
    for pdf in batches:
        rows = []
        for path, mtime, content in zip(pdf["path"], pdf["modification_time"], pdf["content"]):
            for k, raw, fields, cut_off in data_records(None if content is None else bytes(content)):
                rows.append((path, mtime, k, len(fields), raw, fields, cut_off))
        yield pd.DataFrame(rows, columns=[f.name for f in _RECORDS.fields])


def loaded_versions(files: DataFrame) -> DataFrame:
    """File versions selected by the load pattern, each (path, modification_time) once."""
    return files.filter(F.col("path").rlike(LOAD_PATTERN)).dropDuplicates(VERSION)


def split_csv(versions: DataFrame) -> DataFrame:
    """One row per data record: row_number, field_count, raw text and the field strings."""
    ship_package(versions.sparkSession)
    return versions.select("path", "modification_time", "content").mapInPandas(_split_files, _RECORDS)


def _integer(text: F.Column) -> F.Column:
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("long"))


def typed_records(records: DataFrame) -> DataFrame:
    """Type the fields and name the first failing rule (``reason`` is null for valid records)."""
    f = [F.nullif(F.get(F.col("fields"), i), F.lit("")) for i in range(8)]
    opp_id, amount, prob, close = _integer(f[0]), _integer(f[6]), _integer(f[7]), f[2]
    close_date = F.when(close.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(close, "yyyy-MM-dd"))
    reason = (F.when(F.col("cut_off"), F.lit("cut_off"))
              .when(F.col("field_count") != 8, F.lit("field_count"))
              .when(f[0].isNull(), F.lit("null_key"))
              .when(opp_id.isNull(), F.lit("bad_key"))
              .when(f[6].isNotNull() & amount.isNull(), F.lit("bad_amount"))
              .when(f[7].isNotNull() & (prob.isNull() | (prob < 0) | (prob > 9999)), F.lit("bad_prob"))
              .when(close.isNotNull() & close_date.isNull(), F.lit("bad_date")))
    return records.select(
        "path", "modification_time", "row_number", "raw", reason.alias("reason"),
        opp_id.alias("opp_id"), f[1].alias("company_name"), close_date.alias("close_date"),
        f[3].alias("opp_stage"), f[4].alias("opp_name"), f[5].alias("opp_desc"), amount.alias("opp_amount"),
        F.when((prob >= 0) & (prob <= 9999), prob).cast("decimal(4,0)").alias("prob"))


RAW_COLUMNS = ["path", "modification_time", "row_number"] + FIELDS


def load_records(files: DataFrame) -> DataFrame:
    return typed_records(split_csv(loaded_versions(files)))


def _files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "opp_files", spread_rows=True)


def opp_csv_load(spark: SparkSession, base: str) -> DataFrame:
    """Valid records of every loaded file version, typed, repeats included."""
    return load_records(_files(spark, base)).filter(F.col("reason").isNull()).select(*RAW_COLUMNS)


def opp_csv_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Records that cannot be typed, with the first failing rule and the raw record text."""
    return load_records(_files(spark, base)).filter(F.col("reason").isNotNull()) \
        .select("path", "modification_time", "row_number", "reason", "raw")


def opp_file_resends(spark: SparkSession, base: str) -> DataFrame:
    """Paths sent more than once, and whether every version carried the same bytes."""
    files = _files(spark, base).select("path", "modification_time", F.sha2("content", 256).alias("h"))
    per_path = files.groupBy("path").agg(
        F.count(F.lit(1)).alias("versions"), F.countDistinct("modification_time").alias("_times"),
        F.min("modification_time").alias("first_modified"), F.max("modification_time").alias("last_modified"),
        (F.min("h") == F.max("h")).alias("same_content"))
    return per_path.filter(F.col("_times") > 1).drop("_times")


def opp_merge_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Keys occurring more than once within one file version."""
    rows = opp_csv_load(spark, base)
    grouped = rows.groupBy("path", "modification_time", "opp_id").agg(
        F.count(F.lit(1)).alias("records"),
        (F.countDistinct(F.to_json(F.struct(*FIELDS))) == 1).alias("identical"),
        F.min("row_number").alias("first_row"), F.max("row_number").alias("last_row"))
    return grouped.filter(F.col("records") > 1)


def opp_stage_purge(spark: SparkSession, base: str) -> DataFrame:
    """Staged file versions the purge removes once their batch is merged (loaded or not)."""
    return _files(spark, base).filter(F.col("path").rlike(PURGE_PATTERN)).select("path", "modification_time", "length")


# ---------------------------------------------------------------- keyed upsert

def last_per_batch(raw: DataFrame) -> DataFrame:
    """Within each batch (file version) keep only the last record of each key."""
    payload = F.struct(*[c for c in FIELDS if c != "opp_id"])
    best = raw.groupBy(*VERSION, "opp_id").agg(F.max_by(payload, F.col("row_number")).alias("r"))
    return best.select(*VERSION, "opp_id", *[F.col(f"r.{c}").alias(c) for c in FIELDS if c != "opp_id"])


def _tracked_changed(prev: str = "_prev") -> F.Column:
    return ~F.col(prev).eqNullSafe(F.struct(*TRACKED))


def accepted_changes(records: DataFrame, order: list) -> DataFrame:
    """Mark each record that inserts or changes its key; ``order`` sorts a key's records."""
    w = Window.partitionBy("opp_id").orderBy(*order)
    flagged = records.withColumns({"_prev": F.lag(F.struct(*TRACKED)).over(w),
                                   "_first": F.row_number().over(w) == 1})
    return flagged.withColumn("_accept", F.col("_first") | _tracked_changed()).filter("_accept")


def keyed_versions(raw: DataFrame) -> DataFrame:
    """Every accepted insert or update, numbered per key, with validity intervals."""
    order = [F.col("modification_time"), F.col("path")]
    changes = accepted_changes(last_per_batch(raw), order)
    w = Window.partitionBy("opp_id").orderBy(*order)
    return changes.withColumns({
        "version": F.row_number().over(w).cast("int"),
        "valid_from": F.col("modification_time"),
        "valid_to": F.lead("modification_time").over(w),
    })


def keyed_target(versions: DataFrame) -> DataFrame:
    """The final target row of each key from its accepted versions.

    Company and name come from the inserting version; the tracked fields and description from
    the latest one.
    """
    latest = F.struct(*[c for c in FIELDS if c not in ("opp_id", "company_name", "opp_name")], "valid_from", "version")
    agg = versions.groupBy("opp_id").agg(
        F.max_by(latest, F.col("version")).alias("l"),
        F.min_by(F.struct("company_name", "opp_name"), F.col("version")).alias("f"))
    return agg.select(
        "opp_id", "f.company_name", "l.close_date", "l.opp_stage", "f.opp_name", "l.opp_desc", "l.opp_amount",
        "l.prob", F.col("l.valid_from").alias("last_updated"),
        F.when(F.col("l.version") == 1, F.lit(INSERT_TAG)).otherwise(F.lit(UPDATE_TAG)).alias("last_updated_by"))


def opportunity_upsert_keyed(spark: SparkSession, base: str) -> DataFrame:
    """One current row per opportunity after applying every batch with the keyed rules."""
    return keyed_target(keyed_versions(opp_csv_load(spark, base))).select(*TARGET_COLUMNS)


def opportunity_versions(spark: SparkSession, base: str) -> DataFrame:
    """History of accepted changes per opportunity with validity intervals."""
    return keyed_versions(opp_csv_load(spark, base)).select(
        "opp_id", "version", "valid_from", "valid_to", "close_date", "opp_stage", "opp_desc", "opp_amount", "prob")


def opportunity_amount_by_stage(spark: SparkSession, base: str) -> DataFrame:
    """Open pipeline value per stage and close month from the current opportunities."""
    current = opportunity_upsert_keyed(spark, base)
    weighted = F.when(F.col("opp_amount").isNotNull() & F.col("prob").isNotNull(),
                      F.col("opp_amount") * F.col("prob") / F.lit(100))
    return current.groupBy("opp_stage", F.trunc("close_date", "month").alias("close_month")).agg(
        F.count(F.lit(1)).alias("opportunities"), F.sum("opp_amount").alias("total_amount"),
        F.sum(weighted).cast("double").alias("weighted_amount"))


def opportunity_stage_moves(spark: SparkSession, base: str) -> DataFrame:
    """Changes from one sales stage to the next, and the mean stay in days before each."""
    of_key = Window.partitionBy("opp_id").orderBy("version")
    versions = opportunity_versions(spark, base).withColumn("_before", F.lag(F.struct("opp_stage")).over(of_key))
    stays = versions.filter(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.struct("opp_stage")))
    begun = F.lag("valid_from").over(of_key)
    days = (epoch_micros("valid_from") - epoch_micros(begun)) / F.lit(86_400e6)
    moves = stays.select("opp_id", "_before", F.col("opp_stage").alias("to_stage"), days.alias("days")).filter("_before is not null")
    return moves.groupBy(F.col("_before.opp_stage").alias("from_stage"), "to_stage").agg(
        F.count("*").alias("moves"), F.countDistinct("opp_id").alias("opportunities"), F.avg("days").alias("mean_days"))


def opportunity_value_weekly(spark: SparkSession, base: str) -> DataFrame:
    """How many opportunities stood in each stage on every Monday, and what they were worth.

    Weeks run from the first Monday after the first change to the last one before the last change, and every
    version counts on the Mondays within its validity.
    """
    versions = materialise(opportunity_versions(spark, base).select("opp_stage", "opp_amount", "valid_from", "valid_to"))
    last = versions.agg(F.max("valid_from")).first()[0]
    week = F.expr("INTERVAL 7 DAYS")

    def monday(ts: F.Column) -> F.Column:
        return F.trunc(ts, "week").cast("timestamp_ntz")

    begin = F.col("valid_from")
    first = F.when(monday(begin) < begin, monday(begin) + week).otherwise(monday(begin))
    # A version no longer counts on a Monday at whose start the next one begins.
    final = F.least(monday(F.lit(last).cast("timestamp_ntz")), monday(F.col("valid_to") - F.expr("INTERVAL 1 MICROSECOND")))
    standing = versions.filter(first <= final).select(
        F.explode(F.sequence(first, final, week)).alias("as_of"), "opp_stage", "opp_amount")
    return standing.groupBy("as_of", "opp_stage").agg(
        F.count(F.lit(1)).alias("opportunities"), F.sum("opp_amount").alias("total_amount"))


def opp_load_report(spark: SparkSession, base: str) -> DataFrame:
    """What became of the records of every loaded file version, one row per version."""
    files = _files(spark, base)
    records = materialise(load_records(files).drop("raw"))
    valid, bad = records.filter("reason is null"), F.col("reason").isNotNull()
    read = records.groupBy(*VERSION).agg(
        F.count_if(~bad).alias("loaded"), F.count_if(bad).alias("rejected"),
        F.min(F.when(bad, F.struct(F.col("row_number"), F.col("reason")))).alias("error"))
    last = last_per_batch(valid).groupBy(*VERSION).agg(F.count("*").alias("merged"))
    changed = keyed_versions(valid).groupBy(*VERSION).agg(
        F.count_if(F.col("version") == 1).alias("inserted"), F.count_if(F.col("version") > 1).alias("updated"))
    out = (loaded_versions(files).select(*VERSION).join(read, VERSION, "left").join(last, VERSION, "left")
           .join(changed, VERSION, "left").fillna(0, ["loaded", "rejected", "merged", "inserted", "updated"]))
    return out.select(*VERSION, "loaded", "rejected", F.col("error.reason").alias("first_error"),
                      F.col("error.row_number").alias("first_error_row"), (F.col("loaded") - F.col("merged")).alias("superseded"),
                      "inserted", "updated", (F.col("merged") - F.col("inserted") - F.col("updated")).alias("unchanged"))


# ---------------------------------------------------------------- literal upsert

_REPLAYED = ["opp_id", "modification_time", "path"] + TRACKED  # the columns that a replay starts with
_BATCH = itemgetter(1, 2)
_VALUES = slice(3, 3 + len(TRACKED))
_OUTCOMES = "modification_time timestamp_ntz, path string, skipped boolean, conflicting_keys long, first_key long"
_TARGET = ("opp_id long, company_name string, close_date date, opp_stage string, opp_name string, opp_desc string, "
           "opp_amount long, prob decimal(4,0), last_updated timestamp_ntz, last_updated_by string")
_ARROW_TYPES = {"long": pa.int64(), "boolean": pa.bool_(), "string": pa.string(), "date": pa.date32(), "decimal(4,0)": pa.decimal128(4, 0),
                "timestamp_ntz": pa.timestamp("us")}


def _arrow_batches(rows, columns: str):
    schema = pa.schema([(name, _ARROW_TYPES[kind]) for name, kind in map(str.split, columns.split(", "))])
    for part in batched(rows, 10_000):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _rows(parts):
    return (row for part in parts for row in zip(*part.to_pydict().values()))


def _matches(target, records: list) -> dict:
    """Which of a batch's records match the target rows that hold certain tracked values.

    A record matches when at least one value is unequal; a comparison with null is not unequal.
    """
    return {held: [k for k, r in enumerate(records)
                   if any(a is not None and b is not None and a != b for a, b in zip(held, r[_VALUES]))]
            for held in target}


def _merged(target: dict, records: list, matches: dict) -> dict:
    """A key's target after a batch: matched rows take the record's values, unmatched records are inserted.

    The target maps tracked values to the rows that hold them, in groups of the record that last updated the
    rows (or None) and the records that inserted them. So a batch is compared with values, not with every row.
    """
    merged = {held: groups for held, groups in target.items() if not matches[held]}
    updated = {}
    for held, found in matches.items():
        for k in found:
            updated.setdefault(k, []).extend(row for _, rows in target[held] for row in rows)
    for k, record in enumerate(records):
        groups = merged.setdefault(record[_VALUES], [])
        if k in updated:
            groups.append((record, updated[k]))
        elif groups and groups[-1][0] is None:
            groups[-1][1].append(record)
        else:
            groups.append((None, [record]))
    return merged


def _try_batches(parts):
    """Apply batch after batch to the keys of one partition; the rows come sorted by batch and key.

    A batch is skipped if one of these keys has a target row that matches two records, or if it is marked as
    failed. Only the tracked values in the target are kept, as they decide every match.
    """
    def outcomes():
        target = {}
        for (modified, path), of_batch in groupby(_rows(parts), _BATCH):
            merged, conflicts, skipped = {}, [], False
            for opp_id, records in groupby(of_batch, itemgetter(0)):
                records = list(records)
                matches = _matches(target.get(opp_id, ()), records)
                if any(len(m) > 1 for m in matches.values()):
                    conflicts.append(opp_id)
                merged[opp_id] = {held for held, m in matches.items() if not m} | {r[_VALUES] for r in records}
                skipped = records[0][-1]
            if not (skipped or conflicts):
                target.update(merged)
            yield modified, path, bool(skipped or conflicts), len(conflicts), min(conflicts, default=None)
    return _arrow_batches(outcomes(), _OUTCOMES)


def _final_rows(parts):
    """The target rows of each key after all of its committed batches; the rows come sorted by key and batch."""
    def rows():
        for _, of_key in groupby(_rows(parts), itemgetter(0)):
            target = {}
            for _, of_batch in groupby(of_key, _BATCH):
                records = list(of_batch)
                target = _merged(target, records, _matches(target, records))
            for last, inserted in (group for groups in target.values() for group in groups):
                for first in inserted:
                    opp_id, updated, _, stage, amount, prob, close_date, desc, *_ = last or first
                    yield (opp_id, first[8], close_date, stage, first[9], desc, amount, prob, updated,
                           UPDATE_TAG if last else INSERT_TAG)
    return _arrow_batches(rows(), _TARGET)


def literal_conflicts(records: DataFrame, store, task_records: int) -> DataFrame:
    """Every batch that the merge rejects, with the number of keys that have a target row matching two records.

    Whether a batch fails depends on its keys' target rows, so on which earlier batches failed. Each partition
    applies the batches in order to its own keys and takes over the failures that the round before found in all
    partitions. When all partitions have skipped just the batches that fail, the result is right. Every round
    settles at least the first batch still open, and a single partition settles all at once. So there are only
    as many partitions as ``task_records``, the records that one of them takes, calls for.
    ``store(rows, name)`` writes rows out and reads them back.
    """
    # Only a key that a batch repeats can make it fail.
    of_key = Window.partitionBy("opp_id")
    before = F.lag(F.struct(*VERSION)).over(of_key.orderBy("modification_time", "path"))
    doubtful = store(records.select(*_REPLAYED, (before == F.struct(*VERSION)).alias("repeated"))
                     .withColumn("repeated", F.max("repeated").over(of_key)).filter("repeated").select(*_REPLAYED), "doubtful")
    partitions = 1 + doubtful.count() // task_records
    marked = doubtful.withColumn("failed", F.lit(False))
    for n in count(1):
        by_batch = marked.repartition(partitions, "opp_id").sortWithinPartitions("modification_time", "path", "opp_id")
        tried = store(by_batch.mapInArrow(_try_batches, _OUTCOMES), f"tried-{n:06d}")
        outcomes = tried.groupBy(*VERSION).agg(
            F.sum("conflicting_keys").alias("conflicting_keys"), F.min("first_key").alias("first_key"),
            F.min("skipped").alias("_all"), F.max("skipped").alias("_any"))
        fails = F.col("conflicting_keys") > 0
        failed = outcomes.filter(fails).drop("_all", "_any")
        if outcomes.filter((F.col("_all") != fails) | (F.col("_any") != fails)).isEmpty():
            return failed
        marked = doubtful.join(failed.select(*VERSION, F.lit(True).alias("failed")), VERSION, "left").select(*_REPLAYED, "failed")


def literal_upsert(spark: SparkSession, raw: DataFrame, work_dir: str,
                   task_records: int = 200_000) -> tuple[DataFrame, DataFrame]:
    """Apply every batch in order of modification time, then path.

    The raw rows are decoded once and stored. Returns the final target and one row per failed batch.
    """
    def store(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work_dir}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{work_dir}/{name}")

    ship_package(spark)
    raw = store(raw.dropna(subset=VERSION), "raw")
    failed = literal_conflicts(raw, store, task_records)
    committed = raw.join(failed, VERSION, "left_anti").select(*_REPLAYED, "opp_desc", "company_name", "opp_name")
    by_key = committed.repartition("opp_id").sortWithinPartitions("opp_id", "modification_time", "path")
    records = raw.groupBy(*VERSION).agg(F.count(F.lit(1)).alias("records"))
    return by_key.mapInArrow(_final_rows, _TARGET), records.join(failed, VERSION)


def _literal_upsert(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return literal_upsert(spark, opp_csv_load(spark, base), new_run_dir(spark, "opp-literal"))


def opportunity_upsert_literal(spark: SparkSession, base: str) -> DataFrame:
    """The final target of the literal merge, duplicates included."""
    return _literal_upsert(spark, base)[0].select(*TARGET_COLUMNS)


def opp_failed_batches(spark: SparkSession, base: str) -> DataFrame:
    """File versions that the literal merge rejects, with the keys that match more than once.

    All loaded file versions are numbered, as some may have no valid record.
    """
    versions = loaded_versions(_files(spark, base)).select(*VERSION)
    return with_position(versions, ["modification_time", "path"], "batch").join(_literal_upsert(spark, base)[1], VERSION).select(
        *VERSION, "batch", "records", "conflicting_keys", "first_key")
