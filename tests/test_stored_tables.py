"""Stored tables: whole changes, touched buckets only, and bounded storage."""

import glob

import pytest

from sluice.sources.stored import (KEPT_COMMITS, bucket_of, create_stored, current_version, overwrite_table, read_stored,
                                   replace_buckets)


def _rows(spark, values):
    return spark.createDataFrame(values, "id long, name string")


def test_a_reader_keeps_the_version_it_started_with(spark, tmp_path):
    table = str(tmp_path / "t")
    first = overwrite_table(_rows(spark, [(1, "old"), (2, "old")]), table)
    second = overwrite_table(_rows(spark, [(3, "new")]), table)
    assert {r.name for r in first.collect()} == {"old"} and first.count() == 2
    assert [tuple(r) for r in second.collect()] == [(3, "new")] == [tuple(r) for r in read_stored(spark, table).collect()]
    overwrite_table(second.withColumnRenamed("name", "title").limit(0), table)
    assert read_stored(spark, table).columns == ["id", "title"] and read_stored(spark, table).isEmpty()


def test_a_failed_write_changes_nothing(spark, tmp_path):
    table = str(tmp_path / "t")
    overwrite_table(_rows(spark, [(1, "old")]), table)
    with pytest.raises(Exception):
        overwrite_table(_rows(spark, [(1, "x")]).selectExpr("id", "raise_error('stopped') name"), table)
    assert [tuple(r) for r in read_stored(spark, table).collect()] == [(1, "old")]


def test_changes_write_touched_buckets_and_storage_stays_bounded(spark, tmp_path):
    table, buckets = str(tmp_path / "t"), 4
    create_stored(spark, table, "id long, name string", buckets)
    assert read_stored(spark, table).isEmpty()
    overwrite_table(_rows(spark, [(i, "old") for i in range(40)]), table, "id", buckets)
    touched = spark.range(7, 8).select(bucket_of("id", buckets)).first()[0]
    for batch in range(KEPT_COMMITS + 3):
        before = current_version(spark, table)
        own = read_stored(spark, table, [touched]).filter("id <> 7").union(_rows(spark, [(7, f"new {batch}")]))
        replace_buckets(own, table, "id", [touched], batch)
        after = current_version(spark, table)
        assert [b for b in range(buckets) if before.paths[b] != after.paths[b]] == [touched] and after.batch == batch
    found = {r.id: r.name for r in read_stored(spark, table).collect()}
    assert found == {i: "old" for i in range(40)} | {7: f"new {batch}"}
    assert len(glob.glob(f"{table}/data/*/_bucket={touched}")) <= KEPT_COMMITS + 1
    with pytest.raises(ValueError):
        replace_buckets(_rows(spark, [(i, "x") for i in range(40)]), table, "id", [touched])
