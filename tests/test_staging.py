"""Staging of remote files: newest versions, once each, and only what changed."""

import datetime as dt
import hashlib

from sluice.plans import staging
from sluice.sources.stored import current_version, read_stored
from sluice.sources.tables import read_table

FILE = "path string, modification_time timestamp_ntz, length long, content binary"


def _files(spark, *rows):
    return spark.createDataFrame([(p, dt.datetime(2026, 1, day), len(c), c) for p, day, c in rows], FILE)


def test_landed_files_are_staged_in_their_newest_version(spark, sf001, tmp_path):
    stage = str(tmp_path / "stage")
    newest = {}
    for r in sorted(read_table(spark, sf001, "remote_files").collect(), key=lambda r: r.modification_time):
        if "/" not in r.path and "opp" in r.path:
            newest[r.path] = (r.modification_time, r.length, hashlib.sha256(r.content).hexdigest())
    found = staging.remote_file_ingest(spark, sf001, stage=stage)
    assert {r.path: tuple(r)[1:] for r in found.collect()} == newest and found.count() == len(newest)
    assert {r.path: r.length for r in read_stored(spark, stage).collect() if len(r.content) == r.length} == {
        p: v[1] for p, v in newest.items()}


def test_a_rerun_copies_only_changes(spark, tmp_path):
    stage = str(tmp_path / "stage")
    first = [("in/opp 1.csv", 1, b"a"), ("in/opp 1.csv", 2, b"b"), ("in/opp2.csv", 1, b""), ("in/old/opp3.csv", 1, b"x"),
             ("opp4.csv", 1, b"x"), ("in/OPP5.csv", 1, b"x"), ("in/my_opp.csv.gz", 1, b"z")]
    listed = lambda found: {r.path: r.modification_time.day for r in found.collect()}
    assert listed(staging.stage_files(_files(spark, *first), stage, "opp.*csv", "in/")) == {
        "in/opp 1.csv": 2, "in/opp2.csv": 1, "in/my_opp.csv.gz": 1}
    before = current_version(spark, stage)
    staging.stage_files(_files(spark, *first), stage, "opp.*csv", "in")
    assert current_version(spark, stage).number == before.number
    later = staging.stage_files(_files(spark, *first[1:], ("in/opp2.csv", 3, b"new")), stage, "opp.*csv", "in")
    assert listed(later) == {"in/opp 1.csv": 2, "in/opp2.csv": 3, "in/my_opp.csv.gz": 1}
    after = current_version(spark, stage)
    assert sum(a != b for a, b in zip(before.paths, after.paths)) == 1
