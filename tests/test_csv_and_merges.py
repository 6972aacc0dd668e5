"""CSV record splitting and typing, and both merge modes against sequential models."""

import datetime as dt
import gzip
import os
import random
from decimal import Decimal

import merge_models
from pyspark.sql import functions as F

from sluice.functions.csv_records import data_records, split_records
from sluice.plans import opportunities as opp
from sluice.sources.tables import read_table
from sluice.streaming.opportunities import TARGET_SCHEMA, keyed_merge

HEADER = "opp_id,company_name,close_date,opp_stage,opp_name,opp_desc,opp_amount,prob"


def test_rfc4180_records():
    text = 'a,b\r\n1,"x, ""q""\nline"\n2,plain\n'
    assert split_records(text) == [("a,b", ["a", "b"]), ('1,"x, ""q""\nline"', ["1", 'x, "q"\nline']),
                                   ("2,plain", ["2", "plain"])]


def test_quotes_inside_and_after_fields():
    text = 'a"b,"c"d"e,"",""""\r\n\n"x\r\ny",\rz\r\r\n1,"open\n2'
    assert split_records(text) == [('a"b,"c"d"e,"",""""', ['a"b', 'cd"e', "", '"']), ("", [""]),
                                   ('"x\r\ny",\rz\r', ["x\r\ny", "\rz\r"]), ('1,"open\n2', ["1", "open\n2"])]


def test_gzip_and_bom():
    raw = ("﻿" + HEADER + "\n1,A,2026-01-01,s,n,d,5,10\n").encode()
    assert data_records(gzip.compress(raw)) == data_records(raw)
    assert data_records(raw)[0][2][0] == "1"


def _files(spark, files):
    rows = [(p, t, len(c), c) for p, t, c in files]
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length long, content binary")


def test_reject_reasons(spark):
    body = "\n".join([HEADER, "1,A,2026-01-01,s,n,d,5,10", "2,A", ",A,2026-01-01,s,n,d,5,10",
                      "x,A,2026-01-01,s,n,d,5,10", "3,A,2026-01-01,s,n,d,54k,10", "4,A,2026-01-01,s,n,d,5,10000",
                      "5,A,01/02/2026,s,n,d,5,10", "6,,,,,,,"])
    files = _files(spark, [("sftpdir/opp_1.csv", dt.datetime(2026, 1, 1), body.encode()),
                           ("sftpdir/readme_1.txt", dt.datetime(2026, 1, 1), b"ignored")])
    rows = opp.load_records(files).orderBy("row_number").collect()
    assert [r.reason for r in rows] == [None, "field_count", "null_key", "bad_key", "bad_amount", "bad_prob",
                                        "bad_date", None]
    assert rows[7].company_name is None and rows[7].prob is None


def _raw(spark, batches):
    """Build raw records: batches is a list of (mtime, [(opp_id, stage, amount, prob, desc), ...])."""
    rows = []
    for k, (mtime, records) in enumerate(batches):
        for n, (oid, stage, amount, prob, desc) in enumerate(records, start=1):
            rows.append((f"sftpdir/opp_{k}.csv", mtime, n, oid, f"Co {oid}", dt.date(2026, 5, 1), stage,
                         f"Deal {oid}", desc, amount, None if prob is None else Decimal(prob)))
    schema = ("path string, modification_time timestamp_ntz, row_number long, opp_id long, company_name string, "
              "close_date date, opp_stage string, opp_name string, opp_desc string, opp_amount long, prob decimal(4,0)")
    return spark.createDataFrame(rows, schema)


def _norm(rows):
    return sorted(tuple(str(r[c]) for c in opp.TARGET_COLUMNS) for r in rows)


def test_keyed_and_literal_match_models(spark, tmp_path):
    t = [dt.datetime(2026, 1, d) for d in range(1, 6)]
    batches = [
        (t[0], [(1, "new", 10, 5, "a"), (2, "new", 20, None, "b")]),
        (t[1], [(1, "new", 10, 5, "a2"), (2, "won", 20, None, "b"), (3, "new", 1, 1, "c")]),
        (t[2], [(1, "lost", 10, 5, "a3"), (1, "won", 11, 5, "a4")]),
        (t[3], [(2, "won", 20, 7, "b2"), (3, "new", 1, 1, "c")]),
        (t[1], [(1, "new", 10, 5, "a2"), (2, "won", 20, None, "b"), (3, "new", 1, 1, "c")]),
    ]
    raw = _raw(spark, batches)
    rows = [r.asDict() for r in raw.collect()]
    keyed = opp.keyed_target(opp.keyed_versions(raw)).collect()
    assert _norm(keyed) == _norm(merge_models.keyed(rows))
    literal, failed = opp.literal_upsert(spark, raw, str(tmp_path))
    model, model_failed = merge_models.literal(rows)
    assert _norm(literal.collect()) == _norm(model)
    assert sorted((r.path, r.modification_time) for r in failed.collect()) == sorted((p, m) for p, m in model_failed)


def test_merges_on_landed_files(spark, sf001, tmp_path):
    raw = opp.opp_csv_load(spark, sf001)
    rows = [r.asDict() for r in raw.collect()]
    assert _norm(opp.opportunity_upsert_keyed(spark, sf001).collect()) == _norm(merge_models.keyed(rows))
    literal, _ = opp.literal_upsert(spark, raw, str(tmp_path))
    assert _norm(literal.collect()) == _norm(merge_models.literal(rows)[0])


def test_literal_merge_of_many_batches_takes_few_steps(spark, tmp_path):
    rng = random.Random(7)
    batches = [(dt.datetime(2026, 1, 1) + dt.timedelta(hours=h), [
        (rng.randrange(30), rng.choice(["new", "won", None]), rng.choice([1, 2, None]), rng.choice([5, None]), f"{h}-{n}")
        for n in range(rng.randrange(1, 7))]) for h in range(60)]
    raw = _raw(spark, batches)
    target, failed = opp.literal_upsert(spark, raw, str(tmp_path))
    model, model_failed = merge_models.literal([r.asDict() for r in raw.collect()])
    assert _norm(target.collect()) == _norm(model)
    assert sorted((r.path, r.modification_time) for r in failed.collect()) == sorted(model_failed)
    assert model_failed and len(os.listdir(tmp_path)) < 20


def test_literal_merge_updates_every_copy_of_a_resent_row(spark, tmp_path):
    days = [dt.datetime(2026, 1, d) for d in range(1, 28)]
    raw = _raw(spark, [(day, [(1, "won" if day is days[-1] else "new", 10, 5, str(day.day))]) for day in days])
    rows = opp.literal_upsert(spark, raw, str(tmp_path))[0].collect()
    assert [(r.opp_stage, r.opp_desc, r.last_updated, r.last_updated_by) for r in rows] == [
        ("won", "27", days[-1], opp.UPDATE_TAG)] * 26
    assert len(os.listdir(tmp_path)) < 10  # no copy of the target for every batch


def test_chain_of_failures_is_settled_at_once(spark, tmp_path):
    """Every batch repeats the key that the one before has inserted, so it fails just if that one is committed."""
    days = [dt.datetime(2026, 1, d) for d in range(1, 25)]
    raw = _raw(spark, [(day, [(k, "won", 1, 5, "a"), (k, "lost", 2, 5, "b"), (k + 1, "new", 3, 5, "c")])
                       for k, day in enumerate(days)])
    model, model_failed = merge_models.literal([r.asDict() for r in raw.collect()])
    assert [m for _, m in model_failed] == days[1::2]
    for name, task_records in (("together", 1000), ("spread", 10)):
        target, failed = opp.literal_upsert(spark, raw, str(tmp_path / name), task_records)
        assert _norm(target.collect()) == _norm(model)
        assert sorted((r.path, r.modification_time) for r in failed.collect()) == sorted(model_failed)
    assert len(os.listdir(tmp_path / "together")) < 5 < len(os.listdir(tmp_path / "spread"))


def test_failed_batches_count_files_without_records(spark, tmp_path):
    bodies = ["", "1,A,2026-01-01,new,n,d,5,10\n2,A,2026-01-01,new,n,d,5,10",
              "\n".join(f"{key},A,2026-01-01,{stage},n,d,5,10" for key in (2, 1) for stage in ("won", "lost"))]
    files = _files(spark, [(f"sftpdir/opp_{k}.csv", dt.datetime(2026, 1, 1 + k), f"{HEADER}\n{body}".encode())
                           for k, body in enumerate(bodies)])
    files.write.parquet(str(tmp_path / "opp_files.parquet"))
    assert [tuple(r) for r in opp.opp_failed_batches(spark, str(tmp_path)).collect()] == [
        ("sftpdir/opp_2.csv", dt.datetime(2026, 1, 3), 3, 4, 2, 1)]


def test_keyed_replay_changes_nothing(spark):
    t = [dt.datetime(2026, 1, d) for d in range(1, 4)]
    once = _raw(spark, [(t[0], [(1, "new", 10, 5, "a")]), (t[1], [(1, "won", 10, 5, "b")])])
    again = _raw(spark, [(t[0], [(1, "new", 10, 5, "a")]), (t[1], [(1, "won", 10, 5, "b")]),
                         (t[1], [(1, "won", 10, 5, "b")])])
    assert _norm(opp.keyed_target(opp.keyed_versions(once)).collect()) == \
        _norm(opp.keyed_target(opp.keyed_versions(again)).collect())


def test_damaged_gzip_keeps_its_readable_records():
    text = "a,b\n" + "".join(f"{i},{i * 7919 % 1000}\n" for i in range(5000))
    packed = gzip.compress(text.encode())
    found = data_records(packed[:len(packed) // 2])  # cut off on purpose
    assert 1000 < len(found) < 5000 and found[10][2] == ["10", "190"]
    assert len(data_records(packed + gzip.compress(b"1,2\n"))) == 5001


def test_load_report_accounts_for_every_record(spark, sf001):
    report = opp.opp_load_report(spark, sf001).cache()
    assert report.filter("loaded <> superseded + inserted + updated + unchanged or (rejected > 0) <> (first_error is not null)").isEmpty()
    assert report.count() == opp.loaded_versions(spark.read.parquet(f"{sf001}/opp_files.parquet")).count()
    totals = report.selectExpr("sum(loaded)", "sum(rejected)", "sum(inserted)").first()
    assert tuple(totals) == tuple(job(spark, sf001).count() for job in (
        opp.opp_csv_load, opp.opp_csv_rejects, opp.opportunity_upsert_keyed))


def test_stage_moves_follow_the_versions(spark, sf001):
    stays, expected = {}, {}
    for v in opp.opportunity_versions(spark, sf001).orderBy("opp_id", "version").collect():
        stage, since = stays.get(v.opp_id, (v.opp_stage, v.valid_from))
        if stage != v.opp_stage:
            expected.setdefault((stage, v.opp_stage), []).append((v.opp_id, (v.valid_from - since).total_seconds() / 86400))
            since = v.valid_from
        stays[v.opp_id] = v.opp_stage, since
    found = {(r.from_stage, r.to_stage): (r.moves, r.opportunities, round(r.mean_days, 6))
             for r in opp.opportunity_stage_moves(spark, sf001).collect()}
    assert found == {k: (len(m), len({i for i, _ in m}), round(sum(d for _, d in m) / len(m), 6)) for k, m in expected.items()}


def test_late_versions_take_their_place(spark, sf001):
    raw = opp.opp_csv_load(spark, sf001).cache()
    times = sorted(str(r[0]) for r in raw.select("modification_time").distinct().collect())
    late = F.col("modification_time") < F.lit(times[len(times) // 2]).cast("timestamp_ntz")
    older, newer = raw.filter(late), raw.filter(~late)
    target = keyed_merge(spark.createDataFrame([], TARGET_SCHEMA), newer, newer)
    target = keyed_merge(target, raw, older).select(*opp.TARGET_COLUMNS)
    expected = opp.opportunity_upsert_keyed(spark, sf001)
    assert target.exceptAll(expected).isEmpty() and expected.exceptAll(target).isEmpty()


def test_cut_off_records_are_rejected(spark):
    """A record that lost its end may look whole, such as an amount of 107 for 1078."""
    head = "opp_id,company_name,close_date,opp_stage,opp_name,opp_desc,opp_amount,prob\n"
    body = "".join(f"{i},Firm {i},2026-01-{i % 28 + 1:02d},won,name,text {i * i},{1000 + i * 7},{i}\n" for i in range(200))
    whole = gzip.compress((head + body).encode())
    cuts = range(200, len(whole), 37)
    files = spark.createDataFrame([(f"f{n}.csv.gz", whole[:n]) for n in cuts] + [("f.csv.gz", whole)], "path string, content binary")
    records = opp.load_records(files.selectExpr("path", "timestamp_ntz'2026-01-01 00:00:00' modification_time", "content")).collect()
    loaded = {(r.opp_id, r.opp_amount, int(r.prob)) for r in records if r.reason is None}
    assert loaded == {(i, 1000 + i * 7, i) for i in range(200)}
    assert {r.reason for r in records} == {None, "cut_off"}


def test_weekly_value_counts_every_standing_opportunity(spark, sf001):
    versions = opp.opportunity_versions(spark, sf001).collect()
    monday = lambda t: dt.datetime.combine(t.date() - dt.timedelta(days=t.weekday()), dt.time())
    at, last = monday(min(v.valid_from for v in versions) - dt.timedelta(microseconds=1)) + dt.timedelta(days=7), max(v.valid_from for v in versions)
    expected = {}
    while at <= last:
        for v in versions:
            if v.valid_from <= at and (v.valid_to is None or v.valid_to > at):
                n, total = expected.get((at, v.opp_stage), (0, None))
                expected[at, v.opp_stage] = n + 1, total if v.opp_amount is None else (total or 0) + v.opp_amount
        at += dt.timedelta(days=7)
    found = opp.opportunity_value_weekly(spark, sf001).collect()
    assert {(r.as_of, r.opp_stage): (r.opportunities, r.total_amount) for r in found} == expected


def test_reports_over_drops(spark, sf001):
    """Conflicts, re-sent files, the purge list and stage totals against plain versions of them."""
    files = read_table(spark, sf001, "opp_files").collect()
    raw = opp.opp_csv_load(spark, sf001).collect()
    by_path = {}
    for f in files:
        by_path.setdefault(f.path, {})[f.modification_time] = bytes(f.content)
    assert {r.path: (r.versions, r.same_content) for r in opp.opp_file_resends(spark, sf001).collect()} == {
        p: (len(v), len(set(v.values())) == 1) for p, v in by_path.items() if len(v) > 1}
    assert sorted(r.path for r in opp.opp_stage_purge(spark, sf001).collect()) == sorted(f.path for f in files if "sftpdir/opp" in f.path)
    keys = {}
    for r in raw:
        keys.setdefault((r.path, r.modification_time, r.opp_id), []).append(tuple(r)[3:])
    assert {(r.path, r.modification_time, r.opp_id): (r.records, r.identical) for r in opp.opp_merge_conflicts(spark, sf001).collect()} == {
        k: (len(v), len(set(v)) == 1) for k, v in keys.items() if len(v) > 1}
    totals = {}
    for r in opp.opportunity_upsert_keyed(spark, sf001).collect():
        key = r.opp_stage, r.close_date and r.close_date.replace(day=1)
        n, total = totals.get(key, (0, None))
        totals[key] = n + 1, total if r.opp_amount is None else (total or 0) + r.opp_amount
    assert {(r.opp_stage, r.close_month): (r.opportunities, r.total_amount)
            for r in opp.opportunity_amount_by_stage(spark, sf001).collect()} == totals
