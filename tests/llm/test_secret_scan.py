"""Secret scan against a plain version. All credentials here are random strings made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from sluice.llm import secret_scan

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", re.A)


@pytest.fixture(scope="module")
def ratios(spark):
    return secret_scan.train_models(secret_scan.labelled_strings(spark))


def _known(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_known_forms(spark, ratios):
    rng = random.Random(3)
    pieces = ["password", "Passwd", "secret", "token", "API_KEY", "apikey", '"', "'", " ", "  ", ":", "=", "abcde", "abcdef", "é漢",
              "😀", "\n", "AKIA", "AKIA" * 5, "ABCDEFGHIJKLMNOPQ12", "0123456789abcdef" * 2, "f" * 23, "x", "."]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(400)]
    texts += [None, "", "token: secret: abcdefgh", "token=abcdef " * 3000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts + texts[:5])], "doc_id long, text string, secrets int")
    found = secret_scan.find_secrets(docs.repartition(4), ratios).collect()
    assert len(found) == len(texts) + 5
    for row in found:
        spans = [(s.start, secret_scan.KINDS.index(s.kind), s.end) for s in row.secrets]
        assert spans == sorted(spans)
        assert [s for s in spans if s[1] < 3] == _known(row.text or ""), row.text
    assert secret_scan.find_secrets(docs.limit(0), ratios).count() == 0


def test_random_strings_are_told_from_identifiers(spark):
    labelled = secret_scan.labelled_strings(spark).withColumn("test", F.crc32("text") % 4 == 0)
    ratios = secret_scan.train_models(labelled.filter("not test"))
    judged = (labelled.filter("test").select("random", F.substring("text", 1, 32).alias("text")).filter("length(text) >= 20")
              .withColumn("secret", secret_scan.evidence(F.col("text"), ratios) >= secret_scan.LEAST_EVIDENCE))
    share = {r.random: r.share for r in judged.groupBy("random").agg(F.avg(F.col("secret").cast("int")).alias("share")).collect()}
    assert share[1] > 0.98 and share[0] < 0.001


def test_unnamed_secrets_and_ordinary_strings(spark, ratios):
    texts = ["use Zq8vX2mLr7Kp0TbN4wYc for it", "see getUserAccountSettingsFromStore here", "-" * 40, "donaudampfschifffahrtsgesellschaft",
             "é Zq8vX2mLr7Kp0TbN4wYc", "my_token=Zq8vX2mLr7Kp0TbN4wYc"]
    found = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ratios)
    spans = {r.doc_id: [tuple(s) for s in r.secrets] for r in found.collect()}
    assert spans == {0: [("random", 4, 24)], 1: [], 2: [], 3: [], 4: [("random", 2, 22)], 5: [("assign", 3, 29)]}


def test_no_labels_give_no_evidence(spark):
    nothing = secret_scan.train_models(spark.createDataFrame([(None, 1), ("abc", None)], "text string, random int"))
    assert set(nothing) == {0.0}
