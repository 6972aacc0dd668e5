"""Importance resampling against a plain version, on small texts made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sluice.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _buckets(text, longest, buckets):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(low)
    return len(words), [zlib.crc32(" ".join(words[i:i + k]).encode()) % buckets
                        for k in range(1, longest + 1) for i in range(len(words) - k + 1)]


def _expected(docs, target, longest, percent=10, buckets=10_000):
    found = [(i, *_buckets(text, longest, buckets)) for i, text in docs]
    corpus = Counter(b for *_, own in found for b in own)
    wanted = Counter(b for text in target for b in _buckets(text, longest, buckets)[1])
    S, T = corpus.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (S + buckets) / ((corpus[b] + 1) * (T + buckets))))
    rows = []
    for i, n_words, own in found:
        weight = sum(map(gain, own)) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), n_words))
    order = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k for k, r in enumerate(order[:percent * len(order) // 100], 1)}
    return sorted((*r[:4], rank.get(r[0])) for r in rows)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    some = [" ".join("".join(rng.choices("abcDé漢9", k=rng.randint(1, 4))) for _ in range(rng.randint(5, 60)))
            for _ in range(150)]
    return some + [None, "", " ,;\n", some[0], "x" * 5000 + " y " + "x" * 5000, "a" * 64 + " " + "a" * 65 + "-a",
                   " ".join(rng.choices(["the", "The", "of it", "ſ"], k=40_000))]


@pytest.mark.parametrize("longest", [1, 3])
def test_scores_and_ranks(spark, texts, longest):
    docs, target = list(enumerate(texts)), texts[10:20] + [None]
    table = spark.createDataFrame([(i, t, -1) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    found = resampling.resample(table, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect())) == _expected(docs, target, longest)


def test_small_pieces_give_the_same_words(texts, monkeypatch):
    column = pa.array(texts, pa.string())
    whole = [[part.tolist() for part in block[2:]] for block in resampling.run_buckets(column, 2, 997)]
    monkeypatch.setattr(resampling, "PIECE_BYTES", 50)
    assert [[part.tolist() for part in block[2:]] for block in resampling.run_buckets(column, 2, 997)] == whole


def test_joined_checksums():
    rng = random.Random(1)
    pairs = [(rng.randbytes(rng.randint(0, 9)), rng.randbytes(rng.choice([0, 1, 2, 77, 3000]))) for _ in range(50)]
    crcs = [np.array([zlib.crc32(pair[k]) for pair in pairs], np.uint32) for k in (0, 1)]
    lengths = np.array([len(b) for _, b in pairs])
    assert resampling.joined_crc(*crcs, lengths).tolist() == [zlib.crc32(a + b) for a, b in pairs]


def test_repeated_rows_null_ids_and_empty_tables(spark, texts):
    rows = [(5, texts[0] * 9)] * 40 + [(None, texts[1] * 9)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    none = docs.limit(0)
    found = resampling.resample(docs, none, percent=50).collect()
    assert len(found) == 42 and sorted(r.rank for r in found if r.rank) == list(range(1, 22))
    assert resampling.resample(none, docs).count() == 0
    assert {r.doc_id for r in resampling.resampled_documents(docs, docs, percent=100).collect()} == {5}
