"""Periodic runs against a plain version, on small texts made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest

from sluice.llm import periodic_runs


def _plain_runs(words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(12, 2 * q):
                found.setdefault((i, j - i + q), q)  # the smallest period of a stretch comes first
            i = j + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def _plain_rest(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def _random_texts(n, seed):
    rng = random.Random(seed)
    for _ in range(n):
        words = []
        while len(words) < rng.choice([0, 10, 30, 90]):
            period = rng.choices("abcdef"[:rng.randint(1, 6)], k=rng.randint(1, 9))
            words += period * rng.randint(1, 7) + rng.choices(["a", "b", "x", "once%d" % rng.random().__hash__()], k=rng.randint(0, 3))
        yield words


@pytest.mark.parametrize("places", [1 << 20, 40])
def test_runs_and_rest(places, monkeypatch):
    monkeypatch.setattr(periodic_runs, "MOST_PLACES", places)
    texts = list(_random_texts(400, 4))
    found = list(periodic_runs.find_runs([" \n".join(words).encode() for words in texts]))
    for words, (runs, rest) in zip(texts, found):
        assert runs == _plain_runs(words)
        assert rest.decode() == _plain_rest(words, runs)


def test_segments_hold_only_words_that_may_repeat():
    words = np.array([20, *range(12), 21, *range(12), 22] + [1, 2] * 6)
    assert periodic_runs.split_by_rare_words(words, np.array([0, 27]), np.array([27, 39])) == [(27, 39)]


def test_long_texts_of_few_words_take_little_time():
    rng = random.Random(5)
    block = [rng.choice("ab") for _ in range(20_000)]
    same, two, copies = list(periodic_runs.find_runs([b"a " * 300_000, " ".join(block).encode(), " ".join(block * 5).encode()]))
    assert same == ([(0, 300_000, 1)], b"a")
    assert all(n >= max(12, 2 * q) for _, n, q in two[0])
    assert (0, 100_000, 20_000) in [(s, n, q) for s, n, q in copies[0] if s == 0]


def test_every_row_comes_back(spark):
    texts = ["la " * 20 + "end", None, "", "\x0b \x1f", "é x " * 12, "漢 字 " * 6, "A a " * 5, "la " * 20 + "end"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    report = {r.doc_id: r for r in periodic_runs.report_runs(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _plain_runs(words)
        assert [tuple(r) for r in found[i].runs] == runs and found[i].collapsed == _plain_rest(words, runs)
        top = min(((-n, s, q) for s, n, q in runs), default=None)
        expected = (-top[0], top[1], top[2], 1000 * -top[0] // top[2]) if top else (None,) * 4
        got = report[i]
        assert (got.length, got.start, got.period, got.exponent_milli) == expected and got.n_runs == len(runs)
        listed = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert got.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert got.collapsed_sha256 == hashlib.sha256(found[i].collapsed.encode()).hexdigest()
    assert periodic_runs.report_runs(docs.limit(0)).count() == 0
