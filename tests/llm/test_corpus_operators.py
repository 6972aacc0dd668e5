"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sluice.llm import (fingerprints, languages, line_dedup, mixing, near_dedup, packing, quality, substring_dedup,
                        top_vectors, url_filter)

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long"


def _words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Plain, copied, nearly copied, null, empty, very long and repeated documents."""
    rng = random.Random(5)
    texts = [". ".join(_words(rng, rng.randint(9, 14)) for _ in range(8)).replace(". ", ".\n", 3) for _ in range(24)]
    near = texts[0].split(" ")
    near[20] = "changed"
    texts += [texts[0], " ".join(near), None, "", "   \n \n", "short", "é è 漢字。", _words(rng, 20_000)]
    out = [(i, t, "abc"[i % 3] if i % 7 else None, "xx" if i % 2 else "yy", len(t or "")) for i, t in enumerate(texts)]
    return out + [out[3], (None, "no id here", None, None, 10)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_meets_every_target(docs, rows, none):
    found = mixing.mix_sources(docs.withColumn("taken", F.lit("clash"))).collect()
    assert len(found) == len(rows)
    total = sum(r["size"] for r in found)
    assert all(r["size"] == len(re.findall(mixing.WORD, r.text or "")) for r in found)
    sources = {r.source: (r.source_size, r.target) for r in found}
    assert sum(t for _, t in sources.values()) == pytest.approx(total)
    for source, (size, target) in sources.items():
        taken = sum(r.taken for r in found if r.source == source)
        assert taken == int(target) and target <= 3 * size
    assert all(r.taken <= 3 * r["size"] for r in found)
    mixed = mixing.mixed_documents(docs).collect()
    assert sum(len((r.text or "").split()) for r in mixed) == sum(r.taken for r in found)
    assert mixing.mix_sources(none).count() == 0 and mixing.mixed_documents(none).count() == 0


def test_full_sources_pass_their_excess_on(spark):
    sizes = {"a": 10, "b": 500, "c": 490}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    target = {r.source: r.target for r in mixing.source_targets(table).collect()}
    assert target == pytest.approx({"a": 30, "b": 970 * 2 / 3, "c": 970 / 3})


def test_packed_pieces_hold_every_token_once(docs, none):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs.filter("doc_id <> 3"), folder, length=256).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for doc_id, own in by_doc.items():
        ids = [i for p in sorted(own, key=lambda p: p.start) for i in p.ids]
        assert ids == tokenizer.encode(texts[doc_id], add_special_tokens=False).ids + [0]
        assert own[0].doc_tokens == len(ids)
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert sum(p.length for p in own) <= 256
    assert packing.pack_documents(none, folder).count() == 0


def test_cuts_have_least_cost():
    rng = np.random.default_rng(1)
    for _ in range(30):
        cuts = np.unique(np.append([0, 60], rng.integers(1, 60, 25)))
        if np.diff(cuts).max() > 16:
            continue
        penalties = rng.integers(0, 4, len(cuts))
        cost = lambda chosen: sum((0 if b - a in (8, 4) else 16 - (b - a)) + 1 + penalties[np.searchsorted(cuts, b)]
                                  for a, b in zip(chosen, chosen[1:]))
        best = {0: 0}
        for b in cuts[1:].tolist():
            best[b] = min(best[a] + cost([a, b]) for a in best if b - a <= 16)
        assert cost(packing.choose_cuts(cuts, penalties, 16)) == best[60]


def test_repeated_lines_go(spark, none):
    line = "one two three four five six seven eight nine"
    texts = [f"{line}\n\nother", line.replace("four", "4") + "\nother", line.replace(" nine", "") + "\nlast",
             line.replace("two three", "2 3"), None, "", "other\nnew\n" + line]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_lines", F.lit("clash"))
    found = {r.doc_id: r.text for r in line_dedup.deduplicate_lines(table).collect()}
    assert found == {0: texts[0], 1: "", 2: "last", 3: texts[3], 4: None, 5: "", 6: "new"}
    assert line_dedup.deduplicate_lines(none).count() == 0


def test_near_copies_share_a_class(docs, none):
    found = {r.doc_id: r for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert found[24].class_id == found[25].class_id == found[0].class_id == 0
    assert [i for i, r in found.items() if r.class_size > 1] and found[26].class_id == 26
    assert {i for i, r in found.items() if r.class_id != i} == {24, 25}
    kept = near_dedup.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.filter("doc_id is not null").collect()) == [
        i for i in range(32) if i not in (24, 25)]
    assert near_dedup.near_duplicate_classes(none).count() == 0


def test_near_copies_among_many_texts_on_one_template(spark):
    """Texts on a template are too unlike to join, but crowd the buckets in which the near copies meet."""
    rng = random.Random(9)
    template, texts = _words(rng, 85), []
    for _ in range(150):
        own = _words(rng, 18)
        texts += [f"{template} {own}", f"{template} {own} {_words(rng, 3)}"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(table).collect()}
    assert found == {i: i - i % 2 for i in range(300)}


def test_suffixes_are_in_order():
    rng = random.Random(2)
    for _ in range(500):
        text = bytes(rng.choices(b"abc"[:rng.randint(1, 3)], k=rng.randint(0, 40)))
        assert substring_dedup.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_suffixes_of_repetitive_texts_are_in_order():
    older, fibonacci = b"a", b"ab"
    while len(fibonacci) < 2000:
        older, fibonacci = fibonacci, fibonacci + older
    for text in (b"a" * 3000 + b"b", b"b" + b"a" * 3000, b"ab" * 1500, b"aab" * 900 + b"aa", fibonacci, fibonacci[::-1]):
        assert substring_dedup.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_strings_go(docs, rows, none):
    found = {r.doc_id: r for r in substring_dedup.remove_repeated_strings(docs).collect()}
    seen = set()
    for doc_id, text in sorted({(r[0], r[1] or "") for r in rows if r[0] is not None}):
        data = text.encode()
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = {j for k, s in enumerate(strings) if s in seen for j in range(k, k + 50)}
        seen.update(strings)
        kept = bytes(b for j, b in enumerate(data) if j not in gone)
        assert (found[doc_id].n_removed, found[doc_id].kept_sha256) == (len(gone), hashlib.sha256(kept).hexdigest())
    assert substring_dedup.remove_repeated_strings(none).count() == 0


def test_passage_with_many_surroundings_goes(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "MOST_SORTED", 200)
    rng = random.Random(12)
    passages, n = [_words(rng, 25) for _ in range(5)], 2 * substring_dedup.MOST_SORTED
    texts = [" ".join(f"{_words(rng, 15)} {passage}" for passage in passages) for _ in range(n)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in substring_dedup.remove_repeated_strings(table).collect()}
    seen = set()
    for doc_id, text in enumerate(texts):
        strings = [text[k:k + 50] for k in range(len(text) - 49)]
        gone = {j for k, s in enumerate(strings) if s in seen for j in range(k, k + 50)}
        seen.update(strings)
        assert bytes(found[doc_id].kept).decode() == "".join(c for j, c in enumerate(text) if j not in gone)
    places = substring_dedup.shared_anchor_pieces(table.select("doc_id", F.lit(0).cast("long").alias("version"), "text"))
    pieces = places.dropDuplicates(["piece_id"])
    sizes = (pieces.select(F.explode("sides").alias("side")).join(substring_dedup.shared_sides(pieces), "side")
             .groupBy("side", "crowded").count().collect())
    assert any(r.crowded for r in sizes)
    assert all(r["count"] <= substring_dedup.MOST_SORTED for r in sizes if not r.crowded)


def test_digests_with_equal_low_bits_are_told_apart(spark):
    hashes = [5, 5 | 1 << 30, 5 | 1 << 35, 5 | 1 << 39]
    digest = lambda h: F.shiftleft(F.lit(h).cast("long"), fingerprints.CHECK_BITS).bitwiseOR(
        fingerprints._checksum(F.lit(h).cast("long")))
    row = spark.range(1).select(F.array(*map(digest, hashes[:2])).alias("a"), F.array(*map(digest, hashes[1:])).alias("b"))
    found = row.select("a", "b", fingerprints.differences(
        F.col("a"), F.col("b"), fingerprints.sketch(F.col("a")), fingerprints.sketch(F.col("b"))).alias("found")).first()
    assert found.found is not None and set(found.found) == set(found.a) ^ set(found.b)


def test_fingerprints_tell_versions_from_other_texts(spark, rows):
    texts = [r[1] for r in rows]
    pairs = [(i, text, (text or "")[:-9] + "changed", texts[i - 1], "clash") for i, text in enumerate(texts)]
    table = spark.createDataFrame(pairs + pairs[:1], "doc_id long, text string, edited string, other string, fingerprint string")
    found = fingerprints.compare_versions(table, ("edited", "other")).collect()
    assert len(found) == len(pairs) + 1 and found[0].asDict().keys() >= {"edited_fingerprint", "near_other"}
    pieces = lambda text: set(re.findall(fingerprints.PARAGRAPH, text or ""))
    for r in found:
        for near, other in ((r.near_edited, r.edited), (r.near_other, r.other)):
            a, b = pieces(r.text), pieces(other)
            assert near == pytest.approx(1 - len(a ^ b) / (len(a) + len(b)) if a or b else 1)
    by_text = {}
    for r in found:
        by_text.setdefault(r.text or "", set()).add(r.fingerprint)
    assert all(len(own) == 1 for own in by_text.values())
    assert fingerprints.compare_versions(table.limit(0), ("edited",)).count() == 0


def test_languages_of_mixtures(spark, none):
    rng = random.Random(4)
    known = [(i, _words(rng, 200, "abcdef" if i % 2 else "uvwxyz"), "ab" if i % 2 else "uv") for i in range(30)]
    learnt = languages.count_grams(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    texts = [known[0][1], known[1][1], known[0][1] + " " + known[1][1], None, "", "12 ! 3", "word " * 5]
    found = languages.identify_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), *learnt)
    found = {r.doc_id: r for r in found.collect()}
    assert [found[i].lang_pred for i in range(2)] == ["uv", "ab"]
    assert sorted(found[2].languages) == ["ab", "uv"] and 0.4 < found[2].score < 0.6
    assert {found[i].lang_pred for i in (3, 4, 5)} == {"und"}
    nothing = languages.count_grams(none)
    assert {r.lang_pred for r in languages.identify_languages(
        spark.createDataFrame([(1, "text")], "doc_id long, text string"), *nothing).collect()} == {"und"}


def test_texts_in_many_languages_and_rare_ones(spark):
    """Five invented languages with letters of their own; one has two documents among hundreds."""
    rng = random.Random(14)
    letters = {"aa": "abcde", "bb": "fghij", "cc": "klmno", "dd": "pqrst", "ee": "uvwxy"}
    known = [(i, _words(rng, 150, letters[lang]), lang) for i, lang in enumerate(["aa", "bb", "cc", "dd"] * 60 + ["ee"] * 2)]
    learnt = languages.count_grams(spark.createDataFrame(known, "doc_id long, text string, lang string"), training_rows=20)
    assert learnt[0] == sorted(letters)
    texts = [" ".join(_words(rng, 120, own) for own in letters.values()), _words(rng, 20, letters["ee"]), _words(rng, 200_000, letters["cc"])]
    table = spark.createDataFrame(list(enumerate(texts + texts[:1])), "doc_id long, text string")
    found = {r.doc_id: r for r in languages.identify_languages(table, *learnt).collect()}
    assert sorted(found[0].languages) == sorted(letters) and found[0].score < 0.3
    assert found[1].languages == ["ee"] and found[2].languages == ["cc"]
    assert tuple(found[3])[1:] == tuple(found[0])[1:]


def test_quality_learns_from_labels(spark, docs, none):
    rng = random.Random(6)
    texts = [(i, _words(rng, 60) if i % 2 else _words(rng, 60).replace(" ", "$$$ "), i % 2) for i in range(200)]
    table = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    model = quality.train_quality(table.drop("quality"), table.filter("doc_id < 120").select("doc_id", "quality"))
    found = quality.score_quality(table, model).filter("doc_id >= 120").collect()
    assert np.mean([(r.score > 0.5) == r.quality for r in found]) > 0.95
    scored = quality.score_quality(docs.withColumn("score", F.lit("clash")), model).collect()
    assert len(scored) == docs.count() and all(0 <= r.score <= 1 for r in scored)
    assert quality.score_quality(none, model).count() == 0


def test_pair_sums_follow_the_identity():
    rng = np.random.default_rng(3)
    model = quality.FactorisationMachine(0.5, rng.normal(size=9), rng.normal(size=(9, 4)))
    numbers, values = np.array([1, 4, 8]), np.array([0.5, 2.0, -1.0])
    pairs = sum(model.factors[numbers[i]] @ model.factors[numbers[j]] * values[i] * values[j]
                for i in range(3) for j in range(i))
    assert model.margins(np.array([0]), numbers, values)[0] == pytest.approx(0.5 + model.linear[numbers] @ values + pairs)


def test_url_rules_and_classifier(spark):
    urls = {"https://a.net/x": ("a.net", "/x", "net/", "block"), "https://b.Example.NET/en/1?q": ("b.example.net", "/en/1", "example.net/en/", "allow"),
            "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"), "https://a.net?x=/": ("a.net", "", None, "allow"),
            "http://xorg/fr/": ("xorg", "/fr/", None, "allow"), "no address": ("", "", None, "allow"), None: ("", "", None, "allow"),
            "https://www.casinos.com/en/5": ("www.casinos.com", "/en/5", None, "block")}
    pages = spark.createDataFrame([(u, 1) for u in urls], "url string, verdict int")
    judged = url_filter.judge_urls(pages, url_filter.train_url_classifier(url_filter.labelled_urls(spark)))
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()} == urls


def test_top_vectors_match_brute_force(spark):
    rng = np.random.default_rng(7)
    vectors = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(300)]
    vectors += [(1000 + i, vectors[5][1]) for i in range(30)] + [
        (2000, None), (2001, [1.0, None, 0.0]), (2002, [float("nan")] * 6), (2003, [float("inf")] * 6), (2004, [])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").repartition(4)
    found = top_vectors.top_vectors(table, table.filter("vec_id % 50 = 0"), k=5)
    usable = [(i, np.floor(np.array(v) * 1024)) for i, v in vectors if i < 2000]
    expected = []
    for q, a in usable:
        if q % 50 == 0:
            best = sorted((-int(a @ b), i) for i, b in usable if i != q)[:5]
            expected += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert top_vectors.top_vectors(table, table.limit(0)).count() == 0


def test_tokens_equal_for_odd_white_space():
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["  a  b \n\n c\t\td  ", " ", "\n", "a  b", "　 x   y é è\n\n z ", "it's IT'S", "x" * 999, "", "a b a b a b"]
    for text, ids in zip(texts, packing.token_ids(pa.array(texts), folder)):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [0], text
