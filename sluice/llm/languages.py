"""Find the languages of a text and their shares.

Letter n-grams, counted over labelled documents, give the likelihood of each word in each language. A
document is a mixture: expectation maximisation finds the shares under which its words are likeliest.
A set of languages grows as long as it pays: each further language costs a fixed penalty that the
likelihood must earn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.quality import held_out
from sluice.llm.text_arrays import lowered_bytes, text_blocks
from sluice.session import ship_package
from sluice.sources.tables import read_table

GRAM_BITS = 15
STEPS = 8
TRAINING_ROWS = 5_000  # about so many labelled documents of a language are counted at most
HASHES = 1 << 40
UNKNOWN = "und"


def _word_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed three-byte grams around every word byte, each word's first gram, and each word's row.

    A gram has a byte and its neighbours, where digits, signs, white space and other rows count as gaps.
    """
    letters = lowered_bytes()[data]
    letters[(data >= 0x30) & (data <= 0x39)] = 0
    padded = np.concatenate((np.zeros(1, np.uint64), letters, np.zeros(1, np.uint64)))
    before, after = padded[:-2].copy(), padded[2:].copy()
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before[inner], after[inner - 1] = 0, 0
    at = np.flatnonzero(letters)
    code = (before[at] << np.uint64(16) | letters[at] << np.uint64(8) | after[at]) * np.uint64(0x9E3779B97F4A7C15)
    first = np.flatnonzero(before[at] == 0)
    rows = np.searchsorted(offsets, at[first], "right") - 1
    return (code >> np.uint64(64 - GRAM_BITS)).astype(np.int64), first, rows


def count_grams(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> tuple[list[str], np.ndarray]:
    """Learn from ``doc_id, text, lang``: the languages and, by language, the log likelihood of each gram.

    Rows without a language don't count. Of a language with more than ``training_rows`` documents about so many are
    drawn by the hash of their id; of others all count, so rare languages are learnt as well.
    """
    ship_package(docs.sparkSession)
    known = docs.filter("lang is not null and doc_id is not null")
    sizes = known.groupBy("lang").count().collect()  # one row for each language
    limits = F.create_map(*(F.lit(x) for lang, n in sizes for x in (lang, min(HASHES, HASHES * training_rows // n))))
    sample = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(HASHES)) < limits[F.col("lang")]) if sizes else known

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in set(langs.tolist()):
                own = batch.column(1).filter(pa.array(langs == lang))
                total = totals.setdefault(lang, np.zeros(1 << GRAM_BITS, np.int64))
                for _, data, offsets in text_blocks(own):
                    total += np.bincount(_word_grams(data, offsets)[0], minlength=len(total))
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(seen), pa.string()), "gram": seen, "n": total[seen]})

    rows = (sample.select("lang", "text")
            .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    languages, number = np.unique(np.array(rows["lang"].to_pylist(), object).astype(str), return_inverse=True)
    counts = np.full((len(languages), 1 << GRAM_BITS), 0.5)
    counts[number, rows["gram"].to_numpy()] += rows["n"].to_numpy()
    return languages.tolist(), np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32)


def language_shares(data: np.ndarray, offsets: np.ndarray, likelihood: np.ndarray) -> np.ndarray:
    """Each row's shares of the languages in its chosen set; all 0 for a row without words."""
    n_rows, n_langs = len(offsets) - 1, likelihood.shape[1]
    grams, first, rows = _word_grams(data, offsets)
    shares = np.zeros((n_rows, n_langs))
    if not len(first) or not n_langs:
        return shares
    logs = np.add.reduceat(likelihood[grams], first, axis=0)
    top = logs.max(axis=1, keepdims=True)
    words = np.exp(np.maximum(logs - top, -30)).astype(np.float32)
    there, start = np.unique(rows, return_index=True)
    counts = np.diff(np.append(start, len(rows)))
    own = np.repeat(np.arange(len(there)), counts)

    def improved(weights: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
        """The weights after some steps, and the log likelihood of each row before the last."""
        for _ in range(steps):
            joint = words * weights[own]
            total = joint.sum(axis=1)
            weights = np.add.reduceat(joint / total[:, None], start, axis=0) / counts[:, None].astype(np.float32)
        return weights, np.add.reduceat(np.log(total), start)

    full, _ = improved(np.full((len(there), n_langs), 1 / n_langs, np.float32), STEPS)
    rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
    best, chosen, growing = np.full(len(there), -np.inf), full, np.ones(len(there), bool)
    for size in range(1, n_langs + 1):
        weights = np.where(rank < size, full + 1e-6, 0).astype(np.float32)
        weights, fit = improved(weights / weights.sum(axis=1, keepdims=True), 1 if size == 1 else 3)
        fit = fit - size * np.log(counts + 1) * 1.5
        growing &= fit > best
        if not growing.any():
            break
        chosen = np.where(growing[:, None], weights, chosen)
        best = np.where(growing, fit, best)
    shares[there] = chosen
    return shares


def identify_languages(docs: DataFrame, languages: list[str], likelihood: np.ndarray) -> DataFrame:
    """``doc_id``, ``lang_pred``, its share as ``score``, and ``languages``, the chosen set by share.

    Every row comes back. A text that is null or has no letter is ``und`` with score 0, as is every text
    if no language was learnt. Of languages with equal shares the first by name counts. Repeated rows get equal
    results. Only ``doc_id`` and ``text`` are read.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(likelihood)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, sets = [], [], []
            for start, data, offsets in text_blocks(batch.column(1)):
                shares = language_shares(data, offsets, shared.value)
                ascii_letters = np.diff(np.concatenate(([0], np.cumsum(((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A))))[offsets])
                for row in range(len(shares)):
                    known = languages and (ascii_letters[row] or any(
                        map(str.isalpha, data[offsets[row]:offsets[row + 1]].tobytes().decode())))
                    order = np.argsort(-shares[row], kind="stable") if known else []
                    names.append(languages[order[0]] if known else UNKNOWN)
                    scores.append(min(1.0, float(shares[row][order[0]])) if known else 0.0)
                    sets.append([languages[i] for i in order if shares[row][i] > 0])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(sets, pa.list_(pa.string()))], ["doc_id", "lang_pred", "score", "languages"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        identify, "doc_id long, lang_pred string, score double, languages array<string>")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The languages of every document, learnt from the labelled ones that aren't held out."""
    docs = read_table(spark, base, "documents")
    found = identify_languages(docs, *count_grams(docs.filter(~held_out()).select("doc_id", "text", "lang")))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")
