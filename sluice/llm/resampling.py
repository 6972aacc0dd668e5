"""Draw documents that look like a target corpus, by importance resampling on hashed word runs.

Every run of a few words falls into one of many buckets by the CRC of its text. How often the corpus and
the target use each bucket gives the bucket's gain, and a document's weight is the mean gain of its runs.
Random noise that depends on the document's id alone turns the highest scores into a weighted draw.

The distinct words of a piece of text form an Aho-Corasick dictionary, each between two delimiters and with
its CRC and length as payload. Scanning the text emits the payloads in order, and the payloads of
adjacent words combine into that of their run, so no run is ever spelled out.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.text_arrays import lowered_bytes, text_blocks
from sluice.operators.ordering import with_position
from sluice.session import materialise, ship_package
from sluice.sources.tables import read_table

BUCKETS = 10_000
LEAST_WORDS = 20
PIECE_BYTES = 1 << 21  # a dictionary holds the words of about so much text
LONGEST_KEY = 64  # longer words stay out of the dictionary, which has a node for each byte
SPACE = b" "


@cache
def _zero_steps(power: int) -> np.ndarray:
    """What ``2**power`` zero bytes do to a CRC: the share of each of its four bytes, by value."""
    if power == 0:
        step = np.zeros((4, 256), np.uint32)
        step[0] = [zlib.crc32(bytes([value ^ 0xFF])) ^ 0xFF000000 for value in range(256)]
        for k in (1, 2, 3):
            step[k] = np.arange(256, dtype=np.uint32) << np.uint32(8 * (k - 1))
        return step
    half = _zero_steps(power - 1)
    return _advance(half, _advance(half, np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, np.uint32)[:, None]))


def _advance(step: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return np.bitwise_xor.reduce([step[k][crc >> np.uint32(8 * k) & np.uint32(255)] for k in range(4)])


def joined_crc(first: np.ndarray, second: np.ndarray, second_length: np.ndarray) -> np.ndarray:
    """The CRCs of joined texts, from the CRCs of both parts and the second part's length in bytes."""
    moved = first.copy()
    for power in range(int(second_length.max(initial=0)).bit_length()):
        chosen = (second_length >> power & 1).astype(bool)
        moved[chosen] = _advance(_zero_steps(power), moved[chosen])
    return moved ^ second


def _scanned(piece: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where every word of a piece ends, its CRC and its length. The piece begins and ends with a space."""
    words = sorted(word for word in set(piece.split()) if len(word) <= LONGEST_KEY)
    found = np.zeros((0, 2), np.int64)
    if words:
        dictionary = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, word in enumerate(words):
            dictionary.add_word(f" {word.decode('latin-1')} ", number)  # one character for each byte
        dictionary.make_automaton()
        found = np.fromiter(dictionary.iter(piece.decode("latin-1")), np.dtype((np.int64, 2)))
    crcs = np.array([zlib.crc32(word) for word in words], np.uint32)[found[:, 1]]
    lengths = np.array([len(word) for word in words], np.int64)[found[:, 1]]
    spaces = np.flatnonzero(np.frombuffer(piece, np.uint8) == SPACE[0])
    long = np.flatnonzero(np.diff(spaces) > LONGEST_KEY + 1)
    if not len(long):
        return found[:, 0], crcs, lengths
    ends = np.concatenate((found[:, 0], spaces[long + 1]))
    crcs = np.append(crcs, [zlib.crc32(piece[spaces[i] + 1:spaces[i + 1]]) for i in long]).astype(np.uint32)
    lengths = np.append(lengths, np.diff(spaces)[long] - 1)
    order = np.argsort(ends)
    return ends[order], crcs[order], lengths[order]


def word_payloads(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, CRC and length of every lower-cased word of a block of texts, in order."""
    clean = data.tobytes().translate(bytes(int(byte) or SPACE[0] for byte in lowered_bytes()))
    text = SPACE + SPACE.join(clean[a:b] for a, b in pairwise(offsets.tolist())) + SPACE
    row_ends = offsets[1:] + np.arange(1, len(offsets))  # the space after each row
    at, parts = 0, []
    while at < len(text) - 1:
        end = text.find(SPACE, min(at + PIECE_BYTES, len(text) - 1))
        ends, crcs, lengths = _scanned(text[at:end + 1])
        parts.append((np.searchsorted(row_ends, ends + at), crcs, lengths))
        at = end
    return tuple(np.concatenate(column) for column in zip(*parts))


def run_buckets(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """By block of texts: its first row, number of rows, words per row, and the row and bucket of every run of words."""
    for start, data, offsets in text_blocks(texts):
        n = len(offsets) - 1
        rows, crcs, lengths = word_payloads(data, offsets)
        run_rows, run_crcs = [rows], [crcs]
        for size in range(2, longest + 1):
            before = run_crcs[-1][:len(rows) - size + 1]
            whole = rows[size - 1:] == rows[:len(rows) - size + 1]
            spaced = joined_crc(before, np.uint32(zlib.crc32(SPACE)), np.ones(len(before), np.int64))
            run_crcs.append(joined_crc(spaced, crcs[size - 1:], lengths[size - 1:]))
            run_rows.append(np.where(whole, rows[:len(whole)], n))  # n: runs that reach into the next text
        all_rows, all_crcs = np.concatenate(run_rows), np.concatenate(run_crcs)
        inside = all_rows < n
        yield (start, n, np.bincount(rows, minlength=n), all_rows[inside],
               (all_crcs[inside] % np.uint32(buckets)).astype(np.int64))


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of up to ``longest`` words of all texts (column ``text``) fall into each bucket."""
    ship_package(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for *_, found in run_buckets(batch.column(0), longest, buckets):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    total = np.zeros(buckets, np.int64)
    for bucket, n in (texts.select("text").mapInArrow(count, "bucket long, n long")
                      .groupBy("bucket").agg(F.sum("n")).collect()):  # one row for each bucket at most
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier each bucket is in the target, each count raised by one."""
    every, wanted, size = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (every + size) / ((s + 1) * (wanted + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` (runs) and ``weight``, their mean gain, of every document."""
    ship_package(docs.sparkSession)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, n, words, rows, found in run_buckets(batch.column(1), longest, len(gains)):
                runs = np.bincount(rows, minlength=n)
                total = np.bincount(rows, gains[found], n).astype(np.int64)  # whole numbers, so exact in doubles
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(start, n), "n_words": words, "n_features": runs,
                    "weight": total // np.maximum(runs, 1)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, from a hash of seed and id."""
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / float(1 << 32))))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, seed: int = 2024,
             least_words: int = LEAST_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """Score every document (``doc_id``, ``text``) by its likeness to the ``target`` texts and draw some.

    Of the documents with ``least_words`` or more, ``percent`` of a hundred are drawn, rounded down. Returns one
    row for each row of ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, which counts the drawn ones
    from 1 by falling score, then id, and is null for the others. Null and empty texts have no features and
    weight 0. Repeated rows count each time and get ranks of their own. A null id is hashed like an
    empty one. An empty target or an empty table of documents is no error. Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scored = materialise(weigh_documents(docs, gains, longest).withColumns({
        "score": F.col("weight") + noise(F.col("doc_id"), seed), "_fit": F.col("n_words") >= least_words}))
    drawn = scored.filter("_fit").count() * percent // 100
    placed = with_position(scored, [F.desc("_fit"), F.desc("score"), F.asc("doc_id")], "_place")
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("_fit") & (F.col("_place") <= drawn), F.col("_place")).alias("rank"))


def resampled_documents(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The drawn documents themselves, with all their columns."""
    drawn = resample(docs, target, **options).filter("rank is not null").select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi").select(*docs.columns)


def resampled_to_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """Scores and ranks of all documents for a draw that resembles the benchmark texts."""
    return resample(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
