"""Score text quality with a factorisation machine over words, text statistics and metadata.

A document is a sparse vector: its hashed words, each statistic's step on a fixed scale, and any
metadata columns given. The model adds to a linear score the interactions of all pairs of features,
each the product of two short factor vectors. The sum over pairs is half the difference between the
square of a sum and a sum of squares, so scoring takes time linear in the number of features.

The model is fitted on a bounded sample of labelled documents; scoring runs where the documents are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.text_arrays import text_blocks, word_hashes
from sluice.session import ship_package
from sluice.sources.tables import read_table

WORD_BITS = 14
STEPS = 12
N_STATS = 10
THRESHOLD = 0.7
TRAINING_ROWS = 12_000  # at most so many labelled documents are used for fitting
_STATS_AT = 1 << WORD_BITS
_META_AT = _STATS_AT + N_STATS * STEPS
META_BUCKETS = 256
N_FEATURES = _META_AT + META_BUCKETS


def _text_stats(data: np.ndarray, offsets: np.ndarray, words_per_row: np.ndarray,
                distinct_per_row: np.ndarray) -> np.ndarray:
    """Per row, statistics between 0 and 1."""
    size = np.maximum(np.diff(offsets), 1)

    def share(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(mask)))[offsets]) / size

    upper, lower = (data >= 0x41) & (data <= 0x5A), (data >= 0x61) & (data <= 0x7A)
    digit, space, wide = (data >= 0x30) & (data <= 0x39), (data == 0x20) | (data == 0x0A), data >= 0x80
    sign = (data > 0x20) & ~(upper | lower | digit | wide)
    doubled = np.zeros(len(data), bool)
    doubled[1:] = sign[1:] & (data[1:] == data[:-1])
    stops = (data == 0x2E) | (data == 0x3F) | (data == 0x21)
    words = np.maximum(words_per_row, 1)
    return np.column_stack((
        np.log1p(words_per_row) / 12, distinct_per_row / words, size / words / 24,
        np.sqrt(share(upper)), np.sqrt(share(digit)), np.sqrt(share(sign)), np.sqrt(share(doubled)),
        np.sqrt(share(stops)), np.sqrt(share(data == 0x0A)), share(space)))


def features(texts: pa.Array, metadata: list[pa.Array] = ()) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """By block of rows: the first row's index, each row's first entry, feature numbers and values."""
    for start, data, offsets in text_blocks(texts):
        n = len(offsets) - 1
        hashes, rows = word_hashes(data, offsets)
        keys = np.unique(rows << WORD_BITS | (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64))
        word_rows, words = keys >> WORD_BITS, keys & (_STATS_AT - 1)
        distinct = np.bincount(word_rows, minlength=n)
        stats = _text_stats(data, offsets, np.bincount(rows, minlength=n), distinct)
        steps = (np.clip(stats, 0, 0.999) * STEPS).astype(np.int64) + np.arange(N_STATS) * STEPS + _STATS_AT
        parts = [(word_rows, words, 1 / np.sqrt(np.maximum(distinct, 1))[word_rows]),
                 (np.repeat(np.arange(n), N_STATS), steps.ravel(), np.full(n * N_STATS, N_STATS ** -0.5))]
        for k, column in enumerate(metadata):
            named, own = word_hashes_of_values(column.slice(start, n), k)
            parts.append((own, named, np.full(len(own), 0.5)))
        rows, numbers, values = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(rows, kind="stable")
        yield start, np.searchsorted(rows[order], np.arange(n)), numbers[order], values[order].astype(np.float32)


def word_hashes_of_values(column: pa.Array, place: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of a metadata column's values, and the rows that have one; null has none."""
    values = column.cast(pa.string()).to_pylist()
    rows = np.array([i for i, v in enumerate(values) if v], np.int64)
    named = pa.array([f"{place}x{v.encode().hex()}" for v in values if v], pa.string())
    numbers = [np.zeros(0, np.int64)]
    for _, data, offsets in text_blocks(named):
        numbers.append((word_hashes(data, offsets)[0] % np.uint64(META_BUCKETS)).astype(np.int64) + _META_AT)
    return np.concatenate(numbers), rows


@dataclass
class FactorisationMachine:
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def margins(self, first: np.ndarray, numbers: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Raw score of each row: bias, linear part and all pairs, by the sum-of-squares identity."""
        weighted = self.factors[numbers] * values[:, None]
        sums = np.add.reduceat(weighted, first, axis=0)
        squares = np.add.reduceat((weighted ** 2).sum(axis=1), first)
        return self.bias + np.add.reduceat(self.linear[numbers] * values, first) + ((sums ** 2).sum(axis=1) - squares) / 2


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rank: int = 6, epochs: int = 12,
        rate: float = 0.05, decay: float = 1e-4, least_steps: int = 1000, seed: int = 3) -> FactorisationMachine:
    """Fit to sparse rows (feature numbers, values) by gradient steps scaled per feature."""
    batch = min(128, max(16, len(rows) // 32))
    epochs = max(epochs, -(-least_steps * batch // max(len(rows), 1))) if rows else 0
    rng = np.random.default_rng(seed)
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.02, 0.98)
    model = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(N_FEATURES, np.float32),
                                 rng.normal(0, 0.05, (N_FEATURES, rank)).astype(np.float32))
    seen_linear, seen_factors = np.full(N_FEATURES, 1e-3), np.full((N_FEATURES, rank), 1e-3)
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            sizes = np.array([len(rows[i][0]) for i in chosen])
            numbers, values = (np.concatenate([rows[i][k] for i in chosen]) for k in (0, 1))
            first = np.cumsum(sizes) - sizes
            error = 1 / (1 + np.exp(-model.margins(first, numbers, values))) - labels[chosen]
            slope = np.repeat(error, sizes) * values
            weighted = model.factors[numbers] * values[:, None]
            sums = np.repeat(np.add.reduceat(weighted, first, axis=0), sizes, axis=0)
            touched, own = np.unique(numbers, return_inverse=True)
            linear = np.bincount(own, slope, len(touched)) / len(chosen) + decay * model.linear[touched]
            factors = np.column_stack([np.bincount(own, slope * (sums - weighted)[:, k], len(touched))
                                       for k in range(rank)]) / len(chosen) + decay * model.factors[touched]
            seen_linear[touched] += linear ** 2
            seen_factors[touched] += factors ** 2
            model.linear[touched] -= rate * linear / np.sqrt(seen_linear[touched])
            model.factors[touched] -= rate * factors / np.sqrt(seen_factors[touched])
            model.bias -= rate * float(error.mean())
    return model


def train_quality(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = (),
                  training_rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit to documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Of more than ``training_rows`` labelled ids those of the least hash are used. Contradicting labels
    of one id are left out. Only hashed features of the sample reach the driver, never texts.
    """
    ship_package(docs.sparkSession)
    sample = (labels.filter("quality in (0, 1) and doc_id is not null").groupBy("doc_id")
              .agg(F.min("quality").alias("_label"), F.max("quality").alias("_other")).filter("_label = _other")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows).select("doc_id", "_label"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(i) for i in range(2, batch.num_columns)]
            for start, first, numbers, values in features(batch.column(1), columns):
                bounds = np.append(first, len(numbers)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_label": batch.column(0).slice(start, len(first)),
                    "numbers": pa.ListArray.from_arrays(bounds, numbers.astype(np.int32)),
                    "values": pa.ListArray.from_arrays(bounds, values)})

    found = (docs.join(F.broadcast(sample), "doc_id").select(F.col("_label").cast("int"), "text", *metadata)
             .mapInArrow(extract, "doc_label int, numbers array<int>, values array<float>").toArrow())
    rows = list(zip(*(np.split(found[c].combine_chunks().flatten().to_numpy(),
                               found[c].combine_chunks().offsets.to_numpy()[1:-1])
                      for c in ("numbers", "values")))) if len(found) else []
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0].tobytes(), rows[i][1].tobytes()))
    return fit([rows[i] for i in order], found["doc_label"].to_numpy()[order].astype(float))


def score_quality(docs: DataFrame, model: FactorisationMachine, metadata: tuple[str, ...] = ()) -> DataFrame:
    """Add ``score``, the probability of good quality, to all documents.

    Every row comes back. Null and empty texts are scored by their statistics alone. A column named
    ``score`` is replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size
    text_at, meta_at = docs.columns.index("text"), [docs.columns.index(c) for c in metadata]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros(len(batch))
            for start, first, numbers, values in features(batch.column(text_at), [batch.column(i) for i in meta_at]):
                out[start:start + len(first)] = 1 / (1 + np.exp(-shared.value.margins(first, numbers, values)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out)], [*batch.schema.names, "score"])

    fields = ", ".join(f"`{name.replace('`', '``')}` {kind}" for name, kind in docs.dtypes)
    return docs.mapInArrow(score, f"{fields}, score double")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept for testing: a quarter of all, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def without_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score ``threshold`` or more, with their columns."""
    scored = score_quality(docs, train_quality(docs, labels.filter(~held_out())))
    return scored.filter(F.col("score") >= threshold).select(*docs.columns)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality score of every document, learnt from the labelled ones that aren't held out."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    model = train_quality(docs, read_table(spark, base, "labels").filter(~held_out()))
    slim = score_quality(docs, model)
    return slim.select("doc_id", held_out().alias("held_out"), "score",
                       (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
