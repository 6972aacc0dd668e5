"""Find near-duplicate documents by consistent weighted sampling of their word shingles.

Every run of five words weighs its count in the document times a damped inverse document frequency.
Improved consistent weighted sampling draws from these weights so that two documents agree on a draw
with a probability equal to their weighted Jaccard similarity. Draws are joined in bands; documents
that share a band are candidates, and the exact weighted Jaccard similarity of whole texts decides.

Equal texts are one node. Within a band's bucket, nodes are first compared with a few pivots, which joins
large groups of copies. Each round deals a bucket's nodes over twice as many shares as the last and takes a
pivot from the largest component of each share. Texts of buckets that still hold several components are
then searched exactly: two similar texts must have one of their rarest shingles in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.components import connected_components
from sluice.llm.text_arrays import mix, shingle_hashes, text_blocks, word_hashes
from sluice.session import materialise, ship_package
from sluice.sources.tables import read_table

WIDTH = 5
THRESHOLD = 0.8
BANDS, DRAWS = 7, 2  # a pair at 0.8 shares a band with probability 1 - (1 - 0.8**2)**7 = 0.999
IDF_BITS = 17
PIVOT_ROUNDS = 3
LEAST_IDF = 0.75  # copies raise the frequency of their own shingles, which must not hide them
_ROW_SHIFT = np.uint64(48)
_TABLE = 1 << 16
_SLACK = 1e-5  # for rounded sums of weights


def document_frequencies(docs: DataFrame, width: int = WIDTH) -> tuple[np.ndarray, int]:
    """Over all documents: in how many each hash bucket of shingles occurs, and their number."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(1 << IDF_BITS, np.int64), 0
        for batch in batches:
            n += len(batch)
            for _, data, offsets in text_blocks(batch.column(0)):
                keys, _ = _counted_shingles(data, offsets, width)
                total += np.bincount(_idf_bucket(keys), minlength=len(total))
        yield pa.RecordBatch.from_pydict({"bucket": np.append(np.arange(len(total)), -1), "n": np.append(total, n)})

    rows = (docs.select("text").mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros((1 << IDF_BITS) + 1, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts[:-1], int(counts[-1])


def damped_idf(counts: np.ndarray, n_docs: int) -> np.ndarray:
    """Weight by bucket: 1 for rare shingles, down to ``LEAST_IDF`` for one in every document.

    Many rare shingles share a bucket. Their usual sum, the median, is taken off, which leaves the
    frequency of a bucket's one common shingle, if it has any.
    """
    frequency = np.clip(counts - np.median(counts), 0, n_docs)
    return (1 - (1 - LEAST_IDF) * np.log1p(frequency) / np.log1p(max(n_docs, 1))).astype(np.float32)


def _idf_bucket(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64((1 << IDF_BITS) - 1)).astype(np.int64)


def _counted_shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row as row << 48 | hash, ascending, and how often each occurs."""
    shingles, rows = shingle_hashes(*word_hashes(data, offsets), len(offsets) - 1, width)
    return np.unique(rows.astype(np.uint64) << _ROW_SHIFT | shingles >> np.uint64(16), return_counts=True)


@cache
def _random_table() -> tuple[np.ndarray, ...]:
    """Per shingle bucket and draw: the method's two gamma variables (r, ln c) and its uniform shift."""
    rng, shape = np.random.default_rng(8), (_TABLE, BANDS * DRAWS)
    r, c = rng.gamma(2, 1, shape), rng.gamma(2, 1, shape)
    return r.astype(np.float32), np.log(c).astype(np.float32), rng.random(shape, np.float32)


def _band_keys(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row that has shingles: its number, and its hashed draws by band."""
    rows, first = np.unique((keys >> _ROW_SHIFT).astype(np.int64), return_index=True)
    r, log_c, shift = (t[(keys & np.uint64(_TABLE - 1)).astype(np.int64)] for t in _random_table())
    step = np.floor(np.log(weights)[:, None] / r + shift)
    score = log_c - r * (step - shift) - r
    least = np.repeat(np.minimum.reduceat(score, first, axis=0), np.diff(np.append(first, len(keys))), axis=0)
    drawn = np.empty((len(rows), BANDS * DRAWS), np.uint64)
    hashes = keys << np.uint64(16)
    for k in range(BANDS * DRAWS):
        at = np.flatnonzero(score[:, k] == least[:, k])[::-1]
        drawn[np.searchsorted(first, at, "right") - 1, k] = mix(
            hashes[at] + step[at, k].astype(np.int64).astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    bands = np.zeros((len(rows), BANDS), np.uint64)
    for k in range(DRAWS):
        bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + drawn[:, k::DRAWS])
    return rows, mix(bands + np.arange(BANDS, dtype=np.uint64))


def band_table(docs: DataFrame, idf: np.ndarray, width: int = WIDTH) -> DataFrame:
    """``doc_id, node, bands`` of every document; no bands for a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast(idf)  # of fixed size

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = [None] * len(batch)
            for start, data, offsets in text_blocks(batch.column(2)):
                keys, counts = _counted_shingles(data, offsets, width)
                if len(keys):
                    rows, own = _band_keys(keys, counts.astype(np.float32) * shared.value[_idf_bucket(keys)])
                    for row, values in zip(rows.tolist(), own.view(np.int64)):
                        bands[start + row] = values
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(bands, pa.list_(pa.int64()))],
                                             ["doc_id", "node", "bands"])

    return docs.select("doc_id", "node", "text").mapInArrow(sample, "doc_id long, node long, bands array<long>")


def _similarities(left: pa.Array, right: pa.Array, idf: np.ndarray, width: int) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts."""
    def table(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, weights, rows = [], [], []
        for start, data, offsets in text_blocks(column):
            own, counts = _counted_shingles(data, offsets, width)
            rows.append((own >> _ROW_SHIFT).astype(np.int64) + start)
            keys.append(own & np.uint64((1 << 48) - 1))
            weights.append(counts * idf[_idf_bucket(own)])
        return np.concatenate(rows), np.concatenate(keys), np.concatenate(weights)

    (rows, keys, weights), other = table(left), table(right)
    total = np.bincount(rows, weights, len(left)) + np.bincount(other[0], other[2], len(left))
    rows, keys, weights = (np.concatenate(x) for x in zip((rows, keys, weights), other))
    order = np.lexsort((keys, rows))
    rows, keys, weights = rows[order], keys[order], weights[order]
    same = np.flatnonzero((keys[1:] == keys[:-1]) & (rows[1:] == rows[:-1]))
    common = np.bincount(rows[same], np.minimum(weights[same], weights[same + 1]), len(left))
    return common / np.maximum(total - common, 1e-9)


def verified(pairs: DataFrame, texts: DataFrame, idf: np.ndarray, threshold: float, width: int) -> DataFrame:
    """The ``pairs`` (``a, b``) whose whole texts are similar enough."""
    shared = pairs.sparkSession.sparkContext.broadcast(idf)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                alike = _similarities(part.column(2), part.column(3), shared.value, width) >= threshold
                yield part.select([0, 1]).filter(pa.array(alike))

    return (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long"))


def rare_shingles(texts: DataFrame, counts: np.ndarray, idf: np.ndarray, threshold: float, width: int) -> DataFrame:
    """The rarest shingles of each text (``node, component, text``), one of which every similar text has too.

    All texts order their shingles alike, rare ones first. ``rest`` is the weight of a shingle and those
    behind it, ``total`` that of the text. What two texts share starts at their first common shingle, so
    it weighs no more than either ``rest`` there, and a similar text shares ``threshold`` of ``total``.
    ``before`` and ``second`` are the two shingles ahead of each.
    """
    shared = texts.sparkSession.sparkContext.broadcast((counts, idf))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency, weight_of = shared.value
        for batch in batches:
            for start, data, offsets in text_blocks(batch.column(2)):
                keys, n = _counted_shingles(data, offsets, width)
                if not len(keys):
                    continue
                rows, bucket = (keys >> _ROW_SHIFT).astype(np.int64), _idf_bucket(keys)
                order = np.lexsort((keys, frequency[bucket], rows))  # rows stay in place
                weights = (n * weight_of[bucket].astype(np.float64))[order]
                total = np.bincount(rows, weights, len(offsets) - 1)
                before = np.cumsum(weights) - weights
                rest = total[rows] - (before - (np.cumsum(total) - total)[rows])
                kept = np.flatnonzero(rest >= total[rows] * threshold * (1 - _SLACK))
                own, of = pa.array(rows[kept] + start), rows[kept]
                shingles = (keys[order][kept] & np.uint64((1 << 48) - 1)).view(np.int64)
                ahead = [pa.array(np.roll(shingles, k), mask=np.roll(of, k) != of) for k in (1, 2)]
                for k in (1, 2):  # the first rows have none of the last row's, should it be the same text
                    ahead[k - 1] = pa.concat_arrays([pa.nulls(min(k, len(of)), pa.int64()), ahead[k - 1][k:]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shingles), batch.column(0).take(own), batch.column(1).take(own), pa.array(rest[kept]),
                     pa.array(total[of]), *ahead], ["shingle", "node", "component", "rest", "total", "before", "second"])

    return texts.select("node", "component", "text").mapInArrow(
        choose, "shingle long, node long, component long, rest double, total double, before long, second long")


def pairs_between_components(rare: DataFrame, threshold: float) -> DataFrame:
    """Pairs (``a, b``) of different components among which are all that are similar enough.

    At each shingle, the nodes of its largest component are not compared with each other. Two texts that
    also share one of the shingles just ahead have met there already.
    """
    rare = materialise(rare)
    sizes = rare.groupBy("shingle", "component").agg(F.count("*").alias("n"))
    mixed = materialise(sizes.groupBy("shingle").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("components"))
        .filter("components > 1").select("shingle", "main"))
    met = materialise(rare.join(mixed, "shingle"))
    x, y = met.filter("component <> main").alias("x"), met.alias("y")
    least_common = (F.col("x.total") + F.col("y.total")) * (threshold / (1 + threshold) * (1 - _SLACK))
    met_before = F.expr("coalesce(x.before = y.before or x.before = y.second or x.second = y.before"
                        " or x.second = y.second, false)")
    once = (F.col("y.component") == F.col("y.main")) | (F.col("x.node") < F.col("y.node"))
    return x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
                  & (F.least("x.rest", "y.rest") >= least_common) & once & ~met_before).select(
        F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD, width: int = WIDTH) -> DataFrame:
    """One row per document: ``doc_id``, ``node``, ``class_id`` and ``class_size``.

    ``node`` is a hash of the text; ``class_id`` is the least ``doc_id`` of the documents that equal
    texts and links of similarity ``threshold`` or more connect, ``class_size`` their number. A text
    of fewer than ``width`` words is one shingle. Documents whose text is null or has no words are
    alone: their class has their own id. Repeated rows are copies. Other columns are not read.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("node"), "text")
    counts, n_docs = document_frequencies(docs, width)
    idf = damped_idf(counts, n_docs)
    sampled = materialise(band_table(docs, idf, width))
    nodes = sampled.filter("bands is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    buckets = nodes.select("node", "doc_id", F.explode("bands").alias("bucket"))
    crowded = buckets.groupBy("bucket").count().filter("count > 1").select("bucket")
    members = materialise(buckets.join(crowded, "bucket"))
    texts = materialise(docs.join(members.select("doc_id", "node").distinct(), ["doc_id", "node"])
                        .dropDuplicates(["node"]).select("node", "text"))
    labels = materialise(members.select("node", F.col("node").alias("component")).distinct())
    tried = None
    for round_no in range(PIVOT_ROUNDS + 1):
        placed = members.join(labels, "node")
        several = placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x <> y")
        placed = placed.join(several.select("bucket"), "bucket")
        if round_no < PIVOT_ROUNDS:
            share = F.pmod(F.xxhash64("node", F.lit(-1 - round_no)), F.lit(1 << round_no)).alias("share")
            groups = placed.groupBy("bucket", share, "component").agg(
                F.count("*").alias("n"), F.max_by("node", F.xxhash64("node", F.lit(round_no))).alias("pivot"))
            pivots = groups.groupBy("bucket", "share").agg(F.max(F.struct("n", "component", "pivot")).alias("main"))
            pairs = (placed.join(pivots, "bucket").filter("component <> main.component")
                     .select(F.least("node", "main.pivot").alias("a"), F.greatest("node", "main.pivot").alias("b")).distinct())
        else:
            unsettled = texts.join(placed.select("node", "component").distinct(), "node")
            pairs = pairs_between_components(rare_shingles(unsettled, counts, idf, threshold, width), threshold)
        pairs = materialise(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"))
        found = verified(pairs, texts, idf, threshold, width)
        of = lambda end: labels.select(F.col("node").alias(end), F.col("component").alias(f"{end}_component"))
        links = materialise(found.join(of("a"), "a").join(of("b"), "b").select(
            F.col("a_component").alias("a"), F.col("b_component").alias("b")).distinct())
        merged = connected_components(links).select(F.col("node").alias("component"), F.col("component").alias("_merged"))
        labels = materialise(labels.join(merged, "component", "left").select(
            "node", F.coalesce("_merged", "component").alias("component")))
        tried = pairs if tried is None else tried.union(pairs)
    classed = (sampled.join(labels, "node", "left")
               .select("doc_id", "node", "bands", F.coalesce("component", "node").alias("component")))
    sizes = classed.filter("bands is not null").groupBy("component").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    alone = classed.filter("bands is null").select(
        "doc_id", "node", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("class_size"))
    return (classed.filter("bands is not null").join(sizes, "component")
            .select("doc_id", "node", "class_id", "class_size").union(alone))


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one document of each class, that of the least ``doc_id``, with all its columns."""
    kept = (near_duplicate_classes(docs, **options).filter("doc_id <=> class_id")
            .select("node", F.col("doc_id").alias("_kept"), (F.col("class_size") > 1).alias("_copies")).distinct())
    rows = docs.withColumn("node_", F.xxhash64("text"))
    joined = rows.join(kept, (F.col("node_") == F.col("node")) & F.col("doc_id").eqNullSafe(F.col("_kept")))
    first = F.row_number().over(Window.partitionBy("node_", "doc_id").orderBy("node_"))
    return joined.withColumn("_nth", first).filter("_nth = 1 or not _copies").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, base, "documents")).drop("node")
