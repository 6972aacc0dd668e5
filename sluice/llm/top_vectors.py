"""Exact top-k vectors by inner product, in three phases with a uniform threshold.

The components of a vector are split into slices, and a score is the sum of one partial score per slice.
First every partition takes the rows that lead a slice's list of partial scores and resolves their
whole scores; the k-th best of them over all partitions is a safe cutoff, since k rows reach it. Then
only rows whose partial score reaches the cutoff divided by the number of slices, in some slice, can
reach the cutoff in sum. Their scores are resolved exactly, and the best k are kept.

Queries are taken in blocks of fixed size, each sent to all rows, so no vector table is ever broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.session import materialise, ship_package
from sluice.sources.tables import read_table

SCALE = 1024
SLICES = 4
QUERY_BLOCK = 2048
_ROWS = 1024


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite, F.lit(False)) & (F.size(vector) > 0)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Whole-number components as doubles, which hold their products exactly up to 2**53.

    Shorter vectors end in zeros; components beyond the queries' meet nothing.
    """
    sizes = np.diff(column.offsets.to_numpy())
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
    out = np.zeros((len(column), width))
    row, place = np.repeat(np.arange(len(column)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row[place < width], place[place < width]] = values[place < width]
    return out


def _best(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` best entries: high scores first, then small ids."""
    order = np.lexsort((ids, -scores, queries))
    ranked = queries[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]


def _search_block(vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    context = vectors.sparkSession.sparkContext
    shared = context.broadcast((query_ids, queries))
    slices = np.array_split(np.arange(queries.shape[1]), min(SLICES, queries.shape[1]))
    schema = "query_id long, vec_id long, score long"

    def scan(cutoffs) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own_ids, wanted = shared.value
            floor = cutoffs.value[None, :] if cutoffs else None
            held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
            for batch in batches:
                for at in range(0, len(batch), _ROWS):
                    part = batch.slice(at, _ROWS)
                    ids, rows = part.column(0).to_numpy(), _matrix(part.column(1), wanted.shape[1])
                    lists = [rows[:, s] @ wanted[:, s].T for s in slices]
                    if cutoffs:
                        enough = reduce(np.logical_or, (scores >= floor / len(slices) for scores in lists))
                    else:
                        enough = np.zeros(lists[0].shape, bool)
                        for scores in lists:
                            lead = np.argpartition(-scores, min(k, len(ids) - 1), axis=0)[:k + 1]
                            np.put_along_axis(enough, lead, True, axis=0)
                    row, query = np.nonzero(enough & (ids[:, None] != own_ids[None, :]))
                    score = reduce(np.add, (scores[row, query] for scores in lists))
                    if cutoffs:
                        row, query, score = (x[score >= floor[0, query]] for x in (row, query, score))
                    held = [np.concatenate(x) for x in zip(held, (query, ids[row], score))]
                    best = _best(*held, k)
                    held = [x[best] for x in held]
            yield pa.RecordBatch.from_arrays([pa.array(own_ids[held[0]]), pa.array(held[1]),
                                              pa.array(held[2].astype(np.int64))], ["query_id", "vec_id", "score"])

        return vectors.mapInArrow(run, schema)

    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    reached = (scan(None).withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") == k)
               .select("query_id", "score").toArrow())
    cutoffs = np.full(len(query_ids), -np.inf)
    cutoffs[np.searchsorted(query_ids, reached["query_id"].to_numpy())] = reached["score"].to_numpy()
    return scan(context.broadcast(cutoffs)).withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= k)


def top_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Each query's ``k`` best rows: ``query_id, rank, vec_id, score``; fewer if there are fewer.

    Both tables have ``vec_id`` and ``embedding``; a component counts as the whole number below 1024
    times it. Rows with the query's own id don't count; ties go to the smaller id. Vectors that are
    null, empty or hold a null or non-finite component take no part, nor do rows without an id. Of
    queries that share an id one is taken. No queries give no rows.
    """
    ship_package(vectors.sparkSession)
    tidy = lambda df: df.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    vectors = tidy(vectors)
    queries = materialise(tidy(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    blocks = -(-queries.count() // QUERY_BLOCK)
    found = []
    for number in range(blocks):
        block = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).orderBy("vec_id").toArrow()
        if len(block):
            column = block["embedding"].combine_chunks()
            width = int(np.diff(column.offsets.to_numpy()).max())
            found.append(_search_block(vectors, block["vec_id"].to_numpy(), _matrix(column, width), k))
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return reduce(DataFrame.union, found).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 10 best matches of every hundredth embedding among all others."""
    vectors = read_table(spark, base, "embeddings").select("vec_id", "embedding")
    return top_vectors(vectors, vectors.filter("vec_id % 100 = 0"))
