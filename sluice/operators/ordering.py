"""Ordered positions over a whole DataFrame without pulling it into one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row to a single partition. Here the
rows are range-partitioned and sorted by the order keys instead (a distributed sort); each sorted
partition numbers its own rows, a tiny per-partition count table gives every partition its
starting offset, and that table is broadcast back. The position of a row is its 1-based place
in the requested order; rows tied on every key get distinct, consecutive positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import materialise

_ROW_BITS = 33  # monotonically_increasing_id keeps the record number in the lower 33 bits


def with_position(df: DataFrame, order: list, name: str = "position", dtype: str = "long") -> DataFrame:
    # Numbers and counts must come from one run of the sort: a second one may cut the rows elsewhere.
    ids = materialise(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    ids = ids.withColumns({"_part": F.shiftright("_mid", _ROW_BITS),
                           "_local": F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))})
    sizes = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select("_part", F.coalesce(
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_start"))
    placed = ids.join(F.broadcast(starts), "_part")
    return (placed.withColumn(name, (F.col("_start") + F.col("_local") + 1).cast(dtype))
            .drop("_mid", "_part", "_local", "_start"))


def top_rows(df: DataFrame, order: list, k: int, name: str = "position", dtype: str = "int") -> DataFrame:
    """The first ``k`` rows in ``order`` with positions 1..k.

    ``orderBy().limit(k)`` plans as a per-partition top-k followed by a merge of k rows per
    partition, so only k rows ever meet in one task; numbering those k rows is then trivial.
    """
    first = df.orderBy(*order).limit(k)
    return first.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast(dtype))
