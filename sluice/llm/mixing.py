"""Mix the sources of a corpus to target weights, cut at each source's exact word budget.

Documents get a hash-random key. Each source's key range is divided into equal buckets, the words
of a bucket are summed, and prefix sums over the buckets give every bucket its start. A document's
place in its source is then known from its own bucket alone, so one source may hold most of the
corpus. A source whose budget exceeds its size is repeated in full epochs first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.session import materialise
from sluice.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3) -> DataFrame:
    """Add ``target`` to a table of one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, take the ``weights`` in turn and share the total size.
    No target exceeds ``max_epochs`` times its source's size; what that frees goes to the others by
    weight. In ascending order of the level at which a source is full, the shared level is the first
    one that its own source can still take.
    """
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    turn = (F.row_number().over(in_order) - 1) % len(weights) + 1
    full = F.col("source_size") * F.lit(float(max_epochs))
    by_level = Window.orderBy("_full_at", F.asc_nulls_last("source"))
    before = F.coalesce(F.sum(full).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("_weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    fits = F.when(F.col("_full_at") >= F.col("_level"), F.struct("_full_at", "_level"))
    return (sources.withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn))
            .withColumn("_full_at", full / F.col("_weight"))
            .withColumn("_level", (F.sum("source_size").over(everything) - before) / left)
            .withColumn("_shared", F.min(fits).over(everything)["_level"])
            .withColumn("target", F.least(full, F.coalesce(F.col("_shared") * F.col("_weight"), full)))
            .drop("_weight", "_full_at", "_level", "_shared"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3,
                seed: int = 17) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` to documents (``doc_id, text, source``).

    ``taken`` is the number of words that the mix takes from a document, repeats counted. All rows
    come back, also those of which nothing is taken. Null and empty texts have size 0. Null is a
    source of its own. Repeated rows count each time. Other columns pass through; columns named like
    the added ones are replaced.
    """
    added = ("size", "source_size", "target", "taken")
    sized = docs.drop(*added).withColumns({
        "size": word_count(F.col("text")),
        "_key": F.xxhash64(F.lit(seed), "doc_id", F.length("text")),
        "_source": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
    }).withColumn("_bucket", F.shiftrightunsigned("_key", 64 - BUCKET_BITS))
    sums = materialise(sized.groupBy("_source", "source", "_bucket").agg(F.sum("size").alias("_words")))
    totals = sums.groupBy("_source", "source").agg(F.sum("_words").alias("source_size"))
    targets = source_targets(totals, weights, max_epochs).drop("source")
    earlier = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sums.select("_source", "_bucket", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_start"))
              .join(targets, "_source"))
    own = (Window.partitionBy("_source", "_bucket").orderBy("_key", "doc_id", "size")
           .rowsBetween(Window.unboundedPreceding, -1))
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    place = F.col("_start") + F.coalesce(F.sum("size").over(own), F.lit(0))
    rest = F.col("_budget") - F.col("_epochs") * F.col("source_size") - F.col("_place")
    return (sized.join(starts, ["_source", "_bucket"])
            .withColumns({"_place": place, "_budget": budget, "_epochs": epochs})
            .withColumn("taken", (F.col("_epochs") * F.col("size")
                                  + F.greatest(F.lit(0), F.least("size", rest))).cast("long"))
            .select(*[c for c in docs.columns if c not in added], *added))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word."""
    pieces = F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    return F.array_join(F.slice(pieces, 1, n.cast("int")), "")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, the one at a source's cut shortened.

    Returns the columns of ``docs``; ``n_chars``, if there, is that of the returned text. Documents
    without words are not in the mix.
    """
    mixed = mix_sources(docs, **options).filter("taken > 0")
    words = F.least("size", F.col("taken") - F.col("_copy") * F.col("size"))
    copies = F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)
    out = (mixed.withColumn("_copy", F.explode(copies))
           .withColumn("text", F.when(words < F.col("size"), first_words(F.col("text"), words))
                       .otherwise(F.col("text"))))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast("long"))
    return out.select(*docs.columns)


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = read_table(spark, base, "documents")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
