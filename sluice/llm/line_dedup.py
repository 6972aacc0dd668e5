"""Remove lines that repeat an earlier line of the corpus, up to one changed, added or missing word.

Equal lines are reduced to their first place. For the rest, a deletion neighbourhood finds lines one
word apart: each line gives a hashed key for every way to leave out one word. Two lines of equal length
that share the key of the same place differ in that word only; a line equal to another's key has one
word less. Per key only the earliest line matters, so no pairs within a key are made, and the words
of both lines decide in the end.

A pair one word apart agrees in its first or its second half. Only lines that share a half with
another line emit their keys, which loses no pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import materialise
from sluice.sources.tables import read_table

LEAST_WORDS = 8  # shorter lines must be equal: one word is too much of them
SAME, SHORTER, WHOLE = 1, 2, 3  # roles of a line at a key
PLACE = ["doc_id", "version", "line_no"]  # documents by id, then text; rows equal in both are one document


def _words(line: Column) -> Column:
    return F.split(F.trim(line), r"\s+")


def _half_keys(words: Column) -> dict[str, Column]:
    """Keys of both halves, as cut for partners of the same length or longer, and for shorter ones."""
    n, keys = F.size(words), {}
    for name, length in (("same", n), ("less", n - 1)):
        half = F.floor(length / 2).cast("int")
        keys[f"_{name}_first"] = F.xxhash64(F.lit(0), F.slice(words, F.lit(1), half))
        keys[f"_{name}_last"] = F.xxhash64(F.lit(1), F.slice(words, n - (length - half) + 1, length - half))
    return {k: F.when(n >= LEAST_WORDS, v) for k, v in keys.items()}


def first_lines(docs: DataFrame) -> DataFrame:
    """Every distinct line that isn't blank: its hash, first place and the keys of its halves."""
    lines = (docs.select("doc_id", F.xxhash64("text").alias("version"),
                         F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
             .filter(F.trim("line") != "").withColumn("_words", _words(F.col("line")))
             .select(F.struct(*PLACE).alias("place"), F.xxhash64("line").alias("line_id"), *(
                 v.alias(k) for k, v in _half_keys(F.col("_words")).items())))
    halves = [c for c in lines.columns if c.startswith("_")]
    return (lines.groupBy("line_id").agg(F.min("place").alias("place"), *(F.min(c).alias(c) for c in halves))
            .select("line_id", "place.*", F.array_compact(F.array_distinct(F.array(*halves))).alias("halves")))


def _total(hashes: Column) -> Column:
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: total.bitwiseXOR(h))


def _running_totals(hashes: Column) -> Column:
    """The exclusive or of all hashes up to each place, in steps that double how far a place looks back."""
    back = F.transform(F.sequence(F.lit(0), F.floor(F.log2(F.size(hashes))).cast("int")), lambda k: F.pow(F.lit(2), k).cast("int"))
    return F.aggregate(back, hashes, lambda totals, far: F.transform(
        totals, lambda total, i: total.bitwiseXOR(F.coalesce(F.get(totals, i - far), F.lit(0).cast("long")))))


def deletion_keys(lines: DataFrame) -> DataFrame:
    """The neighbourhood of each line (``line_id, place, words``): one row per key.

    ``role`` is ``WHOLE`` for a line's own key, ``SHORTER`` for a key with a word left out, to be met by
    whole lines, and ``SAME`` for one that lines with another word in that place share. A key is the
    exclusive or of hashes of words with their places. Words behind the one left out move up by one
    place, so running totals of what that changes give all keys of a line at once.
    """
    hashed = lines.select("line_id", "place", F.transform("words", lambda word, i: F.xxhash64(i, word)).alias("here"),
                          F.transform("words", lambda word, i: F.xxhash64(i - 1, word)).alias("moved"))
    change = F.zip_with("here", "moved", lambda here, moved: here.bitwiseXOR(moved))
    # Totals of a line come before the explosion, which would compute them again for each word.
    totals = hashed.select("line_id", "place", F.size("here").alias("n"), _total(F.col("here")).alias("whole"),
                           _total(F.col("moved")).alias("all_moved"),
                           F.arrays_zip("here", _running_totals(change).alias("changed")).alias("words"))
    word = totals.select("line_id", "place", "n", "whole", "all_moved", F.posexplode("words").alias("i", "word"))
    keyed = word.select("line_id", "place", "n", "i", "whole", F.col("all_moved").bitwiseXOR(F.col("word")["here"])
                        .bitwiseXOR(F.col("word")["changed"]).alias("rest"))
    row = lambda role, key: F.struct(F.lit(role).alias("role"), key.alias("key"))
    rows = F.array(row(SAME, F.xxhash64("n", "i", "rest")), row(SHORTER, F.xxhash64(F.col("n") - 1, "rest")),
                   F.when(F.col("i") == 0, row(WHOLE, F.xxhash64("n", "whole"))))
    return keyed.select("line_id", "place", F.inline(F.array_compact(rows)))


def one_word_apart(a: Column, b: Column) -> Column:
    """Whether an edit of one word turns the list of words ``a`` into ``b``."""
    n, m = F.size(a), F.size(b)
    differs = F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y))
    at = F.array_position(differs, True).cast("int")
    rest = lambda words, start: F.slice(words, start, F.size(words))
    return F.when(at == 0, True).otherwise(
        F.when(n == m, rest(a, at + 1) == rest(b, at + 1))
        .when(n == m + 1, rest(a, at + 1) == rest(b, at))
        .when(n + 1 == m, rest(a, at) == rest(b, at + 1)).otherwise(False))


def near_repeats(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """``line_id`` of the distinct lines that are one word from an earlier line."""
    half = F.explode("halves").alias("half")
    shared = (firsts.select("line_id", half).groupBy("half")
              .agg(F.min("line_id").alias("a"), F.max("line_id").alias("b")).filter("a <> b").select("half"))
    alike = firsts.select("line_id", half).join(shared, "half").select("line_id").distinct()
    wanted = (firsts.select("line_id", *PLACE).join(alike, "line_id")
              .groupBy("doc_id", "version").agg(F.collect_list(F.struct("line_no", "line_id")).alias("_wanted")))
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    same = texts["doc_id"].eqNullSafe(wanted["doc_id"]) & (texts["version"] == wanted["version"])
    lines = materialise(
        texts.join(wanted, same).select(texts["doc_id"], texts["version"], F.split("text", "\n").alias("_lines"),
                                        F.inline("_wanted"))
        .select("line_id", F.struct(*PLACE).alias("place"), _words(F.get("_lines", "line_no")).alias("words"))
        .dropDuplicates(["line_id"]))
    keys = deletion_keys(lines)
    earliest = lambda role: F.min(F.when(F.col("role") == role, F.struct("place", "line_id")))
    met = (keys.groupBy("key").agg(F.count("*").alias("n"), earliest(SAME).alias("same"),
                                   earliest(SHORTER).alias("shorter"), earliest(WHOLE).alias("whole"))
           .filter("n > 1 and (same is not null or shorter is not null and whole is not null)").drop("n"))
    partner = (F.when(F.col("role") == SAME, F.col("same")).when(F.col("role") == WHOLE, F.col("shorter"))
               .otherwise(F.col("whole")))
    pairs = (keys.select("line_id", "role", "key").join(met, "key").select("line_id", partner.alias("earlier"))
             .filter("earlier.line_id <> line_id").distinct()
             .select("line_id", F.col("earlier.line_id").alias("earlier_id"), F.col("earlier.place").alias("before")))
    words = lines.select("line_id", "words")
    return (pairs.join(lines, "line_id").filter("before < place")
            .join(words.withColumnsRenamed({"line_id": "earlier_id", "words": "earlier_words"}), "earlier_id")
            .filter(one_word_apart(F.col("words"), F.col("earlier_words"))).select("line_id").distinct())


def deduplicate_lines(docs: DataFrame) -> DataFrame:
    """Documents without the lines that repeat an earlier one; adds ``n_lines`` and ``n_removed``.

    Earlier means a smaller ``doc_id``, or a line further up. Lines are judged on the input: one that
    is itself removed still makes later ones repeats. Lines of fewer than 8 words must be equal. Blank
    lines stay. Every row comes back, if need be with an empty text; a null text stays null. Rows with
    equal id and text lose the same lines. ``n_chars``, if there, is that of the new text; other
    columns pass through, and those named like the added ones are replaced.
    """
    docs = docs.drop("n_lines", "n_removed")
    firsts = materialise(first_lines(docs))
    kept = (firsts.join(materialise(near_repeats(docs, firsts)), "line_id", "left_anti")
            .groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version"))
            .agg(F.array_sort(F.collect_list("line_no")).alias("_kept")))
    # One flag per line up to the last kept one, so that each line finds its own in constant time.
    gap = lambda at, i: F.concat(F.repeat(F.lit("0"), at - F.coalesce(
        F.when(i > 0, F.get("_kept", i - 1)), F.lit(-1)) - 1), F.lit("1"))
    flags = F.split(F.coalesce(F.array_join(F.transform("_kept", gap), ""), F.lit("")), "")
    lines = F.split("text", "\n")
    left = F.array_compact(F.zip_with("_lines", "_flags", lambda line, flag: F.when(
        (flag == "1") | (F.trim(line) == ""), line)))
    joined = docs.withColumn("_text_id", F.xxhash64("text")).join(
        kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_id") == F.col("_version")), "left")
    out = (joined.withColumns({"_lines": lines, "_flags": flags}).withColumn("_left", left)
           .withColumns({"text": F.array_join("_left", "\n"), "n_lines": F.size("_lines").cast("long"),
                         "n_removed": (F.size("_lines") - F.size("_left")).cast("long")}))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast("long"))
    return out.select(*docs.columns, "n_lines", "n_removed")


def deduplicated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without its repeated lines."""
    return deduplicate_lines(read_table(spark, base, "documents")).select("doc_id", "text", "n_lines", "n_removed")
