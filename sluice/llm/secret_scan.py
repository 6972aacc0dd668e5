"""Find passwords, keys and tokens in texts, by known forms and by how random a string looks.

Three forms are known: a value assigned to a name such as ``password``, an access key id, and a long
hexadecimal string. Any other long string is judged by two Markov models over its characters, one of random strings and
one of ordinary identifiers. The log of the ratio of both likelihoods says which of them explains it better.
Both models are learnt from a labelled table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.fingerprints import let
from sluice.sources.tables import read_table

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LEAST_VALUE = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
STRING = r"[A-Za-z0-9+/_=-]{20,}"  # also holds all access keys and hexadecimal strings
KINDS = ("assign", "access", "hex", "random")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SIZE = len(ALPHABET) + 1
LEAST_EVIDENCE = 14.0  # about the log of a million: ordinary strings are so much more frequent
SPANS = "array<struct<start:int,kind:int,end:int>>"


def running_totals(values: Column) -> Column:
    """Sums of the values up to and including each one.

    Stretches of about the square root of their number are summed first, so no step copies a long array.
    """
    width = F.ceil(F.sqrt(F.size(values))).cast("int")
    stretches = F.transform(F.sequence(F.lit(1), F.size(values), width), lambda at: F.slice(values, at, width))

    def summed(part: Column) -> Column:
        return F.aggregate(part, F.array().cast("array<int>"), lambda sums, value: F.concat(
            sums, F.array(F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0)) + value)))

    def with_starts(parts: Column) -> Column:
        ends = summed(F.transform(parts, lambda part: F.element_at(part, -1)))
        return let(ends, lambda known: F.flatten(F.transform(parts, lambda part, i: F.transform(
            part, lambda value: value + F.when(i == 0, 0).otherwise(F.get(known, i - 1))))))

    return F.when(F.size(values) > 0, let(F.transform(stretches, summed), with_starts)).otherwise(
        F.array().cast("array<int>"))


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern, leftmost first and without overlaps, as structs of ``start``, ``end`` and ``text``.

    Places count code points from 0. They follow from the lengths of the matches and of what lies between them.
    """
    def placed(found: Column) -> Column:
        before = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        steps = F.zip_with(found, before, lambda match, gap: F.length(match) + F.length(gap))
        return F.zip_with(found, let(steps, running_totals), lambda match, end: F.struct(
            (end - F.length(match)).alias("start"), end.alias("end"), match.alias("text")))

    nothing = F.array().cast("array<struct<start:int,end:int,text:string>>")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(nothing))


def _spans(found: Column, kind: str) -> Column:
    return F.transform(found, lambda match: F.struct(
        match["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), match["end"].alias("end")))


def _pairs(text: Column) -> Column:
    """The numbers of all pairs of adjacent characters; a character's own is its place in ``ALPHABET``, or 0."""
    codes = F.transform(F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0)), lambda c: F.instr(F.lit(ALPHABET), c))
    return let(codes, lambda known: F.zip_with(
        F.slice(known, 1, F.greatest(F.size(known) - 1, F.lit(0))), F.slice(known, 2, F.size(known)),
        lambda a, b: a * SIZE + b))


def labelled_strings(spark: SparkSession, random_strings: int = 4000) -> DataFrame:
    """Labelled samples, ``text`` and ``random`` (1 or 0).

    Ordinary ones are the names of Spark's functions and settings and the words that describe these, joined as
    in identifiers. Random ones are digests in the usual alphabets.
    """
    settings = spark.sql("SET -v")
    words = F.regexp_extract_all("meaning", F.lit("[A-Za-z]{2,}[0-9]{0,3}"), F.lit(0))
    joined = F.explode(F.array(F.array_join(words, "_"), F.array_join(words, "-"), F.array_join(words, "/"),
                               F.array_join(F.transform(words, F.initcap), ""), F.upper(F.array_join(words, "_"))))
    ordinary = (spark.sql("SHOW SYSTEM FUNCTIONS").select(F.col("function").alias("text"))
                .union(settings.select(F.explode(F.split("key", "[.]")))).union(settings.select(joined)))
    digest = F.sha2(F.col("id").cast("string"), 512)
    in_base64 = F.base64(F.unhex(digest))
    alphabets = F.array(digest, in_base64, F.translate(in_base64, "+/=", "-_"), F.translate(in_base64, "+/=", ""),
                        F.upper(F.translate(in_base64, "+/=", "")))
    made = spark.range(random_strings).select(F.explode(alphabets).alias("text"))
    return ordinary.withColumn("random", F.lit(0)).union(made.withColumn("random", F.lit(1)))


def train_models(labelled: DataFrame, smoothing: float = 0.5) -> list[float]:
    """Log-likelihood ratios of random to ordinary strings for every pair of adjacent characters.

    Learnt from ``text`` and ``random`` (1 or 0). Rows without text or label don't count.
    """
    usable = labelled.filter("text is not null and random in (0, 1)")
    pairs = usable.select("random", F.explode(_pairs(F.col("text"))).alias("pair"))
    counts = [[smoothing] * SIZE ** 2 for _ in range(2)]
    for label, pair, n in pairs.groupBy("random", "pair").count().collect():  # one row for each pair and label at most
        counts[label][pair] += n
    ordinary, random = ([math.log(n / sum(model[i - i % SIZE:i - i % SIZE + SIZE])) for i, n in enumerate(model)]
                        for model in counts)
    return [r - o for o, r in zip(ordinary, random)]


def evidence(text: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of a string: above 0 if the model of random strings explains it better.

    A pair of characters counts once, so lines of dashes and other repetition give no evidence.
    """
    table = F.split(F.lit(",".join(f"{ratio:.5f}" for ratio in ratios)), ",").cast("array<double>")
    return F.aggregate(F.array_distinct(_pairs(text)), F.lit(0.0), lambda total, pair: total + F.get(table, pair))


def secret_spans(text: Column, ratios: list[float], least_evidence: float = LEAST_EVIDENCE) -> Column:
    """Secrets of a text by start, then kind: structs of ``start``, ``kind`` (its number in ``KINDS``) and ``end``."""
    known = f"{ASSIGN}|{ACCESS}|{HEX}"
    nothing = F.array().cast(SPANS)
    named = F.rlike(text, F.lit(ASSIGN))
    assigned = F.filter(matches(text, ASSIGN), lambda m: F.length(F.regexp_extract(m["text"], ASSIGN, 1)) >= LEAST_VALUE)
    # Assignments take part in the search for other strings, so that their values are not found again.
    others = F.filter(matches(text, f"{ASSIGN}|{STRING}"), lambda m: ~F.rlike(m["text"], F.lit(known))
                      & (evidence(m["text"], ratios) >= least_evidence))
    in_strings = F.concat(_spans(matches(text, ACCESS), "access"), _spans(matches(text, HEX), "hex"),
                          _spans(others, "random"))
    return F.array_sort(F.concat(F.when(named, _spans(assigned, "assign")).otherwise(nothing),
                                 F.when(F.rlike(text, F.lit(STRING)), in_strings).otherwise(nothing)))


def find_secrets(docs: DataFrame, ratios: list[float], least_evidence: float = LEAST_EVIDENCE) -> DataFrame:
    """Add ``secrets`` to documents (``text``): structs of ``kind``, ``start`` and ``end``, by start, then kind.

    Places are code points from 0, the end exclusive. Kinds are those of ``KINDS``; an assignment's span begins with its
    name. Spans of different kinds may overlap, but a string of a known form is not listed as random too.
    Null and empty texts have none. Every row comes back; a column named ``secrets`` is replaced.
    """
    kind = lambda span: F.element_at(F.array(*map(F.lit, KINDS)), span["kind"] + 1)
    found = secret_spans(F.coalesce("text", F.lit("")), ratios, least_evidence)
    return docs.withColumn("secrets", F.transform(found, lambda span: F.struct(
        kind(span).alias("kind"), span["start"].alias("start"), span["end"].alias("end"))))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, a digest of their places, and all places as text."""
    docs = find_secrets(read_table(spark, base, "documents"), train_models(labelled_strings(spark)))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    # A one-row generator keeps the search below it, so that it runs once for all columns.
    once = docs.select("doc_id", F.explode(F.array("secrets")).alias("secrets"))
    return once.select("doc_id", *map(count, KINDS[:3]),
                       F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
                       listed(F.col("secrets")).alias("spans"))
