"""Allow or block web addresses by rules, and by a classifier where no rule fits.

The classifier is a logistic regression on hashed character n-grams of host and path, trained from a
small table of labelled addresses.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sources.tables import read_table

# Host, path and verdict. A rule fits its host and all subdomains, for paths that start with its own.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
         ("org", "/fr/", "allow"))
# Words in host names of sites that a text corpus should leave out, and of ordinary sites.
UNWANTED = ("casino", "poker", "slots", "bets", "sportsbet", "jackpot-win", "pills", "pharmacy-deals", "cheap-watches",
            "adult", "xxx", "sex-cams", "escort", "spam", "link-farm", "ads", "adserver", "ad-click", "tracker",
            "free-cracks", "warez", "replicas", "payday-loans", "get-rich", "diet-pills", "free-prizes")
ORDINARY = ("news", "library", "garden", "school", "museum", "weather", "recipes", "history", "science", "travel",
            "music", "health", "forum", "archive", "university", "theatre", "farming", "mountain", "ocean", "thesis",
            "letters", "painting", "city", "nature", "other", "teacher", "northern", "tiller", "thread", "blender",
            "heron", "thunder", "station", "nation", "interior", "ration", "then", "there", "third", "thought",
            "baltic", "rhine", "sherwood", "landing", "reading", "stable", "table", "onward", "anthem", "orchard")
PREFIXES = ("", "www.", "blog.", "m.")
NGRAMS = (3, 4, 5)
FEATURES = 1 << 16


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path without query or fragment; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    low = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(low, F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null. For short lists of rules."""
    fitting = [F.when(((host == at) | F.endswith(host, F.lit(f".{at}"))) & F.startswith(path, F.lit(start)),
                      F.struct(F.lit(at + start).alias("rule"), F.lit(verdict).alias("verdict")))
               for at, start, verdict in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))]
    return F.coalesce(*fitting)


def _ngrams(text: Column, n: int, kind: str) -> Column:
    """All runs of ``n`` characters, each marked with where it comes from."""
    starts = F.sequence(F.lit(1), F.length(text) - n + 1)
    runs = F.transform(starts, lambda i: F.concat(F.lit(kind), F.substring(text, i, F.lit(n))))
    return F.when(F.length(text) >= n, runs).otherwise(F.array().cast("array<string>"))


def _with_features(urls: DataFrame) -> DataFrame:
    """Add hashed n-grams of host and path; digits count as one sign, and the host's marks its ends."""
    host, path = host_and_path(F.col("url"))
    parts = [F.concat(F.lit("^"), host, F.lit("$")), F.regexp_replace(path, r"[0-9]+", "0")]
    grams = [_ngrams(part, n, kind) for kind, part in zip("hp", parts) for n in NGRAMS]
    listed = urls.withColumn("_grams", F.concat(*grams))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="_features").transform(listed)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """Addresses made from the word lists above: ``url`` and ``label``, 1 for unwanted ones."""
    def hosts(words: tuple[str, ...], label: int) -> DataFrame:
        return (spark.range(1).select(F.explode(F.array(*map(F.lit, words))).alias("word"))
                .select("word", F.explode(F.array(*map(F.lit, PREFIXES))).alias("prefix"))
                .select("word", "prefix", F.explode(F.array(*map(F.lit, ("en", "de", "fr", "es")))).alias("folder"))
                .select(F.concat(F.lit("https://"), "prefix", "word", F.lit(".test/"), "folder", F.lit("/1")).alias("url"),
                        F.lit(float(label)).alias("label")))
    return hosts(UNWANTED, 1).union(hosts(ORDINARY, 0))


def train_url_classifier(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit to a small table of ``url`` and ``label`` (1: unwanted). Rows without a label don't count."""
    rows = _with_features(labelled.filter("label is not null").select("url", F.col("label").cast("double"))).coalesce(1)
    return LogisticRegression(featuresCol="_features", regParam=0.001, maxIter=40).fit(rows.cache())


def judge_urls(pages: DataFrame, model: LogisticRegressionModel,
               rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``score``, the chance of being unwanted.

    Every row comes back. The longest fitting rule decides, else the classifier; null addresses and
    those without ``://`` have an empty host and path and are judged like any other. Columns named
    like the added ones are replaced.
    """
    added = ("host", "path", "rule", "verdict", "score")
    pages = pages.drop(*added)
    scored = model.transform(_with_features(pages))
    host, path = host_and_path(F.col("url"))
    judged = (scored.withColumns({"host": host, "path": path, "score": vector_to_array("probability")[1]})
              .withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules)))
    by_score = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return judged.withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce("_rule.verdict", by_score)}).select(
        *pages.columns, *added)


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether to keep each page, by its address."""
    pages = read_table(spark, base, "pages").select("page_id", "url")
    return judge_urls(pages, train_url_classifier(labelled_urls(spark))).drop("url")
