"""Allows or blocks web addresses by rules, and by boosted trees on their spelling where no rule fits."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.common import checkpointed, small_side, table

# (action, host, path): a rule fits its host and all subdomains, below its path.
Rule = tuple[str, str, str]
RULES: tuple[Rule, ...] = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

# Words in host names that mark an address as unwanted where no table of labelled addresses is given.
UNWANTED_WORDS = (
    "ads", "adserver", "adult", "bet", "bets", "betting", "casino", "clickbait", "crack", "escort", "jackpot", "loans",
    "payday", "pharmacy", "phishing", "pills", "poker", "porn", "replica", "sex", "slots", "spam", "torrent", "tracker",
    "viagra", "warez", "xxx",
)

TRAIN_ROWS = 20_000  # about so many labelled addresses are used to fit the trees
TREES = 10
DEPTH = 3

FEATURES = (
    "length",
    "host_length",
    "labels",
    "depth",
    "digit_ratio",
    "entropy",
    "parameters",
    "hyphens",
    "suffix_share",
    "suffix_blocked",
)


def split_url(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(rules: tuple[Rule, ...], host: F.Column, path: F.Column) -> F.Column:
    """(rule, action) of the longest rule that fits; null if none does."""
    fitting = [
        F.when(
            ((host == h) | host.endswith(f".{h}")) & path.startswith(p),
            F.struct(F.lit(h + p).alias("rule"), F.lit(action).alias("action")),
        )
        for action, h, p in sorted(rules, key=lambda r: -len(r[1] + r[2]))
    ]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,action:string>"))


def entropy(text: F.Column) -> F.Column:
    """Bits per character of a text by its own character counts."""
    size = F.length(text)

    def part(total, char):
        share = (size - F.length(F.replace(text, char, F.lit("")))) / size
        return total - share * F.log2(share)

    chars = F.filter(F.array_distinct(F.split(text, "")), lambda c: c != "")
    return F.aggregate(chars, F.lit(0.0), part)


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (url, host, path, ...) with the features that depend on the address alone, and its suffix."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    return urls.withColumns(
        {
            "length": F.length(url).cast("double"),
            "host_length": F.length("host").cast("double"),
            "labels": F.size(F.split("host", r"\.")).cast("double"),
            "depth": F.size(F.filter(F.split("path", "/"), lambda x: x != "")).cast("double"),
            "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / size,
            "entropy": entropy(url),
            "parameters": F.length(F.regexp_replace(url, "[^=]", "")).cast("double"),
            "hyphens": F.length(F.regexp_replace("host", "[^-]", "")).cast("double"),
            "suffix": F.substring_index("host", ".", -1),
        }
    )


def unwanted_words(host: F.Column, words: tuple[str, ...]) -> F.Column:
    """Whether a host name holds one of ``words`` as a word of its own."""
    return F.arrays_overlap(F.split(host, "[^a-z]+"), F.array(*[F.lit(w) for w in words]))


def suffix_statistics(featured: DataFrame, labelled: DataFrame) -> DataFrame:
    """(suffix, suffix_share, suffix_blocked): how common each suffix is, and how many of its labelled addresses are unwanted."""
    seen = featured.select("suffix", F.lit(1).alias("n"), F.lit(0).alias("known"), F.lit(0).alias("blocked"))
    known = labelled.select("suffix", F.lit(0).alias("n"), F.lit(1).alias("known"), F.col("blocked").cast("int").alias("blocked"))
    counts = seen.union(known).groupBy("suffix").agg(*[F.sum(c).alias(c) for c in ("n", "known", "blocked")])
    counts = checkpointed(counts)
    total = counts.agg(F.sum("n")).first()[0] or 1
    return counts.select(
        F.col("suffix").alias("_suffix"),
        F.log((F.col("n") + 1) / F.lit(total + 1)).alias("suffix_share"),
        ((F.col("blocked") + 1) / (F.col("known") + 2)).alias("suffix_blocked"),
    )


def fit_trees(labelled: DataFrame, assembler: VectorAssembler) -> GBTClassificationModel | None:
    """Boosted trees fitted on about TRAIN_ROWS of the ``labelled`` rows, chosen by hash; None unless both labels occur."""
    parts = F.lit(max(1, labelled.count() // TRAIN_ROWS))
    chosen = labelled.where(F.pmod(F.xxhash64("id", "url"), parts) == 0)
    sample = checkpointed(assembler.transform(chosen).select("features", F.col("blocked").cast("double").alias("label")))
    if sample.select("label").distinct().count() < 2:
        return None
    return GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(sample)


def addresses(rows: DataFrame, id_col: F.Column, url: F.Column, *more: F.Column) -> DataFrame:
    """(id, url, host, path, ...) with lexical features."""
    host, path = split_url(F.coalesce(url, F.lit("")))
    return lexical_features(rows.select(id_col.alias("id"), url.alias("url"), host.alias("host"), path.alias("path"), *more))


def filter_urls(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    rules: tuple[Rule, ...] = RULES,
    labelled: DataFrame | None = None,
) -> DataFrame:
    """(``id_col``, host, path, rule, verdict) of every row.

    The longest rule that fits decides.  Addresses without a rule are judged by
    trees on how they are spelt, learnt from ``labelled`` (url, blocked boolean).
    Without that table, the given addresses are labelled by whether their host
    name holds one of UNWANTED_WORDS.  If all labels are alike, addresses without
    a rule are allowed.  Null addresses and those without ``://`` have an empty
    host and path and are judged in the same way.  Repeated rows give repeated
    results.
    """
    urls = addresses(pages, F.col(id_col), F.col(url_col))
    if labelled is None:
        known = urls.withColumn("blocked", unwanted_words(F.col("host"), UNWANTED_WORDS))
    else:
        known = addresses(labelled.where("blocked IS NOT NULL"), F.lit(0), F.col("url"), F.col("blocked"))
    suffixes = small_side(suffix_statistics(urls, known))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    with_suffix = lambda rows: rows.join(suffixes, F.col("suffix") == F.col("_suffix"))
    trees = fit_trees(with_suffix(known), assembler)
    ready = with_suffix(urls.select("*", matching_rule(rules, F.col("host"), F.col("path")).alias("match")))
    judged = ready.withColumn("prediction", F.lit(0.0)) if trees is None else trees.transform(assembler.transform(ready))
    learnt = F.when(F.col("prediction") > 0, "block").otherwise("allow")
    verdict = F.coalesce("match.action", learnt).alias("verdict")
    return judged.select(F.col("id").alias(id_col), "host", "path", F.col("match.rule").alias("rule"), verdict)


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed."""
    return filter_urls(table(spark, folder, "pages"))
