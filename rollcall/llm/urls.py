"""URL filter: written rules first, then boosted trees that have learnt from them.

A rule names a host and the start of a path, like ``example.org/en/``. URLs that a
rule fits are labelled by it. Gradient-boosted trees learn the verdict from the
URL's wording alone and judge the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.session import new_work_folder

#: Labelled URLs that the trees are fitted on, at most.
SAMPLE_URLS = 20_000
TREES, DEPTH = 20, 4
#: Weight of the overall share of blocked URLs in that of a suffix or section, in URLs.
PRIOR = 20.0

FEATURES = ["length", "host_length", "host_labels", "depth", "digit_ratio", "hyphens", "entropy", "parameters",
            "last_length", "top_urls", "top_blocked", "site_urls", "site_blocked", "section_urls", "section_blocked"]


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, where the path starts as given."""

    host: str
    path: str
    blocks: bool

    @property
    def name(self) -> str:
        return self.host + self.path


def host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; empty without it."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _fitting(rules: list[Rule], pick) -> Column:
    """What ``pick`` says of the longest rule that fits the columns host and path, else null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: (len(r.name), len(r.host))):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.lit(pick(rule))).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character. A character's share of the text comes from the length without it."""
    size = F.length(text)
    shares = F.transform(F.array_distinct(F.split(text, "")), lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / size)
    return F.when(size > 0, F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))).otherwise(0.0)


def _worded(urls: DataFrame) -> DataFrame:
    """Adds what can be told from each URL alone."""
    url, last = F.coalesce("url", F.lit("")), F.element_at(F.split("path", "/"), -1)
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return urls.select(
        "*", F.length(url).alias("length"), F.length("host").alias("host_length"), F.size(F.split("host", r"\.")).alias("host_labels"),
        F.size(F.filter(F.split("path", "/"), lambda x: x != "")).alias("depth"),
        (F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(F.length(url), F.lit(1))).alias("digit_ratio"),
        F.length(F.regexp_replace("host", "[^-]", "")).alias("hyphens"), _entropy(url).alias("entropy"),
        F.size(F.filter(F.split(query, "&"), lambda x: x != "")).alias("parameters"), F.length(last).alias("last_length"),
        F.substring_index("host", ".", -1).alias("top"), F.substring_index("host", ".", -2).alias("site"),
        F.substring_index(F.substring("path", 2, 1 << 20), "/", 1).alias("section"))


def _with_group(urls: DataFrame, group: str, usual: float) -> DataFrame:
    """Adds how many URLs are in the same group (such as a host's suffix), and the share of them that rules block.

    Labelled URLs get the share from the other half of the labelled ones, so that no
    URL's own label is among its features. Groups with few labels keep near the usual share.
    """
    def count(condition):
        return F.coalesce(F.sum(F.when(condition, 1)), F.lit(0))

    stats = urls.groupBy(F.col(group).alias("_group")).agg(
        F.count("*").alias("_n"), *(count(F.col("blocked").isNotNull() & (F.col("half") == h)).alias(f"_n{h}") for h in (0, 1)),
        *(count((F.col("blocked") == 1) & (F.col("half") == h)).alias(f"_b{h}") for h in (0, 1)))

    def other(kind):
        return F.when(F.col("blocked").isNull(), F.col(f"_{kind}0") + F.col(f"_{kind}1")).when(F.col("half") == 0, F.col(f"_{kind}1")).otherwise(F.col(f"_{kind}0"))

    share = (other("b") + PRIOR * usual) / (other("n") + PRIOR)
    return urls.join(stats, F.col(group) == F.col("_group")).select(
        urls["*"], F.log1p("_n").alias(f"{group}_urls"), share.alias(f"{group}_blocked"))


def judge(pages: DataFrame, id_col: str, url_col: str, rules: list[Rule], sample_urls: int = SAMPLE_URLS) -> DataFrame:
    """``id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` for every row, repeated rows too.

    rule is the longest one that fits, or null; then the trees decide: block from a
    score of one half. They are fitted on at most sample_urls URLs that rules
    label, chosen by a hash of the URL. If the rules label none, unlabelled URLs are
    allowed; if all labels agree, they follow them. Null URLs and those without
    ``://`` have an empty host and path, which no rule fits. score is null where a rule decides.
    """
    spark, folder = pages.sparkSession, new_work_folder(pages.sparkSession, "urls")
    urls = (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
            .withColumns({"rule": _fitting(rules, lambda r: r.name).cast("string"), "blocked": _fitting(rules, lambda r: int(r.blocks)).cast("int"),
                          "half": F.pmod(F.xxhash64("url"), F.lit(2))}))
    urls.write.parquet(f"{folder}/urls")
    urls = spark.read.parquet(f"{folder}/urls")
    usual = urls.agg(F.avg("blocked")).first()[0] or 0.0
    rows = _worded(urls)
    for group in ("top", "site", "section"):
        rows = _with_group(rows, group, usual)
    rows.select("id", "url", "host", "path", "rule", "blocked", *FEATURES).write.parquet(f"{folder}/features")
    rows = spark.read.parquet(f"{folder}/features")
    (rows.where("blocked is not null").orderBy(F.xxhash64("url"), "url", F.col("id").asc_nulls_last()).limit(sample_urls)
     .select(F.col("blocked").cast("double").alias("label"), *FEATURES).write.parquet(f"{folder}/sample"))
    sample = spark.read.parquet(f"{folder}/sample")
    labels = [row["label"] for row in sample.select("label").distinct().collect()]
    if len(labels) < 2:
        scored = rows.withColumn("score", F.lit(labels[0] if labels else 0.0))
    else:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(vectors.transform(sample))
        scored = trees.transform(vectors.transform(rows)).withColumn("score", vector_to_array("probability")[1])
    blocks = F.coalesce(F.col("blocked") == 1, F.col("score") >= 0.5)
    return scored.select("id", "host", "path", "rule", F.when(blocks, "block").otherwise("allow").alias("verdict"),
                         F.when(F.col("rule").isNull(), F.col("score")).alias("score"))
