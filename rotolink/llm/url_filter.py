"""Allow or block URLs by curated rules, and by a learnt judgement where no rule fits.

A rule names a host, with all its subdomains, and the beginning of a path; the
longest that fits decides.  URLs that rules decide, and any others given with a
label, are the examples for gradient-boosted trees over lexical features: length,
depth, share of digits, entropy, parameters, and how often the host's ending and
the path's first part were blocked.  The trees judge the URLs that no rule covers.

Those shares are counted over all distinct examples.  An example that the trees are
fitted on gets the shares of the other folds, so that its own label is not among them.

NULL URLs and those without ``://`` have an empty host and path and fit no rule.
Without examples of both kinds, URLs outside the rules are allowed.  Repeated pages
each get their row.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rotolink.llm.tables import stored, table

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# About as many labelled URLs, chosen by hash, are what the trees are fitted on.
SAMPLE_URLS = 10_000
FOLDS = 5
# Shares start from one half, as if this many URLs had been seen before.
PRIOR_URLS = 2
TREES = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = ["suffix", "section"]
FEATURES = ["url_length", "host_length", "depth", "digits", "entropy", "parameters", "hyphens", "labels",
            "suffix_blocked", "section_blocked"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    after = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1))
    host = F.translate(F.regexp_extract(after, r"(?s)^([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(after, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits columns host and path, else NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        host, slash, path = rule.partition("/")
        fits = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        found = F.when(fits & F.col("path").startswith(slash + path), F.lit(rule)).otherwise(found)
    return found


def with_features(urls: DataFrame) -> DataFrame:
    """Add lexical features to a table with url, host and path."""
    url = F.coalesce("url", F.lit(""))
    letters = F.split(url, "")
    share = F.transform(F.array_distinct(letters), lambda c: (
        F.length(url) - F.length(F.replace(url, c))) / F.greatest(F.length(url), F.lit(1)))
    entropy = F.aggregate(F.filter(share, lambda p: p > 0), F.lit(0.0), lambda sum_, p: sum_ - p * F.log2(p))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return urls.withColumns({
        "url_length": F.length(url), "host_length": F.length("host"),
        "depth": F.size(F.filter(F.split("path", "/"), lambda part: part != "")),
        "digits": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(F.length(url), F.lit(1)),
        "entropy": entropy, "parameters": F.regexp_count(query, F.lit("[^&]+")),
        "hyphens": F.regexp_count("host", F.lit("-")), "labels": F.size(F.split("host", r"\.")),
        "suffix": F.substring_index("host", ".", -1), "section": F.coalesce(F.get(F.split("path", "/"), F.lit(1)), F.lit("")),
    })


def blocked_counts(examples: DataFrame) -> DataFrame:
    """(part, value, fold, n, blocked): examples of each fold per host ending and first path part."""
    parts = F.array(*[F.struct(F.lit(c).alias("part"), F.col(c).alias("value")) for c in PARTS])
    fold = F.pmod(F.xxhash64("url"), F.lit(FOLDS)).alias("fold")
    return with_features(examples).select(F.inline(parts), fold, "blocked").groupBy("part", "value", "fold").agg(
        F.count("*").alias("n"), F.sum("blocked").alias("blocked"))


def with_shares(urls: DataFrame, counts: DataFrame, keys: list[str]) -> DataFrame:
    """Add the smoothed share of blocked examples for each part of the URL; ``keys`` are further columns to match."""
    share = (F.col("blocked") + PRIOR_URLS / 2) / (F.col("n") + PRIOR_URLS)
    for c in PARTS:
        known = counts.where(F.col("part") == c).select(F.col("value").alias(c), *keys, share.alias(f"{c}_blocked"))
        urls = urls.join(known, [c, *keys], "left")
    return urls.fillna(0.5, [f"{c}_blocked" for c in PARTS])


def judged(pages: DataFrame, rules: dict[str, str] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """Per row of ``pages`` (page_id, url): host, path, the rule that fits, the verdict and the trees' score.

    ``labelled`` (url, blocked) adds examples to those that the rules give; ``blocked`` is 1 or 0.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("rule", matching_rule(rules))
    blocking = F.col("rule").isin([rule for rule, verdict in rules.items() if verdict == "block"])
    examples = urls.where("rule IS NOT NULL").select("url", "host", "path", blocking.cast("int").alias("blocked"))
    if labelled is not None:
        examples = examples.unionByName(labelled.where("url IS NOT NULL").select(
            "url", host.alias("host"), path.alias("path"), F.col("blocked").cast("int").alias("blocked")))
    by_fold = stored(blocked_counts(examples.distinct()), "url-counts")
    n, blocked = by_fold.where(F.col("part") == PARTS[0]).agg(F.sum("n"), F.sum("blocked")).first()

    outside, scored = F.lit(0.0), urls
    if n and 0 < blocked < n:
        # Thinned before anything is shuffled, by a hash that is independent of the folds.
        chosen = F.pmod(F.xxhash64("url", F.lit("sample")), F.lit(n)) < SAMPLE_URLS
        same = Window.partitionBy("part", "value")
        others = by_fold.withColumns({c: F.sum(c).over(same) - F.col(c) for c in ("n", "blocked")})
        sample = with_features(examples.where(chosen).distinct()).withColumn("fold", F.pmod(F.xxhash64("url"), F.lit(FOLDS)))
        sample = stored(with_shares(sample, others, ["fold"]).select(*FEATURES, "blocked").repartition(1), "url-sample")
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        trees = GBTClassifier(labelCol="blocked", maxIter=TREES, maxDepth=4, seed=7, cacheNodeIds=False)
        totals = by_fold.groupBy("part", "value").agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked"))
        scored = trees.fit(vectors.transform(sample)).transform(vectors.transform(with_shares(with_features(urls), totals, [])))
        outside = vector_to_array("probability")[1]
    by_rule = F.when(blocking, F.lit("block")).when(F.col("rule").isNotNull(), F.lit("allow"))
    return (scored.withColumn("score", outside)
            .select("page_id", "host", "path", "rule",
                    F.coalesce(by_rule, F.when(F.col("score") >= 0.5, "block").otherwise("allow")).alias("verdict"), "score"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judged(table(spark, root, "pages"))
