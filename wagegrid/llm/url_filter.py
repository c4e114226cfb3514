"""URL filtering: path rules first, gradient-boosted trees for the rest.

Everything runs as column expressions and Spark ML on the JVM. The trees see
only the form of a URL (lengths, depth, digits, entropy, parameters and how
often its host suffix is blocked) and are trained on the URLs that the rules
already decide.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagegrid.session import checkpointed

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALPHABET = LOWER + "0123456789-._~/?#=&%+:@"
FEATURES = ["url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_ratio",
            "hyphens", "entropy", "parameters", "query_length", "suffix_urls", "suffix_blocked"]


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z
    lower-cased; empty for null or without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of ``rules`` (``host/path``) that fits: the rule's host or a
    subdomain of it, and a path that starts with the rule's. Null if none."""
    found = F.lit(None).cast("string")
    for rule in sorted(set(rules), key=lambda r: (len(r), r)):
        rule_host, _, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _with_form(pages: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    count = lambda pattern, text=url: F.regexp_count(text, F.lit(pattern)).cast("double")
    lowered = F.translate(url, UPPER, LOWER)
    letters = F.transform(F.array(*map(F.lit, ALPHABET)),
                          lambda c: (F.length(lowered) - F.length(F.replace(lowered, c))).cast("double"))
    size = F.greatest(F.length(url), F.lit(1)).cast("double")
    spread = F.aggregate(letters, F.lit(0.0), lambda s, n: s + F.when(n > 0, n * F.log(n / size)).otherwise(0.0))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return pages.select(
        "*",
        F.length(url).cast("double").alias("url_length"),
        F.length("host").cast("double").alias("host_length"),
        F.length("path").cast("double").alias("path_length"),
        count(r"\.", F.col("host")).alias("host_depth"),
        count("/", F.col("path")).alias("path_depth"),
        (count("[0-9]") / size).alias("digit_ratio"),
        count("-").alias("hyphens"),
        (-spread / size).alias("entropy"),
        count("=", query).alias("parameters"),
        F.length(query).cast("double").alias("query_length"),
        F.substring_index("host", ".", -2).alias("suffix"))


def filter_urls(pages: DataFrame, allow: list[str], block: list[str], train_rows: int = 20_000,
                trees: int = 10, depth: int = 4, limit: float = 0.7) -> DataFrame:
    """Judge the ``url`` of each row of ``pages`` (page_id, url, anything else).

    Returns page_id, host, path, rule, verdict (``allow`` or ``block``) and
    block_score, the trees' probability that a URL is one to block. A rule
    decides where one fits, else the trees from ``limit`` on. They are fitted on at
    most about ``train_rows`` of the rows that rules decide, picked by a hash of URL
    and page_id, with suffix figures over all of those URLs. Null and malformed URLs
    have empty parts and go to the trees; without any URL that a rule decides,
    the trees' score is 0 and the verdict is ``allow``. Repeated rows are each
    judged; an empty table gives an empty result.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = _with_form(pages.select("page_id", "url", host.alias("host"), path.alias("path"))
                        .withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*allow, *block])))
    judged = judged.withColumn("label", F.when(F.col("rule").isin(block), 1.0)
                               .when(F.col("rule").isNotNull(), 0.0))
    # One row per host suffix of the decided URLs.
    suffixes = checkpointed(judged.where("label is not null").groupBy("suffix")
                            .agg(F.count("*").alias("n"), F.sum("label").alias("blocked")))
    total = suffixes.agg(F.sum("n"), F.sum("blocked")).first()
    out = ["page_id", "host", "path", "rule"]
    by_rule = F.when(F.col("label") == 1.0, "block").when(F.col("label") == 0.0, "allow")
    if not total[0]:
        return judged.select(*out, F.coalesce(by_rule, F.lit("allow")).alias("verdict"),
                             F.lit(0.0).alias("block_score"))
    prior = float(total[1]) / total[0]
    # Own label taken out of its suffix's figures, so that they carry no answer.
    own, others = F.coalesce("label", F.lit(0.0)), F.col("label").isNotNull().cast("double")
    rest = F.coalesce("n", F.lit(0)) - others
    features = (judged.join(suffixes, "suffix", "left")
                .withColumn("suffix_urls", F.log1p(rest))
                .withColumn("suffix_blocked", (F.coalesce("blocked", F.lit(0.0)) - own + 10 * prior) / (rest + 10)))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    share = min(1.0, train_rows / total[0])
    picked = F.pmod(F.xxhash64("url", "page_id"), F.lit(1 << 52)) < int(share * (1 << 52))
    sample = checkpointed(features.where(F.col("label").isNotNull() & picked).select("label", *FEATURES))
    # Each URL once more as if its suffix were new, so that the trees learn to judge
    # those by form alone.
    unseen = sample.withColumns({"suffix_urls": F.lit(0.0), "suffix_blocked": F.lit(prior)})
    sample = assembler.transform(sample.unionByName(unseen)).select("label", "features")
    model = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=32, stepSize=0.3, seed=7).fit(sample)
    score = vector_to_array("probability")[1]
    return model.transform(assembler.transform(features)).select(
        *out, F.coalesce(by_rule, F.when(score >= limit, "block").otherwise("allow")).alias("verdict"),
        score.alias("block_score"))
