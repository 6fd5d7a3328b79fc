"""URL filter: rules for hosts and paths, and gradient-boosted trees for all other addresses.

A rule such as ``example.net/en/`` fits its host and all subdomains where the path starts with the
rule's; the longest rule that fits decides.  Addresses that rules decide are the labelled examples from
which the trees learn lexical features: lengths, depth, shares of digits and punctuation, entropy of the
characters, parameter counts, and how often labelled addresses with the same host suffix are blocked.

An address without ``://``, or a null one, has an empty host and path and is judged by the trees.  Where no rule
decides any address, or all are decided alike, there is nothing to learn, and the rest are allowed or take that
verdict.  Rows are judged one by one; an empty table gives none.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetline.llm import arrays
from facetline.session import stage_table

# Verdict of each rule.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

SAMPLE_ADDRESSES = 20_000
TREES, DEPTH, SEED = 20, 4, 7
# Labelled addresses that a suffix needs before its own share outweighs the overall one.
PRIOR_WEIGHT = 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """After the first ``://`` up to the path, parameters or fragment."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def suffix(host: Column, labels: int) -> Column:
    return F.substring_index(host, ".", -labels)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Numbers that describe how an address is written."""
    url = F.coalesce(url, F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    share = lambda letter: (F.length(url) - F.length(F.replace(url, letter))) / size
    letters = F.array_distinct(F.filter(F.split(url, ""), lambda c: c != ""))
    return {"length": F.length(url).cast("double"), "host_length": F.length(host).cast("double"),
            "depth": count(path, "/[^/]+"), "labels": count(host, "[^.]+"), "digit_share": count(url, "[0-9]") / size,
            "mark_share": count(url, "[^A-Za-z0-9]") / size,
            "entropy": F.aggregate(letters, F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c))),
            "parameters": count(query, "[^&]+"), "query_length": F.length(query).cast("double"),
            "fragment": url.contains("#").cast("double"), "longest_number": F.coalesce(F.array_max(F.transform(
                F.regexp_extract_all(url, F.lit("([0-9]+)"), 1), F.length)), F.lit(0)).cast("double")}


def judge_pages(pages: DataFrame, rules: dict[str, str] = RULES, id_column: str = "page_id", url_column: str = "url",
                sample: int = SAMPLE_ADDRESSES) -> DataFrame:
    """One row per page: host, path, the rule that fits, the verdict, and the trees' own verdict.

    At most ``sample`` different labelled addresses, the first by hash, train the trees.
    """
    url = F.col(url_column)
    judged = pages.select(F.col(id_column).alias("page_id"), url.alias("url"), host_of(url).alias("host"), path_of(url).alias("path"))
    judged = judged.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    verdict = F.create_map(*[F.lit(x) for item in rules.items() for x in item])[F.col("rule")]
    features = lexical_features(F.col("url"), F.col("host"), F.col("path"))

    labelled = judged.where("rule is not null").select("url", "host", "path", (verdict == "block").cast("double").alias("label"))
    key = F.xxhash64("url")
    labelled = stage_table(arrays.thinned(labelled, key, sample).distinct().orderBy(key, "url").limit(sample).coalesce(1), "labelled-urls")
    blocked, total = labelled.agg(F.sum("label"), F.count("*")).first()
    if not total or blocked in (0, total):
        learnt = F.lit("block" if total and blocked else "allow")
        return judged.select("page_id", "host", "path", "rule", F.coalesce(verdict, learnt).alias("verdict"), learnt.alias("learnt"))

    # One share for each suffix in the bounded sample.
    shares = {}
    for labels in (1, 2):
        rows = labelled.groupBy(suffix(F.col("host"), labels).alias("s")).agg(F.sum("label").alias("b"), F.count("*").alias("n")).collect()
        known = [x for r in rows for x in (F.lit(r.s), F.lit((r.b + PRIOR_WEIGHT * blocked / total) / (r.n + PRIOR_WEIGHT)))]
        shares[f"suffix_{labels}"] = F.coalesce(F.create_map(*known)[suffix(F.col("host"), labels)], F.lit(blocked / total))
    names = [*features, *shares]
    vector = VectorAssembler(inputCols=names, outputCol="features")
    trees = GBTClassifier(featuresCol="features", labelCol="label", predictionCol="blocked", maxIter=TREES, maxDepth=DEPTH, seed=SEED)
    model = trees.fit(vector.transform(labelled.withColumns({**features, **shares})).select("features", "label"))
    learnt = F.when(F.col("blocked") == 1, "block").otherwise("allow")
    return model.transform(vector.transform(judged.withColumns({**features, **shares}))).select(
        "page_id", "host", "path", "rule", F.coalesce(verdict, learnt).alias("verdict"), learnt.alias("learnt"))
