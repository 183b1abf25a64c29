"""Allows or blocks URLs by rules, and the rest by boosted trees on how a URL is written.

The URLs that rules decide are the labelled examples.  The trees see lengths, depth,
shares of digits, entropy, parameters, and how often hosts with the same ending are
blocked.  Everything is a DataFrame expression or MLlib; no Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.common import free_name, written

#: Rule and verdict; a rule is a host and the start of a path.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: About as many labelled URLs as the trees are fitted on, at most.
SAMPLE_SIZE = 50_000
TREES = 12
DEPTH = 4
SEED = 3
#: A host ending of more than this share of all rows is frequent; at most 1 / FREQUENT_SHARE are.
FREQUENT_SHARE = 0.001
#: Labelled URLs that the overall share of blocked ones weighs as much as, per ending.
PRIOR_WEIGHT = 10


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits; a rule's host stands for its subdomains too.  Null if none fits."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def entropy(text: Column) -> Column:
    """Bits per character of the text's own distribution of characters."""
    size = F.length(text)

    def add(total: Column, char: Column) -> Column:
        share = (size - F.length(F.replace(text, char, F.lit("")))) / size
        return total - share * F.log2(share)

    chars = F.filter(F.array_distinct(F.split(text, "")), lambda char: char != "")
    return F.aggregate(chars, F.lit(0.0), add)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """What the trees see of a URL's spelling; a null URL is like an empty one."""
    text = F.coalesce(url, F.lit(""))
    query = F.regexp_extract(text, r"\?([^#]*)", 1)
    size = F.greatest(F.length(text), F.lit(1))
    count = lambda where, pattern: F.regexp_count(where, F.lit(pattern)).cast("double")
    return {
        "length": F.length(text).cast("double"),
        "host_length": F.length(host).cast("double"),
        "path_length": F.length(path).cast("double"),
        "depth": count(path, "/[^/]"),
        "host_parts": count(host, r"\."),
        "digit_ratio": count(text, r"\d") / size,
        "mark_ratio": count(text, r"[^A-Za-z0-9]") / size,
        "parameters": count(query, "[^&]+"),
        "entropy": entropy(text),
    }


def _with_counts(rows: DataFrame, counts: DataFrame, ending: str) -> DataFrame:
    """Adds the counts of each row's ending.  ``uses`` in counts says how many rows have it.

    Rows with frequent endings, which would crowd a few tasks, need no shuffle: these
    endings are few, so their counts are broadcast.
    """
    total = counts.agg(F.sum("uses")).first()[0] or 0
    is_frequent = F.col("uses") > FREQUENT_SHARE * total
    frequent = F.broadcast(counts.where(is_frequent).drop("uses"))  # at most 1 / FREQUENT_SHARE rows
    seldom = rows.join(frequent.select(ending), ending, "left_anti").join(counts.where(~is_frequent).drop("uses"), ending)
    return rows.join(frequent, ending).unionByName(seldom)


def _ending_counts(judged: DataFrame) -> DataFrame:
    """Counted and blocked URLs for every ending of two parts, and for the last part of it.

    The column ``counted`` is 1 for blocked URLs, 0 for allowed ones, and null for those left out.
    """
    pairs = written(
        judged.groupBy("ending_2").agg(
            F.count(F.lit(1)).alias("uses"), F.count("counted").alias("ending_2_n"), F.coalesce(F.sum("counted"), F.lit(0.0)).alias("ending_2_blocked")
        ),
        "endings",
    ).withColumn("ending_1", F.substring_index("ending_2", ".", -1))
    lasts = pairs.groupBy("ending_1").agg(
        F.count(F.lit(1)).alias("uses"), F.sum("ending_2_n").alias("ending_1_n"), F.sum("ending_2_blocked").alias("ending_1_blocked")
    )
    renamed = _with_counts(pairs.withColumnRenamed("uses", "urls"), written(lasts, "last_parts"), "ending_1")
    return written(renamed.withColumnRenamed("urls", "uses").drop("ending_1"), "ending_counts")


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """Adds host, path, rule, verdict and block_score to pages with a column ``url``.

    The verdict is the rule's where one fits.  Elsewhere it is ``block`` if the trees find
    that likelier than not; their probability is block_score.  If the rules decide no URL,
    or all alike, there is nothing to learn and the others get the verdict ``allow``.
    Columns of these names in ``pages`` are replaced.
    """
    results = ["host", "path", "rule", "verdict", "block_score"]
    url = F.col("url")
    pages = pages.drop(*results)
    row = free_name(pages, "page")
    judged = pages.select(F.struct("*").alias(row), url.alias("url"), host_of(url).alias("host"), path_of(url).alias("path"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = reduce(lambda found, rule: F.when(F.col("rule") == rule, F.lit(rules[rule])).otherwise(found), rules, F.lit(None).cast("string"))
    judged = judged.withColumn("blocked", (by_rule == "block").cast("double"))
    judged = judged.withColumns({"ending_2": F.substring_index("host", ".", -2), "draw": F.xxhash64(F.to_json(row), F.lit(SEED))})

    labelled = judged.where(F.col("rule").isNotNull())
    total, blocked = labelled.agg(F.count(F.lit(1)), F.coalesce(F.sum("blocked"), F.lit(0.0))).first()
    if 0 < blocked < total:
        score = _tree_scores(judged, labelled, total, blocked / total, sample_size)
    else:
        score = judged.withColumn("block_score", F.lit(None).cast("double"))
    verdict = F.coalesce(by_rule, F.when(F.col("block_score") > 0.5, F.lit("block")).otherwise(F.lit("allow")))
    return score.withColumn("verdict", verdict).select(f"{row}.*", *results)


def _tree_scores(judged: DataFrame, labelled: DataFrame, total: int, share: float, sample_size: int) -> DataFrame:
    """Adds block_score, from trees fitted on labelled rows.

    One half of the labelled rows, drawn by a hash, is counted by ending, and the trees learn
    from the other.  A row's own label is thus never part of what they see of it.
    """
    features = lexical_features(F.col("url"), F.col("host"), F.col("path"))
    draw = F.col("draw")
    counts = _ending_counts(judged.withColumn("counted", F.when(F.pmod(draw, F.lit(2)) == 0, F.col("blocked"))))

    def with_features(rows: DataFrame) -> DataFrame:
        rows = _with_counts(rows, counts, "ending_2")
        for ending in ("ending_1", "ending_2"):
            n, bad = F.col(f"{ending}_n"), F.col(f"{ending}_blocked")
            rows = rows.withColumns({f"{ending}_share": (bad + PRIOR_WEIGHT * share) / (n + PRIOR_WEIGHT), f"{ending}_known": F.log1p(n.cast("double"))})
        rows = rows.withColumns(features)
        names = [*features, *(f"{ending}_{what}" for ending in ("ending_1", "ending_2") for what in ("share", "known"))]
        return VectorAssembler(inputCols=names, outputCol="features").transform(rows)

    parts = 1_000_000
    keep = (F.pmod(draw, F.lit(2)) == 1) & (F.pmod(F.shiftright(draw, 1), F.lit(parts)) < int(parts * min(1.0, 2 * sample_size / total)) + 1)
    # Every tree reads the sample several times.
    sample = with_features(labelled.where(keep)).select("features", "blocked").persist(StorageLevel.MEMORY_AND_DISK)
    trees = GBTClassifier(labelCol="blocked", maxIter=TREES, maxDepth=DEPTH, seed=SEED).fit(sample)
    sample.unpersist()
    rest = trees.transform(with_features(judged))
    return rest.withColumn("block_score", vector_to_array("probability")[1])


def page_verdicts(spark, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "block_score")
