"""Allowing and blocking web pages by host and path rules, as a sorted sweep."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """(verdict, host, path) rules as a table."""
    if not rules:
        return spark.range(0).select(*(F.lit("").alias(c) for c in ("verdict", "host", "path")))
    rows = [F.struct(F.lit(v).alias("verdict"), F.lit(h).alias("host"), F.lit(p).alias("path")) for v, h, p in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge every page's url by the longest rule that fits it.

    ``rules`` holds (verdict, host, path). A rule fits its host and all subdomains where the
    url's path starts with the rule's; of several the longest (host and path together) wins, and
    a url that none fits gets ``default``. Takes (page_id, url) and returns page_id, url, host,
    path, rule (host and path as one string, or null) and verdict, one row per input row. A null
    url, or one without ``://``, has an empty host and path.

    With its labels reversed, a host's subdomains are the interval of keys that start with it,
    and such intervals nest or are apart. Urls and interval bounds are sorted by key together
    and swept once; each bound brings the stack of rules that are open from there on. Urls are
    dealt out by a hash, so no host is too large for a task; the bounds, two for each host that
    has a rule, go to every task, as a rule list is configuration that people keep.
    """
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    urls = pages.select(
        "page_id",
        "url",
        F.translate(F.regexp_extract(url, split, 1), capitals, capitals.lower()).alias("host"),
        F.regexp_extract(url, split, 2).alias("path"),
        F.pmod(F.xxhash64("page_id", "url"), F.lit(parts)).cast("int").alias("part"),
    ).withColumn("key", _reversed(F.col("host")))
    bounds = _bounds(rules).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    swept = Window.partitionBy("part").orderBy("key", F.col("open").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    stack = F.last("open", ignorenulls=True).over(swept)
    both = urls.withColumn("is_url", F.lit(True)).unionByName(bounds, allowMissingColumns=True)
    fitting = F.filter("stack", lambda rule: F.startswith(F.col("path"), rule["path"]))
    judged = both.withColumn("stack", stack).filter("is_url").withColumn("won", F.array_max(fitting))
    return judged.select(
        "page_id", "url", "host", "path", F.col("won.rule").alias("rule"), F.coalesce("won.verdict", F.lit(default)).alias("verdict")
    )


def _reversed(host: Column) -> Column:
    """``www.example.org`` as ``org.example.www.``: a host's subdomains start with its own key."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _bounds(rules: DataFrame) -> DataFrame:
    """(key, open): the rules that are open from each interval bound on."""
    rule = F.struct(
        F.length(F.concat("host", "path")).alias("size"),
        F.length("host").alias("host_size"),
        F.concat("host", "path").alias("rule"),
        "verdict",
        "path",
    )
    own = rules.groupBy(_reversed(F.col("host")).alias("key")).agg(F.collect_list(rule).alias("rules"))
    labels = F.split("key", r"\.")
    above = F.transform(
        F.sequence(F.lit(1), F.size(labels) - 1), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit("."))
    )
    nested = own.select("key", F.explode(above).alias("outer")).join(own.select(F.col("key").alias("outer"), "rules"), "outer")
    stacks = nested.groupBy("key").agg(
        F.flatten(F.collect_list("rules")).alias("inside"),
        F.flatten(F.collect_list(F.when(F.col("outer") != F.col("key"), F.col("rules")))).alias("outside"),
    )
    after = F.concat(F.expr("left(key, length(key) - 1)"), F.lit("/"))  # "/" is the character after "."
    bound = lambda key, stack: F.struct(key.alias("key"), F.col(stack).alias("open"))
    return stacks.select(F.inline(F.array(bound(F.col("key"), "inside"), bound(after, "outside"))))
