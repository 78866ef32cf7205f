"""Allow and block rules for URLs, matched by a range join.

A rule covers a domain with all its subdomains and every path that starts with the
rule's. Written as ``<domain, labels reversed>?<path>`` (no host holds a ``?``), a rule
is a prefix, so it covers one interval of the sorted keys, and intervals are nested or
disjoint. In one sorted sweep over rules and URLs, the rule opened last before a URL
therefore carries every rule still open there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.asof import carry_before
from tidewater.operators.joins import splittable
from tidewater.session import read_table

# host, path, verdict
SITE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in
    lower case; '' without ``://`` or for null."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; '' without ``://`` or for null."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(domain_labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(domain_labels, "."), F.lit("?"), path)


def judge(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``rule`` (``host/path`` text of the longest fitting rule, else null) and
    ``verdict`` to ``urls`` (any columns, with host and path; columns of these names are replaced).

    ``rules`` has host, path and verdict. Of rules with equal host and path the greatest
    verdict holds (block before allow); rules with a null part are ignored. Each distinct
    (host, path) is looked up once, under the key of each domain that encloses it, so a
    popular page or host costs one lookup. Without rules every URL gets the default.
    """
    opened = (rules.where("host is not null and path is not null and verdict is not null")
              .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
              .withColumn("labels", F.reverse(F.split("host", r"\.", -1)))
              .withColumn("key", _key(F.col("labels"), F.col("path"))))
    item = F.struct(F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"), "key",
                    F.concat("host", "path").alias("rule"), "verdict").alias("item")
    # the stack of each rule: itself and the rules of its domain whose path starts its own
    prefixes = opened.select("key", F.explode(F.expr(
        "transform(sequence(0, length(path)), n -> left(key, length(key) - n))")).alias("outer_key"))
    stacks = (prefixes.join(opened.select(F.col("key").alias("outer_key"), item), "outer_key")
              .groupBy("key").agg(F.collect_list("item").alias("stack")))
    places = (urls.select("host", "path").distinct()
              .withColumn("labels", F.reverse(F.split("host", r"\.", -1)))
              .withColumn("n", F.explode(F.expr("sequence(1, size(labels))")))
              .select(_key(F.expr("slice(labels, 1, n)"), F.col("path")).alias("key"), "host", "path"))
    one = F.lit(0).alias("key")
    carried = carry_before(
        stacks.select(one, F.struct(F.col("key").alias("at"), F.lit(0).alias("turn")).alias("order"),
                      F.col("stack").alias("value")),
        places.select(one, F.struct(F.col("key").alias("at"), F.lit(1).alias("turn")).alias("order"),
                      F.struct("host", "path", F.col("key").alias("at")).alias("lookup_id")))
    fitting = F.array_max(F.filter("carried", lambda r: F.col("lookup_id.at").startswith(r["key"])))
    found = (carried.select("lookup_id.host", "lookup_id.path", fitting.alias("best"))
             .groupBy("host", "path").agg(F.max("best").alias("best")))
    return (urls.join(splittable(found), ["host", "path"], "left")
            .select(*[urls[c] for c in urls.columns if c not in ("host", "path", "rule", "verdict")], "host", "path",
                    F.col("best.rule").alias("rule"),
                    F.coalesce(F.col("best.verdict"), F.lit(default)).alias("verdict")))


def judge_pages_job(spark: SparkSession, data_dir: str,
                    rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Verdict on the URL of every crawled page under ``rules`` (default SITE_RULES)."""
    table = spark.createDataFrame(SITE_RULES if rules is None else rules, "host string, path string, verdict string")
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    return judge(pages, table)
