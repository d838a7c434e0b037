"""URL filtering against allow and block rules for hosts and paths.

A rule is a host and the start of a path. Every URL is expanded into the
expressions that a rule fitting it could have: each suffix of its host with
each start of its path. Expressions meet rules in an equality join on a short
hash prefix, so the rule table may be as large as the URLs; full digests then
settle chance hits and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules as host, start of path, verdict.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
PREFIX_DIGITS = 8
RULE_SCHEMA = "rule_host string, rule_path string, rule_verdict string"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path; both empty without a `://` or for a null."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.translate(
        F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def host_suffixes(host: Column) -> Column:
    """The host and every parent domain."""
    labels = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."),
    )


def digested(frame: DataFrame, host: str, path: str) -> DataFrame:
    """Add the digest of an expression and its short prefix. Hosts hold no slash, so the space is unambiguous."""
    return frame.withColumn("digest", F.sha2(F.concat_ws(" ", host, path), 256)).withColumn(
        "digest_prefix", F.substring("digest", 1, PREFIX_DIGITS)
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Each page's host, path, winning rule and verdict: (page_id, host, path, rule, verdict).

    `rules` has RULE_SCHEMA; one with a null is ignored. The longest fitting
    rule wins, by host and path together; among equally long ones the longer
    host, then block. URLs that no rule fits, null and broken ones among them,
    have a null rule and the `default` verdict. Repeated rows keep a row each;
    other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", "url").withColumns({"host": host, "path": path})
    rules = digested(rules.select("rule_host", "rule_path", "rule_verdict").dropna().distinct(), "rule_host", "rule_path")
    # Distinct lengths are bounded by the longest path in a rule, whatever the number of rules.
    lengths = [n for (n,) in rules.select(F.length("rule_path")).distinct().collect()]
    starts = F.filter(
        F.array(*(F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths)).cast("array<string>"),
        lambda start: start.isNotNull(),
    )
    expressions = (
        parts.where("host != ''")
        .select("host", "path")
        .distinct()
        .select("host", "path", F.explode(host_suffixes(F.col("host"))).alias("suffix"), starts.alias("starts"))
        .select("host", "path", "suffix", F.explode("starts").alias("start"))
    )
    hits = (
        digested(expressions, "suffix", "start")
        .join(rules.withColumnRenamed("digest", "rule_digest"), "digest_prefix")
        .where(F.col("digest") == F.col("rule_digest"))
    )
    precedence = F.struct(
        F.length(F.concat("rule_host", "rule_path")), F.length("rule_host"), F.col("rule_verdict") == "block"
    )
    best = hits.groupBy("host", "path").agg(
        F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "rule_verdict"), precedence).alias("best")
    )
    return parts.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The filter's verdict on the URL of every crawled page."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), spark.createDataFrame(RULES, RULE_SCHEMA))


#: The same verdicts by comparing every page with every rule.
PAGE_VERDICTS_SQL = r"""
WITH rules(rule_host, rule_path, rule_verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), rest AS (
    SELECT page_id, CASE WHEN instr(url, '://') > 0 THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest
    FROM pages
), parts AS (
    SELECT row_number() OVER () AS row_id, page_id,
           translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
    FROM rest
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(rule_verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules
    ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""
