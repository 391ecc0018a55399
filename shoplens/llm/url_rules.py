"""URL filtering by site rules and wildcard patterns.

A site rule such as ``example.com/en/`` fits a host with all its subdomains and every path that
starts with the rule's path; the longest fitting rule decides. URLs without a site rule are blocked
if a wildcard pattern fits, else allowed.

Rules are not tried one by one. Each is filed under the rarest of its literal tokens (runs of
letters and digits), as counted over the URLs at hand. A URL fetches only the rules filed under
its own tokens, and only those run their regular expressions.

Defined results: a NULL URL, or one without ``://``, has an empty host and path and is allowed;
repeated rows are judged alike; an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.tables import load_table

# (verdict, host and path)
SITE_RULES: tuple[tuple[str, str], ...] = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
# Pages without prose: logins, shops, searches, listings and adult or gambling sections. ``*``
# stands for any characters.
BLOCK_PATTERNS: tuple[str, ...] = (
    "*/login/*", "*/signup/*", "*/wp-login.php*", "*/cgi-bin/*", "*/cart/*", "*/checkout/*",
    "*/search?*", "*/tag/*/page/*", "*/porn/*", "*/xxx/*", "*/casino/*",
)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def literal_tokens(pattern: str) -> list[str]:
    """Runs of letters and digits that any fitting URL holds as whole tokens.

    A run next to ``*`` may be part of a longer one in the URL, so it doesn't count; nor does the
    last run of a prefix.
    """
    return re.findall(r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?![A-Za-z0-9*])", pattern)


def rule_table(spark: SparkSession, site_rules: Sequence[tuple[str, str]],
               block_patterns: Sequence[str]) -> DataFrame:
    """One row per rule: ``rule``, ``verdict``, ``site`` (a site rule), ``regex``, ``tokens``.

    A site rule is matched against host and path, a pattern against the URL after ``://``.
    """
    rows = [(rule, verdict, True, rf"^(?:[^/]*\.)?{re.escape(rule)}",
             literal_tokens(rule if rule[-1:] == "/" else f"{rule}*"))
            for verdict, rule in site_rules]
    rows += [(p, "block", False, "(?s)^" + ".*".join(map(re.escape, p.split("*"))) + "$",
              literal_tokens(p)) for p in block_patterns]
    return spark.createDataFrame(
        rows, "rule string, verdict string, site boolean, regex string, tokens array<string>")


def rare_token_index(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add ``token``, each rule's rarest literal token in ``tokens`` (one row per URL and token);
    rules without one get the empty token, which every URL holds."""
    literals = rules.select("rule", "site", F.explode_outer("tokens").alias("token"))
    counts = (tokens.join(F.broadcast(literals.select("token").distinct()), "token")
              .groupBy("token").agg(F.count("*").alias("n")))
    rarest = literals.join(counts, "token", "left").groupBy("rule", "site").agg(
        F.coalesce(F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), "token")), F.lit(""))
        .alias("token"))
    return rules.join(rarest, ["rule", "site"])


def judge_urls(pages: DataFrame, site_rules: Sequence[tuple[str, str]] = SITE_RULES,
               block_patterns: Sequence[str] = BLOCK_PATTERNS, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Per row its id, ``host``, ``path``, the deciding site ``rule`` (or NULL), ``verdict`` and
    the wildcard ``pattern`` that blocked it, if any. Each distinct URL is judged once.

    The rules are arguments, so their table is as small as the call that names them.
    """
    urls = pages.select(F.col(url_col).alias("url")).where("url like '%://%'").distinct()
    parts = urls.select("url", F.concat(url_host(F.col("url")), url_path(F.col("url"))).alias("page"),
                        F.regexp_replace("url", r"^(?s:.*?)://", "").alias("rest"))
    # The host of the whole rest is lower-cased for the patterns' sake too.
    found = F.regexp_extract_all("page", F.lit("[A-Za-z0-9]+"), 0)
    more = F.regexp_extract_all("rest", F.lit("[A-Za-z0-9]+"), 0)
    tokens = parts.select("url", "page", "rest", F.explode(
        F.array_union(F.array_union(found, more), F.array(F.lit("")))).alias("token"))
    index = rare_token_index(rule_table(pages.sparkSession, site_rules, block_patterns), tokens)
    fits = F.when(F.col("site"), F.expr("page rlike regex")).otherwise(F.expr("rest rlike regex"))
    hits = tokens.join(F.broadcast(index), "token").where(fits)
    longest = F.struct(F.length("rule"), F.col("rule"))
    judged = hits.groupBy("url").agg(
        F.max_by(F.when(F.col("site"), F.struct("rule", "verdict")), F.when(F.col("site"), longest)).alias("_site"),
        F.max_by(F.when(~F.col("site"), F.col("rule")), F.when(~F.col("site"), longest)).alias("_pattern"))
    rows = pages.select(F.col(id_col), F.col(url_col).alias("url")).join(judged, "url", "left")
    by_pattern = F.when(F.col("_pattern").isNotNull(), "block").otherwise("allow")
    return rows.select(
        id_col, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
        F.col("_site.rule").alias("rule"), F.coalesce("_site.verdict", by_pattern).alias("verdict"),
        F.when(F.col("_site").isNull(), F.col("_pattern")).alias("pattern"))


def run_url_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Judge the URL of every page."""
    return judge_urls(load_table(spark, input_dir, "pages"))
