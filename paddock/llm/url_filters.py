"""Allow and block decisions for web addresses, carried over redirects.

Rules name a host and a path.  A page that no rule fits shares the fate of the
pages it is equivalent to: those linked with it by redirects and canonical
links, directly or through others.  All work is done by DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.components import connected_components
from paddock.llm.tables import stored, table

#: Verdict, host, path prefix.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\?[^#]*)?"

# Host, path and rule of each page by the rules above, as DuckDB SQL over `pages`.
PAGE_RULES_SQL = r"""
WITH rules(rule_verdict, rule_host, rule_path) AS (VALUES
    ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), cut AS (
    SELECT page_id, CASE WHEN instr(url, '://') > 0 THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest FROM pages
), parts AS (
    SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path FROM cut
)
SELECT page_id, any_value(host) AS host, any_value(path) AS path,
    max_by(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
    coalesce(max_by(rule_verdict, length(rule_host || rule_path)), 'allow') AS verdict
FROM parts LEFT JOIN rules
    ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
GROUP BY page_id
"""


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """The part after the first `://`, A-Z lower-cased; empty where there is none."""
    return F.coalesce(_ascii_lower(F.regexp_extract(url, ADDRESS, 1)), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def address_of(url: Column) -> Column:
    """Host, path and query: what stays the same under any scheme and fragment; null without a host."""
    return F.when(F.length(host_of(url)) > 0, F.concat(host_of(url), path_of(url), F.regexp_extract(url, ADDRESS, 3)))


def _attribute(tag: Column, pattern: str) -> Column:
    found = F.regexp_extract(tag, pattern, 1)
    return F.when(F.length(found) > 0, F.replace(found, F.lit("&amp;"), F.lit("&")))


def _absolute(target: Column, url: Column) -> Column:
    """`target` as seen from the page at `url`."""
    host = host_of(url)
    folder = F.regexp_extract(F.when(path_of(url) == "", "/").otherwise(path_of(url)), "^.*/", 0)
    return (F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(target.startswith("//"), F.concat(F.lit("http:"), target))
            .when(target.startswith("/"), F.concat(F.lit("http://"), host, target))
            .otherwise(F.concat(F.lit("http://"), host, folder, target)))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Addresses `a`, `b` joined by a page's canonical link or its refresh redirect."""
    url, html = F.col(url_col), F.col(html_col)
    canonical = F.regexp_extract(html, r"(?i)<link\b[^>]*\bcanonical\b[^>]*>", 0)
    refresh = F.regexp_extract(html, r"(?i)<meta\b[^>]*\brefresh\b[^>]*>", 0)
    targets = F.array(_attribute(canonical, r"(?i)\bhref\s*=\s*[\"']?\s*([^\"'\s>]+)"),
                      _attribute(refresh, r"(?i)\burl\s*=\s*[\"']?\s*([^\"'\s>]+)"))
    return (pages.select(url.alias("from_url"), F.explode(targets).alias("target"))
            .where("target IS NOT NULL")
            .select(address_of(F.col("from_url")).alias("a"), address_of(_absolute(F.col("target"), F.col("from_url"))).alias("b"))
            .where("a IS NOT NULL AND b IS NOT NULL AND a != b"))


def fitting_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """`host`, `path`, `rule`, `rule_verdict` for those places that a rule fits.

    A rule fits its host and every subdomain, on paths that start with its
    own.  The longest wins; between equally long ones, one that allows."""
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fits = (places.select("host", "path", F.explode(F.array_distinct(above)).alias("rule_host"))
            .join(rules, "rule_host").where(F.col("path").startswith(F.col("rule_path"))))
    rule = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(rule), (F.col("rule_verdict") == "allow").alias("allows"), rule.alias("rule"), "rule_verdict"))
    return fits.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.rule_verdict")


def judge_pages(pages: DataFrame, rules: DataFrame, links: DataFrame,
                id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """`id`, `host`, `path`, `rule`, `verdict` for each row of `pages`.

    `rules` has rule_verdict, rule_host, rule_path; `links` has addresses a, b.
    A rule's own verdict always stands.  An address without a rule is blocked
    if a block rule fits an address equivalent to it and no allow rule fits any
    of them; otherwise it is allowed.  A null address, or one without `://`,
    has empty parts and is allowed.  Repeated rows get equal verdicts."""
    links = stored(links.select("a", "b").distinct(), "page-links")
    url = F.col(url_col)
    judged = pages.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"),
                          address_of(url).alias("address"))
    groups = connected_components(links)
    ends = groups.select(F.concat(F.lit("x://"), F.col("node")).alias("u"), "node", "component")
    known = ends.select(host_of(F.col("u")).alias("host"), path_of(F.col("u")).alias("path"), "node", "component")
    places = judged.select("host", "path").union(known.select("host", "path")).distinct()
    ruled = stored(fitting_rules(places, rules), "page-rules")
    fate = (known.join(ruled, ["host", "path"]).groupBy("component")
            .agg(F.bool_and(F.col("rule_verdict") == "block").alias("all_block")).where("all_block"))
    blocked = known.join(fate, "component", "left_semi").select(F.col("node").alias("address"), F.lit(True).alias("alias_blocked"))
    return (judged.join(ruled, ["host", "path"], "left").join(blocked, "address", "left")
            .select("id", "host", "path", "rule",
                    F.coalesce("rule_verdict", F.when(F.col("alias_blocked"), "block").otherwise("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block for every page, by `RULES` and the links that the pages state."""
    pages = table(spark, root, "pages")
    names = ("rule_verdict", "rule_host", "rule_path")
    rules = spark.range(1).select(F.inline(F.array(*(
        F.struct(*(F.lit(v).alias(c) for c, v in zip(names, rule))) for rule in RULES))))
    return judge_pages(pages, rules, page_links(pages)).withColumnRenamed("id", "page_id")
