"""Deciding on URLs by curated rules, and elsewhere by path templates that learn from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.session import stored


RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))
DEPTH = 4
VARIABLE = "*"
NUMBER = r"^[0-9]+([.]\w+)?$"


def url_part(url: Column, group: int) -> Column:
    """Host (1) or path (2) of a URL; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule ``host/path`` that fits: its host or a subdomain, and a path that starts with its path."""
    fits = []
    for _, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        domain, _, start = rule.partition("/")
        inside = (host == domain) | host.endswith("." + domain)
        fits.append(F.when(inside & path.startswith("/" + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def path_templates(urls: DataFrame, fan: int = 16, repeats: int = 8) -> DataFrame:
    """Add ``template``, the path with variable segments replaced by ``*``, and ``nodes``, the templates from the host's root down to it.

    The tree grows from each host's root. A number is always variable, whatever ending it has. Below a
    node, all segments are variable if there are more than ``fan`` different ones that come up fewer than
    ``repeats`` times on average, as titles do. What follows the first ``DEPTH`` segments counts as one more.
    """
    urls = urls.withColumn("_segments", F.split("path", "/", DEPTH + 2)).withColumns({"template": F.lit(""), "nodes": F.array(F.lit(""))})
    for level in range(2, DEPTH + 3):
        urls = urls.withColumn("_segment", F.get("_segments", F.lit(level - 1)))
        nodes = (urls.where("_segment is not null").groupBy("host", "template")
                 .agg(F.approx_count_distinct("_segment").alias("_kinds"), F.count("*").alias("_rows"))
                 .select("host", "template", ((F.col("_kinds") > fan) & (F.col("_rows") < repeats * F.col("_kinds"))).alias("_variable")))
        name = F.when(F.col("_variable") | F.col("_segment").rlike(NUMBER), F.lit(VARIABLE)).otherwise(F.col("_segment"))
        grown = F.when(F.col("_segment").isNull(), F.col("template")).otherwise(F.concat("template", F.lit("/"), name))
        urls = (urls.join(nodes, ["host", "template"], "left")
                .withColumn("template", grown).drop("_variable")
                .withColumn("nodes", F.when(F.col("_segment").isNull(), F.col("nodes")).otherwise(F.array_append("nodes", F.col("template")))))
    return urls.drop("_segments", "_segment")


def template_purity(urls: DataFrame, base: float, strength: float) -> DataFrame:
    """Smoothed share of blocked URLs for each host's templates (``host``, ``template``, ``blocked_share``).

    ``urls`` has ``bad``: 1, 0 or, where unknown, null. ``n_labels`` counts the labelled URLs of the host. Shares are settled from the
    root down: each node's is smoothed towards its parent's, and the root's towards ``base``, with the weight of
    ``strength`` URLs. Branches that differ from their parent by no more than chance (two standard errors) are merged and share its value.
    """
    leaves = urls.groupBy("host", "template", "nodes").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    steps = leaves.select("host", "template", "n", "bad", F.posexplode("nodes").alias("level", "node"))
    sums = steps.groupBy("host", "level", "node").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    chains = (steps.drop("n", "bad").join(sums, ["host", "level", "node"]).groupBy("host", "template")
              .agg(F.sort_array(F.collect_list(F.struct("level", "n", "bad"))).alias("chain")))

    def settled(above: Column, node: Column) -> Column:
        chance = 2 * F.sqrt(node["n"] * above * (1 - above))
        alike = (node["level"] > 0) & (F.abs(node["bad"] - node["n"] * above) <= chance)
        return F.when(alike, above).otherwise((node["bad"] + strength * above) / (node["n"] + strength))

    return chains.select("host", "template", F.aggregate("chain", F.lit(float(base)), settled).alias("blocked_share"),
                         F.col("chain")[0]["n"].alias("n_labels"))


def url_verdicts(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, threshold: float = 0.5,
                 base: float = 0.2, strength: float = 10.0) -> DataFrame:
    """Allow or block every page by its URL.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored. Returns one row for each input row:
    ``page_id``, ``host`` (A-Z lower-cased), ``path``, ``rule`` (the longest rule that fits, else null), ``verdict``,
    and the ``template`` of the path with its ``blocked_share`` and the host's ``n_labels``. A URL that is null or has no ``://`` has an empty
    host and path and is judged like any other.

    Where a rule fits, it decides. The URLs that rules decide are also the labelled examples from
    which each host's path templates learn: others are blocked if ``threshold`` or more of their
    template counts as blocked.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    urls = pages.select("page_id", F.translate(url_part(F.col("url"), 1), upper, lower).alias("host"), url_part(F.col("url"), 2).alias("path"))
    urls = urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocked = [rule for verdict, rule in rules if verdict == "block"]
    urls = urls.withColumn("bad", F.when(F.col("rule").isNotNull(), F.col("rule").isin(blocked).cast("int")))
    urls = stored(path_templates(urls), "url-templates")
    learned = F.when(F.col("blocked_share") >= threshold, "block").otherwise("allow")
    ruled = F.when(F.col("bad") == 1, "block").when(F.col("bad") == 0, "allow")
    return (urls.join(template_purity(urls, base, strength), ["host", "template"])
            .select("page_id", "host", "path", "rule", F.coalesce(ruled, learned).alias("verdict"), "template", "blocked_share", "n_labels"))
