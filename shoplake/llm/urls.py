"""URL filtering by path templates.

Each host's paths form a tree.  Segments that vary from page to page become wildcards:
those that look like ids, and those under a node with many children that hardly repeat.
What remains are templates such as ``/en/*``.  A listed rule decides the urls it fits.
These urls also serve as labels: a template whose labelled urls are mostly blocked is
rejected for the urls that no rule fits.

Few labels say little, so a template's purity is smoothed towards a prior, and sibling
templates whose shares of allowed urls don't differ significantly are merged and judged
by their joint labels.  A template without labels is judged by its siblings' labels, or
else by those in the nearest branch above it that has any.  Hosts without labels keep the
prior.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.storage import materialize
from shoplake.sources.tables import read_table

# (verdict, host and path); a rule also fits all subdomains of its host.
RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Numbers (also as file names), dates, long hexadecimal strings, four digits in a row.
VARIABLE = r"^[0-9._-]+([.][a-z]+)?$|^[0-9a-fA-F-]{12,}$|[0-9]{4}"


def url_host(url: Column) -> Column:
    """Host of a url with A-Z lowered; empty without ``://`` and for null."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), CAPITALS, SMALL), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a url up to its query or fragment; empty without ``://`` and for null."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits, as written, or null."""
    found = F.lit(None).cast("string")
    for _, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = F.endswith(F.concat(F.lit("."), host), F.lit("." + domain)) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, id_col: str = "page_id",
               url_col: str = "url", least_children: int = 20, prior: float = 0.7,
               strength: float = 5.0, least_purity: float = 0.5, deviations: float = 2.0) -> DataFrame:
    """Verdict for every url: (``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template``, ``purity``).

    One row per input row.  A node's children become a wildcard if there are at least
    ``least_children`` of them with fewer than three urls each on average.  This goes on
    level by level, below wildcards too, until no node has enough urls for another.  A
    template is rejected if its purity, smoothed by ``strength`` imagined labels of which a
    share ``prior`` is allowed, is under ``least_purity``.
    """
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    named = F.transform(segments, lambda s: F.when(s.rlike(VARIABLE), F.lit("*")).otherwise(s))
    parsed = materialize(
        pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"),
                     url_path(F.col(url_col)).alias("path"))
        .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
        .withColumn("parts", named), "urls")

    shaped, fixed = parsed, F.col("child") != "*"
    for level in count():
        shaped = shaped.withColumn("node", F.array_join(F.slice("parts", 1, level), "/"))
        nodes = (shaped.select("host", "node", F.get("parts", F.lit(level)).alias("child")).filter("child is not null")
                 .groupBy("host", "node", "child").count()
                 .groupBy("host", "node").agg(F.count(F.when(fixed, 1)).alias("children"), F.sum("count").alias("all_urls"),
                                              F.sum(F.when(fixed, F.col("count"))).alias("urls"))
                 .filter(F.col("all_urls") >= least_children).checkpoint())
        if nodes.isEmpty():
            break
        varying = (nodes.filter((F.col("children") >= least_children) & (F.col("urls") < 3 * F.col("children")))
                   .select("host", "node", F.lit(True).alias("varies")))
        shaped = shaped.join(varying, ["host", "node"], "left").withColumn("parts", F.transform(
            "parts", lambda s, k: F.when(F.col("varies") & (k == level), F.lit("*")).otherwise(s))).drop("varies")
    shaped = materialize(shaped.select("page_id", "host", "path", "rule", F.concat(
        F.lit("/"), F.array_join("parts", "/")).alias("template")), "url_templates")

    blocked = [rule for verdict, rule in rules if verdict == "block"]
    is_blocked = F.col("rule").isin(blocked)
    labels = (shaped.groupBy("host", "template")
              .agg(F.count(F.when(~is_blocked, 1)).alias("good"), F.count(F.when(is_blocked, 1)).alias("bad"))
              # Siblings differ in their last fixed segment alone.
              .withColumn("family", F.regexp_replace("template", r"[^/*]+((?:/\*+)*)$", "?$1")).checkpoint())
    labelled, total = F.col("good") + F.col("bad"), F.col("all_good") + F.col("all_bad")
    joint = labels.groupBy("host", "family").agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
    fixed = F.filter(F.split("template", "/"), lambda s: s != "")
    above = F.transform(F.sequence(F.lit(0), F.size(fixed)), lambda k: F.struct(
        k.alias("level"), F.array_join(F.slice(fixed, 1, k), "/").alias("branch")))
    branches = (labels.filter(labelled > 0).select("host", "good", "bad", F.inline(above)).groupBy("host", "branch")
                .agg(F.sum("good").alias("near_good"), F.sum("bad").alias("near_bad")))
    nearest = (labels.filter(labelled == 0).select("host", "template", F.inline(above)).join(branches, ["host", "branch"])
               .groupBy("host", "template").agg(F.max_by(F.struct("near_good", "near_bad"), "level").alias("near")))
    share = (F.col("all_good") + 1) / (total + 2)
    similar = F.abs(F.col("good") - share * labelled) <= deviations * F.sqrt(share * (1 - share) * labelled)
    pick = lambda own, all_, near: (F.when(total == 0, F.coalesce(F.col(near), F.lit(0)))
                                    .when(similar, F.col(all_)).otherwise(F.col(own)))
    good, bad = pick("good", "all_good", "near.near_good"), pick("bad", "all_bad", "near.near_bad")
    purity = (labels.join(joint, ["host", "family"]).join(nearest, ["host", "template"], "left")
              .select("host", "template", ((good + strength * prior) / (good + bad + strength)).alias("purity")))

    verdict = (F.when(is_blocked, F.lit("block")).when(F.col("rule").isNotNull(), F.lit("allow"))
               .when(F.col("purity") < least_purity, F.lit("block")).otherwise(F.lit("allow")))
    return (shaped.join(purity, ["host", "template"])
            .select("page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "purity"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether to crawl each page, by the listed rules and by its host's path templates."""
    return judge_urls(read_table(spark, sf_dir, "pages"))
