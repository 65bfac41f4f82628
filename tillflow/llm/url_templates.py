"""Judging URLs by rules, and where none fits, by the path template they belong to.

A host's paths form a tree.  At each level, segments that vary (numbers, codes, or one of many
names) become a wildcard, and so do branches whose labelled pages are as often bad as those of
their siblings.  What remains are templates such as ``/news/*/*``.  Each is judged by the share
of bad pages among its labelled ones, smoothed towards the share of its host.
"""

from __future__ import annotations

import functools
import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.columns import read

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Segments that are variable by their form: numbers, or long codes that hold digits, with or without an ending.
VARIABLE = r"^([0-9]+|(?=.*[0-9])[0-9A-Za-z_-]{8,})(\.[A-Za-z]{1,5})?$"
#: Names that a segment may take before the rarer ones count as variable.
NAMES = 50
#: Standard errors within which two shares of bad pages count as alike.
ALIKE = 2.0
#: Labelled pages that the host's own share weighs as much as.
PRIOR = 5.0


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    whole = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda group: F.coalesce(F.regexp_extract(url, whole, group), F.lit(""))
    return F.translate(part(1), CAPITALS, SMALL), part(2)


def fitting_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule ``host/path`` that fits the host or a parent domain and the path's beginning."""
    split = [(rule, *rule.partition("/")) for rule in sorted(rules, key=len, reverse=True)]
    fits = lambda domain, start: ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
    return F.coalesce(*(F.when(fits(domain, slash + start), rule) for rule, domain, slash, start in split))


def _first_template(path: Column) -> Column:
    """Path segments, variable ones as ``*``."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(segments, lambda s: F.when(s.rlike(VARIABLE), "*").otherwise(s))


def judged_templates(pages: DataFrame) -> DataFrame:
    """``(host, leaf, template, bad_share)`` from ``pages(host, leaf, bad)``; ``bad`` is null for unlabelled pages.

    ``leaf`` is the path's first template.  Pages are summed per leaf at once, so later steps
    handle templates only.  The tree is walked down level by level for as long as some branch has several leaves;
    a branch with one leaf left is a template.
    """
    tree = pages.groupBy("host", "leaf").agg(
        F.count("*").alias("pages"), F.count("bad").alias("labelled"), F.count_if("bad").alias("bad")
    ).withColumn("template", F.col("leaf"))
    tree, done = tree.checkpoint(), []
    for level in itertools.count(1):
        above = F.slice("template", 1, level - 1)
        branches = tree.withColumn("branch", above).where(F.size("template") >= level)
        forked = branches.groupBy("host", "branch").agg(F.count("*").alias("leaves")).where("leaves > 1")
        joined = tree.withColumn("branch", above).join(forked, ["host", "branch"], "left").checkpoint()
        open_ended = F.col("leaves").isNotNull() & (F.size("template") >= level)
        done.append(joined.where(~open_ended).select(*tree.columns))
        tree = joined.where(open_ended).select(*tree.columns)
        if tree.isEmpty():
            break
        segment = F.get("template", F.lit(level - 1))
        masked = F.transform("template", lambda s, i: F.when(i == level - 1, "*").otherwise(s))
        split = tree.withColumn("segment", segment).withColumn("masked", masked).withColumn("above", F.slice("template", 1, level - 1))
        names = split.where("segment is not null").groupBy("host", "above", "segment").agg(F.sum("pages").alias("of_name"))
        several = names.groupBy("host", "above").agg(F.count("*").alias("names"), F.sum("of_name").alias("of_all"))
        rare = names.join(several, ["host", "above"]).where(f"names > {NAMES} and of_name * {NAMES} < of_all").select("host", "above", "segment", F.lit(True).alias("rare"))
        own = split.groupBy("host", "masked", "segment").agg(F.sum("labelled").alias("n"), F.sum("bad").alias("k"))
        pooled = own.groupBy("host", "masked").agg(F.sum("n").alias("all_n"), F.sum("k").alias("all_k"))
        share = (F.col("all_k") + 1) / (F.col("all_n") + 2)
        distance = F.abs(F.col("k") / F.col("n") - share)
        alike = own.join(pooled, ["host", "masked"]).where(F.when(F.col("n") > 0, distance <= ALIKE * F.sqrt(share * (1 - share) / F.col("n"))).otherwise(True))
        alike = alike.select("host", "masked", "segment", F.lit(True).alias("alike"))
        joined = split.join(rare, ["host", "above", "segment"], "left").join(alike, ["host", "masked", "segment"], "left")
        merged = F.col("segment").isNotNull() & (F.col("rare").isNotNull() | F.col("alike").isNotNull())
        tree = joined.select("host", "leaf", "pages", "labelled", "bad", F.when(merged, F.col("masked")).otherwise(F.col("template")).alias("template")).checkpoint()
    tree = functools.reduce(DataFrame.unionByName, done).checkpoint()
    everywhere = tree.agg(((F.sum("bad") + 1) / (F.sum("labelled") + 2)).alias("share")).first().share or 0.5
    smoothed = lambda prior: (F.sum("bad") + PRIOR * prior) / (F.sum("labelled") + PRIOR)
    hosts = tree.groupBy("host").agg(smoothed(F.lit(everywhere)).alias("host_share"))
    judged = tree.join(hosts, "host").groupBy("host", "template").agg(smoothed(F.first("host_share")).alias("bad_share"))
    return tree.select("host", "leaf", "template").join(judged, ["host", "template"])


def judge_urls(pages: DataFrame, labels: DataFrame, rules: dict[str, str] | None = None, limit: float = 0.5) -> DataFrame:
    """``(page_id, host, path, rule, verdict, template, bad_share)`` for every row of ``pages(page_id, url)``.

    ``labels(page_id, bad)`` covers some pages, each once.  The longest fitting rule decides; pages
    without one are blocked if their template's share of bad pages is over ``limit``.  Null URLs and
    those without ``://`` have an empty host and path, and are judged like any others.
    """
    rules = RULES if rules is None else rules
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("leaf", _first_template(F.col("path")))
    templates = judged_templates(parts.join(labels.select("page_id", "bad"), "page_id", "left").select("host", "leaf", "bad"))
    rule = fitting_rule(F.col("host"), F.col("path"), list(rules)) if rules else F.lit(None).cast("string")
    verdict = F.coalesce(*(F.when(F.col("rule") == r, v) for r, v in rules.items()), F.when(F.col("bad_share") > limit, "block").otherwise("allow"))
    return parts.withColumn("rule", rule).join(templates, ["host", "leaf"], "left").select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "bad_share"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict for every crawled page.

    A page's URL ends in the number of the document it shows; that document's labels are the page's.
    """
    pages, labels = read(spark, data_dir, "pages").select("page_id", "url"), read(spark, data_dir, "labels")
    shown = F.regexp_extract(url_parts(F.col("url"))[1], r"/([0-9]{1,18})(\.html)?/?$", 1).try_cast("long")
    bad = F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))
    known = pages.select("page_id", shown.alias("doc_id")).join(labels.select("doc_id", bad.alias("bad")), "doc_id")
    return judge_urls(pages, known.groupBy("page_id").agg(F.max("bad").alias("bad")))
