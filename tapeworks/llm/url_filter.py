"""URL filter: rules first, then templates learned from what the rules decide.

The pages of each host form a tree of path segments.  Walking down from the
root, a segment stays literal if its pages are blocked clearly more or less
often than those of its siblings; all other segments, such as numbers and
titles, become ``*``, which also merges branches that behave alike.  The path of
wildcards and literals is a page's template.  Pages that a rule judges are the
labelled examples: a template is rejected when its blocked share is high, with
each page that no rule judges counted at the share of all examples.  Only
DataFrame functions are used.
"""

from __future__ import annotations

import itertools
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.operators.joins import join_small
from tapeworks.session import shared_root

#: A literal segment has at least this many pages.
LITERAL_PAGES = 5
#: One without labelled pages also has at least this share of its branch's pages.
LITERAL_SHARE = 0.02
#: Standard errors by which a branch must differ from its siblings to stay apart.
APART = 2.0
#: Examples at the overall blocked share that are added to each template.
PRIOR_PAGES = 4.0
#: Templates with a smoothed blocked share above this are rejected.
REJECT_ABOVE = 0.8

URL_PARTS = r"^(?s:.*?)://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """Allow or block a host with its subdomains, for paths with a given start."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self) -> Column:
        own_host = (F.col("host") == self.host) | F.col("host").endswith("." + self.host)
        return own_host & F.col("path").startswith(self.path)


def split_urls(pages: DataFrame) -> DataFrame:
    """(page_id, host, path) of each page; both empty for null urls and urls without ``://``."""
    url = F.coalesce("url", F.lit(""))
    host = F.translate(F.regexp_extract(url, URL_PARTS, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.select("page_id", host.alias("host"), F.regexp_extract(url, URL_PARTS, 2).alias("path"))


def apply_rules(urls: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` of the longest rule that fits, null where none does."""
    no_text = F.lit(None).cast("string")
    name = verdict = no_text
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        name = F.when(rule.fits(), rule.host + rule.path).otherwise(name)
        verdict = F.when(rule.fits(), rule.verdict).otherwise(verdict)
    return urls.withColumns({"rule": name, "rule_verdict": verdict})


def _examples() -> list[Column]:
    return [F.count("*").alias("pages"), F.count("rule_verdict").alias("labelled"), F.count_if(F.col("rule_verdict") == "block").alias("blocked")]


def _literal_segments(nodes: DataFrame) -> DataFrame:
    """Segments (host, template, segment) that stay apart from their siblings."""
    parent = ["host", "template"]
    branches = nodes.where("segment is not null").groupBy(*parent, "segment").agg(*_examples())
    totals = branches.groupBy(*parent).agg(*[F.sum(c).alias(f"all_{c}") for c in ("pages", "labelled", "blocked")])
    both = branches.where(F.col("pages") >= LITERAL_PAGES).join(totals, parent)
    others, rest = F.col("all_labelled") - F.col("labelled"), F.col("all_blocked") - F.col("blocked")
    pooled = F.col("all_blocked") / F.col("all_labelled")
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("labelled") + 1 / others))
    differs = F.abs(F.col("blocked") / F.col("labelled") - rest / others) > APART * error
    evidence = F.when((F.col("labelled") > 0) & (others > 0), differs).otherwise((F.col("labelled") > 0) | (others > 0))
    alone = F.col("pages") == F.col("all_pages")
    known = (F.col("labelled") > 0) | (F.col("pages") >= LITERAL_SHARE * F.col("all_pages"))
    return both.where(known & (alone | evidence)).select(*parent, "segment", F.lit(True).alias("literal"))


def templates(judged: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, rule_verdict, template) for pages with rules applied."""
    shared_root(judged.sparkSession)
    nodes = judged.withColumn("segments", F.array_remove(F.split("path", "/"), "")).withColumn("template", F.lit(""))
    for depth in itertools.count():
        nodes = nodes.withColumn("segment", F.get("segments", F.lit(depth))).checkpoint()
        going_on = nodes.where("segment is not null").groupBy("host", "template").count()
        if going_on.where(F.col("count") >= LITERAL_PAGES).isEmpty():
            break
        literal = _literal_segments(nodes).checkpoint()
        nodes = join_small(nodes, literal, ["host", "template", "segment"], "left", small_rows=literal.count())
        step = F.when(F.col("segment").isNull(), "").when(F.col("literal"), F.concat(F.lit("/"), "segment")).otherwise("/*")
        nodes = nodes.withColumn("template", F.concat("template", step)).drop("segment", "literal")
    # No branch has the pages for another literal segment, however deep its paths go on.
    rest = F.repeat(F.lit("/*"), F.greatest(F.size("segments") - depth, F.lit(0)))
    return nodes.withColumn("template", F.concat("template", rest)).drop("segments", "segment").checkpoint()


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, blocked_share`` for each page.

    The verdict is the longest fitting rule's, else that of the page's
    template.  Pages without a host share one empty host, and repeated rows
    count as often as they occur.
    """
    nodes = templates(apply_rules(split_urls(pages), rules))
    counts = nodes.groupBy("host", "template").agg(*_examples()).checkpoint()
    overall = counts.agg(F.sum("blocked") / F.greatest(F.sum("labelled"), F.lit(1))).first()[0] or 0.0
    unknown = F.col("pages") - F.col("labelled") + PRIOR_PAGES
    share = (F.col("blocked") + unknown * min(overall, 0.5)) / (F.col("labelled") + unknown)
    scores = counts.select("host", "template", share.alias("blocked_share"))
    scored = join_small(nodes, scores, ["host", "template"], small_rows=scores.count())
    verdict = F.coalesce("rule_verdict", F.when(F.col("blocked_share") > REJECT_ABOVE, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "blocked_share")
