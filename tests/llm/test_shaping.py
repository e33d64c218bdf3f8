"""Chat formatting, URL templates and source mixing on small made-up tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tapeworks.llm import chat, mixing, url_filter

# The conversations below are made up for the test.
MARKED = "\\### </turn>\n<turn assistant>&lt; &amp;lt; <|end|> ok"


def read_back(rendered):
    turns = rendered.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    return {r.conv_id: ([tuple(t) for t in r.turns], r.learned) for r in turns.collect()}


def test_events_fold_into_messages_and_read_back(spark):
    events = [
        (1, 0, "message", "user", MARKED),
        (1, 1, "message", "assistant", "Hel"),
        (1, 2, "delta", "assistant", "lo"),
        (1, 3, "regenerate", None, None),
        (1, 4, "delta", "assistant", MARKED),
        (1, 5, "delta", "assistant", "!"),
        (1, 6, None, "user<>&", "typo"),
        (1, 7, "edit", "user", "fixed "),
        (1, 7, "message", "assistant", ""),
        (2, 0, "message", None, None),
        (None, 0, "delta", "assistant", "late"),
        (3, 0, "message", "user", "same"),
        (3, 0, "message", "user", "same"),
    ]
    log = spark.createDataFrame(events, "conv_id long, seq long, kind string, role string, text string")
    got = read_back(chat.render(chat.final_messages(log)))
    assert got[1] == ([("user", MARKED), ("assistant", MARKED + "!"), ("user<>&", "fixed "), ("assistant", "")], MARKED + "!")
    assert got[2] == ([("", "")], "") and got[None] == ([("assistant", "late")], "late")
    assert got[3] == ([("user", "same")] * 2, "")
    assert chat.render(chat.final_messages(log.limit(0))).count() == 0


RULES = [url_filter.Rule("block", "bad.example"), url_filter.Rule("allow", "bad.example", "/ok/"), url_filter.Rule("block", "shop.example", "/ads/")]


def test_urls_are_judged_by_rule_then_template(spark):
    urls = [
        ("HTTP://Www.Bad.Example/OK/1?x", "www.bad.example", "/OK/1", "bad.example/", "block"),
        ("https://bad.example/ok/2#t", "bad.example", "/ok/2", "bad.example/ok/", "allow"),
        ("https://notbad.example/ok/2", "notbad.example", "/ok/2", None, "allow"),
        ("x://a?b://c/d", "a", "", None, "allow"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, RULES).collect()}
    assert got == {i: u[1:] for i, u in enumerate(urls)}
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0


def test_templates_learn_from_rules(spark):
    rules = [url_filter.Rule("block", "a.example", f"/offer/{i}") for i in range(1, 9)] + [url_filter.Rule("allow", "a.example", "/news/")]
    urls = [f"http://a.example/{kind}/{i}{j}/p{i}{j}/x/y" for kind in ("offer", "news") for i in range(10) for j in range(6)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = url_filter.judge_urls(pages, rules).collect()
    assert {r.template for r in got} == {"/offer/*/*/x/y", "/news/*/*/x/y"}
    assert {(r.template[:5], r.verdict) for r in got} == {("/offe", "block"), ("/news", "allow")}


def test_templates_tell_sections_apart_at_any_depth(spark):
    rules = [url_filter.Rule("block", "a.example", f"/a/b/c/d/e/ads/{i}") for i in range(1, 9)] + [url_filter.Rule("allow", "a.example", "/a/b/c/d/e/news/")]
    urls = [f"http://a.example/a/b/c/d/e/{kind}/{i}{j}/end" for kind in ("ads", "news") for i in range(10) for j in range(6)]
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert {(r.template, r.verdict) for r in got} == {("/a/b/c/d/e/ads/*/end", "block"), ("/a/b/c/d/e/news/*/end", "allow")}


@pytest.mark.parametrize("pages_each", [100, 3])
def test_small_blocked_sections_leave_their_siblings_allowed(spark, pages_each):
    rules = [url_filter.Rule("block", "big.example", "/s7/"), url_filter.Rule("block", "big.example", "/s8")]
    urls = [f"http://big.example/s{i}/{j}" for i in range(100) for j in range(pages_each)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_filter.judge_urls(pages, rules).collect()
    assert {r.path.split("/")[1] for r in got if r.verdict == "block"} == {"s7", "s8", *(f"s8{i}" for i in range(10))}
    assert all(r.rule for r in got if r.verdict == "block")


def test_water_filling_shares_what_clamped_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10, 3.0), ("b", 1000, 1.0), ("c", 100, 2.0), ("d", 0, 1.0)], "source string, source_size long, weight double")
    got = {r.source: r.target for r in mixing.water_fill(sizes, 600.0, 2.0).collect()}
    assert got == pytest.approx({"a": 20.0, "b": 380.0, "c": 200.0, "d": 0.0})
    assert sum(r.target for r in mixing.water_fill(sizes, 9999.0, 2.0).collect()) == 2220


def test_a_document_taken_in_part_keeps_its_line_breaks(spark):
    text = " one\n\ntwo\tthree  four\nfive "
    docs = spark.createDataFrame([(1, text, "a")], "doc_id long, text string, source string")
    mixed = mixing.mix(docs, spark.createDataFrame([("a", 1)], "source string, weight int"), 1.6, 2.0)
    got = {r.repetition: r.text for r in mixing.repeat_documents(mixed).collect()}
    assert got == {1: text, 2: " one\n\ntwo\tthree"}


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, " w" * (i % 17), ["a", "b", None][min(i % 4, 2)], "x") for i in range(400)] + [(7, " w" * 7, "b", "x")] * 3 + [(900, None, "a", "x"), (None, "w w", "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string").withColumn("epochs", F.lit("clash"))
    weights = spark.createDataFrame([("a", 3), ("b", 1), (None, 2)], "source string, weight int")
    mixed = mixing.mix(docs, weights, 1.5, 2.0).cache()
    for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size"), F.first("source_size").alias("source_size")).collect():
        assert abs(r.taken - r.target) <= 4 and r.size == r.source_size
    assert mixed.where("taken > 2 * size").count() == 0 and mixed.count() == len(rows)
    assert mixed.where("epochs = 'clash'").count() == len(rows)
    again = mixing.mix(docs.repartition(7), weights, 1.5, 2.0)
    assert mixed.exceptAll(again).count() == 0
    repeated = mixing.repeat_documents(mixed)
    taken = repeated.agg(F.sum(F.size(F.array_remove(F.split("text", " "), "")))).first()[0]
    assert taken == mixed.agg(F.sum("taken")).first()[0]
    assert mixing.mix(docs.limit(0), weights, 1.5, 2.0).count() == 0
