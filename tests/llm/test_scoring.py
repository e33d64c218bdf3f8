"""Quality model, language labels and personal data on small made-up texts."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tapeworks.llm import crf, language_id, pii, quality
from tapeworks.llm.ngrams import FlatTexts

GOOD = [f"the {a} {b} sat on the {c} and saw the {b}." for a in ("old", "red", "big") for b in ("cat", "dog", "hen", "fox") for c in ("mat", "log", "bed")]


def docs_frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, perplexity string")


def kneser_ney(texts):
    """A direct restatement of the model, as a function (context, character) -> probability."""
    counts = {4: Counter()}
    for text in texts:
        units = "\0\0\0" + text
        counts[4].update(units[i - 3 : i + 1] for i in range(3, len(units)))
    for order in (3, 2, 1):
        counts[order] = Counter(gram[1:] for gram in counts[order + 1])
    discounts = {}
    for order, table in counts.items():
        n1, n2, n3, n4 = (sum(v == i for v in table.values()) for i in (1, 2, 3, 4))
        if all((n1, n2, n3, n4)):
            y = n1 / (n1 + 2 * n2)
            raw = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
            discounts[order] = [min(max(d, 0.05), i - 0.05) for i, d in enumerate(raw, 1)]
        else:
            discounts[order] = [0.5, 0.75, 0.9]

    def p(context, char):
        order = len(context) + 1
        lower = p(context[1:], char) if context else 1 / 65536
        after = {g: n for g, n in counts[order].items() if g[:-1] == context}
        if not after:
            return lower
        take = lambda n: discounts[order][min(n, 3) - 1]
        total = sum(after.values())
        own = after.get(context + char, 0)
        return (own - take(own) if own else 0) / total + sum(map(take, after.values())) / total * lower

    return p


@pytest.mark.parametrize("shard_rows", [quality.SHARD_ROWS, 40])
def test_perplexity_equals_direct_model(spark, shard_rows):
    asked = ["the cat sat", "xyz the", "é😀", "", None]
    model = quality.train(spark.createDataFrame([(t,) for t in GOOD], "text string"))
    docs = docs_frame(spark, [(i, t, None, "clash") for i, t in enumerate(asked)])
    got = {r.doc_id: r.perplexity for r in quality.with_perplexity(docs, model, "perplexity", shard_rows).collect()}
    p = kneser_ney(GOOD)
    for i, text in enumerate(asked[:2]):
        units = "\0\0\0" + text
        expected = math.exp(-sum(math.log(p(units[k - 3 : k], units[k])) for k in range(3, len(units))) / len(text))
        assert got[i] == pytest.approx(expected, rel=1e-4)
    assert got[2] > 1000 and got[3] is None and got[4] is None


def test_classify_keeps_good_and_rejects_junk(spark):
    trusted = docs_frame(spark, [(i, t, "en" if i % 2 else None, "x") for i, t in enumerate(GOOD * 3)])
    docs = docs_frame(spark, [(1, GOOD[0], "en", "x"), (1, GOOD[0], "en", "x"), (2, "QZ%%$ " * 30, "en", "x"), (3, None, "en", "x"), (4, GOOD[5], "new", "x"), (5, "", None, "x")])
    got = sorted((r.doc_id, r.accepted) for r in quality.classify(docs, trusted).collect())
    assert got == [(1, True), (1, True), (2, False), (3, False), (4, True), (5, False)]
    assert quality.classify(docs, trusted.limit(0)).where("accepted").count() == 4
    assert quality.classify(docs.limit(0), trusted).count() == 0


def test_limit_is_the_quantile_of_many_texts(spark, monkeypatch):
    monkeypatch.setattr(quality, "train", lambda texts: None)
    number = F.regexp_extract("text", r"^\d+", 0).cast("double")
    monkeypatch.setattr(quality, "with_perplexity", lambda docs, model, name, rows: docs.withColumn(name, number))
    text = lambda n, i=0: f"{n} {i} " + "x" * 2000
    trusted = docs_frame(spark, [(i, text(100 + i % 100, i), "en", "x") for i in range(1000)])
    docs = docs_frame(spark, [(n, text(n), "en", "x") for n in (150, 190, 230)])
    assert {r.doc_id: r.accepted for r in quality.classify(docs, trusted).collect()} == {150: True, 190: True, 230: False}


def test_limits_change_gradually_with_the_number_of_texts(spark):
    limits = []
    for count in (1, 99, 100, 101, 5000):
        scored = spark.range(count).select(F.lit("en").alias("lang"), F.lit(8.0).alias("perplexity"))
        by_lang, overall = quality.typical_range(scored)
        assert by_lang.first().typical == overall
        limits.append(overall[1])
    assert limits == sorted(limits, reverse=True) and limits[1] / limits[3] < 1.002 and limits[-1] < 8.2


def test_limits_ask_for_each_perplexity_once(spark):
    asked = spark.sparkContext.accumulator(0)

    @F.pandas_udf("double")
    def perplexity(texts: pd.Series) -> pd.Series:
        asked.add(len(texts))
        return texts.str.len().astype("float64")

    rows = spark.createDataFrame([("a" * i, "en") for i in range(10)], "text string, lang string")
    scored = rows.withColumn("perplexity", F.when(F.length("text") > 0, perplexity("text")))
    by_lang, overall = quality.typical_range(scored)
    assert overall[0] == by_lang.first()["typical"][0] == 5
    assert asked.value == 10


def test_window_sums_cover_long_texts(monkeypatch):
    monkeypatch.setattr("tapeworks.llm.ngrams.WINDOW_UNITS", 7)
    flat = FlatTexts(["abcdefghijklmnopqrst", "", None, "xy"])
    sums = np.zeros(4)
    for begin, end in flat.windows():
        flat.add_sums(sums, flat.units[begin:end].astype(float), begin, end)
    assert sums.tolist() == [sum(map(ord, "abcdefghijklmnopqrst")), 0, 0, ord("x") + ord("y")]


def test_viterbi_matches_every_path():
    rng = np.random.default_rng(5)
    from itertools import product

    scores, starts = rng.normal(size=(9, 3)) * 3, np.array([0, 4, 5])
    path = language_id.viterbi(scores, starts, 1.5)
    for a, b in ((0, 4), (4, 5), (5, 9)):
        value = lambda s: sum(scores[a + i, x] for i, x in enumerate(s)) - 1.5 * sum(x != y for x, y in zip(s, s[1:]))
        assert value(path[a:b].tolist()) == pytest.approx(max(map(value, product(range(3), repeat=b - a))))


def test_languages_of_mixed_text(spark):
    words = {"aa": "bada gada mada bana", "bb": "ustik orpik elmik untik", "ru": "это был дом снег"}
    rows = [(i, " ".join(np.random.default_rng(i).permutation(words[lang].split() * 5)), lang, "x") for i, lang in enumerate([*words] * 8)]
    model = language_id.train(docs_frame(spark, [*rows, (99, None, "aa", "x"), (98, "odd", None, "x")]))
    text = "Bada mada gada bana! ustik elmik orpik untik, снег"
    asked = [(0, text, None, "x"), (1, None, None, "x"), (2, "12 😀", None, "x"), (3, "😀 это дом", None, "x"), (4, "bada " * 3000, None, "x")]
    got = {r.doc_id: r.language for r in language_id.with_language(docs_frame(spark, asked), model).collect()}
    assert [s.lang for s in got[0].spans] == ["aa", "bb", "ru"]
    assert text[got[0].spans[1].start : got[0].spans[1].end] == "ustik elmik orpik untik"
    assert got[1].lang == got[2].lang == "und" and got[1].score == 0 and got[2].spans == []
    assert (got[3].lang, got[3].spans[0].start) == ("ru", 2) and got[4].lang == "aa"
    assert language_id.with_language(docs_frame(spark, asked[:1]), language_id.train(docs_frame(spark, []))).first().language.lang == "und"


def test_letters_of_two_units_are_letters(spark):
    model = language_id.train(docs_frame(spark, [(i, "bada gada", "aa", "x") for i in range(3)]))
    asked = [(0, "𠀀𠀁𠀂", None, "x"), (1, "12 𐐨𐐩!", None, "x"), (2, "😀😀", None, "x")]
    got = {r.doc_id: r.language for r in language_id.with_language(docs_frame(spark, asked), model).collect()}
    assert got[0].lang == got[1].lang == "aa" and got[2].lang == "und"
    assert [(s.start, s.end) for s in got[1].spans] == [(3, 5)]


def test_crf_decodes_the_best_path():
    from itertools import product

    rng = np.random.default_rng(3)
    model = crf.Crf(np.vstack([rng.normal(size=(crf.WEIGHTS, 3)), np.zeros(3)]), rng.normal(size=(3, 3)))
    sequences = [[["a"], ["b", "c"], ["d"]], [["e"]], [], [["f"], ["a"]]]
    for sequence, labels in zip(sequences, model.decode(sequences), strict=True):
        if sequence:
            emit = [sum(model.emit[crf.zlib.crc32(f.encode()) % crf.WEIGHTS] for f in token) for token in sequence]
            value = lambda s: sum(e[x] for e, x in zip(emit, s)) + sum(model.move[x, y] for x, y in zip([0, *s], [*s, 0]))
            assert value(labels) == pytest.approx(max(map(value, product(range(3), repeat=len(sequence)))))


# All addresses and numbers below are made up for the test.
PERSONAL = "a.b@c.d@e.f x@@y.z jo@mail.example.org, 1.2.3.4.5.6.7.8 999.1.1.1 card 4111-1111 1111 1111 not 4111111111111112 call +1 (555) 010-9999 or +12"


def test_patterns_match_plain_regular_expressions():
    import re

    found = pii.pattern_spans(PERSONAL)
    emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", PERSONAL)]
    assert [s[1:] for s in found if s[0] == "email"] == emails
    texts = {kind: [PERSONAL[a:b] for k, a, b in found if k == kind] for kind in pii.KINDS}
    assert texts["ip"] == ["1.2.3.4", "5.6.7.8"]
    assert texts["card"] == ["4111-1111 1111 1111"] and texts["phone"] == ["+1 (555) 010-9999"]
    assert pii.pattern_spans("1" * 200_000 + "a" * 200_000 + "@") == []


def test_learned_finds_and_masking(spark):
    model = pii.fit(pii.labelled_examples())
    right = 0
    examples = pii.labelled_examples()
    for text, spans in examples.itertuples(index=False):
        right += [s[0] for s in pii.learned_spans([text], model)[0]] == [s[0] for s in spans]
    assert right >= 0.95 * len(examples)
    unseen = pii.learned_spans(["please ring (555) 010-4321 after six", "in 2021 about 4000 of 12000 left"], model)
    assert [s[0] for s in unseen[0]] == ["phone"] and unseen[1] == []
    docs = docs_frame(spark, [(1, PERSONAL, "en", "x"), (2, None, "en", "x"), (3, "", "en", "x"), (4, "plain words", "en", "x")])
    rows = {r.doc_id: r for r in pii.mask_personal_data(docs, model).collect()}
    assert "<card>" in rows[1].text and "4111-1111" not in rows[1].text and "@mail" not in rows[1].text
    assert rows[2].text is None and rows[3].text == "" and rows[4].text == "plain words"
    spans = pii.with_personal_data(docs, model).where(F.col("doc_id") == 1).first().personal
    assert {tuple(s) for s in spans.base} <= {tuple(s) for s in spans.spans}


def test_long_words_and_runs_are_read_whole():
    # The addresses are made up for the test.
    model = pii.fit(pii.labelled_examples())
    for text in ("write to " + "bo" * 40 + "@localhost soon", "write to " + "bo" * 4 + "@localhost soon"):
        assert [text[a:b] for _, a, b in pii.learned_spans([text], model)[0]] == [text.split()[2]]


def test_irregular_finds_beside_regular_ones_are_kept():
    # The addresses are made up for the test.
    model = pii.fit(pii.labelled_examples())
    for text in ("write to bo@example.com eve@localhost soon", "write to eve@localhost, bo@example.com soon"):
        [(base, spans)] = pii.find_spans([text], model)
        assert [text[a:b] for _, a, b in base] == ["bo@example.com"]
        assert sorted(text[a:b] for _, a, b in spans) == ["bo@example.com", "eve@localhost"]
