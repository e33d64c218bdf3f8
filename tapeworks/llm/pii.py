"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Plain patterns find what follows the usual form.  A conditional random field
over word shapes, trained from a small labelled table, adds what departs from
it, such as an address cut by a stray mark or a phone number without ``+``.
Only words with a digit or ``@`` can be part of a find, so each run of
such words is decoded by itself and the rest of the text costs nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.llm.crf import Crf, train

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int>>"

DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
BEFORE_AT = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MARK = re.compile(r"[0-9@]")
NOT_DIGIT = re.compile(r"[^0-9]")
REST_OF_WORD = re.compile(r"\S*")
LISTED_WORD = re.compile(r"[^\s,;]+")

#: Labelled examples, all made up: ``[kind:text]`` marks personal data.
EXAMPLES = """\
write to [email:ann.lee@mail.example.org] today
mail [email:bo@example.com], please
<[email:carla_7@news.example.net]> wrote
contact [email:dev+list@example.co.uk] or call
answer [email:eve@localhost] soon
send it to [email:finn@example,com] now
from host [ip:192.0.2.17] at noon
server [ip:198.51.100.4] is down
blocked [ip:203.0.113.250:8080] again
ping [ip:10.0.0.1] and wait
login from [ip:172.16.254.3], refused
card [card:4111 1111 1111 1111] was charged
pay with [card:5500005555555559] only
number [card:4012-8888-8888-1881] expired
use [card:4222.2222.2222.2220] here
the [card:4000000000000002] is mine
call [phone:+1 (555) 010-9999] now
phone [phone:+44 20 7946 0958] or write
ring [phone:(555) 010-1234] after six
tel [phone:555-010-7788] office
mobile [phone:+49 1555 0101234] please
fax [phone:0049 30 5550101] works
version 3.0.2 is out
released under version 2.0 of it
in 2024 and 2025 we saw
on 2024-05-17 at 10:30 there
costs 12.50 or 1,299.00 today
about 1000000 people in 30 towns
order 4111111111111112 was sent
item 1234567890123456 is sold
the number 9999999999999991 means nothing
token = "9f86d081884c7d659a2feaa0c55ad015" is secret
key 3b2e7a9c11d04f5e9a7d is set
sha 1e99423a4ed27608a15a2616b0e8b1f0 matches
chapter 7 page 112 line 9
room 12 on floor 3
rates rose by 4.5% in 12 months
follow @someone and @other_1 there
meet @ noon in 5 days
build 10.4.22 passed 1532 tests
a 3x4 grid of 12 cells
scores 3-2 and 10-7 last week
licensed under CC BY-NC 4.0.
the years 1914-1918 and 1939-1945
section 4.2.1.7.3 says so
call 911 or 112 for help
isbn 978-3-16-148410-0 in print
measured 0.00012345 and 3.14159265 there
flight 1234 leaves at 18:45 from gate 22"""


def _digits(text: str) -> str:
    return NOT_DIGIT.sub("", text)


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return bool(digits) and (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches from the left; what stands before each ``@`` is read backwards, so long words cost no more."""
    floor, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in BEFORE_AT:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            floor = domain.end()
            yield start, floor
        at = text.find("@", max(at + 1, floor))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """What the plain patterns find, as (kind, start, end) in the order of kinds, then places."""
    found = [("email", *span) for span in _emails(text)]
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        digits = _digits(match[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *match.span()))
    for match in PHONE.finditer(text):
        if 8 <= len(_digits(match[0])) <= 15:
            found.append(("phone", *match.span()))
    return found


def _runs(text: str) -> list[list[tuple[int, int]]]:
    """Words with a digit or ``@`` as (start, end), in runs with no other word between."""
    runs, end = [], 0
    mark = MARK.search(text)
    while mark:
        start = mark.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        joined = runs and not text[end:start].strip()
        end = REST_OF_WORD.match(text, mark.start()).end()
        if joined:
            runs[-1].append((start, end))
        else:
            runs.append([(start, end)])
        mark = MARK.search(text, end)
    return runs


def _shape(word: str) -> str:
    """A word's form: digits as 9, letters as a, equal neighbours once with their rough number."""
    plain = re.sub(r"[^\W\d_]", "a", re.sub(r"\d", "9", word))
    return re.sub(r"(.)\1+", lambda run: run[1] + ("+" if len(run[0]) > 4 else str(len(run[0]))), plain)


def _word_before(text: str, end: int) -> str:
    while end and text[end - 1].isspace():
        end -= 1
    start = end
    while start and not text[start - 1].isspace():
        start -= 1
    return text[start:end]


def _features(text: str, run: list[tuple[int, int]]) -> list[list[str]]:
    words = [text[a:b].strip(",;:!?\"'<>").rstrip(".") for a, b in run]
    before = _word_before(text, run[0][0]).lower().strip(".,:")
    digits = _digits("".join(words))
    known = f"{min(len(digits), 20)}{passes_luhn(digits)}"
    shapes = ["^", *map(_shape, words), "$"]
    out = []
    for i, word in enumerate(words, 1):
        own = _digits(word)
        out.append(
            [
                "bias",
                f"shape {shapes[i]}",
                f"marks {re.sub(r'[a9+0-9]', '', shapes[i])}",
                f"last {shapes[i - 1]}",
                f"next {shapes[i + 1]}",
                f"digits {min(len(own), 20)} {passes_luhn(own)}",
                f"run {len(words) if len(words) < 6 else 6} {known}",
                f"letters {'a' in shapes[i]} at {'@' in word[1:-1]} parts {min(word.count('.'), 4)}",
                f"after {before if i == 1 else ''}",
            ]
        )
    return out


def labelled_examples() -> pd.DataFrame:
    """The built-in training table: (text, spans)."""
    rows = []
    for line in EXAMPLES.split("\n"):
        text, spans = "", []
        for part in re.split(r"(\[\w+:.*?\](?=\W|$))", line):
            if part.startswith("["):
                kind, _, value = part[1:-1].partition(":")
                spans.append((kind, len(text), len(text) + len(value)))
                part = value
            text += part
        rows.append((text, spans))
    return pd.DataFrame(rows, columns=["text", "spans"])


def fit(labelled: pd.DataFrame) -> Crf:
    """Train on a small table of texts with their spans (kind, start, end)."""
    sequences, labels = [], []
    for text, spans in labelled.itertuples(index=False):
        for run in _runs(text):
            sequences.append(_features(text, run))
            inside = lambda a, b: next((1 + KINDS.index(k) for k, s, e in spans if s < b and a < e), 0)
            labels.append([inside(a, b) for a, b in run])
    return train(sequences, labels, 1 + len(KINDS))


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without punctuation around it."""
    inner = text[start:end]
    return start + len(inner) - len(inner.lstrip(",;:!?\"'<>")), end - len(inner) + len(inner.rstrip(",;:!?\"'<>."))


def learned_spans(texts: list[str], model: Crf) -> list[list[tuple[str, int, int]]]:
    """What the model finds in each text; neighbouring words of one kind are one span."""
    runs = [(i, run) for i, text in enumerate(texts) for run in _runs(text)]
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    for (i, run), labels in zip(runs, model.decode([_features(texts[i], run) for i, run in runs]), strict=True):
        edges = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(run)]
        for a, b in zip(edges, edges[1:], strict=False):
            if labels[a]:
                found[i].append((KINDS[labels[a] - 1], *_trimmed(texts[i], run[a][0], run[b - 1][1])))
    return found


def _beside(text: str, span: tuple[str, int, int], base: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int]]:
    """The words of a learned span that no pattern find touches; neighbours stay one span."""
    kind, start, end = span
    near = [(s, e) for _, s, e in base if s < end and start < e]
    if not near:
        yield span
        return
    words = [(start + word.start(), start + word.end()) for word in LISTED_WORD.finditer(text[start:end])]
    for taken, group in groupby(words, lambda word: any(s < word[1] and word[0] < e for s, e in near)):
        group = list(group)
        a, b = _trimmed(text, group[0][0], group[-1][1])
        if not taken and ("@" in text[a:b] if kind == "email" else _digits(text[a:b])):
            yield kind, a, b


def find_spans(texts: list[str | None], model: Crf) -> Iterator[tuple[list, list]]:
    """For each text, the spans of the patterns, and all spans with those the model adds elsewhere."""
    texts = [text or "" for text in texts]
    for text, learned in zip(texts, learned_spans(texts, model), strict=True):
        base = pattern_spans(text)
        extra = [rest for span in learned for rest in _beside(text, span, base)]
        yield base, sorted([*base, *extra], key=lambda span: (KINDS.index(span[0]), span[1]))


def with_personal_data(docs: DataFrame, model: Crf, name: str = "personal") -> DataFrame:
    """``docs`` with the struct ``name``: (base, spans) found in ``text``.

    Both list (kind, start, end) in code points by kind and place: ``base``
    what the patterns find, ``spans`` also what the model adds.  Null and empty
    texts have none.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(f"base {SPANS}, spans {SPANS}")
    def found(texts: pd.Series) -> pd.DataFrame:
        named = lambda spans: [{"kind": k, "start": s, "end": e} for k, s, e in spans]
        rows = [(named(base), named(spans)) for base, spans in find_spans(texts.tolist(), sent.value)]
        return pd.DataFrame(rows, columns=["base", "spans"])

    return docs.withColumn(name, found("text"))


def mask_personal_data(docs: DataFrame, model: Crf) -> DataFrame:
    """``docs`` with every find in ``text`` replaced by its kind, such as ``<email>``."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def masked(text: str | None, spans: list) -> str | None:
        pieces, at = [], 0
        for kind, start, end in sorted(spans, key=lambda span: span[1:]):
            if end > at:
                pieces += [text[at : max(start, at)], f"<{kind}>"]
                at = end
        return "".join([*pieces, text[at:]]) if pieces else text

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        texts = texts.tolist()
        return pd.Series([masked(t, spans) for t, (_, spans) in zip(texts, find_spans(texts, sent.value), strict=True)], dtype="object")

    return docs.withColumn("text", mask("text"))
