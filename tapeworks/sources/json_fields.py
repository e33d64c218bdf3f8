"""Typed field extraction from JSON text, with the kind of each value checked.

A message is parsed once into Spark's ``VARIANT`` (``try_parse_json``;
surrounding white space is allowed, anything that is not one JSON object gives null).
Each wanted key is looked up exactly, so ``t`` and ``T`` stay distinct, and
its value kind is read with ``schema_of_variant``.  A field spec names the
kinds a key may hold; a present, non-null value of another kind makes the
whole message malformed, as a strict typed decoder would.

Spark normalises numbers it parses (``0.00449280`` becomes ``0.0044928``).
For fields that keep a JSON number "as written", the number is put in quotes
before parsing.  Quotes inside JSON strings are escaped, so only real keys are
met.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.session import conf_set

STRING = "string"
INTEGER = "integer"
BOOLEAN = "boolean"
TEXT_OR_NUMBER = "text_or_number"

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_SPARK_TYPE = {STRING: "string", INTEGER: "bigint", BOOLEAN: "boolean", TEXT_OR_NUMBER: "string"}


@dataclass(frozen=True)
class Field:
    """One output column read from JSON key ``key`` holding ``kind``."""

    name: str
    key: str
    kind: str


def parsed(text: Column) -> Column:
    """The message as a VARIANT, or null when it is not a single JSON object.

    The parser stops after the first value.  Nothing can follow an object whose
    text has no braces but those at its ends, as most messages are.  Others are
    read as the first element of an array that must go on with the text's own
    length: joined records and trailing text then fail.  Build it inside ``last_key_wins``
    so that an object repeating a key keeps the key's last value instead of
    failing to parse.
    """
    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.length(text), F.lit("]")))
    single = F.try_variant_get(array, "$[1]", "int") == F.length(text)
    return F.when(text.rlike(r"^\s*\{[^{}]*\}\s*$"), F.try_parse_json(text)).when(
        text.rlike(r"^\s*\{") & single, F.try_variant_get(array, "$[0]", "variant")
    )


def numbers_as_text(text: Column, keys: list[str]) -> Column:
    """The message with bare numbers at ``keys`` put in quotes."""
    names = "|".join(re.escape(key) for key in keys)
    number = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
    return F.regexp_replace(text, rf'([{{,]\s*"(?:{names})"\s*:\s*)({number})(?=\s*[,}}])', '$1"$2"')


def last_key_wins(spark):
    """Settings under which parsed objects keep the last value of a repeated key.

    The parser reads the setting when the expression is planned, so the
    DataFrame only needs to be built inside this context.
    """
    return conf_set(spark, spark__sql__variant__allowDuplicateKeys="true")


def _path(key: str) -> str:
    return "$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"


def value_kind(v: Column, key: str) -> Column:
    """Kind name of the value at ``key`` (``STRING``, ``BIGINT``, ``VOID`` for JSON null...), null if absent."""
    return F.schema_of_variant(F.variant_get(v, _path(key), "variant"))


def is_number_kind(kind: Column) -> Column:
    return kind.isin(*_INTEGER_KINDS, "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")


def kind_ok(kind: Column, wanted: str) -> Column:
    """The value is absent, JSON null, or of the wanted kind."""
    absent = kind.isNull() | (kind == "VOID")
    if wanted == STRING:
        good = kind == "STRING"
    elif wanted == INTEGER:
        good = kind.isin(*_INTEGER_KINDS)
    elif wanted == BOOLEAN:
        good = kind == "BOOLEAN"
    elif wanted == TEXT_OR_NUMBER:
        good = (kind == "STRING") | is_number_kind(kind)
    else:
        raise ValueError(f"unknown kind {wanted!r}")
    return absent | good


def value_of(v: Column, field: Field, kind: Column) -> Column:
    """The typed value of ``field``; null when absent, JSON null or of the wrong kind."""
    return F.when(kind_ok(kind, field.kind), F.try_variant_get(v, _path(field.key), _SPARK_TYPE[field.kind]))


def with_decoded(df: DataFrame, text: str, fields: tuple[Field, ...], out: str = "_d") -> DataFrame:
    """Add struct ``out``: the decoded fields plus ``_object`` and ``_kinds_ok`` flags.

    ``_object`` is true when the text is a JSON object; ``_kinds_ok`` when,
    in addition, every wanted key is absent, null or of its kind.  The
    message is parsed once into a column and the kinds read once, in
    separate projections, so no branch of the value expressions parses the
    text again.
    """
    written = [f.key for f in fields if f.kind == TEXT_OR_NUMBER]
    quoted = df.withColumn("_text", numbers_as_text(F.col(text), written) if written else F.col(text))
    with last_key_wins(df.sparkSession):
        staged = quoted.withColumn("_v", parsed(F.col("_text")))
    staged = staged.withColumn("_obj", F.col("_v").isNotNull())
    staged = staged.withColumns({f"_k_{f.name}": value_kind(F.col("_v"), f.key) for f in fields})
    ok = F.col("_obj")
    for f in fields:
        ok = ok & kind_ok(F.col(f"_k_{f.name}"), f.kind)
    values = [value_of(F.col("_v"), f, F.col(f"_k_{f.name}")).alias(f.name) for f in fields]
    decoded = F.struct(*values, F.col("_obj").alias("_object"), ok.alias("_kinds_ok"))
    helpers = ["_text", "_v", "_obj"] + [f"_k_{f.name}" for f in fields]
    return staged.withColumn(out, decoded).drop(*helpers)
