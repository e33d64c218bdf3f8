"""Chat formatting: rebuild conversations from their event log and render them.

An event log has one row for each thing that happened in a conversation, in
the order of ``seq``:

- ``message`` begins a turn with its role and text,
- ``delta`` adds text to the turn, as a streamed answer arrives,
- ``edit`` replaces the turn's text,
- ``regenerate`` discards it; what follows is the new answer.

Any other kind, and null, counts as ``message``.  Equal ``seq`` values are put
in the order of kind, role and text, and repeated rows are events of their own.
Null roles and texts are empty.

The rendered form marks turns as ``<turn ROLE>TEXT</turn>`` and a line feed.
``&``, ``<`` and ``>`` inside roles and texts are written as ``&amp;``,
``&lt;`` and ``&gt;``, so a text can hold any mark without being taken for one,
and reading back gives every text as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn ", "</turn>\n"
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    for mark, written in ESCAPES:
        text = F.replace(text, F.lit(mark), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for mark, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(mark))
    return text


def final_messages(events: DataFrame) -> DataFrame:
    """Fold an event log (conv_id, seq, kind, role, text) into messages (conv_id, message, role, text)."""
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    known = F.when(F.col("kind").isin("delta", "edit", "regenerate"), F.col("kind")).otherwise("message")
    log = events.select("conv_id", "seq", known.alias("kind"), role, text)
    order = Window.partitionBy("conv_id").orderBy("seq", "kind", "role", "text")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    log = log.withColumns(
        {
            "event": F.row_number().over(order),
            "message": F.count_if(F.col("kind") == "message").over(upto),
            "version": F.count_if(F.col("kind") != "delta").over(upto),
        }
    )
    pieces = F.array_sort(F.collect_list(F.struct("event", "version", "role", "text")))
    folded = log.groupBy("conv_id", "message").agg(pieces.alias("pieces"), F.max("version").alias("last"))
    kept = F.filter("pieces", lambda piece: piece["version"] == F.col("last"))
    joined = F.array_join(F.transform(kept, lambda piece: piece["text"]), "")
    return folded.select("conv_id", "message", F.col("pieces")[0]["role"].alias("role"), joined.alias("text"))


def render(messages: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """One row (conv_id, formatted, loss_spans) for each conversation.

    ``loss_spans`` are the ranges (start, end) of code points in ``formatted``
    that a model should learn to write: the texts of ``learned_role``.
    """
    head = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(">"))
    parts = messages.select("conv_id", "message", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    size = F.length("head") + F.length("body") + len(CLOSE)
    before = F.sum(size).over(Window.partitionBy("conv_id").orderBy("message")) - size
    start = before + F.length("head")
    span = F.when(F.col("role") == learned_role, F.struct(start.alias("start"), (start + F.length("body")).alias("end")))
    parts = parts.withColumns({"span": span, "written": F.concat("head", "body", F.lit(CLOSE))})
    turns = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("message", "written", "span"))).alias("turns"))
    written = F.array_join(F.transform("turns", lambda turn: turn["written"]), "")
    spans = F.filter(F.transform("turns", lambda turn: turn["span"]), lambda span: span.isNotNull())
    return turns.select("conv_id", written.alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a rendered conversation."""

    def turn(piece: Column) -> Column:
        mark = F.instr(piece, F.lit(">"))
        role = F.substring(piece, F.lit(len(OPEN) + 1), mark - len(OPEN) - 1)
        return F.struct(unescape(role).alias("role"), unescape(F.substring(piece, mark + 1, F.length(piece))).alias("text"))

    return F.transform(F.filter(F.split(formatted, CLOSE), lambda piece: piece != ""), turn)


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss mask, as it was before rendering."""
    under = F.transform(loss_spans, lambda span: F.substring(formatted, (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int")))
    return unescape(F.array_join(under, ""))
