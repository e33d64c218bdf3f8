"""Watch the live frame stream for feeds that fall silent and frames that come again.

Both keep their state in the query's checkpoint, so a restarted query neither
loses nor repeats a row, and where the stream is cut into batches changes
nothing.  Frames are expected in the order in which they were received.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tapeworks.operators.joins import join_small
from tapeworks.operators.rows import rows_where
from tapeworks.sources.frames import decode_outcome, with_decoded

HOUR_MICROS = 3_600_000_000
#: Name under which every frame counts as a tick of the clock for all feeds.
CLOCK = "*"
#: Groups that trades are dealt into; each keeps the trades of its last hour.
TRADE_GROUPS = 256


def silent_feeds(frames: DataFrame, markets: DataFrame, silence_micros: int = HOUR_MICROS) -> DataFrame:
    """Alarms (symbol, silent_since, alarm_at) for watched pairs whose feed is silent for an hour or more.

    ``frames`` is a stream with ``feed`` and ``received_at``.  Frames of any feed
    move the clock on, so an alarm is raised while the feed is still silent, and
    once only, however long the silence lasts.  A pair that has never had a frame
    is silent from the stream's first frame on.
    """

    def outline(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Of many frames, the unbroken stretches of each feed, and the one that all of them span."""
        for rows in batches:
            rows = rows.dropna().sort_values(["feed", "at"], ignore_index=True)
            if len(rows):
                stretch = (~(rows.groupby("feed")["at"].diff() < silence_micros)).cumsum()
                yield rows.groupby(stretch).agg(feed=("feed", "first"), first=("at", "min"), last=("at", "max"))
                yield pd.DataFrame({"feed": [CLOCK], "first": rows["at"].min(), "last": rows["at"].max()})

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(batches)
        own, clock = rows[rows["feed"] != CLOCK], rows[rows["feed"] == CLOCK]
        last, raised = state.get if state.exists else (int(clock["first"].min()), False)
        since = []
        for first, end in sorted(zip(own["first"].tolist(), own["last"].tolist(), strict=True)):
            if first - last >= silence_micros and not raised:
                since.append(last)
            if end > last:
                last, raised = end, False
        if clock["last"].max() - last >= silence_micros and not raised:
            since.append(last)
            raised = True
        state.update((last, raised))
        yield pd.DataFrame({"symbol": key[0], "since": since}, columns=["symbol", "since"]).astype({"since": "int64"})

    stretches = frames.select("feed", F.unix_micros("received_at").alias("at")).mapInPandas(outline, "feed string, first long, last long")
    watched = markets.where("watched").select("symbol", F.explode(F.array("feed", F.lit(CLOCK))).alias("feed"))
    heard = join_small(stretches, watched, "feed", small_rows=markets.count())
    alarms = heard.groupBy("symbol").applyInPandasWithState(
        follow, "symbol string, since long", "last long, raised boolean", "append", GroupStateTimeout.NoTimeout
    )
    since = F.col("since")
    return alarms.select("symbol", F.timestamp_micros(since).alias("silent_since"), F.timestamp_micros(since + silence_micros).alias("alarm_at"))


def repeated_frames(frames: DataFrame, within_micros: int = HOUR_MICROS, groups: int = TRADE_GROUPS) -> DataFrame:
    """Trade frames delivered again within an hour, each with its first copy and the delay.

    ``frames`` is a stream with ``seq``, ``received_at`` and ``value``.  Frames of one
    pair and trade id carry the same trade.  A copy that comes later than
    ``within_micros`` after the first counts as a new first copy.
    """
    first_copies = ["symbol", "trade_id", "seq", "at", "digest"]

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = pd.concat(batches)[first_copies].sort_values(["at", "seq"])
        known = {}
        if state.exists:
            known = {(symbol, trade): copy for symbol, trade, *copy in zip(*state.get, strict=True)}
        found = []
        for symbol, trade, *copy in new.itertuples(index=False, name=None):
            seq, at, digest = copy
            first = known.get((symbol, trade))
            if first and at - first[1] <= within_micros:
                found.append((seq, symbol, trade, first[0], (at - first[1]) // 1000, digest == first[2]))
            else:
                known[symbol, trade] = copy
        latest = int(new["at"].max())
        kept = [(*trade, *copy) for trade, copy in known.items() if latest - copy[1] <= within_micros]
        state.update(tuple(map(list, zip(*kept))))
        yield pd.DataFrame(found, columns=["seq", "symbol", "trade_id", "first_seq", "delay_ms", "same_text"])

    decoded = F.col("_d")
    columns = [
        decoded["symbol"].alias("symbol"),
        decoded["trade_id"].alias("trade_id"),
        F.col("seq"),
        F.unix_micros("received_at").alias("at"),
        F.sha2("value", 256).alias("digest"),
    ]
    trades = rows_where(with_decoded(frames), (decode_outcome() == "kept") & decoded["trade_id"].isNotNull(), columns)
    dealt = trades.withColumn("group", F.pmod(F.xxhash64("symbol", "trade_id"), F.lit(groups)))
    return dealt.groupBy("group").applyInPandasWithState(
        follow,
        "seq long, symbol string, trade_id long, first_seq long, delay_ms long, same_text boolean",
        "symbol array<string>, trade_id array<long>, seq array<long>, at array<long>, digest array<string>",
        "append",
        GroupStateTimeout.NoTimeout,
    )
