"""Candle firings of the streaming window operator, derived from labels.

With lateness labels (see ``lateness``), a window (symbol, minute, end E)
behaves as follows:

  * every tick arriving before the watermark passes ``E + delay`` is
    ``on_time``; the window first fires when it passes, at the arrival
    ``_fire_first``, with the candle of its on-time ticks;
  * every ``late`` tick re-fires it with the candle of all its kept ticks
    arrived so far;
  * a window the watermark never passes fires once when input ends;
  * ``dropped`` ticks never count.

Candles are built from mergeable partials (first and last order key with
their price and ID, high, low, count): the on-time partial is one
aggregate, late ticks get a running partial in arrival order (segmented
scans, see ``late_running_partials``), and a late firing is the merge of
the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.operators.lateness import DROPPED, LATE, ON_TIME, key_ident
from tickforge.operators.sequencing import segmented_scan

KEY = ["symbol", "window_start", "window_end"]
FIRING_COLUMNS = [
    "symbol",
    "window_start",
    "window_end",
    "open",
    "high",
    "low",
    "close",
    "event_count",
    "first_message_id",
    "last_message_id",
    "firing_no",
    "trigger_arrival_id",
]


def _order() -> Column:
    return F.struct("event_time", "message_id", "arrival_id")


def firings(labelled: DataFrame) -> DataFrame:
    """Every firing of every window, numbered per window.

    ``labelled`` comes from ``label_lateness`` over decoded ticks.
    """
    kept = labelled.filter(F.col("label") != DROPPED)
    on_time = kept.filter(F.col("label") == ON_TIME).groupBy(*KEY, "_fire_first").agg(*partial_aggregates("p"))
    first = on_time.filter(F.col("_fire_first").isNotNull()).select(
        *KEY, *candle_of("p"), key_ident(F.col("_fire_first")).alias("trigger_arrival_id"),
        F.col("_fire_first").alias("_at"),
    )
    at_end = on_time.filter(F.col("_fire_first").isNull()).select(
        *KEY, *candle_of("p"), F.lit(None).cast("bigint").alias("trigger_arrival_id"),
        F.lit(None).cast(labelled.schema["_a"].dataType).alias("_at"),
    )
    late = late_running_partials(
        kept.filter(F.col("label") == LATE).select(*KEY, "arrival_id", "_a", "event_time", "message_id", "price"),
        KEY,
    )
    merged = late.join(on_time.drop("_fire_first"), KEY, "left").select(
        *KEY, "arrival_id", "_a", *merge_partials("p", "q", "f")
    )
    late_firings = merged.select(
        *KEY, *candle_of("f"), F.col("arrival_id").alias("trigger_arrival_id"), F.col("_a").alias("_at")
    )
    all_firings = first.unionByName(late_firings).unionByName(at_end)
    numbered = segmented_scan(
        all_firings, KEY, [F.col("_at").isNull(), F.col("_at")], {"firing_no": ("count", None, True)}
    )
    return numbered.withColumn("firing_no", F.col("firing_no").cast("int")).select(*FIRING_COLUMNS)


PARTIAL_FIELDS = ["kf", "kl", "open", "close", "high", "low", "n"]


def late_running_partials(late: DataFrame, keys: list[str], prefix: str = "q") -> DataFrame:
    """Per late tick, the partial candle of its window's late ticks so far.

    "So far" is arrival order (``_a``); first and last are by event order.
    Two segmented scans give each tick its event-order position in the
    window, then, along arrivals, the running count, high, low and the
    smallest and largest event position seen; two equi-joins fetch the
    first and last ticks' order keys and prices.  No window function holds
    a whole candle key.
    """
    ranked = segmented_scan(
        late, keys, ["event_time", "message_id", "arrival_id"], {"_ev_pos": ("count", None, True)}
    )
    running = segmented_scan(
        ranked,
        keys,
        ["_a"],
        {
            f"{prefix}_n": ("count", None, True),
            f"{prefix}_high": ("max", "price", True),
            f"{prefix}_low": ("min", "price", True),
            "_pmin": ("min", "_ev_pos", True),
            "_pmax": ("max", "_ev_pos", True),
        },
    )
    lookup = ranked.select(*keys, "_ev_pos", _order().alias("_k"), "price")
    first = lookup.select(
        *keys, F.col("_ev_pos").alias("_pmin"), F.col("_k").alias(f"{prefix}_kf"), F.col("price").alias(f"{prefix}_open")
    )
    last = lookup.select(
        *keys, F.col("_ev_pos").alias("_pmax"), F.col("_k").alias(f"{prefix}_kl"), F.col("price").alias(f"{prefix}_close")
    )
    return (
        running.join(first, [*keys, "_pmin"])
        .join(last, [*keys, "_pmax"])
        .drop("_pmin", "_pmax", "_ev_pos", "event_time", "message_id", "price")
    )


def partial_aggregates(prefix: str, over=None) -> list[Column]:
    """Aggregates of a partial candle, named ``<prefix>_<field>``."""
    o = _order()

    def a(e):
        return e.over(over) if over is not None else e

    return [
        a(F.min(o)).alias(f"{prefix}_kf"),
        a(F.max(o)).alias(f"{prefix}_kl"),
        a(F.min_by("price", o)).alias(f"{prefix}_open"),
        a(F.max_by("price", o)).alias(f"{prefix}_close"),
        a(F.max("price")).alias(f"{prefix}_high"),
        a(F.min("price")).alias(f"{prefix}_low"),
        a(F.count(F.lit(1))).alias(f"{prefix}_n"),
    ]


def candle_of(p: str) -> list[Column]:
    """Candle columns of partial ``p``."""
    return [
        F.col(f"{p}_open").alias("open"),
        F.col(f"{p}_high").alias("high"),
        F.col(f"{p}_low").alias("low"),
        F.col(f"{p}_close").alias("close"),
        F.col(f"{p}_n").cast("bigint").alias("event_count"),
        F.col(f"{p}_kf.message_id").alias("first_message_id"),
        F.col(f"{p}_kl.message_id").alias("last_message_id"),
    ]


def merge_partials(p: str, q: str, out: str) -> list[Column]:
    """Partial ``p`` merged with partial ``q``, as columns ``<out>_<field>``.

    Either side may be absent (all NULL).
    """
    pf, qf = F.col(f"{p}_kf"), F.col(f"{q}_kf")
    pl, ql = F.col(f"{p}_kl"), F.col(f"{q}_kl")
    p_first = qf.isNull() | (pf.isNotNull() & (pf <= qf))
    p_last = ql.isNull() | (pl.isNotNull() & (pl >= ql))
    n = F.coalesce(F.col(f"{p}_n"), F.lit(0)) + F.coalesce(F.col(f"{q}_n"), F.lit(0))
    return [
        F.when(p_first, pf).otherwise(qf).alias(f"{out}_kf"),
        F.when(p_last, pl).otherwise(ql).alias(f"{out}_kl"),
        F.when(p_first, F.col(f"{p}_open")).otherwise(F.col(f"{q}_open")).alias(f"{out}_open"),
        F.when(p_last, F.col(f"{p}_close")).otherwise(F.col(f"{q}_close")).alias(f"{out}_close"),
        F.greatest(f"{p}_high", f"{q}_high").alias(f"{out}_high"),
        F.least(f"{p}_low", f"{q}_low").alias(f"{out}_low"),
        n.cast("bigint").alias(f"{out}_n"),
    ]
