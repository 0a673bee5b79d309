"""Watermark lateness of ticks, computed over a whole table.

A streaming window operator with a bounded out-of-order watermark keeps a
window open until the largest event time seen, ``M``, reaches the window's
end ``E`` plus the delay, then re-fires it for late ticks until ``M``
reaches ``E`` plus delay plus allowed lateness, and drops ticks after that.
For a tick ``i`` with ``M`` the largest event time among ticks that
arrived strictly before it:

    on_time  if M is NULL or M < E + delay
    late     if E + delay <= M < E + delay + lateness
    dropped  if M >= E + delay + lateness

``M >= T`` holds exactly when some earlier arrival has event time ``>= T``,
that is when ``first_arrival(T) < arrival(i)`` where ``first_arrival(T)``
is the earliest arrival among ticks with event time ``>= T``.  Thresholds
``T`` are window ends plus fixed offsets, so they sit on a grid of ``g =
gcd(window, delay, lateness)``.  The job therefore:

  1. aggregates ticks into grid buckets of event time, keeping each
     bucket's earliest arrival (a map-side-combined hash aggregate);
  2. takes a suffix minimum over buckets and thresholds, a table with one
     row per occupied bucket, not per tick;
  3. gives each tick the first arrivals of its window's two thresholds,
     from a table with one row per window.

No window function ever runs over all ticks, and a hot symbol or a burst
of arrivals only adds rows to the pre-aggregated side.  Ticks are labelled
where they are read: the window table is sent to them while it is small.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.config import ALLOWED_LATENESS_SECONDS, WATERMARK_DELAY_SECONDS, shared_dir
from tickforge.functions.timekeys import micros, packed_key, window_start_us

_US = 1_000_000
#: Most windows that are sent to every task; more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000

ON_TIME, LATE, DROPPED = "on_time", "late", "dropped"


def arrival_key(ts: Column, ident: Column) -> Column:
    """Packed order key of an arrival (time, then id)."""
    return packed_key(micros(ts), ident)


def key_ident(key: Column) -> Column:
    """The id half of a packed arrival key."""
    two_64 = F.expr("CAST(18446744073709551616 AS DECIMAL(38,0))")
    two_63 = F.expr("CAST(9223372036854775808 AS DECIMAL(38,0))")
    return (F.pmod(key, two_64) - two_63).cast("bigint")


def arrival_buckets(events: DataFrame, grid_us: int) -> DataFrame:
    """Earliest arrival key per ``grid_us`` bucket of event time: ``(_k, _first)``."""
    return events.groupBy(window_start_us(F.col("_ev"), grid_us).alias("_k")).agg(
        F.min("_a").alias("_first")
    )


def first_arrivals(
    events: DataFrame,
    thresholds: DataFrame,
    grid_us: int,
    buckets: DataFrame | None = None,
) -> DataFrame:
    """First arrival key among events at or after each threshold.

    ``events`` has ``_ev`` (event micros) and ``_a`` (arrival key);
    ``thresholds`` has ``_t`` (micros, multiples of ``grid_us``).  Returns
    ``(_t, _first)`` with ``_first`` NULL when no event reaches ``_t``.
    ``buckets`` may pass in ``arrival_buckets(events, grid_us)`` already made.
    """
    if buckets is None:
        buckets = arrival_buckets(events, grid_us)
    buckets = buckets.withColumn("_is_threshold", F.lit(False))
    marks = thresholds.select(
        F.col("_t").alias("_k"), F.lit(None).cast(buckets.schema["_first"].dataType).alias("_first")
    ).withColumn("_is_threshold", F.lit(True))
    # Suffix minimum over the small bucket table, ordered by time descending:
    # RANGE includes every bucket at or after the threshold.
    suffix = Window.orderBy(F.col("_k").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        buckets.unionByName(marks)
        .withColumn("_reach", F.min("_first").over(suffix))
        .filter(F.col("_is_threshold"))
        .select(F.col("_k").alias("_t"), F.col("_reach").alias("_first"))
        .distinct()
    )


def label_lateness(
    ticks: DataFrame,
    arrival: Column,
    window_seconds: int = 60,
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
    lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
) -> DataFrame:
    """Add ``window_start``, ``window_end``, ``label`` and helper keys.

    Adds ``_a`` (arrival key), ``_fire_first`` (first arrival key with the
    largest event time at or past ``E + delay``) and ``_drop_first`` (same
    for ``E + delay + lateness``).
    """
    w_us = window_seconds * _US
    delay_us = delay_seconds * _US
    drop_us = (delay_seconds + lateness_seconds) * _US
    grid = math.gcd(w_us, math.gcd(delay_us, drop_us))
    ev = micros(F.col("event_time"))
    base = ticks.withColumn("_a", arrival).withColumn("_ev", ev)
    base = base.withColumn("_E", window_start_us(F.col("_ev"), w_us) + F.lit(w_us))
    # Window ends come from the small bucket table: the grid divides the
    # window length, so a bucket lies inside exactly one window.
    shared_dir(ticks.sparkSession)
    buckets = arrival_buckets(base.select("_ev", "_a"), grid).checkpoint()
    ends = buckets.select((window_start_us(F.col("_k"), w_us) + F.lit(w_us)).alias("_E")).distinct()
    thresholds = ends.select((F.col("_E") + F.lit(delay_us)).alias("_t")).unionByName(
        ends.select((F.col("_E") + F.lit(drop_us)).alias("_t"))
    )
    reach = first_arrivals(base.select("_ev", "_a"), thresholds, grid, buckets)
    fire = reach.select((F.col("_t") - F.lit(delay_us)).alias("_E"), F.col("_first").alias("_fire_first"))
    drop = reach.select((F.col("_t") - F.lit(drop_us)).alias("_E"), F.col("_first").alias("_drop_first"))
    windows = ends.join(fire, "_E", "left").join(drop, "_E", "left").withColumnRenamed("_E", "_window")
    # A window holds at least one bucket, so buckets bound the window table.
    if buckets.count() <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    joined = base.join(windows, F.col("_E") == F.col("_window"), "left").drop("_window")
    dropped = F.coalesce(F.col("_drop_first") < F.col("_a"), F.lit(False))
    late = F.coalesce(F.col("_fire_first") < F.col("_a"), F.lit(False))
    return joined.select(
        *[c for c in joined.columns if c not in ("_E",)],
        F.timestamp_micros(F.col("_E") - F.lit(w_us)).alias("window_start"),
        F.timestamp_micros(F.col("_E")).alias("window_end"),
        F.when(dropped, DROPPED).when(late, LATE).otherwise(ON_TIME).alias("label"),
    )
