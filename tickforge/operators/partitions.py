"""Progress of source partitions, and what waits for the slowest of them.

A partition's progress is the largest event time of its ticks so far.  A
watermark that follows the slowest partition passes a time ``T`` only when
every partition has a tick at or after ``T``: at the latest of the
partitions' first arrivals that reach it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.config import WATERMARK_DELAY_SECONDS, shared_dir
from tickforge.functions.timekeys import micros, window_start_us
from tickforge.operators.lateness import first_arrivals

_US = 1_000_000


def _each(partitions: Sequence[int]) -> Column:
    """One row for each source partition; a topic has few of them."""
    return F.explode(F.array(*[F.lit(p).cast("int") for p in partitions])).alias("src_partition")


def partition_arrivals(events: DataFrame, thresholds: DataFrame, partitions: Sequence[int], grid_us: int) -> DataFrame:
    """When the first and when the last source partition reach each threshold.

    ``events`` has ``src_partition``, ``_ev`` (event micros) and ``_a``
    (arrival key); ``thresholds`` has ``_t`` (micros, multiples of
    ``grid_us``).  Returns ``(_t, _any, _all)``: the arrival keys at which
    some partition and every partition has had an event at or after ``_t``,
    NULL if that never happens.  Only occupied buckets of event time are
    sorted, never the events.
    """
    buckets = events.groupBy("src_partition", window_start_us(F.col("_ev"), grid_us).alias("_t")).agg(
        F.min("_a").alias("_first")
    )
    marks = thresholds.select("_t", _each(partitions)).withColumn("_mark", F.lit(True))
    later = Window.partitionBy("src_partition").orderBy(F.col("_t").desc()).rangeBetween(Window.unboundedPreceding, 0)
    return (
        buckets.unionByName(marks, allowMissingColumns=True)
        .withColumn("_reach", F.min("_first").over(later))
        .where("_mark")
        .groupBy("_t")
        .agg(
            F.min("_reach").alias("_any"),
            F.when(F.count_if(F.col("_reach").isNull()) == 0, F.max("_reach")).alias("_all"),
        )
    )


def partition_lag(
    records: DataFrame, window_seconds: int = 60, delay_seconds: int = WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """How far each source partition lags at the end of every minute with records.

    ``records`` are decoded records, rejects included, with ``src_partition``,
    ``record_ts``, ``event_time`` and ``reason``.  Per minute and partition:
    its records and rejects of that minute, its progress, the milliseconds it
    is behind the furthest partition, and how many of its ticks wait for
    their window to fire because the slowest partition holds it back.

    The records are aggregated once, by partition, minute and window; all
    that follows works on these counts.
    """
    w_us, delay_us = window_seconds * _US, delay_seconds * _US
    shared_dir(records.sparkSession)
    event = F.when(F.col("reason").isNull(), micros(F.col("event_time")))
    cells = (
        records.select("src_partition", window_start_us(micros(F.col("record_ts")), 60 * _US).alias("_at"), event.alias("_ev"))
        .groupBy("src_partition", "_at", (window_start_us(F.col("_ev"), w_us) + F.lit(w_us + delay_us)).alias("_t"))
        .agg(F.count(F.lit(1)).alias("_n"), F.max("_ev").alias("_ev"))
        .checkpoint()
    )
    partitions = [r[0] for r in cells.select("src_partition").distinct().collect()]
    if not partitions:
        partitions = [None]
    seen = cells.groupBy("src_partition", "_at").agg(
        F.sum("_n").alias("records"),
        F.sum(F.when(F.col("_t").isNull(), F.col("_n")).otherwise(0)).alias("rejects"),
        F.max("_ev").alias("_ev"),
    )
    # These windows hold one row for each minute.
    so_far = Window.partitionBy("src_partition").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    minute = Window.partitionBy("_at")
    state = (
        seen.select("_at").distinct().select("_at", _each(partitions))
        .join(seen, ["_at", "src_partition"], "left")
        .withColumn("_progress", F.max("_ev").over(so_far))
        .withColumn("_slowest", F.when(F.count_if(F.col("_progress").isNull()).over(minute) == 0, F.min("_progress").over(minute)))
        .withColumn("_furthest", F.max("_progress").over(minute))
        .checkpoint()
    )
    # The minute in which the slowest partition lets a window fire.
    slowest = state.where("_slowest IS NOT NULL").select(F.col("_slowest").alias("_ev"), F.col("_at").alias("_a"))
    fires = first_arrivals(slowest, cells.where("_t IS NOT NULL").select("_t").distinct(), math.gcd(w_us, delay_us))
    fired = (
        cells.join(fires.where("_first IS NOT NULL"), "_t")
        .groupBy("src_partition", F.greatest("_at", "_first").alias("_at"))
        .agg(F.sum("_n").alias("_fired"))
    )
    count = {c: F.coalesce(F.col(c), F.lit(0)) for c in ("records", "rejects", "_fired")}
    waiting = F.sum(count["records"] - count["rejects"] - count["_fired"]).over(so_far)
    return state.join(fired, ["src_partition", "_at"], "left").select(
        F.timestamp_micros("_at").alias("minute"),
        "src_partition",
        count["records"].cast("bigint").alias("records"),
        count["rejects"].cast("bigint").alias("rejects"),
        F.timestamp_micros("_progress").alias("progress"),
        F.expr("(_furthest - _progress) div 1000").alias("behind_ms"),
        waiting.cast("bigint").alias("waiting_ticks"),
    )
