"""Lateness audits and the batch view of the streaming candle job.

These jobs state, over whole tables, what the streaming job does tick by
tick: which ticks its watermark and allowed lateness keep, every firing it
emits, the final candles, its alerts and the tables it leaves behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.config import use_utc
from tickforge.operators import candles as C
from tickforge.operators.firings import firings
from tickforge.operators.lateness import DROPPED, arrival_key, label_lateness
from tickforge.operators.partitions import partition_lag
from tickforge.plans.market import raw_ticks, ticks
from tickforge.sources.tables import read_table
from tickforge.sources.ticks import events_as_ticks, parse_tick_records


def labelled_ticks(spark: SparkSession, root: str) -> DataFrame:
    t = ticks(spark, root)
    return label_lateness(t, arrival_key(F.col("record_ts"), F.col("arrival_id")))


def late_tick_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted tick labelled on_time, late or dropped."""
    return labelled_ticks(spark, root).select("arrival_id", "symbol", "window_start", "label")


def late_tick_summary(spark: SparkSession, root: str) -> DataFrame:
    """Accepted ticks per symbol and lateness label."""
    return (
        labelled_ticks(spark, root)
        .groupBy("symbol", "label")
        .agg(F.count(F.lit(1)).alias("ticks"))
    )


def events_late_tick_audit(spark: SparkSession, root: str) -> DataFrame:
    """Lateness labels of the events table under a stand-in arrival order.

    Arrival time is ``ts`` plus ``(event_id * 7919) mod 41`` minutes, ties by
    event ID; hourly windows, 10 minutes of delay and 10 of lateness.
    """
    ev = events_as_ticks(read_table(spark, root, "events"))
    arrival_ts = F.col("event_time") + F.make_dt_interval(
        mins=F.pmod(F.col("message_id") * F.lit(7919), F.lit(41)).cast("int")
    )
    labelled = label_lateness(
        ev,
        arrival_key(arrival_ts, F.col("message_id")),
        window_seconds=3600,
        delay_seconds=600,
        lateness_seconds=600,
    )
    return labelled.select(F.col("message_id").alias("event_id"), "window_start", "label")


def stream_lag_monitor(spark: SparkSession, root: str) -> DataFrame:
    """How far the stream lags on each source partition, minute by minute."""
    use_utc(spark)
    return partition_lag(parse_tick_records(raw_ticks(spark, root)))


def candle_firings_of_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every firing of the streaming candle job over the tick feed."""
    return firings(labelled_ticks(spark, root))


def final_candles_of_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each window's final candle over the ticks the stream keeps."""
    kept = labelled_ticks(spark, root).filter(F.col("label") != DROPPED)
    return C.ohlc(kept.select("arrival_id", "message_id", "symbol", "price", "event_time"))


def stream_alerts(revisions: DataFrame) -> DataFrame:
    """One alert per firing that moved 2% or more."""
    pct = C.change_pct(F.col("open"), F.col("close"))
    return (
        revisions.withColumn("price_change_pct", pct)
        .filter(C.is_anomaly(F.col("price_change_pct")) & (F.col("open") != 0))
        .select(
            "symbol",
            "window_start",
            "firing_no",
            "price_change_pct",
            "open",
            "close",
            C.alert_text(F.col("symbol"), F.col("price_change_pct")).alias("alert"),
        )
    )
