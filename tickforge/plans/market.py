"""Batch jobs over the tick feed: decoding, candles, moves and alerts.

Each job takes the Spark session and the folder holding the tables and
returns a DataFrame.  Jobs that also have to store or print something do it
before returning and hand back what they stored.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.config import new_run_dir, shared_dir, use_utc
from tickforge.operators import candles as C
from tickforge.operators.sequencing import sequence_numbers
from tickforge.sources.tables import CANDLE_TABLE_SCHEMA, read_if_present, read_table, spread_if_narrow
from tickforge.sources.ticks import (
    decoded_ticks,
    event_time_sources,
    events_as_ticks,
    rejected_ticks,
)

QUARANTINE_SCHEMA = "arrival_id BIGINT, reason STRING, value STRING, record_ts TIMESTAMP"


def raw_ticks(spark: SparkSession, root: str) -> DataFrame:
    return spread_if_narrow(read_table(spark, root, "tick_feed"))


def ticks(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return decoded_ticks(raw_ticks(spark, root))


def tick_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every raw tick record that decodes, as a typed tick."""
    return ticks(spark, root)


def tick_rejects(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Raw tick records that cannot become ticks, with the reason.

    They are kept in a quarantine table: the one at ``table``, where records
    that it already holds are not added again, or else a new one.  Returns
    the whole table.
    """
    use_utc(spark)
    path = table or posixpath.join(new_run_dir(spark, "tick_rejects"), "quarantine")
    rejected = rejected_ticks(raw_ticks(spark, root))
    known = read_if_present(spark, path, QUARANTINE_SCHEMA).select("arrival_id")
    rejected.join(known, "arrival_id", "left_anti").write.mode("append").parquet(path)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)


def event_time_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Which time stamps each accepted tick: payload or broker record."""
    use_utc(spark)
    return event_time_sources(raw_ticks(spark, root))


def ohlc_minute(spark: SparkSession, root: str) -> DataFrame:
    """One-minute candles per symbol over every accepted tick."""
    return C.ohlc(ticks(spark, root), "1 minute")


def ohlc_hourly(spark: SparkSession, root: str) -> DataFrame:
    """One-hour candles per symbol over every accepted tick."""
    return C.ohlc(ticks(spark, root), "1 hour")


def daily_market_report(spark: SparkSession, root: str) -> DataFrame:
    """End-of-day report of every symbol over every accepted tick."""
    return C.daily_report(ticks(spark, root))


def price_change(spark: SparkSession, root: str) -> DataFrame:
    """Open-to-close percent change of every one-minute candle."""
    return C.price_changes(ohlc_minute(spark, root))


def anomaly_detect(spark: SparkSession, root: str) -> DataFrame:
    """One-minute candles that moved 2% or more either way."""
    return C.anomalies(ohlc_minute(spark, root))


def anomaly_alert_lines(spark: SparkSession, root: str) -> DataFrame:
    """Alert text per one-minute anomaly; each line is also printed.

    The alerts are checkpointed once so that printing and returning them do
    not recompute the candles.
    """
    shared_dir(spark)
    alerts = C.alert_lines(anomaly_detect(spark, root)).checkpoint(eager=True)
    C.print_lines(alerts, "alert")
    return alerts


def hourly_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Hourly candles that moved 2% or more open to close."""
    hourly = C.price_changes(ohlc_hourly(spark, root))
    return hourly.filter(C.is_anomaly(F.col("price_change_pct")) & (F.col("open") != 0)).select(
        "symbol", "window_start", "open", "close", "price_change_pct"
    )


def write_typed_candles(spark: SparkSession, candles: DataFrame, table_dir: str) -> DataFrame:
    """Store candles in the candle table at ``table_dir``.

    The table is created with the stored schema if absent.  Candles whose
    symbol is longer than the column allows are not stored; they go to
    ``<table_dir>_violations`` with the reason.  Returns the stored rows.
    """
    typed = C.typed_candles(candles)
    fits = C.symbol_fits(F.col("symbol"))
    spark.createDataFrame([], CANDLE_TABLE_SCHEMA).write.mode("ignore").parquet(table_dir)
    violations = candles.filter(~fits).withColumn("violation", F.lit("symbol_too_long"))
    violations.write.mode("append").parquet(table_dir + "_violations")
    typed.filter(fits).write.mode("append").parquet(table_dir)
    return spark.read.schema(CANDLE_TABLE_SCHEMA).parquet(table_dir)


def typed_candles(spark: SparkSession, root: str) -> DataFrame:
    """One-minute candles in the stored table's types, written to a new table."""
    run = new_run_dir(spark, "typed_candles")
    return write_typed_candles(spark, ohlc_minute(spark, root), posixpath.join(run, "ohlc_results"))


def events_hourly_candles(spark: SparkSession, root: str) -> DataFrame:
    """Hourly candles from the shared events table read as ticks."""
    use_utc(spark)
    ev = events_as_ticks(read_table(spark, root, "events"))
    return C.ohlc(ev, "1 hour", tiebreak=("price",))


def replayed_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Message IDs that arrived more than once among accepted ticks."""
    t = ticks(spark, root)
    fields = ["symbol", "price", "event_time", "volume"]
    n = F.count(F.lit(1))

    def disagree(c: str):
        partly_null = (F.count(c) > 0) & (F.count(c) < n)
        return partly_null | (F.min(c) != F.max(c))

    differs = disagree(fields[0])
    for c in fields[1:]:
        differs = differs | disagree(c)
    return (
        t.groupBy("message_id")
        .agg(
            F.min_by("symbol", "arrival_id").alias("symbol"),
            F.min_by("price", "arrival_id").alias("price"),
            n.alias("copies"),
            F.min("arrival_id").alias("first_arrival_id"),
            F.max("arrival_id").alias("last_arrival_id"),
            F.coalesce(differs, F.lit(False)).alias("differs"),
        )
        .filter(F.col("copies") >= 2)
    )


def tick_envelopes(t: DataFrame) -> DataFrame:
    """Keyed JSON envelopes of ticks, numbered per symbol.

    ``value`` holds the tick with an exact integer ID, the price in a form
    that reads back as the same double, the event time in UTC with
    microseconds only when non-zero, and the volume (``null`` kept).
    ``seq`` numbers a symbol's envelopes in (event_time, message_id,
    arrival_id) order with a segmented scan, so a hot symbol is numbered
    in several tasks.
    """
    us = F.unix_micros("event_time") % F.lit(1000000)
    time_text = F.concat(
        F.date_format("event_time", "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(us != 0, F.concat(F.lit("."), F.lpad(us.cast("string"), 6, "0"))).otherwise(F.lit("")),
    )
    payload = F.struct(
        "message_id", "symbol", "price", time_text.alias("event_time"), "volume"
    )
    env = t.select(
        "arrival_id",
        "event_time",
        "message_id",
        F.col("symbol").alias("key"),
        F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"),
    )
    return sequence_numbers(env, ["key"], ["event_time", "message_id", "arrival_id"], "seq").select(
        "arrival_id", "key", "value", "seq"
    )


def publish_envelopes(envelopes: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write envelopes to a folder, one subfolder per key, in ``seq`` order.

    Range partitioning on (key, seq) splits a hot key over several files
    while each file holds a contiguous, ordered run of its key.
    """
    n = partitions or envelopes.sparkSession.sparkContext.defaultParallelism
    (
        envelopes.repartitionByRange(n, "key", "seq")
        .sortWithinPartitions("key", "seq")
        .write.mode("overwrite")
        .partitionBy("key")
        .json(path)
    )


def tick_publish(spark: SparkSession, root: str) -> DataFrame:
    """Encode accepted ticks as keyed envelopes and publish them to a folder."""
    # Numbering and sorting read the ticks several times; they are decoded once.
    decoded = ticks(spark, root).persist()
    run = new_run_dir(spark, "tick_publish")
    out = posixpath.join(run, "envelopes")
    publish_envelopes(tick_envelopes(decoded), out)
    decoded.unpersist()
    return spark.read.schema("arrival_id BIGINT, value STRING, seq BIGINT, key STRING").json(out).select(
        "arrival_id", "key", "value", "seq"
    )

