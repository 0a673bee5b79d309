"""Open/high/low/close candles, price moves and anomaly alerts.

``ohlc`` is one hash-exchange aggregation: Spark computes partial candles
per input split (map-side) and merges them per (symbol, window) after the
shuffle, so a hot symbol never lands whole in one task; its ticks are
spread over many windows and pre-aggregated before the exchange.
"""

from __future__ import annotations

import sys

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.config import ANOMALY_THRESHOLD_PCT, CANDLE_WINDOW, SYMBOL_MAX_LENGTH
from tickforge.functions.formatting import fixed_decimals, storage_pct, storage_price

CANDLE_COLUMNS = [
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
]


def ohlc(
    ticks: DataFrame,
    window: str = CANDLE_WINDOW,
    tiebreak: Sequence[str] = ("arrival_id",),
    keys: Sequence[str] = (),
    measures: dict[str, Column] | None = None,
) -> DataFrame:
    """Candles per symbol and epoch-aligned tumbling event-time window.

    Ticks in a window are ordered by ``(event_time, message_id, *tiebreak)``;
    open and the first ID come from the first tick, close and the last ID
    from the last, high and low are the extreme prices and ``event_count``
    counts ticks, duplicates included.  Windows are half-open and an empty
    window gives no row.  ``keys`` adds grouping columns before the symbol
    and ``measures`` further aggregates, by name, after the candle's columns.
    """
    measures = measures or {}
    order = F.struct("event_time", "message_id", *tiebreak)
    return (
        ticks.groupBy(*keys, "symbol", F.window("event_time", window).alias("_w"))
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.count(F.lit(1)).alias("event_count"),
            F.min_by("message_id", order).alias("first_message_id"),
            F.max_by("message_id", order).alias("last_message_id"),
            *(total.alias(name) for name, total in measures.items()),
        )
        .select(
            *keys,
            "symbol",
            F.col("_w.start").alias("window_start"),
            F.col("_w.end").alias("window_end"),
            *CANDLE_COLUMNS[3:],
            *measures,
        )
    )


def daily_report(ticks: DataFrame) -> DataFrame:
    """Prices, traded volume and anomalous minutes per symbol and UTC day.

    Days are put together from one-minute candles, so ticks are shuffled
    once.  ``volume`` is NULL if no tick of the day has one, and ``vwap`` (the
    volume-weighted average price) also if the volumes add up to 0.
    """
    minutes = ohlc(
        ticks, measures={"volume": F.sum("volume"), "turnover": F.sum(F.col("price") * F.col("volume"))}
    )
    days = minutes.groupBy("symbol", F.to_date("window_start").alias("day")).agg(
        F.min_by("open", "window_start").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "window_start").alias("close"),
        F.sum("event_count").alias("ticks"),
        F.sum("volume").alias("volume"),
        F.sum("turnover").alias("turnover"),
        F.count_if(is_anomaly(change_pct(F.col("open"), F.col("close")))).alias("anomaly_minutes"),
    )
    return days.select(
        "symbol",
        "day",
        "open",
        "high",
        "low",
        "close",
        change_pct(F.col("open"), F.col("close")).alias("price_change_pct"),
        "ticks",
        "volume",
        F.try_divide("turnover", "volume").alias("vwap"),
        "anomaly_minutes",
    )


def change_pct(open_: Column, close: Column) -> Column:
    """``(close - open) / open * 100`` in doubles, NULL for a zero open."""
    return F.try_divide(close - open_, open_) * F.lit(100.0)


def price_changes(candles: DataFrame) -> DataFrame:
    return candles.select(
        "symbol",
        "window_start",
        "open",
        "close",
        change_pct(F.col("open"), F.col("close")).alias("price_change_pct"),
    )


def is_anomaly(pct: Column, threshold: float = ANOMALY_THRESHOLD_PCT) -> Column:
    """Inclusive two-sided test on the unrounded change."""
    return pct.isNotNull() & (F.abs(pct) >= F.lit(threshold))


def anomalies(candles: DataFrame, threshold: float = ANOMALY_THRESHOLD_PCT) -> DataFrame:
    """Candles that moved at least ``threshold`` percent open to close.

    ``stored_pct`` is the change as the anomaly table keeps it: rounded to
    4 places, NULL where it does not fit DECIMAL(8,4) (10000% or more).
    """
    pct = change_pct(F.col("open"), F.col("close"))
    return (
        candles.withColumn("price_change_pct", pct)
        .filter(is_anomaly(F.col("price_change_pct"), threshold))
        .select(
            "symbol",
            "window_start",
            "price_change_pct",
            storage_pct(F.col("price_change_pct")).alias("stored_pct"),
            "open",
            "close",
        )
    )


def alert_text(symbol: Column, pct: Column) -> Column:
    """``ANOMALY: <symbol> moved <pct>%`` with the change to two decimals."""
    return F.concat(F.lit("ANOMALY: "), symbol, F.lit(" moved "), fixed_decimals(pct, 2), F.lit("%"))


def alert_lines(anomaly_rows: DataFrame) -> DataFrame:
    return anomaly_rows.select(
        "symbol", "window_start", alert_text(F.col("symbol"), F.col("price_change_pct")).alias("alert")
    )


def print_lines(df: DataFrame, column: str) -> None:
    """Print each value of ``column`` on the executor that holds it."""

    def emit(rows):
        for row in rows:
            # One write for text and line end: lines of other tasks can't come between.
            sys.stdout.write(f"{row[0]}\n")
        sys.stdout.flush()

    df.select(column).foreachPartition(emit)


def typed_candles(candles: DataFrame, created_at: Column | None = None) -> DataFrame:
    """Candles in the stored table's types.

    Prices are rounded half away from zero to 2 places, the count becomes an
    INT and ``created_at`` is the write time unless given.
    """
    return candles.select(
        "symbol",
        "window_start",
        "window_end",
        *[storage_price(F.col(c)).alias(c) for c in ("open", "high", "low", "close")],
        F.col("event_count").cast("int").alias("event_count"),
        "first_message_id",
        "last_message_id",
        (created_at if created_at is not None else F.current_timestamp()).alias("created_at"),
    )


def symbol_fits(symbol: Column) -> Column:
    return F.char_length(symbol) <= SYMBOL_MAX_LENGTH
