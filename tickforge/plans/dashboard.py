"""The monitoring dashboard's data: newest candles, series and anomaly bars.

Each panel is a top-N over a stored table.  ``orderBy(...).limit(n)``
plans as ``TakeOrderedAndProject``: every partition keeps its own n best
rows and only those meet in one task, so the cost is a scan plus n rows per
partition however large the table is.  Shaping (series numbering, labels,
colours) happens on the n rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.config import DASHBOARD_ANOMALIES, DASHBOARD_CANDLES, SPOT_CHECK_CANDLES, use_utc
from tickforge.operators import candles as C
from tickforge.sources.tables import read_table
from tickforge.sources.ticks import decoded_ticks

CANDLE_PANEL_COLUMNS = ["symbol", "window_start", "open", "high", "low", "close", "event_count"]


def newest_candles(candles: DataFrame, n: int = DASHBOARD_CANDLES) -> DataFrame:
    """The ``n`` candles with the latest window start, ties by symbol.

    The limit is global, not per symbol.
    """
    return candles.orderBy(F.col("window_start").desc(), F.col("symbol").asc()).limit(n)


def latest_anomaly_rows(anomalies: DataFrame, n: int = DASHBOARD_ANOMALIES) -> DataFrame:
    """The ``n`` most recently detected anomalies, numbered from 1.

    Detection time sorts descending with NULLs first, ties by ID descending.
    """
    top = anomalies.orderBy(F.col("detected_at").desc_nulls_first(), F.col("id").desc()).limit(n)
    order = Window.orderBy(F.col("detected_at").desc_nulls_first(), F.col("id").desc())
    return top.withColumn("position", F.row_number().over(order))


def close_points(newest: DataFrame) -> DataFrame:
    """Close-price series per symbol over already-limited candles."""
    per_symbol = Window.partitionBy("symbol").orderBy("window_start")
    return newest.select(
        "symbol", "window_start", "close", F.row_number().over(per_symbol).alias("point_no")
    )


def bar_label(symbol: Column, window_start: Column) -> Column:
    return F.concat(symbol, F.lit("\n"), F.date_format(window_start, "yyyy-MM-dd HH:mm"))


def bar_colour(value: Column) -> Column:
    return F.when(value < 0, "red").when(value >= 0, "green")


def anomaly_bars(latest: DataFrame) -> DataFrame:
    return latest.select(
        "position",
        bar_label(F.col("symbol"), F.col("window_start")).alias("label"),
        F.col("price_change_pct").alias("value"),
        bar_colour(F.col("price_change_pct")).alias("colour"),
    )


def latest_candles(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's newest 100 stored candles across all symbols."""
    use_utc(spark)
    return newest_candles(read_table(spark, root, "ohlc_results")).select(*CANDLE_PANEL_COLUMNS)


def latest_candles_spot_check(spark: SparkSession, root: str) -> DataFrame:
    """The newest 10 stored candles without their tick counts."""
    use_utc(spark)
    newest = newest_candles(read_table(spark, root, "ohlc_results"), SPOT_CHECK_CANDLES)
    return newest.select(*CANDLE_PANEL_COLUMNS[:-1])


def latest_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most recently detected anomalies."""
    use_utc(spark)
    latest = latest_anomaly_rows(read_table(spark, root, "anomalies"))
    return latest.select("position", "symbol", "window_start", "price_change_pct", "open", "close")


def recent_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Symbols present among the newest 100 stored candles."""
    use_utc(spark)
    return newest_candles(read_table(spark, root, "ohlc_results")).select("symbol").distinct()


def close_series(spark: SparkSession, root: str) -> DataFrame:
    """Per-symbol close series over the newest 100 stored candles."""
    use_utc(spark)
    return close_points(newest_candles(read_table(spark, root, "ohlc_results")))


def anomaly_series(spark: SparkSession, root: str) -> DataFrame:
    """Bar-chart rows (label, value, colour) for the latest anomalies."""
    use_utc(spark)
    return anomaly_bars(latest_anomaly_rows(read_table(spark, root, "anomalies")))


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """One refresh of every panel, as rows tagged with their panel.

    Panels: ``candles`` (newest 100), ``close_series``, ``symbols``,
    ``anomalies`` (latest 20) and ``anomaly_bars``.  Each row fills the
    columns its panel uses and leaves the others NULL.
    """
    use_utc(spark)
    candles = newest_candles(read_table(spark, root, "ohlc_results"))
    latest = latest_anomaly_rows(read_table(spark, root, "anomalies"))
    cols = {
        "panel": "string",
        "position": "int",
        "symbol": "string",
        "window_start": "timestamp",
        "open": "decimal(12,2)",
        "high": "decimal(12,2)",
        "low": "decimal(12,2)",
        "close": "decimal(12,2)",
        "event_count": "int",
        "price_change_pct": "decimal(8,4)",
        "label": "string",
        "colour": "string",
    }

    def panel(df: DataFrame, name: str) -> DataFrame:
        present = set(df.columns)
        return df.select(
            F.lit(name).alias("panel"),
            *[
                (F.col(c) if c in present else F.lit(None)).cast(t).alias(c)
                for c, t in cols.items()
                if c != "panel"
            ],
        )

    series = close_points(candles).withColumnRenamed("point_no", "position")
    bars = anomaly_bars(latest).withColumnRenamed("value", "price_change_pct")
    return (
        panel(candles, "candles")
        .unionByName(panel(series, "close_series"))
        .unionByName(panel(candles.select("symbol").distinct(), "symbols"))
        .unionByName(panel(latest, "anomalies"))
        .unionByName(panel(bars, "anomaly_bars"))
    )


def latest_from_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Newest 100 one-minute candles computed from the raw tick feed."""
    use_utc(spark)
    candles = C.ohlc(decoded_ticks(read_table(spark, root, "tick_feed")))
    return newest_candles(candles).select(*C.CANDLE_COLUMNS)
