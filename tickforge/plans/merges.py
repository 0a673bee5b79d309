"""Merging candle firings and anomalies into the stored result tables.

The tables of the input folder are the starting state and are never written.
A job keeps its own table in a folder, so that later runs on the same folder
go on from what earlier ones stored.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.config import new_run_dir, shared_dir, use_utc
from tickforge.functions.timekeys import micros
from tickforge.operators.merge import (
    absent_rows,
    anomaly_rows,
    firing_anomalies,
    guarded_merge,
    insert_if_absent,
    replace_merge,
    time_ordered_ids,
)
from tickforge.plans.market import ohlc_minute
from tickforge.sources.daily import DAYS_SCHEMA, DailyTable
from tickforge.sources.snapshots import SnapshotStore
from tickforge.sources.tables import ANOMALY_TABLE_SCHEMA, CANDLE_TABLE_SCHEMA, read_if_present, read_table


def update_candles(
    spark: SparkSession,
    root: str,
    table: str | None,
    changes: DataFrame,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Put ``merge(candles, changes)`` in place of the stored candles; return them.

    The table lives in the folder ``table``, a new one unless given, and
    starts as the candles of ``root``.  Each call commits a new version that
    rewrites the days with changes only, and readers of the folder see the
    newest one whole.
    """
    folder = table or new_run_dir(spark, "candles")
    store = SnapshotStore(spark, folder)
    candles = DailyTable(spark, posixpath.join(folder, "days"), CANDLE_TABLE_SCHEMA)
    last = store.last_batch()
    if last is None:
        days = candles.merge({}, "first", read_table(spark, root, "ohlc_results"), lambda _, stored: stored)
    else:
        days = candles.days(store.read("ohlc_days", DAYS_SCHEMA))
    version = 0 if last is None else last + 1
    days = candles.merge(days, f"v{version}", changes, merge)
    store.commit(version, {"ohlc_days": candles.listed(days)}, checked=True)
    return candles.read(days)


def firing_order() -> list:
    return [F.col("fired_at"), F.col("firing_id")]


def upsert_guarded(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Stored candles after the guarded upsert of every candle firing."""
    use_utc(spark)
    firings = read_table(spark, root, "candle_firings")
    return update_candles(spark, root, table, firings, lambda stored, new: guarded_merge(stored, new, firing_order()))


def upsert_replace(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Stored candles keeping, per key, the version that saw most ticks."""
    use_utc(spark)
    firings = read_table(spark, root, "candle_firings")
    return update_candles(spark, root, table, firings, lambda stored, new: replace_merge(stored, new, firing_order()))


def candle_backfill_batch(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Backfill one-minute candles from every tick into the stored candles."""
    shared_dir(spark)
    # Read twice by the merge, decoded once.
    candles = ohlc_minute(spark, root).checkpoint()
    return update_candles(spark, root, table, candles, lambda stored, new: guarded_merge(stored, new, [F.lit(0)], few=True))


def new_firing_anomalies(firings: DataFrame) -> DataFrame:
    """Anomaly rows with fresh IDs for the firings that qualify.

    ``detected_at`` is the firing time; IDs come from one generator
    (datacenter 1, machine 2) in (millisecond, window, symbol, count,
    firing) order.
    """
    qualifying = firing_anomalies(firings).withColumn("detected_at", F.col("fired_at"))
    ms = F.floor(micros(F.col("detected_at")) / F.lit(1000))
    with_ids = time_ordered_ids(
        qualifying, ms, [F.col("window_start"), F.col("symbol"), F.col("event_count"), F.col("firing_id")]
    )
    return anomaly_rows(with_ids)


def anomaly_insert_if_absent(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Stored anomalies plus one new anomaly per qualifying firing.

    Only new rows are written, appended to the folder ``table`` (a new one
    unless given); firings seen before add nothing.
    """
    use_utc(spark)
    table = table or posixpath.join(new_run_dir(spark, "anomaly_insert"), "anomalies")
    base = read_table(spark, root, "anomalies")
    stored = base.unionByName(read_if_present(spark, table, ANOMALY_TABLE_SCHEMA))
    fresh = absent_rows(stored, new_firing_anomalies(read_table(spark, root, "candle_firings")))
    fresh.write.mode("append").parquet(table)
    return base.unionByName(spark.read.schema(ANOMALY_TABLE_SCHEMA).parquet(table))


def commit_candles_and_anomalies(
    store: SnapshotStore,
    batch_id: int,
    candles: DataFrame,
    anomalies: DataFrame,
) -> bool:
    """Commit one batch's candle table and anomaly table together."""
    return store.commit(batch_id, {"ohlc_results": candles, "anomalies": anomalies})


def atomic_batch_commit(spark: SparkSession, root: str) -> DataFrame:
    """Merge the firings as one batch and commit candles and anomalies together.

    The batch is committed twice; the replay is skipped.  Returns one row
    per committed table with its row count, read back through the store.
    """
    use_utc(spark)
    firings = read_table(spark, root, "candle_firings")
    candles = guarded_merge(read_table(spark, root, "ohlc_results"), firings, firing_order())
    anomalies = insert_if_absent(read_table(spark, root, "anomalies"), new_firing_anomalies(firings))
    store = SnapshotStore(spark, posixpath.join(new_run_dir(spark, "batch_commit"), "tables"))
    commit_candles_and_anomalies(store, 0, candles, anomalies)
    replayed = commit_candles_and_anomalies(store, 0, candles, anomalies)
    batch = store.last_batch()
    parts = []
    for name, schema in (("ohlc_results", CANDLE_TABLE_SCHEMA), ("anomalies", ANOMALY_TABLE_SCHEMA)):
        rows = store.read(name, schema)
        parts.append(
            rows.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(batch).cast("bigint").alias("batch_id"),
                F.lit(name).alias("table_name"),
                "rows",
                F.lit(not replayed).alias("replay_skipped"),
            )
        )
    return parts[0].unionByName(parts[1])
