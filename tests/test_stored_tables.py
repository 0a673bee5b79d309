"""Jobs that run again on their own stored tables go on from what is there."""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickforge.operators.merge import guarded_merge
from tickforge.plans import market, merges
from tickforge.sources.daily import DailyTable
from tickforge.sources.tables import CANDLE_TABLE_SCHEMA, read_table


def test_replayed_anomalies_add_nothing(spark, tmp_path):
    root, table = data_dir("sf0.01"), str(tmp_path / "anomalies")
    once = merges.anomaly_insert_if_absent(spark, root, table).collect()
    assert len(once) > read_table(spark, root, "anomalies").count()
    again = merges.anomaly_insert_if_absent(spark, root, table).collect()
    assert sorted(once) == sorted(again)


def test_candles_are_replaced_in_their_table(spark, tmp_path):
    root, table = data_dir("sf0.001"), str(tmp_path / "candles")
    keys = ["symbol", "window_start"]
    first = merges.upsert_replace(spark, root, table)
    before = {tuple(r) for r in first.collect()}
    # The same firings again change no candle, not even its creation time.
    assert {tuple(r) for r in merges.upsert_replace(spark, root, table).collect()} == before
    filled = merges.candle_backfill_batch(spark, root, table)
    assert filled.select(keys).distinct().count() == filled.count() >= len(before)
    assert first.select(keys).exceptAll(filled.select(keys)).count() == 0


def test_quarantine_keeps_each_rejected_record_once(spark, tmp_path):
    table = str(tmp_path / "quarantine")
    first = market.tick_rejects(spark, data_dir("sf0.001"), table).count()
    assert first > 0
    assert market.tick_rejects(spark, data_dir("sf0.001"), table).count() == first


def candle(symbol, start, close, last_id):
    """A made-up firing of one minute."""
    return (symbol, start, start + timedelta(minutes=1), 1.0, max(1.0, close), min(1.0, close), close, 3, 1, last_id, 1)


FIRINGS = (
    "symbol STRING, window_start TIMESTAMP, window_end TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "event_count BIGINT, first_message_id BIGINT, last_message_id BIGINT, firing_no INT"
)


def test_a_merge_rewrites_only_the_days_it_touches(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path / "candles"), CANDLE_TABLE_SCHEMA)
    days = [datetime(2026, 4, d, 23, 59, tzinfo=timezone.utc) for d in (7, 8, 9)]

    def upsert(version, listed, rows):
        new = spark.createDataFrame(rows, FIRINGS)
        return table.merge(listed, version, new, lambda old, firings: guarded_merge(old, firings, [F.col("firing_no")], few=True))

    first = upsert("a", {}, [candle("X", d, 2.0, 5) for d in days])
    before = {r["window_start"]: r for r in table.read(first).collect()}
    files = {day: sorted(os.listdir(tmp_path / "candles" / folder)) for day, folder in first.items()}
    second = upsert("b", first, [candle("X", days[1], 4.0, 6), candle("Y", days[1], 2.0, 7)])
    assert {d for d in first if first[d] != second[d]} == {"2026-04-08"} and list(first) == sorted(files)
    assert all(sorted(os.listdir(tmp_path / "candles" / first[d])) == files[d] for d in first)
    after = {(r["symbol"], r["window_start"]): r for r in table.read(second).collect()}
    assert len(after) == 4
    for (symbol, start), row in after.items():
        if symbol == "X":
            assert row["created_at"] == before[start]["created_at"]
    changed = next(r for (s, _), r in after.items() if s == "X" and r["last_message_id"] == 6)
    assert (float(changed["close"]), float(changed["high"]), changed["first_message_id"]) == (4.0, 4.0, 1)
    # The version before stays readable, and nothing to merge changes nothing.
    assert table.read(first).count() == 3 and upsert("c", second, []) == second


@pytest.mark.parametrize("few", [True, False])
def test_both_ways_to_merge_agree(spark, few):
    root = data_dir("sf0.01")
    stored, firings = (read_table(spark, root, t) for t in ("ohlc_results", "candle_firings"))
    merged = guarded_merge(stored, firings, merges.firing_order(), few=few).drop("created_at")
    expected = merges.upsert_guarded(spark, root).drop("created_at")
    assert merged.exceptAll(expected).count() == 0 == expected.exceptAll(merged).count()
