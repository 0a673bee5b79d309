"""Watermark, lateness and firing rules: brute force, worked case, stream.

The brute force walks ticks one at a time in arrival order, exactly as the
rules are stated, and is compared with the table-wide operators.  The
worked case feeds the streaming job one file per step.
"""

import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickforge.plans import lateness
from tickforge.sources.tables import RAW_TICK_SCHEMA
from tickforge.streaming.candles import CandleStream

US = 1_000_000


def _simulate(ticks):
    """Per-record firings: (symbol, window_start_us, firing_no, candle..., trigger)."""
    ticks = sorted(ticks, key=lambda t: (t["record_ts"], t["arrival_id"]))
    m = None
    windows = {}
    out = []

    def fire(key, trigger):
        w = windows[key]
        kept = sorted(w["ticks"], key=lambda t: (t["ev"], t["message_id"], t["arrival_id"]))
        w["n"] += 1
        w["fired"] = True
        prices = [t["price"] for t in kept]
        out.append((key[0], key[1], w["n"], kept[0]["price"], max(prices), min(prices), kept[-1]["price"],
                    len(kept), kept[0]["message_id"], kept[-1]["message_id"], trigger))

    for t in ticks:
        e = (t["ev"] // (60 * US)) * 60 * US + 60 * US
        key = (t["symbol"], e - 60 * US)
        w = windows.setdefault(key, {"ticks": [], "fired": False, "n": 0, "E": e})
        if m is None or m < e + 10 * US:
            w["ticks"].append(t)
        elif m < e + 20 * US:
            w["ticks"].append(t)
            fire(key, t["arrival_id"])
        m = t["ev"] if m is None else max(m, t["ev"])
        for k2, w2 in windows.items():
            if not w2["fired"] and w2["ticks"] and m >= w2["E"] + 10 * US:
                fire(k2, t["arrival_id"])
    for k2, w2 in windows.items():
        if not w2["fired"] and w2["ticks"]:
            fire(k2, None)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_firings_match_brute_force(spark, scale):
    root = data_dir(scale)
    decoded = lateness.ticks(spark, root).select(
        "arrival_id", "symbol", "price", "message_id",
        F.unix_micros("event_time").alias("ev"), F.unix_micros("record_ts").alias("record_ts"),
    )
    expected = sorted(_simulate([r.asDict() for r in decoded.collect()]), key=repr)
    got = lateness.candle_firings_of_stream(spark, root).select(
        "symbol", F.unix_micros("window_start"), "firing_no", "open", "high", "low", "close",
        "event_count", "first_message_id", "last_message_id", "trigger_arrival_id",
    ).collect()
    assert sorted([tuple(r) for r in got], key=repr) == expected


def _raw(rows):
    base = datetime(2026, 5, 10, 13, 11, tzinfo=timezone.utc)
    out = []
    for i, (mid, price, sec, step) in enumerate(rows):
        ts = (base + timedelta(seconds=sec)).strftime("%Y-%m-%dT%H:%M:%S")
        value = f'{{"message_id": {mid}, "symbol": "AAPL", "price": {price}, "event_time": "{ts}", "volume": 100}}'
        out.append((i, 0, i, "AAPL", value, base + timedelta(minutes=5, seconds=step)))
    return out


def test_worked_late_tick_case_through_the_stream(spark):
    # Made-up ticks for one symbol; each step arrives as its own file.
    steps = [
        [(1, 100, 10, 0), (2, 101, 30, 0)],
        [(3, 101, 71, 1)],
        [(4, 110, 20, 2)],
        [(5, 95, 5, 3)],
        [(6, 104, 50, 4)],
        [(7, 101, 81, 5)],
        [(8, 200, 55, 6)],
        [(9, 300, 56, 7)],
    ]
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(work, "source")
    job = CandleStream(spark, os.path.join(work, "job"), print_alerts=False)
    arrival = 0
    for step in steps:
        rows = _raw(step)
        rows = [(arrival + j,) + r[1:] for j, r in enumerate(rows)]
        arrival += len(rows)
        spark.createDataFrame(rows, RAW_TICK_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        job.run(source)
    job.flush()
    firings = [
        (r["open"], r["high"], r["low"], r["close"], r["event_count"], r["first_message_id"], r["last_message_id"])
        for r in job.firings().filter(F.minute("window_start") == 11).orderBy("firing_no").collect()
    ]
    assert firings == [
        (100, 101, 100, 101, 2, 1, 2),
        (100, 110, 100, 101, 3, 1, 2),
        (95, 110, 95, 101, 4, 5, 2),
        (95, 110, 95, 104, 5, 5, 6),
    ]
    final = job.final_candles().filter(F.minute("window_start") == 11).first()
    assert (final["open"], final["close"], final["event_count"]) == (95, 104, 5)
    stored = job.candle_table().filter(F.minute("window_start") == 11).first()
    assert [float(stored[c]) for c in ("open", "high", "low", "close")] == [100, 110, 95, 104]
    assert (stored["event_count"], stored["first_message_id"], stored["last_message_id"]) == (5, 1, 6)
    pcts = sorted(float(r["price_change_pct"]) for r in job.anomaly_table().collect())
    assert pcts == [6.3158, 9.4737]
    # Replaying a committed batch changes nothing.
    before = job.firings().count()
    job.process(spark.createDataFrame(_raw([(10, 500, 40, 9)]), RAW_TICK_SCHEMA), 0)
    assert job.firings().count() == before


def test_ticks_after_a_flush_are_kept(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(work, "source")
    job = CandleStream(spark, os.path.join(work, "job"), print_alerts=False)

    def send(arrival, step):
        rows = [(arrival + j,) + r[1:] for j, r in enumerate(_raw(step))]
        spark.createDataFrame(rows, RAW_TICK_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        job.run(source)

    send(0, [(1, 100, 10, 0)])
    job.flush()
    job.flush()
    send(1, [(2, 101, 200, 1), (3, 102, 201, 2)])
    job.flush()
    counts = [r["event_count"] for r in job.final_candles().orderBy("window_start").collect()]
    assert job.ticks().count() == 3 and counts == [1, 2]
