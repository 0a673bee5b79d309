"""Jobs that follow each source partition, and the table of unique ticks, against walks in arrival order."""

import posixpath
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickforge.plans import lateness
from tickforge.sources.tables import RAW_TICK_SCHEMA, read_table
from tickforge.sources.ticks import parse_tick_records
from tickforge.streaming.partitioned import PartitionedCandles
from tickforge.streaming.unique import UniqueTicks

MINUTE, SECOND = 60_000_000, 1_000_000


def records_of(raw):
    """Decoded records in arrival order, with times in microseconds."""
    times = [F.unix_micros(c).alias(c) for c in ("record_ts", "event_time")]
    columns = ("arrival_id", "src_partition", "message_id", "symbol", "price", "volume", "value", "reason")
    rows = parse_tick_records(raw).select(*columns, *times).collect()
    return sorted(rows, key=lambda r: (r["record_ts"], r["arrival_id"]))


def run_in_batches(spark, new_job, raw, batches):
    """The job after ``batches`` micro-batches of consecutive arrivals, made anew for each and the second sent twice."""
    rows = sorted(raw.collect(), key=lambda r: (r["record_ts"], r["arrival_id"]))
    size = -(-len(rows) // batches)
    for i in range(batches):
        part = spark.createDataFrame(rows[i * size : (i + 1) * size], RAW_TICK_SCHEMA)
        for _ in range(2 if i == 1 else 1):
            job = new_job()
            job.process(part, i)
    return job


def walk_candles(records, partitions):
    progress, windows, newest = dict.fromkeys(partitions), {}, None
    for r in records:
        if r["reason"]:
            continue
        end = r["event_time"] // MINUTE * MINUTE + MINUTE
        slowest = None if None in progress.values() else min(progress.values())
        if slowest is None or slowest < end + 20 * SECOND:
            rescued = newest is not None and newest >= end + 20 * SECOND
            windows.setdefault((r["symbol"], end - MINUTE), []).append((r["event_time"], r["message_id"], r["arrival_id"], r["price"], rescued))
        progress[r["src_partition"]] = max(r["event_time"], progress[r["src_partition"]] or r["event_time"])
        newest = max(r["event_time"], newest or r["event_time"])
    found = {}
    for key, ticks in windows.items():
        ticks.sort()
        prices = [t[3] for t in ticks]
        found[key] = (prices[0], max(prices), min(prices), prices[-1], len(ticks), ticks[0][1], ticks[-1][1], sum(t[4] for t in ticks))
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_a_trailing_partition_keeps_its_ticks(spark, tmp_path, scale):
    raw = read_table(spark, data_dir(scale), "tick_feed")
    if scale == "odd":
        # One partition trails the others by ten minutes.
        behind = F.when(F.col("src_partition") == 1, F.expr("INTERVAL 10 MINUTES")).otherwise(F.expr("INTERVAL 0 MINUTES"))
        raw = raw.withColumn("record_ts", F.col("record_ts") + behind)
    partitions = [r[0] for r in raw.select("src_partition").distinct().collect()]
    job = run_in_batches(spark, lambda: PartitionedCandles(spark, str(tmp_path), partitions), raw, 3)
    rows = job.candles().withColumn("at", F.unix_micros("window_start")).collect()
    columns = ("open", "high", "low", "close", "event_count", "first_message_id", "last_message_id", "rescued_ticks")
    expected = walk_candles(records_of(raw), partitions)
    assert {(r["symbol"], r["at"]): tuple(r[c] for c in columns) for r in rows} == expected
    assert len(rows) == len(expected)
    assert scale != "odd" or sum(r["rescued_ticks"] for r in rows) > 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_lag_of_each_partition(spark, scale):
    records = records_of(read_table(spark, data_dir(scale), "tick_feed"))
    partitions = {r["src_partition"] for r in records}
    progress, waiting, expected = dict.fromkeys(partitions), {p: [] for p in partitions}, {}
    for minute in sorted({r["record_ts"] // MINUTE for r in records}):
        now = [r for r in records if r["record_ts"] // MINUTE == minute]
        for r in now:
            if not r["reason"]:
                p = r["src_partition"]
                progress[p] = max(r["event_time"], progress[p] or r["event_time"])
                waiting[p].append(r["event_time"] // MINUTE * MINUTE + MINUTE + 10 * SECOND)
        known = [v for v in progress.values() if v is not None]
        slowest = min(known) if len(known) == len(partitions) else None
        for p in partitions:
            expected[minute * MINUTE, p] = (
                sum(r["src_partition"] == p for r in now),
                sum(r["src_partition"] == p and r["reason"] is not None for r in now),
                progress[p],
                None if progress[p] is None else (max(known) - progress[p]) // 1000,
                sum(slowest is None or t > slowest for t in waiting[p]),
            )
    got = lateness.stream_lag_monitor(spark, data_dir(scale)).select(
        F.unix_micros("minute"), "src_partition", "records", "rejects", F.unix_micros("progress"), "behind_ms", "waiting_ticks"
    ).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == expected and len(got) == len(expected)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_each_message_is_stored_once(spark, tmp_path, scale):
    raw = read_table(spark, data_dir(scale), "tick_feed")
    # Made up for the test: some records come again much later, some of these with another text.
    again = raw.where("src_offset % 5 = 0").withColumns(
        {
            "arrival_id": F.col("arrival_id") + 10_000_000,
            "record_ts": F.col("record_ts") + F.expr("INTERVAL 2 HOURS"),
            "value": F.when(F.col("src_offset") % 10 == 0, F.concat("value", F.lit(" "))).otherwise(F.col("value")),
        }
    )
    raw = raw.unionByName(again)
    job = run_in_batches(spark, lambda: UniqueTicks(spark, posixpath.join(str(tmp_path), "job")), raw, 3)
    firsts, repeats, conflicts = {}, Counter(), Counter()
    for r in records_of(raw):
        if not r["reason"]:
            first = firsts.setdefault(r["message_id"], r)
            if first is not r:
                (repeats if first["value"] == r["value"] else conflicts)[r["message_id"]] += 1
    rows = job.ticks().withColumn("event_time", F.unix_micros("event_time")).collect()
    columns = ("arrival_id", "symbol", "price", "event_time", "volume")
    assert {r["message_id"]: (*(r[c] for c in columns), r["repeats"], r["conflicts"]) for r in rows} == {
        m: (*(r[c] for c in columns), repeats[m], conflicts[m]) for m, r in firsts.items()
    }
    assert len(rows) == len(firsts) and job.conflicts().count() == sum(conflicts.values()) > 0
