"""Values at the edges of formats, zones and number ranges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickforge.functions.timekeys import parse_iso_instant
from tickforge.operators.idgen import assign_ids
from tickforge.operators.lateness import arrival_key, label_lateness
from tickforge.sources.connectors import in_key_order
from tickforge.sources.ticks import events_as_ticks, parse_tick_records

TICK = '{"message_id": 1, "symbol": "ABC", "price": 2.5, "event_time": "2026-04-07T13:30:45Z", "volume": 100}'


def raw_ticks(spark, values):
    """Broker records around made-up values."""
    at = dt.datetime(2026, 4, 7, 13, 31)
    schema = "arrival_id BIGINT, src_partition INT, src_offset BIGINT, key STRING, value STRING, record_ts TIMESTAMP"
    return spark.createDataFrame([(i, 0, i, "k", v, at) for i, v in enumerate(values)], schema)


@pytest.mark.parametrize("after", [" trailing", TICK, "," + TICK, "] x", "} x", "] }", "},{"])
def test_only_whole_objects_are_ticks(spark, after):
    nested = TICK[:-1] + ', "note": {"a": "}"}}'
    rows = parse_tick_records(raw_ticks(spark, [TICK, TICK + " \n", nested, TICK + after])).orderBy("arrival_id").collect()
    assert [r["reason"] is None for r in rows] == [True, True, True, False]


def test_event_time_ends_with_its_text(spark):
    rows = spark.createDataFrame([("2026-04-07T13:30:45Z",), ("2026-04-07T13:30:45Z\n",), ("2026-04-07T13:30:45\n",)], "t STRING")
    assert [r[0] is not None for r in rows.select(parse_iso_instant(F.col("t"))).collect()] == [True, False, False]


def test_events_are_utc_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    events = spark.sql("SELECT 1L AS event_id, 'a' AS event_type, 1D AS value, timestamp_ntz'2026-01-02 03:04:05.5' AS ts")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        micros = events_as_ticks(events).select(F.unix_micros("event_time")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert micros == 1767323045500000


def test_late_clocks_keep_their_millisecond(spark):
    clock = 3_000_000_000_001
    requests = spark.range(4097).selectExpr("id AS request_id", "1 AS datacenter_id", "2 AS machine_id", f"{clock}L AS clock_ms")
    last = {r["request_id"]: (r["id_ms"], r["sequence"]) for r in assign_ids(requests).where("request_id > 4094").collect()}
    assert last == {4095: (clock, 4095), 4096: (clock + 1, 0)}


def test_far_future_ticks_keep_their_minute(spark):
    times = ["2300-01-01 00:00:59.999999", "2300-01-01 00:01:00", "1969-12-31 23:59:59.5"]
    ticks = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "arrival_id BIGINT, t STRING")
    ticks = ticks.select("arrival_id", F.to_timestamp("t").alias("event_time"), F.lit(0).cast("timestamp").alias("record_ts"))
    found = label_lateness(ticks, arrival_key(F.col("record_ts"), F.col("arrival_id"))).orderBy("arrival_id")
    starts = [r[0] for r in found.select(F.date_format("window_start", "yyyy-MM-dd HH:mm:ss")).collect()]
    assert starts == ["2300-01-01 00:00:00", "2300-01-01 00:01:00", "1969-12-31 23:59:00"]


def test_one_task_sends_all_records_of_a_key(spark):
    rows = spark.range(5000).selectExpr("IF(id % 3 = 0, 'busy', string(id % 50)) AS key", "5000 - id AS seq")
    sent = in_key_order(rows).select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("line")).collect()
    assert all(len({r["part"] for r in sent if r["key"] == k}) == 1 for k in {r["key"] for r in sent})
    busy = [r["seq"] for r in sorted(sent, key=lambda r: r["line"]) if r["key"] == "busy"]
    assert busy == sorted(busy)
