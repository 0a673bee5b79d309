"""Hand-worked cases for candles, decoding, thresholds and IDs."""

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from tickforge.config import ID_EPOCH_MS
from tickforge.operators import candles as C
from tickforge.operators.idgen import assign_ids, audit_requests, decode_ids
from tickforge.sources.tables import RAW_TICK_SCHEMA
from tickforge.sources.ticks import decoded_ticks, parse_tick_records


def _ts(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def test_candles(spark):
    rows = [
        (1, "AAPL", 100.00, "13:11:00"), (3, "AAPL", 99.00, "13:11:40"), (2, "AAPL", 105.00, "13:11:20"),
        (4, "AAPL", 102.00, "13:11:59.999999"), (5, "AAPL", 103.00, "13:12:00"),
        (6, "MSFT", 380.00, "13:11:05"), (7, "MSFT", 372.00, "13:11:50"),
        (8, "JPM", 195.00, "13:11:10"), (9, "JPM", 196.00, "13:11:10"),
        (10, "AMZN", 185.00, "13:11:01"), (11, "AMZN", 188.70, "13:11:02"),
    ]
    ticks = spark.createDataFrame(
        [(i, mid, s, p, _ts(f"2026-05-10T{t}")) for i, (mid, s, p, t) in enumerate(rows)],
        "arrival_id bigint, message_id bigint, symbol string, price double, event_time timestamp",
    )
    got = {
        (r["symbol"], r["window_start"].minute): (
            r["open"], r["high"], r["low"], r["close"], r["event_count"], r["first_message_id"], r["last_message_id"]
        )
        for r in C.ohlc(ticks).collect()
    }
    assert got == {
        ("AAPL", 11): (100.0, 105.0, 99.0, 102.0, 4, 1, 4),
        ("AAPL", 12): (103.0, 103.0, 103.0, 103.0, 1, 5, 5),
        ("AMZN", 11): (185.0, 188.7, 185.0, 188.7, 2, 10, 11),
        ("JPM", 11): (195.0, 196.0, 195.0, 196.0, 2, 8, 9),
        ("MSFT", 11): (380.0, 380.0, 372.0, 372.0, 2, 6, 7),
    }
    flagged = {
        r["symbol"]: r["stored_pct"] for r in C.anomalies(C.ohlc(ticks)).collect()
    }
    assert flagged == {"AAPL": Decimal("2.0000"), "MSFT": Decimal("-2.1053")}


def test_decoding(spark):
    record = datetime(2026, 5, 10, 13, 30, tzinfo=timezone.utc)

    def value(event_time=None, price="151.23", extra=""):
        t = "" if event_time is None else f', "event_time": {event_time}'
        return f'{{"message_id": 311852626922835968, "symbol": "AAPL", "price": {price}{t}, "volume": 4521{extra}}}'

    # Made-up broker records, several of them deliberately broken.
    values = [
        value('"2026-05-10T13:11:45.123456+00:00"'),
        value('"2026-05-10T13:11:45.123456"'),
        value('"2026-05-10T13:11:45Z"'),
        value('"2026-05-10T18:41:45+05:30"'),
        value('"bad"'),
        value('"2026"'),
        value('"13:11:45"'),
        value(None),
        "{oops",
        "",
        None,
        '{"message_id": 1, "price": 2.0}',
        value('"2026-05-10T13:11:45Z"', price='"abc"'),
        '{"message_id": 1.5, "symbol": "A", "price": 1}',
        '{"message_id": 7, "symbol": 12, "price": 1}',
        '{"message_id": 7, "symbol": "", "price": 1}',
        '[1, 2]',
    ]
    raw = spark.createDataFrame(
        [(i, 0, i, "AAPL", v, record) for i, v in enumerate(values)], RAW_TICK_SCHEMA
    )
    got = {r["arrival_id"]: r for r in parse_tick_records(raw).collect()}
    assert got[0]["event_time"] == datetime(2026, 5, 10, 13, 11, 45, 123456)
    assert got[0]["message_id"] == 311852626922835968
    assert got[1]["event_time"] == datetime(2026, 5, 10, 13, 11, 45, 123456)
    assert got[2]["event_time"] == got[3]["event_time"] == datetime(2026, 5, 10, 13, 11, 45)
    for i in (4, 5, 6, 7):
        assert got[i]["reason"] is None and got[i]["time_source"] == "record"
        assert got[i]["event_time"] == datetime(2026, 5, 10, 13, 30)
    reasons = {i: got[i]["reason"] for i in range(8, len(values))}
    assert reasons == {
        8: "not_json", 9: "not_json", 10: "not_json", 11: "no_symbol", 12: "no_price",
        13: "no_message_id", 14: "no_symbol", 15: "no_symbol", 16: "not_json",
    }
    assert decoded_ticks(raw).count() == 8


def test_threshold(spark):
    cases = [(100.00, 102.00), (100.00, 101.99), (185.00, 188.70), (195.00, 191.10), (190.45, 202.19),
             (0.00, 1.00), (1.00, 101.00)]
    candles = spark.createDataFrame(
        [(f"S{i}", datetime(2026, 5, 10), o, c) for i, (o, c) in enumerate(cases)],
        "symbol string, window_start timestamp, open double, close double",
    )
    got = {r["symbol"]: r["stored_pct"] for r in C.anomalies(candles).collect()}
    assert got == {"S0": Decimal("2.0000"), "S3": Decimal("-2.0000"), "S4": Decimal("6.1643"), "S6": None}
    lines = {r["symbol"]: r["alert"] for r in C.alert_lines(C.anomalies(candles)).collect()}
    assert lines["S3"] == "ANOMALY: S3 moved -2.00%" and lines["S6"] == "ANOMALY: S6 moved 10000.00%"


def test_id_decoding(spark):
    ids = spark.createDataFrame(
        [(311852626922835968,), (135168,), (4194443271,), (9223372036854775807,)], "snowflake_id bigint"
    )
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = {r["snowflake_id"]: tuple(r)[1:] for r in decode_ids(ids).collect()}
    assert got[311852626922835968] == (1778418660200, "2026-05-10 13:11:00", 1, 1, 0)
    assert got[135168] == (1704067200000, "2024-01-01 00:00:00", 1, 1, 0)
    assert got[4194443271] == (1704067201000, "2024-01-01 00:00:01", 1, 2, 7)
    assert got[9223372036854775807] == (3903090455551, "2093-09-06 15:47:35", 31, 31, 4095)


def test_id_overflow_and_audit(spark):
    base = ID_EPOCH_MS
    clocks = [base + 1000] * 4098 + [base + 1001, base + 1005]
    rows = [(i, 1, 1, c) for i, c in enumerate(clocks)]
    rows += [(10_000, 32, 1, base + 5), (10_001, 1, -1, base + 5)]
    rows += [(20_000, 2, 2, base + 1000), (20_001, 2, 2, base + 1005), (20_002, 2, 2, base + 1002)]
    requests = spark.createDataFrame(rows, "request_id bigint, datacenter_id int, machine_id int, clock_ms bigint")
    # Small blocks so the running maximum crosses block boundaries.
    ids = assign_ids(requests, block_size=1000).filter(F.col("request_id") < 10_000).orderBy("request_id")
    tail = [(r["id_ms"] - base, r["sequence"]) for r in ids.collect()[-5:]]
    assert tail == [(1000, 4095), (1001, 0), (1001, 1), (1001, 2), (1005, 0)]
    assert ids.select("id").distinct().count() == len(clocks)
    audit = {r["request_id"]: (r["reason"], r["regression_ms"]) for r in audit_requests(requests, 1000).collect()}
    assert audit == {10_000: ("bad_datacenter", None), 10_001: ("bad_machine", None), 20_002: ("clock_backwards", 3)}
