"""Physical plan shape of the hot jobs."""

from tests.conftest import data_dir
from tickforge.plans import dashboard, lateness, market, merges
from tickforge.sources.tables import read_table
from tickforge.sources.ticks import parse_tick_records, ticks_and_rejects


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_candles_use_one_exchange_and_no_python(spark):
    plan = _plan(market.ohlc_minute(spark, data_dir("sf0.01")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_candle_scan_reads_only_needed_columns(spark):
    plan = _plan(market.ohlc_minute(spark, data_dir("sf0.01")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<arrival_id:bigint,value:string,record_ts:timestamp>" in scan


def test_late_ticks_are_labelled_where_they_are_read(spark):
    plan = _plan(lateness.events_late_tick_audit(spark, data_dir("sf0.01")))
    ticks = plan.split("BroadcastExchange")[0]
    assert "BroadcastHashJoin" in ticks and "Exchange hashpartitioning" not in ticks
    assert plan.count("FileScan parquet") == 1


def test_dashboard_limit_is_a_top_n(spark):
    plan = _plan(dashboard.latest_candles(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan and "Exchange hashpartitioning" not in plan


def _made_up_ticks(spark, folder) -> str:
    """A folder with a tick table of 20 ticks made up for the test."""
    value = """concat('{"message_id": ', id, ', "symbol": "ABC", "price": 10.5}') AS value"""
    feed = spark.range(20).selectExpr(
        "id AS arrival_id", "0 AS src_partition", "id AS src_offset", "'ABC' AS key", value, "timestamp_seconds(id) AS record_ts"
    )
    feed.write.parquet(str(folder / "tick_feed.parquet"))
    return str(folder)


def test_published_ticks_are_decoded_once(spark, tmp_path, monkeypatch):
    plans, publish = [], market.publish_envelopes
    monkeypatch.setattr(market, "publish_envelopes", lambda env, path: (plans.append(_plan(env)), publish(env, path)))
    assert market.tick_publish(spark, _made_up_ticks(spark, tmp_path)).count() == 20
    assert "InMemoryTableScan" in plans[0]


def test_records_are_parsed_once(spark):
    raw = read_table(spark, data_dir("sf0.001"), "tick_feed")
    plan = _plan(parse_tick_records(raw))
    assert plan.count("RLIKE") == 1  # of the instant's text
    assert plan.count("schema_of_variant") + plan.count("SchemaOfVariant") == 5  # one for each field


def test_texts_of_ticks_are_not_kept_with_them(spark):
    raw = read_table(spark, data_dir("sf0.001"), "tick_feed")
    kept, ticks, rejects = ticks_and_rejects(raw)
    assert kept.where("reason IS NULL AND value IS NOT NULL").isEmpty()
    assert ticks.count() + rejects.count() == raw.count()
    assert not rejects.join(raw, ["arrival_id", "value"], "left_semi").isEmpty()
    kept.unpersist()
