"""Laws the jobs must keep, checked on the tables and on generated input."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickforge.functions.ids import pack_id
from tickforge.operators import candles as C
from tickforge.operators.idgen import decode_ids
from tickforge.operators.merge import replace_merge
from tickforge.plans import market
from tickforge.sources.tables import read_table


def _candle_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_candle_laws_and_counts(spark):
    root = data_dir("sf0.01")
    candles = market.ohlc_minute(spark, root)
    broken = candles.filter(
        (F.col("low") > F.col("open")) | (F.col("low") > F.col("close"))
        | (F.col("high") < F.col("open")) | (F.col("high") < F.col("close"))
    )
    assert broken.count() == 0
    total = candles.agg(F.sum("event_count")).first()[0]
    assert total == market.tick_decode(spark, root).count()


def test_candles_ignore_input_order_and_partitioning(spark):
    root = data_dir("odd")
    ticks = market.tick_decode(spark, root)
    shuffled = ticks.repartition(7, F.rand(seed=5)).orderBy(F.rand(seed=9))
    assert _candle_rows(C.ohlc(ticks)) == _candle_rows(C.ohlc(shuffled))


def test_replace_merge_is_idempotent(spark):
    root = data_dir("sf0.01")
    stored = read_table(spark, root, "ohlc_results")
    firings = read_table(spark, root, "candle_firings")
    order = [F.col("fired_at"), F.col("firing_id")]
    now = F.lit("2030-01-01 00:00:00").cast("timestamp")
    once = replace_merge(stored, firings, order, now)
    twice = replace_merge(once, firings, order, now)
    assert _candle_rows(once) == _candle_rows(twice)


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, (1 << 41) - 1), st.integers(0, 31), st.integers(0, 31), st.integers(0, 4095)
        ),
        min_size=1,
        max_size=20,
    )
)
def test_ids_decode_to_their_parts(spark, parts):
    from tickforge.config import ID_EPOCH_MS

    df = spark.createDataFrame(parts, "t long, dc int, m int, s int")
    ids = df.select(
        "t", "dc", "m", "s",
        pack_id(F.col("t") + F.lit(ID_EPOCH_MS), F.col("dc"), F.col("m"), F.col("s")).alias("snowflake_id"),
    )
    decoded = decode_ids(ids).collect()
    got = sorted((r["timestamp_ms"] - ID_EPOCH_MS, r["datacenter_id"], r["machine_id"], r["sequence"]) for r in decoded)
    assert got == sorted(parts)


def test_random_tick_orders_give_the_same_candles(spark):
    rng = random.Random(11)
    rows = [
        (i, rng.randint(1, 30), rng.choice(["A", "B", "b", "A "]), round(rng.uniform(1, 5), 2), rng.randint(0, 300))
        for i in range(300)
    ]
    schema = "arrival_id long, message_id long, symbol string, price double, sec int"

    def candles(rs):
        df = spark.createDataFrame(rs, schema).withColumn(
            "event_time", F.timestamp_seconds(F.lit(1_778_418_660) + F.col("sec"))
        )
        return _candle_rows(C.ohlc(df))

    shuffled = rows[:]
    rng.shuffle(shuffled)
    assert candles(rows) == candles(shuffled)


def test_decode_and_rejects_partition_the_feed(spark):
    root = data_dir("odd")
    accepted = market.tick_decode(spark, root).select("arrival_id")
    rejected = market.tick_rejects(spark, root).select("arrival_id")
    feed = read_table(spark, root, "tick_feed").select("arrival_id")
    assert accepted.join(rejected, "arrival_id").count() == 0
    both = accepted.unionByName(rejected)
    assert both.count() == feed.count()
    assert both.exceptAll(feed).count() == 0


def test_lateness_summary_adds_up_per_symbol(spark):
    from tickforge.plans import lateness

    root = data_dir("odd")
    summary = lateness.late_tick_summary(spark, root).groupBy("symbol").agg(F.sum("ticks").alias("n"))
    per_symbol = market.tick_decode(spark, root).groupBy("symbol").count()
    joined = summary.join(per_symbol, "symbol", "full_outer")
    assert joined.filter(F.col("n").isNull() | F.col("count").isNull() | (F.col("n") != F.col("count"))).count() == 0
