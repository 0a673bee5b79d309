"""Published tick envelopes decode back to the same ticks, numbered per key."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickforge.plans import market
from tickforge.sources.ticks import decoded_ticks


def test_envelopes_round_trip_and_sequence(spark):
    root = data_dir("odd")
    ticks = market.ticks(spark, root)
    env = market.tick_envelopes(ticks)
    raw = env.select(
        "arrival_id", F.lit(0).alias("src_partition"), F.lit(0).cast("bigint").alias("src_offset"),
        "key", "value", F.lit(None).cast("timestamp").alias("record_ts"),
    )
    back = decoded_ticks(raw).drop("record_ts")
    cols = ["arrival_id", "message_id", "symbol", "price", "event_time", "volume"]
    assert back.count() == ticks.count()
    assert back.select(*cols).exceptAll(ticks.select(*cols)).count() == 0
    w = Window.partitionBy("symbol").orderBy("event_time", "message_id", "arrival_id")
    expected = ticks.select("arrival_id", F.row_number().over(w).cast("bigint").alias("seq"))
    assert env.select("arrival_id", "seq").exceptAll(expected).count() == 0


def test_published_folder_reads_back(spark):
    out = market.tick_publish(spark, data_dir("sf0.001"))
    assert out.count() == market.ticks(spark, data_dir("sf0.001")).count()
