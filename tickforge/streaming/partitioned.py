"""Streaming candles whose watermark waits for the slowest source partition.

With one watermark for all input, a partition that trails the others loses
its ticks: the fast ones have closed their windows.  Here each partition's
progress is kept, and a window closes only when every partition is past its
end plus delay and lateness.  A silent partition holds all windows open; an
open window is one row of state, however many ticks it has.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.config import ALLOWED_LATENESS_SECONDS, WATERMARK_DELAY_SECONDS
from tickforge.functions.timekeys import micros, packed_key, window_start_us
from tickforge.operators.firings import PARTIAL_FIELDS, candle_of, merge_partials, partial_aggregates
from tickforge.operators.lateness import arrival_key
from tickforge.operators.partitions import partition_arrivals
from tickforge.sources.snapshots import read_appended
from tickforge.sources.ticks import parse_tick_records
from tickforge.streaming.candles import FINAL_SCHEMA, KEY, WINDOW_STATE_SCHEMA
from tickforge.streaming.jobs import TickJob

_US = 1_000_000
_STATE = WINDOW_STATE_SCHEMA.replace("s_fired BOOLEAN, s_nfire INT", "s_rescued BIGINT")
_CLOSED = FINAL_SCHEMA.replace("batch_id BIGINT", "rescued_ticks BIGINT, batch_id BIGINT")
_PROGRESS = "src_partition INT, progress BIGINT"


class PartitionedCandles(TickJob):
    """One candle per symbol and window over the ticks that the slowest partition lets in.

    ``partitions`` are all partitions of the source.  Until each of them has
    sent a tick, nothing is dropped.  ``rescued_ticks`` counts a candle's
    ticks that a single watermark over all input would have dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        partitions: Sequence[int],
        window_seconds: int = 60,
        delay_seconds: int = WATERMARK_DELAY_SECONDS,
        lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
    ):
        super().__init__(spark, job_dir)
        self.partitions = list(partitions)
        self.w_us = window_seconds * _US
        self.close_us = (delay_seconds + lateness_seconds) * _US

    def _stored(self, name: str, schema: str) -> DataFrame:
        stored = self.store.read(name, schema)
        return self.spark.createDataFrame([], schema) if stored is None else stored

    def process(self, raw: DataFrame, batch_id: int) -> None:
        if self.store.is_committed(batch_id):
            return
        before = self._stored("progress", _PROGRESS)
        event = micros(F.col("event_time"))
        ticks = (
            parse_tick_records(raw)
            .where("reason IS NULL")
            .select(
                "src_partition", "symbol", "price", "event_time", "message_id", "arrival_id",
                event.alias("_ev"),
                arrival_key(F.col("record_ts"), F.col("arrival_id")).alias("_a"),
                (window_start_us(event, self.w_us) + F.lit(self.w_us)).alias("_E"),
            )
            .persist()
        )
        # What earlier batches reached was reached before any arrival of this one.
        earlier = before.where("progress IS NOT NULL").select(
            "src_partition", F.col("progress").alias("_ev"),
            packed_key(F.lit(-(1 << 60)), F.lit(0).cast("bigint")).alias("_a"),
        )
        thresholds = ticks.select((F.col("_E") + F.lit(self.close_us)).alias("_t")).distinct()
        reach = partition_arrivals(
            ticks.select("src_partition", "_ev", "_a").unionByName(earlier),
            thresholds,
            self.partitions,
            math.gcd(self.w_us, self.close_us),
        ).withColumn("_E", F.col("_t") - F.lit(self.close_us))
        lost = F.coalesce(F.col("_any") < F.col("_a"), F.lit(False))
        kept = ticks.join(reach, "_E").where(~F.coalesce(F.col("_all") < F.col("_a"), F.lit(False)))
        new = kept.groupBy("symbol", "_E").agg(*partial_aggregates("b"), F.count_if(lost).alias("b_rescued"))
        windows = (
            self._stored("windows", _STATE)
            .drop("window_start", "window_end")
            .join(new, ["symbol", "_E"], "full_outer")
            .select(
                "symbol",
                F.timestamp_micros(F.col("_E") - F.lit(self.w_us)).alias("window_start"),
                F.timestamp_micros("_E").alias("window_end"),
                "_E",
                *merge_partials("s", "b", "n"),
                (F.coalesce("s_rescued", F.lit(0)) + F.coalesce("b_rescued", F.lit(0))).alias("s_rescued"),
            )
            .persist()
        )
        reached = {r["src_partition"]: r["progress"] for r in before.collect()}  # one row for each partition
        for r in ticks.groupBy("src_partition").agg(F.max("_ev").alias("progress")).collect():
            reached[r["src_partition"]] = max(r["progress"], reached.get(r["src_partition"]) or r["progress"])
        progress = [(p, reached.get(p)) for p in self.partitions]
        passed = [at for _, at in progress]
        closed = F.lit(False) if None in passed else F.col("_E") + F.lit(self.close_us) <= F.lit(min(passed))
        tag = F.lit(batch_id).cast("bigint").alias("batch_id")
        self.store.commit(
            batch_id,
            {
                "closed": windows.where(closed).select(*KEY, *candle_of("n"), F.col("s_rescued").alias("rescued_ticks"), tag),
                "windows": windows.where(~closed).select(
                    *KEY, "_E", *[F.col(f"n_{f}").alias(f"s_{f}") for f in PARTIAL_FIELDS], "s_rescued"
                ),
                "progress": self.spark.createDataFrame(progress, _PROGRESS),
            },
            checked=True,
        )
        ticks.unpersist()
        windows.unpersist()

    def closed_candles(self) -> DataFrame:
        """Candles that no later tick can change."""
        return read_appended(self.store, "closed", _CLOSED).drop("batch_id")

    def candles(self) -> DataFrame:
        """All candles; those of windows still open are as of the last batch."""
        still_open = self._stored("windows", _STATE).select(*KEY, *candle_of("s"), F.col("s_rescued").alias("rescued_ticks"))
        return self.closed_candles().unionByName(still_open)

    def progress(self) -> DataFrame:
        """The largest event time of each partition's ticks so far."""
        return self._stored("progress", _PROGRESS).withColumn("progress", F.timestamp_micros("progress"))
