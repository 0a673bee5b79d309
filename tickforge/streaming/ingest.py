"""Streaming ingest: raw tick records to typed ticks and quarantined rejects.

Reads a folder of raw tick files as a stream with a declared schema (nothing
is inferred), decodes each micro-batch with the same decoder as the batch
jobs, and commits the batch's ticks and rejects together under its batch ID.
A batch replayed after a restart is skipped, so every record is written
exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.sources.snapshots import read_appended
from tickforge.sources.ticks import ticks_and_rejects
from tickforge.streaming.candles import REJECT_SCHEMA, TICK_SCHEMA
from tickforge.streaming.jobs import TickJob


class TickIngest(TickJob):
    def process(self, raw: DataFrame, batch_id: int) -> None:
        if self.store.is_committed(batch_id):
            return
        parsed, ticks, rejects = ticks_and_rejects(raw)
        tag = F.lit(batch_id).cast("bigint").alias("batch_id")
        self.store.commit(batch_id, {"ticks": ticks.select("*", tag), "rejects": rejects.select("*", tag)})
        parsed.unpersist()

    def ticks(self) -> DataFrame:
        return read_appended(self.store, "ticks", TICK_SCHEMA).drop("batch_id")

    def rejects(self) -> DataFrame:
        return read_appended(self.store, "rejects", REJECT_SCHEMA).drop("batch_id")
