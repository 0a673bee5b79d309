"""A tick table that takes in every message once, however often it is delivered.

The first tick with a message ID stays as it is.  Later ones with the same
text are counted as repeats; those with another text reuse the ID and go to
a quarantine table.

IDs are time-ordered, so the table is laid out by the day in them and a batch
looks up its IDs only in the days they name.  The days share a fixed number
of folders: IDs without sense cannot make more of them.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.functions.ids import id_timestamp_ms
from tickforge.operators.lateness import arrival_key
from tickforge.sources.snapshots import read_appended
from tickforge.sources.tables import read_if_present
from tickforge.sources.ticks import TICK_COLUMNS, parse_tick_records
from tickforge.streaming.candles import TICK_SCHEMA
from tickforge.streaming.jobs import TickJob

DAY_FOLDERS = 1024
_DAY_MS = 86_400_000
_STORED = TICK_SCHEMA.replace("batch_id BIGINT", "value STRING, batch_id BIGINT, id_day INT")
_REPEATS = "message_id BIGINT, repeats BIGINT, batch_id BIGINT"
_CONFLICTS = TICK_SCHEMA.replace("batch_id BIGINT", "value STRING, batch_id BIGINT")


def id_day(message_id: Column) -> Column:
    """Folder of the day in which an ID was made."""
    return F.pmod(F.floor(id_timestamp_ms(message_id) / F.lit(_DAY_MS)), F.lit(DAY_FOLDERS)).cast("int")


class UniqueTicks(TickJob):
    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.path = posixpath.join(job_dir, "ticks")

    def _stored(self) -> DataFrame:
        """The tick table as of the last committed batch."""
        last = self.store.last_batch()
        stored = read_if_present(self.spark, self.path, _STORED)
        return stored.where(F.col("batch_id") <= F.lit(-1 if last is None else last))

    def process(self, raw: DataFrame, batch_id: int) -> None:
        if self.store.is_committed(batch_id):
            return
        columns = [*TICK_COLUMNS, "value"]
        ticks = (
            parse_tick_records(raw)
            .where("reason IS NULL")
            .select(*columns, id_day(F.col("message_id")).alias("id_day"))
            .persist()
        )
        days = [r[0] for r in ticks.select("id_day").distinct().collect()]  # at most DAY_FOLDERS
        known = self._stored().where(F.col("id_day").isin(days)).select("message_id", F.col("value").alias("first_value"))
        arrived = arrival_key(F.col("record_ts"), F.col("arrival_id"))
        firsts = ticks.groupBy("message_id").agg(F.min_by(F.struct(*columns[:1], *columns[2:], "id_day"), arrived).alias("t"))
        # One row for each ID of the batch: its first text, and its first arrival if that is new.
        firsts = firsts.join(known, "message_id", "left").persist()
        new = firsts.where("first_value IS NULL").select("message_id", "t.*", F.lit(batch_id).cast("bigint").alias("batch_id"))
        # A replayed batch writes the same folders again.
        (
            new.hint("rebalance", "id_day")
            .write.partitionBy("batch_id", "id_day")
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.path)
        )
        texts = firsts.select(
            "message_id",
            F.coalesce("first_value", "t.value").alias("first_value"),
            F.when(F.col("first_value").isNull(), F.col("t.arrival_id")).alias("first_arrival"),
        )
        later = ticks.join(texts, "message_id").where("NOT arrival_id <=> first_arrival")
        tag = F.lit(batch_id).cast("bigint").alias("batch_id")
        self.store.commit(
            batch_id,
            {
                "repeats": later.where("value = first_value").groupBy("message_id").agg(F.count("*").alias("repeats")).select("*", tag),
                "conflicts": later.where("value <> first_value").select(*columns, tag),
            },
            checked=True,
        )
        ticks.unpersist()
        firsts.unpersist()

    def conflicts(self) -> DataFrame:
        """The quarantine table: ticks whose ID belongs to another message."""
        return read_appended(self.store, "conflicts", _CONFLICTS).drop("batch_id")

    def ticks(self) -> DataFrame:
        """Each message's first tick, with its numbers of repeats and conflicts."""
        repeats = read_appended(self.store, "repeats", _REPEATS).groupBy("message_id").agg(F.sum("repeats").alias("repeats"))
        conflicts = self.conflicts().groupBy("message_id").agg(F.count("*").alias("conflicts"))
        return (
            self._stored()
            .select("message_id", "arrival_id", "symbol", "price", "event_time", "volume", "record_ts")
            .join(repeats, "message_id", "left")
            .join(conflicts, "message_id", "left")
            .na.fill(0, ["repeats", "conflicts"])
        )
