"""The streaming candle job: ticks in, candles, firings and anomalies out.

``CandleStream`` reads raw tick records as a Structured Streaming file
source with a declared schema and processes each micro-batch in
``foreachBatch``:

1. decode the batch into ticks and quarantined rejects;
2. label every tick ``on_time``, ``late`` or ``dropped`` exactly as a
   per-record bounded out-of-order watermark with allowed lateness would
   (10 s + 10 s by default), seeded with the largest event time of earlier
   batches, so the labels do not depend on how the feed is cut into
   batches (see ``operators.lateness``);
3. fire windows: the first firing when the watermark passes a window's
   end plus the delay, a re-firing per late tick, each the candle of the
   window's kept ticks arrived so far;
4. keep, per open window, only a constant-size partial candle (first and
   last order key with price and ID, high, low, count, firing count) and
   finalise windows the watermark has passed by delay plus lateness;
5. upsert the firings into the stored candle table, of which only the days
   they touch are rewritten;
6. write the batch's ticks, rejects, firings, final candles, new anomalies,
   alert lines, the list of the candle table's files and the new state as one
   atomic commit keyed by the batch ID, so a batch replayed after a restart
   is skipped and readers never see candles without their anomalies;
7. print the alert lines of the log that were not printed yet.

The anomaly table is the base plus every committed anomaly.  ``flush`` ends
the input: windows never fired fire once and every window closes.
"""

from __future__ import annotations

import math
import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickforge.config import (
    ID_SEQUENCE_BITS,
    ALLOWED_LATENESS_SECONDS,
    ANOMALY_DATACENTER,
    ANOMALY_MACHINE,
    WATERMARK_DELAY_SECONDS,
    shared_dir,
)
from tickforge.functions.ids import SEQUENCE_PER_MS, id_datacenter, id_machine, id_sequence, id_timestamp_ms, pack_id
from tickforge.functions.timekeys import micros, window_start_us
from tickforge.operators import candles as C
from tickforge.operators.firings import candle_of, merge_partials, partial_aggregates
from tickforge.operators.lateness import DROPPED, LATE, ON_TIME, arrival_key, first_arrivals, key_ident
from tickforge.operators.merge import anomaly_rows, firing_anomalies, guarded_merge
from tickforge.sources.daily import DAYS_SCHEMA, DailyTable
from tickforge.sources.snapshots import SnapshotStore, read_appended
from tickforge.sources.tables import ANOMALY_TABLE_SCHEMA, CANDLE_TABLE_SCHEMA, RAW_TICK_SCHEMA, read_if_present
from tickforge.sources.ticks import ticks_and_rejects

_US = 1_000_000
KEY = ["symbol", "window_start", "window_end"]
_ORDER_T = "STRUCT<event_time: TIMESTAMP, message_id: BIGINT, arrival_id: BIGINT>"
WINDOW_STATE_SCHEMA = (
    "symbol STRING, window_start TIMESTAMP, window_end TIMESTAMP, _E BIGINT, "
    f"s_kf {_ORDER_T}, s_kl {_ORDER_T}, s_open DOUBLE, s_close DOUBLE, s_high DOUBLE, s_low DOUBLE, "
    "s_n BIGINT, s_fired BOOLEAN, s_nfire INT"
)
# The largest event time is kept as epoch microseconds, which no time zone touches.
PROGRESS_SCHEMA = "max_event BIGINT, last_slot BIGINT"
TICK_SCHEMA = (
    "arrival_id BIGINT, message_id BIGINT, symbol STRING, price DOUBLE, event_time TIMESTAMP, "
    "volume INT, record_ts TIMESTAMP, batch_id BIGINT"
)
REJECT_SCHEMA = "arrival_id BIGINT, reason STRING, value STRING, record_ts TIMESTAMP, batch_id BIGINT"
FIRING_SCHEMA = (
    "symbol STRING, window_start TIMESTAMP, window_end TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE, "
    "close DOUBLE, event_count BIGINT, first_message_id BIGINT, last_message_id BIGINT, firing_no INT, "
    "trigger_arrival_id BIGINT, batch_id BIGINT"
)
FINAL_SCHEMA = (
    "symbol STRING, window_start TIMESTAMP, window_end TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE, "
    "close DOUBLE, event_count BIGINT, first_message_id BIGINT, last_message_id BIGINT, batch_id BIGINT"
)
ALERT_SCHEMA = "line_no BIGINT, symbol STRING, window_start TIMESTAMP, firing_no INT, alert STRING, batch_id BIGINT"
NEW_ANOMALY_SCHEMA = ANOMALY_TABLE_SCHEMA + ", firing_no INT, batch_id BIGINT"


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


class CandleStream:
    """One streaming candle job and its tables under ``job_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        base_candles: DataFrame | None = None,
        base_anomalies: DataFrame | None = None,
        window_seconds: int = 60,
        delay_seconds: int = WATERMARK_DELAY_SECONDS,
        lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
        print_alerts: bool = True,
    ):
        self.spark = spark
        self.job_dir = job_dir
        self.store = SnapshotStore(spark, posixpath.join(job_dir, "tables"))
        self.checkpoint = posixpath.join(job_dir, "checkpoint")
        self.candles = DailyTable(spark, posixpath.join(job_dir, "candles"), CANDLE_TABLE_SCHEMA)
        self.printed = posixpath.join(job_dir, "printed")
        self.base_candles = base_candles if base_candles is not None else _empty(spark, CANDLE_TABLE_SCHEMA)
        self.base_anomalies = base_anomalies if base_anomalies is not None else _empty(spark, ANOMALY_TABLE_SCHEMA)
        self.w_us = window_seconds * _US
        self.fire_us = delay_seconds * _US
        self.close_us = (delay_seconds + lateness_seconds) * _US
        self.grid = math.gcd(self.w_us, math.gcd(self.fire_us, self.close_us))
        self.print_alerts = print_alerts

    # ---------------------------------------------------------------- running

    def start(self, source: str | DataFrame, files_per_batch: int | None = 1, every: str | None = "60 seconds") -> StreamingQuery:
        """Start processing ``source`` in the background.

        ``source`` is a folder of raw tick files, read from its earliest, or
        a stream with the same columns, such as ``read_tick_topic``.  The job
        takes new input and writes a checkpoint every so often until it is
        stopped, also while nothing arrives; with ``every`` None it ends when
        all input is processed.  Starting again on the same job resumes.
        """
        if isinstance(source, str):
            reader = self.spark.readStream.schema(RAW_TICK_SCHEMA)
            if files_per_batch:
                reader = reader.option("maxFilesPerTrigger", files_per_batch)
            source = reader.parquet(source)
        self._print_pending()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            source.writeStream.foreachBatch(lambda df, batch_id: self.process(df, 2 * batch_id))
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def run(self, source: str | DataFrame, files_per_batch: int | None = 1) -> None:
        """Process all input now in ``source`` and stop.

        Progress is checkpointed; a later ``run`` on the same job resumes
        with input added since.
        """
        query = self.start(source, files_per_batch, every=None)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    def flush(self) -> None:
        """End of input: fire windows never fired and close every window.

        Stream batches are stored under even numbers and a flush under the
        odd one after the last of them, so batches that a later ``run`` adds
        keep their own.  Ticks for windows closed here count as dropped.
        """
        last = self.store.last_batch()
        if last is not None and last % 2:
            return  # nothing came in since the last flush
        batch_id = (last + 1) if last is not None else -1
        self.process(_empty(self.spark, RAW_TICK_SCHEMA), batch_id, end_of_input=True)

    # ------------------------------------------------------------- one batch

    def _state(self) -> tuple[DataFrame, object, object]:
        windows = self.store.read("windows", WINDOW_STATE_SCHEMA)
        if windows is None:
            return _empty(self.spark, WINDOW_STATE_SCHEMA), None, None
        row = self.store.read("progress", PROGRESS_SCHEMA).first()
        return windows, row["max_event"], row["last_slot"]

    def _base_slot(self):
        """Largest slot (millisecond * 4096 + sequence) among stored IDs of
        this generator, so new IDs never repeat a stored one."""
        mine = self.base_anomalies.filter(
            (id_datacenter(F.col("id")) == ANOMALY_DATACENTER) & (id_machine(F.col("id")) == ANOMALY_MACHINE)
        )
        slot = id_timestamp_ms(F.col("id")) * F.lit(SEQUENCE_PER_MS) + id_sequence(F.col("id"))
        return mine.agg(F.max(slot).alias("s")).first()["s"]

    def _anomalies(self, batch_firings: DataFrame, last_slot) -> tuple[DataFrame, DataFrame, int | None]:
        """Anomaly rows with IDs, alert lines and the last ID slot used, for a batch's qualifying firings.

        Both are numbered in the order raised: by the arrival ``_at`` that
        caused a firing, the end of input last.
        """
        printed = read_appended(self.store, "alerts", ALERT_SCHEMA).agg(F.max("line_no")).first()[0] or 0
        # The numbering window covers one micro-batch's anomalies only.
        raised = Window.orderBy(F.col("_at").asc_nulls_last(), "window_start", "symbol", "firing_no")
        numbered = firing_anomalies(batch_firings).select(
            "*", F.row_number().over(raised).alias("_line"), F.current_timestamp().alias("detected_at")
        )
        # Every anomaly of a batch shares the batch's detection millisecond,
        # so slots are consecutive from max(ms * 4096, last slot + 1).
        ms = F.floor(micros(F.col("detected_at")) / F.lit(1000)).cast("bigint")
        first_slot = ms * F.lit(SEQUENCE_PER_MS)
        if last_slot is not None:
            first_slot = F.greatest(first_slot, F.lit(last_slot + 1).cast("bigint"))
        numbered = self._settled(numbered.withColumn("_slot", first_slot + F.col("_line") - 1))
        id_ms = F.shiftright("_slot", ID_SEQUENCE_BITS)
        sequence = F.pmod(F.col("_slot"), F.lit(SEQUENCE_PER_MS))
        with_ids = numbered.withColumn(
            "id", pack_id(id_ms, F.lit(ANOMALY_DATACENTER), F.lit(ANOMALY_MACHINE), sequence)
        ).withColumn("detected_at", F.timestamp_millis(id_ms))
        lines = numbered.select(
            (F.col("_line") + F.lit(printed)).cast("bigint").alias("line_no"),
            "symbol",
            "window_start",
            "firing_no",
            C.alert_text(F.col("symbol"), F.col("_pct")).alias("alert"),
        )
        slot_now = numbered.agg(F.max("_slot").alias("s")).first()["s"]
        slot_new = max([x for x in (last_slot, slot_now) if x is not None], default=None)
        return anomaly_rows(with_ids, "firing_no"), lines, slot_new

    def _settled(self, df: DataFrame) -> DataFrame:
        """``df`` computed now; what follows starts from a short plan."""
        shared_dir(self.spark)
        return df.checkpoint()

    def _upserted(self, batch_id: int, firings: DataFrame) -> DataFrame:
        """The candle table's files after the guarded upsert of a batch's firings."""
        days = self.candles.days(self.store.read("ohlc_days", DAYS_SCHEMA))
        if not days:
            days = self.candles.merge({}, "first", self.base_candles, lambda _, stored: stored)

        def upsert(stored: DataFrame, new: DataFrame) -> DataFrame:
            return guarded_merge(stored, new, [F.col("firing_no")], few=True)

        return self.candles.listed(self.candles.merge(days, f"b{batch_id}", firings, upsert))

    def _print_pending(self) -> None:
        """Print the log's lines that no earlier call has printed, in their order.

        The log is exact.  If the job stops between printing and noting it,
        the lines of that one batch are printed again; none is left out.
        """
        if not self.print_alerts:
            return
        done = read_if_present(self.spark, self.printed, "line_no BIGINT").agg(F.max("line_no")).first()[0] or 0
        pending = read_appended(self.store, "alerts", ALERT_SCHEMA).where(F.col("line_no") > done).orderBy("line_no")
        last = done
        for row in pending.select("line_no", "alert").toLocalIterator():
            print(row["alert"])
            last = row["line_no"]
        if last > done:
            self.spark.createDataFrame([(last,)], "line_no BIGINT").coalesce(1).write.mode("append").parquet(self.printed)

    def _flush(self, batch_id: int, windows: DataFrame, m_prev, last_slot) -> None:
        """End of input: windows never fired fire once; every window closes."""
        spark = self.spark
        never = windows.filter(~F.col("s_fired") & (F.col("s_n") > 0))
        batch_firings = self._settled(never.select(
            *KEY,
            *candle_of("s"),
            F.lit(None).cast("bigint").alias("trigger_arrival_id"),
            (F.col("s_nfire") + F.lit(1)).cast("int").alias("firing_no"),
            F.lit(None).cast("decimal(38,0)").alias("_at"),
        ))
        finals = windows.filter(F.col("s_n") > 0).select(*KEY, *candle_of("s"))
        new_anomalies, alerts, slot_new = self._anomalies(batch_firings, last_slot)
        end = windows.agg(F.max("_E").alias("e")).first()["e"]
        reached = max([x for x in (m_prev, end + self.close_us if end is not None else None) if x is not None], default=None)
        tag = F.lit(batch_id).cast("bigint").alias("batch_id")
        self.store.commit(
            batch_id,
            {
                "ticks": _empty(spark, TICK_SCHEMA),
                "rejects": _empty(spark, REJECT_SCHEMA),
                "firings": batch_firings.drop("_at").select("*", tag),
                "alerts": alerts.select("*", tag),
                "ohlc_days": self._upserted(batch_id, batch_firings),
                "final": finals.select("*", tag),
                "anomalies": new_anomalies.select("*", tag),
                "windows": _empty(spark, WINDOW_STATE_SCHEMA),
                "progress": spark.createDataFrame([(reached, slot_new)], PROGRESS_SCHEMA),
            },
            checked=True,
        )
        self._print_pending()

    def process(self, raw: DataFrame, batch_id: int, end_of_input: bool = False) -> None:
        if self.store.is_committed(batch_id):
            return
        spark = self.spark
        windows, m_prev, last_slot = self._state()
        if last_slot is None:
            last_slot = self._base_slot()
        if end_of_input:
            self._flush(batch_id, windows, m_prev, last_slot)
            return
        parsed, ticks, rejects = ticks_and_rejects(raw)
        # Decode once: this first action fills the cache every later step reads.
        m_batch = ticks.agg(F.max(micros(F.col("event_time"))).alias("m")).first()["m"]

        w, fire_us, close_us = F.lit(self.w_us), F.lit(self.fire_us), F.lit(self.close_us)
        t = (
            ticks.withColumn("_a", arrival_key(F.col("record_ts"), F.col("arrival_id")))
            .withColumn("_ev", micros(F.col("event_time")))
            .withColumn("_E", window_start_us(F.col("_ev"), self.w_us) + w)
            .withColumn("window_start", F.timestamp_micros(F.col("_E") - w))
            .withColumn("window_end", F.timestamp_micros(F.col("_E")))
        )
        ends = t.select("_E").unionByName(windows.select("_E")).distinct()
        thresholds = ends.select((F.col("_E") + fire_us).alias("_t")).unionByName(
            ends.select((F.col("_E") + close_us).alias("_t"))
        )
        reach = self._settled(first_arrivals(t.select("_ev", "_a"), thresholds, self.grid))
        fire = reach.select((F.col("_t") - fire_us).alias("_E"), F.col("_first").alias("_fire_first"))
        close = reach.select((F.col("_t") - close_us).alias("_E"), F.col("_first").alias("_close_first"))

        seed_us = F.lit(m_prev).cast("bigint")
        was_fired = F.coalesce(seed_us >= F.col("_E") + fire_us, F.lit(False))
        was_closed = F.coalesce(seed_us >= F.col("_E") + close_us, F.lit(False))
        labelled = t.join(fire, "_E", "left").join(close, "_E", "left")
        dropped = was_closed | F.coalesce(F.col("_close_first") < F.col("_a"), F.lit(False))
        late = was_fired | F.coalesce(F.col("_fire_first") < F.col("_a"), F.lit(False))
        labelled = labelled.withColumn(
            "label", F.when(dropped, DROPPED).when(late, LATE).otherwise(ON_TIME)
        ).persist()
        kept = labelled.filter(F.col("label") != DROPPED)

        on = kept.filter(F.col("label") == ON_TIME).groupBy(*KEY, "_E").agg(*partial_aggregates("b"))
        every = kept.groupBy(*KEY, "_E").agg(*partial_aggregates("k"))
        wins = (
            windows.join(on, [*KEY, "_E"], "full_outer")
            .join(every, [*KEY, "_E"], "full_outer")
            .join(fire, "_E", "left")
            .withColumn("s_fired", F.coalesce(F.col("s_fired"), F.lit(False)))
            .withColumn("s_nfire", F.coalesce(F.col("s_nfire"), F.lit(0)))
        )
        wins = self._settled(wins.select("*", *merge_partials("s", "b", "sb")))

        # First firings: the watermark passes E + delay during this batch.
        first_now = (
            ~F.col("s_fired")
            & ~F.coalesce(seed_us >= F.col("_E") + fire_us, F.lit(False))
            & F.col("_fire_first").isNotNull()
            & (F.col("sb_n") > 0)
        )
        firsts = wins.filter(first_now).select(
            *KEY, *candle_of("sb"), key_ident(F.col("_fire_first")).alias("trigger_arrival_id"),
            F.col("_fire_first").alias("_at"), "s_nfire",
        )
        # Re-firings: one per late tick, over everything kept so far.
        running = Window.partitionBy(*KEY).orderBy("_a").rowsBetween(Window.unboundedPreceding, 0)
        lates = kept.filter(F.col("label") == LATE).select(
            *KEY, "_E", "arrival_id", "_a", *partial_aggregates("q", running)
        )
        state_cols = [f"sb_{f}" for f in ("kf", "kl", "open", "close", "high", "low", "n")]
        lates = lates.join(wins.select(*KEY, "_E", "s_nfire", *state_cols), [*KEY, "_E"], "left")
        lates = lates.select("*", *merge_partials("sb", "q", "f")).select(
            *KEY, *candle_of("f"), F.col("arrival_id").alias("trigger_arrival_id"), F.col("_a").alias("_at"), "s_nfire"
        )
        batch_firings = firsts.unionByName(lates)
        # Numbering spans one micro-batch's firings of a window only.
        order = Window.partitionBy(*KEY).orderBy(F.col("_at").asc_nulls_last())
        numbered = (F.col("s_nfire") + F.row_number().over(order)).cast("int").alias("firing_no")
        batch_firings = self._settled(batch_firings.select("*", numbered).drop("s_nfire"))

        # New state: merge everything kept; close windows past delay + lateness.
        m_new = max([x for x in (m_prev, m_batch) if x is not None], default=None)
        counts = batch_firings.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_nf"))
        merged = (
            wins.select(*KEY, "_E", "s_fired", "s_nfire", *merge_partials("s", "k", "n"))
            .join(counts, KEY, "left")
            .withColumn("s_fired", F.col("s_fired") | F.col("_nf").isNotNull())
            .withColumn("s_nfire", (F.col("s_nfire") + F.coalesce(F.col("_nf"), F.lit(0))).cast("int"))
            .filter(F.col("n_n") > 0)
            .persist()
        )
        if m_new is None:
            closes = F.lit(False)
        else:
            closes = F.lit(m_new) >= F.col("_E") + close_us
        finals = merged.filter(closes).select(*KEY, *candle_of("n"))
        still_open = merged.filter(~closes).select(
            *KEY, "_E", *[F.col(f"n_{f}").alias(f"s_{f}") for f in ("kf", "kl", "open", "close", "high", "low", "n")],
            "s_fired", "s_nfire",
        )

        new_anomalies, alerts, slot_new = self._anomalies(batch_firings, last_slot)
        progress = spark.createDataFrame([(m_new, slot_new)], PROGRESS_SCHEMA)

        tag = F.lit(batch_id).cast("bigint").alias("batch_id")
        self.store.commit(
            batch_id,
            {
                "ticks": ticks.select("*", tag),
                "rejects": rejects.select("*", tag),
                "firings": batch_firings.drop("_at").select("*", tag),
                "alerts": alerts.select("*", tag),
                "ohlc_days": self._upserted(batch_id, batch_firings),
                "final": finals.select("*", tag),
                "anomalies": new_anomalies.select("*", tag),
                "windows": still_open,
                "progress": progress,
            },
            checked=True,
        )
        self._print_pending()
        for df in (parsed, labelled, merged):
            df.unpersist()

    # --------------------------------------------------------------- results

    def ticks(self) -> DataFrame:
        return read_appended(self.store, "ticks", TICK_SCHEMA).drop("batch_id")

    def rejects(self) -> DataFrame:
        return read_appended(self.store, "rejects", REJECT_SCHEMA).drop("batch_id")

    def firings(self) -> DataFrame:
        return read_appended(self.store, "firings", FIRING_SCHEMA).drop("batch_id")

    def final_candles(self) -> DataFrame:
        return read_appended(self.store, "final", FINAL_SCHEMA).drop("batch_id")

    def new_anomalies(self) -> DataFrame:
        return read_appended(self.store, "anomalies", NEW_ANOMALY_SCHEMA)

    def alert_log(self) -> DataFrame:
        """Every alert line in the order raised, with the batch that raised it."""
        log = read_appended(self.store, "alerts", ALERT_SCHEMA)
        return log.select("line_no", "batch_id", "symbol", "window_start", "firing_no", "alert")

    def candle_table(self) -> DataFrame:
        """The stored candles as of the last committed batch."""
        days = self.candles.days(self.store.read("ohlc_days", DAYS_SCHEMA))
        return self.candles.read(days) if days else self.base_candles

    def anomaly_table(self) -> DataFrame:
        """Base anomalies plus every committed new anomaly."""
        new = self.new_anomalies().select(*self.base_anomalies.columns)
        return self.base_anomalies.unionByName(new)


def alert_rows(firings: DataFrame, *kept: str) -> DataFrame:
    """One alert per firing that moved 2% or more, with the columns ``kept``."""
    pct = C.change_pct(F.col("open"), F.col("close"))
    return (
        firings.withColumn("price_change_pct", pct)
        .filter(C.is_anomaly(F.col("price_change_pct")) & (F.col("open") != 0))
        .select(
            "symbol",
            "window_start",
            "firing_no",
            "price_change_pct",
            "open",
            "close",
            C.alert_text(F.col("symbol"), F.col("price_change_pct")).alias("alert"),
            *kept,
        )
    )
