"""Keyed merges of candle firings into the stored candle table.

Stored tables are Parquet folders, which have no keys or ``MERGE``; these
operators compute the merged table as a DataFrame, and the jobs write it to
a new folder.  Neither policy gathers a whole key in one task: the
guarded rule runs a segmented scan (a hot key is split over several
blocks) and then aggregates per key with map-side partial aggregation;
the replace rule is a single aggregation.

``guarded`` applies each firing in order with the upsert rule: a new key
inserts the firing; an existing row is updated only when both last message
IDs are non-NULL and differ, and then high and low widen and close, count
and last ID are replaced while open, first ID, window end and creation time
stay.  Because a skipped firing leaves the row's last ID unchanged (or equal
to its own), the row's last ID before firing ``i`` is the last non-NULL last
ID among the initial row and firings before ``i``, which a running
``last(..., ignorenulls)`` gives without a sequential loop.

``replace`` keeps, per key, the candidate that saw the most ticks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.config import ANOMALY_DATACENTER, ANOMALY_MACHINE, ID_SEQUENCE_BITS
from tickforge.functions.formatting import storage_pct, storage_price
from tickforge.functions.ids import SEQUENCE_PER_MS, pack_id
from tickforge.operators.candles import change_pct, is_anomaly
from tickforge.operators.sequencing import segmented_scan

KEY = ["symbol", "window_start"]
STORED = [
    "symbol",
    "window_start",
    "window_end",
    "open",
    "high",
    "low",
    "close",
    "event_count",
    "first_message_id",
    "last_message_id",
    "created_at",
]


def _typed_firings(firings: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Firings in stored types, with their order as ``_o1``, ``_o2``..."""
    return firings.select(
        "symbol",
        "window_start",
        "window_end",
        *[storage_price(F.col(c)).alias(c) for c in ("open", "high", "low", "close")],
        F.col("event_count").cast("int").alias("event_count"),
        "first_message_id",
        "last_message_id",
        F.lit(None).cast("timestamp").alias("created_at"),
        F.lit(1).alias("_src"),
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
    )


def _candidates(stored: DataFrame, firings: DataFrame, order: Sequence[Column]) -> DataFrame:
    typed = _typed_firings(firings, order)
    base = stored.select(
        *STORED,
        F.lit(0).alias("_src"),
        *[F.lit(None).cast(typed.schema[f"_o{i}"].dataType).alias(f"_o{i}") for i in range(len(order))],
    )
    return base.unionByName(typed)


def _sequence(order_len: int) -> list[Column]:
    return [F.col("_src")] + [F.col(f"_o{i}") for i in range(order_len)]


def guarded_merge(
    stored: DataFrame,
    firings: DataFrame,
    order: Sequence[Column],
    created_at: Column | None = None,
    few: bool = False,
) -> DataFrame:
    """Stored candles after applying ``firings`` in ``order`` per key.

    Per candidate (the stored row first, then the firings in order), a
    segmented scan gives its position, the key's initial last ID and the
    last non-NULL last ID before it; the result is then one aggregation per
    key with map-side partial aggregation.  No step holds a whole key in
    one task.  ``few`` says that the firings of a key are few, as those of one
    micro-batch are, and a window over each key will do.
    """
    now = created_at if created_at is not None else F.current_timestamp()
    cand = _candidates(stored, firings, order)
    if few:
        so_far = Window.partitionBy(*KEY).orderBy(*_sequence(len(order)))
        scanned = cand.select(
            "*",
            F.row_number().over(so_far).alias("_rn"),
            F.first("last_message_id").over(so_far).alias("_init_last"),
            F.last("last_message_id", ignorenulls=True)
            .over(so_far.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_prev_last"),
        )
    else:
        scanned = segmented_scan(
            cand,
            KEY,
            _sequence(len(order)),
            {
                "_rn": ("count", None, True),
                "_init_last": ("first", "last_message_id", True),
                "_prev_last": ("last", "last_message_id", False),
            },
        )
    kept = (
        (F.col("_rn") > 1)
        & F.col("_init_last").isNotNull()
        & F.col("last_message_id").isNotNull()
        & (F.col("last_message_id") != F.col("_prev_last"))
    )
    cand = scanned.withColumn("_kept", kept).withColumn("_krn", F.when(F.col("_kept"), F.col("_rn")))

    def init(c: str) -> Column:
        return F.min_by(c, "_rn")

    def newest_kept(c: str) -> Column:
        return F.max_by(c, "_krn")

    merged = cand.groupBy(*KEY).agg(
        init("window_end").alias("window_end"),
        init("open").alias("open"),
        init("high").alias("_ih"),
        init("low").alias("_il"),
        F.max(F.when(F.col("_kept"), F.col("high"))).alias("_kh"),
        F.min(F.when(F.col("_kept"), F.col("low"))).alias("_kl"),
        init("close").alias("_ic"),
        init("event_count").alias("_ie"),
        init("last_message_id").alias("_ila"),
        newest_kept("close").alias("_kc"),
        newest_kept("event_count").alias("_ke"),
        newest_kept("last_message_id").alias("_kla"),
        F.max("_krn").alias("_last_kept"),
        init("first_message_id").alias("first_message_id"),
        init("created_at").alias("_icr"),
        init("_src").alias("_isrc"),
    )
    any_kept = F.col("_last_kept").isNotNull()
    return merged.select(
        "symbol",
        "window_start",
        "window_end",
        "open",
        F.greatest("_ih", "_kh").alias("high"),
        F.least("_il", "_kl").alias("low"),
        F.when(any_kept, F.col("_kc")).otherwise(F.col("_ic")).alias("close"),
        F.when(any_kept, F.col("_ke")).otherwise(F.col("_ie")).alias("event_count"),
        "first_message_id",
        F.when(any_kept, F.col("_kla")).otherwise(F.col("_ila")).alias("last_message_id"),
        F.when(F.col("_isrc") == 0, F.col("_icr")).otherwise(now).alias("created_at"),
    )


def _negated(c: Column, dtype) -> Column:
    """An order column turned around so that larger means earlier."""
    from pyspark.sql.types import TimestampType

    return -F.unix_micros(c) if isinstance(dtype, TimestampType) else -c


def replace_merge(
    stored: DataFrame,
    firings: DataFrame,
    order: Sequence[Column],
    created_at: Column | None = None,
) -> DataFrame:
    """Per key, the candidate with the largest count; ties keep the earliest.

    A NULL count loses to any number.  ``created_at`` is the stored row's
    when one exists.  One aggregation per key: the winner is the ``max_by``
    of a rank that puts a larger count first and, among equal counts, the
    earlier candidate (stored row, then firings in order); Spark combines
    partial winners on the map side.
    """
    now = created_at if created_at is not None else F.current_timestamp()
    cand = _candidates(stored, firings, order)
    rank = F.struct(
        F.col("event_count").isNotNull().alias("has_count"),
        F.coalesce(F.col("event_count"), F.lit(0)).alias("count"),
        (-F.col("_src")).alias("src"),
        *[_negated(F.col(f"_o{i}"), cand.schema[f"_o{i}"].dataType).alias(f"o{i}") for i in range(len(order))],
    )
    values = [c for c in STORED[:-1] if c not in KEY]
    chosen = cand.groupBy(*KEY).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), rank).alias("_w"),
        F.max(F.when(F.col("_src") == 0, F.col("created_at"))).alias("_stored_created"),
        F.max(F.when(F.col("_src") == 0, F.lit(1))).alias("_has_stored"),
    )
    return chosen.select(
        *KEY,
        *[F.col(f"_w.{c}").alias(c) for c in values],
        F.when(F.col("_has_stored").isNotNull(), F.col("_stored_created")).otherwise(now).alias("created_at"),
    )


def time_ordered_ids(
    rows: DataFrame,
    ms: Column,
    order: Sequence[Column],
    datacenter: int = ANOMALY_DATACENTER,
    machine: int = ANOMALY_MACHINE,
    after_slot: Column | None = None,
) -> DataFrame:
    """Assign one generator's IDs to ``rows`` in (``ms``, ``*order``) order.

    ``slot = max(ms * 4096, previous slot + 1)``, optionally starting after
    ``after_slot``: a segmented scan over the whole order (split into
    blocks, so many rows in one millisecond never meet in one task).  Adds
    ``_slot``, ``id_ms`` and ``id``.
    """
    tagged = rows.withColumn("_ms", ms.cast("bigint"))
    scanned = segmented_scan(
        tagged,
        [],
        [F.col("_ms"), *order],
        {
            "_slot": ("slot", F.col("_ms") * F.lit(SEQUENCE_PER_MS), True),
            "_pos": ("count", None, True),
        },
    )
    slot = F.col("_slot")
    if after_slot is not None:
        # Starting after a slot s: slot_i = max(v-run slot, position + s).
        slot = F.greatest(slot, F.col("_pos") + after_slot)
    out = scanned.withColumn("_slot", slot.cast("bigint")).drop("_pos", "_ms")
    id_ms = F.shiftright(F.col("_slot").cast("bigint"), ID_SEQUENCE_BITS)
    return out.withColumn("id_ms", id_ms).withColumn(
        "id",
        pack_id(id_ms, F.lit(datacenter), F.lit(machine), F.pmod(F.col("_slot"), F.lit(SEQUENCE_PER_MS))),
    )


def firing_anomalies(firings: DataFrame) -> DataFrame:
    """Firings that qualify as anomalies, with the change in double."""
    pct = change_pct(F.col("open"), F.col("close"))
    return firings.withColumn("_pct", pct).filter(is_anomaly(F.col("_pct")) & (F.col("open") != 0))


def anomaly_rows(qualifying: DataFrame, *kept: str) -> DataFrame:
    """Anomaly-table rows, and the columns ``kept``, for qualifying firings that already carry ``id``."""
    return qualifying.select(
        "id",
        "symbol",
        "window_start",
        storage_pct(F.col("_pct")).alias("price_change_pct"),
        storage_price(F.col("open")).alias("open"),
        storage_price(F.col("close")).alias("close"),
        "detected_at",
        *kept,
    )


def absent_rows(stored: DataFrame, new_rows: DataFrame, key: str = "id") -> DataFrame:
    """New rows whose key is not stored yet; those repeating a key keep one copy."""
    fresh = new_rows.dropDuplicates([key]).join(stored.select(key), key, "left_anti")
    return fresh.select(*stored.columns)


def insert_if_absent(stored: DataFrame, new_rows: DataFrame, key: str = "id") -> DataFrame:
    """Stored rows plus new rows whose key is not stored yet."""
    return stored.unionByName(absent_rows(stored, new_rows, key))
