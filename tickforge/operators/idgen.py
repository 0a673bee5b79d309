"""Time-ordered ID assignment, decoding and request audit over tables.

A generator hands each request of a worker ``(datacenter, machine)`` the
next free slot ``slot = max(clock_ms * 4096, previous slot + 1)``; the
millisecond is ``slot div 4096`` and the sequence ``slot mod 4096``.  After
4096 IDs in a millisecond, or when the clock steps back, IDs carry into
later milliseconds instead of waiting.

Closed form: for a worker's requests numbered ``i = 0, 1, ...`` in request
order, ``slot_i = i + max_{j <= i}(clock_j * 4096 - j)``.  Position and the
running maximum are computed per block of request IDs (a block holds at most
``block_size`` requests, since request IDs are unique), so a worker that
sends a third of all requests is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.ids import (
    ID_END_MS,
    MAX_DATACENTER_NUMBER,
    MAX_WORKER_NUMBER,
    SEQUENCE_PER_MS,
    id_created_at,
    id_datacenter,
    id_machine,
    id_sequence,
    id_timestamp_ms,
    pack_id,
)
from tickforge.config import ID_EPOCH_MS, ID_SEQUENCE_BITS

WORKER = ["datacenter_id", "machine_id"]
DEFAULT_BLOCK = 1 << 16


def _in_range(c: Column, hi: int) -> Column:
    return (c >= 0) & (c <= hi)


def request_problem() -> Column:
    """First reason a request cannot get an ID, NULL when it can.

    ``clock_backwards`` is decided separately, as it needs earlier requests.
    """
    dc, mc, clock = F.col("datacenter_id"), F.col("machine_id"), F.col("clock_ms")
    return (
        F.when(~_in_range(dc, MAX_DATACENTER_NUMBER) | dc.isNull(), "bad_datacenter")
        .when(~_in_range(mc, MAX_WORKER_NUMBER) | mc.isNull(), "bad_machine")
        .when(clock.isNull(), "no_clock")
        .when((clock < ID_EPOCH_MS) | (clock >= ID_END_MS), "clock_out_of_range")
    )


def _block(block_size: int) -> Column:
    return F.floor(F.col("request_id") / F.lit(block_size))


def assign_ids(requests: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """IDs for every valid request: request_id, id, id_ms, sequence."""
    valid = requests.filter(request_problem().isNull()).withColumn("_blk", _block(block_size))
    in_block = Window.partitionBy(*WORKER, "_blk").orderBy("request_id")
    local = valid.withColumn("_l", F.row_number().over(in_block) - 1).withColumn(
        "_v", F.col("clock_ms") * F.lit(SEQUENCE_PER_MS) - F.col("_l")
    )
    local = local.withColumn(
        "_run", F.max("_v").over(in_block.rowsBetween(Window.unboundedPreceding, 0))
    )
    blocks = local.groupBy(*WORKER, "_blk").agg(
        F.count(F.lit(1)).alias("_n"), F.max("_v").alias("_bmax")
    )
    earlier = Window.partitionBy(*WORKER).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).withColumn(
        "_prefix", F.max(F.col("_bmax") - F.col("_off")).over(earlier)
    )
    joined = local.join(blocks.select(*WORKER, "_blk", "_off", "_prefix"), [*WORKER, "_blk"])
    index = F.col("_off") + F.col("_l")
    slot = index + F.greatest(F.col("_prefix"), F.col("_run") - F.col("_off"))
    with_slot = joined.withColumn("_slot", slot)
    ms = F.shiftright(F.col("_slot").cast("bigint"), ID_SEQUENCE_BITS)
    seq = F.pmod(F.col("_slot"), F.lit(SEQUENCE_PER_MS))
    return with_slot.select(
        "request_id",
        pack_id(ms, F.col("datacenter_id"), F.col("machine_id"), seq).alias("id"),
        ms.alias("id_ms"),
        seq.cast("int").alias("sequence"),
    )


def audit_requests(requests: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Requests the generator would refuse, with the first reason.

    A clock below the largest clock of the same worker's earlier well-formed
    requests is ``clock_backwards`` with ``regression_ms`` the difference.
    """
    tagged = requests.withColumn("_problem", request_problem())
    formed = tagged.filter(F.col("_problem").isNull()).withColumn("_blk", _block(block_size))
    in_block = Window.partitionBy(*WORKER, "_blk").orderBy("request_id")
    formed = formed.withColumn(
        "_run", F.max("clock_ms").over(in_block.rowsBetween(Window.unboundedPreceding, -1))
    )
    blocks = formed.groupBy(*WORKER, "_blk").agg(F.max("clock_ms").alias("_bmax"))
    earlier = Window.partitionBy(*WORKER).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*WORKER, "_blk", F.max("_bmax").over(earlier).alias("_prefix"))
    seen = F.greatest(F.col("_prefix"), F.col("_run"))
    backwards = (
        formed.join(blocks, [*WORKER, "_blk"])
        .withColumn("_seen", seen)
        .filter(F.col("clock_ms") < F.col("_seen"))
        .select(
            "request_id",
            F.lit("clock_backwards").alias("reason"),
            (F.col("_seen") - F.col("clock_ms")).alias("regression_ms"),
        )
    )
    refused = tagged.filter(F.col("_problem").isNotNull()).select(
        "request_id", F.col("_problem").alias("reason"), F.lit(None).cast("bigint").alias("regression_ms")
    )
    return refused.unionByName(backwards)


def decode_ids(ids: DataFrame, column: str = "snowflake_id") -> DataFrame:
    """Split IDs into time, datacenter, machine and sequence."""
    c = F.col(column)
    return ids.select(
        c.alias("snowflake_id"),
        id_timestamp_ms(c).alias("timestamp_ms"),
        id_created_at(c).alias("created_at"),
        id_datacenter(c).alias("datacenter_id"),
        id_machine(c).alias("machine_id"),
        id_sequence(c).alias("sequence"),
    )
