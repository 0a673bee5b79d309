"""Bit layout of time-ordered 64-bit IDs as column expressions.

An ID is ``(ms - epoch) << 22 | datacenter << 17 | machine << 12 | sequence``
with 41 bits of milliseconds since 2024-01-01 UTC, 5 bits each for the
datacenter and machine, and a 12-bit per-millisecond sequence.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickforge.config import (
    ID_DATACENTER_BITS,
    ID_EPOCH_MS,
    ID_MACHINE_BITS,
    ID_SEQUENCE_BITS,
    ID_TIME_BITS,
)

SEQUENCE_PER_MS = 1 << ID_SEQUENCE_BITS
MAX_WORKER_NUMBER = (1 << ID_MACHINE_BITS) - 1
MAX_DATACENTER_NUMBER = (1 << ID_DATACENTER_BITS) - 1
ID_END_MS = ID_EPOCH_MS + (1 << ID_TIME_BITS)
_MACHINE_SHIFT = ID_SEQUENCE_BITS
_DATACENTER_SHIFT = ID_SEQUENCE_BITS + ID_MACHINE_BITS
_TIME_SHIFT = ID_SEQUENCE_BITS + ID_MACHINE_BITS + ID_DATACENTER_BITS


def pack_id(ms: Column, datacenter: Column, machine: Column, sequence: Column) -> Column:
    """The 64-bit ID for a millisecond, worker and sequence.

    Everything is cast to BIGINT before shifting; shifting an INT by 22
    would wrap.
    """
    t = F.shiftleft((ms - F.lit(ID_EPOCH_MS)).cast("bigint"), _TIME_SHIFT)
    dc = F.shiftleft(datacenter.cast("bigint"), _DATACENTER_SHIFT)
    mc = F.shiftleft(machine.cast("bigint"), _MACHINE_SHIFT)
    return t.bitwiseOR(dc).bitwiseOR(mc).bitwiseOR(sequence.cast("bigint"))


def id_timestamp_ms(ident: Column) -> Column:
    return F.shiftright(ident, _TIME_SHIFT) + F.lit(ID_EPOCH_MS)


def id_datacenter(ident: Column) -> Column:
    return F.shiftright(ident, _DATACENTER_SHIFT).bitwiseAND(MAX_DATACENTER_NUMBER).cast("int")


def id_machine(ident: Column) -> Column:
    return F.shiftright(ident, _MACHINE_SHIFT).bitwiseAND(MAX_WORKER_NUMBER).cast("int")


def id_sequence(ident: Column) -> Column:
    return ident.bitwiseAND(SEQUENCE_PER_MS - 1).cast("int")


def id_created_at(ident: Column) -> Column:
    """UTC wall time of the ID's millisecond, to the second, as text.

    Requires a UTC session zone (see ``config.use_utc``).
    """
    return F.date_format(F.timestamp_millis(id_timestamp_ms(ident)), "yyyy-MM-dd HH:mm:ss")
