"""Time parsing and sortable keys as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instants the feed may carry: date, 'T', time, an optional
# fraction of up to six digits and an optional 'Z' or +/-HH:MM offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"


def parse_iso_instant(text: Column) -> Column:
    """Timestamp named by an ISO-8601 string, or NULL.

    Strings without an offset are read as UTC whatever the session zone is;
    strings that do not follow the pattern (such as ``2026`` or ``13:11:45``,
    which Spark's own cast would accept) or name no valid instant give NULL.
    """
    # In a text of this pattern only an offset has its sign six places before the end.
    has_offset = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    utc_text = F.when(has_offset, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT_PATTERN), utc_text.try_cast("timestamp"))


def micros(ts: Column) -> Column:
    """Microseconds since the Unix epoch of a TIMESTAMP column."""
    return F.unix_micros(ts)


_TWO_64 = "18446744073709551616"
_TWO_63 = "9223372036854775808"


def packed_key(high: Column, low: Column) -> Column:
    """Order-preserving DECIMAL(38,0) for the pair (high, low) of BIGINTs.

    ``high * 2^64 + (low + 2^63)`` sorts exactly like the pair, and unlike a
    struct it keeps ``min``/``max``/``min_by``/``max_by`` on the hash
    aggregate path.  ``high`` must stay within +/-2^60, which microsecond
    timestamps and millisecond clocks do.
    """
    return high.cast("decimal(38,0)") * F.expr(f"CAST({_TWO_64} AS DECIMAL(38,0))") + (
        low.cast("decimal(38,0)") + F.expr(f"CAST({_TWO_63} AS DECIMAL(38,0))")
    )


def time_id_key(ts: Column, ident: Column) -> Column:
    """Packed order key of (timestamp, id)."""
    return packed_key(micros(ts), ident)


def window_start_us(us: Column, length_us: int) -> Column:
    """Start of the epoch-aligned window that holds a time, in whole microseconds.

    Dividing would round times far in the future into the next window.
    """
    return us - F.pmod(us, F.lit(length_us).cast("bigint"))
