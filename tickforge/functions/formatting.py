"""Text and storage forms of numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_decimals(value: Column, places: int) -> Column:
    """``value`` written with exactly ``places`` decimals, no grouping.

    ``format_number`` rounds half-even from the double's exact binary value,
    which is what correctly rounded output means; ``format_string('%.2f')``
    rounds its decimal form instead and differs on values like 1.005.
    """
    return F.regexp_replace(F.format_number(value, places), ",", "")


def storage_decimal(value: Column, precision: int, scale: int) -> Column:
    """Round a double half away from zero into DECIMAL(precision, scale).

    The cast rounds the double's shortest decimal form; a value that does not
    fit becomes NULL instead of failing the job.
    """
    return value.try_cast(f"decimal({precision},{scale})")


def storage_price(value: Column) -> Column:
    return storage_decimal(value, 12, 2)


def storage_pct(value: Column) -> Column:
    return storage_decimal(value, 8, 4)
