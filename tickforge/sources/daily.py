"""A stored table split by day, of which a merge rewrites only the days it touches.

Every version of the table is a list of days with the folder that holds each.
A merge reads the days that have changes, writes them to new folders and
returns the next list; all other days keep their files.  The list is a small
table: whoever commits it makes the new version visible, alone or together
with other tables.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.functions.timekeys import micros

DAYS_SCHEMA = "day STRING, folder STRING"
_DAY_US = 86_400_000_000


def day_of(time: Column) -> Column:
    """The UTC day of a time as text, whatever the session's time zone."""
    us = micros(time)
    days = F.round((us - F.pmod(us, F.lit(_DAY_US))) / F.lit(_DAY_US)).cast("int")
    return F.coalesce(F.date_from_unix_date(days).cast("string"), F.lit("none"))


class DailyTable:
    def __init__(self, spark: SparkSession, root: str, schema: str, time_column: str = "window_start"):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.time_column = time_column

    def days(self, listed: DataFrame | None) -> dict[str, str]:
        """The folder of each day from a committed list; one row for each day."""
        return {} if listed is None else dict(listed.select("day", "folder").collect())

    def listed(self, days: dict[str, str]) -> DataFrame:
        """The list to commit."""
        return self.spark.createDataFrame(sorted(days.items()), DAYS_SCHEMA)

    def read(self, days: dict[str, str]) -> DataFrame:
        """The rows of some or all days."""
        if not days:
            return self.spark.createDataFrame([], self.schema)
        folders = [posixpath.join(self.root, f) for f in sorted(days.values())]
        return self.spark.read.schema(self.schema).parquet(*folders)

    def merge(
        self,
        days: dict[str, str],
        version: str,
        changes: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> dict[str, str]:
        """Put ``merge(stored, changes)`` in place of the days that ``changes`` touches.

        ``merge`` must keep each row's day and leave every touched day with a
        row.  ``version`` names the new folders; a repeated attempt at the
        same version overwrites what the first one left.
        """
        day = day_of(F.col(self.time_column))
        touched = [d for (d,) in changes.select(day.alias("day")).distinct().collect()]
        if not touched:
            return days
        merged = merge(self.read({d: days[d] for d in touched if d in days}), changes)
        # Balanced files: a busy day gets several, quiet days share a task.
        merged.withColumn("day", day).hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(
            posixpath.join(self.root, version)
        )
        return days | {d: f"{version}/day={d}" for d in touched}
