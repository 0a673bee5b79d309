"""Atomic multi-table commits on plain Parquet folders.

A store keeps each committed batch's tables under ``<root>/v<batch>/<name>``
and records the batch in ``<root>/_commits`` only after every table is
written.  Readers resolve the newest recorded batch, so they see all of a
batch's tables or none, and a batch replayed after a restart is skipped
because it is already recorded.  Uncommitted version folders left by a
crash are simply rewritten by the replay.
"""

from __future__ import annotations

import posixpath
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.sources.tables import read_if_present

_LOG_SCHEMA = "batch_id BIGINT, version STRING, committed_at TIMESTAMP"


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.log_path = posixpath.join(root, "_commits")

    def _log(self) -> DataFrame:
        return read_if_present(self.spark, self.log_path, _LOG_SCHEMA)

    def last_batch(self) -> int | None:
        row = self._log().agg(F.max("batch_id").alias("b")).first()
        return None if row is None else row["b"]

    def is_committed(self, batch_id: int) -> bool:
        return self._log().filter(F.col("batch_id") == batch_id).limit(1).count() > 0

    def version_path(self, batch_id: int) -> str:
        return posixpath.join(self.root, f"v{batch_id:012d}")

    def commit(self, batch_id: int, tables: dict[str, DataFrame], checked: bool = False) -> bool:
        """Write ``tables`` as batch ``batch_id``; False if already committed.

        ``checked`` skips the lookup when the caller has just made it.
        """
        if not checked and self.is_committed(batch_id):
            return False
        version = self.version_path(batch_id)

        def write(name: str) -> None:
            tables[name].write.mode("overwrite").parquet(posixpath.join(version, name))

        # Small tables leave most of the cluster idle, so they are written side by side.
        with ThreadPoolExecutor(len(tables)) as writers:
            list(writers.map(write, tables))
        marker = self.spark.createDataFrame([(batch_id, version)], "batch_id BIGINT, version STRING")
        marker.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(
            self.log_path
        )
        return True

    def read(self, name: str, schema: str | None = None) -> DataFrame | None:
        """The table as of the newest committed batch, or None before any."""
        batch = self.last_batch()
        if batch is None:
            return None
        reader = self.spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(posixpath.join(self.version_path(batch), name))


def read_appended(store: SnapshotStore, name: str, schema: str) -> DataFrame:
    """Rows of an append-only table over every committed batch.

    Each batch writes its rows (with a ``batch_id`` column) under its own
    version folder; rows of batches that were written but never committed
    are left out.
    """
    committed = store._log().select("batch_id")
    rows = read_if_present(store.spark, posixpath.join(store.root, "v*", name), schema)
    return rows.join(committed, "batch_id", "left_semi")
