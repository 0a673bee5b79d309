"""What the streaming jobs that commit table by table have in common."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tickforge.sources.snapshots import SnapshotStore
from tickforge.sources.tables import RAW_TICK_SCHEMA


class TickJob:
    """A job over raw tick records with its tables and checkpoint under ``job_dir``.

    ``process`` handles one micro-batch and commits its tables under the
    batch's ID; a batch that is already committed is skipped.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.store = SnapshotStore(spark, posixpath.join(job_dir, "tables"))
        self.checkpoint = posixpath.join(job_dir, "checkpoint")

    def process(self, raw: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def run(self, source: str | DataFrame, files_per_batch: int | None = 1) -> None:
        """Process all input now in ``source`` and stop; a later call resumes.

        ``source`` is a folder of raw tick files, read from its earliest, or
        a stream with the same columns.
        """
        if isinstance(source, str):
            reader = self.spark.readStream.schema(RAW_TICK_SCHEMA)
            if files_per_batch:
                reader = reader.option("maxFilesPerTrigger", files_per_batch)
            source = reader.parquet(source)
        query = (
            source.writeStream.foreachBatch(lambda df, batch_id: self.process(df, batch_id))
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
