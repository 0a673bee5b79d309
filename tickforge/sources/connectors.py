"""Adapters to external systems, using Spark's own connectors.

These need the matching connector on the cluster's classpath (the Kafka
SQL connector, a JDBC driver); the rest of the package does not.  They keep
the same record shapes as the file-based jobs, so a deployment swaps a
folder for a topic or a database table without touching the operators.
"""

from __future__ import annotations

import posixpath
import re

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names that Spark takes for its own files.
_HIDDEN = re.compile(r"(^|/)[_.]")


def read_tick_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """Stream a tick topic as the raw envelope the decoders expect.

    Kafka's partition and offset stand in for ``src_partition`` and
    ``src_offset``; ``arrival_id`` packs them (partition in the top 16 bits)
    so it is unique and increases with arrival inside a partition.
    """
    kafka = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
    return kafka.select(
        (F.shiftleft(F.col("partition").cast("bigint"), 48) + F.col("offset")).alias("arrival_id"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("record_ts"),
    )


def in_key_order(envelopes: DataFrame) -> DataFrame:
    """Envelopes with each key in one partition, sorted by ``seq``."""
    return envelopes.repartition("key").sortWithinPartitions("key", "seq")


def publish_topic(envelopes: DataFrame, servers: str, topic: str) -> None:
    """Publish keyed envelopes to a topic, one key's records in ``seq`` order.

    One task sends all records of a key, and the producer is idempotent with
    ``acks=all`` and retries, so they arrive in order and once.
    """
    (
        in_key_order(envelopes)
        .select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("kafka.acks", "all")
        .option("kafka.enable.idempotence", "true")
        .option("kafka.retries", "5")
        .option("kafka.max.in.flight.requests.per.connection", "1")
        .save()
    )


def read_db_table(spark: SparkSession, url: str, table: str, properties: dict[str, str], columns: list[str] | None = None) -> DataFrame:
    """Read a result table over JDBC, selecting only ``columns``."""
    df = spark.read.jdbc(url, table, properties=properties)
    return df.select(*columns) if columns else df


def _empty_files(spark: SparkSession, root: str) -> DataFrame:
    """``(bucket, object_key)`` of the files without content under ``root``, each bucket listed in a task."""
    filesystem, base = pafs.FileSystem.from_uri(root)
    buckets = [(f.base_name,) for f in filesystem.get_file_info(pafs.FileSelector(base)) if f.type == pafs.FileType.Directory]

    def listed(batches):
        for names in batches:
            for bucket in names["bucket"]:
                folder = posixpath.join(base, bucket)
                found = filesystem.get_file_info(pafs.FileSelector(folder, recursive=True))
                keys = [posixpath.relpath(f.path, folder) for f in found if f.type == pafs.FileType.File and not f.size]
                yield pd.DataFrame({"bucket": bucket, "object_key": [k for k in keys if not _HIDDEN.search(k)]}, dtype=str)

    return (
        spark.createDataFrame(buckets, "bucket STRING")
        .repartition("bucket")
        .mapInPandas(listed, "bucket STRING, object_key STRING")
    )


def read_object_files(spark: SparkSession, root: str) -> DataFrame:
    """``(bucket, object_key, body)`` for every file stored under ``root``.

    The first folder level under ``root`` is the bucket and the rest of the
    path the key.  Names that begin with ``_`` or ``.`` are no objects.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    base = posixpath.normpath(root).rstrip("/") + "/"
    rel = F.regexp_replace(F.expr("parse_url(path, 'PATH')"), "^" + base.replace(".", "\\."), "")
    filled = files.select(
        F.regexp_extract(rel, r"^([^/]+)/", 1).alias("bucket"),
        F.regexp_extract(rel, r"^[^/]+/(.*)$", 1).alias("object_key"),
        F.col("content").alias("body"),
    )
    # Spark's reader of binary files skips those without content.
    return filled.unionByName(_empty_files(spark, root).withColumn("body", F.lit(b"")))
