"""Sentence chunks, vector-table appends and duplicate chunks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.config import EMBEDDING_DIM
from tickforge.functions.text import sentence_pieces


def sentence_chunks(docs: DataFrame, keys: Sequence[str], text: str = "text") -> DataFrame:
    """One row per kept sentence piece: keys, ``chunk_pos`` and ``content``."""
    return docs.select(*keys, F.posexplode(sentence_pieces(F.col(text))).alias("chunk_pos", "content")).select(
        *keys, F.col("chunk_pos").cast("int").alias("chunk_pos"), "content"
    )


def valid_embedding(vec: Column, dim: int = EMBEDDING_DIM) -> Column:
    """Exactly ``dim`` non-NULL values."""
    return vec.isNotNull() & (F.size(vec) == dim) & ~F.exists(vec, lambda x: x.isNull())


def ordered_positions(df: DataFrame, order: Sequence[str], out: str = "_pos") -> DataFrame:
    """0-based position of every row in the global ``order``.

    The table is range-partitioned on ``order`` and sorted inside each
    partition; each row's position is its partition's offset plus its
    place in the partition.  The partitioned table is checkpointed so
    positions stay fixed, and the offsets table (one row per partition, a
    known bound) is broadcast.
    """
    spark = df.sparkSession
    n = max(1, spark.sparkContext.defaultParallelism)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(out, F.col("_off") + F.col("_mono") - F.col("_first"))
        .drop("_pid", "_mono", "_first", "_off")
    )


def append_vectors(existing: DataFrame, new_chunks: DataFrame, dim: int = EMBEDDING_DIM) -> tuple[DataFrame, DataFrame]:
    """(appended rows, rejected rows) for new embedded chunks.

    Accepted chunks get IDs after the table's current maximum (from 1 for an
    empty table) in (doc_key, chunk_pos) order.  Rejected chunks have an
    embedding without exactly ``dim`` non-NULL values.  The new chunks are
    computed once and kept in the shared folder, since embedding them is
    what costs most.
    """
    new_chunks = new_chunks.checkpoint(eager=True)
    ok = valid_embedding(F.col("embedding"), dim)
    accepted = new_chunks.filter(ok)
    rejected = new_chunks.filter(~ok).withColumn("reason", F.lit("bad_embedding"))
    base = existing.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    placed = ordered_positions(accepted, ["doc_key", "chunk_pos"])
    appended = placed.select(
        (F.lit(base) + F.col("_pos") + F.lit(1)).cast("bigint").alias("id"),
        "content",
        "embedding",
        "doc_key",
        F.col("chunk_pos").cast("int").alias("chunk_pos"),
    )
    return appended, rejected


def duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Chunks stored more than once under the same document, place and text."""
    return (
        chunks.filter(F.col("doc_key").isNotNull())
        .groupBy("doc_key", "chunk_pos", "content")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("id").alias("kept_id"),
            F.sort_array(F.collect_list("id")).alias("ids"),
        )
        .filter(F.col("copies") >= 2)
    )
