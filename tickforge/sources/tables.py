"""Declared schemas of the stored tables and a reader over a table folder.

Tables live as ``<root>/<name>.parquet``.  Schemas are declared rather than
taken from the files so that batch and streaming reads agree and nothing is
inferred.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

RAW_TICK_SCHEMA = (
    "arrival_id BIGINT, src_partition INT, src_offset BIGINT, key STRING, "
    "value STRING, record_ts TIMESTAMP"
)

CANDLE_TABLE_SCHEMA = (
    "symbol STRING, window_start TIMESTAMP, window_end TIMESTAMP, "
    "open DECIMAL(12,2), high DECIMAL(12,2), low DECIMAL(12,2), close DECIMAL(12,2), "
    "event_count INT, first_message_id BIGINT, last_message_id BIGINT, created_at TIMESTAMP"
)

ANOMALY_TABLE_SCHEMA = (
    "id BIGINT, symbol STRING, window_start TIMESTAMP, price_change_pct DECIMAL(8,4), "
    "open DECIMAL(12,2), close DECIMAL(12,2), detected_at TIMESTAMP"
)

CANDLE_FIRING_SCHEMA = (
    "firing_id BIGINT, symbol STRING, window_start TIMESTAMP, window_end TIMESTAMP, "
    "open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, event_count INT, "
    "first_message_id BIGINT, last_message_id BIGINT, fired_at TIMESTAMP"
)

DOC_OBJECT_SCHEMA = (
    "version_id BIGINT, bucket STRING, object_key STRING, body BINARY, last_modified TIMESTAMP"
)

CHUNK_VECTOR_SCHEMA = (
    "id BIGINT, content STRING, embedding ARRAY<FLOAT>, doc_key STRING, chunk_pos INT"
)

SCHEMAS = {
    "tick_feed": RAW_TICK_SCHEMA,
    "ohlc_results": CANDLE_TABLE_SCHEMA,
    "candle_firings": CANDLE_FIRING_SCHEMA,
    "anomalies": ANOMALY_TABLE_SCHEMA,
    "doc_objects": DOC_OBJECT_SCHEMA,
    "chunk_vectors": CHUNK_VECTOR_SCHEMA,
    "search_questions": "question_id BIGINT, question STRING, embedding ARRAY<FLOAT>",
    "id_requests": "request_id BIGINT, datacenter_id INT, machine_id INT, clock_ms BIGINT",
    "events": (
        "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, "
        "value DOUBLE, props STRING"
    ),
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}


def table_path(root: str, name: str) -> str:
    return posixpath.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet rows under ``path``; none if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """Spread a table read as fewer partitions than the cluster has cores.

    A small file with few row groups reads as one or two tasks; CPU-heavy
    decoding then runs on one or two cores.  Large inputs already arrive as
    many splits and are left alone, so this adds no shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= cores:
        return df.repartition(cores)
    return df
