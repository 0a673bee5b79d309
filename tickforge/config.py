"""Defaults of the candle pipeline and search, and session helpers.

The values mirror the behaviour the jobs reproduce: one-minute candles, a
10 second watermark delay plus 10 seconds of allowed lateness, a 2 percent
move threshold, dashboard limits of 100 candles and 20 anomalies, top-2
search over 384-dimension vectors, and IDs packed from milliseconds since
2024-01-01 UTC.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

# Candle and lateness defaults.
CANDLE_WINDOW = "1 minute"
WATERMARK_DELAY_SECONDS = 10
ALLOWED_LATENESS_SECONDS = 10
ANOMALY_THRESHOLD_PCT = 2.0
SYMBOL_MAX_LENGTH = 10

# Dashboard defaults.
DASHBOARD_CANDLES = 100
SPOT_CHECK_CANDLES = 10
DASHBOARD_ANOMALIES = 20

# Search defaults.
EMBEDDING_DIM = 384
SEARCH_TOP_K = 2
APPROX_TOP_K = 10

# Time-ordered ID layout: 41 bits of milliseconds since the epoch below,
# 5 bits datacenter, 5 bits machine, 12 bits sequence.
ID_EPOCH_MS = 1704067200000
ID_TIME_BITS = 41
ID_SEQUENCE_BITS = 12
ID_MACHINE_BITS = 5
ID_DATACENTER_BITS = 5
ANOMALY_DATACENTER = 1
ANOMALY_MACHINE = 2


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone so text forms of timestamps are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir``; a job never falls back to a
    machine-local folder, so the setting must be present.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError(
            "spark.checkpoint.dir is not set; jobs that write tables or "
            "cut lineage need a shared folder"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return posixpath.join(shared_dir(spark), "tickforge", f"{name}-{uuid.uuid4().hex}")
