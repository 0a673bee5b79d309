"""Jobs over time-ordered IDs: assign, decode and audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.config import use_utc
from tickforge.operators.idgen import assign_ids, audit_requests, decode_ids
from tickforge.sources.tables import read_table


def id_assign(spark: SparkSession, root: str) -> DataFrame:
    """IDs for every valid request of the ID request table, per worker."""
    return assign_ids(read_table(spark, root, "id_requests"))


def id_audit(spark: SparkSession, root: str) -> DataFrame:
    """ID requests the generator would refuse, with the first reason."""
    return audit_requests(read_table(spark, root, "id_requests"))


def stored_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-null IDs kept in the anomaly, candle and firing tables."""
    anomalies = read_table(spark, root, "anomalies").select(F.col("id").alias("snowflake_id"))
    parts = [anomalies]
    for table in ("ohlc_results", "candle_firings"):
        df = read_table(spark, root, table)
        parts.append(df.select(F.col("first_message_id").alias("snowflake_id")))
        parts.append(df.select(F.col("last_message_id").alias("snowflake_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("snowflake_id").isNotNull()).distinct()


def id_decode(spark: SparkSession, root: str) -> DataFrame:
    """Decode every stored ID into time, datacenter, machine and sequence."""
    use_utc(spark)
    return decode_ids(stored_ids(spark, root))
