"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.config import shared_dir

#: Whether a query's shuffle files go when it ends; Spark notes it when a table is defined.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def cut_lineage(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed now and kept in the shared folder.

    What was shuffled for them is deleted at once: it would otherwise fill the
    disks until the driver happens to collect its garbage.
    """
    spark = df.sparkSession
    shared_dir(spark)
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        own = df.select("*")
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)
    return own.checkpoint()


def _towards_smallest(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Re-link every node's neighbours to the smallest node next to it.

    With ``smaller_only`` a node's smaller neighbours move, and the node with
    them; otherwise its larger ones do.
    """
    if smaller_only:
        sides = links
    else:
        sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = sides.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = sides.join(smallest, "a")
    if smaller_only:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            smallest.select("a", F.col("m").alias("b"))
        )
    else:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For each node in ``links`` (a, b), the smallest node it can reach.

    Returns ``(node, component)``.  Links with a null end and links of a node
    to itself are ignored; an empty table gives no rows.  Alternates between
    linking larger and smaller neighbours to the smallest one near them,
    which ends after about log² of the number of nodes rounds, when every node
    is linked to the smallest of its component and nothing else.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    links = cut_lineage(links.distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        links = cut_lineage(_towards_smallest(_towards_smallest(links, False), True))
