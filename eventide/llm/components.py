"""Connected components of a link table, by alternating star contraction.

Every round is two joins over the links. Links are written to the shared
checkpoint folder after each round, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.runtime import fresh_folder


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(links: DataFrame) -> DataFrame:
    """Larger neighbours of a node are hung on the smallest of its neighbourhood."""
    both = _both_ways(links)
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are hung on the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    hung = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return hung.unionByName(least.select("a", F.col("m").alias("b"))).where("a <> b")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``.

    Node ids are non-null longs; the component is the smallest node that can
    be reached. Self links and repeated links change nothing, and an empty
    table gives an empty result.
    """
    spark = links.sparkSession

    def kept(df: DataFrame) -> tuple[DataFrame, tuple]:
        path = fresh_folder(spark, "links")
        df.distinct().write.parquet(path)
        stored = spark.read.parquet(path)
        state = stored.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return stored, tuple(state)

    current, state = kept(links.select("a", "b").where("a <> b"))
    while state[0]:
        following, new_state = kept(_small_star(_large_star(current)))
        current = following
        if new_state == state:
            break
        state = new_state
    roots = current.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
