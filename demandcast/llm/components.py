"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.session import run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest member of each linked node's component.

    ``links`` has two bigint columns, a and b. Returns node and component for
    every node that has a link to another one. Each round points the larger
    neighbours of every node, then the smaller ones, to the smallest neighbour,
    until nothing moves; the number of rounds grows with the logarithm of the
    longest chain. Only counts and check sums reach the driver, and each
    round's links are a table in the shared folder.
    """
    spark = links.sparkSession
    folder = run_dir(spark, "components")

    def stored(df: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        df.distinct().write.parquet(f"{folder}/{name}")
        table = spark.read.parquet(f"{folder}/{name}")
        state = table.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.pmod(F.hash("a", "b"), F.lit(1 << 20)))).first()
        return table, tuple(state)

    def star(pairs: DataFrame, larger: bool) -> DataFrame:
        """Points each node's larger (or smaller) neighbours to the smallest of the node and its neighbours."""
        low = pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        side = F.col("b") > F.col("a") if larger else F.col("b") < F.col("a")
        moved = pairs.join(low, "a").where(side).select(F.col("b").alias("a"), F.col("low").alias("b"))
        return moved if larger else moved.union(low.select("a", F.col("low").alias("b")))

    now, state = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b"), "links"
    )
    for k in range(100):
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        wide, _ = stored(star(both, larger=True), f"wide{k}")
        after, next_state = stored(star(wide, larger=False).where("a <> b"), f"near{k}")
        if next_state == state:
            break
        now, state = after, next_state
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
