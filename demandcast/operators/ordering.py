"""Exact global row positions without pulling all rows into one task.

A global ``row_number()`` with no partition sends every row to a single task.
Instead rows are grouped into buckets that are monotone in the sort order
(a date, a hash prefix); only the per-bucket counts reach the driver, their
running sums give each bucket's offset, and rows are numbered within their
bucket in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_positions(df: DataFrame, order_by: list[str], bucket: Column, out: str = "_pos") -> tuple[DataFrame, int]:
    """Add the zero-based position of each row in ``order_by`` order; also return the row count.

    ``bucket`` must not decrease along the order: every row of a smaller
    bucket sorts before every row of a larger one.
    """
    keyed = df.withColumn("_bucket", bucket)
    counts = sorted((r["_bucket"], r["n"]) for r in keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for b, n in counts:
        offsets.append((b, running))
        running += n
    if not offsets:
        return df.withColumn(out, F.lit(None).cast("long")), 0
    bucket_type = keyed.schema["_bucket"].dataType.simpleString()
    table = df.sparkSession.createDataFrame(offsets, f"_bucket {bucket_type}, _offset long")
    within = Window.partitionBy("_bucket").orderBy(*order_by)
    positioned = keyed.join(F.broadcast(table), "_bucket").withColumn(
        out, F.col("_offset") + F.row_number().over(within) - 1
    )
    return positioned.drop("_bucket", "_offset"), running
