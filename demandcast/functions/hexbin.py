"""Hexagonal binning of a 2-D point cloud as native column arithmetic.

Two offset rectangular lattices (A at integer grid points, B at half-integer
points) together tile the plane with hexagons; each point goes to the nearer
centre under the hexagon metric du^2 + 3 dv^2. The grid is ``nx`` cells wide
and ``floor(nx / sqrt(3))`` cells high over the padded data range.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def grid_height(nx: int) -> int:
    return int(math.floor(nx / math.sqrt(3)))


def _widened(lo: Column, hi: Column) -> tuple[Column, Column]:
    """Widen a zero range by 10% of the value each way (0.1 when the value is 0)."""
    delta = F.when(lo == 0, F.lit(0.1)).otherwise(F.abs(lo) * 0.1)
    same = lo == hi
    return F.when(same, lo - delta).otherwise(lo), F.when(same, hi + delta).otherwise(hi)


def hexbin_counts(points: DataFrame, x: str, y: str, nx: int = 40) -> DataFrame:
    """Count points per non-empty hexagonal cell.

    Returns lattice ('A' or 'B'), cell indices i and j, the cell centre in
    data units and the number of points. Rows with a null coordinate are left out.
    """
    ny = grid_height(nx)
    pts = points.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    raw = pts.agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))
    x0, x1 = _widened(F.col("x0"), F.col("x1"))
    y0, y1 = _widened(F.col("y0"), F.col("y1"))
    pad = (x1 - x0) * 1e-9
    bounds = raw.select(
        (x0 - pad).alias("xmin"), (x1 + pad).alias("xmax"), y0.alias("ymin"), y1.alias("ymax")
    ).select(
        "xmin", "ymin",
        ((F.col("xmax") - F.col("xmin")) / nx).alias("sx"),
        ((F.col("ymax") - F.col("ymin")) / ny).alias("sy"),
    )
    # One-row bounds table: the join replicates four numbers onto every point.
    grid = pts.crossJoin(F.broadcast(bounds)).select(
        "xmin", "ymin", "sx", "sy",
        ((F.col("x") - F.col("xmin")) / F.col("sx")).alias("u"),
        ((F.col("y") - F.col("ymin")) / F.col("sy")).alias("v"),
    )
    ia, ja = F.bround(F.col("u"), 0), F.bround(F.col("v"), 0)
    ib, jb = F.floor(F.col("u")), F.floor(F.col("v"))
    d_a = (F.col("u") - ia) ** 2 + 3 * (F.col("v") - ja) ** 2
    d_b = (F.col("u") - ib - 0.5) ** 2 + 3 * (F.col("v") - jb - 0.5) ** 2
    use_a = d_a < d_b
    cells = grid.select(
        "xmin", "ymin", "sx", "sy",
        F.when(use_a, F.lit("A")).otherwise(F.lit("B")).alias("lattice"),
        F.when(use_a, ia).otherwise(ib).cast("int").alias("i"),
        F.when(use_a, ja).otherwise(jb).cast("int").alias("j"),
    )
    offset = F.when(F.col("lattice") == "B", F.lit(0.5)).otherwise(F.lit(0.0))
    return (
        cells.groupBy("lattice", "i", "j", "xmin", "ymin", "sx", "sy")
        .agg(F.count(F.lit(1)).alias("hours"))
        .select(
            "lattice", "i", "j",
            (F.col("xmin") + (F.col("i") + offset) * F.col("sx")).alias("center_x"),
            (F.col("ymin") + (F.col("j") + offset) * F.col("sy")).alias("center_y"),
            "hours",
        )
    )
