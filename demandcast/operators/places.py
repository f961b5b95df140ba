"""Places on the globe: station positions and the nearest of many sites.

Nearest neighbours are found with an equality join. Points lie on a sphere in
space, which is divided into cubes as wide as the search radius, so whatever is in
reach lies in the point's own cube or one of the 26 around it. This holds at the
poles and the date line too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.session import run_dir
from demandcast.sources.storage import overwrite_parquet, read_parquet

EARTH_RADIUS_M = 6_371_000.0
DECIMAL = r"^-?\d+(\.\d+)?\z"
AXES = ("x", "y", "z")


def decimal_number(text: Column) -> Column:
    """The value of digits with an optional minus and fraction; null for other text."""
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def with_position(rows: DataFrame, lat: str, lng: str) -> DataFrame:
    """Rows whose coordinate texts name a place, with its ``lat`` and ``lng`` as numbers. Zero means unknown."""
    placed = rows.withColumns({"lat": decimal_number(F.col(lat)), "lng": decimal_number(F.col(lng))})
    return placed.where((F.abs("lat") <= 90) & (F.abs("lng") <= 180) & (F.col("lat") != 0) & (F.col("lng") != 0))


def station_positions(trips: DataFrame) -> DataFrame:
    """Where each start station id lies (lat, lng), and its trips that say where they started.

    That is the most frequent pair of coordinates; ties go to the smallest latitude,
    then longitude.
    """
    pairs = with_position(trips.where(F.col("start_station_id").isNotNull()), "start_lat", "start_lng")
    counted = pairs.groupBy("start_station_id", "lat", "lng").agg(F.count("*").alias("n"))
    place = F.min(F.struct((-F.col("n")).alias("less"), "lat", "lng"))
    return counted.groupBy("start_station_id").agg(place.alias("first"), F.sum("n").alias("trips")).select(
        "start_station_id", "first.lat", "first.lng", "trips"
    )


def distance_m(lat: str, lng: str, to_lat: str, to_lng: str) -> Column:
    """Great-circle distance of two places in metres."""
    a, b = F.radians(lat), F.radians(to_lat)
    half = F.pow(F.sin((a - b) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lng) - F.radians(to_lng)) / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def cube(width: float) -> list[Column]:
    """The cube that a place (lat, lng) lies in."""
    lat, lng = F.radians("lat"), F.radians("lng")
    at = (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    return [F.floor(c * EARTH_RADIUS_M / width).alias(a) for a, c in zip(AXES, at)]


def nearest_within(points: DataFrame, sites: DataFrame, radius_m: float) -> DataFrame:
    """The nearest site (site_id, distance_m) of each point that has one within ``radius_m``.

    ``points``: point_id, lat, lng; ``sites``: site_id, lat, lng. Equal distances go to
    the smallest site_id.
    """
    width = radius_m * 1.000001
    near = F.array(*(F.lit(k) for k in (-1, 0, 1)))
    around = points.select("point_id", "lat", "lng", *cube(width))
    for axis in AXES:
        around = around.withColumn("step", F.explode(near)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
    there = sites.select("site_id", F.col("lat").alias("site_lat"), F.col("lng").alias("site_lng"), *cube(width))
    far = distance_m("lat", "lng", "site_lat", "site_lng")
    pairs = around.join(there, list(AXES)).select("point_id", far.alias("distance_m"), "site_id").where(F.col("distance_m") <= radius_m)
    return pairs.groupBy("point_id").agg(F.min(F.struct("distance_m", "site_id")).alias("first")).select(
        "point_id", "first.site_id", "first.distance_m"
    )


def nearest_site(points: DataFrame, sites: DataFrame, first_radius_m: float = 1000.0) -> DataFrame:
    """The nearest site of each point, however far. Points without one yet are searched again four times as far."""
    spark = points.sparkSession
    folder = run_dir(spark, "nearest_site")
    left, radius, k, found = points.select("point_id", "lat", "lng"), first_radius_m, 0, None
    while True:
        path = f"{folder}/{k}"
        near = read_parquet(spark, overwrite_parquet(nearest_within(left, sites, radius), path))
        found = near if found is None else found.unionByName(near)
        left = left.join(near, "point_id", "left_anti")
        # Half the way round the globe reaches every site.
        if radius > 3.2 * EARTH_RADIUS_M or left.isEmpty():
            return found
        radius, k = radius * 4, k + 1


def station_crosswalk(old: DataFrame, current: DataFrame, radius_m: float = 100.0) -> DataFrame:
    """For each old station id the current id at the same place.

    ``old`` and ``current`` are harmonized trips. Returns old_station_id,
    current_station_id (null if none lies within ``radius_m``), distance_m in whole
    metres and trips.
    """
    was = station_positions(old).withColumnRenamed("start_station_id", "point_id")
    now = station_positions(current).withColumnRenamed("start_station_id", "site_id")
    linked = was.join(nearest_within(was, now, radius_m), "point_id", "left")
    return linked.select(
        F.col("point_id").alias("old_station_id"), F.col("site_id").alias("current_station_id"),
        F.round("distance_m").cast("int").alias("distance_m"), "trips",
    )


def site_demand(starts_and_ends: DataFrame, stations: DataFrame) -> DataFrame:
    """Trips away from stations by cell of a hundredth of a degree, and how far the nearest station is.

    ``starts_and_ends`` has lat, lng (texts) and is_end; ``stations`` site_id, lat, lng
    (numbers). Returns lat_cell, lng_cell, starts, ends, stations and nearest_m.
    """
    keys = ["lat_cell", "lng_cell"]
    # Decimals keep written halves exact.
    cell = lambda c: F.round(F.col(c).cast("decimal(20,15)") * 100, 0).cast("int").alias(f"{c}_cell")
    placed = with_position(starts_and_ends.select(F.col("lat").alias("a"), F.col("lng").alias("o"), "is_end"), "a", "o")
    cells = placed.groupBy(cell("lat"), cell("lng")).agg(
        F.count_if(~F.col("is_end")).alias("starts"), F.count_if("is_end").alias("ends")
    )
    spark = stations.sparkSession
    cells = read_parquet(spark, overwrite_parquet(cells, f"{run_dir(spark, 'site_demand')}/cells"))
    inside = stations.groupBy(cell("lat"), cell("lng")).agg(F.count("*").alias("stations"))
    points = cells.select(F.struct(*keys).alias("point_id"), (F.col("lat_cell") / 100).alias("lat"), (F.col("lng_cell") / 100).alias("lng"))
    near = nearest_site(points, stations).select("point_id.*", F.round("distance_m").cast("int").alias("nearest_m"))
    return cells.join(inside, keys, "left").join(near, keys, "left").select(
        *keys, "starts", "ends", F.coalesce("stations", F.lit(0)).cast("long").alias("stations"), "nearest_m"
    )
