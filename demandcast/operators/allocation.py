"""Splitting a system-wide hourly forecast across stations by weekday-hour share.

Shares are keyed by (lower-case weekday, hour): 168 slots. Joining hours to
shares on the slot pairs every hour with every station of the profile, which
is the required output (hours x stations), without a cross join. The hours are
broadcast: the calendar bounds them (about 105,000 for twelve years). The shares,
which grow with the network, stay where they are, spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.calendar import weekday_name, weekday_name_of

def slot_keys(df: DataFrame, ts: str = "datetime") -> DataFrame:
    """Add the share slot of a local hour: lower-case weekday name and hour."""
    return df.withColumn("dow", F.lower(weekday_name(F.to_date(ts)))).withColumn("hour", F.hour(ts))


def join_on_slot(hours: DataFrame, shares: DataFrame) -> DataFrame:
    """Pair each hour with every station share of its (dow, hour) slot.

    Each share expands to all hours of its slot, so the shares are dealt out
    over a fixed number of tasks that adaptive execution does not merge.
    """
    tasks = int(shares.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = shares.repartition(tasks, "start_station_id", "dow", "hour")
    return spread.join(F.broadcast(hours), ["dow", "hour"])


def allocate(forecasts: DataFrame, shares: DataFrame, value: str = "forecast") -> DataFrame:
    """station_pred = forecast x share for every (hour, station); no rounding or clipping.

    ``forecasts`` has datetime and ``value``; ``shares`` has start_station_id,
    station_name, dow, hour, share.
    """
    paired = join_on_slot(slot_keys(forecasts), shares)
    return paired.select(
        "start_station_id", "station_name", "datetime", value,
        (F.col(value) * F.col("share")).alias("station_pred"),
    )


def slot_mean_forecast(series: DataFrame) -> DataFrame:
    """Stand-in forecast: each hour gets the mean count of all hours with its weekday and hour of day."""
    keyed = slot_keys(series)
    means = keyed.groupBy("dow", "hour").agg(F.avg("hourly_count").alias("forecast"))
    return keyed.join(F.broadcast(means), ["dow", "hour"]).select("datetime", "forecast")


def predicted_share(forecasts: DataFrame, shares: DataFrame, value: str = "forecast") -> DataFrame:
    """Each station's part of its hour's allocated total; null when the total is 0.

    ``shares`` may be a part of the stations if it has ``slot_total``, the sum of
    all stations' shares in the slot.
    """
    if "slot_total" not in shares.columns:
        shares = with_slot_totals(shares)
    at_hour = Window.partitionBy("datetime")
    hours = slot_keys(forecasts).withColumn("hour_value", F.sum(value).over(at_hour))
    part = F.try_divide(F.col(value) * F.col("share"), F.col("hour_value") * F.col("slot_total"))
    return join_on_slot(hours, shares).select("start_station_id", "station_name", "datetime", part.alias("predicted_share"))


def with_slot_totals(shares: DataFrame) -> DataFrame:
    """Add the sum of all stations' shares in each (dow, hour) slot."""
    totals = shares.groupBy("dow", "hour").agg(F.sum("share").alias("slot_total"))
    return shares.join(F.broadcast(totals), ["dow", "hour"])


def station_forecast_errors(forecasts: DataFrame, station_hourly: DataFrame) -> DataFrame:
    """Per station: forecast hours, actual and predicted trips and mean absolute error.

    Actual trips of an (id, hour) are summed over all variants of the id; an
    hour without trips counts 0.
    """
    actual = station_hourly.groupBy(
        "start_station_id",
        F.make_timestamp_ntz(F.year("date"), F.month("date"), F.dayofmonth("date"), F.col("hour"), F.lit(0), F.lit(0)).alias("datetime"),
    ).agg(F.sum("hourly_count").alias("actual"))
    scored = forecasts.join(actual, ["start_station_id", "datetime"], "left").withColumn(
        "actual", F.coalesce(F.col("actual"), F.lit(0)).cast("long")
    )
    return scored.groupBy("start_station_id").agg(
        F.min("station_name").alias("station_name"),
        F.count(F.lit(1)).alias("hours"),
        F.sum("actual").cast("long").alias("actual_trips"),
        F.sum("station_pred").alias("predicted_trips"),
        F.avg(F.abs(F.col("actual") - F.col("station_pred"))).alias("mae"),
    )


def station_error_by_size(errors: DataFrame, slot_trips: DataFrame) -> DataFrame:
    """Station forecast errors by volume band; bands start at powers of ten.

    ``errors`` is the result of :func:`station_forecast_errors`, ``slot_trips`` has
    the trips of each station id by weekday and hour.
    """
    volume = slot_trips.groupBy("start_station_id").agg(F.sum("trips").alias("volume"))
    band = F.rpad(F.lit("1"), F.length(F.col("volume").cast("string")), F.lit("0")).cast("long")
    missed = F.sum(F.col("mae") * F.col("hours"))
    return (
        errors.join(volume, "start_station_id").groupBy(band.alias("band_from"))
        .agg(
            F.count(F.lit(1)).alias("stations"), F.sum("volume").cast("long").alias("volume"),
            F.sum("actual_trips").cast("long").alias("actual_trips"), (missed / F.sum("hours")).alias("mae"),
            F.try_divide(missed, F.sum("actual_trips")).alias("relative_error"),
        )
        .orderBy("band_from")
    )


def sample_stations(shares: DataFrame, k: int = 2, seed: int = 42) -> DataFrame:
    """k distinct station names in seeded hash order (reproducible, partitioning-independent)."""
    names = shares.select("station_name").distinct()
    ranked = names.withColumn("h", F.md5(F.concat(F.lit(f"{seed}:"), F.col("station_name"))))
    return (
        ranked.orderBy("h").limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy("h")).cast("int"))
        .select("rank", "station_name")
    )


def weekly_predicted_share(forecasts: DataFrame, shares: DataFrame, sampled: DataFrame, value: str = "forecast") -> DataFrame:
    """For sampled names: unweighted mean of each hour's predicted share, by weekday."""
    own = with_slot_totals(shares).join(F.broadcast(sampled.select("station_name")), "station_name", "left_semi")
    kept = predicted_share(forecasts, own, value)
    return (
        kept.withColumn("dow", F.weekday(F.to_date("datetime")))
        .groupBy("station_name", "dow")
        .agg(F.avg("predicted_share").alias("mean_share"))
        .select("station_name", "dow", weekday_name_of(F.col("dow")).alias("day"), "mean_share")
        .orderBy("station_name", "dow")
    )
