"""Streaming alerts for stations where no trip has started for a day.

Trip starts of a station that lie less than a day apart form a session, and every gap
between two sessions is a silence. Spark keeps the sessions as state and merges them
when a late trip joins two, so a silence is split, shortened or withdrawn months later
by the same rule that raised it. The state has one row per session, not per trip.

Each micro-batch writes the alerts as they stand and what has changed since the one
before, under its own number. A restart repeats the last batch and overwrites its tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.functions.timeparse import parse_wallclock
from demandcast.streaming.hourly_totals import stream_session, trip_stream

ALERT = ["start_station_id", "silent_from", "silent_until"]


def busy_spells(trips: DataFrame, quiet_hours: int = 24) -> DataFrame:
    """Spells of trip starts less than ``quiet_hours`` apart: start_station_id, first_start and last_start."""
    starts = trips.where("start_station_id is not null").select("start_station_id", parse_wallclock(F.col("started_at")).alias("start_time"))
    # Sessions also join trips that lie exactly their gap apart, and such a gap is a silence.
    gap = F.lit(f"{quiet_hours * 3600 * 1_000_000 - 1} microseconds")
    return starts.where("start_time is not null").groupBy("start_station_id", F.session_window("start_time", gap)).agg(
        F.min("start_time").alias("first_start"), F.max("start_time").alias("last_start")
    ).select("start_station_id", "first_start", "last_start")


def silences(spells: DataFrame, quiet_hours: int = 24) -> DataFrame:
    """The gaps between spells, and the open one after the last if other stations went on for ``quiet_hours``."""
    latest = spells.agg(F.max("last_start").alias("latest"))
    following = F.lead("first_start").over(Window.partitionBy("start_station_id").orderBy("first_start"))
    gaps = spells.withColumn("silent_until", following).crossJoin(F.broadcast(latest))
    since = F.col("latest") >= F.col("last_start") + F.make_dt_interval(hours=F.lit(quiet_hours))
    return gaps.where(F.col("silent_until").isNotNull() | since).select("start_station_id", F.col("last_start").alias("silent_from"), "silent_until")


def alert_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Alerts that are new, ended, corrected or withdrawn, with ``change`` saying which."""
    was = before.select("start_station_id", "silent_from", F.col("silent_until").alias("was_until"), F.lit(True).alias("was"))
    both = now.withColumn("stands", F.lit(True)).join(was, ["start_station_id", "silent_from"], "full")
    change = (
        F.when(F.col("was").isNull(), "raised").when(F.col("stands").isNull(), "withdrawn")
        .when(F.col("silent_until").eqNullSafe(F.col("was_until")), None)
        .when(F.col("was_until").isNull(), "ended").otherwise("corrected")
    )
    return both.withColumn("change", change).where("change is not null").select(*ALERT, "change")


def run_silent_stations_stream(
    spark: SparkSession, landing: str, out_dir: str, checkpoint_dir: str, quiet_hours: int = 24, files_per_trigger: int = 1,
) -> DataFrame:
    """Process every landed file available now and return the alerts that stand.

    Writes ``alerts/batch=<n>`` and ``changes/batch=<n>`` under ``out_dir``.
    """
    own = stream_session(spark)
    # Sessions are merged before the shuffle, so a busy station sends few rows.
    own.conf.set("spark.sql.sessionWindow.merge.sessions.in.local.partition", "true")
    last = []

    def publish(spells: DataFrame, batch_id: int) -> None:
        session = spells.sparkSession
        path = f"{out_dir}/alerts/batch={batch_id}"
        silences(spells.persist(), quiet_hours).write.mode("overwrite").parquet(path)
        spells.unpersist()
        now = session.read.parquet(path)
        before = session.read.parquet(f"{out_dir}/alerts/batch={batch_id - 1}") if batch_id else now.limit(0)
        alert_changes(before, now).write.mode("overwrite").parquet(f"{out_dir}/changes/batch={batch_id}")
        last[:] = [batch_id]

    query = (
        busy_spells(trip_stream(own, landing, files_per_trigger), quiet_hours)
        .writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    alerts = spark.read.parquet(f"{out_dir}/alerts")
    newest = last[0] if last else alerts.agg(F.max("batch")).first()[0]
    return spark.read.parquet(f"{out_dir}/alerts/batch={newest}")
