"""Streaming hourly system totals over trip files as they land.

All layouts land in one folder, one file or folder per export, its modification
time the landing time, and one file-source stream takes them in that order. The
stream's schema holds the columns of every layout; a row's values are in the
columns of its own. No watermark is set: a row months late still updates its
hour, and the state holds one row per local hour (about 105,000 for twelve
years), so it stays bounded. Every micro-batch rewrites the complete totals
table, which makes the sink idempotent; with the checkpoint a restart neither
loses nor double-counts a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.operators.trips import hourly_totals
from demandcast.schemas import LANDED_TRIP_LAYOUTS, TRIP_COLUMN_ALIASES, landed_column_name, string_schema
from demandcast.sources.trips import null_if_token

#: The file source skips files this much older than the newest one it has seen; no export is.
OLDEST_FILE = "36500d"
#: Tasks that hold a stream's state. Each writes its changes in every micro-batch, which takes longer than
#: one export's trips, so there are few; the state is small however many trips it sums up.
STATE_TASKS = 4


def stream_session(spark: SparkSession, state_tasks: int = STATE_TASKS) -> SparkSession:
    """A session of its own for a stream, with its own number of shuffle partitions."""
    own = spark.newSession()
    own.conf.set("spark.sql.shuffle.partitions", state_tasks)
    return own


def trip_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Harmonized trip rows streamed from a folder of Parquet trip files of any layout.

    Files hold their layout's landed columns; ``source_file`` is a column or a folder name.
    """
    columns = dict.fromkeys(landed_column_name(f) for fields in LANDED_TRIP_LAYOUTS.values() for f in fields)
    raw = (
        spark.readStream.schema(string_schema([*columns, "source_file"]))
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", OLDEST_FILE)
        .parquet(landing)
    )
    spelled = {c: dict.fromkeys(map(landed_column_name, aliases)) for c, aliases in TRIP_COLUMN_ALIASES.items()}
    return raw.select("source_file", *(F.coalesce(*(null_if_token(F.col(a)) for a in names)).alias(c) for c, names in spelled.items()))


def run_hourly_totals_stream(
    spark: SparkSession, landing: str, sink_dir: str, checkpoint_dir: str,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Process every landed file available now, then return the totals table as written."""
    totals = hourly_totals(trip_stream(stream_session(spark), landing, files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink_dir)

    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(sink_dir).orderBy("date", "hour")
