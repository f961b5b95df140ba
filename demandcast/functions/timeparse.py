"""Row-by-row parsing of local wall-clock trip times, as native expressions.

Trip exports wrote start times in several textual formats over the years. Each
row is recognised by its own shape (no per-file format guess), brought into
ISO order and cast leniently, so impossible calendar values become null instead
of failing the job. Results are TIMESTAMP_NTZ: local wall-clock time, never
shifted by a session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date and time: seconds and an optional fraction of 1 to 9 digits after a space, minutes or seconds after a T.
ISO = r"^\d{4}-\d{2}-\d{2}(?: \d{2}:\d{2}:\d{2}(?:\.\d{1,9})?|T\d{2}:\d{2}(?::\d{2})?)\z"
# US order M/d/yyyy H:mm[:ss], month/day/hour with one or two digits.
US_ORDER = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}:\d{2}(?::\d{2})?)\z"


def castable_time_text(text: Column) -> Column:
    """A recognised time text with its date in ISO order, as the cast to a timestamp takes it; null otherwise.

    Kept short on purpose: Java only compiles methods up to a certain size, and Spark puts
    this expression into one method with the rest of a scan.
    """
    return F.when(text.rlike(ISO), text).when(text.rlike(US_ORDER), F.regexp_replace(text, US_ORDER, "$3-$1-$2 $4"))


def parse_wallclock(text: Column) -> Column:
    """Parse trip time text to TIMESTAMP_NTZ; null when the shape or the calendar is invalid."""
    return castable_time_text(text).try_cast("timestamp_ntz")


def parse_weather_hour(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm`` weather hours strictly: a bad value fails the job."""
    return F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd'T'HH:mm"))
