"""Calendar expressions: weekday names, zone-free hour arithmetic, holiday rules.

All expressions work on DATE and TIMESTAMP_NTZ values and avoid functions
that route through the session time zone, so results are the same in any zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandcast.schemas import MONTH_SHORT, WEEKDAY_NAMES, WEEKDAY_SHORT


def _label(labels: tuple[str, ...], zero_based_index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in labels]), zero_based_index + 1)


def weekday_name(date: Column) -> Column:
    """Full English weekday name, Monday .. Sunday."""
    return _label(WEEKDAY_NAMES, F.weekday(date))


def weekday_name_of(dow: Column) -> Column:
    """Full English weekday name from a Monday-0 weekday number."""
    return _label(WEEKDAY_NAMES, dow)


def weekday_short_of(dow: Column) -> Column:
    """Three-letter weekday label from a Monday-0 weekday number."""
    return _label(WEEKDAY_SHORT, dow)


def month_short_of(month: Column) -> Column:
    """Three-letter month label from a 1-based month number."""
    return _label(MONTH_SHORT, month - 1)


def hour_start(date: Column, hour: Column) -> Column:
    """Local wall-clock timestamp of ``date`` at ``hour`` o'clock (no zone shift)."""
    return F.make_timestamp_ntz(
        F.year(date), F.month(date), F.dayofmonth(date), hour, F.lit(0), F.lit(0)
    )


def hours_between(origin: Column, ts: Column) -> Column:
    """Whole hours from ``origin`` to ``ts`` for hour-aligned wall-clock timestamps."""
    return (
        F.datediff(F.to_date(ts), F.to_date(origin)).cast("long") * 24
        + F.hour(ts) - F.hour(origin)
    )


def timestamp_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of an hour-aligned TIMESTAMP_NTZ, zone-free."""
    return F.substring(ts.cast("string"), 1, 19)


def _nth_weekday(year: Column, month: int, day_abbrev: str, n: int) -> Column:
    first = F.make_date(year, F.lit(month), F.lit(1))
    return F.date_add(F.next_day(F.date_sub(first, 1), day_abbrev), 7 * (n - 1))


def _last_weekday(year: Column, month: int, day_abbrev: str) -> Column:
    last = F.last_day(F.make_date(year, F.lit(month), F.lit(1)))
    return F.next_day(F.date_sub(last, 7), day_abbrev)


def easter_sunday(year: Column) -> Column:
    """Gregorian Easter Sunday (anonymous Gregorian computus) for an integer year."""
    y = year.cast("int")
    a = y % 19
    b = F.floor(y / 100).cast("int")
    c = y % 100
    d = F.floor(b / 4).cast("int")
    e = b % 4
    f = F.floor((b + 8) / 25).cast("int")
    g = F.floor((b - f + 1) / 3).cast("int")
    h = F.pmod(19 * a + b - d - g + 15, F.lit(30))
    i = F.floor(c / 4).cast("int")
    k = c % 4
    l_ = F.pmod(32 + 2 * e + 2 * i - h - k, F.lit(7))
    m = F.floor((a + 11 * h + 22 * l_) / 451).cast("int")
    n = h + l_ - 7 * m + 114
    return F.make_date(y, F.floor(n / 31).cast("int"), (n % 31) + 1)


def holiday_candidates(year: Column) -> Column:
    """Array of (date, holiday_name, priority) candidates for one year.

    Lower priority wins when two rules land on one date. No date is moved to
    an observed weekday. Inauguration Day applies in 2017 and every fourth
    year after it.
    """
    y = year.cast("int")

    def rule(date: Column, name: str, priority: int) -> Column:
        return F.struct(date.alias("date"), F.lit(name).alias("holiday_name"), F.lit(priority).alias("priority"))

    def fixed(month: int, day: int) -> Column:
        return F.make_date(y, F.lit(month), F.lit(day))

    inauguration = F.when((y >= 2017) & (F.pmod(y - 2017, F.lit(4)) == 0), fixed(1, 20))
    return F.array(
        rule(fixed(1, 1), "New Year's Day", 1),
        rule(fixed(6, 19), "Juneteenth", 1),
        rule(fixed(7, 4), "Independence Day", 1),
        rule(fixed(11, 11), "Veterans Day", 1),
        rule(fixed(12, 25), "Christmas Day", 1),
        rule(inauguration, "Inauguration Day", 2),
        rule(_nth_weekday(y, 1, "MO", 3), "Martin Luther King Jr. Day", 3),
        rule(_nth_weekday(y, 2, "MO", 3), "Washington's Birthday", 3),
        rule(_last_weekday(y, 5, "MO"), "Memorial Day", 3),
        rule(_nth_weekday(y, 9, "MO", 1), "Labor Day", 3),
        rule(_nth_weekday(y, 10, "MO", 2), "Columbus Day", 3),
        rule(_nth_weekday(y, 11, "TH", 4), "Thanksgiving Day", 3),
        rule(easter_sunday(y), "Easter", 4),
        rule(fixed(10, 31), "Halloween", 5),
    )
