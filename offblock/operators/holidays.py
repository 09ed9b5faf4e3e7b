"""A rule-based calendar of observed holidays."""

from calendar import SATURDAY, SUNDAY, monthrange
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import MINYEAR, date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    broadcast,
    col,
    date_add,
    from_json,
    lit,
    sequence,
)

from offblock.functions.labels import flag
from offblock.sources.tables import create_literal_table


@dataclass(frozen=True)
class FixedHoliday:
    """A holiday on a fixed date, observed on the nearest weekday."""

    name: str
    month: int
    day: int
    since: int = MINYEAR

    def observed(self, year: int) -> date:
        day = date(year, self.month, self.day)
        return day + timedelta({SATURDAY: -1, SUNDAY: 1}.get(day.weekday(), 0))


@dataclass(frozen=True)
class WeekdayHoliday:
    """A holiday on the nth occurrence of a weekday in a month; -1 is the last."""

    name: str
    month: int
    weekday: int
    nth: int
    since: int = MINYEAR

    def observed(self, year: int) -> date:
        first_weekday, days_in_month = monthrange(year, self.month)
        days = range(1 + (self.weekday - first_weekday) % 7, days_in_month + 1, 7)
        return date(year, self.month, days[self.nth - 1 if self.nth > 0 else self.nth])


def build_calendar_table(
    spark: SparkSession,
    start: date,
    end: date,
    rules: Sequence[FixedHoliday | WeekdayHoliday],
    radius_days: int,
) -> DataFrame:
    """Build one row per ``calendar_date`` with the 0/1 flags ``holiday`` and ``near_holiday``."""
    offsets = [(day - start).days for day in _observed_days(start, end, rules)]
    holidays = from_json(lit(str(offsets)), "array<int>")
    day = col("id").cast("int")
    nearby_days = sequence(day - radius_days, day + radius_days)
    return spark.range(0, (end - start).days + 1, numPartitions=1).select(
        date_add(lit(start), day).alias("calendar_date"),
        flag(array_contains(holidays, day)).alias("holiday"),
        flag(arrays_overlap(holidays, nearby_days)).alias("near_holiday"),
    )


def days_around_holidays(
    spark: SparkSession,
    start: date,
    end: date,
    rules: Sequence[FixedHoliday | WeekdayHoliday],
    radius_days: int,
) -> DataFrame:
    """Return each ``calendar_date`` near a holiday, with the nearest ``holiday_name`` and ``day_offset``."""
    offsets_farthest_first = sorted(
        range(-radius_days, radius_days + 1), key=abs, reverse=True
    )
    holiday_by_date = {
        day + timedelta(offset): {"holiday_name": name, "day_offset": offset}
        for offset in offsets_farthest_first
        for day, name in _observed_days(start, end, rules).items()
    }
    rows = [
        {"calendar_date": day, **holiday} for day, holiday in holiday_by_date.items()
    ]
    return create_literal_table(
        spark, rows, "calendar_date date, holiday_name string, day_offset int"
    )


def join_calendar(events: DataFrame, calendar: DataFrame, day: Column) -> DataFrame:
    """Left-join the calendar's flags, null outside its range. At one row per day it is safe to broadcast."""
    joined = events.join(broadcast(calendar), day == col("calendar_date"), "left")
    return joined.drop("calendar_date")


def _observed_days(
    start: date, end: date, rules: Sequence[FixedHoliday | WeekdayHoliday]
) -> dict[date, str]:
    """Map observed dates to holiday names, from the year before ``start`` to the year after ``end``."""
    years = range(start.year - 1, end.year + 2)
    return {
        rule.observed(year): rule.name
        for year in years
        for rule in rules
        if year >= rule.since
    }
