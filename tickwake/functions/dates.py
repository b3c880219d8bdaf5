"""Date expressions. They avoid timestamps, so results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_number(date: Column) -> Column:
    """Return a sequential month index: the number of months since January of year 0."""
    return F.year(date) * 12 + F.month(date) - 1


def month_label(month_index: Column) -> Column:
    """Format a :func:`month_number` as ``yyyy-MM``."""
    return F.format_string("%04d-%02d", F.floor(month_index / 12), month_index % 12 + 1)


def days_between(start_date: Column, end_date: Column) -> Column:
    """Return the array of dates strictly between two dates, or null if there are none."""
    epoch_days = F.sequence(F.unix_date(start_date) + 1, F.unix_date(end_date) - 1)
    return F.when(
        F.datediff(end_date, start_date) > 1,
        F.transform(epoch_days, F.date_from_unix_date),
    )


def is_weekday(date: Column) -> Column:
    """Return whether a date falls on Monday through Friday."""
    return F.weekday(date) < 5
