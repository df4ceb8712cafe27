"""Month arithmetic using only dates, so results are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def day(value: date | None) -> Column:
    """Return a date literal, typed as date even when null."""
    return F.lit(value.isoformat() if value else None).cast("date")


def month_start(when: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(when, "month")


def first_snapshot_from(when: Column | str) -> Column:
    """Return the earliest month start on or after the date."""
    return F.date_add(F.last_day(F.date_sub(when, 1)), 1)


def month_index(when: Column | str) -> Column:
    """Return a month index that is consecutive across years."""
    return F.year(when) * 12 + F.month(when)


def month_diff(start_date: Column | str, end_date: Column | str) -> Column:
    """Count the month boundaries between two dates, e.g. 31 January to 1 February is 1."""
    return month_index(end_date) - month_index(start_date)


def month_sequence(start_month: Column, end_date: Column) -> Column:
    """Return an array of month starts from `start_month` through `end_date`; null if empty.

    `start_month` must be the first day of a month.
    """
    offsets = F.when(
        start_month <= end_date, F.sequence(F.lit(0), month_diff(start_month, end_date))
    )
    return F.transform(offsets, lambda offset: F.add_months(start_month, offset))


def month_label(when: Column | str) -> Column:
    """Format a date as a path-safe label such as 2025-12, or `unknown` if null."""
    label = F.concat(
        F.year(when), F.lit("-"), F.lpad(F.month(when).cast("string"), 2, "0")
    )
    return F.coalesce(label, F.lit("unknown"))
