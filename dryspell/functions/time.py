"""Date and timestamp expressions: day bases, valid months, run timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The reference period's first hindcast year; its calendar gives every day count.
DAY_BASIS_YEAR = 1991


def days_in_month(date: Column) -> Column:
    return F.dayofmonth(F.last_day(date))


def basis_days(init_date: Column, forecast_month: Column) -> Column:
    """Days of calendar month ((m + fm - 2) mod 12) + 1 in 1991, m the init month.

    Both streams share this basis and the year never rolls over.
    """
    month = F.pmod(F.month(init_date) + forecast_month - 2, F.lit(12)) + 1
    return days_in_month(F.make_date(F.lit(DAY_BASIS_YEAR), month, F.lit(1)))


def rate_to_mm(tprate: Column, days: Column) -> Column:
    """Metres per second to millimetres over ``days`` days."""
    return tprate * days * 24 * 60 * 60 * 1000


def valid_date(init_date: Column, lead_time: Column) -> Column:
    return F.add_months(init_date, lead_time)


def month_label(date: Column) -> Column:
    """'Mar, 2024' style label."""
    return F.date_format(date, "MMM, yyyy")


def days_3m(date: Column) -> Column:
    return F.datediff(F.add_months(F.trunc(date, "month"), 3), F.trunc(date, "month"))


def parse_month(text: Column) -> Column:
    """'YYYY-MM' to the first day of that month."""
    return F.to_date(F.concat(F.trim(text), F.lit("-01")))


def move_to_month(ts: Column, month_start: Column) -> Column:
    """Keep day and time of ``ts`` in the month of ``month_start``, clamping the day.

    Uses timestamp month arithmetic, which clamps to the month's end
    (2024-01-31 10:00 moved to 2024-02 gives 2024-02-29 10:00). Needs a UTC session.
    """
    delta = (F.year(month_start) * 12 + F.month(month_start)) - (F.year(ts) * 12 + F.month(ts))
    return F.timestamp_add("MONTH", delta, ts)


def iso_seconds(ts: Column) -> Column:
    """yyyy-MM-ddTHH:mm:ss in the session zone (UTC in these jobs)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
