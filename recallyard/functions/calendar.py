"""Business days and fiscal periods, computed arithmetically to avoid a calendar table join."""

from collections.abc import Collection
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    datediff,
    dayofmonth,
    floor,
    least,
    lit,
    make_date,
    pmod,
    unix_date,
    weekday,
    when,
)

from recallyard.functions.literals import long_array
from recallyard.settings import FIRST_FISCAL_MONTH, HOLIDAYS

Holidays = Collection[tuple[int, int]]

# The Gregorian calendar, including days of the week, repeats after this many years.
CYCLE_YEARS = 400


def is_weekday(day: Column) -> Column:
    """Check whether the date is Monday to Friday. Null input returns null."""
    return weekday(day) < 5


def register_sql_functions(spark: SparkSession) -> None:
    """Register the weekday check as SQL function `is_business_day(date)`. It ignores holidays."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION is_business_day(day DATE) "
        "RETURNS BOOLEAN RETURN weekday(day) < 5"
    )


def _month_day(day: Column) -> Column:
    return F.month(day) * 100 + dayofmonth(day)


def is_working_day(day: Column, holidays: Holidays = HOLIDAYS) -> Column:
    """Check whether the date is a weekday and not an annual (month, day) holiday."""
    return is_weekday(day) & ~_month_day(day).isin(
        [month * 100 + dom for month, dom in holidays]
    )


def _working_day_ordinal(day: Column, holidays: Holidays) -> Column:
    """Count working days from a fixed origin up to and including `day`."""
    days_since_monday = unix_date(day) + 3
    weekday_count = floor(days_since_monday / 7) * 5 + least(weekday(day) + 1, lit(5))

    holidays = sorted(set(holidays))
    holidays_per_year = [
        sum(
            date(CYCLE_YEARS + year, month, dom).weekday() < 5
            for month, dom in holidays
        )
        for year in range(CYCLE_YEARS)
    ]
    year, month_day = F.year(day), _month_day(day)
    holiday_count = floor(year / CYCLE_YEARS) * sum(holidays_per_year)
    holiday_count += long_array(accumulate(holidays_per_year, initial=0))[
        pmod(year, lit(CYCLE_YEARS))
    ]
    for month, dom in holidays:
        on_weekday = is_weekday(make_date(year, lit(month), lit(dom)))
        holiday_count += ((month_day >= month * 100 + dom) & on_weekday).cast("int")
    return weekday_count - holiday_count


def working_days_between(
    start: Column, end: Column, holidays: Holidays = HOLIDAYS
) -> Column:
    """Count working days from `start` (exclusive) to `end` (inclusive) in constant time per row.

    Returns 0 if `end` is not after `start`, and null if either is null.
    """
    elapsed = _working_day_ordinal(end, holidays) - _working_day_ordinal(
        start, holidays
    )
    return when(end > start, elapsed).when(end <= start, 0).cast("bigint")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar days from `start` to `end`. The result is negative if `end` is earlier."""
    return datediff(end, start).cast("bigint")


def month_number(day: Column) -> Column:
    """Return the months since January of year 0, for integer arithmetic and comparisons."""
    return F.year(day) * 12 + F.month(day) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month with the given index. See `month_number`."""
    return make_date(
        floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), lit(1)
    )


def fiscal_year(day: Column, first_month: int = FIRST_FISCAL_MONTH) -> Column:
    """Return the fiscal year, identified by the calendar year in which it ends."""
    return F.year(add_months(day, (13 - first_month) % 12)).cast("bigint")


def fiscal_month(day: Column, first_month: int = FIRST_FISCAL_MONTH) -> Column:
    """Return the fiscal month, from 1 to 12."""
    return (pmod(F.month(day) - first_month, lit(12)) + 1).cast("bigint")


def fiscal_quarter(day: Column, first_month: int = FIRST_FISCAL_MONTH) -> Column:
    """Return the fiscal quarter, from 1 to 4."""
    return ceil(fiscal_month(day, first_month) / 3)
