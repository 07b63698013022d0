"""The date dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_format, date_from_unix_date, sequence, year

from recallyard.functions import calendar
from recallyard.settings import FIRST_FISCAL_MONTH, HOLIDAYS


def build_date_dimension(
    df: DataFrame,
    date_col: str,
    holidays: calendar.Holidays = HOLIDAYS,
    first_fiscal_month: int = FIRST_FISCAL_MONTH,
) -> DataFrame:
    """Build one row per day for the full calendar years spanning the date range of `date_col`."""
    if not 1 <= first_fiscal_month <= 12:
        raise ValueError(f"{first_fiscal_month} is not a month")
    years_df = df.agg(
        sequence(year(F.min(date_col)), year(F.max(date_col))).alias("years")
    )
    days_df = years_df.selectExpr("explode(years) AS year").selectExpr(
        "explode(sequence(unix_date(make_date(year, 1, 1)), unix_date(make_date(year, 12, 31)))) n"
    )
    day = date_from_unix_date("n")
    return days_df.select(
        date_format(day, "yyyyMMdd").cast("bigint").alias("date_key"),
        day.alias("full_date"),
        date_format(day, "EEEE").alias("day_of_week"),
        calendar.is_working_day(day, holidays).alias("is_business_day"),
        calendar.fiscal_year(day, first_fiscal_month).alias("fiscal_year"),
        calendar.fiscal_quarter(day, first_fiscal_month).alias("fiscal_quarter"),
        calendar.fiscal_month(day, first_fiscal_month).alias("fiscal_month"),
        date_format(day, "MMMM").alias("month_name"),
        date_format(day, "yyyy-MM").alias("year_month"),
    )
