"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, date_format, expr, when

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


def epoch_ms_to_utc_date(epoch_ms: str) -> Column:
    return expr(f"date_from_unix_date(int(floor({epoch_ms} / {DAY_MS})))")


def format_year_month(date: str) -> Column:
    return date_format(date, "yyyy-MM")


def parse_iso_date(text: str) -> Column:
    """Parse a strict YYYY-MM-DD string as a valid date in year 0001 or later; return null otherwise."""
    column = col(text)
    return when(column.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"), column.try_cast("date"))
