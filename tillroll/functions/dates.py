"""Date helpers for the chain's reporting months and weeks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_BETWEEN_RUNS = 7

# SQL predicate: the bill date falls within the bill's reporting month.
DATED_IN_PERIOD = "trunc(bill_date, 'month') = trunc(period, 'month')"


def week_start(date_column: str) -> Column:
    """Return the Sunday on or before the date in ``date_column``."""
    return F.expr(f"date_sub({date_column}, dayofweek({date_column}) - 1)")


def format_month_code(period_column: str) -> Column:
    """Format a period as the ``MMYY`` code used in file and folder names."""
    return F.date_format(period_column, "MMyy")


def parse_period(month_code: Column | str) -> Column:
    """Parse an ``MMYY`` code as the first day of that month in 20YY, or null if invalid.

    A full date string is parsed as is.
    """
    return F.regexp_replace(month_code, r"^(\d\d)(\d\d)$", "20$2-$1-01").try_cast(
        "date"
    )
