"""Sales trends over time and across branches.

Bills are pre-aggregated by day or month, so each branch's window partition holds at most one row
per calendar day, regardless of the branch's size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import DATED_IN_PERIOD
from tillroll.functions.measures import (
    BILL_SALES,
    TRANSACTION_COUNT,
    amount,
    ratio,
    count_measure,
)
from tillroll.operators.aggregates import summarize
from tillroll.operators.ordering import running_totals
from tillroll.schemas import EXPORT
from tillroll.storage import checkpoint


def aggregate_daily_sales(bills: DataFrame) -> DataFrame:
    """Sum ``sales`` per branch and ``bill_date``, excluding bills dated outside their period."""
    return summarize(
        bills.filter(DATED_IN_PERIOD), ["branch", "bill_date"], [BILL_SALES]
    )


def compute_daily_trend(bills: DataFrame) -> DataFrame:
    """Compute daily sales per branch with month-to-date, rolling 7-day and 7-day lag values."""
    dated_bills = bills.filter("bill_date IS NOT NULL")
    daily_totals = summarize(
        dated_bills, ["branch", "bill_date"], [TRANSACTION_COUNT, BILL_SALES]
    )
    branch_window = Window.partitionBy("branch").orderBy("day")
    month_window = Window.partitionBy("branch", F.trunc("bill_date", "month")).orderBy(
        "day"
    )
    return daily_totals.withColumn("day", F.unix_date("bill_date")).select(
        *daily_totals.columns,
        F.sum("sales").over(month_window).alias("month_to_date"),
        F.sum("sales").over(branch_window.rangeBetween(-6, 0)).alias("trailing_week"),
        F.sum("sales").over(branch_window.rangeBetween(-7, -7)).alias("week_before"),
    )


def rank_branches(bills: DataFrame) -> DataFrame:
    """Rank branches by monthly sales, with their share of chain sales and rank change.

    The number of branches is unbounded, so the rank is computed as a distributed running count.
    """
    branch_totals = checkpoint(
        summarize(bills, EXPORT, [TRANSACTION_COUNT, BILL_SALES])
    )
    tie_counts = branch_totals.groupBy("period", "sales").count()
    ranks = running_totals(tie_counts, ["period"], [F.desc("sales")], ahead="count")
    chain_totals = summarize(
        branch_totals, ["period"], [amount("chain_sales", "sales")]
    )
    return (
        branch_totals.join(ranks, ["period", "sales"])
        .join(chain_totals, "period")
        .select(
            *branch_totals.columns,
            F.expr("ahead + 1 AS sales_rank"),
            ratio("sales", "chain_sales").alias("share"),
            (_lag_one_month("ahead") - F.col("ahead")).alias("places_gained"),
        )
    )


def compute_like_for_like_growth(bills: DataFrame) -> DataFrame:
    """Compute chain-wide monthly growth over branches that also traded in the previous month."""
    totals = summarize(bills, EXPORT, [BILL_SALES]).withColumn(
        "previous", _lag_one_month("sales")
    )
    is_comparable = "previous IS NOT NULL"
    measures = [
        count_measure("branches"),
        amount("sales", "sales"),
        count_measure("comparable_branches", where=is_comparable),
        amount("comparable_sales", "sales", where=is_comparable),
        amount("previous_sales", "previous"),
    ]
    growth = ratio("comparable_sales - previous_sales", "abs(previous_sales)")
    return summarize(totals, ["period"], measures).withColumn("growth", growth)


def _lag_one_month(column: str) -> Column:
    """Return ``column`` for the same branch in the previous calendar month, or null if missing."""
    branch_window = Window.partitionBy("branch").orderBy("period")
    is_consecutive = F.lag("period").over(branch_window) == F.add_months("period", -1)
    return F.when(is_consecutive, F.lag(column).over(branch_window))
