"""Data quality checks on bills: line reconciliation, numbering gaps and date coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.analytics.trends import aggregate_daily_sales
from tillroll.functions.dates import DATED_IN_PERIOD, DAYS_BETWEEN_RUNS
from tillroll.functions.measures import (
    BILL_TOTALS,
    TRANSACTION_COUNT,
    amount,
    max_measure,
    count_measure,
)
from tillroll.operators.aggregates import summarize
from tillroll.operators.joins import union_by_name
from tillroll.operators.sequences import find_gaps
from tillroll.schemas import EXPORT


def reconcile_bills_with_lines(lines: DataFrame, bills: DataFrame) -> DataFrame:
    """Return bills that are missing, duplicated, have no lines or don't match their line total."""
    combined = union_by_name(
        [
            lines.selectExpr(*EXPORT, "bill_no", "price_paid", "true AS is_line"),
            bills.selectExpr(*EXPORT, "bill_no", "received", "false AS is_line"),
        ]
    )
    measures = [
        count_measure("line_rows", where="is_line"),
        count_measure("bill_rows", where="NOT is_line"),
        amount("paid", "price_paid"),
        amount("received", "received"),
    ]
    finding_sql = """CASE
        WHEN bill_rows = 0 THEN 'no_bill'
        WHEN line_rows = 0 THEN 'no_lines'
        WHEN bill_rows > 1 THEN 'repeated_bill'
        WHEN received <> paid THEN 'amount_differs' END"""
    return (
        summarize(
            combined.filter("bill_no IS NOT NULL"), [*EXPORT, "bill_no"], measures
        )
        .selectExpr(
            *EXPORT,
            "bill_no",
            f"{finding_sql} AS finding",
            *(measure.name for measure in measures),
            "received - paid AS difference",
        )
        .filter("finding IS NOT NULL")
    )


def check_tax_in_payments(lines: DataFrame, bills: DataFrame) -> DataFrame:
    """Infer whether each export's payments include tax, and how much tax is double-counted.

    The revenue center reports add taxes to payments, which double-counts them if the POS already
    included them. The convention is decided by the majority of taxed, non-duplicated bills:
    ``included`` if the payment equals the line total, ``excluded`` if payment plus taxes does.
    """
    line_totals = summarize(lines, [*EXPORT, "bill_no"], [amount("paid", "price_paid")])
    bill_totals = summarize(bills, [*EXPORT, "bill_no"], BILL_TOTALS)
    is_eligible = "trans = 1 AND taxes <> 0"
    measures = [
        count_measure("included", where=f"{is_eligible} AND sales = paid"),
        count_measure("excluded", where=f"{is_eligible} AND sales + taxes = paid"),
        amount("taxes", "taxes"),
    ]
    convention_sql = """CASE WHEN included > excluded THEN 'included'
        WHEN included < excluded THEN 'excluded' ELSE 'unknown' END"""
    joined = bill_totals.join(line_totals, [*EXPORT, "bill_no"], "left")
    return summarize(joined, EXPORT, measures).selectExpr(
        "*",
        f"{convention_sql} AS convention",
        "IF(included > excluded, taxes, 0) AS counted_twice",
    )


def find_bill_number_gaps(bills: DataFrame) -> DataFrame:
    """Return the ranges of missing bill numbers between each export's minimum and maximum."""
    gaps = find_gaps(bills, EXPORT, "bill_no")
    return gaps.withColumn("missing", F.expr("last_missing - first_missing + 1"))


def late_arrivals(bills: DataFrame) -> DataFrame:
    """Count the bills per export that missed their weekly run or have an implausible date."""
    is_late = f"delay > {DAYS_BETWEEN_RUNS}"
    measures = [
        TRANSACTION_COUNT,
        count_measure("undated", where="bill_date IS NULL"),
        count_measure("late", where=is_late),
        amount("late_sales", "received", where=is_late),
        count_measure("future", where="delay < 0"),
        count_measure("outside_period", where=f"NOT {DATED_IN_PERIOD}"),
        max_measure("max_delay", "delay"),
    ]
    with_delay = bills.withColumn("delay", F.datediff("upload_date", "bill_date"))
    return summarize(with_delay, EXPORT, measures)


def find_trading_gaps(bills: DataFrame) -> DataFrame:
    """Return the date ranges with no bills between consecutive trading days of each branch."""
    previous_date = F.lag("bill_date").over(
        Window.partitionBy("branch").orderBy("bill_date")
    )
    return (
        aggregate_daily_sales(bills)
        .withColumn("gap_start", F.date_add(previous_date, 1))
        .filter("gap_start < bill_date")
        .selectExpr(
            "branch",
            "gap_start",
            "date_sub(bill_date, 1) AS gap_end",
            "datediff(bill_date, gap_start) AS days",
        )
    )


def find_outlier_days(
    bills: DataFrame, min_samples: int = 8, mad_threshold: int = 5
) -> DataFrame:
    """Return days with outlier sales, based on the median absolute deviation (MAD).

    A day is an outlier if it is more than ``mad_threshold`` MADs from the branch's median for that
    weekday. Medians are computed in cents, where halves and quarters are exact in floating point,
    so that a day exactly on the threshold is classified correctly.
    """
    window = Window.partitionBy("branch", "weekday")
    return (
        aggregate_daily_sales(bills)
        .withColumns(
            {"weekday": F.weekday("bill_date"), "cents": F.expr("double(sales * 100)")}
        )
        .withColumns(
            {
                "peers": F.count("*").over(window),
                "middle": F.median("cents").over(window),
            }
        )
        .withColumn("deviation", F.expr("median(abs(cents - middle))").over(window))
        .filter(f"peers >= {min_samples} AND deviation > 0")
        .filter(f"abs(cents - middle) > {mad_threshold} * deviation")
        .selectExpr(
            "branch",
            "bill_date",
            "sales",
            "middle / 100 AS usual",
            "deviation / 100 AS spread",
            "(cents - middle) / deviation AS score",
        )
    )
