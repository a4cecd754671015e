"""Sales metrics by channel (revenue center)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import week_start
from tillroll.functions.measures import (
    BILL_TOTALS,
    LINE_COUNT,
    SALES_VAT,
    BILL_SALES,
    TRANSACTION_COUNT,
    amount,
    ratio,
)
from tillroll.operators.aggregates import merge_partials, subtotals
from tillroll.operators.joins import match, join_within_exports
from tillroll.reports.breakdowns import payment_names
from tillroll.reports.lookups import center_lookup
from tillroll.reports.naming import (
    filter_named_centers,
    latest_bill_records,
    totals_by_center,
    totals_by_group,
)
from tillroll.schemas import EXPORT

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def compute_weekly_mix(
    bills: DataFrame, centers: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Compute weekly sales per branch and simplified center, with their share of the week."""
    week = week_start("bill_date").alias("week_start")
    totals = totals_by_center(
        bills.filter("bill_date IS NOT NULL"), centers, BILL_TOTALS, [week]
    )
    keys = ["branch", "week_start", "simple_revcent"]
    return (
        merge_partials(
            center_lookup(lookup).categorize(filter_named_centers(totals)),
            keys,
            BILL_TOTALS,
        )
        .withColumn("total", F.expr("sales + taxes"))
        .withColumn(
            "week_total",
            F.sum("total").over(Window.partitionBy("branch", "week_start")),
        )
        .select(*keys, "trans", "total", ratio("total", "week_total").alias("share"))
    )


def build_payment_cube(
    bills: DataFrame, centers: DataFrame, methods: DataFrame
) -> DataFrame:
    """Build a cube of chain-wide monthly sales by revenue center and payment method."""
    measures = (TRANSACTION_COUNT, BILL_SALES)
    totals = totals_by_center(bills, centers, measures, ["pay_type"])
    grouping_sets = {
        "both": ("period", "rc_name", "tpago_name"),
        "center": ("period", "rc_name"),
        "method": ("period", "tpago_name"),
        "all": ("period",),
    }
    cube = subtotals(
        match(totals, payment_names(methods), "pay_type"), grouping_sets, measures
    )
    average = ratio("sales", "trans").alias("trans_average")
    return cube.select(
        "period", "level", "rc_name", "tpago_name", "trans", "sales", average
    )


def pivot_sales_by_weekday(bills: DataFrame, centers: DataFrame) -> DataFrame:
    """Pivot each center's monthly sales into one column per weekday, plus one for undated bills."""
    measures = [
        *(
            amount(day, "received", f"weekday(bill_date) = {n}")
            for n, day in enumerate(WEEKDAYS)
        ),
        amount("undated", "received", "bill_date IS NULL"),
    ]
    totals = filter_named_centers(totals_by_center(bills, centers, measures))
    return merge_partials(totals, [*EXPORT, "rev_center", "rc_name"], measures)


def aggregate_sales_by_category(
    lines: DataFrame,
    bills: DataFrame,
    menu: DataFrame,
    pages: DataFrame,
    centers: DataFrame,
    group_lookup: DataFrame,
    rc_lookup: DataFrame,
) -> DataFrame:
    """Aggregate chain-wide monthly sales by simplified group and center, keeping unmatched lines.

    Each line gets the center of its bill's latest record. Only that join runs at line-item grain;
    the others run on aggregates.
    """
    lines_with_center = join_within_exports(_join_revenue_centers, lines, bills)
    measures = (LINE_COUNT, SALES_VAT)
    totals = totals_by_group(
        lines_with_center, menu, pages, measures, also_by=["rev_center"]
    )
    totals = match(totals, centers, "rev_center", nulls_match=False)
    by_name = merge_partials(totals, ["period", "page_name", "rc_name"], measures)
    by_name = match(by_name, group_lookup, "page_name", scope=()).join(
        rc_lookup, "rc_name", "left"
    )
    return merge_partials(
        by_name, ["period", "simple_group", "simple_revcent"], measures
    )


def _join_revenue_centers(
    lines: DataFrame, bills: DataFrame, scope: Sequence[str]
) -> DataFrame:
    return match(
        lines,
        latest_bill_records(bills, "rev_center", scope=scope),
        "bill_no",
        scope=scope,
    )
