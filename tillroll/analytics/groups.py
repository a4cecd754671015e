"""Sales by menu group across branches and months. Groups with the same name are merged."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import (
    LINE_AMOUNT,
    LINE_TOTALS,
    amount,
    ratio,
    count_measure,
)
from tillroll.operators.aggregates import merge_partials, subtotals, summarize
from tillroll.operators.joins import union_by_name
from tillroll.reports.naming import filter_named_groups, totals_by_group
from tillroll.schemas import EXPORT


def build_sales_rollup(
    lines: DataFrame, menu: DataFrame, pages: DataFrame
) -> DataFrame:
    """Roll up menu group sales with subtotals per branch, group and month, and a grand total."""
    totals = filter_named_groups(totals_by_group(lines, menu, pages, LINE_TOTALS))
    # Add a row of zeros with null keys so that empty input still produces a grand total.
    zero_row = merge_partials(totals.limit(0), [], LINE_TOTALS)
    grouping_sets = {
        "branch_group": ("period", "branch", "group_name"),
        "branch": ("period", "branch"),
        "group": ("period", "group_name"),
        "period": ("period",),
        "all": (),
    }
    partials = union_by_name(
        [totals.withColumnRenamed("page_name", "group_name"), zero_row]
    )
    return subtotals(partials, grouping_sets, LINE_TOTALS).filter(
        "period IS NOT NULL OR level = 'all'"
    )


def growth(lines: DataFrame, menu: DataFrame, pages: DataFrame) -> DataFrame:
    """Compute month-over-month growth per menu group, for branches with sales in both months.

    Each total is emitted for both its own month and the next, which handles new and discontinued
    groups without an outer join.
    """
    totals = filter_named_groups(
        totals_by_group(lines, menu, pages, [amount("total", LINE_AMOUNT)])
    )
    stacked = totals.selectExpr(
        "branch",
        "page_name AS group_name",
        "total",
        "stack(2, period, true, add_months(period, 1), false) AS (period, own)",
    )
    measures = [
        amount("total", "total", where="own"),
        amount("previous_total", "total", where="NOT own"),
        count_measure("now", where="own"),
        count_measure("before", where="NOT own"),
    ]
    window = Window.partitionBy(*EXPORT)
    sold_in_both_months = (F.max("now").over(window) > 0) & (
        F.max("before").over(window) > 0
    )
    return (
        summarize(stacked, [*EXPORT, "group_name"], measures)
        .withColumn("compared", sold_in_both_months)
        .filter("compared")
        .drop("now", "before", "compared")
        .withColumn("change", F.expr("total - previous_total"))
        .withColumn("growth", ratio("change", "abs(previous_total)"))
    )
