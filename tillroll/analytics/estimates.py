"""Chain-wide monthly metrics computed from mergeable sketches and partial aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import LINE_COUNT, Measure, ratio
from tillroll.operators.aggregates import merge_partials
from tillroll.operators.joins import match
from tillroll.reports.naming import (
    filter_named_centers,
    totals_by_dish,
    totals_by_group,
)
from tillroll.storage import checkpoint

# HyperLogLog with 2^14 buckets: a standard error of 0.8%, and nearly exact for small counts.
_BILL_SKETCH = Measure(
    "sketch", "hll_sketch_agg(xxhash64(branch, bill_no), 14)", "hll_union_agg(sketch)"
)

# A quantile's rank error is at most the number of bills divided by this value.
_QUANTILE_ACCURACY = 2000


def estimate_bills_per_group(
    lines: DataFrame, menu: DataFrame, pages: DataFrame
) -> DataFrame:
    """Estimate the chain-wide distinct bill count per month and menu group.

    Distinct counts are not additive, but sketches can be merged, so no bill numbers are shuffled.
    """
    sketches = totals_by_group(
        lines.filter("bill_no IS NOT NULL"), menu, pages, [_BILL_SKETCH]
    )
    groups = checkpoint(
        merge_partials(sketches, ["period", "page_name"], [_BILL_SKETCH])
    )
    estimate = F.hll_sketch_estimate("sketch")
    monthly_totals = merge_partials(groups, ["period"], [_BILL_SKETCH]).select(
        "period", estimate.alias("all_bills")
    )
    return (
        groups.filter("page_name IS NOT NULL")
        .select("period", "page_name", estimate.alias("bills"))
        .join(monthly_totals, "period")
        .withColumn("bill_share", ratio("bills", "all_bills"))
    )


def estimate_bill_quantiles(bills: DataFrame, centers: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile payment amounts per month and center."""
    payments = filter_named_centers(
        match(bills.filter("received IS NOT NULL"), centers, "rev_center")
    )
    quantiles = F.percentile_approx("received", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        payments.groupBy("period", "rc_name")
        .agg(F.count("*").alias("trans"), quantiles.alias("p"))
        .selectExpr(
            "period", "rc_name", "trans", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
        )
    )


def find_frequent_dishes(
    lines: DataFrame, menu: DataFrame, one_in_n: int = 200
) -> DataFrame:
    """Find dishes that account for at least ``1 / one_in_n`` of a month's sold lines.

    Uses exact per-item counts, since they take no more space than a sketch would.
    """
    item_counts = totals_by_dish(lines.filter("quanty > 0"), menu, [LINE_COUNT])
    dish_counts = merge_partials(item_counts, ["period", "descript"], [LINE_COUNT])
    monthly_totals = dish_counts.groupBy("period").agg(
        F.sum("lines").alias("period_lines")
    )
    return dish_counts.join(monthly_totals, "period").filter(
        f"lines * {one_in_n} >= period_lines"
    )
