"""Price-volume analysis of month-over-month changes in each branch's item sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import QUANTITY, amount, unit_price
from tillroll.operators.aggregates import summarize
from tillroll.schemas import EXPORT

_ITEM_KEYS = (*EXPORT, "ref_no")


def sales_bridge(lines: DataFrame) -> DataFrame:
    """Decompose each export's sales change into price, volume, new-item and lost-item effects.

    An item sold in both months is revalued at its current quantity and previous price, rounded to
    the cent. The volume effect is that value minus previous sales, and the price effect is current
    sales minus that value, so the components reconcile exactly. Refunds, free items and months
    that follow a month without sales are excluded.
    """
    sold_lines = lines.filter("ref_no IS NOT NULL AND quanty > 0 AND raw_price > 0")
    stack_expr = (
        "stack(2, period, true, add_months(period, 1), false) AS (period, later)"
    )
    stacked = summarize(
        sold_lines, _ITEM_KEYS, [QUANTITY, amount("sales", "raw_price")]
    ).selectExpr("branch", "ref_no", "quantity", "sales", stack_expr)
    period_measures = [
        amount(f"{prefix}{metric}", metric, condition)
        for prefix, condition in [("", "later"), ("previous_", "NOT later")]
        for metric in ("quantity", "sales")
    ]
    revalued = F.when(
        F.expr("quantity > 0 AND previous_quantity > 0"),
        unit_price("quantity * previous_sales", "previous_quantity"),
    )
    bridge_measures = [
        amount("previous_sales", "previous_sales"),
        amount("price_effect", "sales - at_old_prices"),
        amount("volume_effect", "at_old_prices - previous_sales"),
        amount("new_item_sales", "sales", where="previous_quantity = 0"),
        amount("lost_item_sales", "previous_sales", where="quantity = 0"),
        amount("sales", "sales"),
    ]
    items = summarize(stacked, _ITEM_KEYS, period_measures).withColumn(
        "at_old_prices", revalued
    )
    return summarize(items, EXPORT, bridge_measures).filter(
        "previous_sales > 0 AND sales > 0"
    )
