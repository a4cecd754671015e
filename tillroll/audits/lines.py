"""Data quality checks on item line amounts: tax signs, discounts and refunds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import (
    LINE_AMOUNT,
    LINE_AMOUNT_VAT_ADDED,
    amount,
    ratio,
    count_measure,
)
from tillroll.operators.aggregates import summarize
from tillroll.operators.sequences import asof_join
from tillroll.schemas import EXPORT


def check_tax_signs(lines: DataFrame) -> DataFrame:
    """Return each export's majority tax sign, and its totals with tax subtracted and added."""
    measures = [
        count_measure("same_sign", where="vote > 0"),
        count_measure("opposite_sign", where="vote < 0"),
        count_measure("other_lines", where="vote = 0"),
        amount("total_minus", LINE_AMOUNT),
        amount("total_plus", LINE_AMOUNT_VAT_ADDED),
    ]
    with_sign = lines.withColumn(
        "vote", F.expr("coalesce(sign(raw_price) * sign(vat_adj), 0)")
    )
    convention_sql = """CASE WHEN same_sign > opposite_sign THEN 'positive'
        WHEN same_sign < opposite_sign THEN 'negative' ELSE 'unknown' END"""
    return summarize(with_sign, EXPORT, measures).selectExpr(
        "* EXCEPT (total_minus, total_plus)",
        f"{convention_sql} AS convention",
        "total_minus",
        "total_plus",
    )


def summarize_discounts_and_refunds(lines: DataFrame) -> DataFrame:
    """Aggregate gross sales, discounts, free items and refunds per export."""
    is_sale = "raw_price > 0 AND price_paid IS NOT NULL"
    is_discounted = f"{is_sale} AND price_paid < raw_price"
    is_refund = "raw_price < 0"
    measures = [
        count_measure("sold_lines", where=is_sale),
        amount("gross", "raw_price", where=is_sale),
        count_measure("discounted_lines", where=is_discounted),
        amount("discount", "raw_price - price_paid", where=is_discounted),
        count_measure("free_lines", where=f"{is_sale} AND price_paid = 0"),
        count_measure("refund_lines", where=is_refund),
        amount("refunded", "-price_paid", where=is_refund),
    ]
    totals = summarize(lines, EXPORT, measures)
    return totals.withColumn("discount_rate", ratio("discount", "gross"))


def match_refunds_to_sales(lines: DataFrame) -> DataFrame:
    """Match each refund to the latest prior sale with the same branch, item and price.

    The sale may be in a different month from the refund.
    """
    columns = (*EXPORT, "rec_no", "ref_no", "ord_date")
    refunds = lines.filter("raw_price < 0").select(*columns, "raw_price").distinct()
    sales = lines.filter("raw_price > 0").selectExpr(
        *columns, "-raw_price AS raw_price", "bill_no"
    )
    return asof_join(
        refunds, sales, ["branch", "ref_no", "raw_price"], "sale"
    ).selectExpr(
        *EXPORT,
        "rec_no",
        "ref_no",
        "raw_price",
        "sale.period AS sale_period",
        "sale.rec_no AS sale_rec_no",
        "sale.bill_no AS sale_bill_no",
        "datediff(ord_date, sale.ord_date) AS days_since_sale",
    )
