"""Additional sales breakdowns using table relationships that the six standard reports don't use."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import BILL_TOTALS, LINE_TOTALS, LINE_COUNT, QUANTITY
from tillroll.operators.aggregates import merge_partials, summarize
from tillroll.operators.joins import (
    broadcast_if_small,
    match,
    join_totals,
    union_by_name,
)
from tillroll.reports.naming import totals_by_group
from tillroll.schemas import EXPORT
from tillroll.storage import materialize

BILL_SKEW_THRESHOLD = 10_000


def sales_by_group_type(
    lines: DataFrame, menu: DataFrame, pages: DataFrame, page_types: DataFrame
) -> DataFrame:
    """Aggregate line count, quantity and sales by export and group type, keeping null types."""
    measures = (LINE_COUNT, QUANTITY, *LINE_TOTALS)
    type_lookup = page_types.select(*EXPORT, "page_type", "page_desc")
    joined_df = join_totals(
        totals_by_group(lines, menu, pages, measures), type_lookup, "page_type"
    )
    return merge_partials(joined_df, [*EXPORT, "page_type", "page_desc"], measures)


def payment_names(payment_methods: DataFrame) -> DataFrame:
    """Rename the payment method number to ``pay_type`` to match the join key on bills."""
    return payment_methods.withColumnRenamed("tpago_no", "pay_type")


def sales_by_payment(bills: DataFrame, payment_methods: DataFrame) -> DataFrame:
    """Aggregate bills and revenue by export and payment method. Unknown methods get a null name."""
    method_totals = summarize(bills, [*EXPORT, "pay_type"], BILL_TOTALS)
    joined_df = match(method_totals, payment_names(payment_methods), "pay_type")
    totals = merge_partials(joined_df, [*EXPORT, "pay_type", "tpago_name"], BILL_TOTALS)
    return totals.withColumn("total", F.expr("sales + taxes"))


def lines_with_bills(lines: DataFrame, bills: DataFrame) -> DataFrame:
    """Left join each line item to all records of its bill.

    Spark can split skewed partitions only on the left side of a left join, so bill numbers with
    more than ``BILL_SKEW_THRESHOLD`` records are handled in a separate inner join. If there are no
    skewed keys, each side is shuffled once.
    """
    lines = lines.select(
        *EXPORT, "rec_no", "bill_no", "ref_no", "ord_date", "price_paid"
    )
    bills = bills.filter("bill_no IS NOT NULL").selectExpr(
        *EXPORT,
        "bill_no",
        "rec_no AS bill_rec_no",
        "bill_date",
        "rev_center",
        "pay_type",
    )
    join_keys = [*EXPORT, "bill_no"]
    skewed_keys = materialize(
        bills.groupBy(join_keys)
        .count()
        .filter(F.col("count") > BILL_SKEW_THRESHOLD)
        .drop("count")
    )
    if skewed_keys.isEmpty():
        return match(lines, bills, "bill_no")
    skewed_keys = broadcast_if_small(skewed_keys)
    return union_by_name(
        match(
            lines.join(skewed_keys, join_keys, filter_join_type),
            bills.join(skewed_keys, join_keys, filter_join_type),
            "bill_no",
            join_type,
        )
        for filter_join_type, join_type in [("anti", "left"), ("semi", "inner")]
    ).select(*dict.fromkeys([*lines.columns, *bills.columns]))
