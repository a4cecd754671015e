"""Build individual reports from the tables under an input root.

The six standard reports are also written as dated CSV to ``outputs``, by default a trial folder.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.reports import breakdowns, layouts, sales
from tillroll.reports.lookups import branch_lookups, center_lookup, group_lookup
from tillroll.reports.stored import publish_report
from tillroll.schemas import EXPORT
from tillroll.sinks.outputs import Outputs
from tillroll.sources.inputs import (
    read_for_aggregation,
    read_sheets,
    read_table,
    read_tables,
)
from tillroll.sources.paths import staged_files
from tillroll.sources.staged import read_complete_exports


def group_sales(
    spark: SparkSession, root: str, outputs: Outputs | None = None
) -> DataFrame:
    """Return every line item with its name, menu group and amount, numbered in file order."""
    detail = sales.group_sales(*read_tables(spark, root, "sdet", "menu", "pos_pages"))
    return publish_report(layouts.GROUP_SALES, detail, outputs or Outputs.trial(spark))


def rc_sales(
    spark: SparkSession, root: str, outputs: Outputs | None = None
) -> DataFrame:
    """Return every bill with its revenue center name, payment and taxes, numbered in file order."""
    detail = sales.rc_sales(*read_tables(spark, root, "sls", "revcent"))
    return publish_report(layouts.RC_SALES, detail, outputs or Outputs.trial(spark))


def item_sales_group(
    spark: SparkSession, root: str, outputs: Outputs | None = None
) -> DataFrame:
    """Return sales, taxes and total per branch, month and menu group."""
    summary = sales.item_sales_group(_group_totals(spark, root))
    return publish_report(
        layouts.ITEM_SALES_GROUP, summary, outputs or Outputs.trial(spark)
    )


def item_sales_rc(
    spark: SparkSession, root: str, outputs: Outputs | None = None
) -> DataFrame:
    """Return bill count, sales, taxes, total and averages per branch, month and revenue center."""
    summary = sales.item_sales_rc(*read_tables(spark, root, "sls", "revcent"))
    return publish_report(
        layouts.ITEM_SALES_RC, summary, outputs or Outputs.trial(spark)
    )


def sumif_rc(
    spark: SparkSession, root: str, outputs: Outputs | None = None
) -> DataFrame:
    """Return the total per branch, month and simplified revenue center, using the shared lookup."""
    bills, centers, lookup_df = read_tables(spark, root, "sls", "revcent", "rc_lookup")
    summary = sales.sumif_rc(
        sales.item_sales_rc(bills, centers), center_lookup(lookup_df)
    )
    return publish_report(layouts.SUMIF_RC, summary, outputs or Outputs.trial(spark))


def sumif_grp(
    spark: SparkSession, root: str, outputs: Outputs | None = None
) -> DataFrame:
    """Return sales per branch, month and simplified menu group, using the shared lookup."""
    lookup = group_lookup(read_table(spark, root, "group_lookup"))
    summary = sales.sumif_grp(_group_totals(spark, root), lookup)
    return publish_report(layouts.SUMIF_GRP, summary, outputs or Outputs.trial(spark))


def sumif_own_lookups(
    spark: SparkSession, root: str, outputs: Outputs | None = None
) -> DataFrame:
    """Return sales per simplified menu group, preferring branch workbooks to the shared lookup."""
    lookups = branch_lookups(spark, root, outputs or Outputs.trial(spark))
    return sales.sumif_grp(_group_totals(spark, root), lookups.groups)


def staged_group_sales_vat_added(spark: SparkSession, root: str) -> DataFrame:
    """Build the line-item report from staged CSV, with VAT added instead of subtracted."""
    report = layouts.GROUP_SALES
    staged = staged_files(read_sheets(spark, root))
    line_items, menu, pages = read_complete_exports(staged, report.needs).values()
    with_source_row_no = line_items.withColumn("rec_no", line_items["row_no"])
    detail = sales.group_sales(with_source_row_no, menu, pages, add_vat=True)
    return (
        detail.rows()
        .withColumnRenamed("rec_no", "row_no")
        .select(*EXPORT, *report.columns)
    )


def sales_by_group_type(spark: SparkSession, root: str) -> DataFrame:
    """Return quantity and sales per branch, month and group type, such as kitchen or cellar."""
    tables = read_for_aggregation(spark, root, "sdet", "menu", "pos_pages", "pagetype")
    return breakdowns.sales_by_group_type(*tables)


def sales_by_payment(spark: SparkSession, root: str) -> DataFrame:
    """Return bill count and amount received per branch, month and payment method."""
    return breakdowns.sales_by_payment(*read_tables(spark, root, "sls", "tipopag"))


def lines_with_bills(spark: SparkSession, root: str) -> DataFrame:
    """Return every line item with its bill's date, revenue center and payment method."""
    return breakdowns.lines_with_bills(*read_tables(spark, root, "sdet", "sls"))


def _group_totals(spark: SparkSession, root: str) -> DataFrame:
    return sales.group_totals(
        *read_for_aggregation(spark, root, "sdet", "menu", "pos_pages")
    )
