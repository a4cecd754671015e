"""Audit queries over the tables and uploads under an input root."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.audits import (
    bills,
    categories,
    contents,
    deliveries,
    keys,
    lines,
    restatements,
)
from tillroll.operators.joins import union_by_name
from tillroll.reports.layouts import REPORTED_KINDS
from tillroll.reports.lookups import shared_lookups
from tillroll.schemas import SDET, SLS
from tillroll.sinks.outputs import Outputs
from tillroll.sources.dbf_headers import catalog_uploads
from tillroll.sources.inputs import (
    read_for_sorting,
    read_for_aggregation,
    read_loaded,
    read_loaded_for_aggregation,
    read_sheets,
    read_table,
    read_tables,
    read_uploads,
)
from tillroll.sources.workbooks import parse_workbooks, extract_workbook_entries


def dbf_file_check(
    spark: SparkSession, root: str, outputs: Outputs | None = None
) -> DataFrame:
    """Return the validation status of every upload and copy invalid files to quarantine."""
    uploads = read_uploads(spark, root)
    deliveries.quarantine_files(uploads, outputs or Outputs.trial(spark))
    return deliveries.check_files(uploads)


def dbf_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Summarize the field definitions in the DBF headers to show schema drift across branches."""
    return deliveries.summarize_field_definitions(read_uploads(spark, root))


def delivery_completeness(spark: SparkSession, root: str) -> DataFrame:
    """List each branch's outstanding tables and whether they block the master report."""
    catalog = catalog_uploads(read_uploads(spark, root))
    return deliveries.find_outstanding_tables(
        catalog, read_table(spark, root, "branches")
    )


def weekly_increments(spark: SparkSession, root: str) -> DataFrame:
    """Compute the deltas between cumulative bill uploads, so that weeks can be summed."""
    return deliveries.compute_delivery_increments(read_uploads(spark, root, [SLS]))


def delivery_changes(spark: SparkSession, root: str) -> DataFrame:
    """Find item lines that were altered or voided after being reported."""
    return deliveries.find_changed_lines(read_uploads(spark, root, [SDET]))


def restated_months(spark: SparkSession, root: str) -> DataFrame:
    """Find the group and center summary totals that a re-uploaded month would change."""
    uploads = read_uploads(spark, root, REPORTED_KINDS)
    return restatements.find_restatements(
        uploads, read_loaded_for_aggregation(spark, root, REPORTED_KINDS)
    )


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Count null and orphan values for the six foreign keys between the POS tables."""
    return keys.find_orphan_keys(read_loaded(spark, root))


def repeated_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    """Find duplicate item, group and center keys, which inflate reported sales."""
    return keys.find_duplicate_keys(read_loaded(spark, root, REPORTED_KINDS))


def unmapped_names(spark: SparkSession, root: str) -> DataFrame:
    """Find group and center names not mapped by the shared lookups, with their amounts."""
    tables = read_for_aggregation(
        spark, root, "sdet", "sls", "menu", "pos_pages", "revcent"
    )
    return categories.unmapped_names(*tables, shared_lookups(spark, root))


def lookup_name_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Suggest the closest entry for each group name missing from the shared lookup."""
    return categories.suggest_group_names(
        *read_tables(spark, root, "pos_pages", "group_lookup")
    )


def lookup_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Find names that a branch's workbook categorizes differently from the shared lookup."""
    entries = extract_workbook_entries(parse_workbooks(read_sheets(spark, root)))
    return categories.find_lookup_conflicts(entries, shared_lookups(spark, root))


def report_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile the totals of the detail, group and category reports."""
    tables = read_for_aggregation(
        spark, root, "sdet", "menu", "pos_pages", "group_lookup"
    )
    return categories.report_reconciliation(*tables)


def bill_line_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Find bills that don't match their lines, bills without lines and lines without a bill."""
    return bills.reconcile_bills_with_lines(*read_tables(spark, root, "sdet", "sls"))


def payment_tax_audit(spark: SparkSession, root: str) -> DataFrame:
    """Check which branches' payments include tax, which the center reports then double-count."""
    return bills.check_tax_in_payments(*read_tables(spark, root, "sdet", "sls"))


def bill_number_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Find gaps in bill numbers, which may indicate deleted or lost bills."""
    return bills.find_bill_number_gaps(read_table(spark, root, "sls"))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Summarize late-arriving bills and bills assigned to the wrong month."""
    return bills.late_arrivals(read_table(spark, root, "sls"))


def trading_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Find date ranges in which a branch has no bills, due to closures or lost uploads."""
    return bills.find_trading_gaps(read_table(spark, root, "sls"))


def sales_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Find days on which a branch's sales are outliers for that weekday."""
    return bills.find_outlier_days(read_table(spark, root, "sls"))


def vat_sign_audit(spark: SparkSession, root: str) -> DataFrame:
    """Infer each branch's tax sign convention, and compare totals with tax subtracted and added."""
    return lines.check_tax_signs(read_table(spark, root, "sdet"))


def discounts_and_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Summarize discounts, free items and refunds per branch and month."""
    return lines.summarize_discounts_and_refunds(read_table(spark, root, "sdet"))


def refund_matching(spark: SparkSession, root: str) -> DataFrame:
    """Match each refund line to the sale it reverses, if any."""
    return lines.match_refunds_to_sales(read_table(spark, root, "sdet"))


def preview_head(spark: SparkSession, root: str) -> DataFrame:
    """Return the first five item lines per branch and month, for spot-checking a load."""
    return contents.preview(read_for_sorting(spark, root, "sdet"), SDET)


def staged_cell_check(spark: SparkSession, root: str) -> DataFrame:
    """Find unparseable numbers and dates in the staged CSV files, which are read as null."""
    return contents.find_unparseable_cells(read_sheets(spark, root))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile nulls, distinct values and range for each POS column of lines and bills, by month."""
    tables = read_loaded(spark, root, (SDET, SLS))
    return union_by_name(
        contents.profile(table, kind) for kind, table in tables.items()
    )
