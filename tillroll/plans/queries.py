"""Trial runs of the batch jobs. Each runs end to end in a new directory and returns its result.

To publish production output, call the job directly with an output root, or use the CLI.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.joins import union_by_name
from tillroll.operators.periods import distinct_periods
from tillroll.plans.branch_reports import (
    report_from_csv,
    run_branch_reports,
    run_staged_reports,
)
from tillroll.plans.conversion import run_conversion
from tillroll.plans.dashboard import run_extract
from tillroll.plans.history import merge_uploads
from tillroll.plans.masters import read_master, run_masters, with_master_positions
from tillroll.plans.menu_history import run_menu_history
from tillroll.plans.period_folders import run_export
from tillroll.plans.refresh import run_refresh
from tillroll.plans.snapshots import run_snapshots
from tillroll.plans.weekly import run_weekly
from tillroll.reports.layouts import ITEM_SALES_GROUP, REPORTS, Report
from tillroll.reports.stored import control_totals
from tillroll.session import run_concurrently
from tillroll.sinks.outputs import Outputs
from tillroll.sources.inputs import read_table


def weekly_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the full weekly job and return the rows of the published masters."""
    outputs = Outputs.trial(spark)
    run_weekly(spark, root, outputs.root, outputs.run_date)
    return read_master(spark, ITEM_SALES_GROUP, outputs)


def weekly_masters(spark: SparkSession, root: str) -> DataFrame:
    """Run the weekly job with all six masters and return the name and amount of each row."""
    outputs = Outputs.trial(spark)
    roster = read_table(spark, root, "branches")
    run_weekly(spark, root, outputs.root, outputs.run_date, all_masters=True)

    def read_master_rows(report: Report) -> DataFrame:
        return with_master_positions(
            read_master(spark, report, outputs), roster
        ).selectExpr(
            "period",
            f"'{report.name}' AS report",
            "master_pos",
            "branch",
            "row_no",
            f"{report.title} AS name",
            f"CAST({report.amount} AS decimal(38,2)) AS amount",
        )

    return union_by_name(
        run_concurrently(
            spark, (partial(read_master_rows, report) for report in REPORTS)
        )
    )


def branch_reports(spark: SparkSession, root: str) -> DataFrame:
    """Build each branch's converted tables and six reports, and return their control totals."""
    outputs = Outputs.trial(spark)
    return run_branch_reports(spark, root, outputs.root, outputs.run_date)


def convert_tables(spark: SparkSession, root: str) -> DataFrame:
    """Convert every current upload to dated CSV and return the conversion summary."""
    outputs = Outputs.trial(spark)
    return run_conversion(spark, root, outputs.root, outputs.run_date)


def deletable_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Convert the uploads and return those that are safe to delete, including superseded ones."""
    outputs = Outputs.trial(spark)
    run_conversion(spark, root, outputs.root, outputs.run_date, list_deletable=True)
    return spark.read.parquet(outputs.folder("logs", "deletable_files"))


def reports_from_converted(spark: SparkSession, root: str) -> DataFrame:
    """Convert the uploads, build reports from that CSV alone, and return the control totals."""
    outputs = Outputs.trial(spark)
    run_conversion(spark, root, outputs.root, outputs.run_date)
    exports, _ = report_from_csv(spark, root, outputs, source=outputs)
    return control_totals(outputs, exports)


def reports_from_staged(spark: SparkSession, root: str) -> DataFrame:
    """Build the six reports from staged CSV and return the revenue center summary."""
    outputs = Outputs.trial(spark)
    return run_staged_reports(spark, root, outputs.root, outputs.run_date)


def all_masters(spark: SparkSession, root: str) -> DataFrame:
    """Build all masters except ``ITEM_SALES_GROUP`` and return their status and control totals."""
    outputs = Outputs.trial(spark)
    return run_masters(spark, root, outputs.root, outputs.run_date)


def refresh_changed_exports(
    spark: SparkSession, root: str, backfill_date: date = date(2024, 4, 15)
) -> DataFrame:
    """Backfill an earlier run, refresh it, and return the action taken for each export."""
    outputs = Outputs.trial(spark)
    run_refresh(spark, root, outputs.root, backfill_date, backfill=True)
    return run_refresh(spark, root, outputs.root, outputs.run_date)


def merge_uploads_into_history(spark: SparkSession, root: str) -> DataFrame:
    """Merge the uploads into the line and bill history and return the action taken per export."""
    return merge_uploads(spark, root, Outputs.trial(spark).root)


def dated_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Return the month-to-date revenue center summary as of each upload date."""
    return run_snapshots(spark, root, Outputs.trial(spark).root)


def period_folders(spark: SparkSession, root: str) -> DataFrame:
    """Export the seven loaded tables as CSV by branch and month, and return the inventory."""
    return run_export(spark, root, Outputs.trial(spark).root)


def dashboard_extract(spark: SparkSession, root: str) -> DataFrame:
    """Build the denormalized line item table for the dashboard."""
    return run_extract(spark, root, Outputs.trial(spark).root)


def menu_history(spark: SparkSession, root: str) -> DataFrame:
    """Bulk load the earlier months, merge in the latest, and return all menu item versions."""
    output_root = Outputs.trial(spark).root
    periods = distinct_periods(read_table(spark, root, "menu"))
    run_menu_history(spark, root, output_root, periods[:-1])
    return run_menu_history(spark, root, output_root, periods[-1:])
