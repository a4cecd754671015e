"""Build master reports, which combine one report across all branches for a month, in roster order.

A dashboard would show a missing branch as lost sales, so a month's master is published only when
it is complete, and missing branches are logged. Branches not on the roster are excluded.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import amount, count_measure
from tillroll.operators.aggregates import summarize
from tillroll.operators.joins import broadcast_if_small, union_by_name
from tillroll.operators.ordering import running_totals
from tillroll.operators.periods import explode_periods, distinct_periods
from tillroll.reports.layouts import ITEM_SALES_GROUP, REPORTED_KINDS, REPORTS, Report
from tillroll.reports.lookups import shared_lookups
from tillroll.reports.sales import DetailReport, all_reports
from tillroll.reports.stored import read_checked_report
from tillroll.schemas import EXPORT
from tillroll.session import run_concurrently, task_count
from tillroll.sinks.folders import (
    read_csv,
    write_csv,
    write_csv_per_partition,
    write_empty_output,
)
from tillroll.sinks.outputs import Outputs
from tillroll.sources.completeness import (
    complete_exports,
    find_missing_kinds,
    loaded_kinds,
)
from tillroll.sources.inputs import read_loaded_for_aggregation, read_table
from tillroll.storage import (
    materialize,
    create_empty_df,
    list_partition_values,
    scratch_folder,
)


def run_master_merge(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    run_date: date,
    all_masters: bool = False,
) -> DataFrame:
    """Merge the branch reports already stored for a run date into masters.

    Builds the sales-by-menu-group masters, or those of all six reports if ``all_masters`` is set.
    """
    roster = read_table(spark, input_root, "branches")
    return merge_stored_reports(
        Outputs(output_root, run_date), roster, all_masters=all_masters
    )


def merge_stored_reports(
    outputs: Outputs,
    roster: DataFrame,
    periods: Sequence[date] | None = None,
    all_masters: bool = False,
) -> DataFrame:
    """Merge a run's stored reports into masters and return their publication status.

    The reports may come from any writer. A report that fails validation in
    ``read_checked_report`` is treated as missing. ``periods`` defaults to all stored periods.
    """
    spark = roster.sparkSession

    def merge_report(report: Report) -> DataFrame:
        stored_periods = list_partition_values(
            spark, outputs.folder("reports", report.name), "period"
        )
        target_periods = (
            [*map(date.fromisoformat, stored_periods)] if periods is None else periods
        )
        with scratch_folder(spark) as temp_dir:
            rows, valid_exports = read_checked_report(
                spark, report, outputs, f"{temp_dir}/rows"
            )
            return publish_master(
                report,
                rows,
                valid_exports,
                roster,
                target_periods,
                outputs,
                ("path", "rec_no"),
            )

    reports = REPORTS if all_masters else [ITEM_SALES_GROUP]
    return union_by_name(
        run_concurrently(spark, (partial(merge_report, report) for report in reports))
    )


def run_masters(
    spark: SparkSession, input_root: str, output_root: str, run_date: date
) -> DataFrame:
    """Publish masters from the loaded tables for every report except ``ITEM_SALES_GROUP``.

    Returns the status of each period and report, with control totals for the written rows.
    """
    outputs = Outputs(output_root, run_date)
    roster = read_table(spark, input_root, "branches")
    tables = read_loaded_for_aggregation(spark, input_root, REPORTED_KINDS)
    available_kinds = materialize(loaded_kinds(tables))
    periods = distinct_periods(available_kinds.filter("kind IN ('SDET', 'SLS')"))
    reports = all_reports(tables, shared_lookups(spark, input_root))

    def publish_report(report: Report) -> DataFrame:
        available_exports = complete_exports(
            find_missing_kinds(available_kinds, report.needs)
        )
        status = publish_master(
            report, reports[report], available_exports, roster, periods, outputs
        )
        measures = [
            count_measure("row_count", where="row_no >= 0"),
            amount("amount", report.amount),
        ]
        published_df = union_by_name(
            [read_master(spark, report, outputs), status.filter("published")]
        )
        return status.join(
            summarize(published_df, ["period"], measures), "period", "left"
        )

    tasks = (
        partial(publish_report, report)
        for report in REPORTS
        if report != ITEM_SALES_GROUP
    )
    return union_by_name(run_concurrently(spark, tasks))


def publish_master(
    report: Report,
    rows: DetailReport | DataFrame,
    available_exports: DataFrame,
    roster: DataFrame,
    periods: Sequence[date],
    outputs: Outputs,
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Write the master for each period in which ``available_exports`` covers the whole roster.

    Each master is staged and then moved into place as a directory, so readers never see partial
    output. Masters from an earlier attempt that can no longer be published are cleared only
    afterwards. Rows within a branch are sorted by ``order``, which defaults to the report's order.
    Logs ``missing_branches`` and returns the ``status`` log, with one row per period.
    """
    status = _check_roster(report, available_exports, roster, periods, outputs)
    published_periods = distinct_periods(status.filter("published"))
    master, nonempty_periods = _in_roster_order(
        rows, roster, published_periods, order or report.order
    )

    spark = roster.sparkSession
    path = outputs.folder("masters", report.master_name)
    write_args = (
        path,
        report.master_fields,
        {"period": "period"},
        ["list_pos", "row_no"],
    )
    write_csv(master, *write_args, keep_others=True)
    if empty_periods := sorted({*published_periods} - {*nonempty_periods}):
        empty_partitions = spark.range(1).select(explode_periods(empty_periods))
        write_csv_per_partition(
            create_empty_df(spark, master.schema),
            empty_partitions,
            *write_args,
            keep_others=True,
        )
    for stale_period in {*list_partition_values(spark, path, "period")} - {
        *map(str, published_periods)
    }:
        write_empty_output(spark, f"{path}/period={stale_period}")
    return status


def read_master(spark: SparkSession, report: Report, outputs: Outputs) -> DataFrame:
    """Read a run's published masters. ``row_no`` restarts for each branch."""
    path = outputs.folder("masters", report.master_name)
    df = read_csv(spark, path, report.master_fields, "period date")
    return df.select(*dict.fromkeys([*EXPORT, "row_no", *report.columns]))


def missing_branches(
    spark: SparkSession, report: Report, outputs: Outputs
) -> DataFrame:
    """Return the missing roster branches, by period, that blocked a run's masters of ``report``."""
    return spark.read.parquet(
        outputs.folder("logs", report.master_name, "missing_branches")
    )


def with_master_positions(master: DataFrame, roster: DataFrame) -> DataFrame:
    """Add ``master_pos``, the zero-based position of each row in its period's master."""
    row_counts = materialize(master.groupBy(*EXPORT).count().join(roster, "branch"))
    offsets = running_totals(
        row_counts, ["period"], ["list_pos"], start="count"
    ).select(*EXPORT, "start")
    indexed_df = master.join(broadcast_if_small(materialize(offsets)), list(EXPORT))
    indexed_df = indexed_df.withColumn("master_pos", F.expr("start + row_no"))
    return indexed_df.select(
        *dict.fromkeys([*EXPORT, "row_no", "master_pos", *master.columns])
    )


def _in_roster_order(
    rows: DetailReport | DataFrame,
    roster: DataFrame,
    periods: Sequence[date],
    order: Sequence[str],
) -> tuple[DataFrame, list[date]]:
    """Return roster branches' rows for ``periods``, numbered and range-partitioned in master order.

    Also returns the periods that have at least one row.
    """
    period_filter = F.col("period").isin(list(periods))
    source_df = (rows.transactions if isinstance(rows, DetailReport) else rows).filter(
        period_filter
    )
    nonempty_periods = distinct_periods(
        source_df.select(*EXPORT).distinct().join(roster, "branch")
    )
    if isinstance(rows, DetailReport):
        roster_rows = replace(
            rows,
            transactions=source_df,
            name=lambda keys: rows.name(keys).join(roster, "branch"),
        )
        return roster_rows.numbered(sorted_by=("period", "list_pos")), nonempty_periods
    roster_rows = source_df.join(roster, "branch")
    if "row_no" in rows.columns:
        return (
            roster_rows.repartitionByRange(
                task_count(rows), "period", "list_pos", "row_no"
            ),
            nonempty_periods,
        )
    row_no = (
        F.row_number().over(Window.partitionBy("period", "list_pos").orderBy(*order))
        - 1
    )
    return (
        roster_rows.repartitionByRange("period", "list_pos").withColumn(
            "row_no", row_no
        ),
        nonempty_periods,
    )


def _check_roster(
    report: Report,
    available_exports: DataFrame,
    roster: DataFrame,
    periods: Sequence[date],
    outputs: Outputs,
) -> DataFrame:
    expected_exports = roster.select("branch", "list_pos", explode_periods(periods))
    missing_exports = outputs.log(
        f"{report.master_name}/missing_branches",
        expected_exports.join(available_exports, list(EXPORT), "anti"),
    )
    periods_df = roster.sparkSession.range(1).select(explode_periods(periods))
    status = (
        union_by_name([missing_exports, periods_df])
        .groupBy("period", F.lit(report.name).alias("report"))
        .agg(F.count("branch").alias("missing_branches"))
        .withColumn("published", F.col("missing_branches") == 0)
    )
    return outputs.log(f"{report.master_name}/status", status)
