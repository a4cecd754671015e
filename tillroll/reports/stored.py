"""Write reports as CSV and read them back.

Reports are partitioned by month. When each branch needs its own file, they are also partitioned
by branch within each month.
"""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import amount, count_measure
from tillroll.functions.text import replace_null_tokens
from tillroll.operators.aggregates import summarize
from tillroll.operators.joins import union_by_name
from tillroll.reports.layouts import BRANCH, REPORTS, Report
from tillroll.reports.sales import DetailReport
from tillroll.schemas import EXPORT, TEXT
from tillroll.session import run_concurrently
from tillroll.sinks.folders import (
    read_csv,
    read_part_files,
    write_and_read_csv,
    write_csv,
    write_csv_per_partition,
    write_csv_tree,
)
from tillroll.sinks.outputs import Outputs
from tillroll.sources.csv_files import ROW_NO, header_labels, read_checked_rows
from tillroll.storage import checkpoint, store

_BY_MONTH = {"period": "period"}

# Spark is case-insensitive, so the partition column is renamed to avoid colliding with Branch.
_BY_EXPORT = {**_BY_MONTH, "branch_name": "branch"}


def publish_report(
    report: Report, data: DetailReport | DataFrame, outputs: Outputs
) -> DataFrame:
    """Write a report for all branches in a few large files, overwriting the run's earlier output.

    Each export's rows are contiguous and sorted. Returns the written rows. Detail reports include
    row numbers and are read back from the files to avoid recomputing the joins and numbering.
    """
    data = (
        data.numbered() if report.is_detail else checkpoint(data.repartition(*EXPORT))
    )
    path = outputs.folder("reports", report.name)
    write_args = path, report.fields, _BY_MONTH, ["branch", *report.order]
    if report.is_detail:
        data = write_and_read_csv(data, *write_args)
    else:
        write_csv(data, *write_args)
    return data.select(*EXPORT, *report.columns)


def publish_per_export(
    reports: Mapping[Report, DetailReport | DataFrame],
    outputs: Outputs,
    exports: DataFrame,
    keep_others: bool = False,
) -> None:
    """Write one file per report for each of ``exports``, header-only if there are no rows.

    Overwrites the run's earlier output or, with ``keep_others``, only these exports' partitions.
    A very large detail report is split into several ordered part files.
    """

    def publish(report: Report) -> None:
        data = reports[report]
        path = outputs.folder("reports", report.name)
        write_args = path, report.fields, _BY_EXPORT, report.order
        if report.is_detail:
            numbered = data.numbered()
            write_csv_tree(numbered, *write_args, keep_others)
            empty_exports = exports.join(
                data.transactions.select(*EXPORT).distinct(), list(EXPORT), "anti"
            )
            write_csv_per_partition(
                numbered.limit(0), empty_exports, *write_args, keep_others=True
            )
        else:
            write_csv_per_partition(data, exports, *write_args, keep_others)

    run_concurrently(
        exports.sparkSession, (partial(publish, report) for report in reports)
    )


def read_report(spark: SparkSession, report: Report, outputs: Outputs) -> DataFrame:
    """Read a report written by this module. Empty strings are read as null."""
    df = read_csv(
        spark, outputs.folder("reports", report.name), report.fields, "period date"
    )
    return df.select(*EXPORT, *report.columns)


def read_checked_report(
    spark: SparkSession, report: Report, outputs: Outputs, scratch_path: str
) -> tuple[DataFrame, DataFrame]:
    """Read a report partitioned by export, returning its rows and the exports that pass validation.

    Columns are resolved by header name, and only ``Branch`` is optional. A report is truncated or
    corrupt if a header is incomplete, a row is malformed or names another branch, a summary metric
    is null, or row numbers are missing. Files are parsed once, into a table at ``scratch_path``.
    """
    path = outputs.folder("reports", report.name)
    part_files = read_part_files(spark, path, "period date, branch_name string")
    required_labels = F.lit([field.label for field in report.fields if field != BRANCH])
    has_newline = F.contains("content", F.lit(b"\n"))
    files = part_files.withColumn("labels", header_labels()).select(
        F.col("branch_name").alias("branch"),
        "period",
        "path",
        "content",
        ((F.size(F.array_except(required_labels, "labels")) == 0) & has_newline).alias(
            "headed"
        ),
        F.array_contains("labels", BRANCH.label).alias("signed"),
    )
    fields = [replace(f, name="signer") if f == BRANCH else f for f in report.fields]
    parsed = store(read_checked_rows(files, fields), scratch_path)

    is_valid_row = F.col("intact") & (
        ~F.col("signed")
        | F.col("signer").eqNullSafe(replace_null_tokens(F.col("branch")))
    )
    for field in [ROW_NO] if report.is_detail else report.fields:
        is_valid_row &= F.lit(field.type == TEXT) | F.col(field.name).isNotNull()
    is_readable = F.bool_and(
        F.col("headed") & (F.col("rec_no").isNull() | is_valid_row)
    )
    if report.is_detail:
        is_readable &= F.expr("coalesce(max(row_no) + 1, 0) = count(rec_no)")
    validation_results = parsed.groupBy(*EXPORT).agg(is_readable.alias("readable"))
    return parsed.filter("rec_no IS NOT NULL"), validation_results.filter("readable")


def control_totals(outputs: Outputs, exports: DataFrame) -> DataFrame:
    """Compute ``row_count`` and ``amount`` per export and report from the written files."""
    spark = exports.sparkSession

    def read_amounts(report: Report) -> DataFrame:
        return read_report(spark, report, outputs).selectExpr(
            *EXPORT,
            f"'{report.name}' AS report",
            f"{report.amount} AS amount",
            "true AS written",
        )

    expected = exports.withColumn(
        "report", F.explode(F.lit([report.name for report in REPORTS]))
    )
    df = union_by_name(
        [
            *run_concurrently(
                spark, (partial(read_amounts, report) for report in REPORTS)
            ),
            expected,
        ]
    )
    measures = [count_measure("row_count", where="written"), amount("amount", "amount")]
    return summarize(df, [*EXPORT, "report"], measures)
