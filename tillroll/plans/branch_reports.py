"""Build each branch's thirteen outputs from its files: seven converted tables and six reports."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.conversion import convert_blocks
from tillroll.reports.layouts import ITEM_SALES_GROUP, ITEM_SALES_RC, REPORTED_KINDS
from tillroll.reports.lookups import Lookups, branch_lookups
from tillroll.reports.sales import all_reports
from tillroll.reports.stored import control_totals, publish_per_export
from tillroll.schemas import EXPORT, KINDS
from tillroll.session import run_concurrently
from tillroll.sinks.outputs import Outputs
from tillroll.sources.completeness import (
    complete_exports,
    find_missing_kinds,
    incomplete_exports,
)
from tillroll.sources.dbf_headers import (
    IS_VALID,
    catalog_uploads,
    current_files,
    open_files,
    rejected_files,
)
from tillroll.sources.dbf_records import Encodings, decode_table, record_blocks
from tillroll.sources.inputs import read_sheets, read_uploads
from tillroll.sources.paths import staged_files
from tillroll.sources.staged import converted_files, read_complete_exports
from tillroll.storage import checkpoint, materialize, scratch_folder, store

logger = logging.getLogger(__name__)


def run_branch_reports(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    run_date: date,
    encodings: Encodings = None,
) -> DataFrame:
    """Convert and report on every export that has all seven files; return the control totals."""
    outputs = Outputs(output_root, run_date)
    completeness = process_uploads(spark, input_root, outputs, encodings)
    return outputs.log(
        "control_totals", control_totals(outputs, complete_exports(completeness))
    )


def process_uploads(
    spark: SparkSession, input_root: str, outputs: Outputs, encodings: Encodings = None
) -> DataFrame:
    """Write the outputs of the complete exports, and return every export's missing file kinds.

    Skipped inputs do not fail the job. They are logged, with the reason, in
    ``skipped_exports``, ``rejected_files`` and ``unusable_workbooks``.
    """
    uploads = read_uploads(spark, input_root)
    catalog, lookups = run_concurrently(
        spark,
        [
            partial(catalog_uploads, uploads),
            partial(branch_lookups, spark, input_root, outputs),
        ],
    )
    completeness = materialize(find_missing_kinds(catalog, KINDS.values(), IS_VALID))
    exports = complete_exports(completeness)
    files = open_files(
        uploads, current_files(catalog).join(exports, list(EXPORT), "semi")
    )
    steps = [
        partial(outputs.log, "rejected_files", rejected_files(catalog)),
        partial(outputs.log, "skipped_exports", incomplete_exports(completeness)),
        partial(build_exports, files, exports, lookups, outputs, encodings=encodings),
    ]
    run_concurrently(spark, steps)
    return completeness


def build_exports(
    files: DataFrame,
    exports: DataFrame,
    lookups: Lookups,
    outputs: Outputs,
    keep_others: bool = False,
    encodings: Encodings = None,
) -> DataFrame:
    """Write the converted tables and the reports of ``exports`` from their opened ``files``.

    The files are read and repartitioned once for both outputs. Returns their sales by menu group.
    """
    spark = files.sparkSession
    blocks = checkpoint(record_blocks(files))

    def write_reports() -> DataFrame:
        # The reports read each table several times, so decode it to Parquet once.
        with scratch_folder(spark) as scratch_dir:
            decode_steps = (
                partial(
                    store,
                    decode_table(blocks, kind, encodings),
                    f"{scratch_dir}/{kind.table}",
                )
                for kind in REPORTED_KINDS
            )
            tables = dict(zip(REPORTED_KINDS, run_concurrently(spark, decode_steps)))
            reports = all_reports(tables, lookups)
            publish_per_export(reports, outputs, exports, keep_others)
        return reports[ITEM_SALES_GROUP]

    convert = partial(convert_blocks, blocks, outputs, keep_others, encodings)
    return run_concurrently(spark, [write_reports, convert])[0]


def run_staged_reports(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    run_date: date,
    tables_root: str | None = None,
    converted_on: date | None = None,
) -> DataFrame:
    """Write the six reports from CSV tables instead of uploads; return the revenue center summary.

    Reads the staged files under the input root, or the output of a conversion or export job under
    ``tables_root``. Only the conversion dated ``converted_on`` is used (default: the run date).
    Exports missing any of the five required tables are logged in ``skipped_exports``.
    """
    source = Outputs(tables_root, converted_on or run_date) if tables_root else None
    return report_from_csv(spark, input_root, Outputs(output_root, run_date), source)[1]


def report_from_csv(
    spark: SparkSession,
    input_root: str,
    outputs: Outputs,
    source: Outputs | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write the reports from the staged tables, or from the tables in ``source`` if given.

    Returns the processed exports and their revenue center summary.
    """
    if source:
        # Only row_no preserves the record order of a table split across several part files.
        files, order_cols = converted_files(spark, source), {"rec_no": F.col("row_no")}
    else:
        files, order_cols = staged_files(read_sheets(spark, input_root)), {}
    completeness = materialize(find_missing_kinds(files, REPORTED_KINDS))
    if completeness.isEmpty():
        logger.warning(
            "found no converted tables under %s", source.root if source else input_root
        )
    outputs.log("skipped_exports", incomplete_exports(completeness))
    with scratch_folder(spark) as scratch_dir:
        parse_steps = (
            partial(
                store,
                df.withColumns(order_cols).drop("row_no"),
                f"{scratch_dir}/{kind.table}",
            )
            for kind, df in read_complete_exports(files, REPORTED_KINDS).items()
        )
        lookups, *tables = run_concurrently(
            spark, [partial(branch_lookups, spark, input_root, outputs), *parse_steps]
        )
        reports = all_reports(dict(zip(REPORTED_KINDS, tables)), lookups)
        publish_per_export(reports, outputs, complete_exports(completeness))
    return complete_exports(completeness), reports[ITEM_SALES_RC]
