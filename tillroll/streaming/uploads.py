"""Streaming jobs that process uploaded DBF files."""

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import last_per_key, union_by_name
from tillroll.plans.archive import UploadArchive
from tillroll.plans.conversion import convert_blocks
from tillroll.reports.layouts import (
    ITEM_SALES_GROUP,
    ITEM_SALES_RC,
    REPORTED_KINDS,
    Report,
)
from tillroll.reports.lookups import branch_lookups
from tillroll.reports.sales import all_reports
from tillroll.reports.stored import publish_per_export, read_report
from tillroll.schemas import EXPORT, KINDS
from tillroll.session import run_concurrently
from tillroll.sinks.mounted import renewing_own_files
from tillroll.sinks.outputs import Outputs
from tillroll.sources.completeness import complete_exports, find_missing_kinds
from tillroll.sources.dbf_headers import IS_VALID, inspect_uploads, rejected_files
from tillroll.storage import bind_to_session, materialize
from tillroll.streaming.feeds import catch_up
from tillroll.streaming.journal import read_result_table, merge_into_table


def ingest_uploads(
    spark: SparkSession, files: DataFrame, input_root: str, output_root: str
) -> None:
    """Convert a stream of uploads and refresh the reports for the affected exports.

    Only files that become the current version trigger updates. Each one overwrites its converted
    table and, once its export has all seven table kinds, that export's six reports. Other tables
    required by the reports are read from the archive. Invalid files are logged to
    ``rejected_files``.
    """
    outputs = Outputs(output_root)
    archive = _get_upload_archive(spark, output_root)
    get_lookups = cache(partial(branch_lookups, spark, input_root, outputs))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = bind_to_session(spark, batch_df)
        current_files, blocks = archive.add_and_open(batch_df, batch_id)
        updated_files = current_files.filter(F.col("batch") == batch_id)

        def refresh_reports() -> None:
            affected_files = current_files.join(updated_files, list(EXPORT), "semi")
            exports = materialize(
                complete_exports(find_missing_kinds(affected_files, KINDS.values()))
            )
            if not exports.isEmpty():
                tables = archive.tables(
                    current_files.join(exports, list(EXPORT), "semi")
                )
                reports = all_reports(tables, get_lookups())
                publish_per_export(reports, outputs, exports, keep_others=True)

        convert = partial(convert_blocks, blocks, outputs, keep_others=True)
        rejected_df = rejected_files(
            archive.arrivals().filter(F.col("batch") == batch_id)
        )
        log_rejected = partial(
            outputs.log, f"rejected_files/batch={batch_id}", rejected_df
        )
        run_concurrently(spark, [refresh_reports, convert, log_rejected])

    with renewing_own_files(spark):
        catch_up(files, output_root, process_batch)


def read_ingested_summaries(spark: SparkSession, output_root: str) -> DataFrame:
    """Read the stored group and center summaries with their source transactions' upload date."""
    current_files = _get_upload_archive(spark, output_root).current()

    def read_summary(report: Report) -> DataFrame:
        number_col, name_col = report.order
        source_files = current_files.filter(F.col("kind") == report.needs[0].name)
        report_df = read_report(spark, report, Outputs(output_root))
        return report_df.join(source_files, list(EXPORT)).selectExpr(
            *EXPORT,
            f"'{report.name}' AS report",
            f"{number_col} AS number",
            f"coalesce({name_col}, '') AS name",
            "sales",
            "taxes",
            "total",
            "upload_date",
        )

    return union_by_name([read_summary(ITEM_SALES_GROUP), read_summary(ITEM_SALES_RC)])


def maintain_delivery_status(files: DataFrame, output_dir: str) -> DataFrame:
    """Track each delivery's status from a stream of uploads and return the stored table.

    A delivery is ready at the earliest time that all seven table kinds have a valid file. Its
    streaming state is two counts and eight timestamps, so files can arrive out of order.
    """
    key_cols = ["upload_date", *EXPORT]
    first_valid_exprs = (
        f"min(IF({IS_VALID} AND kind = '{kind}', modified_at, NULL))" for kind in KINDS
    )
    deliveries = (
        inspect_uploads(files)
        .filter("kind IS NOT NULL")
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("files"),
            F.expr(f"count_if(NOT {IS_VALID}) AS damaged"),
            F.min("modified_at").alias("first_seen"),
            F.expr(
                f"array_compact(array({', '.join(first_valid_exprs)})) AS first_sound"
            ),
        )
        .selectExpr(
            *key_cols,
            "files",
            "damaged",
            "size(first_sound) AS kinds",
            "first_seen",
            f"IF(size(first_sound) = {len(KINDS)}, array_max(first_sound), NULL) AS ready_at",
        )
    )

    def get_latest_records(df: DataFrame) -> DataFrame:
        return last_per_key(
            df, key_cols, deliveries.columns[len(key_cols) :], order="batch"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_into_table(batch_df, output_dir, batch_id, get_latest_records)

    catch_up(deliveries, output_dir, process_batch, mode="update")
    return read_result_table(files.sparkSession, output_dir, deliveries.schema)


def _get_upload_archive(spark: SparkSession, output_root: str) -> UploadArchive:
    return UploadArchive(spark, f"{output_root}/archive", REPORTED_KINDS)
