"""Incremental weekly run that rebuilds only the exports whose files changed since their last build.

Each run logs its catalog, so the next run inspects only new or modified files. The *ledger* under
the output root records the source files of each export's outputs. Exports are built in batches
and recorded in the ledger after each one, so an interrupted run resumes with the remaining exports.
"""

import math
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import amount
from tillroll.operators.aggregates import summarize
from tillroll.operators.joins import union_by_name
from tillroll.plans.branch_reports import build_exports
from tillroll.reports.lookups import Lookups, branch_lookups
from tillroll.schemas import EXPORT, KINDS
from tillroll.session import with_settings
from tillroll.sinks.outputs import Outputs
from tillroll.sources.dbf_headers import (
    CATALOG_COLUMNS,
    CATALOG_SCHEMA,
    current_files,
    inspect_uploads,
)
from tillroll.sources.inputs import (
    SMALL_BATCH_SETTINGS,
    FILE_VERSION,
    select_files,
    read_uploads,
    new_or_modified_files,
)
from tillroll.storage import (
    bind_to_session,
    materialize,
    create_empty_df,
    list_partition_values,
    read_parquet_or_empty,
    scratch_folder,
    store,
)

# Each batch should saturate the cluster, so very large runs use larger batches rather than more.
EXPORTS_PER_BATCH = 20_000
MAX_BATCHES = 16

_LEDGER_SCHEMA = """branch string, period date, report_date date,
    files array<struct<path string, modified_at timestamp>>, total decimal(38,2), entry bigint"""
_IS_COMPLETE = f"size(files) = {len(KINDS)}"


def run_refresh(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    run_date: date,
    backfill: bool = False,
    wave_exports: int = EXPORTS_PER_BATCH,
) -> DataFrame:
    """Convert and report on new or changed exports only, and return the action taken per export.

    A ``backfill`` considers only files that arrived before the start of ``run_date`` (UTC). The
    ``catalog`` log records the status of every file considered.
    """
    outputs = Outputs(output_root, run_date)
    uploads = read_uploads(spark, input_root)
    if backfill:
        uploads = uploads.filter(
            F.col("modified_at") < datetime.combine(run_date, time(), UTC)
        )
    previous_catalog = _previous_catalog(spark, outputs)
    changed_files = inspect_uploads(
        new_or_modified_files(uploads, previous_catalog)
    ).select(*CATALOG_COLUMNS)
    catalog = outputs.log(
        "catalog",
        union_by_name(
            [previous_catalog.join(uploads, FILE_VERSION, "semi"), changed_files]
        ),
    )

    latest_builds = _latest_builds(spark, outputs)
    pending_exports = (
        _current_versions(catalog)
        .filter(_IS_COMPLETE)
        .join(latest_builds, [*EXPORT, "files"], "anti")
    )
    pending_exports = materialize(pending_exports)
    if num_batches := min(
        MAX_BATCHES, math.ceil(pending_exports.count() / wave_exports)
    ):
        files = select_files(
            uploads, current_files(catalog).join(pending_exports, list(EXPORT), "semi")
        )
        _build_in_batches(
            files,
            pending_exports,
            num_batches,
            branch_lookups(spark, input_root, outputs),
            outputs,
        )
    return outputs.log(
        "refresh_actions", _plan_actions(catalog, previous_catalog, outputs)
    )


def _previous_catalog(spark: SparkSession, outputs: Outputs) -> DataFrame:
    catalog_path = Outputs(outputs.root).folder("logs", "catalog")
    previous_dates = [
        day
        for day in list_partition_values(spark, catalog_path, "run_date")
        if day < str(outputs.run_date)
    ]
    if not previous_dates:
        return create_empty_df(spark, CATALOG_SCHEMA)
    return read_parquet_or_empty(
        spark, f"{catalog_path}/run_date={previous_dates[-1]}", CATALOG_SCHEMA
    )


def _current_versions(catalog: DataFrame) -> DataFrame:
    file_versions = F.array_sort(F.collect_list(F.struct(*FILE_VERSION))).alias("files")
    return current_files(catalog).groupBy(*EXPORT).agg(file_versions)


def _latest_builds(spark: SparkSession, outputs: Outputs) -> DataFrame:
    """Return each export's latest ledger entry as of the run date, and its ``first_built`` date."""
    latest_entry_sql = "max_by(struct(files, report_date, total), struct(report_date, entry)) AS latest"
    return (
        read_parquet_or_empty(spark, f"{outputs.root}/ledger", _LEDGER_SCHEMA)
        .filter(F.col("report_date") <= outputs.run_date)
        .groupBy(*EXPORT)
        .agg(F.expr(latest_entry_sql), F.min("report_date").alias("first_built"))
        .select(*EXPORT, "latest.*", "first_built")
    )


def _build_in_batches(
    files: DataFrame,
    pending_exports: DataFrame,
    num_batches: int,
    lookups: Lookups,
    outputs: Outputs,
) -> None:
    spark = files.sparkSession
    ledger_path = f"{outputs.root}/ledger"
    batch_id_col = (
        F.pmod(F.xxhash64(*EXPORT), num_batches) if num_batches > 1 else F.lit(0)
    )
    first_entry_id = 1 + max(
        map(int, list_partition_values(spark, ledger_path, "entry")), default=0
    )
    with scratch_folder(spark) as temp_dir:
        inspected_files = inspect_uploads(files).withColumn("wave", batch_id_col)
        if num_batches > 1:
            # Partition the files by batch once so that each batch avoids a full scan of the listing.
            schema = store(inspected_files, f"{temp_dir}/files", "wave").schema
            reader = with_settings(spark, SMALL_BATCH_SETTINGS).read.schema(schema)
            inspected_files = bind_to_session(
                spark, reader.parquet(f"{temp_dir}/files")
            )
        for batch_id in range(num_batches):
            batch_df = pending_exports.filter(batch_id_col == batch_id)
            exports, batch_files = batch_df.select(*EXPORT), inspected_files.filter(
                F.col("wave") == batch_id
            )
            group_totals = build_exports(
                batch_files, exports, lookups, outputs, keep_others=True
            )
            export_totals = summarize(
                union_by_name([group_totals, exports]),
                EXPORT,
                [amount("total", "total")],
            )
            entries = batch_df.withColumn("report_date", F.lit(outputs.run_date))
            store(
                entries.join(export_totals, list(EXPORT)),
                f"{ledger_path}/entry={first_entry_id + batch_id}",
            )


def _plan_actions(
    catalog: DataFrame, previous_catalog: DataFrame, outputs: Outputs
) -> DataFrame:
    is_complete = F.expr(_IS_COMPLETE)
    action = (
        F.when(~is_complete, "waiting")
        .when(F.col("first_built") == outputs.run_date, "new")
        .when(F.col("report_date") == outputs.run_date, "refreshed")
        .otherwise("unchanged")
    )
    previous_versions = _current_versions(previous_catalog).withColumnRenamed(
        "files", "before"
    )
    return (
        _current_versions(catalog)
        .join(previous_versions, list(EXPORT), "left")
        .join(
            _latest_builds(catalog.sparkSession, outputs).drop("files"),
            list(EXPORT),
            "left",
        )
        .select(
            *EXPORT,
            F.expr(
                "size(array_except(files, coalesce(before, array()))) AS changed_kinds"
            ),
            action.alias("action"),
            F.when(is_complete, F.col("report_date")).alias("report_date"),
            F.when(is_complete, F.col("total")).alias("total"),
        )
    )
