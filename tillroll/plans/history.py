"""Incrementally merge uploads into the line and bill history tables.

The merged tables are the loaded tables with each export replaced by its current upload, if any.
They are stored as Parquet, partitioned by period, and only periods with new files are rewritten.
A partition is always rebuilt from the loaded table and the upload archive, never from itself, so
rerunning an interrupted job cannot leave an export partially replaced.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import amount, count_measure
from tillroll.operators.aggregates import summarize
from tillroll.operators.joins import union_by_name
from tillroll.operators.periods import distinct_periods
from tillroll.plans.archive import UploadArchive
from tillroll.schemas import EXPORT, SDET, SLS, Kind
from tillroll.session import run_concurrently
from tillroll.sinks.folders import replace_partitions
from tillroll.sources.inputs import read_table, read_uploads, new_or_modified_files
from tillroll.storage import (
    get_latest_complete_partition,
    materialize,
    read_parquet_or_empty,
    store,
)

# The amount column used for each table's control total.
AMOUNT_COLUMNS = {SDET: "raw_price", SLS: "received"}


def merge_uploads(spark: SparkSession, input_root: str, output_root: str) -> DataFrame:
    """Merge the uploads into the line and bill history without modifying the inputs.

    Returns the ``action`` taken and the row counts before and after, per kind and export. This
    summary is written last and marks the merge as complete.
    """
    merges_path = f"{output_root}/merges"
    last_merged_batch = get_latest_complete_partition(spark, merges_path, "batch")
    archive = UploadArchive(spark, f"{output_root}/archive", tuple(AMOUNT_COLUMNS))
    batch = archive.next_batch()
    archive.add(
        new_or_modified_files(read_uploads(spark, input_root), archive.arrivals()),
        batch,
    )
    current_uploads, period_filter = materialize(archive.current()), F.lit(True)
    if last_merged_batch is not None:
        period_filter = F.col("period").isin(
            distinct_periods(current_uploads.filter(F.col("batch") > last_merged_batch))
        )
    uploaded_tables = archive.tables(current_uploads.filter(period_filter))

    def merge_table(kind: Kind) -> DataFrame:
        kind_filter = F.col("kind") == kind.name
        loaded_df = read_table(spark, input_root, kind.table).filter(period_filter)
        if last_merged_batch is None:
            previous_totals = _sizes(loaded_df, kind)
        else:
            previous_totals = spark.read.parquet(
                f"{merges_path}/batch={last_merged_batch}"
            ).filter(kind_filter)
        uploaded_exports = current_uploads.filter(kind_filter).select(*EXPORT)
        updated_totals = _sizes(
            union_by_name(
                [uploaded_tables[kind], uploaded_exports.filter(period_filter)]
            ),
            kind,
        )
        summary = materialize(
            _summary(kind, previous_totals, updated_totals, uploaded_exports)
        )

        unchanged_df = loaded_df.join(uploaded_exports, list(EXPORT), "anti")
        period_counts = summary.groupBy("period").agg(F.sum("rows_after").alias("size"))
        empty_periods = distinct_periods(
            period_counts.filter("size = 0").filter(period_filter)
        )
        path = f"{output_root}/{kind.table}"
        replace_partitions(
            unchanged_df.unionByName(uploaded_tables[kind]),
            path,
            "period",
            empty_periods,
        )
        return summary

    summaries = run_concurrently(
        spark, (partial(merge_table, kind) for kind in AMOUNT_COLUMNS)
    )
    return store(union_by_name(summaries), f"{merges_path}/batch={batch}")


def read_history(spark: SparkSession, output_root: str, kind: Kind) -> DataFrame:
    """Read a merged history table using the schema of the loaded table."""
    return read_parquet_or_empty(
        spark, f"{output_root}/{kind.table}", kind.table_schema
    )


def _sizes(rows: DataFrame, kind: Kind) -> DataFrame:
    row_count = count_measure("rows_after", where="rec_no IS NOT NULL")
    return summarize(
        rows, EXPORT, [row_count, amount("amount_after", AMOUNT_COLUMNS[kind])]
    )


def _summary(
    kind: Kind,
    before: DataFrame,
    updated_totals: DataFrame,
    uploaded_exports: DataFrame,
) -> DataFrame:
    """Return the merge action and totals for exports that had rows ``before`` or have an upload."""
    old_df = before.filter("rows_after > 0").selectExpr(
        *EXPORT, "rows_after AS old_rows", "amount_after AS old_amount"
    )
    new_df = uploaded_exports.withColumn("has_file", F.lit(True)).join(
        updated_totals, list(EXPORT), "left"
    )
    action_sql = """CASE WHEN old_rows IS NULL THEN 'inserted'
        WHEN has_file THEN 'replaced' ELSE 'kept' END"""
    return old_df.join(new_df, list(EXPORT), "full").selectExpr(
        f"'{kind.name}' AS kind",
        *EXPORT,
        f"{action_sql} AS action",
        "coalesce(old_rows, 0) AS rows_before",
        "coalesce(rows_after, old_rows, 0) AS rows_after",
        "coalesce(amount_after, old_amount, 0) AS amount_after",
    )
