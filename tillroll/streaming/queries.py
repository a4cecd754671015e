"""Backfills that replay stored tables through a streaming job and return the result table.

For live processing, see ``tillroll.streaming.live``.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.inputs import UPLOADS, read_tables
from tillroll.storage import new_scratch_path
from tillroll.streaming import loads, summaries, uploads
from tillroll.streaming.feeds import replay_table


def incremental_ingest(spark: SparkSession, input_root: str) -> DataFrame:
    """Convert uploads and refresh reports incrementally; return the group and center summaries."""
    output_root = new_scratch_path(spark, "backfill")
    uploads.ingest_uploads(
        spark, replay_table(spark, input_root, UPLOADS), input_root, output_root
    )
    return uploads.read_ingested_summaries(spark, output_root)


def stream_delivery_status(spark: SparkSession, input_root: str) -> DataFrame:
    """Track each delivery's file counts and the time at which all seven tables had arrived."""
    files = replay_table(spark, input_root, UPLOADS)
    return uploads.maintain_delivery_status(files, new_scratch_path(spark, "backfill"))


def stream_item_sales_group(spark: SparkSession, input_root: str) -> DataFrame:
    """Incrementally aggregate sales by menu group from the item line stream."""
    lines = replay_table(spark, input_root, "sdet")
    lookup_tables = read_tables(spark, input_root, "menu", "pos_pages")
    return summaries.maintain_group_sales(
        lines, *lookup_tables, new_scratch_path(spark, "backfill")
    )


def stream_weekly_center_sales(spark: SparkSession, input_root: str) -> DataFrame:
    """Aggregate weekly sales by revenue center, tracking late arrivals after each week's run."""
    bills = replay_table(spark, input_root, "sls")
    return summaries.maintain_weekly_revenue(bills, new_scratch_path(spark, "backfill"))


def stream_lines_to_bills(spark: SparkSession, input_root: str) -> DataFrame:
    """Join lines to bills regardless of arrival order and sum item sales by revenue center."""
    lines = replay_table(spark, input_root, "sdet")
    bills = replay_table(spark, input_root, "sls")
    return summaries.maintain_paired_sales(
        lines, bills, new_scratch_path(spark, "backfill")
    )


def stream_load_lines_once(spark: SparkSession, input_root: str) -> DataFrame:
    """Load each item line exactly once, dropping duplicates from retried loads."""
    return loads.load_deduplicated(
        replay_table(spark, input_root, "sdet"), new_scratch_path(spark, "backfill")
    )


def stream_bill_upsert(spark: SparkSession, input_root: str) -> DataFrame:
    """Upsert new and re-settled bills, keeping the latest record for each."""
    return loads.upsert_bills(
        replay_table(spark, input_root, "sls"), new_scratch_path(spark, "backfill")
    )
