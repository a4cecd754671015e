"""Incremental sales aggregations over the item line and bill streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import DAYS_BETWEEN_RUNS, week_start
from tillroll.functions.measures import (
    LINE_TOTALS,
    QUANTITY,
    SALES_VAT,
    BILL_SALES,
    TRANSACTION_COUNT,
    amount,
    max_measure,
    count_measure,
)
from tillroll.operators.aggregates import merge_partials, summarize
from tillroll.operators.joins import last_per_key, union_by_name
from tillroll.operators.periods import distinct_periods
from tillroll.reports.naming import filter_named_groups, item_totals_by_group
from tillroll.reports.sales import GROUP_NAMES
from tillroll.schemas import EXPORT
from tillroll.storage import checkpoint, read_parquet_or_empty, store
from tillroll.streaming.feeds import catch_up
from tillroll.streaming.journal import (
    branch_bucket,
    build_partition_filter,
    read_result_table,
    merge_into_table,
)

_BILL_KEY = [*EXPORT, "bill_no"]
_GROUP_SALES_SCHEMA = """branch string, period date, group_number bigint, group_name string,
    sales decimal(38,2), taxes decimal(38,2), total decimal(38,2), last_upload date"""
_PAIRED_SALES_SCHEMA = """branch string, period date, rev_center bigint, pairs bigint,
    quantity decimal(38,2), sales_vat decimal(38,2)"""


def maintain_group_sales(
    lines: DataFrame, menu: DataFrame, pages: DataFrame, output_dir: str
) -> DataFrame:
    """Aggregate sales by menu group from a stream of ``lines`` and return the stored summary.

    Each micro-batch is pre-aggregated by item before joining to the lookup tables, which are
    filtered to the months in that batch.
    """
    measures = (*LINE_TOTALS, max_measure("last_upload", "upload_date"))
    group_cols = [*EXPORT, *GROUP_NAMES.values()]

    def merge_totals(partials: DataFrame) -> DataFrame:
        return merge_partials(partials, group_cols, measures)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        item_totals = checkpoint(summarize(batch_df, [*EXPORT, "ref_no"], measures))
        period_filter = F.col("period").isin(distinct_periods(item_totals))
        totals = item_totals_by_group(
            item_totals,
            menu.filter(period_filter),
            pages.filter(period_filter),
            measures,
        )
        merge_into_table(
            filter_named_groups(totals).withColumnsRenamed(GROUP_NAMES),
            output_dir,
            batch_id,
            merge_totals,
        )

    catch_up(
        lines.select(*EXPORT, "ref_no", "raw_price", "vat_adj", "upload_date"),
        output_dir,
        process_batch,
    )
    return read_result_table(lines.sparkSession, output_dir, _GROUP_SALES_SCHEMA)


def maintain_weekly_revenue(bills: DataFrame, output_dir: str) -> DataFrame:
    """Aggregate weekly revenue by center from a stream of ``bills`` and return the stored summary.

    A bill uploaded after its week's run updates that week's totals and is also counted as late.
    Running totals are held in streaming state, with one row per branch, week and revenue center.
    """
    is_late = f"datediff(upload_date, week_start) > {DAYS_BETWEEN_RUNS}"
    measures = (
        TRANSACTION_COUNT,
        BILL_SALES,
        count_measure("late_trans", is_late),
        amount("late_sales", "received", is_late),
    )
    group_cols = ["branch", "week_start", "rev_center"]
    valid_bills = bills.dropna(subset=["bill_date", "rev_center"])
    weekly_totals = summarize(
        valid_bills.withColumn("week_start", week_start("bill_date")),
        group_cols,
        measures,
    )

    def get_latest_records(df: DataFrame) -> DataFrame:
        return last_per_key(
            df, [*group_cols, "month"], [m.name for m in measures], order="batch"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = batch_df.withColumn("month", F.trunc("week_start", "month"))
        merge_into_table(
            updates_df, output_dir, batch_id, get_latest_records, month="month"
        )

    catch_up(weekly_totals, output_dir, process_batch, mode="update")
    return read_result_table(bills.sparkSession, output_dir, weekly_totals.schema)


def maintain_paired_sales(
    lines: DataFrame, bills: DataFrame, output_dir: str
) -> DataFrame:
    """Aggregate item sales by revenue center from both streams and return the stored summary.

    A line matches every record of its bill uploaded within a week of the line. Either stream can
    lag indefinitely, so a stream-stream join could never evict its state. Instead, both sides are
    pre-aggregated by bill and upload and buffered in a table. Each micro-batch joins new lines to
    all bills and new bills to earlier lines, reading only its own month and bucket partitions,
    so no pair is counted twice.
    """
    bill_upload_key = [*_BILL_KEY, "upload_date"]
    measures = (count_measure("pairs"), QUANTITY, SALES_VAT)
    combined_stream = union_by_name(
        [
            lines.selectExpr(
                *bill_upload_key, "quanty", "raw_price", "vat_adj", "true AS line"
            ),
            bills.selectExpr(*bill_upload_key, "rev_center", "false AS line"),
        ]
    )

    def merge_totals(partials: DataFrame) -> DataFrame:
        return merge_partials(partials, [*EXPORT, "rev_center"], measures)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        group_cols = [*bill_upload_key, "line", "rev_center"]
        batch_totals = summarize(
            batch_df, group_cols, [count_measure("copies"), QUANTITY, SALES_VAT]
        )
        batch_totals = batch_totals.withColumn(
            "bucket", branch_bucket(spark, output_dir)
        )
        rebalanced_df = batch_totals.hint("rebalance", "period", "bucket")
        new_df = store(
            rebalanced_df, f"{output_dir}/sides/batch={batch_id}", "period", "bucket"
        )
        schema = new_df.withColumn("batch", F.lit(batch_id)).schema
        existing_df = read_parquet_or_empty(spark, f"{output_dir}/sides", schema)
        existing_df = existing_df.filter(
            build_partition_filter(new_df) & (F.col("batch") < batch_id)
        ).drop("batch")
        joined_df = _join_lines_to_bills(new_df, new_df.unionByName(existing_df)).union(
            _join_lines_to_bills(existing_df, new_df)
        )
        merge_into_table(merge_totals(joined_df), output_dir, batch_id, merge_totals)

    catch_up(combined_stream.filter("bill_no IS NOT NULL"), output_dir, process_batch)
    return read_result_table(lines.sparkSession, output_dir, _PAIRED_SALES_SCHEMA)


def _join_lines_to_bills(lines: DataFrame, bills: DataFrame) -> DataFrame:
    """Join line rows in ``lines`` to bill rows in ``bills`` and return each match's measures."""
    return (
        lines.filter("line")
        .alias("l")
        .join(bills.filter("NOT line").alias("b"), _BILL_KEY)
        .filter(f"abs(datediff(l.upload_date, b.upload_date)) <= {DAYS_BETWEEN_RUNS}")
        .selectExpr(
            *EXPORT,
            "b.rev_center",
            "l.copies * b.copies AS pairs",
            "l.quantity * b.copies AS quantity",
            "l.sales_vat * b.copies AS sales_vat",
        )
    )
