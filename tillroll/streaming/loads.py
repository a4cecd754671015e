"""Streaming loads that deduplicate item lines and upsert bills."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.periods import distinct_periods
from tillroll.reports.naming import latest_bill_records
from tillroll.schemas import EXPORT
from tillroll.sinks.folders import overwrite_writer
from tillroll.storage import store
from tillroll.streaming.feeds import catch_up
from tillroll.streaming.journal import read_result_table, merge_into_table

_RECORD_KEY = [*EXPORT, "rec_no"]
_LOADED_SCHEMA = "branch string, period date, rec_no bigint, batch bigint"


def load_deduplicated(records: DataFrame, output_dir: str) -> DataFrame:
    """Load a stream into a table, deduplicating by record key, and return the table.

    Duplicates can arrive arbitrarily late, so tracking keys in streaming state would make it grow
    without bound. Instead, each micro-batch is anti-joined against the keys already loaded for
    the same months.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = read_result_table(
            batch_df.sparkSession, output_dir, _LOADED_SCHEMA
        ).filter(
            F.col("period").isin(distinct_periods(batch_df))
            & (F.col("batch") < batch_id)
        )
        new_df = batch_df.dropDuplicates(_RECORD_KEY).join(
            existing_df, _RECORD_KEY, "anti"
        )
        writer = overwrite_writer(
            new_df.withColumn("batch", F.lit(batch_id)), ["period", "batch"], True
        )
        writer.parquet(f"{output_dir}/table")

    catch_up(records, output_dir, process_batch)
    return read_result_table(records.sparkSession, output_dir, records.schema)


def upsert_bills(bills: DataFrame, output_dir: str) -> DataFrame:
    """Upsert the full record with the highest ``rec_no`` for each bill and return the table.

    Rows with a null bill number are written to ``quarantine`` under ``output_dir``.
    """
    key_cols = [*EXPORT, "bill_no"]
    value_cols = [column for column in bills.columns if column not in key_cols]

    def get_latest_records(df: DataFrame) -> DataFrame:
        return latest_bill_records(df, *value_cols)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store(
            batch_df.filter("bill_no IS NULL"),
            f"{output_dir}/quarantine/batch={batch_id}",
        )
        merge_into_table(
            batch_df.filter("bill_no IS NOT NULL"),
            output_dir,
            batch_id,
            get_latest_records,
        )

    catch_up(bills, output_dir, process_batch)
    return read_result_table(
        bills.sparkSession, output_dir, bills.select(*key_cols, *value_cols).schema
    )
