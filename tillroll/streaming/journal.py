"""Exactly-once updates to a plain Parquet table from a stream.

The table is partitioned by month and branch bucket. Each micro-batch is merged with the partitions
it affects, and the result is written to a write-ahead journal before being copied into the table.
The journal only holds the latest batch. If the journal write is interrupted, the table still
reflects the previous batch; once it completes, the copy is idempotent and can be retried. No rows
are lost or duplicated in either case.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.operators.joins import union_by_name
from tillroll.session import with_settings
from tillroll.sinks.folders import overwrite_writer
from tillroll.storage import (
    exists,
    bind_to_session,
    make_dirs,
    list_partition_values,
    read_parquet_or_empty,
    store,
)

MergeFunction = Callable[[DataFrame], DataFrame]

# Bucket count for new tables; existing tables keep theirs. Increase it if there are many branches.
BUCKETS_SETTING = "spark.tillroll.streamBuckets"
DEFAULT_BUCKETS = 8


def branch_bucket(spark: SparkSession, job_dir: str) -> Column:
    """Return the hash bucket of each row's ``branch`` for the tables under ``job_dir``."""
    if not list_partition_values(spark, f"{job_dir}/layout", "buckets"):
        configured_buckets = spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        make_dirs(spark, f"{job_dir}/layout/buckets={int(configured_buckets)}")
    (num_buckets,) = list_partition_values(spark, f"{job_dir}/layout", "buckets")
    return F.pmod(F.xxhash64("branch"), F.lit(int(num_buckets))).cast("int")


def build_partition_filter(changes_df: DataFrame, month: str = "period") -> Column:
    """Build a predicate for the partitions affected by ``changes_df``.

    The keys collected to the driver are bounded by the number of months and buckets.
    """
    partition_key = F.concat_ws("/", month, "bucket")
    return partition_key.isin(changes_df.agg(F.collect_set(partition_key)).first()[0])


def merge_into_table(
    changes_df: DataFrame,
    job_dir: str,
    batch_id: int,
    merge_fn: MergeFunction,
    month: str = "period",
) -> None:
    """Merge ``changes_df`` into the table, overwriting only the affected partitions.

    ``merge_fn`` receives the union of the existing rows and the changes. It can distinguish them
    by the ``batch`` column, which is lower for existing rows.
    """
    # Stateful streams disable adaptive query execution, which the rebalance hint needs. Without
    # it, every task would write a file to every partition.
    spark = with_settings(
        changes_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
    )
    journal_dir = f"{job_dir}/journal"
    table_dir = f"{job_dir}/table"
    metadata_cols = {"bucket": branch_bucket(spark, job_dir), "batch": F.lit(batch_id)}
    changes_df = bind_to_session(
        spark, store(changes_df.withColumns(metadata_cols), f"{job_dir}/changes")
    )
    schema = merge_fn(changes_df).withColumns(metadata_cols).drop("batch").schema
    if not (
        exists(spark, f"{journal_dir}/batch={batch_id}")
        and exists(spark, f"{journal_dir}/_SUCCESS")
    ):
        existing_df = read_parquet_or_empty(spark, table_dir, schema).filter(
            build_partition_filter(changes_df, month)
        )
        merged_df = merge_fn(
            union_by_name(
                [existing_df.withColumn("batch", F.lit(batch_id - 1)), changes_df]
            )
        )
        journal_df = merged_df.withColumns(metadata_cols).hint(
            "rebalance", month, "bucket"
        )
        overwrite_writer(
            journal_df, ["batch", month, "bucket"], keep_others=False
        ).parquet(journal_dir)
    journal_df = read_parquet_or_empty(spark, f"{journal_dir}/batch={batch_id}", schema)
    overwrite_writer(journal_df, [month, "bucket"], keep_others=True).parquet(table_dir)


def read_result_table(
    spark: SparkSession, job_dir: str, schema: StructType | str
) -> DataFrame:
    """Read the result table under ``job_dir``, which is empty before the job's first batch."""
    return read_parquet_or_empty(spark, f"{job_dir}/table", schema)
