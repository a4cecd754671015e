"""Streaming sources for tables and uploaded files, and a helper to run queries over them."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillroll.schemas import BINARY_FILE_SCHEMA, TABLE_SCHEMAS
from tillroll.session import with_settings
from tillroll.sources.inputs import (
    SMALL_BATCH_SETTINGS,
    FOLDER_DEPTH,
    UPLOADS,
    as_listing,
    read_table,
    table_path,
)
from tillroll.storage import (
    exists,
    count_input_files,
    new_scratch_path,
    list_hidden_entries,
    escape_glob,
    qualify_path,
)


def read_table_stream(
    spark: SparkSession, root: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's incoming Parquet files as a stream, using its declared schema."""
    # A single-alternative glob lets the table be either a directory or a single file.
    path = table_path(root, f"{{{name}}}")
    if name == UPLOADS:
        spark = with_settings(spark, SMALL_BATCH_SETTINGS)
    return _create_stream_reader(spark, TABLE_SCHEMAS[name], files_per_batch).parquet(
        path
    )


def read_upload_stream(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the upload listing from the ``dbf_files`` directory, or else the table of that name.

    Files are tracked by path, so a corrected file must arrive in a new delivery directory. When
    reading a directory, Spark skips files that are empty or whose name starts with ``_`` or ``.``.
    Neither can be a valid upload, and the batch jobs list both.
    """
    upload_dir = f"{root}/{UPLOADS}"
    if not exists(spark, upload_dir):
        return read_table_stream(spark, root, UPLOADS, files_per_batch)
    reader = _create_stream_reader(spark, BINARY_FILE_SCHEMA, files_per_batch).format(
        "binaryFile"
    )
    # A file stream accepts a single glob and only reads hidden directories that the glob names.
    prefix_length = len(qualify_path(spark, upload_dir)) - len(UPLOADS)
    hidden_dirs = [
        e.path[prefix_length:]
        for e in list_hidden_entries(spark, upload_dir, FOLDER_DEPTH)
        if e.is_folder
    ]
    # Escape twice because brace expansion removes one level of escaping.
    alternatives = ",".join(
        escape_glob(escape_glob(name)) for name in [UPLOADS, *hidden_dirs]
    )
    upload_glob = f"{root}/{{{alternatives}}}"
    return as_listing(
        reader.option("recursiveFileLookup", True).load(upload_glob), upload_dir
    )


def replay_table(
    spark: SparkSession, root: str, name: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table in about ``num_batches`` micro-batches to backfill a streaming job.

    Micro-batches consist of whole files, so a table with too few is first copied into more files.
    """
    df = read_table(spark, root, name)
    if count_input_files(df) < num_batches:
        root = new_scratch_path(spark, "replay")
        rows_per_file = max(1, math.ceil(df.count() / num_batches))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            table_path(root, name)
        )
        df = read_table(spark, root, name)
    return read_table_stream(
        spark, root, name, math.ceil(count_input_files(df) / num_batches)
    )


def catch_up(
    stream_df: DataFrame,
    job_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Run ``process_batch`` on each unprocessed micro-batch, checkpointing under ``job_dir``.

    An interrupted micro-batch is replayed on restart with the same rows and batch ID.
    """
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{job_dir}/progress"
    )
    writer.foreachBatch(process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()


def _create_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark ignores files modified over a week before the newest file it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
