"""Run streaming jobs on live input. Each reads from an input root and persists its result."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.inputs import read_tables
from tillroll.streaming import loads, summaries, uploads
from tillroll.streaming.feeds import read_table_stream, read_upload_stream

STREAMING_JOBS = (
    "reports",
    "deliveries",
    "group-sales",
    "weekly-takings",
    "paired-sales",
    "lines",
    "bills",
)


def follow(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    result: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update a stored result with the data that arrived since the last run.

    The result is stored in ``live/<result>`` under the output root.
    """
    job_dir = f"{output_root}/live/{result}"

    def stream_table(name: str) -> DataFrame:
        return read_table_stream(spark, input_root, name, files_per_batch)

    def stream_uploads() -> DataFrame:
        return read_upload_stream(spark, input_root, files_per_batch)

    match result:
        case "reports":
            uploads.ingest_uploads(spark, stream_uploads(), input_root, job_dir)
            return uploads.read_ingested_summaries(spark, job_dir)
        case "deliveries":
            return uploads.maintain_delivery_status(stream_uploads(), job_dir)
        case "group-sales":
            reference_dfs = read_tables(spark, input_root, "menu", "pos_pages")
            return summaries.maintain_group_sales(
                stream_table("sdet"), *reference_dfs, job_dir
            )
        case "weekly-takings":
            return summaries.maintain_weekly_revenue(stream_table("sls"), job_dir)
        case "paired-sales":
            return summaries.maintain_paired_sales(
                stream_table("sdet"), stream_table("sls"), job_dir
            )
        case "lines":
            return loads.load_deduplicated(stream_table("sdet"), job_dir)
        case "bills":
            return loads.upsert_bills(stream_table("sls"), job_dir)
    raise ValueError(f"{result!r} is not one of {', '.join(STREAMING_JOBS)}")
