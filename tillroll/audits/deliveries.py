"""Data quality checks on the uploaded files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import BILL_SALES, TRANSACTION_COUNT, ratio
from tillroll.operators.aggregates import merge_partials, summarize
from tillroll.operators.joins import broadcast_if_small, union_by_name
from tillroll.operators.periods import explode_periods, distinct_periods
from tillroll.schemas import EXPORT, KINDS, SDET, SLS
from tillroll.sinks.outputs import Outputs
from tillroll.sources.completeness import missing_kinds
from tillroll.sources.dbf_headers import (
    CATALOG_COLUMNS,
    IS_VALID,
    catalog_uploads,
    current_files,
    delivered_files,
    inspect_uploads,
    open_files,
    required_field_names,
)
from tillroll.sources.dbf_records import declared_record_bytes, live_count, read_records
from tillroll.storage import checkpoint, materialize, store

_DELIVERY_KEYS = (*EXPORT, "upload_date")


def check_files(files: DataFrame) -> DataFrame:
    """Return each file's status, current flag and, if valid, live and deleted record counts."""
    live_records = F.when(F.expr(IS_VALID), live_count(declared_record_bytes())).alias(
        "live_records"
    )
    inspected = inspect_uploads(files).select(
        *CATALOG_COLUMNS, "header.record_count", live_records
    )
    inspected = materialize(inspected)
    current = current_files(inspected).select("path", F.lit(True).alias("is_current"))
    return (
        inspected.withColumn("deleted_records", F.expr("record_count - live_records"))
        .drop("modified_at", "record_count")
        .join(current, "path", "left")
        .fillna({"is_current": False})
    )


def quarantine_files(files: DataFrame, outputs: Outputs) -> DataFrame:
    """Copy invalid files, with their status, to the run's ``quarantine`` output."""
    invalid_files = inspect_uploads(files).filter(f"NOT {IS_VALID}")
    return store(
        invalid_files.select(*files.columns, "status"), outputs.folder("quarantine")
    )


def summarize_field_definitions(files: DataFrame) -> DataFrame:
    """Count the files and branches that use each field definition found in valid files."""
    # Append a null field to each file, so that the null group counts all valid files of the kind.
    fields = (
        inspect_uploads(files)
        .filter(IS_VALID)
        .selectExpr(
            "kind", "branch", "explode(array_append(header.fields, NULL)) AS field"
        )
    )
    counts = fields.groupBy(
        "kind",
        F.col("field.name").alias("field_name"),
        F.col("field.type").alias("field_type"),
        F.col("field.width").alias("width"),
        F.col("field.decimals").alias("decimals"),
    ).agg(F.count("*").alias("files"), F.count_distinct("branch").alias("branches"))
    return (
        counts.withColumn(
            "sound_files", F.max("files").over(Window.partitionBy("kind"))
        )
        .filter("field_name IS NOT NULL")
        .withColumn("file_share", ratio("files", "sound_files"))
        .withColumn(
            "pos_column", F.array_contains(required_field_names(), F.col("field_name"))
        )
        .drop("sound_files")
    )


def find_outstanding_tables(catalog: DataFrame, branches: DataFrame) -> DataFrame:
    """Return the missing and stale table kinds for each uploaded month and branch.

    A kind is stale if its latest valid file predates the branch's latest upload for that month.
    """
    files = catalog.filter("kind IS NOT NULL")
    per_kind = files.groupBy(*EXPORT, "kind").agg(
        F.max("upload_date").alias("sent"),
        F.expr(f"max(IF({IS_VALID}, upload_date, NULL)) AS counted"),
    )
    expected = branches.select(
        "branch", explode_periods(distinct_periods(files)), F.lit(True).alias("listed")
    )
    stale_kinds_sql = "array_sort(collect_set(IF(counted < latest_upload, kind, NULL)))"
    return (
        union_by_name([per_kind, expected])
        .withColumn("latest_upload", F.max("sent").over(Window.partitionBy(*EXPORT)))
        .groupBy(*EXPORT)
        .agg(
            F.expr("count(listed) > 0 AS listed"),
            F.max("latest_upload").alias("latest_upload"),
            missing_kinds(KINDS.values(), usable="counted IS NOT NULL"),
            F.expr(f"array_join({stale_kinds_sql}, ',') AS stale_kinds"),
        )
        .withColumn("blocks_master", F.expr("listed AND missing_kinds <> ''"))
    )


def compute_delivery_increments(files: DataFrame) -> DataFrame:
    """Return each delivery's month-to-date bill count and sales, with deltas from the prior one."""
    deliveries = delivered_files(catalog_uploads(files, SLS))
    measures = (TRANSACTION_COUNT, BILL_SALES)
    nonempty_totals = summarize(
        read_records(open_files(files, deliveries), [SLS]), _DELIVERY_KEYS, measures
    )
    totals = merge_partials(
        union_by_name([nonempty_totals, deliveries.select(*_DELIVERY_KEYS)]),
        _DELIVERY_KEYS,
        measures,
    )
    window = Window.partitionBy(*EXPORT).orderBy("upload_date")
    return totals.withColumns(
        {
            f"added_{m.name}": F.col(m.name) - F.lag(m.name, 1, 0).over(window)
            for m in measures
        }
    )


def find_changed_lines(files: DataFrame) -> DataFrame:
    """Return item lines that were ``removed`` or ``altered`` between consecutive deliveries.

    Each file is decoded once, and versions are compared using a window partitioned by record.
    """
    next_upload = F.lead("upload_date").over(
        Window.partitionBy(*EXPORT).orderBy("upload_date")
    )
    deliveries = delivered_files(catalog_uploads(files, SDET)).select(
        "path", next_upload.alias("due")
    )
    deliveries = checkpoint(deliveries)
    inspected = inspect_uploads(files.join(broadcast_if_small(deliveries), "path"))
    record_window = Window.partitionBy(*EXPORT, "rec_no").orderBy("upload_date")
    in_next_delivery = F.lead("upload_date").over(record_window) == F.col("due")
    return (
        read_records(inspected, [SDET], carry=["due"])
        .select(*_DELIVERY_KEYS, "rec_no", "due", F.struct(*SDET.columns).alias("old"))
        .withColumn("new", F.when(in_next_delivery, F.lead("old").over(record_window)))
        .filter("due IS NOT NULL AND NOT old <=> new")
        .selectExpr(
            *EXPORT,
            "due AS upload_date",
            "rec_no",
            "upload_date AS previous_upload",
            "IF(new IS NULL, 'removed', 'altered') AS change",
            "old.bill_no",
            "old.raw_price AS old_raw_price",
            "new.raw_price AS new_raw_price",
        )
    )
