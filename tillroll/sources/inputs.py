"""Readers for the tables and files under an input root.

Tables are stored as Parquet at ``<root>/<name>.parquet``. Files are loaded as a *listing*: one row
per file with its relative ``path``, ``modified_at`` and ``content``. A listing is read from either
a table or a directory of files; downstream code handles both the same way.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.operators.joins import broadcast_if_small, union_by_name
from tillroll.schemas import KINDS, LISTING_SCHEMA, SDET, TABLE_SCHEMAS, Kind
from tillroll.session import max_partition_bytes, with_settings
from tillroll.sources.workbooks import LOOKUP_COLUMN_COUNTS, read_shared_workbook
from tillroll.storage import (
    get_file_status,
    exists,
    list_hidden_entries,
    bind_to_session,
    list_input_paths,
    escape_glob,
    materialize,
    create_empty_df,
    qualify_path,
)

UPLOADS = "dbf_files"
SHEETS = "sheet_files"

FILE_VERSION = ["path", "modified_at"]

# Maximum number of path segments for an upload, a staged table or a workbook.
FOLDER_DEPTH = 4

# Parquet batches default to thousands of rows, which takes gigabytes when each row holds a file.
SMALL_BATCH_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "8"}

# A line item takes under 10 bytes on disk, but about 150 bytes in memory during a sort.
SORTED_SPLIT_BYTES = 8 << 20


def table_path(root: str, name: str) -> str:
    """Return the Parquet path of the table ``name``."""
    return f"{root}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table with its declared schema.

    The three manually maintained tables need not be Parquet. The lookups fall back to
    ``GROUP_LOOKUP.xlsx`` and ``RC_LOOKUP.xlsx``, and the branch list to ``branches.csv``.
    """
    schema = TABLE_SCHEMAS[name]
    path = table_path(root, name)
    if schema == LISTING_SCHEMA:
        files_df = (
            with_settings(spark, SMALL_BATCH_SETTINGS).read.schema(schema).parquet(path)
        )
        return bind_to_session(spark, files_df)
    workbook_path = f"{root}/{name.upper()}.xlsx"
    branches_path = f"{root}/branches.csv"
    if not exists(spark, path):
        if name.upper() in LOOKUP_COLUMN_COUNTS and exists(spark, workbook_path):
            lookup_df = read_shared_workbook(spark, workbook_path, name.upper())
            return lookup_df.toDF(*StructType.fromDDL(schema).names)
        if name == "branches" and exists(spark, branches_path):
            strict_options = {"enforceSchema": False, "mode": "FAILFAST"}
            return spark.read.csv(
                branches_path, schema, header=True, escape='"', **strict_options
            )
    return spark.read.schema(schema).parquet(path)


def read_for_sorting(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table in small input splits, for jobs whose scan tasks sort their entire input."""
    split_conf = {
        "spark.sql.files.maxPartitionBytes": str(
            min(max_partition_bytes(spark), SORTED_SPLIT_BYTES)
        )
    }
    return bind_to_session(
        spark, read_table(with_settings(spark, split_conf), root, name)
    )


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the same order."""
    return [read_table(spark, root, name) for name in names]


def read_for_aggregation(
    spark: SparkSession, root: str, *names: str
) -> list[DataFrame]:
    """Read tables for a per-item aggregation, using small input splits for the line items.

    Each scan task keeps a partial aggregate per item. Unless the data is clustered by export,
    there can be one per input row, which uses as much memory as a sort.
    """
    readers = {SDET.table: read_for_sorting}
    return [readers.get(name, read_table)(spark, root, name) for name in names]


def read_loaded(
    spark: SparkSession, root: str, kinds: Iterable[Kind] = tuple(KINDS.values())
) -> dict[Kind, DataFrame]:
    """Read the loaded POS tables for ``kinds`` (all seven by default)."""
    return {kind: read_table(spark, root, kind.table) for kind in kinds}


def read_loaded_for_aggregation(
    spark: SparkSession, root: str, kinds: Sequence[Kind]
) -> dict[Kind, DataFrame]:
    """Read the loaded POS tables for ``kinds`` using ``read_for_aggregation``."""
    return dict(
        zip(kinds, read_for_aggregation(spark, root, *(kind.table for kind in kinds)))
    )


def as_listing(binary_files_df: DataFrame, folder: str) -> DataFrame:
    """Convert ``binaryFile`` rows to a listing with paths relative to ``folder``."""
    prefix = qualify_path(binary_files_df.sparkSession, folder).rstrip("/") + "/"
    listing_df = binary_files_df.withColumn(
        "path", F.expr(f"substr(path, {len(prefix) + 1})")
    )
    return listing_df.withColumnRenamed("modificationTime", "modified_at").drop(
        "length"
    )


def read_folder(spark: SparkSession, folder: str, names: str = "*") -> DataFrame:
    """Read ``folder`` recursively as a listing. Files not matching ``names`` may be omitted.

    Spark's file source skips empty files and names that start with ``_`` or ``.``, so hidden
    directories are passed to it explicitly. Skipped files can only be failed transfers or
    unrecognized files, so they are listed without being read, with their size in ``unread_bytes``.
    """
    hidden_entries = list_hidden_entries(spark, folder, FOLDER_DEPTH)
    roots = [folder, *(entry.path for entry in hidden_entries if entry.is_folder)]
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=names
    )
    files_df = reader.load([escape_glob(root) for root in roots])

    empty_files = list_input_paths(files_df).join(files_df, "path", "anti").collect()
    skipped = {
        *hidden_entries,
        *(get_file_status(spark, row.path) for row in empty_files),
    }
    if skipped := [entry[:3] for entry in skipped if not entry.is_folder]:
        skipped_df = spark.createDataFrame(
            skipped, "path string, ms long, unread_bytes long"
        )
        content_expr = "IF(unread_bytes = 0, X'', NULL) AS content"
        mtime_expr = "timestamp_millis(ms) AS modificationTime"
        files_df = union_by_name(
            [
                files_df,
                skipped_df.selectExpr("path", mtime_expr, content_expr, "unread_bytes"),
            ]
        )
    return as_listing(files_df, folder)


def select_files(files_df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Semi-join a listing with ``wanted`` on path and modification time.

    The minimum modification time in ``wanted`` is pushed down to the scan, so selecting recent
    files does not read the contents of all the older ones.
    """
    wanted = materialize(wanted.select(FILE_VERSION))
    recent_df = files_df.filter(
        F.col("modified_at") >= wanted.agg(F.min("modified_at")).scalar()
    )
    return recent_df.join(broadcast_if_small(wanted), FILE_VERSION, "semi")


def new_or_modified_files(files_df: DataFrame, seen: DataFrame) -> DataFrame:
    """Return the files that are not in ``seen`` or whose modification time has changed."""
    return select_files(
        files_df, files_df.select(FILE_VERSION).join(seen, FILE_VERSION, "anti")
    )


def read_uploads(
    spark: SparkSession, root: str, kinds: Sequence[Kind] = ()
) -> DataFrame:
    """Read DBF uploads from the ``dbf_files`` directory, falling back to the table of that name.

    If ``kinds`` is given, the scan is filtered to file names that start with one of them.
    """
    if exists(spark, f"{root}/{UPLOADS}"):
        case_insensitive_globs = (
            "".join(f"[{c}{c.lower()}]" for c in kind.name) for kind in kinds
        )
        return read_folder(
            spark, f"{root}/{UPLOADS}", f"{{{','.join(case_insensitive_globs)}}}*"
        )
    files_df = read_table(spark, root, UPLOADS)
    prefixes = "|".join(kind.name for kind in kinds)
    return (
        files_df.filter(F.col("path").rlike(rf"(?i)/(?:{prefixes})[^/]*\z"))
        if kinds
        else files_df
    )


def read_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Read staged CSV files and workbooks from the ``sheet_files`` directory.

    Falls back to the table of that name, then to an empty listing.
    """
    if exists(spark, f"{root}/{SHEETS}"):
        return read_folder(spark, f"{root}/{SHEETS}")
    if exists(spark, table_path(root, SHEETS)):
        return read_table(spark, root, SHEETS)
    return create_empty_df(spark, LISTING_SCHEMA)
