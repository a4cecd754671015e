"""Queries that scan the files under an input root."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import EXPORT, LISTS, MENU, SDET, SLS
from tillroll.sources.dbf_headers import inspect_uploads, rejected_files
from tillroll.sources.dbf_records import Encodings, read_records
from tillroll.sources.inputs import read_sheets, read_table, read_uploads
from tillroll.sources.selection import read_export_table
from tillroll.sources.staged import MENU_EXTRA_FIELDS, read_staged
from tillroll.sources.workbooks import (
    parse_workbooks,
    unusable_workbooks,
    extract_workbook_entries,
)


def dbf_scan(spark: SparkSession, root: str) -> DataFrame:
    """Read the line items of all valid uploads, including superseded ones.

    See also ``rejected_uploads``.
    """
    line_items_df = read_records(
        inspect_uploads(read_uploads(spark, root, [SDET])), [SDET]
    )
    return line_items_df.select("path", "rec_no", "upload_date", *EXPORT, *SDET.columns)


def dbf_scan_encoded(
    spark: SparkSession, root: str, encodings: Encodings = None
) -> DataFrame:
    """Read the numbers and names from all valid uploads of the five reference tables.

    Each file is decoded with its own encoding.
    """
    records_df = read_records(
        inspect_uploads(read_uploads(spark, root, LISTS)), LISTS, encodings
    )
    number, name = (
        F.coalesce(
            *(F.when(F.col("kind") == k.name, F.col(k.columns[index])) for k in LISTS)
        )
        for index in (0, 1)
    )
    return records_df.select(
        "path", "rec_no", "kind", number.alias("number"), name.alias("name")
    )


def rejected_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Return the unrecognized and corrupt files that the DBF scans skip, with their status."""
    return rejected_files(inspect_uploads(read_uploads(spark, root)))


def read_branch_month_bills(
    spark: SparkSession, root: str, branch: str | None = None, month: str = "0424"
) -> DataFrame:
    """Read the current bills for one branch and month (``MMYY``).

    ``branch`` defaults to the first entry in the branch list.
    """
    if branch is None:
        branches_df = read_table(spark, root, "branches")
        branch = branches_df.agg(F.min_by("branch", "list_pos")).first()[0] or ""
    return read_export_table(spark, root, branch, month, SLS)


def workbook_scan(spark: SparkSession, root: str) -> DataFrame:
    """Read the names and categories from all valid lookup workbooks.

    See also ``find_rejected_workbooks``.
    """
    return extract_workbook_entries(parse_workbooks(read_sheets(spark, root)))


def find_rejected_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Return the invalid lookup workbooks with their rejection reason."""
    return unusable_workbooks(parse_workbooks(read_sheets(spark, root)))


def staged_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Read the line items from all staged CSV files, cast to their declared types."""
    return read_staged(read_sheets(spark, root), SDET).drop("rec_no")


def union_branch_menus(spark: SparkSession, root: str) -> DataFrame:
    """Union all staged menus by column name, allowing for reordered and missing columns."""
    return read_staged(read_sheets(spark, root), MENU, MENU_EXTRA_FIELDS).drop("rec_no")
