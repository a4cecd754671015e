"""Readers for lookup workbooks, either branch-specific or shared by the head office.

Only the first sheet is read, and columns are matched by position: A is an index, B is a name as
spelled in the POS system and C is its reporting category. Row 1 is a header with arbitrary labels.
"""

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import replace_null_tokens
from tillroll.sources import xlsx
from tillroll.sources.paths import workbook_files
from tillroll.storage import materialize

GROUP_LOOKUP = "GROUP_LOOKUP"
RC_LOOKUP = "RC_LOOKUP"

# Expected column count per workbook. With any other count, column positions are unreliable.
LOOKUP_COLUMN_COUNTS = {GROUP_LOOKUP: 3, RC_LOOKUP: 9}

cloudpickle.register_pickle_by_value(xlsx)


def parse_workbooks(files_df: DataFrame) -> DataFrame:
    """Return one row per listed workbook, with its ``rows`` and ``problem`` (null if valid)."""
    return _parse_and_validate(workbook_files(files_df))


def read_shared_workbook(spark: SparkSession, path: str, lookup_name: str) -> DataFrame:
    """Read the entries of a workbook shared by all branches.

    There is no fallback, so an empty file or invalid workbook raises ``ValueError``.
    """
    file_df = spark.read.format("binaryFile").load(path)
    workbook_df = materialize(
        _parse_and_validate(
            file_df.withColumns({"branch": F.lit(""), "lookup": F.lit(lookup_name)})
        )
    )
    validation_row = workbook_df.select("problem").first()
    if error := validation_row.problem if validation_row else "is empty":
        raise ValueError(f"{path} {error}")
    return extract_workbook_entries(workbook_df).select("sheet_row", "name", "category")


def filter_valid_workbooks(workbooks_df: DataFrame) -> DataFrame:
    """Return the workbooks that passed validation, including those with no entries."""
    return workbooks_df.filter("problem IS NULL")


def unusable_workbooks(workbooks_df: DataFrame) -> DataFrame:
    """Return the workbooks that failed validation, with the reason in ``problem``."""
    return workbooks_df.filter("problem IS NOT NULL").drop("rows")


def extract_workbook_entries(workbooks_df: DataFrame) -> DataFrame:
    """Extract ``name`` and ``category`` from valid workbooks, dropping rows where both are null."""
    return (
        filter_valid_workbooks(workbooks_df)
        .select("branch", "lookup", F.inline("rows"))
        .filter("sheet_row > 1")
        .select(
            "branch",
            "lookup",
            "sheet_row",
            replace_null_tokens(F.col("cells")[2]).alias("name"),
            replace_null_tokens(F.col("cells")[3]).alias("category"),
        )
        .dropna(how="all", subset=["name", "category"])
    )


def _parse_and_validate(workbooks_df: DataFrame) -> DataFrame:
    sheets_df = (
        workbooks_df.select("path", "branch", "lookup", "content")
        .hint("rebalance")
        .mapInArrow(
            xlsx.unpack_sheets,
            f"path string, branch string, lookup string, sheet {xlsx.SHEET_TYPE}",
        )
    )
    expected_count = F.coalesce(
        *(
            F.when(F.col("lookup") == name, n)
            for name, n in LOOKUP_COLUMN_COUNTS.items()
        )
    )
    column_count = F.coalesce(
        F.array_max(F.transform("sheet.rows", _last_non_empty_column)), F.lit(0)
    )
    error = F.coalesce(
        F.concat(F.lit("cannot be opened: "), "sheet.error"),
        F.when(
            column_count != expected_count,
            F.format_string("has %d columns, not %d", column_count, expected_count),
        ),
    )
    return sheets_df.select(
        "path", "branch", "lookup", error.alias("problem"), "sheet.rows"
    )


def _last_non_empty_column(row: Column) -> Column:
    non_empty_cells = F.map_filter(
        row["cells"], lambda _, text: replace_null_tokens(text).isNotNull()
    )
    return F.array_max(F.map_keys(non_empty_cells))
