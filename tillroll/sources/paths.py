"""Extract metadata from file paths. A path that matches none of these patterns is unrecognized.

* Uploads: ``<YYYY-MM-DD>/<branch>/<MMYY>/<name>.DBF``, with a case-insensitive file name.
* Staged tables: ``staged/<branch>/<MMYY>/<name>.csv``.
* Workbooks: ``lookups/<branch>/GROUP_LOOKUP.xlsx`` and ``lookups/<branch>/RC_LOOKUP.xlsx``.

``<name>`` is the table kind, followed by the parent directory's ``MMYY`` for transaction tables.
"""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import format_month_code, parse_period
from tillroll.functions.text import parse
from tillroll.schemas import DATE, KINDS, Kind

_KIND_NAMES_PATTERN = "|".join(
    k.name + (r"\k<month>" if k.transactions else "") for k in KINDS.values()
)
_EXPORT_FOLDER_PATTERN = r"([^/]+)/(?<month>(?:0[1-9]|1[0-2])\d\d)"
_UPLOAD_PATTERN = (
    rf"^(\d{{4}}-\d\d-\d\d)/{_EXPORT_FOLDER_PATTERN}/(?i)({_KIND_NAMES_PATTERN})\.DBF\z"
)
_STAGED_PATTERN = rf"^(staged)/{_EXPORT_FOLDER_PATTERN}/({_KIND_NAMES_PATTERN})\.csv\z"
_WORKBOOK_PATTERN = r"^lookups/([^/]+)/(GROUP_LOOKUP|RC_LOOKUP)\.xlsx\z"


def parse_upload_paths(files_df: DataFrame) -> DataFrame:
    """Add ``upload_date``, ``branch``, ``period`` and ``kind``, all null for unrecognized paths."""
    dated_df = files_df.withColumn(
        "upload_date", parse(F.regexp_extract("path", _UPLOAD_PATTERN, 1), DATE)
    )
    is_upload = F.col("upload_date").isNotNull()
    return dated_df.withColumns(
        {
            n: F.when(is_upload, c)
            for n, c in _extract_path_columns(_UPLOAD_PATTERN).items()
        }
    )


def staged_files(files_df: DataFrame) -> DataFrame:
    """Filter a listing to staged tables and add ``branch``, ``period`` and ``kind``."""
    return files_df.filter(F.col("path").rlike(_STAGED_PATTERN)).withColumns(
        _extract_path_columns(_STAGED_PATTERN)
    )


def workbook_files(files_df: DataFrame) -> DataFrame:
    """Filter a listing to lookup workbooks and add ``branch`` and ``lookup``."""
    path = F.col("path")
    return files_df.filter(
        path.startswith("lookups/") & path.rlike(_WORKBOOK_PATTERN)
    ).withColumns(
        {
            "branch": F.regexp_extract(path, _WORKBOOK_PATTERN, 1),
            "lookup": F.regexp_extract(path, _WORKBOOK_PATTERN, 2),
        }
    )


def staged_name(kind: Kind) -> Column:
    """Build the CSV file name from ``kind`` and each row's ``period``, e.g. ``SLS0424.csv``."""
    suffix = format_month_code("period") if kind.transactions else F.lit("")
    return F.concat(F.lit(kind.name), suffix, F.lit(".csv"))


def kind_of(name_col: str) -> Column:
    """Extract the table kind from a column of converted table names."""
    return F.regexp_extract(name_col, "^[A-Z]*", 0)


def _extract_path_columns(pattern: str) -> dict[str, Column]:
    file_stem = F.regexp_extract("path", pattern, 4)
    return {
        "branch": F.regexp_extract("path", pattern, 2),
        "period": parse_period(F.regexp_extract("path", pattern, 3)),
        "kind": F.translate(file_stem, ascii_lowercase + digits, ascii_uppercase),
    }
