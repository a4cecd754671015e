"""Readers for previously converted POS tables that are only available as CSV."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_period
from tillroll.schemas import AMOUNT, EXPORT, TEXT, Field, Kind
from tillroll.sinks.folders import read_part_files
from tillroll.sinks.outputs import EXPORT_FOLDERS, EXPORTED_TABLES, Outputs
from tillroll.sources.completeness import complete_exports, find_missing_kinds
from tillroll.sources.csv_files import ROW_NO, read_rows
from tillroll.sources.paths import kind_of, staged_files
from tillroll.storage import exists

# Optional menu columns that only some branches' POS systems export.
MENU_EXTRA_FIELDS = (Field("list_price", AMOUNT), Field("prep_area", TEXT))


def read_staged(
    files_df: DataFrame, kind: Kind, extra_fields: Sequence[Field] = ()
) -> DataFrame:
    """Union all staged files of ``kind`` by column name, cast to their declared types.

    ``rec_no`` is a row's position in its file; ``row_no`` is the row number stored in the CSV.
    """
    return _read_kind(staged_files(files_df), kind, extra_fields)


def converted_files(spark: SparkSession, outputs: Outputs) -> DataFrame:
    """Read a conversion's part files, falling back to those of an export under the same root.

    As with ``staged_files``, the result includes ``branch``, ``period`` and ``kind``.
    """
    converted_dir = outputs.folder("converted")
    export_dir = f"{outputs.root}/{EXPORTED_TABLES}"
    if exists(spark, converted_dir):
        parts_df = read_part_files(
            spark, converted_dir, "file string, period date, branch string"
        )
    elif exists(spark, export_dir):
        parts_df = read_part_files(spark, export_dir, EXPORT_FOLDERS).withColumn(
            "period", parse_period("month")
        )
    else:
        raise FileNotFoundError(
            f"no converted tables in {converted_dir} or {export_dir}"
        )
    return parts_df.select("path", *EXPORT, kind_of("file").alias("kind"), "content")


def read_complete_exports(
    staged_df: DataFrame, kinds: Sequence[Kind]
) -> dict[Kind, DataFrame]:
    """Read the ``kinds`` tables from ``staged_files`` output, skipping exports that lack any."""
    complete_df = staged_df.join(
        complete_exports(find_missing_kinds(staged_df, kinds)), list(EXPORT), "semi"
    )
    return {kind: _read_kind(complete_df, kind) for kind in kinds}


def _read_kind(
    staged_df: DataFrame, kind: Kind, extra_fields: Sequence[Field] = ()
) -> DataFrame:
    files_df = staged_df.filter(F.col("kind") == kind.name).select(
        "path", *EXPORT, "content"
    )
    return read_rows(files_df, (ROW_NO, *kind.fields, *extra_fields)).drop("path")
