"""Export the loaded tables for analysts as CSV, partitioned by branch and month, with no run date.

The table ``Quay/0424/SDET0424.csv`` maps to directory ``branch=Quay/month=0424/file=SDET0424.csv``.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import format_month_code, parse_period
from tillroll.operators.ordering import number_rows
from tillroll.schemas import EXPORT, KINDS, TEXT, Field, Kind
from tillroll.session import run_concurrently
from tillroll.sinks.folders import read_csv, write_csv_tree
from tillroll.sinks.outputs import EXPORT_FOLDERS, EXPORTED_TABLES
from tillroll.sources.csv_files import ROW_NO
from tillroll.sources.inputs import read_loaded
from tillroll.sources.paths import kind_of, staged_name


def run_export(spark: SparkSession, input_root: str, output_root: str) -> DataFrame:
    """Export all seven loaded tables and return an inventory of the output."""
    path = f"{output_root}/{EXPORTED_TABLES}"
    export_tables(spark, read_loaded(spark, input_root), path)
    return inventory(spark, path)


def export_tables(
    spark: SparkSession, tables: Mapping[Kind, DataFrame], path: str
) -> None:
    """Write each table's exports with rows numbered in record order, preserving other exports."""
    # Use the full date for periods in another century, which don't round-trip through MMYY.
    month_code = format_month_code("period")
    month = F.when(parse_period(month_code) == F.col("period"), month_code).otherwise(
        F.expr("string(period)")
    )
    partition_mapping = {name: name for name in ("branch", "month", "file")}

    def export_table(kind: Kind) -> None:
        numbered_df = number_rows(tables[kind], EXPORT, ["rec_no"])
        output_df = numbered_df.withColumns({"month": month, "file": staged_name(kind)})
        write_csv_tree(
            output_df,
            path,
            (ROW_NO, *kind.fields),
            partition_mapping,
            ["row_no"],
            keep_others=True,
        )

    run_concurrently(spark, (partial(export_table, kind) for kind in tables))


def inventory(spark: SparkSession, path: str) -> DataFrame:
    """Compute ``row_count`` and ``empty_cells`` for each exported table from the written files."""
    column_counts = {name: len(kind.fields) for name, kind in KINDS.items()}
    fields = [
        Field(f"cell_{index}", TEXT) for index in range(max(column_counts.values()))
    ]
    column_count_sql = f"CASE kind {' '.join(f'WHEN {name!r} THEN {n}' for name, n in column_counts.items())} END"
    non_null_count_sql = " + ".join(f"count({field.name})" for field in fields)
    return (
        read_csv(spark, path, [ROW_NO, *fields], EXPORT_FOLDERS)
        .groupBy("branch", "month", "file")
        .agg(
            F.count("*").alias("row_count"), F.expr(non_null_count_sql).alias("filled")
        )
        .withColumns({"kind": kind_of("file"), "period": parse_period("month")})
        .selectExpr(
            "kind",
            *EXPORT,
            "concat_ws('/', branch, date_format(period, 'MMyy'), file) AS output_name",
            "row_count",
            f"row_count * {column_count_sql} - filled AS empty_cells",
        )
    )
