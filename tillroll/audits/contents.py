"""Data profiling for a load: row previews, unparseable cells and column statistics."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import parse
from tillroll.operators.ordering import top_per_key
from tillroll.schemas import AMOUNT, DATE, EXPORT, KINDS, NUMBER, TEXT, Field, Kind
from tillroll.sources.csv_files import read_rows
from tillroll.sources.dbf_headers import required_field_names
from tillroll.sources.paths import staged_files

# SQL templates to encode each type as an order-preserving integer and decode it to a string.
_TO_NUMBER_SQL = {
    NUMBER: "{}",
    AMOUNT: "bigint({} * 100)",
    DATE: "bigint(unix_date({}))",
}
_TO_STRING_SQL = {
    NUMBER: "string({})",
    AMOUNT: "string({} * 0.01)",
    DATE: "string(date_from_unix_date(int({})))",
}


def preview(table: DataFrame, kind: Kind, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows of each export in a loaded table."""
    first_rows = top_per_key(table, EXPORT, ["rec_no"], num_rows)
    return first_rows.selectExpr(
        *EXPORT, "place - 1L AS row_no", "rec_no", *kind.columns
    )


def find_unparseable_cells(files: DataFrame) -> DataFrame:
    """Count the cells that fail to parse as their column's type, per staged file and POS column.

    The staged reports silently treat these cells as null. ``first_row`` is the zero-based position
    of the first one in the file, and ``first_text`` is its raw value.
    """
    typed_fields = dict.fromkeys(
        f for kind in KINDS.values() for f in kind.fields if f.type != TEXT
    )
    text_fields = [replace(field, type=TEXT) for field in typed_fields]
    rows = read_rows(
        staged_files(files).select("path", *EXPORT, "kind", "content"), text_fields
    )

    def capture_parse_error(field: Field) -> Column:
        text = F.col(field.name)
        cell = F.struct(F.lit(field.label).alias("column_name"), text.alias("text"))
        return F.when(text.isNotNull() & parse(text, field.type).isNull(), cell)

    return (
        rows.select(
            "*",
            F.inline(F.array_compact(F.array(*map(capture_parse_error, typed_fields)))),
        )
        .groupBy(*EXPORT, "kind", "column_name")
        .agg(
            F.count("*").alias("cells"),
            F.min("rec_no").alias("first_row"),
            F.min_by("text", "rec_no").alias("first_text"),
        )
        .filter(F.array_contains(required_field_names(), F.col("column_name")))
    )


def profile(table: DataFrame, kind: Kind) -> DataFrame:
    """Profile each POS column of a transaction table by month.

    Computes the null count, exact distinct count, minimum and maximum. All columns are converted
    to a common type and counted by value in a single pass, which shuffles each distinct value once
    rather than each row once per column.
    """
    encoded_values = F.array(
        *(F.expr(_TO_NUMBER_SQL[f.type].format(f.name)) for f in kind.fields)
    )
    stats = (
        table.select("period", F.posexplode(encoded_values).alias("place", "value"))
        .groupBy("period", "place", "value")
        .count()
        .groupBy("period", "place")
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
            F.count("value").alias("distinct_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )

    def build_decode_sql(stat_column: str) -> str:
        exprs = (
            _TO_STRING_SQL[field.type].format(stat_column) for field in kind.fields
        )
        cases = " ".join(
            f"WHEN {index} THEN {expr}" for index, expr in enumerate(exprs)
        )
        return f"CASE place {cases} END AS {stat_column}"

    return stats.withColumn(
        "column_name", F.get(F.lit(kind.columns), "place")
    ).selectExpr(
        f"'{kind.table}' AS table_name",
        "period",
        "column_name",
        "row_count",
        "null_count",
        "distinct_count",
        build_decode_sql("min_value"),
        build_decode_sql("max_value"),
    )
