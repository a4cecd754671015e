"""Read many CSV files at once, resolving columns from each file's own header.

Spark's CSV source applies one column order to all files, does not expose row positions, and cannot
split files with multiline cells. This module splits each file into blocks of complete rows,
distributes them across the cluster and parses them with built-in string functions, so unused
fields are pruned. When every cell must be validated, tasks use vectorized parsing instead.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillroll.functions.text import parse, replace_null_tokens
from tillroll.schemas import NUMBER, TEXT, Field
from tillroll.session import task_count
from tillroll.sources.csv_cells import CELL_PATTERN, ROW_PATTERN, split_blocks

# The leading row number column, which has a blank header.
ROW_NO = Field("row_no", NUMBER, "")

BLOCK_ROWS = 20_000

# Estimated bytes per row. A file is split only if it exceeds this times the rows per block.
_ROW_BYTES = 64

_HEADER_PATTERN = rf"^\x{{FEFF}}?+[\r\n]*+({ROW_PATTERN})[\r\n]*+"


def header_labels() -> Column:
    """Extract the column labels from the first row of a file's ``content``."""
    header = F.regexp_extract(F.col("content").cast("string"), _HEADER_PATTERN, 1)
    return F.transform(_split_quoted_cells(header), _unquote)


def read_rows(
    files: DataFrame, fields: Sequence[Field], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Read the data rows of UTF-8 ``files`` with file metadata, ``rec_no`` and typed ``fields``.

    ``rec_no`` is the row's 0-based position in its file. Missing fields, empty cells, null tokens
    and unparseable values become null.
    """
    metadata_cols = [column for column in files.columns if column != "content"]
    positions = {
        f"{field.name}_at": F.array_position("labels", field.label).cast("int") - 1
        for field in fields
    }
    return (
        _row_blocks(files, positions, block_rows, F.lit(True))
        .select("*", F.posexplode(F.regexp_extract_all("block", F.lit(ROW_PATTERN), 0)))
        .withColumn("cells", _split_cells(F.col("col")))
        .selectExpr(
            *metadata_cols,
            f"block_no * {block_rows}L + pos AS rec_no",
            *(f"get(cells, {field.name}_at) AS {field.name}" for field in fields),
        )
        .withColumns({field.name: _unquote(F.col(field.name)) for field in fields})
        .withColumns({field.name: _parse_field(field) for field in fields})
    )


def read_checked_rows(
    files: DataFrame, fields: Sequence[Field], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Read rows like ``read_rows``, adding an ``intact`` validation flag.

    A row is intact if it has as many cells as the header, no unclosed quotes and no unparseable
    fields. A file without data rows produces one row with a null ``rec_no``.
    """
    positions = (F.array_position("labels", field.label) for field in fields)
    should_split = F.length("content") > block_rows * _ROW_BYTES
    blocks = _row_blocks(
        files,
        {"layout": F.array(F.size("labels"), *positions)},
        block_rows,
        should_split,
    )
    field_ddls = (
        f"{field.name}_usual {field.type}, {field.name} string" for field in fields
    )
    added_schema = StructType.fromDDL(
        ", ".join(["place bigint, whole boolean", *field_ddls])
    )
    types = {
        field.name: to_arrow_type(added_schema[f"{field.name}_usual"].dataType)
        for field in fields
    }
    cells = blocks.mapInArrow(
        partial(split_blocks, types=types),
        StructType([*blocks.drop("layout", "block").schema, *added_schema]),
    )
    is_valid = F.col("whole")
    for field in fields:
        if field.type != TEXT:
            is_valid &= (
                replace_null_tokens(F.col(field.name)).isNull()
                | _parse_field(field).isNotNull()
            )
    return cells.select(
        *(column for column in files.columns if column != "content"),
        F.expr(f"block_no * {block_rows}L + place AS rec_no"),
        *(
            F.coalesce(f"{field.name}_usual", _parse_field(field)).alias(field.name)
            for field in fields
        ),
        is_valid.alias("intact"),
    )


def _row_blocks(
    files: DataFrame, layout: dict[str, Column], block_rows: int, should_split: Column
) -> DataFrame:
    """Split files into row blocks and repartition them, with the ``layout`` from their headers."""
    metadata_cols = [column for column in files.columns if column != "content"]
    body = F.regexp_replace(F.col("content").cast("string"), _HEADER_PATTERN, "")
    block_pattern = F.lit(rf"(?:{ROW_PATTERN}[\r\n]*+){{1,{block_rows}}}+")
    blocks = F.when(
        should_split, F.regexp_extract_all(body, block_pattern, 0)
    ).otherwise(F.array(body))
    return (
        files.withColumn("labels", header_labels())
        .withColumns({**layout, "blocks": blocks})
        .selectExpr(
            *metadata_cols, *layout, "posexplode_outer(blocks) AS (block_no, block)"
        )
        .repartition(task_count(files), "path", "block_no")
    )


def _parse_field(field: Field) -> Column:
    if field.type == TEXT:
        return replace_null_tokens(F.col(field.name))
    return parse(F.col(field.name), field.type)


def _split_cells(row: Column) -> Column:
    return F.when(row.contains('"'), _split_quoted_cells(row)).otherwise(
        F.split(row, ",")
    )


def _split_quoted_cells(row: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(row, F.lit(",")), F.lit(f"({CELL_PATTERN}),"), 1
    )


def _unquote(cell: Column) -> Column:
    unquoted = F.regexp_replace(cell, r'(?s)^"(.*)"', "$1")
    return F.when(
        cell.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(cell)
