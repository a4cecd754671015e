"""Write partitioned CSV and Parquet output with overwrite semantics that make reruns idempotent."""

import logging
import uuid
from collections.abc import Collection, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import union_by_name
from tillroll.schemas import BINARY_FILE_SCHEMA, TEXT, Field
from tillroll.session import task_count
from tillroll.sinks import mounted
from tillroll.storage import (
    exists,
    has_partitions,
    escape_glob,
    create_empty_df,
    list_partition_values,
)

logger = logging.getLogger(__name__)

# RFC 4180 quoting. By default Spark escapes quotes with a backslash.
_DIALECT = {"escape": '"', "lineSep": "\n"}

# Preserve whitespace, and write both nulls and empty strings as empty cells.
_VERBATIM_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
}

# Only cells containing a line break are quoted, so a preformatted CSV line is written as is.
_PREFORMATTED_LINE_OPTIONS = {"sep": "\r", "quote": "\r", "escape": "\r"}

# Cap the rows per file, because multiline CSV is not splittable and one task reads each file.
PART_ROWS = 2_000_000

# On a mounted file system Hadoop would put a hidden checksum file beside each of the many CSVs.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

_NO_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}


def overwrite_writer(
    rows: DataFrame, folders: Sequence[str], keep_others: bool
) -> DataFrameWriter:
    """Return a writer using static partition overwrite, or dynamic if ``keep_others`` is set."""
    mode = "dynamic" if keep_others else "static"
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(*folders)
    )


def write_csv(
    rows: DataFrame,
    path: str,
    fields: Sequence[Field],
    folders: Mapping[str, str],
    order: Sequence[str],
    keep_others: bool = False,
    **options: str | bool | int,
) -> None:
    """Write ``fields`` as Hive-style partitioned CSV, sorted by ``order``, with labels as headers.

    ``folders`` maps partition column names to source columns. There is no shuffle: each task writes
    one part file per output partition it has rows for, or more if it exceeds ``PART_ROWS``.
    """
    output_df = (
        rows.withColumns({name: F.col(column) for name, column in folders.items()})
        .sortWithinPartitions(*folders, *order)
        .select(*folders, *(F.col(field.name).alias(field.label) for field in fields))
    )
    defaults = {
        "header": True,
        "maxRecordsPerFile": PART_ROWS,
        **_DIALECT,
        **_VERBATIM_OPTIONS,
    }
    writer = overwrite_writer(output_df, list(folders), keep_others)
    writer.options(**{**defaults, **_NO_CHECKSUM_OPTIONS, **options}).csv(path)
    logger.info("wrote %s", path)


def write_and_read_csv(
    rows: DataFrame,
    path: str,
    fields: Sequence[Field],
    folders: Mapping[str, str],
    order: Sequence[str],
) -> DataFrame:
    """Write the rows with ``write_csv`` and read them back from the files.

    Empty strings are quoted and nulls are not, so the distinction survives the round trip.
    """
    write_csv(rows, path, fields, folders, order, emptyValue='""')
    partition_cols = (F.col(column).alias(name) for name, column in folders.items())
    schema = rows.select(*(field.name for field in fields), *partition_cols).schema
    options = {
        "header": True,
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
        **_DIALECT,
    }
    return (
        rows.sparkSession.read.schema(schema).options(**options).csv(escape_glob(path))
    )


def write_csv_tree(
    rows: DataFrame,
    path: str,
    fields: Sequence[Field],
    folders: Mapping[str, str],
    order: Sequence[str],
    keep_others: bool = False,
    header: bool = True,
    finished: bool = False,
) -> None:
    """Like ``write_csv``, optimized for a large number of partitions.

    On a mounted file system, tasks write new partitions directly. If ``header`` is false, ``rows``
    must include the headers and files are not split. If ``finished`` is true, the single field
    holds preformatted, newline-separated CSV lines.
    """
    max_rows = PART_ROWS if header else 0
    options = {"header": header, "maxRecordsPerFile": max_rows}
    options |= _PREFORMATTED_LINE_OPTIONS if finished else {}
    root = mounted.mounted_path(rows.sparkSession, path)
    if root is None:
        if finished:
            rows = _explode_lines(rows, fields[0])
            order = [*order, "line_no"]
        write_csv(rows, path, fields, folders, order, keep_others, **options)
        return

    cell_fields = {
        Field(f"cell_{i}", TEXT, field.label): field for i, field in enumerate(fields)
    }
    columns = {
        **folders,
        **{cell.name: field.name for cell, field in cell_fields.items()},
    }
    string_df = rows.sortWithinPartitions(*folders.values(), *order).selectExpr(
        *(f"string({column}) AS {name}" for name, column in columns.items())
    )
    quoted_cols = [
        cell.name
        for cell, field in cell_fields.items()
        if field.type == TEXT and not finished
    ]
    labels = [field.label for field in fields] if header else None
    with mounted.filling_new_folders(
        string_df, root, [*folders], quoted_cols, labels, max_rows
    ) as remaining:
        remaining = _explode_lines(remaining, *cell_fields) if finished else remaining
        remaining = remaining.withColumn("place", F.monotonically_increasing_id())
        write_args = path, [*cell_fields], {name: name for name in folders}, ["place"]
        write_csv(
            remaining, *write_args, keep_others, **options, **_NO_SUCCESS_MARKER_OPTIONS
        )
    if not keep_others:
        Path(root, "_SUCCESS").touch()


def write_csv_per_partition(
    rows: DataFrame,
    places: DataFrame,
    path: str,
    fields: Sequence[Field],
    folders: Mapping[str, str],
    order: Sequence[str],
    keep_others: bool = False,
) -> None:
    """Write a small table as exactly one CSV file per partition listed in ``places``.

    Spark creates no file for an empty partition, so the header is written as a data row. All
    ``rows`` must belong to a partition in ``places``.
    """
    partition_cols = list(folders.values())
    labels = F.lit([field.label for field in fields]).alias("cells")
    cells_expr = (
        f"array({', '.join(f'string({field.name})' for field in fields)}) AS cells"
    )
    csv_rows = union_by_name(
        [
            places.select(*partition_cols, labels, F.lit(False).alias("is_data")),
            rows.selectExpr(*partition_cols, *order, cells_expr, "true AS is_data"),
        ]
    )
    csv_rows = csv_rows.repartition(task_count(csv_rows), *partition_cols)
    write_cells(csv_rows, len(fields), path, folders, ["is_data", *order], keep_others)


def write_cells(
    rows: DataFrame,
    width: int | None,
    path: str,
    folders: Mapping[str, str],
    order: Sequence[str],
    keep_others: bool,
) -> None:
    """Write ``cells`` arrays of ``width`` strings as CSV. ``rows`` must include the headers.

    If ``width`` is None, each array holds one string of preformatted CSV lines, whose cells must
    not contain line breaks.
    """
    fields = [Field(f"cell_{i}", TEXT) for i in range(width or 1)]
    rows = rows.selectExpr(
        "*", *(f"cells[{i}] AS {field.name}" for i, field in enumerate(fields))
    )
    write_args = path, fields, folders, order
    write_csv_tree(rows, *write_args, keep_others, header=False, finished=not width)


def write_empty_output(spark: SparkSession, path: str) -> None:
    """Overwrite an output folder with an empty one."""
    writer = overwrite_writer(
        create_empty_df(spark, "folder int, cell int"), ["folder"], keep_others=False
    )
    writer.options(**_NO_SUCCESS_MARKER_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str, fields: Sequence[Field], folders: str
) -> DataFrame:
    """Read the output of ``write_csv``. ``folders`` is the DDL schema of the partition columns."""
    data_schema = ", ".join(f"{field.name} {field.type}" for field in fields)
    schema = f"{data_schema}, {folders}"
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    if (root := mounted.mounted_path(spark, path)) and mounted.has_many_folders(root):
        return mounted.read_part_rows(
            mounted.list_part_files(spark, root, folders), data_schema
        )
    return (
        spark.read.schema(schema)
        .options(header=True, multiLine=True, **_DIALECT)
        .csv(path)
    )


def read_part_files(spark: SparkSession, path: str, folders: str) -> DataFrame:
    """Read each part file's ``path`` and ``content``, with the partition columns in ``folders``."""
    schema = f"{BINARY_FILE_SCHEMA}, {folders}"
    if not has_partitions(spark, path):
        return create_empty_df(spark, schema)
    if (root := mounted.mounted_path(spark, path)) and mounted.has_many_folders(root):
        return mounted.with_content(mounted.list_part_files(spark, root, folders))
    return spark.read.format("binaryFile").schema(schema).load(path)


def replace_partitions(
    rows: DataFrame,
    path: str,
    partition_col: str,
    empty_partitions: Collection[object] = (),
) -> None:
    """Overwrite only the partitions of a Parquet table that are present in ``rows``.

    Dynamic overwrite only replaces partitions that receive rows, so any that are now empty must be
    listed in ``empty_partitions``.
    """
    overwrite_writer(rows, [partition_col], keep_others=True).parquet(path)
    empty_writer = overwrite_writer(
        rows.drop(partition_col).limit(0), [], keep_others=False
    )
    for value in {str(v) for v in empty_partitions} & {
        *list_partition_values(rows.sparkSession, path, partition_col)
    }:
        empty_writer.parquet(f"{path}/{partition_col}={value}")
    logger.info("wrote %s", path)


def _explode_lines(rows: DataFrame, lines_field: Field) -> DataFrame:
    other_cols = [column for column in rows.columns if column != lines_field.name]
    exploded = F.posexplode(F.split(lines_field.name, "\n"))
    return rows.select(*other_cols, exploded.alias("line_no", lines_field.name))
