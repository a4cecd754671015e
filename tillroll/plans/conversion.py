"""Convert DBF files to CSV, preserving all the fields of each file.

Spark's CSV writer uses one schema for all files, but schemas differ between tills. Records are
therefore rendered as CSV lines under their own file's header, and all schemas are written in one
pass. The writer would quote a line containing a line break, so the few files that have one are
written as separate cells, in one pass per field count. A multi-block file becomes several ordered
part files.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.schemas import EXPORT, KINDS
from tillroll.session import run_concurrently
from tillroll.sinks.folders import write_cells
from tillroll.sinks.outputs import Outputs
from tillroll.sources import dbf_texts
from tillroll.sources.dbf_headers import (
    IS_VALID,
    catalog_uploads,
    current_files,
    open_files,
    rejected_files,
)
from tillroll.sources.dbf_records import (
    BLOCK_BYTES,
    Encodings,
    map_blocks,
    record_blocks,
)
from tillroll.sources.inputs import read_uploads
from tillroll.storage import checkpoint

# Partition by branch last to minimize parent directories, which the commit creates sequentially.
_PARTITION_COLUMNS = {"file": "output_name", "period": "period", "branch": "branch"}


def run_conversion(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    run_date: date,
    list_deletable: bool = False,
    encodings: Encodings = None,
) -> DataFrame:
    """Convert every current upload and return the ``converted_files`` log.

    Unrecognized and corrupt files are logged in ``rejected_files``. With ``list_deletable``, uploads
    that are no longer needed are logged in ``deletable_files``. Nothing is ever deleted.
    """
    outputs = Outputs(output_root, run_date)
    uploads = read_uploads(spark, input_root)
    catalog = catalog_uploads(uploads)

    def convert() -> DataFrame:
        current = open_files(uploads, current_files(catalog))
        return outputs.log(
            "converted_files", convert_files(current, outputs, encodings=encodings)
        )

    log_rejected = partial(outputs.log, "rejected_files", rejected_files(catalog))
    converted, _ = run_concurrently(spark, [convert, log_rejected])
    if list_deletable:
        outputs.log("deletable_files", deletable_files(catalog, converted))
    return converted


def convert_files(
    files: DataFrame,
    outputs: Outputs,
    keep_others: bool = False,
    encodings: Encodings = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Split inspected ``files`` into record blocks and convert them with ``convert_blocks``."""
    blocks = checkpoint(record_blocks(files, block_bytes))
    return convert_blocks(blocks, outputs, keep_others, encodings)


def convert_blocks(
    blocks: DataFrame,
    outputs: Outputs,
    keep_others: bool = False,
    encodings: Encodings = None,
) -> DataFrame:
    """Write checkpointed ``record_blocks`` as UTF-8 CSV, one numbered row per non-deleted record.

    Returns one row per file with its ``fields``, ``row_count`` and number of ``null_values``.
    """
    spark = blocks.sparkSession
    path = outputs.folder("converted")
    suffix = f"_{outputs.run_date}.csv" if outputs.run_date else ".csv"
    blocks = blocks.withColumns(
        {
            "output_name": F.concat("kind", F.lit(suffix)),
            "fields": F.array_join("header.fields.name", ","),
            "width": F.size("header.fields") + 1,
        }
    )
    is_multiline = F.col("line_breaks") | F.col("fields").rlike(r"[\r\n]")

    def write_blocks(df: DataFrame, width: int | None, keep_existing: bool) -> None:
        write_cells(
            _rows(df, encodings, width is None),
            width,
            path,
            _PARTITION_COLUMNS,
            ["place"],
            keep_existing,
        )

    def split_multiline_by_width() -> dict[int, DataFrame]:
        multiline_blocks = checkpoint(blocks.filter(is_multiline))
        widths = multiline_blocks.agg(F.collect_set("width")).first()[0]
        return {
            width: multiline_blocks.filter(F.col("width") == width) for width in widths
        }

    write_single_line = partial(
        write_blocks, blocks.filter(~is_multiline), None, keep_others
    )
    _, blocks_by_width = run_concurrently(
        spark, [write_single_line, split_multiline_by_width]
    )
    run_concurrently(
        spark,
        (
            partial(write_blocks, df, width, True)
            for width, df in blocks_by_width.items()
        ),
    )
    return _summary(blocks)


def deletable_files(catalog: DataFrame, converted: DataFrame) -> DataFrame:
    """Return the valid uploads of exports for which all seven tables have been ``converted``.

    Superseded files are included, since deleting only the current files would make them current again.
    """
    tables_agg = F.expr("collect_list(struct(kind, source_path, row_count)) AS tables")
    fully_converted = (
        converted.groupBy(*EXPORT)
        .agg(tables_agg)
        .filter(F.size("tables") == len(KINDS))
    )
    source_files = fully_converted.select(*EXPORT, F.inline("tables"))
    return (
        catalog.filter(IS_VALID)
        .join(source_files, [*EXPORT, "kind"])
        .selectExpr(
            "path",
            "upload_date",
            *EXPORT,
            "kind",
            "size_bytes",
            "IF(path = source_path, 'converted', 'superseded') AS reason",
            "source_path AS current_path",
            "row_count AS converted_rows",
        )
    )


def _rows(blocks: DataFrame, encodings: Encodings, as_lines: bool) -> DataFrame:
    """Render headers and non-deleted records as cells or CSV text, with ``place`` as the sort key."""
    render = dbf_texts.as_lines if as_lines else dbf_texts.as_cells
    added_schema = StructType.fromDDL("place bigint, cells array<string>")
    return map_blocks(
        blocks,
        [*_PARTITION_COLUMNS.values(), "live_before"],
        render,
        added_schema,
        encodings,
    )


def _summary(blocks: DataFrame) -> DataFrame:
    file_cols = [*EXPORT, "kind", "source_path", "output_name", "fields"]
    counts_schema = StructType.fromDDL("row_count bigint, null_values bigint")
    renamed = blocks.withColumnRenamed("path", "source_path")
    block_counts = map_blocks(renamed, file_cols, dbf_texts.counts, counts_schema)
    return block_counts.groupBy(*file_cols).agg(
        *(F.sum(name).alias(name) for name in counts_schema.names)
    )
