"""Decode DBF records with built-in Spark functions, using each file's own header.

Records are fixed-width, so files are split into blocks of complete records and distributed across
the cluster before decoding. This prevents a large file from causing a straggler task, and column
pruning skips decoding any field that a query doesn't use.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillroll.functions.text import build_decoding_table, decode, evaluate_once, parse
from tillroll.schemas import DATE, EXPORT, TEXT, Field, Kind
from tillroll.session import task_count
from tillroll.sources.dbf_cells import LIVE_FLAG, typed_cells
from tillroll.sources.dbf_headers import IS_VALID

# Kinds that the tills write in a fixed encoding, regardless of the header's code page mark.
KIND_ENCODINGS = {"MENU": "ISO-8859-1", "PAGES": "ISO-8859-1"}

# Encodings for the other kinds by code page mark, with a default for unknown marks.
CODE_PAGE_ENCODINGS = {1: "cp437"}
DEFAULT_ENCODING = "windows-1252"

BLOCK_BYTES = 4 << 20

Encodings = Mapping[str, str] | None


def declared_record_bytes() -> Column:
    """Return the bytes of the records declared in a valid file's header."""
    size = "int(header.record_count * header.record_length)"
    return F.expr(f"substr(content, header.header_length + 1, {size})")


def is_live(record: Column) -> Column:
    """Check that a record is not marked as deleted."""
    return F.substring(record, 1, 1) == F.lit(LIVE_FLAG)


def live_count(records: Column) -> Column:
    """Count the non-deleted records in a binary column of complete records."""
    flags = _slice_bytes(records, step=F.col("header.record_length"), size=F.lit(1))
    return F.size(F.filter(flags, is_live)).cast("bigint")


def record_blocks(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Split the content of inspected, valid files into one row per ``block`` of records.

    ``records_before`` and ``live_before`` give a block's offset in its file, and ``line_breaks``
    flags files that contain any. A file's blocks go to consecutive partitions, one each, so the
    output preserves file order. A file without records produces one empty block.
    """
    num_partitions = task_count(files)
    metadata_cols = [column for column in files.columns if column != "content"]
    record_length = F.col("header.record_length")
    records_per_block = F.expr(
        f"greatest({block_bytes} div header.record_length, ceil(header.record_count / {num_partitions}), 1)"
    )
    blocks = F.when(
        F.col("header.record_count") > records_per_block,
        _slice_bytes(declared_record_bytes(), records_per_block * record_length),
    ).otherwise(F.array(declared_record_bytes()))
    live_before = "aggregate(slice(live_counts, 1, block_no), 0L, (sum, n) -> sum + n)"
    return (
        files.where(IS_VALID)
        .withColumn("blocks", blocks)
        .withColumns(
            {
                "live_counts": F.transform("blocks", live_count),
                "line_breaks": F.exists("blocks", _has_line_break),
                "first_task": F.expr(
                    f"pmod(hash(path), {num_partitions} - size(blocks) + 1)"
                ),
            }
        )
        .selectExpr("*", "posexplode_outer(blocks) AS (block_no, block)")
        .repartitionById(num_partitions, F.expr("first_task + block_no"))
        .select(
            *metadata_cols,
            (F.col("block_no") * records_per_block).alias("records_before"),
            F.expr(live_before).alias("live_before"),
            "line_breaks",
            "block",
        )
    )


def block_records() -> Column:
    """Split a ``block`` into raw records, including deleted ones."""
    return _slice_bytes(F.col("block"), F.col("header.record_length"))


def read_records(
    files: DataFrame,
    kinds: Sequence[Kind],
    encodings: Encodings = None,
    carry: Sequence[str] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``decode_blocks`` to the valid, inspected ``files`` of the given ``kinds``."""
    selected_files = files.where(F.col("kind").isin([kind.name for kind in kinds]))
    return decode_blocks(
        record_blocks(selected_files, block_bytes), kinds, encodings, carry
    )


def decode_blocks(
    blocks: DataFrame,
    kinds: Sequence[Kind],
    encodings: Encodings = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Decode the non-deleted records of ``kinds`` from ``record_blocks`` output.

    Each row has the metadata parsed from its file's path, the passthrough columns in ``carry``, its
    ``rec_no`` (0-based position, counting deleted records) and the typed POS columns of all
    ``kinds``. ``encodings`` overrides the encoding per kind.
    """
    fields = list(dict.fromkeys(field for kind in kinds for field in kind.fields))
    metadata_cols = ["path", "upload_date", *EXPORT, "kind", *carry]
    descriptors = {
        f"{field.name}_at": F.expr(
            f"get(filter(header.fields, f -> f.name = '{field.label}'), 0)"
        )
        for field in fields
    }
    records = (
        blocks.where(F.col("kind").isin([kind.name for kind in kinds]))
        .withColumns(
            {
                **descriptors,
                "code_page": F.col("header.code_page"),
                "records": block_records(),
            }
        )
        .selectExpr(
            *metadata_cols,
            *descriptors,
            "code_page",
            "records_before",
            "posexplode_outer(records)",
        )
        .where(is_live(F.col("col")))
        .selectExpr(
            *metadata_cols,
            "code_page",
            "records_before + pos AS rec_no",
            *(
                f"substr(col, {f.name}_at.start, {f.name}_at.width) AS {f.name}"
                for f in fields
            ),
        )
    )
    return records.select(
        *metadata_cols,
        "rec_no",
        *(_decode_field(f, encodings).alias(f.name) for f in fields),
    )


def decode_table(
    blocks: DataFrame, kind: Kind, encodings: Encodings = None
) -> DataFrame:
    """Decode the non-deleted records of ``kind`` from ``record_blocks`` into its table schema.

    Decoding is vectorized, so this is much cheaper than ``decode_blocks`` for jobs that use every
    field. The trade-off is that Spark cannot prune unused fields.
    """
    fields = kind.fields
    table_schema = StructType.fromDDL(kind.table_schema)
    field_ddls = (
        f"{field.name}_usual {field.type}, {field.name} binary" for field in fields
    )
    added_schema = StructType.fromDDL(", ".join(["place bigint", *field_ddls]))
    field_specs = [
        (f.name, f.label, to_arrow_type(table_schema[f.name].dataType)) for f in fields
    ]
    metadata_cols = [
        "upload_date",
        *EXPORT,
        "kind",
        "header.code_page",
        "records_before",
    ]
    kind_blocks = blocks.where(F.col("kind") == kind.name)
    cells = map_blocks(
        kind_blocks,
        metadata_cols,
        partial(typed_cells, wanted=field_specs),
        added_schema,
    )
    values = {
        f.name: F.coalesce(f"{f.name}_usual", _decode_field(f, encodings))
        for f in fields
    }
    rec_no = F.expr("records_before + place")
    return cells.withColumns({**values, "rec_no": rec_no}).select(*table_schema.names)


def map_blocks(
    blocks: DataFrame,
    metadata_cols: Sequence[str],
    map_func: Callable,
    added_schema: StructType,
    encodings: Encodings = None,
) -> DataFrame:
    """Apply ``map_func`` to Arrow batches of blocks in the format that ``live_records`` expects.

    The output has ``metadata_cols`` followed by the columns of ``added_schema``.
    """
    rules = _encoding_rules(F.col("header.code_page"), encodings)
    for _, encoding_name in rules:
        build_decoding_table(encoding_name)
    encoding = F.coalesce(*(F.when(*rule) for rule in rules), F.lit(DEFAULT_ENCODING))
    layout = F.struct(
        "header.record_length", "header.fields", encoding.alias("encoding")
    )
    input_df = blocks.select(*metadata_cols, F.to_json(layout).alias("layout"), "block")
    return input_df.mapInArrow(
        map_func, StructType([*input_df.schema[: len(metadata_cols)], *added_schema])
    )


def _has_line_break(block: Column) -> Column:
    return F.contains(block, F.lit(b"\n")) | F.contains(block, F.lit(b"\r"))


def _slice_bytes(data: Column, step: Column, size: Column | None = None) -> Column:
    """Take a slice of ``size`` bytes every ``step`` bytes. ``size`` defaults to ``step``."""
    step = step.cast("int")
    size = step if size is None else size

    def slice_buffer(buffer: Column) -> Column:
        slots = F.array_repeat(F.lit(0), F.ceil(F.length(buffer) / step).cast("int"))
        return F.transform(slots, lambda _, i: F.substr(buffer, i * step + 1, size))

    # Each reference to a binary column copies it, so evaluate it once to avoid quadratic cost.
    return evaluate_once(data, slice_buffer)


def _decode_field(field: Field, encodings: Encodings) -> Column:
    if field.type == TEXT:
        return _decode_text(F.col(field.name), F.col("code_page"), encodings)
    digits = F.col(field.name).cast("string")
    return _parse_date(digits) if field.type == DATE else parse(digits, field.type)


def _parse_date(digits: Column) -> Column:
    parts = (
        F.substring(digits, 1, 4),
        F.substring(digits, 5, 2),
        F.substring(digits, 7, 2),
    )
    return F.when(
        digits.rlike(r"^(?!0000)\d{8} *\z"), F.concat_ws("-", *parts).try_cast(DATE)
    )


def _encoding_rules(
    code_page: Column, encodings: Encodings
) -> list[tuple[Column, str]]:
    """Return (condition, encoding) pairs in priority order. The first match applies."""
    by_kind = {**KIND_ENCODINGS, **(encodings or {})}
    rules = [(F.col("kind") == kind, encoding) for kind, encoding in by_kind.items()]
    return rules + [
        (code_page == mark, encoding) for mark, encoding in CODE_PAGE_ENCODINGS.items()
    ]


def _decode_text(raw: Column, code_page: Column, encodings: Encodings) -> Column:
    """Decode text using the encoding of its kind or file, and trim trailing spaces and NULs."""
    rules = _encoding_rules(code_page, encodings)
    candidates = (
        F.when(condition, decode(raw, encoding)) for condition, encoding in rules
    )
    return F.rtrim(F.coalesce(*candidates, decode(raw, DEFAULT_ENCODING)), F.lit(" \0"))
