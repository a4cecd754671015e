"""Build the upload catalog: parse and validate DBF headers, and select the current files.

A file's ``status`` is the first that applies:

* ``stray``: its path does not match the upload path pattern.
* ``bad_header``: the header is truncated, unterminated or inconsistent, or has an unknown type.
* ``missing_field``: it lacks a POS column required for its kind.
* ``truncated``: it has fewer complete records than the header declares.
* ``sound``: none of the above; the file is valid.

Each upload is a month-to-date snapshot, so only one file per export and kind is *current*: the
valid one with the latest upload date, with ties broken by greatest path. Arrival time is ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import BYTE_PRESERVING_ENCODING
from tillroll.operators.joins import broadcast_if_small
from tillroll.operators.ordering import top_per_key
from tillroll.schemas import EXPORT, KINDS, Kind
from tillroll.sources.paths import parse_upload_paths
from tillroll.storage import checkpoint, materialize

CATALOG_COLUMNS = (
    "path",
    "modified_at",
    "upload_date",
    *EXPORT,
    "kind",
    "size_bytes",
    "status",
)
CATALOG_SCHEMA = """path string, modified_at timestamp, upload_date date, branch string,
    period date, kind string, size_bytes bigint, status string"""
IS_VALID = "status = 'sound'"

# A 32-byte preamble is followed by 32-byte field descriptors, terminated by a carriage return.
_TERMINATED_HEADER_PATTERN = r"(?s)^.{32}((?:[^\r].{31})*+\r)"

# A descriptor holds the NUL-padded name, then the type at byte 11, width at 16, decimals at 17.
_FIELDS_SQL = r"""transform(
    regexp_extract_all(descriptors, '(?s).{32}', 0),
    d -> named_struct(
        'name', substring_index(left(d, 11), chr(0), 1),
        'type', substr(d, 12, 1),
        'width', ascii(substr(d, 17, 1)),
        'decimals', ascii(substr(d, 18, 1))))"""

# A record is a deletion flag byte followed by its fields; start is 1-based to match substr.
_FIELDS_WITH_OFFSETS_SQL = """transform(
    fields,
    (f, i) -> named_struct(
        'name', f.name, 'type', f.type, 'width', f.width, 'decimals', f.decimals,
        'start', aggregate(slice(fields.width, 1, i), 2, (start, width) -> start + width)))"""

_STATUS_SQL = """CASE
    WHEN kind IS NULL THEN 'stray'
    WHEN size_bytes < header_length
        OR descriptors = ''
        OR record_length <> aggregate(fields, 1, (length, f) -> length + f.width)
        OR exists(fields, f -> f.type NOT IN ('C', 'N', 'F', 'D', 'L')) THEN 'bad_header'
    WHEN size(array_except(required, fields.name)) > 0 THEN 'missing_field'
    WHEN size_bytes < header_length + record_count * record_length THEN 'truncated'
    ELSE 'sound' END"""


def required_field_names() -> Column:
    """Return the required field names for each row's ``kind``."""
    labels_by_kind = {
        name: ",".join(f.label for f in kind.fields) for name, kind in KINDS.items()
    }
    cases = " ".join(
        f"WHEN '{kind}' THEN '{labels}'" for kind, labels in labels_by_kind.items()
    )
    return F.expr(f"split(CASE kind {cases} END, ',')")


def inspect_uploads(files: DataFrame) -> DataFrame:
    """Add ``CATALOG_COLUMNS`` and the parsed ``header`` to a listing. Tolerates corrupt content."""
    fallback_size = "unread_bytes" if "unread_bytes" in files.columns else "NULL"
    size_sql = f"coalesce(bigint(length(content)), {fallback_size}) AS size_bytes"
    sized_files = parse_upload_paths(files).selectExpr(
        "*", size_sql, "substr(content, 1, 32) AS preamble"
    )
    preambles = sized_files.selectExpr(
        "*",
        f"{_little_endian_sql(4, 4)} AS record_count",
        f"int({_little_endian_sql(8, 2)}) AS header_length",
        f"int({_little_endian_sql(10, 2)}) AS record_length",
        f"int({_little_endian_sql(29, 1)}) AS code_page",
    )
    header_text = F.expr(
        f"decode(substr(content, 1, header_length), '{BYTE_PRESERVING_ENCODING}')"
    )
    parsed = preambles.withColumns(
        {
            "descriptors": F.regexp_extract(header_text, _TERMINATED_HEADER_PATTERN, 1),
            "required": required_field_names(),
        }
    ).withColumn("fields", F.expr(_FIELDS_SQL))
    header_sql = f"record_count, header_length, record_length, code_page, {_FIELDS_WITH_OFFSETS_SQL} AS fields"
    # inline() blocks predicate pushdown, which would duplicate the parsing logic in the filter.
    result_sql = f"inline(array(struct({_STATUS_SQL} AS status, struct({header_sql}) AS header)))"
    return parsed.selectExpr(
        *files.columns, "upload_date", *EXPORT, "kind", "size_bytes", result_sql
    )


def catalog_uploads(files: DataFrame, kind: Kind | None = None) -> DataFrame:
    """Materialize the ``CATALOG_COLUMNS`` of all files, optionally filtered by ``kind``."""
    catalog = inspect_uploads(files).select(*CATALOG_COLUMNS)
    return materialize(catalog.filter(F.col("kind") == kind.name) if kind else catalog)


def rejected_files(catalog: DataFrame) -> DataFrame:
    """Return unrecognized and corrupt files, with the rejection reason in ``status``."""
    return catalog.filter(f"NOT {IS_VALID}").select(*CATALOG_COLUMNS)


def current_files(catalog: DataFrame, *tie_breakers: Column) -> DataFrame:
    """Return the latest valid file per export and kind. ``tie_breakers`` rank versions of a path."""
    latest_first = [F.desc("upload_date"), F.desc("path"), *tie_breakers]
    return top_per_key(
        catalog.filter(IS_VALID), [*EXPORT, "kind"], latest_first, 1
    ).drop("place")


def delivered_files(catalog: DataFrame) -> DataFrame:
    """Return one valid file per export, kind and upload date, including superseded uploads."""
    keys = [*EXPORT, "kind", "upload_date"]
    return top_per_key(catalog.filter(IS_VALID), keys, [F.desc("path")], 1).drop(
        "place"
    )


def open_files(files: DataFrame, selected_files: DataFrame) -> DataFrame:
    """Inspect the files whose ``path`` is in ``selected_files`` so their records can be read.

    Up to a million paths are broadcast to avoid shuffling file content.
    """
    paths = broadcast_if_small(checkpoint(selected_files.select("path")))
    return inspect_uploads(files.join(paths, "path", "semi"))


def _little_endian_sql(offset: int, size: int) -> str:
    """Build SQL to read an unsigned integer at a preamble byte offset, or 0 if past the end."""
    hex_bytes = ", ".join(
        f"hex(substr(preamble, {offset + n}, 1))" for n in range(size, 0, -1)
    )
    return f"bigint(conv(concat('0', {hex_bytes}), 16, 10))"
