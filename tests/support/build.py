"""Test data builders for DBF files, CSV files, workbooks and Parquet tables."""

import csv
import io
import struct
import zipfile
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from tillroll.schemas import (
    AMOUNT,
    DATE,
    LISTING_SCHEMA,
    NUMBER,
    TABLE_SCHEMAS,
    TEXT,
    Kind,
)

APRIL = date(2024, 4, 1)
FIRST_UPLOAD_TIME = datetime(2024, 4, 7, tzinfo=UTC)

_DBF_TYPES = {
    NUMBER: ("N", 10, 0),
    AMOUNT: ("N", 12, 2),
    DATE: ("D", 8, 0),
    TEXT: ("C", 24, 0),
}
_ARROW_TYPES = {
    NUMBER: pa.int64(),
    AMOUNT: pa.decimal128(18, 2),
    DATE: pa.date32(),
    TEXT: pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
}

# XML namespaces used in XLSX workbooks.
_SHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def layout(kind: Kind) -> list[tuple]:
    """Return (name, type, width, decimals) for each POS column of ``kind``."""
    return [(field.label, *_DBF_TYPES[field.type]) for field in kind.fields]


def dbf(
    fields, records, deleted=(), mark=0, padding=0, end=b"\x1a", encoding="latin-1"
) -> bytes:
    """Build a DBF file. Values passed as bytes are written without encoding."""
    fields = layout(fields) if isinstance(fields, Kind) else fields
    sizes = (33 + 32 * len(fields) + padding, 1 + sum(field[2] for field in fields))
    parts = [struct.pack("<B3xIHH17xB2x", 3, len(records), *sizes, mark)]
    for name, type_code, width, decimals in fields:
        parts.append(
            struct.pack(
                "<11sc4xBB14x", name.encode(), type_code.encode(), width, decimals
            )
        )
    parts.append(b"\r" + bytes(padding))
    for position, record in enumerate(records):
        parts.append(b"*" if position in deleted else b" ")
        for (_, type_code, width, _), value in zip(fields, record, strict=True):
            if isinstance(value, date):
                value = value.strftime("%Y%m%d")
            if not isinstance(value, bytes):
                value = ("" if value is None else str(value)).encode(
                    encoding, "replace"
                )
            assert len(value) <= width
            parts.append(value.ljust(width) if type_code == "C" else value.rjust(width))
    return b"".join(parts) + end


def make_csv(header, rows, line_terminator="\n") -> bytes:
    """Build a staged CSV file with a leading unnamed index column."""
    buffer = io.StringIO()
    indexed_rows = ([index, *row] for index, row in enumerate(rows))
    csv.writer(buffer, lineterminator=line_terminator).writerows(
        [["", *header], *indexed_rows]
    )
    return buffer.getvalue().encode()


def workbook(rows) -> bytes:
    """Build a workbook with ``rows`` as inline strings on the first sheet, omitting None cells."""

    def render_cell(row_number, column_index, value) -> str:
        text = escape(str(value), {"\r": "&#13;"})
        return f'<c r="{chr(65 + column_index)}{row_number}" t="inlineStr"><is><t>{text}</t></is></c>'

    def render_row(row_number, values) -> str:
        cells = (
            render_cell(row_number, *pair)
            for pair in enumerate(values)
            if pair[1] is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    return make_workbook_from_xml(
        "".join(render_row(*pair) for pair in enumerate(rows, 1))
    )


def make_workbook_from_xml(rows_xml: str, shared_strings: str = "") -> bytes:
    """Build a workbook from row XML. The first sheet is stored second, after a dummy sheet."""
    sheet_template = (
        f'<worksheet xmlns="{_SHEET_NS}"><sheetData>%s</sheetData></worksheet>'
    )
    rel_template = f'<Relationship Id="%s" Type="{_RELATIONSHIPS_NS}/%s" Target="%s"/>'
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{_SHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
        '<sheet name="Map" sheetId="2" r:id="b"/><sheet name="Old" sheetId="1" r:id="a"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{_PACKAGE_NS}">'
        + rel_template % ("a", "worksheet", "worksheets/sheet1.xml")
        + rel_template % ("b", "worksheet", "/xl/worksheets/sheet2.xml")
        + rel_template % ("c", "sharedStrings", "sharedStrings.xml")
        + "</Relationships>",
        "xl/worksheets/sheet1.xml": sheet_template
        % '<row r="2"><c r="Z2"><v>1</v></c></row>',
        "xl/worksheets/sheet2.xml": sheet_template % rows_xml,
        "xl/sharedStrings.xml": f'<sst xmlns="{_SHEET_NS}">{shared_strings}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def file_name(kind: Kind, period: date = APRIL) -> str:
    return f"{period:%m%y}/{kind.name}{f'{period:%m%y}' if kind.transactions else ''}"


def upload_path(kind: Kind, branch="Quay", day="2024-04-07", period=APRIL) -> str:
    return f"{day}/{branch}/{file_name(kind, period)}.DBF"


def make_listing_rows(files: dict[str, bytes]) -> list[tuple]:
    """Build file listing rows with modification times one minute apart."""
    indexed_files = enumerate(files.items())
    return [
        (path, FIRST_UPLOAD_TIME + timedelta(minutes=n), data)
        for n, (path, data) in indexed_files
    ]


def make_listing_df(spark, files: dict[str, bytes]):
    return spark.createDataFrame(
        _to_arrow_table(LISTING_SCHEMA, make_listing_rows(files))
    )


def make_table_df(spark, name: str, rows):
    """Build a DataFrame for the named table. Rows are tuples, or dicts that may omit columns."""
    return spark.createDataFrame(_to_arrow_table(TABLE_SCHEMAS[name], rows))


def write_table(root, name: str, rows, part: str = "all") -> None:
    """Write a Parquet part file to a table under ``root``, overwriting any of the same name."""
    table_dir = Path(root, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(TABLE_SCHEMAS[name], rows), table_dir / f"{part}.parquet"
    )


def write_files(directory, files: dict[str, bytes]) -> None:
    for path, content in files.items():
        Path(directory, path).parent.mkdir(parents=True, exist_ok=True)
        Path(directory, path).write_bytes(content)


def _to_arrow_table(schema: str, rows) -> pa.Table:
    columns = [column.split() for column in schema.split(", ")]
    schema = pa.schema(
        [(name, _ARROW_TYPES[column_type]) for name, column_type in columns]
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)
