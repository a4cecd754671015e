"""Parse the first sheet of XLSX files, the only step with no built-in Spark function.

This module is pickled by value for the executors, so it must not import from the package.
"""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa

_ROW_ARROW_TYPE = pa.struct(
    [("sheet_row", pa.int64()), ("cells", pa.map_(pa.int32(), pa.string()))]
)
_SHEET_ARROW_TYPE = pa.struct(
    [("error", pa.string()), ("rows", pa.list_(_ROW_ARROW_TYPE))]
)
SHEET_TYPE = (
    "struct<error string, rows array<struct<sheet_row bigint, cells map<int, string>>>>"
)


def unpack_sheets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``content`` with a ``sheet`` struct holding the parsed rows or the parse error."""
    for batch in batches:
        sheets = [_try_parse_sheet(content.as_py()) for content in batch["content"]]
        yield batch.drop_columns("content").append_column(
            "sheet", pa.array(sheets, _SHEET_ARROW_TYPE)
        )


def _try_parse_sheet(content: bytes) -> pa.Scalar:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return pa.scalar(
                {"rows": list(_read_first_sheet(archive))}, _SHEET_ARROW_TYPE
            )
    except Exception as error:
        # A corrupt file can raise a zip, zlib, XML, key or value error; none should fail the batch.
        return pa.scalar(
            {"error": f"{type(error).__name__}: {error}"}, _SHEET_ARROW_TYPE
        )


def _read_first_sheet(archive: zipfile.ZipFile) -> Iterator[dict]:
    """Yield rows with cell text keyed by column number. XLSX omits blank cells and rows."""

    def read_part(target: str) -> ElementTree.Element:
        part_path = posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")
        return ElementTree.fromstring(archive.read(part_path))

    relationships = {rel.get("Id"): rel for rel in read_part("_rels/workbook.xml.rels")}
    shared_strings = [
        _join_text_runs(item)
        for rel in relationships.values()
        if rel.get("Type").endswith("/sharedStrings")
        for item in read_part(rel.get("Target"))
    ]
    first_sheet = read_part("workbook.xml").find("{*}sheets/{*}sheet")
    rel_id = {name.rpartition("}")[2]: value for name, value in first_sheet.items()}[
        "id"
    ]

    row_number = 0
    for row in read_part(relationships[rel_id].get("Target")).iterfind(
        "{*}sheetData/{*}row"
    ):
        row_number = int(row.get("r", row_number + 1))
        cells, column_number = {}, 0
        for cell in row.iterfind("{*}c"):
            column_number = _parse_column_number(cell.get("r", "")) or column_number + 1
            cells[column_number] = _get_cell_text(cell, shared_strings)
        yield {"sheet_row": row_number, "cells": list(cells.items())}


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


def _get_cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    inline_string = cell.find("{*}is")
    if inline_string is not None:
        return _join_text_runs(inline_string)
    value = cell.findtext("{*}v")
    return shared_strings[int(value)] if value and cell.get("t") == "s" else value


def _join_text_runs(item: ElementTree.Element) -> str:
    """Concatenate text runs, skipping phonetic hints and decoding escapes such as ``_x000D_``."""
    runs = [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    text = "".join(run.text or "" for run in runs)
    return re.sub("_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)
