"""Row-by-row reference readers for DBF, CSV and XLSX in plain Python, independent of the jobs."""

import csv
import io
import re
import struct
import zipfile
from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from xml.dom import minidom

import pyarrow.parquet as pq

from tillroll.functions.text import NULL_TOKENS
from tillroll.schemas import DATE, KINDS, NUMBER, TEXT


@dataclass
class Upload:
    """An uploaded file. ``records`` maps the position of each non-deleted record to its values."""

    path: str
    modified_at: datetime
    content: bytes
    status: str = "stray"
    upload_date: date | None = None
    branch: str | None = None
    period: date | None = None
    kind: str | None = None
    count: int | None = None
    fields: list = field(default_factory=list)
    records: dict = field(default_factory=dict)

    @property
    def export(self) -> tuple:
        return self.branch, self.period

    def pos_values(self, position: int) -> tuple:
        values = (
            (self.records[position][f.label], f.type) for f in KINDS[self.kind].fields
        )
        return tuple(int(v) if t == NUMBER and v is not None else v for v, t in values)


def rows_of(root, name: str) -> list[tuple]:
    table = pq.read_table(Path(root, f"{name}.parquet"))
    return [tuple(row.values()) for row in table.to_pylist()]


def read_uploads(root) -> list[Upload]:
    return [read_upload(*row) for row in rows_of(root, "dbf_files")]


def sound(files: list[Upload], *kinds: str) -> list[Upload]:
    """Return the valid files of ``kinds`` (default: all), sorted by upload date, then path."""
    valid_files = (
        file
        for file in files
        if file.status == "sound" and file.kind in (kinds or KINDS)
    )
    return sorted(valid_files, key=lambda file: (file.upload_date, file.path))


def current(files: list[Upload]) -> dict[tuple, dict[str, Upload]]:
    """Return the latest valid file for each export and kind."""
    exports = {}
    for file in sound(files):
        exports.setdefault(file.export, {})[file.kind] = file
    return exports


def deliveries(files: list[Upload], kind: str) -> list[list[Upload]]:
    """Return each export's valid files of ``kind``, deduplicated and sorted by upload date."""
    exports = {}
    for file in sound(files, kind):
        exports.setdefault(file.export, {})[file.upload_date] = file
    return [list(by_date.values()) for by_date in exports.values()]


def read_upload(path: str, modified_at: datetime, content: bytes) -> Upload:
    file = Upload(path, modified_at, content)
    parts = path.split("/")
    if len(parts) != 4 or not parts[1] or not _parse_date(parts[0], "-"):
        return file
    kind = _parse_kind(parts[2], parts[3].encode().upper().decode(), ".DBF")
    if kind:
        file.upload_date, file.branch, file.kind = (
            _parse_date(parts[0], "-"),
            parts[1],
            kind,
        )
        file.period = _parse_month(parts[2])
        file.status = _decode(file)
    return file


def _decode(file: Upload) -> str:
    content = file.content
    if len(content) < 32:
        return "bad_header"
    record_count, header_length, record_length = struct.unpack_from("<IHH", content, 4)
    terminator_offsets = [
        i for i in range(32, min(header_length, len(content)), 32) if content[i] == 0x0D
    ]
    if len(content) < header_length or not terminator_offsets:
        return "bad_header"
    descriptors = struct.iter_unpack(
        "<11sc4xBB14x", content[32 : terminator_offsets[0]]
    )
    for name, type_code, width, decimals in descriptors:
        name = name.split(b"\0")[0].decode("latin-1")
        file.fields.append((name, type_code.decode("latin-1"), width, decimals))
    all_types_supported = all(f[1] in "CNFDL" for f in file.fields)
    if record_length != 1 + sum(f[2] for f in file.fields) or not all_types_supported:
        return "bad_header"
    if {f.label for f in KINDS[file.kind].fields} - {f[0] for f in file.fields}:
        return "missing_field"
    if len(content) < header_length + record_count * record_length:
        return "truncated"

    header_encoding = "cp437" if content[29] == 1 else "cp1252"
    encoding = "latin-1" if file.kind in ("MENU", "PAGES") else header_encoding
    file.count, stream = record_count, io.BytesIO(content[header_length:])
    for position in range(record_count):
        deletion_flag = stream.read(1)
        values = {
            name: _parse_dbf_value(stream.read(width), type_code, encoding)
            for name, type_code, width, _ in file.fields
        }
        if deletion_flag == b" ":
            file.records[position] = values
    return "sound"


def _parse_dbf_value(raw: bytes, type_code: str, encoding: str):
    if type_code == "C":
        return raw.rstrip(b" \0").decode(encoding, "replace")
    text = raw.decode("latin-1")
    if type_code == "L":
        return {"T": True, "Y": True, "F": False, "N": False}.get(text)
    return _parse_date(text, "") if type_code == "D" else _parse_decimal(text)


def staged(root) -> dict[tuple, dict[str, list[dict]]]:
    """Read the staged CSV rows as dicts of strings, grouped by export and kind."""
    exports = {}
    for path, _, content in rows_of(root, "sheet_files"):
        parts = path.split("/")
        if (
            len(parts) == 4
            and parts[0] == "staged"
            and (kind := _parse_kind(*parts[2:], ".csv"))
        ):
            rows = csv.DictReader(io.StringIO(content.decode(), newline=""))
            exports.setdefault((parts[1], _parse_month(parts[2])), {})[kind] = list(
                rows
            )
    return exports


def parse_staged_row(row: dict, fields) -> tuple:
    """Return a staged row's index followed by its parsed values for ``fields``."""

    def parse_value(text: str | None, column_type: str):
        if text is None or text in NULL_TOKENS:
            return None
        if column_type in (TEXT, DATE):
            return text if column_type == TEXT else _parse_date(text, "-")
        number = _parse_decimal(text)
        if column_type == NUMBER:
            return int(number) if number is not None and number == int(number) else None
        return number

    return int(row[""]), *(parse_value(row.get(f.label), f.type) for f in fields)


def workbooks(root) -> dict[tuple, list[tuple] | None]:
    """Read (sheet_row, name, category) rows by branch and lookup. Invalid workbooks map to None."""
    lookups = {}
    for path, _, content in rows_of(root, "sheet_files"):
        if path_match := re.fullmatch(
            r"lookups/([^/]+)/(GROUP_LOOKUP|RC_LOOKUP)\.xlsx", path
        ):
            cells = (
                _read_cells(content) if zipfile.is_zipfile(io.BytesIO(content)) else {}
            )
            last_column = max((column for _, column in cells), default=None)
            row_numbers = sorted(
                {row for row, column in cells if row > 1 and column in "BC"}
            )
            entries = [
                (n, cells.get((n, "B")), cells.get((n, "C"))) for n in row_numbers
            ]
            is_valid = last_column == ("C" if path_match[2] == "GROUP_LOOKUP" else "I")
            lookups[path_match.groups()] = entries if is_valid else None
    return lookups


def _read_cells(content: bytes) -> dict[tuple, str]:
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        exists = part in archive.namelist()
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if exists
            else []
        )

    def get_text(node, tag: str) -> str:
        return "".join(
            c.data for elem in node.getElementsByTagName(tag) for c in elem.childNodes
        )

    rel_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    rels = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    target = next(
        rel.getAttribute("Target") for rel in rels if rel.getAttribute("Id") == rel_id
    )
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    cells = {}
    for cell in find_elements("xl/" + target.removeprefix("/xl/"), "c"):
        raw_value = get_text(cell, "v") or get_text(cell, "t")
        address = cell.getAttribute("r")
        value = (
            shared_strings[int(raw_value)]
            if cell.getAttribute("t") == "s"
            else raw_value
        )
        if value not in NULL_TOKENS:
            cells[int(address[1:]), address[0]] = value
    return cells


def _parse_kind(month: str, name: str, extension: str) -> str | None:
    for kind in KINDS.values():
        if (
            _parse_month(month)
            and name == kind.name + (month if kind.transactions else "") + extension
        ):
            return kind.name
    return None


def _parse_month(code: str) -> date | None:
    return _parse_date(f"20{code[2:]}-{code[:2]}-01", "-")


def _parse_date(text: str, separator: str) -> date | None:
    if not re.fullmatch(separator.join(["[0-9]{4}", "[0-9]{2}", "[0-9]{2}"]), text):
        return None
    try:
        return date.fromisoformat(text)
    except ValueError:
        return None


def _parse_decimal(text: str) -> Decimal | None:
    digits = text.strip(" ")
    digits = digits[1:] if digits[:1] in ("+", "-") else digits
    is_valid = digits.isascii() and digits.replace(".", "", 1).isdigit()
    return Decimal(text) if is_valid else None
