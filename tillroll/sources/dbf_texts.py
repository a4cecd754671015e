"""Convert the fields of DBF records to strings for CSV output."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from tillroll.functions.cells import quote_csv_cells, parse_dates, extract_matching
from tillroll.functions.text import DECIMAL_PATTERN
from tillroll.sources.dbf_cells import Records, live_records

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def as_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per block, with the CSV header and record lines in a single cell."""
    for records in live_records(batches):
        row_numbers, *columns = _numbered_text_columns(records)
        fields = records.layout["fields"]
        cells = (
            quote_csv_cells(col) if f["type"] == "C" else col
            for f, col in zip(fields, columns)
        )
        prefixes = pc.binary_join_element_wise("", row_numbers, "\n")
        lines = pc.binary_join_element_wise(
            prefixes, *cells, ",", null_handling="replace"
        )
        bodies = pc.binary_join(pa.ListArray.from_arrays(_bounds(records), lines), "")
        header = ",".join(
            quote_csv_cells(pa.array(_header_labels(records))).to_pylist()
        )
        block_indices = np.arange(len(records.blocks))
        csv_text = pc.binary_join_element_wise(header, bodies, "")
        yield _rows(records, block_indices, np.zeros_like(block_indices), [csv_text])


def as_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each block's header and non-deleted records as ``cells``, indexed by ``place``."""
    for records in live_records(batches):
        block_indices = np.arange(len(records.blocks))
        header_columns = [
            pa.repeat(label, len(block_indices)) for label in _header_labels(records)
        ]
        yield _rows(
            records, block_indices, np.zeros_like(block_indices), header_columns
        )
        yield _rows(
            records, records.block, records.place + 1, _numbered_text_columns(records)
        )


def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``row_count`` and ``null_values`` counts per block. Character fields are never null."""
    for records in live_records(batches):
        null_counts = np.zeros(len(records.blocks), np.int64)
        for field in records.layout["fields"]:
            if field["type"] != "C":
                null_mask = np.asarray(_field_as_text(records, field).is_null())
                null_counts += np.bincount(
                    records.block[null_mask], minlength=len(null_counts)
                )
        batch = records.blocks.append_column(
            "row_count", pa.array(np.diff(_bounds(records)))
        )
        yield batch.append_column("null_values", pa.array(null_counts))


def _field_as_text(records: Records, field: dict) -> pa.Array:
    """Decode a field to strings, with null for missing or invalid values."""
    raw, type_code = records.raw(field), field["type"]
    if type_code in ("N", "F"):
        return extract_matching(raw, DECIMAL_PATTERN)
    if type_code == "D":
        return parse_dates(extract_matching(raw, r"^ *\d{8} *\z")).cast(pa.string())
    if type_code == "L":
        is_true = pc.match_substring_regex(
            extract_matching(raw, r"^ *[TYFN] *\z"), "[TY]"
        )
        return pc.if_else(is_true, "True", "False")
    dict_array = raw.dictionary_encode()
    encoding = records.layout["encoding"]
    decoded = [
        value.decode(encoding, "replace").rstrip(" \0")
        for value in dict_array.dictionary.tolist()
    ]
    return pa.array(decoded, pa.string()).take(dict_array.indices)


def _bounds(records: Records) -> np.ndarray:
    return np.searchsorted(records.block, np.arange(len(records.blocks) + 1))


def _header_labels(records: Records) -> list[str]:
    return ["", *(field["name"] for field in records.layout["fields"])]


def _numbered_text_columns(records: Records) -> list[pa.Array]:
    row_offsets = np.asarray(records.blocks["live_before"]) - _bounds(records)[:-1]
    row_numbers = pa.array(
        row_offsets[records.block] + np.arange(len(records.block))
    ).cast(pa.string())
    return [
        row_numbers,
        *(_field_as_text(records, field) for field in records.layout["fields"]),
    ]


def _rows(
    records: Records,
    block_indices: np.ndarray,
    positions: np.ndarray,
    columns: list[pa.Array],
) -> pa.RecordBatch:
    num_rows = len(block_indices)
    num_columns = len(columns)
    row_major_indices = (
        np.arange(num_columns * num_rows).reshape(num_columns, num_rows).T.ravel()
    )
    offsets = np.arange(num_rows + 1) * num_columns
    cells = pa.ListArray.from_arrays(
        offsets, pa.concat_arrays(columns).take(row_major_indices)
    )
    batch = records.blocks.take(block_indices).append_column(
        "place", pa.array(positions)
    )
    return batch.append_column("cells", cells)
