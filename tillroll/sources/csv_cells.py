"""Executor-side parsing of CSV row blocks into columns.

Blocks with the same header layout are batched through Arrow's reader. Only blocks with malformed or
nonstandard rows, which CSV readers handle inconsistently, fall back to row-by-row parsing.
"""

import re
import sys
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark import cloudpickle

from tillroll.functions.cells import get_unparsed_cells, parse_standard_values

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A cell is an optional quoted part, then anything up to a comma or line break. The quantifiers are
# possessive, so matching takes linear time and no backtracking stack, regardless of cell length.
CELL_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
ROW_PATTERN = rf"(?=[^\r\n]){CELL_PATTERN}(?:,{CELL_PATTERN})*+"
_WELL_FORMED_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_WELL_FORMED_ROW_PATTERN = (
    rf"{_WELL_FORMED_CELL_PATTERN}(?:,{_WELL_FORMED_CELL_PATTERN})*+"
)

# A cell that all CSV readers parse identically, and a sentinel that no such cell can contain.
_REGULAR_CELL_PATTERN = r'(?:"(?:[^"\x00\x01]|"")*"|[^",\r\n\x00\x01]*)'
_BLOCK_START = "\x01"

# Above this many columns, the row regex would be too large to compile.
_REGULAR_WIDTH = 1000

_BATCH_BYTES = 2 << 20


def split_blocks(
    batches: Iterator[pa.RecordBatch], types: dict[str, pa.DataType]
) -> Iterator[pa.RecordBatch]:
    """Parse CSV blocks into typed rows, keeping the raw text of nonstandard values.

    ``place`` is a row's index in its block, and ``whole`` marks well-formed rows. A block's
    ``layout`` is its header's column count, followed by each field's 1-based position.
    """
    for batch in filter(len, batches):
        texts = batch["block"].fill_null("")
        files = batch.drop_columns(["layout", "block"])
        layouts = [
            [number or 0 for number in layout] for layout in batch["layout"].to_pylist()
        ]
        has_rows = np.asarray(pc.match_substring_regex(texts, r"[^\r\n]"))
        order = sorted(np.flatnonzero(has_rows), key=layouts.__getitem__)
        sizes = np.asarray(pc.binary_length(texts))
        chunk_ids = dict(zip(order, np.cumsum(sizes[order]) // _BATCH_BYTES))
        for ((width, *positions), _), group in groupby(
            order, key=lambda i: (layouts[i], chunk_ids[i])
        ):
            indices = np.array(list(group))
            for block_indices, row_indices, well_formed, cells in _parse_blocks(
                texts.take(indices), width, positions
            ):
                yield _build_typed_batch(
                    files.take(indices[block_indices]),
                    row_indices,
                    well_formed,
                    cells,
                    types,
                )
        if len(empty_files := files.filter(pa.array(~has_rows))):
            nulls = [None] * len(empty_files)
            yield _build_typed_batch(
                empty_files, nulls, nulls, [None] * len(types), types
            )


def _parse_blocks(
    texts: pa.Array, width: int, positions: Sequence[int]
) -> Iterator[tuple]:
    """Yield batches of (block indices, row indices, well-formed flags, columns at ``positions``)."""
    row = ",".join([_REGULAR_CELL_PATTERN] * width)
    is_regular = np.zeros(len(texts), bool)
    if width <= _REGULAR_WIDTH:
        is_regular = np.asarray(
            pc.match_substring_regex(texts, rf"^(?:{row}(?:[\r\n]+|\z))*\z")
        )
    if is_regular.any():
        sentinel_row = f"{_BLOCK_START}{',' * (width - 1)}\n".encode()
        blocks = texts.filter(pa.array(is_regular)).cast(pa.binary()).to_pylist()
        content = b"".join(sentinel_row + b + b"\n" for b in blocks)
        names = [*map(str, range(width))]
        table = csv.read_csv(
            pa.BufferReader(content),
            csv.ReadOptions(
                use_threads=False, block_size=len(content) + 1, column_names=names
            ),
            csv.ParseOptions(newlines_in_values=True),
            csv.ConvertOptions(column_types=dict.fromkeys(names, pa.string())),
        )
        is_sentinel = np.asarray(pc.equal(table[0], _BLOCK_START))
        data_indices = np.flatnonzero(~is_sentinel)
        block_index = np.cumsum(is_sentinel)[data_indices] - 1
        row_index = data_indices - np.flatnonzero(is_sentinel)[block_index] - 1
        cells = [
            table[pos - 1].combine_chunks().take(data_indices) if pos else None
            for pos in positions
        ]
        yield np.flatnonzero(is_regular)[block_index], row_index, np.ones(
            len(data_indices), bool
        ), cells
    for block_index in np.flatnonzero(~is_regular):
        lines = re.findall(ROW_PATTERN, texts[block_index].as_py())
        rows = [re.findall(f"({CELL_PATTERN}),", f"{line},") for line in lines]
        quote_checks = (
            re.fullmatch(_WELL_FORMED_ROW_PATTERN, line) is not None for line in lines
        )
        well_formed = [
            len(row) == width and quotes_valid
            for row, quotes_valid in zip(rows, quote_checks)
        ]
        cells = [
            pa.array([_cell_text_at(row, pos) for row in rows], pa.string())
            for pos in positions
        ]
        yield np.full(len(rows), block_index), np.arange(len(rows)), well_formed, cells


def _cell_text_at(row: Sequence[str], position: int) -> str | None:
    cell = row[position - 1] if 0 < position <= len(row) else None
    if cell and cell.startswith('"'):
        return re.sub(r'(?s)^"(.*)"', r"\1", cell).replace('""', '"')
    return cell


def _build_typed_batch(
    files: pa.RecordBatch,
    row_indices: Sequence[int | None],
    well_formed: Sequence[bool | None],
    columns: Sequence[pa.Array | None],
    types: dict[str, pa.DataType],
) -> pa.RecordBatch:
    batch = files.append_column("place", pa.array(row_indices, pa.int64()))
    batch = batch.append_column("whole", pa.array(well_formed, pa.bool_()))
    for (name, value_type), cells in zip(types.items(), columns):
        cells = pa.nulls(len(batch), pa.string()) if cells is None else cells
        parsed = parse_standard_values(cells, value_type)
        batch = batch.append_column(f"{name}_usual", parsed)
        batch = batch.append_column(name, get_unparsed_cells(cells, parsed))
    return batch
