"""Executor-side parsing of DBF record blocks into columns.

Most files are small, so blocks with the same layout are batched together.
"""

import json
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from tillroll.functions.cells import (
    parse_dates,
    get_unparsed_cells,
    extract_matching,
    parse_standard_values,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The first byte of a record that has not been deleted.
LIVE_FLAG = b" "

_BATCH_BYTES = 2 << 20


class Records(NamedTuple):
    """Non-deleted records from ``blocks`` that share a ``layout``.

    ``block`` holds each record's block index, and ``place`` its index within that block.
    """

    blocks: pa.RecordBatch
    layout: dict
    data: np.ndarray
    block: np.ndarray
    place: np.ndarray

    def raw(self, field: dict | None) -> pa.Array:
        """Return a field's raw bytes, or nulls if the field is missing from the layout."""
        if field is None:
            return pa.nulls(len(self.data), pa.binary())
        start, width = field["start"] - 1, field["width"]
        offsets = np.arange(len(self.data) + 1, dtype=np.int32) * width
        buffers = map(
            pa.py_buffer, [offsets, self.data[:, start : start + width].tobytes()]
        )
        return pa.Array.from_buffers(pa.binary(), len(self.data), [None, *buffers])


def live_records(batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
    """Yield non-deleted records from the ``block`` and ``layout`` columns, a few MB at a time."""
    for batch in filter(len, batches):
        layouts = batch["layout"].dictionary_encode()
        layout_ids, sizes = np.asarray(layouts.indices), np.asarray(
            pc.binary_length(batch["block"])
        )
        order = np.argsort(layout_ids, kind="stable")
        chunk_ids = dict(zip(order, np.cumsum(sizes[order]) // _BATCH_BYTES))
        for (layout_id, _), group in groupby(
            order, key=lambda i: (layout_ids[i], chunk_ids[i])
        ):
            indices, layout = list(group), json.loads(
                layouts.dictionary[layout_id].as_py()
            )
            content = b"".join(batch["block"][i].as_py() for i in indices)
            data = np.frombuffer(content, np.uint8).reshape(-1, layout["record_length"])
            record_counts = sizes[indices] // layout["record_length"]
            live_indices = np.flatnonzero(data[:, 0] == ord(LIVE_FLAG))
            block_indices = np.repeat(np.arange(len(indices)), record_counts)[
                live_indices
            ]
            record_indices = (
                live_indices - (np.cumsum(record_counts) - record_counts)[block_indices]
            )
            blocks = batch.drop_columns(["layout", "block"]).take(indices)
            yield Records(
                blocks, layout, data[live_indices], block_indices, record_indices
            )


def typed_cells(
    batches: Iterator[pa.RecordBatch], wanted: Sequence[tuple[str, str, pa.DataType]]
) -> Iterator[pa.RecordBatch]:
    """Parse non-deleted records into typed rows, keeping the raw bytes of nonstandard values.

    ``wanted`` lists (column name, DBF field name, type) for each field. The ``place`` column is a
    record's index in its block.
    """
    for records in live_records(batches):
        fields = {field["name"]: field for field in reversed(records.layout["fields"])}
        batch = records.blocks.take(records.block).append_column(
            "place", pa.array(records.place)
        )
        for name, label, value_type in wanted:
            raw = records.raw(fields.get(label))
            if label not in fields:
                parsed = pa.nulls(len(raw), value_type)
            elif pa.types.is_date(value_type):
                parsed = parse_dates(extract_matching(raw, r"^\d{8}\z"))
            else:
                parsed = parse_standard_values(raw, value_type)
            batch = batch.append_column(f"{name}_usual", parsed)
            batch = batch.append_column(name, get_unparsed_cells(raw, parsed))
        yield batch
