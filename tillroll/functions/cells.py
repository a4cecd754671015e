"""Vectorized parsing of cell values, run in the task that extracts them from their files.

Nearly all numbers and dates use a standard format, which Arrow parses without a per-cell loop.
Other formats are returned to Spark as strings, so that a single set of parsing rules handles them.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def extract_matching(cells: pa.Array, pattern: str) -> pa.Array:
    """Return cells matching an ASCII ``pattern`` as space-trimmed strings, and null otherwise."""
    matches = pc.if_else(
        pc.match_substring_regex(cells, pattern), cells, pa.scalar(None, cells.type)
    )
    return pc.ascii_trim(matches.cast(pa.string()), " ")


def parse_dates(date_strings: pa.Array) -> pa.Array:
    """Parse eight-digit ``YYYYMMDD`` strings as dates, returning null for invalid dates."""
    numbers = np.asarray(date_strings.cast(pa.int32()).fill_null(0))
    year = numbers // 10_000
    month = numbers // 100 % 100
    day = numbers % 100
    months = ((year - 1970) * 12 + month - 1).astype("datetime64[M]")
    dates = months.astype("datetime64[D]") + (day - 1).astype("timedelta64[D]")
    is_valid = (
        (year > 0)
        & (month > 0)
        & (month <= 12)
        & (dates.astype("datetime64[M]") == months)
    )
    return pa.array(dates, pa.date32(), mask=~is_valid)


def parse_standard_values(cells: pa.Array, wanted: pa.DataType) -> pa.Array:
    """Parse cells as type ``wanted``, returning null for nonstandard or out-of-range values."""
    if pa.types.is_date(wanted):
        return parse_dates(
            pc.replace_substring(
                extract_matching(cells, r"^\d{4}-\d\d-\d\d\z"), "-", ""
            )
        )
    if pa.types.is_int64(wanted):
        return extract_matching(cells, r"^ *-?\d{1,18} *\z").cast(wanted)
    if pa.types.is_decimal(wanted) and 0 < wanted.scale < wanted.precision:
        decimal_pattern = (
            rf"\d{{1,{wanted.precision - wanted.scale}}}(?:\.\d{{1,{wanted.scale}}})?"
        )
        return extract_matching(cells, rf"^ *-?{decimal_pattern} *\z").cast(wanted)
    return pa.nulls(len(cells), wanted)


def get_unparsed_cells(cells: pa.Array, parsed_values: pa.Array) -> pa.Array:
    """Return the raw cells where ``parsed_values`` is null, and null elsewhere."""
    return pc.if_else(parsed_values.is_null(), cells, pa.scalar(None, cells.type))


def quote_csv_cells(cells: pa.Array) -> pa.Array:
    """Format strings as CSV cells, quoting and escaping only where required."""
    needs_quoting = pc.match_substring_regex(cells, '[",\r\n]')
    if not pc.any(needs_quoting).as_py():
        return cells
    quoted = pc.binary_join_element_wise(
        '"', pc.replace_substring(cells, '"', '""'), '"', ""
    )
    return pc.if_else(needs_quoting, quoted, cells)
