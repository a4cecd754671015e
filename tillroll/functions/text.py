"""Helpers for parsing values from text and writing text to CSV."""

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schemas import DATE, NUMBER, TEXT

# Cell values treated as null in CSV files and workbooks.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The only encoding that maps every byte to the code point with the same value.
BYTE_PRESERVING_ENCODING = "ISO-8859-1"

DECIMAL_PATTERN = r"^ *[+-]?(?:\d+\.?\d*|\.\d+) *\z"
_SCIENTIFIC_PATTERN = r"^ *[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"
_INTEGER_PATTERN = r"^ *[+-]?\d+(?:\.0*)? *\z"
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Inside a lambda, Spark would otherwise re-evaluate it for every reference.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, func)


def replace_null_tokens(cell: Column) -> Column:
    """Replace empty strings and null tokens with null. Values are not trimmed."""
    return F.when(~cell.isin(*NULL_TOKENS), cell)


def parse(text: Column, column_type: str) -> Column:
    """Parse a string column as a numeric, date or text type. Invalid values become null.

    Spark's casts alone are both too lenient (``2024-4`` is accepted as a date) and too strict
    (``12.0`` is rejected as an integer), so values are validated against a regex first.
    """
    if column_type == NUMBER:
        return F.when(
            text.rlike(_INTEGER_PATTERN),
            F.substring_index(text, ".", 1).try_cast(NUMBER),
        )
    if column_type.startswith("decimal"):
        return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(column_type))
    if column_type == "double":
        return F.when(text.rlike(_SCIENTIFIC_PATTERN), text.try_cast(column_type))
    if column_type == DATE:
        return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast(DATE))
    if column_type == TEXT:
        return text
    raise ValueError(f"cannot read text as {column_type}")


def build_decoding_table(encoding: str) -> str:
    """Build a byte-to-character table. Raise if ``decode`` does not support the encoding."""
    decoding_table = bytes(range(256)).decode(encoding, errors="replace")
    if len(decoding_table) != 256:
        raise ValueError(f"{encoding} is neither UTF-8 nor a single-byte encoding")
    return decoding_table


def decode(raw: Column, encoding: str) -> Column:
    """Decode bytes as UTF-8 or any single-byte encoding. Undefined bytes become U+FFFD.

    Spark supports only a few charsets, so code pages are applied with ``translate``.
    """
    if codecs.lookup(encoding).name == "utf-8":
        return F.make_valid_utf8(raw.cast("string"))
    decoding_table = build_decoding_table(encoding)
    char_map = {
        chr(byte): char for byte, char in enumerate(decoding_table) if chr(byte) != char
    }
    text = F.decode(raw, BYTE_PRESERVING_ENCODING)
    return (
        F.translate(text, "".join(char_map), "".join(char_map.values()))
        if char_map
        else text
    )


def normalize_name(col_name: str) -> Column:
    """Lowercase a name, trim it and collapse repeated spaces."""
    return F.lower(F.regexp_replace(F.trim(col_name), " +", " "))
