"""Test that column-wise decoding of DBF tables matches field-by-field decoding."""

import pytest

from tests.support import build
from tests.support.compare import assert_same_rows
from tillroll.schemas import REVCENT, SDET
from tillroll.sources.dbf_headers import inspect_uploads
from tillroll.sources.dbf_records import decode_blocks, decode_table, record_blocks

# Synthetic cell values: typical, edge-case and malformed.
CELLS = [
    *[b"", b"1", b"-0", b"+3", b"12.0", b"1.005", b"-.5", b"1.", b"1 2", b"***", b"\0"],
    b"\xe9\x81",
    *[
        b"9" * 16,
        b"9" * 17,
        b"9" * 19,
        b"20240229",
        b"20230229",
        b"00000101",
        b"00010101",
        b"T",
    ],
]


@pytest.mark.parametrize("kind", [SDET, REVCENT], ids=lambda kind: kind.name)
def test_decode_table_matches_decode_blocks(spark, kind):
    files = {build.upload_path(kind, "empty"): build.dbf(kind, [])}
    for type_code, width, mark in [
        ("N", 20, 0),
        ("C", 20, 1),
        ("D", 8, 3),
        ("C", 0, 0),
    ]:
        fields = [(field.label, type_code, width, 0) for field in reversed(kind.fields)]
        records = [[cell[:width]] * len(fields) for cell in CELLS * 2]
        content = build.dbf(fields, records, deleted=[0, 7], mark=mark)
        files |= {
            build.upload_path(kind, f"{type_code} {width} {n}"): content
            for n in range(20)
        }
    blocks_df = record_blocks(
        inspect_uploads(build.make_listing_df(spark, files)), block_bytes=900
    )
    table_df = decode_table(blocks_df, kind)
    expected = decode_blocks(blocks_df, [kind]).select(table_df.columns).collect()
    assert len(expected) == 80 * (2 * len(CELLS) - 2)
    assert_same_rows(table_df, expected)
