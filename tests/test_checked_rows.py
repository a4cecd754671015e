"""Test that column-wise validation of stored reports follows the standard CSV parsing rules."""

import random

import pytest

from tests.support import build
from tests.support.compare import assert_same_rows
from tillroll.schemas import AMOUNT, DATE, NUMBER, TEXT, Field
from tillroll.sources.csv_files import read_checked_rows, read_rows

FIELDS = [
    Field(*field) for field in zip("abcde", [NUMBER, AMOUNT, DATE, TEXT, "double"])
]

# Synthetic cell values: typical, edge-case and malformed.
CELLS = [
    *[
        "",
        "1",
        "-0",
        " 7 ",
        "+3",
        "12.0",
        "1.005",
        "-.5",
        "1e3",
        "9" * 16,
        "9" * 17,
        "9" * 19,
    ],
    *[
        "2024-02-29",
        "2023-02-29",
        "0000-01-01",
        "0001-01-01",
        "NA",
        "Café",
        "\ufeff",
        '""',
        '"4"',
    ],
    *['"a,b"', '"a""b"', '"a\r\nb"'],
]
MALFORMED_CELLS = ['"open', 'a"b', '"a"b', "\0", "\x01", "a,b", "a\nb"]


@pytest.mark.parametrize("block_rows", [2, 1000])
def test_read_checked_rows_matches_read_rows(spark, block_rows):
    rng = random.Random(5)
    files = {"bytes": b"A,D\n1,\xff\xfe\n", "one": b'D\n""\n\nx'}
    for n in range(200):
        header = rng.choice(["A,B,C,D,E", "D,C,B", "E,X,A,A"])
        cells, line_terminator = CELLS + MALFORMED_CELLS * (n % 2), rng.choice(
            ["\n", "\r\n", "\r", "\n\n"]
        )
        rows = (
            ",".join(rng.choices(cells, k=header.count(",") + 1)) for _ in range(n % 13)
        )
        files[str(n)] = line_terminator.join([header, *rows]).encode()
    listing_df = build.make_listing_df(spark, files)
    checked_df = read_checked_rows(listing_df, FIELDS, block_rows).filter(
        "rec_no IS NOT NULL"
    )
    assert_same_rows(
        checked_df.drop("intact"), read_rows(listing_df, FIELDS, block_rows).collect()
    )


def test_only_well_formed_rows_are_marked_intact(spark, capsys):
    # Synthetic data: missing and extra fields, unparsable values, an unclosed quote, empty files.
    files = {"a": b'A,D\n1,x\n2\n3,x,y\nz,x\nNA,\n4,"x', "b": b"A,D\n1,x\nz,x\n"}
    checked_df = read_checked_rows(
        build.make_listing_df(spark, {**files, "c": b"A,D\n", "d": b""}), FIELDS
    )
    intact_flags = {"a": [True, False, False, False, True, False], "b": [True, False]}
    expected = [
        (path, *row) for path, flags in intact_flags.items() for row in enumerate(flags)
    ]
    expected += [("c", None, None), ("d", None, None)]
    assert_same_rows(checked_df.select("path", "rec_no", "intact"), expected)
    checked_df.explain()
    assert "regexp_extract_all(block" not in capsys.readouterr().out
