"""Test reading staged CSV files and lookup workbooks."""

from datetime import date
from decimal import Decimal

from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tests.support import build, by_hand
from tests.support.compare import assert_same_rows
from tillroll.audits.queries import lookup_conflicts, staged_cell_check
from tillroll.functions.text import NULL_TOKENS
from tillroll.schemas import KINDS, MENU, SDET, SLS, TEXT, Field
from tillroll.sources import queries
from tillroll.sources.csv_files import ROW_NO, read_rows
from tillroll.sources.staged import MENU_EXTRA_FIELDS, read_staged
from tillroll.sources.workbooks import (
    parse_workbooks,
    unusable_workbooks,
    extract_workbook_entries,
)

EDGE_CASE_TEXT = st.text(alphabet=' ,"\r\n\\aé点🍰#', max_size=6)


def get_expected_staged_rows(root, kind, extra_fields=()):
    return [
        (*export, *by_hand.parse_staged_row(row, (*kind.fields, *extra_fields)))
        for export, files in by_hand.staged(root).items()
        for row in files.get(kind.name, [])
    ]


@hypothesis_settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT), min_size=100))
def test_csv_round_trips_arbitrary_text_across_blocks(spark, rows):
    files = {eol: build.make_csv(["A", 'B,"'], rows, eol) for eol in ("\n", "\r\n")}
    fields = [ROW_NO, Field("a", TEXT), Field("b", TEXT, 'B,"')]
    result = read_rows(build.make_listing_df(spark, files), fields, block_rows=7)
    expected = [
        (p, n, n, a or None, b or None) for p in files for n, (a, b) in enumerate(rows)
    ]
    assert_same_rows(result.drop("modified_at"), expected)


def test_long_cells_are_not_truncated(spark):
    text = 'a "quoted",\nline ' * 50_000
    files = build.make_listing_df(
        spark, {"long": build.make_csv(["A"], [[text], ["next"]])}
    )
    result = read_rows(files, [Field("a", TEXT)]).select("rec_no", "a")
    assert_same_rows(result, [(0, text), (1, "next")])


def test_staged_cells_are_cast_by_header_name(spark):
    # Synthetic files with deliberately malformed cells.
    files = {
        "staged/A/0923/SLS0923.csv": "﻿,RECEIVED,EXTRA,DATE,BILL_NO\r\n"
        '0,"12.5",x,2023-09-01,12.0\r\n\r\n'
        "1,n/a,x,2023-9-1,12.5\r\n"
        '2,1,5" pie,2023-09-31,99999999999999999999\r\n'
        "3",
        "staged/B/0923/SLS0923.csv": ",BILL_NO\n",
        "staged/C/0923/SLS0923.csv": "",
        "staged/D/0923/sls0923.csv": ",BILL_NO\n0,1\n",
        "staged/E/0923/SLS0823.csv": ",BILL_NO\n0,1\n",
    }
    bills = read_staged(
        build.make_listing_df(spark, {p: text.encode() for p, text in files.items()}),
        SLS,
    )
    assert_same_rows(
        bills.select("branch", "row_no", "bill_no", "bill_date", "received", "taxes"),
        [
            ("A", 0, 12, date(2023, 9, 1), Decimal("12.50"), None),
            ("A", 1, None, None, None, None),
            ("A", 2, None, None, Decimal("1.00"), None),
            ("A", 3, None, None, None, None),
        ],
    )


def test_staged_lines(spark, root):
    assert_same_rows(
        queries.staged_csv_scan(spark, root), get_expected_staged_rows(root, SDET)
    )


def test_staged_menus(spark, root):
    assert_same_rows(
        queries.union_branch_menus(spark, root),
        get_expected_staged_rows(root, MENU, MENU_EXTRA_FIELDS),
    )


def test_detects_unparseable_cells(spark, sample_root):
    expected = []
    for export, files in by_hand.staged(sample_root).items():
        for kind, rows in files.items():
            for field in KINDS[kind].fields:
                bad_cells = [
                    (n, row[field.label])
                    for n, row in enumerate(rows)
                    if row[field.label] not in NULL_TOKENS
                    and by_hand.parse_staged_row(row, [field])[1] is None
                ]
                if bad_cells:
                    expected.append(
                        (*export, kind, field.label, len(bad_cells), *bad_cells[0])
                    )
    assert expected
    assert_same_rows(staged_cell_check(spark, sample_root), expected)


def test_parses_all_workbook_cell_types(spark):
    shared_strings = (
        "<si><r><t>So</t></r><r><t>ups </t></r><rPh><t>hint</t></rPh></si>"
        "<si><t>a_x000D_b</t></si>"
    )
    rows = (
        '<row r="1"><c r="B1" t="s"><v>0</v></c></row>'
        '<row r="2"><c r="B2" t="s"><v>0</v></c><c r="C2" t="str"><f>A1</f><v>Food</v></c></row>'
        '<row r="5"><c r="C5"><v>12</v></c><c r="F5" s="1"/></row>'
        '<row><c><v>9</v></c><c t="s"><v>1</v></c><c t="e"><v>#N/A</v></c></row>'
        '<row r="8"><c r="A8"><v>9</v></c><c r="B8" t="inlineStr"><is><t>NA</t></is></c></row>'
    )
    files = {
        "lookups/Quay/GROUP_LOOKUP.xlsx": build.make_workbook_from_xml(
            rows, shared_strings
        )
    }
    entries = extract_workbook_entries(
        parse_workbooks(build.make_listing_df(spark, files))
    )
    expected = [(2, "Soups ", "Food"), (5, None, "12"), (6, "a\rb", None)]
    assert_same_rows(entries.drop("branch", "lookup"), expected)


def test_invalid_workbooks_are_reported_with_reason(spark):
    # Synthetic workbooks, most of them deliberately invalid.
    narrow = build.workbook([[None, "name", "category"]])
    wide = build.make_workbook_from_xml('<row><c r="AC1"><v>1</v></c></row>')
    files = {
        "lookups/fine/GROUP_LOOKUP.xlsx": narrow,
        "lookups/narrow/RC_LOOKUP.xlsx": narrow,
        "lookups/wide/GROUP_LOOKUP.xlsx": wide,
        "lookups/blank/GROUP_LOOKUP.xlsx": build.workbook([]),
        "lookups/cut/GROUP_LOOKUP.xlsx": narrow[:-30],
        "lookups/garbled/GROUP_LOOKUP.xlsx": build.make_workbook_from_xml("<row>"),
        "lookups/stray/group_lookup.xlsx": b"",
    }
    errors = unusable_workbooks(
        parse_workbooks(build.make_listing_df(spark, files))
    ).collect()
    assert {row.branch: row.problem.split(":")[0] for row in errors} == {
        "narrow": "has 3 columns, not 9",
        "wide": "has 29 columns, not 3",
        "blank": "has 0 columns, not 3",
        "cut": "cannot be opened",
        "garbled": "cannot be opened",
    }


def test_all_workbooks_are_parsed_or_rejected(spark, root):
    workbooks = by_hand.workbooks(root)
    entries = [
        (*key, *entry) for key, entries in workbooks.items() for entry in entries or []
    ]
    assert_same_rows(queries.workbook_scan(spark, root), entries)
    rejected = [key for key, entries in workbooks.items() if entries is None]
    assert_same_rows(
        queries.find_rejected_workbooks(spark, root).select("branch", "lookup"),
        rejected,
    )


def test_detects_workbook_conflicts_with_shared_lookups(spark, awkward_root):
    def to_map(entries):
        return {
            name: " + ".join(
                sorted(e[2] for e in entries if e[1] == name and e[2] is not None)
            )
            for name in {entry[1] for entry in entries}
        }

    expected = []
    for (branch, lookup), entries in by_hand.workbooks(awkward_root).items():
        local, shared = to_map(entries or []), to_map(
            by_hand.rows_of(awkward_root, lookup.lower())
        )
        conflicts = (
            name for name in local.keys() & shared.keys() if local[name] != shared[name]
        )
        expected += [
            (branch, lookup, name, local[name], shared[name]) for name in conflicts
        ]
    assert expected
    assert_same_rows(lookup_conflicts(spark, awkward_root), expected)


def test_directory_and_table_inputs_return_same_rows(spark, awkward_root, tmp_path):
    files = {
        path: content
        for path, _, content in by_hand.rows_of(awkward_root, "sheet_files")
    }
    build.write_files(tmp_path / "sheet_files", files)
    for scan in (queries.staged_csv_scan, queries.workbook_scan):
        assert_same_rows(scan(spark, str(tmp_path)), scan(spark, awkward_root))
