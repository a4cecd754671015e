"""Tests for reading DBF uploads: paths, headers, records and encodings."""

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import build, by_hand
from tests.support.compare import assert_same_rows
from tillroll.schemas import KINDS, LISTS, MENU, REVCENT, SDET, SLS
from tillroll.sources import queries
from tillroll.sources.dbf_headers import current_files, inspect_uploads
from tillroll.sources.dbf_records import read_records
from tillroll.sources.selection import read_export_table

# All files in this module are synthetic, including the corrupted ones.
CENTERS_DBF = build.dbf(REVCENT, [(1, "Hall"), (2, "Bar")])


def records(spark, kind, content, **options):
    files_df = inspect_uploads(
        build.make_listing_df(spark, {build.upload_path(kind): content})
    )
    records_df = read_records(files_df, [kind], **options).select(
        "rec_no", *kind.columns
    )
    return sorted(map(tuple, records_df.collect()), key=lambda row: row[0])


def get_upload_statuses(spark, files):
    return dict(
        inspect_uploads(build.make_listing_df(spark, files))
        .select("path", "status")
        .collect()
    )


def test_decodes_file_built_from_literal_bytes(spark):
    content = b"".join(
        [
            b"\x03\x7c\x04\x07"
            + b"\x03\x00\x00\x00"
            + b"\x61\x00"
            + b"\x09\x00"
            + bytes(20),
            b"RC_NAME\0\0\0\0" + b"C" + bytes(4) + b"\x05\x00" + bytes(14),
            b"REV_CENTER\0" + b"N" + bytes(4) + b"\x03\x00" + bytes(14),
            b"\r",
            b" Caf\xe9   1",
            b"*Gone   2",
            b"  Bar\0 -3",
            b"\x1a",
        ]
    )
    assert records(spark, REVCENT, content) == [(0, 1, "Café"), (2, -3, " Bar")]


def test_unparsable_values_are_null(spark):
    line_items = [
        (b"+7", b"12.0", b".5", b"-0.50", b"20240229", b"3.", b"9999999.99"),
        (b"****", b"1.5", b"1e3", b"1 2", b"20230229", b"NaN", b"-"),
        (b"", b"1\n", b"", b"1,00", b"00000101", b".", b"\0"),
    ]
    parsed_values = (
        Decimal("0.5"),
        Decimal("-0.5"),
        date(2024, 2, 29),
        3,
        Decimal("9999999.99"),
    )
    expected = [(0, 7, 12, *parsed_values), (1, *[None] * 7), (2, *[None] * 7)]
    assert records(spark, SDET, build.dbf(SDET, line_items)) == expected


@pytest.mark.parametrize(
    ("kind", "mark", "encodings", "name"),
    [
        (REVCENT, 0, None, "€�Ã©"),
        (REVCENT, 1, None, "Çü├⌐"),
        (MENU, 1, None, "\x80\x81Ã©"),
        (MENU, 0, {"MENU": "cp850"}, "Çü├®"),
        (REVCENT, 1, {"REVCENT": "utf-8"}, "��é"),
    ],
)
def test_encoding_is_selected_by_kind_then_code_page_mark(
    spark, kind, mark, encodings, name
):
    content = build.dbf(
        kind, [(1, b"\x80\x81\xc3\xa9", 1)[: len(kind.fields)]], mark=mark
    )
    assert records(spark, kind, content, encodings=encodings)[0][2] == name


def test_status_reports_first_failed_check(spark):
    fields = build.layout(REVCENT)
    cases = {
        "empty": (b"", "bad_header"),
        "cut in preamble": (CENTERS_DBF[:9], "bad_header"),
        "cut in descriptors": (CENTERS_DBF[:70], "bad_header"),
        "cut in padding": (build.dbf(REVCENT, [], padding=50)[:110], "bad_header"),
        "unclosed": (CENTERS_DBF[:96] + b" " + CENTERS_DBF[97:], "bad_header"),
        "wrong length": (CENTERS_DBF[:10] + b"\x22" + CENTERS_DBF[11:], "bad_header"),
        "memo": (build.dbf([fields[0], ("NOTE", "M", 10, 0)], []), "bad_header"),
        "no name": (build.dbf(fields[:1], [(1,)])[:-3], "missing_field"),
        "cut in a record": (CENTERS_DBF[:-2], "truncated"),
        "huge count": (CENTERS_DBF[:4] + b"\xff" * 4 + CENTERS_DBF[8:], "truncated"),
        "no end marker": (CENTERS_DBF[:-1], "sound"),
        "trailing bytes": (CENTERS_DBF + b" " * 99, "sound"),
        "recordless": (build.dbf(REVCENT, [], end=b""), "sound"),
        "width 13": (
            build.dbf([*fields, ("NOTE", "C", 13, 0)], [(1, "a", "b")]),
            "sound",
        ),
    }
    files = {
        build.upload_path(REVCENT, branch): case[0] for branch, case in cases.items()
    }
    assert get_upload_statuses(spark, files) == dict(
        zip(files, (case[1] for case in cases.values()))
    )


def test_upload_paths_must_match_pattern_exactly(spark):
    valid_paths = [
        "2024-02-29/a b/1299/revCent.dbf",
        "2024-04-07/two\nlines/0424/REVCENT.DBF",
    ]
    invalid_paths = [
        "2023-02-29/a/0424/REVCENT.DBF",
        "2024-4-7/a/0424/REVCENT.DBF",
        "2024-04-07/a/1324/REVCENT.DBF",
        "2024-04-07//0424/REVCENT.DBF",
        "2024-04-07/a/0424/old/REVCENT.DBF",
        "2024-04-07/a/0424/REVCENT0424.DBF",
        "2024-04-07/a/0424/REVCENT.DBF\n",
        "2024-04-07/a/0424/SLS0324.DBF",
        "2024-04-07/a/0424/SLS.DBF",
        "2024-04-07/a/0424/ſLS0424.DBF",
        "",
    ]
    expected = {
        **dict.fromkeys(valid_paths, "sound"),
        **dict.fromkeys(invalid_paths, "stray"),
    }
    assert get_upload_statuses(spark, dict.fromkeys(expected, CENTERS_DBF)) == expected


@hypothesis_settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 110), st.binary(min_size=1, max_size=3)), min_size=150
    )
)
def test_corrupted_file_status_matches_reference_reader(spark, corruptions):
    files = {
        build.upload_path(REVCENT, str(n)): CENTERS_DBF[:offset]
        + patch
        + CENTERS_DBF[offset + len(patch) :]
        for n, (offset, patch) in enumerate(corruptions)
    }
    expected = {
        path: by_hand.read_upload(path, None, data).status
        for path, data in files.items()
    }
    assert get_upload_statuses(spark, files) == expected


def test_current_file_is_selected_by_upload_date_then_path_not_mtime(spark):
    files = {
        "2024-04-14/Quay/0424/revcent.dbf": CENTERS_DBF,
        "2024-04-14/Quay/0424/REVCENT.DBF": CENTERS_DBF,
        "2024-04-21/Quay/0424/REVCENT.DBF": CENTERS_DBF[:-9],
        "2024-04-07/Quay/0424/revcent.dbf": CENTERS_DBF,
    }
    current_df = current_files(inspect_uploads(build.make_listing_df(spark, files)))
    assert [file.path for file in current_df.collect()] == [
        "2024-04-14/Quay/0424/revcent.dbf"
    ]


def test_large_file_is_decoded_across_partitions(spark):
    centers = [(n, f"é\n{n}") for n in range(1001)]
    content = build.dbf(REVCENT, centers, deleted=range(0, 1001, 7))
    expected = [(n, *center) for n, center in enumerate(centers) if n % 7]
    assert records(spark, REVCENT, content, block_bytes=100) == expected

    files_df = inspect_uploads(
        build.make_listing_df(spark, {build.upload_path(REVCENT): content})
    )
    partition_counts_df = (
        read_records(files_df, [REVCENT], block_bytes=100)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(count for _, count in partition_counts_df.collect()) < len(expected) / 6


def test_dbf_scan_returns_line_items_from_all_valid_uploads(spark, root):
    expected = [
        (
            file.path,
            position,
            file.upload_date,
            *file.export,
            *file.pos_values(position),
        )
        for file in by_hand.sound(by_hand.read_uploads(root), "SDET")
        for position in file.records
    ]
    assert_same_rows(queries.dbf_scan(spark, root), expected)


def test_dbf_scan_encoded_returns_names_from_all_valid_uploads(spark, root):
    expected = [
        (file.path, position, file.kind, *file.pos_values(position)[:2])
        for file in by_hand.sound(
            by_hand.read_uploads(root), *(kind.name for kind in LISTS)
        )
        for position in file.records
    ]
    assert_same_rows(queries.dbf_scan_encoded(spark, root), expected)


def test_rejected_uploads(spark, root):
    expected = [
        (f.path, f.status) for f in by_hand.read_uploads(root) if f.status != "sound"
    ]
    assert_same_rows(
        queries.rejected_uploads(spark, root).select("path", "status"), expected
    )


def get_expected_rows(root, branch, kind):
    file = by_hand.current(by_hand.read_uploads(root))[branch, build.APRIL][kind.name]
    return [
        (*file.export, file.upload_date, n, *file.pos_values(n)) for n in file.records
    ]


def test_reads_bills_for_first_listed_branch(spark, root):
    first_branch = min(by_hand.rows_of(root, "branches"), key=lambda row: row[1])[0]
    assert_same_rows(
        queries.read_branch_month_bills(spark, root),
        get_expected_rows(root, first_branch, SLS),
    )


def test_directory_input_matches_table_input(spark, awkward_root, tmp_path):
    files = {
        path: content for path, _, content in by_hand.rows_of(awkward_root, "dbf_files")
    }
    build.write_files(tmp_path / "in put" / "dbf_files", files)
    input_dir = str(tmp_path / "in put")
    assert_same_rows(
        queries.dbf_scan(spark, input_dir), queries.dbf_scan(spark, awkward_root)
    )

    branch = 'Quay, "North" [1]'
    kind = KINDS["TIPOPAG"]
    export_df = read_export_table(spark, input_dir, branch, "0424", kind)
    assert_same_rows(export_df, get_expected_rows(awkward_root, branch, kind))
    assert read_export_table(spark, input_dir, "Quay*", "0424", kind).isEmpty()
    with pytest.raises(ValueError, match="MMYY"):
        read_export_table(spark, input_dir, branch, "2024-04", kind)


def test_empty_file_in_directory_is_rejected(spark, tmp_path):
    path = build.upload_path(MENU, "Quay & 50% é+")
    build.write_files(
        tmp_path / "dbf_files", {path: b"", build.upload_path(REVCENT): CENTERS_DBF}
    )
    rejected_df = queries.rejected_uploads(spark, str(tmp_path)).select(
        "path", "status"
    )
    assert_same_rows(rejected_df, [(path, "bad_header")])


def test_directory_input_with_hidden_paths_matches_table_input(spark, tmp_path):
    content = build.dbf(SDET, [(1, 1, 1, 5, build.APRIL, 5, 0)])
    branches = ["Quay", "12:30", "_Annex", ".Pop", "_{odd,one}", "_a=b"]
    files = {build.upload_path(SDET, branch): content for branch in branches}
    invalid_paths = [
        "_old/.more/notes",
        ".DS_Store",
        "2024-04-07/_Annex/0424/_MENU.DBF",
    ]
    files |= {
        **dict.fromkeys(invalid_paths, b"stray"),
        build.upload_path(MENU, ".Pop"): b"",
    }
    build.write_files(tmp_path / "folder" / "dbf_files", files)
    build.write_table(tmp_path / "table", "dbf_files", build.make_listing_rows(files))
    for query, expected_count in [
        (queries.dbf_scan, len(branches)),
        (queries.rejected_uploads, 4),
    ]:
        directory_df, table_df = (
            query(spark, f"{tmp_path}/{source}") for source in ("folder", "table")
        )
        assert_same_rows(directory_df.drop("modified_at"), table_df.drop("modified_at"))
        assert directory_df.count() == expected_count


def test_reads_listing_of_many_large_files_with_default_config(spark, tmp_path):
    """The 300 contents share one dictionary entry, so they are small on disk but 2.4 GB decoded."""
    paths = [build.upload_path(REVCENT, str(n)) for n in range(300)]
    contents = pa.DictionaryArray.from_arrays(
        [0] * 300, [CENTERS_DBF + bytes(8_000_000)]
    )
    table = pa.table({"path": paths, "content": contents})
    pq.write_table(
        table, tmp_path / "dbf_files.parquet", dictionary_pagesize_limit=2**24
    )
    assert queries.dbf_scan_encoded(spark, str(tmp_path)).count() == 600
    assert spark.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "4096"
