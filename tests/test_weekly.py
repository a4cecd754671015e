"""Tests for the weekly job and its stages: conversion, branch reports and master merge."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import build, by_hand, expected
from tests.support.compare import (
    to_csv_cells,
    assert_same_rows,
    get_file_mtimes,
    read_csv_parts,
    read_csv_tables,
)
from tests.support.small_chain import RUN_DATE, Stopped, upload_export, stop
from tillroll.plans import branch_reports, masters, queries
from tillroll.plans.conversion import convert_files, run_conversion
from tillroll.plans.weekly import run_weekly
from tillroll.reports.layouts import ITEM_SALES_GROUP
from tillroll.schemas import MENU, REVCENT, SDET, TIPOPAG
from tillroll.sinks.outputs import Outputs
from tillroll.sources.dbf_headers import inspect_uploads

HEADERS = {
    "GROUP_SALES": ",ORD_DATE,REF_NO,DESCRIPT,PAGE_NUM,PAGE_NAME,SALES_VAT,Branch",
    "RC_SALES": ",DATE,BILL_NO,REV_CENTER,RC_NAME,RECEIVED,TAXES,Branch",
    "ITEM_SALES_GROUP": "Group Number,Group,Sales,Taxes,Total,Branch",
    "ITEM_SALES_RC": "REV_CENTER,RC_NAME,Trans,Cust,Sales,Taxes,Total,"
    "Trans Average,Customer Average,Branch",
    "SUMIF_RC": "Simple revcent,Total,Branch",
    "SUMIF_GRP": "Simple group,SALES_VAT,Branch",
}


@pytest.fixture(scope="module")
def exports(root):
    return expected.get_complete_exports(by_hand.read_uploads(root))


@pytest.fixture(scope="module")
def reports(root, exports, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("decoded")
    expected.load_uploads(exports, tables_dir)
    return expected.reports(tables_dir, root)


@pytest.fixture(scope="module")
def outputs(spark, root, tmp_path_factory):
    """Run the weekly job once and return its output locations."""
    output_root = str(tmp_path_factory.mktemp("weekly"))
    run_weekly(spark, root, output_root, RUN_DATE)
    return Outputs(output_root, RUN_DATE)


def assert_reports_written(outputs, reports, exports):
    for name, header in HEADERS.items():
        assert read_csv_tables(outputs.folder("reports", name)) == {
            (str(period), branch): [
                header.split(","),
                *(
                    to_csv_cells([*row, branch])
                    for row in reports[name][branch, period]
                ),
            ]
            for branch, period in exports
        }


def log(spark, outputs, name):
    return spark.read.parquet(outputs.folder("logs", name))


def read_master_lines(output_root, run_date=RUN_DATE):
    tables = read_csv_tables(
        Outputs(output_root, run_date).folder("masters", "ISG_Master")
    )
    return [",".join(row) for table in tables.values() for row in table[1:]]


def test_conversion_preserves_all_fields(outputs, exports):
    assert read_csv_tables(outputs.folder("converted")) == {
        (f"{kind}_2024-04-28.csv", str(period), branch): [
            ["", *(field[0] for field in file.fields)],
            *(
                to_csv_cells([n, *row.values()])
                for n, row in enumerate(file.records.values())
            ),
        ]
        for (branch, period), files_by_kind in exports.items()
        for kind, file in files_by_kind.items()
    }


def test_logs_missing_skipped_and_rejected_inputs(spark, root, outputs, exports):
    files = by_hand.read_uploads(root)
    uploaded = {file.export for file in files if file.kind}
    required = {
        (branch, p)
        for branch, _ in by_hand.rows_of(root, "branches")
        for _, p in uploaded
    }
    missing = log(spark, outputs, "ISG_Master/missing_branches").select(
        "branch", "period"
    )
    assert_same_rows(missing, required - exports.keys())
    skipped = log(spark, outputs, "skipped_exports").select("branch", "period")
    assert_same_rows(skipped, uploaded - exports.keys())
    rejected = log(spark, outputs, "rejected_files").select("path", "status")
    assert_same_rows(
        rejected, [(f.path, f.status) for f in files if f.status != "sound"]
    )
    assert not log(spark, outputs, "unusable_workbooks").isEmpty()


def test_conversion_summary(spark, root):
    expected_rows = [
        (
            *export,
            kind,
            file.path,
            f"{kind}_2024-04-28.csv",
            ",".join(field[0] for field in file.fields),
            len(file.records),
            sum(
                value is None for row in file.records.values() for value in row.values()
            ),
        )
        for export, files_by_kind in by_hand.current(by_hand.read_uploads(root)).items()
        for kind, file in files_by_kind.items()
    ]
    assert_same_rows(queries.convert_tables(spark, root), expected_rows)


def test_staged_reports_raise_without_converted_tables(spark, roots):
    with pytest.raises(FileNotFoundError, match="no converted tables"):
        branch_reports.run_staged_reports(spark, *roots, RUN_DATE, tables_root=roots[1])


def test_large_file_converts_to_ordered_parts(spark, tmp_path):
    content = build.dbf(
        REVCENT, [(n, f"c{n}") for n in range(200)], deleted=range(0, 200, 3)
    )
    files = inspect_uploads(
        build.make_listing_df(spark, {build.upload_path(REVCENT): content})
    )
    convert_files(files, Outputs(str(tmp_path)), block_bytes=100)

    (parts,) = read_csv_parts(tmp_path / "converted").values()
    (table,) = read_csv_tables(tmp_path / "converted").values()
    active_records = enumerate(n for n in range(200) if n % 3)
    assert len(parts) > 4
    assert table[1:] == [
        to_csv_cells([row_no, n, f"c{n}"]) for row_no, n in active_records
    ]


def test_deletable_files_are_logged_but_not_deleted(spark, roots):
    input_root, output_root = roots
    upload_export(input_root, "Quay", "2024-04-07", [1], only=[SDET])
    upload_export(input_root, "Quay", "2024-04-14", [1, 2])
    upload_export(input_root, "Mill", "2024-04-21", [1], without=[TIPOPAG])
    build.write_files(f"{input_root}/dbf_files", {build.upload_path(MENU): b"cut"})
    mtimes_before = get_file_mtimes(input_root)
    run_conversion(spark, *roots, RUN_DATE, list_deletable=True)

    deletable = log(spark, Outputs(output_root, RUN_DATE), "deletable_files")
    reasons = {row.path[:10]: row.reason for row in deletable.collect()}
    assert reasons == {"2024-04-07": "superseded", "2024-04-14": "converted"}
    sdet_files = deletable.filter("kind = 'SDET'").select(
        "current_path", "converted_rows"
    )
    assert_same_rows(sdet_files, [(build.upload_path(SDET, day="2024-04-14"), 2)] * 2)
    assert deletable.count() == 8 and get_file_mtimes(input_root) == mtimes_before


def test_rerun_overwrites_only_its_run_date_even_with_empty_output(spark, roots):
    input_root, output_root = roots
    previous_run_date = date(2024, 4, 21)
    upload_export(input_root, "Quay", "2024-04-07", [1, 2])
    upload_export(input_root, "Mill", "2024-04-07", [10])
    run_weekly(spark, *roots, previous_run_date)
    run_weekly(spark, *roots, RUN_DATE)

    upload_export(input_root, "Quay", "2024-04-28", [])
    run_weekly(spark, *roots, RUN_DATE)
    assert read_master_lines(output_root) == ["0,1,Soups,10.00,0.00,10.00,Mill"]
    for name, header in HEADERS.items():
        written = read_csv_tables(
            Outputs(output_root, RUN_DATE).folder("reports", name)
        )
        assert written["2024-04-01", "Quay"] == [header.split(",")]

    build.write_table(input_root, "branches", [("Pier", 1)], part="opened")
    status = masters.run_master_merge(spark, *roots, RUN_DATE)
    assert_same_rows(status, [(build.APRIL, "ITEM_SALES_GROUP", 1, False)])
    assert read_master_lines(output_root) == []
    assert read_master_lines(output_root, previous_run_date) == [
        "0,1,Soups,3.00,0.00,3.00,Quay",
        "0,1,Soups,10.00,0.00,10.00,Mill",
    ]


def test_rerun_completes_after_interruption(spark, roots, monkeypatch):
    input_root, output_root = roots
    upload_export(input_root, "Quay", "2024-04-07", [1])
    upload_export(input_root, "Mill", "2024-04-07", [2])
    upload_export(input_root, "Pier", "2024-04-07", [3], without=[TIPOPAG])
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(branch_reports, "publish_per_export", stop)
        run_weekly(spark, *roots, RUN_DATE)
    assert read_master_lines(output_root) == []

    run_weekly(spark, *roots, RUN_DATE)
    assert [line.split(",")[-2:] for line in read_master_lines(output_root)] == [
        ["1.00", "Quay"],
        ["2.00", "Mill"],
    ]


def test_weekly_job_runs_from_raw_files_only(spark, tmp_path):
    input_root = str(tmp_path / "in")
    output_root = str(tmp_path / "out")
    reference_files = {
        "branches.csv": b"branch,list_pos\nQuay,1\n",
        "GROUP_LOOKUP.xlsx": build.workbook(
            [[None, "name", "category"], [0, "Soups", "Food"]]
        ),
        "RC_LOOKUP.xlsx": build.workbook([[None, "name", "category"]]),
    }
    build.write_files(input_root, reference_files)
    upload_export(input_root, "Quay", "2024-04-07", [1, 2])
    with pytest.raises(ValueError, match="RC_LOOKUP.xlsx has 3 columns, not 9"):
        run_weekly(spark, input_root, output_root, RUN_DATE)

    build.write_files(
        input_root, {"RC_LOOKUP.xlsx": build.workbook([[None, *"BCDEFGHI"]])}
    )
    run_weekly(spark, input_root, output_root, RUN_DATE)
    assert read_master_lines(output_root) == ["0,1,Soups,3.00,0.00,3.00,Quay"]
    categories = read_csv_tables(
        Outputs(output_root, RUN_DATE).folder("reports", "SUMIF_GRP")
    )
    assert categories["2024-04-01", "Quay"][1:] == [["Food", "3.00", "Quay"]]


def store_report(output_root, branch, text):
    folder = Outputs(output_root, RUN_DATE).folder("reports", "ITEM_SALES_GROUP")
    build.write_files(
        folder, {f"period=2024-04-01/branch_name={branch}/report.csv": text.encode()}
    )


def test_master_reads_external_reports_by_column_name(spark, roots):
    _, output_root = roots
    store_report(
        output_root, "Mill", "Total,Taxes,Sales,Group,Group Number\n3,2,1,NA,7.0\n"
    )
    store_report(output_root, "Quay", "Group Number,Group,Sales,Taxes\n9,Tea,1,1\n")
    assert not masters.run_master_merge(spark, *roots, RUN_DATE).first().published

    store_report(
        output_root,
        "Quay",
        "Group Number,Group,Sales,Taxes,Total\n9,b,1,1,0\n2,a,4,1,3",
    )
    assert masters.run_master_merge(spark, *roots, RUN_DATE).first().published
    assert read_master_lines(output_root) == [
        "0,9,b,1.00,1.00,0.00,Quay",
        "1,2,a,4.00,1.00,3.00,Quay",
        "0,7,,1.00,2.00,3.00,Mill",
    ]


def test_failed_write_preserves_previous_master(spark, roots, monkeypatch):
    _, output_root = roots
    for branch in ("Quay", "Mill"):
        store_report(
            output_root, branch, "Group Number,Group,Sales,Taxes,Total\n1,Tea,1,1,0\n"
        )
    masters.run_master_merge(spark, *roots, RUN_DATE)
    mtimes_before = get_file_mtimes(Path(output_root, "masters"))
    original_write_csv = masters.write_csv

    def fail_on_second_branch(df, *args, **kwargs):
        group_name = F.when(F.col("branch") == "Mill", F.raise_error("lost")).otherwise(
            "Tea"
        )
        original_write_csv(df.withColumn("group_name", group_name), *args, **kwargs)

    monkeypatch.setattr(masters, "write_csv", fail_on_second_branch)
    with pytest.raises(PySparkException, match="lost"):
        masters.run_master_merge(spark, *roots, RUN_DATE)
    assert get_file_mtimes(Path(output_root, "masters")) == mtimes_before
