"""Tests for merging stored reports into master reports. The corrupt reports are synthetic."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import build, expected
from tests.support.build import APRIL
from tests.support.compare import assert_same_rows, get_file_mtimes, read_csv_tables
from tests.support.small_chain import RUN_DATE
from tillroll.plans import masters
from tillroll.reports.layouts import ITEM_SALES_GROUP, RC_SALES
from tillroll.reports.stored import read_checked_report
from tillroll.sinks.outputs import Outputs

MARCH = date(2024, 3, 1)
HEADER = "Group Number,Group,Sales,Taxes,Total,Branch\n"


def store_report(outputs, branch, template, period=APRIL, report=ITEM_SALES_GROUP):
    path = f"period={period}/branch_name={branch}/report.csv"
    content = template.format(branch=branch).encode()
    build.write_files(outputs.folder("reports", report.name), {path: content})


def test_corrupt_report_blocks_master_and_is_reported_missing(spark, roots):
    valid_reports = {
        "whole": HEADER + '1,"Soups, ""hot""\n",3,1,2,{branch}\n',
        "no sales": HEADER,
    }
    corrupt_reports = {
        "open quote": HEADER + '1,"Soups, ho',
        "open quote and enough cells": HEADER + '1,"Soups,3,1,2,{branch}\n',
        "cut in a figure": HEADER + "1,Soups,3,1,2",
        "cut in the last cell": HEADER + "1,Soups,3,1,2,cut in",
        "cut in the header": HEADER[:-3],
        "extra cell": HEADER + "1,Soups,3,1,2,{branch},0\n",
        "no number": HEADER + "1,Soups,3,#!,2,{branch}\n",
        "no figure": HEADER + "1,Soups,3,,2,{branch}\n",
        "no bytes": "",
    }
    outputs = Outputs(roots[1], RUN_DATE)
    reports = valid_reports | corrupt_reports
    build.write_table(
        roots[0], "branches", [(branch, n) for n, branch in enumerate(reports)]
    )
    for branch, template in reports.items():
        store_report(outputs, branch, template)
    status_df = masters.run_master_merge(spark, *roots, RUN_DATE)

    assert_same_rows(
        status_df, [(APRIL, "ITEM_SALES_GROUP", len(corrupt_reports), False)]
    )
    missing = masters.missing_branches(spark, ITEM_SALES_GROUP, outputs).collect()
    assert {row.branch for row in missing} == corrupt_reports.keys()
    assert not read_csv_tables(Path(outputs.root, "masters"))


def test_detail_report_with_missing_rows_is_rejected(spark, tmp_path):
    outputs = Outputs(str(tmp_path))
    header = ",".join(field.label for field in RC_SALES.fields)
    for branch, row_numbers in {"whole": [0, 1], "empty": [], "gap": [0, 2]}.items():
        rows = "".join(f"{n},,7,1,Hall,,0.50,{branch}\n" for n in row_numbers)
        store_report(outputs, branch, f"{header}\n{rows}", report=RC_SALES)
    _, readable_df = read_checked_report(spark, RC_SALES, outputs, f"{tmp_path}/parsed")
    assert {row.branch for row in readable_df.collect()} == {"whole", "empty"}


def test_rerun_drops_invalid_period_and_preserves_output_on_failure(
    spark, roots, monkeypatch
):
    outputs = Outputs(roots[1], RUN_DATE)
    master_dir = Path(outputs.folder("masters", "ISG_Master"))
    for branch in ("Quay", "Mill"):
        for period in (MARCH, APRIL):
            store_report(outputs, branch, HEADER + "1,Tea,1,1,0,{branch}\n", period)
    masters.run_master_merge(spark, *roots, RUN_DATE)
    original_mtimes = get_file_mtimes(master_dir)
    write_csv = masters.write_csv

    def fail_during_write(df, *args, **kwargs):
        name_col = F.when(F.col("branch") == "Mill", F.raise_error("lost")).otherwise(
            "Tea"
        )
        write_csv(df.withColumn("group_name", name_col), *args, **kwargs)

    store_report(outputs, "Mill", HEADER + '1,"Te', MARCH)
    with monkeypatch.context() as patch, pytest.raises(PySparkException, match="lost"):
        patch.setattr(masters, "write_csv", fail_during_write)
        masters.run_master_merge(spark, *roots, RUN_DATE)
    assert get_file_mtimes(master_dir) == original_mtimes

    for branch in ("Quay", "Mill"):
        store_report(outputs, branch, HEADER)
    masters.run_master_merge(spark, *roots, RUN_DATE)
    assert read_csv_tables(master_dir) == {
        (str(APRIL),): [["", *HEADER.strip().split(",")]]
    }
