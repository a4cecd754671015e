"""Tests for the incremental batch jobs."""

import random
from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest

from tests.support import awkward, build, by_hand, expected
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    read_csv_tables,
)
from tests.support.small_chain import RUN_DATE, Stopped, upload_export, stop
from tillroll.plain_sql import load_statements
from tillroll.plans import history, refresh
from tillroll.plans.menu_history import run_menu_history
from tillroll.schemas import MENU, SDET, TIPOPAG
from tillroll.sinks.outputs import Outputs

MARCH = date(2024, 3, 1)
FEBRUARY = date(2024, 2, 1)
PREVIOUS_RUN_DATE = date(2024, 4, 15)


def test_refresh_resumes_only_unfinished_exports(spark, roots, monkeypatch):
    input_root, output_root = roots
    upload_export(input_root, "Quay", "2024-04-07", [1])
    upload_export(input_root, "Mill", "2024-04-07", [2])
    upload_export(input_root, "Pier", "2024-04-07", [3], without=[TIPOPAG])
    failed_upload_path = build.upload_path(TIPOPAG, "Pier")
    build.write_files(f"{input_root}/dbf_files", {failed_upload_path: b""})
    refresh.run_refresh(spark, *roots, PREVIOUS_RUN_DATE)
    catalog_df = spark.read.parquet(
        Outputs(output_root, PREVIOUS_RUN_DATE).folder("logs", "catalog")
    )
    assert_same_rows(
        catalog_df.filter("status <> 'sound'").select("path"), [(failed_upload_path,)]
    )
    first_run_mtimes = get_file_mtimes(output_root)

    upload_export(input_root, "Mill", "2024-04-21", [], only=[MENU])
    # Overwrite a file that the first run already processed.
    upload_export(input_root, "Mill", "2024-04-07", [2, 20], only=[SDET])
    upload_export(input_root, "Pier", "2024-04-21", [], only=[TIPOPAG])
    build_exports, batches = refresh.build_exports, []

    def fail_on_second_batch(files, exports, *args, **kwargs):
        batches.append([export.branch for export in exports.collect()])
        return (stop if len(batches) == 2 else build_exports)(
            files, exports, *args, **kwargs
        )

    monkeypatch.setattr(refresh, "build_exports", fail_on_second_batch)
    with pytest.raises(Stopped):
        refresh.run_refresh(spark, *roots, RUN_DATE, wave_exports=1)
    actions_df = refresh.run_refresh(spark, *roots, RUN_DATE, wave_exports=1)

    assert sorted(batches[:2]) == [["Mill"], ["Pier"]] and batches[2:] == [batches[1]]
    assert_same_rows(
        actions_df.drop("period"),
        [
            ("Quay", 0, "unchanged", PREVIOUS_RUN_DATE, 1),
            ("Mill", 2, "refreshed", RUN_DATE, 22),
            ("Pier", 1, "new", RUN_DATE, 3),
        ],
    )
    rebuilt_reports = read_csv_tables(
        Outputs(output_root, RUN_DATE).folder("reports", "SUMIF_GRP")
    )
    assert {branch for _, branch in rebuilt_reports} == {"Mill", "Pier"}
    assert first_run_mtimes.items() <= get_file_mtimes(output_root).items()


def test_history_upserts_each_export_from_its_current_file(spark, root, tmp_path):
    summary_df = history.merge_uploads(spark, root, str(tmp_path))
    current_files = by_hand.current(by_hand.read_uploads(root))
    expected_summary = []
    for kind, amount_col in history.AMOUNT_COLUMNS.items():
        before = defaultdict(list)
        for row in by_hand.rows_of(root, kind.table):
            before[row[:2]].append(row)
        files = {
            e: kinds[kind.name]
            for e, kinds in current_files.items()
            if kind.name in kinds
        }
        after = dict(before)
        for export, file in files.items():
            records = ((rec_no, *file.pos_values(rec_no)) for rec_no in file.records)
            after[export] = [(*export, *record, file.upload_date) for record in records]
        merged_df = history.read_history(spark, str(tmp_path), kind)
        assert_same_rows(merged_df, [row for rows in after.values() for row in rows])

        for export, rows in after.items():
            action = (
                ("replaced" if export in before else "inserted")
                if export in files
                else "kept"
            )
            total = sum(row[3 + kind.columns.index(amount_col)] or 0 for row in rows)
            row_counts = len(before.get(export, [])), len(rows)
            expected_summary.append((kind.name, *export, action, *row_counts, total))
    assert_same_rows(summary_df, expected_summary)


def test_history_rewrites_only_affected_partitions_and_recovers_from_failure(
    spark, roots, monkeypatch
):
    input_root, output_root = roots
    loaded_exports = [("Quay", FEBRUARY), ("Quay", MARCH), ("Mill", MARCH)]
    rows = [
        {"branch": b, "period": p, "rec_no": 0, "raw_price": 7}
        for b, p in loaded_exports
    ]
    build.write_table(input_root, "sdet", rows)
    build.write_table(input_root, "sls", [])
    upload_export(input_root, "Quay", "2024-04-07", [1, 2])
    history.merge_uploads(spark, *roots)
    february_mtimes = get_file_mtimes(Path(output_root, "sdet", "period=2024-02-01"))

    upload_export(input_root, "Quay", "2024-04-14", [])
    upload_export(input_root, "Mill", "2024-04-14", [5], period=MARCH)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(history, "replace_partitions", stop)
        history.merge_uploads(spark, *roots)
    summary_df = history.merge_uploads(spark, *roots).filter(
        "kind = 'SDET' AND action <> 'kept'"
    )
    assert_same_rows(
        summary_df.drop("kind"),
        [
            ("Quay", build.APRIL, "replaced", 2, 0, 0),
            ("Mill", MARCH, "replaced", 1, 1, 5),
        ],
    )
    lines_df = history.read_history(spark, output_root, SDET).select(
        "branch", "period", "raw_price"
    )
    assert_same_rows(
        lines_df, [("Quay", FEBRUARY, 7), ("Quay", MARCH, 7), ("Mill", MARCH, 5)]
    )
    assert (
        get_file_mtimes(Path(output_root, "sdet", "period=2024-02-01"))
        == february_mtimes
    )

    merged_mtimes = get_file_mtimes(Path(output_root, "sdet"))
    rerun_summary_df = history.merge_uploads(spark, *roots).filter(
        "kind = 'SDET' AND action <> 'kept'"
    )
    assert get_file_mtimes(Path(output_root, "sdet")) == merged_mtimes
    assert_same_rows(
        rerun_summary_df.drop("kind"),
        [
            ("Quay", build.APRIL, "inserted", 0, 0, 0),
            ("Mill", MARCH, "replaced", 1, 1, 5),
        ],
    )


def test_menu_history_merge_is_order_independent_and_idempotent(
    spark, awkward_root, tmp_path
):
    periods = random.Random(5).sample(awkward.PERIODS, len(awkward.PERIODS))
    assert periods != awkward.PERIODS
    for period in [*periods, awkward.PERIODS[1]]:
        versions_df = run_menu_history(spark, awkward_root, str(tmp_path), [period])
    assert_matches_sql(
        versions_df, load_statements("plans")["menu_history"], awkward_root
    )


def test_menu_corrections_split_and_merge_versions(spark, roots):
    def merge_menu(march_name, periods):
        names = {FEBRUARY: "Tea", MARCH: march_name, build.APRIL: "Tea"}
        build.write_table(
            roots[0], "menu", [("Quay", p, 0, 1, n, 1) for p, n in names.items()]
        )
        versions_df = run_menu_history(spark, *roots, periods)
        return versions_df.select("version", "descript", "valid_from", "valid_to")

    single_version = [(1, "Tea", FEBRUARY, None)]
    assert_same_rows(merge_menu("Tea", []), single_version)
    assert_same_rows(
        merge_menu("Chai", [MARCH]),
        [
            (1, "Tea", FEBRUARY, MARCH),
            (2, "Chai", MARCH, build.APRIL),
            (3, "Tea", build.APRIL, None),
        ],
    )
    assert_same_rows(merge_menu("Tea", [MARCH]), single_version)
