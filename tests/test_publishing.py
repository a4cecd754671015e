"""Test the output of jobs that publish the loaded tables, and what a rerun leaves unchanged."""

from datetime import date
from pathlib import Path

from tests.support import awkward, build, by_hand, expected
from tests.support.compare import (
    to_csv_cells,
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    read_csv_tables,
)
from tillroll.plain_sql import load_statements
from tillroll.plans.dashboard import run_extract
from tillroll.plans.period_folders import export_tables, run_export
from tillroll.plans.snapshots import run_snapshots
from tillroll.reports.layouts import ITEM_SALES_GROUP
from tillroll.schemas import KINDS, REVCENT


def test_exported_tables_preserve_record_order(spark, awkward_root, tmp_path):
    manifest = run_export(spark, awkward_root, str(tmp_path)).collect()
    tables = {}
    for kind in KINDS.values():
        rows = sorted(by_hand.rows_of(awkward_root, kind.table), key=lambda row: row[2])
        for branch, period, _, *values in rows:
            key = branch, *f"{build.file_name(kind, period)}.csv".split("/")
            table = tables.setdefault(
                key, [["", *(field.label for field in kind.fields)]]
            )
            table.append(to_csv_cells([len(table) - 1, *values[: len(kind.fields)]]))
    assert read_csv_tables(tmp_path / "tables") == tables
    assert {tuple(row.output_name.split("/")) for row in manifest} == tables.keys()

    updated_df = build.make_table_df(
        spark, "revcent", [("007", awkward.PERIODS[0], 4, 1, "Roof")]
    )
    export_tables(spark, {REVCENT: updated_df}, f"{tmp_path}/tables")
    tables["007", "1123", "REVCENT.csv"][1:] = [["0", "1", "Roof"]]
    assert read_csv_tables(tmp_path / "tables") == tables


def test_snapshot_rerun_overwrites_only_its_partition(spark, awkward_root, tmp_path):
    run_snapshots(spark, awkward_root, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    snapshots = run_snapshots(spark, awkward_root, str(tmp_path), date(2024, 1, 15))
    assert_matches_sql(
        snapshots, load_statements("plans")["dated_snapshots"], awkward_root
    )
    changed_paths = {
        path for path, _ in mtimes_before.items() ^ get_file_mtimes(tmp_path).items()
    }
    assert changed_paths and all(
        "run_date=2024-01-15" in path.parts for path in changed_paths
    )


def test_extract_overwrites_only_requested_periods(spark, roots):
    input_root, output_root = roots
    first, second, third = awkward.PERIODS[:3]
    for kind in KINDS.values():
        build.write_table(input_root, kind.table, [])
    build.write_table(
        input_root, "sdet", [("Quay", month, 0) for month in (first, second, third)]
    )
    run_extract(spark, *roots)
    mtimes_before = get_file_mtimes(Path(output_root, "dashboard", f"period={first}"))

    build.write_table(input_root, "sdet", [("Mill", first, 0), ("Mill", second, 0)])
    extract = run_extract(spark, *roots, [second, third])
    assert_same_rows(
        extract.select("branch", "period"), [("Quay", first), ("Mill", second)]
    )
    assert (
        get_file_mtimes(Path(output_root, "dashboard", f"period={first}"))
        == mtimes_before
    )
