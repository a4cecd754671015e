"""Tests for executor-side reads and writes of plain CSV outputs partitioned by branch."""

import os
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import build
from tests.support.build import APRIL
from tests.support.compare import assert_same_rows, get_file_mtimes, read_csv_parts
from tests.support.small_chain import RUN_DATE, upload_export
from tillroll.plans import masters, queries
from tillroll.plans.period_folders import export_tables, inventory
from tillroll.plans.refresh import run_refresh
from tillroll.reports.layouts import ITEM_SALES_GROUP
from tillroll.reports.stored import read_checked_report
from tillroll.schemas import REVCENT, TEXT, Field
from tillroll.sinks import folders, mounted
from tillroll.sinks.outputs import Outputs
from tillroll.sources.csv_files import ROW_NO
from tillroll.streaming.feeds import read_upload_stream
from tillroll.streaming.live import follow
from tillroll.streaming.uploads import ingest_uploads, read_ingested_summaries

FIELDS = (ROW_NO, Field("name", TEXT, 'The "name", in full'))
LAYOUT = FIELDS, {"branch": "branch"}, ["row_no"]

# Synthetic edge cases for CSV values and partition directory names.
TEXTS = [
    "",
    " a ",
    "Café",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\rlf\r\n",
    "5%+a/b=:#",
    "\\",
    "NA",
]


@pytest.fixture
def rows(spark):
    records = [
        (branch, n, name) for branch in TEXTS for n, name in enumerate([*TEXTS, None])
    ]
    df = spark.createDataFrame(records, "branch string, row_no long, name string")
    return df.repartition(3, "branch")


@pytest.fixture
def left_to_spark(monkeypatch):
    """Record the row count of each call to Spark's built-in CSV writer."""
    row_counts, write_csv = [], folders.write_csv

    def write_csv_spy(df, *args, **kwargs):
        row_counter = df.sparkSession.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                row_counter.add(len(batch))
                yield batch

        write_csv(df.mapInArrow(count_rows, df.schema), *args, **kwargs)
        row_counts.append(row_counter.value)

    monkeypatch.setattr(folders, "write_csv", write_csv_spy)
    return row_counts


def test_task_writer_matches_spark_writer(rows, tmp_path, settings, monkeypatch):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(folders, "PART_ROWS", 4)
    expected_dir = tmp_path / "plain"
    actual_dir = tmp_path / "tree"
    folders.write_csv(rows, str(expected_dir), *LAYOUT)
    for keep_others in (False, True, False):
        folders.write_csv_tree(rows, actual_dir.as_uri(), *LAYOUT, keep_others)
        assert read_csv_parts(actual_dir) == read_csv_parts(expected_dir)
        assert {path.name for path in actual_dir.iterdir()} == {
            path.name for path in expected_dir.iterdir()
        }


def test_task_reader_matches_spark_reader(spark, rows, tmp_path, monkeypatch):
    folders.write_csv_tree(rows, str(tmp_path), *LAYOUT)
    Path(tmp_path, "branch=NA", ".hidden").write_text("a\nb\n")
    Path(tmp_path, "branch=NA", "empty.csv").touch()
    read_args = str(tmp_path), (*FIELDS, Field("absent", TEXT)), "branch string"
    expected = [tuple(row) for row in folders.read_csv(spark, *read_args).collect()]
    monkeypatch.setattr(mounted, "FEW_FOLDERS", 2)
    monkeypatch.setattr(mounted, "_BATCH_ROWS", 15)
    actual_df = folders.read_csv(spark, *read_args)
    assert not actual_df.inputFiles()
    assert_same_rows(actual_df, expected)


def test_failed_write_leaves_output_unchanged(spark, rows, tmp_path):
    folders.write_csv_tree(rows.filter("branch = 'NA'"), str(tmp_path), *LAYOUT)
    original_mtimes = get_file_mtimes(tmp_path)
    name_col = F.when(F.col("branch") == "two\nlines", F.raise_error("lost")).otherwise(
        F.col("name")
    )
    failing_df = rows.coalesce(1).withColumn("name", name_col)
    with pytest.raises(PySparkException, match="lost"):
        folders.write_csv_tree(failing_df, str(tmp_path), *LAYOUT, keep_others=True)
    assert get_file_mtimes(tmp_path) == original_mtimes


def test_export_of_many_branches_is_written_and_counted_by_tasks(
    spark, tmp_path, left_to_spark
):
    branches = [f"branch {n}" for n in range(150)]
    centers_df = build.make_table_df(
        spark, "revcent", [(branch, APRIL, 0, 1, "") for branch in branches]
    )
    export_tables(spark, {REVCENT: centers_df}, str(tmp_path))
    inventory_df = inventory(spark, str(tmp_path))
    assert left_to_spark == [0] and not inventory_df.inputFiles()
    assert_same_rows(
        inventory_df,
        [
            ("REVCENT", name, APRIL, f"{name}/0424/REVCENT.csv", 1, 1)
            for name in branches
        ],
    )


def test_converted_tables_are_listed_and_read_by_tasks(
    spark, awkward_root, monkeypatch
):
    expected = [
        tuple(row)
        for row in queries.reports_from_converted(spark, awkward_root).collect()
    ]
    monkeypatch.setattr(mounted, "FEW_FOLDERS", 0)
    assert expected
    assert_same_rows(queries.reports_from_converted(spark, awkward_root), expected)


@pytest.fixture
def uploaded(roots, monkeypatch):
    """Return an input root with two branches' uploads, lowering the folder threshold to match."""
    for branch in ("Quay", "Mill"):
        upload_export(roots[0], branch, "2024-04-07", [1, 2])
    monkeypatch.setattr(mounted, "FEW_FOLDERS", 2)
    return roots[0]


def test_branch_reports_are_written_and_aggregated_by_tasks(
    spark, uploaded, left_to_spark
):
    totals_df = queries.branch_reports(spark, uploaded).filter("report = 'GROUP_SALES'")
    assert_same_rows(
        totals_df.select("branch", "row_count"), [("Quay", 2), ("Mill", 2)]
    )
    assert set(left_to_spark) == {0}


def test_master_merge_with_distributed_listing(spark, uploaded):
    lines_df = queries.weekly_masters(spark, uploaded).filter("report = 'GROUP_SALES'")
    assert_same_rows(
        lines_df.select("master_pos", "row_no"), [(0, 0), (1, 1), (2, 0), (3, 1)]
    )


def test_ingest_adds_branch_partition_with_task_writer(spark, roots, left_to_spark):
    for branch in ("Quay", "Mill"):
        upload_export(roots[0], branch, "2024-04-07", [1, 2])
        summaries_df = follow(spark, *roots, "reports")
    assert {row.branch for row in summaries_df.collect()} == {"Quay", "Mill"}
    assert set(left_to_spark) == {0}


def test_task_writer_overwrites_only_files_from_same_run(
    spark, rows, tmp_path, left_to_spark
):
    actual_dir = tmp_path / "tree"
    expected_dir = tmp_path / "fresh"
    subset_df = rows.filter("row_no < 2")
    with mounted.renewing_own_files(spark):
        folders.write_csv_tree(
            rows.filter("branch = 'NA'"), str(actual_dir), *LAYOUT, keep_others=True
        )
    with mounted.renewing_own_files(spark):
        folders.write_csv_tree(
            rows.repartition(3), str(actual_dir), *LAYOUT, keep_others=True
        )
        folders.write_csv_tree(subset_df, str(actual_dir), *LAYOUT, keep_others=True)
    assert left_to_spark == [0, len(TEXTS) + 1, 2]
    folders.write_csv_tree(subset_df, str(expected_dir), *LAYOUT)
    assert read_csv_parts(actual_dir) == read_csv_parts(expected_dir)


def test_ingest_overwrites_earlier_batch_with_task_writer(spark, roots, left_to_spark):
    upload_export(roots[0], "Quay", "2024-04-07", [1, 2])
    for file in Path(roots[0]).rglob("*.DBF"):
        os.utime(file, (1.7e9, 1.7e9))
    upload_export(roots[0], "Quay", "2024-04-14", [1, 2, 4])
    ingest_uploads(
        spark, read_upload_stream(spark, roots[0], files_per_batch=7), *roots
    )
    assert_same_rows(
        read_ingested_summaries(spark, roots[1]).select("total"), [(7,), (7,)]
    )
    assert set(left_to_spark) == {0}


def test_refresh_uses_task_writer(spark, uploaded, roots, left_to_spark):
    actions_df = run_refresh(spark, uploaded, roots[1], RUN_DATE).select(
        "branch", "action"
    )
    assert_same_rows(actions_df, [("Quay", "new"), ("Mill", "new")])
    assert set(left_to_spark) == {0}


def test_weekly_job_uses_spark_writer_only_for_master(
    spark, uploaded, left_to_spark, monkeypatch
):
    monkeypatch.setattr(masters, "write_csv", folders.write_csv)
    master_rows = queries.weekly_run(spark, uploaded).collect()
    assert {row.branch for row in master_rows} == {"Quay", "Mill"}
    assert sum(left_to_spark) == len(master_rows)


def test_truncated_report_is_detected_with_distributed_listing(spark, tmp_path):
    outputs = Outputs(str(tmp_path), RUN_DATE)
    num_branches = mounted.FEW_FOLDERS
    period_dir = Path(
        outputs.folder("reports", ITEM_SALES_GROUP.name), f"period={APRIL}"
    )
    for n in range(num_branches):
        text = f"Group Number,Group,Sales,Taxes,Total,Branch\n1,Soups,2,1,1,{n}\n"
        Path(period_dir, f"branch_name={n}").mkdir(parents=True)
        # Simulate corruption by truncating the first branch's report mid-row.
        Path(period_dir, f"branch_name={n}", "part-0.csv").write_text(
            text if n else text[:-6]
        )
    _, readable_df = read_checked_report(
        spark, ITEM_SALES_GROUP, outputs, f"{tmp_path}/rows"
    )
    assert_same_rows(
        readable_df.select("branch"), [(str(n),) for n in range(1, num_branches)]
    )


def test_conversion_uses_task_writer(spark, uploaded, left_to_spark):
    assert queries.convert_tables(spark, uploaded).count() == 14
    assert set(left_to_spark) == {0}


def test_single_period_is_listed_in_parallel(spark, tmp_path, monkeypatch):
    build.write_files(
        tmp_path, {f"period={APRIL}/branch={n}/part.csv": b"a\n" for n in range(99)}
    )
    partition_counts = []
    checkpoint = mounted.checkpoint

    def checkpoint_spy(files_df):
        partition_counts.append(
            files_df.select(F.spark_partition_id()).distinct().count()
        )
        return checkpoint(files_df)

    monkeypatch.setattr(mounted, "checkpoint", checkpoint_spy)
    part_files_df = mounted.list_part_files(
        spark, str(tmp_path), "period date, branch int"
    )
    assert_same_rows(
        part_files_df.select("period", "branch"), [(APRIL, n) for n in range(99)]
    )
    assert partition_counts[0] >= min(2, spark.sparkContext.defaultParallelism)
