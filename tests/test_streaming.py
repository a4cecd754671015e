"""Test the streaming jobs across restarts, failures and different arrival orders."""

import os
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import build, by_hand, expected
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    read_csv_tables,
)
from tests.support.small_chain import Stopped, upload_export
from tillroll.plain_sql import load_statements
from tillroll.schemas import MENU, SDET, TIPOPAG
from tillroll.streaming import feeds, loads, queries, summaries, uploads
from tillroll.streaming.live import follow


@pytest.fixture
def interrupted(spark, monkeypatch):
    """Return a job runner that fails after writing a micro-batch, before the checkpoint commit."""

    def catch_up_with_failure(stream, folder, handle, **options):
        def handle_then_fail(batch_df, batch_id):
            handle(batch_df, batch_id)
            raise Stopped

        feeds.catch_up(stream, folder, handle_then_fail, **options)

    def run_with_failure(*args):
        with monkeypatch.context() as patch:
            for module in (loads, summaries, uploads):
                patch.setattr(module, "catch_up", catch_up_with_failure)
            with pytest.raises(StreamingQueryException, match="Stopped"):
                follow(spark, *args)

    return run_with_failure


@pytest.mark.parametrize(
    ("result", "statement"),
    [
        ("group-sales", "stream_item_sales_group"),
        ("weekly-takings", "stream_weekly_center_sales"),
        ("paired-sales", "stream_lines_to_bills"),
        ("lines", "stream_load_lines_once"),
        ("bills", "stream_bill_upsert"),
    ],
)
def test_exactly_once_after_restart(
    spark, awkward_root, roots, interrupted, result, statement
):
    def write_input_part(part):
        for name in ("sdet", "sls"):
            rows = by_hand.rows_of(awkward_root, name)
            build.write_table(roots[0], name, rows[part::3], str(part))

    for name in ("menu", "pos_pages"):
        build.write_table(roots[0], name, by_hand.rows_of(awkward_root, name))
    write_input_part(0)
    follow(spark, *roots, result)
    write_input_part(1)
    interrupted(*roots, result)
    write_input_part(2)
    df = follow(spark, *roots, result)
    assert_matches_sql(df, load_statements("streaming")[statement], awkward_root)


@pytest.mark.parametrize("order", [("sdet", "sls"), ("sls", "sdet")])
def test_stream_join_is_independent_of_arrival_order(spark, awkward_root, roots, order):
    for name in order:
        build.write_table(roots[0], name, [], "nothing")
    for name in order:
        build.write_table(roots[0], name, by_hand.rows_of(awkward_root, name))
        joined = follow(spark, *roots, "paired-sales")
    assert_matches_sql(
        joined, load_statements("streaming")["stream_lines_to_bills"], awkward_root
    )


def test_bills_with_null_number_are_quarantined(spark, sample_root, tmp_path):
    follow(spark, sample_root, str(tmp_path), "bills")
    null_key_rows = [
        row for row in by_hand.rows_of(sample_root, "sls") if row[3] is None
    ]
    assert null_key_rows
    quarantine = spark.read.parquet(f"{tmp_path}/live/bills/quarantine")
    assert_same_rows(quarantine.drop("batch"), null_key_rows)


def test_upsert_rewrites_and_journals_only_affected_bucket(spark, roots):
    def ingest_bills(part, branches, rec_no):
        bills = [(f"branch {n}", build.APRIL, rec_no, 1) for n in branches]
        build.write_table(roots[0], "sls", bills, part)
        return follow(spark, *roots, "bills")

    folder = Path(roots[1], "live", "bills")
    ingest_bills("first", range(60), rec_no=0)
    mtimes = get_file_mtimes(folder / "table")
    df = ingest_bills("second", [7], rec_no=1)

    assert_same_rows(
        df.select("branch", "rec_no"), [(f"branch {n}", n == 7) for n in range(60)]
    )
    changed = {
        path.parent
        for path, _ in mtimes.items() ^ get_file_mtimes(folder / "table").items()
    }
    assert len(changed - {folder / "table"}) == 1
    assert len(list((folder / "journal").rglob("*.parquet"))) == 1


def test_file_stream_includes_hidden_branch_directories(spark, roots):
    branches = ["Quay", "_Annex", ".Pop, {up}"]
    for branch in branches:
        upload_export(roots[0], branch, "2024-04-07", [1])
    deliveries = follow(spark, *roots, "deliveries").select("branch", "files")
    assert_same_rows(deliveries, [(branch, 7) for branch in branches])


def test_replay_produces_multiple_micro_batches(spark, sample_root, tmp_path):
    sizes = []
    stream = feeds.replay_table(spark, sample_root, "sls")
    feeds.catch_up(
        stream, str(tmp_path), lambda batch_df, _: sizes.append(batch_df.count())
    )
    assert len(sizes) == 3 and sum(sizes) == len(by_hand.rows_of(sample_root, "sls"))


def test_delivery_is_ready_once_all_seven_file_kinds_arrive(spark, root):
    deliveries = defaultdict(list)
    for file in sorted(by_hand.read_uploads(root), key=lambda file: file.modified_at):
        if file.kind:
            deliveries[file.upload_date, *file.export].append(file)
    statuses = []
    for key, files in deliveries.items():
        valid = [file for file in files if file.status == "sound"]
        first_seen = {
            file.kind: file.modified_at.timestamp() for file in reversed(valid)
        }
        ready_at = max(first_seen.values()) if len(first_seen) == 7 else None
        timestamps = files[0].modified_at.timestamp(), ready_at
        statuses.append(
            (*key, len(files), len(files) - len(valid), len(first_seen), *timestamps)
        )
    rows = queries.stream_delivery_status(spark, root).collect()
    assert {
        (*row[:-2], *(t and t.timestamp() for t in row[-2:])) for row in rows
    } == set(statuses)
    assert len(rows) == len(statuses)


def test_ingests_upload_directory_incrementally(spark, roots, interrupted):
    input_root, output_root = roots
    reports_dir = Path(output_root, "live", "reports")

    def refresh_totals():
        summary_df = follow(spark, *roots, "reports").filter(
            "report = 'ITEM_SALES_GROUP'"
        )
        return dict(summary_df.select("branch", "total").collect())

    upload_export(input_root, "Quay", "2024-04-14", [1, 2])
    upload_export(input_root, "Mill", "2024-04-14", [10], without=[TIPOPAG])
    upload_export(input_root, "Pier", "2024-04-14", [100])
    assert refresh_totals() == {"Quay": 3, "Pier": 100}
    mtimes = get_file_mtimes(reports_dir)
    assert (
        refresh_totals() == {"Quay": 3, "Pier": 100}
        and get_file_mtimes(reports_dir) == mtimes
    )

    upload_export(input_root, "Quay", "2024-04-07", [1])
    corrupt_path = build.upload_path(MENU, "Quay", "2024-04-21")
    build.write_files(f"{input_root}/dbf_files", {corrupt_path: b"cut"})
    upload_export(input_root, "Mill", "2024-04-07", [], only=[TIPOPAG])
    os.utime(f"{input_root}/dbf_files/{build.upload_path(TIPOPAG, 'Mill')}", (1e9, 1e9))
    upload_export(input_root, "Pier", "2024-04-21", [], only=[SDET])
    interrupted(*roots, "reports")

    assert refresh_totals() == {"Quay": 3, "Mill": 10}
    quay_mtimes = {
        (path, mtime) for path, mtime in mtimes.items() if "=Quay" in str(path)
    }
    assert quay_mtimes and quay_mtimes <= get_file_mtimes(reports_dir).items()
    assert (
        len(
            read_csv_tables(reports_dir / "converted")["SDET.csv", "2024-04-01", "Pier"]
        )
        == 1
    )
    rejected = spark.read.parquet(f"{reports_dir}/logs/rejected_files").select(
        "path", "status"
    )
    assert_same_rows(rejected, [(corrupt_path, "bad_header")])


def test_stateful_stream_writes_one_file_per_partition(spark, roots):
    bills = [("Quay", build.APRIL, n, n, build.APRIL, 1, n) for n in range(100)]
    build.write_table(roots[0], "sls", bills)
    assert follow(spark, *roots, "weekly-takings").count() == 100
    assert (
        len(list(Path(roots[1], "live", "weekly-takings", "table").rglob("*.parquet")))
        == 1
    )
