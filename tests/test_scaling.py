"""Test query plans under large-cluster conditions: no broadcast joins and one hot key."""

import os
import re
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import build
from tests.support.build import APRIL
from tests.support.compare import assert_matches_sql
from tillroll import storage
from tillroll.cli import run_query
from tillroll.operators.ordering import number_rows
from tillroll.plain_sql import load_statements
from tillroll.plans.dashboard import denormalize_lines
from tillroll.reports import sales
from tillroll.reports.lookups import shared_lookups
from tillroll.session import task_count
from tillroll.sources.dbf_headers import catalog_uploads, current_files, open_files
from tillroll.sources.dbf_records import record_blocks
from tillroll.sources.inputs import (
    read_folder,
    read_loaded,
    read_tables,
    read_uploads,
    new_or_modified_files,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture(scope="module")
def hot_root(tmp_path_factory):
    """Write a skewed export where one bill, item and revenue center hold a third of the rows."""
    root = tmp_path_factory.mktemp("hot")

    def get_skewed_key(n):
        return n % 997 if n % 3 else 0

    for part in range(4):
        records = [(n, get_skewed_key(n), Decimal(n)) for n in range(part, 24_000, 4)]
        lines = [
            ("Quay", APRIL, n, key, key, 1, paid, APRIL, paid, 0)
            for n, key, paid in records
        ]
        bills = [
            ("Quay", APRIL, n, n, APRIL, 0, key, paid, 0) for n, key, paid in records
        ]
        build.write_table(root, "sdet", lines, str(part))
        build.write_table(root, "sls", bills, str(part))
    for name in ("menu", "pos_pages", "pagetype", "revcent", "tipopag"):
        build.write_table(
            root, name, [("Quay", APRIL, n, n, "name", n) for n in range(997)]
        )
    for name in ("group_lookup", "rc_lookup"):
        build.write_table(root, name, [(0, "name", "category")])
    return str(root)


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name", ["lines_with_bills", "category_by_channel", "approx_bill_quantiles"]
)
def test_row_level_joins_split_skewed_partitions(
    spark, hot_root, settings, capsys, name
):
    settings({**NO_BROADCAST_CONF, **SMALL_PARTITION_CONF})
    result = run_query(spark, hot_root, name)
    result.collect()
    assert "skew=true" in get_query_plan(result, capsys)


@pytest.mark.parametrize(
    ("package", "name", "repeated"),
    [("audits", "refund_matching", "sdet"), ("reports", "lines_with_bills", "sls")],
)
def test_duplicates_trigger_skew_join(
    spark, tmp_path, settings, capsys, package, name, repeated
):
    for part in range(4):
        rec_nos = [0, *range(part, 2000, 4)]
        lines = [
            ("Quay", APRIL, n, n, n // 2, 1, 5, APRIL, 5 - n % 2 * 10, 0)
            for n in rec_nos
        ]
        bills = [("Quay", APRIL, n, n, APRIL, 1, 1, 5, 0) for n in rec_nos]
        for table, rows in {"sdet": lines, "sls": bills}.items():
            duplicates = rows[:1] * 20_000 if table == repeated else []
            build.write_table(tmp_path, table, rows + duplicates, str(part))
    settings({**NO_BROADCAST_CONF, **SMALL_PARTITION_CONF})
    result = run_query(spark, str(tmp_path), name)
    assert_matches_sql(result, load_statements(package)[name], tmp_path)
    assert "skew=true" in get_query_plan(result, capsys)


def test_extract_uses_skew_joins_for_hot_bill_and_item(
    spark, hot_root, settings, capsys
):
    settings({**NO_BROADCAST_CONF, **SMALL_PARTITION_CONF})
    extract = denormalize_lines(
        read_loaded(spark, hot_root), shared_lookups(spark, hot_root)
    )
    assert_matches_sql(extract, load_statements("plans")["dashboard_extract"], hot_root)
    assert get_query_plan(extract, capsys).count("skew=true") >= 2


def test_summaries_preaggregate_lines_before_shuffle(spark, hot_root, settings, capsys):
    settings(NO_BROADCAST_CONF)
    totals = sales.group_totals(
        *read_tables(spark, hot_root, "sdet", "menu", "pos_pages")
    )
    plan = get_query_plan(sales.item_sales_group(totals), capsys)
    first_stage_pattern = r"(?s).*Exchange(.*?)(FileScan parquet \[[^]]*vat_adj)"
    pre_shuffle_ops, scan = re.search(first_stage_pattern, plan).groups()
    assert "partial_sum" in pre_shuffle_ops and "Join" not in pre_shuffle_ops
    assert "bill_no" not in scan and "quanty" not in scan


def test_preview_applies_partial_limit_before_shuffle(spark, hot_root, capsys):
    plan = get_query_plan(run_query(spark, hot_root, "preview_head"), capsys)
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        *load_statements("audits"),
        "dbf_scan",
        "staged_csv_scan",
        "lookup_name_suggestions",
    ],
)
def test_plan_avoids_unscalable_operators(spark, awkward_root, settings, capsys, name):
    settings(NO_BROADCAST_CONF)
    plan = get_query_plan(run_query(spark, awkward_root, name), capsys)
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python|Arrow", plan)


def test_unused_dbf_fields_are_not_decoded(spark, awkward_root, capsys):
    plan = get_query_plan(
        run_query(spark, awkward_root, "dbf_scan").select("raw_price"), capsys
    )
    assert "raw_price_at" in plan and "quanty_at" not in plan


def test_file_contents_are_shuffled_once(spark, awkward_root, settings, capsys):
    settings(NO_BROADCAST_CONF)
    uploads = read_uploads(spark, awkward_root)
    blocks = record_blocks(open_files(uploads, current_files(catalog_uploads(uploads))))
    assert len(re.findall(r"\bExchange", get_query_plan(blocks, capsys))) == 1


def test_lines_and_bills_are_shuffled_once_if_no_bill_is_hot(
    spark, hot_root, settings, capsys
):
    settings(NO_BROADCAST_CONF)
    plan = get_query_plan(run_query(spark, hot_root, "lines_with_bills"), capsys)
    assert plan.count("FileScan") == plan.count("Exchange") == 2


def test_task_count_scales_with_input_size(spark, sample_root, large_root, settings):
    settings({"spark.sql.files.maxPartitionBytes": "16k"})
    small_df, large_df = (
        read_tables(spark, root, "sdet")[0] for root in (sample_root, large_root)
    )
    assert task_count(large_df) > 8 * task_count(small_df)
    assert task_count(storage.checkpoint(spark.range(0, 99, 1, 70))) == 70


def test_large_export_preserves_other_exports_partitioning_and_adds_no_shuffle(
    spark, capsys
):
    small_df = spark.range(200).selectExpr("string(id % 20) AS branch", "id AS rec_no")
    large_df = spark.range(5000).selectExpr("'long' AS branch", "id AS rec_no")
    baseline_df, combined_df = (
        number_rows(df, ["branch"], ["rec_no"], 500).withColumn(
            "task", F.spark_partition_id()
        )
        for df in (small_df, small_df.union(large_df))
    )
    assert set(baseline_df.collect()) < set(combined_df.collect())
    assert len(re.findall(r"\bExchange", get_query_plan(combined_df, capsys))) == 1


def test_processed_uploads_are_not_reread(spark, settings, tmp_path):
    settings({"spark.sql.sources.binaryFile.maxLength": "5"})
    build.write_files(tmp_path, {"old": b"too long to be read", "new": b"2"})
    os.utime(tmp_path / "old", (1e9, 1e9))
    files = read_folder(spark, str(tmp_path))
    new_files = new_or_modified_files(files, seen=files.filter("path = 'old'"))
    assert [(file.path, file.content) for file in new_files.collect()] == [
        ("new", b"2")
    ]


def test_scratch_folder_uses_shared_dir_and_cleanup_keeps_other_files(
    spark, settings, tmp_path
):
    storage.get_shared_dir(spark)
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({"spark.checkpoint.dir": str(tmp_path)})
    (tmp_path / "kept").touch()
    with storage.scratch_folder(spark) as scratch_dir:
        assert storage.store(spark.range(3), f"{scratch_dir}/rows").count() == 3
        assert scratch_dir.startswith(str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]


def test_cleanup_removes_intermediate_files(spark):
    with storage.tidying_up(spark):
        df = storage.materialize(storage.checkpoint(spark.range(3)))
        temp_paths = [*df.inputFiles(), spark.sparkContext.getCheckpointDir()]
        assert all(storage.exists(spark, path) for path in temp_paths)
    assert not any(storage.exists(spark, path) for path in temp_paths)
    assert storage.checkpoint(spark.range(3)).count() == 3


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
