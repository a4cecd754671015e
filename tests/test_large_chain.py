"""Test the code paths for large inputs by lowering the thresholds that trigger them."""

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.ml.linalg import Vectors

from tests.support import build
from tests.support.build import APRIL
from tests.support.compare import assert_matches_sql, assert_same_rows, create_database
from tillroll.cli import run_query
from tillroll.models import clustering
from tillroll.operators import joins
from tillroll.plain_sql import load_statements
from tillroll.plans.dashboard import denormalize_lines
from tillroll.reports import sales
from tillroll.reports.lookups import shared_lookups
from tillroll.session import source_bytes
from tillroll.sources import inputs
from tillroll.sources.inputs import read_loaded, read_tables


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def test_incremental_centroid_updates_give_same_clusters(spark, monkeypatch):
    rng = random.Random(2)
    menus = (
        {rng.randrange(40): rng.randint(1, 99) for _ in range(9)} for _ in range(120)
    )
    rows = [(f"branch {n}", Vectors.sparse(4096, menu)) for n, menu in enumerate(menus)]
    profiles_df = spark.createDataFrame(rows, ["branch", "profile"])
    expected = (
        clustering.cluster_branches(profiles_df, 6)
        .select("branch", "cluster")
        .collect()
    )
    monkeypatch.setattr(clustering, "SMALL_CENTRES", 0)
    monkeypatch.setattr(clustering, "_MOVERS_PER_TASK", 100)
    assert_same_rows(
        clustering.cluster_branches(profiles_df, 6).select("branch", "cluster"),
        expected,
    )


def test_lookup_join_and_row_numbering_share_one_shuffle(spark, awkward_root, capsys):
    tables = read_tables(spark, awkward_root, "sdet", "menu", "pos_pages")
    plan = get_query_plan(sales.group_sales(*tables).numbered(), capsys)
    operators = re.findall(r"\bExchange|ShuffledHashJoin", plan)
    assert operators == ["ShuffledHashJoin", "Exchange", "Exchange"]


def test_detail_report_round_trips_through_files(spark, tmp_path, capsys):
    # Synthetic names that a CSV round trip could drop or corrupt.
    names = [
        None,
        "",
        " ",
        '"',
        '""',
        "NA",
        "a,b",
        "a\r\nb",
        "a\rb",
        "a\r",
        "\\",
        '\\"',
        "a\0",
    ]
    keys = [("Quay", APRIL, n, n) for n in range(len(names))]
    build.write_table(tmp_path, "sdet", [(*key, key[2]) for key in keys])
    build.write_table(
        tmp_path, "menu", [(*key, name) for key, name in zip(keys, names)]
    )
    build.write_table(tmp_path, "pos_pages", [])
    report_df = run_query(spark, str(tmp_path), "group_sales")
    assert "Exchange" not in get_query_plan(report_df, capsys)
    assert_same_rows(report_df.select("row_no", "descript"), [*enumerate(names)])


@pytest.fixture
def scan_tasks(spark, tmp_path, monkeypatch):
    """Run a query over many small input splits; return its rows and maximum tasks per stage."""
    build.write_table(
        tmp_path, "sdet", [("Quay", APRIL, n, n % 50, 1) for n in range(2000)]
    )
    for name in ("menu", "pos_pages"):
        build.write_table(tmp_path, name, [("Quay", APRIL, 0, 1, "name", 1)])
    (file,) = (
        p for p in tmp_path.rglob("*.parquet") if p.is_file() and "sdet" in str(p)
    )
    pq.write_table(pq.read_table(file), file, row_group_size=50)
    monkeypatch.setattr(inputs, "SORTED_SPLIT_BYTES", file.stat().st_size // 30)

    def run(query_name):
        sc = spark.sparkContext
        sc.setLocalProperty("spark.jobGroup.id", query_name)
        rows = run_query(spark, str(tmp_path), query_name).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query_name))
        stages = filter(
            None, (tracker.getStageInfo(n) for job in jobs for n in job.stageIds)
        )
        return rows, max(stage.numTasks for stage in stages)

    return run


def test_preview_sorts_small_splits(scan_tasks):
    rows, num_tasks = scan_tasks("preview_head")
    assert sorted(row.rec_no for row in rows) == [0, 1, 2, 3, 4] and num_tasks >= 30


@pytest.fixture
def large_lists(monkeypatch):
    monkeypatch.setattr(joins, "SMALL_FILE_BYTES", 0)


@pytest.mark.parametrize("task_rows", [1_000_000, 3_000])
def test_line_to_bill_join_is_partitioned_by_export(
    spark, sample_root, large_lists, monkeypatch, capsys, task_rows
):
    monkeypatch.setattr(joins, "TASK_ROWS", task_rows)
    result_df = run_query(spark, sample_root, "category_by_channel")
    plan = get_query_plan(result_df, capsys)
    assert "ShuffledHashJoin" in plan and ("Union" in plan) == (task_rows == 3_000)
    assert_matches_sql(
        result_df, load_statements("analytics")["category_by_channel"], sample_root
    )


def test_bill_sketches_are_built_from_small_splits(scan_tasks):
    rows, num_tasks = scan_tasks("approx_bills_per_group")
    assert [(row.bills, row.all_bills) for row in rows] == [
        (50, 50)
    ] and num_tasks >= 30


def test_extract_shuffles_each_table_once(spark, awkward_root, large_lists, capsys):
    extract_df = denormalize_lines(
        read_loaded(spark, awkward_root), shared_lookups(spark, awkward_root)
    )
    shuffles = re.findall(r"\bExchange.*", get_query_plan(extract_df, capsys))
    assert (
        len(
            [line for line in shuffles if joins.TASK_COLUMN in line or "branch" in line]
        )
        == 7
    )
    assert_matches_sql(
        extract_df, load_statements("plans")["dashboard_extract"], awkward_root
    )


@pytest.mark.parametrize(
    ("package", "name"),
    [
        ("reports", "sales_by_group_type"),
        ("analytics", "sales_rollup"),
        ("audits", "unmapped_names"),
    ],
)
def test_large_lookups_are_not_broadcast(
    spark, awkward_root, large_lists, capsys, package, name
):
    result_df = run_query(spark, awkward_root, name)
    assert not re.search(
        r"BroadcastHashJoin \[branch", get_query_plan(result_df, capsys)
    )
    assert_matches_sql(result_df, load_statements(package)[name], awkward_root)


def test_frequent_item_sets_are_unchanged_by_partitioned_join(
    spark, sample_root, monkeypatch
):
    expected = run_query(spark, sample_root, "frequent_item_sets").collect()
    monkeypatch.setattr(joins, "SMALL_FILE_BYTES", 0)
    assert expected
    assert_same_rows(run_query(spark, sample_root, "frequent_item_sets"), expected)


@pytest.fixture
def matched_in_shares(spark, awkward_root, large_lists, monkeypatch, capsys):
    """Check a query's rows and that a lookup 40x the target size is joined in 40 partitions."""

    def check(package, query_name, lookup_table, build_result=None):
        lookup_bytes = source_bytes(*read_tables(spark, awkward_root, lookup_table))
        monkeypatch.setattr(joins, "LIST_SHARE_BYTES", lookup_bytes // 40)
        result_df = (
            build_result()
            if build_result
            else run_query(spark, awkward_root, query_name)
        )
        num_tasks = lookup_bytes // joins.LIST_SHARE_BYTES
        assert re.search(
            rf"Exchange.*{joins.TASK_COLUMN}.*, {num_tasks}\)",
            get_query_plan(result_df, capsys),
        )
        assert_matches_sql(
            result_df, load_statements(package)[query_name], awkward_root
        )

    return check


def test_group_type_join_partitions_scale_with_menu_size(matched_in_shares):
    matched_in_shares("reports", "sales_by_group_type", "menu")


def test_rollup_join_partitions_scale_with_pos_pages_size(matched_in_shares):
    matched_in_shares("analytics", "sales_rollup", "pos_pages")


def test_unmapped_names_join_partitions_scale_with_revcent_size(matched_in_shares):
    matched_in_shares("audits", "unmapped_names", "revcent")


@pytest.fixture
def summed_in_small_splits(scan_tasks, tmp_path):
    """Check a query's rows and parallelism when lines from all exports are interleaved."""
    exports = [
        (f"Quay {n}", APRIL.replace(month=month)) for n in range(6) for month in (3, 4)
    ]
    lines = [
        (*exports[n % 12], n, n, n % 7, 1, 0, APRIL, n % 11, n % 3) for n in range(2000)
    ]
    tables = {"sdet": lines, "group_lookup": [(0, "name 1", "category")]}
    for name in ("menu", "pos_pages", "pagetype"):
        tables[name] = [
            (*key, n, n, f"name {n}", n % 3) for key in exports for n in range(8)
        ]
    for name in (*tables, "sls", "revcent", "rc_lookup"):
        build.write_table(tmp_path, name, tables.get(name, []))
    (file,) = (tmp_path / "sdet.parquet").iterdir()
    pq.write_table(pq.read_table(file), file, row_group_size=50)

    def check(package, query_name):
        rows, num_tasks = scan_tasks(query_name)
        assert_same_rows(
            rows,
            create_database(tmp_path)
            .sql(load_statements(package)[query_name])
            .fetchall(),
        )
        assert rows and num_tasks >= 30

    return check


def test_rollup_aggregates_interleaved_exports_in_small_splits(summed_in_small_splits):
    summed_in_small_splits("analytics", "sales_rollup")
