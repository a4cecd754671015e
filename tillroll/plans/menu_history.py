"""Build an SCD Type 2 history of each item's name and group from monthly menu snapshots.

A *version* covers consecutive menu snapshots of a branch in which an item is present and
unchanged. Months for which the branch sent no menu are skipped, not treated as deletions.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.reports.naming import first_entries
from tillroll.schemas import EXPORT
from tillroll.sources.inputs import read_table
from tillroll.storage import get_latest_complete_partition, read_parquet_or_empty, store

_ITEM_KEY = ("branch", "ref_no")
_TRACKED_COLUMNS = ("descript", "page_num")
_MONTHS_SCHEMA = "branch string, period date"
_VERSIONS_SCHEMA = """branch string, ref_no bigint, version int, descript string, page_num bigint,
    valid_from date, valid_to date"""


class MenuHistory(NamedTuple):
    """Item ``versions`` and the per-branch snapshot ``months`` they were built from."""

    versions: DataFrame
    months: DataFrame


def merge_menus(history: MenuHistory, menu: DataFrame) -> MenuHistory:
    """Merge monthly menu snapshots into a history, closing and opening versions.

    Accepts any mix of new, late-arriving and resent months. Existing versions are split around
    the incoming months, the incoming records fill the gaps, and adjacent spans with equal values
    are merged. The result matches a full rebuild from all months.
    """
    incoming_months = menu.select(*EXPORT).distinct()
    all_months = history.months.unionByName(incoming_months).distinct()
    branch_months = (
        history.months.withColumn("new", F.lit(False))
        .unionByName(incoming_months.withColumn("new", F.lit(True)))
        .groupBy("branch")
        .agg(
            F.expr("array_sort(collect_set(period)) AS months"),
            F.expr("collect_set(IF(new, period, NULL)) AS incoming"),
        )
    )
    incoming_spans = (
        first_entries(menu, "ref_no", *_TRACKED_COLUMNS)
        .join(branch_months, "branch")
        .withColumn("first", F.expr("int(array_position(months, period)) - 1"))
        .selectExpr(*_ITEM_KEY, *_TRACKED_COLUMNS, "first", "first + 1 AS stop")
    )
    spans = _surviving_spans(
        history.versions.join(branch_months, "branch")
    ).unionByName(incoming_spans)
    versions = _merge_adjacent_spans(spans).join(branch_months, "branch")
    validity_exprs = (
        "get(months, first) AS valid_from",
        "get(months, stop) AS valid_to",
    )
    return MenuHistory(
        versions.selectExpr(*_ITEM_KEY, "version", *_TRACKED_COLUMNS, *validity_exprs),
        all_months,
    )


def run_menu_history(
    spark: SparkSession, input_root: str, output_root: str, periods: Sequence[date] = ()
) -> DataFrame:
    """Merge the menus for ``periods`` (default: all) into the stored history; return its versions.

    Each merge writes a new ``edition`` partition. The latest complete edition is the current one.
    """
    menu = read_table(spark, input_root, "menu")
    if periods:
        menu = menu.filter(F.col("period").isin(*periods))
    edition = _current_edition(spark, output_root)
    merged = merge_menus(read_menu_history(spark, output_root), menu)
    versions = store(
        merged.versions, f"{_edition_path(output_root, edition + 1)}/versions"
    )
    store(merged.months, f"{_edition_path(output_root, edition + 1)}/months")
    return versions


def read_menu_history(spark: SparkSession, output_root: str) -> MenuHistory:
    """Read the current edition of the history, which is empty before the first merge."""
    path = _edition_path(output_root, _current_edition(spark, output_root))
    return MenuHistory(
        read_parquet_or_empty(spark, f"{path}/versions", _VERSIONS_SCHEMA),
        read_parquet_or_empty(spark, f"{path}/months", _MONTHS_SCHEMA),
    )


def _surviving_spans(versions: DataFrame) -> DataFrame:
    """Split each version around the incoming months, as index ranges into the branch's months."""
    stop_sql = "coalesce(int(array_position(months, valid_to)) - 1, size(months))"
    incoming_indices_sql = "array_sort(transform(incoming, month -> int(array_position(months, month)) - 1))"
    spans_sql = """zip_with(
        array_prepend(transform(cuts, cut -> cut + 1), first),
        array_append(cuts, stop),
        (first, stop) -> named_struct('first', first, 'stop', stop))"""
    return (
        versions.withColumn(
            "first", F.expr("int(array_position(months, valid_from)) - 1")
        )
        .withColumn("stop", F.expr(stop_sql))
        .withColumn(
            "cuts",
            F.expr(
                f"filter({incoming_indices_sql}, place -> place >= first AND place < stop)"
            ),
        )
        .selectExpr(*_ITEM_KEY, *_TRACKED_COLUMNS, f"inline({spans_sql})")
        .filter("first < stop")
    )


def _merge_adjacent_spans(spans: DataFrame) -> DataFrame:
    item_window = Window.partitionBy(*_ITEM_KEY).orderBy("first")
    previous_end = F.lag(
        F.struct(F.col("stop").alias("place"), *_TRACKED_COLUMNS)
    ).over(item_window)
    extends_previous = previous_end.eqNullSafe(
        F.struct(F.col("first").alias("place"), *_TRACKED_COLUMNS)
    )
    return (
        spans.withColumn("opens", ~extends_previous)
        .withColumn("version", F.count_if("opens").over(item_window).cast("int"))
        .groupBy(*_ITEM_KEY, "version", *_TRACKED_COLUMNS)
        .agg(F.min("first").alias("first"), F.max("stop").alias("stop"))
    )


def _edition_path(output_root: str, edition: int) -> str:
    return f"{output_root}/menu_history/edition={edition}"


def _current_edition(spark: SparkSession, output_root: str) -> int:
    return (
        get_latest_complete_partition(
            spark, f"{output_root}/menu_history", "edition", part="months"
        )
        or 0
    )
