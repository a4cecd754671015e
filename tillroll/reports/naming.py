"""Enrich transactions with names from the dimension tables.

When a job only needs aggregates, transactions are pre-aggregated by join key and the much smaller
result is joined to the dimensions. This avoids shuffling transaction rows and prevents skew from
best-selling items. A duplicate dimension key still counts twice, as in a row-level join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillroll.functions.measures import Measure
from tillroll.operators.aggregates import Keys, merge_partials, summarize
from tillroll.operators.joins import first_per_key, last_per_key, match, join_totals
from tillroll.schemas import EXPORT


def totals_by_group(
    line_items: DataFrame,
    menu: DataFrame,
    pages: DataFrame,
    measures: Sequence[Measure],
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Return partial line-item aggregates with ``page_num``, ``page_name`` and ``page_type``.

    Unmatched items and groups are kept, with nulls. Keys are not necessarily unique.
    """
    item_totals = summarize(line_items, [*EXPORT, "ref_no", *also_by], measures)
    return item_totals_by_group(item_totals, menu, pages, measures, also_by)


def item_totals_by_group(
    item_totals: DataFrame,
    menu: DataFrame,
    pages: DataFrame,
    measures: Sequence[Measure],
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Like ``totals_by_group``, for input already aggregated by export and ``ref_no``."""
    joined = join_totals(
        item_totals, menu.select(*EXPORT, "ref_no", "page_num"), "ref_no"
    )
    group_totals = merge_partials(joined, [*EXPORT, "page_num", *also_by], measures)
    groups = pages.select(*EXPORT, "page_num", "page_name", "page_type")
    return join_totals(group_totals, groups, "page_num")


def totals_by_center(
    bills: DataFrame,
    centers: DataFrame,
    measures: Sequence[Measure],
    also_by: Keys = (),
) -> DataFrame:
    """Return partial bill aggregates with ``rev_center`` and ``rc_name``.

    Unmatched revenue centers are kept, with a null name. Keys are not necessarily unique.
    """
    totals = summarize(bills, [*EXPORT, "rev_center", *also_by], measures)
    return join_totals(
        totals, centers.select(*EXPORT, "rev_center", "rc_name"), "rev_center"
    )


def filter_named_groups(rows: DataFrame) -> DataFrame:
    """Keep rows with a non-null group number and name, as the group summaries require."""
    return rows.filter("page_num IS NOT NULL AND page_name IS NOT NULL")


def filter_named_centers(rows: DataFrame) -> DataFrame:
    """Keep rows with a non-null center number and name, as the center summaries require."""
    return rows.filter("rev_center IS NOT NULL AND rc_name IS NOT NULL")


def first_entries(
    entries: DataFrame, number: str, *columns: str, scope: Sequence[str] = EXPORT
) -> DataFrame:
    """Deduplicate a dimension, keeping ``columns`` of the first record per non-null ``number``."""
    return first_per_key(
        entries.filter(f"{number} IS NOT NULL"), [*scope, number], columns
    )


def latest_bill_records(
    bills: DataFrame, *columns: str, scope: Sequence[str] = EXPORT
) -> DataFrame:
    """Return ``columns`` of the latest record (the final settlement) per non-null ``bill_no``."""
    return last_per_key(
        bills.filter("bill_no IS NOT NULL"), [*scope, "bill_no"], columns
    )


def with_dish_names(
    rows: DataFrame, menu: DataFrame, scope: Sequence[str] = EXPORT
) -> DataFrame:
    """Join ``descript`` from the deduplicated menu on ``ref_no``, dropping rows without a name."""
    names = first_entries(menu, "ref_no", "descript", scope=scope).filter(
        "descript <> ''"
    )
    return match(rows, names, "ref_no", "inner", scope=scope)


def totals_by_dish(
    line_items: DataFrame, menu: DataFrame, measures: Sequence[Measure]
) -> DataFrame:
    """Aggregate by export and item, and add ``descript``. Items without a name are dropped."""
    return with_dish_names(summarize(line_items, [*EXPORT, "ref_no"], measures), menu)
