"""The six sales reports, each computed for all exports at once.

The two detail reports keep every transaction, matched or not. The four summaries exclude rows
with no group, center or category, so their totals can be lower than those of the detail reports.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import (
    BILL_TOTALS,
    LINE_AMOUNT,
    LINE_AMOUNT_VAT_ADDED,
    LINE_TOTALS,
    amount,
    ratio,
)
from tillroll.operators.aggregates import merge_partials, summarize
from tillroll.operators.joins import match
from tillroll.operators.ordering import number_joined_rows
from tillroll.reports import layouts
from tillroll.reports.layouts import Report
from tillroll.reports.lookups import Lookup, Lookups
from tillroll.reports.naming import (
    filter_named_centers,
    filter_named_groups,
    totals_by_center,
    totals_by_group,
)
from tillroll.schemas import EXPORT, MENU, PAGES, REVCENT, SDET, SLS, Kind
from tillroll.session import run_concurrently
from tillroll.storage import checkpoint

GROUP_NAMES = {"page_num": "group_number", "page_name": "group_name"}


@dataclass(frozen=True)
class DetailReport:
    """A detail report: ``transactions`` and a ``name`` function that joins dimensions on ``key``.

    They are stored separately because that makes row numbering much cheaper.
    """

    transactions: DataFrame
    key: str
    name: Callable[[DataFrame], DataFrame]
    order: tuple[str, ...]

    def rows(self) -> DataFrame:
        """Return the transactions joined to their dimensions, unordered."""
        return self.name(self.transactions)

    def numbered(self, sorted_by: Sequence[str] = ()) -> DataFrame:
        """Return the rows with ``row_no`` in file order. ``sorted_by`` also sorts the exports."""
        join_keys = (*EXPORT, self.key)
        group_keys = sorted_by or ("period", "branch")
        return number_joined_rows(
            self.transactions,
            join_keys,
            self.name,
            group_keys,
            self.order,
            sort_groups=bool(sorted_by),
        )


def group_sales(
    line_items: DataFrame, menu: DataFrame, pages: DataFrame, add_vat: bool = False
) -> DetailReport:
    """Build the detail report of line items with their name, group and ``sales_vat``.

    VAT is subtracted from the line amount, or added if ``add_vat`` is set.
    """
    items = menu.selectExpr(
        *EXPORT, "ref_no", "descript", "page_num", "rec_no AS menu_rec_no"
    )
    groups = pages.selectExpr(*EXPORT, "page_num", "page_name", "rec_no AS page_rec_no")
    sales_vat = LINE_AMOUNT_VAT_ADDED if add_vat else LINE_AMOUNT
    return DetailReport(
        line_items.selectExpr(
            *EXPORT, "rec_no", "ord_date", "ref_no", f"{sales_vat} AS sales_vat"
        ),
        key="ref_no",
        name=lambda df: match(match(df, items, "ref_no"), groups, "page_num"),
        order=("rec_no", "menu_rec_no", "page_rec_no"),
    )


def rc_sales(bills: DataFrame, centers: DataFrame) -> DetailReport:
    """Build the detail report of bills with their revenue center name."""
    names = centers.selectExpr(
        *EXPORT, "rev_center", "rc_name", "rec_no AS center_rec_no"
    )
    return DetailReport(
        bills.select(
            *EXPORT, "rec_no", "bill_date", "bill_no", "rev_center", "received", "taxes"
        ),
        key="rev_center",
        name=lambda df: match(df, names, "rev_center"),
        order=("rec_no", "center_rec_no"),
    )


def group_totals(line_items: DataFrame, menu: DataFrame, pages: DataFrame) -> DataFrame:
    """Pre-aggregate sales, taxes and total by menu group for both line-item summaries."""
    return totals_by_group(line_items, menu, pages, LINE_TOTALS)


def item_sales_group(totals: DataFrame) -> DataFrame:
    """Aggregate ``group_totals`` into sales, taxes and total per export and menu group.

    The total skips line items where either amount is null, so it can differ from sales minus taxes.
    """
    matched = filter_named_groups(totals).withColumnsRenamed(GROUP_NAMES)
    return merge_partials(matched, [*EXPORT, *GROUP_NAMES.values()], LINE_TOTALS)


def sumif_grp(totals: DataFrame, lookup: Lookup) -> DataFrame:
    """Sum the line amounts from ``group_totals`` by export and simplified group.

    A lookup row without a name matches the line items that have no group name.
    """
    keys = [*EXPORT, "simple_group", "own_lookup"]
    category_totals = summarize(
        lookup.categorize(totals), keys, [amount("sales_vat", "total")]
    )
    return category_totals.select(*EXPORT, "simple_group", "sales_vat", "own_lookup")


def item_sales_rc(bills: DataFrame, centers: DataFrame) -> DataFrame:
    """Return bill count, sales, taxes, total and averages per export and revenue center."""
    matched = filter_named_centers(totals_by_center(bills, centers, BILL_TOTALS))
    totals = merge_partials(matched, [*EXPORT, "rev_center", "rc_name"], BILL_TOTALS)
    return with_center_figures(totals).select(*EXPORT, *layouts.ITEM_SALES_RC.columns)


def with_center_figures(totals: DataFrame) -> DataFrame:
    """Add the center summary metrics derived from ``trans``, ``sales`` and ``taxes``.

    The POS doesn't count guests, so ``cust`` equals ``trans`` and the two averages are equal.
    """
    average = ratio("sales", "trans")
    return totals.withColumns(
        {
            "cust": F.col("trans"),
            "total": F.expr("sales + taxes"),
            "trans_average": average,
            "customer_average": average,
        }
    )


def sumif_rc(center_summary: DataFrame, lookup: Lookup) -> DataFrame:
    """Sum the totals from ``item_sales_rc`` by export and simplified revenue center."""
    keys = [*EXPORT, "simple_revcent"]
    return summarize(
        lookup.categorize(center_summary), keys, [amount("total", "total")]
    )


def all_reports(
    tables: Mapping[Kind, DataFrame], lookups: Lookups
) -> dict[Report, DetailReport | DataFrame]:
    """Build all six reports.

    The four summaries share one scan of each transaction table. The aggregates are checkpointed
    eagerly, so unlike the detail reports they remain readable after the source data is deleted.
    """
    line_tables = tables[SDET], tables[MENU], tables[PAGES]
    bill_tables = tables[SLS], tables[REVCENT]
    group_partials, center_summary = run_concurrently(
        tables[SDET].sparkSession,
        [
            partial(checkpoint, group_totals(*line_tables)),
            partial(checkpoint, item_sales_rc(*bill_tables)),
        ],
    )
    return {
        layouts.GROUP_SALES: group_sales(*line_tables),
        layouts.RC_SALES: rc_sales(*bill_tables),
        layouts.ITEM_SALES_GROUP: item_sales_group(group_partials),
        layouts.ITEM_SALES_RC: center_summary,
        layouts.SUMIF_RC: sumif_rc(center_summary, lookups.centers),
        layouts.SUMIF_GRP: sumif_grp(group_partials, lookups.groups),
    }
