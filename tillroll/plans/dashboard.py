"""The dashboard extract: exactly one denormalized row per line item.

Unlike in the reports, joins never fan out. Duplicate lookup keys resolve to the first entry, bills
settled more than once resolve to the last record, and null keys never match.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import LINE_AMOUNT
from tillroll.operators.joins import first_per_key, match, join_within_exports
from tillroll.operators.periods import distinct_periods
from tillroll.reports.breakdowns import payment_names
from tillroll.reports.lookups import Lookup, Lookups, shared_lookups
from tillroll.reports.naming import first_entries, latest_bill_records
from tillroll.schemas import (
    EXPORT,
    MENU,
    PAGES,
    PAGETYPE,
    REVCENT,
    SDET,
    SLS,
    TIPOPAG,
    Kind,
)
from tillroll.sinks.folders import replace_partitions
from tillroll.sources.inputs import read_loaded
from tillroll.storage import read_parquet_or_empty

_LINE_COLUMNS = ("rec_no", "bill_no", "ord_date", "ref_no", "quanty", "price_paid")
_ITEM_NAMES = ("descript", "page_name", "page_desc", "simple_group")
_BILL_NAMES = ("rc_name", "simple_revcent", "tpago_name")


def denormalize_lines(tables: Mapping[Kind, DataFrame], lookups: Lookups) -> DataFrame:
    """Return one row per line item, enriched with its item and bill attributes.

    The item and bill dimensions are built first, so the line items go through only two joins.
    """
    kinds = SDET, SLS, MENU, PAGES, PAGETYPE, REVCENT, TIPOPAG

    def join_tables(*dfs: DataFrame, scope: Sequence[str]) -> DataFrame:
        return _join_line_names(dict(zip(kinds, dfs)), lookups, scope)

    return join_within_exports(join_tables, *(tables[kind] for kind in kinds))


def _join_line_names(
    tables: Mapping[Kind, DataFrame], lookups: Lookups, scope: Sequence[str]
) -> DataFrame:
    deduplicate = partial(first_entries, scope=scope)
    join = partial(match, scope=scope)
    groups = deduplicate(tables[PAGES], "page_num", "page_name", "page_type")
    groups = join(
        groups, deduplicate(tables[PAGETYPE], "page_type", "page_desc"), "page_type"
    )
    items = deduplicate(tables[MENU], "ref_no", "descript", "page_num")
    items = join(items, _with_first_category(groups, lookups.groups), "page_num")

    centers = deduplicate(tables[REVCENT], "rev_center", "rc_name")
    payment_methods = deduplicate(
        payment_names(tables[TIPOPAG]), "pay_type", "tpago_name"
    )
    bills = latest_bill_records(tables[SLS], "rev_center", "pay_type", scope=scope)
    bills = join(bills, _with_first_category(centers, lookups.centers), "rev_center")
    bills = join(bills, payment_methods, "pay_type")

    lines = tables[SDET].selectExpr(
        *scope, *_LINE_COLUMNS, f"{LINE_AMOUNT} AS sales_vat"
    )
    lines = join(lines, bills.select(*scope, "bill_no", *_BILL_NAMES), "bill_no")
    lines = join(lines, items.select(*scope, "ref_no", *_ITEM_NAMES), "ref_no")
    return lines.select(
        *EXPORT, *_LINE_COLUMNS, "sales_vat", *_ITEM_NAMES, *_BILL_NAMES
    )


def run_extract(
    spark: SparkSession, input_root: str, output_root: str, periods: Sequence[date] = ()
) -> DataFrame:
    """Overwrite the extract's partitions for ``periods`` (default: all); return the full table."""
    tables = read_loaded(spark, input_root)
    empty_periods = set()
    if periods:
        tables = {
            kind: df.filter(F.col("period").isin(*periods))
            for kind, df in tables.items()
        }
        empty_periods = {*periods} - {*distinct_periods(tables[SDET])}
    extract = denormalize_lines(tables, shared_lookups(spark, input_root))
    path = f"{output_root}/dashboard"
    replace_partitions(extract, path, "period", empty_periods)
    return read_parquet_or_empty(spark, path, extract.schema)


def _with_first_category(df: DataFrame, lookup: Lookup) -> DataFrame:
    categories = first_per_key(
        lookup.shared, [lookup.name], [lookup.category], order="row_no"
    )
    return df.join(categories, lookup.name, "left")
