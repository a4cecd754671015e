"""Item and dish metrics. An *item* is a branch-specific number; a *dish* is a chain-wide name."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import QUANTITY, SALES_VAT, amount, ratio, unit_price
from tillroll.functions.text import normalize_name
from tillroll.operators.aggregates import merge_partials, summarize
from tillroll.operators.components import connected_components
from tillroll.operators.joins import first_per_key, match
from tillroll.operators.ordering import running_totals, top_per_key
from tillroll.reports.naming import first_entries, totals_by_dish
from tillroll.schemas import EXPORT
from tillroll.storage import checkpoint, materialize

_ITEM_KEYS = ["branch", "ref_no"]


def get_best_sellers(lines: DataFrame, menu: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each export's ``top_n`` items by sales, breaking ties by lowest item number."""
    items = summarize(
        lines.filter("ref_no IS NOT NULL"), [*EXPORT, "ref_no"], [QUANTITY, SALES_VAT]
    )
    top_items = top_per_key(items, EXPORT, [F.desc("sales_vat"), "ref_no"], top_n)
    with_names = match(top_items, first_entries(menu, "ref_no", "descript"), "ref_no")
    return with_names.select(
        *EXPORT, "place", "ref_no", "descript", "quantity", "sales_vat"
    )


def assign_abc_classes(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Classify dishes by cumulative sales share: A is the top 80%, B the next 15%, C the rest."""
    sales = [amount("sales", "raw_price")]
    dishes = merge_partials(
        totals_by_dish(lines, menu, sales), ["descript"], sales
    ).filter("sales > 0")
    dishes = checkpoint(dishes)
    abc_class = """CASE WHEN sales_ahead * 100 < all_sales * 80 THEN 'A'
        WHEN sales_ahead * 100 < all_sales * 95 THEN 'B' ELSE 'C' END"""
    return (
        running_totals(
            dishes, [], [F.desc("sales"), "descript"], ahead="1", sales_ahead="sales"
        )
        .withColumn("all_sales", dishes.agg(F.sum("sales")).scalar())
        .select(
            "descript",
            "sales",
            F.expr("ahead + 1 AS place"),
            ratio("sales_ahead + sales", "all_sales").alias("cumulative_share"),
            F.expr(abc_class).alias("abc_class"),
        )
    )


def find_unsold_items(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Find menu items with no sales in a month, with the latest prior month in which they sold."""
    sales = lines.filter("quanty > 0").select(*_ITEM_KEYS, "period").distinct()
    sold_periods = sales.groupBy(*_ITEM_KEYS).agg(
        F.collect_list("period").alias("sold_in")
    )
    menu_items = first_entries(menu, "ref_no", "descript", "page_num")
    last_sold = F.expr(
        "array_max(filter(sold_in, month -> month < period)) AS last_sold_period"
    )
    return (
        menu_items.join(sold_periods, _ITEM_KEYS, "left")
        .filter("sold_in IS NULL OR NOT array_contains(sold_in, period)")
        .select(*menu_items.columns, last_sold)
    )


def price_changes(lines: DataFrame) -> DataFrame:
    """Find months in which an item's modal unit price changed from its last month with sales."""
    sold_lines = lines.filter("ref_no IS NOT NULL AND quanty > 0 AND raw_price > 0")
    price_counts = (
        sold_lines.groupBy(*EXPORT, "ref_no", "raw_price", "quanty")
        .count()
        .groupBy(*EXPORT, "ref_no", unit_price("raw_price", "quanty").alias("price"))
        .agg(F.sum("count").alias("votes"))
    )
    item_window = Window.partitionBy(*_ITEM_KEYS).orderBy("period")
    return (
        first_per_key(
            price_counts, [*EXPORT, "ref_no"], ["price"], order="struct(-votes, price)"
        )
        .withColumn("previous_period", F.lag("period").over(item_window))
        .withColumn("previous_price", F.lag("price").over(item_window))
        .withColumn("change", F.expr("price - previous_price"))
        .filter("change <> 0")
    )


def resolve_item_identities(menu: DataFrame) -> DataFrame:
    """Map each item to a canonical ``dish``: the minimum name in its connected component.

    Items are linked by shared names and renames. Only renames connect different names, so the
    graph's nodes are names rather than items. A name on every branch's menu is a single node.
    """
    name = F.nullif(normalize_name("descript"), F.lit("")).alias("name")
    items = materialize(
        menu.filter("ref_no IS NOT NULL").select(*_ITEM_KEYS, name).distinct()
    )
    min_names = items.groupBy(*_ITEM_KEYS).agg(F.min("name").alias("node"))
    rename_edges = items.join(min_names, _ITEM_KEYS).selectExpr(
        "name AS a", "node AS b"
    )
    item_components = min_names.join(connected_components(rename_edges), "node", "left")
    dishes = item_components.selectExpr(*_ITEM_KEYS, "coalesce(root, node) AS dish")
    dish_counts = dishes.groupBy("dish").agg(
        F.count("*").alias("items"), F.count_distinct("branch").alias("branches")
    )
    with_counts = match(dishes, dish_counts, "dish", scope=(), nulls_match=False)
    return with_counts.fillna({"items": 1, "branches": 1})
