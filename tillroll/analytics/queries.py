"""Dashboard queries over the loaded tables under an input root."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import (
    baskets,
    bridge,
    channels,
    estimates,
    groups,
    items,
    trends,
)
from tillroll.sources.inputs import (
    read_for_sorting,
    read_for_aggregation,
    read_table,
    read_tables,
)


def daily_sales_trend(spark: SparkSession, root: str) -> DataFrame:
    """Return daily sales per branch with month-to-date, rolling 7-day and 7-day lag values."""
    return trends.compute_daily_trend(read_table(spark, root, "sls"))


def branch_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Rank branches by monthly sales, with their share of chain sales and rank change."""
    return trends.rank_branches(read_table(spark, root, "sls"))


def like_for_like_sales(spark: SparkSession, root: str) -> DataFrame:
    """Return chain-wide monthly growth, excluding the effect of openings and missing uploads."""
    return trends.compute_like_for_like_growth(read_table(spark, root, "sls"))


def channel_mix(spark: SparkSession, root: str) -> DataFrame:
    """Return each branch's weekly sales mix by simplified revenue center."""
    return channels.compute_weekly_mix(
        *read_tables(spark, root, "sls", "revcent", "rc_lookup")
    )


def channel_payment_cube(spark: SparkSession, root: str) -> DataFrame:
    """Return chain-wide monthly sales by revenue center and payment method, with subtotals."""
    return channels.build_payment_cube(
        *read_tables(spark, root, "sls", "revcent", "tipopag")
    )


def weekday_sales(spark: SparkSession, root: str) -> DataFrame:
    """Return each revenue center's monthly sales, pivoted by day of the week."""
    return channels.pivot_sales_by_weekday(*read_tables(spark, root, "sls", "revcent"))


def category_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Return monthly sales per simplified menu group and simplified revenue center."""
    table_names = (
        "sdet",
        "sls",
        "menu",
        "pos_pages",
        "revcent",
        "group_lookup",
        "rc_lookup",
    )
    return channels.aggregate_sales_by_category(*read_tables(spark, root, *table_names))


def sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Return sales by menu group with subtotals per branch, per month and for the whole chain."""
    return groups.build_sales_rollup(
        *read_for_aggregation(spark, root, "sdet", "menu", "pos_pages")
    )


def group_growth(spark: SparkSession, root: str) -> DataFrame:
    """Return monthly growth per branch and menu group, including new and discontinued groups."""
    return groups.growth(
        *read_for_aggregation(spark, root, "sdet", "menu", "pos_pages")
    )


def top_items(spark: SparkSession, root: str) -> DataFrame:
    """Return the ten best-selling items per branch and month."""
    return items.get_best_sellers(*read_for_aggregation(spark, root, "sdet", "menu"))


def item_abc_classes(spark: SparkSession, root: str) -> DataFrame:
    """Rank dishes by sales and assign each to class A, B or C."""
    return items.assign_abc_classes(*read_for_aggregation(spark, root, "sdet", "menu"))


def unsold_items(spark: SparkSession, root: str) -> DataFrame:
    """Return menu items with no sales in a month, with the month in which they last sold."""
    return items.find_unsold_items(*read_for_aggregation(spark, root, "sdet", "menu"))


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Return item price changes per branch, inferred from the sold lines."""
    return items.price_changes(*read_for_aggregation(spark, root, "sdet"))


def sales_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Split each branch's monthly sales change into price, volume, new- and lost-item effects."""
    return bridge.sales_bridge(*read_for_aggregation(spark, root, "sdet"))


def item_identity(spark: SparkSession, root: str) -> DataFrame:
    """Map branch-specific item numbers to canonical chain-wide dish names."""
    return items.resolve_item_identities(read_table(spark, root, "menu"))


def item_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Return item pairs frequently ordered together at each branch, with confidence and lift."""
    return baskets.find_item_pairs(read_table(spark, root, "sdet"))


def frequent_item_sets(spark: SparkSession, root: str) -> DataFrame:
    """Return frequent itemsets of two to four dishes, as candidates for set menus."""
    return baskets.find_frequent_dish_sets(*read_tables(spark, root, "sdet", "menu"))


def approx_bills_per_group(spark: SparkSession, root: str) -> DataFrame:
    """Estimate the chain-wide distinct bill count per month and menu group."""
    dimensions = read_tables(spark, root, "menu", "pos_pages")
    return estimates.estimate_bills_per_group(
        read_for_sorting(spark, root, "sdet"), *dimensions
    )


def approx_bill_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile bill amounts per sales channel and month."""
    return estimates.estimate_bill_quantiles(
        *read_tables(spark, root, "sls", "revcent")
    )


def approx_best_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Return dishes that account for at least 0.5% of the chain's sold lines in a month."""
    return estimates.find_frequent_dishes(
        *read_for_aggregation(spark, root, "sdet", "menu")
    )
