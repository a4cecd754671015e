"""Queries that fit the models to the loaded tables under an input root."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import (
    categories,
    elasticity,
    expected_sales,
    forecast,
    segments,
    suggestions,
)
from tillroll.sources.inputs import read_for_aggregation, read_table, read_tables


def expected_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Compare daily sales with those expected from branch size and that day's chain-wide sales."""
    return expected_sales.expected_sales(read_table(spark, root, "sls"))


def forecast_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Return each branch's sales for the last two weeks, with forecasts made two weeks earlier."""
    return forecast.forecast_latest_days(read_table(spark, root, "sls"))


def sales_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Forecast each branch's sales for the next two weeks, for staffing and inventory planning."""
    return forecast.forecast_coming_days(read_table(spark, root, "sls"))


def suggest_item_category(spark: SparkSession, root: str) -> DataFrame:
    """Predict a reporting category for every item name, training on the labelled names."""
    tables = read_tables(spark, root, "menu", "pos_pages", "group_lookup")
    return categories.suggest_categories(categories.labelled_names(*tables))


def branch_segments(spark: SparkSession, root: str) -> DataFrame:
    """Cluster branches into five segments by the category mix of their orders."""
    tables = read_for_aggregation(
        spark, root, "sdet", "menu", "pos_pages", "group_lookup"
    )
    return segments.segment_branches(segments.category_profiles(*tables))


def price_elasticity(spark: SparkSession, root: str) -> DataFrame:
    """Estimate the price elasticity of demand for each dish."""
    return elasticity.price_elasticity(
        *read_for_aggregation(spark, root, "sdet", "menu")
    )


def menu_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Recommend five new dishes for each branch, based on sales at similar branches."""
    lines, menu = read_for_aggregation(spark, root, "sdet", "menu")
    return suggestions.suggest_dishes(suggestions.dish_shares(lines, menu), menu)
