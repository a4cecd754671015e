"""Estimate each dish's price elasticity of demand from variation across branches and months."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import QUANTITY, amount, ratio, unit_price
from tillroll.operators.aggregates import merge_partials
from tillroll.reports.naming import totals_by_dish
from tillroll.schemas import EXPORT


def price_elasticity(
    lines: DataFrame, menu: DataFrame, min_observations: int = 10, min_prices: int = 3
) -> DataFrame:
    """Regress log share on log price per dish, by least squares over the exports that sold it.

    Using the dish's share of an export's quantity controls for branch size.
    """
    measures = (QUANTITY, amount("sales", "raw_price"))
    item_totals = totals_by_dish(
        lines.filter("quanty > 0 AND raw_price > 0"), menu, measures
    )
    observations = (
        merge_partials(item_totals, [*EXPORT, "descript"], measures)
        .withColumn(
            "export_quantity", F.sum("quantity").over(Window.partitionBy(*EXPORT))
        )
        .withColumn("share", ratio("quantity", "export_quantity"))
        .withColumn("price", unit_price("sales", "quantity"))
        .filter("price > 0")
    )
    return (
        observations.groupBy("descript")
        .agg(
            F.count("*").alias("observations"),
            F.expr("regr_slope(ln(share), ln(price)) AS elasticity"),
            F.expr("regr_intercept(ln(share), ln(price)) AS intercept"),
            F.count_distinct("price").alias("prices"),
        )
        .filter(f"observations >= {min_observations} AND prices >= {min_prices}")
        .drop("prices")
    )
