"""Market basket analysis. A *basket* is the set of items sold on one bill."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.itemsets import frequent_itemsets, weighted_baskets
from tillroll.operators.joins import union_by_name, join_within_exports
from tillroll.reports.naming import with_dish_names
from tillroll.schemas import EXPORT

MIN_BASKETS = 5


def find_item_pairs(lines: DataFrame, min_baskets: int = MIN_BASKETS) -> DataFrame:
    """Find item pairs in at least ``min_baskets`` baskets per branch, with confidence and lift."""
    baskets = _build_baskets(lines, ["branch"], "ref_no")
    singles, pairs = frequent_itemsets(baskets, ["branch"], min_baskets, max_size=2)
    pairs = pairs.selectExpr(
        "branch", "items[0] AS ref_a", "items[1] AS ref_b", "baskets"
    )
    for side in "ab":
        counts = singles.selectExpr(
            "branch", f"items[0] AS ref_{side}", f"baskets AS with_{side}"
        )
        pairs = pairs.join(counts, ["branch", f"ref_{side}"])
    totals = baskets.groupBy("branch").agg(F.sum("weight").alias("total"))
    return pairs.join(totals, "branch").selectExpr(
        "branch",
        "ref_a",
        "ref_b",
        "baskets",
        "baskets / with_a AS confidence_ab",
        "baskets / with_b AS confidence_ba",
        "(baskets / with_a) / (with_b / total) AS lift",
    )


def find_frequent_dish_sets(
    lines: DataFrame,
    menu: DataFrame,
    min_support: Fraction = Fraction(5, 10_000),
    min_baskets: int = MIN_BASKETS,
    max_size: int = 4,
) -> DataFrame:
    """Find itemsets of two or more dishes that meet both ``min_baskets`` and ``min_support``."""
    baskets = _build_baskets(
        join_within_exports(with_dish_names, lines, menu), [], "descript"
    )
    total = baskets.agg(F.sum("weight")).first()[0] or 0
    min_count = max(min_baskets, math.ceil(total * min_support))
    return union_by_name(
        frequent_itemsets(baskets, [], min_count, max_size)[1:]
    ).selectExpr(
        *(f"get(items, {index}) AS item_{index + 1}" for index in range(max_size)),
        "size(items) AS size",
        "baskets",
        f"baskets / {total} AS support",
    )


def _build_baskets(lines: DataFrame, scope: list[str], item_col: str) -> DataFrame:
    sold_lines = lines.filter(
        f"bill_no IS NOT NULL AND {item_col} IS NOT NULL AND quanty > 0"
    )
    return weighted_baskets(sold_lines, scope, [*EXPORT, "bill_no"], item_col)
