"""Exact frequent itemset counts, up to a given itemset size.

Enumerating every subset of every basket would let one long basket dominate the job. Instead:

* Identical baskets collapse into one weighted row, and long baskets are pruned of infrequent items.
* The longest baskets are never expanded. There are too few of them to reach minimum support alone,
  so the other baskets generate every candidate, and a bitmask per item adds the remaining support.
* Only frequent itemsets are extended, and only by items that were frequent with the same prefix.

A *prefix* row holds an itemset in ``items`` and its possible extensions in ``rest``: the basket's
items that sort after it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import match
from tillroll.operators.ordering import top_per_key
from tillroll.session import task_count
from tillroll.storage import checkpoint, materialize

# Up to this many items, a basket is cheaper to expand than to prune.
MAX_SHORT_BASKET_SIZE = 8

_MASK_BITS = 64


def weighted_baskets(
    df: DataFrame, scope: Sequence[str], basket_keys: Sequence[str], item_col: str
) -> DataFrame:
    """Build baskets of sorted, distinct ``items`` per scope, counting duplicates in ``weight``.

    Long baskets are not deduplicated and are identified by ``long_basket``. Items are unique within
    a basket, so its size is bounded by item cardinality regardless of the input row count.
    """
    baskets = df.groupBy(*dict.fromkeys([*scope, *basket_keys])).agg(
        F.sort_array(F.collect_set(item_col)).alias("items")
    )
    long_basket = F.when(
        F.size("items") > MAX_SHORT_BASKET_SIZE, F.struct(*basket_keys)
    ).alias("long_basket")
    weighted = baskets.groupBy(*scope, "items", long_basket).agg(
        F.count("*").alias("weight")
    )
    return checkpoint(weighted)


def frequent_itemsets(
    baskets: DataFrame, scope: Sequence[str], min_baskets: int, max_size: int
) -> list[DataFrame]:
    """Find the itemsets that occur in at least ``min_baskets`` of a scope's ``weighted_baskets``.

    Returns one DataFrame per itemset size, starting at 1. Each has the ``scope`` columns, the
    sorted ``items`` and their support count in ``baskets``.
    """
    is_frequent = F.col("baskets") >= min_baskets
    basket_items = baskets.select(
        *scope, "long_basket", "weight", F.explode("items").alias("item")
    )
    item_counts = basket_items.groupBy(*scope, "item").agg(
        F.sum("weight").alias("baskets")
    )
    item_counts = materialize(item_counts.filter(is_frequent))

    masks, long_baskets = _bitmask_longest_baskets(
        basket_items, item_counts, scope, min(min_baskets - 1, _MASK_BITS)
    )
    # Repartition long baskets before exploding them into prefixes, which multiplies their size.
    long_baskets = long_baskets.repartition(task_count(baskets), "long_basket")
    prefixes = _initial_prefixes(
        baskets.filter("long_basket IS NULL").unionByName(long_baskets), scope
    )
    level = item_counts.join(masks, [*scope, "item"], "left").selectExpr(
        *scope, "array(item) AS items", "baskets", "item_mask AS mask"
    )
    levels = [level]
    for _ in range(2, max_size):
        prefixes = checkpoint(prefixes)
        level = materialize(
            _count_candidates(prefixes, level, masks, scope).filter(is_frequent)
        )
        levels.append(level)
        prefixes = _extend_prefixes(_prune_infrequent(prefixes, level, scope), scope)
    levels.append(_count_candidates(prefixes, level, masks, scope).filter(is_frequent))
    return [level.select(*scope, "items", "baskets") for level in levels[:max_size]]


def _bitmask_longest_baskets(
    basket_items: DataFrame, frequent_items: DataFrame, scope: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame]:
    """Return item bitmasks for each scope's ``limit`` longest baskets, and the other long ones."""
    pruned = (
        basket_items.filter("long_basket IS NOT NULL")
        .join(frequent_items, [*scope, "item"], "semi")
        .groupBy(*scope, "long_basket", "weight")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    longest_first = [F.size("items").desc(), "long_basket"]
    longest = materialize(top_per_key(pruned, scope, longest_first, limit))
    masks = (
        longest.select(*scope, "place", F.explode("items").alias("item"))
        .groupBy(*scope, "item")
        .agg(F.expr("bit_or(shiftleft(1L, place - 1)) AS item_mask"))
    )
    return masks, pruned.join(longest, [*scope, "long_basket"], "anti")


def _initial_prefixes(baskets: DataFrame, scope: Sequence[str]) -> DataFrame:
    empty_prefixes = baskets.selectExpr(
        *scope, "weight", "items AS rest", "slice(items, 1, 0) AS items"
    )
    return _extend_prefixes(empty_prefixes, scope)


def _extend_prefixes(prefixes: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Extend each prefix by every item in ``rest`` except the last, which has no extensions."""
    exploded = prefixes.selectExpr(
        "*", "posexplode(slice(rest, 1, size(rest) - 1)) AS (place, item)"
    )
    return exploded.selectExpr(
        *scope,
        "array_append(items, item) AS items",
        "slice(rest, place + 2, size(rest)) AS rest",
        "weight",
    )


def _count_candidates(
    prefixes: DataFrame, prev_level: DataFrame, masks: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Count support for one-item extensions of ``prev_level``, across prefixes and bitmasks."""
    return (
        prefixes.select(*scope, "items", "weight", F.explode("rest").alias("item"))
        .groupBy(*scope, "items", "item")
        .agg(F.sum("weight").alias("weight"))
        .join(prev_level.select(*scope, "items", "mask"), [*scope, "items"])
        .join(masks, [*scope, "item"], "left")
        .selectExpr(
            *scope,
            "items AS stem",
            "item",
            "array_append(items, item) AS items",
            "weight + coalesce(bit_count(mask & item_mask), 0) AS baskets",
            "mask & item_mask AS mask",
        )
    )


def _prune_infrequent(
    prefixes: DataFrame, level: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Restrict each prefix's ``rest`` to the items that form a frequent itemset with it."""
    extensions = level.groupBy(*scope, F.col("stem").alias("items")).agg(
        F.collect_list("item").alias("partners")
    )
    return (
        match(
            prefixes.filter("size(rest) > 1"), extensions, "items", "inner", scope=scope
        )
        .selectExpr(
            *scope, "items", "array_intersect(rest, partners) AS rest", "weight"
        )
        .filter("size(rest) > 1")
        .groupBy(*scope, "items", "rest")
        .agg(F.sum("weight").alias("weight"))
    )
