"""Link similar sets within each group without materializing all candidate pairs.

Each task compares the sets in one tile with a matrix product and returns only a spanning forest of
the matches, at most one edge per set. A group that fits in one block is a single tile. Larger
groups go through up to three steps, all of which preserve connectivity:

1. Compare every member with a pivot member and mark the matches as ``settled``. This resolves a
   large group of near duplicates in linear time.
2. If many members remain unmatched, use prefix filtering to remove those that only share
   boilerplate, also in linear time, and regroup them by their rare elements.
3. Hash-partition the rest into blocks. Each pair of blocks forms a tile unless both matched the
   pivot.

Any two similar sets in a group therefore end up connected, and no task holds more than two blocks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import from_list_array, sizes_to_parent_indices
from tillroll.operators.joins import broadcast_if_small, match
from tillroll.storage import materialize

# Block capacity, in sets. A set with more than _TYPICAL_SET_SIZE elements is weighted by its size,
# capped at half a block.
SETS_PER_BLOCK = 512
_TYPICAL_SET_SIZE = 2_000

# With up to this many unmatched blocks, tiling shuffles less data than prefix filtering would.
_SMALL_GROUP_MAX_BLOCKS = 16

# Maximum number of shared elements (matrix columns) per matrix product.
_COLUMNS = 4_096


def link_similar_sets(
    members: DataFrame,
    sets: DataFrame,
    threshold: float,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting group members with Jaccard similarity >= ``threshold``.

    ``members`` has ``group`` and ``id`` columns. ``sets`` has one row per ``id``, with its distinct
    integer ``elements`` and their count, ``size``. Both inputs should be materialized. An edge
    points to the smallest id in the set's connected component within the tile, so its endpoints
    are not necessarily similar to each other.
    """
    block_fraction = F.expr(
        f"least(0.5D, greatest(1, size / {_TYPICAL_SET_SIZE}) / {block_sets})"
    )
    large_groups = materialize(
        members.join(sets.select("id", "size"), "id")
        .groupBy("group")
        .agg(F.sum(block_fraction).alias("blocks"), F.min("id").alias("pivot"))
        .filter("blocks > 1")
        .drop("blocks")
    )
    large_groups = broadcast_if_small(large_groups)
    tiles = _assign_single_tile(members.join(large_groups, "group", "anti"))
    if large_groups.isEmpty():
        return _link_tiles(tiles, sets, threshold)

    large_group_members = materialize(members.join(large_groups, "group"))
    pivots = sets.selectExpr(
        "id AS pivot", "elements AS pivot_elements", "size AS pivot_size"
    )
    pivots = materialize(pivots.join(large_groups, "pivot", "semi"))
    overlap = F.size(F.array_intersect("elements", "pivot_elements"))
    matches_pivot = (
        overlap / (F.col("size") + F.col("pivot_size") - overlap) >= threshold
    )
    pivot_comparisons = materialize(
        sets.join(
            broadcast_if_small(large_group_members.select("id", "pivot").distinct()),
            "id",
        )
        .join(pivots, "pivot")
        .select(
            "id", "pivot", matches_pivot.alias("settled"), block_fraction.alias("room")
        )
    )
    large_group_members = large_group_members.join(pivot_comparisons, ["id", "pivot"])
    blocks = _count_blocks(large_group_members)
    skewed_groups = blocks.filter(F.col("open") > _SMALL_GROUP_MAX_BLOCKS).select(
        "group"
    )
    if not skewed_groups.isEmpty():
        remaining, regrouped = _apply_prefix_filter(
            large_group_members.join(skewed_groups, "group"), sets, threshold
        )
        large_group_members = large_group_members.join(
            skewed_groups, "group", "anti"
        ).unionByName(remaining)
        blocks = _count_blocks(large_group_members)
        tiles = tiles.unionByName(_assign_single_tile(regrouped))
    tiles = materialize(
        tiles.unionByName(_assign_large_group_tiles(large_group_members, blocks))
    )
    pivot_edges = pivot_comparisons.filter("settled").selectExpr(
        "id AS a", "pivot AS b"
    )
    return _link_tiles(tiles, sets, threshold).union(pivot_edges)


def _apply_prefix_filter(
    members: DataFrame, sets: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the members dominated by common elements, and small groups keyed by rare elements.

    With elements sorted by ascending frequency, two similar sets must share a prefix element
    (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007). If the sets containing
    that element fit in one block, they form a new group. Otherwise both stay in their original group.
    """
    set_elements = sets.join(
        broadcast_if_small(materialize(members.select("id", "room").distinct())), "id"
    )
    set_elements = set_elements.select(
        "id", "size", "room", F.explode("elements").alias("element")
    )
    element_stats = set_elements.groupBy("element").agg(
        F.expr("count(*) AS holders"),
        F.expr("sum(room) > 1 AS common"),
        F.expr("bit_xor(xxhash64(id)) AS group"),
    )
    prefix_expr = f"slice(ranked, 1, int(greatest(0, size(ranked) - floor({threshold} * size) + 1)))"
    prefixes = materialize(
        match(
            set_elements,
            element_stats.filter("holders > 1"),
            "element",
            "inner",
            scope=(),
        )
        .groupBy("id", "size")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(holders, element, common, group))) AS ranked"
            )
        )
        .selectExpr("id", f"inline({prefix_expr})")
        .selectExpr("id", "IF(common, NULL, group) AS group")
        .distinct()
    )
    return (
        members.join(prefixes.filter("group IS NULL"), "id", "semi"),
        prefixes.dropna(),
    )


def _count_blocks(members: DataFrame) -> DataFrame:
    """Count unmatched (``open``) and pivot-matched (``closed``) blocks per unresolved group."""
    blocks = members.groupBy("group").agg(
        F.expr("int(ceil(sum(IF(settled, 0, room)))) AS open"),
        F.expr("int(ceil(sum(IF(settled, room, 0)))) AS closed"),
    )
    return materialize(blocks.filter("open > 0"))


def _assign_single_tile(members: DataFrame) -> DataFrame:
    return members.selectExpr("group", "id", "0 AS low", "0 AS high")


def _assign_large_group_tiles(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assign members to tiles, numbering unmatched blocks 0, 1, ... and matched ones -1, -2, ..."""
    own_block_expr = "int(IF(settled, -1 - pmod(xxhash64(id), closed), pmod(xxhash64(id), open))) AS own"
    other_block_expr = "explode(sequence(IF(settled, 0, -closed), open - 1)) AS other"
    return (
        members.join(broadcast_if_small(blocks), "group")
        .selectExpr("*", own_block_expr, other_block_expr)
        # A tile compares all its sets, so only pair a block with itself if it is the only block.
        .filter("own <> other OR open + closed = 1")
        .selectExpr(
            "group", "id", "least(own, other) AS low", "greatest(own, other) AS high"
        )
    )


def _link_tiles(tiles: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    def link_tile(tile: pa.Table) -> pa.Table:
        ids = tile["id"].to_numpy()
        elements, offsets = from_list_array(tile["elements"])
        sizes = np.diff(offsets)
        overlaps = _intersection_sizes(elements, offsets)
        min_ids = _min_component_ids(
            overlaps / (sizes[:, None] + sizes - overlaps) >= threshold, ids
        )
        return pa.table({"a": ids[min_ids < ids], "b": min_ids[min_ids < ids]})

    tiled_sets = sets.select("id", "elements").join(broadcast_if_small(tiles), "id")
    return tiled_sets.groupBy("group", "low", "high").applyInArrow(
        link_tile, "a long, b long"
    )


def _intersection_sizes(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
    num_sets = len(offsets) - 1
    order = np.argsort(elements)
    adjacent_equal = np.diff(elements[order]) == 0
    equals_next = np.append(adjacent_equal, False)
    equals_prev = np.append(False, adjacent_equal)
    is_shared = equals_next | equals_prev
    rows = sizes_to_parent_indices(np.diff(offsets))[order[is_shared]]
    columns = np.cumsum(~equals_prev[is_shared]) - 1

    overlaps = np.zeros((num_sets, num_sets))
    for start in range(0, columns.max(initial=-1) + 1, _COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + _COLUMNS]))
        incidence = np.zeros((num_sets, columns[chunk][-1] + 1 - start), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps


def _min_component_ids(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the smallest id in each node's connected component, given an adjacency matrix."""
    min_ids = ids.copy()
    unvisited = adjacency.any(axis=1)
    for root in np.argsort(ids):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            min_ids[frontier], unvisited[frontier] = ids[root], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return min_ids
