"""Signatures of weighted sets (Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020).

Each element defines a unit-rate Poisson process over the (weight, rank) plane, whose points the
paper calls darts. Darts are seeded by the element's hash, so they are identical across sets. A dart
hits a set if it lies below the set's weight for that element. Each dart is hashed to one signature
coordinate, which keeps its lowest-ranked hit. Two sets then match in a coordinate with probability
equal to their weighted Jaccard similarity, independently of the other coordinates.

Only the lowest-ranked darts are generated: about k log k for k coordinates, regardless of set size.
The plane is divided into unit-area cells, which works well when the weights are counts.
"""

import math

import numpy as np

from tillroll.llm.arrays import (
    hash_combine,
    sum_per_list,
    sizes_to_parent_indices,
    concat_ranges,
    hash64,
    uniform,
)

# The CDF of the number of darts per cell, Poisson(1), and an inverse-CDF lookup table that maps
# 16 random bits to a dart count.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])
_DARTS_IN_CELL = np.searchsorted(_POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16))


def compute_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute a signature of ``size`` 32-bit values for each weighted set of hashed elements.

    Weights must be positive. An empty set gets an all-zero signature.
    """
    total_weights = sum_per_list(weights.astype(np.float64), offsets)
    # Each element covers one strip of cells per unit of weight; the last strip may be partial.
    strip_counts = np.ceil(weights).astype(np.intp)
    element_idx = sizes_to_parent_indices(strip_counts)
    levels = concat_ranges(0, strip_counts)
    strip_hashes = hash_combine(elements[element_idx], levels)
    residual_weights = weights[element_idx] - levels
    set_idx = sizes_to_parent_indices(np.diff(offsets))[element_idx]

    min_ranks = np.full(len(total_weights) * size, np.inf)
    signatures = np.zeros(len(total_weights) * size, np.uint32)
    next_rank = np.zeros(len(total_weights), np.intp)
    is_active = total_weights > 0
    target_darts = size * math.log(size + 1)
    while is_active.any():
        steps = np.ceil(
            target_darts / np.where(is_active, total_weights, np.inf)
        ).astype(np.intp)
        strip_idx = sizes_to_parent_indices(steps[set_idx])
        base_ranks = concat_ranges(next_rank[set_idx], steps[set_idx])
        cell_hashes = hash_combine(strip_hashes[strip_idx], base_ranks)
        dart_counts = _DARTS_IN_CELL[(cell_hashes >> 48).view(np.int64)]
        cell_idx = sizes_to_parent_indices(dart_counts)
        darts = hash_combine(cell_hashes[cell_idx], concat_ranges(0, dart_counts))
        if residual_weights.min() < 1:
            is_hit = (
                uniform(hash_combine(darts, 1)) < residual_weights[strip_idx[cell_idx]]
            )
            darts, cell_idx = darts[is_hit], cell_idx[is_hit]

        ranks = base_ranks[cell_idx] + uniform(darts)
        fingerprints = hash64(darts)
        slots = set_idx[strip_idx[cell_idx]] * size + (
            (fingerprints >> 32) * size >> 32
        ).view(np.int64)
        np.minimum.at(min_ranks, slots, ranks)
        min_idx = np.flatnonzero(ranks == min_ranks[slots])
        signatures[slots[min_idx]] = fingerprints[min_idx]

        next_rank += steps
        is_active &= np.isinf(min_ranks).reshape(-1, size).any(axis=1)
        target_darts = 2 * size
    return signatures.view(np.int32).reshape(-1, size)
