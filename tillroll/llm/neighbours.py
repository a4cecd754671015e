"""Approximate nearest neighbour search by inner product, using multi-index hashing.

Vectors are rotated as in iterative quantization (ITQ; Gong and Lazebnik, 2011) and binarized by
sign. Each binary code is split into substrings that are indexed separately (Norouzi, Punjani and
Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012). A code within a Hamming
radius must be close in at least one substring, so probing around the query's substrings retrieves
all such candidates, which are then scored exactly. The radius grows until a better match is
unlikely to lie outside it.

Vectors are hash-partitioned into shards and queries into blocks. Each task indexes one shard and
searches it for one block, and Spark merges the per-shard top k. Neither side is broadcast or
collected.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import from_list_array, sizes_to_offsets, concat_ranges
from tillroll.operators.ordering import top_per_key

# Codes are 144 bits long. Four substrings pack into one 64-bit word.
SUBSTRINGS, SUBSTRING_BITS = 12, 12
CODE_BITS = SUBSTRINGS * SUBSTRING_BITS

_SUBSTRING_VALUES = np.arange(1 << SUBSTRING_BITS)
_FLIP_MASKS = [
    _SUBSTRING_VALUES[np.bitwise_count(_SUBSTRING_VALUES) == n]
    for n in range(SUBSTRING_BITS + 1)
]


class SearchConfig(NamedTuple):
    """Tuning parameters for nearest neighbour search.

    ``margin`` is the number of standard deviations by which the search radius exceeds the expected
    Hamming distance of a vector at the top-k cutoff; higher values improve recall. The rotation is
    fitted on ``sample_size`` vectors. Each task holds about ``shard_size`` vectors and
    ``block_size`` queries.
    """

    margin: float = 1.5
    sample_size: int = 4_096
    shard_size: int = 16_384
    block_size: int = 2_048


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product for each query.

    Both inputs have ``vec_id`` and ``embedding`` columns. The result has ``query_id``, a 1-based
    ``rank``, ``vec_id`` and a double-precision ``score``. Ties go to the smaller id. A query never
    matches its own id, and matches all other vectors if there are at most ``k``.

    Rows are dropped if the id is null, if the vector is null, zero or has a null or non-finite
    component, or if its dimension is not the most common one in ``vectors`` (the smallest, on a
    tie). Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    queries, vectors = _filter_valid_vectors(queries), _filter_valid_vectors(vectors)
    dim_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    dim, num_vectors = dim_counts.orderBy(F.desc("count"), "length").first() or (1, 0)
    queries, vectors = (df.filter(F.size("vector") == dim) for df in (queries, vectors))

    sample = (
        vectors.orderBy(F.xxhash64("id"), "id", "vector")
        .limit(config.sample_size)
        .toArrow()
    )
    rotation = learn_rotation(_to_matrix(sample, dim)[1])

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        index = MultiIndex(*_to_matrix(shard, dim), rotation)
        matches = [
            {"query_id": query_id, "vec_id": vec_id, "score": score}
            for query_id, query in zip(*_to_matrix(block, dim))
            for vec_id, score in index.best(query, k, config.margin, query_id)
        ]
        fields = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.Table.from_pylist(matches, pa.schema(fields))

    num_partitions = {
        "shard": max(1, math.ceil(num_vectors / config.shard_size)),
        "block": max(1, math.ceil(queries.count() / config.block_size)),
    }

    def group_by_tile(df: DataFrame, hash_col: str, replica_col: str):
        partitioned = df.withColumn(
            hash_col,
            F.pmod(F.xxhash64("id"), F.lit(num_partitions[hash_col])).cast("int"),
        )
        replicated = partitioned.withColumn(
            replica_col,
            F.explode(F.sequence(F.lit(0), F.lit(num_partitions[replica_col] - 1))),
        )
        return replicated.groupBy(*num_partitions)

    tiles = group_by_tile(queries, "block", "shard").cogroup(
        group_by_tile(vectors, "shard", "block")
    )
    candidates = tiles.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    top_k = top_per_key(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def learn_rotation(sample: np.ndarray, iterations: int = 20) -> np.ndarray:
    """Fit an ITQ rotation matrix, one column per bit, that minimizes quantization error.

    If the vectors have fewer dimensions than the code has bits, several independently initialized
    rotations are concatenated. The sample is not centred, because inner products depend on the
    origin.
    """
    unit_vectors = _normalize_vectors(sample)
    dim = sample.shape[1]
    rng = np.random.default_rng(0)
    rotations = []
    for start_bit in range(0, CODE_BITS, dim):
        rotation, _ = np.linalg.qr(
            rng.normal(size=(dim, min(dim, CODE_BITS - start_bit)))
        )
        for _ in range(iterations):
            # Adding the current rotation keeps it fixed in directions the sample doesn't span.
            cross_correlation = (
                unit_vectors.T @ np.sign(unit_vectors @ rotation) + rotation
            )
            u, _, vt = np.linalg.svd(cross_correlation, full_matrices=False)
            rotation = u @ vt
        rotations.append(rotation)
    return np.hstack(rotations)


def compute_binary_codes(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Return each vector's binary code, packed into a row of ``SUBSTRINGS`` integers."""
    bits = (vectors @ rotation > 0).reshape(-1, SUBSTRINGS, SUBSTRING_BITS)
    return bits @ (1 << np.arange(SUBSTRING_BITS, dtype=np.uint16))


class MultiIndex:
    """An in-memory vector index with one hash table per binary code substring."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray):
        self._ids = ids
        self._vectors = vectors
        self._rotation = rotation
        self._longest = np.linalg.norm(vectors, axis=1).max(initial=0)
        codes = compute_binary_codes(vectors, rotation)
        self._code_words = codes.view(np.uint64).T.copy()
        buckets = _get_bucket_indices(codes).ravel()
        self._sizes = np.bincount(buckets, minlength=SUBSTRINGS << SUBSTRING_BITS)
        self._starts = sizes_to_offsets(self._sizes)
        self._rows = np.argsort(buckets) // SUBSTRINGS

    def rings(self, code: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield increasing Hamming radii, each with the indices of the rows newly within range.

        No row is missed: a code that differs by more than n bits in the tables probed with n bit
        flips, and by at least n in the others, lies outside the current radius.
        """
        unseen = CODE_BITS + 1
        distances = np.full(len(self._ids), unseen, np.uint8)
        prev_radius = -1
        for num_flips, masks in enumerate(_FLIP_MASKS):
            for start in range(0, SUBSTRINGS, 4):
                probes = (
                    _get_bucket_indices(code)[start : start + 4, None] ^ masks
                ).ravel()
                is_hit = np.zeros(len(self._ids), bool)
                is_hit[
                    self._rows[concat_ranges(self._starts[probes], self._sizes[probes])]
                ] = True
                new_rows = np.flatnonzero(is_hit & (distances == unseen))
                distances[new_rows] = sum(
                    np.bitwise_count(words[new_rows] ^ query_word)
                    for words, query_word in zip(self._code_words, code.view(np.uint64))
                )
                radius = min(SUBSTRINGS * num_flips + start + 3, CODE_BITS)
                yield radius, np.flatnonzero(
                    (distances > prev_radius) & (distances <= radius)
                )
                prev_radius = radius

    def best(
        self, query: np.ndarray, k: int, margin: float, exclude_id: int
    ) -> Iterator[tuple[int, float]]:
        """Return the approximate top ``k`` as (id, score) pairs, skipping ``exclude_id``."""
        ids, scores = self._ids[:0], np.zeros(0)
        score_upper_bound = self._longest * np.linalg.norm(query)
        for radius, rows in self.rings(compute_binary_codes(query, self._rotation)[0]):
            if len(rows := rows[self._ids[rows] != exclude_id]):
                ids = np.append(ids, self._ids[rows])
                scores = np.append(
                    scores, np.einsum("ij,j->i", self._vectors[rows], query)
                )
                order = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[order], scores[order]
            if len(ids) == k and scores[-1] > 0:
                if radius >= _estimate_hamming_radius(
                    scores[-1] / score_upper_bound, margin
                ):
                    break
        return zip(ids.tolist(), scores.tolist())


def _estimate_hamming_radius(cosine: float, margin: float) -> float:
    """Estimate the radius covering most codes at this angle, given P(bit differs) = angle / pi."""
    flip_prob = math.acos(min(cosine, 1)) / math.pi
    return CODE_BITS * flip_prob + margin * math.sqrt(
        CODE_BITS * flip_prob * (1 - flip_prob)
    )


def _get_bucket_indices(codes: np.ndarray) -> np.ndarray:
    """Return each substring's bucket index in the concatenated hash tables."""
    return codes + (np.arange(SUBSTRINGS) << SUBSTRING_BITS)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    return (
        df.select(
            F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
        )
        .filter("id IS NOT NULL")
        .filter(is_finite & F.exists("vector", lambda x: x != 0))
    )


def _to_matrix(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated ids and their vectors as a float64 matrix."""
    ids = table["id"].to_numpy()
    vectors = from_list_array(table["vector"])[0].reshape(-1, dim).astype(np.float64)
    order = np.lexsort((*vectors.T[::-1], ids))
    unique_ids, first_indices = np.unique(ids[order], return_index=True)
    return unique_ids, vectors[order[first_indices]]
