"""Near-duplicate document clustering using DartMinHash LSH with exact verification.

Each text is lowercased, split on whitespace and represented as a set of word shingles weighted by
frequency. Two texts are near duplicates if their weighted Jaccard similarity is at least the
threshold. Clusters are the connected components of the resulting similarity graph.

1. Exact duplicates are collapsed to one representative, regardless of the number of copies.
2. Representatives that share an LSH band and have sufficiently similar signatures are connected
   into candidate groups. No text is shuffled up to this point.
3. Only texts in a candidate group are reread and compared on their shingles.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    hash_combine,
    sum_per_list,
    sizes_to_offsets,
    concat_ranges,
    hash64,
    count_values_per_list,
    to_list_array,
)
from tillroll.llm.dart_minhash import compute_signatures
from tillroll.llm.set_links import SETS_PER_BLOCK, link_similar_sets
from tillroll.llm.texts import (
    decode_characters,
    is_visible,
    map_texts,
    sanitize_text,
    extract_words,
)
from tillroll.operators.components import connected_components
from tillroll.operators.joins import broadcast_if_small
from tillroll.storage import materialize


class SimilarityConfig(NamedTuple):
    """Similarity threshold, shingle size and LSH banding parameters.

    With the defaults, the false negative rate for pairs at the threshold is about 1 in 50,000.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5

    @property
    def signature_threshold(self) -> float:
        """Signature Jaccard similarity at a match rate 4.5 standard errors below ``threshold``."""
        variance = self.threshold * (1 - self.threshold) / (self.bands * self.band_size)
        min_match_rate = self.threshold - 4.5 * math.sqrt(variance)
        return min_match_rate / (2 - min_match_rate)


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return each integer ``doc_id`` with ``class_id`` (its cluster's minimum ID) and ``n_rows``.

    A text shorter than the shingle size is a single shingle. Texts with no words, including nulls,
    form one cluster. Rows with the same ID count as one document, which can match on any of its
    texts. Rows with a null ID are excluded.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), "text").filter(
        "id IS NOT NULL"
    )
    sketches = docs.select("id", _compute_sketch(config).alias("sketch"))
    sketches = materialize(sketches.select("id", "sketch.*"))
    representatives = materialize(
        sketches.groupBy("digest")
        .agg(F.min("id").alias("id"), F.first("signature").alias("elements"))
        .withColumn("size", F.size("elements"))
    )

    buckets = _find_candidate_buckets(representatives, config)
    candidate_edges = link_similar_sets(
        buckets, representatives, config.signature_threshold, block_sets
    )
    members = connected_components(candidate_edges).selectExpr(
        "root AS group", "explode(array(node, root)) AS id"
    )
    members = materialize(members.distinct())

    texts = docs.join(broadcast_if_small(members.select("id")), "id", "semi").distinct()
    shingle_sets = materialize(
        texts.select("id", _build_shingle_set(config).alias("elements")).withColumn(
            "size", F.size("elements")
        )
    )
    verified_edges = link_similar_sets(
        members, shingle_sets.filter("size > 0"), config.threshold, block_sets
    )

    exact_duplicates = sketches.selectExpr("digest", "id AS a").join(
        representatives.selectExpr("digest", "id AS b"), "digest"
    )
    roots = connected_components(
        verified_edges.union(exact_duplicates.select("a", "b"))
    )
    row_counts = sketches.groupBy(F.col("id").alias("node")).agg(
        F.count("*").alias("n_rows")
    )
    return row_counts.join(roots, "node", "left").selectExpr(
        "node AS doc_id", "coalesce(root, node) AS class_id", "n_rows"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first row of each cluster, ordered by ID and then text, preserving all columns.

    Rows with a null ID are always kept.
    """
    clusters = cluster_near_duplicates(docs, config)
    duplicates = materialize(clusters.filter("doc_id <> class_id OR n_rows > 1"))

    def filter_docs_by_id(lookup: DataFrame, how: str) -> DataFrame:
        ids = lookup.select(F.col("doc_id").alias("listed_id"))
        return docs.join(
            broadcast_if_small(ids), docs["doc_id"] == ids["listed_id"], how
        )

    unique_docs = filter_docs_by_id(duplicates, "anti")
    multi_row_roots = duplicates.filter("doc_id = class_id")
    if multi_row_roots.isEmpty():
        return unique_docs
    first_row = F.min_by(F.struct("*"), sanitize_text("text")).alias("row")
    return unique_docs.union(
        filter_docs_by_id(multi_row_roots, "semi")
        .groupBy("doc_id")
        .agg(first_row)
        .select("row.*")
    )


def _compute_weighted_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return count_values_per_list(
        *extract_words(decode_characters(texts), is_visible).shingles(shingle_size)
    )


def _compute_sketch(config: SimilarityConfig) -> Column:
    """Compute each text's ``signature`` and a 128-bit ``digest`` of its weighted shingle set."""
    shingle_size = config.shingle_words
    signature_size = config.bands * config.band_size

    def sketch_texts(texts: pa.Array) -> pa.Array:
        shingles, counts, offsets = _compute_weighted_shingles(texts, shingle_size)
        weighted_hashes = hash_combine(shingles, counts)
        digest_halves = np.column_stack(
            [
                sum_per_list(hashes, offsets)
                for hashes in (weighted_hashes, hash64(weighted_hashes))
            ]
        )
        signatures = compute_signatures(
            shingles, counts, offsets, signature_size
        ).ravel()
        fields = {
            "digest": pa.array([pair.tobytes() for pair in digest_halves], pa.binary()),
            "signature": to_list_array(
                signatures, np.arange(len(texts) + 1) * signature_size
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    return map_texts(
        sketch_texts, "text", "struct<digest: binary, signature: array<int>>"
    )


def _build_shingle_set(config: SimilarityConfig) -> Column:
    """Hash each shingle with its occurrence index, so that set Jaccard equals weighted Jaccard."""
    shingle_size = config.shingle_words

    def hash_occurrences(texts: pa.Array) -> pa.Array:
        shingles, counts, offsets = _compute_weighted_shingles(texts, shingle_size)
        hashes = hash_combine(np.repeat(shingles, counts), concat_ranges(0, counts))
        return to_list_array(hashes.view(np.int64), sizes_to_offsets(counts)[offsets])

    return map_texts(hash_occurrences, "text", "array<long>")


def _find_candidate_buckets(
    representatives: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``group`` and ``id`` for documents sharing an LSH band, merging identical buckets."""
    band_size = config.band_size
    band_hashes = (
        F.xxhash64(F.lit(band), F.slice("elements", band * band_size + 1, band_size))
        for band in range(config.bands)
    )
    bands = representatives.select("id", F.explode(F.array(*band_hashes)).alias("band"))
    shared_buckets = materialize(
        bands.groupBy("band")
        .agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("id")).alias("group"))
        .filter("members > 1")
        .drop("members")
    )
    members = bands.join(broadcast_if_small(shared_buckets), "band").select(
        "group", "id"
    )
    return materialize(members.distinct())
