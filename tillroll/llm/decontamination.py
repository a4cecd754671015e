"""Detect benchmark passages in training documents, allowing for word substitutions.

A spaced seed hashes the words at a mask's ``#`` positions and ignores those at ``-`` positions.
Document seeds are joined to benchmark seeds, and the words around each hit are compared. The masks
are chosen so that at least one avoids the substitutions wherever they occur, so no overlap
is missed (Kucherov, Noé and Roytberg, "Multiseed Lossless Filtration", 2005). Uses only
built-in Spark functions.

Words are lowercased runs of letters, marks and digits, so punctuation and whitespace are ignored.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import sanitize_text
from tillroll.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small, match
from tillroll.storage import materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _get_mask_positions(mask: str) -> list[int]:
    return [position for position, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class SeedFamily:
    """Spaced-seed masks and the overlap criteria they must cover.

    An overlap is ``window`` consecutive words with at most ``substitutions`` mismatches. The
    default masks hash six words each, whereas a contiguous seed would be limited to four.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("######", "##--#-#--##")

    def __post_init__(self) -> None:
        if self.reach + self.window > 63:
            raise ValueError(
                "the window is too wide: the words around a hit must fit 63 bits"
            )
        placements = [
            {shift + position for position in _get_mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(f"the masks would miss substitutions at {mismatches}")

    @property
    def shortest(self) -> int:
        """The minimum number of words needed to produce a seed."""
        return min(map(len, self.masks))

    @property
    def reach(self) -> int:
        """The maximum offset, in words, from the start of a window to a seed hit."""
        return self.window - self.shortest


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    family: SeedFamily = SeedFamily(),
    broadcast_seeds: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return one row per overlapping alignment between a document and a ``benchmark`` item.

    Returns ``doc_id``, ``item_id``, the document's word range ``[start, end)``, ``item_start``, and
    the ``substitutions`` in the best-matching window. Word positions are zero-based.

    Items shorter than the window must match exactly and in full. Items shorter than every mask are
    too short to indicate contamination and never match, nor do null or empty texts. Duplicate rows
    count once, and rows with the same id (including null) are reported together.

    If the benchmark has at most ``broadcast_seeds`` distinct seeds, they are broadcast and only the
    hits are shuffled. Otherwise the document seeds go through a shuffle join, with the same result.
    """
    item_seeds = _extract_seeds(_words(benchmark, "item_id").distinct(), family)
    seed_index = materialize(_add_seed_context(item_seeds, family, "item"))
    benchmark_seeds = materialize(seed_index.select("seed").distinct())

    texts = _words(docs, "doc_id")
    if benchmark_seeds.count() <= broadcast_seeds:
        hits = _extract_seeds(texts, family).join(
            F.broadcast(benchmark_seeds), "seed", "semi"
        )
    else:
        hits = _shuffle_join_seeds(texts, benchmark_seeds, family)
    # Materialize the few hits so the generated per-word loop is small enough for the JVM to compile.
    candidates = materialize(_add_seed_context(hits, family, "doc")).join(
        seed_index, "seed"
    )
    return (
        _find_matching_windows(candidates, family)
        .groupBy("doc_id", "item_id", F.expr("doc_at - item_at AS diagonal"))
        .agg(
            F.expr("min(doc_at - shift) AS start"),
            F.expr("max(doc_at - shift + width) AS end"),
            F.expr("min(item_at - shift) AS item_start"),
            F.expr("min(substitutions) AS substitutions"),
        )
        .drop("diagonal")
    )


def build_contamination_report(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return a ``contaminated`` flag and the matching items and spans for each row of ``docs``."""
    span = F.struct("start", "end", "item_id", "substitutions")
    spans_by_doc = overlaps.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(span)).alias("spans")
    )
    return match(docs.select("doc_id"), spans_by_doc, "doc_id", scope=()).select(
        "doc_id",
        F.col("spans").isNotNull().alias("contaminated"),
        F.coalesce("spans", F.array()).alias("overlaps"),
    )


def drop_contaminated(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose id appears in ``overlaps``, preserving all columns."""
    contaminated_ids = materialize(
        overlaps.select(F.col("doc_id").alias("tainted_id")).distinct()
    )
    join_condition = docs["doc_id"].eqNullSafe(contaminated_ids["tainted_id"])
    return docs.join(broadcast_if_small(contaminated_ids), join_condition, "anti")


def _words(texts: DataFrame, key: str) -> DataFrame:
    words = F.regexp_extract_all(
        F.lower(sanitize_text("text")), F.lit(_WORD_PATTERN), 0
    )
    return texts.select(key, words.alias("words"))


def _extract_seeds(texts: DataFrame, family: SeedFamily) -> DataFrame:
    """Return one row with a ``seed`` hash for each position ``at`` and mask that fits there."""

    def hash_seed(mask_index: int, mask: str) -> Column:
        words = (
            F.get("words", F.col("at") + position)
            for position in _get_mask_positions(mask)
        )
        in_bounds = F.col("at") + len(mask) <= F.size("words")
        return F.when(in_bounds, F.xxhash64(F.lit(mask_index), *words))

    last_start = F.greatest(F.size("words") - family.shortest, F.lit(0))
    seeds = F.array(
        *(hash_seed(mask_index, mask) for mask_index, mask in enumerate(family.masks))
    )
    return (
        texts.withColumn("at", F.explode(F.sequence(F.lit(0), last_start)))
        .withColumn("seed", F.explode(seeds))
        .filter("seed IS NOT NULL")
    )


def _shuffle_join_seeds(
    texts: DataFrame, benchmark_seeds: DataFrame, family: SeedFamily
) -> DataFrame:
    """Shuffle-join the seeds without their word arrays, then join the hits back to the texts."""
    join_key = F.xxhash64("doc_id", "words").alias("text_key")
    texts = texts.select("*", join_key).dropDuplicates(["text_key"])
    hits_by_text = (
        _extract_seeds(texts, family)
        .select("text_key", "at", "seed")
        .join(benchmark_seeds, "seed", "semi")
        .groupBy("text_key")
        .agg(F.collect_list(F.struct("at", "seed")).alias("hits"))
    )
    return texts.join(hits_by_text, "text_key").select(
        "doc_id", "words", F.inline("hits")
    )


def _add_seed_context(seeds: DataFrame, family: SeedFamily, prefix: str) -> DataFrame:
    """Attach the words that any window around each seed could cover, null-padded past the text."""
    context = (
        F.get("words", F.col("at") + i) for i in range(-family.reach, family.window)
    )
    return seeds.select(
        "seed",
        f"{prefix}_id",
        F.col("at").alias(f"{prefix}_at"),
        F.size("words").alias(f"{prefix}_size"),
        F.array(*context).alias(f"{prefix}_words"),
    )


def _find_matching_windows(candidates: DataFrame, family: SeedFamily) -> DataFrame:
    """Find windows within the substitution limit, each starting ``shift`` words before a hit."""
    mismatch_bits = (
        F.when(F.col("doc_words")[i] == F.col("item_words")[i], 0)
        .otherwise(1 << i)
        .cast("long")
        for i in range(family.reach + family.window)
    )
    window_bits = (
        f"shiftright(differing, {family.reach} - shift) & (shiftleft(1L, width) - 1)"
    )
    return (
        candidates.withColumn("differing", sum(mismatch_bits))
        .withColumn("width", F.least("item_size", F.lit(family.window)))
        .withColumn("shift", F.explode(F.sequence(F.lit(0), F.lit(family.reach))))
        .filter("doc_at - shift BETWEEN 0 AND doc_size - width")
        .filter("item_at - shift BETWEEN 0 AND item_size - width")
        .withColumn("substitutions", F.bit_count(F.expr(window_bits)))
        .filter(
            f"substitutions <= IF(width = {family.window}, {family.substitutions}, 0)"
        )
    )
