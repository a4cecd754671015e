"""Quality filtering with boosted trees that separate prose from menus, noise and spam.

The features are text statistics that need no word lists, so they work for any space-delimited
language.

Null texts are treated as empty, and all statistics of an empty text are 0. A model trained without
labels scores everything 0.5. Duplicate rows are deduplicated for training but scored individually.
"""

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    from_list_array,
    sum_per_list,
    sizes_to_parent_indices,
    hash_spans,
    count_values_per_list,
    to_list_array,
)
from tillroll.llm.boosting import BoostingConfig, Forest, fit_forest
from tillroll.llm.tables import sample_labelled_docs
from tillroll.llm.texts import (
    Characters,
    Words,
    decode_characters,
    is_visible,
    map_texts,
    extract_words,
)

THRESHOLD = 0.3

_CHAR_CLASSES = (
    "capital",
    "letter",
    "digit",
    "space",
    "full_stop",
    "comma",
    "exclamation",
    "symbol",
)
_PUNCTUATION_CLASSES = {
    ".": "full_stop",
    ",": "comma",
    "!": "exclamation",
    "?": "exclamation",
}

STATISTICS = (
    "characters",
    *(f"{char_class}_share" for char_class in _CHAR_CLASSES),
    "words",
    "word_length",
    "short_word_share",
    "letterless_word_share",
    "doubled_word_share",
    "distinct_word_share",
    "word_concentration",
    "repeated_trigram_share",
    "words_per_line",
    "repeated_line_share",
)


def compute_document_statistics(text: str | Column = "text") -> Column:
    """Return an array column of statistics over the full ``text``, in ``STATISTICS`` order."""

    def compute_batch(texts: pa.Array) -> pa.Array:
        return to_list_array(
            _compute_statistics(texts).ravel(),
            np.arange(len(texts) + 1) * len(STATISTICS),
        )

    return map_texts(compute_batch, text, "array<double>")


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    sample_size: int = 50_000,
    settings: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Train a boosted tree model on at most ``sample_size`` labelled documents.

    Features are computed on the executors. Only they are collected, at under 200 bytes per document.
    """
    sample = (
        sample_labelled_docs(docs, labels, label_col, sample_size)
        .withColumn("statistics", compute_document_statistics())
        .groupBy("doc_id", "label")
        .agg(F.max("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    features, _ = from_list_array(sample["statistics"])
    return fit_forest(
        features.reshape(-1, len(STATISTICS)), sample["label"].to_numpy(), settings
    )


def quality_score(model: Forest, text: str | Column = "text") -> Column:
    """Return the predicted probability that the full ``text`` is of good quality."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_compute_statistics(texts)))

    return map_texts(score_batch, text, "double")


def drop_low_quality(
    docs: DataFrame, model: Forest, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows of ``docs`` that score at least ``threshold``, preserving all columns."""
    return docs.filter(quality_score(model) >= threshold)


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    characters = decode_characters(texts)
    class_ids = characters.translate(
        lambda chars: [_CHAR_CLASSES.index(_classify_character(c)) for c in chars],
        np.uint8,
    )
    words = extract_words(characters, is_visible)
    stats = {
        **_compute_character_statistics(characters, class_ids),
        **_compute_word_statistics(words, class_ids),
        **_compute_line_statistics(characters, words),
    }
    return np.column_stack([stats[name] for name in STATISTICS]).astype(np.float64)


def _classify_character(character: str) -> str:
    if unicodedata.category(character)[0] in "LM":
        return "capital" if character.isupper() else "letter"
    if character.isspace():
        return "space"
    return (
        "digit"
        if character.isnumeric()
        else _PUNCTUATION_CLASSES.get(character, "symbol")
    )


def _compute_character_statistics(
    characters: Characters, class_ids: np.ndarray
) -> dict[str, np.ndarray]:
    sizes = np.diff(characters.offsets)
    bins = sizes_to_parent_indices(sizes) * len(_CHAR_CLASSES) + class_ids
    counts = np.bincount(bins, minlength=len(sizes) * len(_CHAR_CLASSES)).reshape(
        -1, len(_CHAR_CLASSES)
    )
    # Exclude the newline terminator appended to each text.
    counts[:, _CHAR_CLASSES.index("space")] -= 1
    shares = {
        f"{char_class}_share": _ratio(count, sizes - 1)
        for char_class, count in zip(_CHAR_CLASSES, counts.T)
    }
    return {"characters": sizes - 1, **shares}


def _compute_word_statistics(
    words: Words, class_ids: np.ndarray
) -> dict[str, np.ndarray]:
    word_counts = np.diff(words.offsets)
    word_lengths = words.ends - words.starts
    text_indices = sizes_to_parent_indices(word_counts)
    has_letter = np.logical_or.reduceat(
        class_ids <= _CHAR_CLASSES.index("letter"), words.starts
    )
    repeats_previous = np.zeros(len(text_indices), bool)
    repeats_previous[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    _, frequencies, unique_offsets = count_values_per_list(words.hashes, words.offsets)
    equal_pairs = sum_per_list(frequencies * (frequencies - 1), unique_offsets)
    return {
        "words": word_counts,
        "word_length": _mean(word_lengths, words.offsets),
        "short_word_share": _mean(word_lengths <= 3, words.offsets),
        "letterless_word_share": _mean(~has_letter, words.offsets),
        "doubled_word_share": _mean(repeats_previous, words.offsets),
        "distinct_word_share": _ratio(np.diff(unique_offsets), word_counts),
        "word_concentration": _ratio(equal_pairs, word_counts * (word_counts - 1)),
        "repeated_trigram_share": _duplicate_ratio(*words.shingles(3)),
    }


def _compute_line_statistics(
    characters: Characters, words: Words
) -> dict[str, np.ndarray]:
    """Compute line statistics for each text, ignoring lines without words."""
    newline_positions = np.flatnonzero(characters.points == ord("\n"))
    line_boundaries = np.union1d([0], np.searchsorted(words.starts, newline_positions))
    offsets = np.searchsorted(line_boundaries, words.offsets)
    line_hashes = hash_spans(words.hashes, line_boundaries[:-1], line_boundaries[1:])
    return {
        "words_per_line": _mean(np.diff(line_boundaries), offsets),
        "repeated_line_share": _duplicate_ratio(line_hashes, offsets),
    }


def _duplicate_ratio(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    _, _, unique_offsets = count_values_per_list(hashes, offsets)
    return _ratio(np.diff(offsets) - np.diff(unique_offsets), np.diff(offsets))


def _mean(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return _ratio(sum_per_list(values, offsets), np.diff(offsets))


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
