"""Convert texts to NumPy arrays of code points and word hashes, in chunks of bounded size."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.llm.arrays import sizes_to_offsets, concat_ranges, hash64, hash_spans

# Intermediate arrays are about 50x the text size, and are fastest when they fit in the CPU cache.
CHUNK_BYTES = 1 << 18

# Per-row overhead added to the text size, so that chunks of empty texts are bounded too.
_ROW_BYTES = 256


def sanitize_text(text: str | Column) -> Column:
    """Normalize text for all operators: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices that each total under ``limit``, excluding the last row."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def text_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return row slices of about ``chunk_bytes`` each, without splitting any text."""
    return chunk_slices(pc.binary_length(texts).to_numpy() + _ROW_BYTES, chunk_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``chunk_bytes`` in its ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in text_chunk_slices(batch["text"], chunk_bytes)
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: str | Column,
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of whole, sanitized texts."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in text_chunk_slices(texts, chunk_bytes)]
        )

    return F.arrow_udf(apply_in_chunks, result_type)(sanitize_text(text))


class Characters(NamedTuple):
    """Code points for a batch of texts. Each text's offset range includes an appended newline."""

    points: np.ndarray
    offsets: np.ndarray

    def translate(
        self, func: Callable[[list[str]], list[int]], dtype: type
    ) -> np.ndarray:
        """Map every character to a number, calling ``func`` once on the distinct characters."""
        counts = np.bincount(self.points)
        unique_points = np.flatnonzero(counts)
        lookup = np.zeros(len(counts), dtype)
        lookup[unique_points] = func([chr(point) for point in unique_points.tolist()])
        return lookup[self.points]


def decode_characters(texts: pa.Array) -> Characters:
    """Decode ``texts`` into code points. The input must not contain nulls."""
    strings = texts.to_pylist()
    code_points = np.frombuffer(
        "\n".join([*strings, ""]).encode("utf-32-le"), np.uint32
    )
    return Characters(
        code_points.astype(np.intp),
        sizes_to_offsets([len(text) + 1 for text in strings]),
    )


class Words(NamedTuple):
    """Hashes of lowercased words, with their start and end positions in ``Characters``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles, and per-text offsets.

        A text with fewer words produces one shingle, and a text without words produces none.
        """
        word_counts = np.diff(self.offsets)
        shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        starts = concat_ranges(self.offsets[:-1], shingle_counts)
        ends = starts + np.repeat(np.minimum(word_counts, width), shingle_counts)
        return hash_spans(self.hashes, starts, ends), sizes_to_offsets(shingle_counts)


def is_alphanumeric(character: str) -> bool:
    """Return whether ``character`` is a Unicode letter, mark or number."""
    return unicodedata.category(character)[0] in "LMN"


def is_visible(character: str) -> bool:
    """Return whether ``character`` is not whitespace."""
    return not character.isspace()


def extract_words(characters: Characters, is_word_char: Callable[[str], bool]) -> Words:
    """Extract words as maximal runs of characters that satisfy ``is_word_char``."""

    def hash_chars(unique_chars: list[str]) -> np.ndarray:
        lowercase_points = np.array(
            [ord(character.lower()[0]) for character in unique_chars]
        )
        return hash64(lowercase_points) * np.array(
            [is_word_char(character) for character in unique_chars]
        )

    char_hashes = characters.translate(hash_chars, np.uint64)
    boundaries = np.flatnonzero(np.diff(char_hashes > 0, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    word_hashes = hash_spans(char_hashes, starts, ends)
    return Words(word_hashes, starts, ends, np.searchsorted(starts, characters.offsets))
