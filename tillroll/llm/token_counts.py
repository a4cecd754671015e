"""Compute exact byte-level BPE token counts without materializing the tokens.

The tokenizer is compiled into two deterministic transducers. The one in ``pretokenizer`` splits a
text into words with a prefix scan of state maps. The one here reads a word's bytes, and each
transition emits the number of newly finalized tokens. It resets to its initial state after every
word, so a word's state map reduces to a count, and a text's count is the sum over its words.

Null and empty texts have zero tokens. Each row is counted independently and in full, with no
shuffle.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tillroll.llm.arrays import sum_per_list, sizes_to_offsets
from tillroll.llm.pretokenizer import dictionary_encode_words
from tillroll.llm.texts import map_texts
from tillroll.llm.vocabularies import MergeList, token_bounds

# Words are deduplicated per block of text. Larger blocks find more duplicates but use more memory.
BLOCK_BYTES = 16 << 20


class CountingTransducer:
    """Counts the tokens in a word with one table lookup per byte.

    A state holds the pending bytes whose tokenization can still change with later input. The full
    transition table would be too large, so transitions are compiled lazily and cached. The cache is
    cleared once it reaches ``capacity`` entries (about 400 bytes each).
    """

    def __init__(self, merges: MergeList, capacity: int = 300_000):
        self._ranks = merges.ranks
        self._capacity = capacity
        tokens = (left + right for left, right in merges.ranks)
        self._beginnings = {
            token[:end] for token in tokens for end in range(1, len(token))
        }
        self._transitions: dict[tuple[bytes, int], tuple[bytes, int]] = {}
        self._bounds: dict[bytes, int] = {}

    def count(self, word: bytes) -> int:
        """Return the number of tokens in ``word``."""
        state = b""
        total = 0
        get_transition = self._transitions.get
        for byte in word:
            state, emitted = get_transition((state, byte)) or self._compile(state, byte)
            total += emitted
        return total + self._bounds_of(state).bit_count() - 1

    def _compile(self, state: bytes, byte: int) -> tuple[bytes, int]:
        """Compute and cache a transition, returning the next state and the emitted token count.

        For any continuation, the token covering the end of the pending bytes starts at a position
        where the remaining bytes are a prefix of some token, and the bytes before that position
        are encoded independently. A boundary shared by all of those encodings is final.
        """
        if len(self._transitions) >= self._capacity:
            self._transitions.clear()
            self._bounds.clear()
        pending = state + bytes([byte])
        shared_boundaries = self._bounds_of(pending)
        for pos in range(len(pending)):
            if pending[pos:] in self._beginnings:
                shared_boundaries &= self._bounds_of(pending[:pos])
        transition = (
            pending[shared_boundaries.bit_length() - 1 :],
            shared_boundaries.bit_count() - 1,
        )
        self._transitions[state, byte] = transition
        return transition

    def _bounds_of(self, word: bytes) -> int:
        """Return the token boundaries of ``word`` as a bitmask, including both ends."""
        if word not in self._bounds:
            self._bounds[word] = sum(
                1 << boundary for boundary in token_bounds(word, self._ranks.get)
            )
        return self._bounds[word]


def token_count(merges: MergeList, text: str | Column = "text") -> Column:
    """Count the tokens in the full ``text``. Each occurrence of an added token counts as 1."""
    transducer = CountingTransducer(merges)
    longest_first = sorted(merges.added_tokens, key=len, reverse=True)
    added_token_re = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def count_tokens(texts: pa.Array) -> pa.Array:
        segments = pa.array(
            [added_token_re.split(text.as_py()) for text in texts],
            pa.list_(pa.string()),
        )
        words, word_indices, offsets = dictionary_encode_words(segments.flatten())
        tokens_per_word = np.array(
            [transducer.count(word) for word in words.to_pylist()], np.int64
        )
        segment_counts = segments.value_lengths().to_numpy()
        return pa.array(
            sum_per_list(
                tokens_per_word[word_indices], offsets[sizes_to_offsets(segment_counts)]
            )
            + segment_counts
            - 1
        )

    return map_texts(count_tokens, text, "long", BLOCK_BYTES)
