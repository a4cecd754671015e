"""Pre-tokenization: split texts into the words that byte-level BPE encodes independently.

``PATTERN`` is compiled into a deterministic transducer over character classes, whose transitions
emit word boundaries. Each chunk of text defines a state-to-state map on that transducer. Map
composition is associative, so a parallel prefix scan computes the state at every character in a
number of array operations logarithmic in the text length.
"""

from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.arrays import sum_per_list, sizes_to_offsets
from tillroll.llm.texts import Characters, decode_characters, text_chunk_slices

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters used in contractions get their own classes. BLANK is any whitespace other than a space.
_Class = IntEnum(
    "_Class", "LETTER STMD RV E L NUMBER OTHER QUOTE SPACE BLANK END", start=0
)
_State = IntEnum(
    "_State", "FRESH LETTERS NUMBERS OTHERS QUOTE QUOTE_RV QUOTE_L SPACE BLANK", start=0
)

_LITERAL_CHAR_CLASSES = {
    **dict.fromkeys("stmd", _Class.STMD),
    **dict.fromkeys("rv", _Class.RV),
    **{"e": _Class.E, "l": _Class.L, "'": _Class.QUOTE, " ": _Class.SPACE},
    # Arrow treats these separators as whitespace, but Unicode does not.
    **dict.fromkeys("\x1c\x1d\x1e\x1f", _Class.OTHER),
}

# Bit flags emitted by a transition: a word starts at this character, the previous one, or both.
_CUT_HERE, _CUT_BEFORE = 1, 2


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words as bytes, each word's dictionary index, and per-text offsets."""
    chunks = [split_words(texts[rows]) for rows in text_chunk_slices(texts)]
    words, word_counts = zip(*chunks)
    encoded = pa.concat_arrays(words).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        sizes_to_offsets(np.concatenate(word_counts)),
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all matches of ``PATTERN`` as UTF-8 bytes, and the match count for each text."""
    characters = decode_characters(texts)
    classes = _classify(characters)
    next_states = _MAPS[_prefix_scan(classes), _State.FRESH]
    # Every text ends with END, which resets to FRESH, so the final state equals the initial state.
    flags = _EMITTED[classes, np.roll(next_states, 1)]
    is_word_start = (flags & _CUT_HERE | np.roll(flags, -1) & _CUT_BEFORE) > 0

    utf8 = b"".join(texts.cast(pa.binary()).to_pylist())
    char_starts = np.flatnonzero(np.frombuffer(utf8, np.uint8) & 0xC0 != 0x80)
    word_starts = char_starts[np.delete(is_word_start, characters.offsets[1:] - 1)]
    byte_offsets = np.append(word_starts, len(utf8)).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(utf8)]
    words = pa.Array.from_buffers(pa.binary(), len(word_starts), buffers)
    return words, sum_per_list(is_word_start, characters.offsets)


def _classify(characters: Characters) -> np.ndarray:
    """Classify characters with Arrow, whose Unicode tables are as recent as tokenizer libraries'."""

    def classify_chars(unique_chars: list[str]) -> list[int]:
        predicates = (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
        masks = [
            np.asarray(predicate(pa.array(unique_chars))) for predicate in predicates
        ]
        defaults = np.select(
            masks, [_Class.LETTER, _Class.NUMBER, _Class.BLANK], _Class.OTHER
        )
        return [
            _LITERAL_CHAR_CLASSES.get(char, default)
            for char, default in zip(unique_chars, defaults)
        ]

    classes = characters.translate(classify_chars, np.uint8)
    classes[characters.offsets[1:] - 1] = _Class.END
    return classes


def _prefix_scan(map_ids: np.ndarray) -> np.ndarray:
    """Compose every prefix of state maps: combine pairs, recurse, then fill in the even indices."""
    if len(map_ids) < 2:
        return map_ids
    scanned = map_ids.copy()
    scanned[1::2] = _prefix_scan(_THEN[map_ids[:-1:2], map_ids[1::2]])
    scanned[2::2] = _THEN[scanned[1:-1:2], map_ids[2::2]]
    return scanned


def _get_run_state(char_class: _Class) -> _State:
    """Return the state for a run of ``char_class`` characters."""
    return {
        _Class.NUMBER: _State.NUMBERS,
        _Class.OTHER: _State.OTHERS,
        _Class.QUOTE: _State.OTHERS,
        _Class.SPACE: _State.SPACE,
        _Class.BLANK: _State.BLANK,
    }.get(char_class, _State.LETTERS)


def _transition(state: _State, char_class: _Class) -> tuple[_State, int]:
    """Return the next state and the word boundary flags to emit."""
    contractions = {
        (_State.QUOTE, _Class.STMD): _State.FRESH,
        (_State.QUOTE, _Class.RV): _State.QUOTE_RV,
        (_State.QUOTE, _Class.L): _State.QUOTE_L,
        (_State.QUOTE_RV, _Class.E): _State.FRESH,
        (_State.QUOTE_L, _Class.L): _State.FRESH,
    }
    whitespace_states = (_State.SPACE, _State.BLANK)
    run_state = _get_run_state(char_class)
    word_start_state = _State.QUOTE if char_class == _Class.QUOTE else run_state
    if (state, char_class) in contractions:
        return contractions[state, char_class], 0
    if state in (_State.QUOTE_RV, _State.QUOTE_L):
        # The contraction failed to match, so the previous letter started a new word.
        next_state, flags = _transition(_State.LETTERS, char_class)
        return next_state, flags | _CUT_BEFORE
    if char_class == _Class.END:
        return _State.FRESH, 0
    if state in whitespace_states and run_state in whitespace_states:
        return run_state, 0
    # Split off the last whitespace character: a space joins the next word; others form their own.
    if state == _State.SPACE:
        return run_state, _CUT_BEFORE
    if state == _State.BLANK:
        return word_start_state, _CUT_BEFORE | _CUT_HERE
    if run_state == (_State.OTHERS if state == _State.QUOTE else state):
        return run_state, 0
    return word_start_state, _CUT_HERE


def _compile() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build all reachable state maps, their composition table, and the boundary flag table.

    The map id of a single character equals its class value.
    """
    table = np.array(
        [[_transition(state, char_class) for state in _State] for char_class in _Class],
        np.uint8,
    )
    maps = [tuple(row) for row in table[..., 0].tolist()]

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    for state_map in maps:
        maps += sorted(
            {compose(state_map, char_map) for char_map in maps[: len(_Class)]}
            - set(maps)
        )
    composed = [
        [maps.index(compose(first, second)) for second in maps] for first in maps
    ]
    return np.array(maps, np.uint8), np.array(composed, np.uint8), table[..., 1].copy()


_MAPS, _THEN, _EMITTED = _compile()
