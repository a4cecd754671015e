"""Detection of license texts and notices in documents, with the coverage and span of each match.

Templates are reduced to winnowed fingerprints (Schleimer, Wilkerson and Aiken, "Winnowing: Local
Algorithms for Document Fingerprinting", 2003) in an inverted index shipped in the task closure.
Every word trigram of a document is looked up in the index. When enough of a template's fingerprints
fall near one diagonal, a banded word-level alignment verifies the match. No shuffle is required.

Matching ignores case, punctuation, comment markers and line breaks. Null and empty texts have no
matches. Each row is scanned independently and in full.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillroll.llm.license_templates import Template, default_templates
from tillroll.llm.texts import (
    Words,
    decode_characters,
    is_alphanumeric,
    map_texts,
    extract_words,
)

MATCHES_SCHEMA = "array<struct<license: string, kind: string, coverage: double, start: int, end: int>>"

# Any GRAM + WINDOW - 1 consecutive words shared with a template guarantee a fingerprint hit.
GRAM, WINDOW = 3, 4

# Limits the size of the index sent to each task.
MAX_TEMPLATE_CHARACTERS = 10_000_000

# Alignment scoring: reward for a match, and penalty for a substitution, insertion or deletion.
_REWARD, _PENALTY = 2, 1


class Alignment(NamedTuple):
    """The best local alignment: its score, the matched words, and their span in the text."""

    score: int
    matched: list[int]
    start: int
    end: int


def find_license_matches(
    text: str | Column = "text",
    templates: Sequence[Template] | None = None,
    min_coverage: float = 0.6,
    band: int = 32,
) -> Column:
    """Return the license matches in ``text`` as a ``MATCHES_SCHEMA`` column, ordered by position.

    ``coverage`` is the fraction of template words matched in order. ``start`` (inclusive) and
    ``end`` (exclusive) are zero-based character offsets. Up to ``band`` consecutive words may be
    inserted or deleted, capped at a quarter of the template length. When matches overlap, the
    highest-scoring one is kept, with ties going to the earlier template.
    """
    index = TemplateIndex(default_templates() if templates is None else templates)
    arrow_type = to_arrow_type(DataType.fromDDL(MATCHES_SCHEMA))

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(index.scan(texts, min_coverage, band), arrow_type)

    return map_texts(scan, text, MATCHES_SCHEMA)


def winnow(hashes: Sequence[int], window: int = WINDOW) -> list[int]:
    """Return the positions of the minimum hash in each sliding window, the rightmost on ties."""
    starts = range(max(1, len(hashes) - window + 1)) if hashes else ()
    windows = (
        reversed(range(start, min(start + window, len(hashes)))) for start in starts
    )
    return sorted({min(positions, key=hashes.__getitem__) for positions in windows})


def align(template: list[int], words: list[int], diagonal: int, band: int) -> Alignment:
    """Run banded Smith-Waterman, with template word ``i`` within ``band`` of ``diagonal + i``."""
    if (
        template
        and diagonal >= 0
        and words[diagonal : diagonal + len(template)] == template
    ):
        return Alignment(
            _REWARD * len(template), template, diagonal, diagonal + len(template)
        )
    # Each cell holds a score and a traceback path: a linked list of matched positions, last first.
    empty = best = (0, None)
    row = [empty] * (2 * band + 2)
    for i, template_word in enumerate(template):
        left = empty
        for k, pos in enumerate(range(diagonal + i - band, diagonal + i + band + 1)):
            if not 0 <= pos < len(words):
                cell = empty
            elif words[pos] == template_word:
                cell = (row[k][0] + _REWARD, (pos, row[k][1]))
                best = cell if cell[0] > best[0] else best
            else:
                score, path = max(
                    row[k], row[k + 1], left, key=lambda prev_cell: prev_cell[0]
                )
                cell = (score - _PENALTY, path) if score > _PENALTY else empty
            row[k] = left = cell
    score, path = best
    positions = []
    while path:
        pos, path = path
        positions.append(pos)
    start = min(positions, default=0)
    last = max(positions, default=-1)
    return Alignment(score, [words[pos] for pos in positions], start, last + 1)


class TemplateIndex:
    """Inverted index mapping each fingerprint to its (template ID, position) postings."""

    def __init__(self, templates: Sequence[Template]):
        if (
            sum(len(template.text or "") for template in templates)
            > MAX_TEMPLATE_CHARACTERS
        ):
            raise ValueError(
                "too much template text for one index; scan for a part at a time"
            )
        self._templates = list(templates)
        self._required = [set(_words(t.required).hashes.tolist()) for t in templates]
        self._words = []
        self._fingerprints = []
        self._postings = defaultdict(list)
        for template_id, template in enumerate(templates):
            words = _words(template.text)
            ngrams = words.shingles(GRAM)[0].tolist()
            positions = winnow(ngrams)
            for pos in positions:
                self._postings[ngrams[pos]].append((template_id, pos))
            self._words.append(words.hashes.tolist())
            self._fingerprints.append(len(positions))
        self._known = pa.array(list(self._postings), pa.uint64())

    def scan(
        self, texts: pa.Array, min_coverage: float, band: int
    ) -> list[list[tuple]]:
        """Return the license matches for each text."""
        characters = decode_characters(texts)
        words = extract_words(characters, is_alphanumeric)
        matches = [[] for _ in range(len(texts))]
        for row, hits in self._hits(words).items():
            word_offset = words.offsets[row]
            char_offset = characters.offsets[row]
            word_hashes = words.hashes[word_offset : words.offsets[row + 1]].tolist()
            candidates = [
                (template_id, alignment)
                for template_id in sorted(hits)
                for alignment in self._verify(
                    template_id, hits[template_id], word_hashes, min_coverage, band
                )
            ]
            for template_id, alignment in _remove_overlaps(
                candidates, len(word_hashes)
            ):
                license_id, kind, *_ = self._templates[template_id]
                coverage = len(alignment.matched) / len(self._words[template_id])
                start = words.starts[word_offset + alignment.start] - char_offset
                end = words.ends[word_offset + alignment.end - 1] - char_offset
                matches[row].append((license_id, kind, coverage, start, end))
        return matches

    def _hits(self, words: Words) -> dict[int, dict[int, list[tuple[int, int]]]]:
        """Return fingerprint hits as (diagonal, text position), grouped by row and template."""
        ngrams, offsets = words.shingles(GRAM)
        positions = np.flatnonzero(pc.is_in(pa.array(ngrams), self._known))
        rows = np.searchsorted(offsets, positions, "right") - 1
        hits = defaultdict(lambda: defaultdict(list))
        for ngram, row, text_pos in zip(
            ngrams[positions].tolist(), rows, (positions - offsets[rows]).tolist()
        ):
            for template_id, template_pos in self._postings[ngram]:
                hits[row][template_id].append((text_pos - template_pos, text_pos))
        return hits

    def _verify(
        self,
        template_id: int,
        hits: list[tuple[int, int]],
        words: list[int],
        min_coverage: float,
        band: int,
    ) -> Iterator[Alignment]:
        """Yield a template's valid alignments, trying diagonals with the most nearby hits first."""
        template = self._words[template_id]
        required = self._required[template_id]
        band = min(band, len(template) // 4)
        # One changed word can invalidate three fingerprints, so stay well below min_coverage.
        min_votes = min_coverage * self._fingerprints[template_id] / 4
        diagonals = sorted(diagonal for diagonal, _ in hits)
        votes = {
            d: bisect_right(diagonals, d + band) - bisect_left(diagonals, d - band)
            for d in diagonals
        }
        covered_positions = set()
        for diagonal, text_pos in sorted(
            dict(hits).items(), key=lambda hit: -votes[hit[0]]
        ):
            band_words = words[
                max(0, diagonal - band) : diagonal + len(template) + band
            ]
            if (
                votes[diagonal] < min_votes
                or text_pos in covered_positions
                or not required.issubset(band_words)
            ):
                continue
            alignment = align(template, words, diagonal, band)
            meets_coverage = len(alignment.matched) >= min_coverage * len(template)
            if meets_coverage and required.issubset(alignment.matched):
                covered_positions.update(range(alignment.start, alignment.end))
                yield alignment


def _words(text: str | None) -> Words:
    return extract_words(decode_characters(pa.array([text or ""])), is_alphanumeric)


def _remove_overlaps(
    candidates: list[tuple[int, Alignment]], n_words: int
) -> list[tuple[int, Alignment]]:
    is_covered, selected = np.zeros(n_words, bool), []
    for template_id, alignment in sorted(
        candidates, key=lambda candidate: -candidate[1].score
    ):
        if not is_covered[alignment.start : alignment.end].any():
            is_covered[alignment.start : alignment.end] = True
            selected.append((template_id, alignment))
    return sorted(selected, key=lambda candidate: candidate[1].start)
