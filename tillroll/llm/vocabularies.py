"""Readers for public byte-level BPE tokenizer files, and the merge algorithm they share."""

import base64
import heapq
import json
import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple


class MergeList(NamedTuple):
    """BPE merge ranks by token pair, and the added tokens that are matched verbatim."""

    ranks: dict[tuple[bytes, bytes], int]
    added_tokens: list[str]


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read the token ranks from a ``.tiktoken`` file. A token's rank is also its id."""
    entries = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} has no token for some single bytes")
    return ranks


def read_merge_list(path: str | Path) -> MergeList:
    """Read a ``tokenizers`` JSON file. Raise ``ValueError`` unless it is plain byte-level BPE."""
    tokenizer = json.loads(Path(path).read_text("utf-8"))
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    added_tokens = tokenizer.get("added_tokens", [])
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or tokenizer.get("normalizer")
        or any(model.get(option) for option in unsupported_options)
        or any(
            token.get(o)
            for token in added_tokens
            for o in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    byte_decoder = _unicode_to_bytes()
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    ranks = {
        tuple(bytes(map(byte_decoder.get, token)) for token in pair): rank
        for rank, pair in enumerate(pairs)
    }
    return MergeList(ranks, [token["content"] for token in added_tokens])


def token_bounds(
    word: bytes, get_rank: Callable[[tuple[bytes, bytes]], int | None]
) -> list[int]:
    """Return the token start offsets in ``word``, followed by its length, in O(n log n) time.

    Starting from single bytes, the lowest-ranked adjacent pair merges first, leftmost on ties.
    """
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {start + 1: start for start in range(len(word))}
    merge_heap = []

    def push_candidate(middle: int) -> None:
        if 0 < middle < len(word):
            start = start_by_end[middle]
            end = end_by_start[middle]
            rank = get_rank((word[start:middle], word[middle:end]))
            if rank is not None:
                heapq.heappush(merge_heap, (rank, start, middle, end))

    for middle in range(1, len(word)):
        push_candidate(middle)
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if end_by_start.get(start) == middle and end_by_start.get(middle) == end:
            del end_by_start[middle]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [*end_by_start, len(word)]


def _unicode_to_bytes() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Unprintable bytes use code points above 255."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {
        chr(256 + n): b for n, b in enumerate(unprintable)
    }
