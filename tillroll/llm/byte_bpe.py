"""Byte-level BPE encoding and decoding using Spark's higher-order functions.

Each block of texts is packed into one row that holds its distinct words as byte arrays. Spark
applies the ranked merges to each array in a fold, looking up ranks in a literal map, and then
reassembles the texts from the encoded words. Joining a corpus-wide word list back to the texts
would shuffle every word of every text. Instead, only the most frequent words are encoded once per
corpus and shipped in the task closure; the rest are encoded once per block. No text is shuffled.

Null and empty texts produce no ids. Every row, duplicates included, is encoded independently and
without truncation.
"""

import base64
import json
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from tillroll.functions.text import evaluate_once
from tillroll.llm.arrays import to_list_array
from tillroll.llm.pretokenizer import dictionary_encode_words
from tillroll.llm.texts import split_batches, sanitize_text
from tillroll.llm.vocabularies import token_bounds
from tillroll.storage import materialize

# Bytes of text per block. As a single row of boxed ids, a block takes about 20x this much memory.
BLOCK_BYTES = 4 << 20

# The fold is quadratic in word length, so longer words are merged up front using a heap.
MAX_FOLD_BYTES = 256

# Maximum bytes per common word, which bounds the total size shipped in the task closure.
_MAX_COMMON_WORD_LENGTH = 24

# The fold state holds one bit-packed long per token. From high to low, the fields are the rank of
# its merge with the next token, its position, its id and the next token's id. The minimum value is
# therefore the next merge to apply. Structs would be equivalent but take twice as long.
_ID_BITS, _PLACE_BITS = 18, 9
_PLACE_SHIFT = 2 * _ID_BITS
_RANK_SHIFT = 2 * _ID_BITS + _PLACE_BITS
_NO_TOKEN = (1 << _ID_BITS) - 1

# Spark map lookups are linear scans, so the rank map is split into this (prime) number of buckets.
_NUM_BUCKETS = 16_381


def encode(
    docs: DataFrame,
    ranks: dict[bytes, int],
    keep: Sequence[str | Column] = ("doc_id",),
    text: str | Column = "text",
    *,
    common_words: int = 300_000,
    sample_size: int = 30_000,
) -> DataFrame:
    """Tokenize each row's text and return the ``keep`` columns plus ``token_ids``.

    The top ``common_words`` words in a sample of about ``sample_size`` rows are pre-encoded. The
    selection only affects how often a word is encoded, never its ids.
    """
    if max(ranks.values()) >= _NO_TOKEN:
        raise ValueError(f"ranks must be below {_NO_TOKEN}")
    df = docs.select(F.struct(*keep).alias("kept"), sanitize_text(text).alias("text"))
    rank_map = _build_rank_map(ranks)
    sample = df.sample(min(1.0, sample_size / max(1, df.count())), seed=0).select(
        "text"
    )
    word_cache = _encode_common_words(sample, common_words, ranks, rank_map)

    doc_schema = (
        StructType().add(df.schema["kept"]).add("places", ArrayType(IntegerType()))
    )
    block_schema = StructType.fromDDL(
        "merged array<array<int>>, unmerged array<array<int>>"
    )

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_block(batch, word_cache, ranks)
            for batch in split_batches(batches, BLOCK_BYTES)
        )

    def encode_words(rank_map: Column) -> Column:
        return F.concat(
            "merged",
            F.transform("unmerged", lambda word: _apply_merges(word, rank_map)),
        )

    def assemble_docs(encoded_words: Column) -> Column:
        def get_token_ids(doc: Column) -> Column:
            return F.flatten(
                F.transform(doc["places"], lambda index: encoded_words[index])
            )

        return F.transform(
            "texts", lambda doc: F.struct(doc["kept"], get_token_ids(doc))
        )

    encoded = evaluate_once(evaluate_once(rank_map, encode_words), assemble_docs)
    blocks = df.mapInArrow(
        build_blocks, block_schema.add("texts", ArrayType(doc_schema))
    )
    return blocks.select(F.inline(encoded).alias("kept", "token_ids")).select(
        "kept.*", "token_ids"
    )


def decode(token_ids: str | Column, ranks: dict[bytes, int]) -> Column:
    """Decode ``token_ids`` to bytes, skipping null and unknown ids. A null array returns null."""
    tokens = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = base64.b64encode(token).decode()
    # Only strings can be concatenated in linear time. The casts preserve the bytes.
    # Keep the vocabulary itself binary, or the query plan would print every token.
    vocab = _make_large_literal(tokens, "array<binary>")
    token_strings = F.transform(
        token_ids, lambda token_id: F.get(vocab, token_id).cast("string")
    )
    return F.array_join(token_strings, "").cast("binary").alias("decoded")


def _encode_common_words(
    texts: DataFrame, max_words: int, ranks: dict[bytes, int], rank_map: Column
) -> pa.Table:
    """Encode the ``max_words`` most frequent short words into a table of ``word`` and ``ids``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BLOCK_BYTES):
            words, indices, _ = dictionary_encode_words(batch["text"])
            yield pa.record_batch({"word": words, "uses": np.bincount(indices)})

    def to_initial_ids(words: pa.Array) -> pa.Array:
        return _get_initial_ids(words, ranks)

    top_words = materialize(
        texts.mapInArrow(count_words, "word binary, uses long")
        .filter(F.length("word") <= _MAX_COMMON_WORD_LENGTH)
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .orderBy(F.desc("uses"), "word")
        .limit(max_words)
        .repartition(texts.sparkSession.sparkContext.defaultParallelism, "word")
        .select("word", F.arrow_udf(to_initial_ids, "array<int>")("word").alias("ids"))
    )
    merged_ids = evaluate_once(
        rank_map, lambda lookup: _apply_merges(F.col("ids"), lookup)
    )
    return top_words.withColumn("ids", merged_ids).toArrow().combine_chunks()


def _build_block(
    batch: pa.RecordBatch, word_cache: pa.Table, ranks: dict[bytes, int]
) -> pa.RecordBatch:
    """Pack a batch into one row of distinct words (cached first) and each text's word indices."""
    words, indices, offsets = dictionary_encode_words(batch["text"])
    cache_idx = pc.index_in(words, word_cache["word"])
    remap = np.argsort(
        np.argsort(np.asarray(cache_idx.is_null()), kind="stable")
    ).astype(np.int32)
    doc_fields = {
        "kept": batch["kept"],
        "places": to_list_array(remap[indices], offsets),
    }
    block = {
        "merged": word_cache["ids"].take(cache_idx.drop_null()).combine_chunks(),
        "unmerged": _get_initial_ids(words.filter(cache_idx.is_null()), ranks),
        "texts": pa.record_batch(doc_fields).to_struct_array(),
    }
    return pa.record_batch(
        {name: to_list_array(col, [0, len(col)]) for name, col in block.items()}
    )


def _get_initial_ids(words: pa.Array, ranks: dict[bytes, int]) -> pa.Array:
    """Convert words to byte ids, fully encoding any that are a single token or too long to fold."""
    byte_ids = [ranks[bytes([byte])] for byte in range(256)]

    def word_to_ids(word: bytes) -> list[int]:
        if word in ranks:
            return [ranks[word]]
        if len(word) <= MAX_FOLD_BYTES:
            return [byte_ids[byte] for byte in word]
        bounds = token_bounds(word, partial(_get_merge_rank, ranks))
        return [ranks[word[start:end]] for start, end in pairwise(bounds)]

    return pa.array(map(word_to_ids, words.to_pylist()), pa.list_(pa.int32()))


def _get_merge_rank(
    ranks: dict[bytes, int], pair: Sequence[bytes], but: bytes = b""
) -> int | None:
    merged = b"".join(pair)
    return None if merged == but else ranks.get(merged)


def _build_rank_map(ranks: dict[bytes, int]) -> Column:
    """Build a bucketed map from each pair of token ids to the rank of the merged token.

    A token's bytes merge in the same order in any context, so its pair is unique.
    """
    buckets = [{} for _ in range(_NUM_BUCKETS)]
    for token, rank in ranks.items():
        _, split_pos, *rest = token_bounds(
            token, partial(_get_merge_rank, ranks, but=token)
        )
        if rest == [len(token)]:
            pair = ranks[token[:split_pos]] << _ID_BITS | ranks[token[split_pos:]]
            buckets[pair % _NUM_BUCKETS][pair] = rank
    return _make_large_literal(buckets, "array<map<string, long>>").cast(
        "array<map<long, long>>"
    )


def _apply_merges(word: Column, rank_map: Column) -> Column:
    """Apply BPE merges to a word's token ids until no adjacent pair can be merged."""

    def pack_entry(position: Column, token_id: Column, next_id: Column) -> Column:
        def add_rank(pair: Column) -> Column:
            rank = F.coalesce(
                rank_map[(pair % _NUM_BUCKETS).cast("int")][pair], F.lit(_NO_TOKEN)
            )
            return F.shiftleft(rank, _RANK_SHIFT).bitwiseOR(pair)

        entry = evaluate_once(
            F.shiftleft(token_id, _ID_BITS).bitwiseOR(next_id), add_rank
        )
        return entry.bitwiseOR(F.shiftleft(position.cast("long"), _PLACE_SHIFT))

    def unpack_token_id(entry: Column) -> Column:
        return F.shiftright(entry, _ID_BITS).bitwiseAND(_NO_TOKEN)

    def apply_best_merge(state: Column, best: Column) -> Column:
        merged_id = F.shiftright(best, _RANK_SHIFT)
        position = (
            F.shiftright(best, _PLACE_SHIFT)
            .bitwiseAND((1 << _PLACE_BITS) - 1)
            .cast("int")
        )

        def merge_at(merge_pos: Column) -> Column:
            return F.transform(
                F.filter(state, lambda entry: entry > best),
                lambda entry, i: F.when(i > merge_pos, entry - (1 << _PLACE_SHIFT))
                .when(i < merge_pos - 1, entry)
                .when(i < merge_pos, pack_entry(i, unpack_token_id(entry), merged_id))
                .otherwise(pack_entry(i, merged_id, entry.bitwiseAND(_NO_TOKEN))),
            )

        return F.when(
            merged_id < _NO_TOKEN, evaluate_once(position, merge_at)
        ).otherwise(state)

    def init_entry(token_id: Column, i: Column) -> Column:
        return pack_entry(
            i, token_id.cast("long"), F.coalesce(F.get(word, i + 1), F.lit(_NO_TOKEN))
        )

    merged_ids = F.aggregate(
        word,
        F.transform(word, init_entry),
        lambda acc, _: evaluate_once(
            F.array_min(acc), lambda best: apply_best_merge(acc, best)
        ),
        lambda acc: F.transform(acc, lambda entry: unpack_token_id(entry).cast("int")),
    )
    return F.when(F.size(word).between(2, MAX_FOLD_BYTES), merged_ids).otherwise(word)


def _make_large_literal(value: list, data_type: str) -> Column:
    """Build a large literal from JSON.

    The optimizer parses it once, whereas ``lit`` would add every element to the query plan.
    """
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)
