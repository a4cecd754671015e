"""Text scoring with a hidden Markov language model and a unigram baseline.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Every
training token is counted, and the counts stay in a DataFrame that grows with the corpus. The HMM
emits each of the most frequent words as its own symbol and all other words as one catch-all class,
within which a word's probability is proportional to its count plus one. Both models therefore share
an event space: one event per distinct training token, plus one for all unseen tokens.

Frequent words would be hot keys in a join, so they are shipped in the task closure. Only the
remaining words are joined to the counts.

A null or empty text contains only the end token. Duplicate rows are counted and scored separately,
regardless of their IDs. A model trained on an empty corpus has an empty vocabulary.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm.arrays import (
    from_list_array,
    sum_per_list,
    sizes_to_offsets,
    to_list_array,
)
from tillroll.llm.hmm import Hmm, baum_welch
from tillroll.llm.texts import split_batches, map_texts, sanitize_text
from tillroll.storage import materialize

_CHUNK_BYTES = 4 << 20

# The end token is the empty string, which cannot collide with a real word.
_END_TOKEN = ""

# Maximum length of a common word in bytes. Bounds the size of the vocabulary sent to each task.
_MAX_COMMON_WORD_LENGTH = 64

# Words below this count are too rare to estimate per-state emission probabilities.
_MIN_EMITTED_COUNT = 3

_PARTIAL_SCORES_SCHEMA = """
    n_tokens long, n_known long, n_classed long, log_counts double, classed_log_counts double,
    rare_words array<string>, hidden_score double"""


class Vocabulary(NamedTuple):
    """The common words, most frequent first, and their counts.

    The first ``emitted`` words each have their own HMM symbol. All others share the next symbol.
    """

    words: pa.Array
    counts: np.ndarray
    emitted: int

    def places(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's index in ``words``, or ``len(words)`` if it is out of vocabulary."""
        return pc.index_in(tokens, self.words).fill_null(len(self.words)).to_numpy()


class LanguageModel(NamedTuple):
    """A trained model. ``counts`` has one (``word``, ``count``) row per distinct training token."""

    counts: DataFrame
    tokens: int
    distinct: int
    lexicon: Vocabulary
    hmm: Hmm


def train_language_model(
    docs: DataFrame,
    *,
    states: int = 16,
    iterations: int = 4,
    emitted_words: int = 30_000,
    common_words: int = 250_000,
) -> LanguageModel:
    """Compute unigram counts and fit the HMM on all tokens in the ``text`` column of ``docs``.

    ``common_words`` limits the size of the vocabulary sent to each task. It does not affect scores
    as long as it is at least ``emitted_words``.
    """
    texts = docs.select(sanitize_text("text").alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "word string, count long")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_tokens, n_distinct = counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    top_words = (
        counts.filter(F.octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
        .filter(F.col("count") >= _MIN_EMITTED_COUNT)
        .orderBy(F.desc("count"), "word")
        .limit(common_words)
        .toArrow()
    )
    frequencies = top_words["count"].to_numpy()
    vocab = Vocabulary(
        top_words["word"].combine_chunks(),
        frequencies,
        min(emitted_words, len(top_words)),
    )

    def encode_texts(texts: pa.Array) -> pa.Array:
        words, offsets = tokenize(texts)
        return to_list_array(np.minimum(vocab.places(words), vocab.emitted), offsets)

    symbols = map_texts(encode_texts, "text", "array<int>", _CHUNK_BYTES)
    sequences = materialize(docs.select(symbols.alias("symbols")))
    hmm = baum_welch(sequences, vocab.emitted + 1, states, iterations)
    return LanguageModel(counts, n_tokens, n_distinct, vocab, hmm)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 likelihoods for each row.

    ``base_score`` comes from the unigram model with add-one smoothing, and ``score`` from the HMM.
    """
    vocab, hmm = model.lexicon, model.hmm

    def score_common_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = split_batches([batch], _CHUNK_BYTES)
            sums = pa.Table.from_batches(
                _compute_unigram_sums(chunk, vocab) for chunk in chunks
            )
            # Score the whole batch: the forward pass takes one step per token of the longest text.
            hmm_scores = pa.array(
                hmm.log10_likelihoods(*from_list_array(sums["symbols"]))
            )
            yield from sums.drop("symbols").append_column(
                "hidden_score", hmm_scores
            ).to_batches()

    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    schema = StructType(
        [texts.schema["doc_id"], *StructType.fromDDL(_PARTIAL_SCORES_SCHEMA)]
    )
    partial_scores = texts.mapInArrow(score_common_words, schema)
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )
    rare_word_stats = (
        partial_scores.select("row", F.explode("rare_words").alias("word"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(
            F.expr("count(*) AS n_rare"),
            F.expr("sum(log10(count + 1)) AS rare_log_counts"),
        )
    )

    smoothed_total = model.tokens + model.distinct + 1
    smoothed_class_total = smoothed_total - int(
        (vocab.counts[: vocab.emitted] + 1).sum()
    )
    rare_log_counts = F.coalesce("rare_log_counts", F.lit(0.0))
    base_score = (
        F.col("log_counts")
        + rare_log_counts
        - F.col("n_tokens") * math.log10(smoothed_total)
    )
    within_class_score = F.col("classed_log_counts") + rare_log_counts
    within_class_score -= F.col("n_classed") * math.log10(smoothed_class_total)
    return partial_scores.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        F.expr("n_known + coalesce(n_rare, 0) AS n_known"),
        base_score.alias("base_score"),
        (F.col("hidden_score") + within_class_score).alias("score"),
    )


def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all tokens and each text's offset into it."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    # Splitting produces the end token after a trailing space, and also for an empty text.
    padded = pc.binary_join_element_wise(trimmed, _END_TOKEN, " ")
    token_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, _END_TOKEN), trimmed, padded)
    )
    return token_lists.flatten(), sizes_to_offsets(
        token_lists.value_lengths().to_numpy()
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, 2 * _CHUNK_BYTES):
        tokens, _ = tokenize(chunk["text"])
        yield pa.record_batch(tokens.value_counts().flatten(), ["word", "count"])


def _compute_unigram_sums(batch: pa.RecordBatch, vocab: Vocabulary) -> pa.RecordBatch:
    """Compute each text's ``symbols``, partial unigram sums and ``rare_words`` to look up later."""
    tokens, offsets = tokenize(batch["text"])
    token_ids = vocab.places(tokens)
    log_counts = np.log10(np.append(vocab.counts, 0) + 1)[token_ids]
    is_catch_all = token_ids >= vocab.emitted
    is_rare = token_ids == len(vocab.words)
    columns = {
        "doc_id": batch["doc_id"],
        "n_tokens": np.diff(offsets),
        "n_known": sum_per_list(~is_rare, offsets),
        "n_classed": sum_per_list(is_catch_all, offsets),
        "log_counts": sum_per_list(log_counts, offsets),
        "classed_log_counts": sum_per_list(log_counts * is_catch_all, offsets),
        "symbols": to_list_array(np.minimum(token_ids, vocab.emitted), offsets),
        "rare_words": to_list_array(
            tokens.filter(is_rare), sizes_to_offsets(sum_per_list(is_rare, offsets))
        ),
    }
    return pa.record_batch(columns)
