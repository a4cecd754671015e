"""Tests for the HMM against brute-force path enumeration, and token counts against plain Python."""

import math
import random
import re
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_sentence
from tests.support import by_hand
from tests.support.compare import assert_same_rows
from tillroll.llm import queries
from tillroll.llm.arrays import sizes_to_offsets
from tillroll.llm.hmm import Hmm, baum_welch
from tillroll.llm.language_model import score_documents, train_language_model

SEQUENCES = [[2], [0, 1, 3, 3, 1], [1, 0], [3, 2, 2, 0, 0], [0, 0, 1]]


@pytest.fixture(scope="module")
def hmm():
    dirichlet = np.random.default_rng(0).dirichlet
    return Hmm(dirichlet([1] * 3), dirichlet([1] * 3, 3), dirichlet([1] * 4, 3).T)


def flatten_sequences(sequences):
    return np.concatenate(sequences), sizes_to_offsets([len(seq) for seq in sequences])


def compute_path_probabilities(hmm, symbols):
    """Return the joint probability of ``symbols`` and each hidden state path."""
    return {
        path: hmm.start[path[0]]
        * math.prod(hmm.transition[state_pair] for state_pair in pairwise(path))
        * math.prod(hmm.emission[pair] for pair in zip(symbols, path))
        for path in product(range(len(hmm.start)), repeat=len(symbols))
    }


def tokens(text):
    lowercased = (text or "").encode().lower().decode()
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowercased), ""]


def compute_unigram_stats(text, counts, smoothed_total):
    doc_tokens = tokens(text)
    base_score = math.fsum(
        math.log10((counts[token] + 1) / smoothed_total) for token in doc_tokens
    )
    return len(doc_tokens), sum(token in counts for token in doc_tokens), base_score


def test_forward_algorithm_matches_brute_force(hmm):
    expected = [
        math.log10(sum(compute_path_probabilities(hmm, seq).values()))
        for seq in SEQUENCES
    ]
    np.testing.assert_allclose(
        hmm.log10_likelihoods(*flatten_sequences(SEQUENCES)), expected
    )


def test_expected_counts_match_brute_force(hmm):
    reference_counts = Hmm(*(np.zeros_like(param) for param in hmm))
    for symbols in SEQUENCES:
        path_probs = compute_path_probabilities(hmm, symbols)
        for path, prob in path_probs.items():
            posterior = prob / sum(path_probs.values())
            reference_counts.start[path[0]] += posterior
            for state_pair in pairwise(path):
                reference_counts.transition[state_pair] += posterior
            np.add.at(reference_counts.emission, (symbols, path), posterior)
    for actual, expected in zip(
        hmm.expected_counts(*flatten_sequences(SEQUENCES)), reference_counts
    ):
        np.testing.assert_allclose(actual, expected)


def test_training_increases_likelihood_and_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    sequences = [
        [
            3 * ((start + i // 9) % 2) + rng.randrange(3)
            for i in range(rng.randint(1, 600))
        ]
        for start in range(60)
    ]
    sequences_df = spark.createDataFrame(
        [(seq,) for seq in sequences], "symbols array<int>"
    )
    models = [baum_welch(sequences_df, 6, 4, iterations) for iterations in (0, 2, 12)]
    log_likelihoods = [
        model.log10_likelihoods(*flatten_sequences(sequences)).sum() for model in models
    ]
    assert log_likelihoods[0] < log_likelihoods[1] < log_likelihoods[2]
    assert log_likelihoods[2] > sum(map(len, sequences)) * math.log10(1 / 5)
    for actual, expected in zip(
        baum_welch(sequences_df.coalesce(1), 6, 4, 2), models[1]
    ):
        np.testing.assert_allclose(actual, expected, rtol=1e-3)


@pytest.mark.parametrize("common_words", [20, 10_000])
def test_edge_case_scores_match_per_token_reference(spark, common_words):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_sentence(seed) for seed in range(60)),
        *["w" * 99] * 50,
    ]
    model = train_language_model(
        documents(spark, train_texts),
        iterations=1,
        emitted_words=20,
        common_words=common_words,
    )
    counts = Counter(token for text in train_texts for token in tokens(text))
    assert_same_rows(model.counts, counts.items())
    smoothed_total = counts.total() + len(counts) + 1
    symbols = {word: i for i, word in enumerate(model.lexicon.words.to_pylist()[:20])}
    rare_word_total = 1 + sum(
        count + 1 for word, count in counts.items() if word not in symbols
    )

    def score(text):
        state_probs, log_likelihood = model.hmm.start, 0.0
        for token in tokens(text):
            in_class_prob = (
                1 if token in symbols else (counts[token] + 1) / rare_word_total
            )
            state_probs = (
                state_probs * model.hmm.emission[symbols.get(token, 20)] * in_class_prob
            )
            log_likelihood += math.log10(state_probs.sum())
            state_probs = state_probs / state_probs.sum() @ model.hmm.transition
        return log_likelihood

    texts = [
        *EDGE_CASE_TEXTS,
        "never seen ÉWORD",
        "w" * 99,
        generate_sentence(99, 60_000),
    ]
    ids = [None if i % 5 == 0 else i // 2 for i in range(len(texts))]
    expected = [
        (doc_id, *compute_unigram_stats(t, counts, smoothed_total), score(t))
        for doc_id, t in zip(ids, texts)
    ]
    assert_same_rows(score_documents(documents(spark, texts, ids), model), expected)
    np.testing.assert_allclose(model.hmm.emission.sum(axis=0), 1)


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = train_language_model(documents(spark, []), iterations=1)
    (row,) = score_documents(documents(spark, ["two words"]), model).collect()
    assert tuple(row) == pytest.approx((0, 3, 0, 0, 0))
    assert score_documents(documents(spark, []), model).isEmpty()


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, sample_root):
    texts = {row[0]: row[1] for row in by_hand.rows_of(sample_root, "documents")}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokens(texts[doc_id])
    )
    total = counts.total()
    rows = queries.language_model_scores(spark, sample_root).collect()
    assert_same_rows(
        [
            (r.doc_id, r.held_out, r.train_tokens, r.n_tokens, r.n_known, r.base_score)
            for r in rows
        ],
        [
            (
                doc_id,
                doc_id in held_out_ids,
                total,
                *compute_unigram_stats(text, counts, total + len(counts) + 1),
            )
            for doc_id, text in texts.items()
        ],
    )
    held_out_rows = [row for row in rows if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out_rows) / sum(
        row.n_tokens for row in held_out_rows
    )
    assert 10**gain > 1.5
