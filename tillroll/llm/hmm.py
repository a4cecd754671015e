"""Hidden Markov model over integer-encoded symbols, trained with Baum-Welch on Spark.

Each task runs the scaled forward-backward algorithm (Rabiner, "A Tutorial on Hidden Markov
Models", 1989), vectorized across its sequences, and returns expected counts. Spark aggregates the
counts, so the driver only collects totals that are the size of the model.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.arrays import (
    from_list_array,
    sizes_to_parent_indices,
    concat_ranges,
    count_values_per_list,
)
from tillroll.llm.texts import chunk_slices

# Training splits sequences into segments of this length to bound memory use in the backward pass.
# Every symbol is counted; only transitions between segments are lost. Scoring uses whole sequences.
SEGMENT_LENGTH = 256

_CHUNK_SYMBOLS = 1 << 18

# Mean pseudocount per symbol added to each state's emissions, weighted by overall symbol frequency.
_EMISSION_PRIOR = 0.1


class Hmm(NamedTuple):
    """Start, transition and emission probabilities, or the corresponding expected counts.

    ``emission`` has a row for each symbol and a column for each state.
    """

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 likelihood of each sequence, marginalized over all state paths."""
        order, steps = _pack_sequences(symbols, offsets)
        totals = np.zeros(len(order))
        for _, scale in self._forward(steps):
            totals[: len(scale)] += np.log10(scale[:, 0])
        return totals[np.argsort(order)]

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> "Hmm":
        """Compute the expected start, transition and emission counts for the sequences (E-step)."""
        steps = list(_pack_sequences(symbols.astype(np.intp), offsets)[1])
        forward = list(self._forward(steps))
        transition_sums = np.zeros(self.transition.shape)
        weighted_beta = self.emission[:0]
        for step, (alpha, scale) in zip(reversed(steps), reversed(forward)):
            beta = np.ones_like(alpha)
            beta[: len(weighted_beta)] = weighted_beta @ self.transition.T
            transition_sums += alpha[: len(weighted_beta)].T @ weighted_beta
            weighted_beta = beta * self.emission.take(step, axis=0) / scale
            alpha *= beta
        observations = np.concatenate(steps)
        posteriors = np.hstack([alpha.T for alpha, _ in forward])
        emission_counts = [
            np.bincount(observations, weights, len(self.emission))
            for weights in posteriors.copy("C")
        ]
        return Hmm(
            forward[0][0].sum(axis=0),
            transition_sums * self.transition,
            np.transpose(emission_counts),
        )

    def _forward(
        self, steps: Iterable[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the normalized forward probabilities and their scaling factors at each step."""
        predicted = self.start[None, :]
        ones = np.ones_like(self.start[:, None])
        for step in steps:
            alpha = predicted[: len(step)] * self.emission.take(step, axis=0)
            scale = alpha @ ones
            alpha /= scale
            predicted = alpha @ self.transition
            yield alpha, scale


def baum_welch(sequences: DataFrame, symbols: int, states: int, iterations: int) -> Hmm:
    """Fit an HMM to the non-empty arrays in the ``symbols`` column of a materialized DataFrame."""
    initial_count_fn = partial(_initialize_counts, alphabet=symbols, states=states)
    counts = _aggregate_counts(sequences, initial_count_fn, symbols, states)
    # Add noise to break symmetry: states initialized from similar text would never diverge.
    noise = np.random.default_rng(0).uniform(0.5, 1.5, counts.emission.shape)
    model = _estimate_parameters(counts._replace(emission=counts.emission * noise))
    for _ in range(iterations):
        float32_model = Hmm(*(param.astype(np.float32) for param in model))
        counts = _aggregate_counts(
            sequences, float32_model.expected_counts, symbols, states
        )
        model = _estimate_parameters(counts)
    return model


def _aggregate_counts(
    sequences: DataFrame,
    count_fn: Callable[[np.ndarray, np.ndarray], Hmm],
    symbols: int,
    states: int,
) -> Hmm:
    """Sum ``count_fn`` over all segments, stacking its three arrays into one for the shuffle."""
    shape = (1 + states + symbols, states)
    columns = [f"state_{n}" for n in range(states)]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            for chunk in chunk_slices(
                batch["symbols"].value_lengths().to_numpy(), _CHUNK_SYMBOLS
            ):
                for segments in _split_into_segments(
                    *from_list_array(batch["symbols"][chunk])
                ):
                    sums += np.vstack(count_fn(*segments))
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *sums[nonzero_rows].T.astype(np.float32)], ["row", *columns]
        )

    schema = ", ".join(["row long", *(f"{column} float" for column in columns)])
    aggregated = (
        sequences.mapInArrow(count_partition, schema)
        .groupBy("row")
        .sum(*columns)
        .toArrow()
    )
    totals = np.zeros(shape)
    totals[aggregated["row"].to_numpy()] = np.transpose(
        [column.to_numpy() for column in aggregated.columns[1:]]
    )
    return Hmm(totals[0], totals[1 : 1 + states], totals[1 + states :])


def _split_into_segments(
    symbols: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split sequences every ``SEGMENT_LENGTH`` symbols and yield the segments in bounded chunks."""
    segment_counts = -(-np.diff(offsets) // SEGMENT_LENGTH)
    bounds = np.append(
        np.repeat(offsets[:-1], segment_counts)
        + SEGMENT_LENGTH * concat_ranges(0, segment_counts),
        offsets[-1],
    )
    for chunk in chunk_slices(np.diff(bounds), 2 * _CHUNK_SYMBOLS):
        chunk_bounds = bounds[chunk.start : chunk.stop + 1]
        yield symbols[chunk_bounds[0] : chunk_bounds[-1]], chunk_bounds - chunk_bounds[
            0
        ]


def _initialize_counts(
    symbols: np.ndarray, offsets: np.ndarray, alphabet: int, states: int
) -> Hmm:
    """Build initial counts by assigning each segment to a state based on its most frequent symbol.

    This separates languages and text types immediately, whereas random initialization takes dozens
    of passes over the corpus to differentiate the states.
    """
    values, counts, value_offsets = count_values_per_list(symbols, offsets)
    top_symbols = values[
        np.lexsort((-counts, sizes_to_parent_indices(np.diff(value_offsets))))[
            value_offsets[:-1]
        ]
    ]
    segment_states = top_symbols % states
    sizes = np.diff(offsets)
    flat_indices = symbols.astype(np.intp) * states + np.repeat(segment_states, sizes)
    emission_counts = np.bincount(flat_indices, minlength=alphabet * states).reshape(
        alphabet, states
    )
    state_counts = emission_counts.sum(axis=0)
    transition_counts = state_counts[:, None] * (0.9 * np.eye(states) + 0.1 / states)
    return Hmm(
        np.bincount(segment_states, minlength=states),
        transition_counts,
        emission_counts,
    )


def _estimate_parameters(counts: Hmm) -> Hmm:
    """Normalize counts into probabilities (M-step), with smoothing to avoid zero likelihoods."""
    symbol_totals = counts.emission.sum(axis=1, keepdims=True) + 1
    emission = counts.emission + _EMISSION_PRIOR * symbol_totals / symbol_totals.mean()
    start = counts.start + 0.1
    transition = counts.transition + 0.1
    return Hmm(
        start / start.sum(),
        transition / transition.sum(axis=1, keepdims=True),
        emission / emission.sum(axis=0),
    )


def _pack_sequences(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return the sequence indices, longest first, and the active sequences' symbols per step."""
    sizes = np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")
    starts = offsets[order]
    active_counts = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
    return order, (
        symbols[step:].take(starts[:count]) for step, count in enumerate(active_counts)
    )
