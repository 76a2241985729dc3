"""A linear-chain conditional random field with two states (Lafferty et al., 2001).

Each position has named features, whose weights sum to the emission score of state 1, and a transition type, which
selects the matrix of transition scores from the previous position.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np

from tablecast.llm.arrays import sizes_to_offsets, offsets_to_group_ids
from tablecast.llm.descent import Parameters, adam

Position = tuple[Sequence[str], int]

TRAINING_CHAIN_LENGTH = 128


@dataclass(frozen=True)
class ChainCrf:
    weights: dict[str, float]
    transitions: list[list[list[float]]]

    @classmethod
    def fit(
        cls,
        chains: Sequence[Sequence[tuple[Position, bool]]],
        num_transition_types: int,
        num_steps: int = 150,
        penalty: float = 1e-4,
    ) -> "ChainCrf":
        """Maximize the regularized conditional likelihood on chains chunked to :data:`TRAINING_CHAIN_LENGTH`."""
        chunks = [
            chunk for chain in chains for chunk in batched(chain, TRAINING_CHAIN_LENGTH)
        ]
        if not chunks:
            return cls({}, np.zeros((num_transition_types, 2, 2)).tolist())
        positions, labels = zip(
            *(labeled_position for chunk in chunks for labeled_position in chunk),
            strict=True
        )
        offsets = sizes_to_offsets([len(chunk) for chunk in chunks])
        states = np.array(labels, int)
        transition_types = np.array(
            [transition_type for _, transition_type in positions]
        )
        vocab = {}
        feature_ids = np.array(
            [
                vocab.setdefault(name, len(vocab))
                for names, _ in positions
                for name in names
            ]
        )
        position_ids = offsets_to_group_ids(
            sizes_to_offsets([len(names) for names, _ in positions])
        )
        non_start_indices = np.setdiff1d(np.arange(len(states)), offsets)

        def compute_gradient(params: Parameters) -> Parameters:
            emissions = np.bincount(
                position_ids, params["weights"][feature_ids], len(states)
            )
            node_marginals, edge_marginals = compute_marginals(
                emissions, params["transitions"][transition_types], offsets
            )
            edge_marginals[
                non_start_indices,
                states[non_start_indices - 1],
                states[non_start_indices],
            ] -= 1
            return {
                "weights": np.bincount(
                    feature_ids, (node_marginals - states)[position_ids]
                )
                / len(states),
                "transitions": np.tensordot(
                    np.eye(num_transition_types)[:, transition_types],
                    edge_marginals,
                    axes=1,
                )
                / len(states),
            }

        initial_params = {
            "weights": np.zeros(len(vocab)),
            "transitions": np.zeros((num_transition_types, 2, 2)),
        }
        fitted = adam(
            initial_params, compute_gradient, num_steps, rate=0.2, penalty=penalty
        )
        return cls(
            dict(zip(vocab, fitted["weights"].tolist(), strict=True)),
            fitted["transitions"].tolist(),
        )

    def decode(self, chain: Sequence[Position]) -> list[bool]:
        """Return the most likely states using Viterbi. Unknown features have zero weight; ties resolve to state 0."""
        score_0, score_1, backpointers = 0.0, 0.0, []
        for feature_names, transition_type in chain:
            (trans_00, trans_01), (trans_10, trans_11) = (
                self.transitions[transition_type] if backpointers else ((0, 0), (0, 0))
            )
            backpointers.append(
                (
                    score_1 + trans_10 > score_0 + trans_00,
                    score_1 + trans_11 > score_0 + trans_01,
                )
            )
            emission = sum(self.weights.get(name, 0.0) for name in feature_names)
            score_0, score_1 = (
                max(score_0 + trans_00, score_1 + trans_10),
                max(score_0 + trans_01, score_1 + trans_11) + emission,
            )
        states = [score_1 > score_0]
        for backpointer in reversed(backpointers):
            states.append(backpointer[states[-1]])
        return states[-2::-1] if backpointers else []


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run batched forward-backward, returning P(state 1) per position and state-pair marginals per transition."""
    log_potentials = transitions + np.outer(emissions, (0, 1))[:, None, :]
    forward = np.outer(emissions, (0.0, 1.0))
    backward = np.zeros((len(emissions), 2))
    chain_lengths = np.diff(offsets)
    rows_by_timestep = [
        offsets[:-1][chain_lengths > timestep] + timestep
        for timestep in range(1, chain_lengths.max())
    ]
    for rows in rows_by_timestep:
        path_scores = forward[rows - 1, :, None] + log_potentials[rows]
        forward[rows] = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
    log_z = np.logaddexp(*forward[offsets[1:] - 1].T)[offsets_to_group_ids(offsets)]
    edge_marginals = np.zeros_like(log_potentials)
    for rows in reversed(rows_by_timestep):
        path_scores = log_potentials[rows] + backward[rows, None, :]
        backward[rows - 1] = np.logaddexp(path_scores[:, :, 0], path_scores[:, :, 1])
        edge_marginals[rows] = np.exp(
            forward[rows - 1, :, None] + path_scores - log_z[rows, None, None]
        )
    return np.exp(forward[:, 1] + backward[:, 1] - log_z), edge_marginals
