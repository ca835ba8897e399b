"""Viterbi decoding, vectorized across all sentences in a batch."""

import numpy as np


def viterbi_decode(
    states: np.ndarray,
    emissions: np.ndarray,
    n_candidates: np.ndarray,
    n_tokens: np.ndarray,
    transitions: np.ndarray,
) -> np.ndarray:
    """Return, for each token, the index of the candidate on its sentence's highest-scoring path.

    Scores accumulate backwards, so ties resolve to the earlier candidate at the first token where
    paths differ. Each step processes one token of every sentence that is long enough.

    Args:
        states: the state of each candidate, flattened across all tokens.
        emissions: the emission score of each candidate.
        n_candidates: the number of candidates per token, at least one.
        n_tokens: the number of tokens per sentence.
        transitions: the transition scores, indexed by ``[from_state, to_state]``.
    """
    is_valid = np.arange(n_candidates.max(initial=1)) < n_candidates[:, None]
    lattice = np.zeros(is_valid.shape, int)
    scores = np.full(is_valid.shape, -np.inf)
    lattice[is_valid], scores[is_valid] = states, emissions
    sentence_starts = (np.cumsum(n_tokens) - n_tokens)[np.argsort(-n_tokens)]
    n_active = len(n_tokens) - np.cumsum(np.bincount(n_tokens))[1:-1]

    successors = np.zeros_like(lattice)
    for step in reversed(range(len(n_active))):
        pos = sentence_starts[: n_active[step]] + step
        next_scores = (
            transitions[lattice[pos, :, None], lattice[pos + 1, None]]
            + scores[pos + 1, None]
        )
        successors[pos] = next_scores.argmax(axis=2)
        scores[pos] += next_scores.max(axis=2)

    best_path = scores.argmax(axis=1)
    for step, count in enumerate(n_active):
        pos = sentence_starts[:count] + step
        best_path[pos + 1] = successors[pos, best_path[pos]]
    return best_path
