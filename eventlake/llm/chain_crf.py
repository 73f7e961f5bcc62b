"""A linear-chain conditional random field (CRF) with boolean labels.

Based on Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001). A label sequence's score
is the sum of the weighted features at every position labelled true, plus a transition weight for
each pair of consecutive labels.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with per-feature ``weights`` and ``transitions`` indexed by previous and next label."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence using Viterbi. Ties resolve to true."""
        emission_scores = (features @ self.weights).tolist()
        (false_to_false, false_to_true), (true_to_false, true_to_true) = (
            self.transitions.tolist()
        )
        labels = []
        for start, end in pairwise(bounds.tolist()):
            if start == end:
                continue
            best_false = 0.0
            best_true = emission_scores[start]
            backpointers = []
            for emission_score in emission_scores[start + 1 : end]:
                false_scores = best_false + false_to_false, best_true + true_to_false
                true_scores = best_false + false_to_true, best_true + true_to_true
                backpointers.append(
                    (
                        false_scores[1] >= false_scores[0],
                        true_scores[1] >= true_scores[0],
                    )
                )
                best_false = max(false_scores)
                best_true = max(true_scores) + emission_score
            path = [best_true >= best_false]
            for backpointer in reversed(backpointers):
                path.append(backpointer[path[-1]])
            labels += reversed(path)
        return np.array(labels, bool)


def fit_chain_crf(
    features: np.ndarray,
    labels: np.ndarray,
    bounds: np.ndarray,
    *,
    l2_penalty: float = 1.0,
    num_iterations: int = 120,
) -> ChainCrf:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood.

    The regularisation term is ``l2_penalty`` times half the sum of squared weights. Uses Rprop: each
    weight has its own step size, which grows while its gradient keeps the same sign. With no
    training examples, all weights are zero and the model always predicts true.
    """
    params = np.zeros(features.shape[1] + 4)
    step_sizes = np.full(len(params), 0.1)
    prev_signs = np.zeros(len(params))
    for _ in range(num_iterations):
        model = ChainCrf(params[:-4], params[-4:].reshape(2, 2))
        signs = np.sign(
            log_likelihood_gradient(model, features, labels, bounds)
            - l2_penalty * params
        )
        sign_changed = signs * prev_signs < 0
        step_sizes = np.minimum(
            step_sizes * np.where(sign_changed, 0.5, 1 + 0.2 * (signs == prev_signs)), 1
        )
        prev_signs = np.where(sign_changed, 0, signs)
        params = params + prev_signs * step_sizes
    return ChainCrf(params[:-4], params[-4:].reshape(2, 2))


def log_likelihood_gradient(
    model: ChainCrf, features: np.ndarray, labels: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return observed minus expected counts for the feature weights, then the transitions.

    The forward-backward passes are vectorised across sequences, one time step at a time.
    """
    lengths = np.diff(bounds)
    step_indices = [
        bounds[:-1][lengths > step] + step for step in range(1, lengths.max(initial=0))
    ]
    p_true = 0.5 + 0.5 * np.tanh(np.clip(features @ model.weights, -30, 30) / 2)
    emissions = np.stack([1 - p_true, p_true])
    transitions = np.exp(model.transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for idx in step_indices:
        forward[:, idx] = _normalise_columns(
            transitions.T @ forward[:, idx - 1] * emissions[:, idx]
        )
    for idx in reversed(step_indices):
        backward[:, idx - 1] = _normalise_columns(
            transitions @ (backward[:, idx] * emissions[:, idx])
        )

    next_idx = np.concatenate([bounds[:0], *step_indices])
    alpha = forward[:, next_idx - 1]
    weighted_beta = (backward * emissions)[:, next_idx]
    expected = transitions * (
        alpha / (alpha * (transitions @ weighted_beta)).sum(axis=0) @ weighted_beta.T
    )
    observed = np.bincount(2 * labels[next_idx - 1] + labels[next_idx], minlength=4)
    residuals = labels - _normalise_columns(forward * backward)[1]
    return np.concatenate([residuals @ features, observed - expected.ravel()])


def _normalise_columns(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=0)
