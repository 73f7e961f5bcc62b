"""SetSketch: one-byte registers, mergeable like HyperLogLog and locality-sensitive like MinHash.

Based on Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021). Each element
draws an exponentially distributed value per register. A register stores the minimum, quantised on
a logarithmic scale where smaller values map to higher levels. The sketch of a union is therefore
the register-wise maximum of the sketches.
"""

import numpy as np

from eventlake.llm import arrays

# Eight levels per doubling. At this rate, 255 levels cover sets of 1 to ten million elements.
# In larger sets more registers saturate, which only increases the collision rate.
BASE = 2 ** (1 / 8)
RATE = 12.0

_POINTS_PER_PASS = 1 << 14


def compute_sketches(elements: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Compute a row of ``size`` registers per set of 64-bit elements, all zero for an empty set.

    Each element's values are generated in ascending order with exponential spacings and assigned to
    random registers. An element can therefore stop early once it exceeds all of its set's minima,
    which happens immediately in a large set.
    """
    minima = np.full((len(bounds) - 1, size), np.inf)
    states = arrays.mix64(elements)
    set_indices = arrays.offsets_to_row_indices(bounds)
    last_points = np.zeros(len(states))
    while len(states):
        steps = min(max(_POINTS_PER_PASS // len(states), 1), size)
        counters = (
            states
            + arrays.GOLDEN_GAMMA * np.arange(1, steps + 1, dtype=np.uint64)[:, None]
        )
        draws = arrays.mix64(counters)
        uniform = ((draws >> np.uint64(32)).view(np.int64) + 0.5) / 2**32
        registers = ((draws & np.uint64(0xFFFFFFFF)).view(np.int64) * size) >> 32
        spacings = np.log(uniform) / (-RATE * size)
        points = last_points + (spacings.cumsum(axis=0) if steps > 1 else spacings)
        np.minimum.at(
            minima.ravel(), (set_indices * size + registers).ravel(), points.ravel()
        )
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_indices])
        states = counters[-1][active]
        set_indices = set_indices[active]
        last_points = points[-1][active]
    return np.clip(np.floor(1 - np.log(minima) / np.log(BASE)), 0, 255).astype(np.uint8)


def estimate_similarity(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity of each pair of sketches.

    Set sizes must be known and non-zero. The counts of higher, lower and equal registers follow a
    multinomial distribution. Its log-likelihood is concave in the similarity, so ternary search
    finds the maximum.
    """
    n_higher = (left > right).sum(axis=1)
    n_lower = (left < right).sum(axis=1)
    outcome_counts = np.stack([n_higher, n_lower, left.shape[1] - n_higher - n_lower])
    size_ratios = np.stack([left_sizes, right_sizes]) / (left_sizes + right_sizes)

    def log_likelihood(similarity: np.ndarray) -> np.ndarray:
        p_unequal = -np.log1p(
            -(size_ratios - size_ratios[::-1] * similarity) * (1 - 1 / BASE)
        ) / np.log(BASE)
        probabilities = np.vstack([p_unequal, 1 - p_unequal.sum(axis=0)])
        return (outcome_counts * np.log(np.maximum(probabilities, 1e-300))).sum(axis=0)

    low = np.zeros(len(left))
    high = size_ratios.min(axis=0) / size_ratios.max(axis=0)
    for _ in range(24):
        third = (high - low) / 3
        increasing = log_likelihood(low + third) < log_likelihood(high - third)
        low = np.where(increasing, low + third, low)
        high = np.where(increasing, high, high - third)
    return (low + high) / 2
