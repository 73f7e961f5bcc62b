"""Suffix array construction and binary search over a sequence of small integers."""

import numpy as np

from eventlake.llm import arrays


class SuffixArray:
    """A suffix array over ``tokens``; ``order`` holds the start positions of the sorted suffixes.

    Tokens must be non-negative, and the last token must be a unique sentinel.
    """

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.order = _sort_suffixes(tokens)

    def narrow(
        self, low: np.ndarray, high: np.ndarray, depth: int, next_tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Narrow ranges with a common ``depth``-token prefix to the matches for ``next_tokens``."""
        # Search both bounds of all ranges at once: a token's upper bound is the lower bound of
        # token + 1.
        targets = np.concatenate([next_tokens, next_tokens + 1])
        low = np.concatenate([low, low])
        high = np.concatenate([high, high])
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) >> 1
            is_less = self.tokens[self.order[middle] + depth] < targets[active]
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
        return low[: len(next_tokens)], low[len(next_tokens) :]


def _sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties (Larsson and Sadakane, 2007).

    The initial sort key packs as many tokens as fit into one integer, up to four.
    """
    bits_per_token = max(int(tokens.max(initial=0)).bit_length(), 1)
    depth = min(63 // bits_per_token, 4)
    keys = np.zeros(len(tokens), np.int64)
    padded = np.append(tokens, np.zeros(depth, np.int64))
    for offset in range(depth):
        keys = keys << bits_per_token | padded[offset : offset + len(tokens)]

    order = np.arange(len(tokens))
    ranks = np.empty(len(tokens), np.int64)
    tied = order.copy()
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied[key_order]]
        is_group_start = arrays.change_mask(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = ranks[order[tied]] << 32 | ranks[order[tied] + depth]
        depth *= 2
    return order
