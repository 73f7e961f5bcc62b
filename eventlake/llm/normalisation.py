"""Batched SentencePiece normalisation that tracks the source offset of every output byte."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from eventlake.llm import arrays

# SentencePiece's whitespace marker. Occurrences in the input text are treated as spaces.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_SPACE = ord(" ")


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


class Aligned(NamedTuple):
    """Normalised texts with byte offsets into the concatenated original texts.

    ``sources`` maps each byte of ``data`` to the start offset of its source characters.
    ``source_starts`` and ``source_ends`` delimit each original text, excluding trimmed spaces.
    """

    data: np.ndarray
    bounds: np.ndarray
    sources: np.ndarray
    source_starts: np.ndarray
    source_ends: np.ndarray

    def without(self, indices: np.ndarray) -> "Aligned":
        """Drop the bytes at ``indices``, which must be sorted."""
        if not len(indices):
            return self
        data = np.delete(self.data, indices)
        sources = np.delete(self.sources, indices)
        bounds = self.bounds - np.searchsorted(indices, self.bounds)
        return self._replace(data=data, bounds=bounds, sources=sources)


class Normaliser:
    """Applies a model's precompiled character map, then normalises whitespace.

    The map contains the size of a double-array trie, the trie itself, and the null-terminated
    replacement strings its leaves point to. An empty map performs no replacements.
    """

    def __init__(self, character_map: bytes, leading_space: bool, squeeze_spaces: bool):
        trie_size = int.from_bytes(character_map[:4], "little")
        self.units = np.frombuffer(character_map[4 : 4 + trie_size], "<u4").astype(
            np.int64
        )
        self.replacements = np.frombuffer(character_map[4 + trie_size :], np.uint8)
        self.leading_space = leading_space
        self.squeeze_spaces = squeeze_spaces

    def __call__(self, texts: pa.Array) -> Aligned:
        text = self._rewritten(*arrays.get_string_buffers(texts))
        if self.squeeze_spaces:
            text = _strip_trailing_spaces(_replace_space_marks(_collapse_spaces(text)))
            is_non_empty = np.diff(text.bounds) > 0
        else:
            text = _replace_space_marks(text)
            is_non_empty = text.source_starts < text.source_ends
        return _add_leading_space(text, is_non_empty) if self.leading_space else text

    def _rewritten(self, data: np.ndarray, bounds: np.ndarray) -> Aligned:
        sources = np.arange(len(data), dtype=np.int32)
        continuation_indices = np.flatnonzero(~is_utf8_start_byte(data))
        for _ in range(3):
            sources[continuation_indices] = sources[continuation_indices - 1]
        starts, ends, replacement_offsets = self._longest_prefixes(data, bounds)
        if not len(starts) and not self.squeeze_spaces:
            return Aligned(data, bounds, sources, bounds[:-1], bounds[1:])

        terminators = np.flatnonzero(self.replacements == 0)
        read_offsets = np.arange(len(data))
        sizes = np.ones(len(data), np.int64)
        sizes[arrays.concat_ranges(starts, ends)] = 0
        sizes[starts] = (
            terminators[np.searchsorted(terminators, replacement_offsets)]
            - replacement_offsets
        )
        read_offsets[starts] = len(data) + replacement_offsets
        rewritten = np.concatenate([data, self.replacements])[
            arrays.concat_ranges(read_offsets, read_offsets + sizes)
        ]

        is_space = np.append(data == _SPACE, False)
        maps_to_space = (sizes[starts] == 1) & (
            self.replacements[replacement_offsets] == _SPACE
        )
        is_space[arrays.concat_ranges(starts, ends)] = np.repeat(
            maps_to_space, ends - starts
        )
        non_space_indices = np.flatnonzero(~is_space)
        source_starts = (
            non_space_indices[np.searchsorted(non_space_indices, bounds)]
            if self.squeeze_spaces
            else bounds
        )
        new_bounds = arrays.lengths_to_offsets(sizes)[bounds]
        return Aligned(
            rewritten,
            new_bounds,
            np.repeat(sources, sizes),
            source_starts[:-1],
            bounds[1:],
        )

    def _longest_prefixes(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the start, end and replacement offset of each leftmost-longest rule match.

        The trie is traversed from all character positions at once, one byte per iteration.
        """
        if not len(self.units):
            return np.zeros((3, 0), np.int64)
        starts = np.flatnonzero(is_utf8_start_byte(data))
        text_ends = bounds[np.searchsorted(bounds, starts, side="right")]
        matches = np.stack([starts, starts, starts])
        active, positions = np.arange(len(starts)), starts
        nodes = np.full(len(starts), _child_offsets(self.units[0]))
        while len(active):
            nodes = nodes ^ data[positions]
            units = self.units[nodes]
            has_transition = units & 0x800000FF == data[positions]
            active = active[has_transition]
            positions = positions[has_transition] + 1
            units = units[has_transition]
            nodes = nodes[has_transition] ^ _child_offsets(units)
            has_leaf = units & 0x100 != 0
            matches[1:, active[has_leaf]] = (
                positions[has_leaf],
                self.units[nodes[has_leaf]] & 0x7FFFFFFF,
            )
            in_bounds = positions < text_ends[active]
            active = active[in_bounds]
            positions = positions[in_bounds]
            nodes = nodes[in_bounds]

        matches = matches[:, matches[1] > matches[0]]
        keep_mask = np.ones(matches.shape[1], bool)
        for i in np.flatnonzero(matches[1, :-1] > matches[0, 1:]):
            if keep_mask[i]:
                keep_mask[i + 1 : np.searchsorted(matches[0], matches[1, i])] = False
        return matches[:, keep_mask]


def _child_offsets(units: np.ndarray) -> np.ndarray:
    """Decode the offset from each trie unit to its children."""
    return (units >> 10) << ((units & 0x200) >> 6)


def _collapse_spaces(text: Aligned) -> Aligned:
    """Strip leading spaces and collapse consecutive spaces into one."""
    is_space = text.data == _SPACE
    drop_if_space = np.append(True, is_space)
    drop_if_space[text.bounds] = True
    return text.without(np.flatnonzero(is_space & drop_if_space[:-1]))


def _replace_space_marks(text: Aligned) -> Aligned:
    first, second, third = SPACE_MARK.encode()
    mark_starts = np.flatnonzero(text.data == first)
    mark_starts = mark_starts[
        (text.data[mark_starts + 1] == second) & (text.data[mark_starts + 2] == third)
    ]
    data = text.data.copy()
    data[mark_starts] = _SPACE
    return text._replace(data=data).without(
        arrays.concat_ranges(mark_starts + 1, mark_starts + 3)
    )


def _strip_trailing_spaces(text: Aligned) -> Aligned:
    starts, ends = arrays.find_runs(text.data == _SPACE, text.bounds)
    row_indices = np.searchsorted(text.bounds, starts, side="right") - 1
    is_trailing = ends == text.bounds[row_indices + 1]
    source_ends = text.source_ends.copy()
    source_ends[row_indices[is_trailing]] = text.sources[starts[is_trailing]]
    return text._replace(source_ends=source_ends).without(
        arrays.concat_ranges(starts[is_trailing], ends[is_trailing])
    )


def _add_leading_space(text: Aligned, is_non_empty: np.ndarray) -> Aligned:
    starts = text.bounds[:-1][is_non_empty]
    return text._replace(
        data=np.insert(text.data, starts, _SPACE),
        bounds=text.bounds + arrays.lengths_to_offsets(is_non_empty),
        sources=np.insert(text.sources, starts, text.source_starts[is_non_empty]),
    )
