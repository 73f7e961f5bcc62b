"""Vectorised word tokenisation and byte category counts for a batch of texts."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from eventlake.llm import arrays


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table of the byte values that match ``pattern``."""
    return np.array([bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256)])


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
# ASCII letters and digits, plus all non-ASCII characters.
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")

# Order matters: each byte is assigned to the first matching category.
_BYTE_CATEGORIES = {
    "space": rb"[\x20\x09-\x0D]",
    "continuation": rb"[\x80-\xBF]",
    "lower": rb"[a-z\xC0-\xFF]",
    "upper": rb"[A-Z]",
    "digit": rb"[0-9]",
    "symbol": rb"[#*$%&|<>]",
    "stop": rb"[.,;:]",
    "other": rb"[\x00-\xFF]",
}
_BYTE_TO_CATEGORY = np.argmax(
    [byte_class(pattern) for pattern in _BYTE_CATEGORIES.values()], axis=0
)


def _translate(data: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    """Map bytes through a 256-entry uint8 lookup table, several times faster than indexing."""
    return np.frombuffer(
        data.tobytes().translate(lookup.astype(np.uint8).tobytes()), np.uint8
    )


class Words:
    """A batch of texts tokenised into words, defined as maximal runs of ``word_bytes``.

    ``data`` holds the newline-terminated texts at the offsets in ``text_bounds``. ``starts`` and
    ``ends`` are each word's byte offsets in ``data``, and ``bounds`` are each text's word offsets.
    """

    def __init__(
        self, texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False
    ):
        texts = pc.ascii_lower(texts) if lower else texts
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()), "", "\n"
        )
        self.data, self.text_bounds = arrays.get_string_buffers(terminated_texts)
        self.in_word = _translate(self.data, word_bytes).view(bool)
        word_boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = word_boundaries[::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return arrays.offsets_to_row_indices(self.bounds)

    @cached_property
    def strings(self) -> pa.Array:
        return arrays.to_string_array(
            self.data[self.in_word], arrays.lengths_to_offsets(self.ends - self.starts)
        )

    @cached_property
    def encoded(self) -> pa.DictionaryArray:
        return self.strings.dictionary_encode()

    @cached_property
    def codes(self) -> np.ndarray:
        """The dictionary index of each word, valid only within this batch."""
        return self.encoded.indices.to_numpy().astype(np.int64)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, stable across batches."""
        vocabulary = self.encoded.dictionary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            self.codes
        ]

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every n-gram of ``width`` words within a single text."""
        first_word_indices = self.bounds[:-1]
        return arrays.concat_ranges(
            first_word_indices,
            first_word_indices + np.maximum(self.counts - width + 1, 0),
        )

    def repeated(self, width: int) -> np.ndarray:
        """Return a mask of the words covered by an n-gram that repeats within the same text."""
        starts = self.windows(width)
        keys = arrays.span_hashes(arrays.mix64(self.codes), starts, starts + width)
        keys = arrays.mix64(keys) + self.rows[starts].astype(np.uint64)
        order = np.argsort(keys)
        duplicate_indices = np.flatnonzero(~arrays.change_mask(keys[order]))
        duplicate_starts = starts[
            order[np.concatenate([duplicate_indices - 1, duplicate_indices])]
        ]
        return arrays.ranges_to_mask(
            duplicate_starts, duplicate_starts + width, len(self)
        )

    def byte_kinds(self, bounds: np.ndarray) -> dict[str, np.ndarray]:
        """Count bytes by category between consecutive ``bounds``, which must span all of ``data``."""
        n_rows = len(bounds) - 1
        n_categories = len(_BYTE_CATEGORIES)
        bins = np.repeat(np.arange(n_rows) * n_categories, np.diff(bounds))
        bins += _translate(self.data, _BYTE_TO_CATEGORY)
        return dict(
            zip(
                _BYTE_CATEGORIES,
                np.bincount(bins, minlength=n_rows * n_categories)
                .reshape(n_rows, n_categories)
                .T,
            )
        )

    def byte_spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Convert sorted word ranges to lists of ``start`` and ``end`` byte offsets in each text."""
        text_offsets = self.text_bounds[self.rows[starts]]
        spans = arrays.to_struct_array(
            start=self.starts[starts] - text_offsets,
            end=self.ends[ends - 1] - text_offsets,
        )
        return arrays.to_list_array(spans, np.searchsorted(starts, self.bounds))
