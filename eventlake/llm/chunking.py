"""Content-defined text chunking with a gear rolling hash.

Uses the hash from Xia et al., "FastCDC" (2016), computed over the bytes of the words. A chunk
boundary follows each word with the minimum hash in some window of words, as in Schleimer et al.,
"Winnowing" (2003). A boundary depends only on its window, so an insertion moves only nearby
boundaries. Unlike bit-mask chunking, this also bounds the chunk length, which guarantees that all
occurrences of a sufficiently long passage share at least one chunk.
"""

import numpy as np
import pyarrow as pa

from eventlake.llm import arrays
from eventlake.llm.words import Words

# Each byte shifts the 32-bit hash by four bits, so the hash depends on only the last eight bytes.
_SHIFT = 4
_HASH_WINDOW_BYTES = 8
_GEAR_TABLE = arrays.mix64(np.arange(256)).astype(np.uint32)

MIN_PASSAGE_WORDS = 2 * _HASH_WINDOW_BYTES


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 4) + gear[byte]`` at every byte position, vectorised."""
    hashes = _GEAR_TABLE.take(data)
    span = 1
    while span < _HASH_WINDOW_BYTES:
        hashes[span:] += hashes[:-span] << np.uint32(_SHIFT * span)
        span *= 2
    return hashes


class Chunks:
    """Chunks sized so that all copies of a passage of ``passage_words`` words share a chunk.

    ``starts`` and ``ends`` index into ``words``, and ``bounds`` holds each text's chunk offsets.
    A chunk too short to be distinctive is extended into the next one, or dropped at the end of a
    text. Whitespace is ignored.

    The boundaries around one word near the middle of a passage depend only on that passage. The
    chunk between them, the passage's anchor, is therefore identical in every copy.
    """

    def __init__(self, texts: pa.Array, passage_words: int):
        self.words = words = Words(texts)
        window = (passage_words - _HASH_WINDOW_BYTES + 1) // 2
        self._passage_words = passage_words
        self._middle = window + _HASH_WINDOW_BYTES - 1

        data, word_bounds = arrays.get_string_buffers(words.strings)
        window_minima = gear_hashes(data)[word_bounds[1:] - 1].astype(
            np.uint64
        ) << np.uint64(32)
        window_minima |= np.arange(len(words), dtype=np.uint64)
        span = 1
        while span < window:
            step = min(span, window - span)
            window_minima = np.minimum(window_minima[:-step], window_minima[step:])
            span += step

        # Skip the first words of each text, whose hashes still depend on the previous text.
        selected_minima = window_minima[
            words.windows(window + _HASH_WINDOW_BYTES - 1) + _HASH_WINDOW_BYTES - 1
        ]
        is_boundary = np.zeros(len(words) + 1, bool)
        is_boundary[(selected_minima & np.uint64(0xFFFFFFFF)).view(np.int64) + 1] = True
        is_boundary[words.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        ends = np.maximum(boundaries[1:], boundaries[:-1] + window // 2)
        in_bounds = ends <= words.bounds[words.rows[starts] + 1]
        self.starts = starts[in_bounds]
        self.ends = ends[in_bounds]
        self._next_cuts = boundaries[1:][in_bounds]
        self.rows = words.rows[self.starts]
        self.bounds = np.searchsorted(self.starts, words.bounds)

    def digests(self) -> np.ndarray:
        return arrays.span_hashes(self.words.hashes, self.starts, self.ends).view(
            np.int64
        )

    def stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the word span covering all passages each chunk anchors; start == end if none."""
        text_bounds = self.words.bounds
        width = self._passage_words
        starts = np.maximum(self.starts - self._middle, text_bounds[self.rows])
        ends = np.minimum(
            self._next_cuts - 1 - self._middle + width, text_bounds[self.rows + 1]
        )
        return starts, np.where(ends - starts >= width, ends, starts)
