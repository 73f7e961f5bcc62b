"""Count tokens without materialising them, by subtracting BPE merges from the initial symbols."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from eventlake.llm import arrays
from eventlake.llm.blocks import Fields, sanitise_text, with_computed_fields
from eventlake.llm.byte_pairs import SegmentCache, merge
from eventlake.llm.piece_model import PieceModel, read_model


def count_tokens(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` (the SentencePiece count, excluding BOS and EOS).

    Special token names are treated as plain text. Null and empty texts count as 0, and long texts
    are never truncated. Rows are counted independently. All rows and columns are preserved, except
    that existing ``n_bytes`` and ``n_tokens`` columns are replaced.
    """
    model = read_model(model_path)
    schema = "n_bytes long, n_tokens long"
    return with_computed_fields(
        documents,
        [sanitise_text()],
        lambda texts: _get_token_counter(model)(texts),
        schema,
    )


class _TokenCounter:
    def __init__(self, model: PieceModel):
        self.model = model
        self.counts = SegmentCache(self.count)
        self.alphabet = frozenset(piece for piece in model.ids if len(piece) == 1)

    def count(self, segment: str) -> int:
        n_symbols = len(segment)
        if not self.alphabet.issuperset(segment):
            # Out-of-vocabulary characters fall back to bytes, which are never merged.
            n_symbols = sum(
                1 if char in self.alphabet else len(char.encode()) for char in segment
            )
        return n_symbols - merge(segment, self.model.ranks)[0]

    def __call__(self, texts: pa.Array) -> Fields:
        normalised = self.model.normaliser(texts)
        segments, bounds = self.model.segments(normalised.data, normalised.bounds)
        distinct_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(map(self.counts.__getitem__, distinct_segments), np.int64)
        return {
            "n_bytes": pc.binary_length(texts).cast(pa.int64()),
            "n_tokens": arrays.sums(counts[segments.indices.to_numpy()], bounds),
        }


@lru_cache(maxsize=1)
def _get_token_counter(model: bytes) -> _TokenCounter:
    """Return one counter per Python worker, so its segment cache is reused across tasks."""
    return _TokenCounter(PieceModel(model))
