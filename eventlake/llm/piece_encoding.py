"""SentencePiece encoding and decoding, with piece offsets into the original text."""

from array import array
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm import arrays
from eventlake.llm.blocks import Fields, sanitise_text, with_computed_fields
from eventlake.llm.byte_pairs import SegmentCache, merge
from eventlake.llm.piece_model import PieceModel, read_model
from eventlake.shipping import ship_library


def encode_texts(
    documents: DataFrame, model_path: str | None = None, *, round_trip: bool = False
) -> DataFrame:
    """Add SentencePiece token ``ids`` (without BOS or EOS) and byte ``offsets`` for each text.

    Piece ``n`` maps to UTF-8 bytes ``offsets[n]`` to ``offsets[n + 1]`` of the text before
    normalisation. When several pieces share a source span, as in byte fallback for an unknown
    character, the last gets the span and the others get empty spans. With ``round_trip``, the same
    pass also adds the ``decoded`` text.

    Null or empty texts have no ids and one offset. Long texts are never truncated. Every row is
    encoded independently and returned. Input columns are preserved unless overwritten by an output
    column of the same name.
    """
    model = read_model(model_path)

    def encode(texts: pa.Array) -> Fields:
        codec = _get_codec(model)
        ids, offsets = codec.encode(texts)
        return {
            "ids": ids,
            "offsets": offsets,
            "decoded": round_trip and codec.decode(ids),
        }

    schema = "ids array<int>, offsets array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return with_computed_fields(documents, [sanitise_text()], encode, schema)


def decode_ids(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, skipping null ids and treating null arrays as empty."""
    ship_library(df.sparkSession)
    model = read_model(model_path)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _get_codec(model).decode(ids)

    ids = F.coalesce(F.array_compact(F.col("ids").cast("array<int>")), F.array())
    return df.withColumn("decoded", decode(ids))


class _Codec:
    def __init__(self, content: bytes):
        self.model = PieceModel(content)
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.packed_ids = SegmentCache(self.pack_ids)

    def pack_ids(self, segment: str) -> bytes:
        piece_ends = merge(segment, self.model.ranks)[1]
        get_id = self.model.ids.get
        ids, start = array("i"), 0
        while start < len(piece_ends):
            piece, start = segment[start : piece_ends[start]], piece_ends[start]
            if (piece_id := get_id(piece)) is None:
                ids.extend(self.model.byte_ids[byte] for byte in piece.encode())
            else:
                ids.append(piece_id)
        return ids.tobytes()

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        normalised = self.model.normaliser(texts)
        segments, segment_bounds = self.model.segments(
            normalised.data, normalised.bounds
        )
        unique_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        packed = pa.array(
            list(map(self.packed_ids.__getitem__, unique_segments)), pa.large_binary()
        )
        data, packed_bounds = arrays.get_string_buffers(packed.take(segments.indices))
        ids = data.view(np.int32)
        bounds = packed_bounds[segment_bounds] // ids.itemsize

        # Pieces cover the normalised bytes contiguously, so cumulative lengths give their start offsets.
        starts = normalised.sources[
            arrays.lengths_to_offsets(self.model.lengths[ids])[:-1]
        ]
        offsets = np.insert(starts, bounds[1:], normalised.source_ends)
        offsets -= np.repeat(
            arrays.get_string_buffers(texts)[1][:-1].astype(np.int32),
            np.diff(bounds) + 1,
        )
        offset_bounds = bounds + np.arange(len(bounds))
        return arrays.to_list_array(ids, bounds), arrays.to_list_array(
            offsets, offset_bounds
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        values = ids.values.to_numpy()
        bounds = ids.offsets.to_pylist()
        texts = [
            self.decoder.decode(values[a:b].tolist()) or "" for a, b in pairwise(bounds)
        ]
        return pa.array(texts, pa.string())


@lru_cache(maxsize=1)
def _get_codec(model: bytes) -> _Codec:
    """Return one codec per Python worker, so cached BPE merges are reused across tasks."""
    return _Codec(model)
