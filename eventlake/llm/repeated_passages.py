"""Deduplicate passages across documents, keeping the copy in the earliest document.

1. Split texts into content-defined chunks and shuffle only their digests.
2. Anchor every window of ``min_words`` words to one chunk, which is the same in all of its copies.
   Only chunks shared across documents then matter, each with the word span its windows cover.
3. If an earlier document contains the identical span, mark all of its windows as duplicates.
4. Compare the remaining spans (e.g. at the edges of a copy) window by window against all documents
   that contain the chunk in a different context. The lowest document id keeps each window.
5. Remove the words covered by duplicate windows.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm import arrays
from eventlake.llm.blocks import (
    Fields,
    join_null_safe,
    join_skewed_aggregate,
    sanitise_text,
    with_computed_fields,
)
from eventlake.llm.chunking import MIN_PASSAGE_WORDS, Chunks
from eventlake.session import materialise

# The variant distinguishes different texts that share an id.
_DOCUMENT_KEY = ["doc_id", "variant"]


def remove_repeated_passages(documents: DataFrame, *, min_words: int = 50) -> DataFrame:
    """Remove passages of ``min_words`` or more words that appear in a document with a lower id.

    Words must match exactly; whitespace between them is ignored. The first document keeps its copy,
    and repetition within a document is not removed. For every row, returns ``doc_id``, the
    remaining ``text``, ``removed`` (``start`` and exclusive ``end`` as UTF-8 byte offsets into the
    original) and ``n_removed_words``. Other columns are dropped.

    Null and empty texts are unchanged, and long texts are never truncated. Rows with the same id
    rank equally, so duplicate rows get identical results. Null ids sort last. Empty input produces
    empty output.
    """
    if min_words < MIN_PASSAGE_WORDS:
        raise ValueError(f"min_words must be at least {MIN_PASSAGE_WORDS}")
    texts = documents.select("doc_id", F.col("text").cast("string"))
    texts = texts.withColumn("variant", F.hash("text"))
    shared_chunks = _find_shared_chunks(texts, min_words)
    duplicate_spans = shared_chunks.filter(~_is_first_document()).select(
        *_DOCUMENT_KEY, "place"
    )
    # The first document to contain a window is also the first to contain its enclosing span.
    first_spans = shared_chunks.filter(_is_first_document()).select(
        *_DOCUMENT_KEY, "place", "digest"
    )
    candidates = join_skewed_aggregate(
        first_spans, _find_first_documents(first_spans).select("digest"), "digest"
    )
    duplicate_windows = _find_repeated_windows(texts, candidates, min_words)

    duplicates = duplicate_spans.unionByName(
        duplicate_windows, allowMissingColumns=True
    )
    duplicates_by_text = duplicates.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_set("place").alias("places"), F.collect_set("start").alias("starts")
    )
    affected_text = F.when(F.col("places").isNotNull(), sanitise_text()).otherwise("")
    deduplicated = with_computed_fields(
        join_null_safe(texts, duplicates_by_text, _DOCUMENT_KEY, "left"),
        [affected_text, F.col("places"), F.col("starts")],
        partial(_remove_spans, min_words=min_words),
        "rest string, removed array<struct<start: long, end: long>>, n_removed_words long",
    )
    text = F.when(F.col("n_removed_words") > 0, F.col("rest")).otherwise(F.col("text"))
    return deduplicated.select(
        "doc_id", text.alias("text"), "removed", "n_removed_words"
    )


def _is_first_document() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("first_id"))


def _find_first_documents(occurrences: DataFrame) -> DataFrame:
    """Return each ``digest`` found in multiple documents, with their lowest id as ``first_id``."""
    digest_stats = occurrences.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"),
        F.expr("min(doc_id) != max(doc_id) OR any(doc_id IS NULL) AS several"),
    )
    return digest_stats.filter("several AND first_id IS NOT NULL").drop("several")


def _find_shared_chunks(texts: DataFrame, min_words: int) -> DataFrame:
    """Find anchors shared across documents: ``place``, ``digest`` and the span's ``first_id``."""

    def hash_chunks(block: pa.Array) -> Fields:
        chunks = Chunks(block, min_words)
        starts, ends = chunks.stretches()
        span_hashes = arrays.span_hashes(chunks.words.hashes, starts, ends).view(
            np.int64
        )
        return {
            "digests": arrays.to_list_array(chunks.digests(), chunks.bounds),
            "stretches": arrays.to_list_array(
                pa.array(span_hashes, mask=starts == ends), chunks.bounds
            ),
        }

    hashed = with_computed_fields(
        texts,
        [sanitise_text()],
        hash_chunks,
        "digests array<long>, stretches array<long>",
    )
    hashed = materialise(hashed.drop("text"))
    exploded_chunks = F.posexplode(F.arrays_zip("digests", "stretches")).alias(
        "place", "chunk"
    )
    anchors = (
        hashed.select(*_DOCUMENT_KEY, exploded_chunks)
        .selectExpr(
            *_DOCUMENT_KEY,
            "place",
            "chunk.digests AS digest",
            "chunk.stretches AS stretch",
        )
        .filter("stretch IS NOT NULL")
    )
    shared_chunks = materialise(
        join_skewed_aggregate(
            anchors, _find_first_documents(anchors).select("digest"), "digest"
        )
    )
    first_ids = shared_chunks.groupBy("stretch").agg(F.min("doc_id").alias("first_id"))
    return materialise(
        join_skewed_aggregate(shared_chunks, first_ids, "stretch").drop("stretch")
    )


def _find_repeated_windows(
    texts: DataFrame, anchors: DataFrame, min_words: int
) -> DataFrame:
    """Return the ``start`` word index of each anchored window found in an earlier document."""

    def hash_windows(block: pa.Array, places: pa.ListArray) -> Fields:
        chunks = Chunks(block, min_words)
        words = chunks.words
        anchor_indices = _to_block_positions(places, chunks.bounds)
        span_starts, span_ends = chunks.stretches()
        starts = arrays.concat_ranges(
            span_starts[anchor_indices], span_ends[anchor_indices] - min_words + 1
        )
        window_structs = arrays.to_struct_array(
            start=starts - words.bounds[words.rows[starts]],
            digest=arrays.span_hashes(words.hashes, starts, starts + min_words).view(
                np.int64
            ),
        )
        return {
            "found": arrays.to_list_array(
                window_structs, np.searchsorted(starts, words.bounds)
            )
        }

    anchors_by_text = anchors.groupBy(*_DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set("place")).alias("places")
    )
    anchored_texts = join_null_safe(texts, anchors_by_text, _DOCUMENT_KEY, "inner")
    schema = "found array<struct<start: long, digest: long>>"
    hashed = with_computed_fields(
        anchored_texts, [sanitise_text(), F.col("places")], hash_windows, schema
    )
    windows = hashed.select(*_DOCUMENT_KEY, F.inline_outer("found"))
    # Rebalancing lets Spark split a skewed window digest in the join. Materialising the aggregate
    # would too, but would stop the removal step from reusing this shuffle of the texts.
    shared_windows = windows.join(
        _find_first_documents(windows).hint("rebalance"), "digest"
    )
    return shared_windows.filter(~_is_first_document()).select(*_DOCUMENT_KEY, "start")


def _to_block_positions(places: pa.ListArray, bounds: np.ndarray) -> np.ndarray:
    """Convert text-relative positions to block-relative positions."""
    return (
        bounds[arrays.offsets_to_row_indices(arrays.get_list_offsets(places))]
        + places.flatten().to_numpy()
    )


def _remove_spans(
    texts: pa.Array, places: pa.ListArray, starts: pa.ListArray, min_words: int
) -> Fields:
    chunks = Chunks(texts, min_words)
    words = chunks.words
    chunk_indices = _to_block_positions(places, chunks.bounds)
    window_starts = _to_block_positions(starts, words.bounds)
    span_starts, span_ends = chunks.stretches()
    duplicate_mask = arrays.ranges_to_mask(
        span_starts[chunk_indices], span_ends[chunk_indices], len(words)
    )
    duplicate_mask |= arrays.ranges_to_mask(
        window_starts, window_starts + min_words, len(words)
    )

    span_starts, span_ends = arrays.find_runs(duplicate_mask, words.bounds)
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[
        arrays.concat_ranges(words.starts[span_starts], words.ends[span_ends - 1])
    ] = False
    keep_mask[words.text_bounds[1:] - 1] = False
    output_bounds = arrays.lengths_to_offsets(arrays.sums(keep_mask, words.text_bounds))
    return {
        "rest": arrays.to_string_array(words.data[keep_mask], output_bounds),
        "removed": words.byte_spans(span_starts, span_ends),
        "n_removed_words": arrays.sums(
            span_ends - span_starts, np.searchsorted(span_starts, words.bounds)
        ),
    }
