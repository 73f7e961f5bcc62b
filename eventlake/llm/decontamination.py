"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array per shard, then
binary-searches it for every suffix of the benchmark items. Documents are never shuffled.
The benchmark is written once to the shared directory and read back in batches, so its size is not
limited by memory. Runtime scales with the benchmark size times the number of shards.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm import arrays
from eventlake.llm.blocks import (
    Fields,
    iter_blocks,
    sanitise_text,
    with_computed_fields,
)
from eventlake.llm.suffix_array import SuffixArray
from eventlake.llm.words import ALPHANUMERIC, Words
from eventlake.storage import Location, Workspace

SHARD_BYTES = 3 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_percent: int = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add columns describing each document's overlap with the benchmark items' ``text``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A match is
    ``window`` or more consecutive words of an item, or the entire item if it is shorter.

    - ``n_words`` and ``n_hit``: the total and matched word counts;
    - ``hits``: the matched spans, as ``start`` and exclusive ``end`` UTF-8 byte offsets;
    - ``item_ids``: the distinct IDs of the matched items, as sorted strings;
    - ``longest_match``: its ``n_words``, zero-based ``first_word`` index and ``item_id``. Null if
      there is no match. Ties are broken by earliest position, then by smallest item ID;
    - ``contaminated``: true if there is a match and at least ``min_percent`` of the words match.

    Null document or item text is treated as empty, and an empty benchmark matches nothing. Texts
    are never truncated. An item with a null ID can match but isn't listed. Rows are evaluated
    independently and none are dropped. Existing columns are preserved unless they share a name
    with an output column.
    """
    schema_ddl = """
        n_words long, n_hit long, hits array<struct<start: long, end: long>>,
        item_ids array<string>,
        longest_match struct<n_words: long, first_word: long, item_id: string>,
        contaminated boolean
    """
    find_matches = partial(
        _find_benchmark_matches,
        files=_stored(benchmark),
        window=window,
        min_percent=min_percent,
    )
    return with_computed_fields(
        documents, [sanitise_text()], find_matches, schema_ddl, shard_bytes
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    packed_df = documents.select(F.struct("*").alias("row"), "text")
    annotated_df = find_contamination(packed_df, benchmark, **options)
    return annotated_df.filter("NOT contaminated").select("row.*")


def _stored(benchmark: DataFrame) -> list[Location]:
    benchmark_dir = Workspace.shared(benchmark.sparkSession) / "benchmark"
    items = benchmark.select(
        sanitise_text().alias("text"), F.col("item_id").cast("string")
    )
    items.orderBy(F.asc_nulls_last("item_id")).write.parquet(benchmark_dir.uri)
    return [benchmark_dir / name for name in benchmark_dir.children()]


def _read_benchmark_blocks(files: list[Location]) -> Iterator[pa.RecordBatch]:
    for file in files:
        with pq.ParquetFile(file.path, filesystem=file.filesystem) as reader:
            for batch in reader.iter_batches(4096, use_threads=False):
                yield from iter_blocks(batch)


def _find_benchmark_matches(
    texts: pa.Array, files: list[Location], window: int, min_percent: int
) -> Fields:
    shard = _ShardIndex(texts)
    for items in _read_benchmark_blocks(files):
        shard.search(
            items["text"], items["item_id"].to_numpy(zero_copy_only=False), window
        )

    words = shard.words
    starts = np.flatnonzero(shard.lengths)
    is_hit = arrays.ranges_to_mask(starts, starts + shard.lengths[starts], len(words))
    n_hit = arrays.sums(is_hit, words.bounds)
    return {
        "n_words": words.counts,
        "n_hit": n_hit,
        "hits": words.byte_spans(*arrays.find_runs(is_hit, words.bounds)),
        "item_ids": [
            sorted(matched_ids - {None}) for matched_ids in shard.items_by_text
        ],
        "longest_match": [
            shard.longest(row) if hit_count else None
            for row, hit_count in enumerate(n_hit)
        ],
        "contaminated": (n_hit > 0) & (100 * n_hit >= min_percent * words.counts),
    }


class _ShardIndex:
    """A suffix array over one shard of documents, plus the matches found so far.

    ``lengths`` and ``sources`` hold the length and item ID of the match starting at each word.
    """

    def __init__(self, texts: pa.Array):
        self.words = words = Words(texts, ALPHANUMERIC, lower=True)
        # End each text with a unique sentinel token so matches can't cross document boundaries.
        sentinels = len(words.encoded.dictionary) + np.arange(len(texts))
        self.index = SuffixArray(np.insert(words.codes, words.bounds[1:], sentinels))
        self.end_places = words.bounds[1:] + np.arange(len(texts))
        self.lengths = np.zeros(len(words), np.int64)
        self.sources = np.empty(len(words), object)
        self.items_by_text = [set() for _ in range(len(texts))]

    def search(self, texts: pa.Array, item_ids: np.ndarray, window: int) -> None:
        """Search for all item suffixes long enough to match, advancing one word per iteration."""
        items = Words(texts, ALPHANUMERIC, lower=True)
        codes = pc.index_in(items.encoded.dictionary, self.words.encoded.dictionary)
        tokens = codes.fill_null(-1).to_numpy()[items.codes]
        min_lengths = np.minimum(items.counts, window)[items.rows]
        suffix_lengths = items.bounds[items.rows + 1] - np.arange(len(items))
        suffixes = np.flatnonzero(suffix_lengths >= min_lengths)
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.index.order))
        depth = 0
        while len(suffixes):
            prev_counts = high - low
            low, high = self.index.narrow(low, high, depth, tokens[suffixes + depth])
            depth += 1
            active = low < high
            item_rows = items.rows[suffixes]
            if (is_new_match := active & (min_lengths[suffixes] == depth)).any():
                self._note_items(
                    low[is_new_match],
                    high[is_new_match],
                    item_ids[item_rows[is_new_match]],
                )
            if (is_match := active & (min_lengths[suffixes] <= depth)).any():
                self._note_lengths(
                    low[is_match], high[is_match], item_ids[item_rows[is_match]], depth
                )
            if depth == window + 1:
                # Prune a suffix if all its matches lie within longer matches of the previous suffix.
                active[1:] &= (np.diff(suffixes) > 1) | (
                    (high - low)[:-1] < prev_counts[1:]
                )
            active &= suffix_lengths[suffixes] > depth
            suffixes = suffixes[active]
            low = low[active]
            high = high[active]

    def _located(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and starting word index of each suffix in the ranges."""
        positions = self.index.order[arrays.concat_ranges(low, high)]
        rows = np.searchsorted(self.end_places, positions)
        return rows, positions - rows

    def _note_lengths(
        self, low: np.ndarray, high: np.ndarray, item_ids: np.ndarray, depth: int
    ) -> None:
        # Ranges at the same depth are either identical or disjoint.
        low, first_indices = np.unique(low, return_index=True)
        _, starts = self._located(low, high[first_indices])
        is_longer = self.lengths[starts] < depth
        self.lengths[starts[is_longer]] = depth
        self.sources[starts[is_longer]] = np.repeat(
            item_ids[first_indices], high[first_indices] - low
        )[is_longer]

    def _note_items(
        self, low: np.ndarray, high: np.ndarray, item_ids: np.ndarray
    ) -> None:
        low, first_indices, groups = np.unique(
            low, return_index=True, return_inverse=True
        )
        ids_by_group = [set() for _ in low]
        for group, item_id in zip(groups.tolist(), item_ids):
            ids_by_group[group].add(item_id)
        rows, _ = self._located(low, high[first_indices])
        pairs = rows * len(low) + arrays.offsets_to_row_indices(
            arrays.lengths_to_offsets(high[first_indices] - low)
        )
        for pair in arrays.distinct(pairs).tolist():
            row, group = divmod(pair, len(low))
            self.items_by_text[row] |= ids_by_group[group]

    def longest(self, row: int) -> tuple[int, int, str | None]:
        start, end = self.words.bounds[row : row + 2]
        offset = int(self.lengths[start:end].argmax())
        return int(self.lengths[start + offset]), offset, self.sources[start + offset]
