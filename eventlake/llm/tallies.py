"""Count keys, such as words, across a corpus, and sum per-key values for each text.

Natural-language keys are heavily skewed. Counting therefore pre-aggregates within each task, and
summing looks up a bounded number of hot keys in a broadcast table. The remaining keys are joined,
so the key table can be any size, and none of them is frequent enough to skew the join.
"""

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm import arrays
from eventlake.llm.blocks import (
    Fields,
    iter_blocks,
    prepare_workers,
    with_computed_fields,
)
from eventlake.session import materialise

MAX_HOT_KEYS = 1 << 18
_ROWS_PER_MERGE = 1 << 20

# Maps a block of texts to its keys, in order, and the offsets that delimit each text's keys.
KeyExtractor = Callable[[pa.Array], tuple[pa.DictionaryArray, np.ndarray]]


def count_keys(
    texts: DataFrame, extract_keys: KeyExtractor, key_type: str
) -> DataFrame:
    """Count each ``key`` in all texts (``seen``) and where ``trains`` is true (``trained``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for block in (block for batch in batches for block in iter_blocks(batch)):
            keys, bounds = extract_keys(block["text"])
            codes = keys.indices.to_numpy()
            n_distinct = len(keys.dictionary)
            training_mask = np.repeat(
                block["trains"].to_numpy(zero_copy_only=False), np.diff(bounds)
            )
            counts = np.bincount(codes, minlength=n_distinct)
            training_counts = counts - np.bincount(
                codes[~training_mask], minlength=n_distinct
            )
            pending.append(
                pa.table(
                    {"key": keys.dictionary, "seen": counts, "trained": training_counts}
                )
            )
            if sum(map(len, pending)) > _ROWS_PER_MERGE:
                pending = [_merge_counts(pending)]
                if 2 * len(pending[0]) > _ROWS_PER_MERGE:
                    yield from pending.pop().to_batches()
        if pending:
            yield from _merge_counts(pending).to_batches()

    prepare_workers(texts.sparkSession)
    schema = f"key {key_type}, seen long, trained long"
    partial_counts = texts.select("text", "trains").mapInArrow(count_partition, schema)
    totals = [F.sum(name).alias(name) for name in ("seen", "trained")]
    return materialise(partial_counts.groupBy("key").agg(*totals))


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    by_key = pa.concat_tables(counts).group_by("key", use_threads=False)
    totals = by_key.aggregate([("seen", "sum"), ("trained", "sum")])
    return totals.rename_columns({"seen_sum": "seen", "trained_sum": "trained"})


def sum_values(
    texts: DataFrame,
    extract_keys: KeyExtractor,
    key_table: DataFrame,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Replace each row's ``text`` with ``n_keys`` and the sums of its keys' values.

    ``key_table`` is read more than once. It has one row per ``key``, with its frequency in
    ``seen``; the other columns are the values. The result doesn't depend on ``max_hot_keys``.
    """
    value_cols = [name for name in key_table.columns if name not in ("key", "seen")]
    hot_table = (
        _select_hot_keys(key_table, max_hot_keys).select("key", *value_cols).toArrow()
    )
    lookup = _HotLookup(
        extract_keys, texts.sparkSession.sparkContext.broadcast(hot_table)
    )
    cold_type = f"array<{key_table.schema['key'].dataType.simpleString()}>"
    schema = f"n_keys long, cold {cold_type}, " + ", ".join(
        f"{name} double" for name in value_cols
    )
    hot_sums = with_computed_fields(texts, [F.col("text")], lookup, schema).drop("text")
    hot_sums = materialise(hot_sums.withColumn("row", F.monotonically_increasing_id()))

    cold_values = hot_sums.select("row", F.explode("cold").alias("key")).join(
        key_table, "key"
    )
    cold_sums = cold_values.groupBy("row").agg(
        *(F.sum(name).alias(f"cold_{name}") for name in value_cols)
    )
    totals = [
        (F.col(name) + F.zeroifnull(f"cold_{name}")).alias(name) for name in value_cols
    ]
    passthrough_cols = [name for name in texts.columns if name != "text"]
    return hot_sums.join(cold_sums, "row", "left").select(
        *passthrough_cols, "n_keys", *totals
    )


def _select_hot_keys(key_table: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` of the most frequent short keys via a histogram of up to 256 bins."""
    short_keys = key_table.where(F.octet_length(F.col("key").cast("string")) <= 64)
    frequency_bin = F.floor(4 * F.log2("seen"))
    histogram = short_keys.groupBy(frequency_bin.alias("level")).count().collect()
    cumulative_count = 0
    for bin_index, n_keys in sorted(histogram, reverse=True):
        cumulative_count += n_keys
        if cumulative_count > limit:
            return short_keys.where(frequency_bin > bin_index)
    return short_keys


class _HotLookup:
    """Sums the values of broadcast hot keys per text and returns the other keys as ``cold``."""

    def __init__(self, keys_of: KeyExtractor, hot: Broadcast):
        self.keys_of, self.hot = keys_of, hot

    @cached_property
    def index(self) -> pd.Index:
        return pd.Index(self.hot.value["key"].to_numpy())

    @cached_property
    def values(self) -> dict[str, np.ndarray]:
        """Value columns with a zero appended, so missing keys (index -1) contribute nothing."""
        table = self.hot.value
        return {
            name: np.append(table[name].to_numpy(), 0.0)
            for name in table.column_names[1:]
        }

    def __call__(self, texts: pa.Array) -> Fields:
        keys, bounds = self.keys_of(texts)
        codes = keys.indices.to_numpy().astype(np.int64)
        hot_indices = self.index.get_indexer(
            keys.dictionary.to_numpy(zero_copy_only=False)
        )
        cold_positions = np.flatnonzero((hot_indices < 0)[codes])
        cold_keys = keys.dictionary.take(codes[cold_positions])
        return {
            "n_keys": np.diff(bounds),
            "cold": arrays.to_list_array(
                cold_keys, np.searchsorted(cold_positions, bounds)
            ),
            **{
                name: arrays.sums(column[hot_indices][codes], bounds)
                for name, column in self.values.items()
            },
        }
