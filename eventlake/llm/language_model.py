"""Score texts with a context-tree weighting (CTW) model and a unigram baseline."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm import arrays
from eventlake.llm.blocks import join_null_safe, sanitise_text
from eventlake.llm.context_tree import MAX_DEPTH, compute_code_lengths
from eventlake.llm.tallies import MAX_HOT_KEYS, count_keys, sum_values
from eventlake.llm.words import Words
from eventlake.session import materialise

_SPACE, _END = b" \n"


def score_texts(
    documents: DataFrame,
    training: Column,
    *,
    depth: int = 4,
    hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Train on the rows where ``training`` is true, then score every row.

    Each text is tokenised into ASCII-lowercased words plus an end-of-text token. Returns ``doc_id`` and:

    - ``held_out``: whether the row was excluded from training;
    - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (training set total);
    - ``base_score``: log10 probability under a unigram model with add-one smoothing;
    - ``score``: log10 probability under a CTW model with up to ``depth`` bytes of context. Its input
      is each word followed by a space, with a newline as the end-of-text marker;
    - ``n_bytes`` (length of the CTW input) and ``bits_per_byte``.

    Null or empty texts contain only the end-of-text token, and long texts are never truncated. A null
    ``training`` value is treated as false. Rows with null or duplicate ids are counted and returned
    as usual. With no training data, each byte costs eight bits. Empty input gives empty output.
    Other input columns are dropped.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must lie between 0 and {MAX_DEPTH}")
    is_training = F.coalesce(training, F.lit(False)).alias("trains")
    texts = documents.select("doc_id", sanitise_text().alias("text"), is_training)
    texts = texts.withColumn("variant", F.xxhash64("text"))

    join_keys = ["doc_id", "variant"]
    word_scores = _score_with_word_model(texts, hot_keys).dropDuplicates(join_keys)
    return join_null_safe(
        _score_with_context_tree(texts, depth, hot_keys), word_scores, join_keys, "left"
    ).select(
        "doc_id",
        (~F.col("trains")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        (-math.log10(2) * F.col("bits")).alias("score"),
        F.col("n_keys").alias("n_bytes"),
        (F.col("bits") / F.col("n_keys")).alias("bits_per_byte"),
    )


def _score_with_context_tree(texts: DataFrame, depth: int, hot_keys: int) -> DataFrame:
    extract_ngrams = partial(_extract_byte_ngrams, depth=depth)
    model = compute_code_lengths(count_keys(texts, extract_ngrams, "long"), depth)
    return sum_values(
        texts, extract_ngrams, materialise(model.drop("trained")), hot_keys
    )


def _score_with_word_model(texts: DataFrame, hot_keys: int) -> DataFrame:
    token_counts = count_keys(texts, _tokenise, "string")
    train_tokens, vocab_size = token_counts.selectExpr(
        "coalesce(sum(trained), 0)", "count_if(trained > 0)"
    ).first()
    token_lookup = token_counts.selectExpr(
        "key", "seen", "double(trained > 0) AS known", "log10(trained + 1) AS log_count"
    )
    return sum_values(texts, _tokenise, token_lookup, hot_keys).select(
        "doc_id",
        "variant",
        F.col("n_keys").alias("n_tokens"),
        F.col("known").cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("log_count")
            - F.col("n_keys") * math.log10(train_tokens + vocab_size + 1)
        ).alias("base_score"),
    )


def _tokenise(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split each text into words and append an empty string as the end-of-text token."""
    words = Words(texts, lower=True)
    data, word_offsets = arrays.get_string_buffers(words.strings)
    token_offsets = np.insert(
        word_offsets, words.bounds[1:], word_offsets[words.bounds[1:]]
    )
    tokens = arrays.to_string_array(data, token_offsets)
    return tokens.dictionary_encode(), arrays.lengths_to_offsets(words.counts + 1)


def _extract_byte_ngrams(
    texts: pa.Array, depth: int
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Pack each byte with its ``depth`` preceding bytes, left-padding texts with end-of-text markers."""
    words = Words(texts, lower=True)
    data = words.data.copy()
    keep_mask = words.in_word.copy()
    data[words.ends], keep_mask[words.ends] = _SPACE, True
    lengths = arrays.sums(words.ends - words.starts + 1, words.bounds)
    stream = np.insert(data[keep_mask], np.cumsum(lengths), _END)
    offsets = arrays.lengths_to_offsets(lengths + 1)

    padded = np.concatenate([np.full(7, _END, np.uint8), stream])
    ngrams = np.ndarray(len(stream), ">i8", padded, strides=(1,)) & (
        256 ** (depth + 1) - 1
    )
    padding_ngram = int.from_bytes(bytes([_END] * (depth + 1)))
    for pos in range(depth):
        indices = offsets[:-1][lengths >= pos] + pos
        text_mask = 256 ** (pos + 1) - 1
        ngrams[indices] = ngrams[indices] & text_mask | padding_ngram & ~text_mask
    return pa.array(ngrams).dictionary_encode(), offsets
