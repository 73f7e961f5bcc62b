import random
import re
from collections import defaultdict
from os.path import commonprefix

import numpy as np
import pytest

from eventlake.llm import queries
from eventlake.llm.decontamination import drop_contaminated, find_contamination
from eventlake.llm.suffix_array import SuffixArray
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    ascii_lower,
    sort_rows,
    create_df,
    read_rows,
    result,
    sha256,
)


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_overlap(documents, items, width=13):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - width + 1, bool(words))):
            ngram_index[tuple(words[start : start + width])].add(item_id)
    for doc_id, text in documents:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), contaminated


def brute_force_longest_match(text, items, width):
    words = tokenize(text)
    matches = [
        (-size, doc_start, str(item_id))
        for item_id, item_words in (
            (item_id, tokenize(item)) for item_id, item in items
        )
        for doc_start in range(len(words))
        for item_start in range(len(item_words))
        if (size := len(commonprefix([words[doc_start:], item_words[item_start:]])))
        >= min(width, len(item_words))
    ]
    if matches:
        size, doc_start, item_id = min(matches)
        return {"n_words": -size, "first_word": doc_start, "item_id": item_id}


def test_contamination_matches_brute_force(spark, corpus_dir):
    tables = (read_rows(corpus_dir, name) for name in ("documents", "benchmark"))
    actual_df = queries.benchmark_contamination(spark, corpus_dir)
    assert result(actual_df, *actual_df.columns[:6]) == sort_rows(
        (*counts, len(item_ids), sha256(",".join(item_ids)), contaminated)
        for *counts, item_ids, contaminated in brute_force_overlap(*tables)
    )


@pytest.mark.parametrize("shard_bytes", [50, 1 << 20])
def test_contamination_in_repetitive_text_matches_brute_force(spark, shard_bytes):
    rng = random.Random(shard_bytes)

    def generate_texts(count, min_words, max_words):
        sizes = (rng.randint(min_words, max_words) for _ in range(count))
        return list(enumerate(" ".join(rng.choices("aabc", k=size)) for size in sizes))

    documents = generate_texts(150, 0, 40)
    items = generate_texts(14, 4, 16)
    tables = create_df(spark, "documents", documents), create_df(
        spark, "benchmark", items
    )
    actual_df = find_contamination(*tables, window=6, shard_bytes=shard_bytes)
    columns = (
        "doc_id",
        "n_words",
        "n_hit",
        "item_ids",
        "contaminated",
        "longest_match",
    )
    assert result(actual_df, *columns) == sort_rows(
        (*row, brute_force_longest_match(text, items, 6))
        for row, (_, text) in zip(brute_force_overlap(documents, items, 6), documents)
    )


def test_hits_use_byte_offsets_and_never_span_documents(spark):
    documents = create_df(
        spark, "documents", [(1, "ä: Red, FOX! red"), (2, "fox")]
    ).coalesce(1)
    actual_df = find_contamination(
        documents, create_df(spark, "benchmark", [(1, "red fox")])
    )
    assert result(actual_df, "doc_id", "hits") == [
        (1, [{"start": 4, "end": 12}]),
        (2, []),
    ]


def test_drops_at_five_percent_overlap_and_preserves_other_rows(spark):
    rows = [
        (1, "red fox" + " w" * 38),
        (2, "red fox" + " w" * 39),
        (None, None),
        (3, ""),
    ]
    benchmark = create_df(spark, "benchmark", [(1, "red fox")])
    clean_df = drop_contaminated(create_df(spark, "documents", rows), benchmark)
    assert result(clean_df, "*") == sort_rows(
        (*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in rows[1:]
    )


@pytest.mark.parametrize("alphabet", [1, 2, 50, 1 << 40])
def test_suffix_array_is_sorted(alphabet):
    tokens = [*np.random.default_rng(1).integers(0, alphabet, 700).tolist(), alphabet]
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert SuffixArray(np.array(tokens)).order.tolist() == expected
