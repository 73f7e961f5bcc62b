import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from eventlake.llm import queries
from eventlake.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from eventlake.llm.set_sketch import estimate_similarity, compute_sketches
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    ascii_lower,
    sort_rows,
    create_df,
    generate_words,
    generate_prose,
    read_rows,
    result,
    split_words,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_components(rows, threshold_percent=85):
    doc_words = [split_words(ascii_lower(text)) for _, text in rows]
    shingle_sets = [
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}
        for words in doc_words
    ]
    inverted_index = defaultdict(list)
    for row, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(row)
    components = [{row} for row in range(len(rows))]
    posting_lists = set(map(tuple, inverted_index.values()))
    for a, b in {
        pair for postings in posting_lists for pair in combinations(postings, 2)
    }:
        if b not in components[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold_percent * len(shingle_sets[a] | shingle_sets[b]):
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    component_ids = [
        min({rows[row][0] for row in component} - {None}, default=None)
        for component in components
    ]
    return sort_rows(
        (doc_id, len(shingles), component_id, doc_id == component_id)
        for (doc_id, _), shingles, component_id in zip(
            rows, shingle_sets, component_ids
        )
    )


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return words


def build_sketch(values, size=1024):
    return compute_sketches(
        np.array(values, np.uint64), np.array([0, len(values)]), size
    )


def test_clusters_match_brute_force(spark, corpus_dir):
    actual = result(queries.near_duplicates(spark, corpus_dir), *COLUMNS)
    assert actual == brute_force_components(read_rows(corpus_dir, "documents"))


@pytest.mark.parametrize(
    "percent, tile_shingles", [(85, 1 << 18), (85, 1000), (80, 8000)]
)
def test_finds_all_near_duplicates_in_dense_clusters_chains_and_templates(
    spark, percent, tile_shingles
):
    rng = random.Random(percent)
    original = generate_words("crowd", 120)
    template = generate_words("template", 100)
    texts = [apply_random_edits(original, rng.randint(2, 3), rng) for _ in range(400)]
    texts += [template + generate_words(n // 2, 30) + [f"end{n}"] for n in range(200)]
    texts.append(generate_words("chain", 150))
    for _ in range(60):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    rng.shuffle(texts)
    rows = list(enumerate(map(" ".join, texts)))

    options = {"threshold": percent / 100, "tile_shingles": tile_shingles}
    actual_df = cluster_near_duplicates(create_df(spark, "documents", rows), **options)
    assert result(actual_df, *COLUMNS) == brute_force_components(rows, percent)


def test_keeps_one_full_row_per_cluster_with_inclusive_threshold(spark):
    words = [f"w{n}" for n in range(300)]
    at_threshold = [(1, " ".join(words[:104])), (2, " ".join(words[:84]))]
    below_threshold = [(3, " ".join(words[150:254])), (4, " ".join(words[150:233]))]
    duplicates = [
        (5, generate_prose(5, 30)),
        (5, generate_prose(5, 30)),
        (None, generate_prose(5, 30)),
    ]
    singletons = [(None, generate_prose(6, 30)), (7, None), (8, None), (9, "")]
    documents = create_df(
        spark, "documents", at_threshold + below_threshold + duplicates + singletons
    )

    deduplicated_df = drop_near_duplicates(documents)
    expected = [at_threshold[0], *below_threshold, duplicates[0], *singletons]
    assert deduplicated_df.columns == documents.columns
    assert result(deduplicated_df, "*") == sort_rows(
        (*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in expected
    )


def test_sketches_merge_by_maximum_and_are_independent_within_a_batch():
    left, right = range(3000), range(2990, 3003)
    assert (
        np.maximum(build_sketch(left), build_sketch(right)) == build_sketch(range(3003))
    ).all()
    batched = compute_sketches(
        np.array([*left, *right], np.uint64), np.array([0, 3000, 3000, 3013]), 1024
    )
    assert (
        batched == np.vstack([build_sketch(left), np.zeros(1024), build_sketch(right)])
    ).all()


@pytest.mark.parametrize(
    "other", [range(1000), range(100, 1100), range(200), range(900, 5000)]
)
def test_estimated_similarity_is_close_to_exact_jaccard(other):
    base_set = set(range(1000))
    sizes = np.array([len(base_set)]), np.array([len(other)])
    (estimate,) = estimate_similarity(
        build_sketch(range(1000)), build_sketch(other), *sizes
    )
    assert estimate == pytest.approx(
        len(base_set & set(other)) / len(base_set | set(other)), abs=0.04
    )
