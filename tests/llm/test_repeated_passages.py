import math
import random

import numpy as np
import pyarrow as pa
import pytest

from eventlake.llm import queries
from eventlake.llm.chunking import Chunks, gear_hashes
from eventlake.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpus import (
    sort_rows,
    create_df,
    generate_words,
    read_rows,
    result,
    split_words,
)


def brute_force_remaining_words(rows, width=50):
    """Return each document's words, excluding windows that also occur under a lower doc ID."""
    documents = [(math.inf if n is None else n, split_words(text)) for n, text in rows]
    window_hashes = [
        [hash(tuple(words[pos : pos + width])) for pos in range(len(words) - width + 1)]
        for _, words in documents
    ]
    min_rank = {}
    for (rank, _), hashes in zip(documents, window_hashes):
        for digest in hashes:
            min_rank[digest] = min(min_rank.get(digest, rank), rank)
    remaining = []
    for (doc_id, _), (rank, words), hashes in zip(rows, documents, window_hashes):
        removed = {
            pos + n
            for pos, digest in enumerate(hashes)
            if min_rank[digest] < rank
            for n in range(width)
        }
        remaining.append(
            (
                doc_id,
                [word for pos, word in enumerate(words) if pos not in removed],
                len(removed),
            )
        )
    return sort_rows(remaining)


def collect_remaining_words(df):
    rows = result(df, "doc_id", "text", "n_removed_words")
    return sort_rows(
        (doc_id, split_words(text), n_removed) for doc_id, text, n_removed in rows
    )


def get_chunk_digests(words):
    return set(Chunks(pa.array([" ".join(words)]), 50).digests())


def test_deduplication_matches_brute_force(spark, corpus_dir):
    expected = brute_force_remaining_words(read_rows(corpus_dir, "documents"))
    assert (
        collect_remaining_words(queries.deduplicated_passages(spark, corpus_dir))
        == expected
    )


@pytest.mark.parametrize("min_words", [20, 50])
def test_removes_exact_duplicate_spans_of_at_least_min_words(spark, min_words):
    rng, rows = random.Random(min_words), []
    for n in range(300):
        passage = generate_words(f"passage{n % 60}", min_words - 2 + n % 60 // 2)
        prefix, suffix = (
            generate_words(2 * n + side, rng.choice([0, 3, 40])) for side in (0, 1)
        )
        words = (
            [f"{word}{n}" for word in prefix]
            + passage
            + [f"{word}{n}" for word in suffix]
        )
        rows.append(
            (n, "".join(word + rng.choice([" ", "\n", " \t"]) for word in words))
        )
    deduped_df = remove_repeated_passages(
        create_df(spark, "documents", rows), min_words=min_words
    )
    assert collect_remaining_words(deduped_df) == brute_force_remaining_words(
        rows, min_words
    )


def test_partial_copy_with_lower_id_does_not_mask_full_duplicates(spark):
    texts = []
    for n in range(80):
        passage = generate_words(f"quoted{n}", [55, 120][n % 2])
        excerpt = passage[6:] if n % 4 < 2 else passage[:-6]
        for padding, words in zip("xyz", (excerpt, passage, passage)):
            texts.append(
                " ".join([f"{padding}{n}"] * 3 + words + [f"{padding}{n}"] * 3)
            )
    rows = list(enumerate(texts))
    deduped_df = remove_repeated_passages(create_df(spark, "documents", rows))
    assert collect_remaining_words(deduped_df) == brute_force_remaining_words(rows)


@pytest.mark.parametrize("min_words", [16, 21, 50])
def test_overlapping_and_edited_excerpts_match_brute_force(spark, min_words):
    rng, rows = random.Random(min_words), []
    sources = [
        generate_words(1, 2000),
        rng.choices("ab", k=2000),
        ["ha", "ho", "ha"] * 700,
    ]
    for n in range(300):
        words = []
        for start in rng.sample(range(2000), 3):
            words += rng.choice(sources)[start : start + rng.randint(1, 3 * min_words)]
        words[rng.randrange(len(words))] = f"edit{n}"
        rows.append((rng.randrange(200) if n % 30 else None, " ".join(words)))
    deduped_df = remove_repeated_passages(
        create_df(spark, "documents", rows), min_words=min_words
    )
    assert collect_remaining_words(deduped_df) == brute_force_remaining_words(
        rows, min_words
    )


def test_spans_use_byte_offsets_and_other_text_is_preserved(spark):
    passage = " ".join(generate_words(1, 60))
    repeated = f"{passage} | {passage}"
    rows = [
        (1, repeated),
        (1, repeated),
        (2, f"ä  {passage}\nend "),
        (None, passage),
        (3, None),
        (4, ""),
    ]
    n_bytes = len(passage.encode())
    deduped_df = remove_repeated_passages(create_df(spark, "documents", rows))
    assert result(deduped_df, "doc_id", "text", "removed") == [
        (1, repeated, []),
        (1, repeated, []),
        (2, "ä  \nend ", [{"start": 4, "end": 4 + n_bytes}]),
        (3, None, []),
        (4, "", []),
        (None, "", [{"start": 0, "end": n_bytes}]),
    ]


def test_gear_hashes_match_bytewise_rolling_hash():
    data = np.frombuffer(random.Random(1).randbytes(200), np.uint8)
    rolling_hash, expected = 0, []
    for pos in range(len(data)):
        rolling_hash = (
            (rolling_hash << 4) + int(gear_hashes(data[pos : pos + 1])[0])
        ) % 2**32
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


def test_insertion_changes_only_adjacent_chunks():
    words = generate_words(1, 3000)
    before = get_chunk_digests(words)
    after = get_chunk_digests([*words[:700], "inserted", *words[700:]])
    assert len(before) > 200
    assert 0 < len(before - after) <= 5


def test_duplicates_share_a_chunk_with_single_letter_words():
    rng = random.Random(2)
    for _ in range(300):
        passage = rng.choices("ab", k=50)
        left, right = (
            [padding] * rng.randrange(30) + passage + [padding] * 20 for padding in "xy"
        )
        assert get_chunk_digests(left) & get_chunk_digests(right)
