import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from eventlake.llm import queries
from eventlake.llm.language_model import score_texts
from tests.llm.corpus import (
    ascii_lower,
    sort_rows,
    create_df,
    in_fold,
    generate_prose,
    read_rows,
    result,
    split_words,
)


class SequentialTrees:
    """Reference context tree weighting that updates counts and probabilities after every bit."""

    def __init__(self, depth):
        self.depth = depth
        self.nodes = defaultdict(
            lambda: {"counts": (0, 0), "own": 0.0, "split": 0.0, "all": 0.0}
        )

    def read(self, text, learn):
        stream = (
            "".join(f"{word} " for word in split_words(ascii_lower(text))).encode()
            + b"\n"
        )
        padded = b"\n" * self.depth + stream
        return sum(
            self.step(
                padded[offset : offset + self.depth],
                f"{byte:08b}"[: bit_index + 1],
                learn,
            )
            for offset, byte in enumerate(stream)
            for bit_index in range(8)
        )

    def step(self, context, bits, learn):
        """Return the change in the root's log probability from observing the last of ``bits``."""
        bit, delta = int(bits[-1]), 0.0
        for start in range(self.depth + 1):
            node = self.nodes[context[start:], bits[:-1]]
            log_kt = node["own"] + math.log(
                (node["counts"][bit] + 0.5) / (sum(node["counts"]) + 1)
            )
            log_split = node["split"] + delta
            log_mean = (
                max(log_kt, log_split)
                + math.log1p(math.exp(-abs(log_kt - log_split)))
                - math.log(2)
            )
            log_weighted = log_mean if start else log_kt
            delta = log_weighted - node["all"]
            if learn:
                counts = (node["counts"][0] + 1 - bit, node["counts"][1] + bit)
                node.update(
                    counts=counts, own=log_kt, split=log_split, all=log_weighted
                )
        return delta


@pytest.mark.parametrize("depth, hot_keys", [(0, 1000), (2, 0), (4, 40)])
def test_scores_match_sequential_context_tree_weighting(spark, depth, hot_keys):
    rows = [(n, generate_prose(n, 40)) for n in range(12)]
    rows += [
        (1, generate_prose(1, 40)),
        (1, "Other\ttext"),
        (3, None),
        (20, ""),
        (21, "😀 Q"),
        (None, "a"),
    ]
    trees = SequentialTrees(depth)
    for doc_id, text in rows:
        if doc_id is not None and doc_id < 10:
            trees.read(text, learn=True)
    expected = sort_rows(
        (doc_id, trees.read(text, learn=False) / math.log(10)) for doc_id, text in rows
    )

    documents = create_df(spark, "documents", rows)
    scores = score_texts(
        documents, F.col("doc_id") < 10, depth=depth, hot_keys=hot_keys
    )
    assert result(scores, "doc_id", "score") == [
        (doc_id, pytest.approx(score, 1e-7)) for doc_id, score in expected
    ]


def test_baseline_matches_reference_unigram_model(spark, corpus_dir):
    documents = read_rows(corpus_dir, "documents")
    rows = [
        (doc_id, in_fold(doc_id, 7, 2), [*split_words(ascii_lower(text)), None])
        for doc_id, text in documents
    ]
    counts = Counter(
        token for _, held_out, tokens in rows if not held_out for token in tokens
    )
    total = counts.total()
    expected = sort_rows(
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, held_out, tokens in rows
    )
    scores = queries.language_model_scores(spark, corpus_dir)
    actual = result(scores, *scores.columns[:6], "bits_per_byte")
    assert [row[:6] for row in actual] == [
        (*row[:5], pytest.approx(row[5])) for row in expected
    ]
    held_out_bits_per_byte = sorted(row[-1] for row in actual if row[1])
    assert (
        not documents
        or 1 < held_out_bits_per_byte[len(held_out_bits_per_byte) // 2] < 3
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    documents = create_df(spark, "documents", [(1, "ab cd"), (2, None)])
    scores = score_texts(documents, F.lit(None).cast("boolean"), depth=1)
    assert result(scores, "doc_id", "n_bytes", "bits_per_byte", "base_score") == [
        (1, 7, pytest.approx(8), 0),
        (2, 1, pytest.approx(8), 0),
    ]
