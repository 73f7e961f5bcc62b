from collections import Counter
from itertools import product

import numpy as np
import pytest

from eventlake.llm import queries
from eventlake.llm.chain_crf import ChainCrf, log_likelihood_gradient
from eventlake.llm.line_quality import (
    fit_line_model,
    classify_lines,
    generate_weak_line_labels,
)
from tests.llm.corpus import (
    sort_rows,
    create_df,
    generate_low_quality_text,
    generate_prose,
    read_rows,
    result,
    split_words,
)


def reference_base_rules(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        n_repeated_words,
        len(words) < 20 or 100 * n_repeated_words > 30 * len(words),
    )


def labelling_score(model, features, labels):
    transition_score = sum(model.transitions[a, b] for a, b in zip(labels, labels[1:]))
    return np.array(labels) @ features @ model.weights + transition_score


def generate_page(seed, n_paragraphs):
    """Return a synthetic web page and the indices of its boilerplate lines."""
    lines = ["Home | Shop | Help", "", f"> Page {seed}"]
    lines += [generate_prose(seed * 100 + n, 30) for n in range(n_paragraphs)]
    lines += [f"* Link {seed + n} | Share | Print" for n in range(12)]
    return "\n".join(lines), [0, 2, *range(3 + n_paragraphs, len(lines))]


def test_base_rules_match_reference(spark, corpus_dir):
    classified_df = queries.line_quality(spark, corpus_dir)
    actual = result(classified_df, *classified_df.columns[:8])
    rows = read_rows(corpus_dir, "documents")
    assert [row[:7] for row in actual] == sort_rows(
        (doc_id, *reference_base_rules(text or "")) for doc_id, text in rows
    )
    assert not any(failed and kept for *_, failed, kept in actual)


def test_good_documents_are_kept_and_bad_ones_rejected(spark, large_shop):
    quality = dict(read_rows(large_shop, "labels"))
    passing_df = queries.line_quality(spark, large_shop).filter("NOT base_failed")
    predictions = result(passing_df, "doc_id", "kept")
    confusion_matrix = Counter(
        (quality.get(doc_id), kept) for doc_id, kept in predictions
    )
    assert confusion_matrix[1, False] == 0 < confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]


def test_fitted_model_labels_lines_of_unseen_pages(spark):
    examples = [generate_page(n, n % 40) for n in range(60)] + [
        (None, None),
        ("", [None]),
    ]
    model = fit_line_model(
        spark.createDataFrame(examples, ["text", "boilerplate_lines"])
    )
    pages = [generate_page(100 + n, n) for n in range(6)]
    documents = create_df(
        spark, "documents", [(n, text) for n, (text, _) in enumerate(pages)]
    )
    predictions = result(
        classify_lines(documents, model), "doc_id", "boilerplate_lines", "kept", "x"
    )
    assert predictions == [
        (n, line_indices, n > 1, "extra") for n, (_, line_indices) in enumerate(pages)
    ]


def test_untrained_model_labels_every_line_as_content(spark):
    model = fit_line_model(
        spark.createDataFrame([], "text string, boilerplate_lines array<int>")
    )
    classified_df = classify_lines(
        create_df(spark, "documents", [(1, generate_page(1, 1)[0]), (2, None)]), model
    )
    assert result(classified_df, "doc_id", "content_share", "kept") == [
        (1, 1.0, True),
        (2, 0.0, False),
    ]


def test_weak_labels_flag_low_quality_documents_and_duplicate_or_frequent_lines(spark):
    texts = [
        f"footer\nown\nown\ncopied\n{generate_prose(1, 30)}",
        f"{generate_low_quality_text(0, 5)}\nmore",
    ]
    texts += [f"footer\n{generate_prose(1, 30)}\n{n}" for n in range(4)] + [
        "copied"
    ] * 9
    labels = create_df(spark, "labels", [(0, 1), (1, 1), (1, 0), (2, None), (None, 1)])
    examples = generate_weak_line_labels(
        create_df(spark, "documents", list(enumerate(texts))), labels
    )
    actual = {
        text: sorted(line_indices) for text, line_indices in result(examples, "*")
    }
    assert actual == {texts[0]: [0, 2], texts[1]: [0, 1]}


def test_viterbi_finds_highest_scoring_label_sequence():
    rng = np.random.default_rng(1)
    for _ in range(30):
        model = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)) * 2)
        features = rng.normal(size=(8, 3))
        best_labels = [
            max(
                product((0, 1), repeat=len(sequence)),
                key=lambda y: labelling_score(model, sequence, y),
            )
            for sequence in (features[:1], features[1:])
        ]
        assert model.decode(features, np.array([0, 1, 1, 8])).tolist() == [
            *best_labels[0],
            *best_labels[1],
        ]


def test_log_likelihood_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    params = rng.normal(size=7)
    features = rng.normal(size=(5, 3))
    labels = [1, 0, 0, 1, 1]

    def build_model(params):
        return ChainCrf(params[:3], params[3:].reshape(2, 2))

    def log_likelihood(params):
        scores = [
            labelling_score(build_model(params), features, y)
            for y in product((0, 1), repeat=5)
        ]
        return labelling_score(
            build_model(params), features, labels
        ) - np.logaddexp.reduce(scores)

    expected = [
        (log_likelihood(params + d) - log_likelihood(params - d)) / 2e-6
        for d in np.eye(7) * 1e-6
    ]
    actual = log_likelihood_gradient(
        build_model(params), features, np.array(labels, bool), np.array([0, 5])
    )
    assert actual == pytest.approx(expected, abs=1e-6)
