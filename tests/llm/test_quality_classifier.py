from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from eventlake.llm import queries
from eventlake.llm.quality_classifier import (
    drop_low_quality,
    fit_discriminant,
    score_quality,
    compute_text_statistics,
)
from tests.llm.corpus import (
    sort_rows,
    create_df,
    in_fold,
    generate_low_quality_text,
    generate_prose,
    read_rows,
    result,
    write_data_folder,
)


def test_assigns_score_and_fold_to_every_row(spark, corpus_dir):
    actual = result(queries.quality_scores(spark, corpus_dir), "*")
    rows = read_rows(corpus_dir, "documents")
    assert sort_rows(row[:2] for row in actual) == sort_rows(
        (n, in_fold(n, 5, 0)) for n, _ in rows
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for *_, score, predicted in actual
    )


def test_holdout_error_rates_are_low(spark, large_shop):
    labels = dict(read_rows(large_shop, "labels"))
    predictions = result(
        queries.quality_scores(spark, large_shop).filter("held_out"), "*"
    )
    confusion_matrix = Counter(
        (labels.get(n), predicted) for n, *_, predicted in predictions
    )
    assert confusion_matrix[1, 0] < 0.005 * confusion_matrix[1, 1]
    assert confusion_matrix[0, 1] < 0.03 * confusion_matrix[0, 0]


def test_holdout_labels_do_not_leak_into_scores(spark, odd_corpus, tmp_path):
    labels = read_rows(odd_corpus, "labels")
    flipped = [
        (n, 1 - (quality or 0) if in_fold(n, 5, 0) else quality)
        for n, quality in labels
    ]
    assert flipped != labels
    flipped_dir = write_data_folder(
        tmp_path, documents=read_rows(odd_corpus, "documents"), labels=flipped
    )
    before, after = (
        sorted(
            score
            for (score,) in result(queries.quality_scores(spark, data_dir), "score")
        )
        for data_dir in (odd_corpus, flipped_dir)
    )
    assert after == pytest.approx(before)


def test_scores_match_reference_gaussian_posteriors(spark):
    texts = [
        f"{generate_prose(n, 20 + n)} {generate_low_quality_text(n, n % 7)}"
        for n in range(80)
    ]
    quality = np.array([n % 7 < 3 for n in range(80)], int)
    x = compute_text_statistics(pa.array(texts))
    covariances = [np.cov(x[quality == label].T, bias=True) for label in (0, 1)]
    pooled_cov = np.average(covariances, axis=0, weights=np.bincount(quality))
    weights = []
    for label, class_cov in enumerate(covariances):
        shrunk_cov = 0.6 * (0.7 * class_cov + 0.3 * pooled_cov) + np.diag(
            0.4 * x.var(axis=0) + 1e-4
        )
        centered = x - x[quality == label].mean(axis=0)
        distances = (centered @ np.linalg.inv(shrunk_cov) * centered).sum(axis=1)
        count = (quality == label).sum() + 1
        weights.append(
            count * np.exp(-distances / 2) / np.sqrt(np.linalg.det(shrunk_cov))
        )

    documents = create_df(spark, "documents", list(enumerate(texts)))
    labels = [*enumerate(quality.tolist()), (0, 1), (1, None), (None, 0), (500, 0)]
    model = fit_discriminant(
        documents, create_df(spark, "labels", labels), pooling=0.3, shrinkage=0.4
    )
    actual = sorted(result(score_quality(documents, model), "doc_id", "score"))
    assert [score for _, score in actual] == pytest.approx(
        weights[1] / sum(weights), abs=1e-9
    )


@pytest.mark.parametrize("labels, score", [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4)])
def test_scores_are_constant_when_a_class_is_missing(spark, labels, score):
    documents = create_df(
        spark,
        "documents",
        [
            (1, generate_prose(1, 50)),
            (2, None),
            (None, generate_low_quality_text(1, 50)),
        ],
    )
    model = fit_discriminant(documents, create_df(spark, "labels", labels))
    assert (
        result(score_quality(documents, model), "score")
        == [(pytest.approx(score),)] * 3
    )
    assert result(drop_low_quality(documents, model, 0.5), "*") == result(
        documents, "*"
    )
