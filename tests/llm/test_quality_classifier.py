import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from quarterwatt.llm import queries
from quarterwatt.llm.quality_classifier import (
    MIN_VARIANCE,
    STATISTICS,
    QuadraticDiscriminant,
    document_statistics,
)
from tests.llm.corpora import (
    corpus,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)


def fit_test_classifier(spark, rows):
    """Fit a classifier, labelling documents with an odd ``doc_id`` as high quality."""
    training_df = corpus(spark, rows).withColumns(
        {"x": document_statistics(col("text")), "y": col("doc_id") % 2}
    )
    return QuadraticDiscriminant.fit(training_df, "x", "y")


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark):
    # The classes differ only in variance, so a linear classifier could not separate them.
    rng = np.random.default_rng(1)
    labels = np.repeat([0, 1], [100, 200])
    features = (
        rng.normal(size=(300, len(STATISTICS))) * np.where(labels, 1, 2.5)[:, None]
    )
    df = spark.createDataFrame(
        list(zip(features.tolist(), labels.tolist())), "x array<double>, y int"
    )
    model = QuadraticDiscriminant.fit(df, "x", "y", pooling=0.2, shrinkage=0.1)
    scores = np.array([row[0] for row in df.select(model.score("x")).collect()])

    covariances = [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]
    densities = []
    for label, class_cov in enumerate(covariances):
        blended_cov = 0.8 * class_cov + 0.2 * (covariances[0] + 2 * covariances[1]) / 3
        shrunk_cov = 0.9 * blended_cov + np.diag(
            0.1 * features.var(axis=0) + MIN_VARIANCE
        )
        centred = features - features[labels == label].mean(axis=0)
        mahalanobis_sq = (centred @ np.linalg.inv(shrunk_cov) * centred).sum(axis=1)
        densities.append(
            (sum(labels == label) + 1)
            * np.exp(-mahalanobis_sq / 2)
            / np.sqrt(np.linalg.det(shrunk_cov))
        )
    assert scores == pytest.approx(densities[1] / sum(densities), abs=1e-9)
    assert np.mean((scores > 0.5) == labels) > 0.95


def test_handles_edge_case_rows(spark):
    # Generate synthetic low-quality documents by inserting symbols between words.
    rows = [
        (
            n,
            (
                generate_text(n, 50 + n)
                if n % 2
                else generate_text(n, 50 + n).replace(" ", " ### ")
            ),
        )
        for n in range(60)
    ]
    model = fit_test_classifier(spark, [*rows, (None, "no label"), (60, None)])
    scored = model.classify(
        add_conflicting_columns(
            corpus(spark, [*make_edge_case_rows(), (9, "buy ### now ### " * 30)])
        )
    ).collect()
    assert len(scored) == len(make_edge_case_rows()) + 1
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    rows_by_id = {row.doc_id: row for row in scored}
    assert (rows_by_id[1].predicted, rows_by_id[9].predicted, rows_by_id[2].score) == (
        1,
        0,
        rows_by_id[3].score,
    )
    assert model.classify(corpus(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("rows", "score"), [([], 0.5), ([(1, "good"), (3, "also good")], 0.75)]
)
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, rows, score):
    assert fit_test_classifier(spark, rows).classify(
        corpus(spark, [(1, "any text")])
    ).first().score == pytest.approx(score)


def test_held_out_recall_per_class(spark, medium_dir):
    labels = queries.read_table(spark, medium_dir, "labels")
    held_out = (
        queries.quality_scores(spark, medium_dir)
        .where("held_out")
        .join(labels, "doc_id")
    )
    recalls = (
        held_out.groupBy("quality")
        .agg(avg((col("quality") == col("predicted")).cast("int")))
        .collect()
    )
    assert len(recalls) == 2 and all(recall >= 0.9 for _, recall in recalls)
