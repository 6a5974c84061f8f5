"""Tests for the toxicity and quality classifiers: numerical correctness, held-out accuracy and edge cases."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from deedlake.llm import queries
from deedlake.llm.corpus import binary_labels
from deedlake.llm.quality import FourierFeatures, Ridge, isotonic, score_quality
from deedlake.llm.recurrent import ForwardPass, initial_weights
from deedlake.llm.text_statistics import STATISTICS, text_statistics
from deedlake.llm.toxicity import train_toxicity
from deedlake.sources.tables import create_local_dataframe, read_table
from tests.llm.corpora import make_documents_df, generate_words, generate_text

# Synthetic placeholders for toxic words.
INSULTS = ("grubwit", "snarfhead", "blorpish")
EDGE_CASE_ROWS = [
    (None, "no id"),
    (9001, None),
    (9002, ""),
    (9003, "?!"),
    *[(9004, "twice")] * 2,
    (9005, "é" * 10**6),
]


def make_labels_df(spark, rows, label_col):
    return create_local_dataframe(spark, rows, f"doc_id bigint, {label_col} int")


def generate_toxic_text(
    rng: random.Random, length: int, position: int, insult: str
) -> str:
    words = generate_words(rng, length)
    words[position] = insult
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)
    texts = [
        generate_toxic_text(rng, 60, rng.randrange(60), rng.choice(INSULTS))
        for _ in range(40)
    ]
    texts += [generate_text(rng, rng.randrange(1, 120)) for _ in range(260)]
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(300)] + [
        (9001, 1),
        (9002, 0),
        (None, 1),
        (9003, None),
    ]
    return train_toxicity(
        make_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS]),
        make_labels_df(spark, labels, "toxic"),
    )


def test_detects_single_insult_at_any_position(model):
    rng = random.Random(11)
    texts = [
        generate_toxic_text(rng, 100, position, INSULTS[0]) for position in range(100)
    ]
    texts += [
        generate_toxic_text(rng, 50_000, -1, INSULTS[1]),
        "GRUBWIT!",
        generate_toxic_text(rng, 30, 9, "snarfheads"),
    ]
    assert min(model.score_texts(pa.array(texts)).to_pylist()) >= 0.7
    assert (
        max(
            model.score_texts(
                pa.array([generate_text(rng, 10**power) for power in range(5)])
            ).to_pylist()
        )
        < 0.7
    )


def test_toxicity_scoring_handles_edge_case_rows(spark, model):
    scores = [
        row[0]
        for row in make_documents_df(spark, EDGE_CASE_ROWS)
        .select(model.score())
        .collect()
    ]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.7 for score in scores
    )
    assert make_documents_df(spark, []).select(model.score()).collect() == []


def test_toxicity_falls_back_to_smoothed_prior_of_bounded_sample_without_both_classes(
    spark,
):
    rng = random.Random(12)
    texts = [
        generate_text(rng, 200)[:300].encode("ascii", "replace").decode()
        for _ in range(20)
    ]
    corpus_df = make_documents_df(spark, enumerate(texts))
    negative_labels_df = make_labels_df(
        spark, [(doc_id, 0) for doc_id in range(20)], "toxic"
    )
    cases = [
        (negative_labels_df.limit(0), {}, 1 / 2),
        (negative_labels_df, {"max_texts": 8}, 1 / 10),
        (negative_labels_df, {"max_bytes": 1000}, 1 / 5),
    ]
    for labels_df, sample_limits, expected_prior in cases:
        scores = train_toxicity(corpus_df, labels_df, **sample_limits).score_texts(
            pa.array(["any text", ""])
        )
        assert scores.to_pylist() == pytest.approx([expected_prior] * 2)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = initial_weights(3, 2, rng)
    weights = {
        name: values + rng.normal(0, 0.1, values.shape)
        for name, values in weights.items()
    }
    inputs = rng.standard_normal((5, 4, 3))
    logit_grads = rng.standard_normal(4)
    weight_grads, input_grads = ForwardPass(
        weights, inputs, for_training=True
    ).gradients(logit_grads)
    baseline = ForwardPass(weights, inputs).logits @ logit_grads
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            numerical_grad = (
                ForwardPass(weights, inputs).logits @ logit_grads - baseline
            ) / 1e-6
            values[index] -= 1e-6
            assert gradient[index] == pytest.approx(numerical_grad, abs=1e-4)


@pytest.mark.parametrize(
    ("query", "label", "bar"),
    [
        (queries.toxicity_scores, "toxic", 0.85),
        (queries.quality_scores, "quality", 0.9),
    ],
)
def test_held_out_balanced_accuracy_meets_threshold(
    spark, medium_dir, query, label, bar
):
    predictions_df = (
        query(spark, medium_dir)
        .where("held_out")
        .join(read_table(spark, medium_dir, "labels"), "doc_id")
    )
    recall_by_label = (
        predictions_df.groupBy(label)
        .agg(avg((col("predicted") == col(label)).cast("int")))
        .collect()
    )
    assert (
        len(recall_by_label) == 2
        and np.mean([row[1] for row in recall_by_label]) >= bar
    )


def test_text_statistics_match_hand_computed_values(spark):
    rows = [(1, "Ab ab ab 123.\n#\n#"), (2, None)]
    text_stats, null_stats = (
        row[1]
        for row in sorted(
            make_documents_df(spark, rows).select("doc_id", text_statistics()).collect()
        )
    )
    ratios = np.array([6, 1, 3, 1, 2, 10, 0, 6, 4, 4, 0, 4, 8]) / 12
    assert text_stats == pytest.approx([*np.log1p([6, 2, 2]), *np.sqrt(ratios)])
    assert null_stats == [0] * len(STATISTICS)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).standard_normal((20, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=0)(points)
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.03


@pytest.mark.usefixtures("fragmented")
def test_distributed_ridge_weights_and_leave_one_out_score_match_local_fits(spark):
    points = np.random.default_rng(2).standard_normal((90, 3))
    labels = (points.prod(axis=1) > 0).astype(int)
    features = FourierFeatures.draw(np.ones(3), 30, seed=0)
    rows = zip(range(90), points.tolist(), labels.tolist(), strict=True)
    train_df = create_local_dataframe(
        spark, rows, "row int, statistics array<double>, label int"
    ).repartition(4)

    def fit_locally(row_slice):
        design = features(points[row_slice])
        return np.linalg.solve(
            design.T @ design + 0.5 * np.eye(30),
            design.T @ (labels[row_slice] - labels.mean()),
        )

    ridge = Ridge.fit(train_df, features, penalty=0.5)
    assert ridge.weights == pytest.approx(fit_locally(slice(None)))
    loo_score = (
        train_df.where("row = 0").select(ridge.leave_one_out_score()).collect()[0][0]
    )
    assert loo_score == pytest.approx(
        labels.mean() + features(points[0]) @ fit_locally(slice(1, None))
    )


def test_isotonic_pools_adjacent_violators():
    fitted = isotonic(
        np.array([0.0, 0.6, 0.9, 0.0, 1.0]), np.array([1.0, 1.0, 1.0, 3.0, 1.0])
    )
    assert fitted == pytest.approx([0, 0.3, 0.3, 0.3, 1])


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(9004, 1), (9001, None), (77, 0)], 1.0)]
)
def test_quality_scoring_handles_edge_case_rows_with_few_or_no_labels(
    spark, labels, score
):
    scored_df = score_quality(
        make_documents_df(spark, EDGE_CASE_ROWS),
        make_labels_df(spark, labels, "quality"),
    )
    assert [row.score for row in scored_df.collect()] == [score] * len(EDGE_CASE_ROWS)


def test_empty_input_returns_no_quality_scores(spark):
    assert (
        score_quality(
            make_documents_df(spark, []), make_labels_df(spark, [(1, 1)], "quality")
        ).collect()
        == []
    )


def test_binary_labels_drops_conflicting_and_invalid_labels(spark):
    labels_df = make_labels_df(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (3, 0), (None, 1), (4, 7)],
        "toxic",
    )
    assert sorted(map(tuple, binary_labels(labels_df, "toxic").collect())) == [
        (1, 1),
        (3, 0),
    ]
