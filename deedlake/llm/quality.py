"""A quality classifier: kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features approximate a Gaussian kernel with a dot product, so fitting needs only the normal
equations. These are pre-aggregated per partition and have a fixed size regardless of the row count, so training
uses every labelled row. Isotonic regression then maps ridge scores to probabilities. It is fitted on leave-one-out
scores to avoid the optimistic bias of in-sample predictions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, greatest, least, lit, stddev_pop

from deedlake.llm.arrays import as_matrix, list_array, rebatch_by_key
from deedlake.llm.corpus import binary_labels, document_key
from deedlake.llm.staging import stage
from deedlake.llm.text_statistics import STATISTICS, text_statistics

_SCORE_STEPS = 1000
# Floor on each statistic's standard deviation in the labelled rows, to avoid over-scaling near-constant ones.
_MIN_SPREAD = 0.05


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    n_features: int = 384,
    bandwidth: float = 4.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `doc_id`, `variant` and `score`: the probability that `label_col` is 1, given only its text.

    Trains on every document labelled in `labels`, so exclude held-out labels first. `bandwidth` is the kernel
    width in standard deviations of the statistics, and `penalty` is the L2 regularisation strength.

    Null and empty texts are scored normally, and identical texts get identical scores. Duplicate rows are preserved
    in the output but deduplicated for training. Null or conflicting labels and null ids are excluded from training;
    with no usable labels every score is 0.5. Other columns are ignored, texts are never truncated, and empty input
    produces empty output.
    """
    stats_df = stage(
        documents.select(*document_key(), text_statistics().alias("statistics")),
        "statistics",
    )
    train_df = (
        stats_df.join(binary_labels(labels, label_col), "doc_id")
        .distinct()
        .select("statistics", "label")
    )
    train_df = stage(train_df, "examples")
    if train_df.isEmpty():
        return stats_df.select("doc_id", "variant", lit(0.5).alias("score"))

    ridge = Ridge.fit(
        train_df,
        FourierFeatures.for_rows(train_df, n_features, bandwidth, seed),
        penalty,
    )
    loo_scores = train_df.select(ridge.leave_one_out_score().alias("score"), "label")
    score_bin = F.round(
        greatest(lit(-1.0), least(lit(2.0), "score")) * _SCORE_STEPS
    ).alias("step")
    bin_totals = (
        loo_scores.groupBy(score_bin).agg(F.sum("label"), F.count("*")).collect()
    )
    bins, positives, counts = np.array(sorted(bin_totals), float).T
    probabilities = isotonic(positives / counts, counts)

    @arrow_udf("double")
    def predict_proba(statistics: pa.Array) -> pa.Array:
        return pa.array(
            np.interp(
                ridge.score(as_matrix(statistics)) * _SCORE_STEPS, bins, probabilities
            )
        )

    return stats_df.select(
        "doc_id", "variant", F.round(predict_proba("statistics"), 9).alias("score")
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Cosines of random projections, whose dot products approximate a Gaussian kernel (Rahimi and Recht)."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, count: int, seed: int
    ) -> "FourierFeatures":
        """Sample `count` random features for the kernel `exp(-|(x - y) / length_scales|^2 / 2)`."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.standard_normal((len(length_scales), count)) / length_scales[:, None],
            rng.uniform(0, 2 * np.pi, count),
        )

    @classmethod
    def for_rows(
        cls, df: DataFrame, count: int, bandwidth: float, seed: int
    ) -> "FourierFeatures":
        """Sample features with length scales proportional to the standard deviation of each `statistics` element."""
        stddevs = df.agg(
            *(stddev_pop(col("statistics")[i]) for i in range(len(STATISTICS)))
        ).first()
        return cls.draw(bandwidth * np.maximum(stddevs, _MIN_SPREAD), count, seed)

    def __call__(self, samples: np.ndarray) -> np.ndarray:
        angles = samples @ self.frequencies + self.phases
        return np.multiply(
            np.cos(angles, out=angles), np.sqrt(2 / len(self.phases)), out=angles
        )


@dataclass(frozen=True)
class Ridge:
    """Ridge regression of the mean-centred `label` on Fourier features of `statistics`."""

    features: FourierFeatures
    mean: float
    weights: np.ndarray
    inverse: np.ndarray

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: FourierFeatures, penalty: float
    ) -> "Ridge":
        """Accumulate the normal equations per partition, merge the partial sums by equation index, and solve."""
        dim = len(features.phases)
        mean = train_df.agg(avg("label")).first()[0]

        def to_record_batch(indices: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch(
                {
                    "number": indices,
                    "sums": list_array(np.full(len(sums), dim + 1), sums.ravel()),
                }
            )

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((dim, dim + 1))
            for batch in batches:
                design = features(as_matrix(batch["statistics"]))
                sums[:, :dim] += design.T @ design
                sums[:, dim] += design.T @ (batch["label"].to_numpy() - mean)
            if sums.any():
                yield to_record_batch(np.arange(dim), sums)

        def merge_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_key(batches, "number"):
                indices, starts = np.unique(
                    batch["number"].to_numpy(), return_index=True
                )
                yield to_record_batch(
                    indices, np.add.reduceat(as_matrix(batch["sums"]), starts)
                )

        schema = "number bigint, sums array<double>"
        partial_sums = (
            train_df.mapInArrow(sum_partition, schema)
            .repartition("number")
            .sortWithinPartitions("number")
        )
        totals = (
            partial_sums.mapInArrow(merge_partial_sums, schema)
            .toArrow()
            .sort_by("number")
        )
        system = as_matrix(totals["sums"].combine_chunks())
        inverse = np.linalg.inv(system[:, :dim] + penalty * np.eye(dim))
        return cls(features, mean, inverse @ system[:, dim], inverse)

    def score(self, samples: np.ndarray) -> np.ndarray:
        """Predict the uncalibrated score for each row of statistics."""
        return self.mean + self.features(samples) @ self.weights

    def leave_one_out_score(self) -> Column:
        """Return each row's leave-one-out prediction. Only valid for rows in the training set."""

        @arrow_udf("double")
        def predict_loo(statistics: pa.Array, labels: pa.Array) -> pa.Array:
            design = self.features(as_matrix(statistics))
            y_true = labels.to_numpy()
            leverage = np.einsum("ij,ij->i", design @ self.inverse, design)
            return pa.array(
                y_true - (y_true - self.mean - design @ self.weights) / (1 - leverage)
            )

        return predict_loo("statistics", "label")


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to `values` by weighted least squares, using pool adjacent violators (PAVA)."""
    pools: list[tuple[float, float, int]] = []
    for total, weight in zip(values * weights, weights, strict=True):
        pool = (total, weight, 1)
        while pools and pools[-1][0] / pools[-1][1] > pool[0] / pool[1]:
            pool = tuple(
                previous + current
                for previous, current in zip(pools.pop(), pool, strict=True)
            )
        pools.append(pool)
    return np.concatenate(
        [np.full(length, total / weight) for total, weight, length in pools]
    )
