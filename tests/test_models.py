"""Tests comparing models with independent reference fits, and with simple baselines on holdout sales."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, lit, pmod, when

from deedlake.analytics import anomalies, models, properties
from deedlake.operators.clustering import with_clusters
from deedlake.operators.linear import LinearModel
from deedlake.operators.ordered import with_nearest_value
from deedlake.plans import market
from deedlake.plans import models as queries
from deedlake.plans.common import TRAINING_CUTOFF, typed_sales
from deedlake.plans.statements import statement, expand_shared_subqueries
from deedlake.sources.tables import create_local_dataframe
from tests.builders import make_sale, make_sales_df, utc
from tests.comparing import assert_same_rows, create_duckdb_connection


def select(data_dir, sql):
    return (
        create_duckdb_connection(data_dir)
        .sql(expand_shared_subqueries(sql))
        .to_arrow_table()
        .to_pandas()
    )


def to_pandas(df):
    return df.toArrow().to_pandas()


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_price_regression_matches_least_squares_fit(spark, data_dir):
    fit_pdf = to_pandas(queries.price_regression(spark, data_dir))
    train_pdf = select(
        data_dir,
        """SELECT *, 1 AS intercept, ln(sqft_living) AS log_sqft_living, ln(sqft_lot) AS log_sqft_lot
           FROM ${silver} WHERE isfinite(price)""",
    )
    design_matrix = train_pdf[fit_pdf.term].to_numpy(float)
    scaled_matrix = design_matrix / np.abs(design_matrix).max(axis=0).clip(1)
    reference_coefficients, *_ = np.linalg.lstsq(scaled_matrix, np.log(train_pdf.price))
    assert len(fit_pdf) == 12
    assert set(fit_pdf.n_rows) == {len(train_pdf)}
    np.testing.assert_allclose(
        design_matrix @ fit_pdf.coefficient,
        scaled_matrix @ reference_coefficients,
        atol=1e-7,
    )


def test_models_handle_values_that_overflow_when_squared(spark):
    df = create_local_dataframe(
        spark,
        [(1e300, 1.0, 6.0), (0.0, 1.0, 5.0), (0.0, 2.0, 7.0)],
        "x double, y double, z double",
    )
    model = LinearModel.fit(df, ["x", "y"], "z")
    assert [
        model.intercept,
        model.coefficients["x"] * 1e300,
        model.coefficients["y"],
    ] == pytest.approx([3, 1, 2])

    train_rows = [
        make_sale(id=i, grade=1e300 if i < 2 else 7.0, price=1000.0 + i)
        for i in range(20)
    ]
    sales_df = make_sales_df(
        spark, *train_rows, make_sale(id=99, date=utc("2025-02-01"), condition=-1e300)
    )
    assert (
        1000
        <= models.predict_prices(sales_df, TRAINING_CUTOFF).first().predicted_price
        <= 1020
    )
    assert set(to_pandas(models.market_segments(sales_df)).segment) == set(range(8))


def test_repeat_sales_index_matches_least_squares_fit(spark, data_dir):
    index_pdf = to_pandas(market.repeat_sales_index(spark, data_dir)).sort_values(
        "quarter_start"
    )
    pairs_pdf = select(data_dir, statement("repeat_sale_pairs"))
    first_quarter, second_quarter = (
        pd.to_datetime(pairs_pdf[column]).dt.to_period("Q")
        for column in ("first_day", "second_day")
    )
    quarters = pd.to_datetime(index_pdf.quarter_start).dt.to_period("Q")
    design_matrix = np.column_stack(
        [
            (second_quarter == quarter).astype(int) - (first_quarter == quarter)
            for quarter in quarters
        ]
    )
    log_levels, *_ = np.linalg.lstsq(
        design_matrix[:, 1:], np.log(pairs_pdf.price_ratio)
    )
    assert index_pdf.n_pairs.tolist() == np.abs(design_matrix).sum(axis=0).tolist()
    assert index_pdf.n_pairs.sum() == 2 * (first_quarter != second_quarter).sum()
    np.testing.assert_allclose(
        index_pdf.price_index, 100 * np.exp([0, *log_levels]), rtol=1e-9
    )


def test_repeat_sales_index_is_null_for_quarters_disconnected_from_base_quarter(spark):
    rows = [
        (1, "2020-01-01", 100.0),
        (1, "2020-06-30", 150.0),
        (2, "2021-01-01", 1.0),
        (2, "2021-10-01", 2.0),
    ]
    sales_df = make_sales_df(
        spark,
        *[
            make_sale(id=property_id, date=utc(day), price=price)
            for property_id, day, price in rows
        ],
    )
    assert_same_rows(
        properties.repeat_sales_index(sales_df),
        [
            (date(2020, 1, 1), 1, 100.0),
            (date(2020, 4, 1), 1, 150.0),
            (date(2021, 1, 1), 1, None),
            (date(2021, 10, 1), 1, None),
        ],
    )


def test_price_prediction_outperforms_zipcode_median_baseline(spark, medium_dir):
    predictions_pdf = to_pandas(queries.price_prediction(spark, medium_dir))
    train_pdf = select(medium_dir, "SELECT * FROM ${priced} WHERE date < '2025-01-01'")
    baseline = predictions_pdf.zipcode.map(
        train_pdf.groupby("zipcode").price.median()
    ).fillna(train_pdf.price.median())
    errors = [
        (estimate / predictions_pdf.price - 1).abs().median()
        for estimate in (predictions_pdf.predicted_price, baseline)
    ]
    assert errors[0] <= 0.8 * errors[1]


def test_price_prediction_handles_edge_cases_without_target_leakage(spark, awkward_dir):
    sales_df = typed_sales(spark, awkward_dir)
    predictions_df = models.predict_prices(sales_df, TRAINING_CUTOFF)
    predicted_prices = to_pandas(predictions_df).predicted_price
    assert (
        len(predicted_prices)
        == len(
            select(awkward_dir, "SELECT id FROM ${priced} WHERE date >= '2025-01-01'")
        )
        > 0
    )
    assert predicted_prices.between(0, math.inf, inclusive="neither").all()

    perturbed_price = when(col("date") >= lit(TRAINING_CUTOFF), 2).otherwise(1) * col(
        "price"
    )
    perturbed_predictions_df = models.predict_prices(
        sales_df.withColumn("price", perturbed_price), TRAINING_CUTOFF
    )
    assert_same_rows(
        perturbed_predictions_df.drop("price"), predictions_df.drop("price")
    )


def test_grade_prediction_outperforms_median_baseline(spark, medium_dir):
    predictions_pdf = to_pandas(queries.grade_prediction(spark, medium_dir)).dropna(
        subset="grade"
    )
    baseline = select(
        medium_dir, "SELECT grade FROM ${sales} WHERE date < '2025-01-01'"
    ).grade.median()
    assert (
        predictions_pdf.predicted_grade - predictions_pdf.grade
    ).abs().mean() <= 0.8 * (baseline - predictions_pdf.grade).abs().mean()


def test_grade_prediction_assigns_training_labels_to_edge_cases(spark, awkward_dir):
    sales_pdf = select(
        awkward_dir,
        "SELECT *, (isfinite(grade) AND date < '2025-01-01') IS TRUE AS known FROM ${sales}",
    )
    predicted_grades = to_pandas(
        queries.grade_prediction(spark, awkward_dir)
    ).predicted_grade
    assert len(predicted_grades) == (~sales_pdf.known).sum()
    assert predicted_grades.isin(sales_pdf.grade[sales_pdf.known]).all()


def test_zipcode_prediction_is_comparable_to_nearest_centroid_baseline(
    spark, medium_dir
):
    predictions_pdf = to_pandas(queries.zipcode_from_location(spark, medium_dir))
    predictions_pdf = predictions_pdf[
        predictions_pdf.zipcode.str.fullmatch("[0-9]{5}", na=False)
    ]
    centroids_pdf = select(
        medium_dir,
        """SELECT zipcode, median(lat) AS lat, median(long) AS long FROM ${sales}
           WHERE ${on_globe} AND date < '2025-01-01' AND regexp_full_match(zipcode, '[0-9]{5}') GROUP BY ALL""",
    )
    offsets = (
        predictions_pdf[["lat", "long"]].to_numpy()[:, None]
        - centroids_pdf[["lat", "long"]].to_numpy()
    )
    baseline = centroids_pdf.zipcode.to_numpy()[(offsets**2).sum(axis=2).argmin(axis=1)]
    assert (predictions_pdf.predicted_zipcode == predictions_pdf.zipcode).mean() >= (
        baseline == predictions_pdf.zipcode
    ).mean() - 0.03


def test_zipcode_prediction_assigns_one_training_label_per_edge_case_location(
    spark, awkward_dir
):
    predictions_pdf = to_pandas(queries.zipcode_from_location(spark, awkward_dir))
    is_training = "regexp_full_match(zipcode, '[0-9]{5}') AND date < '2025-01-01'"
    expected_pdf = select(
        awkward_dir,
        "SELECT id FROM ${sales} WHERE ${on_globe} AND "
        + f"({is_training}) IS NOT TRUE",
    )
    assert len(predictions_pdf) == len(expected_pdf)
    assert predictions_pdf.predicted_zipcode.isin(["00123", "98000", "98001"]).all()
    assert (
        predictions_pdf.groupby(["lat", "long"]).predicted_zipcode.nunique() == 1
    ).all()


@pytest.mark.parametrize(
    "predict", [models.predict_prices, models.predict_grades, models.predict_zipcodes]
)
def test_prediction_raises_on_empty_training_set(spark, predict):
    with pytest.raises(models.EmptyTrainingSetError):
        predict(
            make_sales_df(spark, make_sale(date=utc("2025-06-01"))), TRAINING_CUTOFF
        )


def test_market_segments_converge_with_low_inertia(spark, medium_dir):
    features_pdf = select(
        medium_dir,
        f"""SELECT id, ln(price) AS price, ln(sqft_lot) AS lot, yr_built, ln(sqft_living) AS living, grade
            FROM ({statement("latest_property_state")}) AS latest
            WHERE isfinite(latest.price + sqft_living + sqft_lot + grade)
                AND least(latest.price, sqft_living, sqft_lot, grade) > 0 AND yr_built >= 1000""",
    ).set_index("id")
    scaled_pdf = (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    segments = (
        to_pandas(queries.market_segments(spark, medium_dir)).set_index("id").segment
    )
    assert sorted(segments.index) == sorted(scaled_pdf.index)
    assert set(segments) == set(range(8))

    def compute_inertia(labels):
        return (
            ((scaled_pdf - scaled_pdf.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    squared_distances = (
        (
            scaled_pdf.to_numpy()[:, None]
            - scaled_pdf.groupby(segments).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)
    assert (
        squared_distances.argmin(axis=1) == segments[scaled_pdf.index]
    ).mean() >= 0.95
    assert compute_inertia(segments) <= 0.9 * compute_inertia(
        [scaled_pdf.price > 0, scaled_pdf.lot > 0, scaled_pdf.yr_built > 0]
    )


@pytest.mark.parametrize("distinct_points", [1, 3, 8])
def test_clustering_uses_as_many_clusters_as_distinct_points_allow(
    spark, distinct_points
):
    values = [0.0] * 500 + [10.0**-power for power in range(distinct_points - 1)]
    clustered_df = with_clusters(
        create_local_dataframe(spark, [(value,) for value in values], "x double"),
        ["x"],
        8,
        seed=0,
    )
    assert set(to_pandas(clustered_df).cluster) == set(range(distinct_points))


def test_injected_anomalies_score_above_95th_percentile(spark, medium_dir):
    sales_df = typed_sales(spark, medium_dir)
    inlier = (
        anomalies.anomaly_scores(sales_df)
        .where("n_missing = 0 AND id IS NOT NULL")
        .orderBy("score")
        .first()
    )
    template_df = sales_df.where(
        (col("id") == inlier.id) & (col("price") == inlier.price)
    ).limit(1)
    injected_by_cause = {
        "price": template_df.withColumn("price", col("price") * 10),
        "size": template_df.withColumn("sqft_living", col("sqft_living") / 10.76),
        "age": template_df.withColumn("yr_built", col("yr_built") - 1000),
        "location": template_df.withColumn("long", -col("long")),
    }
    for i, anomaly_df in enumerate(injected_by_cause.values()):
        sales_df = sales_df.unionByName(anomaly_df.withColumn("id", lit(-1 - i)))

    scores_pdf = to_pandas(anomalies.anomaly_scores(sales_df))
    injected_pdf = scores_pdf[scores_pdf.id < 0].sort_values("id", ascending=False)
    assert injected_pdf.main_cause.tolist() == list(injected_by_cause)
    assert (injected_pdf.score > max(6, scores_pdf.score.quantile(0.95))).all()


def test_anomaly_scores_are_finite_for_all_edge_cases(spark, awkward_dir):
    sales_df = typed_sales(spark, awkward_dir)
    scores = to_pandas(anomalies.anomaly_scores(sales_df)).score
    assert len(scores) == sales_df.count()
    assert np.isfinite(scores).all()


def test_sparse_and_null_zipcodes_do_not_inflate_false_positive_rate(spark, medium_dir):
    sales_df = typed_sales(spark, medium_dir)
    bucket = pmod(F.hash("id", "date"), lit(20))
    sparse_zipcode = concat(
        "zipcode", lit("/"), pmod(F.hash("id"), lit(8)).cast("string")
    )
    sales_df = sales_df.withColumn(
        "zipcode", when(bucket == 0, sparse_zipcode).when(bucket > 1, col("zipcode"))
    )
    by_zipcode_type = anomalies.anomaly_scores(sales_df).groupBy(
        col("zipcode").contains("/")
    )
    anomaly_rates = dict(
        by_zipcode_type.agg(avg((col("score") > 6).cast("int"))).collect()
    )
    assert (
        max(anomaly_rates[True], anomaly_rates[None])
        <= 1.5 * anomaly_rates[False]
        < 0.08
    )


def test_grade_prediction_supports_high_cardinality_labels(spark):
    grades = np.linspace(1, 13, 240).tolist()
    sales = [
        make_sale(
            id=i, date=utc(day), grade=grade, sqft_living=500 * math.exp(grade / 5)
        )
        for i, grade in enumerate(grades)
        for day in ("2020-01-01", "2025-06-01")
    ]
    predictions_pdf = to_pandas(
        models.predict_grades(make_sales_df(spark, *sales), TRAINING_CUTOFF)
    )
    assert set(predictions_pdf.predicted_grade) <= set(grades)
    assert (predictions_pdf.predicted_grade - predictions_pdf.grade).abs().max() < 0.06


def test_with_nearest_value_selects_closest_and_breaks_ties_downward(spark):
    values_df = create_local_dataframe(
        spark, zip([-9.0, 1.4, 1.5, 1.6, 1.6, 6.0, 6.5, 99.0]), "value double"
    )
    actual_df = with_nearest_value(
        values_df,
        "value",
        create_local_dataframe(spark, zip([10.0, 1.0, 2.0, 2.0]), "step double"),
        "choice",
    )
    assert [row.choice for row in sorted(actual_df.collect())] == [
        1,
        1,
        1,
        2,
        2,
        2,
        10,
        10,
    ]
