"""Test the models, evaluating predictions on held-out rows."""

import math

import numpy as np
import pytest

from scentlake.models import jobs, launches, linear
from scentlake.models.forecast import forecast_prices
from scentlake.models.premium import estimate_brand_premiums
from scentlake.models.segments import segment_products
from scentlake.schemas import SERIES_KEY
from tests.support import day, create_df, run_statement, values

PROFILE_SCHEMA = {
    **dict.fromkeys(["name", "brand", "brand_origin", "family", "gender"], "string"),
    **{
        "first_date": "date",
        "year": "int",
        "notes": "array<string>",
        "accords": "array<string>",
    },
    **dict.fromkeys(["price_per_ml", "sentiment_polarisation"], "double"),
}


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def area_under_curve(labelled_scores):
    positives, negatives = (
        np.array([score for label, score in labelled_scores if label is target])
        for target in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def make_profile(name, first_day, **overrides):
    return {
        "name": name,
        "brand": name[0],
        "first_date": day(first_day),
        "notes": [],
        "accords": [],
        **overrides,
    }


def test_launch_price_model_beats_geometric_mean_baseline(spark, large_dir):
    predictions_pdf = jobs.launch_price_model(spark, large_dir).toPandas()
    assert np.isfinite(np.log(predictions_pdf["predicted_ppm"])).all()
    priced_pdf = predictions_pdf.dropna()
    actual, predicted = np.log(
        priced_pdf[priced_pdf["is_new"]][["price_per_ml", "predicted_ppm"]].to_numpy().T
    )
    baseline = np.log(priced_pdf[~priced_pdf["is_new"]]["price_per_ml"]).mean()
    assert len(actual) >= 200
    assert np.linalg.norm(predicted - actual) <= 0.65 * np.linalg.norm(
        baseline - actual
    )


def test_crowd_pleaser_model_beats_random_baseline(spark, large_dir):
    held_out = values(
        jobs.crowd_pleaser_model(spark, large_dir).where("is_new").dropna(),
        "is_pleaser",
        "probability",
    )
    assert len(held_out) >= 300 and area_under_curve(held_out) >= 0.63


def test_card_match_model_meets_auc_threshold_on_held_out_cards(
    spark, large_dir, store
):
    cards_df = jobs.card_match_model(spark, large_dir, store.root.uri)
    held_out = values(cards_df.where("held_out").dropna(), "label", "probability")
    assert len(held_out) >= 300 and area_under_curve(held_out) >= 0.92
    assert values(cards_df, "card_id") == sorted(
        run_statement("card_size_check", large_dir)["card_id"].to_pylist()
    )
    assert (store.root / "models/card_match").exists()


def test_new_product_prices_do_not_leak_into_predictions(spark, store):
    train_rows = [
        make_profile(brand + n, 1, price_per_ml=price)
        for brand, price in [("a", 1), ("b", 8)]
        for n in "123"
    ]
    predictions = []
    for price in (0.01, 500.0):
        new_rows = [
            make_profile(name, 40, price_per_ml=price)
            for name in ("a new", "b new", "c unseen")
        ]
        predictions_df = launches.predict_prices(
            store, create_df(spark, PROFILE_SCHEMA, train_rows + new_rows), day(31)
        )
        predictions.append(
            [
                ppm
                for _, ppm in values(
                    predictions_df.where("is_new"), "name", "predicted_ppm"
                )
            ]
        )
    cheap_ppm, expensive_ppm, unseen_ppm = predictions[0]
    assert (
        predictions[0] == predictions[1]
        and 1 < cheap_ppm < unseen_ppm < expensive_ppm < 8
    )


def test_single_class_training_returns_valid_probabilities(spark, store):
    scores = [("a", 1, 0.9), ("b", 40, -1.0), ("c", 1, None)]
    products = [
        make_profile(name, first_day, sentiment_polarisation=score)
        for name, first_day, score in scores
    ]
    predictions_df = launches.predict_appeal(
        store, create_df(spark, PROFILE_SCHEMA, products), day(31)
    )
    assert [
        0.5 < probability <= 1 for probability in values(predictions_df, "probability")
    ] == [True] * 3


def test_roc_auc_gives_ties_half_weight(spark):
    rows = [
        (True, 3.0),
        (True, 1.0),
        (False, 1.0),
        (False, -999.0),
        (False, 4.0),
        (None, 9.0),
    ]
    actual = linear.compute_roc_auc(
        create_df(spark, {"label": "boolean", "score": "double"}, rows),
        "label",
        "score",
    )
    assert actual == {"score": pytest.approx(area_under_curve(rows))}


def test_segments_are_compact_converged_and_deterministic(spark, sample_dir):
    accords_by_product = {
        (p["name"], p["brand"]): p["accords"]
        for p in run_statement("current_products", sample_dir).to_pylist()
    }
    actual = sorted(jobs.scent_segments(spark, sample_dir).collect())
    assert [row[:3] for row in actual] == sorted(
        (*key, len(accords)) for key, accords in accords_by_product.items() if accords
    )

    vocabulary = sorted(
        {accord for accords in accords_by_product.values() for accord in accords}
    )
    vectors = np.array(
        [
            np.isin(vocabulary, accords_by_product[row[:2]]) / math.sqrt(row.n_accords)
            for row in actual
        ]
    )
    segments = np.array([row.segment for row in actual])
    assert set(segments) == set(range(8))
    centroids = np.array(
        [vectors[segments == segment].mean(axis=0) for segment in range(8)]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(actual)), segments]
    assert [row.distance for row in actual] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert (assigned_distances <= distances.min(axis=1) + 1e-6).mean() >= 0.97
    assert (assigned_distances**2).sum() <= 0.7 * (
        (vectors - vectors.mean(axis=0)) ** 2
    ).sum()
    assert [
        row.segment for row in sorted(jobs.scent_segments(spark, sample_dir).collect())
    ] == list(segments)


def test_segmentation_handles_fewer_distinct_accord_sets_than_segments(spark, store):
    accords_by_product = {
        "a": ["oud", "rose"],
        "b": ["oud", "rose"],
        "c": ["fig"],
        "d": [],
    }
    products_df = create_df(
        spark,
        PROFILE_SCHEMA,
        [
            make_profile(name, 1, accords=accords)
            for name, accords in accords_by_product.items()
        ],
    )
    a, b, c = sorted(segment_products(store, products_df).collect())
    assert a.segment == b.segment != c.segment and a.distance == c.distance == 0


def test_brand_premiums_match_closed_form_ridge_solution(spark, sample_dir):
    products_pdf = (
        run_statement("current_products", sample_dir)
        .to_pandas()
        .dropna(subset=["price_per_ml", "rating"])
    )
    brands, brand_idx = np.unique(products_pdf["brand"], return_inverse=True)
    families, family_idx = np.unique(
        products_pdf["family"].str.lower(), return_inverse=True
    )
    features = [
        np.eye(len(brands))[brand_idx],
        np.eye(len(families))[family_idx],
        products_pdf["rating"],
    ]
    design = np.column_stack([*features, np.ones(len(products_pdf))])
    log_prices = np.log(products_pdf["price_per_ml"].to_numpy())
    coefficients = np.linalg.solve(
        design.T @ design + np.diag([1] * (design.shape[1] - 1) + [0]),
        design.T @ log_prices,
    )

    actual = sorted(jobs.brand_price_premium(spark, sample_dir).collect())
    assert [(row.brand, row.n_products) for row in actual] == list(
        zip(brands, np.bincount(brand_idx))
    )
    assert [row.premium for row in actual] == pytest.approx(
        np.exp(coefficients[: len(brands)]), rel=1e-9
    )
    ratios = np.exp(
        np.bincount(brand_idx, log_prices) / np.bincount(brand_idx) - log_prices.mean()
    )
    assert [row.raw_ratio for row in actual] == pytest.approx(ratios, rel=1e-9)


def test_single_product_brand_log_premium_shrinks_by_half(spark):
    schema = {
        name: PROFILE_SCHEMA[name] for name in ("brand", "brand_origin", "family")
    }
    schema |= dict.fromkeys(["rating", "price_per_ml"], "double")
    products = [
        ("a", "niche", "Fig", 4.0, 16.0),
        ("b", "niche", "FIG", 4.0, 1.0),
        ("c", "niche", "fig", None, 9.0),
    ]
    actual = values(
        estimate_brand_premiums(create_df(spark, schema, products)),
        "brand",
        "raw_ratio",
        "premium",
    )
    assert actual == [
        ("a", pytest.approx(4), pytest.approx(2)),
        ("b", pytest.approx(0.25), pytest.approx(0.5)),
    ]


def test_forecast_beats_last_price_baseline(spark, large_dir):
    forecast_pdf = jobs.price_forecast(spark, large_dir).toPandas()
    assert np.isfinite(np.log(forecast_pdf["forecast_eur"])).all() and set(
        forecast_pdf.groupby(SERIES_KEY).size()
    ) == {7}
    actual, forecast, baseline = np.log(
        forecast_pdf.dropna()[["actual_eur", "forecast_eur", "last_eur"]].to_numpy().T
    )
    assert (
        len(actual) >= 10_000
        and np.abs(forecast - actual).mean() <= 0.8 * np.abs(baseline - actual).mean()
    )


def test_forecast_ignores_outliers_and_prices_after_cutoff(spark):
    schema = {
        **dict.fromkeys(SERIES_KEY, "string"),
        "scrape_date": "date",
        "price_eur": "double",
    }
    prices = {
        "recovered": [50, 50, 50, 5, 50, 50],
        "stray": [80, 80, 80, 80, 80, 8, 999],
        "single": [7],
    }
    rows = [
        (name, "x", "USA", day(day_no), price)
        for name, series in prices.items()
        for day_no, price in enumerate(series, 1)
    ]
    forecast_df = forecast_prices(
        create_df(spark, schema, [*rows, ("too new", "x", "USA", day(7), 1)]),
        day(6),
        days=1,
    )
    assert values(
        forecast_df, "name", "forecast_date", "forecast_eur", "last_eur", "actual_eur"
    ) == [
        ("recovered", day(7), 50, 50, None),
        ("single", day(7), 7, 7, None),
        ("stray", day(7), pytest.approx(80), 8, 999),
    ]
