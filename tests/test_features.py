import numpy as np
import pandas as pd
import pytest

from scentlake.features import encoding, engineering, jobs, scaling, selection
from scentlake.features.engineering import Encoders
from scentlake.operators.weights import WEIGHT_COLUMN
from scentlake.schemas import VOTE_COLUMNS
from tests.support import (
    create_df,
    listing,
    get_physical_plan,
    collect_rows,
    settings,
    snapshot,
    values,
    write_inputs,
)

CATEGORICAL_SCHEMA = dict.fromkeys(
    ["gender", "brand_origin", "family", "price_band"], "string"
)
NUMERIC_SCHEMA = {"rating": "double", "price_per_ml": "double", "votes": "bigint"}


def test_derives_features_for_two_products(spark, tmp_path):
    def make_votes(*counts):
        return {
            f"{column}_raw": str(count)
            for column, count in zip(VOTE_COLUMNS.values(), counts)
        }

    raw_fields = {
        "year_raw": "2015",
        "top_notes_raw": "bergamot, pepper",
        "base_notes_raw": "cedar, Pepper",
    }
    community = [
        snapshot(1, **raw_fields, **make_votes(500, 300, 100, 50, 50, 40, 80, 60, 30)),
        snapshot(
            2,
            brand="Al Sahra",
            year_raw="2020",
            **make_votes(200, 400, 150, 80, 170, 10, 15, 70, 90),
        ),
    ]
    prices = [
        ("Norte", "USA", "120"),
        ("Al Sahra", "UAE", "20"),
        ("Norte", "UAE", "80"),
        ("Al Sahra", "USA", "35"),
    ]
    listings = [
        listing(n, brand=brand, country=country, price_raw=price)
        for n, (brand, country, price) in enumerate(prices)
    ]
    origins = [("al sahra", "arabic")]
    data_dir = write_inputs(
        tmp_path, raw_listings=listings, raw_community=community, brand_origins=origins
    )
    assert sorted(jobs.derived_features(spark, data_dir).collect())[:2] == [
        (0, 1, "designer", "premium", 0.45, 0.8, "summer", 3, 11, 0.5),
        (1, 2, "arabic", "budget", 0.03, 0.6, "winter", 0, 6, 0.75),
    ]


@pytest.mark.parametrize("inline_limit", [encoding.MAX_INLINE_VALUES, 0])
def test_saved_encoders_apply_to_unseen_rows_without_refitting(
    spark, store, monkeypatch, inline_limit
):
    monkeypatch.setattr(encoding, "MAX_INLINE_VALUES", inline_limit)
    train = [
        ("male", "designer", "Amber Woody", "premium", 4, 1.5, None),
        (None, "arabic", "", "budget", 2, 1.5, None),
    ]
    unseen = [
        ("unisex", "arabic", "AMBER WOODY", "luxury", 5.0, 9.0, 7),
        (None, "niche", "Fig", "budget", None, 1, 7),
    ]
    Encoders.fit(
        store, create_df(spark, CATEGORICAL_SCHEMA | NUMERIC_SCHEMA, train), prune=False
    )
    encoded = Encoders.load(store).apply(
        create_df(spark, CATEGORICAL_SCHEMA | NUMERIC_SCHEMA, unseen)
    )
    assert values(
        encoded,
        *engineering.ENCODED_COLUMNS,
        *scaling.SCALED_COLUMNS,
        "fam_amber_woody",
        "fam_unknown",
    ) == [
        (None, 0, "fam_amber_woody", None, 1.5, 0.0, None, None, 1, 0),
        (1, None, None, "band_budget", 0.5, 0.0, None, None, 0, 0),
    ]


@pytest.mark.parametrize(
    ("families", "kept"),
    [
        ({"a": 900, "b": 89, "c": 11}, ["fam_a", "fam_b", "fam_c"]),
        ({"a": 900, "b": 90, "c": 10}, ["fam_a", "fam_b"]),
        ({"a": 995, "b": 5}, ["band_budget", "fam_a", "fam_b"]),
    ],
)
def test_drops_low_variance_columns_unless_none_would_remain(spark, families, kept):
    rows = [
        ("male", "niche", family, "budget")
        for family, count in families.items()
        for _ in range(count)
    ]
    variance_df = selection.with_variance(
        encoding.count_categories(create_df(spark, CATEGORICAL_SCHEMA, rows))
    )
    assert values(variance_df.where("kept"), "value") == [*kept, "male", "niche"]


def test_correlations_use_pairwise_complete_rows_and_drop_later_collinear_feature(
    spark,
):
    rng = np.random.default_rng(1)
    base, noise = rng.normal(3, 1, (2, 300))
    pdf = pd.DataFrame(
        {
            "a": base,
            "twin": -2 * base,
            "flat": 0.1,
            "loose": base + noise,
            "absent": np.nan,
        }
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.3)
    df = create_df(
        spark,
        dict.fromkeys(pdf, "double"),
        pdf.replace({np.nan: None}).to_dict("records"),
    )
    actual = selection.correlations(df.repartition(3), list(pdf)).collect()
    expected = pdf.corr()
    assert len(actual) == 10
    for a, b, n_rows, r, b_dropped in actual:
        assert n_rows == len(pdf[[a, b]].dropna())
        assert (
            r is None
            if {"flat", "absent"} & {a, b}
            else r == pytest.approx(expected[a][b], abs=1e-12)
        )
        assert b_dropped == (b == "twin")


def test_wide_table_includes_selected_columns_and_excludes_dropped_columns(
    spark, store, small_dir
):
    jobs.engineer_features(spark, small_dir, store.root.uri)
    encoders = Encoders.load(store)
    wide_df = store.table(engineering.FEATURES_TABLE).read()
    assert encoders.dropped and not set(encoders.dropped) & set(wide_df.columns)
    indicators = [
        name
        for name in wide_df.columns
        if name.startswith(("fam_", "band_")) and name != "band_column"
    ]
    assert indicators == list(encoders.indicators)
    for row in collect_rows(wide_df):
        assert {name for name in indicators if row[name]} == {
            row["family_column"],
            row["band_column"],
        } - {None}


def test_one_hot_encodes_every_category_unless_sparse(spark, store):
    rows = [("male", "niche", f"f{n}", "budget", 4.0, 1.0, 5) for n in range(2_001)]
    df = create_df(spark, CATEGORICAL_SCHEMA | NUMERIC_SCHEMA, rows)
    wide_df = store.save("wide", Encoders.fit(store, df).apply(df))
    assert sum(name.startswith("fam_") for name in wide_df.columns) == 2_001
    assert values(
        wide_df.where("fam_f2000 = 1"), "family", "fam_f0", "band_budget"
    ) == [("f2000", 0, 1)]
    sparse_df = Encoders.fit(store, df, sparse=True).apply(df)
    assert (
        "fam_f0" not in sparse_df.columns
        and sparse_df.dropna(subset="family_column").count() == 2_001
    )


@pytest.mark.parametrize("heaviest", [1, 5])
def test_weighted_correlation_of_low_variance_features_matches_numpy(spark, heaviest):
    rng = np.random.default_rng(2)
    base, noise = rng.normal(0, 1e-8, (2, 400))
    a = 0.9 + base
    b = 0.9 + base + noise
    weights = rng.integers(heaviest, size=400) + 1
    df = create_df(
        spark,
        {"a": "double", "b": "double", WEIGHT_COLUMN: "bigint"},
        zip(a, b, weights),
    )
    (actual,) = selection.correlations(df.repartition(3), ["a", "b"]).collect()
    assert actual.r == pytest.approx(
        np.corrcoef(np.repeat(a, weights), np.repeat(b, weights))[0, 1], abs=1e-6
    )


def test_moments_are_merged_across_batches_without_per_pair_aggregates(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        rng.normal(5, 1, (300, 3)).cumsum(axis=0) % 97, columns=list("abc")
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    weights = rng.integers(1, 5, 300)
    rows = (
        pdf.replace({np.nan: None})
        .assign(**{WEIGHT_COLUMN: weights})
        .to_dict("records")
    )
    df = create_df(
        spark, dict.fromkeys(pdf, "double") | {WEIGHT_COLUMN: "bigint"}, rows
    )
    repeated = pdf.loc[pdf.index.repeat(weights)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        correlations_df = selection.correlations(df.repartition(2), list(pdf))
        assert (
            "covar_pop" not in get_physical_plan(correlations_df)
            and correlations_df.count() == 3
        )
        for a, b, n_rows, r, _ in correlations_df.collect():
            assert n_rows == len(repeated[[a, b]].dropna()) and r == pytest.approx(
                repeated.corr()[a][b], abs=1e-12
            )
