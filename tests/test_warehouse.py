from collections import Counter

import pytest
from pyspark.sql import functions as F

from scentlake.cleaning.snapshots import cleaned_community, cleaned_listings
from scentlake.defaults import INITIAL_LOAD_END, RUN_DATE
from scentlake.sources.store import Store
from scentlake.warehouse import jobs
from scentlake.warehouse.dimensions import assign_surrogate_keys
from scentlake.warehouse.feature_store import FeatureStore, without_earlier_days
from scentlake.warehouse.star import WAREHOUSE_SCHEMAS, Warehouse
from tests.support import (
    assert_same_rows,
    day,
    create_df,
    listing,
    collect_rows,
    run_statement,
    snapshot,
    values,
    write_inputs,
)


def cleaned(spark, community, listings):
    listings_df = cleaned_listings(
        create_df(spark, "raw_listings", listings),
        create_df(spark, "fx_rates", [(day(1), "EUR", 1.0)]),
    )
    return cleaned_community(create_df(spark, "raw_community", community)), listings_df


def test_dimensions_keep_initial_values_and_facts_are_upserted(spark, store):
    warehouse = Warehouse(store)
    warehouse.load(
        *cleaned(spark, [snapshot(1, on=2)], [listing(1), listing(2, country="UAE")])
    )
    (product,) = warehouse.read("products").collect()

    community = [
        snapshot(2, category="niche", year_raw="2020"),
        snapshot(3, brand="Uncategorised", category=" "),
    ]
    listings = [
        listing(3, price_raw="70"),
        listing(4, price_raw="80"),
        listing(5, name="New"),
        listing(6, brand=None),
    ]
    assert warehouse.load(*cleaned(spark, community, listings)) == {
        "community_facts": 1,
        "price_facts": 2,
    }
    assert warehouse.read("brands").collect() == [
        ("Norte", product.brand_id, "designer")
    ]
    assert warehouse.read("products").collect() == [product]
    prices_df = warehouse.with_product_names(warehouse.read("price_facts"))
    assert values(prices_df, "name", "country", "price") == [
        ("Aurora", "UAE", 100.0),
        ("Aurora", "USA", 80.0),
    ]

    unrelated_df = store.save("checkpoints/other", spark.range(2))
    warehouse.truncate()
    assert warehouse.sizes() == dict.fromkeys(WAREHOUSE_SCHEMAS, 0)
    assert {
        name: dict(warehouse.read(name).dtypes) for name in WAREHOUSE_SCHEMAS
    } == WAREHOUSE_SCHEMAS
    assert unrelated_df.count() == 2


def test_orphan_rows_are_counted_when_no_facts_are_loaded(spark, store, caplog):
    orphan_counts = Warehouse(store).load(
        *cleaned(spark, [snapshot(1, category=None)], [listing(1), listing(2)])
    )
    assert orphan_counts == {"community_facts": 1, "price_facts": 2}
    assert "skipped 2 rows" in caplog.text


def test_reset_truncates_tables_and_drops_rows_missing_from_source(
    spark, store, tmp_path
):
    community = [
        snapshot(1),
        snapshot(2, on=40),
        snapshot(3, on=40, name="Brume", brand="Sur"),
    ]
    listings = [
        listing(1),
        listing(2, country="UAE"),
        listing(3, on=40),
        listing(4, name="Brume", brand="Sur"),
    ]
    full_dir = write_inputs(
        tmp_path / "whole", raw_community=community, raw_listings=listings
    )
    expected_counts = [
        ("brands", 1, 0, 2),
        ("products", 1, 0, 2),
        ("community_facts", 1, 0, 3),
        ("price_facts", 2, 0, 4),
    ]
    assert (
        jobs.warehouse_reset(spark, full_dir, store.root.uri).collect()
        == expected_counts
    )
    subset_dir = write_inputs(
        tmp_path / "reduced", raw_community=community[:1], raw_listings=listings[:1]
    )
    assert jobs.warehouse_reset(spark, subset_dir, store.root.uri).collect() == [
        (name, n, 0, 1) for name, *_, n in expected_counts
    ]


def test_load_adds_missing_columns_to_existing_fact_table(spark, store):
    warehouse = Warehouse(store)
    old_schema = {"product_id": "bigint", "scrape_date": "date", "rating": "double"}
    warehouse.tables["community_facts"].overwrite(
        create_df(spark, old_schema, [(7, day(1), 3.0), (7, day(2), 3.5)])
    )
    warehouse.load(cleaned(spark, [snapshot(1, votes_love_raw="2k")], [])[0], None)
    assert values(warehouse.read("community_facts"), "rating", "votes_love") == [
        (3.0, None),
        (3.5, None),
        (4.0, 2000),
    ]


def test_surrogate_key_is_not_reused_on_hash_collision(spark):
    existing_df = spark.range(1).select(
        F.lit("Old").alias("brand"), F.xxhash64(F.lit("New")).alias("brand_id")
    )
    new_df = assign_surrogate_keys(
        create_df(spark, {"brand": "string"}, [("Old",), ("New",)]),
        existing_df,
        ["brand"],
        "brand_id",
    )
    ((brand, brand_id),) = new_df.collect()
    assert brand == "New" and brand_id != existing_df.first().brand_id


@pytest.fixture(scope="module")
def loaded(spark, sample_dir, tmp_path_factory):
    """Return the feature store and the job's output rows after an initial load, a second load and its rerun."""
    out_dir = str(tmp_path_factory.mktemp("features"))
    return FeatureStore(Store(spark, out_dir)), collect_rows(
        jobs.feature_store_upsert(spark, sample_dir, out_dir)
    )


def run_statement_as_of(run_date, name, data_dir):
    as_of_filter = f"WHERE scrape_date <= DATE '{run_date}'"
    return run_statement(
        name, data_dir, raw_listings=as_of_filter, raw_community=as_of_filter
    ).to_pylist()


def test_features_are_point_in_time_correct_for_each_run_date(loaded, sample_dir):
    feature_store, stored_rows = loaded
    expected = [
        {"run_date": run_date, **row}
        for run_date in (INITIAL_LOAD_END, RUN_DATE)
        for row in run_statement_as_of(run_date, "latest_product_features", sample_dir)
    ]
    assert_same_rows(
        [
            {name: row[name] for name in row if name != "product_id"}
            for row in stored_rows
        ],
        expected,
    )
    products = feature_store.warehouse.read("products").collect()
    natural_keys_by_id = {
        product.product_id: (
            product.name.strip().lower(),
            product.brand.strip().lower(),
        )
        for product in products
    }
    for row in stored_rows:
        assert natural_keys_by_id.get(row["product_id"]) == (
            (row["name_key"], row["brand_key"]) if row["resolved"] else None
        )


def test_indicator_column_is_null_in_loads_where_variance_filter_dropped_it(
    loaded, sample_dir
):
    feature_store, stored_rows = loaded
    row_counts = Counter(row["run_date"] for row in stored_rows)
    selected_columns = {
        run_date: {
            row["column_name"]
            for row in run_statement_as_of(run_date, "variance_filter", sample_dir)
            if row["kept"]
        }
        for run_date in row_counts
    }
    positive_counts = Counter(
        (row["run_date"], row[column])
        for row in stored_rows
        for column in ("family_column", "band_column")
    )
    expected = [
        (
            run_date,
            name,
            *(
                (
                    positive_counts[run_date, name],
                    n_rows - positive_counts[run_date, name],
                    0,
                )
                if name in selected_columns[run_date]
                else (0, 0, n_rows)
            ),
        )
        for run_date, n_rows in row_counts.items()
        for name in set.union(*selected_columns.values())
    ]
    assert selected_columns[INITIAL_LOAD_END] != selected_columns[RUN_DATE]
    assert sorted(feature_store.indicator_counts().collect()) == sorted(expected)


@pytest.mark.parametrize("broadcasts", [True, False])
def test_prefilters_to_latest_date_per_product_only_when_broadcastable(
    spark, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("as_if_large")
    rows = [
        listing(1),
        listing(2, on=2),
        listing(3, on=2),
        listing(4, name="B"),
        listing(5, name="", scrape_date=None),
    ]
    with without_earlier_days(create_df(spark, "raw_listings", rows)) as candidates_df:
        assert values(candidates_df, "row_id") == (
            [2, 3, 4, 5] if broadcasts else [1, 2, 3, 4, 5]
        )
