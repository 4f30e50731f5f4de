"""Test that analyses count every listing-snapshot pair of a hot product without materialising the full join."""

import pytest
from pyspark.sql import functions as F

from scentlake.cleaning.market_data import MarketData
from scentlake.cli import discover_jobs
from scentlake.features.derived import weighted_features
from scentlake.operators.weights import weighted_count
from tests.awkward import write_skewed_inputs
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_matches_statement,
    submit_selected_jobs,
    settings,
)

WEIGHTED_JOBS = """
    positioning_by_origin value_leaderboard sentiment_summary run_analyses product_value_profile
    sentiment_share family_composition price_box_stats variance_filter correlation_filter daily_report
""".split()


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    return write_skewed_inputs(tmp_path_factory.mktemp("hot"))


@pytest.fixture(scope="module")
def hot_results(request, spark, hot_dir):
    with settings(spark, LARGE_INPUT_SETTINGS):
        return submit_selected_jobs(
            request, lambda name: discover_jobs()[name](spark, hot_dir).toArrow()
        )


def test_weighted_features_preserve_merged_count_with_far_fewer_rows(
    spark, hot_dir, as_if_large
):
    data = MarketData(spark, hot_dir)
    n_rows, n_pairs = (
        weighted_features(data, ["price_per_ml", "rating"])
        .agg(F.count("*"), weighted_count())
        .first()
    )
    assert 100 * n_rows < n_pairs == data.merged.count()


@pytest.mark.parametrize("name", WEIGHTED_JOBS)
def test_weighted_results_match_full_merge(hot_results, hot_dir, name):
    assert_matches_statement(hot_results[name].result(), name, hot_dir)
