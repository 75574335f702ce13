"""Test each built-in query against its reference SQL definition."""

import pytest

from gridsheaf.definitions import get_query_definition, discover_queries
from tests.support.compare import assert_frames_equal
from tests.support.database import run_sql
from tests.support.plans import assert_scalable, every_stored_plan_scalable
from tests.support.session import NO_BROADCAST_CONF, changed_settings, get_data_folder

QUERIES = discover_queries()
QUERIES_WITH_DEFINITIONS = sorted(
    name for name, query in QUERIES.items() if get_query_definition(query)
)


def check(spark, query_name, folder):
    with every_stored_plan_scalable():
        result_df = QUERIES[query_name](spark, folder)
    expected = run_sql(folder, get_query_definition(QUERIES[query_name]))
    assert len(expected) > 0
    assert_scalable(result_df)
    assert_frames_equal(result_df, expected)


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_on_sample_data(spark, name):
    check(spark, name, get_data_folder("sf0.01"))


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_on_messy_data_with_shuffle_joins(spark, messy_landing, name):
    with changed_settings(spark, NO_BROADCAST_CONF):
        check(spark, name, messy_landing)


def test_only_estimates_and_models_lack_sql_definitions():
    assert sorted(set(QUERIES) - set(QUERIES_WITH_DEFINITIONS)) == [
        "approx_column_cardinality",
        "approx_output_quantiles",
        "demand_forecast",
        "price_spike_classifier",
        "rows_per_partition",
        "unit_profile_clusters",
    ]
