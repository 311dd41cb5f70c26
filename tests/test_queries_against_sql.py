"""Check every query that can be expressed in SQL against its DuckDB reference result."""

import importlib
import re

import pytest

from tests.compare import assert_matches_sql
from yearling.queries.index import all_queries

QUERIES = all_queries()


def get_reference_sql(name: str) -> str | None:
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]
UNSCALABLE_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|BatchEvalPython")
SPARSE_FIXTURES = ["empty_tables", "train_only_tables", "holdout_only_tables"]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["small_tables", "odd_tables", *SPARSE_FIXTURES])
def test_result_matches_reference_sql(spark, request, plans_run, name, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_reference_sql(name), data_dir
    )
    assert plans_run and not UNSCALABLE_OPERATORS.search("".join(plans_run))


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_plans_avoid_cross_joins_and_row_wise_python_udfs(
    spark, small_tables, plans_run, name
):
    QUERIES[name](spark, small_tables).collect()
    assert plans_run and not UNSCALABLE_OPERATORS.search("".join(plans_run))


# For each fixture with missing splits, the queries without reference SQL that still return rows.
EXPECTED_NON_EMPTY = {
    "empty_tables": set(),
    "train_only_tables": set(QUERIES_WITHOUT_SQL)
    - {
        "adaptive_search",
        "bootstrap_rmse_interval",
        "fit_decade_balanced",
        "fit_wide_interactions",
        "forward_select_interactions",
        "neighbour_year_estimate",
        "nonlinear_year_model",
        "ridge_penalty_path",
    },
    "holdout_only_tables": {
        "approx_error_quantiles",
        "approx_feature_quantiles",
        "bootstrap_rmse_interval",
        "fit_per_artist",
        "sampled_model_screen",
        "stream_online_descent",
    },
}


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("data", SPARSE_FIXTURES)
def test_missing_splits_return_empty_results_without_raising(
    spark, request, name, data
):
    rows = QUERIES[name](spark, request.getfixturevalue(data)).collect()
    assert bool(rows) == (name in EXPECTED_NON_EMPTY[data])
