"""Test large-data code paths by forcing them to run on small inputs."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests import made_up
from tests.brute_force import with_products
from tests.compare import assert_matches_sql, assert_rows, explain_plan, collect_rows
from tests.test_queries_against_sql import QUERIES, get_reference_sql
from yearling.models import MODEL_COLUMNS
from yearling.operators import grouping
from yearling.operators.scoring import Scorer, filter_valid_models
from yearling.operators.uncertainty import compare_models_paired
from yearling.queries.inputs import load_stored_models, usable_songs
from yearling.sources.frames import create_small_df


@pytest.fixture
def skewed(spark, many_pieces):
    """Return a skewed DataFrame with a third of its rows on key 0 and many duplicate values."""
    return spark.range(3000, numPartitions=5).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 400) AS key", "pmod(hash(id), 700) AS value"
    )


def test_hot_key_is_range_partitioned_with_exact_running_totals(skewed):
    partitioned_df = grouping.partition_by_range(skewed, ["key"], "value")
    assert max(Counter(collect_rows(partitioned_df.select("_slice"))).values()) < 600
    totals = grouping.running_total(
        partitioned_df, ["key"], ["value", "id"], lit(1), "n"
    )
    window = Window.partitionBy("key")
    row_number = F.row_number().over(window.orderBy("value", "id"))
    expected = skewed.select("id", row_number, F.count("*").over(window))
    assert_rows(totals.select("id", "n_so_far", "n_total"), collect_rows(expected))


def test_order_statistics_are_exact_for_any_distribution(spark):
    groups = {
        0: [1 + n * 2.0**-52 for n in range(50)] + [0.0, 1e3, 1e9, 1e300, math.inf],
        1: [2.5] * 40 + [1.0, 3.0],
        2: [1.0] * 29,
        3: [0.0] + [math.inf] * 40,
    }
    pairs = [(key, value) for key, values in groups.items() for value in values]
    df = create_small_df(spark, pairs, "key int, value double")
    targets_df = df.groupBy("key").agg(
        lit(30).alias("k"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    actual = dict(collect_rows(grouping.kth_smallest(df, "key", "value", targets_df)))
    assert actual == {key: sorted(groups[key])[29] for key in (0, 1, 3)}


@pytest.mark.parametrize("pruned_groups", [3, 10_000])
def test_top_k_is_exact_for_pruned_and_unpruned_groups(
    skewed, monkeypatch, pruned_groups
):
    monkeypatch.setattr(grouping, "MAX_PRUNED_GROUPS", pruned_groups)
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    expected = skewed.select("id", row_number.alias("place")).filter("place <= 5")
    top_k_df = grouping.top_k_per_group(skewed, ["key"], "value", "id", 5)
    assert_rows(top_k_df.select("id", "place"), collect_rows(expected))


@pytest.mark.parametrize("max_rows", [9, 10])
def test_table_is_broadcast_only_within_row_limit(spark, configure, max_rows):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined = spark.range(99).join(grouping.settled(spark.range(10), max_rows), "id")
    assert ("BroadcastHashJoin" in explain_plan(joined)) == (max_rows == 10)
    assert joined.count() == 10


def test_chunked_scoring_matches_unchunked(spark, odd_tables):
    songs = usable_songs(spark, odd_tables)
    models = filter_valid_models(load_stored_models(spark, odd_tables))
    expected = collect_rows(Scorer(models).predict(songs))
    assert_rows(Scorer(models, max_inlined=20, chunk_models=4).predict(songs), expected)


@pytest.mark.parametrize("count", [14, 300])
def test_scoring_many_interaction_models_avoids_shuffle(spark, count):
    weights = np.random.default_rng(0).normal(size=(count, 156))
    rows = ((model_id, w, 2.0, 1900.0) for model_id, w in enumerate(weights))
    x = np.array([features for _, features in made_up.songs(20)])
    songs = create_small_df(
        spark, enumerate(x), "song_id bigint, features array<double>"
    )
    scored = Scorer(
        create_small_df(spark, rows, f"model_id bigint, {MODEL_COLUMNS}")
    ).predict(songs)
    expected = weights @ with_products(x).T + 1902
    assert_rows(
        scored.drop("features"),
        [(*key, year) for key, year in np.ndenumerate(expected)],
    )
    assert "Exchange" not in explain_plan(scored) and "Join" not in explain_plan(scored)


def test_chunked_model_comparison_matches_unchunked(spark, odd_tables):
    songs = usable_songs(spark, odd_tables)
    models = load_stored_models(spark, odd_tables)
    expected = collect_rows(compare_models_paired(songs, models))
    assert_rows(compare_models_paired(songs, models, chunk_models=1), expected)


@pytest.mark.parametrize(
    "name",
    [
        "calibration_by_run",
        "compare_models_paired",
        "feature_correlations",
        "feature_drift_by_week",
        "prediction_intervals",
        "search_full_grid",
        "upsert_predictions",
        "validate_text_files",
    ],
)
def test_results_are_independent_of_partitioning(
    spark, odd_tables, many_pieces, configure, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(
        QUERIES[name](spark, odd_tables), get_reference_sql(name), odd_tables
    )
