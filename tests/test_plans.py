"""Tests for query plan properties that determine performance at scale."""

import pytest

from tests.compare import explain_plan
from yearling.operators import evaluation, experiments, selection, summaries, training
from yearling.queries.index import all_queries
from yearling.queries.inputs import load_stored_models, usable_songs

QUERIES = all_queries()


@pytest.mark.parametrize(
    "name",
    [
        "gradient_terms",
        "parse_labeled_records",
        "predict_linear",
        "project_columns",
        "random_split",
        "slice_features",
        "two_way_interactions",
    ],
)
def test_row_wise_queries_use_codegen_without_shuffles(spark, small_tables, name):
    plan = explain_plan(QUERIES[name](spark, small_tables))
    assert [
        keyword
        for keyword in ("Exchange", "Python", "Arrow", "lambda")
        if keyword in plan
    ] == []


@pytest.mark.parametrize(
    "name, columns",
    [
        ("random_split", "song_id:bigint"),
        ("year_profile", "label:double,features:array<double>"),
        ("rmse_by_run", "score_id:bigint,run_id:bigint,label:double,prediction:double"),
    ],
)
def test_scans_prune_unused_columns(spark, small_tables, name, columns):
    assert f"ReadSchema: struct<{columns}>" in explain_plan(
        QUERIES[name](spark, small_tables)
    )


def test_feature_drift_scans_slices_twice(spark, small_tables, plans_run):
    QUERIES["feature_drift_by_week"](spark, small_tables).collect()
    assert sum(plan.count("/slices-") for plan in plans_run) == 2


def test_leaderboard_sends_no_training_rows_to_python_workers(
    spark, small_tables, monkeypatch
):
    original_labelled_matrix = summaries.labelled_matrix
    rows_seen = spark.sparkContext.accumulator(0)

    def labelled_matrix_spy(batch):
        rows_seen.add(len(batch))
        return original_labelled_matrix(batch)

    monkeypatch.setattr(summaries, "labelled_matrix", labelled_matrix_spy)
    songs = usable_songs(spark, small_tables)
    assert (
        evaluation.model_leaderboard(
            songs, load_stored_models(spark, small_tables)
        ).count()
        == 10
    )
    assert rows_seen.value == songs.filter("split = 'val'").count()


def test_top_n_threshold_is_pushed_down_to_scan(spark, small_tables):
    assert "LessThanOrEqual(song_id," in explain_plan(
        QUERIES["head_rows"](spark, small_tables)
    )


@pytest.mark.parametrize(
    "fit",
    [
        experiments.cross_validate_penalty,
        experiments.feature_ablation,
        experiments.split_seed_stability,
        selection.refit_and_test,
        training.fit_minibatch_ridge,
        training.training_curve,
    ],
)
def test_repeated_fitting_scans_input_once(spark, small_tables, fit):
    songs = usable_songs(spark, small_tables)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    fit(songs.mapInArrow(count_rows, songs.schema)).collect()
    assert rows_read.value == songs.count()
