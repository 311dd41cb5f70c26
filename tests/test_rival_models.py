"""Evaluate the neural network and nearest-neighbour search on held-out songs."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, expr

from tests import brute_force, made_up
from tests.brute_force import rmse, assign_split, add_intercept
from tests.compare import assert_rows, explain_plan, collect_rows
from yearling.operators import cells
from yearling.operators.cells import CellTree
from yearling.operators.nearby import ranked_nearest
from yearling.operators.neighbours import CELL_ROWS, neighbour_year_estimate
from yearling.operators.nonlinear import YearNetwork, fit_year_network
from yearling.queries import fits
from yearling.queries.inputs import usable_songs


@pytest.mark.parametrize("data", ["small_tables", "medium_tables", "odd_tables"])
def test_network_outperforms_linear_model(spark, request, data):
    data_dir = request.getfixturevalue(data)
    splits = brute_force.load_valid_songs(data_dir)
    train, test = splits["train"], splits["test"]
    theta = np.linalg.lstsq(add_intercept(train.x), train.labels)[0]
    rows = collect_rows(fits.nonlinear_year_model(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(zip(test.ids, test.labels))
    network_rmse = rmse(np.array([prediction - label for _, label, prediction in rows]))
    assert network_rmse < rmse(train.labels.mean() - test.labels)
    assert network_rmse <= 0.95 * rmse(add_intercept(test.x) @ theta - test.labels)


def test_network_ignores_test_labels_and_round_trips_through_parquet(
    spark, odd_tables, tmp_path
):
    songs = usable_songs(spark, odd_tables)
    expected = collect_rows(
        fit_year_network(songs).transform(songs).select("song_id", "prediction")
    )
    relabelled_df = songs.withColumn("label", expr("if(split = 'test', -5D, label)"))
    fit_year_network(relabelled_df).to_frame(spark).write.parquet(
        str(tmp_path / "network")
    )
    loaded_model = YearNetwork.from_frame(spark.read.parquet(str(tmp_path / "network")))
    assert_rows(
        loaded_model.transform(songs).select("song_id", "prediction"), expected, 1e-9
    )


def neighbour_recall(result, splits) -> float:
    train, test = splits["train"], splits["test"]
    index_by_id = {song_id: index for index, song_id in enumerate(train.ids)}
    rows_by_id = {row.song_id: row for row in result.collect()}
    k = min(10, len(train))
    hits = []
    assert sorted(rows_by_id) == sorted(test.ids)
    for song_id, features, label in zip(test.ids, test.x, test.labels):
        row, distances = rows_by_id[song_id], np.linalg.norm(train.x - features, axis=1)
        indices = [index_by_id[neighbour_id] for neighbour_id in row.neighbour_ids]
        sort_keys = list(zip(distances[indices], row.neighbour_ids))
        assert len(set(indices)) == len(indices) == k and sort_keys == sorted(sort_keys)
        assert (row.label, row.prediction) == (
            label,
            pytest.approx(train.labels[indices].mean()),
        )
        hits.extend(distances[indices] <= np.partition(distances, k - 1)[k - 1] + 1e-9)
    return np.mean(hits)


def search(spark, data_dir, **search_options):
    songs = usable_songs(spark, data_dir)
    train = songs.filter("split = 'train'")
    test = songs.filter("split = 'test'")
    return neighbour_year_estimate(train, test, **search_options)


def test_neighbour_recall(spark, tables):
    result = fits.neighbour_year_estimate(spark, tables)
    assert neighbour_recall(result, brute_force.load_valid_songs(tables)) >= 0.9


def test_neighbour_recall_with_two_level_tree(spark, medium_tables):
    result = search(spark, medium_tables, cell_rows=100, max_fanout=12)
    assert neighbour_recall(result, brute_force.load_valid_songs(medium_tables)) >= 0.9


def test_neighbour_recall_with_level_too_large_to_broadcast(
    spark, medium_tables, monkeypatch
):
    monkeypatch.setattr(cells, "MAX_SENT_CENTRES", 40)
    result = search(spark, medium_tables, cell_rows=100, max_fanout=12)
    assert neighbour_recall(result, brute_force.load_valid_songs(medium_tables)) >= 0.9


def test_two_level_cell_selection_does_not_duplicate_or_shuffle_rows(spark):
    songs = spark.range(2_000).selectExpr(
        "id AS song_id",
        "2000D AS label",
        "array(rand(1), rand(2), rand(3)) AS features",
    )
    tree, _ = CellTree.grow(songs, 2_000, cell_rows=40, min_rows=2, max_fanout=8)
    probes_df = tree.visits(songs, beam=20)
    assert probes_df.count() == 2_000 and "Exchange" not in explain_plan(probes_df)
    assert collect_rows(
        probes_df.select(F.size(array_distinct("cells"))).distinct()
    ) == [(20,)]


def test_songs_are_partitioned_into_cells_of_bounded_size(spark, medium_tables):
    songs = usable_songs(spark, medium_tables).select("song_id", "label", "features")
    _, assigned_df = CellTree.grow(songs, songs.count(), CELL_ROWS, 10, 1024)
    cell_sizes = [size for _, size in assigned_df.groupBy("cell").count().collect()]
    assert len(cell_sizes) > 5 and max(cell_sizes) < 2 * CELL_ROWS


def test_neighbours_do_not_depend_on_parallelism(spark, medium_tables, configure):
    songs = usable_songs(spark, medium_tables)
    results = []
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for partitions in (2, 7):
        configure("spark.sql.shuffle.partitions", str(partitions))
        splits = (
            songs.filter(songs.split == name).repartition(partitions)
            for name in ("train", "test")
        )
        results.append(sorted(collect_rows(neighbour_year_estimate(*splits))))
    assert results[0] == results[1]


@pytest.mark.parametrize("shape", ["far from zero", "tight cluster", "copies"])
def test_neighbour_recall_with_offset_clustered_or_duplicate_features(
    spark, tmp_path, shape
):
    x = np.random.default_rng(0).uniform(size=(3_000, 12))
    x[::3] *= {"far from zero": 1, "tight cluster": 1e-4, "copies": 0}[shape]
    x += 1e9 * (shape == "far from zero")
    rows = [
        (i, None, 1900.0 + i % 99, features) for i, features in enumerate(x.tolist())
    ]
    data_dir = made_up.write_tables(tmp_path, {"song_points": rows}, files=3)
    result = search(spark, data_dir, cell_rows=200, task_rows=90)
    assert neighbour_recall(result, brute_force.load_valid_songs(data_dir)) >= 0.95


def test_all_training_songs_are_neighbours_when_fewer_than_k(spark, tmp_path):
    train_ids, test_ids = (
        [k for k in range(99) if assign_split(k) == split]
        for split in ("train", "test")
    )
    rows = [
        (key, None, *song)
        for key, song in zip(train_ids[:4] + test_ids, made_up.songs(7))
    ]
    data_dir = made_up.write_tables(tmp_path, {"song_points": rows})
    assert (
        neighbour_recall(
            search(spark, data_dir), brute_force.load_valid_songs(data_dir)
        )
        == 1
    )


@pytest.mark.parametrize("size", [3, 50, 5_003])
def test_distance_kernel_matches_brute_force(size):
    points = np.random.default_rng(0).uniform(size=(size + 40, 12))
    distances = np.linalg.norm(points[:40, np.newaxis] - points[40:], axis=2)
    nearest_indices, nearest_distances = ranked_nearest(points[:40], points[40:], 10)
    assert nearest_indices.tolist() == distances.argsort(axis=1)[:, :10].tolist()
    np.testing.assert_allclose(nearest_distances, np.sort(distances, axis=1)[:, :10])
