import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force, made_up
from tests.brute_force import solve_ridge, rmse, add_intercept
from tests.compare import assert_rows
from yearling.operators import artists
from yearling.operators.batches import to_list_array
from yearling.queries import fits
from yearling.queries.inputs import usable_songs
from yearling.sources.frames import ddl_to_arrow_schema


def expected_artist_models(songs) -> list[tuple]:
    rows = []
    for artist_id in np.unique(songs.artists[~np.isnan(songs.artists)]):
        group = songs[songs.artists == artist_id]
        if len(group) >= 20:
            theta = solve_ridge(
                add_intercept(group.x), group.labels, np.append(np.full(12, 0.1), 0)
            )
            train_rmse = rmse(add_intercept(group.x) @ theta - group.labels)
            rows.append(
                (int(artist_id), len(group), theta[:-1].tolist(), theta[-1], train_rmse)
            )
    return rows


def test_fit_per_artist_matches_reference(spark, tables):
    assert_rows(
        fits.fit_per_artist(spark, tables),
        expected_artist_models(brute_force.load_valid_songs(tables)),
    )


def test_fit_per_artist_handles_artists_spanning_batches(
    spark, odd_tables, many_pieces
):
    expected = expected_artist_models(brute_force.load_valid_songs(odd_tables))
    assert max(expected, key=lambda row: row[1])[0] == made_up.HOT_ARTIST
    assert_rows(
        artists.fit_per_artist(usable_songs(spark, odd_tables).repartition(4)), expected
    )


def test_preaggregation_buffers_only_one_copy_of_rows():
    x = np.random.default_rng(0).uniform(size=(10_000, 12))

    def generate_batches():
        for start in range(0, 600_000, len(x)):
            ids = np.where(x[:, 0] < 0.1, -1, np.arange(start, start + len(x)) // 10)
            yield pa.record_batch(
                {"artist_id": ids, "label": x[:, 1], "features": to_list_array(x)}
            )

    tracemalloc.start()
    partial_aggs = artists._preaggregate_large_artists(
        generate_batches(), ddl_to_arrow_schema(artists._PARTIAL_AGG_SCHEMA)
    )
    n_songs = sum(batch["n_rows"].to_numpy().sum() for batch in partial_aggs)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_songs == 600_000 and peak_bytes < 2 * artists._AGG_BUFFER_ROWS * 14 * 8


@pytest.mark.parametrize("data", ["small_tables", "odd_tables"])
def test_artist_offsets_match_joint_ridge_solution(spark, request, data, many_pieces):
    data_dir = request.getfixturevalue(data)
    songs = brute_force.load_valid_songs(data_dir)
    train = songs["train"]
    train_artists, counts = np.unique(
        train.artists[~np.isnan(train.artists)], return_counts=True
    )

    def build_design_matrix(subset):
        return np.hstack(
            [add_intercept(subset.x), subset.artists[:, np.newaxis] == train_artists]
        )

    penalties = np.concatenate([np.full(12, 0.1), [0], np.full(len(train_artists), 5)])
    theta = solve_ridge(build_design_matrix(train), train.labels, penalties)
    expected = [
        (
            split,
            len(subset),
            np.isin(subset.artists, train_artists).sum(),
            rmse(build_design_matrix(subset) @ theta - subset.labels),
        )
        for split, subset in (
            (split, songs[split]) for split in ("train", "val", "test")
        )
    ]
    assert_rows(fits.fit_artist_offsets(spark, data_dir), expected)

    songs_df = usable_songs(spark, data_dir)
    model = artists.fit_artist_offsets(songs_df)
    np.testing.assert_allclose(model.linear.theta, theta[:13], rtol=1e-7)
    assert_rows(
        model.offsets,
        zip(train_artists.astype(int).tolist(), counts.tolist(), theta[13:]),
    )
    predictions_df = model.transform(songs_df).select("song_id", "prediction")
    assert_rows(
        predictions_df, zip(songs.ids.tolist(), build_design_matrix(songs) @ theta)
    )
