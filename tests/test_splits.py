from collections import Counter

import pytest

from tests import made_up
from tests.brute_force import hash_fraction, assign_split
from tests.compare import collect_rows
from yearling.operators.prepare import random_split
from yearling.sources.frames import create_small_df


@pytest.mark.parametrize("partitions", [1, 2, 7])
def test_split_depends_only_on_key(spark, partitions):
    keys_df = spark.range(-500, 500, numPartitions=partitions).toDF("song_id")
    assert dict(collect_rows(random_split(keys_df))) == {
        key: assign_split(key) for key in range(-500, 500)
    }


def test_split_normalises_weights_and_respects_seed(spark):
    splits = dict(
        collect_rows(random_split(spark.range(2000).toDF("song_id"), (2, 0, 2), seed=7))
    )
    assert splits == {
        key: "train" if hash_fraction(key, 7) < 0.5 else "test" for key in range(2000)
    }


def test_single_nonzero_weight_assigns_all_rows_to_one_split(spark):
    splits = (
        random_split(spark.range(500).toDF("song_id"), (1, 0, 0))
        .select("split")
        .distinct()
    )
    assert collect_rows(splits) == [("train",)]


@pytest.mark.parametrize("weights", [(1, 1), (1, -1, 1), (0, 0, 0)])
def test_invalid_weights_are_rejected(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        random_split(spark.range(1).toDF("song_id"), weights)


def test_rows_without_a_key_are_split_by_content(spark):
    songs = create_small_df(
        spark, made_up.songs(1000) * 2, "label double, features array<double>"
    )
    rows = collect_rows(random_split(songs.repartition(5), key=None))
    assert len({(tuple(features), split) for _, features, split in rows}) == 1000
    assert Counter(split for *_, split in rows)["train"] == pytest.approx(1600, abs=100)
