from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.compare import collect_rows
from yearling.sources.folders import create_temp_dir, get_checkpoint_dir
from yearling.sources.output import CommitStore


@pytest.fixture
def output(spark, tmp_path):
    return CommitStore(spark, str(tmp_path / "output"))


def add(store: CommitStore, value: int, number: int | None = None) -> None:
    with store.commit(number) as staging_dir:
        store.spark.range(value, value + 1).write.parquet(f"{staging_dir}/values")


def values(df) -> list[int]:
    return sorted(value for (value,) in collect_rows(df))


def test_tables_are_empty_before_the_first_commit(output):
    assert values(output.read_all("values", "id bigint")) == []
    assert values(output.read_latest("values", "id bigint")) == []


def test_read_all_unions_commits_and_read_latest_returns_last(output):
    add(output, 1)
    add(output, 2)
    assert values(output.read_all("values", "id bigint")) == [1, 2]
    assert values(output.read_latest("values", "id bigint")) == [2]


@pytest.mark.parametrize("stop", [RuntimeError, KeyboardInterrupt])
def test_interrupted_commit_rolls_back_and_preserves_other_files(output, stop):
    add(output, 1)
    unrelated_file = Path(output.root) / "notes.txt"
    unrelated_file.write_text("kept")
    with pytest.raises(stop), output.commit() as staging_dir:
        output.spark.range(5).write.parquet(f"{staging_dir}/values")
        raise stop
    add(output, 2)
    assert values(output.read_all("values", "id bigint")) == [1, 2]
    assert unrelated_file.read_text() == "kept" and not list(
        Path(output.root).glob("_pending-*")
    )


def test_reader_sees_new_commits_and_commit_numbers_allow_gaps(spark, output):
    reader = CommitStore(spark, output.root)
    for num_commits in range(3):
        assert reader.commits() == list(range(num_commits))
        add(output, num_commits)
    add(output, 9, number=9)
    assert output.commits() == [0, 1, 2, 9]


def test_duplicate_commit_number_is_rejected(output):
    add(output, 1, number=4)
    with pytest.raises(FileExistsError):
        add(output, 2, number=4)
    assert values(output.read_all("values", "id bigint")) == [1]


def test_compaction_merges_parts_and_rewrites_rows_once_per_level(output):
    rewritten_counts = []

    def record_row_count(df):
        rewritten_counts.append(df.count())
        return df

    for value in range(11):
        add(output, value)
        output.compact("values", "id bigint", 3, record_row_count)
        assert values(output.read_all("values", "id bigint")) == list(range(value + 1))
    assert [part[:2] for part in output.parts("values")] == [(0, 8), (9, 9), (10, 10)]
    assert rewritten_counts == [3, 3, 3, 9]
    assert [Path(output.path(n, "values")).exists() for n in (0, 5, 6)] == [
        False,
        False,
        True,
    ]


def test_replace_deletes_only_the_writers_own_superseded_commits(spark, output):
    add(CommitStore(spark, output.root), 1)
    for value in (2, 3, 4):
        with output.replace() as staging_dir:
            spark.range(value, value + 1).write.parquet(f"{staging_dir}/values")
    assert output.commits() == [0, 3]
    assert values(output.read_latest("values", "id bigint")) == [4]


def test_temp_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = create_temp_dir(spark, "test")
    second = create_temp_dir(spark, "test")
    assert first != second and first.startswith(get_checkpoint_dir(spark))


def mock_cluster_session(conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        get_checkpoint_dir(mock_cluster_session({"spark.checkpoint.dir": "/shared"}))
        == "/shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_cluster_session({}))
