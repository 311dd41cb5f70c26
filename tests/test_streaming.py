"""Test streaming jobs with out-of-order input batches and restarts between batches."""

import random
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force, made_up
from tests.brute_force import predict, rmse
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    collect_rows,
    run_sql,
    table_rows,
)
from yearling.operators.training import explode_coefficients
from yearling.queries import streams, streams_sql, text_jobs_sql
from yearling.queries.inputs import load_serving_models
from yearling.sources.output import CommitStore
from yearling.sources.tables import stream_table
from yearling.streaming import job as streaming_job
from yearling.streaming.ingest import LineIngest
from yearling.streaming.learning import OnlineDescent, RidgeRefit
from yearling.streaming.monitoring import (
    NUM_MATCH_BUCKETS,
    HourlyErrorMonitor,
    ReportMatcher,
)
from yearling.streaming.scoring import FeedScorer

ROWS = made_up.odd_tables()


def split_into_batches(table: str) -> list[list[tuple]]:
    rows = random.Random(0).sample(ROWS[table], len(ROWS[table]))
    return [rows[batch_id::3] for batch_id in range(3)]


@pytest.fixture
def inbox(tmp_path) -> Path:
    return tmp_path / "inbox"


@pytest.fixture
def run_with_stops(monkeypatch):
    """Run a stream per batch, injecting a failure just before one commit and just after the next."""
    monkeypatch.setattr(streaming_job, "COMPACTED_AT_ONCE", 2)
    original_commit = CommitStore.commit

    @contextmanager
    def fail_before_commit(store, number=None):
        with original_commit(store, number) as staging_dir:
            yield staging_dir
            raise RuntimeError("stopped")

    @contextmanager
    def fail_after_commit(store, number=None):
        with original_commit(store, number) as staging_dir:
            yield staging_dir
        raise RuntimeError("stopped")

    def run(write_batch, start_query) -> None:
        for batch_id, failing_commit in enumerate(
            (fail_before_commit, fail_after_commit, None)
        ):
            write_batch(batch_id)
            if failing_commit:
                with monkeypatch.context() as patch:
                    patch.setattr(CommitStore, "commit", failing_commit)
                    with pytest.raises(StreamingQueryException, match="stopped"):
                        start_query().awaitTermination()
            start_query().awaitTermination()

    return run


def make_batch_writer(input_dir: Path, table: str):
    return lambda batch_id: made_up.append_rows(
        input_dir, table, split_into_batches(table)[batch_id]
    )


def test_lines_are_ingested_exactly_once(
    spark, odd_tables, inbox, tmp_path, run_with_stops
):
    def write_batch(batch_id: int) -> None:
        inbox.mkdir(exist_ok=True)
        text = "".join(
            f"{line}\n" for *_, line in split_into_batches("song_lines")[batch_id]
        )
        (inbox / f"{batch_id}.txt").write_text(text, encoding="utf-8")

    job = LineIngest(spark, str(tmp_path / "job"))
    run_with_stops(write_batch, lambda: job.start(str(inbox)))
    assert_matches_sql(job.totals(), streams_sql.STREAM_INGEST_LINES, odd_tables)
    valid_rows = table_rows(run_sql(text_jobs_sql.PREPARE_SPLITS_JOB, odd_tables))
    assert_rows(
        job.records(), [(split, y + offset, x) for split, y, offset, x in valid_rows]
    )
    quarantine_sql = (
        f"WITH {text_jobs_sql.LINES} SELECT line_text FROM lines WHERE NOT is_good"
    )
    assert_matches_sql(job.quarantine(), quarantine_sql, odd_tables)


def test_messages_are_scored_exactly_once(
    spark, odd_tables, inbox, tmp_path, run_with_stops
):
    job = FeedScorer(spark, str(tmp_path / "job"))
    models = load_serving_models(spark, odd_tables)
    run_with_stops(
        make_batch_writer(inbox, "song_feed"),
        lambda: job.start(stream_table(spark, str(inbox), "song_feed"), models),
    )
    assert_matches_sql(job.predictions(), streams_sql.STREAM_SCORE_FEED, odd_tables)
    assert_rows(
        job.unscorable().select("label", "features"), made_up.invalid_songs()[:9]
    )


def test_late_data_updates_hourly_windows(
    spark, odd_tables, inbox, tmp_path, run_with_stops
):
    job = HourlyErrorMonitor(spark, str(tmp_path / "job"))
    run_with_stops(
        make_batch_writer(inbox, "scored_pairs"),
        lambda: job.start(stream_table(spark, str(inbox), "scored_pairs")),
    )
    assert_matches_sql(job.windows(), streams_sql.STREAM_RMSE_WINDOWS, odd_tables)


def test_stream_join_handles_either_arrival_order(
    spark, odd_tables, inbox, tmp_path, many_pieces
):
    job = ReportMatcher(spark, str(tmp_path / "job"))
    table_names = ("song_feed", "year_reports")
    for batch_id in range(3):
        for table in table_names:
            make_batch_writer(inbox, table)(batch_id)
        sources = (stream_table(spark, str(inbox), table) for table in table_names)
        job.start(*sources, load_serving_models(spark, odd_tables)).awaitTermination()
        if batch_id == 1:
            # Delete the last commit log entry so Spark replays the batch as unfinished.
            for name in ("1", ".1.crc"):
                (tmp_path / "job/checkpoint/commits" / name).unlink(missing_ok=True)
    state_reader = spark.read.format("statestore").option("joinSide", "left")
    state_df = state_reader.load(str(tmp_path / "job/checkpoint")).select(
        "partition_id", "value.*"
    )
    hot_key_buckets = (
        state_df.filter(state_df.song_id == made_up.HOT_SONG).select("lane").distinct()
    )
    assert (
        "features" not in state_df.columns
        and hot_key_buckets.count() == NUM_MATCH_BUCKETS
    )
    assert_matches_sql(job.matches(), streams_sql.STREAM_MATCH_REPORTS, odd_tables)


def assert_refit_is_current(job: RidgeRefit, data_dir) -> None:
    coefficients_df = explode_coefficients(job.model(), "n_train", "label_offset")
    assert_matches_sql(coefficients_df, streams_sql.STREAM_REFIT_RIDGE, data_dir)


def test_refit_counts_each_song_once(
    spark, odd_tables, inbox, tmp_path, run_with_stops
):
    job = RidgeRefit(spark, str(tmp_path / "job"))
    run_with_stops(
        make_batch_writer(inbox, "song_feed"),
        lambda: job.start(stream_table(spark, str(inbox), "song_feed")),
    )
    assert_refit_is_current(job, odd_tables)


def test_correction_retracts_minimum_year_and_outlier_features(spark, inbox, tmp_path):
    def make_message(
        message_id: int, song_id: int, year: float, feature_value: float
    ) -> tuple:
        return (
            message_id,
            song_id,
            made_up.MONDAY + timedelta(hours=message_id),
            year,
            [feature_value] * 12,
        )

    base_rows = [
        (n, n, made_up.MONDAY, *song) for n, song in enumerate(made_up.songs(40))
    ]
    batches = [
        [
            *base_rows,
            make_message(50, 90, 1800.0, 0.2),
            make_message(51, 91, 1800.0, 0.3),
        ],
        [make_message(52, 90, 1970.0, 0.2)],
        [make_message(53, 91, 1970.0, 0.3)],
        [make_message(54, 92, 1970.0, 1e12)],
        [make_message(55, 92, 1970.0, 0.1), make_message(50, 90, 1800.0, 0.2)],
        [make_message(55, 92, 1970.0, 0.1)],
    ]
    made_up.append_rows(inbox, "song_feed", [])
    job = RidgeRefit(spark, str(tmp_path / "job"), interval="50 milliseconds")
    query = job.start(stream_table(spark, str(inbox), "song_feed"))
    try:
        for batch_id, rows in enumerate(batches):
            made_up.append_rows(tmp_path / str(batch_id), "song_feed", rows)
            staged_file = tmp_path / str(batch_id) / "song_feed.parquet/part-0.parquet"
            staged_file.rename(inbox / f"song_feed.parquet/batch-{batch_id}.parquet")
            query.processAllAvailable()
            assert_refit_is_current(job, inbox)
    finally:
        query.stop()


def test_refit_of_small_batch_avoids_full_history_scan(
    spark, inbox, tmp_path, monkeypatch
):
    songs = sorted(made_up.songs(300))
    next_day = made_up.MONDAY + timedelta(days=1)
    batches = [
        [(n, 40 * n, made_up.MONDAY, *song) for n, song in enumerate(songs)],
        [(900, 40 * 150, next_day, *songs[200]), (901, -1, next_day, *songs[100])],
    ]
    job = RidgeRefit(spark, str(tmp_path / "job"))
    monkeypatch.delattr(CommitStore, "read_all")
    for rows in batches:
        made_up.append_rows(inbox, "song_feed", rows)
        job.start(stream_table(spark, str(inbox), "song_feed")).awaitTermination()
    changes_df = spark.read.parquet(job.output.latest_path("changes")).select(
        "sign", "message_id"
    )
    assert_rows(changes_df, [(1, 900), (1, 901), (-1, 150)])
    assert_refit_is_current(job, inbox)


def test_outlier_message_id_does_not_skew_batches(spark, tmp_path):
    rows = [(n, n, None, *song) for n, song in enumerate(made_up.songs(600))]
    rows[-1] = 10**12, *rows[-1][1:]
    data_dir = made_up.write_tables(tmp_path, {"song_feed": rows}, files=2)
    updates = sorted(streams.stream_online_descent(spark, data_dir).collect())
    assert [update.n_songs for update in updates] == [100] * streams.REPLAYED_DELIVERIES
    assert updates[0].rmse_before == pytest.approx(
        rmse([row[3] - 1922 for row in rows[:100]])
    )


def test_online_descent_scores_each_batch_before_training(
    spark, inbox, tmp_path, run_with_stops
):
    batches = [
        [
            (100 * batch_id + n, n, None, *song)
            for n, song in enumerate(made_up.songs(80, seed=batch_id))
        ]
        for batch_id in range(3)
    ]
    invalid_rows = [
        (900 + n, n, None, *song) for n, song in enumerate(made_up.invalid_songs())
    ]
    job = OnlineDescent(spark, str(tmp_path / "job"))
    run_with_stops(
        lambda batch_id: made_up.append_rows(
            inbox, "song_feed", batches[batch_id] + batches[0] + invalid_rows
        ),
        lambda: job.start(stream_table(spark, str(inbox), "song_feed")),
    )
    updates = [row.asDict() for row in job.updates().orderBy("model_id").collect()]
    assert [(row["n_songs"], row["n_seen"]) for row in updates] == [
        (80, 80),
        (80, 160),
        (80, 240),
    ]
    initial_model = {"weights": [0.0] * 12, "intercept": 0.0, "label_offset": 1922.0}
    for previous_model, update, rows in zip(
        [initial_model, *updates], updates, batches
    ):
        years, x = (np.array(column) for column in list(zip(*rows))[3:])
        for model, metric in (previous_model, "rmse_before"), (update, "rmse_after"):
            assert update[metric] == pytest.approx(rmse(predict(model, x) - years))
        assert update["rmse_after"] < update["rmse_before"]
    assert collect_rows(job.model()) == [tuple(updates[-1].values())]


def test_online_descent_outperforms_baseline_on_test_split(spark, medium_tables):
    model = max(streams.stream_online_descent(spark, medium_tables).collect()).asDict()
    songs = brute_force.load_valid_songs(medium_tables)["test"]
    assert model["model_id"] > 5
    assert rmse(predict(model, songs.x) - songs.labels) < 0.85 * songs.labels.std()
