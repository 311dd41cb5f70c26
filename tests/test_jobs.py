"""Test batch job behavior and side effects that are not visible in query results."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests import brute_force, made_up
from tests.compare import assert_matches_sql, assert_rows, explain_plan, collect_rows
from yearling import cli
from yearling.operators.evaluation import evaluate_holdout
from yearling.operators.validation import validate_delivered_files
from yearling.plans import intake, lifecycle
from yearling.plans.predictions import PredictionTable
from yearling.plans.study import STAGE_SCHEMA, Study, run_study
from yearling.queries import stored_models, stored_models_sql
from yearling.queries.inputs import usable_songs
from yearling.sources.frames import create_small_df
from yearling.sources.output import CommitStore
from yearling.sources.tables import SCHEMAS, read_table
from yearling.sources.text import scan_text_records_with_metadata

VALID_LINES = [made_up.to_csv_line(*song) for song in made_up.songs(300)]
# Synthetic lines that are deliberately malformed.
MALFORMED_LINES = ["", "year,f0", "2001,x", "2001,0.5,"]


@pytest.fixture
def delivery(tmp_path) -> str:
    folder = tmp_path / "delivery"
    folder.mkdir()
    (folder / "clean.txt").write_bytes("\r\n".join(VALID_LINES[:100]).encode())
    lines = VALID_LINES[100:270] + MALFORMED_LINES + VALID_LINES[270:]
    (folder / "dirty.txt").write_text("\n".join(lines) + "\n")
    return str(folder)


def test_study_reports_and_publishes_every_stage(
    spark, delivery, tmp_path, capsys, caplog
):
    study = run_study(spark, delivery, str(tmp_path / "out"))
    report = capsys.readouterr().out
    assert (study.n_bad_lines, study.n_lines) == (
        4,
        304,
    ) and "4 of 304 lines" in caplog.text
    for expected in (
        "4 bad",
        "Validation RMSE",
        "cell 4",
        "diverged",
        "Test RMSE",
        *study.stages,
    ):
        assert expected in report
    assert study.training_curve().count() == 50

    stages = CommitStore(spark, str(tmp_path / "out")).read_latest(
        "stages", STAGE_SCHEMA
    )
    splits = (
        intake.PreparedSplits(spark, str(tmp_path / "splits")).prepare(delivery).read()
    )
    metrics_df = (
        evaluate_holdout(splits, stages)
        .filter("split = 'val'")
        .select("model_id", "rmse")
    )
    assert_rows(metrics_df, collect_rows(stages.select("model_id", "val_rmse")))
    assert collect_rows(stages.select("label_offset").distinct()) == [
        (splits.first().label_offset,)
    ]


def test_final_model_requires_interactions(spark, delivery):
    with pytest.raises(ValueError, match="interactions"):
        Study.from_text(spark, delivery, interactions=False).final_model()


@pytest.mark.parametrize("block_bytes", ["1500", "128m"])
def test_strict_load_error_reports_file_and_line(
    spark, delivery, configure, block_bytes
):
    configure("spark.sql.files.maxPartitionBytes", block_bytes)
    files = validate_delivered_files(
        scan_text_records_with_metadata(spark, delivery)
    ).drop("file_name")
    assert_rows(files, [(100, 0, None, True), (204, 4, 171, False)])
    with pytest.raises(intake.BadLineError, match=r"dirty\.txt, line 171: expected 13"):
        intake.load_strict(spark, delivery)
    assert intake.load_strict(spark, f"{delivery}/clean.txt").count() == 100


def test_prepare_is_idempotent(spark, delivery, tmp_path):
    splits = (
        intake.PreparedSplits(spark, str(tmp_path / "out"))
        .prepare(delivery)
        .prepare(delivery)
    )
    assert splits.read().count() == 300
    assert_rows(splits.quarantine(), [(line,) for line in MALFORMED_LINES])
    partition_df = spark.read.parquet(
        str(tmp_path / "out/commit-00000001/splits/split=val")
    )
    n_val = sum(brute_force.assign_split(line) == "val" for line in VALID_LINES)
    assert partition_df.count() == splits.read("val").count() == n_val
    assert "label_offset" in partition_df.columns


def test_invalid_points_are_quarantined_unchanged(spark, odd_tables, tmp_path):
    intake.validate_points(read_table(spark, odd_tables, "song_points"), str(tmp_path))
    quarantine_df = spark.read.parquet(
        CommitStore(spark, str(tmp_path)).latest_path("quarantine")
    )
    assert_rows(quarantine_df.select("label", "features"), made_up.invalid_songs())
    expected_counts = {
        "bad_label": 4,
        "no_features": 2,
        "wrong_width": 2,
        "bad_feature": 5,
    }
    assert dict(quarantine_df.groupBy("verdict").count().collect()) == expected_counts


def test_evaluation_logs_invalid_models(spark, odd_tables, caplog):
    stored_models.evaluate_holdout(spark, odd_tables)
    for entry in (
        "32 (bad_intercept)",
        "29 (bad_label_offset)",
        "26 (no_weights)",
        "2 (bad_weight)",
    ):
        assert entry in caplog.text


def test_audit_lists_every_invalid_model(spark, odd_tables, tmp_path, caplog):
    rows = [(model_id, None, [], 0.0, 0.0, True) for model_id in range(600)]
    models = create_small_df(spark, rows, SCHEMAS["linear_models"])
    assert lifecycle.audit_models(
        usable_songs(spark, odd_tables), models, str(tmp_path)
    ).isEmpty()
    invalid_df = spark.read.parquet(
        CommitStore(spark, str(tmp_path)).latest_path("unusable")
    )
    assert invalid_df.count() == 600
    assert all(f" {model_id} (" in caplog.text for model_id in range(600))


def test_model_is_promoted_only_if_better(spark, odd_tables, tmp_path):
    songs = usable_songs(spark, odd_tables)
    output = str(tmp_path)

    def run_promotion(models) -> str:
        promoted = (
            lifecycle.retrain_and_promote(songs, models, output)
            .filter("promoted")
            .first()
        )
        (metrics,) = evaluate_holdout(
            songs, lifecycle.load_published_models(spark, output)
        ).head(1)
        assert metrics.rmse == pytest.approx(promoted.val_rmse)
        return promoted.contender

    assert (
        run_promotion(read_table(spark, odd_tables, "linear_models").limit(0))
        == "retrained"
    )
    assert run_promotion(lifecycle.load_published_models(spark, output)) == "0"
    assert lifecycle.load_published_models(spark, output).count() == 1


@pytest.fixture
def predictions(spark, odd_tables, tmp_path) -> PredictionTable:
    table = PredictionTable(
        str(tmp_path), read_table(spark, odd_tables, "linear_models")
    )
    return table.publish(read_table(spark, odd_tables, "song_points"))


def test_republishing_replaces_predictions(spark, odd_tables, predictions, tmp_path):
    predictions.publish(read_table(spark, odd_tables, "song_points"))
    assert_matches_sql(
        predictions.published(), stored_models_sql.PREDICT_MODEL, odd_tables
    )
    partition_df = spark.read.parquet(
        str(tmp_path / "catalogue/commit-00000001/predictions/model_id=50")
    )
    assert 2 * partition_df.count() == predictions.published().count()
    assert_rows(
        predictions.unusable().groupBy("kind").count(), [("song", 9), ("model", 11)]
    )


def test_merges_are_idempotent_and_order_independent(spark, odd_tables, predictions):
    feed = read_table(spark, odd_tables, "song_feed")
    is_recent = feed.sent_at > made_up.MONDAY + timedelta(days=10)
    predictions.merge(feed.filter(is_recent)).merge(feed.filter(~is_recent))
    for _ in range(2):
        assert_matches_sql(
            predictions.read(), stored_models_sql.UPSERT_PREDICTIONS, odd_tables
        )
        predictions.merge(feed)


def test_merge_rewrites_only_affected_buckets_and_read_needs_no_join(
    spark, odd_tables, tmp_path
):
    table = PredictionTable(
        str(tmp_path), read_table(spark, odd_tables, "linear_models")
    )
    table.publish(read_table(spark, odd_tables, "song_points"), bucket_songs=100)
    feed = read_table(spark, odd_tables, "song_feed")
    table.merge(feed.filter("song_id != 7")).merge(feed.filter("song_id = 7"))
    assert (
        len(list(tmp_path.glob("merges-into-0/commit-00000000/predictions/bucket=*")))
        == 10
    )
    assert (
        len(list(tmp_path.glob("merges-into-0/commit-00000001/predictions/bucket=*")))
        == 1
    )
    assert_matches_sql(table.read(), stored_models_sql.UPSERT_PREDICTIONS, odd_tables)
    assert "Join" not in explain_plan(table.read()) and "Exchange" not in explain_plan(
        table.read()
    )


def make_songs_df(spark, count: int):
    features = "array_repeat(id / 1e4, 12) AS features"
    return spark.range(count, numPartitions=1).selectExpr(
        "id AS song_id", "1D AS label", features
    )


def make_prediction_table(spark, folder) -> PredictionTable:
    rows = [
        (model_id, None, [0.5] * 12, 0.0, 1900.0 + model_id, True)
        for model_id in (1, 2)
    ]
    return PredictionTable(
        str(folder), create_small_df(spark, rows, SCHEMAS["linear_models"])
    )


def rows_per_file(folder) -> list[int]:
    return [pq.read_metadata(path).num_rows for path in folder.rglob("part-*.parquet")]


def test_merge_splits_large_bucket_across_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("yearling.plans.predictions.PART_ROWS", 1_000)
    table = make_prediction_table(spark, tmp_path).publish(
        make_songs_df(spark, 2_000), 1_000
    )
    feed = make_songs_df(spark, 2_500).filter("song_id >= 1500")
    table.merge(
        feed.selectExpr("*", "song_id AS message_id", "timestamp_seconds(0) AS sent_at")
    )
    assert (
        max(rows_per_file(tmp_path / "merges-into-0/commit-00000000/predictions"))
        < 1_200
    )
    expected_counts = [("kept", 3_000), ("updated", 1_000), ("inserted", 1_000)]
    assert_rows(table.read().groupBy("action").count(), expected_counts)


@pytest.mark.parametrize("bucket_songs", [1_500, 3_000])
def test_publish_splits_large_bucket_across_files(
    spark, tmp_path, monkeypatch, bucket_songs
):
    monkeypatch.setattr("yearling.plans.predictions.PART_ROWS", 1_000)
    make_prediction_table(spark, tmp_path).publish(
        make_songs_df(spark, 3_000), bucket_songs
    )
    row_counts = rows_per_file(tmp_path / "catalogue/commit-00000000/predictions")
    assert sum(row_counts) == 6_000 and max(row_counts) < 600


def test_publish_does_not_shuffle_features(spark, tmp_path, plans_run):
    make_prediction_table(spark, tmp_path).publish(
        make_songs_df(spark, 200), bucket_songs=100
    )
    (plan,) = (plan for plan in plans_run if "AS prediction" in plan)
    (shuffle,) = (node for node in plan.split("\n\n") if ") Exchange\n" in node)
    assert "prediction" in shuffle and "features" not in shuffle


def test_republishing_drops_merged_rows_of_retired_model(
    spark, odd_tables, predictions, tmp_path
):
    predictions.merge(read_table(spark, odd_tables, "song_feed"))
    remaining_models = read_table(spark, odd_tables, "linear_models").filter(
        "model_id = 50"
    )
    table = PredictionTable(str(tmp_path), remaining_models)
    table.publish(read_table(spark, odd_tables, "song_points"))
    assert collect_rows(table.read().select("model_id", "action").distinct()) == [
        (50, "kept")
    ]


def test_only_newer_messages_update_predictions(spark, predictions):
    def merge(message_id: int, days: int) -> set:
        row = message_id, 5, made_up.MONDAY + timedelta(days=days), None, [0.1] * 12
        predictions.merge(create_small_df(spark, [row], SCHEMAS["song_feed"]))
        return set(
            collect_rows(
                predictions.read().filter("song_id = 5").select("message_id", "action")
            )
        )

    assert merge(message_id=2, days=5) == {(2, "updated")}
    assert merge(message_id=3, days=4) == {(2, "updated")}
    assert merge(message_id=4, days=5) == {(4, "updated")}


def test_cli_commands(
    spark, delivery, odd_tables, tmp_path, capsys, caplog, monkeypatch
):
    monkeypatch.setattr(cli, "get_spark", lambda: spark)
    assert cli.main(["list"]) == 0 and "year_prediction_job" in capsys.readouterr().out
    assert cli.main(["study", delivery]) == 0 and "Test RMSE" in capsys.readouterr().out
    assert cli.main(["check", delivery]) == 1 and "n_total" in capsys.readouterr().out
    assert cli.main(["prepare", delivery, str(tmp_path / "splits"), "--strict"]) == 1
    assert "line 171" in caplog.text and not (tmp_path / "splits").exists()
    for command in ("predict", "merge", "search"):
        assert cli.main([command, odd_tables, str(tmp_path / "out")]) == 0
    assert (
        cli.main(
            ["query", "label_mean", odd_tables, "--output", str(tmp_path / "mean")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "mean")).count() == 1
    assert (
        cli.main(["study", str(tmp_path / "nowhere")]) == 1 and "nowhere" in caplog.text
    )


def test_query_output_uses_high_compression_unless_session_sets_codec(
    spark, configure, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "get_spark", lambda: spark)
    codec_key = "spark.sql.parquet.compression.codec"
    # Use enough songs to exceed Parquet's dictionary encoding limit, as a real catalogue does.
    songs = [(song_id, 1, *song) for song_id, song in enumerate(made_up.songs(10_000))]
    tables = made_up.write_tables(tmp_path, {"song_points": songs})
    expected = [
        (song_id, year, x + [a * b for a in x for b in x])
        for song_id, _, year, x in songs
    ]

    def write_and_measure(folder) -> int:
        assert (
            cli.main(["query", "two_way_interactions", tables, "--output", str(folder)])
            == 0
        )
        assert sorted(collect_rows(spark.read.parquet(str(folder)))) == expected
        return sum(file.stat().st_size for file in folder.glob("*.parquet"))

    default_bytes = write_and_measure(tmp_path / "default")
    assert spark.conf.get(codec_key, None) is None
    configure(codec_key, "snappy")
    assert default_bytes < 0.85 * write_and_measure(tmp_path / "snappy")


def test_cli_predicts_with_custom_study_and_stored_models(
    spark, delivery, odd_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "get_spark", lambda: spark)
    study, splits, fits, best = (
        str(tmp_path / n) for n in ("study", "splits", "fits", "best")
    )
    settings = "--seed 7 --split-weights 3 1 1 --steps 0.5 2 --iterations 300 --regs 1e-8 --tol 0"
    assert cli.main(["study", delivery, "--output", study, *settings.split()]) == 0
    model = lifecycle.load_published_models(spark, study).first()
    assert (model.seed, model.split_weights, model.step, model.tol) == (
        7,
        [3, 1, 1],
        2,
        0,
    )
    assert (
        cli.main(["prepare", delivery, splits]) == cli.main(["fit", splits, fits]) == 0
    )
    assert cli.main(["promote", odd_tables, best]) == 0
    for model_dir, n_models in (study, 1), (fits, 2), (best, 1):
        assert (
            cli.main(
                ["predict", odd_tables, f"{model_dir}-years", "--models", model_dir]
            )
            == 0
        )
        scored_df = spark.read.parquet(
            f"{model_dir}-years/catalogue/commit-00000000/predictions"
        )
        means = [
            mean
            for _, mean in scored_df.groupBy("model_id").avg("prediction").collect()
        ]
        assert means == pytest.approx([1957] * n_models, abs=3)
    assert (
        cli.main(["predict", odd_tables, study, "--models", str(tmp_path / "nowhere")])
        == 1
    )


@pytest.mark.parametrize(
    "job", ["ingest", "score", "errors", "match", "refit", "online"]
)
def test_cli_runs_streaming_jobs(
    spark, delivery, odd_tables, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(cli, "get_spark", lambda: spark)
    source = delivery if job == "ingest" else odd_tables
    assert cli.main(["stream", job, source, str(tmp_path / "job")]) == 0
    assert list((tmp_path / "job").rglob("part-*.parquet"))
