"""Predict the release year of songs: run the study, take in data, or run a ready-made query."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from yearling.models import NUM_FEATURES
from yearling.operators.feed import get_current_songs
from yearling.operators.prepare import random_split, usable_points
from yearling.plans.intake import (
    BadLineError,
    PreparedSplits,
    acceptance_checks,
    load_strict,
)
from yearling.plans.lifecycle import (
    fit_stored_splits,
    load_published_models,
    retrain_and_promote,
)
from yearling.plans.predictions import PredictionTable
from yearling.plans.study import StudyPlan, run_study
from yearling.plans.supplied_search import ResumableSearch
from yearling.queries.index import all_queries
from yearling.queries.inputs import load_serving_models
from yearling.session import default_settings, get_spark
from yearling.sources.tables import read_table, stream_table
from yearling.streaming.ingest import LineIngest
from yearling.streaming.learning import OnlineDescent, RidgeRefit
from yearling.streaming.monitoring import HourlyErrorMonitor, ReportMatcher
from yearling.streaming.scoring import FeedScorer

log = logging.getLogger(__name__)

# Query output can be much larger than its input: interaction terms expand 12 features to 156.
# Zstandard files are about 25% smaller than with Spark's default Snappy. A codec already set on
# the session takes precedence.
_RESULT_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}


def study(spark: SparkSession, options: argparse.Namespace) -> int:
    """run every stage on a folder of text files and print the report"""
    config = StudyPlan(*(getattr(options, field.name) for field in fields(StudyPlan)))
    return (
        0
        if run_study(spark, options.text, options.output, options.width, config).stages
        else 1
    )


def check(spark: SparkSession, options: argparse.Namespace) -> int:
    """run the acceptance checks on a folder of text files"""
    checks = acceptance_checks(spark, options.text, width=options.width)
    checks.show(truncate=False)
    return 0 if checks.filter("NOT passed").isEmpty() else 1


def prepare(spark: SparkSession, options: argparse.Namespace) -> int:
    """store a folder of text files as train, validation and test sets"""
    if options.strict:
        load_strict(spark, options.text, options.width)
    PreparedSplits(spark, options.output).prepare(options.text, options.width)
    return 0


def fit(spark: SparkSession, options: argparse.Namespace) -> int:
    """fit and publish the plain and the ridge model of stored splits"""
    fit_stored_splits(spark, options.splits, options.output).show(truncate=False)
    return 0


def promote(spark: SparkSession, options: argparse.Namespace) -> int:
    """retrain on the updated catalogue and publish the best of the new and the serving models"""
    table_names = "song_points", "song_feed", "year_reports", "linear_models"
    *sources, models = (read_table(spark, options.tables, name) for name in table_names)
    songs = random_split(get_current_songs(*sources, options.width))
    retrain_and_promote(songs, models, options.output, options.width).show(
        truncate=False
    )
    return 0


def predict(spark: SparkSession, options: argparse.Namespace) -> int:
    """publish the catalogue's predicted years under the serving or the given models"""
    _build_prediction_table(spark, options).publish(
        read_table(spark, options.tables, "song_points")
    )
    return 0


def merge(spark: SparkSession, options: argparse.Namespace) -> int:
    """merge the feed into the published predictions"""
    _build_prediction_table(spark, options).merge(
        read_table(spark, options.tables, "song_feed")
    )
    return 0


def search(spark: SparkSession, options: argparse.Namespace) -> int:
    """run or resume the searches that users have asked for"""
    songs = usable_points(
        read_table(spark, options.tables, "song_points"), options.width
    )
    param_grid = read_table(spark, options.tables, "search_cells")
    results = ResumableSearch(spark, options.output).run(
        random_split(songs), param_grid
    )
    results.filter("is_best").orderBy("val_rmse").show(truncate=False)
    return 0


def stream(spark: SparkSession, options: argparse.Namespace) -> int:
    """run or resume a streaming job, until it has caught up unless an interval is given"""
    _start_stream(spark, options).awaitTermination()
    return 0


def query(spark: SparkSession, options: argparse.Namespace) -> int:
    """run a ready-made query; show its first rows or write all of them to a new folder"""
    result = all_queries()[options.name](spark, options.tables)
    if options.output:
        with default_settings(spark, _RESULT_SETTINGS):
            result.write.parquet(options.output)
    else:
        result.show(truncate=40)
    return 0


def _build_prediction_table(
    spark: SparkSession, options: argparse.Namespace
) -> PredictionTable:
    if options.models:
        models = load_published_models(spark, options.models)
    else:
        models = read_table(spark, options.tables, "linear_models")
    return PredictionTable(options.output, models, options.width)


def _start_stream(spark: SparkSession, options: argparse.Namespace) -> StreamingQuery:
    input_dir = options.input
    job_args = (spark, options.output, options.interval)
    if options.job == "ingest":
        return LineIngest(*job_args).start(input_dir, options.width)
    if options.job == "errors":
        return HourlyErrorMonitor(*job_args).start(
            stream_table(spark, input_dir, "scored_pairs")
        )
    feed = stream_table(spark, input_dir, "song_feed")
    if options.job == "refit":
        return RidgeRefit(*job_args).start(feed, width=options.width)
    if options.job == "online":
        return OnlineDescent(*job_args).start(feed, width=options.width)
    models = load_serving_models(spark, input_dir)
    if options.job == "score":
        return FeedScorer(*job_args).start(feed, models, options.width)
    reports = stream_table(spark, input_dir, "year_reports")
    return ReportMatcher(*job_args).start(feed, reports, models, width=options.width)


def _study_option(name: str, kind: type, help_text: str, **kwargs) -> tuple[str, dict]:
    base_kwargs = {
        "default": getattr(StudyPlan, name),
        "help": f"{help_text} (default %(default)s)",
    }
    return f"--{name.replace('_', '-')}", {"type": kind, **base_kwargs, **kwargs}


_STUDY_OPTIONS = dict(
    [
        _study_option("seed", int, "seed of the split"),
        _study_option(
            "split_weights", float, "weights of train, validation and test", nargs=3
        ),
        _study_option("steps", float, "step sizes of the grid", nargs="+"),
        _study_option("iterations", int, "iteration limits of the grid", nargs="+"),
        _study_option("regs", float, "penalties of the grid", nargs="+"),
        _study_option("tol", float, "stopping tolerance; 0 never stops early"),
    ]
)
_ARGUMENTS = {
    **_STUDY_OPTIONS,
    "splits": {"help": "folder that the command 'prepare' has filled"},
    "--models": {
        "help": "output folder of 'study', 'fit' or 'promote', to use its models"
    },
    "job": {"choices": ("ingest", "score", "errors", "match", "refit", "online")},
    "input": {
        "help": "folder of text files for 'ingest', else the folder of the Parquet tables"
    },
    "text": {"help": "folder of headerless text files with lines 'year,f0,f1,…'"},
    "tables": {"help": "folder that holds the Parquet tables"},
    "output": {"help": "folder to publish in"},
    "name": {
        "choices": all_queries(),
        "metavar": "name",
        "help": "see the command 'list'",
    },
    "--output": {"help": "folder to store the result in"},
    "--width": {
        "type": int,
        "default": NUM_FEATURES,
        "help": "features per song (default %(default)s)",
    },
    "--interval": {"help": "time between micro-batches, such as '1 minute'"},
    "--strict": {"action": "store_true", "help": "fail on the first bad line"},
}
_COMMANDS = {
    study: ("text", "--output", "--width", *_STUDY_OPTIONS),
    check: ("text", "--width"),
    prepare: ("text", "output", "--strict", "--width"),
    fit: ("splits", "output"),
    promote: ("tables", "output", "--width"),
    predict: ("tables", "output", "--models", "--width"),
    merge: ("tables", "output", "--models", "--width"),
    search: ("tables", "output", "--width"),
    stream: ("job", "input", "output", "--interval", "--width"),
    query: ("name", "tables", "--output"),
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="yearling", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        run=None
    )
    for handler, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENTS[name])
    options = parser.parse_args(argv)
    if options.run is None:
        for name, query_fn in all_queries().items():
            print(f"{name:<32}{query_fn.__doc__}")
        return 0
    logging.basicConfig(format="%(levelname)s: %(message)s")
    logging.getLogger("yearling").setLevel(logging.INFO)
    try:
        return options.run(get_spark(), options)
    except (AnalysisException, BadLineError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
