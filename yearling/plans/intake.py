"""Data ingestion: strict loading, split storage, acceptance checks and quarantine."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, get, lit, when

from yearling.functions.splits import SPLITS
from yearling.models import NUM_FEATURES
from yearling.operators.parsing import classify_lines
from yearling.operators.validation import OK, point_status, validate_delivered_files
from yearling.plans.study import report_bad_lines
from yearling.sources.frames import create_small_df
from yearling.sources.output import CommitStore
from yearling.sources.text import scan_text_records_with_metadata, scan_text_records

# A complete dataset spans the years 1922 to 2011.
EXPECTED_YEAR_SPAN = 89
# The (split, feature index) summed for each checksum.
CHECKSUMS = (("all", 2), ("train", 2), ("val", 3), ("test", 4))

_SPLITS_SCHEMA = (
    "label double, label_offset double, features array<double>, split string"
)


class BadLineError(ValueError):
    """Raised when a strict load encounters a malformed line."""


def load_strict(spark: SparkSession, path: str, width: int = NUM_FEATURES) -> DataFrame:
    """Load `split`, `label` and `features`, or raise `BadLineError` for the first invalid line."""
    file_report = validate_delivered_files(
        scan_text_records_with_metadata(spark, path), width
    )
    if bad_file := file_report.filter(~col("accepted")).orderBy("file_name").first():
        raise BadLineError(
            f"{bad_file.file_name}, line {bad_file.first_bad_line}: expected {width + 1}"
            f" comma-separated numbers ({bad_file.n_bad} of its {bad_file.n_lines} lines are bad)"
        )
    records = classify_lines(scan_text_records(spark, path), width)
    return records.select(col("outcome").alias("split"), "label", "features")


class PreparedSplits:
    """Stored train, validation and test sets, along with the quarantined lines."""

    def __init__(self, spark: SparkSession, output: str):
        self._output = CommitStore(spark, output)

    def prepare(self, path: str, width: int = NUM_FEATURES) -> "PreparedSplits":
        """Overwrite the stored splits with records from the text files in a single commit.

        Labels are shifted to start at zero. The output is partitioned by split, and every row
        includes the `label_offset`. The first scan quarantines invalid lines and computes the
        offset, and the second writes the valid records, so nothing has to be cached.
        """
        lines = classify_lines(scan_text_records(self._output.spark, path), width)
        is_valid = col("is_good")
        offset_metrics = Observation()
        count_metrics = Observation()
        with self._output.replace() as staging_dir:
            invalid_lines = lines.observe(
                offset_metrics, F.min("label").alias("offset")
            ).filter(~is_valid)
            invalid_lines.select("line_text").write.parquet(f"{staging_dir}/quarantine")
            offset = lit(offset_metrics.get["offset"]).cast("double")
            count_exprs = count_if(~is_valid).alias("n_bad"), count("*").alias(
                "n_lines"
            )
            valid_lines = lines.observe(count_metrics, *count_exprs).filter(is_valid)
            shifted_records = valid_lines.select(
                (col("label") - offset).alias("label"),
                offset.alias("label_offset"),
                "features",
                col("outcome").alias("split"),
            )
            shifted_records.write.partitionBy("split").parquet(f"{staging_dir}/splits")
        report_bad_lines(path, **count_metrics.get)
        return self

    def read(self, split: str | None = None) -> DataFrame:
        """Read all stored rows, or only the partition for `split` if one is given."""
        df = self._output.read_latest("splits", _SPLITS_SCHEMA)
        filtered_df = df.filter(col("split") == split) if split else df
        return filtered_df.select("split", "label", "label_offset", "features")

    def quarantine(self) -> DataFrame:
        """Return the raw text of the quarantined lines."""
        return self._output.read_latest("quarantine", "line_text string")


def acceptance_checks(
    spark: SparkSession,
    path: str,
    year_span: float = EXPECTED_YEAR_SPAN,
    width: int = NUM_FEATURES,
) -> DataFrame:
    """Compute the label range, split sizes and feature checksums of a dataset in one scan.

    Three checks have an `expected` value: shifted labels must start at 0 and end at `year_span`,
    and every line must be assigned to a split. Failed checks are reported without raising.
    """
    feature_indices = sorted({index for _, index in CHECKSUMS})
    outcome_stats = (
        classify_lines(scan_text_records(spark, path), width)
        .groupBy("outcome")
        .agg(
            count("*").alias("n"),
            F.min("label").alias("low"),
            F.max("label").alias("high"),
            avg("label").alias("mean"),
            *(
                F.sum(get("features", index)).alias(f"f{index}")
                for index in feature_indices
            ),
        )
        .collect()
    )

    def get_values(field: str, split: str = "all") -> list[float]:
        split_names = SPLITS if split == "all" else (split,)
        return [
            row[field]
            for row in outcome_stats
            if row.outcome in split_names and row[field] is not None
        ]

    def shift_year(year: float | None) -> float | None:
        return None if year is None else year - min_year

    min_year = min(get_values("low"), default=None)
    max_year = max(get_values("high"), default=None)
    n_valid = sum(get_values("n"))
    n_lines = sum(row.n for row in outcome_stats)
    report_bad_lines(path, n_lines - n_valid, n_lines)
    checks = [
        ("min_year", min_year, None),
        ("max_year", max_year, None),
        ("min_shifted", shift_year(min_year), 0),
        ("max_shifted", shift_year(max_year), year_span),
        ("mean_train", shift_year(next(iter(get_values("mean", "train")), None)), None),
        *((f"n_{split}", sum(get_values("n", split)), None) for split in SPLITS),
        ("n_total", n_valid, n_lines),
    ]
    for split, index in CHECKSUMS:
        sums = get_values(f"f{index}", split)
        checks.append((f"sum_f{index}_{split}", sum(sums) if sums else None, None))
    rows = (
        (name, observed, expected, None if expected is None else observed == expected)
        for name, observed, expected in checks
    )
    schema = "check_name string, observed double, expected double, passed boolean"
    return create_small_df(spark, rows, schema)


def validate_points(
    points: DataFrame, output: str, width: int = NUM_FEATURES
) -> DataFrame:
    """Write invalid rows to `quarantine` and return the row counts by `verdict`.

    Valid rows are counted with an `Observation` during the write, so the table is scanned once.
    """
    store = CommitStore(points.sparkSession, output)
    valid_metrics = Observation()
    with_status = points.withColumn("verdict", point_status(width))
    is_valid = col("verdict") == OK
    metric_exprs = count_if(is_valid).alias("n"), F.min(
        when(is_valid, col("song_id"))
    ).alias("first")
    with store.commit() as staging_dir:
        with_status.observe(valid_metrics, *metric_exprs).filter(
            ~is_valid
        ).write.parquet(f"{staging_dir}/quarantine")
    valid_summary = (
        [(OK, valid_metrics.get["n"], valid_metrics.get["first"])]
        if valid_metrics.get["n"]
        else []
    )
    quarantine = store.read_latest("quarantine", "song_id bigint, verdict string")
    schema = "verdict string, n_rows bigint, first_song_id bigint"
    return create_small_df(points.sparkSession, valid_summary, schema).union(
        quarantine.groupBy("verdict").agg(count("*"), F.min("song_id"))
    )
