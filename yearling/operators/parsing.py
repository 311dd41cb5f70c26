"""Parsing of comma-separated lines into labelled records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, get, split, substring_index, when

from yearling.functions.splits import SEED, SPLIT_WEIGHTS, key_digest, assign_split
from yearling.functions.validity import all_finite, is_finite
from yearling.models import NUM_FEATURES

REJECTED = "rejected"

# Spark's cast also accepts 'NaN', '0.25f', hex floats and control characters as padding.
# Restricting the input to these characters limits it to plain decimals.
_DECIMAL_PATTERN = r"\A[0-9.,eE+\- \t]*+\z"
_BLANK_PATTERN = r"\A[ \t]*+\z"


def parse_labeled_records(
    lines_df: DataFrame, text_col: str = "line_text"
) -> DataFrame:
    """Parse `label,f0,f1,...` lines of any width into `status`, `n_fields`, `label` and `features`.

    A valid field is a finite ASCII decimal with optional sign, exponent and surrounding spaces or
    tabs; quoting is not supported. `status` is 'ok' for valid lines. Otherwise it is the first of
    'blank', 'bad_label' and 'bad_feature' that applies, and `label` and `features` are null.
    """
    line, numbers = col(text_col), col("_numbers")
    has_valid_label = substring_index(line, ",", 1).rlike(_DECIMAL_PATTERN) & is_finite(
        get(numbers, 0)
    )
    status = (
        when(line.rlike(_DECIMAL_PATTERN) & all_finite(numbers), "ok")
        .when(line.isNull() | line.rlike(_BLANK_PATTERN), "blank")
        .when(has_valid_label, "bad_feature")
        .otherwise("bad_label")
    )
    is_valid = col("status") == "ok"
    return (
        lines_df.withColumn("_numbers", split(line, ",").try_cast("array<double>"))
        .withColumns({"status": status, "n_fields": array_size(numbers)})
        .withColumns(
            {
                "label": when(is_valid, numbers[0]),
                "features": when(is_valid, F.slice(numbers, 2, col("n_fields") - 1)),
            }
        )
        .drop("_numbers")
    )


def classify_lines(
    lines_df: DataFrame,
    n_features: int = NUM_FEATURES,
    weights: Sequence[float] = SPLIT_WEIGHTS,
    seed: int = SEED,
) -> DataFrame:
    """Add `is_good`, `label` and `features`, expecting a label and `n_features` features per line.

    `outcome` is the split for valid lines and 'rejected' otherwise. Lines have no key, so the split
    is assigned by hashing the text, which also prevents duplicates from leaking across splits.
    """
    is_valid = (col("status") == "ok") & (col("n_fields") == n_features + 1)
    valid_flag = col("is_good")
    return (
        parse_labeled_records(lines_df)
        .withColumns({"is_good": is_valid, "_digest": key_digest("line_text", seed)})
        .select(
            *lines_df.columns,
            valid_flag,
            when(valid_flag, assign_split("_digest", weights))
            .otherwise(REJECTED)
            .alias("outcome"),
            when(valid_flag, col("label")).alias("label"),
            when(valid_flag, col("features")).alias("features"),
        )
    )
