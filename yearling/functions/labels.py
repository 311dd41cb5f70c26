"""Label offsets. Labels are calendar years unless a `label_offset` column gives their base year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


def with_label_offset(df: DataFrame, label_offset: float | None) -> DataFrame:
    """Record the labels' base year in a `label_offset` column. No-op if the offset is None."""
    if label_offset is None:
        return df
    return df.withColumn("label_offset", lit(float(label_offset)))


def restore_calendar_years(df: DataFrame) -> DataFrame:
    """Convert shifted labels back to calendar years and drop `label_offset`, if present."""
    if "label_offset" not in df.columns:
        return df
    return df.withColumn("label", calendar_year(df)).drop("label_offset")


def calendar_year(df: DataFrame) -> Column:
    has_offset = "label_offset" in df.columns
    return col("label") + col("label_offset") if has_offset else col("label")


def label_offset_candidate(df: DataFrame) -> Column:
    """Return `label_offset` if present, else `label`. A fit uses its minimum as the label offset."""
    return col("label_offset" if "label_offset" in df.columns else "label")
