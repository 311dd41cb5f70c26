import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests import made_up
from tests.compare import collect_rows
from yearling.operators.parsing import parse_labeled_records
from yearling.sources.frames import create_small_df
from yearling.sources.text import scan_text_records, write_text_records

DECIMAL_PATTERN = re.compile(
    r"[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*"
)


def reference_parse(line: str) -> tuple:
    fields = line.split(",")
    is_valid = [
        bool(DECIMAL_PATTERN.fullmatch(field)) and math.isfinite(float(field))
        for field in fields
    ]
    if all(is_valid):
        return (
            line,
            "ok",
            len(fields),
            float(fields[0]),
            [float(field) for field in fields[1:]],
        )
    status = (
        "blank"
        if not line.strip(" \t")
        else "bad_feature" if is_valid[0] else "bad_label"
    )
    return line, status, len(fields), None, None


def lines_to_df(spark, lines):
    return create_small_df(spark, [(line,) for line in lines], "line_text string")


def test_edge_case_lines_match_reference_parser(spark):
    lines = made_up.edge_case_lines()
    assert collect_rows(parse_labeled_records(lines_to_df(spark, lines))) == [
        reference_parse(line) for line in lines
    ]


FIELDS = st.text("0123456789.eE+- \tfdxN", max_size=6) | st.floats().map(repr)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(FIELDS, min_size=1, max_size=3).map(",".join),
        min_size=100,
        max_size=100,
    )
)
def test_random_lines_match_reference_parser(spark, lines):
    assert collect_rows(parse_labeled_records(lines_to_df(spark, lines))) == [
        reference_parse(line) for line in lines
    ]


def test_text_files_round_trip(spark, tmp_path):
    lines = ["\ufeffmarked"] * 8 + made_up.edge_case_lines() + ["", ""]
    write_text_records(lines_to_df(spark, lines), str(tmp_path / "text"))
    scanned_df = scan_text_records(spark, str(tmp_path / "text"))
    assert sorted(line for (line,) in collect_rows(scanned_df)) == sorted(lines)
