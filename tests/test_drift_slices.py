from datetime import date

from yearling.operators import feed
from yearling.sources.frames import create_small_df


def test_value_with_ranks_spanning_two_slices_is_counted_once(spark):
    week_start = date(2024, 3, 4)
    before = -1
    catalogue = 0
    after = 1
    slices = [[before, catalogue], [after, before, after], [before, after]]
    rows = [
        (0, slice_id, None if side == catalogue else week_start, side, 1, 0.5)
        for slice_id, sides in enumerate(slices)
        for side in sides
    ]
    schema = "pos int, _slice int, week_start date, side int, n bigint, total double"
    offsets = feed._compute_slice_offsets(
        create_small_df(spark, rows, schema)
    ).collect()
    assert {(row["_slice"], row.own_before) for row in offsets} == {
        (0, 0),
        (1, 0),
        (2, 2),
    }
