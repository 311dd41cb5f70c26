"""Small test tables covering edge cases. All songs, lines and models are synthetic."""

import math
from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import assign_split
from yearling.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf
MONDAY = datetime(2024, 3, 4, tzinfo=timezone.utc)
HOT_ARTIST = HOT_SONG = HOT_RUN = 7

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def append_rows(data_dir: Path, table: str, rows: list[tuple]) -> None:
    """Append rows to a table as a new Parquet part file."""
    fields = (field.split() for field in SCHEMAS[table].split(","))
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    path = data_dir / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    pq.write_table(arrow_table, path / f"part-{len(list(path.iterdir()))}.parquet")


def write_tables(data_dir: Path, tables: dict[str, list[tuple]], files: int = 1) -> str:
    for table in SCHEMAS:
        for part in range(files):
            append_rows(data_dir, table, tables.get(table, [])[part::files])
    return str(data_dir)


def songs(
    count: int, width: int = 12, seed: int = 0
) -> list[tuple[float, list[float]]]:
    """Generate (year, features) pairs; the year combines linear terms, an interaction and noise."""
    rng = np.random.default_rng(seed)
    x = rng.uniform(0, 0.5, (count, width)).round(4)
    interaction = (x[:, 0] - 0.25) * (x[:, -1] - 0.25)
    years = (
        1950 + 60 * x[:, 0] - 30 * x[:, 1] + 500 * interaction + rng.normal(0, 3, count)
    )
    return list(zip(years.round().tolist(), x.tolist()))


def invalid_songs(width: int = 12) -> list[tuple]:
    valid_features = [0.25] * width
    invalid_features = [
        None,
        [],
        valid_features[1:],
        valid_features * 20,
        [None] * width,
    ]
    invalid_features += [
        [*valid_features[1:], value] for value in (None, NAN, INF, -INF)
    ]
    return [(1900.0, x) for x in invalid_features] + [
        (year, valid_features) for year in (None, NAN, INF, -INF)
    ]


def to_csv_line(year: float, features: list[float]) -> str:
    return ",".join(map(str, [year, *features]))


def edge_case_lines() -> list[str]:
    """Return valid CSV lines with unusual formatting, followed by malformed lines."""
    suffix = ",0.25" * 11
    valid = [
        f"{year},0.1{suffix}"
        for year in ("1995.", "+1995", "01995", "1.995E+03", " \t1995 ")
    ]
    valid += [
        f"1980,{value}{suffix}" for value in (".25", "2.5e-1", "-0", "1e-999", "\t0.5")
    ]
    fields = [
        "",
        " ",
        "?",
        "NaN",
        "Infinity",
        "1e999",
        "0.25f",
        "1d",
        "0x1p3",
        "1_0",
        "1 0",
        ".",
    ]
    fields += [
        "+",
        "1e",
        "e1",
        "1.2.3",
        "--1",
        '"1"',
        "١",
        "−1",
        "1\x0b",
        "\xa01",
        "1\u2028",
    ]
    malformed = [f"1900,{field}{suffix}" for field in fields] + [
        f"{field},0{suffix}" for field in fields
    ]
    malformed += [
        "",
        " \t",
        "year" + ",f" * 12,
        "1900",
        f"1900{suffix}",
        f"1900,0{suffix},",
        "1900;0;1",
    ]
    malformed += [
        f"1900,0{suffix}" * 900,
        f"1900,0{suffix}\x85",
        f"\ufeff1900,0{suffix}",
    ]
    return valid + malformed


def models() -> list[tuple]:
    rng = np.random.default_rng(1)
    linear_weights = rng.normal(5, 10, 12).tolist()
    poly_weights = rng.normal(0, 4, 156).tolist()
    rows = [
        ("plain", linear_weights, 20.0, 1922.0, True),
        ("products", poly_weights, 30.5, 1900.0, True),
        ("copy", linear_weights, 20.0, 1922.0, False),
        ("copy", poly_weights, 30.5, 1900.0, None),
        (None, [0.0] * 12, 1957.0, 0.0, False),
        ("größe", [1e6] * 12, -3e6, 1922.0, False),
        ("no intercept", linear_weights, None, 1922.0, True),
        ("no offset", linear_weights, 1.0, NAN, True),
    ]
    rows += [
        ("broken", weights, 1.0, 1922.0, True) for _, weights in invalid_songs()[:9]
    ]
    return [(50 - 3 * i, *row) for i, row in enumerate(rows)]


def search_cells() -> list[tuple]:
    rows = [
        ("a", products, step, 80, 0.01)
        for products in (False, True)
        for step in (0.5, 2.0)
    ]
    rows += [
        ("a", True, 2.0, 80, 0.01),
        ("A", False, 1.0, 1, 0.0),
        ("bold", True, 60.0, 200, 0.0),
    ]
    rows += [
        (None, False, 1.0, 60, 0.1),
        (None, False, 1.0, 60, 1.0),
        ("a", None, 1.0, 5, 0.1),
    ]
    rows += [("a", False, step, 5, 0.1) for step in (None, NAN, INF, 0.0, -1.0)]
    rows += [("a", False, 1.0, iterations, 0.1) for iterations in (None, 0, -1)]
    rows += [("none", True, 1.0, 5, reg) for reg in (None, NAN, INF, -0.1)]
    return [(100 - i, *row) for i, row in enumerate(rows)]


def _random_timestamp(rng: np.random.Generator) -> datetime | None:
    """Return a random timestamp within a three-week range, or occasionally None.

    Timestamps are aligned to 30 minutes so that some tie or fall on window boundaries.
    """
    if rng.random() < 0.03:
        return None
    return MONDAY + timedelta(minutes=30 * int(rng.integers(1000)))


def _with_duplicates(rows: list[tuple]) -> list[tuple]:
    return rows + rows[::9] + rows[20:21] * 40


def feed_rows() -> list[tuple]:
    rng = np.random.default_rng(2)
    rows = []
    for i, song in enumerate(songs(400, seed=2) + invalid_songs()):
        song_id = HOT_SONG if i % 3 == 0 else 7 * int(rng.integers(200))
        rows.append(
            (i, None if i % 50 == 1 else song_id, _random_timestamp(rng), *song)
        )
    rows.append((900, 1, MONDAY, 1960.0, [0.0] * 12))
    rows.append((901, 1, MONDAY, 1961.0, [-0.0] * 12))
    rows.append(
        (
            902,
            2,
            datetime(1969, 12, 28, 23, 59, tzinfo=timezone.utc),
            1960.0,
            [0.1] * 12,
        )
    )
    return _with_duplicates(rows)


def report_rows() -> list[tuple]:
    rng = np.random.default_rng(3)
    rows = [
        (i, HOT_SONG if i % 9 == 0 else 7 * i, 1930 + i % 70, _random_timestamp(rng))
        for i in range(200)
    ]
    week = timedelta(hours=168)
    microsecond = timedelta(microseconds=1)
    boundaries = (
        MONDAY - microsecond,
        MONDAY,
        MONDAY + week,
        MONDAY + week + microsecond,
    )
    rows += [(300 + i, 1, 1960, timestamp) for i, timestamp in enumerate(boundaries)]
    return _with_duplicates(rows + [(400, None, 1960, MONDAY), (401, 1, None, MONDAY)])


def scored_pairs() -> list[tuple]:
    rng = np.random.default_rng(4)
    years = rng.integers(1922, 2012, 900).astype(float).tolist()
    pairs = [(HOT_RUN, year, year + rng.normal(0, 9)) for year in years[:500]]
    pairs += [(1, year, float(round(year + rng.normal(0, 3)))) for year in years[500:]]
    pairs += [(2, year, 1980.0) for year in years[:30]] + [
        (3, 1999.9, year) for year in years[:30]
    ]
    pairs += [(4, 1950.0, value) for value in (None, NAN, INF)] + [
        (4, -INF, 1950.0),
        (5, 3.0, 1.0),
    ]
    pairs += [(6, 1950.0, value) for value in (-3e6, 1e30, 0.0, -0.0, 1919.999, 2020.0)]
    rows = [
        (i, run_id, None if i % 40 == 0 else i % 300, *pair, _random_timestamp(rng))
        for i, (run_id, *pair) in enumerate(pairs)
    ]
    return _with_duplicates(rows)


def odd_tables() -> dict[str, list[tuple]]:
    """Build all tables with invalid values, duplicates, ties and a hot key (a third of rows)."""
    valid_songs = songs(900)
    catalogue = (
        valid_songs
        + valid_songs[:30]
        + valid_songs[:1] * 25
        + [(1899.5, [0.0] * 12), (2999.0, [0.3] * 12)]
    )
    wide_songs = [
        (year, [(v - 0.25) / 2 for v in x[:-1]] + [0.1])
        for year, x in songs(260, 90, seed=5)
    ]
    lines = edge_case_lines()[::-1] + [
        to_csv_line(*song) for song in valid_songs[:400] + valid_songs[:20]
    ]
    return {
        "song_lines": [
            (5 * n - 99, ("a", "A", "ä/b")[n % 7 % 3], s) for n, s in enumerate(lines)
        ]
        + [(10**15, "clean", lines[-1])],
        "song_points": [
            (
                n - 20,
                None if n % 29 == 1 else HOT_ARTIST if n % 3 == 0 else n // 8 % 47 - 9,
                *song,
            )
            for n, song in enumerate(catalogue + invalid_songs())
        ],
        "wide_points": [
            (n, *song)
            for n, song in enumerate(wide_songs + wide_songs[:5] + invalid_songs(90))
        ],
        "song_feed": feed_rows(),
        "year_reports": report_rows(),
        "scored_pairs": scored_pairs(),
        "linear_models": models(),
        "search_cells": search_cells(),
    }


def tables_with_splits(*splits: str) -> dict[str, list[tuple]]:
    """Return the edge-case tables limited to `splits`, with one feed row and one scored pair."""
    tables = odd_tables()
    for table, key_index in ("song_points", 0), ("wide_points", 0), ("song_lines", 2):
        tables[table] = [
            row for row in tables[table] if assign_split(row[key_index]) in splits
        ]
    return tables | {
        table: tables[table][:1] for table in ("song_feed", "scored_pairs")
    }
