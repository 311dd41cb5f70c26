"""Brute-force reference implementations that run on all rows without Spark."""

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow.parquet as pq


def hash_fraction(key, seed: int = 42) -> float:
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) / 2**32


def assign_split(key, seed: int = 42) -> str:
    fraction = hash_fraction(key, seed)
    return "train" if fraction < 0.8 else "val" if fraction < 0.9 else "test"


def all_finite(*values) -> bool:
    return all(value is not None and math.isfinite(value) for value in values)


def read_rows(sf_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{sf_dir}/{table}.parquet").to_pylist()


@dataclass
class Songs:
    ids: np.ndarray
    artists: np.ndarray
    splits: np.ndarray
    x: np.ndarray
    labels: np.ndarray
    y: np.ndarray

    def __getitem__(self, selector: "str | np.ndarray") -> "Songs":
        mask = self.splits == selector if isinstance(selector, str) else selector
        return Songs(*(column[mask] for column in vars(self).values()))

    def __len__(self) -> int:
        return len(self.ids)


def load_valid_songs(
    sf_dir: str, table: str = "song_points", n_features: int = 12
) -> Songs:
    rows = [
        row
        for row in read_rows(sf_dir, table)
        if len(row["features"] or ()) == n_features
        and all_finite(row["label"], *row["features"])
    ]
    labels = np.array([row["label"] for row in rows])
    return Songs(
        np.array([row["song_id"] for row in rows]),
        np.array([row.get("artist_id") for row in rows], float),
        np.array([assign_split(row["song_id"]) for row in rows]),
        np.array([row["features"] for row in rows]),
        labels,
        labels - labels.min(),
    )


def load_valid_models(sf_dir: str) -> list[dict]:
    return [
        row
        for row in read_rows(sf_dir, "linear_models")
        if len(row["weights"] or ()) in (12, 156)
        and all_finite(row["intercept"], row["label_offset"], *row["weights"])
    ]


def with_products(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.einsum("ni,nj->nij", x, x).reshape(len(x), -1)])


def add_intercept(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])


def predict(model: dict, x: np.ndarray) -> np.ndarray:
    features = x if len(model["weights"]) == x.shape[1] else with_products(x)
    return features @ model["weights"] + model["intercept"] + model["label_offset"]


def rmse(errors: np.ndarray) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def ridge_gradient_descent(
    a: np.ndarray,
    y: np.ndarray,
    step_size: float,
    max_iter: int,
    reg: float,
    tol: float = 0.001,
) -> tuple[np.ndarray | None, int]:
    """Return the final θ (None if it diverged) and the number of iterations run."""
    theta = np.eye(a.shape[1], 1, 1 - a.shape[1]).ravel()
    for t in range(1, max_iter + 1):
        update = step_size / math.sqrt(t) * ((a @ theta - y) @ a / len(a) + reg * theta)
        theta = theta - update
        if np.linalg.norm(theta) > 1e12:
            return None, t
        if t >= 2 and np.linalg.norm(update) < tol * max(np.linalg.norm(theta), 1):
            break
    return theta, t


def solve_ridge(a: np.ndarray, y: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Return the θ that minimises Σ(θ·a − y)² + Σ penalty·θ²."""
    stacked = np.vstack([a, np.diag(np.sqrt(penalties))])
    return np.linalg.lstsq(stacked, np.append(y, np.zeros(len(penalties))))[0]
