"""Atomic commits for job output.

A job writes its tables to a hidden staging directory and then renames it to `commit-<number>`, so
an interrupted job exposes no partial output. This requires a single writer and a file system with
atomic directory renames, such as HDFS. A writer only deletes superseded output that it wrote
itself, never pre-existing data.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from yearling.sources.folders import exists, resolve_hadoop_path, list_names
from yearling.sources.frames import create_small_df

_COMMIT_PREFIX = "commit-"
_COMMIT_RANGE_PREFIX = "commits-"


class TableSegment(NamedTuple):
    """A directory with the rows appended to a table by commits `first` to `last`, inclusive."""

    first: int
    last: int
    path: str


class CommitStore:
    """A store of numbered commits under `root`, each containing one or more tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: list[int] = []
        self._written: set[str] = set()
        self._folded: dict[str, list[str]] = {}

    def commits(self) -> list[int]:
        """Return the IDs of completed commits in ascending order.

        Streams create many commits, so the directory listing is cached and later calls only probe
        for subsequent IDs.
        """
        if not (self._known and exists(self.spark, self._folder(self._known[-1]))):
            names = (
                n
                for n in list_names(self.spark, self.root)
                if n.startswith(_COMMIT_PREFIX)
            )
            self._known = sorted(
                int(name.removeprefix(_COMMIT_PREFIX)) for name in names
            )
        commit_ids = list(self._known)
        while commit_ids and exists(self.spark, self._folder(commit_ids[-1] + 1)):
            commit_ids.append(commit_ids[-1] + 1)
        self._known = commit_ids
        return list(commit_ids)

    @contextmanager
    def commit(self, commit_id: int | None = None) -> Iterator[str]:
        """Yield a staging directory for tables and publish it if the block succeeds."""
        next_id = max(self.commits(), default=-1) + 1
        commit_id = next_id if commit_id is None else commit_id
        with self._publishing(self._folder(commit_id)) as staging_dir:
            yield staging_dir
        if commit_id != next_id:
            self._known = []

    @contextmanager
    def replace(self) -> Iterator[str]:
        """Yield a staging directory for a commit that supersedes all earlier ones."""
        with self.commit() as staging_dir:
            yield staging_dir
        self._remove_own(map(self._folder, self.commits()[:-1]))
        self._known = []

    def path(self, commit_id: int, table: str) -> str:
        return f"{self._folder(commit_id)}/{table}"

    def latest_path(self, table: str) -> str:
        """Return the path of `table` in the latest commit."""
        commit_ids = self.commits()
        if not commit_ids:
            raise FileNotFoundError(f"nothing has been published under {self.root}")
        return self.path(commit_ids[-1], table)

    def read_latest(self, table: str, schema: str) -> DataFrame:
        """Read the latest snapshot of a table. The result is empty before the first commit."""
        return self._read(
            [self.path(commit_id, table) for commit_id in self.commits()[-1:]], schema
        )

    def read_all(self, table: str, schema: str) -> DataFrame:
        """Read an append-only table in full. The result is empty before the first commit."""
        return self._read([segment.path for segment in self.parts(table)], schema)

    def parts(self, table: str) -> list[TableSegment]:
        """Return the fewest segments that cover an append-only table, oldest first."""
        names = list_names(self.spark, self._compactions(table))
        ranges = (
            n.removeprefix(_COMMIT_RANGE_PREFIX).split("-")
            for n in names
            if n.startswith(_COMMIT_RANGE_PREFIX)
        )
        range_ends = dict(sorted((int(first), int(last)) for first, last in ranges))
        segments = []
        for commit_id in self.commits():
            if segments and commit_id <= segments[-1].last:
                continue
            if commit_id in range_ends:
                segments.append(
                    self._compaction(table, commit_id, range_ends[commit_id])
                )
            else:
                segments.append(
                    TableSegment(commit_id, commit_id, self.path(commit_id, table))
                )
        return segments

    def compact(
        self,
        table: str,
        schema: str,
        fan_in: int,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Merge the newest `fan_in` segments whenever they each span the same number of commits.

        With n commits, a read then scans about fan_in * log(n) directories and each row is
        rewritten log(n) times. Superseded segments are retained for in-flight readers until the
        table's next compaction.
        """
        superseded_paths = []
        while len(segments := self.parts(table)[-fan_in:]) == fan_in > 1:
            if (
                segments[0].last - segments[0].first
                > segments[-1].last - segments[-1].first
            ):
                break
            target = self._compaction(table, segments[0].first, segments[-1].last)
            with self._publishing(target.path) as staging_dir:
                compacted_df = transform(
                    self._read([segment.path for segment in segments], schema)
                )
                compacted_df.write.mode("append").parquet(staging_dir)
            superseded_paths += [segment.path for segment in segments]
        if superseded_paths:
            self._remove_own(self._folded.get(table, []))
            self._folded[table] = superseded_paths

    @contextmanager
    def _publishing(self, target_dir: str) -> Iterator[str]:
        staging_dir = f"{target_dir.rpartition('/')[0]}/_pending-{uuid.uuid4().hex}"
        fs, staging_path = resolve_hadoop_path(self.spark, staging_dir)
        _, target_path = resolve_hadoop_path(self.spark, target_dir)
        fs.mkdirs(staging_path)
        try:
            yield staging_dir
            if fs.exists(target_path) or not fs.rename(staging_path, target_path):
                raise FileExistsError(f"could not publish {target_dir}")
        except BaseException:
            fs.delete(staging_path, True)
            raise
        self._written.add(target_dir)

    def _remove_own(self, paths: Iterable[str]) -> None:
        """Delete each path only if this instance published it or its parent directory."""
        for path in paths:
            if {path, path.rpartition("/")[0]} & self._written:
                fs, hadoop_path = resolve_hadoop_path(self.spark, path)
                fs.delete(hadoop_path, True)

    def _compactions(self, table: str) -> str:
        return f"{self.root}/compacted-{table}"

    def _compaction(self, table: str, first: int, last: int) -> TableSegment:
        return TableSegment(
            first,
            last,
            f"{self._compactions(table)}/{_COMMIT_RANGE_PREFIX}{first:08d}-{last:08d}",
        )

    def _folder(self, commit_id: int) -> str:
        return f"{self.root}/{_COMMIT_PREFIX}{commit_id:08d}"

    def _read(self, paths: list[str], schema: str) -> DataFrame:
        if not paths:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)
