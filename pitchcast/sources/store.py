"""Versioned output directories with atomic commits.

Each commit writes its tables to a new numbered subdirectory and writes a marker file last. Readers
ignore subdirectories without a marker, so an interrupted job exposes no partial output and related
tables are updated atomically. Each store supports a single writer at a time.

A completed replace commit supersedes all earlier commits, and a compaction supersedes the recent
commits it merges. Superseded commits are deleted only if the current process wrote them.
Pre-existing data is never modified or deleted.
"""

import hashlib
import json
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitchcast.errors import MissingInputError
from pitchcast.session import run_concurrently, limit, new_scratch_path
from pitchcast.sources import files

_COMMIT_MARKER = "_commit.json"
_TABLE = "table"
_COMPACT_FROM_KEY = "from"
# Names of the commit directories created by this process, keyed by store path.
_owned_dirs: dict[str, set[str]] = defaultdict(set)

# Maps a table name to a DataFrame (written as Parquet) or a custom writer that takes a path.
Tables = Mapping[str, DataFrame | Callable[[str], None]]
# Takes commits, ordered oldest first, and returns the compacted tables that replace them.
Compactor = Callable[[Sequence["Commit"]], Tables]


@dataclass(frozen=True)
class RoutedRows:
    """Rows routed to multiple tables in a single write, such as valid and rejected records.

    ``destination`` gives each row's target table, and ``columns`` maps each table to its columns.
    """

    rows: DataFrame
    destination: Column
    columns: Mapping[str, Sequence[str]]

    def write(self, path: str) -> None:
        output_columns = dict.fromkeys(
            name for names in self.columns.values() for name in names
        )
        routed_df = self.rows.select(*output_columns, self.destination.alias(_TABLE))
        routed_df.write.partitionBy(_TABLE).parquet(path, mode="append")
        for table in self.columns:
            files.ensure_dir(self.rows.sparkSession, f"{path}/{_TABLE}={table}")


@dataclass(frozen=True)
class Commit:
    """A single commit, stored in a directory named ``<number>-<mode>-<token hash>-<attempt>``.

    The mode is ``append``, ``replace``, or ``from<n>`` for a compaction starting at commit n.
    """

    spark: SparkSession
    path: str

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[1]

    @property
    def number(self) -> int:
        return int(self.name.split("-")[0])

    @property
    def first(self) -> int:
        """The lowest commit number that this commit covers."""
        mode = self.name.split("-")[1]
        if mode == "append":
            return self.number
        return 0 if mode == "replace" else int(mode.removeprefix(_COMPACT_FROM_KEY))

    @property
    def tables(self) -> list[str]:
        """The names of the Parquet tables."""
        return list(self._marker["schemas"])

    @property
    def details(self) -> dict:
        """The commit metadata supplied by the writer."""
        return self._marker["details"]

    def is_finished(self) -> bool:
        return files.exists(self.spark, f"{self.path}/{_COMMIT_MARKER}")

    def has_token(self, token: str) -> bool:
        return self.name.split("-")[2] == _hash_token(token)

    def location(self, table: str) -> str:
        return f"{self.path}/{_TABLE}={table}"

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._marker["schemas"][table])

    def read(self, table: str) -> DataFrame:
        """Read a Parquet table from this commit only."""
        if not files.exists(self.spark, self.location(table)):
            raise MissingInputError(f"Table '{table}' is absent from {self.path}.")
        return self.spark.read.schema(self.schema(table)).parquet(self.location(table))

    @cached_property
    def _marker(self) -> dict:
        return json.loads(files.read_text(self.spark, f"{self.path}/{_COMMIT_MARKER}"))


@dataclass(frozen=True)
class Store:
    """A versioned output directory, created on its first commit.

    A ``token`` is an idempotency key for a unit of work, such as a micro-batch. Committing with
    the same token again writes nothing and returns the existing commit.
    """

    spark: SparkSession
    path: str

    def current(self) -> list[Commit]:
        """Return the active commits, oldest first, starting at the last replace commit."""
        return list(_iter_commits_newest_first(self._listing()))[::-1]

    def superseded(self) -> list[Commit]:
        """Return the commits that are no longer read and can be deleted."""
        return _find_superseded_commits(self._listing())

    def exists(self) -> bool:
        return any(_iter_commits_newest_first(self._listing()))

    def find(self, token: str) -> Commit | None:
        """Return the active commit with ``token``, or None if there is none."""
        return next(_iter_commits_newest_first(self._listing(), token), None)

    def latest(self) -> Commit:
        """Return the latest commit, or raise ``MissingInputError`` if the store is empty."""
        if commit := next(_iter_commits_newest_first(self._listing()), None):
            return commit
        raise MissingInputError(f"Nothing has been stored in {self.path} yet.")

    def read(self, table: str) -> DataFrame:
        """Read the current snapshot of a Parquet table."""
        if commits := self.current():
            return _read(commits, table)
        raise MissingInputError(f"Nothing has been stored in {self.path} yet.")

    def append(
        self,
        *outputs: Tables | RoutedRows,
        token: str | None = None,
        details: dict | None = None,
        fold: Compactor | None = None,
    ) -> Commit:
        """Append rows to the store's tables.

        If ``fold`` is given, it periodically compacts small commits before the append, which limits
        the number of files a stream accumulates. Only the latest token is then guaranteed to be
        retained. Compacted commits are deleted at the next compaction, so active readers have time
        to finish.
        """
        return self._commit("append", outputs, token, details, fold)

    def replace(
        self,
        *outputs: Tables | RoutedRows,
        token: str | None = None,
        details: dict | None = None,
    ) -> Commit:
        """Overwrite the store's contents with ``outputs``."""
        return self._commit("replace", outputs, token, details)

    def _listing(self) -> list[Commit]:
        paths = files.find(self.spark, self.path, "[0-9]*-*-*-*")
        return [Commit(self.spark, path) for path in paths]

    def _commit(
        self,
        mode: str,
        outputs: Sequence[Tables | RoutedRows],
        token: str | None,
        details: dict | None,
        fold: Compactor | None = None,
    ) -> Commit:
        all_commits = self._listing()
        if token is not None and (
            existing := next(_iter_commits_newest_first(all_commits, token), None)
        ):
            return existing
        number = (
            next(
                (commit.number for commit in _iter_commits_newest_first(all_commits)), 0
            )
            + 1
        )
        if fold and len(to_compact := self._due_for_folding(all_commits, number)) > 1:
            self._remove_own(_find_superseded_commits(all_commits))
            self._add(
                number, f"{_COMPACT_FROM_KEY}{to_compact[0].first}", [fold(to_compact)]
            )
            number += 1
        commit = self._add(number, mode, outputs, token, details)
        if mode == "replace":
            self._remove_own(all_commits)
        return commit

    def _add(
        self,
        number: int,
        mode: str,
        outputs: Sequence[Tables | RoutedRows],
        token: str | None = None,
        details: dict | None = None,
    ) -> Commit:
        name = f"{number:08d}-{mode}-{_hash_token(token or '')}-{uuid.uuid4().hex[:8]}"
        commit = Commit(self.spark, f"{self.path}/{name}")
        _owned_dirs[self.path].add(name)
        marker = {
            "token": token,
            "details": details or {},
            "schemas": _write_outputs(commit, outputs),
        }
        files.write_text(
            self.spark, f"{commit.path}/{_COMMIT_MARKER}", json.dumps(marker)
        )
        return commit

    def _due_for_folding(
        self, all_commits: Sequence[Commit], number: int
    ) -> list[Commit]:
        """Select the commits to compact before writing commit ``number``.

        With w = ``foldWidth``, every w-th commit compacts the last w, every w^2-th the last w^2,
        and so on. A row is therefore rewritten once per power of w, until the compaction would
        exceed ``foldBytes``.
        """
        span = width = max(limit(self.spark, "foldWidth"), 2)
        to_compact = []
        while number % span == 0:
            recent = [
                *takewhile(
                    lambda c: c.number > number - span,
                    _iter_commits_newest_first(all_commits),
                )
            ]
            n_bytes = sum(
                files.size_in_bytes(self.spark, commit.path) for commit in recent
            )
            if n_bytes > limit(self.spark, "foldBytes"):
                break
            to_compact, span = recent[::-1], span * width
        return to_compact

    def _remove_own(self, commits: Iterable[Commit]) -> None:
        owned_names = _owned_dirs[self.path]
        for name in owned_names & {commit.name for commit in commits}:
            files.remove_dir(self.spark, f"{self.path}/{name}")
            owned_names.remove(name)


@dataclass(frozen=True)
class Workspace:
    """A job's ``output_dir``, containing one store per output."""

    spark: SparkSession
    path: str

    @classmethod
    def open(cls, spark: SparkSession, output_dir: str | None = None) -> "Workspace":
        """Open the workspace at ``output_dir``, defaulting to a new shared scratch path."""
        return cls(spark, (output_dir or new_scratch_path(spark, "output")).rstrip("/"))

    def store(self, name: str) -> Store:
        return Store(self.spark, f"{self.path}/{name}")


def concatenated(commits: Sequence[Commit]) -> dict[str, DataFrame]:
    """Compact commits by concatenating all rows of each table."""
    return {
        table: _read(commits, table).hint("rebalance") for table in commits[-1].tables
    }


def _read(commits: Sequence[Commit], table: str) -> DataFrame:
    reader = commits[-1].spark.read.schema(commits[-1].schema(table))
    return reader.parquet(*(commit.location(table) for commit in commits))


def _iter_commits_newest_first(
    all_commits: Sequence[Commit], token: str | None = None
) -> Iterator[Commit]:
    """Yield the active commits, optionally filtered by ``token``. Markers are checked lazily."""
    superseded_from = math.inf
    for commit in reversed(all_commits):
        if commit.number >= superseded_from:
            continue
        matches_token = token is None or commit.has_token(token)
        if matches_token and commit.is_finished():
            yield commit
        if commit.first < commit.number and commit.is_finished():
            superseded_from = commit.first


def _find_superseded_commits(all_commits: Sequence[Commit]) -> list[Commit]:
    """Return inactive commits, except attempts after the latest commit, which may be in flight."""
    active_commits = set(_iter_commits_newest_first(all_commits))
    latest_number = max((commit.number for commit in active_commits), default=0)
    return [
        commit
        for commit in all_commits
        if commit not in active_commits and commit.number <= latest_number
    ]


def _write_outputs(
    commit: Commit, outputs: Sequence[Tables | RoutedRows]
) -> dict[str, dict]:
    """Write all outputs concurrently and return the schemas of the Parquet tables."""
    write_tasks, schemas = [], {}
    for output in outputs:
        if isinstance(output, RoutedRows):
            write_tasks.append(partial(output.write, commit.path))
            for table, columns in output.columns.items():
                schemas[table] = output.rows.select(*columns).schema.jsonValue()
            continue
        for table, content in output.items():
            if isinstance(content, DataFrame):
                write_tasks.append(
                    partial(content.write.parquet, commit.location(table))
                )
                schemas[table] = content.schema.jsonValue()
            else:
                write_tasks.append(partial(content, commit.location(table)))
    run_concurrently(commit.spark, *write_tasks)
    return schemas


def _hash_token(token: str) -> str:
    return hashlib.sha256(token.encode()).hexdigest()[:16]
