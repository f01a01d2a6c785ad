"""Parquet tables with atomic commits.

Every write is a regular Spark write staged in a new numbered subdirectory. It is validated there and becomes
visible only once its empty commit marker file is created::

    commit=000001-<attempt>-full/           full snapshot
    commit=000002-<attempt>-add-<tag>/      appended rows
    commit=000003-<attempt>-add/            interrupted write: it has no marker, so readers ignore it
    commit=000018-<attempt>-merge-2/        compaction of commits 2 to 17
    _published/0/commit=000001-<attempt>-full
    _published/0/commit=000002-<attempt>-add-<tag>

Files are never overwritten or deleted, so a job can read the table it is writing, and object stores need no
special handling. A table supports one writer at a time.
"""

import uuid
from collections.abc import Iterable, Sequence
from datetime import date
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayput.operators.constraints import ConstraintError, require_primary_key
from stayput.operators.ids import with_serial_ids
from stayput.operators.ranking import first_per_key
from stayput.session import (
    repartition_by_row_count,
    create_small_df,
    estimate_num_partitions,
)
from stayput.sources.files import Folder, escape_glob

_COMMIT_MARKER_DIR = "_published"
_MARKERS_PER_FOLDER = 100

# Name of the derived partition column, which is computed from the table's columns and hidden from readers.
_PARTITION_COLUMN = "part"


class MissingTableError(LookupError):
    """Raised when a required table does not exist."""


class Commit(NamedTuple):
    """A single write to a table. The ``tag`` lets the writer identify it after a restart."""

    number: int
    attempt: str
    kind: str
    tag: str = ""

    @classmethod
    def of(cls, path: str) -> "Commit":
        number, *rest = path.partition("commit=")[2].split("/")[0].split("-", 3)
        return cls(int(number), *rest)

    @property
    def folder(self) -> str:
        return f"commit={self.number:06d}-{self.attempt}-{self.kind}" + (
            f"-{self.tag}" if self.tag else ""
        )

    @property
    def first_covered(self) -> int:
        """The start of the commit range this commit covers. The range ends at its own number."""
        return (
            1
            if self.kind == "full"
            else int(self.tag) if self.kind == "merge" else self.number
        )


class _BaseTable:
    """Base class for all table types. ``partition_by`` is a column name or an integer column expression."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | Column | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.part = partition_by if isinstance(partition_by, Column) else None
        self.partition_by = partition_by if self.part is None else _PARTITION_COLUMN
        self._settled: list[Commit] = []
        self._folder = Folder(spark, path)
        self._types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }

    @property
    def path(self) -> str:
        return self._folder.path

    @property
    def columns(self) -> list[str]:
        return list(self._types)

    def commits(self) -> list[Commit]:
        """Return the published commits, oldest first. Listings of full marker directories are cached."""
        commits = self._settled
        while True:
            markers = self._folder.glob(
                f"{_COMMIT_MARKER_DIR}/{len(commits) // _MARKERS_PER_FOLDER}/commit=*"
            )
            commits = commits + sorted(map(Commit.of, markers))
            if len(markers) < _MARKERS_PER_FOLDER:
                return commits
            self._settled = commits

    def exists(self) -> bool:
        return bool(self.commits())

    def _required_commits(self) -> list[Commit]:
        commits = self.commits()
        if not commits:
            raise MissingTableError(f"no table at {self.path}")
        return commits

    def _next_commit(self, kind: str, tag: str = "") -> Commit:
        return Commit(len(self.commits()) + 1, uuid.uuid4().hex[:8], kind, tag)

    def _write(
        self, rows: DataFrame, kind: str, tag: str = "", rebalance: bool = True
    ) -> Commit:
        """Project and cast ``rows`` to the table schema, and stage them as an unpublished commit."""
        commit, rows = self._next_commit(kind, tag), rows.select(self.columns)
        columns_to_cast = [
            name for name, dtype in rows.dtypes if dtype != self._types[name]
        ]
        rows = rows.withColumns(
            {name: F.col(name).cast(self._types[name]) for name in columns_to_cast}
        )
        if self.part is not None:
            rows = rows.withColumn(_PARTITION_COLUMN, self.part)
        if self.partition_by and rebalance:
            # Rebalance to avoid small files and to split large partitions across tasks.
            rows = rows.hint("rebalance", self.partition_by)
        rows.write.parquet(
            f"{self.path}/{commit.folder}", partitionBy=self.partition_by
        )
        return commit

    def _publish(self, commit: Commit) -> Commit:
        if len(self.commits()) >= commit.number:
            raise RuntimeError(
                f"another job has written to {self.path} in the meantime"
            )
        self._folder.touch(
            f"{_COMMIT_MARKER_DIR}/{(commit.number - 1) // _MARKERS_PER_FOLDER}/{commit.folder}"
        )
        return commit

    def _scan(self, subdirs: Iterable[str]) -> DataFrame:
        """Read the given subdirectories, adding a ``commit`` column with each row's commit name."""
        schema = f"{self.schema}, commit string" + (
            "" if self.part is None else f", {_PARTITION_COLUMN} bigint"
        )
        paths = [escape_glob(f"{self.path}/{subdir}") for subdir in subdirs]
        if not paths:
            return create_small_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )


class Table(_BaseTable):
    """A table that supports appends and full overwrites.

    Compaction is tiered: every ``MERGE_WIDTH`` commits of one tier are merged into one commit of the next. Readers
    therefore open few commits and each row is rewritten only a few times. ``replace`` output is never compacted.
    """

    MERGE_WIDTH = 16

    def read(self, partitions: Iterable[date | int] | None = None) -> DataFrame:
        """Return a snapshot of the table, optionally limited to ``partitions``. Later writes do not affect it."""
        return self._rows_of(self._live(), partitions)

    def appended(self, after: int, through: int) -> DataFrame:
        """Return the rows appended by commits numbered in the range ``(after, through]``."""
        return self._rows_of(
            [commit for commit in self.commits()[after:through] if commit.kind == "add"]
        )

    def tagged(self, tag: str) -> DataFrame:
        """Return the rows appended with ``tag``."""
        return self._rows_of(
            [
                commit
                for commit in self.commits()
                if (commit.kind, commit.tag) == ("add", tag)
            ]
        )

    def tags(self) -> set[str]:
        """Return the tags of all append commits."""
        return {commit.tag for commit in self.commits() if commit.kind == "add"}

    def create_if_missing(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            commit = self._next_commit("full")
            self._folder.make_folder(commit.folder)
            self._publish(commit)

    def replace(self, rows: DataFrame) -> None:
        """Atomically overwrite the table with ``rows``."""
        self._publish(self._write(rows, "full"))

    def append(self, rows: DataFrame, tag: str = "") -> DataFrame:
        """Atomically append ``rows``, matching columns by name, and return them as stored.

        ``tag`` is an idempotency key: if it is already committed, nothing is written and its rows are returned.
        """
        if tag and tag in self.tags():
            return self.tagged(tag)
        commit = self._publish(self._write(rows, "add", tag))
        self._merge_newest()
        return self._rows_of([commit])

    def append_missing(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Append the rows whose ``key`` is not already in the table, using null-safe equality."""
        if self.exists():
            existing_keys = self.read().select(F.struct(*key).alias("_key"))
            rows = rows.withColumn("_key", F.struct(*key)).join(
                existing_keys, "_key", "left_anti"
            )
        return self.append(rows)

    def _live(self) -> list[Commit]:
        """Return the commits that have not been superseded, newest first."""
        commits = self._required_commits()
        live_commits = commits[-1:]
        while live_commits[-1].first_covered > 1:
            live_commits.append(commits[live_commits[-1].first_covered - 2])
        return live_commits

    def _merge_newest(self) -> None:
        max_span = self.MERGE_WIDTH

        def is_compactable(commit: Commit) -> bool:
            return (
                commit.kind != "full"
                and commit.number - commit.first_covered < max_span
            )

        while (
            len(candidates := list(takewhile(is_compactable, self._live())))
            >= self.MERGE_WIDTH
        ):
            self._publish(
                self._write(
                    self._rows_of(candidates),
                    "merge",
                    str(candidates[-1].first_covered),
                )
            )
            max_span *= self.MERGE_WIDTH

    def _rows_of(
        self, commits: Sequence[Commit], partitions: Iterable[date | int] | None = None
    ) -> DataFrame:
        rows = self._scan(commit.folder for commit in commits)
        if partitions is not None:
            rows = rows.filter(F.col(self.partition_by).isin(list(partitions)))
        return (self._combined(rows) if len(commits) > 1 else rows).select(self.columns)

    def _combined(self, rows: DataFrame) -> DataFrame:
        """Merge rows from multiple commits. Subclasses override this to deduplicate or aggregate."""
        return rows


class AutoIncrementTable(Table):
    """A table that can assign an auto-incrementing ``id`` to appended rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | Column | None = None,
    ):
        super().__init__(spark, path, schema, partition_by)
        self._last_id = self._last_commit_seen = 0

    def append_with_ids(
        self, rows: DataFrame, tag: str = "", key: Sequence[str] = ()
    ) -> DataFrame:
        """:meth:`append` ``rows`` with new ids, assigned by ``key`` if given. Later calls scan only new commits."""
        new_commits = [
            commit for commit in self._live() if commit.number > self._last_commit_seen
        ]
        if new_commits:
            self._last_id = max(
                self._last_id,
                self._rows_of(new_commits).agg(F.max("id")).first()[0] or 0,
            )
            self._last_commit_seen = new_commits[0].number
        values_df = rows.select(
            [
                column
                for column in dict.fromkeys([*self.columns, *key])
                if column != "id"
            ]
        )
        return self.append(with_serial_ids(values_df, self._last_id, key), tag)


class KeyedTable(Table):
    """A table deduplicated by ``key``, keeping the highest ``version`` and breaking ties by latest commit."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        version: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.version = list(version)

    def replace(self, rows: DataFrame) -> None:
        commit = self._write(rows, "full")
        require_primary_key(self._rows_of([commit]), self.key)
        self._publish(commit)

    def upsert(self, rows: DataFrame, tag: str = "") -> None:
        """Upsert ``rows``, which must be unique by key. They are appended as a new commit and merged on read."""
        self.append(rows, tag)

    def _combined(self, rows: DataFrame) -> DataFrame:
        commit_number = F.expr("int(substring_index(commit, '-', 1))")
        return first_per_key(
            rows, self.key, [*map(F.desc, self.version), commit_number.desc()]
        )


class CounterTable(Table):
    """A table with one row of counters per ``key``. Appends increment them without reading the current values."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        day: str | None = None,
    ):
        super().__init__(spark, path, schema, partition_by=day)
        self.key = list(key)

    def _combined(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self.key).agg(
            *[F.sum(name).alias(name) for name in self.columns if name not in self.key]
        )


class DatePartitionedTable(_BaseTable):
    """A table partitioned by a date column, where each write overwrites only the specified partitions."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, day: str, key: Sequence[str]
    ):
        super().__init__(spark, path, schema, partition_by=day)
        self.key = list(key)

    def days(self) -> list[date]:
        """Return the dates of all written partitions, including empty ones."""
        return sorted(self._day_folders(self.commits()))

    def read(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """Read the partitions from ``first`` to ``last`` inclusive, without listing files in other partitions."""
        partition_dirs = self._day_folders(self._required_commits())
        return self._scan(
            path for day, path in partition_dirs.items() if first <= day <= last
        ).select(self.columns)

    def replace_days(
        self, rows: DataFrame, days: Iterable[date], rows_per_day: int = 0
    ) -> None:
        """Atomically overwrite the partitions for ``days`` with ``rows``, which must be unique by key.

        ``rows_per_day`` is an upper-bound estimate used to size write tasks by row count instead of compressed bytes.
        """
        days = set(days)
        if len(days) > 1 and estimate_num_partitions(rows_per_day * len(days)) > 1:
            commit = self._write(
                self._by_file(rows, days, estimate_num_partitions(rows_per_day)),
                "days",
                rebalance=False,
            )
        else:
            commit = self._write(rows, "days", rebalance=len(days) > 1)
        written_days = set(self._day_folders([commit]))
        if written_days - days:
            raise ConstraintError(
                f"rows dated {min(written_days - days)} lie outside the days being replaced"
            )
        for day in days - written_days:
            self._folder.make_folder(f"{commit.folder}/{self.partition_by}={day}")
        require_primary_key(
            repartition_by_row_count(self._scan([commit.folder]), self.key), self.key
        )
        self._publish(commit)

    def _by_file(
        self, rows: DataFrame, days: set[date], files_per_day: int
    ) -> DataFrame:
        """Repartition ``rows`` into ``files_per_day`` partitions per day, one for each output file."""
        day_index = F.array_position(
            F.lit(sorted(days)), F.col(self.partition_by).cast("date")
        ).cast("int")
        partition_id = day_index * files_per_day + F.pmod(
            F.hash(*self.key), F.lit(files_per_day)
        )
        return rows.repartitionById(len(days) * files_per_day, partition_id)

    def _day_folders(self, commits: Iterable[Commit]) -> dict[date, str]:
        """Map each date to its partition directory in the latest of ``commits`` that contains it."""
        commit_set = set(commits)
        partition_dirs = sorted(
            self._folder.glob(f"commit=*/{self.partition_by}=????-??-??"), key=Commit.of
        )
        return {
            date.fromisoformat(path[-10:]): path
            for path in partition_dirs
            if Commit.of(path) in commit_set
        }
