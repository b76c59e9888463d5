"""Output tables whose writes can be retried after a failure without duplicating or losing rows.

A table is a directory of versioned subdirectories. Each write goes to a hidden staging directory that is then
renamed, so commits are atomic and nothing is ever overwritten. As with streaming checkpoints, this requires a
file system with atomic renames and a single writer per table.

Streaming jobs open their tables with ``tidy=True``, which compacts small commits and deletes superseded
directories. Only directories written by the same table instance are deleted.
"""

import logging
import math
import re
import time
import uuid
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordtide.folders import Folder

TEXT_LINE_SCHEMA = "value string"

_COMMIT = "commit"
_SNAPSHOT = "snapshot"
_COMPACTION_BYTES = 256 << 20
_TARGET_FILE_BYTES = 64 << 20

_log = logging.getLogger(__name__)


class Table:
    """Base class for versioned tables. An instance sees only writes made before it was opened, plus its own."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        file_format: str = "parquet",
        fold_every: int = 30,
        tidy: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.file_format = file_format
        self.fold_every = fold_every
        self.tidy = tidy
        self._names: dict[str, dict[int, str]] = {_COMMIT: {}, _SNAPSHOT: {}}
        self._merged_away: list[str] = []
        self._own: set[str] = set()
        self._appends = count(1)
        # A compacted commit is named after the first and last versions it covers, and takes the last as its version.
        matches = (
            re.match(rf"({_COMMIT}|{_SNAPSHOT})=(\d+-)?(\d+)", name)
            for name in Folder(spark, path).children()
        )
        for match in sorted(
            filter(None, matches), key=lambda match: (int(match[3]), bool(match[2]))
        ):
            self._record(match[1], int(match[3]), match.string)

    @property
    def next_number(self) -> int:
        return max(next(reversed(names), -1) for names in self._names.values()) + 1

    @property
    def is_new(self) -> bool:
        return self.next_number == 0

    def no_rows(self) -> DataFrame:
        """Return a DataFrame with the table's schema that the optimizer knows is empty."""
        null_cols = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        )
        return self.spark.range(1).select(*null_cols).limit(0)

    def superseded(self) -> list[str]:
        """List the directories a retention job can delete: neither readers nor a replay of the last write need them."""
        return [f"{self.path}/{name}" for name in self._merged_away]

    def _commit(self, rows: DataFrame, version: int | None) -> None:
        """Commit rows as ``version``, or as the next version if None. Skip the write if the table has reached it."""
        if version is None or version >= self.next_number:
            self._publish(
                rows, _COMMIT, self.next_number if version is None else version
            )

    def _publish(
        self, rows: DataFrame, kind: str, version: int, first: int | None = None
    ) -> None:
        start_time = time.monotonic()
        staging_path = f"{self.path}/_staging-{uuid.uuid4().hex}"
        suffix = self._save(rows.select(*self.schema.names), staging_path)
        name = (
            f"{kind}={'' if first is None else f'{first:012d}-'}{version:012d}{suffix}"
        )
        Folder(self.spark, staging_path).rename(
            Folder(self.spark, f"{self.path}/{name}")
        )
        self._own.add(name)
        self._record(kind, version, name)
        _log.info(
            "wrote %s/%s in %.1f s", self.path, name, time.monotonic() - start_time
        )

    def _save(self, rows: DataFrame, staging_path: str) -> str:
        """Write rows to the staging path and return a metadata suffix for the final directory name."""
        rows.write.format(self.file_format).save(staging_path)
        return ""

    def _record(self, kind: str, version: int, name: str) -> None:
        names = self._names[kind]
        if "-" in name.partition("_")[0]:
            self._merged_away += [
                names.pop(v)
                for v in list(names)
                if _parse_first_number(name) <= v <= version
            ]
            self._names[kind] = dict(sorted({**names, version: name}.items()))
        else:
            names[version] = name

    def _merge(self, commits: Sequence[int], max_bytes: float = math.inf) -> None:
        """Compact the newest commits, stopping at one over twice their combined size to limit write amplification."""
        selected, total_bytes = [], 0
        for version in reversed(commits):
            size = Folder(self.spark, self._folder(_COMMIT, version)).size()
            if (
                len(selected) > 1
                and size > 2 * total_bytes
                or total_bytes + size > max_bytes
            ):
                break
            selected = [version, *selected]
            total_bytes = total_bytes + size
        if len(selected) > 1:
            rows = self._combined(selected).repartition(
                total_bytes // _TARGET_FILE_BYTES + 1
            )
            self._publish(
                rows,
                _COMMIT,
                selected[-1],
                first=_parse_first_number(self._names[_COMMIT][selected[0]]),
            )

    def _combined(self, commits: Sequence[int]) -> DataFrame:
        """Return the merged contents of the given commits."""
        return self._load(_COMMIT, commits)

    def _remove_own(self, folders: Sequence[str]) -> None:
        for name in self._own.intersection(
            folder.rpartition("/")[2] for folder in folders
        ):
            Folder(self.spark, f"{self.path}/{name}").remove()
            self._own.remove(name)
            self._merged_away = [other for other in self._merged_away if other != name]
            for kind, names in self._names.items():
                self._names[kind] = {
                    version: other for version, other in names.items() if other != name
                }

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{self._names[kind][version]}"

    def _before(self, kind: str, before: int | None) -> list[int]:
        return [
            version
            for version in self._names[kind]
            if before is None or version < before
        ]

    def _load(self, kind: str, versions: Sequence[int], *extra_cols: str) -> DataFrame:
        if not versions:
            return self.no_rows()
        reader = (
            self.spark.read.schema(self.schema)
            .format(self.file_format)
            .option("basePath", self.path)
        )
        return reader.load(
            [self._folder(kind, version) for version in versions]
        ).select(*self.schema.names, *extra_cols)


class AppendTable(Table):
    """An append-only table. Any tool can read its directory as a partitioned dataset."""

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append rows. Streaming jobs pass their batch number as ``version`` to make replays idempotent."""
        self._commit(rows, version)
        if self.tidy and next(self._appends) % self.fold_every == 0:
            own_commits = [
                v
                for v in self._before(_COMMIT, self.next_number - 1)
                if self._names[_COMMIT][v] in self._own
            ]
            self._merge(own_commits, _COMPACTION_BYTES)
            self._remove_own(self.superseded())

    def append_missing(
        self, rows: DataFrame, keys: Sequence[str] | None = None
    ) -> None:
        """Append only the rows not already in the table, so that reruns are idempotent."""
        self.append(self.missing(rows, keys))

    def missing(self, rows: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
        """Return the rows not in the table, by anti-join on non-null ``keys`` or else by multiset difference."""
        if self.is_new:
            return rows
        if keys is None:
            return rows.select(*self.schema.names).exceptAll(self.read())
        return rows.join(self.read(), list(keys), "left_anti")

    def read(self, before: int | None = None, last: int | None = None) -> DataFrame:
        """Read all rows, or only those of the ``last`` commits preceding version ``before``."""
        versions = self._before(_COMMIT, before)
        return self._load(_COMMIT, versions if last is None else versions[-last:])


class PaneTable(AppendTable):
    """An append-only table with a ``pane`` column, the index of a time bucket.

    Each commit's directory name ends with its minimum and maximum pane. Regardless of table size, opening it
    reads no rows, and time-range reads skip commits outside the range.
    """

    @property
    def extents(self) -> dict[int, range]:
        """The pane range of each commit, keyed by version. An empty commit has an empty range."""
        bounds = {
            version: [int(pane) for pane in name.split("_")[1:]]
            for version, name in self._names[_COMMIT].items()
        }
        return {
            version: range(panes[0], panes[1] + 1) if panes else range(0)
            for version, panes in bounds.items()
        }

    def last_extent(self, before: int) -> range:
        """Return the pane range of the latest non-empty commit preceding version ``before``."""
        return next(
            (
                panes
                for version, panes in reversed(self.extents.items())
                if panes and version < before
            ),
            range(0),
        )

    def around(
        self, ranges: Sequence[range], margin: int, before: int | None = None
    ) -> DataFrame:
        """Read the rows within ``margin`` panes of any of the given ranges."""
        versions, in_range = set(), F.lit(False)
        for pane_range in filter(None, ranges):
            low, high = pane_range[0] - margin, pane_range[-1] + margin
            versions |= {
                v
                for v, panes in self.extents.items()
                if panes and panes[0] <= high and low <= panes[-1]
            }
            in_range |= F.col("pane").between(low, high)
        return self._load(
            _COMMIT, sorted(v for v in versions if before is None or v < before)
        ).filter(in_range)

    def _save(self, rows: DataFrame, staging_path: str) -> str:
        pane_bounds = Observation()
        super()._save(
            rows.observe(
                pane_bounds, F.min("pane").alias("first"), F.max("pane").alias("last")
            ),
            staging_path,
        )
        return (
            ""
            if pane_bounds.get["first"] is None
            else "_{first}_{last}".format(**pane_bounds.get)
        )


class RollingPaneTable(PaneTable):
    """The most recent panes of a stream. Each commit holds all retained panes, so only the latest commit is read."""

    def roll(self, rows: DataFrame, version: int, lookback: int) -> None:
        """Commit new panes, carrying over the latest stored pane and the ``lookback`` panes before it."""
        self._commit(
            rows.unionByName(
                self.recent(version, lookback).coalesce(self._files_kept(version))
            ),
            version,
        )
        if self.tidy:
            self._remove_own(self.superseded())

    def recent(self, before: int, lookback: int) -> DataFrame:
        return self.read(before, last=1).filter(
            F.col("pane") >= self.last_extent(before).stop - 1 - lookback
        )

    def superseded(self) -> list[str]:
        return [
            self._folder(_COMMIT, version)
            for version in self._before(_COMMIT, None)[:-2]
        ]

    def _files_kept(self, before: int) -> int:
        last_commit = self._before(_COMMIT, before)[-1:]
        return (
            1
            + sum(
                Folder(self.spark, self._folder(_COMMIT, version)).size()
                for version in last_commit
            )
            // _TARGET_FILE_BYTES
        )


class KeyedTable(Table):
    """A merge-on-read table in which the latest write of a key replaces all earlier rows with that key.

    An upsert writes only the changed rows, as a delta commit. To keep reads fast, deltas are compacted whenever
    ``fold_every`` of them accumulate. They are merged into a new full snapshot only once their total size reaches
    half that of the base data. Keys must not be null; a table without keys can only be replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        **options,
    ):
        super().__init__(spark, path, schema, **options)
        self.keys = list(keys)

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert rows by key. Streaming jobs pass their batch number as ``version`` to make replays idempotent."""
        if not self.keys:
            raise ValueError(f"{self.path} has no keys to upsert by")
        self._commit(rows, version)
        if self.tidy:
            # Commits compacted below are kept until the next write, since other writes in this batch may read them.
            self._remove_own(self.superseded())
        snapshot, commits = self._current(None)
        if len(commits) >= self.fold_every:
            folders = [
                *(self._folder(_SNAPSHOT, v) for v in snapshot),
                *(self._folder(_COMMIT, v) for v in commits),
            ]
            base_size, *delta_sizes = (
                Folder(self.spark, folder).size() for folder in folders
            )
            if 2 * sum(delta_sizes) >= base_size:
                self._publish(self.read(), _SNAPSHOT, commits[-1])
            else:
                self._merge(commits[-len(delta_sizes) : -1])

    def replace(self, rows: DataFrame) -> None:
        """Atomically replace the table's contents. A failed write leaves the old rows in place."""
        self._publish(rows, _SNAPSHOT, self.next_number)
        if self.tidy:
            self._remove_own(
                [
                    self._folder(_SNAPSHOT, version)
                    for version in self._before(_SNAPSHOT, None)[:-1]
                ]
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the table as it was just before version ``before``."""
        snapshot, commits = self._current(before)
        if snapshot:
            base = self._load(_SNAPSHOT, snapshot)
        else:
            base = self._load(_COMMIT, commits[:1])
            commits = commits[1:]
        if not commits:
            return base
        return self._combined(commits).unionByName(
            base.join(self._load(_COMMIT, commits), self.keys, "left_anti")
        )

    def versions(self, before: int | None = None) -> DataFrame:
        """Return the rows of ``read`` plus some superseded rows. Avoids a shuffle; suits values that only increase."""
        snapshot, commits = self._current(before)
        return self._load(_SNAPSHOT, snapshot).unionByName(self._load(_COMMIT, commits))

    def superseded(self) -> list[str]:
        snapshot, _ = self._current(self.next_number - 1)
        snapshot_version = snapshot[0] if snapshot else -1
        obsolete = [
            (_SNAPSHOT, version)
            for version in self._before(_SNAPSHOT, snapshot_version)
        ]
        obsolete += [
            (_COMMIT, version)
            for version in self._before(_COMMIT, snapshot_version + 1)
        ]
        return [
            *super().superseded(),
            *(self._folder(kind, version) for kind, version in obsolete),
        ]

    def _combined(self, commits: Sequence[int]) -> DataFrame:
        changes = self._load(_COMMIT, commits, _COMMIT)
        if len(commits) > 1:
            recency_rank = F.rank().over(
                Window.partitionBy(*self.keys).orderBy(F.desc(_COMMIT))
            )
            changes = changes.withColumn("_age", recency_rank).filter(
                F.col("_age") == 1
            )
        return changes.select(*self.schema.names)

    def _current(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the versions of the latest snapshot, if any, and of the commits after it."""
        snapshot = self._before(_SNAPSHOT, before)[-1:]
        snapshot_version = snapshot[0] if snapshot else -1
        return snapshot, [
            version
            for version in self._before(_COMMIT, before)
            if version > snapshot_version
        ]


def append_missing(
    rows: DataFrame, path: str, keys: Sequence[str] | None = None
) -> DataFrame:
    """Append the rows not already in the table at ``path``, and return the full table."""
    table = AppendTable(rows.sparkSession, path, rows.schema)
    table.append_missing(rows, keys)
    return table.read()


def quarantine(rows: DataFrame, output: str, keys: Sequence[str]) -> None:
    """Append invalid rows to the job's ``quarantine`` table. Each task has few, so rebalance to avoid small files."""
    append_missing(rows.hint("rebalance"), f"{output}/quarantine", keys)


def upsert(rows: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Upsert rows by ``keys`` into the table at ``path``, and return the full table."""
    table = KeyedTable(rows.sparkSession, path, rows.schema, keys)
    table.upsert(rows)
    return table.read()


def write_text_snapshot(lines: DataFrame, path: str) -> None:
    """Write a single-column DataFrame as the latest UTF-8 text snapshot at ``path``, preserving row order."""
    KeyedTable(lines.sparkSession, path, TEXT_LINE_SCHEMA, file_format="text").replace(
        lines.toDF("value")
    )


def _parse_first_number(name: str) -> int:
    return int(re.search(r"\d+", name)[0])
