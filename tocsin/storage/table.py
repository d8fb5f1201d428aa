"""A Parquet table with atomic, idempotent writes for streaming and batch jobs.

Each write creates one directory, named after its idempotency token. The data is staged in a hidden
directory, recorded in a small manifest of the table's commits, and then renamed. The rename is the
commit point. Writes are therefore atomic, a retry with the same token is skipped, and neither
reads nor writes have to list historical directories.

Only one stream may write to a table at a time. Nothing is ever deleted; see ``obsolete_folders``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tocsin.operators import joins
from tocsin.operators.ranking import first_per_key
from tocsin.session import configure
from tocsin.storage.files import Folder
from tocsin.storage.versions import VersionStore

Transform = Callable[[DataFrame], DataFrame]

# Number of trailing commits of equal span to compact into one, up to a span of MAX_MERGED_SPAN.
MERGE_FAN_IN = 16
MAX_MERGED_SPAN = MERGE_FAN_IN**3

_COMMIT_PREFIX = "commit="
_MANIFEST_DIR = "_commits"
_KEY_OVERHEAD_BYTES = 64


class Commit(NamedTuple):
    """One data directory of a table, covering the writes numbered ``first`` to ``last``.

    A rewrite has a higher generation and covers the write numbers of its source commits, so readers
    skip those commits but still see any concurrent writes.
    """

    first: int
    last: int
    generation: int
    token: str

    @property
    def label(self) -> str:
        return _format_commit_label(self.token, rewrite=self.generation > 0)

    @property
    def span(self) -> int:
        return self.last - self.first + 1


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return (
        spark.range(1)
        .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


class Table:
    """An append-only table or, if ``key`` is set, a merge-on-read table that supports upserts.

    Reads keep the row with the highest ``version`` columns per key (nulls lowest), breaking ties by
    the latest write. Keys must be unique within a single write. With ``wide_rows``, a read first
    finds the keys that may have been updated and shuffles only their rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        key: Sequence[str] = (),
        version: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        wide_rows: bool = False,
    ):
        self.spark = configure(spark)
        self.folder = Folder(spark, path)
        self.schema = schema
        self.key = tuple(key)
        self.version = tuple(version)
        self.partition_by = tuple(partition_by)
        self.wide_rows = wide_rows
        self._fields = StructType.fromDDL(schema)
        self._lists = VersionStore(self.folder / _MANIFEST_DIR)

    def read(self, prefilter: Transform | None = None) -> DataFrame:
        """Return the current snapshot of the table.

        ``prefilter`` is applied before deduplication, so the rows it drops are not shuffled. If it
        keeps one version of a key, it must also keep all later versions.
        """
        return self._read(self._current()[1], prefilter)

    def written_with(self, token: str) -> DataFrame:
        """Return the rows of the write identified by ``token``."""
        return self._read(
            [Commit(0, 0, 0, token)] if self._has(_format_commit_label(token)) else []
        )

    def follow(self) -> DataFrame:
        """Stream rows as they are written, excluding partition columns and rewrites."""
        fields = [
            field for field in self._fields if field.name not in self.partition_by
        ]
        reader = self.spark.readStream.schema(StructType(fields))
        return reader.parquet(
            self._path(_format_commit_label("*")), recursiveFileLookup=True
        )

    def next_commit(self) -> int:
        """Return the next write number, which is 0 only if the table has never been written."""
        return _next_write_number(self._current()[1])

    def write(self, rows: DataFrame, token: str | None = None) -> bool:
        """Append ``rows``, or upsert them by key. Return False if ``token`` is already committed."""
        if token and self._has(_format_commit_label(token)):
            return False
        staging_dir = self._draft(rows)
        manifest_version, live_commits = self._current()
        write_number = _next_write_number(live_commits)
        self._publish(
            staging_dir,
            Commit(write_number, write_number, 0, token or uuid.uuid4().hex),
            manifest_version,
        )
        if len(live_commits) + 1 >= MERGE_FAN_IN:
            self._merge_small_commits()
        return True

    def replace(self, rows: DataFrame, token: str | None = None) -> None:
        """Overwrite the table with ``rows``. Readers see the old rows until the commit succeeds."""
        if not (token and self._has(_format_commit_label(token, rewrite=True))):
            self._supersede(*self._current(), rows, token)

    def rewrite(self, transform: Transform = lambda df: df) -> None:
        """Apply ``transform`` to the current rows and compact the result into a single commit.

        Safe to run while a stream is writing to the table.
        """
        manifest_version, live_commits = self._current()
        if live_commits:
            self._supersede(
                manifest_version, live_commits, transform(self._read(live_commits))
            )

    def obsolete_folders(self) -> list[str]:
        """List superseded directories, which can be deleted once no query or stream needs them.

        The most recent one is excluded, because its token may still be needed to detect a replay.
        """
        labels = {name.removeprefix(_COMMIT_PREFIX) for name in self.folder.names()}
        latest_version, live_commits = self._current()
        labels -= {commit.label for commit in live_commits}
        for manifest_version in range(latest_version, -1, -1):
            if superseded := [
                commit
                for commit in self._listed(manifest_version)
                if commit.label in labels
            ]:
                return [
                    self._path(label)
                    for label in sorted(labels - {max(superseded).label})
                ]
        return []

    def _path(self, label: str) -> str:
        return f"{self.folder.path}/{_COMMIT_PREFIX}{label}"

    def _has(self, label: str) -> bool:
        return (self.folder / f"{_COMMIT_PREFIX}{label}").exists()

    def _listed(self, manifest_version: int) -> list[Commit]:
        return (
            [Commit(*fields) for fields in self._lists.read(manifest_version)]
            if manifest_version >= 0
            else []
        )

    def _current(self) -> tuple[int, list[Commit]]:
        """Return the latest manifest version and its live commits."""
        manifest_version = self._lists.latest()
        if manifest_version < 0 and any(
            name.startswith(f"{_COMMIT_PREFIX}0") for name in self.folder.names()
        ):
            raise ValueError(
                f"{self.folder.path} was written by Tocsin 0.1; export it with that"
            )
        return manifest_version, _get_live_commits(
            commit
            for commit in self._listed(manifest_version)
            if self._has(commit.label)
        )

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(f"{self.schema}, commit string")
        paths = (self._path(commit.label) for commit in commits)
        return reader.option("basePath", self.folder.path).parquet(*paths)

    def _read(
        self, commits: Sequence[Commit], prefilter: Transform | None = None
    ) -> DataFrame:
        rows = prefilter(self._scan(commits)) if prefilter else self._scan(commits)
        if self.key and len(commits) > 1:
            commit_order = F.array_position(
                F.lit([commit.label for commit in commits]), F.col("commit")
            )
            newest_first = [F.desc(column) for column in (*self.version, commit_order)]
            candidate_keys = self._contested_keys(commits) if self.wide_rows else None
            if candidate_keys is None:
                rows = first_per_key(rows, self.key, newest_first)
            else:
                join_condition = self._whole_key() == F.col("contested")
                unique_rows, candidate_rows = (
                    rows.join(candidate_keys, join_condition, how)
                    for how in ("anti", "semi")
                )
                rows = unique_rows.union(
                    first_per_key(candidate_rows, self.key, newest_first)
                )
        return rows.select(*self._fields.names)

    def _whole_key(self) -> Column:
        return F.struct(*self.key)

    def _contested_keys(self, commits: Sequence[Commit]) -> DataFrame | None:
        """Return a superset of the duplicate keys, or None if it is too large to broadcast."""
        key = self._whole_key().alias("contested")
        later_commit_keys = self._scan(commits[1:]).select(key)
        duplicate_keys = (
            self._scan(commits).groupBy(key).count().filter("count > 1").drop("count")
        )
        estimated_bytes = F.sum(
            F.octet_length(F.col("contested").cast("string")) + _KEY_OVERHEAD_BYTES
        )
        for keys in (later_commit_keys, duplicate_keys):
            if (keys.agg(estimated_bytes).first()[0] or 0) <= joins.MAX_BROADCAST_BYTES:
                return F.broadcast(keys)
        return None

    def _draft(self, rows: DataFrame) -> Folder:
        rows = rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self._fields)
        )
        if self.partition_by:
            # Rebalance to write few files per partition and split skewed partitions across tasks.
            rows = rows.hint("rebalance", *self.partition_by)
        staging_dir = self.folder.draft()
        # Snappy, the default codec, cannot compress floats or hash digests at all.
        codec = "zstd" if self.wide_rows else None
        rows.write.parquet(
            staging_dir.path, partitionBy=list(self.partition_by), compression=codec
        )
        return staging_dir

    def _publish(self, staging_dir: Folder, commit: Commit, base_version: int) -> None:
        """Add ``commit`` to the manifest, then rename its staging directory to make it visible.

        ``base_version`` is the manifest version that the commit was based on. Commits compacted
        since then are listed again, because a rewrite may overlap that compaction. Pending commits
        (listed but not yet renamed) are also kept, as their writers may be about to finish.
        """
        while True:
            latest_version = self._lists.latest()
            commits_by_label = {
                c.label: c
                for v in range(base_version, latest_version + 1)
                for c in self._listed(v)
            }
            commits_by_label.pop(commit.label, None)
            published = [c for c in commits_by_label.values() if self._has(c.label)]
            possible_states = (
                published,
                [*published, commit],
                [*commits_by_label.values(), commit],
            )
            entries = sorted(
                {c for state in possible_states for c in _get_live_commits(state)}
            )
            if self._lists.add(latest_version + 1, entries):
                return staging_dir.publish_as(
                    self.folder / f"{_COMMIT_PREFIX}{commit.label}"
                )

    def _supersede(
        self,
        base_version: int,
        old_commits: Sequence[Commit],
        rows: DataFrame,
        token: str | None = None,
    ) -> None:
        # Use a higher generation than a compaction of the same commits, so it cannot undo this one.
        last = old_commits[-1].last if old_commits else 0
        generation = _merged_generation(old_commits) + 1
        self._publish(
            self._draft(rows),
            Commit(0, last, generation, token or uuid.uuid4().hex),
            base_version,
        )

    def _merge_small_commits(self) -> None:
        """Compact the small trailing commits of a stream without rewriting the whole table."""
        manifest_version, live_commits = self._current()
        span = live_commits[-1].span
        start = live_commits[-1].last + 1 - span * MERGE_FAN_IN
        tail = [commit for commit in live_commits if commit.last >= start]
        if (
            start >= 0
            and span < MAX_MERGED_SPAN
            and all(commit.span == span for commit in tail)
        ):
            merged_commit = Commit(
                tail[0].first, tail[-1].last, _merged_generation(tail), uuid.uuid4().hex
            )
            self._publish(
                self._draft(self._read(tail).hint("rebalance")),
                merged_commit,
                manifest_version,
            )
            self._merge_small_commits()


def obsolete_folders(spark: SparkSession, path: str) -> list[str]:
    """Return ``Table.obsolete_folders`` for the table at ``path``, regardless of its schema."""
    return Table(spark, path, "unread string").obsolete_folders()


def _format_commit_label(token: str, rewrite: bool = False) -> str:
    return f"{'rewrite' if rewrite else 'write'}-{token}"


def _next_write_number(commits: Sequence[Commit]) -> int:
    return max((commit.last for commit in commits), default=-1) + 1


def _merged_generation(commits: Sequence[Commit]) -> int:
    return max([1, *(commit.generation for commit in commits)])


def _get_live_commits(commits: Iterable[Commit]) -> list[Commit]:
    """Return the commits that cover every write exactly once, oldest first.

    Higher generations take precedence, followed by larger spans.
    """
    live_commits: list[Commit] = []
    for commit in sorted(
        commits, key=lambda c: (c.first, -c.generation, -c.last, c.token)
    ):
        # If concurrent writers claimed the same write number, keep both commits.
        if (
            not live_commits
            or commit.first > live_commits[-1].last
            or live_commits[-1].generation == 0
        ):
            live_commits.append(commit)
    return live_commits
