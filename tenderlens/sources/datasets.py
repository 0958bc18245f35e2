"""Output datasets with atomic commits, readable by any Parquet reader.

An in-place overwrite destroys the old data before the new data exists, and retrying a plain append
duplicates rows. To avoid both, each write goes to a hidden staging folder, is recorded by an empty
commit marker file, and is then renamed to its final location::

    processed/commit=00000002_9f3a1c07/award_date=2026-05-05/part-....parquet
    processed/_commits/00000002_9f3a1c07.replace.nightly-2026-05-06

Superseded data is archived in a sibling folder, ``processed.superseded``. This module never deletes data
or modifies files from other writers. A dataset supports only one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tenderlens.operators.relational import date_filter, first_per_key
from tenderlens.session import many_folders_settings
from tenderlens.sources import files

COMMIT_COLUMN = "commit"
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_COMMIT_NAME_GLOB = "[0-9]" * 8 + "_*"


class Commit(NamedTuple):
    """A completed write. Names sort in commit order."""

    name: str
    mode: str
    label: str


def superseded_root(root: str) -> str:
    """Return the sibling folder where a dataset's superseded data is archived."""
    return f"{root.rstrip('/')}.superseded"


def list_superseded_folders(spark: SparkSession, root: str) -> list[str]:
    """List the archived folders of a dataset's superseded or abandoned writes."""
    return sorted(files.glob_paths_descending(spark, f"{superseded_root(root)}/[!_]*"))


class Dataset:
    """A Parquet dataset, optionally partitioned by one column.

    Each write takes an optional ``label``, such as a run or batch ID, as an idempotency key. A write
    whose label is already committed is skipped, so jobs are safe to rerun or restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self._superseded = superseded_root(self.root)

    def replace(
        self,
        df: DataFrame,
        label: str | None = None,
        switch: Callable[[], None] | None = None,
    ) -> Commit:
        """Overwrite the dataset with ``df``. ``switch`` is called after the commit, before old files are archived."""
        return self._commit(df, "replace", label, switch=switch)

    def append(self, df: DataFrame, label: str | None = None) -> Commit:
        """Append ``df`` without modifying existing rows."""
        return self._commit(df, "append", label)

    def replace_dates(
        self, df: DataFrame, dates: Sequence[date | None], label: str | None = None
    ) -> Commit:
        """Overwrite the partitions for ``dates`` with ``df``. Those with no rows in ``df`` become empty."""
        return self._commit(
            df, "patch", label, replaces=[day and day.isoformat() for day in dates]
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Call this again after any write that supersedes part of it."""
        return self._read_live(self.live_commits()).drop(COMMIT_COLUMN)

    def read_commit(self, commit: Commit) -> DataFrame:
        """Read the rows added by ``commit``, even if it has been superseded."""
        is_live = files.exists(self.spark, self.folder(commit))
        return self._scan([commit], self.root if is_live else self._superseded).drop(
            COMMIT_COLUMN
        )

    def is_written(self) -> bool:
        """Return whether the dataset has at least one completed commit."""
        return bool(self._finished())

    def live_commits(self) -> list[Commit]:
        """Return the commits in the current snapshot, oldest first.

        The label of a merge (compaction) commit is the name of the first commit it replaces.
        """
        commits = []
        for commit in self._finished():
            if commit.mode in ("replace", "merge"):
                commits = [
                    previous
                    for previous in commits
                    if commit.mode == "merge" and previous.name < commit.label
                ]
            commits.append(commit)
        return commits

    def find(self, label: str) -> Commit | None:
        """Return the completed commit with this label, or None."""
        if not re.fullmatch(r"[\w.-]{1,160}", label, re.ASCII):
            raise ValueError(
                f"A label holds up to 160 letters, digits, dots, hyphens and underscores: {label!r}"
            )
        commits = self._finished() + self._markers(
            f"{self._superseded}/_labels/label={label}"
        )
        return next((commit for commit in commits if commit.label == label), None)

    def folder(self, commit: Commit) -> str:
        """Return the path of a live commit's Parquet folder."""
        return f"{self.root}/{COMMIT_COLUMN}={commit.name}"

    def tidy(self) -> None:
        """Archive superseded and abandoned writes. Runs after every write, including skipped ones."""
        completed_commits = self._finished()
        live_commits = self.live_commits()
        for commit in set(self._markers(f"{self.root}/_commits")) - set(live_commits):
            archive_folder = (
                f"_labels/label={commit.label}"
                if commit in completed_commits
                else "_abandoned"
            )
            self._set_aside(
                f"_commits/{'.'.join(commit)}", f"{archive_folder}/{'.'.join(commit)}"
            )
        for name in self._names(f"{COMMIT_COLUMN}=") - {
            commit.name for commit in live_commits
        }:
            self._set_aside(f"{COMMIT_COLUMN}={name}", f"{COMMIT_COLUMN}={name}")
        for name in self._names("_drafts/"):
            self._set_aside(f"_drafts/{name}", f"abandoned-{name}")
        for patch, dates in self._open_patches(live_commits):
            replaced_partitions = {
                f"{self.partition_by}={day or HIVE_DEFAULT_PARTITION}" for day in dates
            }
            for previous in live_commits[: live_commits.index(patch)]:
                for name in replaced_partitions.intersection(
                    files.glob_names_descending(
                        self.spark, f"{self.folder(previous)}/*"
                    )
                ):
                    partition_path = f"{COMMIT_COLUMN}={previous.name}/{name}"
                    self._set_aside(
                        partition_path, f"before-{patch.name}/{partition_path}"
                    )
            files.move(
                self.spark,
                f"{self.folder(patch)}/_replaces.json",
                f"{self.folder(patch)}/_replaced.json",
            )

    def _set_aside(self, source_path: str, archive_path: str) -> None:
        files.move(
            self.spark,
            f"{self.root}/{source_path}",
            f"{self._superseded}/{archive_path}",
        )

    def _names(self, prefix: str) -> set[str]:
        names = files.glob_names_descending(
            self.spark, f"{self.root}/{prefix}{_COMMIT_NAME_GLOB}"
        )
        return {name.removeprefix(prefix) for name in names}

    def _markers(self, folder: str) -> list[Commit]:
        names = files.glob_names_descending(self.spark, f"{folder}/{_COMMIT_NAME_GLOB}")
        return sorted(Commit(*name.split(".", 2)) for name in names)

    def _finished(self) -> list[Commit]:
        # Object stores rename file by file, so a commit is complete only once its staging folder is gone.
        committed_names = self._names(f"{COMMIT_COLUMN}=") - self._names("_drafts/")
        return [
            commit
            for commit in self._markers(f"{self.root}/_commits")
            if commit.name in committed_names
        ]

    def _open_patches(
        self, live_commits: Sequence[Commit]
    ) -> list[tuple[Commit, list[str | None]]]:
        """Return ``(commit, dates)`` for each partition overwrite whose old partitions may not be archived yet."""
        manifests = (
            (commit, f"{self.folder(commit)}/_replaces.json")
            for commit in live_commits
            if commit.mode == "patch"
        )
        pending_manifests = (
            (patch, path) for patch, path in manifests if files.exists(self.spark, path)
        )
        return [
            (patch, json.loads(files.read_text(self.spark, path)))
            for patch, path in pending_manifests
        ]

    def _read_live(self, live_commits: Sequence[Commit]) -> DataFrame:
        df = self._scan(live_commits)
        for patch, dates in self._open_patches(live_commits):
            df = df.filter(
                f"`{COMMIT_COLUMN}` >= '{patch.name}' OR NOT {date_filter(self.partition_by, dates)}"
            )
        return df

    def _scan(self, commits: Sequence[Commit], root: str | None = None) -> DataFrame:
        schema, root = (
            StructType([*self.schema.fields, StructField(COMMIT_COLUMN, StringType())]),
            root or self.root,
        )
        if not commits:
            null_columns = (
                f"cast(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
                for field in schema
            )
            return self.spark.sql(f"SELECT {', '.join(null_columns)} LIMIT 0")
        reader = self.spark.read.schema(schema).option("basePath", root)
        with many_folders_settings(self.spark):
            return reader.parquet(
                *(f"{root}/{COMMIT_COLUMN}={commit.name}" for commit in commits)
            ).selectExpr(*schema.names)

    def _commit(
        self,
        df: DataFrame,
        mode: str,
        label: str | None,
        replaces: list[str | None] | None = None,
        switch: Callable[[], None] | None = None,
    ) -> Commit:
        if not (commit := label and self.find(label)):
            version = int(max(self._names(f"{COMMIT_COLUMN}="), default="0")[:8]) + 1
            commit = Commit(
                f"{version:08d}_{uuid.uuid4().hex[:8]}", mode, label or uuid.uuid4().hex
            )
            self._write(df, commit, replaces)
        if switch:
            switch()
        self.tidy()
        return commit

    def _write(
        self, df: DataFrame, commit: Commit, replaces: list[str | None] | None = None
    ) -> None:
        staging_path = f"{self.root}/_drafts/{commit.name}"
        writer = df.selectExpr(*self.schema.names).to(self.schema).write
        if self.partition_by:
            with many_folders_settings(df.sparkSession):
                writer.partitionBy(self.partition_by).parquet(staging_path)
        else:
            writer.parquet(staging_path)
        if replaces is not None:
            files.create_text(
                self.spark, f"{staging_path}/_replaces.json", json.dumps(replaces)
            )
        files.create_text(self.spark, f"{self.root}/_commits/{'.'.join(commit)}")
        files.move(self.spark, staging_path, self.folder(commit))


class KeyedDataset(Dataset):
    """A merge-on-read table for frequent small writes, whose cost scales with the changes rather than the table.

    ``merge`` reduces rows from multiple commits to one per key at read time; by default all rows are
    kept. Once there are ``compact_after`` recent commits of similar size, they are compacted into one,
    sorted by ``sort_by``. Larger, older commits are excluded, so a row is rewritten about once each
    time the table doubles in size.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        compact_after: int = 12,
    ):
        super().__init__(spark, root, schema, partition_by)
        self.merge = merge
        self.sort_by = sort_by
        self.compact_after = compact_after

    def upsert(self, changes_df: DataFrame, label: str | None = None) -> Commit:
        """Upsert ``changes_df``, which must contain at most one row per key."""
        commit = self.append(changes_df, label)
        if len(small_commits := self._recent_small_writes()) >= self.compact_after:
            self.compact(small_commits)
        return commit

    def compact(self, commits: Sequence[Commit] | None = None) -> None:
        """Compact consecutive live commits (all by default) into one that takes their place in the commit order."""
        commits = commits or self.live_commits()
        df = self.merge(self._scan(commits))
        if self.sort_by:
            df = df.repartitionByRange(*self.sort_by).sortWithinPartitions(
                *self.sort_by
            )
        else:
            df = df.hint("rebalance")
        self._write(
            df,
            Commit(
                f"{commits[-1].name}m{uuid.uuid4().hex[:6]}", "merge", commits[0].name
            ),
        )
        self.tidy()

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read one row per key. The optional ``key_filter`` runs first, so only the selected keys are merged."""
        live_commits = self.live_commits()
        df = self._read_live(live_commits)
        df = key_filter(df) if key_filter else df
        return (self.merge(df) if len(live_commits) > 1 else df).selectExpr(
            *self.schema.names
        )

    def _recent_small_writes(self) -> list[Commit]:
        """Return the compaction candidates, excluding the latest commit.

        Scans from newest to oldest, stopping at a commit over 1.5 times the total size of those already selected.
        """
        previous_commits = self.live_commits()[:-1]
        candidates = []
        candidate_bytes = 0
        for commit in reversed(
            previous_commits if len(previous_commits) >= self.compact_after else []
        ):
            commit_bytes = files.size(self.spark, self.folder(commit))
            if candidates and commit_bytes > 1.5 * candidate_bytes:
                break
            candidates.insert(0, commit)
            candidate_bytes += commit_bytes
        return candidates


def last_write_wins(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that keeps the latest committed row per key, for tables with full-row updates."""
    return lambda df: first_per_key(df, keys, [F.desc(COMMIT_COLUMN)])
