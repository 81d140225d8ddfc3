"""Versioned datasets that share a root folder and are committed atomically.

Storage is append-only. A write puts its rows in new subfolders and then adds a numbered manifest under ``_versions``
that lists the active subfolders, so readers never see a partial write.
A dataset's first subfolder is a full snapshot; later ones are deltas that hold only the rows of changed keys.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from meetmill.operators.common import join_aggregates, replace_rows
from meetmill.operators.keys import Keys, build_key_set
from meetmill.schemas import INT, TEXT, build_struct
from meetmill.session import run_in_parallel
from meetmill.sources.filesystem import Location
from meetmill.sources.layouts import TableFolders, Layout, PlainLayout


@dataclass(frozen=True)
class Dataset:
    """A dataset's schema, key and storage layout.

    A delta replaces all rows for the ``key`` values it contains, or for those in the ``parent`` dataset's delta
    from the same write. A dataset without a key can only be written as a full snapshot.
    """

    schema: StructType
    key: str | None = None
    parent: str | None = None
    layout: Layout = PlainLayout()


def _parse_version(folder: str) -> int:
    return int(folder.removeprefix("version=").partition("/")[0])


def _parse_write_id(folder: str) -> str:
    """Return the subfolder prefix shared by all datasets in one write. The rest of the path is layout-specific."""
    return "/".join(folder.split("/")[:2])


class VersionedFolder:
    """A folder at its latest version as of opening. If another writer commits first, the next write fails."""

    def __init__(self, spark: SparkSession, root: str, datasets: Mapping[str, Dataset]):
        self.spark = spark
        self.root = root
        self._datasets = datasets
        latest_file = Location(spark, f"{root}/_versions").last_name("*.json")
        self.version = int(latest_file.removesuffix(".json")) if latest_file else 0
        manifest = (
            json.loads(self._version_file(self.version).read_text())
            if self.version
            else {}
        )
        self._folders: dict[str, list[str]] = manifest.get("folders", {})
        self._batches: dict[str, int] = manifest.get("batches", {})

    def _version_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/_versions/{version:010d}.json")

    def paths(self, name: str) -> list[str]:
        """Return a dataset's active subfolders, or an empty list if it was never written."""
        return [
            f"{self.root}/{name}/{folder}" for folder in self._folders.get(name, [])
        ]

    def file_count(self, name: str) -> int:
        return sum(
            Location(self.spark, path).data_file_count() for path in self.paths(name)
        )

    def size_bytes(self, name: str) -> int:
        return sum(Location(self.spark, path).size() for path in self.paths(name))

    def superseded_paths(self) -> list[str]:
        """Return older folders this version no longer needs. Deleted rows stay on disk until these are removed."""
        referenced = set()
        for name, folders in self._folders.items():
            referenced.update((name, _parse_version(folder)) for folder in folders)
            referenced.update(
                (self._datasets[name].parent, _parse_version(folder))
                for folder in folders[1:]
            )
        return sorted(
            f"{self.root}/{name}/{folder}"
            for name in self._folders
            for folder in Location(self.spark, f"{self.root}/{name}").names()
            if (name, _parse_version(folder)) not in referenced
            and _parse_version(folder) < self.version
        )

    def has_batch(self, query_id: str, batch_id: int) -> bool:
        """Return whether a streaming query's batch is already committed, so that a replay can be skipped."""
        return self._batches.get(query_id, -1) >= batch_id

    def read(self, name: str) -> DataFrame:
        """Return a dataset's current rows, or an empty DataFrame if it was never written."""
        return self._current(name)

    def lookup(self, name: str, keys: Keys | DataFrame) -> DataFrame:
        """Return the current rows for the given keys. A keyed layout lets the scan skip most other data."""
        return self._current(
            name,
            (
                build_key_set(keys, self._datasets[name].key)
                if isinstance(keys, DataFrame)
                else keys
            ),
        )

    def _current(
        self, name: str, keys: Keys | None = None, since: int = 0
    ) -> DataFrame:
        """Return the current rows that were written in version ``since`` or later."""
        folders = [
            folder
            for folder in self._folders.get(name, [])
            if _parse_version(folder) >= since
        ]
        df = self._scan(name, folders[:1], keys)
        delta_folders = folders[1:]
        if delta_folders:
            parent = self._datasets[name].parent
            key = self._datasets[name].key
            changed_df = delta_df = self._scan(name, delta_folders, keys)
            if parent:
                changed_df = self._scan(
                    parent, self._written_with(parent, delta_folders), keys
                )
                changed_df = changed_df.withColumn(key, col(self._datasets[parent].key))
            if len(delta_folders) > 1:
                latest_versions = changed_df.groupBy(key).agg(
                    F.max("version").alias("version")
                )
                delta_df = join_aggregates(
                    delta_df, latest_versions, [key, "version"], "left_semi"
                )
            df = replace_rows(df, changed_df.select(key), delta_df)
        return df.drop("version", "write")

    def _written_with(self, name: str, other_folders: Sequence[str]) -> list[str]:
        """Return a dataset's subfolders from the same writes as ``other_folders``, including inactive ones."""
        layout = self._datasets[name].layout
        base_path = f"{self.root}/{name}"
        active = {
            _parse_write_id(folder): folder for folder in self._folders.get(name, [])
        }
        return [
            active.get(write_id) or layout.saved_name(self.spark, base_path, write_id)
            for write_id in map(_parse_write_id, other_folders)
        ]

    def _scan(self, name: str, folders: Sequence[str], keys: Keys | None) -> DataFrame:
        dataset = self._datasets[name]
        schema = StructType([*dataset.schema, *build_struct(version=INT, write=TEXT)])
        files = TableFolders(self.spark, f"{self.root}/{name}", folders, schema)
        return (
            dataset.layout.find(files, dataset.key, keys)
            if keys and folders
            else dataset.layout.load(files)
        )

    def write(
        self,
        snapshots: Mapping[str, DataFrame] | None = None,
        changes: Mapping[str, DataFrame] | None = None,
        batch: tuple[str, int] | None = None,
    ) -> None:
        """Commit the next version from full snapshots of some datasets and incremental changes to others.

        ``batch`` identifies the streaming query and batch that produced the version.
        """
        self._commit(
            {**(snapshots or {}), **(changes or {})},
            dict.fromkeys(snapshots or {}, 0),
            batch,
        )

    def _commit(
        self,
        outputs: Mapping[str, DataFrame],
        replace_since: Mapping[str, int],
        batch: tuple[str, int] | None = None,
    ) -> None:
        version = self.version + 1
        folder = f"version={version}/write={uuid.uuid4().hex}"

        def save_dataset(name: str, df: DataFrame) -> tuple[str, list[str]]:
            dataset = self._datasets[name]
            since = replace_since.get(name, version)
            new_folder = dataset.layout.save(
                df.selectExpr(dataset.schema.names),
                dataset.key,
                f"{self.root}/{name}",
                folder,
            )
            return name, [
                *(
                    old
                    for old in self._folders.get(name, [])
                    if _parse_version(old) < since
                ),
                new_folder,
            ]

        folders = self._folders | dict(
            run_in_parallel(
                self.spark, (partial(save_dataset, *item) for item in outputs.items())
            )
        )
        batches = {**self._batches, **dict([batch] if batch else [])}
        self._version_file(version).create(
            json.dumps({"folders": folders, "batches": batches}, indent=1)
        )
        self.version, self._folders, self._batches = version, folders, batches

    def _cheap_to_merge_since(self, name: str) -> int:
        """Return the starting version for size-tiered compaction, or 0 if it would include the full snapshot."""
        *older, latest = (Location(self.spark, path) for path in self.paths(name))
        merged_size = latest.size() + older.pop().size()
        while older and (size := older[-1].size()) <= 2 * merged_size:
            merged_size += size
            older.pop()
        return _parse_version(self._folders[name][len(older)]) if older else 0

    def fold(self, beyond: int = 0) -> None:
        """Compact every dataset that has deltas into a full snapshot, so that reads need no join.

        With ``beyond``, only datasets with more deltas than that are compacted, and only their latest folders of
        similar size are merged. A large table is then rewritten only once its deltas reach half its size.
        """
        compact_from = {
            name: self._cheap_to_merge_since(name) if beyond else 0
            for name, folders in self._folders.items()
            if len(folders) - 1 > beyond and not self._datasets[name].parent
        }
        owners = {
            name: self._datasets[name].parent or name
            for name in self._folders
            if len(self._folders[name]) > 1
        }
        if since := {
            name: compact_from[owner]
            for name, owner in owners.items()
            if owner in compact_from
        }:
            self._commit(
                {
                    name: self._current(name, since=version)
                    for name, version in since.items()
                },
                since,
            )
