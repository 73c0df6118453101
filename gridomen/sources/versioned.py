"""Parquet tables with atomic commits, for jobs that merge new rows into existing data.

Overwriting a directory in place leaves it unreadable if the job fails mid-write. Instead, each commit
writes to a new directory and then publishes a small manifest listing the table's current directories.
The manifest also holds commit metadata (``note``), such as the files or micro-batch last merged, so
the data and the recorded progress are always consistent. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from gridomen.errors import InputError
from gridomen.execution import collect_distinct_values
from gridomen.sources.files import FileSystem, escape_glob
from gridomen.sources.tables import partition_folder

_PART = "part"
_PART_FOLDER = "part_folder"
_WHOLE_TABLE = "all"


class VersionedTable:
    """A table at ``path``, optionally partitioned by ``part_by`` to allow per-partition overwrites."""

    def __init__(
        self, spark: SparkSession, path: str, part_by: Column | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.part_by = part_by
        self._files = FileSystem(spark)
        self._last_seen = 0

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if there are no commits."""
        if not self._last_seen:
            names = self._files.children(f"{self.path}/versions")
            versions = (
                name.removesuffix(".json") for name in names if name.endswith(".json")
            )
            self._last_seen = max(map(int, versions), default=0)
        version = self._last_seen
        while self._files.exists(self._manifest_path(version + 1)):
            version += 1
        self._last_seen = version
        return version

    @property
    def note(self) -> dict[str, Any]:
        """The metadata of the latest commit."""
        return self._manifest(self.version)["note"]

    def read(self, parts: Iterable[object] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``parts``. Later commits do not affect it."""
        version = self.version
        if version == 0:
            raise InputError(f"nothing is stored yet at {self.path}")
        manifest = self._manifest(version)
        folders = manifest["folders"]
        partitions = (
            folders.keys() if parts is None else folders.keys() & _part_names(parts)
        )
        return self._scan(
            StructType.fromJson(manifest["schema"]),
            {name: folders[name] for name in partitions},
        )

    def union_with(
        self, rows: DataFrame, parts: Iterable[object] | None = None
    ) -> DataFrame:
        """Union ``rows`` with any existing data in ``parts``, projected to the columns of ``rows``."""
        if self.version == 0:
            return rows
        return rows.unionByName(self.read(parts).select(*rows.columns))

    def replace(
        self, rows: DataFrame, parts: Iterable[object] | None = None, **note: Any
    ) -> None:
        """Atomically overwrite the partitions in ``parts``, or the whole table, with ``rows``."""
        version = self.version
        folders = {}
        if parts is not None:
            replaced_partitions = _part_names(parts)
            current_folders = self._manifest(version)["folders"]
            folders = {
                name: folder
                for name, folder in current_folders.items()
                if name not in replaced_partitions
            }
        attempt_id = f"{version + 1:08d}-{uuid.uuid4().hex[:8]}"
        folders |= self._write(rows, f"data/{attempt_id}")
        manifest = {"schema": rows.schema.jsonValue(), "folders": folders, "note": note}
        temp_path = f"{self.path}/versions/{attempt_id}.draft"
        self._files.write_text(temp_path, json.dumps(manifest))
        self._files.publish(temp_path, self._manifest_path(version + 1))

    def superseded_folders(self) -> list[str]:
        """List directories the current version no longer references, for a retention policy to expire."""
        version = self.version
        referenced = {
            folder.split("/")[1]
            for folder in self._manifest(version)["folders"].values()
        }
        return [
            f"{self.path}/data/{name}"
            for name in self._files.children(f"{self.path}/data")
            if name not in referenced and int(name.partition("-")[0]) <= version
        ]

    def _scan(self, schema: StructType, folders: dict[str, str]) -> DataFrame:
        paths = [
            escape_glob(f"{self.path}/{folder}")
            for folder in sorted(set(folders.values()))
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(self, rows: DataFrame, folder: str) -> dict[str, str]:
        path = f"{self.path}/{folder}"
        if self.part_by is None:
            rows.write.parquet(path)
            return {_WHOLE_TABLE: folder}
        rows.withColumn(_PART, self.part_by).write.partitionBy(_PART).parquet(path)
        names = self._files.children(path)
        return {
            name: f"{folder}/{name}" for name in names if name.startswith(f"{_PART}=")
        }

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:08d}.json"

    def _manifest(self, version: int) -> dict[str, Any]:
        if version == 0:
            return {"folders": {}, "note": {}}
        return json.loads(self._files.read_text(self._manifest_path(version)))


class ClusteredTable(VersionedTable):
    """A table with many small, integer-keyed logical partitions, such as days or key buckets.

    All partitions in a commit share the same files, sorted by partition key. Reads filter out any that
    later commits have superseded. This avoids the small files problem for both readers and writers.
    """

    def _scan(self, schema: StructType, folders: dict[str, str]) -> DataFrame:
        partition_dirs = {
            name.partition("=")[2]: folder for name, folder in folders.items()
        }
        df = super()._scan(
            StructType(schema.fields[:]).add(_PART, "long").add(_PART_FOLDER, "string"),
            folders,
        )
        locations = ", ".join(
            f"'{folder}/{partition}'" for partition, folder in partition_dirs.items()
        )
        pruned_df = df.filter(f"{_PART} IN ({', '.join(partition_dirs) or 'NULL'})")
        return pruned_df.filter(
            f"concat({_PART_FOLDER}, '/', {_PART}) IN ({locations or 'NULL'})"
        ).select(*schema.names)

    def _write(self, rows: DataFrame, folder: str) -> dict[str, str]:
        path = f"{self.path}/{folder}"
        tagged_df = rows.withColumns(
            {_PART: self.part_by.cast("long"), _PART_FOLDER: lit(folder)}
        )
        tagged_df.sortWithinPartitions(_PART).write.parquet(path)
        written_df = self.spark.read.schema(f"{_PART} long").parquet(escape_glob(path))
        return dict.fromkeys(
            _part_names(collect_distinct_values(written_df, _PART)), folder
        )


class VersionedFolder:
    """A directory of related files, such as a model and its feature list, replaced atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path, self._files = path, FileSystem(spark)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._published())

    def current(self, description: str) -> str:
        """Return the latest version's directory, or raise ``InputError`` with ``description`` if none exists."""
        if not (versions := self._published()):
            raise InputError(f"{description} is missing: {self._path}")
        folder = self._files.read_text(f"{self._path}/versions/{versions[-1]}")
        return f"{self._path}/{folder}"

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield a new directory path and commit it as the current version if the block succeeds."""
        version = f"{int(max(self._published(), default=0)) + 1:08d}"
        attempt_id = f"{version}-{uuid.uuid4().hex[:8]}"
        yield f"{self._path}/{attempt_id}"
        temp_path = f"{self._path}/versions/{attempt_id}.draft"
        self._files.write_text(temp_path, attempt_id)
        self._files.publish(temp_path, f"{self._path}/versions/{version}")

    def _published(self) -> list[str]:
        return [
            name
            for name in self._files.children(f"{self._path}/versions")
            if name.isdigit()
        ]


def _part_names(parts: Iterable[object]) -> set[str]:
    return {partition_folder(_PART, value) for value in parts}
