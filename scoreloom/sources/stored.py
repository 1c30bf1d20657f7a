"""Crash-safe storage with atomic, manifest-based commits.

Overwriting a directory deletes the old data before the new data exists. Instead, each write goes to a new subdirectory
and becomes visible only once a versioned manifest lists it. Readers never see partial commits, and no data is moved or
deleted. The latest manifest lists all active parts, whose number is bounded, so reads and writes do not slow down as
commits accumulate. Each output must be written by only one application at a time.
"""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from threading import Lock
from typing import NamedTuple
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from scoreloom.runtime import hadoop_path, path_exists, read_file, write_file
from scoreloom.sources.csv_tables import GZIP_OPTIONS, INTERNAL_CSV_OPTIONS

MANIFESTS = "_manifests"
MAX_PARTS = 20

_PART_NAME_PATTERN = re.compile(r"(?P<version>\d+)-[0-9a-f]+")
_publish_lock = Lock()


class WriterProgress(NamedTuple):
    """An idempotency key: a writer and its step, such as a micro-batch id. Committed steps are not written again."""

    writer: str
    step: int


class Part(NamedTuple):
    """A data subdirectory and the number of writes compacted into it."""

    name: str
    writes: int


class Manifest(NamedTuple):
    """A version's parts, oldest first, and each writer's last committed step since the latest overwrite."""

    version: int
    parts: list[Part]
    steps: dict[str, int]


@dataclass(frozen=True)
class CommitFolder:
    """A directory of versioned commits tracked by manifests."""

    spark: SparkSession
    folder: str

    def manifest(self) -> Manifest:
        """Read the latest manifest, searching from the version hint. A stale or corrupt hint only adds lookups."""
        version = 0
        hint_path = self._manifest_file("hint")
        with suppress(Py4JJavaError, ValueError):
            version = (
                int(read_file(self.spark, hint_path))
                if path_exists(self.spark, hint_path)
                else 0
            )
        while path_exists(self.spark, self._manifest_file(version + 1)):
            version += 1
        if not version:
            return Manifest(0, [], {})
        parts, steps = json.loads(read_file(self.spark, self._manifest_file(version)))
        return Manifest(version, [Part(*part) for part in parts], steps)

    def current(self) -> list[str]:
        """Return the paths of the active parts, oldest first."""
        return self._paths(self.manifest().parts)

    def latest(self) -> str:
        """Return the path of the latest commit."""
        if not (paths := self.current()):
            raise FileNotFoundError(f"Nothing was committed to {self.folder}")
        return paths[-1]

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return self.manifest().version

    def exists(self) -> bool:
        """Return whether at least one commit exists."""
        return self.version() > 0

    def last_step(self, writer: str) -> int:
        """Return the writer's last committed step in the current manifest, or -1 if it has none."""
        return self.manifest().steps.get(writer, -1)

    def superseded(self) -> list[str]:
        """List overwritten, compacted and orphaned part paths. A retention job may delete them while no job runs."""
        manifest, (fs, glob_path) = self.manifest(), hadoop_path(
            self.spark, f"{self.folder}/*"
        )
        matches = (
            _PART_NAME_PATTERN.fullmatch(status.getPath().getName())
            for status in fs.globStatus(glob_path) or ()
        )
        paths = {
            f"{self.folder}/{match[0]}"
            for match in matches
            if match and int(match["version"]) <= manifest.version
        }
        return sorted(paths - set(self._paths(manifest.parts)))

    @contextmanager
    def committing(
        self,
        progress: WriterProgress | None = None,
        merging: Sequence[Part] | None = None,
    ) -> Iterator[str]:
        """Yield a new directory path to write to, and commit it unless the block raises.

        The commit replaces all existing parts, or only those in ``merging`` if it is given.
        """
        part_name = f"{self.version() + 1:010d}-{uuid4().hex[:8]}"
        yield f"{self.folder}/{part_name}"
        with _publish_lock:
            version, parts, steps = self.manifest()
            if merging is None:
                parts, steps, merging = [], {}, []
            if not set(merging) <= set(parts):
                raise RuntimeError(
                    f"Another writer has replaced the parts of {self.folder} that were being merged"
                )
            parts = [
                *(part for part in parts if part not in merging),
                Part(part_name, 1 + _count_writes(merging)),
            ]
            self._publish(
                Manifest(
                    version + 1, parts, steps | dict([progress] if progress else [])
                )
            )

    def _publish(self, manifest: Manifest) -> None:
        temp_path = self._manifest_file(f"draft-{uuid4().hex}")
        write_file(
            self.spark, temp_path, json.dumps([manifest.parts, manifest.steps]).encode()
        )
        fs, final_path = hadoop_path(self.spark, self._manifest_file(manifest.version))
        if fs.exists(final_path) or not fs.rename(
            hadoop_path(self.spark, temp_path)[1], final_path
        ):
            raise RuntimeError(
                f"Another application has just committed to {self.folder}"
            )
        write_file(
            self.spark, self._manifest_file("hint"), str(manifest.version).encode()
        )

    def _manifest_file(self, name: int | str) -> str:
        return f"{self.folder}/{MANIFESTS}/{name}"

    def _paths(self, parts: Sequence[Part]) -> list[str]:
        return [f"{self.folder}/{part.name}" for part in parts]


@dataclass(frozen=True)
class StoredTables(CommitFolder):
    """A group of named Parquet or CSV tables that are overwritten or appended to in a single atomic commit."""

    file_format: str = "parquet"
    max_parts: int = MAX_PARTS
    gzip_csv: bool = False

    def replace_all(
        self, tables: Mapping[str, DataFrame], progress: WriterProgress | None = None
    ) -> None:
        """Overwrite all tables with the given DataFrames."""
        self._commit(tables, progress, merging=None)

    def append_all(
        self, tables: Mapping[str, DataFrame], progress: WriterProgress | None = None
    ) -> None:
        """Append rows to every table.

        At ``max_parts``, the most recent parts are compacted into the new part, continuing while its write count
        exceeds that of the next older part. Large, old parts are therefore rewritten less and less often.
        """
        parts, merging = self.manifest().parts, []
        while len(parts) >= self.max_parts or (
            merging and parts and parts[-1].writes <= _count_writes(merging)
        ):
            merging.append(parts.pop())
        self._commit(tables, progress, merging)

    def read_all(
        self, schemas: Mapping[str, StructType | str | None]
    ) -> list[DataFrame]:
        """Read the named tables from one snapshot. Before the first commit, they are empty and require schemas."""
        paths = self.current()
        if not paths and None in schemas.values():
            raise FileNotFoundError(f"Nothing was committed to {self.folder}")
        return [self._load(paths, name, schema) for name, schema in schemas.items()]

    def _commit(
        self,
        tables: Mapping[str, DataFrame],
        progress: WriterProgress | None,
        merging: list[Part] | None,
    ) -> None:
        if progress and progress.step <= self.last_step(progress.writer):
            return
        with self.committing(progress, merging) as commit_dir:
            for name, df in tables.items():
                if merging:
                    df = df.unionByName(
                        self._load(self._paths(merging), name), allowMissingColumns=True
                    )
                df.write.save(
                    f"{commit_dir}/{name}", self.file_format, **self._options()
                )

    def _load(
        self, paths: Sequence[str], name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        return self.spark.read.load(
            [f"{path}/{name}" for path in paths],
            self.file_format,
            schema,
            **self._options(),
        )

    def _options(self) -> dict[str, str]:
        return (
            INTERNAL_CSV_OPTIONS | (GZIP_OPTIONS if self.gzip_csv else {})
            if self.file_format == "csv"
            else {}
        )


@dataclass(frozen=True)
class StoredTable(StoredTables):
    """A single table stored at the root of each commit directory."""

    def replace(
        self, rows: DataFrame, progress: WriterProgress | None = None
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return a DataFrame backed by the written files."""
        self.replace_all({"": rows}, progress)
        return self.read(rows.schema)

    def append(self, rows: DataFrame, progress: WriterProgress | None = None) -> None:
        """Append ``rows`` to the table."""
        self.append_all({"": rows}, progress)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the current snapshot. Before the first commit, the result is empty and ``schema`` is required."""
        return self.read_all({"": schema})[0]

    def is_full(self) -> bool:
        """Return whether the next append would trigger compaction."""
        return len(self.current()) >= self.max_parts


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key. Upserts write only the changed rows.

    Reads return the latest row for each key. Once the underlying table reaches its part limit it is fully compacted,
    which bounds both the read cost and the number of stored rows per key.
    """

    stored: StoredTable
    key: Sequence[str]

    def replace(self, rows: DataFrame, progress: WriterProgress | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self.stored.replace(self._stamp(rows, deleted=None), progress)

    def upsert(
        self,
        changes: DataFrame,
        progress: WriterProgress | None = None,
        deleted: str | None = None,
    ) -> None:
        """Insert or update rows by key, and delete those where the column named by ``deleted`` is true."""
        versioned = self._stamp(changes, deleted)
        if self.stored.is_full():
            self.stored.replace(
                self._live(self.stored.read(versioned.schema).union(versioned)),
                progress,
            )
        else:
            self.stored.append(versioned, progress)

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        paths = self.stored.current() or [self.stored.latest()]
        df = self.stored.spark.read.parquet(*paths)
        snapshot = self._live(df) if len(paths) > 1 else df.filter(~col("_deleted"))
        return snapshot.drop("_version", "_deleted")

    def _live(self, df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("_version"))
        )
        return (
            df.withColumn("_age", row_number)
            .filter((col("_age") == 1) & ~col("_deleted"))
            .drop("_age")
        )

    def _stamp(self, rows: DataFrame, deleted: str | None) -> DataFrame:
        flagged = (
            rows.withColumnRenamed(deleted, "_deleted")
            if deleted
            else rows.withColumn("_deleted", lit(False))
        )
        return flagged.withColumn("_version", lit(self.stored.version() + 1))


def _count_writes(parts: Sequence[Part]) -> int:
    return sum(part.writes for part in parts)
