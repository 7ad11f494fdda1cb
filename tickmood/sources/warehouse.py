"""Atomic commits of multiple Parquet tables together with job progress.

Overwriting Parquet in place exposes partial writes to readers, and a retry cannot tell what an
earlier attempt completed. A job therefore writes to a draft directory and commits by renaming it
to ``releases/<number>``. The release manifest lists the directories, from this or earlier
releases, that make up each table. Published files are never modified or deleted.

A release may have a *provisional* supplement, with results that later input could still change.
Readers see it, but the next release builds on the non-provisional one and so supersedes it.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Literal
from urllib.parse import unquote

from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract, substring
from pyspark.sql.types import StructType

from tickmood.functions.clock import MIN_TIMESTAMP
from tickmood.operators.unions import union_by_name
from tickmood.schemas import EVENT_DATE
from tickmood.scratch import scratch_folder
from tickmood.sources.files import FileSystemClient
from tickmood.threads import run_concurrently

_MANIFEST = "_manifest.json"
_MODELS = "models"
_PARTITION = "part"
_NO_PARTITION = "none"
_PROVISIONAL = "-provisional"


class MissingTableError(LookupError):
    """The table has not been published yet."""


class ConcurrentReleaseError(RuntimeError):
    """Another job published first. None of this draft's writes are visible; rerun the job."""


@dataclass(frozen=True)
class Write:
    """The rows to write to one table, with the write mode and layout.

    ``partition`` writes one directory per value. ``replace_partitions`` overwrites only the
    partitions present in ``rows``. ``rebalance`` adds a shuffle to produce fewer, larger files.
    """

    rows: DataFrame
    mode: Literal["replace", "append", "replace_partitions"] = "replace"
    partition: Column | None = None
    rebalance: bool = False


class Release:
    """A snapshot of all warehouse tables as of one commit."""

    def __init__(self, warehouse: Warehouse, number: int, manifest: dict):
        self.spark = warehouse.spark
        self.number = number
        self.progress: dict = manifest["progress"]
        self.is_provisional: bool = manifest.get("provisional", False)
        self._warehouse = warehouse
        self._tables: dict = manifest["tables"]

    @property
    def table_names(self) -> list[str]:
        """The sorted names of all tables."""
        return sorted(self._tables)

    def progress_time(self, key: str) -> datetime:
        """Return a timestamp stored in ``progress``, or ``MIN_TIMESTAMP`` if it is unset."""
        return datetime.fromisoformat(self.progress.get(key, MIN_TIMESTAMP.isoformat()))

    def has(self, name: str) -> bool:
        """Return whether the table exists in this release."""
        return name in self._tables

    def written_in(self, name: str) -> int | None:
        """Return the number of the release that last wrote the table, if any."""
        return self._tables.get(name, {}).get("release")

    def replaced_in(self, name: str) -> int:
        """Return the release number of the table's last non-append change, or 0 if none."""
        return self._tables.get(name, {}).get("replaced", 0)

    def partitions(self, name: str) -> list[str]:
        """Return the table's partition values as sorted strings."""
        return sorted(self._tables[name]["partitions"])

    def read(
        self,
        name: str,
        partitions: Iterable | None = None,
        *,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table, optionally limited to the given partitions.

        If the table is missing, return an empty DataFrame with the schema of ``like``, or raise
        ``MissingTableError`` if ``like`` is not given.
        """
        if not self.has(name):
            if like is None:
                raise MissingTableError(f"{self._warehouse.root} has no table {name}")
            return self.spark.read.schema(like.schema).parquet()
        reader = self.spark.read.schema(self._schema(name))
        return reader.parquet(*self.folders(name, partitions), recursiveFileLookup=True)

    def read_dated(self, name: str) -> DataFrame:
        """Read a table partitioned by date or a shorter period, adding ``event_date``.

        Filters on that column benefit from partition pruning.
        """
        reader = self.spark.read.schema(self._schema(name).add(_PARTITION, "string"))
        # Partitions span several release directories, which Spark treats as a conflict by default.
        reader = reader.options(
            basePath=self._warehouse.root, ignoreInvalidPartitionPaths=True
        )
        date = substring(_PARTITION, 1, len("2025-01-01")).try_cast("date")
        return (
            reader.parquet(*self.folders(name))
            .withColumn(EVENT_DATE, date)
            .drop(_PARTITION)
        )

    def folders(self, name: str, partitions: Iterable | None = None) -> list[str]:
        """Return a table's data directories, optionally limited to the given partitions."""
        stored = self._tables[name]["partitions"]
        selected = stored if partitions is None else map(str, partitions)
        entries = [
            entry for partition in selected for entry in stored.get(partition, [])
        ]
        return [
            self._locate(path)
            for entry in entries
            for path in _expand_manifest_entry(entry)
        ]

    def adopted_folders(self, name: str) -> list[str]:
        """Return the table's external directories, which were not written by any release."""
        releases_prefix = f"{self._warehouse.root}/releases/"
        return [
            path for path in self.folders(name) if not path.startswith(releases_prefix)
        ]

    def plus(self, name: str, df: DataFrame) -> DataFrame:
        """Union the table with ``df``, or return ``df`` if the table does not exist."""
        return union_by_name(self.read(name), df) if self.has(name) else df

    def model_folder(self, name: str) -> str:
        """Return the directory of the latest Spark ML model with the given name."""
        return self._locate(self.progress[_MODELS][name])

    def all_folders(self) -> list[str]:
        """Return the directories of all tables and models."""
        model_paths = [
            self.model_folder(name) for name in self.progress.get(_MODELS, {})
        ]
        return model_paths + [
            path for name in self._tables for path in self.folders(name)
        ]

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._tables[name]["schema"])

    def _locate(self, path: str) -> str:
        return (
            f"{self._warehouse.root}/{path}" if path.startswith("releases/") else path
        )


class Draft(Release):
    """An uncommitted release. Its writes are visible only to its own reads until published."""

    def __init__(self, base: Release, provisional: bool):
        manifest = {
            "tables": base._tables,
            "progress": base.progress,
            "provisional": provisional,
        }
        super().__init__(base._warehouse, base.number + (not provisional), manifest)
        self._id = uuid.uuid4().hex
        self._folder = f"{self._warehouse.root}/drafts/{self._id}"
        self._name = _release_name(self.number, provisional)
        self._unchanged = self._manifest()

    def write(self, writes: Mapping[str, Write]) -> dict[str, list[str]]:
        """Write tables as concurrent Spark jobs and return the partitions written for each.

        Each table can be written at most once per draft.
        """
        tasks = [partial(self._save, name, write) for name, write in writes.items()]
        paths_by_table = dict(zip(writes, run_concurrently(self.spark, *tasks)))
        for name, partition_paths in paths_by_table.items():
            self._record(name, writes[name], partition_paths)
        return {
            name: sorted(partition_paths)
            for name, partition_paths in paths_by_table.items()
        }

    def split(self, name: str, projections: Mapping[str, Sequence[str]]) -> None:
        """Replace a table with several column projections backed by the same files."""
        schema = self._schema(name)
        table = self._tables.pop(name)
        for view, columns in projections.items():
            fields = StructType([schema[column] for column in columns]).jsonValue()
            self._tables[view] = table | {
                "schema": fields,
                "partitions": dict(table["partitions"]),
            }

    def drop_partitions(self, name: str, partitions: Iterable[str]) -> None:
        """Drop partitions from a table, retaining their files for readers of earlier releases."""
        for partition in partitions:
            del self._tables[name]["partitions"][partition]
            self._tables[name]["replaced"] = self.number

    def save_model(self, name: str, model: MLWritable) -> None:
        """Save a Spark ML model to be published with the tables."""
        self.progress.setdefault(_MODELS, {})[name] = f"{self._name}/{name}"
        model.save(self.model_folder(name))

    def advance_time(self, key: str, timestamp: datetime) -> None:
        """Store a timestamp in ``progress`` unless a later one is already stored."""
        self.progress[key] = max(timestamp, self.progress_time(key)).isoformat()

    def unseen(self, name: str, df: DataFrame, keys: list[str]) -> Write:
        """Build an append of the rows whose keys are not yet in the table."""
        return Write(df.join(self.read(name, like=df), keys, "left_anti"), "append")

    def create(self, name: str, schema: StructType, paths: Iterable[str] = ()) -> None:
        """Create a table if it is missing, optionally registering Parquet files in place."""
        table = {
            "schema": schema.jsonValue(),
            "partitions": {_NO_PARTITION: list(paths)},
        }
        self._tables.setdefault(name, table)

    def _save(self, name: str, write: Write) -> dict[str, str]:
        """Run one write and return each written partition's path relative to this release."""
        target = f"{self._folder}/{name}"
        if write.partition is None:
            (
                write.rows.hint("rebalance") if write.rebalance else write.rows
            ).write.parquet(target)
            return {_NO_PARTITION: name}
        df = write.rows.withColumn(_PARTITION, write.partition)
        df = df.hint("rebalance", _PARTITION) if write.rebalance else df
        df.write.partitionBy(_PARTITION).parquet(target)
        subdirs = self._warehouse.files.names(f"{target}/{_PARTITION}=*")
        return {
            unquote(subdir.partition("=")[2]): f"{name}/{subdir}" for subdir in subdirs
        }

    def _record(
        self, name: str, write: Write, partition_paths: Mapping[str, str]
    ) -> None:
        is_append = write.mode == "append"
        keep_existing = write.mode != "replace" and self.has(name)
        partitions = self._tables[name]["partitions"] if keep_existing else {}
        for value, path in partition_paths.items():
            partitions[value] = self._extended(
                partitions.get(value, []) if is_append else [], path
            )
        self._tables[name] = {
            "schema": write.rows.schema.jsonValue(),
            "partitions": partitions,
            "release": self.number,
            "replaced": self.replaced_in(name) if is_append else self.number,
        }

    def _extended(self, entries: list, path: str) -> list:
        """Return the manifest entries with ``path`` added, merging consecutive releases."""
        if self.is_provisional:
            return [*entries, f"{self._name}/{path}"]
        if entries and entries[-1][1:] == [self.number - 1, path]:
            return [*entries[:-1], [entries[-1][0], self.number, path]]
        return [*entries, [self.number, self.number, path]]

    def _locate(self, path: str) -> str:
        if path.startswith(f"{self._name}/"):
            return self._folder + path.removeprefix(self._name)
        return super()._locate(path)

    def _manifest(self) -> str:
        state = {"tables": self._tables, "progress": self.progress}
        return json.dumps({"id": self._id, "provisional": self.is_provisional, **state})

    def _publish(self) -> None:
        manifest = self._manifest()
        if manifest == self._unchanged:
            return
        fs = self._warehouse.files
        target = f"{self._warehouse.root}/{self._name}"
        fs.write_text(f"{self._folder}/{_MANIFEST}", manifest)
        renamed = fs.rename(self._folder, target)
        if not renamed or fs.read_text(f"{target}/{_MANIFEST}") != manifest:
            raise ConcurrentReleaseError(f"{target} was published by another job")


class Warehouse:
    """A directory of releases. Requires a file system with atomic directory renames."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = FileSystemClient(spark, root)
        self._newest_seen = 0

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Open the warehouse at ``root``, or a new one in the session's checkpoint directory."""
        return cls(spark, root or scratch_folder(spark, "warehouse"))

    def current(self) -> Release:
        """Return the latest release. Use a single release for consistent reads across tables."""
        number = self._newest_number()
        return self._load(number, self._exists(number, provisional=True))

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest release."""
        return self.current().read(name)

    def written_files(self, name: str) -> str:
        """Return a glob for a table's data in all existing and future non-provisional releases."""
        return f"{self.root}/releases/*[0-9]/{name}"

    @contextmanager
    def drafting(self, provisional: bool = False) -> Iterator[Draft]:
        """Yield a draft based on the latest non-provisional release.

        The draft is published on exit unless the block raises or changes nothing.
        """
        draft = Draft(self._load(self._newest_number()), provisional)
        yield draft
        draft._publish()

    def publish(self, writes: Mapping[str, Write]) -> Release:
        """Write tables and publish them atomically."""
        with self.drafting() as draft:
            draft.write(writes)
        return self.current()

    def unused_folders(self, keep: int = 2) -> list[str]:
        """Return older data directories not referenced by the latest ``keep`` releases.

        They can be expired once no reader or stream is using an older release.
        """
        if keep < 1:
            raise ValueError("the newest release is always kept")
        latest = self._newest_number()
        oldest_retained = max(1, latest - keep + 1)
        referenced_paths = {
            re.sub(f"/{_PARTITION}=[^/]*$", "", path)
            for number in range(oldest_retained, latest + 1)
            for path in self._load(number).all_folders()
        }
        candidate_paths = [
            f"{self.root}/releases/{name}/{table}"
            for name in self.files.names(f"{self.root}/releases/[0-9]*")
            if int(name.removesuffix(_PROVISIONAL)) < oldest_retained
            for table in self.files.names(f"{self.root}/releases/{name}/[!_]*")
        ]
        return [path for path in candidate_paths if path not in referenced_paths]

    def _newest_number(self) -> int:
        """Find the latest release number by exponential search.

        Release numbers are contiguous, so no directory listing is needed.
        """
        number, step = self._newest_seen, 1
        while self._exists(number + step):
            number, step = number + step, 2 * step
        while step := step // 2:
            number += step * self._exists(number + step)
        self._newest_seen = number
        return number

    def _exists(self, number: int, provisional: bool = False) -> bool:
        return self.files.exists(f"{self.root}/{_release_name(number, provisional)}")

    def _load(self, number: int, provisional: bool = False) -> Release:
        if number == 0 and not provisional:
            return Release(self, 0, {"tables": {}, "progress": {}})
        text = self.files.read_text(
            f"{self.root}/{_release_name(number, provisional)}/{_MANIFEST}"
        )
        return Release(self, number, json.loads(text))


def source_release_number() -> Column:
    """Extract the number of the release that wrote each row from its source file path."""
    return regexp_extract("_metadata.file_path", r".*/releases/(\d+)/", 1).cast("long")


def _release_name(number: int, provisional: bool = False) -> str:
    return f"releases/{number:010d}{_PROVISIONAL * provisional}"


def _expand_manifest_entry(entry: str | list) -> list[str]:
    """Expand a manifest entry, either a single path or a release range, into directories."""
    if isinstance(entry, str):
        return [entry]
    first, last, path = entry
    return [f"{_release_name(number)}/{path}" for number in range(first, last + 1)]
