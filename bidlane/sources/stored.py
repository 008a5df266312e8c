"""Versioned storage with atomic overwrites and appends, so a job can fail at any point and be safely rerun.

Spark's overwrite mode deletes a table before writing its replacement, and its append mode is not idempotent.
Here every write goes to a new folder and is then committed by a small numbered manifest under `commits/`, which
lists the folders in that version. Readers use the latest manifest. Concurrent writers are not supported.
"""

import time
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from bidlane.sources.buckets import Buckets
from bidlane.sources.folders import Folder, ManagedFolder

COMPACTED_PARTS = 8

# How long a writer retains superseded data, so that in-flight reads can finish.
RETENTION_CONFIG_KEY = "spark.bidlane.retentionHours"
DEFAULT_RETENTION_HOURS = 24

_PARTITION = "partition"


class LoadId(NamedTuple):
    """Idempotency key for a load. A stream uses a fixed `name`, with the micro-batch ID as `number`."""

    name: str
    number: int = 0


class _VersionedStore:
    def __init__(self, folder: Folder):
        self.folder = folder
        self._commits = folder / "commits"

    def exists(self) -> bool:
        return bool(self._commits.names())

    def version(self) -> int:
        """Return the number of commits so far."""
        return self._newest().get("version", 0)

    def outdated_folders(self) -> list[str]:
        """List the folders not referenced by the latest manifest. They are safe to delete while no job is running."""
        referenced = {"commits", *_get_folder_names(self._newest().get("parts", []))}
        return [
            self.folder.path_of(name)
            for name in self.folder.names()
            if name not in referenced
        ]

    def _newest(self) -> dict:
        """Return the latest manifest, or an empty dict if there are no commits."""
        names = self._commits.names()
        return self._commits.read_json(names[-1]) if names else {}

    def _required(self) -> dict:
        manifest = self._newest()
        if not manifest:
            raise FileNotFoundError(f"Nothing has been stored in {self.folder.path}")
        return manifest

    def _commit(self, prev_manifest: dict, **fields) -> None:
        version = prev_manifest.get("version", 0) + 1
        self._commits.create_json(f"{version:012}.json", {"version": version, **fields})


class Publication(_VersionedStore):
    """A set of files published atomically, such as a model or the outputs of one run."""

    @contextmanager
    def publish(self) -> Iterator[Folder]:
        """Yield a staging folder and commit it as the current version only if the block succeeds."""
        prev_manifest = self._newest()
        staging_folder = ManagedFolder(self.folder, "version")
        try:
            yield staging_folder
        except BaseException:
            staging_folder.remove()
            raise
        self._commit(prev_manifest, parts=[("", staging_folder.name)])

    def current(self) -> Folder:
        (name,) = _get_folder_names(self._required()["parts"])
        return self.folder / name


class StoredTable(_VersionedStore):
    """A versioned Parquet table, optionally partitioned by a non-null, low-cardinality column such as month."""

    def __init__(self, folder: Folder, partition_by: str | None = None):
        super().__init__(folder)
        self.partition_by = partition_by
        self._last_needed: dict[ManagedFolder, float] = {}

    def create(self, ddl: str) -> None:
        """Create an empty table with the given DDL schema if the table does not exist."""
        if not self.exists():
            self._commit(
                {}, schema=StructType.fromDDL(ddl).jsonValue(), parts=[], loads={}
            )

    def is_empty(self) -> bool:
        """Return True if no data has been written yet."""
        return not self._newest().get("parts")

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given partitions."""
        manifest = self._required()
        paths = [
            path
            for partition, path in manifest["parts"]
            if partitions is None or partition in partitions
        ]
        if manifest.get("buckets") and paths:
            return Buckets(*manifest["buckets"]).read(
                self.folder / paths[0], StructType.fromJson(manifest["schema"])
            )
        return self._read_paths(paths)

    def buckets(self) -> Buckets | None:
        """Return the bucket spec passed to `replace`. Any subsequent write resets it."""
        bucket_spec = self._newest().get("buckets")
        return bucket_spec and Buckets(*bucket_spec)

    def has_load(self, load_id: LoadId) -> bool:
        return self._newest().get("loads", {}).get(load_id.name, -1) >= load_id.number

    def origin(self) -> str | None:
        """Return the identifier of the table's source data, if one was passed to `replace`."""
        return self._newest().get("origin")

    def partitions(self) -> set[str]:
        return {partition for partition, _ in self._required()["parts"]}

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in `df`, as strings."""
        return {
            value
            for (value,) in df.select(col(self.partition_by).cast("string"))
            .distinct()
            .collect()
        }

    def replace(
        self, df: DataFrame, origin: str | None = None, buckets: Buckets | None = None
    ) -> DataFrame:
        """Overwrite the table with `df` and return the new snapshot. Only unpartitioned tables support `buckets`."""
        self._write(df, lambda *_: True, origin=origin, buckets=buckets)
        return self.read()

    def append(self, df: DataFrame, load_id: LoadId | None = None) -> None:
        """Append `df`. No-op if `load_id` has already been committed."""
        self._write(df, lambda *_: False, load_id)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str], load_id: LoadId | None = None
    ) -> None:
        """Overwrite the given partitions with `df`. No-op if `load_id` has already been committed."""
        self._write(df, lambda partition, _: partition in partitions, load_id)

    def compact(
        self, combine: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Run tiered compaction on each partition, applying `combine` to the merged rows.

        Once a generation has at least `COMPACTED_PARTS` parts, they are merged into one part of the next generation.
        Calling this after every append keeps the part count and write amplification logarithmic in the append count.
        """
        while True:
            parts = self._required()["parts"]
            part_counts = Counter(
                (_get_compaction_generation(path), partition)
                for partition, path in parts
            )
            eligible_groups = {
                group
                for group, count in part_counts.items()
                if count >= COMPACTED_PARTS
            }
            if not eligible_groups:
                return
            generation, _ = min(eligible_groups)
            target_partitions = {
                partition for gen, partition in eligible_groups if gen == generation
            }
            input_paths = {
                path
                for partition, path in parts
                if partition in target_partitions
                and _get_compaction_generation(path) == generation
            }
            compacted_df = combine(self._read_paths(input_paths)).hint(
                "rebalance", *filter(None, [self.partition_by])
            )
            self._write(
                compacted_df,
                lambda _, path: path in input_paths,
                generation=generation + 1,
                origin=self.origin(),
            )

    def _read_paths(self, paths: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(self._required()["schema"])
        return self.folder.spark.read.schema(schema).parquet(
            *map(self.folder.path_of, paths)
        )

    def _write(
        self,
        df: DataFrame,
        should_replace: Callable[[str, str], bool],
        load_id: LoadId | None = None,
        generation: int = 0,
        origin: str | None = None,
        buckets: Buckets | None = None,
    ) -> None:
        if load_id and self.has_load(load_id):
            return
        prev_manifest = self._newest()
        old_parts = prev_manifest.get("parts", [])
        if not self.partition_by and any(partition for partition, _ in old_parts):
            raise ValueError(
                f"{self.folder.path} is divided into partitions; writing to it needs partition_by"
            )
        parts = [
            part for part in old_parts if not should_replace(*part)
        ] + self._write_parts(df, generation, buckets)
        loads = prev_manifest.get("loads", {}) | (
            {load_id.name: load_id.number} if load_id else {}
        )
        if load_id or parts != prev_manifest.get("parts"):
            schema = df.schema.jsonValue()
            self._commit(
                prev_manifest,
                schema=schema,
                parts=parts,
                loads=loads,
                origin=origin,
                buckets=buckets,
            )
        self._remove_own_folders_outside(old_parts + parts)

    def _write_parts(
        self, df: DataFrame, generation: int, buckets: Buckets | None
    ) -> list[tuple[str, str]]:
        """Write `df` to a new folder and return (partition value, path relative to the table root) pairs."""
        data_folder = ManagedFolder(self.folder, f"data{generation or ''}")
        self._last_needed[data_folder] = time.monotonic()
        if buckets:
            buckets.write(df, data_folder)
            return [("", data_folder.name)]
        if not self.partition_by:
            df.write.mode("append").parquet(data_folder.path)
            return [("", data_folder.name)]
        partitioned_df = df.withColumn(
            _PARTITION, col(self.partition_by).cast("string")
        )
        partitioned_df.write.mode("append").partitionBy(_PARTITION).parquet(
            data_folder.path
        )
        if not (partition_dirs := data_folder.names()):
            data_folder.remove()
        return [
            (unquote(name.removeprefix(f"{_PARTITION}=")), f"{data_folder.name}/{name}")
            for name in partition_dirs
        ]

    def _remove_own_folders_outside(self, parts: list) -> None:
        """Delete this writer's folders that `parts` does not reference, once their retention period has expired.

        This limits storage growth for long-running writers. Data written by other runs is never deleted.
        """
        referenced = _get_folder_names(parts)
        now = time.monotonic()
        retention_seconds = 3600 * float(
            self.folder.spark.conf.get(
                RETENTION_CONFIG_KEY, str(DEFAULT_RETENTION_HOURS)
            )
        )
        for data_folder, last_referenced_at in list(self._last_needed.items()):
            if data_folder.name in referenced:
                self._last_needed[data_folder] = now
            elif now - last_referenced_at >= retention_seconds:
                data_folder.remove()
                del self._last_needed[data_folder]


def _get_compaction_generation(path: str) -> int:
    """Parse a part's generation (the number of times its rows have been compacted) from its folder name."""
    return int(path.split("-")[0].removeprefix("data") or 0)


def _get_folder_names(parts: list) -> set[str]:
    return {path.split("/")[0] for _, path in parts}
