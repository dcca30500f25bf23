"""Versioned Parquet tables that support in-place updates and safe retries after a failure.

Spark's overwrite mode deletes before it writes, so a job that fails midway loses rows. Here each
write goes to a new folder and is committed by publishing a numbered manifest of the active folders.
Nothing is deleted; `unused_folders` lists what a retention policy can remove. Each table supports
only a single writer.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from gammatlas.functions.numeric import all_of
from gammatlas.session import defaults
from gammatlas.sources import files

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Number of appended folders in one partition and tier that triggers compaction into the next tier.
FOLDERS_PER_MERGE = 4

# Opening files dominates the cost of a small write, so spread even small writes across tasks.
_SMALL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"}


class VersionedTable:
    """A table at `path`, optionally partitioned by one low-cardinality date or integer column.

    Write methods take an optional `version`, such as a micro-batch number. Checking `has` before
    writing that version gives exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self._spark = spark
        self._data = files.join(path, "data")
        self._log = files.join(path, "_versions")
        self._published: tuple[int, dict] | None = None
        self.partition_by = partition_by

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if there is none."""
        if self._published:
            return self._published[0]
        names = files.list_names(self._spark, self._log)
        versions = (
            name.removesuffix(".json") for name in names if name.endswith(".json")
        )
        return max(map(int, versions), default=-1)

    def has(self, version: int = 0) -> bool:
        """Return whether the table has reached `version`; by default, whether it exists."""
        return self.version >= version

    def create(self, schema: StructType) -> None:
        """Create an empty table at version 0 if it does not already exist."""
        if not self.has():
            self._publish(0, schema, [])

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the current version, optionally restricted to the given partition values."""
        state = self._state()
        if state["schema"] is None:
            raise FileNotFoundError(f"no table version in {self._log}")
        schema = StructType.fromJson(state["schema"])
        folders = (
            state["folders"]
            if partitions is None
            else self._among(state["folders"], partitions)
        )
        if not folders:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self._spark.range(0).select(*null_columns).limit(0)
        return self._read_folders(folders, schema)

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct partition values in `df`."""
        return [row[0] for row in df.select(self.partition_by).distinct().collect()]

    def replace(
        self,
        df: DataFrame,
        partitions: Collection | None = None,
        version: int | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with `df`."""
        active = self._state()["folders"]
        replaced = active if partitions is None else self._among(active, partitions)
        folders = sorted(set(active) - set(replaced)) + self._write(df)
        self._publish(version, df.schema, folders)

    def append(
        self,
        df: DataFrame,
        version: int | None = None,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append `df` to the table and run tiered compaction to limit small files.

        After n appends a partition has O(log n) folders, and a row has been rewritten O(log n)
        times. `condense` is applied to the rows being compacted and may reduce them.
        """
        folders = self._state()["folders"] + self._write(df, "t0")
        for tier in count():
            tier_folders = [
                folder for folder in folders if folder.startswith(f"commit=t{tier}-")
            ]
            folder_counts = Counter(folder.partition("/")[2] for folder in tier_folders)
            to_compact = [
                folder
                for folder in tier_folders
                if folder_counts[folder.partition("/")[2]] >= FOLDERS_PER_MERGE
            ]
            if not to_compact:
                break
            compacted = self._write(
                condense(self._read_folders(to_compact, df.schema)), f"t{tier + 1}"
            )
            folders = sorted(set(folders) - set(to_compact)) + compacted
        self._publish(version, df.schema, folders)

    def append_new(
        self, df: DataFrame, key: Sequence[str], version: int | None = None
    ) -> None:
        """Append rows whose key is not already in their partition, using null-safe comparison."""
        if self.has():
            df = _anti_join(df, self.read(self._touched_by(df)), key)
        self.append(df, version)

    def upsert(
        self, df: DataFrame, key: Sequence[str], version: int | None = None
    ) -> None:
        """Upsert `df` by `key`, rewriting only the affected partitions."""
        if not self.has():
            return self.append(df, version)
        affected_partitions = self._touched_by(df)
        unchanged_df = _anti_join(self.read(affected_partitions), df, key)
        self.replace(unchanged_df.unionByName(df), affected_partitions, version)

    def unused_folders(self) -> list[str]:
        """List the replaced or uncommitted folders that the current version does not reference."""
        commits = files.list_names(self._spark, self._data)
        written = {folder for commit in commits for folder in self._folders_of(commit)}
        unused = written - set(self._state()["folders"])
        return [files.join(self._data, folder) for folder in sorted(unused)]

    def _touched_by(self, df: DataFrame) -> list | None:
        return self.partitions_of(df) if self.partition_by else None

    def _read_folders(self, folders: list[str], schema: StructType) -> DataFrame:
        reader = self._spark.read.schema(schema).option("basePath", self._data)
        df = reader.parquet(*(files.join(self._data, folder) for folder in folders))
        return df.select(*schema.names)

    def _write(self, df: DataFrame, tier: str = "whole") -> list[str]:
        commit = f"commit={tier}-{uuid.uuid4().hex}"
        if self.partition_by:
            # Rebalancing coalesces a small partition into one file and splits a skewed one.
            writer = df.hint("rebalance", self.partition_by).write.partitionBy(
                self.partition_by
            )
        else:
            writer = df.write
        with defaults(df.sparkSession, _SMALL_WRITE_CONF):
            writer.parquet(files.join(self._data, commit))
        return self._folders_of(commit)

    def _folders_of(self, commit: str) -> list[str]:
        names = files.list_names(self._spark, files.join(self._data, commit))
        if any(name.endswith(".parquet") for name in names):
            return [commit]
        return [f"{commit}/{name}" for name in names if "=" in name]

    def _publish(
        self, version: int | None, schema: StructType, folders: list[str]
    ) -> None:
        version = self.version + 1 if version is None else version
        state = {"schema": schema.jsonValue(), "folders": folders}
        # With a single writer, the state can be cached. Clear it first so that a failed publish
        # forces the versions to be listed again.
        self._published = None
        files.publish_text(self._spark, self._state_file(version), json.dumps(state))
        self._published = version, state

    def _state(self) -> dict:
        if self._published:
            return self._published[1]
        version = self.version
        if version < 0:
            return {"schema": None, "folders": []}
        return json.loads(files.read_text(self._spark, self._state_file(version)))

    def _state_file(self, version: int) -> str:
        return files.join(self._log, f"{version:012d}.json")

    @staticmethod
    def _among(folders: list[str], partitions: Collection) -> list[str]:
        partition_values = {
            _NULL_PARTITION if value is None else str(value) for value in partitions
        }
        return [
            folder
            for folder in folders
            if folder.rpartition("=")[2] in partition_values
        ]


def _anti_join(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    right_keys = right_df.select(*(col(name).alias(f"taken_{name}") for name in key))
    join_condition = all_of(col(name).eqNullSafe(col(f"taken_{name}")) for name in key)
    return left_df.join(right_keys, join_condition, "left_anti")
