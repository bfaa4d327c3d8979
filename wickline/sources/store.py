"""Parquet tables under one root directory, with atomic multi-table commits.

Spark's ``overwrite`` mode deletes a table before writing the new one, so a job that fails midway
leaves nothing to read. A ``Store`` writes every change to a new directory and then publishes a
small JSON manifest that lists the active directories::

    <root>/<table>/<write id>/[part=<label>/]*.parquet
    <root>/commits/0000000007.json

Committed data is never deleted or modified in place. A store supports one writer at a time.
"""

import copy
import hashlib
import itertools
import json
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from wickline.sources.filesystem import Folder

_UNPARTITIONED = "all"
_APPENDED = "appended"

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_listing_lock = threading.Lock()


class Store:
    """A view of the latest commit under ``root``, plus this instance's uncommitted changes.

    A table consists of labelled partitions, such as one per week. ``notes`` holds small JSON
    metadata values that are committed with the tables.

    A job that writes each table once may pass ``recipe``, an idempotency key that identifies all
    its inputs and settings. Directory names are then derived from the key, and a directory that an
    earlier run completed is reused, committed or not. Reruns therefore leave one complete copy.
    """

    def __init__(
        self, spark: SparkSession, root: str, recipe: str | None = None
    ) -> None:
        self.spark = spark
        self._recipe = recipe
        self.root = str(root).rstrip("/")
        self._commits = Folder(spark, f"{self.root}/commits")
        latest_commit = self._commits.last_name("*.json")
        manifest = (
            json.loads(self._commits.read_text(latest_commit)) if latest_commit else {}
        )
        self.version: int = manifest.get("version", 0)
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})
        self._uncommitted: dict[str, str] = {}

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def parts(self, table: str) -> list[str]:
        """Return a table's sorted partition labels, or an empty list if it does not exist."""
        return sorted(self._tables[table]["parts"]) if table in self else []

    def paths(self, table: str, partitions: Iterable[str] | None = None) -> list[str]:
        """Return a table's Parquet directories, or those of the given partitions that exist."""
        if table not in self:
            raise KeyError(f"the store at {self.root} has no table {table!r}")
        partition_dirs = self._tables[table]["parts"]
        labels = (
            partition_dirs
            if partitions is None
            else partition_dirs.keys() & set(partitions)
        )
        return [f"{self.root}/{partition_dirs[label]}" for label in sorted(labels)]

    def read(self, table: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a table. Partitions that are not requested are pruned before file listing."""
        paths = self.paths(table, partitions)
        schema = StructType.fromJson(self._tables[table]["schema"])
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        with _limit_listing_parallelism(self.spark):
            return reader.parquet(*paths)

    def get(self, table: str) -> DataFrame | None:
        """Read a table, or return None if it does not exist."""
        return self.read(table) if table in self else None

    def snapshot(self) -> "Store":
        """Return a snapshot for reading, unaffected by later changes to this instance."""
        snapshot = copy.copy(self)
        snapshot._tables, snapshot._uncommitted = copy.deepcopy(self._tables), {}
        return snapshot

    def unused_paths(self) -> list[str]:
        """List old commits and superseded or uncommitted directories for a retention job to delete.

        They are safe to remove once no writer is running and no reader has an older commit open.
        """
        active_paths = {path for table in self._tables for path in self.paths(table)}
        unused = [
            f"{self._commits.location}/{name}"
            for name in self._commits.names("*.json")[:-1]
        ]
        for name in Folder(self.spark, self.root).names():
            for write_id in Folder(self.spark, f"{self.root}/{name}").names(
                "[0-9a-f]" * 32
            ):
                write_dir = f"{self.root}/{name}/{write_id}"
                partition_dirs = {
                    f"{write_dir}/{part}"
                    for part in Folder(self.spark, write_dir).names("part=*")
                }
                unused += sorted(
                    (partition_dirs if partition_dirs & active_paths else {write_dir})
                    - active_paths
                )
        return unused

    def declare(self, table: str, schema: StructType) -> None:
        """Register a table's schema so that it can be read before it has rows."""
        self._register(table, schema, {})

    def replace(
        self, table: str, df: DataFrame, write_fn: Callable[[str], None] | None = None
    ) -> None:
        """Overwrite the table with ``df``. ``write_fn`` overrides the default Parquet writer."""
        self.forget(table)
        self._register(
            table,
            df.schema,
            {_UNPARTITIONED: self._write(table, write_fn or df.write.parquet)},
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to the table as a new partition."""
        self.put(table, _new_label(_APPENDED), df)

    def put(self, table: str, label: str, df: DataFrame) -> None:
        """Create or overwrite the partition ``label`` with ``df``."""
        self._register(table, df.schema, {label: self._write(table, df.write.parquet)})

    def put_parts(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column,
        sort_by: Sequence[str] = (),
        *,
        rebalance: bool = True,
    ) -> list[str]:
        """Overwrite the partitions that ``partition_expr`` assigns rows to; return their labels.

        Labels must have low cardinality and contain only letters, digits and dashes. Rows are
        rebalanced, so a small partition becomes one file and a large one is written by many tasks.
        Pass ``rebalance=False`` to skip that shuffle if rows are already clustered by partition.
        """
        partition_dirs = self._write_by_part(
            table, _partition_and_sort(df, partition_expr, sort_by, rebalance)
        )
        self._register(table, df.schema, partition_dirs)
        return sorted(partition_dirs)

    def extend_parts(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column,
        sort_by: Sequence[str] = (),
        *,
        rebalance: bool = True,
    ) -> None:
        """Append ``df`` to the table's last ``put_parts`` write, which must be uncommitted."""
        if self._recipe or table not in self._uncommitted:
            raise ValueError(
                f"the table {table!r} has no parts that are still being written"
            )
        write_dir = self._uncommitted[table]
        writer = _partition_writer(
            _partition_and_sort(df, partition_expr, sort_by, rebalance)
        ).mode("append")
        writer.parquet(f"{self.root}/{write_dir}")
        self._register(table, df.schema, self._parts_in(write_dir))

    def route(
        self,
        df: DataFrame,
        table: Column,
        columns_by_table: Mapping[str, Sequence[str]],
        *,
        replace: bool = False,
    ) -> str:
        """Append each row to the table named by the ``table`` expression, in a single pass.

        ``columns_by_table`` lists each target table's columns. With ``replace``, the target tables
        are overwritten. Returns the label of the new partitions.
        """
        table_dirs = self._write_by_part(
            "-".join(columns_by_table), df.withColumn("part", table)
        )
        label = _new_label(_APPENDED)
        for name, columns in columns_by_table.items():
            if replace:
                self.forget(name)
            schema = StructType([df.schema[column] for column in columns])
            self._register(
                name, schema, {label: table_dirs[name]} if name in table_dirs else {}
            )
        return label

    def forget(self, table: str, partitions: Iterable[str] | None = None) -> None:
        """Drop the given partitions (default: all) from a table without deleting their files."""
        for label in set(self.parts(table) if partitions is None else partitions) & set(
            self.parts(table)
        ):
            del self._tables[table]["parts"][label]

    def compact(self, threshold: int = 100) -> None:
        """Compact each table's appended partitions into one if there are at least ``threshold``."""
        for table in self:
            appended_labels = [
                label for label in self.parts(table) if label.startswith(_APPENDED)
            ]
            if len(appended_labels) >= threshold:
                df = self.read(table, appended_labels).hint("rebalance")
                self.put(table, _new_label("compacted"), df)
                self.forget(table, appended_labels)

    def commit(self) -> None:
        """Commit all changes atomically. Fails if another writer has committed in the meantime."""
        manifest = {
            "version": self.version + 1,
            "notes": self.notes,
            "tables": self._tables,
        }
        self._commits.publish_text(
            f"{self.version + 1:010d}.json", json.dumps(manifest)
        )
        self.version += 1
        self._uncommitted.clear()

    def _write_by_part(self, name: str, df: DataFrame) -> dict[str, str]:
        """Write ``df`` partitioned by ``part`` and return the directory of each partition."""
        write_dir = self._write(name, _partition_writer(df).parquet)
        self._uncommitted[name] = write_dir
        return self._parts_in(write_dir)

    def _parts_in(self, write_dir: str) -> dict[str, str]:
        dir_names = Folder(self.spark, f"{self.root}/{write_dir}").names("part=*")
        return {part.removeprefix("part="): f"{write_dir}/{part}" for part in dir_names}

    def _write(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Write a new directory under ``name``, or reuse a completed one for this key; return it."""
        key = self._recipe or uuid.uuid4().hex
        for attempt in itertools.count():
            write_dir = (
                f"{name}/{hashlib.sha256(f'{key} {attempt}'.encode()).hexdigest()[:32]}"
            )
            target = Folder(self.spark, f"{self.root}/{write_dir}")
            if not target.exists():
                write_fn(target.location)
                return write_dir
            if target.last_name("_SUCCESS"):
                return write_dir

    def _register(
        self, table: str, schema: StructType, partition_dirs: Mapping[str, str]
    ) -> None:
        existing_dirs = self._tables.get(table, {}).get("parts", {})
        self._tables[table] = {
            "schema": schema.jsonValue(),
            "parts": {**existing_dirs, **partition_dirs},
        }


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """List files with one task per core instead of per directory, unless already configured."""
    with _listing_lock:
        if is_unset := spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
            spark.conf.set(
                _LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism
            )
        try:
            yield
        finally:
            if is_unset:
                spark.conf.unset(_LISTING_PARALLELISM_KEY)


def _partition_and_sort(
    df: DataFrame,
    partition_expr: Column,
    sort_by: Sequence[str],
    rebalance: bool = True,
) -> DataFrame:
    labelled_df = df.withColumn("part", partition_expr.cast("string"))
    partitioned_df = labelled_df.hint("rebalance", "part") if rebalance else labelled_df
    return partitioned_df.sortWithinPartitions("part", *sort_by)


def _partition_writer(df: DataFrame) -> DataFrameWriter:
    """Return a partitioned writer that skips dictionary encoding for doubles, which rarely repeat."""
    double_columns = (name for name, dtype in df.dtypes if dtype == "double")
    encoding_options = {
        f"parquet.enable.dictionary#{name}": "false" for name in double_columns
    }
    return df.write.options(**encoding_options).partitionBy("part")


def _new_label(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"
