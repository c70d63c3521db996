"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite a table that it is reading, and a failure during an overwrite would lose the
table. Each write therefore goes to a new directory and is committed by a small manifest file that
lists the table's directories. A failure before the commit leaves the old version, and a failure
after it leaves the new one.

A table that is updated by key has a fixed set of partitions (``sections``), so an update reads and
rewrites only the partitions that contain its keys. A table supports one writer at a time, and files
are never deleted.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Literal, NamedTuple, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creasebook.operators.joins import (
    KEY_MATCH_COLUMN,
    join_lookup,
    split_by_key_bitmap,
)
from creasebook.sources.files import Location
from creasebook.sources.scratch import new_scratch_path

SaveMode = Literal["error", "ignore", "overwrite"]
Transform = Callable[[DataFrame], DataFrame]

# An append adds a directory to each partition it writes, and compacts any that has this many.
MAX_FOLDERS_PER_SECTION = 16

_VERSIONS_DIR = "_versions"
# Directories use Hive-style partition names, so Spark can read any subset of them as one table.
_WRITE, _SECTION = "table_write", "table_section"
# Rows flagged for a recheck are staged in this partition, which no manifest ever references.
_DOUBTFUL, _WAITING_SECTION = "_is_doubtful", -1


class PartitionSpec(NamedTuple):
    """Assigns rows to ``count`` partitions by ``column``.

    Ranges of ``width`` consecutive values are assigned round-robin. Without ``width``, rows are
    hash partitioned.
    """

    column: str
    count: int
    width: int | None = None

    def of_row(self) -> Column:
        key = F.col(self.column)
        range_or_hash = (
            F.call_function("div", key, F.lit(self.width))
            if self.width
            else F.xxhash64(key)
        )
        return F.pmod(F.zeroifnull(range_or_hash), F.lit(self.count))


# A task writes one file per partition it has rows for, which after a shuffle is every partition.
MATCH_PARTITIONING = PartitionSpec("match_id", count=32, width=1024)


class MicroBatch(NamedTuple):
    """Identifies a micro-batch by its stream's checkpoint ID and its batch number."""

    stream: str
    number: int


class WrittenPartitions(NamedTuple):
    """The partition spec of a table and the ``names`` of the partitions that a write produced."""

    sections: PartitionSpec | None
    names: Collection[str]


@dataclass(frozen=True)
class _TableVersion:
    number: int
    schema: dict
    partition_by: Sequence[str] = ()
    sections: Sequence | None = None
    paths: Sequence[str] = ()
    batch: Sequence | None = None

    def paths_for(
        self, keys: DataFrame, within: WrittenPartitions | None = None
    ) -> list[str]:
        """Prune the table's paths to those that may contain ``keys``.

        ``keys`` is not scanned if ``within`` gives its partitions under the same partition spec.
        """
        if not (
            self.sections
            and self.paths
            and PartitionSpec(*self.sections).column in keys.columns
        ):
            return list(self.paths)
        if within and within.sections == PartitionSpec(*self.sections):
            partition_names = within.names
        else:
            partition_ids = (
                keys.select(PartitionSpec(*self.sections).of_row()).distinct().collect()
            )
            partition_names = {
                f"{_SECTION}={partition_id}" for (partition_id,) in partition_ids
            }
        return [
            path for path in self.paths if _get_partition_name(path) in partition_names
        ]


def _get_partition_name(path: str) -> str:
    return path.partition("/")[2]


def _allow_unsorted_writes(spark: SparkSession) -> None:
    """Configure partitioned writes to avoid two sorts that would buffer a task's rows in memory.

    Each task keeps one file open per partition, and sorts only if it writes to more directories
    than ``MATCH_PARTITIONING`` has plus the staging partition. A shuffled join uses a hash join
    instead of sort-merge when its build side is small. Values already set on the session are kept.
    The settings are never restored, because a write in another thread would fail if they were reset
    between its planning and execution.
    """
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    settings = {
        "spark.sql.maxConcurrentOutputFileWriters": MATCH_PARTITIONING.count + 2,
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": advisory_size,
    }
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


class StoredTable:
    """A versioned table stored in a directory that may not exist yet.

    The first write to specify ``sections`` fixes the partition spec. A ``batch`` that is already
    committed is skipped, and a batch from a different stream raises an error.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = Location(spark, path)
        self._version: _TableVersion | None = None

    def __str__(self) -> str:
        return str(self._root)

    def exists(self) -> bool:
        return self._current() is not None

    def folders(self) -> list[str]:
        """List the subdirectories in the current version. Any others are left from earlier writes."""
        return list(self._existing().paths)

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later commits do not affect the result."""
        version = self._existing()
        return self._scan(version, version.paths)

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows that match the distinct ``keys``, joining on all of its columns."""
        version = self._existing()
        return join_lookup(
            self._scan(version, version.paths_for(keys)),
            keys,
            keys.columns,
            "left_semi",
        )

    def should_write(self, mode: SaveMode) -> bool:
        """Return whether a write with this save ``mode`` should proceed.

        If the table exists, 'error' raises, 'ignore' returns False and 'overwrite' returns True.
        """
        if mode not in get_args(SaveMode):
            raise ValueError(f"unknown mode {mode!r}")
        exists = self.exists()
        if exists and mode == "error":
            raise FileExistsError(f"table {self._root} already exists")
        return mode == "overwrite" or not exists

    def write(
        self,
        rows: DataFrame,
        mode: SaveMode = "error",
        partition_by: Sequence[str] = (),
        sections: PartitionSpec | None = None,
    ) -> None:
        """Write ``rows`` as the entire table. ``mode`` sets the behavior if it already exists."""
        if not self.should_write(mode):
            return
        base = self._current() or self._blank(rows.schema)
        if base.sections and PartitionSpec(*base.sections).column not in rows.columns:
            base = replace(base, sections=None)
        base = replace(
            base, schema=rows.schema.jsonValue(), partition_by=partition_by, paths=()
        )
        self._publish(base, [], lambda _: rows, sections)

    def append(
        self,
        rows: DataFrame,
        sections: PartitionSpec | None = None,
        batch: MicroBatch | None = None,
    ) -> None:
        base = self._current() or self._blank(rows.schema)
        self._require_shape(base, rows)
        dir_counts = Counter(map(_get_partition_name, base.paths))
        paths_to_compact = [
            path
            for path in base.paths
            if dir_counts[_get_partition_name(path)] >= MAX_FOLDERS_PER_SECTION
        ]
        self._publish(base, paths_to_compact, rows.unionByName, sections, batch)

    def rewrite(
        self,
        keys: DataFrame,
        transform: Transform,
        schema: StructType,
        sections: PartitionSpec | None = None,
        batch: MicroBatch | None = None,
        recheck: Transform | None = None,
        within: WrittenPartitions | None = None,
    ) -> WrittenPartitions:
        """Apply ``transform`` to the partitions that contain ``keys``. A new table uses ``schema``.

        If ``recheck`` is given, ``transform`` must add an ``_is_doubtful`` flag that marks the rows
        to pass through it.
        """
        base = self._current() or self._blank(schema)
        self._publish(
            base, base.paths_for(keys, within), transform, sections, batch, recheck
        )
        version = self._existing()
        partition_names = {
            _get_partition_name(path) for path in {*version.paths} - {*base.paths}
        }
        return WrittenPartitions(
            PartitionSpec(*version.sections) if version.sections else None,
            partition_names,
        )

    def replace_keys(
        self,
        keys: DataFrame,
        rows: DataFrame,
        sections: PartitionSpec | None = None,
        batch: MicroBatch | None = None,
        within: WrittenPartitions | None = None,
    ) -> None:
        """Atomically replace the stored rows that match the distinct ``keys`` with ``rows``.

        Stored rows are prefiltered with a bitmap on the first key column, so unaffected rows are
        not shuffled. Only rows the bitmap cannot resolve are anti-joined against ``keys``. If a
        write to another table has a row for every key, pass it as ``within`` to save a scan of
        ``keys``.
        """

        def replace_matching_rows(existing: DataFrame) -> DataFrame:
            marked = split_by_key_bitmap(existing, keys, keys.columns[:1]).marked
            is_replaced = F.col(KEY_MATCH_COLUMN)
            retained = marked.filter(is_replaced.isNull() | ~is_replaced)
            flagged = retained.withColumn(_DOUBTFUL, is_replaced.isNull()).drop(
                KEY_MATCH_COLUMN
            )
            return flagged.unionByName(rows.withColumn(_DOUBTFUL, F.lit(False)))

        def drop_matching_rows(unresolved: DataFrame) -> DataFrame:
            return join_lookup(unresolved, keys, keys.columns, "left_anti")

        self.rewrite(
            keys,
            replace_matching_rows,
            rows.schema,
            sections,
            batch,
            drop_matching_rows,
            within,
        )

    def upsert(
        self,
        rows: DataFrame,
        key_columns: Sequence[str],
        sections: PartitionSpec | None = None,
    ) -> None:
        """Upsert ``rows``, which must be unique on ``key_columns``, replacing rows with the same key."""
        if not (self.exists() and rows.isEmpty()):
            self.replace_keys(rows.select(*key_columns), rows, sections)

    def _scan(self, version: _TableVersion, paths: Collection[str]) -> DataFrame:
        root = str(self._root)
        schema = StructType.fromJson(version.schema)
        reader = self._spark.read.schema(schema)
        if not paths:
            return reader.parquet().limit(0)
        scan = reader.option("basePath", root).parquet(
            *(f"{root}/{path}" for path in paths)
        )
        return scan.select(*schema.names)

    def _publish(
        self,
        base: _TableVersion,
        replaced_paths: Collection[str],
        transform: Transform,
        sections: PartitionSpec | None,
        batch: MicroBatch | None = None,
        recheck: Transform | None = None,
    ) -> None:
        """Apply ``transform`` to the rows in ``replaced_paths`` and commit the output in their place."""
        if batch and base.batch:
            last_batch = MicroBatch(*base.batch)
            if batch.stream != last_batch.stream:
                raise ValueError(
                    f"{self._root} is fed by another stream, or lost its checkpoint"
                )
            if batch.number <= last_batch.number:
                return
        if sections and not base.sections:
            base, replaced_paths = replace(base, sections=sections), base.paths
        rows = transform(self._scan(base, replaced_paths))
        self._require_shape(base, rows.drop(_DOUBTFUL))

        write_dir = f"{_WRITE}=v{base.number + 1}-{uuid.uuid4().hex}"
        target = self._root / write_dir
        written_paths = [write_dir]
        if base.sections:
            written_paths = self._write_sections(base, rows, write_dir, recheck)
        else:
            if recheck:
                resolved = rows.filter(~F.col(_DOUBTFUL))
                rows = resolved.union(recheck(rows.filter(_DOUBTFUL))).drop(_DOUBTFUL)
            rows.write.partitionBy(*base.partition_by).parquet(str(target))
        paths = sorted({*base.paths, *written_paths} - {*replaced_paths})
        version = replace(
            base, number=base.number + 1, paths=paths, batch=batch or base.batch
        )
        self._version_file(version.number).create_text(json.dumps(asdict(version)))
        self._version = version

    def _write_sections(
        self,
        base: _TableVersion,
        rows: DataFrame,
        write_dir: str,
        recheck: Transform | None,
    ) -> list[str]:
        """Write ``rows`` to a new ``write_dir`` in one pass and return its partition paths.

        Flagged rows go to the staging partition, so only they are read again for ``recheck``.
        """
        target = self._root / write_dir
        partition_id = PartitionSpec(*base.sections).of_row()
        staging_partition = f"{_SECTION}={_WAITING_SECTION}"

        def append_partitioned(df: DataFrame, partition_expr: Column) -> None:
            partitioned = df.withColumn(_SECTION, partition_expr).drop(_DOUBTFUL)
            _allow_unsorted_writes(partitioned.sparkSession)
            writer = partitioned.write.mode("append").partitionBy(
                _SECTION, *base.partition_by
            )
            writer.parquet(str(target))

        if recheck:
            append_partitioned(
                rows, F.when(F.col(_DOUBTFUL), _WAITING_SECTION).otherwise(partition_id)
            )
            if (target / staging_partition).exists():
                append_partitioned(
                    recheck(self._scan(base, [f"{write_dir}/{staging_partition}"])),
                    partition_id,
                )
        else:
            append_partitioned(rows, partition_id)
        partition_names = {
            name for name in target.names() if name.startswith(_SECTION)
        } - {staging_partition}
        return [f"{write_dir}/{name}" for name in partition_names]

    def _require_shape(self, version: _TableVersion, rows: DataFrame) -> None:
        schema = StructType.fromJson(version.schema)
        if dict(rows.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise ValueError(
                f"{self._root} holds {schema.simpleString()}, not {rows.dtypes}"
            )

    def _blank(self, schema: StructType) -> _TableVersion:
        if any(
            not name.startswith((_WRITE, _VERSIONS_DIR)) for name in self._root.names()
        ):
            raise FileExistsError(f"{self._root} already holds other files")
        return _TableVersion(0, schema.jsonValue())

    def _existing(self) -> _TableVersion:
        version = self._current()
        if version is None:
            raise FileNotFoundError(f"there is no table at {self._root}")
        return version

    def _current(self) -> _TableVersion | None:
        if (
            self._version is None
            or self._version_file(self._version.number + 1).exists()
        ):
            file_names = (self._root / _VERSIONS_DIR).names()
            version_numbers = [
                int(name.removesuffix(".json"))
                for name in file_names
                if name.endswith(".json")
            ]
            if version_numbers:
                self._version = _TableVersion(
                    **json.loads(self._version_file(max(version_numbers)).read_text())
                )
        return self._version

    def _version_file(self, version_number: int) -> Location:
        return self._root / f"{_VERSIONS_DIR}/{version_number:010d}.json"


class Warehouse:
    """A directory of stored tables, accessed by name: ``warehouse["deliveries"].read()``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._tables: dict[str, StoredTable] = {}

    @classmethod
    def for_job(
        cls, spark: SparkSession, job_name: str, folder: str | None = None
    ) -> "Warehouse":
        """Return the warehouse in ``folder``, or by default a new one in the shared checkpoint directory."""
        return cls(spark, folder or new_scratch_path(spark, job_name))

    def __getitem__(self, name: str) -> StoredTable:
        if name not in self._tables:
            self._tables[name] = StoredTable(self.spark, f"{self.folder}/{name}")
        return self._tables[name]

    def claim(self, arguments: dict) -> None:
        """Record the run's arguments. Raise if resuming with different ones, which would mix results."""
        arguments_file = Location(self.spark, self.folder) / "_arguments.json"
        if not arguments_file.exists():
            arguments_file.create_text(json.dumps(arguments))
        elif (saved_arguments := json.loads(arguments_file.read_text())) != arguments:
            raise FileExistsError(
                f"{self.folder} holds a run with the arguments {saved_arguments}"
            )

    def register_views(self) -> None:
        """Register the current snapshot of each table as a temporary view with the same name."""
        for name in Location(self.spark, self.folder).names():
            if name.isidentifier() and self[name].exists():
                self[name].read().createOrReplaceTempView(name)


def save_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: SaveMode = "error",
) -> None:
    """Save ``rows`` as a stored table. By default, raise if the table already exists."""
    StoredTable(rows.sparkSession, path).write(rows, mode, partition_by)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table, or any plain Parquet file or directory."""
    table = StoredTable(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)
