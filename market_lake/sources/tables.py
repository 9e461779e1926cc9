"""Partitioned Parquet tables with atomic commits, so a failed job never exposes a partial write.

Spark's overwrite mode deletes a table before the new one is complete, and can't read the data it
is replacing. Here every write goes to a new directory and is committed by a small manifest file.
Spark handles partition discovery and pruning; only lookups by a string column list explicit paths.

Updates are merge-on-read: they append only the new rows and the keys they replace, and reads return
the latest write per key. Nothing is modified or deleted in place. Concurrent writers are unsupported.
"""

import json
import time
from bisect import bisect
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    year,
)
from pyspark.sql.types import StructType

from market_lake.execution import (
    materialize,
    run_concurrently,
    scratch_scope,
    with_scaled_parallelism,
)
from market_lake.operators.relational import (
    quoted,
    null_safe_semi_join,
    null_safe_anti_join,
    union_all,
)
from market_lake.schemas import INTEGER, LONG
from market_lake.storage import Folder

# Optional columns visible to merges but hidden from readers: the state needed to resolve conflicts
# with later rows, and a flag for rows that are stored only for conflict resolution.
MERGE_STATE = "_merge_state"
WITHHELD = "_withheld"

# Optional, non-persisted column holding the partition value when each task's rows are already
# sorted by it. Recomputing the value would make Spark sort them again.
SORTED_PARTITION = "_sorted_partition"

_WRITE_ID_COLUMN = "write_id"
_DATA_PREFIX = "data-"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TableExistsError(FileExistsError):
    """Raised when writing to an existing table without ``overwrite``."""


class MissingTableError(FileNotFoundError):
    """Raised when reading a table that has not been written yet."""


class Partitioning(NamedTuple):
    """Partition spec: by a string column or, with ``by_year``, by the ``year`` of a date column.

    Partition paths don't distinguish null from an empty string, so both are read back as empty.
    """

    column: str
    by_year: bool = False

    @property
    def name(self) -> str:
        """The name of the partition column."""
        return "year" if self.by_year else self.column

    def value(self) -> Column:
        """Return the expression that computes a row's partition value."""
        return year(self.column) if self.by_year else col(self.column)


class _TableManifest(NamedTuple):
    folder: str
    schema: StructType
    partitioning: Partitioning | None
    writes: list[int]
    key: list[str]


@dataclass(frozen=True)
class Table:
    """A Parquet table at ``path``. ``partitioning`` takes effect on each full write.

    Spark picks broadcast joins by on-disk size. Disable ``broadcast`` for tables with row-level
    updates or whole documents, whose keys or rows are far larger than that size suggests.
    Disable ``rebalance`` when the input is already clustered by a string partition column.
    """

    spark: SparkSession
    path: str
    partitioning: Partitioning | None = None
    broadcast: bool = True
    rebalance: bool = True

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._has_pointer(1)

    def read(self, with_year: bool = False) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame.

        Set ``with_year`` to include the partition column of a table partitioned by year.
        """
        return _visible(self._stored(with_year=with_year))

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read all rows of the partitions that may contain the keys in ``keys_df``."""
        return _visible(self._stored(keys_df))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df`` on all of its columns, using null-safe equality."""
        return null_safe_semi_join(self.read_around(keys_df), keys_df)

    def location(self) -> str:
        """Return the path for plain Parquet readers. It includes replaced rows until ``compact``."""
        return f"{self.path}/{self._current().folder}/rows"

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if none exists, so it can be read before the first rows arrive."""
        if not self.exists():
            manifest = self._new_pointer(schema)
            Folder(self.spark, f"{self.path}/{manifest.folder}/rows").create()
            self._point(self._latest_number() + 1, manifest)

    def write(self, rows: DataFrame, overwrite: bool = False) -> None:
        """Write ``rows`` as the full contents of the table."""
        if not overwrite and self.exists():
            raise TableExistsError(f"{self.path} already holds a table")
        self._commit(self._new_pointer(rows.drop(SORTED_PARTITION).schema), rows)

    def publish(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and read it back."""
        self.write(rows, overwrite=True)
        return self.read()

    def compact(self) -> None:
        """Rewrite an updated table into fewer files, dropping replaced rows."""
        manifest = self._current()
        if len(manifest.writes) > 1:
            Table(self.spark, self.path, manifest.partitioning).publish(self._stored())

    @scratch_scope()
    def add_new(self, rows: DataFrame, near: Sequence[str] = ()) -> None:
        """Append the distinct rows that aren't already in the table. New columns are allowed.

        With ``near``, deduplicate only against existing rows that match the input on those columns.
        """
        if not self.exists():
            self.write(rows.distinct())
            return
        existing_df = (
            self.lookup(materialize(rows.select(*near).distinct()))
            if near
            else self.read()
        )
        aligned_input_df = union_all([existing_df.limit(0), rows])
        aligned_existing_df = union_all([aligned_input_df.limit(0), existing_df])
        if self.broadcast:
            new_df = aligned_input_df.subtract(aligned_existing_df)
        else:
            new_df = null_safe_anti_join(
                aligned_input_df, aligned_existing_df.hint("merge")
            ).distinct()
        self._commit(self._current(), new_df)

    @scratch_scope()
    def merge(
        self,
        rows: DataFrame,
        resolve: Callable[[DataFrame], DataFrame],
        key: Sequence[str],
    ) -> None:
        """Upsert ``rows`` by ``key``, applying ``resolve`` to them and the matching existing rows.

        The merge is idempotent as long as ``resolve`` removes duplicates.
        """
        if not self.exists():
            self.write(resolve(rows))
            return
        keys_df = materialize(rows.select(*key).distinct())
        matched_df = null_safe_semi_join(self._stored(keys_df), keys_df)
        self.replace_keys(keys_df, resolve(union_all([matched_df, rows])))

    def replace_keys(self, keys_df: DataFrame, rows: DataFrame) -> None:
        """Replace the rows matching ``keys_df`` with ``rows``: an atomic insert, update and delete.

        Every row's key must be in ``keys_df``. Keys with no replacement rows are deleted.
        """
        if not self.exists():
            self.write(rows)
            return
        manifest = self._current()
        if manifest.key not in ([], keys_df.columns):
            raise ValueError(
                f"{self.path} is updated by {manifest.key}, not by {keys_df.columns}"
            )
        self._commit(manifest._replace(key=keys_df.columns), rows, keys_df)

    def superseded_folders(self) -> list[str]:
        """List the data directories of earlier full writes, for a retention policy to remove.

        Call only while no job is writing the table: an in-progress write looks like an orphaned one.
        """
        names = set(Folder(self.spark, self.path).names()) - {self._current().folder}
        return sorted(
            f"{self.path}/{name}" for name in names if name.startswith(_DATA_PREFIX)
        )

    def _commit(
        self,
        manifest: _TableManifest,
        rows: DataFrame,
        keys_df: DataFrame | None = None,
    ) -> None:
        version = self._latest_number() + 1
        write_id = max([time.time_ns(), *manifest.writes]) + 1
        data_dir = f"{self.path}/{manifest.folder}"
        partitioning = manifest.partitioning
        output_df = rows.drop(SORTED_PARTITION)
        writers = {"rows": output_df.write} | (
            {} if keys_df is None else {"keys": keys_df.write}
        )
        if partitioning:
            partition_value = (
                col(SORTED_PARTITION)
                if SORTED_PARTITION in rows.columns
                else partitioning.value()
            )
            partitioned_df = rows.withColumn(partitioning.name, partition_value).drop(
                SORTED_PARTITION
            )
            # Years have low cardinality, so each task writes one file per year without a shuffle.
            # Rebalancing writes one file per small string partition and splits skewed ones across tasks.
            if self.rebalance and not partitioning.by_year:
                partitioned_df = partitioned_df.hint("rebalance", partitioning.name)
            writers["rows"] = partitioned_df.write.partitionBy(partitioning.name)
        write_jobs = [
            partial(
                writer.parquet,
                f"{data_dir}/{subdir}/{_WRITE_ID_COLUMN}={write_id}",
                compression="zstd",
            )
            for subdir, writer in writers.items()
        ]
        run_concurrently(self.spark, *write_jobs)

        new_fields = [
            field
            for field in output_df.schema
            if field.name not in manifest.schema.names
        ]
        schema = StructType([*manifest.schema, *new_fields])
        self._point(
            version,
            manifest._replace(schema=schema, writes=[*manifest.writes, write_id]),
        )

    def _new_pointer(self, schema: StructType) -> _TableManifest:
        return _TableManifest(
            f"{_DATA_PREFIX}{time.time_ns()}", schema, self.partitioning, [], []
        )

    def _point(self, version: int, manifest: _TableManifest) -> None:
        content = json.dumps(manifest._asdict(), default=StructType.jsonValue)
        self._pointers().write_text(f"{version:06d}.json", content)

    def _stored(
        self, lookup_keys_df: DataFrame | None = None, with_year: bool = False
    ) -> DataFrame:
        manifest = self._current()
        partitioning = manifest.partitioning
        columns = manifest.schema.names
        schema = StructType(list(manifest.schema))
        if partitioning and partitioning.name not in columns:
            schema.add(partitioning.name, INTEGER)
        can_prune = (
            partitioning
            and lookup_keys_df is not None
            and partitioning.column in lookup_keys_df.columns
        )
        partitions_df = None
        if can_prune and not partitioning.by_year:
            partitions_df = lookup_keys_df.select(
                coalesce(partitioning.name, lit("")).alias(partitioning.name)
            ).distinct()
        df = self._scan(manifest, "rows", schema, partitions_df)
        if partitioning and partitioning.by_year:
            df = with_scaled_parallelism(df)
        if can_prune and partitioning.by_year:
            years = lookup_keys_df.agg(collect_set(partitioning.value())).scalar()
            df = df.filter(
                array_contains(years, col(partitioning.name))
                | isnull(partitioning.name)
            )
        if partitioning and not partitioning.by_year:
            df = df.withColumn(partitioning.name, coalesce(partitioning.name, lit("")))
        if manifest.key:
            tombstones_df = self._scan(
                manifest, "keys", StructType([schema[name] for name in manifest.key])
            )
            if partitions_df is not None and partitioning.name in manifest.key:
                tombstones_df = null_safe_semi_join(tombstones_df, partitions_df)
            tombstones_df = (
                tombstones_df if self.broadcast else tombstones_df.hint("merge")
            )
            key_conditions = [
                df[name].eqNullSafe(tombstones_df[name]) for name in manifest.key
            ]
            df = df.join(
                tombstones_df,
                [
                    *key_conditions,
                    df[_WRITE_ID_COLUMN] < tombstones_df[_WRITE_ID_COLUMN],
                ],
                "left_anti",
            )
        return df.select(*map(quoted, schema.names if with_year else columns))

    def _scan(
        self,
        manifest: _TableManifest,
        subdir: str,
        schema: StructType,
        partitions_df: DataFrame | None = None,
    ) -> DataFrame:
        base_path = f"{self.path}/{manifest.folder}/{subdir}"
        reader = self.spark.read.schema(
            StructType(list(schema)).add(_WRITE_ID_COLUMN, LONG)
        )
        if partitions_df is None:
            df = reader.parquet(base_path)
        else:
            partition_paths = self._partition_folders(
                base_path, manifest.writes, partitions_df
            )
            df = reader.option("basePath", base_path).parquet(*partition_paths)
        return df.filter(col(_WRITE_ID_COLUMN).isin(manifest.writes))

    def _partition_folders(
        self, base_path: str, write_ids: Sequence[int], partitions_df: DataFrame
    ) -> list[str]:
        """Return the given partitions' paths. With a filter, Spark would list every file first."""
        partition_values = {
            value or _HIVE_DEFAULT_PARTITION for (value,) in partitions_df.collect()
        }
        return [
            f"{base_path}/{_WRITE_ID_COLUMN}={write_id}/{name}"
            for write_id in write_ids
            for name in Folder(
                self.spark, f"{base_path}/{_WRITE_ID_COLUMN}={write_id}"
            ).names()
            if unquote(name.partition("=")[2]) in partition_values
        ]

    def _pointers(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_pointers")

    def _has_pointer(self, version: int) -> bool:
        return self._pointers().holds(f"{version:06d}.json")

    def _latest_number(self) -> int:
        """Return the latest version. Versions are contiguous, so exponential search avoids a listing."""
        upper_bound = 1
        while self._has_pointer(upper_bound):
            upper_bound *= 2
        return bisect(
            range(1, upper_bound),
            False,
            upper_bound // 2,
            key=lambda n: not self._has_pointer(n),
        )

    def _current(self) -> _TableManifest:
        version = self._latest_number()
        if not version:
            raise MissingTableError(f"no table has been written at {self.path}")
        manifest = _TableManifest(
            **json.loads(self._pointers().read_text(f"{version:06d}.json"))
        )
        partitioning = manifest.partitioning and Partitioning(*manifest.partitioning)
        return manifest._replace(
            schema=StructType.fromJson(manifest.schema), partitioning=partitioning
        )


def _visible(df: DataFrame) -> DataFrame:
    visible_df = df.filter(~col(WITHHELD)) if WITHHELD in df.columns else df
    return visible_df.drop(MERGE_STATE, WITHHELD)


def list_tables(spark: SparkSession, root_dir: str) -> Iterator[str]:
    """Yield the relative paths of all committed tables under ``root_dir``, in alphabetical order."""
    for name in sorted(Folder(spark, root_dir).names()):
        if name.startswith((".", "_", _DATA_PREFIX)):
            continue
        if Table(spark, f"{root_dir}/{name}").exists():
            yield name
        yield from (
            f"{name}/{subpath}" for subpath in list_tables(spark, f"{root_dir}/{name}")
        )
