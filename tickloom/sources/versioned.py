"""Versioned Parquet tables with atomic overwrites and upserts.

Overwriting Parquet in place loses data if the job fails midway, and deletes files that concurrent readers still need.
Instead, every write goes to a new version directory and is committed only when its manifest is published::

    bars/00000002-patch/bar_date=2024-03-12/part-....parquet
    bars/_published/00000/00000002

The latest manifest lists the directories that make up the table, so read and write costs do not grow with the number
of versions. Nothing is ever deleted; `VersionedTable.superseded` lists the directories a retention job may expire.
Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id
from pyspark.sql.types import StructType

from tickloom.schemas import conform_to_schema, empty_table
from tickloom.sources.folders import Folder
from tickloom.workspace import broadcast_if_small

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def range_partition_and_sort(
    df: DataFrame, order: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort rows for writing, producing a few evenly sized files that support data skipping.

    If ``num_partitions`` is omitted, Spark chooses it from the data size. The input partition ID is used as a
    tiebreaker, so even heavily duplicated sort keys are spread across partitions.
    """
    salted_df = df.withColumn("_source", spark_partition_id())
    partitioned_df = salted_df.repartitionByRange(
        *([num_partitions] if num_partitions else []), *order, "_source"
    )
    return partitioned_df.drop("_source").sortWithinPartitions(*order)


@dataclass(frozen=True)
class Partitioning:
    """Partition spec for ``name=value`` directories. Use low-cardinality, path-safe values such as dates or hours."""

    name: str
    value: Column


@dataclass(frozen=True)
class _Manifest:
    """Metadata of a table version: its number, the last committed batch ID and each partition's directories."""

    number: int = 0
    batch_id: int = -1
    parts: dict[str, list[str]] = field(default_factory=dict)


class VersionedTable:
    """A Parquet table with atomic writes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, path)
        self.partitioning = partitioning
        self._published = self.folder / "_published"

    @property
    def checkpoint(self) -> str:
        """Checkpoint location of the writing stream, kept inside the table so both are moved or deleted together."""
        return f"{self.folder.path}/_checkpoint"

    def is_blank(self) -> bool:
        """Return whether the table has never been written to."""
        return not self._published.names()

    def version(self) -> int:
        """Return the current version number, which increases with every write."""
        return self._manifest().number

    def partitions(self) -> list[str]:
        """Return the sorted names of the current partitions."""
        return sorted(self._manifest().parts)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally only the given partitions. An unwritten table reads as empty."""
        partition_paths = self._manifest().parts
        return self._scan(
            [
                path
                for name in partition_paths
                if partitions is None or name in partitions
                for path in partition_paths[name]
            ]
        )

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of ``df`` belong to."""
        if self.partitioning is None or self.is_blank():
            return self.read()
        partition_values = df.select(self.partitioning.value.alias("value")).distinct()
        partition_names = partition_values.select(
            coalesce(col("value").cast("string"), lit(_NULL_PARTITION))
        )
        return self.read([name for (name,) in partition_names.collect()])

    def replace(
        self, df: DataFrame, order: Sequence[str] = (), *, in_ranges: bool = False
    ) -> None:
        """Overwrite the whole table, optionally sorting the rows as in `patch`."""
        self._write(self._laid_out(df, order, in_ranges=in_ranges), "replace")

    def patch(
        self,
        df: DataFrame,
        order: Sequence[str] = (),
        num_files: int | None = None,
        check: Callable[[DataFrame], None] | None = None,
        *,
        in_ranges: bool = False,
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        If ``order`` is given, rows are range-partitioned by the partition and sort columns into about ``num_files``
        files. ``check`` receives the written rows before the commit and can raise to leave the table unchanged. Set
        ``in_ranges`` if the input is already range-partitioned, to sort within partitions without a shuffle.
        """
        self._write(
            self._laid_out(df, order, num_files, in_ranges), "patch", check=check
        )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert rows by key, rewriting only the affected partitions.

        The input is evaluated multiple times. Keys must be unique and non-null, and must determine the partition.
        """
        merged_df = conform_to_schema(df, self.schema)
        if not self.is_blank():
            unchanged_df = self.read_beside(df).join(
                broadcast_if_small(df.select(*keys)), list(keys), "left_anti"
            )
            merged_df = merged_df.unionByName(unchanged_df)
        self.patch(merged_df, order=keys)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, skipping it if already committed. Batch IDs must be increasing."""
        if batch_id > self._manifest().batch_id:
            self._write(self._laid_out(df), "append", batch_id)

    def compact(
        self, order: Sequence[str], partitions: Collection[str] | None = None
    ) -> None:
        """Compact partitions that span multiple writes into a few sorted files, optionally only the given ones."""
        fragmented = {
            name for name, paths in self._manifest().parts.items() if len(paths) > 1
        }
        if to_compact := (
            fragmented if partitions is None else fragmented.intersection(partitions)
        ):
            self.patch(self.read(to_compact), order)

    def superseded(self) -> list[str]:
        """Return the directories superseded by later writes. Only readers of older versions may still use them."""
        manifest = self._manifest()
        active_paths = {path for paths in manifest.parts.values() for path in paths}
        old_versions = [
            name
            for name in self.folder.names()
            if name[:8].isdigit() and int(name[:8]) < manifest.number
        ]
        paths = (
            path
            for version_dir in old_versions
            for path in self._parts(version_dir).values()
        )
        return [
            f"{self.folder.path}/{path}" for path in paths if path not in active_paths
        ]

    @property
    def _partition_columns(self) -> dict[str, Column]:
        return (
            {self.partitioning.name: self.partitioning.value}
            if self.partitioning
            else {}
        )

    def _laid_out(
        self,
        df: DataFrame,
        order: Sequence[str] = (),
        num_files: int | None = None,
        in_ranges: bool = False,
    ) -> DataFrame:
        df = conform_to_schema(df, self.schema).withColumns(self._partition_columns)
        if in_ranges:
            return df.sortWithinPartitions(*self._partition_columns, *order)
        return (
            range_partition_and_sort(df, [*self._partition_columns, *order], num_files)
            if order
            else df
        )

    def _write(
        self,
        df: DataFrame,
        mode: str,
        batch_id: int = -1,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        previous_manifest = self._manifest()
        version_number = previous_manifest.number + 1
        # Skip version directories left behind by failed writes.
        while (self.folder / (version_dir := f"{version_number:08d}-{mode}")).exists():
            version_number += 1
        df.write.partitionBy(*self._partition_columns).parquet(
            f"{self.folder.path}/{version_dir}"
        )
        if check:
            check(self._scan([version_dir]))
        partition_paths = {} if mode == "replace" else dict(previous_manifest.parts)
        for name, path in self._parts(version_dir).items():
            partition_paths[name] = (
                [*partition_paths.get(name, []), path] if mode == "append" else [path]
            )
        manifest = _Manifest(
            version_number, max(batch_id, previous_manifest.batch_id), partition_paths
        )
        (self._published / f"{version_number // 1000:05d}").write_text(
            f"{version_number:08d}", json.dumps(asdict(manifest))
        )

    def _manifest(self) -> _Manifest:
        for shard in reversed(self._published.names()):
            folder = self._published / shard
            if manifest_names := [name for name in folder.names() if name.isdigit()]:
                return _Manifest(**json.loads(folder.read_text(manifest_names[-1])))
        return _Manifest()

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.folder.path}/{path}" for path in paths))

    def _parts(self, version_dir: str) -> dict[str, str]:
        """Map each partition in a version to its directory. An unpartitioned table has one entry with an empty name."""
        if self.partitioning is None:
            return {"": version_dir}
        return {
            name.split("=", 1)[1]: f"{version_dir}/{name}"
            for name in (self.folder / version_dir).names()
            if "=" in name
        }
