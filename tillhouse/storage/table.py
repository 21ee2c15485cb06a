"""Plain Parquet tables with keyed, idempotent writes.

Parquet has no MERGE, so an upsert takes two joins: find the existing rows for the incoming keys,
then rewrite the partitions that contain replaced rows and append to the others. Every write is a
single atomic commit. A table supports only one writer at a time.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import sizes
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.schemas import (
    Schema,
    empty_frame,
    select_fields,
    read_with_defaults,
)
from tillhouse.storage import commits, files
from tillhouse.storage.commits import Commit, committing
from tillhouse.storage.key_index import KeyIndex
from tillhouse.storage.partitioning import Partitioning
from tillhouse.storage.scratch import checkpoint


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a full-refresh table and return the written data."""
    spark = rows.sparkSession
    with committing(spark, path) as commit:
        commit.supersede(files.list_data_files(spark, path))
        commit.write(rows.write)
    return spark.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class MergePolicy:
    """A SQL predicate for when the existing row (`old`) wins over the incoming row (`new`)."""

    keeps_old: str

    @property
    def columns(self) -> list[str]:
        """The columns of the existing row that the predicate references."""
        return re.findall(r"\bold\.(\w+)", self.keeps_old)


FIRST_WRITE_WINS = MergePolicy("true")
LAST_WRITE_WINS = MergePolicy("false")
HIGHEST_SEQ_WINS = MergePolicy("old.seq >= new.seq")

# Total key size in bytes for a set of rows, by partition path.
KeyBytes = Mapping[str, int]


@dataclass(frozen=True)
class Table:
    """A partitioned Parquet table with a declared schema and null-safe key matching.

    If the key includes the partition source column, rows cannot move between partitions, and writes
    read only the partitions of the incoming rows. Otherwise writes use a lazily built `KeyIndex`.
    `defaults` supplies values for string columns that are missing from older files. Set
    `has_small_folders` for aggregates with many partitions of only a few rows each.
    """

    spark: SparkSession
    path: str
    schema: Schema
    key: Sequence[str]
    partitioning: Partitioning
    precedence: MergePolicy = LAST_WRITE_WINS
    defaults: Mapping[str, str] = field(default_factory=dict)
    has_small_folders: bool = False

    @property
    def name(self) -> str:
        """The name of the table's directory."""
        return self.path.rpartition("/")[2]

    @property
    def index(self) -> KeyIndex | None:
        """Index of partition and precedence by key, or None if the key determines the partition."""
        if self.partitioning.source in self.key:
            return None
        details = select_fields(
            self.schema, self.partitioning.source, *self.precedence.columns
        )
        path = f"{self.path}{commits.MAINTENANCE_SUFFIX}/keys"
        return KeyIndex(
            self.spark, path, self.key, details, self.partitioning.key_buckets
        )

    def exists(self) -> bool:
        """Return whether the table has ever been written, even with no rows."""
        commits.finish(self.spark, self.path)
        return files.exists(self.spark, self.path)

    def has_folders(self) -> bool:
        """Return whether any partitions exist.

        Raises `ValueError` on a partition layout mismatch, since lookups would miss existing keys.
        """
        dir_names = files.list_children(self.spark, self.path) if self.exists() else []
        expected_column = next(iter(self.partitioning.columns))
        if dir_names and not any(
            name.startswith(f"{expected_column}=") for name in dir_names
        ):
            raise ValueError(
                f"{self.path} holds {dir_names[0]}, but the layout asks for {expected_column}"
            )
        return bool(dir_names)

    def scan(self) -> DataFrame:
        """All rows with their folder columns, on which filters prune. A missing table is empty."""
        schema = {**self.schema, **dict.fromkeys(self.partitioning.columns, "string")}
        return self._read(schema, [self.path] if self.exists() else [])

    def read(self) -> DataFrame:
        """All rows. A missing table is empty."""
        return self.scan().drop(*self.partitioning.columns)

    def require(self) -> DataFrame:
        """Read all rows, raising `MissingTableError` if the table has never been written."""
        rows = self.read()
        files.require(self.spark, self.path)
        return rows

    def read_folders(self, partitions: Iterable[str]) -> DataFrame:
        """Read the given partitions without scanning the others."""
        return self.read_paths(self._present(partitions))

    def read_paths(self, relative_paths: Iterable[str]) -> DataFrame:
        """Read files or partitions that are known to exist in the table."""
        return self._read(
            self.schema, [f"{self.path}/{path}" for path in relative_paths]
        )

    def find(self, keys: DataFrame) -> DataFrame:
        """Look up rows by the distinct `keys`, reading only the partitions that contain them."""
        key_bytes = self._key_bytes(keys) if self.has_folders() else {}
        partitions = key_bytes
        if key_bytes and self.index:
            partitions = self.partitioning.folders_of(
                self._clashes(keys, key_bytes, LAST_WRITE_WINS)
            )
        matched = _join_null_safe(
            self.read_folders(partitions),
            self._sized(keys, key_bytes),
            self.key,
            "left_semi",
        )
        return matched.alias(self.name)

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not yet in the table. `rows` should be cached."""
        if not self.has_folders():
            return rows
        conflicts = self._clashes(rows, self._key_bytes(rows), FIRST_WRITE_WINS)
        return _join_null_safe(rows, conflicts, self.key, "left_anti")

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table. Existing rows stay readable until the new ones are fully written."""
        with committing(self.spark, self.path) as commit:
            self._rewrite(commit, rows, files.list_data_files(self.spark, self.path))

    def replace_folders(self, rows: DataFrame, partitions: Iterable[str]) -> None:
        """Overwrite `partitions` with `rows`, leaving all other partitions unchanged."""
        with committing(self.spark, self.path) as commit:
            self._rewrite(commit, rows, self._file_names(self.read_folders(partitions)))

    def insert_new(self, rows: DataFrame) -> None:
        """Append the rows whose key is not yet in the table. `rows` must have unique keys."""
        self._apply(rows, FIRST_WRITE_WINS)

    def upsert(self, rows: DataFrame) -> None:
        """Insert or update rows by key using the merge policy. `rows` must have unique keys."""
        self._apply(rows, self.precedence)

    def _apply(self, rows: DataFrame, merge_policy: MergePolicy) -> None:
        if not self.has_folders():
            self.replace(rows)
            return
        with cached(rows.selectExpr(*self.schema)) as batch:
            if key_bytes := self._key_bytes(batch):
                self._merge(
                    batch, checkpoint(self._clashes(batch, key_bytes, merge_policy))
                )

    def _merge(self, batch: DataFrame, conflicts: DataFrame) -> None:
        """Merge `batch`, reading only the partitions with replaced rows, and each only once."""
        by_outcome = conflicts.groupBy("keeps_old", self.partitioning.folder())
        conflict_sizes = by_outcome.agg(sizes.total_bytes(*self.key)).collect()
        replaced_bytes = {
            partition: size
            for keeps_old, partition, size in conflict_sizes
            if not keeps_old
        }
        if skipped_bytes := {
            partition: size
            for keeps_old, partition, size in conflict_sizes
            if keeps_old
        }:
            skipped_keys = self._sized(conflicts.filter("keeps_old"), skipped_bytes)
            batch = _join_null_safe(batch, skipped_keys, self.key, "left_anti")

        existing = self.read_folders(replaced_bytes)
        replaced_keys = self._sized(conflicts.filter("NOT keeps_old"), replaced_bytes)
        unchanged = _join_null_safe(existing, replaced_keys, self.key, "left_anti")
        # After a broadcast join, unchanged rows can be copied to new files without a shuffle.
        write_args = (
            (batch, unchanged)
            if self._is_small(replaced_bytes)
            else (batch.unionByName(unchanged), None)
        )
        with committing(self.spark, self.path) as commit:
            commit.supersede(self._file_names(existing))
            writes = [lambda: self._write(commit, *write_args)]
            if self.index:
                writes.append(lambda: self.index.add(commit, batch))
            run_concurrently(self.spark, *writes)

    def _clashes(
        self, batch: DataFrame, key_bytes: KeyBytes, merge_policy: MergePolicy
    ) -> DataFrame:
        """Return the key, partition source and `keeps_old` of existing rows matching `batch`."""
        source_column = self.partitioning.source
        index = self.index
        select_exprs = [
            *(f"new.{name} AS {name}" for name in self.key if name != source_column),
            f"old.{source_column} AS {source_column}",
            f"({merge_policy.keeps_old}) IS TRUE AS keeps_old",
        ]
        if not index:
            joined = _join_null_safe(
                self._sized(batch, key_bytes),
                self.read_folders(key_bytes),
                self.key,
                "inner",
            )
            return joined.selectExpr(*select_exprs)
        if not index.file_names():
            with committing(self.spark, self.path) as commit:
                index.add(commit, self.read())
        return index.matches(batch, sum(key_bytes.values()), *select_exprs)

    def _key_bytes(self, rows: DataFrame) -> KeyBytes:
        """Return the total key size per partition.

        Indexed tables get a single total, since incoming rows may lack the partition source column.
        """
        partition = F.lit("") if self.index else self.partitioning.folder()
        return dict(rows.groupBy(partition).agg(sizes.total_bytes(*self.key)).collect())

    def _sized(self, rows: DataFrame, key_bytes: KeyBytes) -> DataFrame:
        return F.broadcast(rows) if self._is_small(key_bytes) else rows

    def _is_small(self, key_bytes: KeyBytes) -> bool:
        return sizes.fits_broadcast(self.spark, sum(key_bytes.values()))

    def _present(self, partitions: Iterable[str]) -> list[str]:
        if not (partitions and self.exists()):
            return []
        pattern = "/".join(f"{name}=*" for name in self.partitioning.columns)
        return sorted(
            set(partitions).intersection(
                files.glob_paths(self.spark, self.path, pattern)
            )
        )

    def _file_names(self, existing: DataFrame) -> list[str]:
        depth = len(self.partitioning.columns) + 1
        return [files.get_path_suffix(uri, depth) for uri in existing.inputFiles()]

    def _read(self, schema: Schema, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return empty_frame(self.spark, schema)
        return read_with_defaults(self.spark, schema, self.defaults, *paths)

    def _rewrite(
        self, commit: Commit, rows: DataFrame, old_files: Sequence[str]
    ) -> None:
        commit.supersede(old_files)
        if self.index:
            self.index.discard(commit)
        self._write(commit, rows)

    def _write(
        self, commit: Commit, rows: DataFrame, unshuffled_rows: DataFrame | None = None
    ) -> None:
        """Stage rows, rebalancing so small partitions get one file and large ones span tasks."""
        partition_columns = list(self.partitioning.columns)
        output = self.partitioning.with_columns(rows.selectExpr(*self.schema))
        if self.has_small_folders:
            # Rebalancing is size-based, so a single task would end up writing all the files.
            output = output.repartition(
                self.spark.sparkContext.defaultParallelism, *partition_columns
            )
        else:
            output = output.hint("rebalance", *partition_columns)
        if unshuffled_rows is not None:
            output = output.unionByName(self.partitioning.with_columns(unshuffled_rows))
        commit.write(output.write.partitionBy(*partition_columns))


def _join_null_safe(
    new: DataFrame, old: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    condition = F.expr(" AND ".join(f"new.{name} <=> old.{name}" for name in join_keys))
    return new.alias("new").join(old.alias("old"), condition, how)
