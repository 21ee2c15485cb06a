"""Key-to-partition index for tables whose rows can move between partitions.

The index is a narrow table, bucketed and sorted by key. Small lookups read only the matching
buckets and pages. Large batches are shuffled to match the bucketing, so the index is not shuffled.
Entries are append-only and committed with their rows; the latest entry for each key wins.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import sql_string_literal
from tillhouse.operators import sizes
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.sources.schemas import Schema, to_ddl, empty_frame
from tillhouse.storage import files
from tillhouse.storage.commits import Commit

# Keys up to this total size are looked up with an IN filter, which Spark pushes down to the scan.
_LISTED_KEY_BYTES = 8 << 10


@dataclass(frozen=True)
class KeyIndex:
    """Maps each `key` to its row's `details` columns. An existing index keeps its bucket count."""

    spark: SparkSession
    path: str
    key: Sequence[str]
    details: Schema
    buckets: int

    def file_names(self) -> list[str]:
        """List the index's data files. The list is empty if the index has not been built."""
        return files.list_data_files(self.spark, self.path)

    def matches(
        self, batch: DataFrame, key_bytes: int, *select_exprs: str
    ) -> DataFrame:
        """Join `batch` (`new`) to each key's latest entry (`old`) and project `select_exprs`."""
        batch, entries = batch.withColumn("key_text", self._key_text()), self._entries()
        if key_bytes <= _LISTED_KEY_BYTES:
            lookup_keys = [
                key_text for (key_text,) in batch.select("key_text").collect()
            ]
            entries = entries.filter(F.col("key_text").isin(lookup_keys))
        if sizes.fits_broadcast(self.spark, key_bytes):
            batch = F.broadcast(batch)
        joined = entries.alias("old").join(batch.alias("new"), "key_text")
        return _get_latest_entries(
            joined.selectExpr("key_text", "old.version", *select_exprs)
        ).drop("key_text")

    def add(self, commit: Commit, rows: DataFrame, overwrite: bool = False) -> None:
        """Stage index entries for `rows`, replacing all existing entries if `overwrite` is set.

        The current file count is used as the version, so new entries supersede older ones.
        """
        if overwrite:
            self.discard(commit)
        version = 0 if overwrite else len(self.file_names())
        self._stage(commit, rows.select(self._key_text(), *self.details), version)

    def discard(self, commit: Commit) -> None:
        """Mark all existing index files for removal in `commit`."""
        commit.supersede(self.file_names(), self.path)

    def compact(self, commit: Commit) -> None:
        """If files outnumber buckets, stage one file per bucket with stale entries removed."""
        if len(self.file_names()) > self._bucket_count():
            self.discard(commit)
            self._stage(commit, _get_latest_entries(self._entries()), version=0)

    def _key_text(self) -> Column:
        key_values = F.array(*(F.col(name).cast("string") for name in self.key))
        return F.to_json(key_values).alias("key_text")

    def _bucket_count(self) -> int:
        return int(next(iter(files.list_children(self.spark, self.path)), self.buckets))

    def _entries(self) -> DataFrame:
        schema = {"key_text": "string", **self.details, "version": "int"}
        if not files.exists(self.spark, self.path):
            return empty_frame(self.spark, schema)
        num_buckets = self._bucket_count()
        with self._table_name() as table_name:
            self.spark.sql(
                f"""CREATE TABLE {table_name} ({to_ddl(schema)})
                USING parquet CLUSTERED BY (key_text) SORTED BY (key_text) INTO {num_buckets} BUCKETS
                LOCATION {sql_string_literal(files.qualify_path(self.spark, f"{self.path}/{num_buckets}"))}"""
            )
            return self.spark.table(table_name)

    def _stage(self, commit: Commit, entries: DataFrame, version: int) -> None:
        num_buckets = self._bucket_count()
        staging_path = files.qualify_path(self.spark, f"{commit.staging}/keys")
        bucket_id = F.pmod(F.hash("key_text"), F.lit(num_buckets))
        num_tasks = min(num_buckets, self.spark.sparkContext.defaultParallelism)
        writer = (
            entries.withColumn("version", F.lit(version))
            .repartitionById(num_tasks, bucket_id)
            .write
        )
        with self._table_name() as table_name:
            bucketed_writer = writer.bucketBy(num_buckets, "key_text").sortBy(
                "key_text"
            )
            bucketed_writer.saveAsTable(table_name, "parquet", path=staging_path)
        commit.add(staging_path, f"{self.path}/{num_buckets}")

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, since Spark tracks bucketing only in its catalog.

        The table is external, so dropping it on exit keeps the files.
        """
        table_name = f"tillhouse_keys_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    return top_n_per_group(entries, "key_text", 1, F.desc("version")).drop(
        "version", "rank_number"
    )
