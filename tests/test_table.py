"""Check that keyed writes to Parquet tables are idempotent and touch only affected partitions."""

import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    at,
    configured,
    list_data_files,
    get_executed_plan,
    make_df,
    stopped_at,
    stopped_while_switching,
    collect_tuples,
)
from tillhouse.storage.compaction import compact
from tillhouse.storage.files import MissingTableError
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.partitioning import PartitionLayout, partition_by_hash
from tillhouse.storage.summaries import SummaryTable
from tillhouse.storage.table import HIGHEST_SEQ_WINS, Table, replace_table

SCHEMA = {"id": "string", "seq": "bigint", "time": "timestamp_ntz"}
MONDAY = at(days=2)
TUESDAY = at(days=3)
FRIDAY = at(days=6)


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "table")
    return Table(
        spark,
        path,
        SCHEMA,
        ("id",),
        PartitionLayout("day", 2).dated("time"),
        HIGHEST_SEQ_WINS,
    )


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(
        spark, SCHEMA, [dict(zip(SCHEMA, row)) for row in values]
    )


def content(table):
    return sorted(collect_tuples(table.read()), key=repr)


def test_missing_table_reads_as_empty_unless_required(table, rows):
    assert content(table) == []
    with pytest.raises(MissingTableError):
        table.require()
    table.upsert(rows())
    assert table.require().isEmpty()


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_out_of_order_upserts_keep_latest_version_per_key(table, rows, broadcast_limit):
    rng = random.Random(1)
    seqs = iter(rng.sample(range(1000), 100))
    latest_by_key = {}
    with configured(
        table.spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        for _ in range(4):
            keys = rng.sample([None, "", *"abcdefgh"], 6)
            batch = [
                (key, next(seqs), rng.choice((MONDAY, FRIDAY, None))) for key in keys
            ]
            table.upsert(rows(*batch))
            latest_by_key.update(
                {
                    row[0]: row
                    for row in batch
                    if row[1] >= latest_by_key.get(row[0], row)[1]
                }
            )
    assert content(table) == sorted(latest_by_key.values(), key=repr)


def test_upsert_rewrites_only_partitions_with_superseded_rows(table, rows):
    table.upsert(rows(("a", 1, MONDAY), ("b", 2, TUESDAY)))
    tuesday_files = {
        name for name in list_data_files(table.path) if f"{TUESDAY:%F}" in name
    }
    table.upsert(rows(("a", 3, FRIDAY), ("b", 0, FRIDAY), ("c", 4, TUESDAY)))
    assert content(table) == [("a", 3, FRIDAY), ("b", 2, TUESDAY), ("c", 4, TUESDAY)]
    assert tuesday_files and tuesday_files <= list_data_files(table.path)


def test_retry_completes_interrupted_cross_partition_upsert(table, rows):
    table.upsert(rows(("a", 1, MONDAY)))
    with stopped_at(table.path, after_writing=True):
        table.upsert(rows(("a", 2, FRIDAY)))
    table.upsert(rows(("a", 2, FRIDAY)))
    assert content(table) == [("a", 2, FRIDAY)]


def test_stale_version_is_ignored_after_interrupted_cross_partition_upsert(table, rows):
    table.upsert(rows(("a", 1, MONDAY), ("b", 2, FRIDAY)))
    with stopped_at(table.path, after_writing=True):
        table.upsert(rows(("a", 9, FRIDAY)))
    table.upsert(rows(("a", 5, MONDAY), ("b", 6, FRIDAY)))
    assert content(table) == [("a", 9, FRIDAY), ("b", 6, FRIDAY)]


def test_failed_task_preserves_existing_rows(table, rows):
    table.upsert(rows(("a", 1, MONDAY), ("b", 2, MONDAY)))
    failing_df = table.read().withColumn("seq", F.expr("1 div (seq - 2)"))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace_folders(failing_df, table.partitioning.folders_of(table.read()))
    assert content(table) == [("a", 1, MONDAY), ("b", 2, MONDAY)]


def test_insert_skips_existing_keys_without_rewriting_files(table, rows):
    table.insert_new(rows(("a", 1, MONDAY), (None, 2, MONDAY)))
    initial_files = list_data_files(table.path)
    table.insert_new(rows(("a", 3, FRIDAY), (None, 4, MONDAY), ("b", 5, MONDAY)))
    assert content(table) == [("a", 1, MONDAY), ("b", 5, MONDAY), (None, 2, MONDAY)]
    assert initial_files < list_data_files(table.path)


def test_compaction_merges_small_files_and_preserves_rows(table, rows):
    assert compact(table) == []
    table.insert_new(rows(("a", 1, MONDAY), ("b", 2, FRIDAY)))
    table.insert_new(rows(("c", 3, MONDAY), ("d", 4, MONDAY), ("e", 5, MONDAY)))
    original_rows = content(table)
    assert compact(table, target_bytes=2000) == []
    with stopped_while_switching(after_moves=2):
        compact(table)
    assert (content(table), len(list_data_files(table.path)), compact(table)) == (
        original_rows,
        2,
        [],
    )
    assert len(table.index.file_names()) <= 2
    table.insert_new(rows(("c", 3, MONDAY)))
    assert content(table) == original_rows


@pytest.mark.parametrize("write", [Table.upsert, Table.replace])
@pytest.mark.parametrize("after_moves", [0, 1, 3])
def test_commit_is_atomic(table, rows, write, after_moves):
    old_rows = [("a", 1, MONDAY), ("b", 2, TUESDAY)]
    new_rows = [("a", 3, FRIDAY), ("b", 4, MONDAY)]
    table.upsert(rows(old_rows[0]))
    table.upsert(rows(old_rows[1]))
    with stopped_at(table.path):
        write(table, rows(*new_rows))
    assert content(table) == old_rows
    with stopped_while_switching(after_moves):
        write(table, rows(*new_rows))
    assert {row.id for row in table.spark.read.parquet(table.path).collect()} == {
        "a",
        "b",
    }
    assert content(table) == new_rows
    write(table, rows(*new_rows))
    assert content(table) == new_rows


def test_failed_rebuild_leaves_existing_table_readable(spark, tmp_path):
    path = str(tmp_path / "mart")
    replace_table(spark.range(3), path)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        replace_table(spark.range(3).selectExpr("1 div (id - 2) AS id"), path)
    assert spark.read.parquet(path).count() == 3
    assert collect_tuples(
        replace_table(spark.read.parquet(path).filter("id = 1"), path)
    ) == [(1,)]


def test_single_row_upsert_prunes_unrelated_partitions_and_buckets(table, rows):
    table.upsert(rows(("a", 1, MONDAY), *((key, 1, FRIDAY) for key in "bcdefgh")))
    table.upsert(rows(("a", 2, MONDAY)))
    bucket = table.spark.sql("""SELECT pmod(hash('["a"]'), 2)""").first()[0]
    unrelated_files = [*Path(table.path).glob(f"*{FRIDAY:%F}/*.parquet")]
    unrelated_files += Path(table.index.path).rglob(f"*_{1 - bucket:05}.*.parquet")
    assert len(unrelated_files) == 2
    for path in unrelated_files:
        # Corrupt the file so that the upsert fails if it reads it.
        path.write_text("not Parquet")
    table.upsert(rows(("a", 3, TUESDAY)))
    assert collect_tuples(table.find(rows(("a", 0, None)).select("id"))) == [
        ("a", 3, TUESDAY)
    ]


def test_large_batch_join_does_not_shuffle_bucketed_index(table, rows):
    table.upsert(rows(("a", 1, MONDAY), ("b", 1, MONDAY)))
    table.upsert(rows(("a", 2, FRIDAY)))
    with configured(table.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matches_df = table.index.matches(
            rows(("a", 3, None), ("c", 3, None)), 1 << 40, "old.time"
        )
        plan = get_executed_plan(matches_df)
    assert collect_tuples(matches_df) == [(FRIDAY,)]
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1


def test_new_column_default_applies_to_old_files_and_preserves_explicit_nulls(
    table, rows
):
    table.upsert(rows(("old", 1, MONDAY), ("null", 2, MONDAY)))
    evolved_table = replace(
        table, schema={**SCHEMA, "kind": "string"}, defaults={"kind": "General"}
    )
    evolved_table.upsert(
        rows(("null", 3, MONDAY)).withColumn("kind", F.lit(None).cast("string"))
    )
    assert dict(collect_tuples(evolved_table.read(), "id", "kind")) == {
        "old": "General",
        "null": None,
    }


def test_rejects_writes_with_different_partition_layout(table, rows):
    table.upsert(rows(("a", 1, MONDAY)))
    with pytest.raises(ValueError, match="layout"):
        replace(table, partitioning=partition_by_hash("id", 4)).upsert(
            rows(("a", 2, MONDAY))
        )


def test_partition_layout_defaults_and_validation(spark):
    assert Lakehouse.scratch(spark).layout == PartitionLayout("day", 64)
    with pytest.raises(ValueError):
        PartitionLayout("year")


def test_summary_retracts_fact_from_previous_group_after_interruption(table, rows):
    schema = {"time": "timestamp_ntz", "count": "bigint"}
    counts_table = replace(
        table, path=f"{table.path}_counts", schema=schema, key=("time",)
    )
    summary = SummaryTable(
        table, counts_table, lambda facts_df: facts_df.groupBy("time").count()
    )
    summary.apply(rows(("a", 1, MONDAY), ("b", 2, FRIDAY)))
    for interrupted_table in (table, counts_table):
        with stopped_at(interrupted_table.path):
            summary.apply(rows(("a", 3, FRIDAY)))
    summary.apply(rows(("a", 3, FRIDAY)))
    assert content(counts_table) == [(FRIDAY, 2)]
