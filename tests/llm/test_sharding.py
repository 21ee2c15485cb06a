"""Shards are exactly balanced and uniformly shuffled, with contiguous slot numbers."""

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, read_rows, with_conflicting_columns
from tests.support import collect_multiset, collect_tuples
from tillhouse.llm import ordering
from tillhouse.llm.queries import shard_assignment
from tillhouse.llm.sharding import assign_shards, sample_shard_counts, write_shards


def expected_shard_positions(num_rows, num_shards):
    return Counter((i % num_shards, i // num_shards) for i in range(num_rows))


def communication_matrix(partition_sizes, num_shards, seed):
    return [
        sample_shard_counts(partition_sizes, i, num_shards, seed)
        for i in range(len(partition_sizes))
    ]


def test_assigns_each_document_a_unique_shard_and_slot(
    spark, corpus_dir, no_corpus_dir
):
    texts = {
        doc["doc_id"]: (doc["text"] or "").encode() for doc in read_rows(corpus_dir)
    }
    sharded_df = shard_assignment(spark, corpus_dir)
    assert collect_multiset(sharded_df.drop("shard", "slot")) == Counter(
        (doc_id, len(text) + 16, crc32(text), "rows", None)
        for doc_id, text in texts.items()
    )
    assert collect_multiset(sharded_df, "shard", "slot") == expected_shard_positions(
        len(texts), 40
    )
    assert collect_multiset(shard_assignment(spark, corpus_dir)) == collect_multiset(
        sharded_df
    )
    assert shard_assignment(spark, no_corpus_dir).isEmpty()


def test_preserves_duplicate_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(documents(spark, [(None, None)] * 5))
    sharded_df = assign_shards(docs_df.withColumn("shard", F.lit("old")), 8)
    assert collect_multiset(sharded_df, "shard", "slot") == expected_shard_positions(
        5, 8
    )
    assert collect_multiset(sharded_df.drop("shard", "slot")) == collect_multiset(
        docs_df
    )


def test_assignment_is_uncorrelated_with_input_order(spark):
    df = spark.range(0, 20_000, numPartitions=5)
    ids, shards, slots = np.array(
        sorted(collect_tuples(assign_shards(df, 4, seed=1)))
    ).T
    pairs = [
        (ids, shards),
        (ids, slots),
        (shards[1:], shards[:-1]),
        (slots[1:], slots[:-1]),
    ]
    assert all(abs(np.corrcoef(*pair)[0, 1]) < 0.03 for pair in pairs)


@pytest.mark.parametrize("scale", [1, 10**8])
def test_matrix_has_exact_marginals_and_hypergeometric_variance(scale):
    partition_sizes = [30 * scale, 0, 50 * scale, 20 * scale]
    samples = np.array(
        [communication_matrix(partition_sizes, 4, seed) for seed in range(1500)]
    )
    assert (samples.sum(axis=2) == partition_sizes).all() and (
        samples.sum(axis=1) == 25 * scale
    ).all()
    assert samples[:, 2, 1].mean() == pytest.approx(12.5 * scale, rel=0.02)
    assert samples[:, 2, 1].var() == pytest.approx(
        50 * scale * 0.25 * 0.75 * 0.5, rel=0.12
    )


def test_samples_one_row_without_materializing_full_matrix():
    shard_counts = sample_shard_counts(
        np.full(1_000_000, 30_000), 654_321, shards=10_000, seed=0
    )
    assert shard_counts.sum() == 30_000 and shard_counts.var() == pytest.approx(
        3, rel=0.1
    )


def test_handles_empty_partitions_and_more_shards_than_rows(spark):
    df = spark.range(0, 900, numPartitions=9).filter("id div 100 IN (1, 4, 6)")
    for num_shards in (7, 1000):
        assert collect_multiset(
            assign_shards(df, num_shards), "shard", "slot"
        ) == expected_shard_positions(300, num_shards)


def test_written_files_are_in_slot_order(spark, tmp_path):
    write_shards(spark.range(3000), str(tmp_path / "shards"), 3)
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for path in files for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots == list(range(1000)) and len(files) > 1


@pytest.mark.parametrize("wide", ["text", "binary(text)", "array(struct(text))"])
def test_sorting_one_shard_of_wide_rows_bounds_bytes_per_task(spark, monkeypatch, wide):
    monkeypatch.setattr(ordering, "_RANGE_BYTES", 1_000_000)
    texts_df = spark.range(4000).selectExpr("rpad(string(id), 10000, 'x') AS text")
    sharded_df = assign_shards(texts_df.selectExpr(f"{wide} AS wide"), 1)
    partition_sizes_df = sharded_df.groupBy(F.spark_partition_id()).agg(
        F.size(F.collect_list("slot"))
    )
    assert (
        max(num_rows for _, num_rows in collect_tuples(partition_sizes_df)) * 10_000
        < 2_000_000
    )
