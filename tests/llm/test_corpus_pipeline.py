"""Tests for the corpus pipeline: per-stage output, empty input and resuming after a failure."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_multiset
from tillhouse.llm.frames import stored


def test_each_stage_drops_only_expected_rows(spark):
    clean_rows = [
        (100 + n, generate_text(n, 200), "en", f"source {n % 3}") for n in range(60)
    ]
    exact_dup = (900, clean_rows[0][1].upper(), "en", None)
    near_dup = (901, clean_rows[1][1].replace(" ", "\n"), None, "source 1")
    edge_rows = [
        *EDGE_CASE_DOCUMENTS[:-1],
        clean_rows[2],
        (None, generate_text("anonymous"), None, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*clean_rows, exact_dup, near_dup, *edge_rows])
    )

    columns = docs.columns
    ids = [Counter(row.doc_id for row in docs.collect())]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, "unused"), name)
        assert docs.columns == columns
        ids.append(Counter(row.doc_id for row in docs.collect()))
    dropped_ids = [
        sorted((before - after).elements()) for before, after in zip(ids, ids[1:4])
    ]
    assert dropped_ids == [[-3, -2, -1, 5], [100, 102], [901]]
    assert ids[4].keys() < ids[3].keys() and max(ids[4].values()) == 3

    pieces = corpus_pipeline.packing(spark, docs, "unused").collect()
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == ids[4]


def test_run_handles_empty_corpus(spark, no_corpus_dir):
    pieces = corpus_pipeline.run(spark, no_corpus_dir)
    assert pieces.isEmpty() and {"doc_id", "ids", "sequence_id"} <= set(pieces.columns)


def test_resumes_from_failed_stage_with_identical_output(spark, tmp_path, monkeypatch):
    docs = [(n, generate_text(n % 30, 200), "en", f"source {n % 3}") for n in range(40)]
    data_dir = write_corpus(tmp_path, docs)
    work_dir = tmp_path / "work"

    def failing_stage(spark, docs, sf_dir):
        return docs.withColumn("text", F.raise_error("made-up failure").cast("string"))

    stages = corpus_pipeline.STAGES
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(
            corpus_pipeline, "STAGES", [*stages[:2], ("near_dedup", failing_stage)]
        )
        corpus_pipeline.run_resumable(spark, data_dir, str(work_dir))

    output_dir = corpus_pipeline.run_resumable(spark, data_dir, str(work_dir))
    assert corpus_pipeline.run_resumable(spark, data_dir, str(work_dir)) == output_dir
    assert [len(list((work_dir / name).iterdir())) for name, _ in stages] == [
        1,
        1,
        2,
        1,
        1,
    ]
    assert collect_multiset(spark.read.parquet(output_dir)) == collect_multiset(
        corpus_pipeline.run(spark, data_dir)
    )
