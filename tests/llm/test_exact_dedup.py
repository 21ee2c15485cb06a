"""Tests for exact deduplication, including hash collisions and skewed groups."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import assert_matches_sql, documents, with_conflicting_columns
from tests.support import collect_multiset, configured, get_executed_plan
from tillhouse.llm.exact_dedup import (
    drop_exact_copies,
    find_exact_duplicate_groups,
    sha256,
)
from tillhouse.llm.queries import exact_copies


def test_duplicate_groups_match_reference_sql(spark, corpus_dir, no_corpus_dir):
    for data_dir in (corpus_dir, no_corpus_dir):
        assert_matches_sql(exact_copies(spark, data_dir), data_dir, "exact_copies")


@pytest.mark.parametrize("digest", [sha256, F.length])
def test_groups_by_content_despite_hash_collisions(spark, digest):
    rows = [(n, "Hot" if n % 2 else "hOT") for n in range(300)]
    rows += [
        (300, "hat"),
        (301, "É"),
        (302, "é"),
        (303, None),
        (304, ""),
        (305, "alone"),
    ]
    groups = find_exact_duplicate_groups(
        with_conflicting_columns(documents(spark, rows)), digest=digest
    )
    expected = [(n, 299, 300, n == 299) for n in range(300)]
    expected += [(n, n, 1, True) for n in (300, 301, 302, 305)]
    expected += [(303, 304, 2, False), (304, 304, 2, True)]
    assert collect_multiset(groups.drop("digest")) == Counter(expected)


def test_keeps_one_full_row_per_distinct_text(spark):
    rows = [
        (1, "a"),
        (2, "A"),
        (2, "A"),
        (None, "a"),
        (2, "b"),
        (4, None),
        *[(None, "c")] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_exact_copies(docs)
    assert deduped_df.columns == docs.columns
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(
        [(2, "A"), (2, "b"), (None, "c"), (4, None)]
    )
    assert collect_multiset(
        find_exact_duplicate_groups(docs).filter("doc_id IS NULL"),
        "keep_id",
        "group_size",
    ) == Counter([(2, 4), (None, 2), (None, 2)])


def test_deduplication_shuffles_full_rows_once(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            drop_exact_copies(documents(spark, [(1, "a"), (2, "A")]))
        )
    assert plan.count("Exchange") == 2 and "Python" not in plan
