"""SimHash fingerprints, pairs and groups match a brute-force all-pairs reference."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import collect_multiset, get_executed_plan, collect_tuples
from tillhouse.llm.queries import near_duplicates
from tillhouse.llm.simhash import (
    close_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_groups(fingerprints):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    groups = {doc_id: doc_id for doc_id in fingerprints}
    while unmerged_edges := [(a, b) for a, b in edges if groups[a] != groups[b]]:
        for a, b in unmerged_edges:
            groups[a] = groups[b] = min(groups[a], groups[b])
    return groups


def test_groups_match_brute_force(spark, corpus_dir, no_corpus_dir):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_rows(corpus_dir)
    }
    groups = reference_groups(fingerprints)
    expected = Counter(
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in fingerprints
    )
    assert collect_multiset(near_duplicates(spark, corpus_dir)) == expected
    assert near_duplicates(spark, no_corpus_dir).isEmpty()


def test_groups_near_duplicates_transitively(spark):
    words = generate_text(0, 1500).split()
    texts = {
        (offset * 37) % 400: " ".join(words[offset : offset + 1000])
        for offset in range(400)
    }
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    groups = reference_groups(fingerprints)
    assert (
        max(
            distance(fingerprints[doc_id], fingerprints[groups[doc_id]])
            for doc_id in groups
        )
        > 4
    )
    actual_df = find_near_duplicate_groups(documents(spark, texts.items()))
    assert dict(collect_tuples(actual_df, "doc_id", "component_id")) == groups


@pytest.mark.parametrize(
    "max_distance, crowd", [(0, None), (1, 3), (2, None), (2, 8), (3, None)]
)
def test_finds_all_close_pairs_with_skewed_buckets(spark, max_distance, crowd):
    rng = random.Random(max_distance)
    fingerprints = set()
    for centre, size in [
        (0, 400),
        (2**63, 30),
        *((rng.getrandbits(64), 6) for _ in range(40)),
    ]:
        for _ in range(size):
            bits = centre ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, 3))
            )
            fingerprints.add(bits - (bits >> 63 << 64))
    df = spark.createDataFrame(pa.table({"fingerprint": list(fingerprints)}))
    expected = {
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if distance(*pair) <= max_distance
    }
    assert collect_multiset(close_pairs(df, max_distance, crowd)) == Counter(expected)


def test_deduplication_keeps_one_full_row_per_group(spark):
    text_a = generate_text(1)
    text_b = generate_text(2)
    text_c = generate_text(3)
    rows = [
        (5, text_a),
        (3, text_a.upper()),
        (3, text_a.upper()),
        (None, text_a),
        (3, text_b),
    ]
    rows += [(None, text_c), (None, text_c), (8, None), (9, " ")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [(3, text_a.upper()), (3, text_b), (None, text_c), (8, None)]
    )


def test_large_bucket_uses_sort_merge_join_instead_of_broadcast(spark):
    skewed_df = (
        spark.range(50_000)
        .selectExpr("xxhash64(id) & 4294967295 AS fingerprint")
        .distinct()
    )
    fingerprints = np.array(collect_tuples(skewed_df)).ravel()
    masks = {1 << i | 1 << j for i in range(32) for j in range(32)}
    num_ordered_pairs = sum(
        np.isin(fingerprints ^ mask, fingerprints, assume_unique=True).sum()
        for mask in masks
    )
    pairs_df = close_pairs(skewed_df, 2)
    assert "SortMergeJoin [midpoint" in get_executed_plan(pairs_df).replace(
        "(skew=true)", ""
    )
    assert 2 * len(pairs_df.collect()) == num_ordered_pairs > 0
