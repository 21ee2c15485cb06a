"""Tests that mix targets match reference water-filling and proportions hold across the stream."""

from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, read_rows, with_conflicting_columns
from tests.support import collect_multiset, collect_tuples
from tillhouse.llm.mixing import MixConfig, mix_sources, mixed_stream, plan_mix
from tillhouse.llm.queries import source_mix


def reference_water_filling(sizes, weights):
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        level = remaining_budget / sum(
            weights[source] for source in sizes.keys() - capped
        )
        over_cap = {
            s for s in sizes.keys() - capped if level * weights[s] > 3 * sizes[s]
        }
        if not over_cap:
            return {
                s: 3 * sizes[s] if s in capped else level * weights[s] for s in sizes
            }
        capped |= over_cap


def assert_meets_targets(plan):
    sizes = Counter()
    sampled = Counter()
    max_doc_size = defaultdict(int)
    for row in plan:
        sizes[row.source] += row.size
        sampled[row.source] += row.taken
        max_doc_size[row.source] = max(max_doc_size[row.source], row.size)
    sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_water_filling(
        sizes, {source: 1 + i % 3 for i, source in enumerate(sources)}
    )
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row.size and row.copies <= 3
    assert all(
        abs(sampled[source] - targets[source]) <= max_doc_size[source]
        for source in sizes
    )
    return targets


def test_sampled_sizes_are_within_one_document_of_targets(
    spark, corpus_dir, no_corpus_dir
):
    plan = source_mix(spark, corpus_dir).collect()
    sizes = {
        d["doc_id"]: len((d["text"] or "").encode().split())
        for d in read_rows(corpus_dir)
    }
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(sizes.items())
    assert_meets_targets(plan)
    assert source_mix(spark, no_corpus_dir).isEmpty()


def test_small_sources_hit_upsampling_cap_and_first_half_is_proportional(spark):
    counts = {"Zed": 2000, "ant": 2, "é": 150, "￿": 400, "😀": 40, None: 300}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(i, "w " * (1 + i % 9), None, source) for i, source in enumerate(sources)]
    docs = documents(spark, [*rows, (-1, None, None, "blank")])
    plan = plan_mix(docs, MixConfig((1, 2, 3))).orderBy("doc_id").collect()
    targets = assert_meets_targets(plan)
    assert {row.copies for row in plan if row.source in ("ant", "😀")} == {3}

    stream = sorted(
        (offset, row.size, row.source) for row in plan for offset in row.offsets
    )
    assert all(prev[0] + prev[1] == curr[0] for prev, curr in zip(stream, stream[1:]))
    first_half_sizes = Counter()
    for offset, size, source in stream:
        first_half_sizes[source] += size * (2 * offset < sum(targets.values()))
    assert all(
        abs(first_half_sizes[source] - target / 2) < 25
        for source, target in targets.items()
    )
    assert (
        plan_mix(docs.repartition(5), MixConfig((1, 2, 3))).orderBy("doc_id").collect()
        == plan
    )


def test_named_weights_resample_full_rows_to_budget(spark):
    rows = [(None, "a b", None, None)] * 10 + [
        (n, "c d", None, "web") for n in range(100)
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (1, "e f", None, "unlisted")])
    )
    mixed_df = mix_sources(docs, MixConfig({None: 1, "web": 2}, budget=120))
    assert mixed_df.columns == docs.columns
    assert dict(collect_tuples(mixed_df.groupBy("source").count())) == {
        None: 20,
        "web": 40,
    }


def test_upsampling_spreads_hot_row_across_partitions(spark):
    rows = [(1, "same", None, "hot")] * 10_000 + [(2, "w " * 50_000, None, "web")]
    mixed_df = mix_sources(
        documents(spark, rows), MixConfig({"hot": 3, "web": 5}, budget=80_000)
    )
    assert dict(collect_tuples(mixed_df.groupBy("doc_id").count())) == {1: 30_000, 2: 1}
    assert (
        max(
            count
            for _, count in collect_tuples(
                mixed_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 10_000
    )


@pytest.mark.parametrize("identical_rows", [5, 1500])
def test_stream_matches_mix_and_every_prefix_is_proportional(spark, identical_rows):
    rows = [
        (n, "w " * (1 + n % 5), None, "web" if n % 3 else None) for n in range(3000)
    ]
    rows += [(None, "same", None, None)] * identical_rows + [(-1, None, None, "web")]
    docs = with_conflicting_columns(documents(spark, rows))
    config = MixConfig({None: 1, "web": 1})
    stream = mixed_stream(docs, config)
    assert collect_multiset(stream.drop("offset")) == collect_multiset(
        mix_sources(docs, config).drop("offset")
    )

    texts, sources, offsets = zip(*collect_tuples(stream, "text", "source", "offset"))
    sizes = [len(text.split()) for text in texts]
    assert list(offsets) == list(accumulate(sizes[:-1], initial=0))
    imbalances = accumulate(
        size if source else -size for size, source in zip(sizes, sources)
    )
    assert max(map(abs, imbalances)) <= max(sizes)


def test_stream_is_empty_for_empty_input(spark):
    assert mixed_stream(documents(spark, []), MixConfig({"web": 1})).isEmpty()
