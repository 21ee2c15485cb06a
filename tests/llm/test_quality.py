"""Quality counts match a brute-force reference, and verdicts agree with held-out labels."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_multiset
from tillhouse.llm.quality import (
    Rule,
    score_quality,
    keep_good_texts,
    estimate_rule_accuracies,
)
from tillhouse.llm.queries import quality_verdicts

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def test_counts_match_brute_force(spark, corpus_dir, no_corpus_dir, tmp_path):
    edge_cases = [
        "a " * 8,
        "a " * 9,
        "x\n\n\nx\nx \n \n ",
        "1 2 3 4 5 6 7 8 - 1 2 3 4 5 6 7 8",
    ]
    for data_dir in (
        corpus_dir,
        no_corpus_dir,
        write_corpus(tmp_path, enumerate(edge_cases)),
    ):
        rows = quality_verdicts(spark, data_dir).collect()
        expected = [
            (d["doc_id"], *reference_counts(d["text"] or ""))
            for d in read_rows(data_dir)
        ]
        assert Counter(row[:7] for row in rows) == Counter(expected)
        assert not any(row.kept and row.base_failed for row in rows)


def test_verdicts_agree_with_held_out_labels(spark, large_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(large_dir, "labels")}
    rows = quality_verdicts(spark, large_dir).filter("NOT base_failed").collect()
    outcomes = Counter(
        (labels[row.doc_id], row.kept) for row in rows if row.doc_id in labels
    )
    assert outcomes[1, False] < 0.001 * outcomes[1, True], outcomes
    assert outcomes[0, True] < 0.01 * outcomes[0, False], outcomes


def test_estimates_rule_accuracies_without_labels(spark):
    rng = random.Random(2)
    accuracies = {"a": 0.95, "b": 0.85, "c": 0.75, "d": 0.6}

    def sample_votes(label):
        votes = {
            name: label if rng.random() < p else -label
            for name, p in accuracies.items()
        }
        return {name: vote * (rng.random() < 0.7) for name, vote in votes.items()}

    signals = pa.Table.from_pylist(
        [sample_votes(rng.choice([-1, 1])) for _ in range(30_000)]
    )
    rules = {name: Rule(bad=f"{name} < 0", good=f"{name} > 0") for name in accuracies}
    assert estimate_rule_accuracies(
        spark.createDataFrame(signals), rules
    ) == pytest.approx(accuracies, abs=0.02)


def test_filter_tolerates_one_negative_vote_and_preserves_columns(spark):
    price_text = generate_text(0, 100) + " $5" * 6 + " or" + " $7" * 6
    all_caps_text = " ".join(f"{word}!!" for word in generate_text(1).upper().split())
    good_rows = [
        (None, generate_text(2)),
        (None, generate_text(2)),
        (1, price_text),
        (4, generate_text(4, letters="абвгдеклмн")),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*good_rows, (2, all_caps_text), (3, None)])
    )
    verdict = score_quality(docs_df).filter("doc_id = 1").first()
    assert verdict.kept and verdict.votes.count(-1) == 1
    filtered_df = keep_good_texts(docs_df)
    assert (filtered_df.columns, collect_multiset(filtered_df, "doc_id", "text")) == (
        docs_df.columns,
        Counter(good_rows),
    )
