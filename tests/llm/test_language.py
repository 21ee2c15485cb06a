"""Tests for language identification: held-out accuracy, full-text prediction and filtering."""

from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_tuples
from tillhouse.llm.language import (
    identify_languages,
    keep_languages,
    train_language_model,
)
from tillhouse.llm.queries import language_model, predict_languages, read_documents

LATIN, GREEK = "aeinorst", "αεινορστ"


def is_held_out(doc_id):
    return crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (0, generate_text(0, 500, LATIN), "la"),
        (0, generate_text(0, 500, GREEK), "el"),
        (0, None, "xx"),
    ]
    return train_language_model(documents(spark, [*rows, (0, "unlabelled", None)]))


def test_held_out_accuracy(spark, corpus_dir, no_corpus_dir):
    docs = {doc["doc_id"]: doc for doc in read_rows(corpus_dir)}
    rows = predict_languages(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    for row in rows:
        has_letter = any(map(str.isalpha, docs[row.doc_id]["text"] or ""))
        assert (row.held_out, row.lang_pred != "und") == (
            is_held_out(row.doc_id),
            has_letter,
        )
        assert 0 <= row.score <= 1
    assert (
        np.mean([r.lang_pred == docs[r.doc_id]["lang"] for r in rows if r.held_out])
        > 0.97
    )
    assert predict_languages(spark, no_corpus_dir).isEmpty()


def test_training_excludes_held_out_labels(spark):
    rows = [
        (n, generate_text(n), "hidden" if is_held_out(n) else "shown")
        for n in range(40)
    ]
    assert language_model(documents(spark, rows)).languages == ["shown"]


def test_prediction_uses_full_text_and_ignores_adjacent_rows(spark, model):
    mostly_greek_text = generate_text(1, 20_000, LATIN) + generate_text(
        2, 30_000, GREEK
    )
    texts = ["Ro", mostly_greek_text, None, "", "42 !", "Ro", "字"]
    docs = with_conflicting_columns(
        documents(spark, [(None, text, "el") for text in texts])
    )
    actual = collect_tuples(
        identify_languages(docs.coalesce(1), model), "lang_pred", "score"
    )
    assert [lang for lang, _ in actual[:-1]] == ["la", "el", "und", "und", "und", "la"]
    assert (
        actual[0] == actual[5]
        and actual[2][1] == 0
        and actual[-1][0] in model.languages
    )


def test_filter_keeps_full_rows_for_requested_languages(spark, model):
    texts = [generate_text(3, 20, LATIN), generate_text(4, 20, GREEK), None, "123"]
    docs = with_conflicting_columns(documents(spark, [*enumerate(texts)] * 2))
    assert collect_multiset(keep_languages(docs, model)) == collect_multiset(
        docs.filter("doc_id < 2")
    )
    assert collect_multiset(keep_languages(docs, model, ["el"]), "doc_id") == Counter(
        {(1,): 2}
    )

    untrained = train_language_model(docs)
    assert collect_multiset(keep_languages(docs, untrained)) == collect_multiset(
        docs.filter("doc_id < 2")
    )
    assert set(
        collect_tuples(identify_languages(docs, untrained), "lang_pred", "score")
    ) == {("und", 0)}


def test_rejects_unseen_languages(spark, model):
    mostly_latin_text = (
        f"{generate_text(5, 50, LATIN)} {generate_text(5, 5, 'абвгдежз')}"
    )
    unseen_language_texts = [
        generate_text(6, 30, "абвгдежз"),
        generate_text(7, 30, "日本語文字山川"),
        generate_text(8, 30, "bcdfghjk"),
    ]
    docs = documents(spark, enumerate([mostly_latin_text, *unseen_language_texts]))
    known, *unknown = collect_tuples(
        identify_languages(docs, model), "lang_pred", "score"
    )
    assert known == ("la", pytest.approx(1))
    assert all(lang in model.languages and score < 0.01 for lang, score in unknown)
    assert collect_tuples(keep_languages(docs, model), "doc_id") == [(0,)]


def test_many_rare_labels_do_not_affect_other_language_scores(spark):
    # The noise labels are synthetic. Their texts are identical whether there is one label or 1,100.
    def train_and_predict(num_labels):
        rows = [
            (0, generate_text(0, 500, LATIN), "la"),
            (0, generate_text(0, 500, GREEK), "el"),
        ] * 20
        rows += [(0, "ж" * 400, f"junk-{i % num_labels}") for i in range(1100)]
        model = train_language_model(documents(spark, rows))
        texts = [
            generate_text(9, 3, LATIN),
            generate_text(9, 3, GREEK),
            generate_text(9, 30, "bcdfghjk"),
            "ж" * 40,
        ]
        docs = documents(spark, enumerate(texts))
        return collect_tuples(identify_languages(docs, model), "lang_pred", "score")

    baseline = train_and_predict(1)
    actual = train_and_predict(1100)
    assert actual[:2] == [
        ("la", pytest.approx(baseline[0][1])),
        ("el", pytest.approx(baseline[1][1])),
    ]
    assert baseline[2][1] < 0.01 and actual[2][1] <= baseline[2][1] * 1.001
    assert actual[3] == ("junk-0", pytest.approx(baseline[3][1] / 1100))


def test_filter_keeps_all_documents_labelled_high_quality(spark, large_dir):
    docs = read_documents(spark, large_dir)
    retained_ids = {
        doc_id
        for (doc_id,) in collect_tuples(
            keep_languages(docs, language_model(docs)), "doc_id"
        )
    }
    assert {
        row["doc_id"] for row in read_rows(large_dir, "labels") if row["quality"]
    } <= retained_ids
