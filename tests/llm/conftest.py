"""Corpus fixtures that combine generated documents and pages with edge cases."""

import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, read_rows, write_corpus

EDGE_CASE_PAGES = [
    (None, None),
    ("", ""),
    ("no scheme/en/", "<p>plain &amp;lt; text"),
    ("http://EXAMPLE.net", "<script>never closed <p>hidden"),
    ("http://example.net?x=/en/", "a < b <br/>c<!-- <p> -->d"),
    (
        "ftp://A.Example.NET/en/x#://other.com/de/",
        "<P class='x'> padded\t</P>\n\n<b>bold</b>",
    ),
    ("https://notexample.com/de/", None),
    ("https://example.com:8080/de/", "<<<>>>"),
    ("://net/", "<style>p{}</style>"),
    ("https://Ü.org/fr/\né", "é"),
]


@pytest.fixture(scope="session")
def corpus_dir(shop_dir, tmp_path_factory):
    docs = [tuple(row.values()) for row in read_rows(shop_dir)]
    docs += [(-100 + doc_id, *rest) for doc_id, *rest in EDGE_CASE_DOCUMENTS]
    pages = [tuple(row.values()) for row in read_rows(shop_dir, "pages")]
    pages += [(-1 - index, *page) for index, page in enumerate(EDGE_CASE_PAGES)]
    return write_corpus(tmp_path_factory.mktemp("corpus"), docs, pages)


@pytest.fixture(scope="session")
def no_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("no-corpus"))
