"""Tests that boilerplate lines are dropped only from the host that repeats them across pages."""

from collections import Counter

from tests.llm.corpus import assert_matches_sql, documents, with_conflicting_columns
from tests.support import collect_multiset, configured, get_executed_plan
from tillhouse.llm.line_dedup import drop_boilerplate_lines
from tillhouse.llm.queries import pages_without_boilerplate


def test_pages_match_reference_sql_without_python_udfs(
    spark, corpus_dir, large_dir, no_corpus_dir
):
    for data_dir in (no_corpus_dir, corpus_dir, large_dir):
        pages = pages_without_boilerplate(spark, data_dir)
        assert_matches_sql(pages, data_dir, "pages_without_boilerplate")
    assert not any(node in get_executed_plan(pages) for node in ("Python", "Arrow"))


def test_boilerplate_ratio_counts_pages_per_host(spark):
    long_text = "\n".join(map(str, range(50_000)))
    cases = [
        ("shop", "menu\nfirst\n\n menu \nhalf", "first\n\nhalf", 2),
        ("shop", "menu\n\nhalf\nown\nown\nown", "\nhalf\nown\nown\nown", 1),
        ("shop", "menu\n", "", 1),
        ("shop", None, None, 0),
        ("blog", "menu", "menu", 0),
        *[(None, "menu", "menu", 0), ("", "menu", "menu", 0)] * 2,
        *[("mirror", long_text, "", 50_000)] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, c[1], None, c[0]) for c in cases])
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        cleaned_df = drop_boilerplate_lines(
            docs, max_ratio=0.5, min_pages=2, host_col="source"
        )
        actual = collect_multiset(cleaned_df, "source", "text", "n_dropped_lines")
    assert cleaned_df.columns == [*docs.columns, "n_lines", "n_dropped_lines"]
    assert actual == Counter((host, *expected) for host, _, *expected in cases)
