"""End-to-end CLI tests, from crawled pages to sharded sequences. All pages are synthetic."""

import os

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import generate_text, write_corpus
from tillhouse.llm.cli import main
from tillhouse.llm.queries import TOKENIZER_FILE


def test_chained_commands_convert_pages_to_sharded_sequences(spark, tmp_path):
    bodies = [generate_text(n, 200) for n in range(8)]
    bodies[1] += " Ask ann@example.org."
    bodies += [
        bodies[0],
        bodies[2].replace(" ", "  "),
        generate_text(0, 200, "bcdfguvwxz"),
        "a rose",
    ]
    pages = [
        (n, f"http://a.test/{n}", f"<nav>Menu</nav>{body}")
        for n, body in enumerate(bodies)
    ]
    pages.append((12, "http://ads.a.test/", generate_text(12, 200)))
    examples = [
        (0, generate_text("one", 2000), "one"),
        (1, generate_text("two", 2000, "bcdfguvwxz"), "two"),
    ]
    write_corpus(tmp_path, examples, pages)
    (tmp_path / "rules.csv").write_text("host,path,verdict\nads.a.test,,block\n")
    table_paths = [tmp_path / "pages.parquet"]

    def run(command, *options, column="doc_id"):
        table_paths.append(tmp_path / command)
        main([command, *map(str, [*table_paths[-2:], *options])], spark)
        return sorted(pq.read_table(table_paths[-1])[column].to_pylist())

    assert run("filter-urls", "--rules", tmp_path / "rules.csv", column="page_id") == [
        *range(12)
    ]
    assert run("extract-text", "--max-ratio", 0.5, column="text") == sorted(bodies)
    language_args = ("--examples", tmp_path / "documents.parquet", "--wanted", "one")
    assert run("keep-languages", *language_args) == [*range(10), 11]
    assert run("keep-good") == [*range(10)]
    assert run("drop-copies") == [*range(1, 10)]
    assert run("drop-near-copies", "--max-distance", 3) == [*range(1, 9)]
    assert (
        sum(text.endswith("Ask [EMAIL].") for text in run("redact", column="text")) == 1
    )
    assert run("mix", "--weights", "a.test=1", "--budget", 10_000) == sorted(
        [*range(1, 9)] * 3
    )

    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pack_args = (
        "--tokenizer-path",
        tokenizer,
        "--end-id",
        2,
        "--pad-id",
        0,
        "--capacity",
        1024,
    )
    sequences = run("pack", *pack_args, column="ids")
    assert sum(len(ids) != 4 * 1024 for ids in sequences) <= 1 < len(sequences)
    assert run("shard", "--shards", 2, column="ids") == sequences


def test_mix_in_order_interleaves_sources_across_files(spark, tmp_path):
    write_corpus(tmp_path, [(n, f"text {n}", None, "ab"[n < 300]) for n in range(1000)])
    table_paths = [str(tmp_path / name) for name in ("documents.parquet", "mixed")]
    main(["mix", *table_paths, "--weights", "a=1", "b=1", "--in-order"], spark)
    files = sorted((tmp_path / "mixed").glob("*.parquet"))
    sources = [
        source for path in files for source in pq.read_table(path)["source"].to_pylist()
    ]
    assert len(files) > 1 and len(sources) == 1000
    assert all(first != second for first, second in zip(sources[::2], sources[1::2]))


def test_fails_fast_when_output_exists(spark, tmp_path):
    with pytest.raises(SystemExit, match="exists"):
        main(["redact", str(tmp_path / "absent"), str(tmp_path)], spark)
