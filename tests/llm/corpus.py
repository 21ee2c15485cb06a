"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import collect_multiset
from tillhouse.statements import statement

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Names of the intermediate columns that the operators use internally.
INTERNAL_COLUMN_NAMES = """
    id key serial lot range part position size count content digest salt copies doc row page place
    fingerprint rule verdict path lines line start length ids signals offset a.b
""".split()


def table(schema, rows):
    """Build an Arrow table from tuples, filling missing trailing columns with null."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark, rows):
    return spark.createDataFrame(table(DOCUMENT_SCHEMA, rows))


def with_conflicting_columns(df):
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in INTERNAL_COLUMN_NAMES)
    )


def write_corpus(output_dir, docs=(), pages=()):
    pq.write_table(table(DOCUMENT_SCHEMA, docs), f"{output_dir}/documents.parquet")
    pq.write_table(table(PAGE_SCHEMA, pages), f"{output_dir}/pages.parquet")
    return str(output_dir)


def read_rows(data_dir, table_name="documents"):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def generate_text(seed, num_words=60, letters="aeinorstlm"):
    """Generate sentences of random words built from `letters`."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(letters, k=rng.randint(1, 8))) for _ in range(num_words)
    ]
    return " ".join(
        f"{' '.join(words[i : i + 9]).capitalize()}." for i in range(0, num_words, 9)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "One",
    "two Words",
    "ÄÖÜ İstanbul ΣΊΣΥΦΟΣ straße",
    "no break here \x1c\x85 é \x00",
    "日本語のテキスト 😀 𝒜𝒷",
    "12345 ... !!!",
    generate_text("long", 60_000),
]
EDGE_CASE_DOCUMENTS = [
    (doc_id, text, "en" if doc_id % 3 else None, "web" if doc_id % 2 else None)
    for doc_id, text in enumerate(EDGE_CASE_TEXTS, start=-3)
]


def assert_matches_sql(df, data_dir, query_name):
    with duckdb.connect() as connection:
        for source in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {source} AS FROM '{data_dir}/{source}.parquet'"
            )
        reference = connection.sql(statement(query_name))
        assert df.columns == reference.columns
        actual = collect_multiset(df)
        expected = Counter(reference.fetchall())
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])
