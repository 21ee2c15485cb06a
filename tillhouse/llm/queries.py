"""Queries that run each operator with production settings over a full table in a data directory.

`documents.parquet` has doc_id, text, lang and source; `pages.parquet` has page_id, url and html.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import language
from tillhouse.llm.exact_dedup import find_exact_duplicate_groups, sha256
from tillhouse.llm.frames import stored
from tillhouse.llm.line_dedup import drop_boilerplate_lines
from tillhouse.llm.markup import extract_visible_text
from tillhouse.llm.mixing import MixConfig, plan_mix
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.pii import find_personal_data
from tillhouse.llm.pii_parsers import BASIC_KINDS
from tillhouse.llm.quality import score_quality
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.simhash import find_near_duplicate_groups
from tillhouse.llm.texts import utf8
from tillhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_url_rules,
    rule_table,
    url_host,
)

URL_RULES = [
    Rule("net", "/", BLOCK),
    Rule("example.net", "/en/", ALLOW),
    Rule("example.com", "/de/", BLOCK),
    Rule("org", "/fr/", ALLOW),
]
MIX_CONFIG = MixConfig(weights=(1, 2, 3), max_epochs=3)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_TOKENS = 4096
NUM_SHARDS = 40


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document corpus from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in `URL_RULES`, and verdict."""
    return apply_url_rules(read_pages(spark, data_dir), rule_table(spark, URL_RULES))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count under `MIX_CONFIG`, with its source's size and target."""
    return plan_mix(read_documents(spark, data_dir), MIX_CONFIG).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the `BASIC_KINDS` spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[f] for f in fields))
        )
        return F.array_join(entries, ",")

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASIC_KINDS
        ),
        sha256(format_spans(filter_spans(*BASIC_KINDS))).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic signals, filter flags and quality score."""
    return score_quality(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "quality"),
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's visible text without per-host boilerplate, and the removed line count."""
    return drop_boilerplate_lines(page_texts(read_pages(spark, data_dir)))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token id checksum."""
    return pack_for_training(read_documents(spark, data_dir)).drop("ids")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position after a uniform shuffle into `NUM_SHARDS` equal-count shards.

    `grown_shard` is null because adding a shard requires a full reshuffle under this strategy.
    """
    return assign_shards(read_documents(spark, data_dir), NUM_SHARDS).select(
        "doc_id",
        (F.octet_length(utf8("text")).cast("long") + 16).alias("size"),
        F.crc32(utf8("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability, training without the holdout set.

    Documents with a null id are also excluded from training, and their `held_out` is null.
    """
    docs = read_documents(spark, data_dir)
    return language.identify_languages(docs, language_model(docs)).select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps it."""
    groups = find_exact_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumnRenamed("digest", "text_sha256")


def page_texts(pages: DataFrame) -> DataFrame:
    """Return each page's id, `host` and visible `text`, materialised so HTML is parsed only once."""
    host = url_host("url").alias("host")
    text = extract_visible_text("html").alias("text")
    return stored(pages.select("page_id", host, text), "page-texts")


def language_model(docs: DataFrame) -> language.LanguageModel:
    """Train a language identification model, holding out a quarter of `docs` for evaluation."""
    return language.train_language_model(docs.filter(~_is_held_out()))


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return packed chunks with token ids and `ids_crc32`. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_documents(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    ).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _is_held_out() -> Column:
    return F.crc32(utf8(F.col("doc_id").cast("string"))) % 4 == 2
