"""Find exact duplicates with a three-stage aggregation that avoids hot keys.

Each task first combines its own duplicates map-side. The partial results are aggregated by digest
and salt, then merged across salts. Every stage groups by the full content, so the digest only
narrows the search and the result is exact even with hash collisions.

Only frequent digests are salted. The rest are fully aggregated after the second stage and drop
their content there, so the corpus is shuffled only once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import get_shuffle_partitions, stored, replicate_rows
from tillhouse.llm.texts import lower_ascii, or_empty
from tillhouse.operators.lookup import join_dimension

_SALTS_PER_TASK = 4


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 encoded text, in lowercase hexadecimal."""
    return F.sha2(content, 256)


def find_exact_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return the ID, `keep_id`, `group_size`, `kept` and `digest` for each row of `docs`.

    Texts are duplicates if they are identical after lowercasing A-Z; null is treated as empty.
    `keep_id` is the largest ID in the group, and is null only if all its IDs are null. Repeated
    rows are counted separately and are all `kept` if they have that ID. Other columns are not read.
    """
    texts = _hash_texts(docs, id_col, text_col, digest)
    digests = stored(texts.drop("content"), "digests")
    groups = stored(
        _aggregate_duplicates(texts, digests).drop("content"), "copy-groups"
    )

    collisions = groups.groupBy("digest").count().filter("count > 1").select("digest")
    if collisions.isEmpty():
        members = join_dimension(digests, groups, "digest")
    else:
        non_colliding_docs = join_dimension(
            digests, collisions, "digest", how="left_anti"
        )
        colliding_docs = join_dimension(texts, collisions, "digest", how="left_semi")
        content_matches = join_dimension(
            colliding_docs,
            _aggregate_duplicates(colliding_docs, digests, True),
            "digest",
            "content",
        )
        members = join_dimension(non_colliding_docs, groups, "digest").unionByName(
            content_matches.drop("content")
        )
    is_kept = F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")
    return members.select(
        F.col("id").alias(id_col), "keep_id", "group_size", is_kept, "digest"
    )


def drop_exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deduplicate `docs`, keeping one full row per group from `find_exact_duplicate_groups`."""
    texts = _hash_texts(docs, id_col, text_col, sha256)
    groups = _aggregate_duplicates(texts, stored(texts.drop("content"), "digests"))
    keys_to_keep = groups.select(
        _row_key("keep_id", F.col("digest")), F.lit(1).alias("copies")
    )
    return replicate_rows(
        docs,
        _row_key(id_col, sha256(_normalize_text(text_col))),
        stored(keys_to_keep, "copy-groups"),
    )


def _normalize_text(text_col: str) -> Column:
    return lower_ascii(or_empty(text_col))


def _row_key(id_col: str, digest: Column) -> Column:
    return F.struct(F.col(id_col).alias("id"), digest.alias("digest")).alias("key")


def _hash_texts(
    docs: DataFrame, id_col: str, text_col: str, digest: Callable
) -> DataFrame:
    texts = docs.select(
        F.col(id_col).alias("id"), _normalize_text(text_col).alias("content")
    )
    return texts.withColumn("digest", digest(F.col("content")))


def _aggregate_duplicates(
    texts: DataFrame, digests: DataFrame, with_content: bool = False
) -> DataFrame:
    """Return the `digest`, `keep_id` and `group_size` of each distinct text.

    Spark splits the first aggregation into a map-side partial and a post-shuffle final aggregate.
    """
    salted_groups = (
        texts.join(F.broadcast(_compute_salt_counts(digests)), "digest", "left")
        .groupBy("digest", F.pmod(F.xxhash64("id"), "salts").alias("salt"), "content")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    needs_content = F.isnotnull("salt") | F.lit(with_content)
    # Give each fully aggregated group a unique key so that it cannot merge with another.
    group_key = F.when(
        ~needs_content, F.struct("keep_id", F.xxhash64("content"))
    ).alias("name")
    return (
        salted_groups.groupBy(
            "digest",
            F.when(needs_content, F.col("content")).alias("content"),
            group_key,
        )
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .drop("name")
    )


def _compute_salt_counts(digests: DataFrame) -> DataFrame:
    """Return the number of `salts` for each digest that exceeds the per-salt row limit.

    The limit is a fixed fraction of all rows, which bounds how many digests can exceed it.
    """
    rows_per_salt = max(
        digests.count() / (_SALTS_PER_TASK * get_shuffle_partitions(digests)), 1
    )
    hot_digests = (
        digests.groupBy("digest").count().filter(F.col("count") > rows_per_salt)
    )
    return hot_digests.select(
        "digest", F.ceil(F.col("count") / rows_per_salt).alias("salts")
    )
