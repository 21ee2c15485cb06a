"""Materialize narrow intermediate tables and join their results back to the full rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import join_dimension
from tillhouse.storage.scratch import make_scratch_path

_COPIES_PER_CHUNK = 1 << 10


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as Parquet in shared scratch storage, so that it survives executor loss."""
    path = make_scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` with a unique `serial` that can spread identical rows across partitions."""
    return stored(df.withColumn("serial", F.monotonically_increasing_id()), label)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def replicate_rows(
    docs: DataFrame, key: Column, copy_counts: DataFrame, max_copies: int = 1
) -> DataFrame:
    """For each `key` in `copy_counts`, repeat one matching row of `docs` `copies` times.

    `key` is a struct, so its fields compare null-safely. Rows are deduplicated by key map-side
    before a single shuffle, which the join reuses. If `max_copies` is too large for one task, a
    second shuffle distributes the replication in chunks.
    """
    deduped_docs, copy_counts = _align_join_keys(
        docs, key, copy_counts.select("key", "copies")
    )
    matched_docs = deduped_docs.join(copy_counts, "key")
    if max_copies > _COPIES_PER_CHUNK:
        matched_docs = (
            matched_docs.withColumn(
                "made", F.expr(f"explode(sequence(0, copies - 1, {_COPIES_PER_CHUNK}))")
            )
            .withColumn("copies", F.expr(f"least(copies - made, {_COPIES_PER_CHUNK})"))
            .repartition(get_shuffle_partitions(docs), "key", "made")
        )
    repeat_expr = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return matched_docs.select("doc", repeat_expr).select("doc.*")


def attach_rows(docs: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Join each row of the materialized `keys_df` on `key` to one row of `docs`, added as `doc`.

    As in `replicate_rows`, one shuffle is enough unless a key is too frequent for one task.
    """
    is_balanced = (
        keys_df.groupBy("key")
        .count()
        .filter(F.col("count") > _COPIES_PER_CHUNK)
        .isEmpty()
    )
    deduped_docs, keys_df = _align_join_keys(docs, key, keys_df)
    return (
        keys_df.join(deduped_docs, "key")
        if is_balanced
        else join_dimension(keys_df, deduped_docs, "key", how="inner")
    )


def _align_join_keys(
    docs: DataFrame, key: Column, other_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return `docs` deduplicated to one `doc` per `key`, and `other_df` with the same key type.

    If the keys differed in field nullability, the join would cast them and add a shuffle.
    """
    key_type = other_df.schema["key"].dataType.simpleString()
    keyed_docs = docs.select(
        key.cast(key_type).alias("key"), F.struct("*").alias("doc")
    )
    row_number = F.expr(
        "row_number() OVER (PARTITION BY key ORDER BY xxhash64(string(doc)))"
    )
    deduped_docs = (
        keyed_docs.withColumn("place", row_number).filter("place = 1").drop("place")
    )
    return deduped_docs, other_df.withColumn("key", F.col("key").cast(key_type))
