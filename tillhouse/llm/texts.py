"""Shared text column helpers, the word pattern, and Arrow UDF utilities."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Matches the same words as `bytes.split()`.
WORD = r"[^\x20\x09-\x0D]+"

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH = "2m"


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def utf8(text: Column | str) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return or_empty(text).cast("binary")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: Column | str) -> Column:
    """Count the words in the text, returning 0 for null."""
    return F.regexp_count(or_empty(text), F.lit(WORD)).cast("long")


def apply_text_udf(
    func: Callable[[bytes], object], return_type: pa.DataType, text: Column | str
) -> Column:
    """Apply `func` to each text's UTF-8 bytes on the executors, in Arrow batches."""

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in batch], return_type)

    return F.arrow_udf(process_batch, from_arrow_type(return_type))(utf8(text))


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the Arrow batch size for memory-intensive tasks."""
    prev_batch_size = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, _SMALL_BATCH)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, prev_batch_size)
