"""Identify languages by multinomial naive Bayes over hashed character n-grams.

Tasks count the n-grams of their labelled texts, and Spark aggregates the counts into a matrix with
a fixed number of buckets per language. The matrix is stored sparsely and broadcast in blocks of a
few languages, so a rare label costs no more than its n-grams. Each batch is scored against one
block at a time. Long texts are processed in chunks and never truncated.

Crawls contain languages missing from the training data. These are modelled as an extra class with a
uniform distribution over buckets, so such a text scores near 0 even for its best-matching language.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.texts import utf8

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_SMOOTHING = 0.1
_UNKNOWN_PRIOR = 0.01
_BLOCK_CHARS = 1 << 15
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS

# Number of languages a task counts or scores at a time; uses at most 32 MB.
_BLOCK_LANGUAGES = 16
_BLOCK_CELLS = _BLOCK_LANGUAGES * _BUCKETS

# A sparse block of the language-by-bucket matrix: sorted nonzero cell indices and their counts.
Block = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors and n-gram counts by bucket, with the counts stored in `blocks`."""

    languages: Sequence[str]
    log_priors: np.ndarray
    blocks: Sequence[Block]


def train_language_model(
    examples: DataFrame, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Train on all rows with a non-null text and language, including duplicates."""
    labelled = examples.filter(F.isnotnull(text_col) & F.isnotnull(lang_col)).select(
        utf8(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")
    )
    doc_counts = dict(sorted(labelled.groupBy("lang").count().collect()))
    languages = list(doc_counts)

    packed = (
        labelled.mapInArrow(partial(_count_ngrams, languages), "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .withColumn("block", F.expr(f"cell DIV {_BLOCK_CELLS}"))
        .groupBy("block")
        .applyInArrow(
            _pack_block_counts,
            "block long, cells binary, counts binary, count_type string",
        )
    )
    empty = np.zeros(0, np.uint32)
    blocks = [(empty, empty) for _ in languages[::_BLOCK_LANGUAGES]]
    for block_id, cells, counts, count_type in packed.toLocalIterator():
        blocks[block_id] = np.frombuffer(cells, np.uint32), np.frombuffer(
            counts, count_type
        )
    priors = np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    return LanguageModel(languages, np.log(priors), blocks)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the most likely language as `lang_pred` and its probability as `score`.

    Predictions use only the text. The result is `und` with score 0 if the text is null or has no
    letters, or if the model has no languages. Out-of-distribution text, such as text in an unseen
    script, gets the closest language with a score near 0. Ties go to the first language by name.
    All rows are returned, and existing columns with these two names are overwritten.
    """
    prediction = _predict_language(docs.sparkSession, model, text_col)
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Sequence[str] | None = None,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Filter to rows predicted to be in a `wanted` language with a score of at least `min_score`.

    `wanted` defaults to all the model's languages. If the model has no languages, only rows whose
    text has no letters are dropped.
    """
    if not model.languages:
        return docs.filter(F.col(text_col).rlike(r"\p{L}"))
    if wanted is None:
        wanted = [language for language in model.languages if language != UNDETERMINED]
    prediction = _predict_language(docs.sparkSession, model, text_col)
    return docs.filter(
        prediction["language"].isin(list(wanted)) & (prediction["score"] >= min_score)
    )


def _predict_language(
    spark: SparkSession, model: LanguageModel, text_col: str
) -> Column:
    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score")
        )
    blocks = [spark.sparkContext.broadcast(block) for block in model.blocks]
    labels = np.array(model.languages, object)
    log_priors = model.log_priors
    seen_mask, total_ngrams = np.zeros(_BUCKETS, bool), 0
    for cells, counts in model.blocks:
        seen_mask[cells % _BUCKETS] = True
        total_ngrams += int(counts.sum())

    def predict_batch(texts: pa.Array) -> pa.Array:
        best_idx = np.zeros(len(texts), np.intp)
        max_logits, log_sum = np.full((2, len(texts)), -np.inf)
        for start, block in zip(range(0, len(labels), _BLOCK_LANGUAGES), blocks):
            block_log_priors = log_priors[start : start + _BLOCK_LANGUAGES]
            matrix = _log_likelihoods(
                block.value, len(block_log_priors), seen_mask, total_ngrams
            )
            logits, position_counts = _sum_ngram_weights(texts, matrix)
            # Each character appears in n-grams of every length, so correct for the overcounting.
            logits = logits / _MAX_NGRAM_LENGTH + block_log_priors
            best_idx = np.where(
                logits.max(axis=1) > max_logits, start + logits.argmax(axis=1), best_idx
            )
            max_logits = np.maximum(max_logits, logits.max(axis=1))
            log_sum = np.logaddexp.reduce([log_sum, *logits.T])
        unknown_logits = np.log(
            _UNKNOWN_PRIOR
        ) - position_counts * _BUCKET_BITS * np.log(2)
        scores = np.exp(max_logits - np.logaddexp(log_sum, unknown_logits))
        has_letter = position_counts > 0
        predictions = np.where(has_letter, labels[best_idx], UNDETERMINED)
        columns = [pa.array(predictions, pa.string()), pa.array(scores * has_letter)]
        return pa.StructArray.from_arrays(columns, ["language", "score"])

    return F.arrow_udf(predict_batch, "language string, score double")(utf8(text_col))


def _log_likelihoods(
    block: Block, languages: int, seen_mask: np.ndarray, total_ngrams: int
) -> np.ndarray:
    """Build a block's dense language-by-bucket matrix of smoothed log probabilities."""
    cells, counts = block
    # Buckets never seen in training penalise all languages equally.
    unseen_prob = _SMOOTHING / (total_ngrams + _SMOOTHING * _BUCKETS)
    matrix = np.full((languages, _BUCKETS), np.log(unseen_prob), np.float32)
    bounds = np.searchsorted(cells, np.arange(1, languages) * _BUCKETS)
    for weights, row_cells, row_counts in zip(
        matrix, np.split(cells, bounds), np.split(counts, bounds)
    ):
        total = row_counts.sum() + _SMOOTHING * np.count_nonzero(seen_mask)
        weights[seen_mask] = np.log(_SMOOTHING / (total or 1))
        weights[row_cells % _BUCKETS] = np.log(
            (row_counts.astype(float) + _SMOOTHING) / total
        )
    return matrix


def _sum_ngram_weights(
    texts: pa.Array, matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's summed weights per row of `matrix` and its number of n-gram positions."""
    totals = np.zeros((len(texts), len(matrix)))
    position_counts = np.zeros(len(texts), np.int64)
    for text_indices, buckets in _ngram_blocks(texts):
        starts = np.flatnonzero(np.diff(text_indices, prepend=-1))
        position_counts[text_indices[starts]] += np.diff(
            starts, append=len(text_indices)
        )
        for lang_idx, weights in enumerate(matrix):
            scores = weights.take(buckets).sum(axis=0)
            totals[text_indices[starts], lang_idx] += np.add.reduceat(
                scores, starts, dtype=float
            )
    return totals, position_counts


def _count_ngrams(
    languages: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts by cell, flushing a language early when too many are buffered."""
    cell_offsets = {
        language: index * _BUCKETS for index, language in enumerate(languages)
    }
    counters = defaultdict(partial(np.zeros, _BUCKETS, np.int64))

    def flush_counter() -> pa.RecordBatch:
        language, counts = counters.popitem()
        nonzero = np.flatnonzero(counts)
        return pa.record_batch(
            {"cell": cell_offsets[language] + nonzero, "n": counts[nonzero]}
        )

    for batch in batches:
        texts_by_language = defaultdict(list)
        for language, text in zip(batch["lang"].to_pylist(), batch["text"]):
            texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            if language not in counters and len(counters) == _BLOCK_LANGUAGES:
                yield flush_counter()
            for _, buckets in _ngram_blocks(texts):
                np.add.at(counters[language], buckets.ravel(), 1)
    while counters:
        yield flush_counter()


def _pack_block_counts(block: pa.Table) -> pa.Table:
    """Serialise a block's aggregated counts into one row, using the smallest dtype that fits."""
    block = block.sort_by("cell")
    cells = block["cell"].to_numpy() % _BLOCK_CELLS
    counts = block["n"].to_numpy()
    count_type = np.min_scalar_type(counts.max())
    row = {
        "block": block["block"][0].as_py(),
        "cells": cells.astype(np.uint32).tobytes(),
        "counts": counts.astype(count_type).tobytes(),
        "count_type": count_type.name,
    }
    return pa.Table.from_pylist([row])


def _ngram_blocks(
    texts: Iterable[pa.Scalar],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a batch's sparse text-by-bucket matrix in blocks of bounded size.

    For each position at or just before a letter, a block holds the text index and a column with
    the buckets of the n-grams starting at that position.
    """
    overlap = _MAX_NGRAM_LENGTH - 1
    text_indices, chunks, size = [], [], 0
    for text_idx, value in enumerate(texts):
        text = f" {value.as_py().decode(errors='replace').lower()}{' ' * overlap}"
        for start in range(0, len(text) - overlap, _BLOCK_CHARS):
            text_indices.append(text_idx)
            chunks.append(text[start : start + _BLOCK_CHARS + overlap])
            size += len(chunks[-1])
            if size >= _BLOCK_CHARS:
                yield _hash_ngrams(text_indices, chunks)
                text_indices, chunks, size = [], [], 0
    if chunks:
        yield _hash_ngrams(text_indices, chunks)


def _hash_ngrams(
    text_indices: list[int], chunks: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Hash n-grams into buckets. Each chunk's trailing overlap is used only as lookahead."""
    overlap = _MAX_NGRAM_LENGTH - 1
    code_points = np.frombuffer("".join(chunks).encode("utf-32-le"), "<u4")
    is_letter = np.char.isalpha(code_points.view("<U1"))
    code_points = np.where(is_letter, code_points, np.uint32(_SPACE))
    lengths = [len(chunk) for chunk in chunks]
    is_ngram_start = is_letter | np.roll(is_letter, -1)
    is_ngram_start[np.cumsum(lengths)[:, None] - np.arange(1, overlap + 1)] = False

    positions = np.flatnonzero(is_ngram_start)
    hashes = np.zeros(len(positions), np.uint32)
    buckets = np.empty((_MAX_NGRAM_LENGTH, len(positions)), np.intp)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes ^ code_points[offset:].take(positions)) * _HASH_MULTIPLIER
        buckets[offset] = hashes >> (32 - _BUCKET_BITS)
    return np.repeat(text_indices, lengths).take(positions), buckets
