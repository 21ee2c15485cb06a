"""Pack documents into fixed-capacity training sequences with little padding and few splits.

Texts are tokenised once and split into full-length pieces and a remainder. Spark builds a histogram
of piece lengths, `bin_slack` computes a bin-packing plan from it, and each piece is placed by its
rank among pieces of the same length. The histogram has at most `capacity` rows at any scale.
"""

from collections import deque
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.bin_slack import PlacementRun, plan_runs
from tillhouse.llm.frames import numbered
from tillhouse.llm.ordering import with_exclusive_prefix_sum
from tillhouse.llm.texts import or_empty, small_batches
from tillhouse.llm.tokenizing import ID_BYTES, build_encoder, ids_to_bytes

_POOL_BYTES = 8 << 20
_PIECE_SCHEMA = pa.schema(
    {
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
    }
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    max_slack: int = 8,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document piece, with its assigned sequence and offset.

    Columns: id, `start` and `length` within the document's `doc_tokens`, the piece's `ids` as
    little-endian 32-bit integers, `sequence_id` and the `offset` within it, both contiguous from 0.

    `end_id` is appended to each document, so a null or empty text yields only that token. Every
    sequence except the last has at most `max_slack` unused positions; a remainder is split only if
    it fits no sequence within that limit. Duplicate rows and null ids get no special handling. The
    result is deterministic for given rows and seed, regardless of partitioning. Other columns are
    not read.
    """
    pieces = _tokenize_documents(
        docs, tokenizer_path, end_id, capacity, id_col, text_col
    )
    shuffle_key = F.xxhash64(F.lit(seed), "id", "start", "ids")
    with small_batches(docs.sparkSession):
        pieces = numbered(pieces.withColumn("lot", shuffle_key), "pieces")
    return _split_at_sequence_boundaries(
        _assign_positions(pieces, capacity, max_slack), capacity
    ).select(
        F.col("id").alias(id_col),
        *("start", "length", "ids", "doc_tokens"),
        F.expr(f"position div {capacity}").alias("sequence_id"),
        (F.col("position") % capacity).alias("offset"),
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id` with `ids`, `n_tokens` and piece `offsets`.

    The ids are padded to `capacity` unless the token count is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    padded = F.rpad(ids, capacity * ID_BYTES, F.lit(ids_to_bytes([pad_id])))
    return sequences.select(
        "sequence_id",
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
        "n_tokens",
        F.col("parts.offset").alias("offsets"),
    )


def _tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Tokenise documents into pieces. The tokenizer is broadcast, so executors need no local copy."""
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    definition_bc = docs.sparkSession.sparkContext.broadcast(definition)
    texts = docs.select(
        F.col(id_col).alias("id"), F.make_valid_utf8(or_empty(text_col))
    )
    schema = StructType([texts.schema["id"], *from_arrow_schema(_PIECE_SCHEMA)])
    return texts.mapInArrow(
        partial(_tokenize_batches, definition_bc, ids_to_bytes([end_id]), capacity),
        schema,
    )


def _tokenize_batches(
    definition: Broadcast,
    ending: bytes,
    capacity: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenise batches in pools of bounded size, reusing word encodings within each pool."""

    def iter_pool_texts(first_batch: pa.RecordBatch) -> Iterator[pa.Array]:
        pool_bytes = 0
        for batch in chain([first_batch], batches):
            pending_doc_ids.append(batch[0])
            yield batch[1]
            if (pool_bytes := pool_bytes + batch.nbytes) >= _POOL_BYTES:
                return

    encode, pending_doc_ids = None, deque()
    for first_batch in batches:
        encode = encode or build_encoder(definition.value)
        for encoded in encode(iter_pool_texts(first_batch)):
            yield _split_into_pieces(
                pending_doc_ids.popleft(), encoded, ending, capacity
            )


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.Array, ending: bytes, capacity: int
) -> pa.RecordBatch:
    pieces = []
    for doc_idx, value in enumerate(encoded):
        ids = value.as_py() + ending
        num_tokens = len(ids) // ID_BYTES
        for start in range(0, num_tokens, capacity):
            piece = ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
            pieces.append((doc_idx, start, len(piece) // ID_BYTES, piece, num_tokens))
    doc_indices, *columns = map(list, zip(*pieces))
    return pa.record_batch(columns, schema=_PIECE_SCHEMA).add_column(
        0, "id", doc_ids.take(doc_indices)
    )


def _split_at_sequence_boundaries(pieces: DataFrame, capacity: int) -> DataFrame:
    """Split the few pieces that cross a sequence boundary at their assigned `position`."""
    position = F.col("position")
    end = F.col("position") + F.col("length")

    def slice_piece(seq_start: Column) -> Column:
        slice_start = F.greatest(seq_start, position)
        offset = slice_start - position
        length = F.least(seq_start + capacity, end) - slice_start
        return F.struct(
            (F.col("start") + offset).alias("start"),
            length.alias("length"),
            F.substring("ids", offset * ID_BYTES + 1, length * ID_BYTES).alias("ids"),
            slice_start.alias("position"),
        )

    seq_starts = F.sequence(position - position % capacity, end - 1, F.lit(capacity))
    return pieces.select(
        "id", "doc_tokens", F.inline(F.transform(seq_starts, slice_piece))
    )


def _assign_positions(pieces: DataFrame, capacity: int, max_slack: int) -> DataFrame:
    """Add `position`, each piece's global token offset in the concatenated sequences."""
    runs = plan_runs(
        dict(pieces.groupBy("length").count().collect()), capacity, max_slack
    )
    schema = pa.schema(dict.fromkeys(PlacementRun._fields, pa.int64()))
    plan = pa.Table.from_pylist([run._asdict() for run in runs], schema)
    rank_in_run = "(rank - first_rank)"
    offset = F.expr(
        f"{rank_in_run} % windows * {capacity} + {rank_in_run} div windows * length"
    )
    piece_bytes = F.col("length") * ID_BYTES
    return (
        with_exclusive_prefix_sum(
            pieces,
            "rank",
            F.lit(1),
            ["lot", "serial"],
            by=["length"],
            payload=piece_bytes,
        )
        .join(F.broadcast(pieces.sparkSession.createDataFrame(plan)), "length")
        .where("first_rank <= rank AND rank < end_rank")
        .withColumn("position", F.col("position") + offset)
    )
