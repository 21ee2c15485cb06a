"""Tests that packing preserves the tokenizer's token IDs and fills sequences to near capacity."""

import os
import random
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path
from zlib import crc32

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_rows,
    with_conflicting_columns,
)
from tests.support import collect_multiset
from tillhouse.llm.bin_slack import find_closest_fill, plan_runs
from tillhouse.llm.packing import assemble_sequences, pack_documents
from tillhouse.llm.queries import TOKENIZER_FILE, packed_pieces
from tillhouse.llm.tokenizing import build_encoder, ids_to_bytes


def tokenizer_path(filename=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return [lengths[sequence_id] for sequence_id in range(len(lengths))]


def test_every_token_is_in_exactly_one_piece(spark, corpus_dir, no_corpus_dir):
    pieces = packed_pieces(spark, corpus_dir).collect()
    docs = read_rows(corpus_dir)
    pieces_by_doc = defaultdict(list)
    for piece in sorted(pieces):
        pieces_by_doc[piece.doc_id].append(piece)
    texts = [doc["text"] or "" for doc in docs]
    encoded = Tokenizer.from_file(tokenizer_path()).encode_batch(
        texts, add_special_tokens=False
    )
    for doc, encoding in zip(docs, encoded):
        ids, start = [*encoding.ids, 2], 0
        for piece in pieces_by_doc[doc["doc_id"]]:
            checksum = crc32(ids_to_bytes(ids[start : start + piece.length]))
            assert (piece.start, piece.doc_tokens, piece.ids_crc32) == (
                start,
                len(ids),
                checksum,
            )
            start += piece.length
        assert start == len(ids)
    *full_lengths, last_length = sequence_lengths(pieces)
    assert (
        all(4088 <= length <= 4096 for length in full_lengths) and last_length <= 4096
    )
    assert sum(piece.start % 4096 > 0 for piece in pieces) < 0.02 * len(docs)
    assert packed_pieces(spark, no_corpus_dir).isEmpty()


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoding_distinct_words_matches_full_text_tokenization(name):
    rng = random.Random(3)
    fragments = [
        *map(chr, range(256)),
        *"   aeT.,'İΣ́ ﬁ😀",
        "'s",
        "<|endoftext|>",
        "the ",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(20_000)
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encode = build_encoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))
    for batches in ([texts[:7], [""], texts[7:], EDGE_CASE_TEXTS[1:]], [[""]]):
        for batch, encoded in zip(batches, encode(map(pa.array, batches)), strict=True):
            for text, ids in zip(batch, encoded.to_pylist(), strict=True):
                assert ids == ids_to_bytes(
                    tokenizer.encode(text, add_special_tokens=False).ids
                ), text


def test_closest_fill_matches_brute_force():
    rng = random.Random(5)
    for _ in range(300):
        histogram = {
            length: rng.randint(0, 3) for length in rng.sample(range(1, 40), 5)
        }
        capacity = rng.randint(0, 90)
        candidates = product(
            *(range(0, (n + 1) * length, length) for length, n in histogram.items())
        )
        selected = find_closest_fill(histogram, capacity)
        assert selected <= Counter(histogram)
        assert sum(selected.elements()) == max(
            total for total in map(sum, candidates) if total <= capacity
        )


def test_plan_for_billions_of_pieces_stays_small():
    histogram = {length: 10**10 // (length + 50) for length in range(1, 1025)}
    runs = plan_runs(histogram, 1024, 0)
    assigned_counts = Counter()
    for run in runs:
        assert run.first_rank == assigned_counts[run.length]
        assigned_counts[run.length] = run.end_rank
    assert assigned_counts == histogram and len(runs) < 10 * 1024


def test_splits_pieces_that_do_not_fit_and_keeps_duplicate_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, [(None, "a " * 9), (7, "a " * 9)] * 5)
    )
    pieces = pack_documents(docs, tokenizer_path(), end_id=2, capacity=16, max_slack=0)
    assert sequence_lengths(pieces.collect()) == [16] * 6 + [4]
    repartitioned_pieces = pack_documents(
        docs.repartition(3), tokenizer_path(), 2, 16, 0
    )
    assert collect_multiset(repartitioned_pieces) == collect_multiset(pieces)

    token_ids = [*Tokenizer.from_file(tokenizer_path()).encode("a " * 9).ids, 2]
    sequences = (
        assemble_sequences(pieces, pad_id=0, capacity=16)
        .orderBy("sequence_id")
        .collect()
    )
    assert b"".join(row.ids for row in sequences) == ids_to_bytes(token_ids * 10)
    assert sequences[0].offsets == [0, 10]
    padded = assemble_sequences(
        pieces.filter("sequence_id = 0 AND offset = 0"), 9, 16
    ).first()
    assert padded.ids == ids_to_bytes(token_ids + [9] * 6)
