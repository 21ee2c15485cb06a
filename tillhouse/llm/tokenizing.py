"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

import json
import re
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_BYTES = 4

# Config of word-level BPE tokenizers, which drop whitespace and never merge across it.
_WORD_LEVEL = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = "!#$%&*,.:;?"
_PLAIN_WORD = f"^[{_LATIN_LETTERS}]+[{_PUNCTUATION}]*$"

# Maximum number of texts materialised as Python objects at once.
_ENCODE_BATCH_SIZE = 1 << 13

Encoder = Callable[[Iterable[pa.Array]], Iterator[pa.Array]]


def ids_to_bytes(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian uint32 values, readable by `numpy.frombuffer` as `<u4`."""
    return struct.pack(f"<{len(ids)}I", *ids)


def build_encoder(tokenizer_json: str) -> Encoder:
    """Build a function that encodes text batches in `ids_to_bytes` format, without special tokens.

    `tokenizer_json` is the content of the tokenizer file. The ids always match the library's output
    for the full text. Word-level tokenizers encode each distinct word only once across all batches,
    which is several times faster.
    """
    is_word_level = _is_word_level(json.loads(tokenizer_json))
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if is_word_level:
        return partial(_encode_by_word, tokenizer)
    return lambda batches: (
        _encode_distinct(partial(_encode_text, tokenizer), texts) for texts in batches
    )


def _is_word_level(config: dict) -> bool:
    return (
        all(config[key] == expected for key, expected in _WORD_LEVEL.items())
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
    )


def _encode_text(tokenizer: Tokenizer, text: str) -> bytes:
    return ids_to_bytes(tokenizer.encode(text, add_special_tokens=False).ids)


def _encode_by_word(
    tokenizer: Tokenizer, batches: Iterable[pa.Array]
) -> Iterator[pa.Array]:
    """Encode each distinct word once, buffering batches dictionary-encoded rather than as raw text."""
    batch_offsets, batch_indices, vocabularies = zip(
        *map(_dictionary_encode_words, batches)
    )
    unified_vocabularies = pa.chunked_array(vocabularies).dictionary_encode().chunks
    del vocabularies
    pa.default_memory_pool().release_unused()
    token_ids_by_word = _encode_words(tokenizer, unified_vocabularies[0].dictionary)
    pa.default_memory_pool().release_unused()
    for offsets, word_indices, vocabulary in zip(
        batch_offsets, batch_indices, unified_vocabularies, strict=True
    ):
        ids = token_ids_by_word.take(vocabulary.indices).take(word_indices)
        yield pc.binary_join(pa.ListArray.from_arrays(offsets, ids), b"")


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Split texts into words and return the per-text offsets, word indices and word dictionary."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.values.dictionary_encode()
    return word_lists.offsets, words.indices, words.dictionary


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Encode words as token ids, with a fast path for Latin-1 letters.

    The tokenizer spends most of its time tracking offsets through normalisation. A run of Latin-1
    letters is normalised per character and never split, so it is passed directly to the model. Only
    trailing punctuation and all other words go through the full tokenizer pipeline.
    """
    normalise = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    translation_table = {
        ord(letter): pre_tokenize(normalise(letter))[0][0] for letter in _LATIN_LETTERS
    }
    tokenize = tokenizer.model.tokenize

    def encode_letters(letters: str) -> bytes:
        return ids_to_bytes(
            [token.id for token in tokenize(letters.translate(translation_table))]
        )

    is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
    letters = pc.utf8_lower(
        pc.if_else(is_plain, pc.ascii_rtrim(words, _PUNCTUATION), "")
    )
    remainder = pc.if_else(is_plain, pc.utf8_ltrim(words, _LATIN_LETTERS), words)
    parts = _encode_distinct(encode_letters, letters), _encode_distinct(
        partial(_encode_text, tokenizer), remainder
    )
    return pc.binary_join_element_wise(*parts, b"")


def _encode_distinct(encode: Callable[[str], bytes], texts: pa.Array) -> pa.Array:
    dict_array = texts.dictionary_encode()
    distinct_texts = dict_array.dictionary
    encoded_chunks = [
        pa.array(
            map(
                encode, distinct_texts.slice(start, _ENCODE_BATCH_SIZE).to_numpy(False)
            ),
            pa.binary(),
        )
        for start in range(0, len(distinct_texts), _ENCODE_BATCH_SIZE)
    ]
    return (
        pa.chunked_array(encoded_chunks, pa.binary())
        .combine_chunks()
        .take(dict_array.indices)
    )
