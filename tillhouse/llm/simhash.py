"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Fingerprinting follows Charikar (STOC 2002), and the search follows Norouzi, Punjani and Fleet,
"Fast search in Hamming space with multi-index hashing" (CVPR 2012). Texts are scanned once and all
later stages use distinct fingerprints, so exact duplicates add no search cost.
"""

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.frames import stored, replicate_rows
from tillhouse.llm.texts import apply_text_udf
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import join_dimension

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15

# A segment should have about log2(documents) bits, so that each bucket holds few fingerprints.
_SEGMENT_BITS = 32
_SEGMENTS = _BITS // _SEGMENT_BITS

# Verifying this many matches per bucket costs about as much as shuffling two radius-1 Hamming balls.
_HOT_BUCKET_THRESHOLD = 126


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash as a long: the bits set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than
    `shingle_words` is a single shingle. Null texts and texts without words return zero.
    """
    return apply_text_udf(
        partial(_fingerprint, shingle_words=shingle_words), pa.int64(), text
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, `fingerprint` and `component_id` for each row of `docs`.

    Documents are connected if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest id in the connected component. All texts without words share a
    component. Null ids sort last, so `component_id` is null only if every id in the group is null.
    Duplicate rows are preserved, and other columns are not read.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words, id_col, text_col)
    return join_dimension(
        fingerprints,
        _find_group_representatives(fingerprints, max_distance),
        "fingerprint",
    ).select(
        F.col("key.id").alias(id_col),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicate_groups` group: the one with the smallest id."""
    representatives = _find_group_representatives(
        _compute_fingerprints(docs, shingle_words, id_col, text_col), max_distance
    )
    keys_to_keep = representatives.select(
        F.col("leader").alias("key"), F.lit(1).alias("copies")
    ).distinct()
    return replicate_rows(docs, _row_key(id_col, text_col), keys_to_keep)


def close_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int | None = None
) -> DataFrame:
    """Find all `low`, `high` pairs within `max_distance` bits, given distinct `fingerprint` values.

    If two fingerprints are close, at least one of their segments is within a smaller Hamming
    distance. Each fingerprint probes a small Hamming ball around each of its segments, and the
    candidates are verified on all bits.

    Pairwise comparison within a bucket is quadratic, so fingerprints in buckets larger than
    `max_bucket_size` are removed from the index and matched using Hamming balls over all bits
    instead. This finds the same pairs with no false positives.
    """
    max_bucket_size = (
        _HOT_BUCKET_THRESHOLD if max_bucket_size is None else max_bucket_size
    )
    all_fingerprints = fingerprints.select("fingerprint")
    hot_buckets = (
        _build_segment_index(all_fingerprints)
        .groupBy("segment", "value")
        .count()
        .filter(F.col("count") > max_bucket_size)
    )
    hot_fingerprints = stored(
        _fingerprints_in_buckets(hot_buckets, all_fingerprints), "crowded-fingerprints"
    )
    if hot_fingerprints.isEmpty():
        return _find_segment_matches(all_fingerprints, max_distance)
    sparse_fingerprints = all_fingerprints.join(
        hot_fingerprints, "fingerprint", "left_anti"
    )
    return _find_segment_matches(sparse_fingerprints, max_distance).union(
        _find_hot_bucket_matches(hot_fingerprints, all_fingerprints, max_distance)
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _row_key(id_col: str, text_col: str) -> Column:
    """Build a row key that sorts null ids last and uses a text hash to distinguish duplicate ids."""
    return F.struct(
        F.isnull(id_col).alias("anonymous"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text_hash"),
    ).alias("key")


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    fingerprint_expr = fingerprint(text_col, shingle_words).alias("fingerprint")
    return stored(
        docs.select(_row_key(id_col, text_col), fingerprint_expr), "fingerprints"
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return each distinct `fingerprint` with its group's smallest key as `leader`."""
    min_keys = stored(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key")),
        "distinct-prints",
    )
    pairs = stored(close_pairs(min_keys, max_distance), "close-pairs")
    endpoints = F.explode(F.array("low", "high")).alias("fingerprint")
    edges = pairs.select(endpoints, F.struct("low", "high").alias("pair"))
    components = connected_components(edges, "fingerprint", "pair").join(
        min_keys, "fingerprint"
    )
    components = stored(components, "components")
    representatives = components.groupBy("component").agg(F.min("key").alias("leader"))
    assignments = join_dimension(components, representatives, "component").select(
        "fingerprint", "leader"
    )
    return min_keys.join(assignments, "fingerprint", "left").select(
        "fingerprint", F.coalesce("leader", "key").alias("leader")
    )


def _build_segment_index(fingerprints: DataFrame) -> DataFrame:
    """Index each `fingerprint` under one (`segment`, `value`) bucket per segment."""
    segments = [
        F.struct(
            F.lit(segment_id).alias("segment"), _segment(segment_id).alias("value")
        )
        for segment_id in range(_SEGMENTS)
    ]
    return fingerprints.select("fingerprint", F.inline(F.array(*segments)))


def _fingerprints_in_buckets(buckets: DataFrame, fingerprints: DataFrame) -> DataFrame:
    matches = join_dimension(
        _build_segment_index(fingerprints), buckets, "segment", "value", how="left_semi"
    )
    return matches.select("fingerprint").distinct()


def _with_probe_values(entries: DataFrame, max_distance: int) -> DataFrame:
    """Explode each index entry into one row per `nearby` value in its Hamming ball.

    The radii sum to more than `max_distance - _SEGMENTS`, which guarantees no close pair is missed.
    """
    radii = [
        (max_distance - segment_id) // _SEGMENTS for segment_id in range(_SEGMENTS)
    ]
    masks_by_segment = F.array(
        *(_hamming_ball_masks(_SEGMENT_BITS, radius) for radius in radii)
    )
    with_masks = entries.withColumn(
        "flips", F.explode(masks_by_segment[F.col("segment")])
    )
    return with_masks.withColumn("nearby", F.expr("value ^ flips"))


def _find_segment_matches(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find close pairs by probing the segment index.

    Forces a sort-merge join because Spark estimates exploded rows to be no larger than their
    source and would otherwise broadcast them.
    """
    index = _build_segment_index(fingerprints)
    probes = (
        _with_probe_values(index, max_distance)
        .filter("nearby <= value")
        .selectExpr("fingerprint AS other", "segment", "nearby AS value")
    )
    candidates = probes.join(index.hint("merge"), ["segment", "value"])
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    return _as_pairs(candidates.filter(distance.between(1, max_distance)))


def _find_hot_bucket_matches(
    hot_fingerprints: DataFrame, all_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Find close pairs for fingerprints in hot buckets using a meet-in-the-middle join.

    Two fingerprints are close if and only if their Hamming balls of half the distance share a
    `midpoint`. Candidates are limited to the buckets that the hot fingerprints would have probed.
    Neither side of the join is broadcast.
    """

    def explode_hamming_ball(
        fingerprints: DataFrame, output_col: str, radius: int
    ) -> DataFrame:
        with_masks = fingerprints.withColumn(
            "flips", F.explode(_hamming_ball_masks(_BITS, radius))
        )
        return with_masks.selectExpr(
            f"fingerprint AS {output_col}", "fingerprint ^ flips AS midpoint"
        )

    buckets = _build_segment_index(hot_fingerprints).drop("fingerprint").distinct()
    probed_buckets = _with_probe_values(buckets, max_distance).selectExpr(
        "segment", "nearby AS value"
    )
    candidates = _fingerprints_in_buckets(
        probed_buckets.hint("merge"), all_fingerprints
    )
    hot_midpoints = explode_hamming_ball(
        hot_fingerprints, "other", max_distance - max_distance // 2
    )
    candidate_midpoints = explode_hamming_ball(
        candidates, "fingerprint", max_distance // 2
    )
    return _as_pairs(
        hot_midpoints.join(candidate_midpoints.hint("merge"), "midpoint").filter(
            "other != fingerprint"
        )
    )


def _as_pairs(matches: DataFrame) -> DataFrame:
    pair_cols = ("fingerprint", "other")
    return matches.select(
        F.least(*pair_cols).alias("low"), F.greatest(*pair_cols).alias("high")
    ).distinct()


def _segment(segment_id: int) -> Column:
    shifted = F.shiftrightunsigned("fingerprint", segment_id * _SEGMENT_BITS)
    return shifted.bitwiseAND((1 << _SEGMENT_BITS) - 1)


def _hamming_ball_masks(num_bits: int, radius: int) -> Column:
    """Return all masks with at most `radius` of the low `num_bits` bits set; empty if `radius` < 0."""
    masks = [
        sum(1 << bit for bit in set_bits)
        for count in range(radius + 1)
        for set_bits in combinations(range(num_bits), count)
    ]
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    return F.from_json(F.lit(str(signed_masks)), "array<bigint>")
