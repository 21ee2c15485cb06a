"""Exact co-occurrence counts for item pairs that appear in multiple baskets.

Enumerating a basket's pairs is quadratic in its size, so baskets are split by size, following Deng,
Tao and Li, "Overlap set similarity joins with theoretical guarantees" (SIGMOD 2018).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import join_dimension
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.storage.scratch import checkpoint

MAX_SMALL_BASKET_SIZE = 32

_PAIR_COLUMNS = ["item_a", "item_b"]


def find_frequent_pairs(
    baskets: DataFrame, min_support: int, small: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Find pairs `item_a` < `item_b` in at least `min_support` baskets, with their `baskets` count.

    Each input row has a unique `basket` and its distinct, non-null `items`. Baskets with at most
    `small` items are fully enumerated. For large baskets, each item is excluded from enumeration in
    its `min_support` - 1 largest baskets. A frequent pair is still generated by the smallest basket
    containing it, and is then looked up in the excluded baskets. The cost of a very large basket is
    therefore linear in its size, unless other baskets are just as large.
    """
    is_small = F.size("items") <= small
    pair_counts = _count_pairs(baskets.filter(is_small))
    large_baskets = checkpoint(
        _explode_large_baskets(baskets.filter(~is_small), min_support, small)
    )
    if not large_baskets.isEmpty():
        pair_counts = checkpoint(
            _sum_pair_counts(
                pair_counts.union(_enumerate_large_basket_pairs(large_baskets))
            )
        )
        pair_counts = _sum_pair_counts(
            pair_counts.union(_find_excluded_item_pairs(pair_counts, large_baskets))
        )
    return pair_counts.filter(F.col("baskets") >= min_support)


def _explode_large_baskets(
    baskets: DataFrame, min_support: int, small: int
) -> DataFrame:
    """Return one row per basket and item; `sits_out` flags those excluded from enumeration."""
    basket_items = baskets.select(
        "basket",
        F.ceil(F.size("items") / small).alias("blocks"),
        F.explode("items").alias("item"),
    )
    largest = top_n_per_group(
        basket_items, "item", min_support - 1, F.desc("blocks"), F.desc("basket")
    )
    return (
        basket_items.join(largest.drop("blocks"), ["basket", "item"], "left")
        .withColumn("sits_out", F.isnotnull("rank_number"))
        .drop("rank_number")
    )


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_COLUMNS).agg(F.sum("baskets").alias("baskets"))


def _count_pairs(baskets: DataFrame) -> DataFrame:
    greater_items = F.filter("items", lambda item: item > F.col("item_a"))
    return (
        baskets.select("items", F.explode("items").alias("item_a"))
        .select("item_a", F.explode(greater_items).alias("item_b"))
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("baskets"))
    )


def _enumerate_large_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Enumerate each large basket's non-excluded item pairs with a self-join on basket and block."""
    included = basket_items.filter("NOT sits_out")
    item_block = F.pmod(F.xxhash64("item"), "blocks").alias("block")
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    left = included.select("basket", item_block, F.col("item").alias("item_a"))
    right = included.select("basket", all_blocks, F.col("item").alias("item_b"))
    pairs = left.join(right, ["basket", "block"]).filter("item_a < item_b")
    return pairs.select(*_PAIR_COLUMNS, F.lit(1))


def _find_excluded_item_pairs(pairs: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Return one row per occurrence of `pairs` in a large basket where either item was excluded.

    Each item is excluded from very few baskets, and only those are probed for the other item.
    """
    excluded = basket_items.filter("sits_out").select("item", "basket")
    other_item = F.when(F.col("item") == F.col("item_a"), F.col("item_b")).otherwise(
        F.col("item_a")
    )
    pair_items = pairs.select(
        *_PAIR_COLUMNS, F.explode(F.array(*_PAIR_COLUMNS)).alias("item")
    )
    probes = join_dimension(pair_items, excluded, "item", how="inner").withColumn(
        "item", other_item
    )
    matched = probes.join(basket_items, ["basket", "item"], "left_semi")
    return (
        matched.select(*_PAIR_COLUMNS, "basket")
        .distinct()
        .select(*_PAIR_COLUMNS, F.lit(1))
    )
