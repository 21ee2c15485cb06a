"""Recommend products that a buyer has not purchased yet, based on item co-occurrence.

Each purchased product contributes a partial score (a vote) to every product that co-occurs with it
in a basket. Popular products get a smaller vote for every buyer, which also backfills short lists.

A popular product co-occurs with the whole catalog, so long vote lists are scanned in descending
order of strength, stopping once no unseen product can reach a buyer's top N. The unread votes of
the remaining candidates are then looked up (Fagin, Lotem and Naor, "Optimal aggregation algorithms
for middleware", 2001). The result is identical to that of a full scan.

Small baskets are exploded into product pairs. A large basket has too many pairs, so the votes of a
buyer's products in it are summed first and then applied to each of its products. Both paths give
the same scores.

Votes far outnumber purchases. They are shuffled as pages (numeric arrays), one batch of buyers at
a time, and the task that explodes them writes only the candidates.
"""

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.lookup import join_dimension
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.operators.running import with_preceding_aggregates
from tillhouse.operators.sizes import broadcast_if_small
from tillhouse.plans.order_lines import get_current_baskets
from tillhouse.plans.rfm import with_age_days
from tillhouse.session import run_concurrently
from tillhouse.sources.datasets import read_table
from tillhouse.storage.scratch import checkpoint, release_shuffles

NUM_RECOMMENDATIONS = 5
HOLDOUT_DAYS = 14

# Model hyperparameters: the basket pseudo-count that smooths the votes of rare products, and the
# weight of the popularity score.
PRIOR_BASKETS = 10
POPULARITY_WEIGHT = 0.3

# Votes use fixed-point arithmetic so that sums do not depend on the order of addition.
_FIXED_POINT_UNIT = 2.0**-36
_DEPTH_GROWTH = 32

# Aggregating by basket costs a row per buyer of its products, so small baskets use pairs instead.
_MAX_SMALL_BASKET_SIZE = 256

# Lists up to this length are cheaper to scan in full than to look up for every candidate.
_SHORT_LIST = 256

_TIE_SLICES = 64
_VOTES_PER_PAGE = 32
_VOTES_PER_TASK = 1 << 18

# Each pass shuffles this many votes per purchase, which keeps shuffle files linear in input size.
_VOTES_PER_PURCHASE = 8

_VOTE_COLUMNS = ["product", "strength", "popularity"]
_CANDIDATE_KEYS = ["buyer", "product"]
_LINK_KEYS = ["source", "product"]
_SLICE_KEYS = ["buyer", "slice"]

# Sentinel popularity value for a product that the buyer already owns.
_OWNED_MARKER = -1


def recommend(
    baskets: DataFrame,
    count: int = NUM_RECOMMENDATIONS,
    small: int = _MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return up to `count` top-scoring unpurchased products for each buyer in `baskets`.

    All of a basket's distinct `items` are used, regardless of order. Baskets with at most `small`
    items are exploded into pairs.
    """
    purchases = _checkpoint(
        baskets.select("customer_id", F.explode("items").alias("product_id"))
        .groupBy("customer_id", "product_id")
        .agg(F.count("*").alias("times"))
    )
    # Both lookup tables have one narrow row per key. A hash join avoids sorting the probe side.
    buyers = _checkpoint(
        purchases.groupBy("customer_id")
        .agg(F.count("*").alias("products"))
        .withColumn("buyer", F.monotonically_increasing_id())
    ).hint("shuffle_hash")
    product_ranks = _checkpoint(_rank_by_popularity(purchases, buyers.count())).hint(
        "shuffle_hash"
    )
    is_small = F.size("items") <= small
    popular_pages, cooccurrence_pages, large_baskets = run_concurrently(
        baskets.sparkSession,
        lambda: _checkpoint(
            _paginate_votes(product_ranks.withColumn("strength", F.lit(0)))
        ),
        lambda: _checkpoint(
            _build_cooccurrence_pages(baskets.filter(is_small), product_ranks)
        ),
        lambda: _rank_large_basket_items(baskets.filter(~is_small), product_ranks),
    )
    owned = _checkpoint(
        _index_owned_products(
            purchases, buyers, product_ranks, cooccurrence_pages, large_baskets
        )
    )
    pages = (
        cooccurrence_pages
        if large_baskets is None
        else cooccurrence_pages.unionByName(
            _checkpoint(_build_basket_pages(large_baskets))
        )
    )
    votes_per_pass = purchases.count() * _VOTES_PER_PURCHASE

    resolved_dfs = []
    pending_buyers = buyers
    pending_owned = owned
    depth = _VOTES_PER_PAGE
    while True:
        source_weights = pending_owned.selectExpr(
            "buyer", "product AS source", "times AS weight"
        )
        if large_baskets is not None and resolved_dfs:
            source_weights = source_weights.unionByName(
                _aggregate_basket_weights(pending_owned, large_baskets)
            )
        popular_candidates = _get_popular_candidates(
            pending_buyers, popular_pages, count + 1
        )
        # Scan large baskets only for buyers whose top N they can still change.
        deferred_baskets = None if resolved_dfs else large_baskets
        bounds = _checkpoint(
            _compute_vote_bounds(
                pending_owned,
                source_weights,
                popular_candidates,
                pages,
                depth,
                deferred_baskets,
            )
        )
        pages_to_scan = pages.filter(_is_within_depth(depth))
        candidates = _score_in_passes(
            pending_owned,
            source_weights,
            popular_candidates,
            pages_to_scan,
            bounds,
            count,
            votes_per_pass,
        )
        unresolved_buyers = broadcast_if_small(
            _checkpoint(candidates.filter("NOT is_settled").select("buyer").distinct())
        )
        resolved_dfs.append(candidates.join(unresolved_buyers, "buyer", "left_anti"))
        if unresolved_buyers.isEmpty():
            break
        pending_buyers = buyers.join(unresolved_buyers, "buyer", "left_semi")
        pending_owned = _checkpoint(
            pending_owned.join(unresolved_buyers, "buyer", "left_semi")
        )
        depth *= _DEPTH_GROWTH

    scored = _compute_full_scores(
        reduce(DataFrame.union, resolved_dfs), owned, cooccurrence_pages, large_baskets
    )
    top_products = _checkpoint(
        top_n_per_group(scored, "buyer", count, F.desc("score"), F.asc("product"))
    )
    return join_dimension(
        top_products.join(buyers, "buyer"), product_ranks, "product"
    ).select(
        "customer_id",
        "rank_number",
        "product_id",
        (F.col("score") * _FIXED_POINT_UNIT).alias("score"),
    )


def _checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` and release the upstream shuffles, which are no longer needed."""
    checkpointed = checkpoint(rows)
    release_shuffles(rows)
    return checkpointed


def _rank_by_popularity(purchases: DataFrame, num_buyers: int) -> DataFrame:
    """Compute each product's zero-based popularity rank (`place`) and `popularity` score.

    `product` is a numeric surrogate key with the same sort order as `product_id`.
    """
    products = _checkpoint(
        purchases.groupBy("product_id")
        .agg(F.count("*").alias("buyers"), F.sum("times").alias("in_baskets"))
        .orderBy("product_id")
        .withColumn("product", F.monotonically_increasing_id())
    )
    # Most products tie on a low buyer count. Tie order is arbitrary, so salt them to avoid skew.
    slice_key = F.struct(
        -F.col("buyers"), F.pmod(F.xxhash64("product_id"), F.lit(_TIE_SLICES))
    )
    product_ranks = with_preceding_aggregates(
        products.withColumn("slice", slice_key),
        [],
        ["product_id"],
        place=(F.sum, F.lit(1)),
    ).fillna({"place": 0})
    popularity = (
        F.col("buyers") / max(num_buyers, 1) * POPULARITY_WEIGHT / _FIXED_POINT_UNIT
    )
    return product_ranks.withColumn("popularity", popularity.cast("bigint")).drop(
        "buyers"
    )


def _paginate_votes(votes: DataFrame, *keys: str) -> DataFrame:
    """Group votes by `keys` into pages of arrays, sorted by `place` with offset `start`."""
    start = F.col("place") - F.col("place") % _VOTES_PER_PAGE
    return (
        votes.groupBy(*keys, start.alias("start"))
        .agg(
            F.sort_array(F.collect_list(F.struct("place", *_VOTE_COLUMNS))).alias(
                "page"
            )
        )
        .select(*keys, "start", *(f"page.{name}" for name in _VOTE_COLUMNS))
    )


def _explode_pages(pages: DataFrame) -> DataFrame:
    other_cols = (name for name in pages.columns if name not in _VOTE_COLUMNS)
    return pages.select(*other_cols, F.inline(F.arrays_zip(*_VOTE_COLUMNS)))


def _is_within_depth(depth: int) -> Column:
    return ~F.col("is_long") | (F.col("start") < depth)


def _build_cooccurrence_pages(
    baskets: DataFrame, product_ranks: DataFrame
) -> DataFrame:
    """Build pages of the products that co-occur with each `source`, by descending `strength`.

    `strength` is the smoothed fraction of the source's baskets that also contain the product.
    """
    pair_counts = (
        baskets.select("items", F.explode("items").alias("source_id"))
        .select("source_id", F.explode("items").alias("product_id"))
        .filter("product_id != source_id")
        .groupBy("source_id", "product_id")
        .count()
    )
    sources = product_ranks.selectExpr(
        "product_id AS source_id", "product AS source", "in_baskets"
    )
    strength_window = Window.partitionBy("source", "source_id").orderBy(
        F.desc("count"), "product"
    )
    unbounded_window = strength_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    votes = (
        join_dimension(
            pair_counts,
            product_ranks.select("product_id", "product", "popularity"),
            "product_id",
        )
        .join(sources, "source_id")
        .select(
            "*",
            _cooccurrence_strength(F.col("count")),
            (F.row_number().over(strength_window) - 1).alias("place"),
            (F.count("*").over(unbounded_window) > _SHORT_LIST).alias("is_long"),
        )
    )
    return _paginate_votes(votes, "source", "source_id", "is_long").drop("source_id")


def _rank_large_basket_items(
    baskets: DataFrame, product_ranks: DataFrame
) -> DataFrame | None:
    """Rank the products in each `basket` by popularity, or return None if there are no baskets.

    Each product contributes its `strength` to every other product in the basket. Basket IDs are
    negative so that they cannot collide with product keys.
    """
    indexed_baskets = _checkpoint(
        baskets.selectExpr("-1 - monotonically_increasing_id() AS basket", "items")
    )
    if indexed_baskets.isEmpty():
        return None
    basket_items = indexed_baskets.select(
        "basket", F.explode("items").alias("product_id")
    )
    rank_in_basket = F.expr(
        "row_number() OVER (PARTITION BY basket ORDER BY place) - 1"
    ).alias("place")
    ranked_items = join_dimension(basket_items, product_ranks, "product_id")
    return _checkpoint(
        ranked_items.select(
            "basket",
            "product",
            _cooccurrence_strength(F.lit(1)),
            "popularity",
            rank_in_basket,
        )
    )


def _build_basket_pages(large_baskets: DataFrame) -> DataFrame:
    """Paginate each large basket as a `source` that applies its full weight to every item."""
    columns = {"source": F.col("basket"), "strength": F.lit(1), "is_long": F.lit(True)}
    return _paginate_votes(large_baskets.withColumns(columns), "source", "is_long")


def _cooccurrence_strength(pair_count: Column) -> Column:
    smoothed_ratio = pair_count / (F.col("in_baskets") + PRIOR_BASKETS)
    return (smoothed_ratio / _FIXED_POINT_UNIT).cast("bigint").alias("strength")


def _index_owned_products(
    purchases: DataFrame,
    buyers: DataFrame,
    product_ranks: DataFrame,
    cooccurrence_pages: DataFrame,
    large_baskets: DataFrame | None,
) -> DataFrame:
    """Map `purchases` to surrogate keys. `is_asked` flags products that may have unread votes."""
    lookup_products = cooccurrence_pages.filter("is_long").selectExpr(
        "source AS product"
    )
    if large_baskets is not None:
        lookup_products = lookup_products.union(large_baskets.select("product"))
    products = product_ranks.join(
        lookup_products.distinct().withColumn("is_asked", F.lit(True)),
        "product",
        "left",
    )
    indexed_purchases = join_dimension(
        join_dimension(purchases, products, "product_id"),
        buyers,
        "customer_id",
        how="inner",
    )
    return indexed_purchases.selectExpr(
        *_CANDIDATE_KEYS, "times", "is_asked IS TRUE AS is_asked"
    )


def _aggregate_basket_weights(owned: DataFrame, large_baskets: DataFrame) -> DataFrame:
    """Sum the votes of each buyer's products into one `weight` per buyer and large basket."""
    return (
        join_dimension(owned, large_baskets, "product", how="inner")
        .groupBy("buyer", F.col("basket").alias("source"))
        .agg(F.expr("sum(times * strength)").alias("weight"))
    )


def _get_popular_candidates(
    buyers: DataFrame, popular_pages: DataFrame, count: int
) -> DataFrame:
    """Return the top n + `count` products for a buyer who owns n, so at least `count` are new."""
    page_offsets = F.sequence(F.lit(0), F.col("wanted") - 1, F.lit(_VOTES_PER_PAGE))
    page_requests = buyers.withColumn("wanted", F.col("products") + count).select(
        "buyer", "wanted", F.explode(page_offsets).alias("start")
    )
    pages = join_dimension(page_requests, popular_pages, "start", how="inner")
    length = F.expr("int(wanted - start)")
    return pages.select(
        "buyer", *(F.slice(name, 1, length).alias(name) for name in _VOTE_COLUMNS)
    )


def _compute_vote_bounds(
    owned: DataFrame,
    source_weights: DataFrame,
    popular_candidates: DataFrame,
    pages: DataFrame,
    depth: int,
    deferred_baskets: DataFrame | None,
) -> DataFrame:
    """Compute each buyer's vote count up to `depth` (`load`) and score bound (`unread`).

    `unread` is the most that unread votes can add to a product's score: the first unread vote of
    each source plus the votes of all `deferred_baskets`. `least_offered` is an upper bound on the
    popularity of any product outside `popular_candidates`.
    """
    source_stats = pages.groupBy("source").agg(
        F.sum(F.when(_is_within_depth(depth), F.size("product"))).alias("load"),
        F.max(F.when(~_is_within_depth(depth), F.array_max("strength"))).alias(
            "strength"
        ),
    )
    contributions = [
        join_dimension(source_weights, source_stats, "source").selectExpr(
            "buyer", "load", "weight * strength AS unread"
        ),
        popular_candidates.selectExpr(
            "buyer", "size(product) AS load", "array_min(popularity) AS offered"
        ),
        owned.selectExpr("buyer", "1 AS load", "int(is_asked) AS asked"),
    ]
    if deferred_baskets is not None:
        total_strengths = deferred_baskets.groupBy("product").agg(
            F.sum("strength").alias("strength")
        )
        owned_strengths = join_dimension(owned, total_strengths, "product", how="inner")
        contributions.append(
            owned_strengths.selectExpr("buyer", "times * strength AS unread")
        )
    sum_exprs = (
        F.zeroifnull(F.sum(name)).alias(name) for name in ("load", "unread", "asked")
    )
    return (
        _union_all(*contributions)
        .groupBy("buyer")
        .agg(*sum_exprs, F.min("offered").alias("least_offered"))
        .withColumn("slices", F.ceil(F.col("load") / _VOTES_PER_TASK))
    )


def _score_in_passes(
    owned: DataFrame,
    source_weights: DataFrame,
    popular_candidates: DataFrame,
    pages: DataFrame,
    bounds: DataFrame,
    count: int,
    votes_per_pass: int,
) -> DataFrame:
    """Return the candidates of all buyers, releasing each pass's shuffles before the next."""
    num_partitions = int(owned.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_votes = bounds.agg(F.sum("load")).first()[0] or 1
    num_passes = ceil(
        total_votes / max(votes_per_pass, num_partitions * _VOTES_PER_TASK)
    )
    num_tasks = max(num_partitions, ceil(total_votes / num_passes / _VOTES_PER_TASK))
    skewed_buyers = broadcast_if_small(
        bounds.filter("slices > 1").select("buyer", "slices")
    )
    marker_cols = {
        "product": F.col("product"),
        "strength": F.lit(0),
        "popularity": F.lit(_OWNED_MARKER),
    }
    owned_markers = owned.select(
        "buyer", *(F.array(marker_cols[name]).alias(name) for name in _VOTE_COLUMNS)
    )

    candidate_dfs = []
    for pass_index in range(num_passes):
        is_in_pass = F.pmod(F.xxhash64("buyer"), F.lit(num_passes)) == pass_index
        weighted_pages = join_dimension(
            source_weights.filter(is_in_pass), pages, "source", how="inner"
        ).drop("source", "start")
        votes = _partition_votes(
            _union_all(
                weighted_pages,
                popular_candidates.filter(is_in_pass),
                owned_markers.filter(is_in_pass),
            ),
            skewed_buyers,
            num_tasks,
        )
        candidate_dfs.append(
            _checkpoint(_select_top_candidates(votes, bounds.filter(is_in_pass), count))
        )
    return reduce(DataFrame.union, candidate_dfs).coalesce(num_partitions)


def _partition_votes(
    pages: DataFrame, skewed_buyers: DataFrame, num_partitions: int
) -> DataFrame:
    """Repartition pages by buyer and `slice`, then explode them into individual votes.

    Only `skewed_buyers` are salted into multiple slices, by product hash.
    """
    # Pages stay whole, as part 0, except for skewed buyers, whose pages split into single votes.
    part_indices = F.when(F.isnull("slices"), F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(1), F.size("product"))
    )
    sliced_cols = {
        name: F.expr(f"if(part = 0, {name}, slice({name}, part, 1))")
        for name in _VOTE_COLUMNS
    }
    return _explode_pages(
        pages.join(skewed_buyers, "buyer", "left")
        .withColumn("part", F.explode(part_indices))
        .withColumns(sliced_cols)
        .withColumn("slice", F.expr("if(part = 0, 0, pmod(xxhash64(product), slices))"))
        .drop("part", "slices")
        .repartition(num_partitions, *_SLICE_KEYS)
        .sortWithinPartitions(*_SLICE_KEYS)
    )


def _select_top_candidates(
    votes: DataFrame, bounds: DataFrame, count: int
) -> DataFrame:
    """Select the products that may reach a slice's top `count`, with their `known` partial score.

    If `is_settled` is false, the buyer needs a deeper scan: an unseen product may still reach the
    top, or there are so many candidates that looking them up would cost more.
    """
    weighted_strength = F.col("weight") * F.col("strength")
    popularity = F.min("popularity")
    partial_scores = (
        votes.groupBy(*_SLICE_KEYS, "product")
        .agg(
            popularity.alias("popularity"),
            (popularity + F.zeroifnull(F.sum(weighted_strength))).alias("score"),
            (
                popularity
                + F.zeroifnull(F.sum(F.when(~F.col("is_long"), weighted_strength)))
            ).alias("known"),
        )
        .filter(F.col("popularity") != _OWNED_MARKER)
    )
    score_window = Window.partitionBy(*_SLICE_KEYS).orderBy(F.desc("score"), "product")
    unbounded_window = score_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = partial_scores.select(
        "*",
        F.row_number().over(score_window).alias("rank"),
        F.nth_value("score", max(count, 1)).over(unbounded_window).alias("to_beat"),
    )
    is_exact = F.col("unread") == 0
    can_prune_unseen = F.expr("(least_offered + unread < to_beat) IS TRUE")
    is_within_budget = F.expr(f"rank * slices * asked <= load * {_DEPTH_GROWTH}")
    may_reach_top_n = ~is_exact & can_prune_unseen & F.expr("score + unread >= to_beat")
    slice_bounds = bounds.withColumn(
        "slice", F.expr("explode(sequence(0, slices - 1))")
    )
    return (
        ranked.join(slice_bounds, _SLICE_KEYS)
        .filter((F.col("rank") <= count) | may_reach_top_n)
        .select(
            *_CANDIDATE_KEYS,
            "known",
            (is_exact | (can_prune_unseen & is_within_budget)).alias("is_settled"),
        )
    )


def _compute_full_scores(
    candidates: DataFrame,
    owned: DataFrame,
    cooccurrence_pages: DataFrame,
    large_baskets: DataFrame | None,
) -> DataFrame:
    """Compute each candidate's full `score`, adding the votes of long lists and large baskets."""
    sources = owned.filter("is_asked").withColumnRenamed("product", "source")
    lookup_pairs = join_dimension(
        sources, candidates.select(*_CANDIDATE_KEYS), "buyer", how="inner"
    )
    strengths = _explode_pages(cooccurrence_pages.filter("is_long")).select(
        *_LINK_KEYS, "strength"
    )
    if large_baskets is not None:
        strengths = strengths.unionByName(
            _compute_large_basket_strengths(
                lookup_pairs.select(*_LINK_KEYS).distinct(), large_baskets
            )
        )
    matched_pairs = join_dimension(lookup_pairs, strengths, *_LINK_KEYS, how="inner")
    return (
        matched_pairs.selectExpr(*_CANDIDATE_KEYS, "times * strength AS known")
        .unionByName(candidates.select(*_CANDIDATE_KEYS, "known"))
        .groupBy(*_CANDIDATE_KEYS)
        .agg(F.sum("known").alias("score"))
    )


def _compute_large_basket_strengths(
    pairs: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    """Compute the co-occurrence `strength` of product `pairs` in large baskets.

    Looks up the baskets of the less frequent product and keeps those that also contain the other.
    """
    sources = large_baskets.withColumnRenamed("product", "source")
    source_counts = sources.groupBy("source", "strength").agg(F.count("*").alias("own"))
    product_counts = source_counts.selectExpr("source AS product", "own AS theirs")
    oriented_pairs = join_dimension(
        join_dimension(pairs, source_counts, "source", how="inner"),
        product_counts,
        "product",
        how="inner",
    )
    oriented_pairs = oriented_pairs.selectExpr(
        *_LINK_KEYS,
        "strength",
        "if(own <= theirs, source, product) AS rarer",
        "if(own <= theirs, product, source) AS other",
    )
    candidate_baskets = join_dimension(
        oriented_pairs,
        large_baskets.selectExpr("product AS rarer", "basket"),
        "rarer",
        how="inner",
    )
    other_items = large_baskets.selectExpr("basket", "product AS other")
    shared_baskets = candidate_baskets.join(
        other_items, ["basket", "other"], "left_semi"
    )
    return shared_baskets.groupBy(*_LINK_KEYS).agg(F.sum("strength").alias("strength"))


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend products for buyers in `data_dir`, holding out the last two weeks for testing."""
    order_events = read_table(spark, data_dir, "order_events")
    baskets = _checkpoint(
        get_current_baskets(order_events, "customer_id", "created_at").drop("basket")
    )
    return recommend(with_age_days(baskets).filter(F.col("age_days") >= HOLDOUT_DAYS))
