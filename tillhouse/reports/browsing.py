"""Clickstream reports: event totals, URL mismatches, funnels, attribution and product PageRank."""

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import times
from tillhouse.operators.asof import as_of_join
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.lookup import join_dimension
from tillhouse.operators.pagerank import pagerank
from tillhouse.operators.running import with_previous_row
from tillhouse.operators.slices import Slices
from tillhouse.plans.order_lines import get_current_orders
from tillhouse.sources.datasets import read_table, read_tables
from tillhouse.sources.schemas import ADD_TO_CART, PRODUCT_VIEW
from tillhouse.storage.scratch import checkpoint

# Maximum time between a click and an order attributed to it.
ATTRIBUTION_WINDOW = times.DAY


def deduplicate_clicks(clicks: DataFrame, *columns: str | Column) -> DataFrame:
    """Return `event_id` and `columns` once per event, assuming duplicates are exact copies."""
    return clicks.select("event_id", *columns).distinct()


def totals_by_type(clicks: DataFrame) -> DataFrame:
    """Aggregate distinct events, sessions, customers and time spent per event type.

    Grouping sets deduplicate events, sessions and customers in a single shuffle. Clicks are
    clustered by session in the files, so partial aggregation removes most session duplicates first.
    """
    dedup_keys = (["event_id", "duration_seconds"], ["session_id"], ["customer_id"])
    deduplicated = clicks.groupingSets(
        [["event_type", *key] for key in dedup_keys], "event_type", *chain(*dedup_keys)
    ).count()
    return deduplicated.groupBy("event_type").agg(
        F.count("event_id").alias("events"),
        F.count("session_id").alias("sessions"),
        F.count("customer_id").alias("customers"),
        F.sum("duration_seconds").alias("total_seconds"),
        F.avg("duration_seconds").alias("avg_seconds"),
    )


def canonical_url() -> Column:
    """Build the canonical product page URL: `/shop/<category-slug>/<product_id>`."""
    slug = F.replace(F.lower("category"), F.lit(" "), F.lit("-"))
    return F.concat(F.lit("/shop/"), slug, F.lit("/"), "product_id")


def count_url_mismatches(clicks: DataFrame) -> DataFrame:
    """Count clicks with a non-canonical or null URL per product page."""
    product_clicks = filter_not_null(clicks, "category", "product_id")
    events = deduplicate_clicks(
        product_clicks, canonical_url().alias("canonical_url"), "page_url"
    )
    is_mismatch = ~F.col("page_url").eqNullSafe(F.col("canonical_url"))
    return (
        events.groupBy("canonical_url", "page_url")
        .count()
        .groupBy("canonical_url")
        .agg(
            F.sum("count").alias("events"),
            F.sum(F.when(is_mismatch, F.col("count")).otherwise(0)).alias("mismatches"),
            F.count(F.when(is_mismatch, F.col("page_url"))).alias("other_urls"),
        )
    )


def funnel(clicks: DataFrame, order_events: DataFrame) -> DataFrame:
    """Count sessions at each stage of the view, cart and order funnel per day and device.

    An order counts if it follows the add-to-cart within `ATTRIBUTION_WINDOW`. Clicks are only
    aggregated with `min`, so they need no deduplication.
    """
    events = filter_not_null(clicks, "session_id", "event_time")
    view_time = F.when(F.col("event_type") == PRODUCT_VIEW, F.col("event_time"))
    sessions = checkpoint(
        events.groupBy("session_id")
        .agg(
            F.min(F.struct("event_time", "event_id", "device", "customer_id")).alias(
                "entry"
            ),
            F.min(view_time).alias("viewed_at"),
        )
        .withColumn("session_date", times.to_utc_date("entry.event_time"))
        .select(
            "session_id",
            "session_date",
            "entry.device",
            "entry.customer_id",
            "viewed_at",
        )
    )
    group_keys = ["session_date", "device"]
    cart_events = events.filter(F.col("event_type") == ADD_TO_CART).select(
        "session_id", "event_time"
    )
    carts = (
        join_dimension(cart_events, sessions, "session_id", how="inner")
        .filter("event_time >= viewed_at")
        .groupBy("session_id", "customer_id", *group_keys)
        .agg(F.min("event_time").alias("carted_at"))
    )
    carts_with_orders = as_of_join(
        checkpoint(carts),
        checkpoint(
            get_current_orders(order_events, "customer_id", "created_at").drop(
                "order_id"
            )
        ),
        ["customer_id"],
        "carted_at",
        "created_at",
        forward=True,
        within=ATTRIBUTION_WINDOW,
    )
    upper_funnel = sessions.groupBy(*group_keys).agg(
        F.count("*").alias("sessions"), F.count("viewed_at").alias("viewed")
    )
    lower_funnel = carts_with_orders.groupBy(*group_keys).agg(
        F.count("*").alias("carted"), F.count("match").alias("ordered")
    )
    stages = ("sessions", "viewed", "carted", "ordered")
    return (
        upper_funnel.unionByName(lower_funnel, allowMissingColumns=True)
        .fillna(0, stages)
        .groupBy(*group_keys)
        .agg(*(F.sum(stage).alias(stage) for stage in stages))
    )


def attribute_orders_to_last_click(
    order_events: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Join each current order to its customer's last click in the attribution window, if any."""
    orders = checkpoint(get_current_orders(order_events, "customer_id", "created_at"))
    events = clicks.select(
        "customer_id", "event_time", "event_id", "session_id", "event_type", "device"
    )
    attributed = as_of_join(
        orders,
        events,
        ["customer_id"],
        "created_at",
        "event_time",
        within=ATTRIBUTION_WINDOW,
    )
    return attributed.select(
        "order_id",
        "customer_id",
        "match.event_id",
        "match.session_id",
        "match.event_type",
        F.col("match.device").alias("click_device"),
        F.col("match.event_time").alias("clicked_at"),
    )


def rank_products_by_pagerank(clicks: DataFrame) -> DataFrame:
    """Score viewed products with PageRank over product-to-product transitions within sessions."""
    columns = ("session_id", "product_id", "event_time")
    views = filter_not_null(clicks, *columns).filter(
        F.col("event_type") == PRODUCT_VIEW
    )
    slices = Slices.plan(views, ["session_id"], times.epoch_micros("event_time"))
    # Duplicates sort next to each other and add no transition, so deduplicate only to limit skew.
    sliced_views = slices.assign(
        slices.reduce_crowds(views.select("event_id", *columns), DataFrame.distinct)
    )
    lagged_views = with_previous_row(
        sliced_views, ["session_id"], ["event_time", "event_id"], ["product_id"]
    )
    # A view not preceded by a different product has a null source, but its product is still a node.
    source = F.nullif("previous.product_id", "product_id").alias("source")
    edges = checkpoint(
        lagged_views.groupBy(source, F.col("product_id").alias("target")).agg(
            F.count("*").alias("weight")
        )
    )
    nodes = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum(F.when(F.isnotnull("source"), F.col("weight")).otherwise(0)).alias(
            "in_weight"
        )
    )
    scores = pagerank(nodes.select("node"), filter_not_null(edges, "source"))
    return nodes.join(scores, "node").withColumnRenamed("node", "product_id")


def clickstream_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report click totals per event type from `data_dir`."""
    return totals_by_type(read_table(spark, data_dir, "click_events"))


def page_url_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report URL mismatches per product page from `data_dir`."""
    return count_url_mismatches(read_table(spark, data_dir, "click_events"))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the view, cart and order conversion funnel from `data_dir`."""
    return funnel(*read_tables(spark, data_dir, "click_events", "order_events"))


def order_last_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report last-click order attribution from `data_dir`, with a one-day lookback."""
    return attribute_orders_to_last_click(
        *read_tables(spark, data_dir, "order_events", "click_events")
    )


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product PageRank scores from the clickstream in `data_dir`."""
    return rank_products_by_pagerank(read_table(spark, data_dir, "click_events"))
