"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of shuffled documents, repeated for each epoch. A document's virtual finish
time is its source's cumulative word count divided by the source's target. Ordering by finish time
preserves the source proportions in every prefix of the mix, so it can be truncated at the budget.
Prefix sums are range-partitioned, so neither a huge source nor millions of sources end up in a
single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import attach_rows, numbered, stored, replicate_rows
from tillhouse.llm.ordering import Ranges, with_exclusive_prefix_sum
from tillhouse.llm.texts import word_count
from tillhouse.operators.lookup import join_dimension

# Approximate size of a word, including its trailing space.
_WORD_BYTES = 8


@dataclass(frozen=True)
class MixConfig:
    """Sampling weights and limits for mixing sources.

    `weights` maps sources to weights; unlisted sources are excluded. A sequence of weights is
    instead assigned round-robin to sources in code point order, nulls last. `budget` is in words
    and defaults to the total word count. Each document is sampled at most `max_epochs` times; any
    resulting shortfall is redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: int | None = None
    max_epochs: int = 3
    seed: int = 0


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return a sampling plan with one row per input row, giving its number of copies in the mix.

    Columns: id, source, `size` in words, `source_size`, the source's `target`, `copies`, `taken`
    (words sampled), and `offsets` (the starting word offset of each copy in the mixed stream).

    A null source is its own group. Text that is null or has no words has size 0 and is never
    sampled. Duplicate rows and null ids get no special handling. The plan is deterministic for
    given rows and seed, regardless of partitioning. Other columns are not read.
    """
    plan = _build_plan(docs, config, _row_key(id_col, text_col, source_col), text_col)
    return plan.select(
        F.col("key.id").alias(id_col),
        F.col("key.source").alias(source_col),
        *("size", "source_size", "target", "copies"),
        (F.col("copies") * F.col("size")).alias("taken"),
        "offsets",
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each row of `docs`, with all columns, as many times as `plan_mix` samples it."""
    key = _row_key(id_col, text_col, source_col)
    copies = (
        _build_plan(docs, config, key, text_col)
        .groupBy("key")
        .agg(F.sum("copies").alias("copies"))
    )
    sampled = stored(copies.filter("copies > 0"), "mix-copies")
    return replicate_rows(
        docs, key, sampled, sampled.agg(F.max("copies")).first()[0] or 0
    )


def mixed_stream(
    docs: DataFrame,
    config: MixConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return the rows of `mix_sources` in weighted fair queueing order.

    Every prefix preserves the source proportions, so training can stop at any point. Each row gets
    its `offset` in words, overwriting any column of that name. Once written, reading the files in
    filename order reproduces the stream.
    """
    key = _row_key(id_col, text_col, source_col)
    offset = F.explode("offsets").alias("offset")
    schedule = stored(
        _build_plan(docs, config, key, text_col).select("key", "size", offset),
        "mix-offsets",
    )
    ranges = Ranges.of(schedule, F.struct("offset"), F.col("size") * _WORD_BYTES)
    return (
        attach_rows(docs, key, schedule)
        .select("doc", "offset", ranges.number(F.struct("offset")).alias("range"))
        .repartitionById(ranges.count, "range")
        .sortWithinPartitions("offset")
        .select(F.col("doc").withField("offset", F.col("offset")).alias("doc"))
        .select("doc.*")
    )


def _row_key(id_col: str, text_col: str, source_col: str) -> Column:
    return F.struct(
        F.col(id_col).alias("id"),
        F.col(source_col).cast("string").alias("source"),
        F.xxhash64(text_col).alias("text_hash"),
    ).alias("key")


def _build_plan(
    docs: DataFrame, config: MixConfig, key: Column, text_col: str
) -> DataFrame:
    doc_sizes = numbered(docs.select(key, word_count(text_col).alias("size")), "sizes")
    queue = F.struct(F.isnull("key.source").alias("unnamed"), "key.source")
    doc_sizes = doc_sizes.withColumns(
        {"queue": queue, "lot": F.xxhash64(F.lit(config.seed), "key")}
    )
    sources = stored(
        doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size")), "sources"
    )
    budget = config.budget
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0

    targets = _compute_targets(
        _assign_weights(sources, config.weights), budget, config.max_epochs
    )
    shuffled = with_exclusive_prefix_sum(
        doc_sizes, "ahead", F.col("size"), ["lot", "serial"], by=["queue"]
    )
    queued = stored(join_dimension(shuffled, targets, "queue"), "queues")

    offsets = F.sort_array(F.collect_list("offset")).alias("offsets")
    schedule = (
        _schedule_copies(queued, budget, config.max_epochs)
        .groupBy("serial")
        .agg(offsets)
    )
    return (
        queued.join(schedule, "serial", "left")
        .withColumn("offsets", F.coalesce("offsets", F.array()))
        .withColumn("copies", F.size("offsets"))
    )


def _assign_weights(
    sources: DataFrame, weights: Mapping | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        named_weights = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(named_weights)).cast("array<string>"),
            F.lit(list(named_weights.values())).cast("array<double>"),
        )
        null_source_weight = F.when(F.col("queue.unnamed"), float(weights.get(None, 0)))
        weight = F.coalesce(
            null_source_weight, weight_map[F.col("queue.source")], F.lit(0.0)
        )
        return sources.withColumn("weight", weight)
    ranked = with_exclusive_prefix_sum(sources, "rank", F.lit(1), ["queue"])
    round_robin_weight = F.lit([float(weight) for weight in weights])[
        (F.col("rank") % len(weights)).cast("int")
    ]
    return stored(ranked.withColumn("weight", round_robin_weight), "source-weights")


def _compute_targets(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Compute source targets by water-filling: weight times a common level, capped at supply.

    Sources are exhausted in order of supply / weight. Each source gives a candidate level by
    assuming all earlier sources are exhausted. No candidate exceeds the true level and one equals
    it, so the true level is their maximum.
    """
    sources = sources.withColumn("supply", F.col("source_size") * max_epochs)
    eligible = sources.filter("weight > 0 AND supply > 0")
    eligible = eligible.withColumn("dry_at", F.col("supply") / F.col("weight"))
    total_weight = eligible.agg(F.sum("weight")).first()[0] or 0.0
    for sum_col, value_col in (("dry_supply", "supply"), ("dry_weight", "weight")):
        eligible = with_exclusive_prefix_sum(
            eligible, sum_col, F.col(value_col), ["dry_at", "queue"]
        )
    candidate_levels = F.try_divide(
        budget - F.col("dry_supply"), total_weight - F.col("dry_weight")
    )
    level = eligible.agg(F.max(candidate_levels)).first()[0] or 0.0
    target = F.least(
        F.col("supply").cast("double"), F.greatest("weight", F.lit(0.0)) * level
    )
    return sources.select("queue", "source_size", target.alias("target"))


def _schedule_copies(queued: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Return the `serial` and `offset` of each copy with at least half its words within budget."""
    epochs = F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    cumulative_words = (
        F.col("epoch") * F.col("source_size") + F.col("ahead") + F.col("size")
    )
    copies = (
        queued.filter("size > 0 AND target > 0")
        .withColumn("epoch", epochs)
        # Stop sampling a source once it has reached its target.
        .filter(cumulative_words - F.col("size") < F.col("target"))
        .select(
            F.try_divide(cumulative_words, "target").alias("finish"),
            "lot",
            "serial",
            "size",
        )
    )
    stream = with_exclusive_prefix_sum(
        copies, "offset", F.col("size"), ["finish", "lot", "serial"]
    )
    return stream.filter(2 * F.col("offset") + F.col("size") <= 2 * budget)
