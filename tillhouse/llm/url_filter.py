"""Filter URLs by host and path rules, using a sort-merge range join.

With its labels reversed, a host has each of its parent domains as a prefix. All keys that share a
prefix form one interval of the sort order, and these intervals nest. URLs and interval endpoints
are therefore sorted together, and a sweep line tracks the stack of active rules. The first sweep
finds the rule hosts matching a URL, and the second finds the longest matching path for each host.
Rules are never collected or broadcast: the rule list may be as large as the crawl, and both rules
and URLs may be heavily skewed toward one host.
"""

import json
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import numbered, stored
from tillhouse.llm.ordering import Ranges
from tillhouse.llm.texts import lower_ascii, or_empty
from tillhouse.operators.lookup import join_dimension

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_MAX_KEY_SUFFIX = b"\xff"


class Rule(NamedTuple):
    """A `verdict` for URLs on `host` or its subdomains whose path starts with `path`."""

    host: str
    path: str
    verdict: str


def rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Embed a short rule list in the query plan as a literal. Read long lists from a table."""
    rules_json = F.lit(json.dumps([rule._asdict() for rule in rules]))
    schema = "array<struct<host string, path string, verdict string>>"
    return spark.range(0, 1, numPartitions=1).select(
        F.inline(F.from_json(rules_json, schema))
    )


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host from the first `://` to `/`, `?` or `#`; empty if none."""
    return lower_ascii(F.regexp_extract(or_empty(url), _HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path from the end of the host to `?` or `#`; empty if there is no `://`."""
    return F.regexp_extract(or_empty(url), _HOST_AND_PATH, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return the id, `host`, `path`, best matching `rule` and `verdict` for each row of `pages`.

    `rules` has `host`, `path` and `verdict` columns. A rule matches its host and all subdomains
    when its path is a prefix of the URL's path. Precedence goes to the longest rule, then the
    longer host, then block over allow. If no rule matches (e.g. for a null URL), `rule` is null and
    the verdict is `default`. A null rule path is treated as empty, and rules without a host or
    verdict are ignored. Null and duplicate ids are preserved, and other columns are not read.
    """
    host = url_host(url_col).alias("host")
    path = url_path(url_col).alias("path")
    urls = numbered(pages.select(F.col(id_col).alias("id"), host, path), "urls")
    rules = _normalize_rules(rules)
    matches = _match_longest_path_prefix(
        stored(_match_rule_hosts(urls, rules), "rule-hosts"), rules
    )

    name = F.concat("rule.host", "rule.path")
    priority = F.struct(
        F.length(name), F.length("rule.host"), name.alias("name"), "rule.verdict"
    )
    best_matches = matches.groupBy("url").agg(F.max(priority).alias("winner"))
    return best_matches.select(
        F.col("url.id").alias(id_col),
        "url.host",
        "url.path",
        F.col("winner.name").alias("rule"),
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """Return the rows of `pages` that `apply_url_rules` allows, keeping all columns."""
    keyed = pages.select(
        or_empty(url_col).alias("address"), F.struct("*").alias("page")
    )
    verdicts = apply_url_rules(
        keyed.select("address").distinct(), rules, default, "address", "address"
    )
    blocked = verdicts.filter(F.col("verdict") != ALLOW).select("address")
    return join_dimension(keyed, blocked, "address", how="left_anti").select("page.*")


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Normalize and deduplicate rules to one `rule` struct per host and path."""
    return (
        rules.filter("host != '' AND verdict IS NOT NULL")
        .groupBy(
            lower_ascii(F.col("host")).alias("host"), or_empty("path").alias("path")
        )
        .agg(
            F.when(F.every(F.col("verdict") == ALLOW), ALLOW)
            .otherwise(BLOCK)
            .alias("verdict")
        )
        .select(F.struct("host", "path", "verdict").alias("rule"))
    )


def _match_rule_hosts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Pair each `url` with every matching `rule_host`, or with null if none matches."""
    hosts = rules.select(F.col("rule.host").alias("rule")).distinct()
    # Nested hosts have different label counts, so the number of distinct counts bounds stack depth.
    max_depth = hosts.select(F.size(F.split("rule", r"\."))).distinct().count()
    events = _sweep(
        urls.select(_host_key("host"), F.struct("*").alias("url")),
        hosts.select(_host_key("rule"), "rule"),
    )
    levels = [
        F.last(F.when(F.col("depth") == level + 1, F.col("rule")), True).over(
            _cumulative_window("range")
        )
        for level in range(max(max_depth, 1))
    ]
    with_stack = events.withColumn(
        "stack", F.slice(F.array(*levels), 1, F.col("depth"))
    )
    return with_stack.filter("url IS NOT NULL").select(
        "url", F.explode_outer("stack").alias("rule_host")
    )


def _match_longest_path_prefix(candidates: DataFrame, rules: DataFrame) -> DataFrame:
    """Pair each candidate's `url` with the `rule` that has the longest matching path, or null."""
    events = _sweep(
        candidates.select(_path_key("rule_host", "url.path"), "url"),
        rules.select(_path_key("rule.host", "rule.path"), "rule"),
    )
    stack_top = F.last("rule", True).over(_cumulative_window("range", "depth"))
    return events.select("url", stack_top.alias("rule")).filter("url IS NOT NULL")


def _sweep(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Build sweep-line events for URLs and rule endpoints, with the stack `depth` after each.

    A rule's push event is replicated to every range partition its interval overlaps, so partitions
    are processed independently. URLs with the same key use their serial number as a tiebreaker, so
    a hot key can span many partitions.
    """
    start = _position(F.col("key"), F.lit(-1))
    end = _position(F.concat("key", F.lit(_MAX_KEY_SUFFIX)), F.lit(-1))
    probes = points.select(_position(F.col("key"), F.col("url.serial")), "url")
    ranges = Ranges.of(
        probes.select("position").union(prefixes.select(start)), F.col("position")
    )

    range_id = F.explode(F.sequence(ranges.number(start), ranges.number(end)))
    pushes = prefixes.select(
        start, F.lit(1).alias("step"), "rule", range_id.alias("range")
    )
    pops = prefixes.select(end, F.lit(-1).alias("step"))
    return (
        probes.withColumn("step", F.lit(0))
        .unionByName(pops, allowMissingColumns=True)
        .withColumn("range", ranges.number(F.col("position")))
        .unionByName(pushes, allowMissingColumns=True)
        .repartitionById(ranges.count, "range")
        .withColumn(
            "depth", F.sum("step").over(_cumulative_window("range")).cast("int")
        )
    )


def _host_key(host_col: str) -> Column:
    return _key(F.array_join(F.reverse(F.split(host_col, r"\.")), "."), F.lit("."))


def _path_key(host_col: str, path_col: str) -> Column:
    return _key(F.col(host_col), F.lit("?"), F.col(path_col))


def _key(*parts: Column) -> Column:
    return F.concat(*parts).cast("binary").alias("key")


def _position(key: Column, tiebreaker: Column) -> Column:
    return F.struct(key.alias("key"), tiebreaker.cast("long").alias("tie")).alias(
        "position"
    )


def _cumulative_window(*partition_cols: str):
    window = Window.partitionBy(*partition_cols).orderBy("position.key", "position.tie")
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
