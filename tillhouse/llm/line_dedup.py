"""Remove boilerplate lines repeated across a site's pages, such as menus and footers.

Line frequency is computed per host: the same sentence may be boilerplate on one host and content
on another. Lines are counted as 64-bit hashes, once per page, with partial aggregation before the
shuffle, so neither a huge site nor a line on every page becomes a hot key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import stored
from tillhouse.llm.ordering import count_at_most
from tillhouse.operators.lookup import join_dimension
from tillhouse.operators.sizes import broadcast_if_small

_TRIM_CHARS = " \t\r"


def drop_boilerplate_lines(
    pages: DataFrame,
    max_ratio: float = 0.05,
    min_pages: int = 3,
    host_col: str = "host",
    text_col: str = "text",
) -> DataFrame:
    """Remove lines that appear on more than `max_ratio` of their host's pages.

    A line must also appear on at least `min_pages` pages, or a small site would lose all its text.
    Lines are trimmed for comparison, and blank lines are kept. All rows are returned, with
    `n_lines` (non-empty input lines) and `n_dropped_lines` added or overwritten. A null text stays
    null but counts as a page, and duplicate rows are counted separately. Pages with a null or empty
    host are excluded from the counts and keep their text.
    """
    host = F.col(host_col).cast("string").alias("host")
    keyed = pages.select(host, F.struct("*").alias("page"))
    lines = F.split(F.col("page")[text_col], "\n")
    boilerplate = _find_boilerplate(
        keyed.filter("host != ''"), lines, max_ratio, min_pages
    )

    def is_content(line: Column) -> Column:
        hashes = F.col("boilerplate")
        line_hash = _line_hash(line)
        return ~F.get(hashes, count_at_most(hashes, line_hash) - 1).eqNullSafe(
            line_hash
        )

    cleaned = (
        join_dimension(keyed, broadcast_if_small(boilerplate), "host")
        .select("page", "boilerplate", lines.alias("lines"))
        .select("page", "lines", F.filter("lines", is_content).alias("content"))
    )
    count_before = _count_nonempty_lines("lines")
    count_after = _count_nonempty_lines("content")
    page = (
        F.col("page")
        .withField(text_col, F.array_join("content", "\n"))
        .withField("n_lines", count_before)
        .withField("n_dropped_lines", count_before - count_after)
    )
    return cleaned.select(page.alias("page")).select("page.*")


def _find_boilerplate(
    pages: DataFrame, lines: Column, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return a sorted array of `boilerplate` line hashes per `host`.

    The array does not grow with the page count: its length is bounded by the host's average number
    of lines per page divided by `max_ratio`.
    """
    hashes = F.array_remove(F.transform(lines, _line_hash), _line_hash(F.lit("")))
    repeated = (
        pages.select("host", F.explode(F.array_distinct(hashes)).alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    page_counts = pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    frequent = join_dimension(repeated, page_counts, "host").filter(
        F.expr("pages / host_pages") > max_ratio
    )
    hashes_by_host = frequent.groupBy("host").agg(
        F.sort_array(F.collect_list("line")).alias("boilerplate")
    )
    return stored(hashes_by_host, "boilerplate")


def _count_nonempty_lines(lines_col: str) -> Column:
    return F.zeroifnull(F.array_size(F.array_remove(lines_col, ""))).cast("long")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(_TRIM_CHARS)))
