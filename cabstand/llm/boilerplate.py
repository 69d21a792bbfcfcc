"""Line deduplication by site-relative frequency.

Menus, footers and notices appear on a large share of one site's pages, even when they are rare in the
corpus as a whole. The pages containing each line are counted per site and divided by the site's page
total, and lines above a threshold ratio are dropped from that site only.

Only hashes are shuffled, and map-side aggregation prevents skew from very large sites or lines that
appear on every page. A site's boilerplate list does not grow with its page count: its length is
bounded by the mean number of lines per page divided by the threshold ratio.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.llm.columns import (
    restore_columns,
    search_sorted,
    evaluate_once,
    alias_to_temp_columns,
)
from cabstand.operators.joins import broadcast_if_small, join_null_safe

MAX_RATIO = 0.01
MIN_PAGES = 3
_WHITESPACE_CHARS = " \t\x0b\x0c\r"


def find_boilerplate_lines(
    docs: DataFrame,
    site: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return ``site``, ``line_hash``, ``pages`` and ``ratio`` for each site's boilerplate lines.

    A line is boilerplate if it is on more than ``max_ratio`` of the site's pages and at least ``min_pages``.
    The minimum protects very small sites. ``site`` is a column or an expression, such as a URL's host.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    pages = docs.select(_site_column(site), "text")
    site_totals = pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    line_counts = (
        pages.select(
            "site", F.explode_outer(F.array_distinct(_line_hashes())).alias("line_hash")
        )
        .filter(F.col("line_hash").isNotNull())
        .groupBy("site", "line_hash")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    return (
        join_null_safe(line_counts, broadcast_if_small(site_totals), ["site"], "inner")
        .select(
            "site",
            "line_hash",
            "pages",
            (F.col("pages") / F.col("site_pages")).alias("ratio"),
        )
        .filter(F.col("ratio") > max_ratio)
    )


def strip_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_as: str | None = None,
) -> DataFrame:
    """Remove the lines found by :func:`find_boilerplate_lines` from ``text``, keeping all rows and columns.

    Lines are split on line feeds and trimmed for comparison. Blank lines and lines whose ratio equals
    ``max_ratio`` are always kept. If ``count_as`` is set, the number of dropped lines is written to
    that column, replacing any existing column of the same name.

    Null sites form their own group. Every row counts as a page, including duplicates and rows without
    text. Null text stays null, a page containing only boilerplate becomes empty, and there is no limit
    on text length. Empty input returns an empty DataFrame.
    """
    boilerplate = find_boilerplate_lines(docs, site, max_ratio, min_pages)
    hashes_by_site = boilerplate.groupBy("site").agg(
        F.sort_array(F.collect_list("line_hash")).alias("boilerplate")
    )
    pages = docs.select(
        *alias_to_temp_columns(docs),
        _site_column(site),
        F.split("text", "\n").alias("lines"),
    )

    def is_boilerplate(line_hash: Column) -> Column:
        return (
            F.get("boilerplate", search_sorted(F.col("boilerplate"), line_hash) - 1)
            == line_hash
        )

    def should_keep(line: Column) -> Column:
        return ~evaluate_once(_line_hash(line), is_boilerplate).eqNullSafe(True)

    joined = join_null_safe(pages, broadcast_if_small(hashes_by_site), ["site"], "left")
    updated_cols = {"text": F.array_join("kept", "\n")}
    if count_as:
        updated_cols[count_as] = F.coalesce(
            F.size("lines") - F.size("kept"), F.lit(0)
        ).cast("long")
    return joined.withColumn("kept", F.filter("lines", should_keep)).select(
        *restore_columns(docs, **updated_cols)
    )


def _site_column(site: Column | str) -> Column:
    return (F.col(site) if isinstance(site, str) else site).alias("site")


def _line_hash(line: Column) -> Column:
    """Hash the trimmed line, or return null if it is blank."""
    content = F.btrim(line, F.lit(_WHITESPACE_CHARS))
    return F.when(content != "", F.xxhash64(content))


def _line_hashes() -> Column:
    return F.transform(F.split("text", "\n"), _line_hash)
