"""URL filtering against allowlists and blocklists of any size.

List entries are loaded into a :class:`~cabstand.llm.bloom.BlockedBloomFilter`. Each page's URL is
expanded into a few candidate keys, which probe the filter on the map side. Only possible matches reach
an exact hash join with the list, which removes the false positives. Pages with no possible match are
never shuffled. The list is broadcast if its measured size allows; otherwise adaptive query execution
handles the join skew from hot sites.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.llm import bloom
from cabstand.llm.columns import long_array_literal, text_or_empty
from cabstand.operators.frames import union_by_name
from cabstand.operators.joins import apply_join_hint
from cabstand.runtime.scratch import store

ALLOW, BLOCK = "allow", "block"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Parts to strip from a host: user info, a leading www, a trailing dot and default HTTP(S) ports.
_HOST_STRIP_PATTERN = r"^(.*@)?(www\.)?|\.?(:80|:443)?\z"
# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"^(utm_\w+|gclid|fbclid|ref)(=|\z)"


def extract_host(url: Column | str) -> Column:
    """Extract the text between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing ASCII only."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column | str) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column | str) -> Column:
    """Normalize a URL to ``//host/path?query``, or return null if it has no host.

    Strips the scheme, user info, ``www``, default port, trailing slashes, tracking parameters and
    fragment, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(extract_host(url), _HOST_STRIP_PATTERN, "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    base_url = F.concat(F.lit("//"), host, F.rtrim(extract_path(url), F.lit("/")))
    return F.when(host != "", F.concat_ws("?", base_url, query))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked: DataFrame,
    bits_per_key: int = bloom.BITS_PER_KEY,
    max_filter_bytes: int = bloom.MAX_BYTES,
) -> DataFrame:
    """Return each row's ``page_id``, the ``host`` and ``path`` of its ``url``, its ``rule`` and ``verdict``.

    Each row of ``rules`` has a ``rule``, such as ``example.org/es/``, and a ``verdict``. A rule matches
    its host and all subdomains by path prefix. The longest match wins; ties go to block rules, then to
    the lexicographically last rule. A page with no matching rule has a null ``rule``. It is blocked if
    its URL matches a ``url`` in ``blocked`` after :func:`canonicalize_url`, and allowed otherwise.

    A null URL, or one without ``://``, has an empty host and path and is allowed. There is no URL length
    limit. Entries without a host or a known verdict are ignored, and duplicate entries count once.
    Duplicate pages and null ids are preserved. Empty ``pages`` produces empty output, and empty lists
    allow everything.
    """
    entries = store(_union_rules_and_blocklist(rules, blocked), "url-list")
    bloom_filter = bloom.BlockedBloomFilter(
        entries.select("entry"), bits_per_key, max_filter_bytes
    )
    urls = pages.select(
        "page_id",
        "url",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    )
    probed = urls.select(
        "page_id", "host", "path", _candidate_keys(entries).alias("possible")
    )
    probed = probed.withColumn("possible", bloom_filter.sift(F.col("possible")))

    has_candidates = F.size("possible") > 0
    return union_by_name(
        [
            _with_best_match(probed.filter(has_candidates), entries),
            probed.filter(~has_candidates),
        ]
    ).select(
        "page_id",
        "host",
        "path",
        F.when(F.col("best.is_rule"), F.col("best.entry")).alias("rule"),
        F.when(F.col("best.blocks"), BLOCK).otherwise(ALLOW).alias("verdict"),
    )


def _with_best_match(candidate_pages: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``best``: each page's highest-precedence ``possible`` key found in ``entries``, or null if none."""
    # Count duplicate pages per input partition so that no group is larger than one partition.
    group_cols = ["page_id", "host", "path", "possible", "origin"]
    probes = candidate_pages.withColumn("origin", F.spark_partition_id())
    probes = probes.select(
        *group_cols, F.posexplode("possible").alias("place", "entry")
    )
    joined = probes.join(
        apply_join_hint(entries, otherwise="shuffle_hash"), "entry", "left"
    )
    is_match = F.col("is_rule").isNotNull()
    precedence = F.when(
        is_match, F.struct("is_rule", F.length("entry"), "blocks", "entry")
    )
    best_matches = joined.groupBy(*group_cols).agg(
        F.max(precedence).alias("best"),
        F.count_if(F.col("place") == 0).alias("repeats"),
    )
    return best_matches.withColumn("repeat", F.explode(F.sequence(F.lit(1), "repeats")))


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, group)


def _union_rules_and_blocklist(rules: DataFrame, blocked: DataFrame) -> DataFrame:
    """Union the rules and the blocklist. Keys cannot collide, as only canonical URLs start with a slash."""
    rule_url = F.concat(F.lit("://"), "rule")
    rule_entries = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (extract_host(rule_url) != "")
    ).select(
        F.concat(extract_host(rule_url), extract_path(rule_url)),
        F.lit(True),
        F.col("verdict") == BLOCK,
    )
    combined = rule_entries.union(
        blocked.select(canonicalize_url("url"), F.lit(False), F.lit(True))
    )
    entries = combined.toDF("entry", "is_rule", "blocks").filter(
        F.col("entry").isNotNull()
    )
    return entries.groupBy("entry", "is_rule").agg(F.bool_or("blocks").alias("blocks"))


def _candidate_keys(entries: DataFrame) -> Column:
    """Build a page's lookup keys: its canonical URL, and its host and path truncated to each rule shape.

    A shape is a (host label count, path length) pair. The longest rule bounds the number of shapes.
    """
    host = F.substring_index("entry", "/", 1)
    shape_cols = F.size(F.split(host, r"\.")), F.length("entry") - F.length(host)
    shapes = entries.filter("is_rule").select(*shape_cols).distinct().collect()

    def build_key(label_count: Column, path_length: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -label_count.cast("int")
        )
        can_match = (F.col("host") != "") & (F.length("path") >= path_length)
        return F.when(
            can_match, F.concat(domain, F.left("path", path_length.cast("int")))
        )

    label_counts, path_lengths = (
        long_array_literal(shape[i] for shape in shapes) for i in range(2)
    )
    return F.array_compact(
        F.array_append(
            F.zip_with(label_counts, path_lengths, build_key), canonicalize_url("url")
        )
    )
