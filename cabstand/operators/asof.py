"""As-of join: match each fact to the timeline entry in effect at the fact's timestamp.

A pure range join compares every fact with every entry. To avoid that, each entry is replicated into
the time buckets in which it may be valid. The join then becomes an equi-join on the bucket, with at
most one match per fact.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.clock import epoch_seconds
from cabstand.operators.joins import broadcast_if_small

_DEFAULT_BUCKET_WIDTH = timedelta(days=7)


def _replicate_until_expiry(entries: DataFrame) -> DataFrame:
    """Replicate each entry into the next bucket. Buckets are ``max_age`` wide, so one more is enough."""
    return entries.withColumn(
        "_bucket", F.explode(F.array("_bucket", F.col("_bucket") + 1))
    )


def _replicate_until_superseded(entries: DataFrame, sort_key: Column) -> DataFrame:
    """Forward-fill each bucket's latest entry up to and including the next non-empty bucket."""
    payload_cols = [name for name in entries.columns if name != "_bucket"]
    latest_df = entries.groupBy("_bucket").agg(
        F.max_by(F.struct(*payload_cols), sort_key).alias("_entry")
    )
    # The unpartitioned window is safe because there is at most one row per week.
    next_bucket = F.lead("_bucket").over(Window.orderBy("_bucket"))
    fill_buckets = F.explode(F.sequence(F.col("_bucket") + 1, "_next")).alias("_bucket")
    fill_ranges = latest_df.withColumn("_next", next_bucket).filter(
        F.col("_next").isNotNull()
    )
    return entries.unionByName(fill_ranges.select("_entry.*", fill_buckets))


def join_as_of(
    facts: DataFrame,
    timeline: DataFrame,
    *,
    fact_time: str,
    entry_time: str,
    tie_break: str,
    max_age: timedelta | None = None,
) -> DataFrame:
    """Add the columns of the latest entry at or before each fact, or nulls if there is none.

    Among entries with the same timestamp, the highest ``tie_break`` is used. If ``max_age`` is set,
    an entry only matches facts up to that long after it, inclusive.
    """
    bucket_seconds = max(
        1, -((max_age or _DEFAULT_BUCKET_WIDTH) // timedelta(seconds=-1))
    )
    fact_ts = F.col(fact_time)
    entry_ts = F.col(entry_time)
    fact_bucket = F.floor(epoch_seconds(fact_ts) / bucket_seconds)
    entries = timeline.filter(entry_ts.isNotNull())
    entries = entries.withColumn(
        "_bucket", F.floor(epoch_seconds(entry_ts) / bucket_seconds)
    )
    is_effective = (entry_ts <= fact_ts) & F.coalesce(
        fact_ts < F.col("_until"), F.lit(True)
    )

    if max_age is None:
        # The last entry never expires, so clamp all later facts to its bucket.
        max_bucket = entries.agg(F.max("_bucket")).first()[0]
        fact_bucket = F.least(fact_bucket, F.lit(max_bucket))
        entries = _replicate_until_superseded(entries, F.struct(entry_time, tie_break))
    else:
        is_effective &= fact_ts <= entry_ts + F.lit(max_age)
        entries = _replicate_until_expiry(entries)

    next_entry_ts = F.lead(entry_time).over(
        Window.partitionBy("_bucket").orderBy(entry_time, tie_break)
    )
    intervals = broadcast_if_small(entries.withColumn("_until", next_entry_ts))
    joined_df = facts.join(
        intervals, (fact_bucket == F.col("_bucket")) & is_effective, "left"
    )
    return joined_df.drop("_bucket", "_until")
