"""Track the most frequent routes (heavy hitters) in an unbounded stream with a fixed number of counters.

The counters form a Misra-Gries summary, merged once per micro-batch (Agarwal et al., "Mergeable
Summaries", 2012). With k counters and N trips, counts are never overestimated and are underestimated
by at most N / (k + 1), regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cabstand.functions.aggregates import total
from cabstand.functions.trips import ROUTE, has_route
from cabstand.sources.catalog import Table
from cabstand.sources.warehouse import Warehouse
from cabstand.streaming import sinks
from cabstand.trips.validation import valid_trips

MAX_COUNTERS = 2000
ROUTE_COUNTERS = Table(
    "live_route_counters",
    "The bounded summary of route counts as it stood after each of the last two batches",
    partition_by=("slot",),
)
_COUNTER_SCHEMA = """
    pulocationid int, dolocationid int, estimated_trips bigint, total_trips bigint,
    batch_id bigint, slot int
"""


def merge_counters(
    previous_summary: DataFrame, routes: DataFrame, counters: int
) -> DataFrame:
    """Merge a batch's route counts into a summary and prune it to the counter limit.

    The count of the first route beyond the limit is subtracted from every counter. That route is
    kept with a count of 0, so the summary always has a row to store ``total_trips``.
    """
    count = F.col("estimated_trips")
    batch_counts = routes.groupBy(*ROUTE).agg(F.count("*").alias("estimated_trips"))
    top_routes = (
        previous_summary.select(*ROUTE, count)
        .unionByName(batch_counts)
        .groupBy(*ROUTE)
        .agg(F.sum(count).alias("estimated_trips"))
        .orderBy(count.desc(), *ROUTE)
        .limit(counters + 1)
    )
    decrement = top_routes.agg(
        F.when(F.count("*") > counters, F.min(count)).otherwise(0)
    )
    previous_total = previous_summary.agg(F.coalesce(F.max("total_trips"), F.lit(0)))
    batch_total = batch_counts.agg(total(count))
    return top_routes.select(
        *ROUTE,
        (count - decrement.scalar()).alias("estimated_trips"),
        (previous_total.scalar() + batch_total.scalar()).alias("total_trips"),
    )


def keep_route_counters(
    warehouse: Warehouse,
    raw: DataFrame,
    every: str | None = None,
    counters: int = MAX_COUNTERS,
) -> StreamingQuery:
    """Start a streaming query that maintains the bounded summary of trip counts per route.

    Batches alternate between two ``slot`` partitions. Each reads the previous summary from the other
    slot, so a replayed batch starts from the same state and the table size stays bounded.
    """

    def summarize_batch(routes: DataFrame, batch_id: int) -> DataFrame:
        previous_summary = warehouse.read(ROUTE_COUNTERS).filter(
            F.col(sinks.BATCH_ID_COLUMN) == batch_id - 1
        )
        return merge_counters(previous_summary, routes, counters).withColumn(
            "slot", F.lit(batch_id % 2)
        )

    warehouse.ensure(ROUTE_COUNTERS, StructType.fromDDL(_COUNTER_SCHEMA))
    routes = valid_trips(raw).filter(has_route()).select(*ROUTE)
    return sinks.start_batch_summaries(
        warehouse, ROUTE_COUNTERS, routes, summarize_batch, every
    )


def frequent_routes(
    warehouse: Warehouse, share: float = 0.005, counters: int = MAX_COUNTERS
) -> DataFrame:
    """Return every route that accounts for at least ``share`` of all trips so far.

    Routes up to ``1 / counters`` below that share may also be included.
    """
    summaries = warehouse.read(ROUTE_COUNTERS)
    latest = summaries.filter(
        F.col(sinks.BATCH_ID_COLUMN)
        == summaries.agg(F.max(sinks.BATCH_ID_COLUMN)).scalar()
    )
    min_trips = F.col("total_trips") * (share - 1 / counters)
    return latest.filter(F.col("estimated_trips") >= min_trips).drop(
        sinks.BATCH_ID_COLUMN, "slot"
    )
