"""Dry-run changes to the data-quality rules before releasing them.

    live RAW_TRIPS -> trial VALID_TRIPS -> trial marts -> DIFFERENCES

The valid trips and the marts are rebuilt in a separate warehouse and compared with the live tables,
row by row. The live warehouse is never modified.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions.aggregates import varies
from cabstand.functions.encoding import is_finite
from cabstand.functions.text import quoted
from cabstand.functions.trips import get_record_number_columns
from cabstand.operators.frames import union_by_name
from cabstand.operators.joins import apply_join_hint
from cabstand.operators.rules import Rule
from cabstand.plans.fare_job import RAW_TRIPS, VALID_TRIPS
from cabstand.plans.marts import CORE_MARTS
from cabstand.runtime.scratch import store
from cabstand.runtime.session import run_concurrently
from cabstand.runtime.sizing import bounded_tasks
from cabstand.sources.catalog import Table
from cabstand.sources.warehouse import Warehouse
from cabstand.trips.validation import valid_trips

DIFFERENCES = Table(
    "dry_run_differences",
    "The key of each row that the trial rules add, remove or change",
)
TOLERANCE = 1e-9
_COUNT_COLUMNS = ("added_rows", "removed_rows", "changed_rows", "unchanged_rows")
_COPIES = "_copies"
_JSON_OPTIONS = {"ignoreNullFields": "false"}


def run(live: Warehouse, trial: Warehouse, rules: Sequence[Rule]) -> DataFrame:
    """Build the trial tables, store the row differences there, and count them per table and pickup date.

    Trips are matched by ``trip_id``, or by all columns if it is absent, with duplicates paired one to one.
    Mart rows are matched by the mart's key. Comparisons are null-safe, and doubles are equal within
    :data:`TOLERANCE`. Matched trips are compared column by column only if their 64-bit row hashes differ.
    """
    if trial.root == live.root or trial.name_of(VALID_TRIPS) == live.name_of(
        VALID_TRIPS
    ):
        raise ValueError("a dry run needs a namespace and a folder of its own")
    spark = trial.spark
    # The trial trips are read only a few times, so larger files are not worth the cost of a shuffle.
    with bounded_tasks(spark, live.folder(RAW_TRIPS)):
        trips_df = trial.replace(
            VALID_TRIPS, valid_trips(live.read(RAW_TRIPS), rules), shuffle=False
        )
    run_concurrently(
        spark, [partial(mart.rebuild, trial, trips_df) for mart in CORE_MARTS]
    )

    with bounded_tasks(spark, live.folder(VALID_TRIPS), trial.folder(VALID_TRIPS)):
        keys = list(
            dict.fromkeys(
                [
                    "pickup_date",
                    *(get_record_number_columns(trips_df) or trips_df.columns),
                ]
            )
        )
        diffs_by_table = {
            VALID_TRIPS.name: _compare_trips(live.read(VALID_TRIPS), trips_df, keys)
        }
        for mart in CORE_MARTS:
            mart_dfs = (
                warehouse.read(mart.table).withColumn(_COPIES, F.lit(1))
                for warehouse in (live, trial)
            )
            diffs_by_table[mart.name] = _compare_rows(
                *mart_dfs, ["pickup_date", *mart.key]
            )
        labeled_dfs = (
            df.select(F.lit(name).alias("dataset"), "*")
            for name, df in diffs_by_table.items()
        )
        diff_df = store(union_by_name(labeled_dfs), "dry-run")
    trial.replace(
        DIFFERENCES, diff_df.filter(F.col("row_key").isNotNull()).drop("unchanged_rows")
    )
    return diff_df.groupBy("dataset", "pickup_date").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _compare_trips(
    live_df: DataFrame, trial_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`_compare_rows`, for wide rows that may have duplicates and are mostly unchanged.

    Full rows are shuffled only for keys whose hashes differ.
    """
    hash_diff_df = store(_compare_hashes(live_df, trial_df, keys), "dry-run")
    live_count = F.col("before")
    trial_count = F.col("after")
    matched_count = F.least(live_count, trial_count)
    counts = (
        trial_count - matched_count,
        live_count - matched_count,
        F.lit(0),
        matched_count,
    )
    count_diff_df = hash_diff_df.filter(~F.col("varies")).select(
        "pickup_date",
        F.to_json("key", _JSON_OPTIONS).alias("row_key"),
        F.lit("").alias("differing_columns"),
        *(
            count.alias(name)
            for name, count in zip(_COUNT_COLUMNS, counts, strict=True)
        ),
    )
    mismatched_keys_df = hash_diff_df.filter("varies").select(
        F.col("key").alias("_key")
    )
    if mismatched_keys_df.isEmpty():
        return count_diff_df
    mismatched_keys_df = apply_join_hint(mismatched_keys_df)

    def count_mismatched_rows(df: DataFrame) -> DataFrame:
        mismatched_df = df.join(
            mismatched_keys_df,
            F.struct(*map(quoted, keys)) == F.col("_key"),
            "left_semi",
        )
        return mismatched_df.groupBy(*map(quoted, live_df.columns)).agg(
            F.count("*").alias(_COPIES)
        )

    return count_diff_df.unionByName(
        _compare_rows(
            count_mismatched_rows(live_df), count_mismatched_rows(trial_df), keys
        )
    )


def _compare_hashes(
    live_df: DataFrame, trial_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each key's ``before`` and ``after`` row counts, and whether its row hash ``varies``.

    Keys that are identical on both sides are aggregated per date, under a null key.
    """
    key_cols = [F.col(quoted(name)) for name in keys]
    value_cols = [F.col(quoted(name)) for name in live_df.columns if name not in keys]
    # xxhash64 skips nulls, so include null flags to detect a value that moved to the next column.
    row_hash = F.xxhash64(
        "pickup_date",
        *(part for value in value_cols for part in (value.isNull(), value)),
    )
    combined_df = union_by_name(
        df.select(*key_cols, row_hash.alias("_digest"), F.lit(is_live).alias("_live"))
        for df, is_live in ((live_df, True), (trial_df, False))
    )
    per_key_df = combined_df.groupBy(*key_cols).agg(
        F.count_if("_live").alias("_before"),
        F.count_if(~F.col("_live")).alias("_after"),
        varies(F.col("_digest")).alias("_varies"),
    )
    differing_key = F.when(
        F.col("_varies") | (F.col("_before") != F.col("_after")), F.struct(*key_cols)
    )
    return per_key_df.groupBy(
        "pickup_date", differing_key.alias("key"), F.col("_varies").alias("varies")
    ).agg(F.sum("_before").alias("before"), F.sum("_after").alias("after"))


def _compare_rows(
    live_df: DataFrame, trial_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per differing key, with its ``row_key`` as JSON, and one per date for unchanged keys.

    Both inputs must be deduplicated, with each row's occurrence count in ``_copies``.
    """
    value_dtypes = [
        (name, dtype) for name, dtype in live_df.dtypes if name not in (*keys, _COPIES)
    ]

    def to_key_value(df: DataFrame, side: str) -> DataFrame:
        value_struct = F.struct(_COPIES, *(quoted(name) for name, _ in value_dtypes))
        return df.select(
            F.struct(*map(quoted, keys)).alias("key"), value_struct.alias(side)
        )

    old, new = F.col("old"), F.col("new")
    live_count, trial_count = (
        F.coalesce(side[_COPIES], F.lit(0)) for side in (old, new)
    )
    matched_count = F.least(live_count, trial_count)
    mismatches = (
        F.when((matched_count > 0) & ~_approx_equal(old[name], new[name], dtype), name)
        for name, dtype in value_dtypes
    )
    differing_cols = F.col("differing_columns")
    changed_count = F.when(differing_cols != "", matched_count).otherwise(0)
    counts = (
        trial_count - matched_count,
        live_count - matched_count,
        changed_count,
        matched_count - changed_count,
    )
    row_key = F.when(
        (live_count != trial_count) | (differing_cols != ""),
        F.to_json("key", _JSON_OPTIONS),
    )
    return (
        to_key_value(live_df, "old")
        .join(to_key_value(trial_df, "new"), "key", "full")
        .withColumn("differing_columns", F.concat_ws(",", *mismatches))
        .groupBy("key.pickup_date", row_key.alias("row_key"), differing_cols)
        .agg(
            *(
                F.sum(count).alias(name)
                for name, count in zip(_COUNT_COLUMNS, counts, strict=True)
            )
        )
    )


def _approx_equal(left: Column, right: Column, dtype: str) -> Column:
    if dtype != "double":
        return left.eqNullSafe(right)
    is_close = F.abs(left - right) <= TOLERANCE * F.greatest(
        F.abs(left), F.abs(right), F.lit(1.0)
    )
    return left.eqNullSafe(right) | (
        is_finite(left) & is_finite(right) & is_close
    ).eqNullSafe(True)
