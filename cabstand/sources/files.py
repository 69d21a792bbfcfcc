"""Batch and streaming read helpers for Parquet files in a landing folder, and Parquet write options."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructType

from cabstand.functions.trips import DROPOFF, PICKUP
from cabstand.runtime import filesystem
from cabstand.runtime.sizing import get_max_task_bytes

BATCH_LIMIT_SETTING = "spark.cabstand.maxBatchBytes"
DEFAULT_BATCH_LIMIT = 1024**4

# The current trip file schema.
TRIP_SCHEMA = """
    trip_id bigint, vendorid int,
    tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
    passenger_count bigint, trip_distance double, ratecodeid bigint, store_and_fwd_flag string,
    pulocationid int, dolocationid int, payment_type bigint,
    fare_amount double, extra double, tip_amount double, tolls_amount double,
    congestion_surcharge double, airport_fee double, total_amount double,
    source_file string, arrived_at timestamp_ntz
"""
# High-cardinality columns: Parquet would build a dictionary and then discard it in every row group.
_NO_DICTIONARY_COLUMNS = ("trip_id", PICKUP, DROPOFF, "speed_mph")


def parquet_write_options(df: DataFrame) -> dict[str, str]:
    """Return Parquet write options for ``df``. Session codec and encoding settings take precedence."""
    spark = df.sparkSession
    # Amounts and labels span their full range in nearly every page, so min/max statistics prune little.
    no_stats_columns = (
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | StringType)
    )
    defaults = {
        "parquet.compression.codec.zstd.level": "1",
        # The v2 writer uses delta encoding for integers and timestamps.
        "parquet.writer.version": "v2",
        "parquet.size.statistics.enabled": "false",
        **{
            f"parquet.column.statistics.enabled#{name}": "false"
            for name in no_stats_columns
        },
        **{
            f"parquet.enable.dictionary#{name}": "false"
            for name in _NO_DICTIONARY_COLUMNS
        },
    }
    overrides = {
        key: spark.conf.get(key, None)
        for key in {option.partition("#")[0] for option in defaults}
    }
    return {
        "compression": spark.conf.get("spark.sql.parquet.compression.codec", None)
        or "zstd",
        # A scan cannot split a row group, so cap its size at the maximum input size per task.
        "parquet.block.size": str(get_max_task_bytes(spark)),
        **{
            option: overrides[option.partition("#")[0]] or value
            for option, value in defaults.items()
        },
    }


def infer_landing_schema(spark: SparkSession, source: str) -> StructType:
    """Infer the schema from one landed file, if any, and append missing ``TRIP_SCHEMA`` columns."""
    try:
        inferred_schema = spark.read.parquet(source).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        inferred_schema = StructType()
    names = {name.lower() for name in inferred_schema.names}
    missing_fields = (
        field for field in StructType.fromDDL(TRIP_SCHEMA) if field.name not in names
    )
    return StructType([*inferred_schema, *missing_fields])


def matching_globs(spark: SparkSession, folder: str, *patterns: str) -> list[str]:
    """Return a glob for each pattern with a match in the folder. ``*`` is the only wildcard.

    Patterns without a match are skipped, but a missing folder raises ``FileNotFoundError``.
    """
    if not filesystem.is_folder(spark, folder):
        raise FileNotFoundError(f"no such folder: {folder}")
    escaped_patterns = (
        "*".join(map(filesystem.glob_escape, pattern.split("*")))
        for pattern in patterns
    )
    globs = (
        f"{filesystem.glob_escape(folder.rstrip('/'))}/{pattern}"
        for pattern in escaped_patterns
    )
    return [glob for glob in globs if filesystem.glob_matches(spark, glob)]


def batch_limit_options(spark: SparkSession) -> dict[str, str]:
    """Return reader options that split a backlog into micro-batches, so a restart replays at most one."""
    return {
        "maxBytesPerTrigger": spark.conf.get(
            BATCH_LIMIT_SETTING, str(DEFAULT_BATCH_LIMIT)
        )
    }


def stream_files(spark: SparkSession, source: str) -> DataFrame:
    """Stream a folder of Parquet files, or a single file. Column types must match across files."""
    return _read_stream(spark, source, "parquet", infer_landing_schema(spark, source))


def stream_paths(spark: SparkSession, source: str) -> DataFrame:
    """Stream the ``path`` of each file in a landing folder, or of a single file, without opening any."""
    schema = StructType.fromDDL(
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    return _read_stream(spark, source, "binaryFile", schema).select("path")


def _read_stream(
    spark: SparkSession, source: str, file_format: str, schema: StructType
) -> DataFrame:
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**batch_limit_options(spark))
    )
    # By default Spark skips files over a week older than the newest one, which can miss restored files.
    reader = reader.option("maxFileAge", "36500d")
    if filesystem.is_file(spark, source):
        # The streaming file source only accepts folders and globs.
        folder, name = filesystem.qualify_path(spark, source).rsplit("/", 1)
        source = f"{filesystem.glob_escape(folder)}/{{{filesystem.glob_escape(name)}}}"
    return reader.load(source)
