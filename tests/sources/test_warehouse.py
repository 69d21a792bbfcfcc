from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cabstand.operators.frames import create_small_dataframe
from cabstand.operators.keys import PrimaryKeyViolation
from cabstand.runtime.scratch import materialize
from cabstand.sources.catalog import Table
from cabstand.sources.warehouse import Warehouse

PRICES = Table("prices", "The zone's \\ prices", key=("zone",))
PRICES_BY_ZONE = Table("by_zone", "Prices, laid out by zone", partition_by=("zone",))


def prices(spark, *rows):
    return create_small_dataframe(spark, rows, "zone bigint, price double")


def content(df):
    return sorted(map(tuple, df.collect()))


def test_table_is_registered_in_catalog_with_comment_and_primary_key(spark, warehouse):
    warehouse.replace(PRICES, prices(spark, (1, 2.0)))
    warehouse.replace(PRICES, prices(spark, (2, 3.0)))
    table_name = warehouse.name_of(PRICES)
    assert content(spark.sql(f"SELECT * FROM {table_name}")) == [(2, 3.0)]
    assert spark.catalog.getTable(table_name).description == PRICES.comment
    assert (
        spark.sql(f"SHOW TBLPROPERTIES {table_name} ('primary_key')").first().value
        == "zone"
    )


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse):
    snapshot_df = warehouse.replace(PRICES, prices(spark, (1, 2.0)))
    warehouse.replace(PRICES, prices(spark, (2, 3.0)))
    assert content(snapshot_df) == [(1, 2.0)]
    assert len(warehouse.superseded_folders(PRICES)) == 1


@pytest.mark.parametrize("store", [Warehouse.replace, Warehouse.upsert])
@pytest.mark.parametrize(
    "bad", [[(None, 1.0)], [(5, 1.0), (5, 1.0)]], ids=["null", "repeated"]
)
def test_primary_key_violation_raises_and_leaves_table_unchanged(
    spark, warehouse, store, bad
):
    warehouse.replace(PRICES, prices(spark, (1, 2.0)))
    with pytest.raises(PrimaryKeyViolation):
        store(warehouse, PRICES, prices(spark, *bad))
    assert content(warehouse.read(PRICES)) == [(1, 2.0)]


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, warehouse):
    warehouse.replace(PRICES, prices(spark, (1, 2.0), (2, 2.0)))
    failing_expr = F.when(F.col("id") == 7, F.raise_error("made-up failure")).otherwise(
        1.0
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        warehouse.upsert(
            PRICES,
            spark.range(8).select(
                F.col("id").alias("zone"), failing_expr.alias("price")
            ),
        )
    assert content(warehouse.read(PRICES)) == [(1, 2.0), (2, 2.0)]
    upserted_df = warehouse.upsert(PRICES, prices(spark, (2, 5.0), (3, 6.0)))
    assert content(upserted_df) == [(1, 2.0), (2, 5.0), (3, 6.0)]


def test_replace_partitions_overwrites_only_partitions_in_input(spark, warehouse):
    warehouse.replace_partitions(
        PRICES_BY_ZONE, prices(spark, (1, 1.0), (2, 2.0), (2, 2.5))
    )
    warehouse.replace_partitions(PRICES_BY_ZONE, prices(spark, (2, 9.0), (3, 3.0)))
    warehouse.replace_partitions(PRICES_BY_ZONE, prices(spark))
    assert content(warehouse.read(PRICES_BY_ZONE)) == [(1, 1.0), (2, 9.0), (3, 3.0)]


def test_fresh_catalog_discovers_existing_tables_with_column_types(spark, warehouse):
    warehouse.replace_partitions(PRICES_BY_ZONE, prices(spark, (1, 1.0)))
    reopened = Warehouse(spark, f"{warehouse.schema}_again", warehouse.root)
    reopened.replace_partitions(PRICES_BY_ZONE, prices(spark, (2, 2.0)))
    assert reopened.read(PRICES_BY_ZONE).dtypes == [
        ("zone", "bigint"),
        ("price", "double"),
    ]
    assert content(reopened.read(PRICES_BY_ZONE)) == [(1, 1.0), (2, 2.0)]


def test_does_not_overwrite_table_created_outside_library(spark, warehouse, tmp_path):
    table_name = warehouse.name_of(PRICES)
    prices(spark, (9, 9.0)).write.saveAsTable(table_name, path=str(tmp_path / "theirs"))
    with pytest.raises(ValueError, match="not made by this library"):
        warehouse.replace(PRICES, prices(spark, (1, 2.0)))
    assert content(spark.table(table_name)) == [(9, 9.0)]


def test_reading_missing_table_raises_lookup_error(warehouse):
    assert not warehouse.exists(PRICES)
    with pytest.raises(LookupError, match="has not been built"):
        warehouse.read(PRICES)


def test_intermediate_data_is_written_to_session_checkpoint_dir(spark, warehouse):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert materialize(spark.range(3)).count() == 3
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert Path(urlparse(warehouse.root).path).parent == checkpoint_dir
