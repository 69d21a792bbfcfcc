import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cabstand.llm import queries
from tests.comparing import get_physical_plan


def test_single_file_is_repartitioned_only_when_small(spark, tmp_path, monkeypatch):
    pq.write_table(
        pa.table({"doc_id": range(5000), "text": ["word"] * 5000}),
        tmp_path / "documents.parquet",
    )
    docs = queries.read_documents(spark, str(tmp_path))
    rows_per_partition = dict(
        docs.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )
    assert len(rows_per_partition) == spark.sparkContext.defaultParallelism
    assert sum(rows_per_partition.values()) == 5000

    monkeypatch.setattr(queries, "_ROW_GROUP_BYTES", 100)
    assert "Exchange" not in get_physical_plan(
        queries.read_documents(spark, str(tmp_path))
    )


def test_parquet_directory_is_not_shuffled(spark, odd_texts_dir):
    assert "Exchange" not in get_physical_plan(
        queries.read_documents(spark, odd_texts_dir)
    )
