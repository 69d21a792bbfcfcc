import random
import zlib

import pyarrow.parquet as pq

from cabstand.llm import queries, sharding
from tests.comparing import to_pandas
from tests.llm.corpus import to_multiset, documents


def assert_shards_balanced_and_contiguous(assignments, n_shards, ranges_per_shard=128):
    target_size = assignments["size"].sum() / n_shards
    shard_sizes = (
        assignments.groupby("shard")["size"]
        .sum()
        .reindex(range(n_shards), fill_value=0)
    )
    assert assignments.shard.between(0, n_shards - 1).all()
    assert (shard_sizes - target_size).abs().max() <= max(
        2 * target_size / ranges_per_shard, assignments["size"].max()
    )
    for _, slots in assignments.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_splits_hot_key_across_shards_and_colocates_small_groups(spark):
    rng = random.Random(1)
    texts = [f"{n} " * rng.randint(1, 30) for n in range(1000)] * 2 + [
        "hot " * 15
    ] * 1000
    docs = documents(spark, enumerate(texts))
    sharded_df = sharding.assign_shards(docs, 12, key="text", ranges_per_shard=16)
    assignments = to_pandas(sharded_df)
    assert_shards_balanced_and_contiguous(assignments, 12, 16)
    shards_per_text = assignments.groupby("text").shard.nunique()
    assert shards_per_text.pop(texts[-1]) >= 4
    assert shards_per_text.max() == 1
    assert to_multiset(
        sharding.assign_shards(docs.repartition(3), 12, "text", ranges_per_shard=16)
    ) == to_multiset(sharded_df)


def test_assigns_slots_to_edge_case_rows_and_preserves_other_columns(odd_docs):
    sharded_df = sharding.assign_shards(odd_docs, 3)
    added_columns = ("size", "shard", "slot")
    assert_shards_balanced_and_contiguous(to_pandas(sharded_df), 3)
    assert all(
        row.size == len((row.text or "").encode()) + 8 for row in sharded_df.collect()
    )
    assert to_multiset(sharded_df.drop(*added_columns)) == to_multiset(
        odd_docs.drop(*added_columns)
    )


def test_shards_are_written_in_slot_order(spark, tmp_path):
    sharded_df = sharding.assign_shards(
        documents(spark, ((n, "text") for n in range(200))), 4
    )
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == sorted(slots)
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns)
    ) == to_multiset(sharded_df)


def test_sample_is_split_into_balanced_shards(spark, sample_dir):
    assignments = to_pandas(queries.shard_assignments(spark, sample_dir))
    assert_shards_balanced_and_contiguous(assignments, 24)
    texts = queries.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    assert dict(zip(assignments.doc_id, assignments.text_crc32)) == {
        doc_id: zlib.crc32(text.encode()) for doc_id, text in texts
    }


def test_empty_input_returns_no_rows(no_docs):
    assert sharding.assign_shards(no_docs, 24).collect() == []
