import random

import numpy as np
import pytest

from cabstand.llm import mixing, queries
from cabstand.operators.frames import create_small_dataframe
from tests.comparing import to_pandas
from tests.llm.corpus import to_multiset, documents, make_edge_case_rows, split_words


def make_weights_df(spark, **weights):
    return create_small_dataframe(
        spark, weights.items(), "source string, weight double"
    )


def assert_near_targets(plan, slack=0.5):
    assert plan.copies.between(0, 3).all()
    for _, group in plan.groupby("source", dropna=False):
        target = group.target.iloc[0]
        source_size = group["size"].sum()
        assert (group.source_size == source_size).all()
        assert (
            abs((group["size"] * group.copies).sum() - target)
            <= slack * group["size"].max() + 1e-6
        )
        assert (
            (group.copies[group["size"] > 0] - target / max(source_size, 1)).abs() < 1
        ).all()


def test_pivotal_sampling_preserves_total_size_and_inclusion_probabilities():
    rng = random.Random(1)
    sizes = [1, 50, 7, 7, 300, 20]
    probabilities = [0.9, 0.1, 0.5, 0.5, 0.25, 0.7]
    outcomes = np.array(
        [
            mixing.pivot(sizes, probabilities, [rng.random() for _ in sizes])
            for _ in range(20_000)
        ]
    )
    assert outcomes @ sizes == pytest.approx(np.dot(sizes, probabilities))
    assert (((outcomes > 0) & (outcomes < 1)).sum(axis=1) <= 1).all()
    assert outcomes.mean(axis=0) == pytest.approx(probabilities, abs=0.015)


def test_excess_is_redistributed_until_no_target_exceeds_cap(spark):
    sources_df = create_small_dataframe(
        spark, [(0, 1), (10, 3), (100, 2), (890, 1)], "source_size long, weight int"
    )
    actual = mixing.compute_source_targets(sources_df).orderBy("source_size").collect()
    assert [row.target for row in actual] == pytest.approx([0, 30, 300, 670])
    assert (
        sum(
            row.target
            for row in mixing.compute_source_targets(sources_df, share=5).collect()
        )
        == 3000
    )


def test_multilevel_sampling_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(2)
    sources = ["hot"] * 500 + ["warm"] * 150 + ["rare"] * 5 + ["unwanted"] * 20
    docs = documents(
        spark,
        [(n, "word " * rng.randint(1, 40), source) for n, source in enumerate(sources)],
    )
    weights = make_weights_df(spark, hot=1.0, warm=1.0, rare=1.0, absent=5.0)
    plan = mixing.plan_mix(docs, weights, fan_in=8)
    actual = to_pandas(plan)
    assert_near_targets(actual)
    assert actual.groupby("source").copies.mean()[["rare", "unwanted"]].tolist() == [
        3,
        0,
    ]
    assert to_multiset(
        mixing.plan_mix(docs.repartition(3), weights, fan_in=8)
    ) == to_multiset(plan)


def test_mix_of_edge_case_rows_follows_plan_and_preserves_columns(odd_docs):
    weights = queries.assign_cyclic_weights(odd_docs)
    assert dict(weights.collect()) == {"": 1, "web": 2, None: 3}
    plan = mixing.plan_mix(odd_docs, weights)
    assert to_multiset(plan["doc_id", "source", "size"]) == to_multiset(
        (doc_id, source, len(split_words(text)))
        for doc_id, text, source in make_edge_case_rows()
    )
    assert_near_targets(to_pandas(plan), slack=1)

    mixed_rows = mixing.mix(odd_docs, weights).collect()
    assert set(mixed_rows) <= set(odd_docs.collect())
    assert to_multiset(
        (row.doc_id, row.source, len(split_words(row.text))) for row in mixed_rows
    ) == to_multiset(row[:3] for row in plan.collect() for _ in range(row.copies))


def test_sample_mix_matches_total_size_and_source_weights(spark, sample_dir):
    plan = to_pandas(queries.source_mix(spark, sample_dir))
    assert_near_targets(plan)
    targets = plan.groupby("source").target.max()
    weights = np.resize([1, 2, 3], len(targets))
    assert targets.tolist() == pytest.approx(
        weights / weights.sum() * plan["size"].sum()
    )


def test_empty_input_returns_no_rows(spark, no_docs):
    assert mixing.plan_mix(no_docs, make_weights_df(spark, web=1.0)).collect() == []
