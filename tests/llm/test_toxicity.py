"""The insults and the surrounding text in these tests are synthetic."""

import random
import zlib
from itertools import compress, pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabstand.llm import crf, queries, toxicity
from cabstand.llm.ragged import lengths_to_offsets
from cabstand.operators.frames import create_small_dataframe
from tests.comparing import to_pandas
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

INSULTS = ["grubworm", "blockwit", "mudbrain"]


def insulting(seed, n_words):
    rng = random.Random(seed)
    words = prose(seed, n_words).split(" ")
    for insult in rng.choices(INSULTS, k=2 + n_words // 60):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, (prose if n % 4 else insulting)(n, 30 + n % 200)) for n in range(1000, 1300)
    ]
    labels = [(n, int(n % 4 == 0)) for n, _ in rows] * 2
    labels += [(None, 1), (1001, None), (-20, 1), (-13, 0), (5, 1)]
    docs = with_conflicting_columns(
        documents(spark, rows + rows[:9] + make_edge_case_rows())
    )
    return toxicity.train(
        docs, create_small_dataframe(spark, labels, "doc_id long, toxic int")
    )


@pytest.mark.parametrize("transition", [-3.0, 0.0, 4.0])
def test_crf_marginals_match_brute_force(transition):
    rng = np.random.default_rng(1)
    lengths = [0, 1, 9, 0, 4, 2, 0]
    chains = [rng.normal(-1, 2, length) for length in lengths]
    marginals, expected_pairs = [], 0.0
    for scores in filter(len, chains):
        tag_sequences = np.array(list(product((0, 1), repeat=len(scores))))
        adjacent_pairs = (tag_sequences[:, 1:] & tag_sequences[:, :-1]).sum(axis=1)
        weights = np.exp(tag_sequences @ scores + transition * adjacent_pairs)
        marginals.extend(weights @ tag_sequences / weights.sum())
        expected_pairs += weights @ adjacent_pairs / weights.sum()
    actual = crf.forward_backward(
        np.concatenate(chains), lengths_to_offsets(lengths), transition
    )
    assert (actual[0].tolist(), actual[1]) == (
        pytest.approx(marginals),
        pytest.approx(expected_pairs),
    )


def test_tagger_learns_context_dependent_spans(spark):
    passages = []
    for before, after in pairwise(prose(n, 3).split() for n in range(100)):
        for middle, toxic in (
            (["wet", "sock"], True),
            (["wet", "grass"], False),
            (["dry", "sock"], False),
        ):
            passages.append(
                (before + middle + after, [False] * 3 + [toxic] * 2 + [False] * 3)
            )
    tagger = toxicity.fit_tagger(
        create_small_dataframe(
            spark, passages, "tokens array<string>, tags array<boolean>"
        )
    )
    text = "🧦 wet grass, dry sock. Kalo, WET  sock!"
    (row,) = toxicity.tag_toxic_spans(documents(spark, [(1, text)]), tagger).collect()
    assert [text[span.start : span.end] for span in row.spans] == ["WET  sock"]
    assert tagger.transition > 0


def test_classifies_unseen_documents_and_locates_toxic_spans(spark, model):
    texts = [
        (prose if n % 2 else insulting)(n, length)
        for n, length in enumerate([20, 300, 9000] * 2)
    ]
    for row in toxicity.score(documents(spark, enumerate(texts)), model).collect():
        text = texts[row.doc_id]
        assert (row.score >= 0.5) == (row.doc_id % 2 == 0)
        span_words = " ".join(text[span.start : span.end] for span in row.spans).split()
        assert span_words == [word for word in text.split() if word in INSULTS]


def test_label_tokens_splits_long_text_without_dropping_tokens(spark):
    clean_text = prose("endless", 240_005)
    toxic_texts = [insulting(n, 300) for n in range(9)]
    rows = [
        (-1, False, clean_text),
        *((n, True, text) for n, text in enumerate(toxic_texts)),
    ]
    passages_df = toxicity.label_tokens(
        create_small_dataframe(spark, rows, "doc_id long, toxic boolean, text string")
    )
    passages = passages_df.toArrow().to_pylist()
    untagged = [
        token
        for passage in passages
        if not passage["has_cue"]
        for token in passage["tokens"]
    ]
    tagged = [
        token
        for passage in passages
        for token in compress(passage["tokens"], passage["tags"])
    ]
    assert sorted(untagged) == sorted(clean_text.split())
    assert sorted(tagged) == sorted(
        word for text in toxic_texts for word in text.split() if word in INSULTS
    )


def test_edge_case_rows_are_scored_as_clean(odd_docs, model):
    scored = toxicity.score(odd_docs, model).collect()
    assert to_multiset((row.doc_id,) for row in scored) == to_multiset(
        row[:1] for row in make_edge_case_rows()
    )
    assert all(0 < row.score < 0.5 and not row.spans for row in scored)


def test_model_without_labels_predicts_clean_and_handles_empty_input(spark, no_docs):
    empty_model = toxicity.train(
        no_docs, create_small_dataframe(spark, [], "doc_id long, toxic int")
    )
    assert toxicity.score(no_docs, empty_model).collect() == []
    assert (
        toxicity.score(documents(spark, [(1, insulting(1, 50))]), empty_model)
        .first()
        .score
        < 0.5
    )


def test_holdout_predictions_stay_accurate_with_flipped_holdout_labels(
    spark, sample_dir, tmp_path
):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    holdout_ids = [
        row.doc_id
        for row in labels.collect()
        if zlib.crc32(str(row.doc_id).encode()) % 5 == 0
    ]
    flipped = F.when(F.col("doc_id").isin(holdout_ids), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels.withColumn("toxic", flipped).write.parquet(str(tmp_path / "labels.parquet"))
    queries.read_documents(spark, sample_dir).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    scored = queries.toxicity_scores(spark, str(tmp_path))
    holdout_pdf = to_pandas(scored.where("held_out").join(labels, "doc_id"))
    assert sorted(holdout_pdf.doc_id) == sorted(holdout_ids)
    positive_rate = holdout_pdf.groupby("toxic").predicted.mean()
    assert positive_rate[1] >= 0.8
    assert positive_rate[0] <= 0.02
