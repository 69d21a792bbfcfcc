import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from cabstand.runtime.scratch import store
from tests.llm.corpus import to_multiset, documents, prose, get_tokenizer_path


def collect_stage_outputs(spark, docs):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, "unused"), name)
        results.append(docs)
    return results


def test_pipeline_applies_every_stage(spark, tmp_path):
    # Source b has twice the weight of source a, and half as many words after deduplication.
    clean_texts = {n: prose(n, 400) for n in range(120)}
    rows = [
        (n, f"{text}\nShare this page", "ab"[n >= 80])
        for n, text in clean_texts.items()
    ]
    rows += [
        (200, "too short", "a"),
        (201, "buy now " * 50, "b"),
        (202, clean_texts[0], "a"),
    ]
    rows += [
        (
            203,
            clean_texts[90]
            .replace("\n", " ")
            .upper()
            .replace("É", "é")
            .replace("Ñ", "ñ"),
            "b",
        )
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    actual = corpus_pipeline.run(spark, str(tmp_path)).collect()
    copy_counts = to_multiset((row.doc_id,) for row in actual)
    assert sorted(copy_counts[(n,)] for n in range(80)) == [0] * 40 + [1] * 40
    assert [copy_counts[(n,)] for n in range(80, 120)] == [2] * 40
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    for row in actual:
        assert (
            np.frombuffer(row.token_ids, "<u4").tolist()
            == reference_tokenizer.encode(clean_texts[row.doc_id]).ids
        )


def test_stages_handle_edge_case_rows_and_preserve_schema_until_tokenization(
    spark, odd_docs
):
    *results, tokenized_df = (
        stage(spark, odd_docs, "unused") for _, stage in corpus_pipeline.STAGES
    )
    assert all(
        result.dtypes == odd_docs.dtypes and result.collect() for result in results
    )
    assert all(
        row.n_chars == len(row.text)
        for row in results[1].dropna(subset="text").collect()
    )
    assert tokenized_df.count() == odd_docs.count()


def test_empty_input_returns_no_rows(spark, no_docs):
    assert [result.count() for result in collect_stage_outputs(spark, no_docs)] == [
        0
    ] * 5
