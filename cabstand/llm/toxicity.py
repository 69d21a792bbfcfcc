"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The :mod:`CRF <cabstand.llm.crf>` is trained on labelled tokens. When only document labels are available,
:func:`label_tokens` propagates them to *cues*, the tokens that distinguish toxic documents. The CRF
marginals sum to a text's expected toxic token count, and a logistic regression on that count and its
density produces the score. A single ambiguous word in a long text therefore has little effect.

Training uses a bounded sample. Scoring is a narrow transformation over the full text of every document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.llm import crf, ragged
from cabstand.llm.batches import derive
from cabstand.llm.columns import text_or_empty
from cabstand.operators.frames import spread, union_by_name
from cabstand.operators.joins import broadcast_if_small
from cabstand.operators.keys import first_per_key
from cabstand.runtime.scratch import materialize

MAX_DOCUMENTS = 4000
MAX_PASSAGES = 8000
PASSAGE_TOKENS = 12
STEM_LENGTH = 5
# Cue thresholds: distinct contexts in toxic texts, and frequency ratio between toxic and clean texts.
MIN_CONTEXTS, MIN_LIFT = 5, 15
# Minimum marginals for a token to be part of a span and to add to the expected count, respectively.
SPAN_MARGINAL, NOISE_MARGINAL = 0.5, 0.1
_SLICE_BYTES = 1 << 17


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic regression weights for the intercept, toxic token count and density."""

    chain: crf.LinearChainCRF
    curve: tuple[float, ...]


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_passages: int = MAX_PASSAGES,
) -> ToxicityModel:
    """Train a model on document text alone, given ``labels`` with ``doc_id`` and ``toxic`` (0 or 1).

    Uses a hash-based sample of at most ``max_documents`` per class, and collects at most
    ``2 * max_passages`` short passages from it to the driver. Label rows with a null are dropped, ids
    with conflicting labels are treated as toxic, and duplicate ids count once. Without toxic examples,
    the model classifies everything as clean.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = labels_by_doc.agg(
        F.bool_or(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = _stratified_sample(doc_labels, F.col("toxic"), max_documents)
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = materialize(
        spread(first_per_key(labelled_docs, ["doc_id"], ["text"]), "toxic", "doc_id")
    )

    passages = materialize(label_tokens(sample))
    tagger = fit_tagger(
        _stratified_sample(passages, F.col("has_cue"), max_passages), 2 * max_passages
    )
    training_df = tag_toxic_spans(sample, tagger, "toxic").select(
        F.col("toxic").cast("double"), *_logistic_features()
    )
    return ToxicityModel(
        tagger, _fit_logistic_regression(training_df.toArrow().to_pandas().to_numpy())
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, the :func:`tag_toxic_spans` columns, and a ``score`` from 0 to 1.

    A null or empty text has no spans and scores the same as any text without toxic tokens. There is no
    length limit. Rows are scored independently, so identical texts get the same score, and duplicate
    rows and null ids are preserved. Empty input produces empty output.
    """
    log_odds = sum(
        weight * feature
        for weight, feature in zip(model.curve, _logistic_features(), strict=True)
    )
    return tag_toxic_spans(docs, model.chain, "doc_id").withColumn(
        "score", 1 / (1 + F.exp(-log_odds))
    )


def tag_toxic_spans(
    docs: DataFrame, tagger: crf.LinearChainCRF, *passthrough_cols: str
) -> DataFrame:
    """Return ``passthrough_cols``, ``n_tokens``, the expected ``toxic_tokens`` count, and the toxic ``spans``.

    Each span covers code points ``[start, end)`` and includes the mean ``probability`` of its tokens.
    """
    weight_cache: list[np.ndarray] = []

    def tag_batch(texts: pa.Array) -> list:
        if not weight_cache:
            weight_cache.append(tagger.weight_table())
        tokens = crf.Tokens.found_in(texts.to_pylist())
        marginals = tagger.marginals(tokens, weight_cache[0])
        candidate_indices = np.flatnonzero(marginals >= NOISE_MARGINAL)
        expected_counts = np.bincount(
            ragged.find_sequence_indices(candidate_indices, tokens.bounds),
            marginals[candidate_indices],
            len(texts),
        )

        in_span = marginals >= SPAN_MARGINAL
        starts, ends = ragged.find_runs(in_span, tokens.bounds)
        spans = ragged.to_struct_lists(
            ragged.find_sequence_indices(starts, tokens.bounds),
            len(texts),
            start=tokens.starts[starts],
            end=tokens.ends[ends - 1],
            probability=np.add.reduceat(marginals * in_span, starts) / (ends - starts),
        )
        return [np.diff(tokens.bounds), expected_counts.astype(np.float64), spans]

    span_type = "struct<start: long, end: long, probability: double>"
    schema = f"n_tokens long, toxic_tokens double, spans array<{span_type}>"
    return derive(
        docs,
        passthrough_cols,
        [F.make_valid_utf8(text_or_empty())],
        tag_batch,
        schema,
        _SLICE_BYTES,
    )


def fit_tagger(
    passages: DataFrame, max_passages: int = 2 * MAX_PASSAGES
) -> crf.LinearChainCRF:
    """Fit the CRF to a hash-based sample of at most ``max_passages`` rows of ``tokens`` and boolean ``tags``."""
    sort_key = F.xxhash64("tokens", "tags")
    sample = (
        passages.select("tokens", "tags")
        .orderBy(sort_key)
        .limit(max_passages)
        .toArrow()
    )
    return crf.fit(sample["tokens"].to_pylist(), sample["tags"].to_pylist())


def label_tokens(labelled_docs: DataFrame) -> DataFrame:
    """Split documents with a boolean ``toxic`` label into passages of ``tokens``, ``tags`` and ``has_cue``.

    A token is tagged if it is a cue in a toxic document. The same cue in a clean document is a negative
    example. A toxic document's passages without a cue are dropped because their labels are unknown.
    """
    tokens = F.regexp_extract_all(text_or_empty(), F.lit(crf.TOKEN_PATTERN), 0).alias(
        "tokens"
    )
    tokenized_docs = labelled_docs.select("doc_id", "toxic", tokens)
    forms = _extract_token_forms(tokenized_docs)
    position_in_passage = F.col("place") % PASSAGE_TOKENS
    cue_positions = (
        forms.join(broadcast_if_small(_find_toxic_cues(tokenized_docs, forms)), "form")
        .groupBy("doc_id", (F.col("place") - position_in_passage).alias("first"))
        .agg(F.collect_set(position_in_passage).alias("hits"))
    )
    is_toxic = F.col("toxic")
    has_cue = F.col("hits").isNotNull()
    tags = F.transform(
        "tokens", lambda _, position: is_toxic & F.array_contains("hits", position)
    )
    return (
        _split_into_passages(tokenized_docs)
        .join(broadcast_if_small(cue_positions), ["doc_id", "first"], "left")
        .where(has_cue | ~is_toxic)
        .select("tokens", tags.alias("tags"), has_cue.alias("has_cue"))
    )


def _split_into_passages(tokenized_docs: DataFrame) -> DataFrame:
    """Chunk ``tokens`` into passages starting at ``first``. Apply early so that no row carries a full text."""
    starts = F.sequence(F.lit(0), F.size("tokens"), F.lit(PASSAGE_TOKENS))
    return (
        tokenized_docs.withColumn("first", F.explode(starts))
        .where(F.col("first") < F.size("tokens"))
        .withColumn("tokens", F.slice("tokens", F.col("first") + 1, PASSAGE_TOKENS))
    )


def _extract_token_forms(tokenized_docs: DataFrame) -> DataFrame:
    """Explode each token into its lowercase form and stem, with a hash of its neighbours as ``context``."""
    position, token = F.col("place"), F.lower("token")
    stem = F.when(
        F.length(token) > STEM_LENGTH,
        F.concat(F.left(token, F.lit(STEM_LENGTH)), F.lit("-")),
    )
    context = F.xxhash64(
        F.get("tokens", position - 1), F.get("tokens", position + 1)
    ).alias("context")
    return (
        tokenized_docs.select("*", F.posexplode_outer("tokens").alias("place", "token"))
        .select("doc_id", "toxic", "place", "token", context)
        .withColumn("form", F.explode(F.array(token, stem)))
        .where(F.col("form").isNotNull())
    )


def _find_toxic_cues(tokenized_docs: DataFrame, forms: DataFrame) -> DataFrame:
    """Find forms that indicate toxicity. Each counts once per context, so duplicate text cannot create a cue."""
    n_tokens = dict(
        tokenized_docs.groupBy("toxic").agg(F.sum(F.size("tokens"))).collect()
    )
    toxic_to_clean_ratio = n_tokens.get(True, 0) / max(n_tokens.get(False, 0), 1)
    toxic_id = F.when(F.col("toxic"), F.col("doc_id"))
    return (
        forms.groupBy("form", "toxic", "context")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("form")
        .agg(
            F.count_if("toxic").alias("in_toxic"),
            F.count_if(~F.col("toxic")).alias("in_clean"),
            (F.min(toxic_id) < F.max(toxic_id)).alias("in_several"),
        )
        .where(F.col("in_several") & (F.col("in_toxic") >= MIN_CONTEXTS))
        .where(
            F.col("in_toxic")
            >= (F.col("in_clean") + 1) * (MIN_LIFT * toxic_to_clean_ratio)
        )
        .select("form")
    )


def _stratified_sample(
    df: DataFrame, is_positive: Column, max_per_class: int
) -> DataFrame:
    return union_by_name(
        df.where(stratum).orderBy(F.xxhash64(*df.columns)).limit(max_per_class)
        for stratum in (is_positive, ~is_positive)
    )


def _logistic_features() -> list[Column]:
    toxic_pct = 100 * F.col("toxic_tokens") / F.greatest("n_tokens", F.lit(1))
    return [F.lit(1.0), F.log1p("toxic_tokens"), F.log1p(toxic_pct)]


def _fit_logistic_regression(
    rows: np.ndarray, penalty: float = 0.3
) -> tuple[float, ...]:
    """Fit weights by Newton's method on ``[label, *features]`` rows plus one clean example with no toxic tokens."""
    rows = np.vstack([rows[np.lexsort(rows.T)], [0.0, 1.0, 0.0, 0.0]])
    labels = rows[:, 0]
    features = rows[:, 1:]
    weights = np.zeros(rows.shape[1] - 1)
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + penalty * np.eye(len(weights))
        weights += np.linalg.solve(
            hessian, features.T @ (labels - probabilities) - penalty * weights
        )
    return tuple(weights.tolist())
