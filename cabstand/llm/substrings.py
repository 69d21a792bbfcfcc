"""Substring deduplication across documents using relative Lempel-Ziv (RLZ) parsing.

Parsing each document against the entire reference would be quadratic, so the reference is partitioned
into blocks by content. A window's *anchor* is its minimum word n-gram hash (a minimizer), and a block
holds the passages whose windows share an anchor. Equal windows have equal anchors, so a passage only
needs to be :mod:`parsed <cabstand.llm.rlz>` against its own block to find every match.

1. Treat each exact duplicate of an earlier text as a single RLZ factor and exclude it from matching.
2. Shuffle anchors without their text to find those that occur in more than one document.
3. Parse documents with shared anchors against the others in the same batch. Like a map-side aggregate,
   this resolves very common passages before the shuffle.
4. Shuffle the unresolved passages to their blocks and parse them there. Skewed anchors are split
   across many blocks by window hash.
5. Join the spans back to their documents, which are shuffled only once for all these steps.

Apart from the SHA-256 in step 1, hashes only select candidates. Words are removed only on an exact match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.llm import ragged
from cabstand.llm.batches import Batches, slice_batches
from cabstand.llm.columns import evaluate_once, deterministic_uniform
from cabstand.llm.ragged import Words
from cabstand.llm.rlz import IndexedBlock, hash_ngrams
from cabstand.operators.joins import join_lookup
from cabstand.runtime.scratch import store

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
BLOCK_PASSAGES = 4096
# Sampled passages per full block when estimating anchor frequencies. Only affects skew handling.
_SAMPLES_PER_BLOCK = 32
_NEIGHBOUR_BYTES = 4 << 20
_MAX_RANK = (1 << 63) - 1

# A span covers windows [first, end) of one text. ``edition`` is a hash that distinguishes texts with the same id.
_SPAN_SCHEMA = "rank long, edition int, first int, end int"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, spans array<struct<start long, end long>>, text string"


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    anchor_words: int = ANCHOR_WORDS,
    block_passages: int = BLOCK_PASSAGES,
) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as ``[start, end)`` word
    offsets, and ``text``, the remaining words joined by single spaces. Windows are matched against the
    original input, and repeats within a document are kept. ``anchor_words`` and ``block_passages`` only
    affect performance: longer anchors match less often by chance, but there are more of them.

    Null or blank texts have no words and are returned empty. Nothing is removed from texts shorter than
    a window, and there is no length limit. Rows with the same id, including duplicate rows, are all
    returned and are not deduplicated against each other. A null id is treated as the largest possible
    id. Empty input produces empty output.
    """
    if window_words < 1 or anchor_words < 1:
        raise ValueError("window_words and anchor_words must be at least 1")
    processor = _PartitionProcessor(window_words, min(anchor_words, window_words))
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    duplicate_spans = _find_exact_duplicate_spans(texts)
    originals = _join_to_texts(
        texts, _collect_spans_by_document(duplicate_spans)
    ).filter(F.size(_spans_matching_text_hash()) == 0)
    shared_anchors = _find_shared_anchors(
        originals, _find_skewed_anchors(texts, processor, block_passages), processor
    )

    passages = (
        _join_to_texts(texts, shared_anchors)
        .filter(F.col("anchors").isNotNull())
        .select(_document_rank(), _text_hash(), "text", "anchors", "crowded")
        .mapInArrow(
            processor.cut_passages, f"block long, {_SPAN_SCHEMA}, passage binary"
        )
    )
    partitioned_passages = passages.repartition("block").sortWithinPartitions(
        "block", "rank"
    )
    spans = partitioned_passages.mapInArrow(
        processor.parse_blocks, _SPAN_SCHEMA
    ).unionByName(duplicate_spans)

    texts_with_spans = _join_to_texts(texts, _collect_spans_by_document(spans)).select(
        "doc_id", "text", _spans_matching_text_hash().alias("spans")
    )
    return texts_with_spans.mapInArrow(processor.remove_spans, _RESULT_SCHEMA)


def _document_rank() -> Column:
    return F.coalesce("doc_id", F.lit(_MAX_RANK)).alias("rank")


def _text_hash() -> Column:
    return F.hash("text").alias("edition")


def _join_to_texts(texts: DataFrame, per_document: DataFrame) -> DataFrame:
    """Left-join per-document data to ``texts``, whose plan never changes, so Spark reuses its shuffle."""
    return texts.join(
        per_document.withColumnRenamed("rank", "of"),
        _document_rank() == F.col("of"),
        "left",
    )


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("rank").agg(
        F.collect_set(F.struct("edition", "first", "end")).alias("spans")
    )


def _spans_matching_text_hash() -> Column:
    def filter_spans(text_hash: Column) -> Column:
        return F.filter(
            F.coalesce("spans", F.array()), lambda span: span["edition"] == text_hash
        )

    return evaluate_once(F.hash("text"), filter_spans)


def _find_exact_duplicate_spans(texts: DataFrame) -> DataFrame:
    """Return a span covering the whole text for each exact duplicate of a lower-ranked document."""
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    digests = store(texts.select(_document_rank(), _text_hash(), digest), "digests")
    rank_ranges = digests.groupBy("digest").agg(
        F.min("rank").alias("earliest"), F.max("rank").alias("latest")
    )
    duplicate_digests = store(
        rank_ranges.filter(F.col("earliest") < F.col("latest")), "copies"
    )
    return (
        digests.join(duplicate_digests, "digest")
        .filter(F.col("rank") > F.col("earliest"))
        .select(
            "rank",
            "edition",
            F.lit(0).alias("first"),
            F.lit((1 << 31) - 1).alias("end"),
        )
    )


def _extract_anchors(texts: DataFrame, processor: _PartitionProcessor) -> DataFrame:
    return texts.select(_document_rank(), "text").mapInArrow(
        processor.list_anchors, "anchor long, rank long"
    )


def _find_skewed_anchors(
    texts: DataFrame, processor: _PartitionProcessor, block_passages: int
) -> DataFrame:
    sample_rate = min(_SAMPLES_PER_BLOCK / block_passages, 1.0)
    anchor_counts = (
        _extract_anchors(
            texts.filter(deterministic_uniform("doc_id", "text") < sample_rate),
            processor,
        )
        .groupBy("anchor")
        .count()
    )
    skewed_anchors = anchor_counts.filter(F.col("count") > block_passages * sample_rate)
    return skewed_anchors.select("anchor", F.lit(True).alias("crowded"))


def _find_shared_anchors(
    texts: DataFrame, skewed_anchors: DataFrame, processor: _PartitionProcessor
) -> DataFrame:
    """Per ``rank``, collect the ``anchors`` shared with other documents and the skewed ones (``crowded``)."""
    is_skewed = F.col("crowded").isNotNull()
    anchor_window = Window.partitionBy("anchor", F.when(is_skewed, F.col("rank")))
    return (
        join_lookup(_extract_anchors(texts, processor), skewed_anchors, ["anchor"])
        .withColumn(
            "shared",
            F.min("rank").over(anchor_window) < F.max("rank").over(anchor_window),
        )
        .filter(F.col("shared") | is_skewed)
        .groupBy("rank")
        .agg(
            F.collect_set(F.when(~is_skewed, F.col("anchor"))).alias("anchors"),
            F.collect_set(F.when(is_skewed, F.col("anchor"))).alias("crowded"),
        )
    )


@dataclass(frozen=True)
class _PartitionProcessor:
    """Per-partition ``mapInArrow`` functions that run between the shuffles."""

    width: int
    anchor_width: int

    def list_anchors(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words = Words.of(batch["text"])
            anchors = self._anchor_of_windows(words.rough_hashes())
            starts, _ = ragged.find_runs(
                words.remaining() >= self.width, _find_boundaries(words, anchors)
            )
            ranks = batch["rank"].take(
                ragged.find_sequence_indices(starts, words.bounds)
            )
            yield pa.record_batch({"anchor": anchors[starts], "rank": ranks})

    def cut_passages(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield spans resolved within the batch (null ``passage``) and unresolved passages keyed by block."""
        for batch in slice_batches(batches, "text", max_bytes=_NEIGHBOUR_BYTES):
            words = Words.of(batch["text"])
            is_resolved = IndexedBlock(
                words, batch["rank"].to_numpy(), self.width
            ).repeated_windows()
            spans = _runs_to_spans(
                batch, words, *ragged.find_runs(is_resolved, words.bounds)
            )
            null_passages = pa.nulls(len(spans["rank"]), pa.binary())
            yield pa.record_batch(
                {"block": spans["rank"], **spans, "passage": null_passages}
            )

            hashes = words.rough_hashes()
            anchors = self._anchor_of_windows(hashes)
            is_shared, is_skewed = (
                pc.is_in(anchors, batch[col_name].flatten()).to_numpy(
                    zero_copy_only=False
                )
                for col_name in ("anchors", "crowded")
            )
            block_keys = np.where(
                is_skewed, hash_ngrams(hashes, self.width).view(np.int64), anchors
            )
            is_unresolved = (
                (is_shared | is_skewed)
                & ~is_resolved
                & (words.remaining() >= self.width)
            )
            starts, ends = ragged.find_runs(
                is_unresolved, _find_boundaries(words, block_keys)
            )
            lengths = words.starts[ends + self.width - 1] - words.starts[starts]
            data = words.data[ragged.concat_ranges(words.starts[starts], lengths)]
            passages = ragged.to_arrow(data, ragged.lengths_to_offsets(lengths)).cast(
                pa.binary()
            )
            spans = _runs_to_spans(batch, words, starts, ends)
            yield pa.record_batch(
                {"block": block_keys[starts], **spans, "passage": passages}
            )

    def parse_blocks(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Find repeated spans in passages sorted by block and rank.

        When a block continues into the next batch, only passages with an unmatched window are carried over.
        """
        reference: list[pa.RecordBatch] = []
        for input_batch in slice_batches(batches, "passage"):
            yield input_batch.filter(input_batch["passage"].is_null()).drop_columns(
                ["block", "passage"]
            )
            batch = pa.concat_batches(
                [*reference, input_batch.filter(input_batch["passage"].is_valid())]
            )
            if not len(batch):
                continue
            words = Words.of(batch["passage"])
            is_repeated = IndexedBlock(
                words, batch["rank"].to_numpy(), self.width
            ).repeated_windows()
            repeated_runs = ragged.find_runs(is_repeated, words.bounds)
            yield pa.record_batch(
                _runs_to_spans(batch, words, *repeated_runs, batch["first"].to_numpy())
            )

            n_repeated = np.diff(ragged.lengths_to_offsets(is_repeated)[words.bounds])
            block_keys = batch["block"].to_numpy()
            reference = [
                batch.filter(
                    (block_keys == block_keys[-1])
                    & (n_repeated <= words.counts - self.width)
                )
            ]

    def remove_spans(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words = Words.of(batch["text"])
            spans = batch["spans"].flatten()
            row_indices = np.repeat(
                np.arange(len(batch)), pc.list_value_length(batch["spans"]).to_numpy()
            )
            starts = words.bounds[row_indices] + spans.field("first").to_numpy()
            ends = (
                words.bounds[row_indices]
                + spans.field("end").to_numpy()
                + self.width
                - 1
            )
            ends = np.where(
                words.counts[row_indices] < self.width,
                starts,
                np.minimum(ends, words.bounds[row_indices + 1]),
            )
            is_removed = ragged.build_coverage_mask(starts, ends, len(words))

            output_lengths = np.diff(words.starts) * ~is_removed
            output_data = words.data[np.repeat(~is_removed, np.diff(words.starts))]
            output_texts = ragged.to_arrow(
                output_data, ragged.lengths_to_offsets(output_lengths)[words.bounds]
            ).cast(pa.binary())
            starts, ends = ragged.find_runs(is_removed, words.bounds)
            row_indices = ragged.find_sequence_indices(starts, words.bounds)
            starts = starts - words.bounds[row_indices]
            ends = ends - words.bounds[row_indices]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.counts,
                    "n_removed": np.diff(
                        ragged.lengths_to_offsets(is_removed)[words.bounds]
                    ),
                    "spans": ragged.to_struct_lists(
                        row_indices, len(batch), start=starts, end=ends
                    ),
                    "text": pc.ascii_rtrim(output_texts.view(pa.string()), " "),
                }
            )

    def _anchor_of_windows(self, word_hashes: np.ndarray) -> np.ndarray:
        ngram_hashes = hash_ngrams(word_hashes, self.anchor_width).view(np.int64)
        anchors = ngram_hashes.copy()
        for offset in range(1, self.width - self.anchor_width + 1):
            np.minimum(anchors[:-offset], ngram_hashes[offset:], out=anchors[:-offset])
        return anchors


def _find_boundaries(words: Words, keys: np.ndarray) -> np.ndarray:
    """Return the word positions where a new text starts or the key changes."""
    return np.concatenate([words.bounds, np.flatnonzero(keys[1:] != keys[:-1]) + 1])


def _runs_to_spans(
    batch: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    ends: np.ndarray,
    offsets: np.ndarray | int = 0,
) -> dict[str, pa.Array]:
    """Convert batch-relative runs to document-relative spans. ``offsets`` locates each text in its document."""
    row_indices = ragged.find_sequence_indices(starts, words.bounds)
    doc_starts = (words.bounds[:-1] - offsets)[row_indices]
    return {
        "rank": batch["rank"].take(row_indices),
        "edition": batch["edition"].take(row_indices),
        "first": pa.array(starts - doc_starts, pa.int32()),
        "end": pa.array(ends - doc_starts, pa.int32()),
    }
