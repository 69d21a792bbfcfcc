"""Helpers for running NumPy code over a partition's text in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 1 << 20
# Fixed per-row overhead, which also bounds the row count in slices of very short texts.
_ROW_BYTES = 64


def slice_batches(
    batches: Batches, *columns: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``max_bytes`` in ``columns``, not counting each slice's first row."""
    for batch in batches:
        row_sizes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy() + _ROW_BYTES
            for name in columns
        )
        slice_starts = np.flatnonzero(
            np.diff(np.cumsum(row_sizes) // max_bytes, prepend=-1)
        )
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by an integer key so that no key spans two output tables."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        if last_group_start := int(np.searchsorted(keys, keys[-1])):
            yield pa.Table.from_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.Table.from_batches(pending)


def derive(
    df: DataFrame,
    passthrough_cols: Sequence[Column | str],
    input_cols: Sequence[Column | str],
    batch_fn: Callable[..., Sequence],
    output_ddl: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to slices of ``input_cols``, appending the ``output_ddl`` columns to ``passthrough_cols``."""
    base_schema = df.select(*passthrough_cols).schema
    input_names = [f"_value_{i}" for i in range(len(input_cols))]
    input_df = df.select(*passthrough_cols, *input_cols).toDF(
        *base_schema.names, *input_names
    )
    output_schema = StructType([*base_schema, *StructType.fromDDL(output_ddl)])
    output_names = output_schema.names

    def transform_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, *input_names, max_bytes=max_bytes):
            results = batch_fn(*batch.select(input_names).columns)
            yield pa.record_batch(
                [*batch.drop_columns(input_names).columns, *results], names=output_names
            )

    return input_df.mapInArrow(transform_batches, output_schema)
