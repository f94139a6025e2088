"""Helpers shared by the corpus operators: shared-folder checkpoints and bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketflow.session import checkpoint_root, ship_code

SLICE_BYTES = 5 << 20


def settled(df: DataFrame) -> DataFrame:
    """Run ``df`` once and keep its rows in the shared checkpoint folder.

    Later steps read those files, so a lost executor never repeats the work or changes row placement.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def id_type(df: DataFrame, column: str = "doc_id") -> str:
    return df.schema[column].dataType.simpleString()


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each part holds about ``SLICE_BYTES`` of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def map_texts(docs: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply a batch function to bounded slices of ``docs``; ``make`` builds it once per task."""
    ship_code()

    def run(batches):
        step = make()
        for part in text_slices(batches):
            yield step(part)

    return docs.mapInArrow(run, schema)
