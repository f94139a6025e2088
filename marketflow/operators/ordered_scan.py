"""Per-key state machines over rows in order, run inside Spark tasks.

Some operators carry state from row to row in a way no window frame can
express (a bounded top-n heap, timers that fire and re-arm).  They run here:
rows are hash-partitioned by key and sorted by (key, order) inside each
partition, and ``mapInPandas`` streams the Arrow batches through a small
per-key step function.  Only the current key's state is held, never a whole
group, so memory stays bounded however large a key is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.operators.machines import KeyedStep


def scan_by_key(df: DataFrame, key: str, order: list[Column], make_step: Callable[[object], KeyedStep],
                schema: str, columns: list[str], partitions: int | None = None) -> DataFrame:
    """Run ``make_step(key_value)`` machines over each key's rows in order."""
    import pandas as pd

    from marketflow.session import ship_code

    ship_code()
    out_cols = [f.strip().split(" ")[0] for f in schema.split(",")]
    parts = partitions or df.sparkSession.sparkContext.defaultParallelism
    ordered = df.select(*columns).repartition(parts, key).sortWithinPartitions(F.col(key), *order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, step, out = object(), None, []
        for pdf in batches:
            for row in pdf.to_dict("records"):
                k = row[key]
                if step is None or k != current:
                    if step is not None:
                        out.extend(step.finish())
                    current, step = k, make_step(k)
                out.extend(step.push(row))
            if len(out) >= 10_000:
                yield pd.DataFrame(out, columns=out_cols)
                out = []
        if step is not None:
            out.extend(step.finish())
        yield pd.DataFrame(out, columns=out_cols)

    return ordered.mapInPandas(run, schema)
