"""Exact per-key positions and prefix sums that stay balanced under skew.

A window partitioned by key alone puts a hot key (a station with a tenth of
all readings) into one task.  Here rows are windowed per (key, time bucket),
each bucket is summarised (row count, sums, maxima), the summaries (one row
per key and bucket, small) get running offsets, and the offsets are added
back.  The result is each row's exact 1-based position in its key's order and
exact running sums and maxima.

With positions known, any neighbour is an equi-join on (key, position ± k),
which hashes evenly however large a key is.  Buckets follow event time, so a
key's order (time first, then tie-breakers) never crosses a bucket boundary
backwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_MS = 600_000


def with_positions(df: DataFrame, key: str, ts: str, order: list[Column], bucket_ms: int = DEFAULT_BUCKET_MS,
                   sums: dict[str, Column] | None = None, maxes: dict[str, Column] | None = None,
                   range_on: str | None = None) -> DataFrame:
    """Add ``pos`` and, per entry of ``sums``/``maxes``, the running value through the row.

    Running sums treat nulls as 0.  With ``range_on`` the within-bucket frame is
    a RANGE frame on that column (rows with equal values share a result; the
    column must determine the bucket, as ``ts`` does).
    """
    sums, maxes = sums or {}, maxes or {}
    b = df.withColumn("_b", F.floor(F.col(ts) / F.lit(bucket_ms)))
    for name, c in {**sums, **maxes}.items():
        b = b.withColumn("_v_" + name, c)
    w_order = Window.partitionBy(key, "_b").orderBy(*order)
    if range_on:
        frame = Window.partitionBy(key, "_b").orderBy(range_on).rangeBetween(Window.unboundedPreceding, 0)
        within_n = F.count(F.lit(1)).over(frame)
    else:
        frame = w_order.rowsBetween(Window.unboundedPreceding, 0)
        within_n = F.row_number().over(w_order)
    rows = b.withColumn("_n_in", within_n)
    for name in sums:
        rows = rows.withColumn("_s_in_" + name, F.coalesce(F.sum("_v_" + name).over(frame), F.lit(0)))
    for name in maxes:
        rows = rows.withColumn("_m_in_" + name, F.max("_v_" + name).over(frame))

    summary = b.groupBy(key, "_b").agg(F.count(F.lit(1)).alias("_n"),
                                       *[F.coalesce(F.sum("_v_" + n), F.lit(0)).alias("_s_" + n) for n in sums],
                                       *[F.max("_v_" + n).alias("_m_" + n) for n in maxes])
    before = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        key, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        *[F.coalesce(F.sum("_s_" + n).over(before), F.lit(0)).alias("_s_before_" + n) for n in sums],
        *[F.max("_m_" + n).over(before).alias("_m_before_" + n) for n in maxes])
    out = rows.join(offsets, [key, "_b"]).withColumn("pos", (F.col("_n_before") + F.col("_n_in")).cast("long"))
    for name in sums:
        out = out.withColumn(name, F.col("_s_before_" + name) + F.col("_s_in_" + name))
    for name in maxes:
        out = out.withColumn(name, F.greatest(F.col("_m_before_" + name), F.col("_m_in_" + name)))
    drop = [c for c in out.columns if c.startswith("_") and c not in df.columns]
    return out.drop(*drop)


def at_offset(positioned: DataFrame, key: str, offset: int, cols: list[str], prefix: str) -> DataFrame:
    """Rows of ``positioned`` keyed to the row ``offset`` positions earlier (negative: later).

    Join the result on (key, pos) to attach the neighbour's ``cols`` as
    ``prefix + col``.
    """
    return positioned.select(F.col(key), (F.col("pos") + offset).alias("pos"),
                             *[F.col(c).alias(prefix + c) for c in cols])


def neighbour(positioned: DataFrame, key: str, offset: int, cols: list[str], prefix: str,
              how: str = "left") -> DataFrame:
    """Attach the columns of the row ``offset`` positions earlier (equi-join on key, pos)."""
    return positioned.join(at_offset(positioned, key, offset, cols, prefix), [key, "pos"], how)
