"""Time and count windows over keyed readings.

Time windows are epoch aligned ``[start, end)``.  Sliding windows are built
from panes: rows are first aggregated into slide-sized panes (a map-side
partial aggregate), and each pane is then fanned out to the size/slide windows
that contain it, so rows are never copied per window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ts(df: DataFrame, ts: str, unit: str) -> Column:
    if unit == "ms":
        return F.timestamp_millis(F.col(ts))
    if unit == "s":
        return F.timestamp_seconds(F.col(ts))
    return F.col(ts)


def level_stats(vc: str = "vc") -> list[Column]:
    """Row count, sum and maximum of a nullable level column."""
    return [F.count(F.lit(1)).alias("readings"), F.sum(vc).alias("vc_sum"), F.max(vc).alias("vc_max")]


def tumbling_window(df: DataFrame, key: str, ts: str, size_s: int, aggs: list[Column], unit: str = "ms") -> DataFrame:
    """One row per (key, window) with rows: epoch-aligned tumbling windows."""
    w = F.window(_ts(df, ts, unit), f"{size_s} seconds")
    names = [c for c in df.groupBy(key).agg(*aggs).columns if c != key]
    return (df.groupBy(key, w.alias("w")).agg(*aggs)
            .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *names))


def sliding_level_stats(df: DataFrame, key: str, ts: str, size_s: int, slide_s: int,
                        vc: str = "vc", unit: str = "ms") -> DataFrame:
    """count/sum/max per sliding window, pre-aggregated into panes.

    Windows start at every multiple of ``slide_s``; a row belongs to every
    window covering it.  Panes of ``gcd(size, slide)`` seconds hold partial
    aggregates, and each pane feeds the windows that contain it.
    """
    from math import gcd

    pane = gcd(size_s, slide_s)
    t = _ts(df, ts, unit)
    pane_start = F.floor(F.unix_micros(t) / F.lit(pane * 1_000_000)) * pane
    panes = (df.groupBy(key, pane_start.alias("pane_s"))
             .agg(F.count(F.lit(1)).alias("readings"), F.sum(vc).alias("vc_sum"), F.max(vc).alias("vc_max")))
    # Window starts s (multiples of slide) with s <= pane_s < s + size.
    first = F.floor((F.col("pane_s") - F.lit(size_s - pane)) / F.lit(slide_s)) * slide_s
    starts = F.sequence(first,
                        F.floor(F.col("pane_s") / F.lit(slide_s)) * slide_s, F.lit(slide_s).cast("long"))
    fanned = panes.select(key, F.explode(starts).alias("start_s"), "pane_s", "readings", "vc_sum", "vc_max") \
                  .where((F.col("start_s") <= F.col("pane_s")) & (F.col("pane_s") < F.col("start_s") + size_s))
    out = fanned.groupBy(key, "start_s").agg(F.sum("readings").alias("readings"), F.sum("vc_sum").alias("vc_sum"),
                                             F.max("vc_max").alias("vc_max"))
    return out.select(key, F.timestamp_seconds("start_s").alias("window_start"),
                      F.timestamp_seconds(F.col("start_s") + size_s).alias("window_end"),
                      "readings", "vc_sum", "vc_max")


def session_windows(df: DataFrame, key: str, ts: str, gap_s: int, aggs: list[Column], unit: str = "ms") -> DataFrame:
    """Sessions of a key: a row at most ``gap_s`` after the previous joins it.

    Spark's ``session_window`` merges sessions inside each partition before
    the shuffle, so a busy key arrives as a few partial sessions.
    """
    w = F.session_window(_ts(df, ts, unit), f"{gap_s} seconds")
    names = [c for c in df.groupBy(key).agg(*aggs).columns if c != key]
    return (df.groupBy(key, w.alias("w")).agg(*aggs)
            .select(key, F.col("w.start").alias("session_start"), F.col("w.end").alias("session_end"), *names))


def interval_islands(df: DataFrame, key: str, start: str, end: str, bucket_ms: int = 600_000) -> DataFrame:
    """Number the islands of overlapping or touching [start, end] spans per key.

    A span opens a new island when it starts after every earlier span (by
    start, then end) has ended.  Positions, running maxima of the ends and the
    running count of openings are computed per (key, bucket) with offsets (see
    ``positions``), so a busy key is not one task.  Adds ``island``.
    """
    from marketflow.operators.positions import neighbour, with_positions

    order = [F.col(start), F.col(end)]
    p = with_positions(df, key, start, order, bucket_ms, maxes={"run_end": F.col(end)})
    p = neighbour(p, key, 1, ["run_end"], "prev_")
    opened = F.when(F.col("prev_run_end").isNull() | (F.col(start) > F.col("prev_run_end")), 1).otherwise(0).cast("long")
    # Equal spans keep the places they got above; sorting by start and end again could swap them.
    p = p.drop("run_end").withColumn("_open", opened).withColumnRenamed("pos", "_place")
    isl = with_positions(p.drop("prev_run_end"), key, start, [F.col("_place")], bucket_ms, sums={"island": F.col("_open")})
    return isl.drop("pos", "_open", "_place")


def dynamic_session_stats(df: DataFrame, key: str = "id", ts: str = "ts", vc: str = "vc") -> DataFrame:
    """Sessions where each reading covers [ts, ts + vc seconds] (ms epochs)."""
    spans = (df.where(F.col(vc).isNotNull())
             .select(key, vc, F.col(ts).alias("s"), (F.col(ts) + F.col(vc).cast("long") * 1000).alias("e")))
    isl = interval_islands(spans, key, "s", "e")
    g = isl.groupBy(key, "island").agg(F.min("s").alias("s"), F.max("e").alias("e"),
                                       F.count(F.lit(1)).alias("readings"), F.sum(vc).alias("vc_sum"),
                                       F.max(vc).alias("vc_max"))
    return g.select(key, F.timestamp_millis("s").alias("session_start"), F.timestamp_millis("e").alias("session_end"),
                    "readings", "vc_sum", "vc_max")


def numbered(df: DataFrame, key: str, order: list[Column], name: str = "n") -> DataFrame:
    """Add a 1-based position per key in ``order``."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(key).orderBy(*order)).cast("long"))


def count_tumbling(df: DataFrame, key: str, order: list[Column], n: int, ts: str = "ts", vc: str = "vc") -> DataFrame:
    """One row per full group of ``n`` consecutive rows of a key."""
    g = numbered(df, key, order).withColumn("group_no", F.floor((F.col("n") - 1) / n).cast("long") + 1)
    agg = g.groupBy(key, "group_no").agg(F.count(F.lit(1)).alias("_rows"), F.max_by(ts, "n").alias("last_ts"),
                                         F.sum(vc).alias("vc_sum"))
    return agg.where(F.col("_rows") == n).select(key, "group_no", "last_ts", "vc_sum")


def count_sliding(df: DataFrame, key: str, order: list[Column], size: int, slide: int,
                  ts: str = "ts", vc: str = "vc") -> DataFrame:
    """Every ``slide``-th row of a key emits an aggregate of up to the last ``size`` rows."""
    w = Window.partitionBy(key).orderBy(*order)
    frame = w.rowsBetween(-(size - 1), 0)
    g = (numbered(df, key, order)
         .withColumn("readings", F.count(F.lit(1)).over(frame))
         .withColumn("vc_sum", F.sum(vc).over(frame)))
    return g.where(F.col("n") % slide == 0).select(key, "n", ts, "readings", "vc_sum")


def window_contents(df: DataFrame, key: str, ts: str, size_s: int, vc: str = "vc") -> DataFrame:
    """All rows of each tumbling window of a key as one ordered array."""
    w = F.window(F.timestamp_millis(F.col(ts)), f"{size_s} seconds")
    return (df.groupBy(key, w.alias("w"))
            .agg(F.sort_array(F.collect_list(F.struct(F.col(ts).alias("ts"), F.col(vc).alias("vc")))).alias("contents"))
            .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "contents"))


def trailing_range_sum(df: DataFrame, key: str, ts: str, col: str, preceding_ms: int,
                       bucket_ms: int = 60_000, name: str = "vc_sum") -> DataFrame:
    """Sum of ``col`` over rows of the key with ts in [ts - preceding, ts], per row.

    Windows run per (key, time bucket); rows in the last ``preceding_ms`` of a
    bucket are also copied into the next bucket as look-back rows, so each
    row's trailing range is complete inside its own bucket.
    """
    if preceding_ms >= bucket_ms:
        raise ValueError("the trailing range must be shorter than a bucket")
    b = df.withColumn("_b", F.floor(F.col(ts) / F.lit(bucket_ms))).withColumn("_ghost", F.lit(False))
    ghosts = (b.where(F.col(ts) >= (F.col("_b") + 1) * bucket_ms - preceding_ms)
              .withColumn("_b", F.col("_b") + 1).withColumn("_ghost", F.lit(True)))
    w = Window.partitionBy(key, "_b").orderBy(ts).rangeBetween(-preceding_ms, 0)
    return (b.unionByName(ghosts).withColumn(name, F.sum(col).over(w))
            .where(~F.col("_ghost")).drop("_b", "_ghost"))
