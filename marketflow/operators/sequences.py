"""Event sequences over keyed, ordered rows, as named operators.

Each pattern is expressed with neighbour functions (``lead``/``lag``) or a
growing-frame ``last(..., ignorenulls)`` over the key's order, so matching is
one sorted pass per key.  Overlapping matches are all reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _w(key: str, order: list[Column]):
    return Window.partitionBy(key).orderBy(*order)


def sequence_next(df: DataFrame, key: str, order: list[Column], a: Column, b: Column,
                  ts: str = "ts", col: str = "vc") -> DataFrame:
    """A row matching ``a`` immediately followed by a row matching ``b``."""
    w = _w(key, order)
    g = df.select(key, F.col(ts).alias("a_ts"), F.col(col).alias("a_vc"), a.alias("_a"),
                  F.lead(F.struct(F.col(ts).alias("ts"), F.col(col).alias("vc"), b.alias("is_b"))).over(w).alias("_n"))
    return (g.where(F.col("_a") & F.coalesce(F.col("_n.is_b"), F.lit(False)))
            .select(key, "a_ts", "a_vc", F.col("_n.ts").alias("b_ts"), F.col("_n.vc").alias("b_vc")))


def sequence_followed_by(df: DataFrame, key: str, order_desc: list[Column], a: Column, b: Column,
                         ts: str = "ts", col: str = "vc") -> DataFrame:
    """Each ``a`` row with the first later ``b`` row (others may lie between).

    ``order_desc`` is the key's order reversed; the nearest later ``b`` is the
    last non-null ``b`` before the row in reversed order, an incremental frame.
    """
    w = Window.partitionBy(key).orderBy(*order_desc).rowsBetween(Window.unboundedPreceding, -1)
    b_row = F.when(b, F.struct(F.col(ts).alias("ts"), F.col(col).alias("vc")))
    g = df.select(key, F.col(ts).alias("a_ts"), F.col(col).alias("a_vc"), a.alias("_a"),
                  F.last(b_row, ignorenulls=True).over(w).alias("_b"))
    return (g.where(F.col("_a") & F.col("_b").isNotNull())
            .select(key, "a_ts", "a_vc", F.col("_b.ts").alias("b_ts"), F.col("_b.vc").alias("b_vc")))


def sequence_repeat(df: DataFrame, key: str, order: list[Column], a: Column, ts: str = "ts", col: str = "vc") -> DataFrame:
    """Each pair of successive ``a`` rows of a key (other rows may lie between)."""
    hits = df.where(a)
    w = _w(key, order)
    g = hits.select(key, F.col(ts).alias("first_ts"), F.col(col).alias("first_vc"),
                    F.lead(F.struct(F.col(ts).alias("ts"), F.col(col).alias("vc"))).over(w).alias("_n"))
    return (g.where(F.col("_n").isNotNull())
            .select(key, "first_ts", F.col("_n.ts").alias("second_ts"), "first_vc", F.col("_n.vc").alias("second_vc")))


def sequence_group(df: DataFrame, key: str, order: list[Column], a: Column, b: Column, ts: str = "ts") -> DataFrame:
    """Four adjacent rows matching a, b, a, b (the pair (a, b) twice in a row)."""
    w = _w(key, order)
    g = df.select(key, F.col(ts).alias("t1"), a.alias("a1"), F.lead(b, 1).over(w).alias("b2"),
                  F.lead(a, 2).over(w).alias("a3"), F.lead(b, 3).over(w).alias("b4"),
                  F.lead(ts, 1).over(w).alias("t2"), F.lead(ts, 2).over(w).alias("t3"), F.lead(ts, 3).over(w).alias("t4"))
    ok = F.col("a1") & F.coalesce(F.col("b2"), F.lit(False)) & F.coalesce(F.col("a3"), F.lit(False)) & \
        F.coalesce(F.col("b4"), F.lit(False))
    return g.where(ok).select(key, "t1", "t2", "t3", "t4")


def sequence_greedy(df: DataFrame, key: str, order: list[Column], a: Column, b: Column,
                    min_times: int = 2, max_times: int = 3, ts: str = "ts") -> DataFrame:
    """min..max consecutive ``a`` rows followed at once by a ``b`` row.

    Every start is reported (overlapping matches); from each start the loop
    takes as many ``a`` rows as it can, up to ``max_times``, and the match
    exists only when the row right after the loop is ``b``.  Output: the key,
    the loop's first and last times, its length and the ``b`` row's time.
    """
    w = _w(key, order)
    g = df.select(key, F.col(ts).alias("start_ts"), a.alias("a0"),
                  *[F.lead(a, i).over(w).alias(f"a{i}") for i in range(1, max_times)],
                  *[F.lead(b, i).over(w).alias(f"b{i}") for i in range(1, max_times + 1)],
                  *[F.lead(ts, i).over(w).alias(f"t{i}") for i in range(1, max_times + 1)])
    # Loop length from this start: count of leading consecutive a rows, capped.
    length = F.lit(0)
    run = F.lit(True)
    for i in range(max_times):
        run = run & F.coalesce(F.col(f"a{i}"), F.lit(False))
        length = length + F.when(run, 1).otherwise(0)
    g = g.withColumn("loop_len", length)
    b_after = F.lit(False)
    b_time = F.lit(None).cast("long")
    last_a = F.lit(None).cast("long")
    for n in range(min_times, max_times + 1):
        hit = (F.col("loop_len") == n) & F.coalesce(F.col(f"b{n}"), F.lit(False))
        b_after = b_after | hit
        b_time = F.when(hit, F.col(f"t{n}")).otherwise(b_time)
        last_a = F.when(hit, F.col(f"t{n - 1}") if n > 1 else F.col("start_ts")).otherwise(last_a)
    return (g.where(b_after)
            .select(key, "start_ts", last_a.alias("last_a_ts"), F.col("loop_len").cast("int").alias("a_count"),
                    b_time.alias("b_ts")))


def sequence_optional(df: DataFrame, key: str, order: list[Column], a: Column, b: Column, ts: str = "ts") -> DataFrame:
    """An optional pair of ``a`` rows followed later by a ``b`` row.

    Each ``b`` row matches alone, and also with every pair of successive ``a``
    rows that lies after the previous ``b`` row.  Output: key, b_ts and the
    pair's times (null for the lone match).
    """
    w = _w(key, order)
    seg = df.withColumn("_b", b).withColumn("segment", F.sum(F.when(F.col("_b"), 1).otherwise(0)).over(
        w.rowsBetween(Window.unboundedPreceding, -1)))
    seg = seg.withColumn("segment", F.coalesce("segment", F.lit(0)))
    bs = seg.where("_b").select(key, "segment", F.col(ts).alias("b_ts"))
    pairs = seg.where(a)
    wp = Window.partitionBy(key, "segment").orderBy(*order)
    pairs = (pairs.select(key, "segment", F.col(ts).alias("a1_ts"), F.lead(ts).over(wp).alias("a2_ts"))
             .where(F.col("a2_ts").isNotNull()))
    lone = bs.select(key, "b_ts", F.lit(None).cast("long").alias("a1_ts"), F.lit(None).cast("long").alias("a2_ts"))
    with_pair = bs.join(pairs, [key, "segment"]).select(key, "b_ts", "a1_ts", "a2_ts")
    return lone.unionByName(with_pair)


def sequence_until(df: DataFrame, key: str, order: list[Column], a: Column, stop: Column,
                   min_times: int = 2, ts: str = "ts") -> DataFrame:
    """``min_times`` or more ``a`` rows (others may lie between) ended by a stop row.

    The loop is greedy: it takes every ``a`` row since the previous stop.  The
    stop row ends the match and is not part of it.
    """
    w = _w(key, order)
    seg = df.withColumn("_stop", stop).withColumn("segment", F.coalesce(
        F.sum(F.when(F.col("_stop"), 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    loops = (seg.where(a & ~F.col("_stop")).groupBy(key, "segment")
             .agg(F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"), F.count(F.lit(1)).alias("a_count")))
    stops = seg.where("_stop").select(key, "segment", F.col(ts).alias("stop_ts"))
    return (loops.where(F.col("a_count") >= min_times).join(stops, [key, "segment"])
            .select(key, "first_ts", "last_ts", "a_count", "stop_ts"))


def adjacent_pairs(df: DataFrame, key: str, order: list[Column], cols: list[str]) -> DataFrame:
    """Each row with the next row's ``cols`` (prefixed ``next_``) per key."""
    w = _w(key, order)
    return df.select("*", *[F.lead(c).over(w).alias("next_" + c) for c in cols])
