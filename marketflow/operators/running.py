"""Running (prefix) computations per key over ordered rows.

Prefix sums, means and maxima are window aggregates with a growing frame,
which Spark evaluates incrementally in one pass over each sorted partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketflow.operators.machines import RisingTimer, TopN
from marketflow.operators.ordered_scan import scan_by_key


def _prefix(key: str, order: list[Column]):
    return Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def running_total(df: DataFrame, key: str, order: list[Column], col: str, name: str = "total") -> DataFrame:
    """Cumulative sum of non-null ``col`` per key (0 before any value)."""
    return df.withColumn(name, F.coalesce(F.sum(col).over(_prefix(key, order)), F.lit(0)).cast("long"))


def running_average(df: DataFrame, key: str, order: list[Column], col: str, name: str = "avg_vc") -> DataFrame:
    """Cumulative mean of non-null ``col`` as a double (null before any value)."""
    return df.withColumn(name, F.avg(col).over(_prefix(key, order)).cast("double"))


def running_max_by(df: DataFrame, key: str, order: list[Column], col: str, carry: str,
                   earliest_wins: bool = True) -> DataFrame:
    """The whole earlier row holding the largest ``col`` so far.

    The running maximum of (value, tie-break, carried column) picks the row;
    the tie-break is the negated position so the earliest row wins ties.
    """
    pos = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    tie = -F.col("_pos") if earliest_wins else F.col("_pos")
    best = F.max(F.struct(F.col(col).alias("v"), tie.alias("t"), F.col(carry).alias("c"))).over(_prefix(key, order))
    return (df.withColumn("_pos", pos).withColumn("_best", best)
            .withColumn("max_" + carry, F.col("_best.c")).withColumn("max_" + col, F.col("_best.v"))
            .drop("_pos", "_best"))


def jump_alerts(df: DataFrame, key: str, order: list[Column], col: str, threshold: int = 10) -> DataFrame:
    """Rows whose value moves by more than ``threshold`` from the previous one.

    The first row of a key is compared with 0.
    """
    prev = F.lag(col, 1, 0).over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("prev_" + col, prev.cast("int")).where(F.abs(F.col(col) - F.col("prev_" + col)) > threshold)


def flag_repeats(df: DataFrame, key: str, order: list[Column], col: str) -> DataFrame:
    """``is_repeat`` is true for every (key, value) occurrence after the first."""
    w = Window.partitionBy(key, col).orderBy(*order)
    return df.withColumn("is_repeat", F.row_number().over(w) > 1)


def aggregate_changelog(df: DataFrame, key: str, order: list[Column], col: str) -> DataFrame:
    """Retract stream of a running sum: (seq, is_add, total) rows per key."""
    w = Window.partitionBy(key).orderBy(*order)
    g = (df.withColumn("seq", F.row_number().over(w).cast("long"))
         .withColumn("total", F.coalesce(F.sum(col).over(_prefix(key, order)), F.lit(0)).cast("long")))
    g = g.withColumn("prev", F.lag("total").over(Window.partitionBy(key).orderBy("seq")))
    rows = F.when(F.col("seq") == 1, F.array(F.struct(F.lit(True).alias("is_add"), F.col("total").alias("total")))) \
            .otherwise(F.array(F.struct(F.lit(False).alias("is_add"), F.col("prev").alias("total")),
                               F.struct(F.lit(True).alias("is_add"), F.col("total").alias("total"))))
    return g.select(key, "seq", F.explode(rows).alias("r")).select(key, "seq", "r.is_add", "r.total")


def delayed_emit(df: DataFrame, key: str, ts: str, delay_ms: int = 5000) -> DataFrame:
    """One follow-up row per distinct (key, ts + delay)."""
    return df.select(key, (F.col(ts) + delay_ms).alias("fire_ts")).distinct()


def rank_within(df: DataFrame, key: str, col: str, n: int = 3) -> DataFrame:
    """SQL rank by ``col`` descending per key, keeping ties up to rank n."""
    w = Window.partitionBy(key).orderBy(F.desc(col))
    return df.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= n)


def top_two(df: DataFrame, key: str, col: str, n: int = 2) -> DataFrame:
    """The n largest values per key with positions; equal values may fill both."""
    w = Window.partitionBy(key).orderBy(F.desc(col))
    return df.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= n)


def running_top_n(df: DataFrame, key: str, order: list[Column], ts: str, col: str, n: int = 3,
                  bucket_ms: int = 3_600_000) -> DataFrame:
    """After each row, the n largest values so far (descending, repeats kept).

    Rows of hot keys are split per (key, time bucket).  Each bucket's n largest values come
    from a group-limited ranking (top-k before the shuffle); a running merge of
    those small per-bucket lists gives the n largest of all earlier buckets,
    which seeds the bucket's bounded heap.  The heaps then run in parallel.
    """
    rows = df.where(F.col(col).isNotNull()).withColumn("_b", F.floor(F.col(ts) / F.lit(bucket_ms)))
    ranked = rows.withColumn("_r", F.row_number().over(Window.partitionBy(key, "_b").orderBy(F.desc(col))))
    tops = ranked.where(F.col("_r") <= n).groupBy(key, "_b").agg(F.collect_list(col).alias("_top"))
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prior = tops.select(key, "_b", F.slice(F.sort_array(F.flatten(F.collect_list("_top").over(earlier)), asc=False),
                                           1, n).alias("_prior"))
    seeded = (rows.join(prior, [key, "_b"])
              .withColumn("_kb", F.concat_ws("#", F.col(key).cast("string"), F.col("_b").cast("string")))
              .withColumnRenamed(key, "_key_out"))
    schema = f"{key} string, {ts} long, {col} int, top{n} array<int>"
    return scan_by_key(seeded, "_kb", order, lambda k: TopN(k, n, ts, col), schema,
                       ["_kb", "_key_out", ts, col, "_prior"])


def rising_alerts(df: DataFrame, key: str, order: list[Column], ts: str, col: str, delay_ms: int = 5000,
                  bucket_ms: int = 600_000) -> DataFrame:
    """Alert when a key's value keeps rising without a drop for ``delay_ms``.

    A reading that does not rise fires a due timer and then clears it, so the
    state restarts after every such reading.  Segments end at one and run in
    parallel; each has its own machine seeded with the reading before the
    segment (0 at the start of a key).
    """
    from marketflow.operators.positions import neighbour, with_positions

    p = neighbour(with_positions(df.where(F.col(col).isNotNull()), key, ts, order, bucket_ms), key, 1, [col], "prev_")
    p = p.withColumn("_seed", F.coalesce(F.col("prev_" + col), F.lit(0)).cast("int"))
    p = p.withColumn("_drop", F.when(F.col(col) > F.col("_seed"), 0).otherwise(1).cast("long")).withColumnRenamed("pos", "_place")
    # Equal readings keep their places, in the segments and in the scan.
    seg = with_positions(p, key, ts, [F.col("_place")], bucket_ms, sums={"segment_no": F.col("_drop")})
    # A non-rising reading closes the segment it belongs to.
    seg = (seg.withColumn("segment_no", F.col("segment_no") - F.col("_drop"))
           .withColumn("_ks", F.concat_ws("#", F.col(key).cast("string"), F.col("segment_no").cast("string")))
           .withColumn("_key_out", F.col(key)))
    schema = f"{key} string, rise_ts long, alert_ts long"
    return scan_by_key(seg, "_ks", [F.col("_place")], lambda k: RisingTimer(k, delay_ms, ts, col), schema,
                       ["_ks", "_key_out", ts, col, "_seed", "_place"])
