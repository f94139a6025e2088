"""Water-level sensor jobs: windows, over-windows, running state, sequences.

Readings are (id station, ts epoch ms, vc nullable level).  A station's order
is ts, then vc ascending with nulls first; repeated rows stay separate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketflow.operators import running, sequences, windows
from marketflow.operators.positions import neighbour, with_positions
from marketflow.session import pin_utc
from marketflow.sources.tables import read_table

KEY = "id"
# Level thresholds of the sequence jobs: high at or above, low below.
HIGH_LEVEL = 60
LOW_LEVEL = 30


def _order():
    return [F.col("ts"), F.col("vc").asc_nulls_first()]


def _order_desc():
    return [F.col("ts").desc(), F.col("vc").desc_nulls_last()]


def _high():
    return F.col("vc") >= HIGH_LEVEL


def _low():
    return F.col("vc") < LOW_LEVEL


def _readings(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, root, "sensor_readings").select("id", "ts", "vc")


def _level_sums() -> dict:
    """Running sum of levels and running count of non-null levels."""
    return {"s": F.col("vc").cast("long"), "c": F.when(F.col("vc").isNotNull(), 1).otherwise(0).cast("long")}


def _with_level_sums(df: DataFrame) -> DataFrame:
    return with_positions(df, KEY, "ts", _order(), sums=_level_sums())


def _window_sum(prefix: str):
    """Sum of levels between an earlier row (columns ``prefix``s/c, absent = 0) and this row."""
    count = F.col("c") - F.coalesce(F.col(prefix + "c"), F.lit(0))
    return F.when(count > 0, F.col("s") - F.coalesce(F.col(prefix + "s"), F.lit(0))).alias("vc_sum")


def _segments(spark, root) -> DataFrame:
    """Readings with ``segment``: the number of low readings before them at the station."""
    is_low = F.when(_low(), 1).otherwise(0).cast("long")
    p = with_positions(_readings(spark, root), KEY, "ts", _order(), sums={"lows": is_low})
    return p.withColumn("segment", F.col("lows") - is_low)


def _nonnull(spark, root):
    return _readings(spark, root).where(F.col("vc").isNotNull())


def tumbling_window_stats(spark: SparkSession, root: str) -> DataFrame:
    return windows.tumbling_window(_readings(spark, root), KEY, "ts", 60, windows.level_stats())


def sliding_window_stats(spark: SparkSession, root: str) -> DataFrame:
    return windows.sliding_level_stats(_readings(spark, root), KEY, "ts", 60, 30)


def session_window_stats(spark: SparkSession, root: str) -> DataFrame:
    return windows.session_windows(_readings(spark, root), KEY, "ts", 120, windows.level_stats())


def dynamic_session_window_stats(spark: SparkSession, root: str) -> DataFrame:
    return windows.dynamic_session_stats(_readings(spark, root))


def count_tumbling_window(spark: SparkSession, root: str) -> DataFrame:
    p = with_positions(_readings(spark, root), KEY, "ts", _order())
    g = p.withColumn("group_no", F.floor((F.col("pos") - 1) / 2).cast("long") + 1)
    agg = g.groupBy(KEY, "group_no").agg(F.count(F.lit(1)).alias("_rows"), F.max_by("ts", "pos").alias("last_ts"),
                                         F.sum("vc").alias("vc_sum"))
    return agg.where(F.col("_rows") == 2).select(KEY, "group_no", "last_ts", "vc_sum")


def count_sliding_window(spark: SparkSession, root: str) -> DataFrame:
    p = _with_level_sums(_readings(spark, root))
    j = neighbour(p, KEY, 5, ["s", "c"], "p5_")
    return j.where(F.col("pos") % 2 == 0).select(
        KEY, F.col("pos").alias("n"), "ts", F.least(F.col("pos"), F.lit(5)).alias("readings"),
        _window_sum("p5_"))


def window_contents(spark: SparkSession, root: str) -> DataFrame:
    return windows.window_contents(_readings(spark, root), KEY, "ts", 60)


def over_unbounded(spark: SparkSession, root: str) -> DataFrame:
    p = with_positions(_readings(spark, root), KEY, "ts", _order(), sums=_level_sums(), range_on="ts")
    return p.select("id", "ts", "vc", F.col("pos").alias("cnt"), F.when(F.col("c") > 0, F.col("s")).alias("vc_sum"))


def over_rows(spark: SparkSession, root: str) -> DataFrame:
    p = _with_level_sums(_readings(spark, root))
    return neighbour(p, KEY, 3, ["s", "c"], "p3_").select("id", "ts", "vc", _window_sum("p3_").alias("vc_sum3"))


def over_time_range(spark: SparkSession, root: str) -> DataFrame:
    out = windows.trailing_range_sum(_readings(spark, root), KEY, "ts", "vc", 3000)
    return out.select("id", "ts", "vc", "vc_sum")

def running_total(spark: SparkSession, root: str) -> DataFrame:
    p = with_positions(_readings(spark, root), KEY, "ts", _order(), sums={"total": F.col("vc").cast("long")})
    return p.select("id", "ts", "vc", "total")


def running_average(spark: SparkSession, root: str) -> DataFrame:
    p = _with_level_sums(_readings(spark, root))
    return p.select("id", "ts", "vc", F.when(F.col("c") > 0, F.col("s") / F.col("c")).cast("double").alias("avg_vc"))


def running_max_by(spark: SparkSession, root: str) -> DataFrame:
    # Largest level first; among equal levels the earliest (smallest ts) wins.
    best = F.struct(F.col("vc").alias("v"), (-F.col("ts")).alias("neg_ts"))
    p = with_positions(_nonnull(spark, root), KEY, "ts", _order(), maxes={"best": best})
    return p.select("id", "ts", "vc", (-F.col("best.neg_ts")).alias("max_ts"), F.col("best.v").alias("max_vc"))


def jump_alert(spark: SparkSession, root: str) -> DataFrame:
    p = with_positions(_nonnull(spark, root), KEY, "ts", _order())
    j = neighbour(p, KEY, 1, ["vc"], "prev_").withColumn("prev_vc", F.coalesce("prev_vc", F.lit(0)).cast("int"))
    return j.where(F.abs(F.col("vc") - F.col("prev_vc")) > 10).select("id", "ts", "vc", "prev_vc")


def running_top_n(spark: SparkSession, root: str) -> DataFrame:
    return running.running_top_n(_readings(spark, root), KEY, _order(), "ts", "vc", 3)


def flag_repeated_values(spark: SparkSession, root: str) -> DataFrame:
    return running.flag_repeats(_nonnull(spark, root), KEY, _order(), "vc").select("id", "ts", "vc", "is_repeat")


def rising_alert(spark: SparkSession, root: str) -> DataFrame:
    return running.rising_alerts(_readings(spark, root), KEY, _order(), "ts", "vc", 5000)


def aggregate_changelog(spark: SparkSession, root: str) -> DataFrame:
    p = with_positions(_readings(spark, root), KEY, "ts", _order(), sums={"total": F.col("vc").cast("long")})
    prev = F.col("total") - F.coalesce(F.col("vc").cast("long"), F.lit(0))
    rows = F.when(F.col("pos") == 1, F.array(F.struct(F.lit(True).alias("is_add"), F.col("total").alias("total")))) \
        .otherwise(F.array(F.struct(F.lit(False).alias("is_add"), prev.alias("total")),
                           F.struct(F.lit(True).alias("is_add"), F.col("total").alias("total"))))
    return p.select(KEY, F.col("pos").alias("seq"), F.explode(rows).alias("r")).select(KEY, "seq", "r.is_add", "r.total")


def delayed_emit(spark: SparkSession, root: str) -> DataFrame:
    return running.delayed_emit(_readings(spark, root), KEY, "ts", 5000)


def two_best_per_station(spark: SparkSession, root: str) -> DataFrame:
    return running.top_two(_nonnull(spark, root), KEY, "vc", 2).select("id", "position", "vc")


def rank_within(spark: SparkSession, root: str) -> DataFrame:
    return running.rank_within(_nonnull(spark, root), KEY, "vc", 3).select("id", "ts", "vc", "rank")


def sequence_next(spark: SparkSession, root: str) -> DataFrame:
    p = with_positions(_readings(spark, root), KEY, "ts", _order())
    j = neighbour(p, KEY, -1, ["ts", "vc"], "b_", how="inner")
    return j.where(_high() & (F.col("b_vc") < LOW_LEVEL)).select(
        "id", F.col("ts").alias("a_ts"), F.col("vc").alias("a_vc"), "b_ts", "b_vc")


def sequence_followed_by(spark: SparkSession, root: str) -> DataFrame:
    # Count lows through each row; a high's first later low is the (count + 1)-th low.
    p = with_positions(_readings(spark, root), KEY, "ts", _order(),
                       sums={"lows": F.when(_low(), 1).otherwise(0).cast("long")})
    lows = p.where(_low()).select(KEY, F.col("lows").alias("k"), F.col("ts").alias("b_ts"), F.col("vc").alias("b_vc"))
    highs = p.where(_high()).select(KEY, (F.col("lows") + 1).alias("k"), F.col("ts").alias("a_ts"),
                                    F.col("vc").alias("a_vc"))
    return highs.join(lows, [KEY, "k"]).select(KEY, "a_ts", "a_vc", "b_ts", "b_vc")


def sequence_repeat(spark: SparkSession, root: str) -> DataFrame:
    p = with_positions(_readings(spark, root).where(_high()), KEY, "ts", _order())
    j = neighbour(p, KEY, -1, ["ts", "vc"], "n_", how="inner")
    return j.select(KEY, F.col("ts").alias("first_ts"), F.col("n_ts").alias("second_ts"), F.col("vc").alias("first_vc"),
                    F.col("n_vc").alias("second_vc"))


def sequence_group(spark: SparkSession, root: str) -> DataFrame:
    p = with_positions(_readings(spark, root), KEY, "ts", _order())
    j = p.where(_high())
    for k, name in ((1, "t2"), (2, "t3"), (3, "t4")):
        cls = (F.col("vc") < LOW_LEVEL) if k % 2 else (F.col("vc") >= HIGH_LEVEL)
        nxt = p.where(cls).select(KEY, (F.col("pos") - k).alias("pos"), F.col("ts").alias(name))
        j = j.join(nxt, [KEY, "pos"])
    return j.select(KEY, F.col("ts").alias("t1"), "t2", "t3", "t4")


def sequence_greedy(spark: SparkSession, root: str) -> DataFrame:
    # Readings at offsets 1..3 after each start, joined on (station, position).
    p = with_positions(_readings(spark, root), KEY, "ts", _order())
    j = p
    for k in (1, 2, 3):
        j = neighbour(j, KEY, -k, ["ts", "vc"], f"n{k}_")
    hi = [F.col("vc") >= HIGH_LEVEL] + [F.coalesce(F.col(f"n{k}_vc") >= HIGH_LEVEL, F.lit(False)) for k in (1, 2)]
    lo = {k: F.coalesce(F.col(f"n{k}_vc") < LOW_LEVEL, F.lit(False)) for k in (2, 3)}
    two = hi[0] & hi[1] & ~hi[2] & lo[2]
    three = hi[0] & hi[1] & hi[2] & lo[3]
    return j.where(two | three).select(
        KEY, F.col("ts").alias("start_ts"),
        F.when(three, F.col("n2_ts")).otherwise(F.col("n1_ts")).alias("last_a_ts"),
        F.when(three, 3).otherwise(2).alias("a_count"),
        F.when(three, F.col("n3_ts")).otherwise(F.col("n2_ts")).alias("b_ts"))


def sequence_optional(spark: SparkSession, root: str) -> DataFrame:
    seg = _segments(spark, root)
    bs = seg.where(_low()).select(KEY, "segment", F.col("ts").alias("b_ts"))
    w = Window.partitionBy(KEY, "segment").orderBy(*_order())
    pairs = (seg.where(_high()).select(KEY, "segment", F.col("ts").alias("a1_ts"), F.lead("ts").over(w).alias("a2_ts"))
             .where(F.col("a2_ts").isNotNull()))
    lone = bs.select(KEY, "b_ts", F.lit(None).cast("long").alias("a1_ts"), F.lit(None).cast("long").alias("a2_ts"))
    return lone.unionByName(bs.join(pairs, [KEY, "segment"]).select(KEY, "b_ts", "a1_ts", "a2_ts"))


def sequence_until(spark: SparkSession, root: str) -> DataFrame:
    seg = _segments(spark, root)
    loops = (seg.where(_high()).groupBy(KEY, "segment")
             .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("a_count")))
    stops = seg.where(_low()).select(KEY, "segment", F.col("ts").alias("stop_ts"))
    return (loops.where(F.col("a_count") >= 2).join(stops, [KEY, "segment"])
            .select(KEY, "first_ts", "last_ts", "a_count", "stop_ts"))

