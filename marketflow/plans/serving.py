"""Dashboard queries over the stored statistics and facts.

Each query filters one UTC day (a pushed-down range on the window start)
and reduces it with one aggregate; rankings are a global top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketflow.functions.money import MONEY_SUM
from marketflow.functions.timecols import day_bounds_ts

# Keyword score weight per search source.
SOURCE_WEIGHTS = {"SEARCH": 10, "ORDER": 3, "CART": 2, "CLICK": 1}


def on_day(df: DataFrame, col: str, day: str) -> DataFrame:
    start, end = day_bounds_ts(day)
    return df.where((F.col(col) >= start) & (F.col(col) < end))


def with_single_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the single column of a one-row global aggregate as a scalar subquery."""
    (name,) = one_row.columns
    return df.withColumn(name, one_row.scalar())


def ranked_top(df: DataFrame, order, k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def gmv_total(product_stats: DataFrame, day: str) -> DataFrame:
    d = on_day(product_stats, "window_start", day)
    return d.agg(F.coalesce(F.sum("order_amount"), F.lit(0)).cast(MONEY_SUM).alias("gmv"))


def _top_by(product_stats: DataFrame, day: str, key: str, name_df: DataFrame, name_col: str, k: int,
            extra=()) -> DataFrame:
    d = on_day(product_stats, "window_start", day).where(F.col(key).isNotNull())
    g = d.groupBy(key).agg(F.sum("order_amount").cast(MONEY_SUM).alias("order_amount"), *extra)
    g = g.where(F.col("order_amount") > 0).join(name_df, key, "left")
    return ranked_top(g, [F.desc("order_amount"), F.asc(key)], k)


def top_brands(product_stats: DataFrame, brands: DataFrame, day: str, k: int = 10) -> DataFrame:
    t = _top_by(product_stats, day, "tm_id", brands, "tm_name", k)
    return t.select("rank", "tm_id", "tm_name", "order_amount")


def top_categories_by_revenue(product_stats: DataFrame, cats: DataFrame, day: str, k: int = 10) -> DataFrame:
    t = _top_by(product_stats, day, "category3_id", cats, "category3_name", k)
    return t.select("rank", "category3_id", "category3_name", "order_amount")


def top_product_families(product_stats: DataFrame, spus: DataFrame, day: str, k: int = 10) -> DataFrame:
    t = _top_by(product_stats, day, "spu_id", spus, "spu_name", k, [F.sum("order_ct").cast("long").alias("order_ct")])
    return t.select("rank", "spu_id", "spu_name", "order_amount", "order_ct")


def revenue_by_province(province_stats: DataFrame, day: str) -> DataFrame:
    d = on_day(province_stats, "window_start", day).where(F.col("province_id").isNotNull())
    return d.groupBy("province_id").agg(F.max("province_name").alias("province_name"),
                                        F.sum("order_amount").cast(MONEY_SUM).alias("order_amount"))


def new_vs_returning(spark: SparkSession, visitor_stats: DataFrame, day: str) -> DataFrame:
    """Per new/returning flag: sums and half-up ratios; both rows always present."""
    d = on_day(visitor_stats, "window_start", day).where(F.col("is_new").isin("1", "0"))
    sums = d.groupBy("is_new").agg(*[F.sum(c).alias(c) for c in ("uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum")])
    flags = spark.createDataFrame([("1",), ("0",)], "is_new string")
    s = flags.join(sums, "is_new", "left").select(
        "is_new", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum")])
    zero = (F.col("uv_ct") == 0) | (F.col("sv_ct") == 0)
    sv = F.col("sv_ct").cast("decimal(20,0)")

    def ratio(num, scale, typ):
        return F.when(zero, F.lit(0)).otherwise(F.round(num / sv, scale)).cast(typ)
    dur_per_sv = F.when(zero, F.lit(0)).otherwise(
        F.round(F.round(F.col("dur_sum").cast("decimal(20,0)") / sv, 0) / F.lit(1000), 1)).cast("decimal(12,1)")
    return s.select("is_new", "uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum",
                    ratio(F.col("uj_ct").cast("decimal(20,0)") * 100, 2, "decimal(10,2)").alias("bounce_rate"),
                    dur_per_sv.alias("dur_per_sv"),
                    ratio(F.col("pv_ct").cast("decimal(20,0)"), 2, "decimal(10,2)").alias("pv_per_sv"))


def hourly_visitors(spark: SparkSession, visitor_stats: DataFrame, day: str) -> DataFrame:
    d = on_day(visitor_stats, "window_start", day)
    hour = F.lpad(F.hour("window_start").cast("string"), 2, "0")
    g = d.groupBy(hour.alias("hour")).agg(F.sum("uv_ct").alias("uv"), F.sum("pv_ct").alias("pv"),
                                          F.sum(F.when(F.col("is_new") == "1", F.col("uv_ct")).otherwise(0)).alias("new_uv"))
    hours = spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hour"))
    return hours.join(g, "hour", "left").select(
        "hour", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("uv", "pv", "new_uv")])


def keyword_scores(keyword_stats: DataFrame, day: str, k: int = 20) -> DataFrame:
    d = on_day(keyword_stats, "window_start", day)
    weight = F.lit(0)
    for src, w in SOURCE_WEIGHTS.items():
        weight = F.when(F.col("source") == src, F.lit(w)).otherwise(weight)
    g = d.groupBy("keyword").agg(F.sum("ct").cast("long").alias("ct"), F.sum(F.col("ct") * weight).cast("long").alias("score"))
    return ranked_top(g, [F.desc("ct"), F.asc("keyword")], k).select("rank", "keyword", "ct", "score")


def _words(col: str):
    return F.filter(F.split(F.lower(F.col(col)), r"(?U)\s+", -1), lambda w: w != "")


def _query_words(text: str) -> list[str]:
    return [w for w in text.lower().split() if w]


def sale_hits(sales: DataFrame, day: str, keyword: str) -> DataFrame:
    """Sale lines of ``day`` whose product name has every word of ``keyword``."""
    words = F.array(*[F.lit(w) for w in _query_words(keyword)])
    d = sales.where(F.col("dt") == F.lit(day).cast("date"))
    return d.where(F.size(F.array_except(words, _words("sku_name"))) == 0)


def sale_search(sales: DataFrame, day: str, keyword: str, page: int = 1, size: int = 20) -> DataFrame:
    hits = sale_hits(sales, day, keyword)
    total = hits.agg(F.count(F.lit(1)).alias("total"))
    first = (page - 1) * size
    pg = hits.orderBy("order_detail_id").offset(first).limit(size)
    pg = pg.withColumn("pos", (F.row_number().over(Window.orderBy("order_detail_id")) + first).cast("int"))
    return with_single_row(pg, total).select("pos", "total", "order_detail_id", "order_id", "sku_id", "sku_name", "sku_price",
                                      "user_gender", "user_age")


def sale_demographics(spark: SparkSession, sales: DataFrame, day: str, keyword: str) -> DataFrame:
    """Age and gender shares (to 0.1 %, half up) of one search's hits."""
    hits = sale_hits(sales, day, keyword)
    c = hits.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("user_age") < 20).alias("u20"),
                 F.count_if(F.col("user_age") >= 30).alias("o30"), F.count_if(F.col("user_gender") == "M").alias("m"))

    def share(x):
        return F.when(F.col("n") == 0, F.lit(0)).otherwise(
            F.round(F.col(x).cast("decimal(20,0)") * 100 / F.col("n").cast("decimal(20,0)"), 1)).cast("decimal(4,1)")
    s = c.select(share("u20").alias("under_20"), share("o30").alias("over_30"), share("m").alias("male"), "n")
    rows = F.array(
        F.struct(F.lit("under_20").alias("label"), F.col("under_20").alias("share")),
        F.struct(F.lit("20_to_29").alias("label"), F.when(F.col("n") == 0, F.lit(0)).otherwise(
            F.lit(100) - F.col("under_20") - F.col("over_30")).cast("decimal(4,1)").alias("share")),
        F.struct(F.lit("30_and_over").alias("label"), F.col("over_30").alias("share")),
        F.struct(F.lit("male").alias("label"), F.col("male").alias("share")),
        F.struct(F.lit("female").alias("label"), F.when(F.col("n") == 0, F.lit(0)).otherwise(
            F.lit(100) - F.col("male")).cast("decimal(4,1)").alias("share")))
    return s.select(F.explode(rows).alias("r")).select("r.label", "r.share")


def faceted_search(sales: DataFrame, gender: str, words: str, facet: str = "user_level", k: int = 10) -> DataFrame:
    """Exact filter plus any-word match; total hits and the largest facet buckets."""
    ws = F.array(*[F.lit(w) for w in _query_words(words)])
    hits = sales.where((F.col("user_gender") == gender) & F.arrays_overlap(_words("sku_name"), ws))
    buckets = hits.groupBy(facet).agg(F.count(F.lit(1)).alias("count"), F.max("user_age").alias("max_age"))
    total = hits.agg(F.count(F.lit(1)).alias("total"))
    top = ranked_top(buckets, [F.desc("count"), F.asc_nulls_last(facet)], k)
    return with_single_row(top, total).select("rank", facet, "count", F.col("max_age").cast("int").alias("max_age"), "total")


def daily_totals(spark: SparkSession, dau: DataFrame, new_devices: DataFrame, revenue: DataFrame, day: str) -> DataFrame:
    d = F.lit(day).cast("date")
    a = dau.where(F.col("dt") == d).agg(F.count(F.lit(1)).cast(MONEY_SUM).alias("value")).select(F.lit("dau").alias("metric"), "value")
    n = new_devices.where(F.col("dt") == d).agg(F.coalesce(F.sum("new_devices"), F.lit(0)).cast(MONEY_SUM).alias("value")) \
        .select(F.lit("new_mid").alias("metric"), "value")
    o = revenue.where(F.col("create_date") == d).agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY_SUM).alias("value")) \
        .select(F.lit("order_amount").alias("metric"), "value")
    return a.unionByName(n).unionByName(o)


def hourly_vs_yesterday(dau: DataFrame, revenue: DataFrame, day: str) -> DataFrame:
    today = F.lit(day).cast("date")
    yday = F.date_sub(today, 1)

    def side(df, date_col, hour_col, value, metric):
        d = df.where(F.col(date_col).isin(today, yday))
        g = d.groupBy(F.col(hour_col).alias("hour")).agg(
            F.sum(F.when(F.col(date_col) == today, value).otherwise(0)).cast(MONEY_SUM).alias("today"),
            F.sum(F.when(F.col(date_col) == yday, value).otherwise(0)).cast(MONEY_SUM).alias("yesterday"))
        return g.select(F.lit(metric).alias("metric"), "hour", "today", "yesterday")
    return side(dau, "dt", "log_hour", F.lit(1), "dau").unionByName(
        side(revenue, "create_date", "create_hour", F.col("total_amount"), "order_amount"))
