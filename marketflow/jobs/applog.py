"""Client-log jobs: detail layer, quarantine, visits, bounces and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.timecols import ms_to_utc_date
from marketflow.operators.lateness import arrival_watermark, classify_lateness, lateness_counts
from marketflow.plans import applog_layers as layers
from marketflow.session import pin_utc
from marketflow.sources import applog
from marketflow.sources.tables import read_table


def _raw(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, root, "app_log")


def _recs(spark: SparkSession, root: str) -> DataFrame:
    return layers.repaired_records(_raw(spark, root))


def app_log_detail_layer(spark: SparkSession, root: str) -> DataFrame:
    return layers.detail_rows(_recs(spark, root)).select(*layers.DETAIL_COLUMNS)


def malformed_log_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return applog.malformed_lines(_raw(spark, root))


def dedupe_app_log(spark: SparkSession, root: str) -> DataFrame:
    return applog.dedupe_lines(_raw(spark, root))


def error_log_split(spark: SparkSession, root: str) -> DataFrame:
    recs = applog.records(_raw(spark, root), dedupe=False)
    return recs.select("log_id", "mid", "ts", F.col("err").isNotNull().alias("has_error"),
                       F.col("err.error_code").alias("error_code"),
                       F.length("err.msg").cast("int").alias("msg_length"))


def land_app_log_by_day(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    ts = F.from_json("line", "ts long", applog.JSON_OPTIONS)["ts"]
    dt = F.coalesce(ms_to_utc_date(ts), F.to_date("received_at"))
    return raw.select("log_id", dt.alias("dt"), "line")


def repair_new_visitor(spark: SparkSession, root: str) -> DataFrame:
    return _recs(spark, root).select("log_id", "mid", "ts", "claimed", "is_new")


def unique_visits(spark: SparkSession, root: str) -> DataFrame:
    return layers.unique_visits(layers.page_rows(_recs(spark, root)))


def bounce_visits(spark: SparkSession, root: str) -> DataFrame:
    return layers.bounce_visits(layers.page_rows(_recs(spark, root))).drop("ts_ms")


def visitor_stats(spark: SparkSession, root: str) -> DataFrame:
    return layers.visitor_stats(_raw(spark, root))


def realtime_visitor_dashboard(spark: SparkSession, root: str) -> DataFrame:
    return layers.on_time_visitor_stats(_raw(spark, root), delay_ms=13_000)


def _classified(spark: SparkSession, root: str) -> DataFrame:
    recs = _recs(spark, root).withColumn("_arr", F.unix_micros("received_at"))
    wm = arrival_watermark(recs, "ts_ms", "_arr", "log_id", 2000)
    return classify_lateness(wm, "ts_ms", "wm_ms", 5000, 2000)


def allowed_lateness_counts(spark: SparkSession, root: str) -> DataFrame:
    return lateness_counts(_classified(spark, root), "ch")


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    c = _classified(spark, root).where(F.col("status") == "dropped")
    return c.select("log_id", "ch", "ts", "received_at", F.timestamp_millis("_ws").alias("window_start"),
                    F.timestamp_millis("wm_ms").alias("watermark"))


def segment_keywords(spark: SparkSession, root: str) -> DataFrame:
    return layers.keyword_tokens(layers.page_rows(_recs(spark, root))).select("log_id", "pos", "keyword")


def keyword_stats(spark: SparkSession, root: str) -> DataFrame:
    return layers.keyword_stats(layers.page_rows(_recs(spark, root)))


def per_batch_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Keyword counts per 5-second arrival batch, as a micro-batch run computes them."""
    recs = _recs(spark, root)
    pages = layers.page_rows(recs).join(recs.select("log_id", "received_at"), "log_id")
    t = layers.keyword_tokens(pages)
    batch = F.window("received_at", "5 seconds")
    g = t.groupBy(batch.alias("b"), "keyword").agg(F.count(F.lit(1)).alias("count"))
    return g.select(F.col("b.start").alias("batch_start"), "keyword", "count")
