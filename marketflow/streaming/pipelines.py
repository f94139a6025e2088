"""Streaming jobs: the same computations as the batch jobs, run incrementally.

Each function takes a streaming DataFrame of raw rows (for example from
``runtime.file_stream``) and returns the streaming result; the ``run_*``
helpers attach sinks and checkpoints.  Stateful steps keep exact state:
running counts in the aggregation state store, per-key machines in
``transformWithStateInPandas`` state released in event-time order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.operators.machines import (DelayedEmit, EntryBounce, FailurePairs, PaymentTimeout, ReconcilePairs,
                                           RepairFlag, RisingTimer)
from marketflow.plans import applog_layers as layers
from marketflow.sources import applog
from marketflow.streaming import runtime
from marketflow.streaming.ordered import ordered_stream


def with_event_time(stream: DataFrame, ts: str, unit: str, delay: str) -> DataFrame:
    """Add ``_event_ts`` from an epoch column and a watermark ``delay`` behind it."""
    t = F.timestamp_millis(ts) if unit == "ms" else F.timestamp_seconds(ts)
    return stream.withColumn("_event_ts", t).withWatermark("_event_ts", delay)


# Running aggregates (update mode; the sink keeps the latest row per key).

def ad_clicks_by_province(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


def page_view_count(events: DataFrame) -> DataFrame:
    return events.where(F.col("behavior") == "pv").groupBy(F.lit(1).alias("k")).agg(F.count(F.lit(1)).alias("pv"))


def unique_visitor_count(events: DataFrame) -> DataFrame:
    """Exact running distinct users: each user passes once, then a running count."""
    users = events.where(F.col("behavior") == "pv").select("user_id").dropDuplicates(["user_id"])
    return users.groupBy(F.lit(1).alias("k")).agg(F.count(F.lit(1)).alias("uv"))


def station_totals(readings: DataFrame) -> DataFrame:
    """Running sum of levels per station (the last total per station)."""
    return readings.groupBy("id").agg(F.coalesce(F.sum("vc"), F.lit(0)).cast("long").alias("total"))


def run_running_aggregate(result: DataFrame, keys: list[str], path: str, checkpoint: str):
    """Update-mode aggregate into an upsert log; restarts resume from the checkpoint."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))

    return (result.writeStream.outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# Alerts from per-key machines released in event-time order.

def login_failure_bursts(logins: DataFrame, delay: str = "5 seconds") -> DataFrame:
    s = with_event_time(logins, "event_time", "s", delay)
    return ordered_stream(s, "user_id", "event_time", 1000, ["event_time", "event_type", "ip"],
                          lambda k: FailurePairs(k, 2),
                          "user_id long, first_time long, second_time long, first_ip string, second_ip string",
                          ["user_id", "event_time", "event_type", "ip"])


def order_payment_timeout(events: DataFrame, delay: str = "5 seconds") -> DataFrame:
    s = with_event_time(events, "event_time", "s", delay)
    return ordered_stream(s, "order_id", "event_time", 1000, ["event_time", "event_type", "tx_id"],
                          lambda k: PaymentTimeout(k, 900),
                          "order_id long, create_time long, status string, pay_time long, tx_id string",
                          ["order_id", "event_time", "event_type", "tx_id"])


def rising_alert(readings: DataFrame, delay: str = "5 seconds") -> DataFrame:
    s = with_event_time(readings.where(F.col("vc").isNotNull()), "ts", "ms", delay)
    return ordered_stream(s, "id", "ts", 1, ["ts", "vc"], lambda k: RisingTimer(k, 5000, "ts", "vc"),
                          "id string, rise_ts long, alert_ts long", ["id", "ts", "vc"])


def delayed_emit(readings: DataFrame, delay: str = "5 seconds") -> DataFrame:
    s = with_event_time(readings, "ts", "ms", delay)
    return ordered_stream(s, "id", "ts", 1, ["ts"], lambda k: DelayedEmit(k, 5000, "ts"),
                          "id string, fire_ts long", ["id", "ts"])


# The client-log layers.

def log_records(raw: DataFrame, dedupe_delay: str = "1 hour") -> DataFrame:
    """Usable records of a raw log stream; redelivered lines within the delay are dropped."""
    d = raw.withWatermark("received_at", dedupe_delay).dropDuplicatesWithinWatermark(["line"])
    p = applog.parse_app_log(d).where("usable")
    return applog.flatten_record(p)


def quarantine(raw: DataFrame) -> DataFrame:
    return applog.malformed_lines(raw)


def bounces(pages: DataFrame, delay: str = "13 seconds") -> DataFrame:
    cols = ["log_id", "mid", "ts_ms", "ch", "ar", "vc", "is_new", "last_page_id"]
    s = pages.select(*cols).withColumn("_event_ts", F.timestamp_millis("ts_ms")).withWatermark("_event_ts", delay)
    out = ordered_stream(s, "mid", "ts_ms", 1, ["ts_ms", "log_id"],
                         lambda k: EntryBounce(k, 10_000, ["log_id", "mid", "ts_ms", "ch", "ar", "vc", "is_new"]),
                         "log_id long, mid string, ts_ms long, ch string, ar string, vc string, is_new string", cols)
    return out.withColumn("ts", F.timestamp_millis("ts_ms"))


def repaired_lines(raw: DataFrame, delay: str = "13 seconds") -> DataFrame:
    """Usable lines with the repaired new-visitor flag, released per device in (ts, log_id) order.

    Redelivered copies of a line carry the same event time and are dropped
    while it is within the watermark.
    """
    rows = (applog.parse_app_log(raw).where("usable").withColumn("ts", F.timestamp_millis(applog.event_ms()))
            .withWatermark("ts", delay).dropDuplicatesWithinWatermark(["line"]))
    flat = rows.select("log_id", "line", applog.device().alias("mid"), applog.event_ms().alias("ts_ms"),
                       F.col("j.common.is_new").alias("claimed"))
    return ordered_stream(flat, "mid", "ts_ms", 1, ["ts_ms", "log_id"], lambda k: RepairFlag(k),
                          "log_id long, line string, is_new string", ["log_id", "line", "mid", "ts_ms", "claimed"])


def run_quarantine(raw: DataFrame, out_dir: str, checkpoint: str):
    """Malformed lines with their raw text, one folder per micro-batch."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        applog.malformed_lines(batch).write.mode("overwrite").parquet(
            os.path.join(out_dir, "quarantine", f"batch_id={batch_id}"))

    return (raw.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def run_detail_layer(raw: DataFrame, out_dir: str, checkpoint: str, delay: str = "13 seconds"):
    """Launch, page and display outputs of the repaired records, per micro-batch."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        recs = applog.flatten_record(applog.parse_app_log(batch.withColumn("received_at", F.lit(None).cast("timestamp"))))
        recs = recs.withColumnRenamed("claimed", "_claimed").join(batch.select("log_id", "is_new"), "log_id") \
                   .withColumnRenamed("_claimed", "claimed")
        rows = layers.detail_rows(recs).drop("ts_ms").persist()
        try:
            for kind in ("start", "page", "display"):
                rows.where(F.col("kind") == kind).write.mode("overwrite").parquet(
                    os.path.join(out_dir, kind, f"batch_id={batch_id}"))
        finally:
            rows.unpersist()

    return (repaired_lines(raw, delay).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


# Redelivery, joins and keyed upserts on streams.

def dedupe_lines(raw: DataFrame, retention: str = "1 hour") -> DataFrame:
    """Drop a redelivered line arriving within ``retention`` of its first copy."""
    return raw.withWatermark("received_at", retention).dropDuplicatesWithinWatermark(["line"])


def _pays_and_receipts(order_events: DataFrame, receipts: DataFrame, delay: str):
    pays = (order_events.where((F.col("event_type") == "pay") & (F.col("tx_id") != ""))
            .select("tx_id", "order_id", F.col("event_time").alias("pay_time"))
            .withColumn("pay_ts", F.timestamp_seconds("pay_time")).withWatermark("pay_ts", delay))
    recs = (receipts.select(F.col("tx_id").alias("r_tx"), F.col("event_time").alias("receipt_time"), "pay_channel")
            .withColumn("receipt_ts", F.timestamp_seconds("receipt_time")).withWatermark("receipt_ts", delay))
    return pays, recs


def pay_receipt_interval_join(order_events: DataFrame, receipts: DataFrame, lower_s: int = 5, upper_s: int = 5,
                              delay: str = "10 seconds") -> DataFrame:
    """Payments joined to receipts of the same transaction within [-lower, +upper] seconds."""
    p, r = _pays_and_receipts(order_events, receipts, delay)
    cond = ((p["tx_id"] == r["r_tx"]) & (r["receipt_ts"] >= p["pay_ts"] - F.expr(f"INTERVAL {lower_s} SECONDS")) &
            (r["receipt_ts"] <= p["pay_ts"] + F.expr(f"INTERVAL {upper_s} SECONDS")))
    return p.join(r, cond).select("tx_id", "order_id", "pay_time", "receipt_time", "pay_channel")


def pay_receipt_outer_join(order_events: DataFrame, receipts: DataFrame, retention_s: int = 10,
                           delay: str = "10 seconds") -> DataFrame:
    """Full outer join within the retention; unmatched rows are emitted once the watermark passes it."""
    p, r = _pays_and_receipts(order_events, receipts, delay)
    cond = ((p["tx_id"] == r["r_tx"]) & (r["receipt_ts"] >= p["pay_ts"] - F.expr(f"INTERVAL {retention_s} SECONDS")) &
            (r["receipt_ts"] <= p["pay_ts"] + F.expr(f"INTERVAL {retention_s} SECONDS")))
    j = p.join(r, cond, "full_outer")
    return j.select(F.coalesce("tx_id", "r_tx").alias("tx_id"), "order_id", "pay_time", "receipt_time", "pay_channel")


def run_per_batch_word_count(keywords: DataFrame, out_dir: str, checkpoint: str):
    """Word counts computed separately on each micro-batch of a keyword stream."""
    from marketflow.functions.text import segment

    def sink(batch: DataFrame, batch_id: int) -> None:
        words = batch.select(F.explode(segment("item")).alias("keyword"))
        (words.groupBy("keyword").agg(F.count(F.lit(1)).alias("count")).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").parquet(os.path.join(out_dir, "word_counts", f"batch_id={batch_id}")))

    return (keywords.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def run_keyed_upsert(result: DataFrame, out_dir: str, checkpoint: str, output_mode: str = "update"):
    """Changed rows of a keyed result per batch into an upsert log (replays overwrite their batch)."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))

    return (result.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def daily_active_devices(device_log: DataFrame) -> DataFrame:
    """Running first launch per (device, UTC day): updated rows replace earlier ones downstream."""
    from marketflow.plans.devices import daily_active_devices as dau

    return dau(device_log)


def reconcile_payments(order_events: DataFrame, receipts: DataFrame, retention_s: int = 900,
                       delay: str = "10 seconds") -> DataFrame:
    """Pair payments and receipts per transaction; report either side alone after the retention.

    Each input is watermarked before the union, so the slower one governs.
    """
    pays = (order_events.where((F.col("event_type") == "pay") & (F.col("tx_id") != ""))
            .select("tx_id", F.lit("pay").alias("kind"), F.col("event_time").alias("t"), "order_id",
                    F.lit(None).cast("string").alias("pay_channel")))
    recs = receipts.select("tx_id", F.lit("receipt").alias("kind"), F.col("event_time").alias("t"),
                           F.lit(None).cast("long").alias("order_id"), "pay_channel")
    both = with_event_time(pays, "t", "s", delay).unionByName(with_event_time(recs, "t", "s", delay))
    return ordered_stream(both, "tx_id", "t", 1000, ["t", "order_id", "pay_channel"],
                          lambda k: ReconcilePairs(k, retention_s),
                          "tx_id string, status string, order_id long, pay_time long, pay_channel string, "
                          "receipt_time long", ["tx_id", "kind", "t", "order_id", "pay_channel"])
