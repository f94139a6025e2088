"""Window counts over a stream that are corrected when late rows arrive, with an output for rows that come too late.

Every record is judged by the largest event time that arrived before it, not by the watermark of its micro-batch, so
the results don't depend on how the input is cut into batches. Each micro-batch writes, under its batch id:

- ``windows``: the new totals of every window it touched; the latest row of a window is its result,
- ``corrections``: one row per late record that was still accepted, with the window's total right after it,
- ``late``: the records that came after their window's allowed lateness,
- ``progress`` and ``open_windows``: what the next batch must know. Closed windows leave this state.

A batch that is replayed after a failure reads the state of the batch before it and rewrites its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketflow.operators.lateness import arrival_watermark, classify_lateness
from marketflow.sources import applog
from marketflow.streaming.runtime import current_view, read_batches

KEYS = ["key", "_ws", "_we"]
_PROGRESS = "arrived_us long, last_id long, seen_ms long"


def first_deliveries(raw: DataFrame) -> DataFrame:
    """Usable log records with their channel as ``key``; a redelivered line updates its one row.

    The state holds a digest and a few numbers per distinct line, for as long as redeliveries are to be recognised.
    """
    j = F.col("j")
    rows = applog.parse_app_log(raw).where("usable").select(
        F.sha2("line", 256).alias("digest"),
        F.struct(F.unix_micros("received_at").alias("arrived_us"), "log_id", applog.event_ms().alias("ts_ms"), j["common"]["ch"].alias("key")).alias("row"))
    return rows.groupBy("digest").agg(F.min("row").alias("row")).select("row.*")


def count_batch(batch: DataFrame, batch_id: int, out_dir: str, size_ms: int, delay_ms: int, lateness_ms: int) -> None:
    """Judge and count the records of one micro-batch that had not arrived before it, and write all outputs."""
    spark = batch.sparkSession
    path = lambda name, number=batch_id: f"{out_dir}/{name}/batch_id={number}"
    before = spark.read.schema(_PROGRESS).parquet(path("progress", batch_id - 1)).first() if batch_id else None
    fresh = batch
    if before is not None:
        # A line whose first delivery was in an earlier batch comes again with that delivery: it is counted already.
        at = F.col("arrived_us")
        fresh = batch.where((at > before.arrived_us) | (at == before.arrived_us) & (F.col("log_id") > before.last_id))
    judged = arrival_watermark(fresh, "ts_ms", "arrived_us", "log_id", delay_ms, seen_ms=before and before.seen_ms)
    judged = classify_lateness(judged, "ts_ms", "wm_ms", size_ms, lateness_ms).persist()
    try:
        judged.where("status = 'dropped'").select(
            "log_id", F.col("key").alias("ch"), F.timestamp_millis("ts_ms").alias("ts"),
            F.timestamp_micros("arrived_us").alias("received_at"), F.timestamp_millis("_ws").alias("window_start"),
            F.timestamp_millis("wm_ms").alias("watermark")).write.mode("overwrite").parquet(path("late"))

        accepted = judged.where("status != 'dropped'")
        sums = accepted.groupBy(*KEYS).agg(F.count_if(F.col("status") == "on_time").alias("on_time_ct"),
                                           F.count_if(F.col("status") == "late").alias("late_ct"))
        if before is None:
            held = spark.createDataFrame([], sums.schema)
        else:
            held = spark.read.schema(sums.schema).parquet(path("open_windows", batch_id - 1))
        totals = (sums.withColumn("touched", F.lit(True)).union(held.withColumn("touched", F.lit(False))).groupBy(*KEYS)
                  .agg(F.sum("on_time_ct").alias("on_time_ct"), F.sum("late_ct").alias("late_ct"), F.max("touched").alias("touched"))).persist()
        totals.where("touched").drop("touched").write.mode("overwrite").parquet(path("windows"))

        place = F.row_number().over(Window.partitionBy("key", "_ws").orderBy("arrived_us", "log_id"))
        late = accepted.select(*KEYS, "log_id", "status", place.alias("place")).where("status = 'late'")
        earlier = held.select(F.col("key").alias("held_key"), F.col("_ws").alias("held_ws"), (F.col("on_time_ct") + F.col("late_ct")).alias("held_ct"))
        late.join(earlier, F.col("key").eqNullSafe(F.col("held_key")) & (F.col("_ws") == F.col("held_ws")), "left").select(
            F.col("key").alias("ch"), F.timestamp_millis("_ws").alias("window_start"), F.timestamp_millis("_we").alias("window_end"),
            "log_id", (F.col("place") + F.coalesce("held_ct", F.lit(0))).alias("total_ct")
        ).write.mode("overwrite").parquet(path("corrections"))

        last = judged.agg(F.max(F.struct("arrived_us", "log_id")).alias("last"), F.max("ts_ms").alias("seen_ms")).first()
        if last["last"] is not None:
            seen = max(last.seen_ms, before.seen_ms) if before else last.seen_ms
            now = (last["last"].arrived_us, last["last"].log_id, seen)
        else:
            now = tuple(before) if before else None
        still_open = totals.where(F.col("_we") + lateness_ms > (now[2] - delay_ms if now else 0)).drop("touched")
        still_open.write.mode("overwrite").parquet(path("open_windows"))
        spark.createDataFrame([now] if now else [], _PROGRESS).coalesce(1).write.mode("overwrite").parquet(path("progress"))
        totals.unpersist()
    finally:
        judged.unpersist()


def run_late_windows(raw: DataFrame, out_dir: str, checkpoint: str, size_ms: int = 5000, delay_ms: int = 2000,
                     lateness_ms: int = 2000):
    """Start counting log records per channel and window; ``raw`` must deliver lines in order of arrival."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        count_batch(batch, batch_id, out_dir, size_ms, delay_ms, lateness_ms)

    return (first_deliveries(raw).writeStream.outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def window_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The present result of every window with an accepted record."""
    now = current_view(spark, f"{out_dir}/windows", KEYS)
    return now.select(F.col("key").alias("ch"), F.timestamp_millis("_ws").alias("window_start"), F.timestamp_millis("_we").alias("window_end"),
                      "on_time_ct", "late_ct", (F.col("on_time_ct") + F.col("late_ct")).alias("final_ct"))


def too_late(spark: SparkSession, out_dir: str) -> DataFrame:
    """All records that arrived after their window's allowed lateness."""
    return read_batches(spark, f"{out_dir}/late")


def corrections(spark: SparkSession, out_dir: str) -> DataFrame:
    """A window's total after each late record that it still accepted."""
    return read_batches(spark, f"{out_dir}/corrections")
