"""Payments, receipts, logins and order timeouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.operators.neighbours import next_within_horizon


def payments(order_events: DataFrame) -> DataFrame:
    """Pay events with a non-empty transaction id."""
    return (order_events.where((F.col("event_type") == "pay") & (F.col("tx_id") != ""))
            .select("tx_id", "order_id", F.col("event_time").alias("pay_time")))


def reconcile(pays: DataFrame, receipts: DataFrame) -> DataFrame:
    """Pair the k-th payment and k-th receipt of each transaction; keep the unmatched."""
    wp = Window.partitionBy("tx_id").orderBy("pay_time", "order_id")
    wr = Window.partitionBy("tx_id").orderBy("receipt_time", "pay_channel")
    p = pays.withColumn("k", F.row_number().over(wp))
    r = receipts.select("tx_id", "pay_channel", F.col("event_time").alias("receipt_time")).withColumn("k", F.row_number().over(wr))
    j = p.join(r, ["tx_id", "k"], "full_outer")
    status = (F.when(F.col("order_id").isNotNull() & F.col("receipt_time").isNotNull(), "matched")
              .when(F.col("receipt_time").isNull(), "pay_only").otherwise("receipt_only"))
    return j.select("tx_id", status.alias("status"), "order_id", "pay_time", "pay_channel", "receipt_time")


def interval_pairs(pays: DataFrame, receipts: DataFrame, lower_s: int, upper_s: int) -> DataFrame:
    r = receipts.select(F.col("tx_id").alias("r_tx"), F.col("event_time").alias("receipt_time"), "pay_channel")
    cond = ((pays["tx_id"] == r["r_tx"]) & (r["receipt_time"] >= pays["pay_time"] + lower_s) &
            (r["receipt_time"] <= pays["pay_time"] + upper_s))
    return pays, r, cond


def pay_receipt_interval_join(pays: DataFrame, receipts: DataFrame, lower_s: int = -5, upper_s: int = 5) -> DataFrame:
    p, r, cond = interval_pairs(pays, receipts, lower_s, upper_s)
    return p.join(r, cond).select("tx_id", "order_id", "pay_time", "receipt_time", "pay_channel")


def pay_receipt_outer_join(pays: DataFrame, receipts: DataFrame, retention_s: int = 10) -> DataFrame:
    """Pairs within the retention, plus each unmatched payment or receipt once."""
    p, r, cond = interval_pairs(pays, receipts, -retention_s, retention_s)
    matched = p.join(r, cond).select("tx_id", "order_id", "pay_time", "receipt_time", "pay_channel")
    lone_p = p.join(r, cond, "left_anti").select("tx_id", "order_id", "pay_time",
                                                 F.lit(None).cast("long").alias("receipt_time"),
                                                 F.lit(None).cast("string").alias("pay_channel"))
    lone_r = r.join(p, cond, "left_anti").select(F.col("r_tx").alias("tx_id"), F.lit(None).cast("long").alias("order_id"),
                                                 F.lit(None).cast("long").alias("pay_time"), "receipt_time", "pay_channel")
    return matched.unionByName(lone_p).unionByName(lone_r)


def login_failure_bursts(logins: DataFrame, within_s: int = 2) -> DataFrame:
    """Adjacent failed logins of a user less than ``within_s`` apart.

    Adjacent rows are found per (user, time bucket) with look-ahead copies,
    so a user with a storm of failures is spread over many tasks.
    """
    l = logins.withColumn("_tie", F.struct("event_type", "ip"))
    n = next_within_horizon(l, "user_id", "event_time", "_tie", ["ip", "event_type"], within_s, bucket_ms=300)
    hit = ((F.col("event_type") == "fail") & (F.col("next.event_type") == "fail") &
           (F.col("next.event_time") - F.col("event_time") < within_s))
    return n.where(hit).select("user_id", F.col("event_time").alias("first_time"),
                               F.col("next.event_time").alias("second_time"), F.col("ip").alias("first_ip"),
                               F.col("next.ip").alias("second_ip"))


def order_payment_timeout(events: DataFrame, within_s: int = 900) -> DataFrame:
    """Each order creation: paid within ``within_s`` or timed out."""
    w = Window.partitionBy("order_id").orderBy("event_time", "event_type", "tx_id")
    n = events.withColumn("next", F.lead(F.struct("event_type", "event_time", "tx_id")).over(w))
    c = n.where(F.col("event_type") == "create")
    soon = F.col("next").isNotNull() & (F.col("next.event_time") - F.col("event_time") < within_s)
    paid = soon & (F.col("next.event_type") == "pay")
    out = c.where(paid | ~soon)
    return out.select("order_id", F.col("event_time").alias("create_time"),
                      F.when(paid, "paid").otherwise("timeout").alias("status"),
                      F.when(paid, F.col("next.event_time")).alias("pay_time"),
                      F.when(paid, F.col("next.tx_id")).alias("tx_id"))


def guessed_logins(logins: DataFrame, within_s: int = 60, fewest: int = 2) -> DataFrame:
    """Successful logins right after ``fewest`` failures or more of the same user, all less than ``within_s`` before."""
    from marketflow.operators.positions import with_positions

    won = (F.col("event_type") == "success").cast("long")
    rows = with_positions(logins.where(F.col("event_type").isin("success", "fail")), "user_id", "event_time", [F.col("event_time"), F.col("event_type"), F.col("ip")],
                          bucket_ms=3600, sums={"run": won})
    rows = rows.withColumn("run", F.col("run") - won)  # a success closes the run of failures before it
    good = rows.where(won == 1).select("user_id", "run", F.col("event_time").alias("success_time"), F.col("ip").alias("success_ip"))
    bad = rows.where(won == 0).select("user_id", "run", "event_time")
    near = good.join(bad, ["user_id", "run"]).where(F.col("success_time") - F.col("event_time") < within_s)
    return (near.groupBy("user_id", "run", "success_time", "success_ip")
            .agg(F.count("*").alias("failures"), F.min("event_time").alias("first_fail_time")).where(F.col("failures") >= fewest)
            .select("user_id", "success_time", "success_ip", "failures", "first_fail_time"))
