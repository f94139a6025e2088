"""Launch and event log of the older app: daily actives, new devices, coupon abuse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.functions.timecols import ms_to_utc_date, ms_to_utc_hour


def daily_active_devices(device_log: DataFrame) -> DataFrame:
    """Earliest launch of each device per UTC day, with its hour and launch count."""
    l = device_log.where(F.col("log_type") == "startup").withColumn("dt", ms_to_utc_date("ts"))
    g = l.groupBy("mid", "dt").agg(F.min(F.struct("ts", "uid", "ch")).alias("f"), F.count(F.lit(1)).alias("launches"))
    return g.select("mid", "dt", F.timestamp_millis("f.ts").alias("first_ts"), ms_to_utc_hour(F.col("f.ts")).alias("log_hour"),
                    "launches", "f.uid", "f.ch")


def new_devices_per_day(device_log: DataFrame) -> DataFrame:
    """Devices whose first launch day is each date that has launches (0 if none)."""
    l = device_log.where(F.col("log_type") == "startup").select("mid", ms_to_utc_date("ts").alias("dt"))
    first = l.groupBy("mid").agg(F.min("dt").alias("dt")).groupBy("dt").agg(F.count(F.lit(1)).alias("n"))
    days = l.select("dt").distinct()
    return days.join(first, "dt", "left").select("dt", F.coalesce("n", F.lit(0)).cast("long").alias("new_devices"))


def coupon_abuse_alerts(device_log: DataFrame, size_s: int = 300, slide_s: int = 5, min_users: int = 3) -> DataFrame:
    """Devices where >= ``min_users`` accounts took coupons in a window without a click.

    Events are first folded into slide-sized panes per device (sets of users,
    items and event kinds). A pane is copied once for each minute in which a
    window with it ends, not once per window, and of a pane with a click only
    its time. The windows of a minute are built only where enough accounts took
    coupons around it.
    """
    ev = device_log.where(F.col("log_type") == "event")
    pane = F.floor(F.col("ts") / F.lit(slide_s * 1000)) * slide_s
    coupon = F.col("evid") == "coupon"
    panes = ev.groupBy("mid", pane.alias("p")).agg(
        F.collect_set(F.when(coupon, F.col("uid"))).alias("users"),
        F.collect_set(F.when(coupon, F.col("itemid"))).alias("items"),
        F.collect_set("evid").alias("events"),
        F.coalesce(F.bool_or(F.col("evid") == "clickItem"), F.lit(False)).alias("clicked"))
    quiet = F.when(~F.col("clicked"), F.struct("p", "users", "items", "events"))
    n = size_s // slide_s
    starts = F.sequence(F.col("p") - (n - 1) * slide_s, F.col("p"), F.lit(slide_s).cast("long"))
    minutes = F.array_distinct(F.transform(starts, lambda ws: F.floor((ws + size_s) / 60) * 60))
    values = lambda name: F.array_distinct(F.flatten(F.col(f"panes.{name}")))
    near = (panes.select("mid", F.explode(minutes).alias("minute"), quiet.alias("quiet"), F.when(F.col("clicked"), F.col("p")).alias("click"))
            .groupBy("mid", "minute").agg(F.collect_list("quiet").alias("panes"), F.collect_list("click").alias("clicks"))
            .where(F.size(values("users")) >= min_users))
    first = F.ceil((F.col("minute") - size_s) / slide_s) * slide_s
    last = F.floor((F.col("minute") + 59 - size_s) / slide_s) * slide_s
    inside = lambda p: (p >= F.col("ws")) & (p < F.col("ws") + n * slide_s)
    win = near.withColumn("ws", F.explode(F.sequence(first, last, F.lit(slide_s).cast("long")))).where(~F.exists("clicks", inside))
    alerts = win.withColumn("panes", F.filter("panes", lambda x: inside(x["p"]))).where(F.size(values("users")) >= min_users)
    best = alerts.groupBy("mid", "minute").agg(F.max_by(F.struct("ws", "panes"), "ws").alias("a"))
    best = best.select("mid", "minute", "a.ws", "a.panes")
    return best.select("mid", F.timestamp_seconds("minute").alias("alert_minute"),
                       F.timestamp_seconds("ws").alias("window_start"), F.timestamp_seconds(F.col("ws") + size_s).alias("window_end"),
                       *(F.array_sort(values(name)).alias(name) for name in ("users", "items", "events")))


def device_retention(device_log: DataFrame) -> DataFrame:
    """Of the devices new on each day, how many launch the app again each number of days later."""
    days = device_log.where(F.col("log_type") == "startup").select("mid", ms_to_utc_date("ts").alias("dt")).distinct()
    first = days.groupBy("mid").agg(F.min("dt").alias("first_day"))
    later = (days.join(first, "mid").groupBy("first_day", F.date_diff("dt", "first_day").alias("days_later"))
             .agg(F.count("*").alias("returned")))
    sizes = first.groupBy("first_day").agg(F.count("*").alias("devices"))
    rate = F.round(F.col("returned").cast("decimal(15,0)") * 100 / F.col("devices").cast("decimal(15,0)"), 2).cast("decimal(5,2)")
    return later.join(sizes, "first_day").select("first_day", "days_later", "devices", "returned", rate.alias("rate"))
