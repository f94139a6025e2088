"""The client-log side of the warehouse: detail rows, visits, bounces, stats.

raw lines -> records (strict JSON, one per distinct line) -> repaired
new-visitor flag -> launch / page / display rows -> unique visits and bounces
-> 10-second visitor statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.functions.text import segment
from marketflow.functions.timecols import ms_to_utc_date
from marketflow.operators.lateness import arrival_watermark
from marketflow.operators.neighbours import next_within_horizon
from marketflow.sources import applog

DETAIL_COLUMNS = ["log_id", "kind", "display_pos", "mid", "uid", "is_new", "ch", "ar", "vc", "page_id",
                  "last_page_id", "item", "item_type", "during_time", "ts"]


def repair_new_visitor(recs: DataFrame) -> DataFrame:
    """Per device only the first record claiming ``is_new='1'`` keeps it.

    The first claim per device is found with an aggregate (partial on the map
    side, so a hot device costs one row per task), then matched back on the
    unique ``log_id``: no window over a device's whole history.
    """
    firsts = (recs.where(F.col("claimed") == "1").groupBy("mid")
              .agg(F.min(F.struct("ts_ms", "log_id")).alias("f"))
              .select(F.col("f.log_id").alias("_first_id")))
    joined = recs.join(firsts, recs["log_id"] == firsts["_first_id"], "left")
    is_new = (F.when(F.col("claimed") == "1", F.when(F.col("_first_id").isNotNull(), "1").otherwise("0"))
              .when(F.col("claimed") == "0", F.lit("0")))
    return joined.withColumn("is_new", is_new).drop("_first_id")


def repaired_records(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    return repair_new_visitor(applog.records(raw, dedupe))


def detail_rows(recs: DataFrame) -> DataFrame:
    """Launch, page and display rows of repaired records (one explode)."""
    null_s = F.lit(None).cast("string")
    null_l = F.lit(None).cast("long")
    start = F.struct(F.lit("start").alias("kind"), F.lit(0).alias("display_pos"), null_s.alias("page_id"),
                     null_s.alias("last_page_id"), null_s.alias("item"), null_s.alias("item_type"),
                     null_l.alias("during_time"))
    page = F.struct(F.lit("page").alias("kind"), F.lit(0).alias("display_pos"), F.col("page.page_id").alias("page_id"),
                    F.col("page.last_page_id").alias("last_page_id"), F.col("page.item").alias("item"),
                    F.col("page.item_type").alias("item_type"), F.col("page.during_time").alias("during_time"))
    disp = F.transform(F.coalesce(F.col("displays"), F.array()), lambda d, i: F.struct(
        F.lit("display").alias("kind"), (i + 1).alias("display_pos"), F.col("page.page_id").alias("page_id"),
        null_s.alias("last_page_id"), d["item"].alias("item"), d["item_type"].alias("item_type"),
        null_l.alias("during_time")))
    rows = F.concat(F.when(F.col("start").isNotNull(), F.array(start)).otherwise(F.array()),
                    F.when(F.col("page").isNotNull(), F.concat(F.array(page), disp)).otherwise(F.array()))
    out = recs.select("log_id", "mid", "uid", "is_new", "ch", "ar", "vc", "ts", "ts_ms", F.explode(rows).alias("r"))
    return out.select("log_id", "r.kind", F.col("r.display_pos").cast("int").alias("display_pos"), "mid", "uid",
                      "is_new", "ch", "ar", "vc", "r.page_id", "r.last_page_id", "r.item", "r.item_type",
                      "r.during_time", "ts", "ts_ms")


def page_rows(recs: DataFrame) -> DataFrame:
    """Page rows of repaired records, with ``ts_ms`` kept for time arithmetic."""
    p = recs.where(F.col("page").isNotNull())
    return p.select("log_id", "mid", "uid", "is_new", "ch", "ar", "vc", "ts", "ts_ms",
                    F.col("page.page_id").alias("page_id"), F.col("page.last_page_id").alias("last_page_id"),
                    F.col("page.item").alias("item"), F.col("page.item_type").alias("item_type"),
                    F.col("page.during_time").alias("during_time"))


def unique_visits(pages: DataFrame) -> DataFrame:
    """First entry page of each device on each UTC day (smallest ts, log_id)."""
    entries = pages.where(F.col("last_page_id").isNull()).withColumn("visit_date", ms_to_utc_date("ts_ms"))
    first = entries.groupBy("mid", "visit_date").agg(
        F.min(F.struct("ts_ms", "log_id", "ts", "ch", "ar", "vc", "is_new")).alias("f"))
    return first.select("mid", "visit_date", "f.log_id", "f.ts", "f.ch", "f.ar", "f.vc", "f.is_new")


def bounce_visits(pages: DataFrame, within_ms: int = 10_000) -> DataFrame:
    """Entries after which the device left: next page absent, an entry, or >= within later.

    The next page is looked up per (device, 5-minute bucket) with look-ahead
    copies, so a device with a tenth of all traffic is spread over many tasks.
    """
    p = pages.withColumn("_entry", F.col("last_page_id").isNull())
    n = next_within_horizon(p, "mid", "ts_ms", "log_id", ["_entry"], within_ms)
    bounce = F.col("_entry") & (F.col("next").isNull() | F.col("next._entry") |
                                (F.col("next.ts_ms") >= F.col("ts_ms") + within_ms))
    return n.where(bounce).select("log_id", "mid", "ts", "ch", "ar", "vc", "is_new", "ts_ms")


def first_marks(recs: DataFrame) -> DataFrame:
    """(mid, mark, f): each device's first claim to be new, and its first entry page of each day, as (ts_ms, log_id).

    ``mark`` is 'claim' or the day. Copies of a line need no removal first: of equal times the smallest id counts.
    """
    claim = F.when(F.col("claimed") == "1", F.lit("claim"))
    entry = F.when(F.col("page").isNotNull() & F.col("page.last_page_id").isNull(), ms_to_utc_date("ts_ms").cast("string"))
    marks = recs.select("mid", "ts_ms", "log_id", F.explode(F.array_compact(F.array(claim, entry))).alias("mark"))
    return marks.groupBy("mid", "mark").agg(F.min(F.struct("ts_ms", "log_id")).alias("f"))


def _marked_records(firsts: DataFrame) -> DataFrame:
    """The records of ``first_marks``, one row each, and what they are the first of."""
    return firsts.groupBy(F.col("f.log_id").alias("_marked")).agg(
        F.bool_or(F.col("mark") == "claim").alias("_claim"), F.bool_or(F.col("mark") != "claim").alias("_visit"))


def _page_stats(recs: DataFrame, firsts: DataFrame, within_ms: int = 10_000) -> DataFrame:
    """One row per page view with what it adds to the visitor statistics; ``recs`` keeps its other columns."""
    entry = F.col("page.last_page_id").isNull()
    pages = (recs.where(F.col("page").isNotNull()).withColumn("_entry", entry)
             .withColumn("dur", F.coalesce("page.during_time", F.lit(0)).cast("long")).drop("start", "page", "displays", "err")
             .join(firsts, F.col("log_id") == F.col("_marked"), "left"))
    is_new = F.when(F.col("claimed") == "1", F.when(F.col("_claim"), "1").otherwise("0")).when(F.col("claimed") == "0", "0")
    n = next_within_horizon(pages.withColumn("is_new", is_new), "mid", "ts_ms", "log_id", ["_entry"], within_ms)
    left = F.col("next").isNull() | F.col("next._entry") | (F.col("next.ts_ms") >= F.col("ts_ms") + within_ms)
    return (n.withColumn("uv", F.coalesce("_visit", F.lit(False)).cast("long")).withColumn("pv", F.lit(1).cast("long"))
            .withColumn("sv", F.col("_entry").cast("long")).withColumn("uj", (F.col("_entry") & left).cast("long")))


def window_visitor_stats(rows: DataFrame, size_s: int = 10) -> DataFrame:
    """Sum the zero-filled stat rows per window and (vc, ch, ar, is_new)."""
    g = rows.groupBy(F.window("ts", f"{size_s} seconds").alias("w"), "vc", "ch", "ar", "is_new").agg(
        F.sum("uv").alias("uv_ct"), F.sum("pv").alias("pv_ct"), F.sum("sv").alias("sv_ct"),
        F.sum("uj").alias("uj_ct"), F.sum("dur").alias("dur_sum"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "vc", "ch", "ar",
                    "is_new", "uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum")


def record_stats(recs: DataFrame, firsts: DataFrame, size_s: int = 10) -> DataFrame:
    """10-second visitor statistics of distinct records, whose ``first_marks`` are known."""
    return window_visitor_stats(_page_stats(recs, _marked_records(firsts)), size_s)


def visitor_stats(raw: DataFrame, size_s: int = 10, firsts: DataFrame | None = None) -> DataFrame:
    """10-second visitor statistics from raw log lines, which are read twice unless their ``first_marks`` are given."""
    firsts = first_marks(applog.records(raw, dedupe=False)) if firsts is None else firsts
    return record_stats(applog.records(raw), firsts, size_s)


def keyword_tokens(pages: DataFrame) -> DataFrame:
    """One row per keyword of each searched phrase, with its place in the phrase."""
    kw = pages.where((F.col("item_type") == "keyword") & F.col("item").isNotNull())
    return kw.select("log_id", "ts", "received_at" if "received_at" in pages.columns else F.lit(None).alias("received_at"),
                     F.posexplode(segment("item")).alias("pos", "keyword")).withColumn("pos", F.col("pos").cast("int"))


def keyword_stats(pages: DataFrame) -> DataFrame:
    """10-second counts of searched keywords."""
    g = keyword_tokens(pages).groupBy(F.window("ts", "10 seconds").alias("w"), "keyword").agg(F.count(F.lit(1)).alias("ct"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "keyword",
                    F.lit("SEARCH").alias("source"), "ct")


def on_time_visitor_stats(raw: DataFrame, delay_ms: int = 13_000, size_s: int = 10) -> DataFrame:
    """Visitor statistics over rows that a streaming run would not drop as late.

    A row counts only when its window ends after the arrival watermark of the
    record that carries it (the largest earlier-arrived ts minus ``delay_ms``).
    Bounces are decided on all records.
    """
    recs = arrival_watermark(applog.records(raw).withColumn("_arr", F.unix_micros("received_at")), "ts_ms", "_arr", "log_id",
                             delay_ms)
    rows = _page_stats(recs, _marked_records(first_marks(applog.records(raw, dedupe=False))))
    end_ms = (F.floor(F.unix_millis("ts") / F.lit(size_s * 1000)) + 1) * (size_s * 1000)
    return window_visitor_stats(rows.where(F.col("wm_ms").isNull() | (end_ms > F.col("wm_ms"))), size_s)
