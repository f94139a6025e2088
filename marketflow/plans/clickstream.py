"""Clickstream and traffic reports over visit actions, ad clicks and behaviour.

Every report is one pass of scan -> explode/filter -> partial aggregate ->
exchange -> final aggregate, with per-group top-k done by ranking windows that
Spark turns into a group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.operators.patterns import Step, match_pattern


def _first_n_ranked(df: DataFrame, order, n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based rank (a global top-k)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def _top_per_group(df: DataFrame, keys, order, n: int, rank_name: str = "rank") -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= n)


def category_events(actions: DataFrame) -> DataFrame:
    """(category_id, kind) per counted action: click, else order, else payment.

    One explode covers the three kinds, so the actions are scanned once.
    """
    click = F.array(F.struct(F.col("click_category_id").alias("category_id"), F.lit("click").alias("kind")))
    order = F.transform("order_category_ids", lambda c: F.struct(c.alias("category_id"), F.lit("order").alias("kind")))
    pay = F.transform("pay_category_ids", lambda c: F.struct(c.alias("category_id"), F.lit("pay").alias("kind")))
    ev = (F.when(F.col("click_category_id").isNotNull(), click)
          .when(F.col("order_category_ids").isNotNull(), order)
          .when(F.col("pay_category_ids").isNotNull(), pay))
    return (actions.select(F.explode(ev).alias("e")).select("e.*")
            .where(F.col("category_id").isNotNull()))


def category_counts(actions: DataFrame) -> DataFrame:
    return (category_events(actions).groupBy("category_id")
            .agg(F.count_if(F.col("kind") == "click").alias("click_count"),
                 F.count_if(F.col("kind") == "order").alias("order_count"),
                 F.count_if(F.col("kind") == "pay").alias("pay_count")))


def top_categories(actions: DataFrame, k: int = 10) -> DataFrame:
    """The k categories with most clicks, then orders, then payments."""
    order = [F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"), F.asc("category_id")]
    top = _first_n_ranked(category_counts(actions), order, k)
    return top.select("rank", "category_id", "click_count", "order_count", "pay_count")


def top_sessions_per_category(actions: DataFrame, k: int = 10, n: int = 10) -> DataFrame:
    """For each top-k category, the n sessions that clicked it most."""
    cats = top_categories(actions, k).select("category_id")
    clicks = (actions.where(F.col("click_category_id").isNotNull())
              .select(F.col("click_category_id").alias("category_id"), "session_id")
              # k rows by construction: safe to broadcast.
              .join(F.broadcast(cats), "category_id", "left_semi")
              .groupBy("category_id", "session_id").agg(F.count(F.lit(1)).alias("clicks")))
    ranked = _top_per_group(clicks, ["category_id"], [F.desc("clicks"), F.asc("session_id")], n)
    return ranked.select("category_id", "rank", "session_id", "clicks")


def page_conversion(actions: DataFrame, path: tuple[int, ...] = (1, 2, 3, 4, 5, 6, 7)) -> DataFrame:
    """Single-step conversion rates along a page path.

    transitions counts adjacent (p, q) action pairs inside a session; views
    counts all actions on p.  Steps without a transition are omitted.
    """
    from marketflow.operators.positions import neighbour, with_positions

    steps = [(path[i], path[i + 1]) for i in range(len(path) - 1)]
    # Positions per session (time-bucketed for a session with an outsized share of
    # actions); the next action is an equi-join on (session, position + 1).
    acts = actions.select("session_id", "page_id", "action_time",
                          F.coalesce(F.unix_millis("action_time"), F.lit(0)).alias("t_ms"))
    p = with_positions(acts, "session_id", "t_ms", [F.col("action_time"), F.col("page_id")])
    nxt = neighbour(p, "session_id", -1, ["page_id"], "next_").select(
        "session_id", "page_id", F.col("next_page_id").alias("next_page"))
    pair_ok = F.lit(False)
    for p, q in steps:
        pair_ok = pair_ok | ((F.col("page_id") == p) & (F.col("next_page") == q))
    transitions = (nxt.where(pair_ok).groupBy(F.col("page_id").alias("from_page"), F.col("next_page").alias("to_page"))
                   .agg(F.count(F.lit(1)).alias("transitions")))
    sources = [p for p, _ in steps]
    views = (actions.where(F.col("page_id").isin(*sources)).groupBy(F.col("page_id").alias("from_page"))
             .agg(F.count(F.lit(1)).alias("views")))
    return (transitions.join(views, "from_page")
            .select("from_page", "to_page", "transitions", "views",
                    (F.lit(100.0) * F.col("transitions") / F.col("views")).alias("rate")))


def share_remark(city_counts: DataFrame, keys: list[str], label: str, count: str,
                 top: int = 2, other: str = "other") -> DataFrame:
    """Per group of ``keys``: 'A 50%,B 30%,other 20%' from per-label counts.

    The ``top`` labels with most counts (ties by label) get floored shares of
    the group total; a remainder entry follows only when more labels exist.
    """
    w = Window.partitionBy(*keys).orderBy(F.desc(count), F.asc(label))
    wall = Window.partitionBy(*keys)
    c = (city_counts.withColumn("rn", F.row_number().over(w))
         .withColumn("total", F.sum(count).over(wall))
         .withColumn("labels", F.count(F.lit(1)).over(wall))
         .where(F.col("rn") <= top)
         .withColumn("pct", F.floor(F.lit(100) * F.col(count) / F.col("total")).cast("long")))
    g = c.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("rn", F.concat_ws(" ", label, F.concat(F.col("pct").cast("string"), F.lit("%"))).alias("t")))).alias("parts"),
        F.sum("pct").alias("shown"), F.max("labels").alias("labels"))
    text = F.array_join(F.transform("parts", lambda p: p["t"]), ",")
    rest = F.concat(F.lit("," + other + " "), (F.lit(100) - F.col("shown")).cast("string"), F.lit("%"))
    return g.select(*keys, F.when(F.col("labels") > top, F.concat(text, rest)).otherwise(text).alias("remark"))


def area_top_products(actions: DataFrame, cities: DataFrame, products: DataFrame, n: int = 3,
                      descending: bool = True) -> DataFrame:
    """Most clicked products per area (rank with ties <= n) and a city remark.

    ``products`` is (product_id, product_name); ``cities`` is the small fixed
    city table (city_id, city_name, area) and is broadcast.
    """
    clicks = (actions.where(F.col("click_product_id").isNotNull())
              .select("click_product_id", "city_id")
              .join(F.broadcast(cities.select("city_id", "city_name", "area")), "city_id")
              .join(products.where(F.col("product_name").isNotNull()).withColumnRenamed("product_id", "click_product_id"), "click_product_id")
              .where(F.col("area").isNotNull()))
    per_city = clicks.groupBy("area", "product_name", "city_name").agg(F.count(F.lit(1)).alias("clicks"))
    groups = per_city.groupBy("area", "product_name").agg(F.sum("clicks").alias("clicks"))
    order = F.desc("clicks") if descending else F.asc("clicks")
    ranked = groups.withColumn("rank", F.rank().over(Window.partitionBy("area").orderBy(order)).cast("int")).where(F.col("rank") <= n)
    remarks = share_remark(per_city.join(ranked.select("area", "product_name"), ["area", "product_name"], "left_semi"),
                           ["area", "product_name"], "city_name", "clicks")
    return (ranked.join(remarks, ["area", "product_name"])
            .select("area", "product_name", "clicks", "rank", F.col("remark").alias("city_remark")))


def top_ads_per_province(clicks: DataFrame, n: int = 3) -> DataFrame:
    """The n most clicked ads of each province; ties broken by ad id."""
    counts = clicks.groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    ranked = _top_per_group(counts, ["province"], [F.desc("clicks"), F.asc("ad_id")], n)
    return ranked.select("province", "rank", "ad_id", "clicks")


def ad_clicks_by_province(clicks: DataFrame) -> DataFrame:
    """Click count per (province, ad); works on batches and streams alike."""
    return clicks.groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


def salted_user_clicks(clicks: DataFrame) -> DataFrame:
    """Exact clicks and distinct ads per user, safe for a dominating user.

    Stage one groups by (user, ad): map-side partial aggregation folds the
    bot's millions of rows into one row per ad before any shuffle.  Stage two
    sums those per user, so the hot key carries at most one row per ad.
    """
    per_ad = clicks.groupBy("user_id", "ad_id").agg(F.count(F.lit(1)).alias("n"))
    return per_ad.groupBy("user_id").agg(F.sum("n").alias("clicks"), F.count(F.lit(1)).alias("ads"))


def channel_behavior_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("channel", "behavior").agg(F.count(F.lit(1)).alias("ct"))


def page_view_count(events: DataFrame) -> DataFrame:
    return events.where(F.col("behavior") == "pv").agg(F.count(F.lit(1)).alias("pv"))


def unique_visitor_count(events: DataFrame) -> DataFrame:
    """Exact distinct users with a page view (distinct first, then count)."""
    users = events.where(F.col("behavior") == "pv").select("user_id").distinct()
    return users.agg(F.count(F.lit(1)).alias("uv"))


def keyword_words(actions: DataFrame) -> DataFrame:
    """Lower-cased words of search keywords split on any Unicode white space."""
    words = F.split(F.lower(F.col("search_keyword")), r"(?U)\s+", -1)
    return (actions.where(F.col("search_keyword").isNotNull() & F.col("city_id").isNotNull())
            .select("city_id", F.explode(words).alias("word")).where(F.col("word") != ""))


def top_words_per_city(actions: DataFrame, k: int = 3) -> DataFrame:
    counts = keyword_words(actions).groupBy("city_id", "word").agg(F.count(F.lit(1)).alias("count"))
    ranked = _top_per_group(counts, ["city_id"], [F.desc("count"), F.asc("word")], k)
    return ranked.select("city_id", "rank", "word", "count")


def word_count(df: DataFrame, col: str, sep: str = " ", prefix: str | None = None) -> DataFrame:
    """Case-sensitive count of non-empty pieces of ``col`` split on ``sep``."""
    words = df.where(F.col(col).isNotNull()).select(F.explode(F.split(F.col(col), _literal_pattern(sep), -1)).alias("word"))
    words = words.where(F.col("word") != "")
    if prefix:
        words = words.where(F.col("word").startswith(prefix))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def _literal_pattern(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def sample_rows(df: DataFrame, fraction: float = 0.1, with_replacement: bool = False, seed: int = 42) -> DataFrame:
    """A Bernoulli (or Poisson, with replacement) sample; the seed fixes it."""
    return df.sample(withReplacement=with_replacement, fraction=fraction, seed=seed)


def hot_items(behavior: DataFrame, size_s: int = 3600, slide_s: int = 300, n: int = 3) -> DataFrame:
    """The ``n`` most viewed items of every sliding window; equal views rank by item_id.

    Views are counted per slide-long pane first, and panes, not views, go to the windows that hold them.
    """
    pane = (F.floor(F.col("ts") / slide_s) * slide_s).alias("pane")
    counted = behavior.where(F.col("behavior") == "pv").groupBy(pane, "item_id").agg(F.count("*").alias("views"))
    starts = F.sequence(F.col("pane") - (size_s - slide_s), F.col("pane"), F.lit(slide_s))
    per = counted.select(F.explode(starts).alias("start"), "item_id", "views").groupBy("start", "item_id").agg(F.sum("views").alias("views"))
    rank = F.row_number().over(Window.partitionBy("start").orderBy(F.desc("views"), "item_id")).cast("int")
    return per.withColumn("rank", rank).where(F.col("rank") <= n).select(
        F.timestamp_seconds("start").alias("window_start"), F.timestamp_seconds(F.col("start") + size_s).alias("window_end"), "rank", "item_id", "views")


def considered_orders(actions: DataFrame, minutes: int = 15) -> DataFrame:
    """Two to four successive clicks of a category, then an order of it in the same session, begun less than ``minutes`` before.

    Repeated lines are one action. Every such sequence is reported, so clicks and orders stand in several.
    """
    seen = actions.distinct().withColumn("second", F.unix_seconds("action_time"))
    clicks = seen.select("session_id", F.col("click_category_id").alias("category_id"), "second", F.lit(True).alias("click"))
    ordered = F.explode(F.array_distinct("order_category_ids")).alias("category_id")
    events = clicks.union(seen.select("session_id", ordered, "second", F.lit(False)))
    # At the same second an order comes first, so it never counts as later than a click.
    found = match_pattern(events, ["session_id", "category_id"], "second", [
        Step("clicks", F.col("click"), least=2, most=4), Step("order", ~F.col("click"), after="any")], 60 * minutes, [F.col("click")])
    return found.select("session_id", "category_id", F.timestamp_seconds("clicks_first").alias("first_click"),
                        F.timestamp_seconds("clicks_last").alias("last_click"), F.col("clicks_n").cast("long").alias("clicks"),
                        F.timestamp_seconds("order_first").alias("order_time"))
