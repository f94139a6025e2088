"""Generic operators on small hand-built inputs with hand-derived answers."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketflow.functions import columns as colfn
from marketflow.functions import udfs
from marketflow.operators import relational as rel
from marketflow.operators import running, sequences, windows
from marketflow.plans import devices
from marketflow.plans.clickstream import share_remark
from marketflow.sources import files

# Water level readings as (second, value): s1 has (1,10) (2,20) (4,40) (5,50); s2 has (3,30) (6,60).
LEVELS = [("s1", 1000, 10), ("s1", 2000, 20), ("s1", 4000, 40), ("s1", 5000, 50), ("s2", 3000, 30), ("s2", 6000, 60)]


@pytest.fixture(scope="module")
def levels(spark):
    return spark.createDataFrame(LEVELS, "id string, ts long, vc int")


def _set(df, cols=None):
    return sorted(tuple(r[c] for c in (cols or df.columns)) for r in df.collect())


def test_tumbling_three_seconds(levels):
    out = windows.tumbling_window(levels, "id", "ts", 3, [F.sum("vc").alias("s")])
    got = _set(out.select("id", F.unix_seconds("window_start").alias("w"), "s"))
    assert got == [("s1", 0, 30), ("s1", 3, 90), ("s2", 3, 30), ("s2", 6, 60)]


def test_sliding_panes_three_by_two(levels):
    out = windows.sliding_level_stats(levels, "id", "ts", 3, 2)
    got = _set(out.select("id", F.unix_seconds("window_start").alias("w"), "vc_sum"))
    assert got == [("s1", 0, 30), ("s1", 2, 60), ("s1", 4, 90), ("s2", 2, 30), ("s2", 4, 60), ("s2", 6, 60)]


def test_session_gap_two_seconds(levels):
    out = windows.session_windows(levels, "id", "ts", 2, [F.sum("vc").alias("s")])
    got = _set(out.select("id", F.unix_seconds("session_start").alias("a"), F.unix_seconds("session_end").alias("b"), "s"))
    assert got == [("s1", 1, 7, 120), ("s2", 3, 5, 30), ("s2", 6, 8, 60)]


def test_count_window_and_jump(levels):
    order = [F.col("ts")]
    assert _set(windows.count_tumbling(levels, "id", order, 2).select("id", "vc_sum")) == [("s1", 30), ("s1", 90), ("s2", 90)]
    jumps = running.jump_alerts(levels, "id", order, "vc", 10)
    assert _set(jumps.select("id", (F.col("ts") / 1000).cast("int").alias("t"))) == [("s1", 4), ("s2", 3), ("s2", 6)]


def test_sequences_small_case(spark):
    # A at seconds 1, 2, 4, 7 and B at 3, 5, 6.
    rows = [("k", t, 70 if t in (1, 2, 4, 7) else 10) for t in range(1, 8)]
    df = spark.createDataFrame(rows, "id string, ts long, vc int")
    order, rev = [F.col("ts")], [F.col("ts").desc()]
    a, b = F.col("vc") >= 60, F.col("vc") < 30
    assert _set(sequences.sequence_next(df, "id", order, a, b).select("a_ts", "b_ts")) == [(2, 3), (4, 5)]
    assert _set(sequences.sequence_followed_by(df, "id", rev, a, b).select("a_ts", "b_ts")) == [(1, 3), (2, 3), (4, 5)]
    assert _set(sequences.sequence_group(df, "id", order, a, b).select("t1", "t2", "t3", "t4")) == [(2, 3, 4, 5)]
    assert _set(sequences.sequence_repeat(df, "id", order, a).select("first_ts", "second_ts")) == [(1, 2), (2, 4), (4, 7)]


def test_top_two_and_udaf(levels):
    assert _set(running.top_two(levels, "id", "vc").select("id", "vc")) == [("s1", 40), ("s1", 50), ("s2", 30), ("s2", 60)]
    assert _set(udfs.udaf_average(levels, "id", "vc")) == [("s1", 30.0), ("s2", 45.0)]


def test_filters_and_tags(spark):
    df = spark.createDataFrame([("1 2 3",), ("a b",), ("9x",), ("Zed",), ("-",)], "value string")
    assert _set(rel.filter_by_field_count(df, "value", 3)) == [("1 2 3",)]
    assert _set(rel.tag_by_first_char(df, "value").select("value", "tag")) == [
        ("-", None), ("1 2 3", "number"), ("9x", "number"), ("Zed", "letter"), ("a b", "letter")]
    parts = rel.split_stream(df, {"digits": F.col("value").rlike("^[0-9]"), "all": F.lit(True)})
    assert parts["digits"].count() == 2 and parts["all"].count() == 5


def test_joins_and_cogroup(spark):
    facts = spark.createDataFrame([(1, "p1", 3), (2, "p2", 4), (3, "p9", 5)], "id int, pid string, amount int")
    dim = spark.createDataFrame([("p1", "apple"), ("p2", "pear"), ("p2", "pear")], "pid string, pname string")
    for j in (rel.shuffle_left_join, rel.broadcast_left_join):
        assert _set(j(facts, dim, "pid").select("id", "pname")) == [(1, "apple"), (2, "pear"), (3, None)]
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    b = spark.createDataFrame([(2, "z"), (3, "w")], "k int, v string")
    cg = {r.k: (r.a, r.b) for r in rel.cogroup("k", a=(a, "v"), b=(b, "v")).collect()}
    assert cg == {1: (["x"], []), 2: (["y"], ["z"]), 3: ([], ["w"])}


def test_set_operations_keep_repeats(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "b"), (3, "c")], "x int, y string")
    b = spark.createDataFrame([(1, None), (3, "c")], "x int, y string")
    assert _set(rel.subtract_rows(a, b)) == [(2, "b")]
    assert _set(rel.intersect_rows(a, b)) == [(1, None), (3, "c")]
    assert rel.union_all(a, b).count() == 6


def test_zip_by_position(spark):
    a = spark.createDataFrame([(i,) for i in range(50)], "x int")
    b = spark.createDataFrame([(100 + i,) for i in range(50)], "y int")
    z = rel.zip_by_position(a, b, ["x"], ["y"])
    assert all(r.b.y == r.a.x + 100 for r in z.collect()) and z.count() == 50


def test_aggregates(spark):
    df = spark.createDataFrame([("a", 0, 5), ("a", 0, 7), ("a", 1, 5), ("b", 0, 6), ("b", 1, 7)], "k string, p int, v int")
    assert _set(rel.sum_of_group_maxima(df, "k", "p", "v")) == [("a", 12), ("b", 13)]
    lines = spark.createDataFrame([("x y x", 2), ("y", 5)], "t string, w int")
    assert [tuple(r) for r in rel.weighted_word_count(lines, "t", "w").collect()] == [("y", 7), ("x", 4)]
    traffic = spark.createDataFrame([("1\t137\t1.1.1.1\tsite\t10\t20\t200",), ("2\t137\t2.2.2.2\t30\t40\t200",)], "line string")
    assert _set(rel.traffic_totals(traffic)) == [("137", 40, 60, 100)]


def test_best_scores_and_new_per_day(spark):
    g = spark.createDataFrame([("Mike", "m", 91), ("Mike", "e", 90), ("Rain", "m", 98), ("Ben", "m", 99),
                               ("Ben", "e", 96), ("Ben", "p", 80)], "student string, course string, grade int")
    assert _set(rel.best_scores(g)) == [("Ben", 3, 99, 96), ("Mike", 2, 91, 90), ("Rain", 1, 98, None)]
    d = spark.createDataFrame([("u1", "01"), ("u2", "01"), ("u1", "02"), ("u3", "02"), ("u2", "03")], "u string, d string")
    assert _set(rel.new_per_day(d, "u", "d")) == [("01", 2), ("02", 1), ("03", 0)]


def test_columns_and_maps(spark):
    df = spark.createDataFrame([([3, 1, 2], [2, 5], {"a": 1}, {"a": 2, "b": 3}, '["x", {"k": 1}]')],
                               "a array<int>, b array<int>, m1 map<string,int>, m2 map<string,int>, j string")
    r = colfn.derive_array_columns(df, "a", "b").collect()[0]
    assert (r["sum"], r["product"], r["sorted"], r["diff"], r["fold_left"], r["fold_right"]) == (6, 6, [1, 2, 3], [3, 1], "312", "213")
    assert colfn.merge_count_maps(df, "m1", "m2").collect()[0]["merged"] == {"a": 3, "b": 3}
    assert [r.item for r in colfn.explode_json_array(df, "j").collect()] == ["x", '{"k":1}']
    share = spark.createDataFrame([("g", "A", 5), ("g", "B", 3), ("g", "C", 2)], "g string, city string, n long")
    assert share_remark(share, ["g"], "city", "n").collect()[0]["remark"] == "A 50%,B 30%,other 20%"


def test_sql_functions(spark):
    udfs.register(spark)
    spark.createDataFrame([("ab_cd",)], "s string").createOrReplaceTempView("udf_input")
    r = spark.sql("SELECT name_prefix(s) AS p, text_length(s) AS n FROM udf_input").collect()[0]
    assert (r.p, r.n) == ("name:ab_cd", 5)
    toks = spark.sql("SELECT t.token FROM udf_input, LATERAL split_tokens(s) t").collect()
    assert [t.token for t in toks] == ["ab", "cd"]


def test_map_partitions_sees_partition_ids(spark):
    import pandas as pd

    def fn(pid, batches):
        n = sum(len(b) for b in batches)
        yield pd.DataFrame({"pid": [pid], "n": [n]})

    df = spark.range(100).repartition(4)
    out = udfs.map_partitions(df, fn, "pid int, n long").collect()
    assert sum(r.n for r in out) == 100 and {r.pid for r in out} == {0, 1, 2, 3}


def test_coupon_alerts_keep_the_last_quiet_window_of_each_minute(spark):
    """Made-up events: three accounts on one device, a click that ends the alerts, copies and nulls."""
    took = [("m", 600_000, "a", "i1"), ("m", 601_000, "b", None), ("m", 700_000, "c", "i2"), ("m", 700_000, "c", "i2"), ("m", 640_000, None, "i3"),
            (None, 600_000, "a", "i1"), ("two", 600_000, "a", "i1"), ("two", 600_000, "b", "i1")]
    rows = [("event", mid, ts, uid, "coupon", item) for mid, ts, uid, item in took]
    rows += [("event", "m", 800_000, "a", "clickItem", "i9"), ("event", "m", 750_000, "a", None, None), ("startup", "m", 600_000, "d", "coupon", "i1")]
    alerts = devices.coupon_abuse_alerts(spark.createDataFrame(rows, "log_type string, mid string, ts long, uid string, evid string, itemid string"))
    got = {(r.mid, r.m): (r.s, r.e, r.users, r["items"], r.events) for r in alerts.select(
        "mid", "users", "items", "events", *(F.unix_seconds(c).alias(n) for c, n in (("alert_minute", "m"), ("window_start", "s"), ("window_end", "e")))).collect()}
    full = ["a", "b", "c"], ["i1", "i2", "i3"], ["coupon"]
    assert got == {("m", 660): (415, 715, *full), ("m", 720): (475, 775, *full), ("m", 780): (500, 800, *full)}
    plan = alerts._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Exchange hashpartitioning") == 2


def test_file_sources_and_sinks(spark):
    d = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(d, "a.txt"), "w") as f:
        f.write("x,1\ny,2\n")
    lines = files.read_text_lines(spark, os.path.join(d, "a.txt"))
    assert _set(lines) == [("x,1", "a.txt"), ("y,2", "a.txt")]
    typed = files.read_delimited(spark, os.path.join(d, "a.txt"), "k string, v int")
    files.write_files(typed, os.path.join(d, "out_json"), fmt="json")
    assert _set(files.read_json(spark, os.path.join(d, "out_json"), "k string, v int")) == [("x", 1), ("y", 2)]
    files.topic_write(typed, os.path.join(d, "topics"), topic_col=None, topic="kv")
    msgs = spark.read.parquet(os.path.join(d, "topics"))
    assert _set(files.topic_decode(msgs, "kv", "k string, v int")) == [("x", 1), ("y", 2)]
    view = files.catalog_query(spark, "SELECT sum(v) AS s FROM kv_rows", kv_rows=typed)
    assert view.collect()[0].s == 3


def test_daily_sink_is_idempotent(spark):
    d = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(d, "docs")
    docs = spark.createDataFrame([(1, "2026-03-04", "a"), (2, "2026-03-04", "b"), (None, "2026-03-05", "n")],
                                 "id int, day string, body string")
    files.daily_document_sink(spark, docs, path, "id", "day")
    again = spark.createDataFrame([(2, "2026-03-04", "b2"), (None, "2026-03-05", "n2")], "id int, day string, body string")
    stored = spark.read.parquet(path)
    files.daily_document_sink(spark, again, path, "id", "day", existing=stored)
    got = Counter(map(tuple, spark.read.parquet(path).select("id", "day", "body").collect()))
    d4, d5 = dt.date(2026, 3, 4), dt.date(2026, 3, 5)
    assert got == Counter([(1, d4, "a"), (2, d4, "b2"), (None, d5, "n"), (None, d5, "n2")])


def test_upsert_log_latest_wins(spark):
    d = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(d, "users")
    files.keyed_upsert(spark.createDataFrame([(1, "a", 10)], "id int, name string, ts long"), path, 0)
    files.keyed_upsert(spark.createDataFrame([(1, "b", 20), (2, "c", 5)], "id int, name string, ts long"), path, 1)
    files.keyed_upsert(spark.createDataFrame([(1, "b", 20), (2, "c", 5)], "id int, name string, ts long"), path, 1)
    cur = files.latest_per_key(spark.read.parquet(path), ["id"], ["ts", "batch_id"])
    assert _set(cur.select("id", "name")) == [(1, "b"), (2, "c")]
    assert spark.read.parquet(path).count() == 3


def test_bucket_size_does_not_change_answers(spark):
    from marketflow.operators.positions import neighbour, with_positions
    from tests.compare import data_dir

    df = spark.read.parquet(f"{data_dir()}/sensor_readings.parquet")
    order = [F.col("ts"), F.col("vc").asc_nulls_first()]
    sums = {"s": F.col("vc").cast("long")}

    def run(bucket_ms):
        p = with_positions(df, "id", "ts", order, sums=sums, bucket_ms=bucket_ms)
        return Counter(map(tuple, neighbour(p, "id", 1, ["s"], "p_").select("id", "ts", "vc", "pos", "s", "p_s").collect()))
    assert run(60_000) == run(10**13)
    top_split = running.running_top_n(df, "id", order, "ts", "vc", bucket_ms=60_000)
    top_whole = running.running_top_n(df, "id", order, "ts", "vc", bucket_ms=10**13)
    assert Counter((r.id, r.ts, r.vc, tuple(r.top3)) for r in top_split.collect()) == \
        Counter((r.id, r.ts, r.vc, tuple(r.top3)) for r in top_whole.collect())
    rise_split = running.rising_alerts(df, "id", order, "ts", "vc", 5000, bucket_ms=60_000)
    rise_whole = running.rising_alerts(df, "id", order, "ts", "vc", 5000, bucket_ms=10**13)
    assert Counter(map(tuple, rise_split.collect())) == Counter(map(tuple, rise_whole.collect()))


def test_nameless_products_take_no_rank(spark):
    from marketflow.plans.clickstream import area_top_products

    clicks = spark.createDataFrame([(1, 1)] * 3 + [(2, 1)] * 2 + [(3, 1)], "click_product_id long, city_id long")
    cities = spark.createDataFrame([(1, "Here", "North")], "city_id long, city_name string, area string")
    products = spark.createDataFrame([(1, None), (2, "b"), (3, "c")], "product_id long, product_name string")
    got = area_top_products(clicks, cities, products).select("product_name", "clicks", "rank")
    assert _set(got) == [("b", 2, 1), ("c", 1, 2)]


def test_sessions_of_repeated_readings_hold_under_shuffled_joins(spark):
    from marketflow.operators.windows import interval_islands

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        spans = [("s", t * 1000, t * 1000 + 5000) for t in (0, 0, 0, 9, 9, 14, 14, 30, 30, 30)]
        got = interval_islands(spark.createDataFrame(spans, "k string, a long, b long").repartition(7), "k", "a", "b")
        assert sorted((r.a // 1000, r.island) for r in got.collect()) == [(0, 1)] * 3 + [(9, 2)] * 2 + [(14, 2)] * 2 + [(30, 3)] * 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10485760")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_guessed_logins(spark):
    from marketflow.plans.payments import guessed_logins

    rows = [(1, "x", "fail", 0), (1, "x", "fail", 50), (1, "x", "fail", 70), (1, "y", "success", 100), (1, "y", "success", 101),
            (2, "x", "fail", 10), (2, "x", "success", 11), (3, "x", "fail", 5), (3, "x", "fail", 6), (3, "z", "success", 70)]
    got = guessed_logins(spark.createDataFrame(rows, "user_id long, ip string, event_type string, event_time long"))
    assert _set(got) == [(1, 100, "y", 2, 50)]
