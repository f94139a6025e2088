"""Jobs without a SQL statement, checked against direct Python restatements."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pandas as pd
import pytest
from marketflow.jobs import applog, reports, sensors, warehouse
from tests.compare import data_dir

ROOT = None


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def readings(spark, root):
    df = spark.read.parquet(f"{root}/sensor_readings.parquet").toPandas()
    df["vc_key"] = df["vc"].fillna(-10**9)
    return df.sort_values(["id", "ts", "vc_key"], kind="stable")


def _by_station(readings, nonnull=True):
    for sid, g in readings.groupby("id", sort=False):
        rows = g[g["vc"].notna()] if nonnull else g
        yield sid, [(int(t), None if pd.isna(v) else int(v)) for t, v in zip(rows["ts"], rows["vc"])]


def test_rising_alert_matches_timer_machine(spark, root, readings):
    want = Counter()
    for sid, rows in _by_station(readings):
        last, timer, armed = 0, None, None
        for ts, vc in rows:
            if timer is not None and timer <= ts:
                want[(sid, armed, timer)] += 1
                timer = armed = None
            if vc > last and timer is None:
                timer, armed = ts + 5000, ts
            elif vc <= last:
                timer = armed = None
            last = vc
        if timer is not None:
            want[(sid, armed, timer)] += 1
    got = Counter(tuple(r) for r in sensors.rising_alert(spark, root).collect())
    assert got and got == want


def test_running_top_n_heap(spark, root, readings):
    want = Counter()
    for sid, rows in _by_station(readings):
        seen = []
        for ts, vc in rows:
            seen.append(vc)
            want[(sid, ts, vc, tuple(sorted(seen, reverse=True)[:3]))] += 1
    got = Counter((r.id, r.ts, r.vc, tuple(r.top3)) for r in sensors.running_top_n(spark, root).collect())
    assert got == want


def _high(v):
    return v is not None and v >= 60


def _low(v):
    return v is not None and v < 30


def test_sequence_greedy(spark, root, readings):
    want = Counter()
    for sid, rows in _by_station(readings, nonnull=False):
        for i in range(len(rows)):
            n = 0
            while n < 3 and i + n < len(rows) and _high(rows[i + n][1]):
                n += 1
            if n >= 2 and i + n < len(rows) and _low(rows[i + n][1]):
                want[(sid, rows[i][0], rows[i + n - 1][0], n, rows[i + n][0])] += 1
    got = Counter(tuple(r) for r in sensors.sequence_greedy(spark, root).collect())
    assert got == want


def test_sequence_optional(spark, root, readings):
    want = Counter()
    for sid, rows in _by_station(readings, nonnull=False):
        highs = []
        for ts, vc in rows:
            if _low(vc):
                want[(sid, ts, None, None)] += 1
                for a, b in zip(highs, highs[1:]):
                    want[(sid, ts, a, b)] += 1
                highs = []
            elif _high(vc):
                highs.append(ts)
    got = Counter(tuple(r) for r in sensors.sequence_optional(spark, root).collect())
    assert got == want


def test_sequence_until(spark, root, readings):
    want = Counter()
    for sid, rows in _by_station(readings, nonnull=False):
        highs = []
        for ts, vc in rows:
            if _low(vc):
                if len(highs) >= 2:
                    want[(sid, highs[0], highs[-1], len(highs), ts)] += 1
                highs = []
            elif _high(vc):
                highs.append(ts)
    got = Counter(tuple(r) for r in sensors.sequence_until(spark, root).collect())
    assert got == want


def test_coupon_abuse_alerts_windows(spark, root):
    ev = spark.read.parquet(f"{root}/device_log.parquet").where("log_type = 'event'").toPandas()
    per_mid = defaultdict(list)
    for r in ev.itertuples():
        per_mid[r.mid].append(r)
    best = {}
    for mid, rows in per_mid.items():
        starts = set()
        for r in rows:
            first = (r.ts // 5000) * 5000 - 295_000
            starts.update(range(first, (r.ts // 5000) * 5000 + 1, 5000))
        for s in starts:
            inside = [r for r in rows if s <= r.ts < s + 300_000]
            users = sorted({r.uid for r in inside if r.evid == "coupon" and r.uid is not None})
            if len(users) >= 3 and not any(r.evid == "clickItem" for r in inside):
                end = s + 300_000
                minute = end // 60_000
                if (mid, minute) not in best or best[(mid, minute)][0] < end:
                    items = sorted({r.itemid for r in inside if r.evid == "coupon" and r.itemid is not None})
                    events = sorted({r.evid for r in inside})
                    best[(mid, minute)] = (end, s, tuple(users), tuple(items), tuple(events))
    want = {k: v for k, v in best.items()}
    got = {}
    for r in warehouse.coupon_abuse_alerts(spark, root).collect():
        end = int(r.window_end.timestamp() * 1000)
        got[(r.mid, int(r.alert_minute.timestamp()) // 60)] = (
            end, int(r.window_start.timestamp() * 1000), tuple(r.users), tuple(r.items), tuple(r.events))
    assert got == want


def test_daily_active_devices_carry_first_launch(spark, root):
    launches = spark.read.parquet(f"{root}/device_log.parquet").where("log_type = 'startup'").toPandas()
    launches["dt"] = pd.to_datetime(launches["ts"], unit="ms").dt.date
    got = warehouse.daily_active_devices(spark, root).toPandas()
    assert len(got) == launches.groupby(["mid", "dt"]).ngroups
    for r in got.itertuples():
        day = launches[(launches.mid == r.mid) & (launches.dt == r.dt)]
        first = day.ts.min()
        assert int(r.first_ts.timestamp() * 1000) == first
        assert r.launches == len(day)
        assert r.log_hour == f"{(first // 3_600_000) % 24:02d}"
        cand = day[day.ts == first]
        assert any((u == r.uid or (u is None and r.uid is None)) and (c == r.ch or (c is None and r.ch is None))
                   for u, c in zip(cand.uid, cand.ch))


def test_sample_is_a_stable_subset_of_the_right_size(spark, root):
    lines = Counter(r.line for r in spark.read.parquet(f"{root}/visit_actions.parquet").collect())
    n = sum(lines.values())
    first = Counter(r.line for r in reports.sample_visit_actions(spark, root).collect())
    again = Counter(r.line for r in reports.sample_visit_actions(spark, root).collect())
    k = sum(first.values())
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
    assert all(first[line] <= lines[line] for line in first)
    assert first == again


def test_per_batch_word_count_sums_to_all_tokens(spark, root):
    got = applog.per_batch_word_count(spark, root).collect()
    tokens = applog.segment_keywords(spark, root).count()
    assert sum(r["count"] for r in got) == tokens
