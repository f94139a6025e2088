"""The latest-earlier-state join and the search credit against plain Python on invented rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest


def test_switch_value_of_each_event(spark):
    from marketflow.operators.asof import asof_switch

    rng = random.Random(5)
    control = [(rng.randint(0, 50), rng.choice("012")) for _ in range(20)] + [(60, None), (None, "1")]
    events = [("a", rng.randint(-5, 70)) for _ in range(80)] + [("a", None), ("b", 3), ("b", 3)]
    got = asof_switch(spark.createDataFrame(events, "id string, ts long"), spark.createDataFrame(control, "ts long, value string"),
                      bucket_ms=10, spread=4)
    known = [(at, value or "") for at, value in control if at is not None]
    want = [(k, t, max((c for c in known if t is not None and c[0] <= t), default=(0, ""))[1] or None) for k, t in events]
    assert Counter(map(tuple, got.collect())) == Counter(want)
