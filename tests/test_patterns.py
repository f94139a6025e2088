"""The pattern matcher against a plain search through random event sequences."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketflow.operators.patterns import Step, match_pattern

PATTERNS = {
    "directly next": [("x", "a", "first", 1, 1, False), ("y", "b", "next", 1, 1, False)],
    "first later": [("x", "a", "first", 1, 1, False), ("y", "b", "first", 1, 1, False), ("z", "a", "first", 1, 1, False)],
    "every later": [("x", "a", "first", 2, 3, False), ("y", "b", "any", 1, 1, False)],
    "adjacent loop": [("x", "a", "first", 2, 4, True), ("y", "b", "next", 1, 2, False), ("z", "c", "any", 1, 1, False)],
    "one step": [("x", "c", "first", 3, 3, False)],
}


def search(events, pattern, within):
    """All matches of one key's ordered (time, kind) events by trying every continuation."""
    found = []

    def go_on(step, at, begun, told):
        if step == len(pattern):
            found.append(told)
            return
        _, kind, after, least, most, adjacent = pattern[step]
        hits = [i for i, (_, k) in enumerate(events) if k == kind]
        later = [i for i in hits if i > at]
        starts = later if step == 0 or after == "any" else later[:1] if after == "first" else [i for i in later if i == at + 1]
        for start in starts:
            for n in range(least, most + 1):
                run = hits[hits.index(start):][:n]
                if len(run) < n or adjacent and run[-1] - start != n - 1:
                    continue
                first = events[start][0] if begun is None else begun
                if events[run[-1]][0] - first < within:
                    go_on(step + 1, run[-1], first, told + (events[start][0], events[run[-1]][0], n))

    go_on(0, -1, None, ())
    return found


@pytest.mark.parametrize("name", PATTERNS)
@pytest.mark.parametrize("within", [7, 1000])
def test_matches_equal_a_plain_search(spark, name, within):
    rng = random.Random(name + str(within))
    rows = [(key, t, rng.choice("aabbcc")) for key in "pqrs" for t in sorted(rng.sample(range(-20, 60), 50))]
    want = Counter((key, *m) for key in "pqrs" for m in search([r[1:] for r in rows if r[0] == key], PATTERNS[name], within))
    rng.shuffle(rows)
    events = spark.createDataFrame(rows + [(None, 1, "a"), (None, 2, "b"), ("p", None, "a")], "key string, at long, kind string")
    steps = [Step(n, F.col("kind") == k, *rest) for n, k, *rest in PATTERNS[name]]
    got = Counter(map(tuple, match_pattern(events, ["key"], "at", steps, within).collect()))
    assert got == want and want
