"""Customer analyses against plain Python, on invented rows and on the tables."""

from __future__ import annotations

import random

import pytest
from marketflow.operators.groups import connected_groups


def _groups(links) -> dict:
    """Node -> smallest node that it can reach."""
    root = {n: n for pair in links for n in pair}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in root}


@pytest.mark.parametrize("links", [
    [], [(1, 1)], [(i, i + 1) for i in range(40)], [(50 - i, i) for i in range(25)] + [(60, 61), (61, 60)], [(0, i) for i in range(1, 60)]])
def test_connected_groups_of_chains_and_stars(spark, links):
    got = connected_groups(spark.createDataFrame(links + [(None, 3)], "a long, b long")).collect()
    want = _groups([x for x in links if x[0] != x[1]])
    assert len(got) == len(want) and {r.node: r.label for r in got} == want


def test_connected_groups_of_random_links(spark):
    rng = random.Random(3)
    links = [(f"n{rng.randint(0, 150)}", f"n{rng.randint(0, 150)}") for _ in range(110)]
    got = {r.node: r.label for r in connected_groups(spark.createDataFrame(links, "a string, b string")).collect()}
    assert got == _groups([x for x in links if x[0] != x[1]])
