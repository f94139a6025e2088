"""Stretches of a text that repeat the same words with a fixed period."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketflow.llm.batches import map_texts
from marketflow.llm.byte_pairs import spans

SHORTEST = 12
BLOCK = 2_000_000


def rare_words_out(words: np.ndarray, segment: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """Positions that can belong to a run: split segments at words too rare in them, until nothing changes.

    A run holds each of its words twice or more, so a word that its segment has only once ends all runs there.
    Parts shorter than ``shortest`` hold none. ``segment`` must ascend; runs never cross segments.
    """
    left = np.arange(len(words))
    while len(left):
        cut = np.diff(left, prepend=-2) != 1
        cut[1:] |= segment[left[1:]] != segment[left[:-1]]
        starts = np.flatnonzero(cut)
        part = np.cumsum(cut) - 1
        _, kind, often = np.unique(part * (words.max() + 1) + words[left], return_inverse=True, return_counts=True)
        stay = (often[kind] > 1) & (np.diff(starts, append=len(left)) >= shortest)[part]
        if stay.all():
            break
        left = left[stay]
    return left


class Stretches:
    """Exact lengths of equal stretches, from the ranks of all blocks of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray, longest: int):
        self.ranks, size = [values], 1
        while size < longest:
            rank = self.ranks[-1]
            pair = rank[:-size] * (int(rank.max()) + 1) + rank[size:] if len(rank) > size else rank[:0]
            if not len(pair):
                break
            self.ranks.append(np.unique(pair, return_inverse=True)[1])
            size *= 2

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many values from ``a`` on equal those from ``b`` on, where ``a`` < ``b``."""
        same = np.zeros(len(a), np.int64)
        for level in [len(self.ranks) - 1, *range(len(self.ranks) - 1, -1, -1)]:
            rank = self.ranks[level]
            at = np.flatnonzero(b + same < len(rank))
            at = at[rank[a[at] + same[at]] == rank[b[at] + same[at]]]
            same[at] += 1 << level
        return same

    def behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many values before ``a`` equal those before ``b``, where ``a`` < ``b``."""
        same = np.zeros(len(a), np.int64)
        for level in [len(self.ranks) - 1, *range(len(self.ranks) - 1, -1, -1)]:
            rank, size = self.ranks[level], 1 << level
            at = np.flatnonzero(a - same >= size)
            at = at[rank[a[at] - same[at] - size] == rank[b[at] - same[at] - size]]
            same[at] += size
        return same


def scan_lags(words: np.ndarray, sizes: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """Runs (start, length, period) within segments of the given sizes, which lie end to end in ``words``.

    In a run of period q at least ``max(q, shortest - q)`` words in a row equal the word q later. So for each lag
    only every such word is looked at, about n log n in all, and matches are stretched to both sides.
    """
    # A border value of its own after each segment ends all stretches there.
    segment = np.repeat(np.arange(len(sizes)), sizes)
    top = int(words.max()) + 1 if len(words) else 1
    values = np.empty(len(words) + len(sizes), np.int64)
    values[np.arange(len(words)) + segment] = words
    ends = np.cumsum(sizes + 1)
    values[ends - 1] = top + np.arange(len(sizes))
    values = np.unique(values, return_inverse=True)[1]
    starts = ends - sizes - 1

    lags = np.maximum(sizes // 2, 0)
    lag = spans(np.ones(len(sizes), np.int64), lags)
    first, room = np.repeat(starts, lags), np.repeat(sizes, lags) - lag
    step = np.maximum(lag, shortest - lag)
    looks = (room - 1) // step + 1
    stretches = Stretches(values, int(sizes.max()))
    found = [np.empty((0, 3), np.int64)]
    total = np.cumsum(looks)
    for part in np.split(np.arange(len(lag)), np.flatnonzero(np.diff(total // BLOCK)) + 1):
        n = looks[part]
        a = np.repeat(first[part], n) + spans(np.zeros(len(n), np.int64), n) * np.repeat(step[part], n)
        q = np.repeat(lag[part], n)
        hit = values[a] == values[a + q]
        a, q = a[hit], q[hit]
        back, on = stretches.behind(a, a + q), stretches.ahead(a, a + q)
        good = back + on >= np.maximum(q, shortest - q)
        found.append(np.unique(np.stack([a - back, back + on + q, q], 1)[good], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # A stretch also has the multiples of its period: keep the smallest.
    runs = runs[np.any(np.diff(runs[:, :2], axis=0, prepend=-1) != 0, axis=1)]
    runs[:, 0] -= np.searchsorted(ends, runs[:, 0], side="right")
    return runs


def find_runs(words: np.ndarray, text: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """All runs (start, length, period) of many texts, ordered by start and period; ``text`` numbers each word's text.

    A run is a stretch of ``max(shortest, 2 * period)`` words or more in which words ``period`` apart are equal, for
    its smallest period, and which no neighbouring word extends.
    """
    left = rare_words_out(words, text, shortest)
    if not len(left):
        return np.empty((0, 3), np.int64)
    cut = np.diff(left, prepend=-2) != 1
    cut[1:] |= text[left[1:]] != text[left[:-1]]
    runs = scan_lags(words[left], np.diff(np.flatnonzero(cut), append=len(left)), shortest)
    runs[:, 0] = left[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeated_words(runs: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words some run holds after its first period."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` the periodic runs of its words, and its words without the repeats, joined by one space.

    Words are parted by ASCII white space and numbered from 0. Columns: ``doc_id``, ``runs`` (start, length, period),
    by start and period, and ``text``. Null, empty and blank texts have no runs and an empty text; each repeated row
    gets its own result, and an empty table gives none. A text is searched whole by one task, in memory that grows
    with its length.
    """
    run_type = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))

    def step(part: pa.RecordBatch) -> pa.RecordBatch:
        lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(part.column("text"), "")))
        flat = lists.flatten()
        filled = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
        text = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))[filled]
        flat = flat.filter(pa.array(filled))
        words = flat.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
        runs = find_runs(words, text)
        begins = np.searchsorted(text, np.arange(len(lists) + 1))

        keep = ~repeated_words(runs, len(words))
        kept_before = np.concatenate([[0], np.cumsum(keep)])
        kept = pa.ListArray.from_arrays(pa.array(kept_before[begins], pa.int32()), flat.filter(pa.array(keep)))
        owner = text[runs[:, 0]]
        columns = [pa.array(c) for c in (runs[:, 0] - begins[owner], runs[:, 1], runs[:, 2])]
        per_text = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(lists) + 1)), pa.int32()),
                                            pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
        return pa.RecordBatch.from_arrays([part.column("doc_id"), per_text.cast(run_type), pc.binary_join(kept, " ")],
                                          ["doc_id", "runs", "text"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), lambda: step,
                     f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>, text string")
