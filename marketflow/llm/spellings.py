"""Spelling variants: words of a corpus that one inserted, deleted or replaced character turns into each other."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.llm.batches import settled
from marketflow.llm.byte_pairs import spans
from marketflow.llm.line_dedup import LOWER, UPPER
from marketflow.session import ship_code

LARGEST_GROUP = 20_000
CELLS = 4_000_000
QUERIES = 20_000
_PLACE = ["size", "lo", "hi", "front", "back"]


def count_words(docs: DataFrame, shortest: int = 5, fewest: int = 3) -> DataFrame:
    """``word`` and ``n`` of all runs of Latin letters (A-Z, a-z and U+00C0 to U+00FF), with A-Z lower-cased."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(f"[a-zÀ-ÿ]{{{shortest},}}"), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= fewest)


def _placed(rows: DataFrame, lo: Column, hi: Column, below: Column) -> DataFrame:
    kept = rows.select("word", "n", "size", lo.alias("lo"), hi.alias("hi"), below.alias("below"))
    return kept.select("*", F.expr("left(word, lo)").alias("front"), F.expr("right(word, hi)").alias("back"))


def _halved(groups: DataFrame) -> DataFrame:
    """Split groups: words one edit apart share either the first half of what their group leaves open, or all after it."""
    middle = F.col("lo") + F.floor((F.col("size") - F.col("lo") - F.col("hi")) / 2).cast("int")
    return _placed(groups, middle, F.col("hi"), F.col("below")).union(
        _placed(groups, F.col("lo"), F.col("size") - middle, middle))


def group_words(words: DataFrame, largest: int = LARGEST_GROUP) -> DataFrame:
    """Rows of ``words`` in groups such that every two words one edit apart meet in exactly one.

    A group's words share their first ``lo`` and last ``hi`` characters, and ``size`` is the length of the shorter word
    of its pairs. Pairs also differ before character ``below``. Groups above ``largest`` rows are split until only one
    character is open, so no common beginning or ending makes a group that one task can't hold.
    """
    length = F.char_length("word")
    sized = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size"))
    none = F.lit(0)
    open_groups = _halved(_placed(sized, none, none, F.col("size") + 1))
    done = []
    while True:
        open_groups = settled(open_groups)
        big = (open_groups.where(F.col("size") - F.col("lo") - F.col("hi") > 1)
               .groupBy(*_PLACE).agg(F.count("*").alias("rows")).where(F.col("rows") > largest).drop("rows"))
        big = settled(big)
        if big.isEmpty():
            break
        done.append(open_groups.join(big, _PLACE, "left_anti"))
        open_groups = _halved(open_groups.join(big, _PLACE, "left_semi"))
    for part in done:
        open_groups = open_groups.unionByName(part)
    return open_groups


def one_edit_pairs(letters: np.ndarray, lengths: np.ndarray, group: np.ndarray, shared: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Ordered pairs of rows of one group that are one edit apart.

    ``letters`` has a word per row, padded with 0 and sorted within its group; the words of a group share their
    first ``shared`` characters. All queries walk down the sorted list together. Neighbouring words with a common
    prefix are one range, so the edit matrix's row for that prefix, three cells around the diagonal, is computed once
    for all of them. A range is left as soon as all three cells exceed one edit.
    """
    rows, width = letters.shape
    new = np.diff(group, prepend=-1) != 0
    differs = np.concatenate([letters[1:] != letters[:-1], np.ones((rows - 1, 1), bool)], 1)
    common = np.concatenate([[0], differs.argmax(1)])
    common[new] = -1
    borders = [np.append(np.flatnonzero(common < d), rows) for d in range(width + 1)]
    padded = np.pad(letters, ((0, 0), (2, 2)))
    first = np.flatnonzero(new)
    group_start = np.repeat(first, np.diff(first, append=rows))
    found = []
    for block in range(0, rows, QUERIES):
        query = np.arange(block, min(block + QUERIES, rows))
        start = group_start[query]
        # Edits between a range's prefix of length d and the query's first d - 1, d and d + 1 characters.
        band = np.array([[1], [0], [1]], np.int8).repeat(len(query), 1)
        for d in range(shared + 1, width + 1):
            end = borders[d - 1][np.searchsorted(borders[d - 1], start, side="right")]
            low, high = np.searchsorted(borders[d], start), np.searchsorted(borders[d], end)
            parent = np.repeat(np.arange(len(query)), high - low)
            start = borders[d][spans(low, high - low)]
            alive = lengths[start] >= d
            # The first word may end above this depth; then it is a range of its own without further characters.
            parent, start = parent[alive], start[alive]
            query, band = query[parent], band[:, parent]
            letter = letters[start, d - 1]
            row = np.empty_like(band)
            for k in range(3):
                cell = band[k] + (letter != padded[query, d + k])
                if k < 2:
                    cell = np.minimum(cell, band[k + 1] + 1)
                if k:
                    cell = np.minimum(cell, row[k - 1] + 1)
                row[k] = np.minimum(cell, 2)
            close = row.min(0) < 2
            query, start, band = query[close], start[close], row[:, close]
            if not len(query):
                break
            gap = lengths[query] - d
            whole = np.flatnonzero((lengths[start] == d) & (np.abs(gap) < 2) & (start != query))
            whole = whole[band[gap[whole] + 1, whole] < 2]
            found.append((query[whole], start[whole]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    left, right = (np.concatenate(x) for x in zip(*found))
    return left, right


def _near_rows(table: pa.Table) -> pa.RecordBatch:
    """The pairs within whole groups, sorted by group and word."""
    words = table.column("word").combine_chunks()
    names = words.to_pylist()
    column = {c: table.column(c).to_numpy() for c in ("n", "size", "lo", "below")}
    lengths = np.array([len(w) for w in names], np.int64)
    width = int(lengths.max())
    letters = np.frombuffer("".join(w.ljust(width, "\0") for w in names).encode("utf-32-le"), np.uint32).reshape(-1, width)
    a, b = one_edit_pairs(letters, lengths, _group_numbers(table), int(column["lo"].min()))
    right_size = np.minimum(lengths[a], lengths[b]) == column["size"][a]
    a, b = a[right_size], b[right_size]
    fork = (letters[a] != letters[b]).argmax(1)
    here = fork < column["below"][a]
    a, b = a[here], b[here]
    return pa.RecordBatch.from_arrays([words.take(pa.array(a)), words.take(pa.array(b)), pa.array(column["n"][b])],
                                      ["word", "near", "near_n"])


def _group_numbers(table: pa.Table) -> np.ndarray:
    codes = [table.column(c).combine_chunks().dictionary_encode().indices.to_numpy() for c in _PLACE]
    changed = np.zeros(table.num_rows, bool)
    for code in codes:
        changed[1:] |= code[1:] != code[:-1]
    return np.cumsum(changed)


def scan_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of rows sorted by group and word, read until about ``CELLS`` characters of whole groups are together."""
    held: list[pa.RecordBatch] = []
    cells = 0
    for batch in batches:
        held.append(batch)
        cells += batch.num_rows * (int(batch.column("size").to_numpy().max()) + 1) if batch.num_rows else 0
        if cells < CELLS:
            continue
        table = pa.Table.from_batches(held)
        group = _group_numbers(table)
        last = int(np.searchsorted(group, group[-1]))
        if last:
            yield _near_rows(table.slice(0, last))
            held = table.slice(last).to_batches()
            cells = sum(b.num_rows * (int(b.column("size").to_numpy().max()) + 1) for b in held)
    table = pa.Table.from_batches(held) if held else None
    if table is not None and table.num_rows:
        yield _near_rows(table)


def near_words(words: DataFrame, largest: int = LARGEST_GROUP) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every ordered pair of distinct ``words`` that are one edit apart."""
    ship_code()
    groups = group_words(words, largest).repartition(*_PLACE).sortWithinPartitions(*_PLACE, "word")
    return groups.mapInArrow(scan_groups, "word string, near string, near_n long")


def follow_forms(links: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that its chain of ``form`` leads to; chains must not have circles.

    Every turn doubles the part of a chain that is behind a word.
    """
    roots = settled(links.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = settled(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if ahead.where(F.col("next").isNotNull()).isEmpty():
            return roots
        roots = ahead.drop("next")


def group_spellings(docs: DataFrame, shortest: int = 5, fewest: int = 3, times: int = 2) -> DataFrame:
    """Each word of the corpus with the form it is probably a variant of, and the root that its forms lead to.

    Words have ``shortest`` characters and ``fewest`` occurrences or more. ``form`` is the most frequent word one edit
    away (ties: the first in code-point order) if it occurs ``times`` as often or more (2 at least, so forms end), else
    null. ``n_near`` counts all words one edit away, ``form_n`` the form's occurrences. Null and empty texts have no
    words; copies and repeated rows count each time; an empty table gives no rows.
    """
    words = settled(count_words(docs, shortest, fewest))
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    frequent = -F.col("best.less") >= times * F.col("n")
    rated = settled(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n")))
    roots = follow_forms(rated.where(F.col("form").isNotNull()))
    return rated.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
