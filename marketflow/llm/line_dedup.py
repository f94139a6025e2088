"""Removal of lines that many documents share, by a range-partitioned sort of line hashes."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.llm.batches import settled
from marketflow.session import ship_code

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DROP, OPEN, EDGE = 0, 1, 2
NO_ID = -(1 << 63)

_ROW = "kind tinyint, hash long, doc long, version long, position int, n int"


def _identity() -> list[Column]:
    # The text's hash tells rows apart that share an id; a null id counts as one document below all others.
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64("text").alias("version")]


def line_keys(docs: DataFrame, shortest: int) -> DataFrame:
    """One row per line whose key, the trimmed line with A-Z lower-cased, has ``shortest`` characters or more."""
    lines = docs.select(*_identity(), F.posexplode(F.split("text", "\n")).alias("position", "line"))
    key = F.btrim("line", F.lit(BLANKS))
    return lines.where(F.char_length(key) >= shortest).select(
        F.xxhash64(F.translate(key, UPPER, LOWER)).alias("hash"), "doc", "version", "position")


def mark_repeats(batches, fewest: int):
    """Stream one sorted range: hash ascending, document descending, so the first document of a run keeps its line.

    Yields DROP rows for later documents of runs with ``fewest`` documents or more. A run at either edge may go on
    in the next range: its few rows that this range can't decide come as OPEN, with an EDGE row that has the run's
    largest document and its number of documents, counted up to ``fewest``.
    """
    names = ("hash", "doc", "version", "position")

    def rows(kind, a, n=0):
        size = len(a["hash"])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(size, kind, np.int8)), *(pa.array(a[c]) for c in names), pa.array(np.full(size, n, np.int32))],
            ["kind", *names, "n"])

    def edge(run, n):
        return rows(EDGE, {c: run[c][:1] for c in names}, min(n, fewest))

    held = {c: np.empty(0, t) for c, t in zip(names, ("i8", "i8", "i8", "i4"))}
    first, settled_run = True, None  # whether the next run is the range's first; a run that is already decided
    for batch in batches:
        new = {c: batch.column(c).to_numpy() for c in names}
        if settled_run is not None:
            same = int(np.searchsorted(new["hash"], settled_run["hash"][0], side="right"))
            if same:
                yield rows(DROP, {c: new[c][:same] for c in names})
                new = {c: new[c][same:] for c in names}
            if not len(new["hash"]):
                continue
            settled_run = None
        a = {c: np.concatenate([held[c], new[c]]) for c in names}
        if not len(a["hash"]):
            continue
        starts = np.concatenate([[0], np.flatnonzero(np.diff(a["hash"])) + 1])
        sizes = np.diff(np.append(starts, len(a["hash"])))
        begins = np.ones(len(a["hash"]), np.int64)
        begins[1:] = (np.diff(a["doc"]) != 0) | (np.diff(a["hash"]) != 0)
        n_docs = np.add.reduceat(begins, starts)
        place = np.cumsum(begins)
        place -= np.repeat(place[starts] - 1, sizes)
        many = np.repeat(n_docs >= fewest, sizes)
        undecided = np.zeros(len(many), bool)
        if first and (len(starts) > 1 or n_docs[0] >= fewest):
            stop = starts[1] if len(starts) > 1 else len(many)
            undecided[:stop] = ~many[:stop] | (place[:stop] == 1)
            yield edge({c: a[c][:stop] for c in names}, int(n_docs[0]))
            first = False
            opened = True
        else:
            opened = False
        last = starts[-1]
        tail = {c: a[c][last:] for c in names}
        if n_docs[-1] >= fewest:
            settled_run = {c: tail[c][:1] for c in names} | {"told": opened and len(starts) == 1}
            held = {c: a[c][:0] for c in names}
        else:
            held = tail
            many[last:] = False
            undecided[last:] = False
        drop = many & (place > 1)
        if drop.any():
            yield rows(DROP, {c: a[c][drop] for c in names})
        if undecided.any():
            yield rows(OPEN, {c: a[c][undecided] for c in names})
    if settled_run is not None and not settled_run["told"]:
        yield edge(settled_run, fewest)
    if len(held["hash"]):
        yield rows(OPEN, held)
        yield edge(held, len(np.unique(held["doc"])))


def keep_bitmaps(docs: DataFrame, shortest: int = 20, fewest: int = 3) -> DataFrame:
    """Per document that loses lines, a zlib-compressed bitmap: bit i is 1 if line i stays; lines beyond it stay."""
    ship_code()
    order = [F.col("hash"), F.col("doc").desc()]
    ranged = line_keys(docs, shortest).repartitionByRange(*order).sortWithinPartitions(*order, "version", "position")
    marked = settled(ranged.mapInArrow(lambda batches: mark_repeats(batches, fewest), _ROW))
    # At most two edge runs a range, each with fewer than `fewest` undecided documents.
    edges = marked.where(F.col("kind") == EDGE).groupBy("hash").agg(F.sum("n").alias("docs"), F.max("doc").alias("largest"))
    late = (marked.where(F.col("kind") == OPEN).join(edges, "hash")
            .where((F.col("docs") >= fewest) & (F.col("doc") < F.col("largest"))))
    dropped = marked.where(F.col("kind") == DROP).select("doc", "version", "position").union(late.select("doc", "version", "position"))

    def compress(batches):
        for batch in batches:
            maps = []
            for positions in batch.column("positions"):
                at = positions.values.to_numpy()
                bits = np.ones((int(at.max()) | 7) + 1, np.uint8)
                bits[at] = 0
                maps.append(zlib.compress(np.packbits(bits, bitorder="little").tobytes(), 1))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("version"), pa.array(maps, pa.binary())],
                                             ["doc", "version", "keep"])

    return (dropped.groupBy("doc", "version").agg(F.collect_list("position").alias("positions"))
            .mapInArrow(compress, "doc long, version long, keep binary"))


def keep_lines(text: str | None, keep: bytes | None) -> tuple[str | None, int, int]:
    """The text without its dropped lines, its number of lines, and how many went."""
    if keep is None:
        return text, (text or "").count("\n") + 1, 0
    lines = text.split("\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), bitorder="little")[:len(lines)]
    gone = set(np.flatnonzero(bits == 0).tolist())
    return "\n".join(x for i, x in enumerate(lines) if i not in gone), len(lines), len(gone)


def drop_shared_lines(docs: DataFrame, shortest: int = 20, fewest: int = 3) -> DataFrame:
    """``docs`` with shared lines removed from ``text``, plus ``n_lines`` (before) and ``n_dropped``.

    A line found in ``fewest`` documents or more stays only in the one with the largest id, each time it stands
    there. Documents without such lines, null texts included, stay as they are; null and empty texts have one
    empty line. Rows that share an id count as one document. Other columns pass through; columns named n_lines
    or n_dropped are replaced.
    """
    maps = keep_bitmaps(docs, shortest, fewest)

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def kept(text: pd.Series, keep: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([keep_lines(t, k) for t, k in zip(text, keep)], columns=["text", "n_lines", "n_dropped"])

    rest = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    whole = docs.select(F.struct(*rest).alias("row"), *_identity())
    out = whole.join(maps, ["doc", "version"], "left").select("row", kept("row.text", "keep").alias("kept"))
    return out.select(*(F.col("kept.text" if c == "text" else f"row.`{c}`").alias(c) for c in rest), "kept.n_lines", "kept.n_dropped")
