"""Packing of tokenised documents into training sequences by vector best fit."""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.batches import id_type, map_texts, settled
from marketflow.llm.tokens import share_tokenizer, shared_encoder
from marketflow.session import ship_code

BLOCK = 16_384


@dataclass(frozen=True)
class Capacity:
    """What one sequence may hold: tokens, documents, and attention cost (sum of squared piece lengths)."""

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 * 4096


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenise every text, append ``end_id``, and cut documents longer than ``capacity`` into full pieces.

    A null text counts as empty and gives one piece holding the end id. Repeated rows give repeated pieces.
    """
    definition = share_tokenizer(docs.sparkSession, tokenizer)

    def make():
        encoder = shared_encoder(definition)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids, counts = encoder.encode(batch.column("text"))
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, end_id).astype("<u4")
            counts = counts + 1
            first = np.cumsum(counts) - counts
            pieces = -(-counts // capacity)
            row = np.repeat(np.arange(len(counts)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(capacity, counts[row] - start)
            at = first[row] + start
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(at, at + length)]
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

        return step

    return map_texts(docs.select("doc_id", "text"), make,
                     f"doc_id {id_type(docs)}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, cap: Capacity, weights=(1.0, 0.05, 0.05), rule: str = "norm"):
    """Assign pieces, longest first, to the open sequence that fits best; returns (sequence, offset) per piece.

    Demands and residual capacities are vectors scaled by the capacities. A sequence is eligible only if the
    piece fits in every dimension. ``norm`` takes the smallest weighted norm of what would remain, ``dot`` the
    largest weighted dot product of demand and residual capacity. The oldest sequence wins ties.
    """
    limit = np.array([cap.tokens, cap.documents, cap.attention], float)
    w = np.asarray(weights, float)
    need = np.stack([lengths, np.ones_like(lengths), lengths.astype(np.int64) ** 2]).astype(float)
    if len(lengths) and (need > limit[:, None]).any():
        raise ValueError("a piece is larger than a sequence")
    order = np.argsort(-lengths, kind="stable")
    smallest = need.min(axis=1) if len(lengths) else limit
    room = np.empty((3, 1024))
    label = np.empty(1024, np.int64)
    open_, made = 0, 0
    where, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i in order:
        d = need[:, i]
        r = room[:, :open_]
        fits = np.flatnonzero((r[0] >= d[0]) & (r[1] >= d[1]) & (r[2] >= d[2]))
        if len(fits):
            left = r[:, fits]
            if rule == "dot":
                k = fits[np.argmax((w * d / limit ** 2) @ left)]
            else:
                k = fits[np.argmin(w @ (((left - d[:, None]) / limit[:, None]) ** 2))]
        else:
            if open_ == room.shape[1]:
                room = np.concatenate([room, np.empty_like(room)], axis=1)
                label = np.concatenate([label, np.empty_like(label)])
            k, open_ = open_, open_ + 1
            room[:, k], label[k], made = limit, made, made + 1
        where[i], offset[i] = label[k], cap.tokens - room[0, k]
        room[:, k] -= d
        if (room[:, k] < smallest).any():  # nothing that is left can enter: close it, keep the others in order
            room[:, k:open_ - 1] = room[:, k + 1:open_]
            label[k:open_ - 1] = label[k + 1:open_]
            open_ -= 1
    return where, offset


def pack(pieces: DataFrame, cap: Capacity = Capacity(), weights=(1.0, 0.05, 0.05), rule: str = "norm",
         full: float = 0.995) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (doc_id, piece, length and any other columns).

    Pieces are dealt evenly into blocks of about ``BLOCK``, each packed in one task. Pieces of sequences that
    stay under ``full`` are dealt again into fewer blocks, until one block is left or repacking stops helping.
    An empty table gives an empty result.
    """
    ship_code()
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    schema = pieces.select(*columns).schema.add("sequence_id", "long").add("offset", "long").add("fill", "double")
    todo, done, round_, before = pieces.select(*columns), [], 0, None
    while True:
        n = todo.count()
        blocks = max(1, math.ceil(n / BLOCK))
        last = blocks == 1 or (before is not None and n > before / 2)

        def run(batches, round_=round_):
            from pyspark import TaskContext

            got = [b for b in batches if b.num_rows]
            if not got:
                return
            table = pa.Table.from_batches(got)
            lengths = table.column("length").to_numpy()
            where, offset = best_fit(lengths, cap, weights, rule)
            fill = np.bincount(where, lengths) / cap.tokens
            base = (round_ << 56) + (TaskContext.get().partitionId() << 24)
            out = table.append_column("sequence_id", pa.array(where + base)).append_column("offset", pa.array(offset))
            yield from out.append_column("fill", pa.array(fill[where])).to_batches()

        dealt = todo.repartition(blocks, F.xxhash64("doc_id", "piece")).sortWithinPartitions(
            F.desc("length"), *[c for c in columns if c != "length"])
        packed = settled(dealt.mapInArrow(run, schema))
        if last:
            done.append(packed)
            break
        done.append(packed.where(F.col("fill") >= full))
        todo, before, round_ = packed.where(F.col("fill") < full).select(*columns), n, round_ + 1
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.drop("fill")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, cap: Capacity = Capacity()) -> DataFrame:
    """Tokenise, cut and pack whole documents; one row per piece with its place."""
    return pack(settled(cut_pieces(docs, tokenizer, end_id, cap.tokens)), cap)
