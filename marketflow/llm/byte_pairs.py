"""Byte-level BPE: texts to token ids and back, by merge rounds over many words at once."""

from __future__ import annotations

import json
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.batches import map_texts
from marketflow.llm.tokens import share_tokenizer
from marketflow.session import ship_code

# The split pattern of byte-level BPE vocabularies of this kind.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHED_IDS = 1_500_000
NONE = np.iinfo(np.int32).max

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
# White space beyond ASCII, as the integer of its last two or three UTF-8 bytes.
_WIDE_BLANKS = np.array([int.from_bytes(chr(c).encode(), "big") for c in
                         (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)])


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of all spans, end to end."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def chunk_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts before white space that follows other characters; no token crosses such a cut.

    Returns the chunks of all texts and the number of chunks of each text.
    """
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    given = np.frombuffer(data or b"", np.uint8)
    blank = _BLANK[given]
    cuts = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
    wide = np.flatnonzero(given[cuts - 1] > 127)
    at = cuts[wide]
    two = given[at - 2].astype(np.int64) << 8 | given[at - 1]
    three = given[np.maximum(at - 3, 0)].astype(np.int64) << 16 | two
    cuts = np.delete(cuts, wide[np.isin(two, _WIDE_BLANKS) | np.isin(three, _WIDE_BLANKS)])
    cuts = cuts[(cuts > edges[0]) & (cuts < edges[-1])]
    every = np.union1d(cuts, edges)
    chunks = pa.Array.from_buffers(pa.large_string(), len(every) - 1, [None, pa.py_buffer(every), data])
    return chunks, np.diff(np.searchsorted(every, edges))


class PairCoder:
    """Encodes and decodes with the merge list of a byte-level BPE definition of the ``tokenizers`` library.

    Distinct chunks of text are encoded once and remembered, up to ``CACHED_IDS`` ids.
    """

    def __init__(self, definition: str):
        self.definition = definition
        parts = json.loads(definition)
        ids = parts["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in parts["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.special_text = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

        letters = byte_letters()
        self.byte_ids = np.array([ids[letters[b]] for b in range(256)], np.int64)
        self.letter_bytes = {c: b for b, c in letters.items()}
        keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)

        content = {i: bytes(self.letter_bytes[c] for c in t) for t, i in ids.items()}
        content |= {i: t.encode() for t, i in self.special.items()}
        table = [content.get(i, b"") for i in range(max(content) + 1)]
        self.bytes = np.frombuffer(b"".join(table), np.uint8)
        self.byte_sizes = np.array([len(t) for t in table], np.int64)
        self.byte_starts = np.cumsum(self.byte_sizes) - self.byte_sizes
        self._forget()

    @cached_property
    def splitter(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.definition).pre_tokenizer

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.flat, self.sizes = np.empty(0, np.uint32), np.empty(0, np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NONE)

    def merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many words, end to end in one array; each has one symbol or more.

        A round merges every word's pair of lowest rank wherever it stands, from left to right. Words without
        known pairs leave the array.
        """
        word = np.repeat(np.arange(len(sizes)), sizes)
        rank = np.full(len(symbols), NONE, np.int32)
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner] = self._rank(symbols[inner], symbols[inner + 1])
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.minimum.reduceat(rank, starts)
            best = np.repeat(lowest, np.diff(starts, append=len(word)))
            live = best != NONE
            if not live.all():
                done.append((word[~live], symbols[~live]))
                symbols, word, rank, best = symbols[live], word[live], rank[live], best[live]
            hit = np.flatnonzero(rank == best)
            # In a row of equal symbols the pairs overlap: take every second one.
            row = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
            place = np.arange(len(hit)) - np.repeat(row, np.diff(row, append=len(hit)))
            hit = hit[place % 2 == 0]
            symbols[hit] = self.merged[rank[hit]]
            stay = np.ones(len(symbols), bool)
            stay[hit + 1] = False
            hit = hit - np.arange(len(hit))
            symbols, word, rank = symbols[stay], word[stay], rank[stay]
            rank[hit] = NONE
            pairs = np.concatenate([hit, hit - 1])
            pairs = pairs[(pairs >= 0) & (pairs < len(word) - 1)]
            pairs = pairs[word[pairs] == word[pairs + 1]]
            rank[pairs] = self._rank(symbols[pairs], symbols[pairs + 1])
        if not done:
            return symbols, sizes
        word, symbols = (np.concatenate(x) for x in zip(*done))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(sizes))

    def _split(self, text: str) -> list[str | int]:
        """The words of a chunk; special tokens come as their ids."""
        if self.special_text and self.special_text.search(text):
            parts = self.special_text.split(text)
            return [w for p in parts if p for w in ([self.special[p]] if p in self.special else self._split(p))]
        if text.isascii() or text.lstrip().isprintable():
            return WORD.findall(text)
        # Characters that Python's tables may not know: the library's own splitter decides what is a letter.
        return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]

    def _learn(self, chunks: list[str]) -> None:
        if not chunks:
            return
        split = [self._split(c) for c in chunks]
        words: dict[str | int, int] = {}
        index = np.array([words.setdefault(w, len(words)) for s in split for w in s], np.int64)
        plain = [w.encode() for w in words if isinstance(w, str)]
        symbols = self.byte_ids[np.frombuffer(b"".join(plain), np.uint8)]
        merged, counts = self.merge(symbols, np.array([len(w) for w in plain], np.int64))
        special = [(i, w) for i, w in enumerate(words) if isinstance(w, int)]
        if special:
            at = np.array([i for i, _ in special]) - np.arange(len(special))
            places = np.concatenate([[0], np.cumsum(counts)])[at]
            merged = np.insert(merged, places, [w for _, w in special])
            counts = np.insert(counts, at, 1)
        first = np.cumsum(counts) - counts
        of_chunk = np.array([len(s) for s in split], np.int64)
        taken = counts[index]
        ends = np.concatenate([[0], np.cumsum(taken)])
        cuts = np.concatenate([[0], np.cumsum(of_chunk)])
        self.flat = np.concatenate([self.flat, merged[spans(first[index], taken)].astype(np.uint32)])
        self.sizes = np.concatenate([self.sizes, np.diff(ends[cuts])])
        self.known.update(zip(chunks, range(len(self.known), len(self.sizes))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` end to end, and the number of ids of each text; null counts as empty."""
        chunks, per_text = chunk_texts(texts)
        coded = chunks.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.flat) > CACHED_IDS:
            self._forget()
        self._learn([c for c in distinct if c not in self.known])
        place = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        chunk = place[coded.indices.to_numpy(zero_copy_only=False)]
        counts = self.sizes[chunk]
        first = np.cumsum(self.sizes) - self.sizes
        ends = np.concatenate([[0], np.cumsum(counts)])
        cuts = np.concatenate([[0], np.cumsum(per_text)])
        return self.flat[spans(first[chunk], counts)], np.diff(ends[cuts])

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD, ids without a token nothing."""
        ids = ids[ids < len(self.byte_sizes)]
        return self.bytes[spans(self.byte_starts[ids], self.byte_sizes[ids])].tobytes().decode("utf-8", "replace")


def _coder(shared) -> PairCoder:
    # A Python worker keeps its copy of a broadcast value, and with it the coder, from task to task.
    held = shared.value
    if "pair_coder" not in held:
        held["pair_coder"] = PairCoder(held["definition"])
    return held["pair_coder"]


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids``, little-endian unsigned 32-bit token ids, of every whole ``text``.

    ``path`` is a byte-level BPE file of the ``tokenizers`` library. Texts of special tokens become those tokens;
    none are added. Null and empty texts have no ids. Every row gives one row, repeated ones too; an empty table
    gives none.
    """
    shared = share_tokenizer(docs.sparkSession, path)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def make():
        coder = _coder(shared)

        def step(part: pa.RecordBatch) -> pa.RecordBatch:
            ids, counts = coder.encode(part.column("text"))
            ends = np.concatenate([[0], np.cumsum(counts)]) * 4
            data = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
            return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts), data.cast(pa.binary())],
                                              ["doc_id", "n_tokens", "ids"])

        return step

    return map_texts(docs.select("doc_id", "text"), make, f"doc_id {id_type}, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded``, as ``encode_documents`` returns it, with the ``text`` that its ids stand for; null ids give an empty one."""
    ship_code()
    shared = share_tokenizer(encoded.sparkSession, path)
    rows = encoded.select("doc_id", "n_tokens", "ids")

    def run(batches):
        coder = _coder(shared)
        for batch in batches:
            texts = [coder.decode(np.frombuffer(i.as_buffer() or b"", np.uint32)) for i in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "n_tokens", "ids", "text"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{fields}, text string")


def digest_round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Per row of ``docs``: the number of its tokens and SHA-256 digests of their ids and of the text they decode to."""
    back = decode_documents(encode_documents(docs, path), path)
    return back.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
