"""Token ids on disk: one wavelet matrix per shard file, with access, counting and occurrence lookup.

A wavelet matrix stores a sequence as bit planes, the highest bit first; each plane lists the ids with a 0 bit
before those with a 1 bit for the next one. Counts of set bits per 64-bit word make rank a lookup.

File layout, little-endian: ``WMT1``, then the size of the directory as u32, the directory (zstandard: u64 number of
documents, u64 number of tokens, u64 number of planes, u64 byte size of each plane, then the documents' token
counts as u64), then each plane compressed by itself.
"""

from __future__ import annotations

import posixpath
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.llm.batches import id_type, map_texts, settled
from marketflow.llm.tokens import share_tokenizer, shared_encoder
from marketflow.session import checkpoint_root, ship_code

SHARD_TOKENS = 4_000_000


class WaveletMatrix:
    """A static sequence of non-negative integers as bit planes with rank support."""

    def __init__(self, planes: list[np.ndarray], size: int):
        self.size = size
        self.planes = planes  # packed bits, little bit order, padded to whole 64-bit words
        self.ones = [np.concatenate([[0], np.cumsum(np.bitwise_count(p.view("<u8")), dtype=np.int64)]) for p in planes]
        self.zeros = [size - int(c[-1]) for c in self.ones]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        width = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        planes, now = [], ids.astype(np.min_scalar_type((1 << width) - 1))
        for bit in range(width - 1, -1, -1):
            on = (now >> bit & 1).astype(bool)
            packed = np.packbits(on, bitorder="little")
            planes.append(np.pad(packed, (0, -len(packed) % 8)))
            now = np.concatenate([now[np.flatnonzero(~on)], now[np.flatnonzero(on)]])
        return cls(planes, len(ids))

    def _rank1(self, k: int, i: int) -> int:
        word, rest = divmod(i, 64)
        if not rest:
            return int(self.ones[k][word])
        part = int(self.planes[k].view("<u8")[word]) & ((1 << rest) - 1)
        return int(self.ones[k][word]) + part.bit_count()

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        value = 0
        for k in range(len(self.planes)):
            on = int(self.planes[k][i >> 3]) >> (i & 7) & 1
            value = value << 1 | on
            i = self.zeros[k] + self._rank1(k, i) if on else i - self._rank1(k, i)
        return value

    def _range(self, value: int, start: int, stop: int) -> tuple[int, int]:
        if value >> len(self.planes):
            return 0, 0
        for k in range(len(self.planes)):
            a, b = self._rank1(k, start), self._rank1(k, stop)
            on = value >> (len(self.planes) - 1 - k) & 1
            start, stop = (self.zeros[k] + a, self.zeros[k] + b) if on else (start - a, stop - b)
        return start, stop

    def count(self, value: int, start: int = 0, stop: int | None = None) -> int:
        """How often ``value`` occurs in positions ``start`` to ``stop``."""
        a, b = self._range(value, start, self.size if stop is None else stop)
        return b - a

    def find(self, value: int, nth: int) -> int:
        """The position of occurrence ``nth`` (from 0) of ``value``; -1 if there are fewer."""
        a, b = self._range(value, 0, self.size)
        if nth >= b - a:
            return -1
        at = a + nth
        for k in range(len(self.planes) - 1, -1, -1):
            on = value >> (len(self.planes) - 1 - k) & 1
            at = self._select(k, at - self.zeros[k] if on else at, on)
        return at

    def _select(self, k: int, nth: int, on: int) -> int:
        before = self.ones[k] if on else np.arange(len(self.ones[k])) * 64 - self.ones[k]
        word = int(np.searchsorted(before, nth, side="right")) - 1
        bits = np.unpackbits(self.planes[k][word * 8:word * 8 + 8], bitorder="little")
        return word * 64 + int(np.flatnonzero(bits == on)[nth - int(before[word])])

    def decode(self) -> np.ndarray:
        """The whole sequence, put back in order from the lowest plane up."""
        now = np.zeros(self.size, np.min_scalar_type((1 << len(self.planes)) - 1))
        for k in range(len(self.planes) - 1, -1, -1):
            on = np.unpackbits(self.planes[k], count=self.size, bitorder="little").view(bool)
            above = np.empty_like(now)
            above[np.flatnonzero(~on)] = now[:self.zeros[k]]
            above[np.flatnonzero(on)] = now[self.zeros[k]:] | now.dtype.type(1 << len(self.planes) - 1 - k)
            now = above
        return now.astype(np.uint32)


def pack_shard(ids: np.ndarray, counts: np.ndarray) -> bytes:
    matrix = WaveletMatrix.build(ids)
    press = zstandard.ZstdCompressor(level=1)
    planes = [press.compress(p.tobytes()) for p in matrix.planes]
    head = np.array([len(counts), len(ids), len(planes), *map(len, planes), *counts], "<u8").tobytes()
    head = press.compress(head)
    return b"".join([b"WMT1", len(head).to_bytes(4, "little"), head, *planes])


def open_shard(data: bytes) -> tuple[WaveletMatrix, np.ndarray]:
    """The matrix of a shard file and its documents' token counts."""
    if data[:4] != b"WMT1":
        raise ValueError("not a token shard")
    grow = zstandard.ZstdDecompressor()
    at = 8 + int.from_bytes(data[4:8], "little")
    head = np.frombuffer(grow.decompress(data[8:at]), "<u8").astype(np.int64)
    planes = []
    for size in head[3:3 + head[2]]:
        planes.append(np.frombuffer(grow.decompress(data[at:at + size]), np.uint8))
        at += int(size)
    return WaveletMatrix(planes, int(head[1])), head[3 + head[2]:]


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Write the token ids of all texts in ascending doc_id order; returns one row per shard file.

    Texts are encoded where they are read; only ids are sorted. Each range of documents becomes one or more
    files of about ``SHARD_TOKENS`` ids. Null texts count as empty, null ids come first, rows that share an id
    follow each other. A repeated task replaces its own files. ``folder`` must be shared by all executors.
    """
    ship_code()
    definition = share_tokenizer(docs.sparkSession, tokenizer)

    def make():
        encoder = shared_encoder(definition)

        def step(batch):
            ids, counts = encoder.encode(batch.column("text"))
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, end_id).astype("<u4")
            # The tokens' binary column: two bytes an id where the vocabulary allows it.
            small = ids.astype("<u2") if len(ids) == 0 or ids.max() < 1 << 16 else ids
            width = small.dtype.itemsize
            offsets = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]) * width
            blob = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets.astype("<i4")), pa.py_buffer(small)])
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.full(len(counts), width), pa.int32()), blob], ["doc_id", "width", "ids"])

        return step

    # Kept before sorting: finding the ranges reads the rows once more, which would encode every text twice.
    encoded = settled(map_texts(docs.select("doc_id", "text"), make, f"doc_id {id_type(docs)}, width int, ids binary"))

    def write(batches):
        from pyspark import TaskContext

        fs, root = pafs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (pafs.LocalFileSystem(), folder)
        fs.create_dir(root)
        part, number, ids, doc_ids, held = TaskContext.get().partitionId(), 0, [], [], 0

        def flush():
            path = posixpath.join(root, f"tokens-{part:06d}-{number:05d}.wmt")
            aside = f"{path}.{uuid.uuid4().hex}"
            with fs.open_output_stream(aside) as out:
                out.write(pack_shard(np.concatenate(ids), np.array([len(x) for x in ids])))
            fs.move(aside, path)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([path]), pa.array([held], pa.int64()),
                 pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), pa.concat_arrays(doc_ids))],
                ["part", "number", "path", "n_tokens", "doc_ids"])

        for batch in batches:
            for i, (width, blob) in enumerate(zip(batch.column("width").to_pylist(), batch.column("ids"))):
                ids.append(np.frombuffer(blob.as_buffer(), f"<u{width}").astype(np.uint32))
                doc_ids.append(batch.column("doc_id").slice(i, 1))
                held += len(ids[-1])
                if held >= SHARD_TOKENS:
                    yield flush()
                    number, ids, doc_ids, held = number + 1, [], [], 0
        if ids:
            yield flush()

    ordered = encoded.repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "ids")
    return settled(ordered.mapInArrow(write, f"part int, number int, path string, n_tokens long, doc_ids array<{id_type(docs)}>"))


def read_tokens(shards: DataFrame, folder: str) -> DataFrame:
    """Read shard files back: per document its start in the whole sequence, token count and checksum of its ids."""
    ship_code()
    sizes = shards.select("part", "number", "n_tokens")
    before = sizes.withColumn("base", F.coalesce(F.sum("n_tokens").over(
        Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("n_tokens")
    files = shards.join(before, ["part", "number"]).select("path", "base", "doc_ids")
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()

    def read(batches):
        fs = pafs.FileSystem.from_uri(folder)[0] if "://" in folder or folder.startswith("file:") else pafs.LocalFileSystem()
        for batch in batches:
            for i in range(batch.num_rows):
                with fs.open_input_stream(batch.column("path")[i].as_py()) as f:
                    matrix, counts = open_shard(f.read())
                ids = matrix.decode().astype("<u4")
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids").slice(i, 1).flatten(), pa.array(ends - counts + batch.column("base")[i].as_py()),
                     pa.array(counts), pa.array([zlib.crc32(ids[b - n:b]) for b, n in zip(ends, counts)], pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = min(shards.count(), 8 * shards.sparkSession.sparkContext.defaultParallelism)  # a fixed number: the list is small, its files aren't
    return files.repartition(max(1, tasks), "path").mapInArrow(read, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def store_round_trip(docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Write the corpus as token shards in a new shared folder and return what the files hold per document."""
    folder = posixpath.join(checkpoint_root(docs.sparkSession), f"tokens-{uuid.uuid4().hex}")
    return read_tokens(write_tokens(docs, folder, tokenizer, end_id), folder)
