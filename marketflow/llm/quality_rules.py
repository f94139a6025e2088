"""Quality rules: word and line counts, and compression-ratio bands over whole texts and fixed chunks."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from marketflow.llm.batches import id_type, map_texts

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Band:
    """Limits of compressed size over raw size for texts of up to ``upto`` bytes."""

    upto: float
    lowest: float
    highest: float


# Short texts compress badly whatever they say, and long ones repeat common words, so limits fall with length. The upper
# limits lie between prose and base64 text of the same length; up to 192 bytes the two can't be told apart.
BANDS = (Band(192, 0.20, float("inf")), Band(256, 0.20, 0.95), Band(384, 0.16, 0.88), Band(512, 0.16, 0.845), Band(1024, 0.16, 0.79),
         Band(8192, 0.12, 0.72), Band(float("inf"), 0.08, 0.72))
CHUNK_BYTES = 4096
BAD_CHUNKS = 0.5


def repeated_words(words: list[bytes], size: int = 5) -> int:
    """How many words lie in windows of ``size`` words that occur more than once."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    number = dict(zip(dict.fromkeys(words), count()))
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    rank = ids  # rank[i] names the window that starts at i, exactly
    for k in range(1, size):
        _, rank = np.unique(rank[:len(rank) - 1] * len(number) + ids[k:], return_inverse=True)
    again = np.bincount(rank)[rank] > 1
    edge = np.zeros(len(words) + 1, np.int64)
    edge[:n] += again
    edge[size:] -= again
    return int(np.count_nonzero(np.cumsum(edge)[:-1]))


def within(ratio: float, size: int) -> bool:
    band = next(b for b in BANDS if size <= b.upto)
    return band.lowest <= ratio <= band.highest


def compression_verdict(data: bytes, press: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """Ratio of the whole text, share of its bytes in chunks outside their band, and whether the text passes."""
    if not data:
        return 1.0, 0.0, True
    ratio = len(press.compress(data)) / len(data)
    if len(data) <= CHUNK_BYTES:
        fine = within(ratio, len(data))
        return ratio, float(not fine), fine
    chunks = [data[i:i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]
    bad = sum(len(c) for c in chunks if not within(len(press.compress(c)) / len(c), len(c))) / len(data)
    return ratio, bad, within(ratio, len(data)) and bad <= BAD_CHUNKS


def rate_text(text: str | None, press: zstandard.ZstdCompressor) -> tuple:
    data = (text or "").encode()
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip()]
    repeated = repeated_words(words)
    failed = len(words) < 10 or 100 * repeated > 20 * len(words)
    ratio, bad, fine = compression_verdict(data, press)
    return (len(words), sum(len(w.decode()) for w in words) if not data.isascii() else sum(map(len, words)),
            sum(map((text or "").count, SYMBOLS)), len(lines) - len(set(lines)), repeated, failed,
            not failed and fine, ratio, bad)


def rate_documents(docs: DataFrame) -> DataFrame:
    """One row per document row with its counts and verdict; a null or empty text has no words and fails."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio", "bad_chunks"]
    kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()] * 2

    def make():
        press = zstandard.ZstdCompressor(level=3)

        def step(batch):
            rows = [rate_text(t, press) for t in batch.column("text").to_pylist()]
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))], ["doc_id", *names])

        return step

    return map_texts(docs.select("doc_id", "text"), make,
                     f"doc_id {id_type(docs)}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                     "n_repeat_words long, base_failed boolean, kept boolean, ratio double, bad_chunks double")
