"""Tokenisation of text columns with a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

CACHED_IDS = 2_500_000
JOINED = 256
AT_ONCE = 16
MARK = "0"

_UPPER = np.zeros(256, np.uint8)
_UPPER[ord("A"):ord("Z") + 1] = 32


def tokenizer_path(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str):
    """Broadcast the tokenizer's definition, a few MB at most, so executors need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast({"definition": f.read()})


def shared_encoder(shared) -> WordEncoder:
    """The encoder of a broadcast tokenizer.

    A Python worker keeps its copy of a broadcast value from task to task, so the encoder and the words it knows are
    stored there.
    """
    held = shared.value
    if "encoder" not in held:
        held["encoder"] = WordEncoder(held["definition"])
    return held["encoder"]


def spread_words(texts: pa.Array) -> pa.Array:
    """Texts with fewer distinct words and the same tokens: marks after a letter stand apart, A-Z are in lower case.

    A capital stays before a character beyond ASCII, which may be an accent that joins it.
    """
    apart = pc.replace_substring_regex(pc.fill_null(texts, ""), r"([A-Za-z0-9])([,.;:!?])", r"\1 \2")
    _, offsets, data = apart.buffers()
    given = np.frombuffer(data or b"", np.uint8)
    lower = given.copy()
    lower[:-1] |= np.where(given[1:] < 128, _UPPER[given[:-1]], 0).astype(np.uint8)
    return pa.Array.from_buffers(apart.type, len(apart), [None, offsets, pa.py_buffer(lower)], offset=apart.offset)


def pick(flat: np.ndarray, sizes: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches number ``items`` of ``flat``, which holds stretches of the given sizes end to end, and their sizes."""
    counts = sizes[items]
    first = np.cumsum(sizes) - sizes
    return flat[np.repeat(first[items] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())], counts


class WordEncoder:
    """Encodes texts word by word and remembers the words, up to ``CACHED_IDS`` ids and one batch of texts.

    Beyond that only words that came in several batches stay, so memory doesn't grow with the number of texts.
    Valid for tokenizers that drop white space, lower-case, and part letters and digits from the marks ``,.;:!?``:
    the ids of a text are then the ids of its white-space separated words in order.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.mark = self._ids([MARK])[0]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.flat, self.sizes, self.batches = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int32)

    def _forget_rare(self) -> None:
        """Keep the words of more than one batch since the last time, unless they alone fill half of the room."""
        stay = np.flatnonzero(self.batches > 1)
        if self.sizes[stay].sum() > CACHED_IDS // 2:
            return self._forget()
        words = list(self.known)
        self.known = {words[k]: i for i, k in enumerate(stay.tolist())}
        self.flat, self.sizes = pick(self.flat, self.sizes, stay)
        self.batches = np.zeros(len(stay), np.int32)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        # The library's results take many times the room of the ids, so only a few are held at once.
        return [np.array(e.ids, np.uint32) for i in range(0, len(texts), AT_ONCE)
                for e in self.tokenizer.encode_batch_fast(texts[i:i + AT_ONCE], add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode words that are not known yet, many in one text with a marking word after each."""
        plain = [w for w in words if MARK not in w]
        found, sizes = [self.flat], [self.sizes]
        groups = [plain[i:i + JOINED] for i in range(0, len(plain), JOINED)]
        for ids in self._ids([f" {MARK} ".join([*g, ""]) for g in groups]):
            ends = np.flatnonzero(ids == self.mark)
            found.append(np.delete(ids, ends))
            sizes.append(np.diff(ends, prepend=-1) - 1)
        other = [w for w in words if MARK in w]
        single = self._ids(other)
        self.flat = np.concatenate([*found, *single])
        self.sizes = np.concatenate([*sizes, np.array([len(x) for x in single], np.int64)])
        self.known.update(zip(chain(plain, other), range(len(self.known), len(self.sizes))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` end to end, and the number of ids of each text; null counts as empty."""
        words = pc.ascii_split_whitespace(spread_words(texts))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.flat) > CACHED_IDS:
            self._forget_rare()
        self._learn([w for w in distinct if w not in self.known])
        place = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        self.batches = np.concatenate([self.batches, np.zeros(len(self.sizes) - len(self.batches), np.int32)])
        self.batches[place] += 1

        out, counts = pick(self.flat, self.sizes, place[coded.indices.to_numpy(zero_copy_only=False)])
        ends = np.concatenate([[0], np.cumsum(counts)])
        cuts = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))])
        return out, np.diff(ends[cuts])
