"""Spelling variants, periodic runs and byte-level BPE against brute force and the tokenizers library; all texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marketflow.llm import byte_pairs, periodic_runs, spellings
from marketflow.llm.tokens import tokenizer_path

DOCS = "doc_id long, text string, n int, word string, size int, ids string"
ODD = [None, "", " \n ", "one", "x" * 3000, "the " * 700]


def frame(spark, texts):
    # Columns named like the operators' own must not disturb them.
    return spark.createDataFrame([(i, t, 0, "a", 0, "b") for i, t in enumerate(texts)], DOCS)


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    p = next((i for i, x in enumerate(a) if x != b[i]), len(a))
    return a[p + (len(a) == len(b)):] == b[p + 1:]


@pytest.fixture(scope="module")
def misspelt():
    rng = random.Random(4)
    stems = ["".join(rng.choices("abcdeé", k=rng.randint(5, 9))) for _ in range(60)]
    words = [rng.choice(stems) for _ in range(2500)]
    for i in range(0, len(words), 3):
        at = rng.randrange(len(words[i]))
        words[i] = words[i][:at] + rng.choice(["", "a", "b" + words[i][at]]) + words[i][at + 1:]
    rng.shuffle(words)
    words += ["overcome"] * 20 + ["overcame"] * 8 + ["overdame"] * 3  # a variant of a variant
    return [" ".join(words[i:i + 50]).upper() if i % 100 else "1".join(words[i:i + 50]) for i in range(0, len(words), 50)]


def test_spelling_variants_match_brute_force(spark, misspelt):
    texts = misspelt + ODD + misspelt[:2]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(lower)) if len(w) >= 5)
    counts = {w: n for w, n in counts.items() if n >= 3}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=w) for w in counts}
    form = {w: best[w] if counts[best[w]] >= 2 * counts[w] else None for w in counts}

    def root(word):
        return root(form[word]) if form[word] else word

    want = {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}
    got = spellings.group_spellings(frame(spark, texts))
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)
    assert sum(f is not None for f in form.values()) > 20 and any(form[f] for f in form.values() if f)
    assert spellings.group_spellings(frame(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("largest", [20_000, 40, 2])
def test_split_groups_lose_and_repeat_no_pair(spark, largest):
    """Many words share a long beginning or ending, so groups must be split several times."""
    rng = random.Random(largest)
    part = lambda: "".join(rng.choices("abc", k=rng.randint(0, 3)))
    words = sorted({a + part() + b for a in ("", "overcome") for b in ("", "ness") for _ in range(120)} - {""})
    table = spark.createDataFrame([(w, 3) for w in words], "word string, n long")
    got = [(r.word, r.near) for r in spellings.near_words(table, largest).collect()]
    assert len(got) == len(set(got)) and set(got) == {(a, b) for a in words for b in words if one_edit(a, b)}


def runs_by_trial(words, shortest=12):
    found, n = [], len(words)
    for q in range(1, n // 2 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(shortest, 2 * q) and not any(
                    words[i:i + length - d] == words[i + d:i + length] for d in range(1, q)):
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_periodic_runs_match_a_trial_of_every_period(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(400):
        words = rng.choices("abcdefghijklmnopqrstuvwxyz"[:rng.choice([1, 2, 3, 6, 26])], k=rng.randint(0, 80))
        for _ in range(rng.randint(0, 2)):
            at, period = rng.randint(0, len(words)), rng.randint(1, 20)
            words[at:at] = (words[at:at + period] or ["z"]) * rng.randint(2, 5)
        texts.append(rng.choice([" ", "\n\t"]).join(words) + rng.choice(["", " "]))
    texts += ODD + texts[:2]
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.text) for r in periodic_runs.collapse_runs(frame(spark, texts)).collect()}
    repeats = 0
    for i, t in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0D]+", t or "")
        runs = runs_by_trial(words)
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert got[i] == (runs, " ".join(w for k, w in enumerate(words) if k not in gone)), t
        repeats += len(runs)
    assert repeats > 200 and len(got) == len(texts)
    assert periodic_runs.collapse_runs(frame(spark, texts).limit(0)).count() == 0


def test_lags_are_scanned_in_blocks(monkeypatch):
    words = np.array([0, 1, 2] * 30 + [3, 3, 1, 2] * 9 + [5, 6])
    whole = periodic_runs.find_runs(words, np.zeros(len(words), int))
    monkeypatch.setattr(periodic_runs, "BLOCK", 7)
    assert whole.tolist() == periodic_runs.find_runs(words, np.zeros(len(words), int)).tolist()
    assert [tuple(r) for r in whole.tolist()] == runs_by_trial(words.tolist())


def test_byte_pairs_equal_the_library(spark):
    rng = random.Random(6)
    parts = ["a", "the", " the", " ", "  ", "\n", "\r\n", "\t", "　", "\xa0", "\x85", " ", "​", "\x00", "é", "é", "ß", "漢字",
             "😀", "1", "²", "½", "'s", "'ll", "'", "!", "aaaa", "<|endoftext|>", "<|endof", "\U00010940", "՘"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(3000)] + ODD + ["Zx" * 4000]
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    encoded = byte_pairs.encode_documents(frame(spark, texts), path)
    back = {r.doc_id: (r.n_tokens, np.frombuffer(r.ids, np.uint32).tolist(), r.text)
            for r in byte_pairs.decode_documents(encoded, path).collect()}
    for i, t in enumerate(texts):
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert back[i] == (len(ids), ids, library.decode(ids, skip_special_tokens=False)), repr(t)
        assert back[i][2] == (t or "")
    assert byte_pairs.digest_round_trip(frame(spark, texts).limit(0), path).count() == 0


def test_coder_forgets_and_decodes_any_ids(monkeypatch):
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    library = Tokenizer.from_str(definition)
    coder = byte_pairs.PairCoder(definition)
    monkeypatch.setattr(byte_pairs, "CACHED_IDS", 3)
    for text in ("some words here", "other words there", "some words here"):
        ids, counts = coder.encode(pa.array([text, None]))
        assert ids.tolist() == library.encode(text).ids and counts.tolist() == [len(ids), 0]
    rng = np.random.default_rng(1)
    for _ in range(300):
        ids = rng.integers(0, 50257, 8)
        assert coder.decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False)
