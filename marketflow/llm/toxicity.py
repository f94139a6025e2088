"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.batches import id_type, map_texts, settled
from marketflow.session import ship_code

SIZES = (4, 5, 6)
TABLE_BITS = 20


def grams(text: str | None) -> np.ndarray:
    """Distinct n-grams of the lower-cased UTF-8 text, each packed exactly into 64 bits; spaces mark its ends."""
    data = np.frombuffer(b" %s " % " ".join((text or "").lower().split()).encode(), np.uint8).astype(np.uint64)
    out = []
    for n in SIZES:
        if len(data) >= n:
            key = np.full(len(data) - n + 1, n, np.uint64)
            for k in range(n):
                key = key << np.uint64(8) | data[k:len(data) - n + 1 + k]
            out.append(key)
    return np.unique(np.concatenate(out)) if out else np.empty(0, np.uint64)


@dataclass(frozen=True)
class Model:
    """Linear weights by n-gram, sorted by key; a text scores the logistic of bias plus the weights it holds."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float


def weigh(columns: list[np.ndarray], y: np.ndarray, r: np.ndarray, rounds: int = 300, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression with an L2 penalty; both classes count equally.

    ``columns`` lists which features each text has; feature j has the value ``r[j]``.
    """
    row = np.repeat(np.arange(len(y)), list(map(len, columns)))
    col = np.concatenate(columns)
    share = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    value = r[col]
    w, bias = np.zeros(len(r)), 0.0
    m, v = np.zeros(len(r) + 1), np.zeros(len(r) + 1)
    for t in range(1, rounds + 1):  # Adam on the full batch
        z = np.bincount(row, value * w[col], len(y)) + bias
        err = share * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y)
        g = np.append(np.bincount(col, value * err[row], len(r)) + penalty * w, err.sum())
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        move = 0.02 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return w * r, float(bias)


def gram_counts(sample: DataFrame) -> DataFrame:
    """In how many toxic and in how many other texts each n-gram occurs."""

    def step(batch):
        toxic = batch.column("toxic").to_numpy() == 1
        held = [grams(t) for t in batch.column("text").to_pylist()]
        keys, at = np.unique(np.concatenate(held), return_inverse=True)
        of_toxic = np.repeat(toxic, list(map(len, held)))
        counts = [np.bincount(at[side], minlength=len(keys)) for side in (of_toxic, ~of_toxic)]
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *map(pa.array, counts)], ["gram", "toxic", "other"])

    parts = map_texts(sample.select("text", "toxic"), lambda: step, "gram long, toxic long, other long")
    return parts.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def features_of(sample: DataFrame, keys: np.ndarray) -> DataFrame:
    """Which of the sorted n-grams ``keys`` each text has, by their numbers."""

    def step(batch):
        found = [np.searchsorted(keys, g[np.isin(g, keys)]) for g in map(grams, batch.column("text").to_pylist())]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array(found, pa.list_(pa.int32()))],
                                          ["doc_id", "toxic", "features"])

    return map_texts(sample, lambda: step, f"doc_id {id_type(sample)}, toxic int, features array<int>")


def score_text(model: Model, text: str | None) -> float:
    found = grams(text)
    at = np.minimum(np.searchsorted(model.keys, found), max(0, len(model.keys) - 1))
    z = model.bias + (model.weights[at][model.keys[at] == found].sum() if len(model.keys) else 0.0)
    return float(1 / (1 + np.exp(-np.clip(z, -50, 50))))


def scorer(model: Model):
    """A fast form of ``score_text`` for many texts: a hash table of the model's n-grams answers most lookups."""
    mix, shift = np.uint64(0x9E3779B97F4A7C15), np.uint64(64 - TABLE_BITS)
    maybe = np.zeros(1 << TABLE_BITS, bool)
    maybe[(model.keys * mix) >> shift] = True

    def score(text: str | None) -> float:
        data = np.frombuffer(b" %s " % " ".join((text or "").lower().split()).encode(), np.uint8).astype(np.uint64)
        hits = []
        key = data
        for n in range(2, SIZES[-1] + 1):
            if len(data) < n:
                break
            key = key[:-1] << np.uint64(8) | data[n - 1:]
            if n in SIZES:
                full = key | np.uint64(n << 8 * n)
                hits.append(full[maybe[(full * mix) >> shift]])
        found = np.unique(np.concatenate(hits)) if hits else np.empty(0, np.uint64)
        z = model.bias
        if len(found) and len(model.keys):
            at = np.minimum(np.searchsorted(model.keys, found), len(model.keys) - 1)
            z += model.weights[at][model.keys[at] == found].sum()
        return float(1 / (1 + np.exp(-np.clip(z, -50, 50))))

    return score


def held_out(doc_id) -> F.Column:
    """Every fifth document by the checksum of its id is kept for evaluation; a null id is not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 2000, features: int = 2000, smooth: float = 1.0) -> Model:
    """Train on at most ``per_class`` labelled documents of each class, drawn by a hash of the id.

    Every n-gram gets r, the log ratio of its smoothed document rates in toxic and other texts. The ``features`` with
    the most separating power (|r| times the square root of their count) become binary features scaled by r. Only
    they and their places in the drawn texts reach the driver. Held-out ids, null labels and labels without a document
    are left out; repeated labels count once. With one class only, every text scores that class's side of 0.5.
    """
    known = (labels.select("doc_id", "toxic").where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    drawn = None
    for label in (0, 1):
        some = known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        drawn = some if drawn is None else drawn.union(some)
    # At most two classes' worth of ids, so the small side is bounded and the texts need no shuffle.
    sample = settled(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))
    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return Model(np.empty(0, np.uint64), np.empty(0), 1.0 if 1 in size else -1.0)
    rate = [F.log((F.col(c) + smooth) / (size[label] + 2 * smooth)) for c, label in (("toxic", 1), ("other", 0))]
    best = (gram_counts(sample).select("gram", (rate[0] - rate[1]).alias("r"), (F.col("toxic") + F.col("other")).alias("n"))
            .orderBy((F.abs("r") * F.sqrt("n")).desc(), "gram").limit(features).toArrow().sort_by("gram"))
    keys, r = best.column("gram").to_numpy().astype(np.uint64), best.column("r").to_numpy()
    rows = features_of(sample, keys).toArrow().sort_by("doc_id")
    columns = [np.array(x, np.int64) for x in rows.column("features").to_pylist()]
    return Model(keys, *weigh(columns, rows.column("toxic").to_numpy().astype(float), r))


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``score`` (0 to 1) of every document row from its whole text; null and empty texts get the bare bias."""
    shared = docs.sparkSession.sparkContext.broadcast((model.keys, model.weights, model.bias))

    def make():
        score = scorer(Model(*shared.value))

        def step(batch):
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([score(t) for t in batch.column("text").to_pylist()], pa.float64())], ["doc_id", "score"])

        return step

    return map_texts(docs.select("doc_id", "text"), make, f"doc_id {id_type(docs)}, score double")


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents with a model fitted to the labels that are not held out."""
    return score_documents(docs, fit(docs, labels)).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The document rows that score under 0.5, with all their columns."""
    ship_code()
    model = fit(docs, labels)
    shared = docs.sparkSession.sparkContext.broadcast((model.keys, model.weights, model.bias))

    def run(batches):
        score = scorer(Model(*shared.value))
        for batch in batches:
            keep = [score(t) < 0.5 for t in batch.column("text").to_pylist()]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
