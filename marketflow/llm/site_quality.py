"""Quality scores that combine a document classifier with what its site and section usually publish."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.llm.batches import id_type, map_texts

PUNCTUATION = b".,;:!?'\"()-"
LETTERS_UP = bytes(range(65, 91))
DIGITS = b"0123456789"
SIGNS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in PUNCTUATION)


def features(text: str | None) -> list[float]:
    """Shape of a text: size, character classes, and how much its words and lines repeat."""
    data = (text or "").encode()
    words, size = data.split(), max(1, len(data))
    lines = [x for x in data.split(b"\n") if x]
    share = lambda chars: (len(data) - len(data.translate(None, chars))) / size
    n = max(1, len(words))
    ends = sum(w[-1] in b".,;:!?" for w in words) / n
    distinct = len(set(words)) / n
    return [np.log1p(len(words)), share(LETTERS_UP), share(DIGITS), share(PUNCTUATION), share(SIGNS), len(data) / n / 10, ends,
            distinct, distinct * np.log1p(len(words)), 1 - len(set(lines)) / max(1, len(lines)), share(b"!"), float(not words)]


def train(rows: np.ndarray, good: np.ndarray, counts: np.ndarray, penalty: float = 1.0, rounds: int = 25) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logistic regression by Newton steps on standardised features and their squares: mean, scale and weights.

    Row i stands for ``counts[i]`` documents.
    """
    x = np.hstack([rows, rows ** 2])
    mean = np.average(x, axis=0, weights=counts)
    scale = np.sqrt(np.average((x - mean) ** 2, axis=0, weights=counts)) + 1e-9
    x = np.hstack([(x - mean) / scale, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    ridge = penalty * np.diag(np.append(np.ones(len(w) - 1), 1e-3))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (counts * (p - good)) + ridge @ w)
    return mean, scale, w


def with_features(docs: DataFrame, keys: list[str]) -> DataFrame:
    """``doc_id``, the site columns and the text's features; texts stay in the tasks that read them."""

    def make():
        def step(batch):
            rows = [features(t) for t in batch.column("text").to_pylist()]
            return pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", *keys)), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", *keys, "features"])

        return step

    kinds = ", ".join(f"{k} string" for k in keys)
    return map_texts(docs.select("doc_id", *keys, "text"), make, f"doc_id {id_type(docs)}, {kinds}, features array<double>")


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 5000):
    """Train on at most ``per_class`` labelled documents of each class, drawn by a hash of the id; None without both classes.

    Drawn documents stand for all labelled ones of their class, so the model keeps the classes' true shares.
    """
    known = labels.select("doc_id", "quality").where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    drawn = [known.where(F.col("quality") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    sizes = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    # Two classes' worth of ids at most: small enough to broadcast, so the texts need no shuffle.
    some = docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
    own = with_features(some.withColumn("quality", F.col("quality").cast("string")), ["quality"])
    got = own.select("doc_id", "quality", "features").toArrow().sort_by("doc_id")
    good = got.column("quality").to_pandas().astype(float).to_numpy()
    if not len(good) or good.min() == good.max():
        return None
    stands_for = np.array([max(1.0, sizes[k] / per_class) for k in (0, 1)])
    return train(np.array(got.column("features").to_pylist()), good, stands_for[good.astype(int)])


def logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def shrink(groups: DataFrame, mean: Column, name: str) -> DataFrame:
    """Posterior mean rate ``name`` of each group (n, good) under a Beta prior around ``mean``.

    The prior's weight is fitted to all groups by moments: the less the true rates of groups differ, the more
    documents it counts as. One row of sums is all that leaves the executors.
    """
    rate, expected = F.col("good") / F.col("n"), mean * (1 - mean)
    sums = groups.where(F.col("n") > 1).agg(F.sum(F.col("n") * (rate - mean) ** 2).alias("spread"), F.sum(expected).alias("noise"),
                                            F.sum(F.col("n") * expected).alias("scale"), F.sum("n").alias("n"), F.count("*").alias("groups")).first()
    between = max(((sums.spread or 0) - (sums.noise or 0)) / max(1.0, (sums.n or 0) - (sums.groups or 0)), 0.0)
    typical = (sums.scale or 0.2) / (sums.n or 1)
    prior = min(1e6, typical / max(between, 1e-9))
    return groups.withColumn(name, (F.col("good") + prior * mean) / (F.col("n") + prior))


def site_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", threshold: float = 0.2,
                 per_class: int = 5000) -> DataFrame:
    """Quality of every document row from its text, its host and its section of the host.

    The classifier's probabilities are summed by (host, path) and host; sparse sections shrink toward their host,
    sparse hosts toward the global rate. The final log-odds are the document's own plus what its section's
    posterior adds to the global rate. A null host or path is a group of its own; a null text counts as empty.
    Without labels of both classes every document's own evidence is one half. The classifier learns from at most
    ``per_class`` labelled documents of each class.
    """
    model = fit(docs, labels, per_class)
    sites = docs.select("doc_id", "text", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                        F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"))
    rows = with_features(sites, ["host", "path"])
    if model is None:
        z = F.lit(0.0)
    else:
        mean, scale, w = (a.tolist() for a in model)
        half = len(mean) // 2
        x = [F.get("features", F.lit(i)) for i in range(half)]
        z = sum(((v - m) / s * k for v, m, s, k in zip([*x, *(v * v for v in x)], mean, scale, w)), F.lit(w[-1]))
    evidence = F.least(F.greatest(1 / (1 + F.exp(-z)), F.lit(1e-6)), F.lit(1 - 1e-6))
    scored = rows.select("doc_id", "host", "path", evidence.alias("evidence"))

    sections = scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("evidence").alias("good"))
    hosts = sections.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = hosts.agg(F.sum("good") / F.sum("n")).first()[0] or 0.5
    by_host = shrink(hosts, F.lit(total), "host_rate").select("host", "host_rate")
    by_path = shrink(sections.join(by_host, "host"), F.col("host_rate"), "path_rate").select("host", "path", "host_rate", "path_rate")
    odds = logit(F.col("evidence")) + logit(F.col("path_rate")) - logit(F.lit(total))
    score = 1 / (1 + F.exp(-odds))
    return scored.join(by_path, ["host", "path"]).select(
        "doc_id", "host", "path", "evidence", "host_rate", "path_rate", score.alias("score"), (score >= threshold).alias("kept"))
