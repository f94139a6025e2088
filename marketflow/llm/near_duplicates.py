"""Near-duplicate classes of documents: DartMinHash signatures, banded joining and exact verification."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.llm.batches import id_type, map_texts, settled

SHINGLE = 5
BANDS, ROWS = 28, 6  # finds a pair of similarity 0.8 with probability 0.9998
FINEST = 6  # the first interval of ranks is [0, 2 ** -FINEST)
SKETCH = 16  # 64-bit words of a parity sketch

_PLAIN = np.array([c if c > 127 or chr(c).isalnum() else 32 for c in range(256)], np.uint8)
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers."""
    with np.errstate(over="ignore"):
        x = (x ^ x >> np.uint64(30)) * _M1
        x = (x ^ x >> np.uint64(27)) * _M2
        return x ^ x >> np.uint64(31)


def dart_signatures(elements: np.ndarray, weights: np.ndarray | None, owner: np.ndarray, owners: int, k: int) -> np.ndarray:
    """DartMinHash signatures (owners, k) of weighted sets given as parallel arrays, sorted by owner.

    Every element has a fixed random shower of darts over (weight, rank), one per unit of area, and each dart
    belongs to one of k coordinates. A set keeps the darts that land below its elements' weights; per coordinate
    the earliest rank is its signature. Two sets agree on a coordinate with the probability of their weighted
    Jaccard similarity. Ranks are searched only as far as about k ln k darts lie, and further where one is
    missing. Without ``weights`` every element weighs one, and repeated elements count once. Empty sets get infinity.
    """
    first = np.full(owners * k, np.inf)
    mass = np.bincount(owner, weights, owners)
    some = mass > 0
    reach = np.full(owners, -1)
    reach[some] = np.maximum(0, np.ceil(np.log2(k * (math.log(k) + 1) / mass[some])) + FINEST)
    seed, own, level, limit = mix(elements), owner, None, None
    if weights is not None:  # one column for each started unit of weight; darts above the weight miss
        high = np.ceil(weights).astype(np.int64)
        column = np.repeat(np.arange(len(elements)), high)
        level = np.arange(len(column)) - np.repeat(np.cumsum(high) - high, high)
        seed, own, limit = mix(seed[column] + level.astype(np.uint64)), owner[column], weights[column]
    cell = 0
    while len(seed):
        start, size = (0.0, 2.0 ** -FINEST) if cell == 0 else (2.0 ** (cell - 1 - FINEST),) * 2
        parts = max(1, int(size) // 4)  # a Poisson number of darts for each part, by inversion
        rate = size / parts
        for part in range(parts):
            base = mix(seed ^ np.uint64((cell << 40) + part + 1))
            sure = total = term = math.exp(-rate)
            hit = np.flatnonzero(base >= np.uint64(int(sure * 2.0 ** 64)))
            number = 0
            while len(hit):
                number += 1
                dart = mix(base[hit] + np.uint64(number))
                rank = start + rate * (part + (dart >> np.uint64(24)) * 2.0 ** -40)
                slot = own[hit] * k + ((dart & np.uint64(0xFFFFFF)) * np.uint64(k) >> np.uint64(24)).astype(np.int64)
                if limit is not None:
                    below = level[hit] + (mix(dart) >> np.uint64(11)) * 2.0 ** -53 < limit[hit]
                    slot, rank = slot[below], rank[below]
                np.minimum.at(first, slot, rank)
                term *= rate / number
                total += term
                if total >= 1 - 1e-15:
                    break
                hit = hit[base[hit] >= np.uint64(int(total * 2.0 ** 64))]
        ending = np.flatnonzero(reach == cell)
        reach[ending[np.isinf(first.reshape(owners, k)[ending]).any(axis=1)]] += 1
        cell += 1
        if (reach[some] < cell).any():
            live = reach[own] >= cell
            seed, own = seed[live], own[live]
            if limit is not None:
                level, limit = level[live], limit[live]
    return first.reshape(owners, k)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Hashed shingles of each text with their text's number, and a digest of each text's words.

    Words are runs of letters, digits and characters beyond ASCII, in lower case. Fewer than five words make one
    shingle.
    """
    lower = pc.utf8_lower(pc.fill_null(texts, ""))
    _, offsets, data = lower.buffers()
    plain = _PLAIN[np.frombuffer(data or b"", np.uint8)]  # byte for byte, so the offsets stay
    plain = pa.Array.from_buffers(lower.type, len(lower), [None, offsets, pa.py_buffer(plain)], offset=lower.offset)
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(plain))
    coded = words.flatten().dictionary_encode()
    known = np.array([int.from_bytes(hashlib.blake2b(w.encode(), digest_size=8).digest(), "little") for w in coded.dictionary.to_pylist()], np.uint64)
    values = known[coded.indices.to_numpy(zero_copy_only=False)] if len(known) else np.empty(0, np.uint64)
    sizes = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    stops = np.cumsum(sizes)
    digests = [hashlib.blake2b(values[b - n:b], digest_size=8).digest() for b, n in zip(stops, sizes)]
    long = sizes >= SHINGLE
    hashed = mix(values)
    for k in range(1, SHINGLE):
        hashed = mix(hashed[:-1] + values[k:]) if len(hashed) else hashed
    valid = np.ones(len(hashed), bool)
    for k in range(1, SHINGLE):  # windows that would run into the next text
        cut = stops - k
        valid[cut[(cut >= 0) & (cut < len(valid))]] = False
    owner = np.repeat(np.arange(len(sizes)), sizes)[:len(hashed)][valid]
    hashed = hashed[valid]
    short = np.flatnonzero(~long & (sizes > 0))
    if len(short):
        whole = np.array([int.from_bytes(digests[i], "little") for i in short], np.uint64)
        owner, hashed = np.concatenate([owner, short]), np.concatenate([hashed, whole])
        order = np.argsort(owner, kind="stable")
        owner, hashed = owner[order], hashed[order]
    return owner, hashed, digests


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``version`` (a hash of the text), ``text_key`` (equal for texts with the same words), and one hash per band."""

    def make():
        def step(batch):
            owner, hashed, digests = shingle_sets(batch.column("text"))
            n = batch.num_rows
            marks = dart_signatures(hashed, None, owner, n, BANDS * ROWS).view(np.uint64).reshape(n, BANDS, ROWS)
            bands = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (n, BANDS))
            for r in range(ROWS):
                bands = mix(bands + marks[:, :, r])
            sizes = np.bincount(owner, minlength=n)
            offsets = pa.array(np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]), pa.int32())
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("version"), pa.array(np.frombuffer(b"".join(digests), "<i8")),
                 pa.ListArray.from_arrays(offsets, pa.array(bands[sizes > 0].reshape(-1).view(np.int64)))],
                ["doc_id", "version", "text_key", "bands"])

        return step

    return map_texts(docs.select("doc_id", "text", F.xxhash64("text").alias("version")), make,
                     f"doc_id {id_type(docs)}, version long, text_key long, bands array<long>")


def shingles_of(texts: DataFrame) -> DataFrame:
    """``text_key``, the distinct shingle hashes and their parity sketch, of texts whose key is the ``wanted`` one.

    Each shingle flips one bit of the sketch, so two sets differ in at least as many shingles as their sketches in bits.
    """

    def make():
        def step(batch):
            owner, hashed, digests = shingle_sets(batch.column("text"))
            order = np.lexsort((hashed, owner))
            owner, hashed = owner[order], hashed[order]
            fresh = np.ones(len(owner), bool)
            fresh[1:] = (owner[1:] != owner[:-1]) | (hashed[1:] != hashed[:-1])
            owner, hashed = owner[fresh], hashed[fresh]
            bits = (mix(hashed) % np.uint64(64 * SKETCH)).astype(np.int64)
            sketch = np.zeros(batch.num_rows * SKETCH, np.uint64)
            np.bitwise_xor.at(sketch, owner * SKETCH + bits // 64, np.uint64(1) << (bits % 64).astype(np.uint64))
            sketches = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * SKETCH, pa.int32()), pa.array(sketch.view(np.int64)))
            offsets = pa.array(np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=batch.num_rows))]), pa.int32())
            sets = pa.ListArray.from_arrays(offsets, pa.array(hashed.view(np.int64)))
            keys = pa.array(np.frombuffer(b"".join(digests), "<i8"))
            return pa.RecordBatch.from_arrays([keys, sets, sketches], ["text_key", "shingles", "sketch"]).filter(pc.equal(keys, batch.column("wanted")))

        return step

    return map_texts(texts, make, "text_key long, shingles array<long>, sketch array<long>")


def are_stars(pairs: DataFrame) -> bool:
    """Whether every node that is the larger one of a pair (a, b), a > b, is in no other pair."""
    ends = pairs.select(F.col("a").alias("node"), F.explode(F.array(F.lit(None), "b")).alias("smaller"))
    ends = ends.select(F.coalesce("smaller", "node").alias("node"), F.col("smaller").isNull().alias("larger"))
    return ends.groupBy("node").agg(F.bool_or("larger").alias("larger"), F.count("*").alias("n")).where("larger and n > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): every linked node with its component's smallest node as ``label``.

    Alternates between joining each node's larger neighbours to its smallest one and doing the same with its smaller
    ones, until all links are stars; paths shrink by half or more in each turn. The links stay distributed.
    """
    pairs = settled(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    while not are_stars(pairs):
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").union(low).distinct()
        pairs = settled(small)
    stars = pairs.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return settled(stars.union(stars.select(F.col("label").alias("node"), "label")).distinct())


def linkable(sets: DataFrame, similarity: float, turns: int = 3) -> DataFrame:
    """Texts that can have a link at all, with ``size`` and ``common``, the number of shingles that others of them have too.

    Shingles that no other candidate has lie outside every intersection, so a heavily edited copy drops out. Counting
    again without the texts that dropped out rules out more; any number of ``turns`` is exact.
    """
    alive = sets
    for _ in range(turns):
        single = (alive.select("text_key", F.explode("shingles").alias("shingle")).groupBy("shingle")
                  .agg(F.count("*").alias("texts"), F.min("text_key").alias("text_key")).where("texts = 1")
                  .groupBy("text_key").agg(F.count("*").alias("single")))
        sized = alive.select("text_key", F.size("shingles").alias("size")).join(single, "text_key", "left")
        sized = sized.select("text_key", "size", (F.col("size") - F.coalesce("single", F.lit(0))).alias("common"))
        able = settled(sized.where(F.col("common") >= similarity * F.col("size")))
        alive = sets.join(able.select("text_key"), "text_key", "left_semi")
    return able


def linked_texts(docs: DataFrame, marks: DataFrame, similarity: float) -> DataFrame:
    """Components of texts (text_key) whose shingle sets have a Jaccard similarity of ``similarity`` or more.

    Texts that share a band meet in its bucket. Each bucket first compares everyone with the member that has most
    in common with others, as an original has. Buckets whose members don't all belong together by then go on with
    eight times as many members in each turn, up to all, so large groups of copies settle after few comparisons and
    no link inside a bucket is lost. Pairs whose counts or sketches rule a link out are not compared.
    """
    met = marks.select("text_key", "bands").dropDuplicates(["text_key"]).select("text_key", F.explode(F.array_distinct("bands")).alias("bucket"))
    count = F.count("*").alias("n")
    # Copies meet in many buckets with the same members: one of them is enough.
    members = [F.bit_xor(F.xxhash64("text_key", F.lit(seed))).alias(f"members_{seed}") for seed in (1, 2)]
    buckets = met.groupBy("bucket").agg(count, *members).where("n > 1").groupBy("n", "members_1", "members_2")
    met = settled(met.join(buckets.agg(F.min("bucket").alias("bucket")).select("bucket"), "bucket"))
    one = F.min(F.struct(F.col("doc_id").alias("id"), "version")).alias("one")
    keys = met.select("text_key").distinct().join(marks.groupBy("text_key").agg(one), "text_key")
    keys = keys.select(F.col("text_key").alias("wanted"), "one.*")
    texts = docs.select("doc_id", "text").join(
        keys, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("version"))).select("wanted", "text")
    sets = settled(shingles_of(texts).dropDuplicates(["text_key"]))
    members = met.join(linkable(sets, similarity), "text_key")
    members = members.join(members.groupBy("bucket").agg(count).where("n > 1"), "bucket")
    state = settled(members.withColumn("label", F.col("text_key")))

    labels, largest, pivots = None, 0, 1
    while True:
        order = F.xxhash64("text_key", "bucket", F.lit(pivots))
        if pivots == 1:
            best = F.max(F.struct((F.col("common") / F.col("size")).alias("share"), order.alias("order"), "text_key", "size", "common", "label"))
            lead = state.groupBy("bucket").agg(best.alias("p")).select("bucket", "p.*")
        else:
            draw = F.pmod(order, F.lit(1 << 30)) / float(1 << 30)
            # Of two members that don't belong together, one at least is outside the bucket's largest component.
            lead = state.where((F.col("label") != F.col("main")) & ((F.col("n") <= 4 * pivots) | (draw < pivots / F.col("n"))))
        sketched = [] if pivots == 1 else ["sketch"]
        lead = lead.select("bucket", *(F.col(c).alias(f"{c}_b") for c in ("text_key", "size", "common", "label", *sketched)))
        most = F.least("common", "common_b")
        possible = (F.col("label") != F.col("label_b")) & (most >= similarity * (F.col("size") + F.col("size_b") - most))
        if sketched:
            apart = F.aggregate(F.zip_with("sketch", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
            both = F.col("size") + F.col("size_b")
            possible &= both - apart >= similarity * (both + apart)
        pairs = (state.join(lead, (state["bucket"] == lead["bucket"]) & possible)
                 .select(F.least("text_key", "text_key_b").alias("a"), F.greatest("text_key", "text_key_b").alias("b")).distinct())
        shared = F.size(F.array_intersect("left", "right"))
        found = settled(pairs.join(sets.select(F.col("text_key").alias("a"), F.col("shingles").alias("left")), "a")
                        .join(sets.select(F.col("text_key").alias("b"), F.col("shingles").alias("right")), "b")
                        .where(shared >= similarity * (F.size("left") + F.size("right") - shared)).select("a", "b"))
        # Buckets that have compared all their pairs are done, and so are those whose members belong together.
        compared = 2 if pivots == 1 else 4 * pivots
        state = state.where(F.col("n") > compared)
        if labels is None or not found.isEmpty():  # else all members keep their labels
            links = found if labels is None else found.union(labels.select(F.col("node").alias("a"), F.col("label").alias("b")))
            labels = components(links)
            open_ = state.drop("label", "main", "sketch").join(labels.withColumnRenamed("node", "text_key"), "text_key", "left")
            open_ = open_.withColumn("label", F.coalesce("label", "text_key"))
            parts = open_.groupBy("bucket", "label").agg(F.count("*").alias("held")).groupBy("bucket")
            mixed = (parts.agg(F.count("*").alias("parts"), F.max(F.struct("held", "label")).alias("most")).where("parts > 1")
                     .select("bucket", F.col("most.label").alias("main")))
            state = settled(open_.join(mixed, "bucket").join(sets.select("text_key", "sketch"), "text_key"))
            largest = state.agg(F.max("n")).first()[0] or 0
        if largest <= compared:
            return labels
        pivots *= 8


def classes(docs: DataFrame, similarity: float) -> DataFrame:
    """``doc_id``, ``version``, ``text_key`` and ``label``, equal within a class, of every document row."""
    marks = settled(signatures(docs))
    labels = linked_texts(docs, marks, similarity)
    return (marks.select("doc_id", "version", "text_key").join(labels.withColumnRenamed("node", "text_key"), "text_key", "left")
            .withColumn("label", F.coalesce("label", "text_key")))


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``class_id`` of every document row: the smallest doc_id among the documents it is linked to, itself included.

    Texts with the same words are copies, empty and null ones too. Other texts are linked if their sets of
    five-word shingles have a Jaccard similarity of ``similarity`` or more; links are transitive. ``text_key``
    names the text, so a class is a set of texts plus their copies. A class of null ids only has a null class_id.
    """
    rows = classes(docs, similarity)
    least = rows.groupBy("label").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return rows.join(least, "label").select("doc_id", "class_id", "class_size", "text_key")


def keep_one_each(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One document row of each class, with all its columns: one with the smallest id, or with a null id if no other has any.

    Id and text together tell documents apart, so an id on several texts costs none of them, and of repeated rows
    one stays.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), "version")).alias("first")
    chosen = classes(docs, similarity).groupBy("label").agg(first).select("first.id", "first.version")
    # The join and the numbering share these keys, so that whole texts are shuffled once.
    no_id = F.lit(0).cast(docs.schema["doc_id"].dataType)
    keys = [F.coalesce("id", no_id).alias("key"), F.col("id").isNull().alias("unnamed"), "version"]
    rows = docs.select(F.struct("*").alias("kept"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"))
    same = ["key", "unnamed", "version"]
    place = F.row_number().over(Window.partitionBy(*same).orderBy("unnamed"))
    rows = rows.select("kept", *keys).join(chosen.select(*keys), same, "left_semi")
    return rows.withColumn("place", place).where("place = 1").select("kept.*")
