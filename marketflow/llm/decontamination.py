"""Detection of benchmark passages in documents: a prefix-filtered join of word shingles, checked word by word."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.llm.batches import settled

WINDOW = 10
SHINGLE = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BREAKS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
MOST_SLOTS = 1 << 22


def words(text: str) -> Column:
    """Words of a text: runs of ASCII letters (A-Z lower-cased), digits and all characters beyond ASCII."""
    plain = F.btrim(F.translate(text, UPPER + BREAKS, LOWER + " " * len(BREAKS)))
    return F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, " +"))


def shingle(at: Column, size: int, column: str = "words") -> Column:
    return F.xxhash64(*(F.get(column, at + k) for k in range(size)))


class SlotFilter:
    """Three-probe Bloom filter as one binary constant with a byte per slot, so the scan itself can test a hash."""

    def __init__(self, hashes: DataFrame):
        n = hashes.count()
        self.slots = min(MOST_SLOTS, max(1 << 16, 1 << (24 * n).bit_length()))
        table = bytearray(self.slots)
        # No more rows than slots can arrive here.
        for row in hashes.select(F.explode(F.array(*self.places(F.col("hash")))).alias("slot")).distinct().toLocalIterator():
            table[row.slot] = 1
        self.table = F.lit(table)

    def places(self, value: Column) -> list[Column]:
        return [F.shiftrightunsigned(value, shift).bitwiseAND(F.lit(self.slots - 1)).cast("int") for shift in (0, 21, 42)]

    def maybe(self, value: Column) -> Column:
        return reduce(and_, (F.substring(self.table, slot + 1, F.lit(1)) == F.lit(bytearray(b"\1")) for slot in self.places(value)))


def item_windows(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct windows (window, words) of all items, and which item holds which window.

    A window is ``WINDOW`` consecutive words; an item of fewer words is one window. Items without words have none.
    """
    own = items.select(F.col("item_id").cast("string").alias("item_id"), words("text").alias("all")).where(F.size("all") > 0)
    length = F.least(F.size("all"), F.lit(WINDOW))
    cut = own.select("item_id", F.explode(F.transform(F.sequence(F.lit(1), F.size("all") - length + 1),
                                                      lambda i: F.slice("all", i, length))).alias("words"))
    held = settled(cut.select(F.sha2(F.array_join("words", " "), 256).alias("window"), "item_id", "words").distinct())
    return held.select("window", "words").distinct(), held.select("window", "item_id")


def find_passages(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All documents (row, doc_id, version, n_words), occurrences (row, start, stop, window), and the windows' items."""
    windows, holders = item_windows(items)
    size = F.least(F.size("words"), F.lit(SHINGLE))
    spots = windows.select("window", "words", F.explode(F.sequence(F.lit(0), F.size("words") - size)).alias("offset"))
    sizes = [r[0] for r in windows.select(size).distinct().collect()]  # five values at most
    if not sizes:
        sizes = [SHINGLE]
    hashed = settled(spots.select("window", "words", "offset", F.coalesce(
        *(F.when(size == k, shingle(F.col("offset"), k)) for k in sizes)).alias("hash")))
    known = SlotFilter(hashed.select("hash").distinct())

    # One pass over the texts: a row per document (at -1) and one per position whose shingle an item may hold.
    at = F.col("at")
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), F.coalesce(words("text"), F.array().cast("array<string>")).alias("words")).withColumn(
        "row", F.monotonically_increasing_id())
    spread = texts.select("row", "doc_id", "version", "words", F.explode(F.sequence(F.lit(-1), F.size("words") - 1)).alias("at"))
    tests = {k: (at >= 0) & (at + k <= F.size("words")) & known.maybe(shingle(at, k)) for k in sizes}
    begin = F.greatest(at - (WINDOW - SHINGLE), F.lit(0))
    found = settled(spread.where(reduce(or_, tests.values(), at < 0)).select(
        "row", F.when(at < 0, F.col("doc_id")).alias("doc_id"), F.when(at < 0, F.col("version")).alias("version"), F.size("words").alias("n_words"), "at", begin.alias("begin"),
        F.when(at >= 0, F.slice("words", begin + 1, at + WINDOW - begin)).alias("near"),
        F.array_compact(F.array(*(F.when(t, shingle(at, k)) for k, t in tests.items()))).alias("hashes")))

    # Every shingle of a window must occur, so its rarest one is prefix enough. A shingle no document has rules it out.
    seen = found.where(at >= 0).select("row", "n_words", "at", "begin", "near", F.explode("hashes").alias("hash"))
    common = seen.groupBy("hash").agg(F.count("*").alias("times"))
    rarest = (hashed.join(common, "hash", "left").groupBy("window")
              .agg(F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "offset", "hash")).alias("best"), F.first("words").alias("words"))
              .where(F.col("best.times") > 0).select("window", "words", "best.offset", "best.hash"))
    start = at - F.col("offset")
    passages = (seen.join(rarest, "hash")
                .where((start >= 0) & (start + F.size("words") <= F.col("n_words")))
                .where(F.slice("near", start - F.col("begin") + 1, F.size("words")) == F.col("words"))
                .select("row", start.alias("start"), (start + F.size("words")).alias("stop"), "window"))
    return found.where(at < 0).select("row", "doc_id", "version", "n_words"), passages, holders


def covered(spans: Column) -> Column:
    """Number of positions that sorted (start, stop) spans cover together."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(spans, zero, lambda acc, s: F.struct(
        F.greatest(acc["end"], s["stop"]).alias("end"),
        (acc["n"] + F.greatest(s["stop"] - F.greatest(acc["end"], s["start"]), F.lit(0))).alias("n")))["n"]


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document row, how many words lie in benchmark windows and which items those windows belong to.

    Null texts have no words. Items with a null or wordless text match nothing; those with a null id mark words
    but are not listed. Repeated items count once. An empty table of items leaves all documents clean.
    """
    texts, passages, holders = find_passages(docs, items)
    hits = passages.groupBy("row").agg(covered(F.array_sort(F.collect_set(F.struct("start", "stop")))).cast("long").alias("n_hit"))
    listed = (passages.select("row", "window").distinct().join(holders, "window").groupBy("row")
              .agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    items_ = F.coalesce("items", F.array().cast("array<string>"))
    return texts.join(hits, "row", "left").join(listed, "row", "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.size(items_).cast("long").alias("n_items"),
        F.sha2(F.array_join(items_, ",").cast("binary"), 256).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents none of whose words lies in a benchmark window, with all their columns.

    Id and text together tell documents apart, so null or repeated ids cost no clean document.
    """
    texts, passages, _ = find_passages(docs, items)
    bad = texts.join(passages.select("row"), "row", "left_semi").select(F.col("doc_id").alias("id"), "version").distinct()
    rows = docs.select(F.struct("*").alias("kept"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"))
    clean = rows.join(bad, rows["id"].eqNullSafe(bad["id"]) & (rows["version"] == bad["version"]), "left_anti")
    return clean.select("kept.*")
