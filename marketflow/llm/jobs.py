"""Named jobs over a folder of corpus tables: ``job(spark, root)`` reads ``<root>/<table>.parquet`` whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm import byte_pairs, decontamination, language_model, licences, line_dedup, near_duplicates as near, packing, quality_rules, site_quality, token_store, toxicity
from marketflow.llm.tokens import tokenizer_path
from marketflow.sources.tables import read_table


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, how many go because three documents or more share them, and a digest of the rest."""
    out = line_dedup.drop_shared_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the words that lie in ten-word windows of benchmark items, and a digest of those items."""
    return decontamination.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document piece in training sequences of at most 4096 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_path())


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per document: word, symbol and repetition counts, and whether rules and compression bands keep it."""
    return quality_rules.rate_documents(read_table(spark, root, "documents"))


def site_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its quality given its text, source and the source's section in its language."""
    return site_quality.site_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its toxicity by a classifier trained on the labels that are not held out."""
    return toxicity.toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Per document: where its token ids lie in the stored corpus, with a checksum of what the files hold."""
    return token_store.store_round_trip(read_table(spark, root, "documents"), tokenizer_path())


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the licence sentences it has, in order, and the licences they name."""
    return licences.scan_licences(read_table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the class of copies and near copies it belongs to, named by its smallest doc_id."""
    return near.near_duplicates(read_table(spark, root, "documents"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its log10 probability under word counts and under a recurrent model, both learned from the corpus."""
    return language_model.score_documents(read_table(spark, root, "documents"))


def byte_pair_digests(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the number of its byte-level BPE tokens, with digests of their ids and of the text they decode to."""
    return byte_pairs.digest_round_trip(read_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"))
