"""File sources and sinks: text, delimited, JSON, topic folders, keyed and daily sinks.

Sinks that may be re-run write to partitions they own and replace them
whole (dynamic partition overwrite), so replaying a batch never duplicates
rows.  Where a sink merges with data already stored, the merged result is cut
from its lineage with ``checkpoint()`` (in the folder the session names in
``spark.checkpoint.dir``) before it replaces the partitions it was read from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketflow.session import checkpoint_root


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of files or folders, each tagged with its file name."""
    return spark.read.text(paths).select("value", F.col("_metadata.file_name").alias("file_name"))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",",
                   header: bool = False) -> DataFrame:
    """Typed rows from comma, tab, space or underscore separated text."""
    return spark.read.schema(schema).option("sep", sep).option("header", header).option("mode", "PERMISSIVE").csv(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON lines, bound to ``schema`` when given (inference scans the data once more)."""
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.json(path)


def write_files(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite", sep: str = ",",
                partition_by: list[str] | None = None) -> None:
    """Write JSON, delimited text, plain text or Parquet."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w.option("sep", sep).csv(path)
    else:
        w.format(fmt).save(path)


def catalog_query(spark: SparkSession, sql: str, **views: DataFrame) -> DataFrame:
    """Register DataFrames as temporary views and run SQL over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def topic_encode(df: DataFrame, topic: str | None = None, topic_col: str | None = None,
                 fmt: str = "json", key: str | None = None) -> DataFrame:
    """(topic, key, value) message rows: a fixed topic or one named by each row."""
    cols = [c for c in df.columns if c != topic_col]
    value = F.to_json(F.struct(*cols)) if fmt == "json" else F.to_csv(F.struct(*cols))
    t = F.col(topic_col) if topic_col else F.lit(topic)
    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(t.alias("topic"), k.alias("key"), value.alias("value"))


def topic_write(df: DataFrame, path: str, **kw) -> None:
    """Messages into a topic folder, one sub-folder per topic."""
    topic_encode(df, **kw).write.mode("append").partitionBy("topic").parquet(path)


def topic_decode(messages: DataFrame, topic: str, schema: str, fmt: str = "json") -> DataFrame:
    """Rows of one topic decoded from text, CSV or JSON values (batch or stream)."""
    m = messages.where(F.col("topic") == topic)
    if fmt == "text":
        return m.select("value")
    parsed = F.from_json("value", schema) if fmt == "json" else F.from_csv("value", schema)
    return m.select(parsed.alias("r")).select("r.*")


def split_output_by_content(df: DataFrame, col: str, needle: str) -> DataFrame:
    """Label rows whose text contains ``needle`` (duplicates kept), for a partitioned write."""
    return df.withColumn("output", F.when(F.col(col).contains(needle), F.lit("match")).otherwise(F.lit("other")))


def write_partitioned_sorted(df: DataFrame, path: str, part_col: str, sort_cols: list[str]) -> None:
    """One output folder per value of ``part_col``, rows sorted inside each file."""
    (df.repartition(part_col).sortWithinPartitions(*sort_cols)
     .write.mode("overwrite").partitionBy(part_col).parquet(path))


def land_by_event_date(landed: DataFrame, path: str) -> None:
    """Write raw lines under their own event day; re-running replaces, never duplicates."""
    (landed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dt").parquet(path))


def keyed_upsert(batch: DataFrame, path: str, batch_id: int) -> None:
    """Append one batch of keyed rows to an upsert log under its batch id (replays overwrite it)."""
    batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def latest_per_key(log: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The current view of an upsert log: last write per key by ``order``."""
    cols = [c for c in log.columns if c not in keys]
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("r"))
    return best.select(*keys, *[F.col("r." + c).alias(c) for c in cols])


def daily_document_sink(spark: SparkSession, docs: DataFrame, path: str, id_col: str, day_col: str,
                        existing: DataFrame | None = None) -> None:
    """One partition per day, idempotent on id within it; rows without an id always append.

    Only the days present in ``docs`` are rewritten: their stored rows are
    merged with the new ones (a new row replaces a stored one with its id),
    the merge is cut from its lineage, and the touched day partitions are
    replaced.
    """
    merged = docs.withColumn("_new", F.lit(1))
    if existing is not None:
        days = docs.select(day_col).distinct()
        old = existing.join(days, day_col, "left_semi").withColumn("_new", F.lit(0))
        merged = merged.unionByName(old)
    keep_null = merged.where(F.col(id_col).isNull())
    w = Window.partitionBy(day_col, id_col).orderBy(F.desc("_new"))
    keyed = merged.where(F.col(id_col).isNotNull()).withColumn("_rn", F.row_number().over(w)) \
        .where("_rn = 1").drop("_rn")
    checkpoint_root(spark)
    out = keyed.unionByName(keep_null).drop("_new").checkpoint()
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(day_col).parquet(path))
