"""Row-level change records: normalisation and current-state views.

Raw records carry ``topic`` (``<server>.<database>.<table>``), ``op`` in any
case, ``before``/``after`` string maps and the commit time ``ts_ms``.  The
helpers here give every downstream job the same reading of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _empty_image():
    return F.create_map().cast("map<string,string>")


def normalize_changes(raw: DataFrame) -> DataFrame:
    """(change_id, database, table, op, before, after, ts_ms) per raw record.

    ``op`` is lower-cased with ``create`` renamed ``insert``; a missing image
    becomes an empty map.  Replays are kept.
    """
    parts = F.split(F.col("topic"), r"\.", -1)
    op = F.lower(F.col("op"))
    return raw.select(
        "change_id",
        F.get(parts, 1).alias("database"),
        F.get(parts, 2).alias("table"),
        F.when(op == "create", F.lit("insert")).otherwise(op).alias("op"),
        F.coalesce(F.col("before"), _empty_image()).alias("before"),
        F.coalesce(F.col("after"), _empty_image()).alias("after"),
        "ts_ms",
    )


def for_table(changes: DataFrame, table: str) -> DataFrame:
    """Normalised changes of one source table.

    The suffix test on ``topic`` is pushed into the Parquet scan.
    """
    return normalize_changes(changes.where(F.col("topic").endswith("." + table))).where(F.col("table") == table)


def _order_key() -> Column:
    return F.struct("ts_ms", "change_id")


def current_images(changes: DataFrame) -> DataFrame:
    """The live row of every (table, id): latest change wins, deletes remove.

    One aggregate per identity (map-side partial, so hot ids are cheap): the
    change with the largest (ts_ms, change_id).
    """
    ident = F.when(F.col("op") == "delete", F.col("before")["id"]).otherwise(F.col("after")["id"])
    latest = (changes.withColumn("id", ident).where(F.col("id").isNotNull())
              .groupBy("table", "id")
              .agg(F.max_by(F.struct("op", "after", "ts_ms"), _order_key()).alias("last")))
    return (latest.where(F.col("last.op") != "delete")
            .select("table", "id", F.col("last.after").alias("image"), F.col("last.ts_ms").alias("ts_ms")))


def current_table(raw: DataFrame, table: str) -> DataFrame:
    """Current rows of one table as (id, image, ts_ms)."""
    return current_images(for_table(raw, table)).drop("table")


def first_inserts(raw: DataFrame, table: str) -> DataFrame:
    """Insert after-images of a fact table, one per id (the earliest change).

    Replayed records collapse to the first one, so facts count once.
    """
    ins = for_table(raw, table).where(F.col("op") == "insert")
    return (ins.withColumn("id", F.col("after")["id"]).where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.min_by(F.struct("after", "ts_ms", "change_id"), _order_key()).alias("first"))
            .select("id", F.col("first.after").alias("after"), F.col("first.ts_ms").alias("ts_ms"),
                    F.col("first.change_id").alias("change_id")))


def latest_images(raw: DataFrame, table: str, ops: tuple[str, ...]) -> DataFrame:
    """Per id, the after image of the latest change among ``ops``."""
    ch = for_table(raw, table).where(F.col("op").isin(*ops))
    return (ch.withColumn("id", F.col("after")["id"]).where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.max_by(F.struct("after", "ts_ms", "change_id"), _order_key()).alias("last"))
            .select("id", F.col("last.after").alias("after"), F.col("last.ts_ms").alias("ts_ms"),
                    F.col("last.change_id").alias("change_id")))
