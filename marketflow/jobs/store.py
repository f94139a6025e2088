"""Storing job results: one output per target, bucket or day, safe to re-run.

Every writer replaces exactly the partitions present in the result (dynamic
partition overwrite), so running a job again, or for the same input slice,
leaves the stored table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.jobs import applog, warehouse
from marketflow.sources import files


def write_outputs(df: DataFrame, path: str, by: str, sort: list[str] | None = None) -> None:
    """One folder per value of ``by``; rows sorted by ``sort`` inside each output."""
    out = df.repartition(by)
    if sort:
        # The writer needs rows grouped by the output column; sorting by it first keeps ``sort`` intact.
        out = out.sortWithinPartitions(by, *sort)
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)


def store_routed_static(spark: SparkSession, root: str, path: str) -> None:
    """Order, order-detail and user change outputs, one per target."""
    write_outputs(warehouse.route_changes_static(spark, root), path, "target")


def store_error_split(spark: SparkSession, root: str, path: str) -> None:
    """Error and normal records as two outputs."""
    df = applog.error_log_split(spark, root).withColumn(
        "output", F.when(F.col("has_error"), F.lit("error")).otherwise(F.lit("normal")))
    write_outputs(df, path, "output")


def store_users_by_phone(spark: SparkSession, root: str, path: str) -> None:
    """Five user outputs by phone prefix, each sorted by user id."""
    write_outputs(warehouse.partition_users_by_phone(spark, root), path, "bucket", ["id"])


def store_log_by_day(spark: SparkSession, root: str, path: str) -> None:
    """Raw lines under their own event day."""
    files.land_by_event_date(applog.land_app_log_by_day(spark, root), path)


def store_current_tables(spark: SparkSession, root: str, path: str) -> None:
    """Each current source table in its own folder."""
    write_outputs(warehouse.materialize_current_tables(spark, root), path, "table", ["id"])


def store_sale_detail(spark: SparkSession, root: str, path: str, existing: DataFrame | None = None) -> None:
    """Sale lines, one partition per day, idempotent on the detail id."""
    sales = warehouse.sale_detail(spark, root)
    files.daily_document_sink(spark, sales, path, "order_detail_id", "dt", existing)


def store_coupon_alerts(spark: SparkSession, root: str, path: str, batch_id: int = 0) -> None:
    """Alerts into an upsert log keyed by (device, minute); replays rewrite their batch."""
    files.keyed_upsert(warehouse.coupon_abuse_alerts(spark, root), path, batch_id)
