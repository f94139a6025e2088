"""Access to the raw tables of a data set folder.

Each table is one Parquet dataset named ``<root>/<name>.parquet``.  Reading
through this helper keeps column pruning and filter pushdown intact: callers
select and filter afterwards and Catalyst pushes both into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "app_log", "db_changes", "route_rules", "device_log", "visit_actions",
    "cities", "ad_clicks", "user_behavior", "logins", "order_events",
    "receipts", "sensor_readings",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load one raw table of the data set at ``root``."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table, a single file or a folder of files, as a stream of its files, oldest first."""
    # A file stream takes a plain path for a folder; a pattern may also match a single file.
    return spark.readStream.schema(read_table(spark, root, name).schema).parquet(table_path(root, f"{{{name}}}"))
