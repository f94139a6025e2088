"""Change-data, wide-table, statistics and dashboard jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.plans import applog_layers as layers
from marketflow.plans import cdc, history, orders, serving, stats
from marketflow.plans import devices as dev
from marketflow.session import checkpoint_root, pin_utc
from marketflow.sources import changes as cdc_src
from marketflow.sources.tables import read_table, stream_table, table_path
from marketflow.streaming import shop
from marketflow.streaming import warehouse as stream

# Dashboard parameters of the stored jobs.
REPORT_DAY = "2026-03-04"
SEARCH_WORDS = "pro phone"
FACET_GENDER = "F"
FACET_WORDS = "phone case"
# How long after later ones an order, payment or product event may still reach the dashboard.
DASHBOARD_DELAY = "30 days"


def _changes(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, root, "db_changes")


def normalize_changes(spark: SparkSession, root: str) -> DataFrame:
    return cdc_src.normalize_changes(_changes(spark, root))


def materialize_current_tables(spark: SparkSession, root: str) -> DataFrame:
    return cdc.materialize_current_tables(cdc_src.normalize_changes(_changes(spark, root)))


def route_changes_static(spark: SparkSession, root: str) -> DataFrame:
    return cdc.route_static(cdc_src.normalize_changes(_changes(spark, root)))


def _routed(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return cdc.route_by_rules(cdc_src.normalize_changes(_changes(spark, root)), read_table(spark, root, "route_rules"))


def route_changes_by_rules(spark: SparkSession, root: str) -> DataFrame:
    return _routed(spark, root)[0].select("change_id", "sink_type", "sink_table", "columns", "ts_ms")


def maintain_dimension_tables(spark: SparkSession, root: str) -> DataFrame:
    return cdc.maintain_dimensions(_routed(spark, root)[0])


def user_profile_upsert(spark: SparkSession, root: str) -> DataFrame:
    return orders.user_profiles(_changes(spark, root))


def partition_users_by_phone(spark: SparkSession, root: str) -> DataFrame:
    cur = cdc.materialize_current_tables(cdc_src.normalize_changes(_changes(spark, root).where(
        F.col("topic").endswith(".user_info")))).where(F.col("table") == "user_info")
    users = cur.select(F.col("id").try_cast("bigint").alias("id"), F.col("image")["phone_num"].alias("phone_num"))
    return users.withColumn("bucket", cdc.phone_bucket("phone_num"))


def _cell_versions(spark: SparkSession, root: str) -> DataFrame:
    return cdc.cell_versions(cdc.cells(cdc_src.normalize_changes(_changes(spark, root))))


def cell_versions(spark: SparkSession, root: str) -> DataFrame:
    return _cell_versions(spark, root)


def cell_range_scan(spark: SparkSession, root: str) -> DataFrame:
    return cdc.cell_range_scan(_cell_versions(spark, root), "user_info", "1000100", "1000200")


def order_wide(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_wide(_changes(spark, root))


def payment_wide(spark: SparkSession, root: str) -> DataFrame:
    return orders.payment_wide(_changes(spark, root))


def sale_detail(spark: SparkSession, root: str) -> DataFrame:
    return orders.sale_detail(_changes(spark, root))


def order_revenue_facts(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_revenue_facts(_changes(spark, root)).drop("ts_ms")


def product_stats(spark: SparkSession, root: str) -> DataFrame:
    ch = _changes(spark, root)
    detail = layers.detail_rows(layers.repaired_records(read_table(spark, root, "app_log")))
    wide = orders.order_lines(ch)
    return stats.product_stats(detail.where(F.col("kind") == "page"), detail.where(F.col("kind") == "display"),
                               ch, wide, orders.paid_lines(ch, wide), orders.product_dim(ch))


def _order_stats(ch: DataFrame) -> DataFrame:
    """Revenue rankings need the order measures only."""
    return stats.order_stats(orders.order_lines(ch), orders.product_dim(ch))


def _province_dim(ch: DataFrame) -> DataFrame:
    return orders.dimension(ch, "base_province", orders.PROVINCE_FIELDS)


def province_stats(spark: SparkSession, root: str) -> DataFrame:
    ch = _changes(spark, root)
    return stats.province_stats(orders.order_lines(ch), _province_dim(ch))


def realtime_order_stream(spark: SparkSession, root: str) -> DataFrame:
    """Read change records and log lines as streams through all layers of the order warehouse; its province statistics.

    The stored tables stay in a new folder of the shared checkpoint directory.
    """
    pin_utc(spark)
    folder = f"{checkpoint_root(spark).rstrip('/')}/orders-{uuid.uuid4().hex}"
    stream.run_layers(stream_table(spark, root, "db_changes"), stream_table(spark, root, "app_log"),
                      table_path(root, "route_rules"), f"{folder}/tables", f"{folder}/checkpoints")
    return stream.province_stats_view(spark, f"{folder}/tables")


def realtime_shop_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Read log lines and change records as streams, store all statistics, and show one day's panels from them.

    The stored tables stay in a new folder of the shared checkpoint directory.
    """
    pin_utc(spark)
    folder = f"{checkpoint_root(spark).rstrip('/')}/shop-{uuid.uuid4().hex}"
    shop.run_shop(stream_table(spark, root, "db_changes"), stream_table(spark, root, "app_log"),
                  table_path(root, "route_rules"), f"{folder}/tables", f"{folder}/checkpoints", DASHBOARD_DELAY)
    return shop.panels(spark, f"{folder}/tables", REPORT_DAY)


def product_keyword_stats(spark: SparkSession, root: str) -> DataFrame:
    """Ten-second counts of the keywords in the names of clicked, carted and ordered products."""
    return stats.product_keyword_stats(product_stats(spark, root))


def gmv_total(spark: SparkSession, root: str) -> DataFrame:
    return serving.gmv_total(_order_stats(_changes(spark, root)), REPORT_DAY)


def _names(ch: DataFrame, table: str, key: str, field: str, alias: str) -> DataFrame:
    d = orders.dimension(ch, table, {alias: (field, None)})
    return d.withColumnRenamed(table + "_key", key)


def top_brands(spark: SparkSession, root: str) -> DataFrame:
    ch = _changes(spark, root)
    return serving.top_brands(_order_stats(ch), _names(ch, "base_trademark", "tm_id", "tm_name", "tm_name"),
                              REPORT_DAY)


def top_categories_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    ch = _changes(spark, root)
    return serving.top_categories_by_revenue(
        _order_stats(ch), _names(ch, "base_category3", "category3_id", "name", "category3_name"), REPORT_DAY)


def top_product_families(spark: SparkSession, root: str) -> DataFrame:
    ch = _changes(spark, root)
    return serving.top_product_families(_order_stats(ch),
                                        _names(ch, "spu_info", "spu_id", "spu_name", "spu_name"), REPORT_DAY)


def revenue_by_province(spark: SparkSession, root: str) -> DataFrame:
    return serving.revenue_by_province(province_stats(spark, root), REPORT_DAY)


def _visitor_stats(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return layers.visitor_stats(read_table(spark, root, "app_log"))


def new_vs_returning(spark: SparkSession, root: str) -> DataFrame:
    return serving.new_vs_returning(spark, _visitor_stats(spark, root), REPORT_DAY)


def hourly_visitors(spark: SparkSession, root: str) -> DataFrame:
    return serving.hourly_visitors(spark, _visitor_stats(spark, root), REPORT_DAY)


def keyword_scores(spark: SparkSession, root: str) -> DataFrame:
    from marketflow.jobs.applog import keyword_stats

    return serving.keyword_scores(keyword_stats(spark, root), REPORT_DAY)


def sale_search(spark: SparkSession, root: str) -> DataFrame:
    return serving.sale_search(orders.sale_detail(_changes(spark, root)), REPORT_DAY, SEARCH_WORDS, 1, 20)


def sale_demographics(spark: SparkSession, root: str) -> DataFrame:
    return serving.sale_demographics(spark, orders.sale_detail(_changes(spark, root)), REPORT_DAY, SEARCH_WORDS)


def faceted_sale_search(spark: SparkSession, root: str) -> DataFrame:
    return serving.faceted_search(orders.sale_detail(_changes(spark, root)), FACET_GENDER, FACET_WORDS, "user_level")


def _devices(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, root, "device_log")


def daily_active_devices(spark: SparkSession, root: str) -> DataFrame:
    return dev.daily_active_devices(_devices(spark, root))


def new_devices_per_day(spark: SparkSession, root: str) -> DataFrame:
    return dev.new_devices_per_day(_devices(spark, root))


def coupon_abuse_alerts(spark: SparkSession, root: str) -> DataFrame:
    return dev.coupon_abuse_alerts(_devices(spark, root))


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    d = _devices(spark, root)
    return serving.daily_totals(spark, dev.daily_active_devices(d), dev.new_devices_per_day(d),
                                orders.order_revenue_facts(_changes(spark, root)), REPORT_DAY)


def hourly_vs_yesterday(spark: SparkSession, root: str) -> DataFrame:
    return serving.hourly_vs_yesterday(dev.daily_active_devices(_devices(spark, root)),
                                       orders.order_revenue_facts(_changes(spark, root)), REPORT_DAY)


def device_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each day's new devices that come back a given number of days later."""
    return dev.device_retention(_devices(spark, root))


def cell_delete(spark: SparkSession, root: str) -> DataFrame:
    """Cells after removing the newest price of every SKU, all e-mail addresses, and the rows that the shop deleted."""
    changes = cdc_src.normalize_changes(_changes(spark, root))
    cells = cdc.cell_versions(cdc.cells(changes))
    at = lambda scope, family, name: (cells.where((F.col("family") == family) & (F.col("qualifier") == name))
                                      .select(F.lit(scope).alias("scope"), "row_key", "family", "qualifier").distinct())
    gone = changes.where(F.col("op") == "delete").select(F.lit("family").alias("scope"), F.col("before")["id"].alias("row_key"),
                                                         F.col("table").alias("family"), F.lit(None).cast("string").alias("qualifier")).distinct()
    return cdc.cell_delete(cells, at("newest", "sku_info", "price").union(at("column", "user_info", "email")).union(gone)).select(
        "row_key", "family", "qualifier", "rank", "version", "value")


def cogroup_orders_details(spark: SparkSession, root: str) -> DataFrame:
    """Current orders and current order details side by side, per order id."""
    raw = _changes(spark, root)
    field = lambda name, kind: F.col("image")[name].try_cast(kind).alias(name)
    order = F.struct(field("id", "bigint"), field("user_id", "bigint"), field("order_status", "string"), field("total_amount", "decimal(16,2)"))
    detail = F.struct(field("id", "bigint"), field("sku_id", "bigint"), field("sku_num", "bigint"), field("split_total_amount", "decimal(16,2)"))
    heads = cdc_src.current_table(raw, "order_info").select(field("id", "bigint").alias("order_id"), order.alias("o"))
    lines = cdc_src.current_table(raw, "order_detail").select(field("order_id", "bigint"), detail.alias("d"))
    both = heads.unionByName(lines, allowMissingColumns=True)
    return both.groupBy("order_id").agg(F.sort_array(F.collect_list("o")).alias("orders"), F.sort_array(F.collect_list("d")).alias("details"))


def row_history(spark: SparkSession, root: str) -> DataFrame:
    """Dated versions of every source row."""
    return history.row_history(cdc_src.normalize_changes(_changes(spark, root)))


def mispriced_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines charged at another price than the one in force when they were ordered."""
    raw = _changes(spark, root)
    return history.mispriced_lines(raw, cdc_src.for_table(raw, "sku_info"))


def revenue_by_search(spark: SparkSession, root: str) -> DataFrame:
    """Order revenue by the last phrase that each buyer had searched in the day before."""
    pages = layers.page_rows(layers.repaired_records(read_table(spark, root, "app_log")))
    return history.revenue_by_search(pages, orders.order_revenue_facts(_changes(spark, root)))
