"""Stored outputs read back equal to the job results, and re-running changes nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketflow.jobs import applog, store, warehouse
from marketflow.sources import files
from tests.compare import data_dir, spark_rows


@pytest.fixture(scope="module")
def out():
    return tempfile.mkdtemp(prefix="run-")


def _rows(df, cols):
    return spark_rows(df.select(*cols))


@pytest.mark.parametrize("writer,job,by", [
    (store.store_routed_static, warehouse.route_changes_static, "target"),
    (store.store_users_by_phone, warehouse.partition_users_by_phone, "bucket"),
    (store.store_current_tables, warehouse.materialize_current_tables, "table"),
])
def test_outputs_round_trip_and_rerun(spark, out, writer, job, by):
    path = os.path.join(out, writer.__name__)
    writer(spark, data_dir(), path)
    writer(spark, data_dir(), path)
    want = job(spark, data_dir())
    got = spark.read.parquet(path)
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_users_sorted_inside_each_output(spark, out):
    path = os.path.join(out, "phones_sorted")
    store.store_users_by_phone(spark, data_dir(), path)
    for b in range(5):
        ids = [r.id for r in spark.read.parquet(os.path.join(path, f"bucket={b}")).collect()]
        assert ids == sorted(ids)


def test_log_lands_by_event_day(spark, out):
    path = os.path.join(out, "landed")
    store.store_log_by_day(spark, data_dir(), path)
    store.store_log_by_day(spark, data_dir(), path)
    got = spark.read.parquet(path)
    want = applog.land_app_log_by_day(spark, data_dir())
    assert _rows(got.select("log_id", F.col("dt").cast("date"), "line"), ["log_id", "dt", "line"]) == \
        _rows(want, ["log_id", "dt", "line"])


def test_sale_detail_daily_sink_is_idempotent(spark, out):
    path = os.path.join(out, "sales")
    store.store_sale_detail(spark, data_dir(), path)
    store.store_sale_detail(spark, data_dir(), path, existing=spark.read.parquet(path))
    want = warehouse.sale_detail(spark, data_dir())
    got = spark.read.parquet(path).withColumn("dt", F.col("dt").cast("date"))
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_coupon_alert_replays_change_nothing(spark, out):
    path = os.path.join(out, "alerts")
    store.store_coupon_alerts(spark, data_dir(), path, 0)
    store.store_coupon_alerts(spark, data_dir(), path, 0)
    cur = files.latest_per_key(spark.read.parquet(path), ["mid", "alert_minute"], ["batch_id"])
    want = warehouse.coupon_abuse_alerts(spark, data_dir())
    cols = ["mid", "alert_minute", "window_start", "window_end"]
    assert _rows(cur, cols) == _rows(want, cols)
