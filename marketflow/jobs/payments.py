"""Payment reconciliation, login and order-timeout jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketflow.plans import payments as pm
from marketflow.sources.tables import read_table


def _pays(spark: SparkSession, root: str) -> DataFrame:
    return pm.payments(read_table(spark, root, "order_events"))


def reconcile_payments(spark: SparkSession, root: str) -> DataFrame:
    return pm.reconcile(_pays(spark, root), read_table(spark, root, "receipts"))


def pay_receipt_interval_join(spark: SparkSession, root: str) -> DataFrame:
    return pm.pay_receipt_interval_join(_pays(spark, root), read_table(spark, root, "receipts"))


def pay_receipt_outer_join(spark: SparkSession, root: str) -> DataFrame:
    return pm.pay_receipt_outer_join(_pays(spark, root), read_table(spark, root, "receipts"))


def login_failure_bursts(spark: SparkSession, root: str) -> DataFrame:
    return pm.login_failure_bursts(read_table(spark, root, "logins"))


def order_payment_timeout(spark: SparkSession, root: str) -> DataFrame:
    return pm.order_payment_timeout(read_table(spark, root, "order_events"))


def guessed_logins(spark: SparkSession, root: str) -> DataFrame:
    """Successful logins that look guessed: they follow repeated failures within a minute."""
    return pm.guessed_logins(read_table(spark, root, "logins"))
