"""Wide order and payment tables: interval joins of facts plus dimensions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.functions.money import money
from marketflow.functions.timecols import parse_utc_text, ts_to_utc_date, ts_to_utc_hour, whole_years_between
from marketflow.sources.changes import current_table, first_inserts, latest_images

AGE_AS_OF = "2026-03-09"


def _img(field: str, alias: str | None = None, cast: str | None = None, src: str = "after"):
    c = F.col(src)[field]
    if cast == "money":
        c = money(c)
    elif cast:
        c = c.try_cast(cast)
    return c.alias(alias or field)


def order_facts(changes_raw: DataFrame) -> DataFrame:
    return order_columns(first_inserts(changes_raw, "order_info"))


def order_columns(images: DataFrame) -> DataFrame:
    """Typed order columns of (after, ts_ms) rows; works on streams too."""
    return images.select(
        _img("id", "order_id", "bigint"), _img("user_id", cast="bigint"), _img("province_id", cast="bigint"),
        _img("order_status"), _img("total_amount", cast="money"), _img("original_total_amount", cast="money"),
        _img("feight_fee", cast="money"), parse_utc_text(F.col("after")["create_time"]).alias("create_time"),
        "ts_ms")


def detail_facts(changes_raw: DataFrame) -> DataFrame:
    return detail_columns(first_inserts(changes_raw, "order_detail"))


def detail_columns(images: DataFrame) -> DataFrame:
    """Typed order line columns of (after, ts_ms) rows."""
    return images.select(
        _img("id", "detail_id", "bigint"), _img("order_id", cast="bigint"), _img("sku_id", cast="bigint"),
        _img("sku_name"), _img("sku_num", cast="bigint"), _img("order_price", cast="money"),
        _img("split_total_amount", cast="money"), _img("split_activity_amount", cast="money"),
        _img("split_coupon_amount", cast="money"),
        parse_utc_text(F.col("after")["create_time"]).alias("detail_time"), F.col("ts_ms").alias("detail_ts_ms"))


def payment_facts(changes_raw: DataFrame) -> DataFrame:
    return payment_columns(first_inserts(changes_raw, "payment_info"))


def payment_columns(images: DataFrame) -> DataFrame:
    """Typed payment columns of (after, ts_ms) rows."""
    return images.select(
        _img("id", "payment_id", "bigint"), _img("order_id", cast="bigint"), _img("user_id", cast="bigint"),
        _img("total_amount", cast="money"), _img("payment_type"),
        parse_utc_text(F.col("after")["create_time"]).alias("payment_create_time"),
        parse_utc_text(F.col("after")["callback_time"]).alias("callback_time"))


def dimension(changes_raw: DataFrame, table: str, fields: dict[str, tuple[str, str | None]]) -> DataFrame:
    """Current rows of a dimension table as typed columns keyed by ``id``."""
    return dimension_columns(current_table(changes_raw, table), table, fields)


def dimension_columns(cur: DataFrame, table: str, fields: dict[str, tuple[str, str | None]]) -> DataFrame:
    """Typed columns of current (id, image) rows; the key is named after the table."""
    cols = [F.col("id").try_cast("bigint").alias(table + "_key")]
    for alias, (field, cast) in fields.items():
        c = F.col("image")[field]
        cols.append((c.try_cast(cast) if cast else c).alias(alias))
    return cur.select(*cols)


def user_columns(cur: DataFrame, as_of: str = AGE_AS_OF) -> DataFrame:
    """Gender, level and age of current (id, image) user rows."""
    return cur.select(F.col("id").try_cast("bigint").alias("user_key"),
                      F.col("image")["gender"].alias("user_gender"),
                      F.col("image")["user_level"].alias("user_level"),
                      whole_years_between(F.col("image")["birthday"], as_of).alias("user_age"))


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_ts: str, right_ts: str,
                  lower_s: int, upper_s: int, how: str = "inner") -> DataFrame:
    """Equal keys and ``left_ts + lower <= right_ts <= left_ts + upper`` (ends included).

    The equality drives a shuffled (or broadcast) hash/sort-merge join; the
    time bound is a residual predicate, so no pairs outside a key are built.
    """
    cond = ((left[left_key] == right[right_key]) &
            (right[right_ts] >= left[left_ts] + F.expr(f"INTERVAL {lower_s} SECONDS")) &
            (right[right_ts] <= left[left_ts] + F.expr(f"INTERVAL {upper_s} SECONDS")))
    return left.join(right, cond, how)


def order_lines(changes_raw: DataFrame) -> DataFrame:
    """Details within [-5 s, +15 min] of their order, with the order's own columns."""
    return join_lines(order_facts(changes_raw), detail_facts(changes_raw))


def join_lines(orders: DataFrame, details: DataFrame) -> DataFrame:
    """``order_lines`` of typed orders and details, both tables or both streams."""
    j = interval_join(orders, details, "order_id", "order_id", "create_time", "detail_time", -5, 900)
    return j.select(details["detail_id"], orders["order_id"], orders["user_id"], details["sku_id"], details["sku_num"],
                    details["order_price"], details["split_total_amount"], details["split_activity_amount"],
                    details["split_coupon_amount"], orders["original_total_amount"], orders["feight_fee"],
                    orders["province_id"], orders["order_status"], orders["create_time"])


PRODUCT_FIELDS = {"sku_name": ("sku_name", None), "spu_id": ("spu_id", "bigint"), "tm_id": ("tm_id", "bigint"),
                  "category3_id": ("category3_id", "bigint")}
PROVINCE_FIELDS = {"province_name": ("name", None), "area_code": ("area_code", None), "iso_code": ("iso_code", None),
                   "iso_3166_2": ("iso_3166_2", None)}


def product_dim(changes_raw: DataFrame) -> DataFrame:
    """Current SKUs with the ids of their product family, brand and category."""
    return dimension(changes_raw, "sku_info", PRODUCT_FIELDS)


def order_wide(changes_raw: DataFrame, as_of: str = AGE_AS_OF) -> DataFrame:
    """Order lines with user, province and product data; missing dimensions give nulls."""
    return with_dimensions(order_lines(changes_raw), lambda table: current_table(changes_raw, table), as_of)


def with_dimensions(j: DataFrame, current: Callable[[str], DataFrame], as_of: str = AGE_AS_OF) -> DataFrame:
    """Order lines with the dimension rows that ``current(table)`` returns as (id, image)."""
    def dim(table: str, fields: dict[str, tuple[str, str | None]]) -> DataFrame:
        return dimension_columns(current(table), table, fields)

    users = user_columns(current("user_info"), as_of).drop("user_level")
    prov = dim("base_province", {"province_name": ("name", None), "province_area_code": ("area_code", None),
                                 "province_iso_code": ("iso_code", None), "province_3166_2_code": ("iso_3166_2", None)})
    sku = dim("sku_info", PRODUCT_FIELDS)
    spu = dim("spu_info", {"spu_name": ("spu_name", None)})
    tm = dim("base_trademark", {"tm_name": ("tm_name", None)})
    c3 = dim("base_category3", {"category3_name": ("name", None)})
    w = (j.join(users, j["user_id"] == users["user_key"], "left")
         .join(prov, F.col("province_id") == prov["base_province_key"], "left")
         .join(sku, F.col("sku_id") == sku["sku_info_key"], "left")
         .join(spu, F.col("spu_id") == spu["spu_info_key"], "left")
         .join(tm, F.col("tm_id") == tm["base_trademark_key"], "left")
         .join(c3, F.col("category3_id") == c3["base_category3_key"], "left"))
    return w.select(
        "detail_id", "order_id", "user_id", "sku_id", "sku_num", "order_price", "split_total_amount",
        "split_activity_amount", "split_coupon_amount", "original_total_amount", "feight_fee", "province_id",
        "order_status", "create_time", ts_to_utc_date("create_time").alias("create_date"),
        ts_to_utc_hour("create_time").alias("create_hour"), "user_gender", "user_age", "province_name",
        "province_area_code", "province_iso_code", "province_3166_2_code",
        "sku_name", "spu_id", "spu_name", "tm_id",
        "tm_name", "category3_id", "category3_name")


def paid_lines(changes_raw: DataFrame, lines: DataFrame) -> DataFrame:
    """What the payment statistics need: each payment with every line of its order paid within [-5 s, +15 min]."""
    pay = payment_facts(changes_raw)
    j = interval_join(lines, pay, "order_id", "order_id", "create_time", "payment_create_time", -5, 900)
    return j.select(lines["order_id"], lines["sku_id"], lines["split_total_amount"], pay["payment_create_time"])


def payment_wide(changes_raw: DataFrame, wide: DataFrame | None = None) -> DataFrame:
    """Each payment joined to every wide row of its order paid within [-5 s, +15 min]."""
    return join_payments(wide if wide is not None else order_wide(changes_raw), payment_facts(changes_raw))


def join_payments(wide: DataFrame, pay: DataFrame) -> DataFrame:
    """``payment_wide`` of wide rows and typed payments."""
    j = interval_join(wide, pay, "order_id", "order_id", "create_time", "payment_create_time", -5, 900)
    return j.select(pay["payment_id"], wide["detail_id"], wide["order_id"], pay["user_id"], pay["total_amount"],
                    pay["payment_type"], pay["payment_create_time"], pay["callback_time"], wide["sku_id"],
                    wide["sku_name"], wide["split_total_amount"], wide["province_id"], wide["province_name"],
                    wide["tm_id"], wide["category3_id"], wide["create_time"])


def sale_detail(changes_raw: DataFrame, as_of: str = AGE_AS_OF, tolerance_s: int = 120) -> DataFrame:
    """Order lines matched to their order when both arrived within ``tolerance_s``."""
    orders, details = order_facts(changes_raw), detail_facts(changes_raw)
    close = F.abs(details["detail_ts_ms"] - orders["ts_ms"]) <= tolerance_s * 1000
    return with_buyers(sale_lines(orders, details, close), current_table(changes_raw, "user_info"), as_of)


def sale_lines(orders: DataFrame, details: DataFrame, close: Column) -> DataFrame:
    """Order lines with their order, where ``close`` says that both arrived near each other."""
    return orders.join(details, (orders["order_id"] == details["order_id"]) & close).select(
        details["detail_id"].alias("order_detail_id"), orders["order_id"], orders["order_status"],
        orders["create_time"], orders["user_id"], details["sku_id"], details["sku_name"],
        details["order_price"].alias("sku_price"))


def with_buyers(sales: DataFrame, users: DataFrame, as_of: str = AGE_AS_OF) -> DataFrame:
    """Sale lines with gender, level and age from current (id, image) user rows, and their day."""
    users = user_columns(users, as_of)
    w = sales.join(users, sales["user_id"] == users["user_key"], "left")
    return w.select("order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id", "sku_name",
                    "sku_price", "user_gender", "user_level", "user_age",
                    ts_to_utc_date("create_time").alias("dt"))


def order_revenue_facts(changes_raw: DataFrame) -> DataFrame:
    """Latest created/snapshotted image per order, stamped with date and hour, and the time of that change."""
    o = latest_images(changes_raw, "order_info", ("insert", "read"))
    ct = parse_utc_text(F.col("after")["create_time"])
    return o.select(_img("id", "order_id", "bigint"), _img("user_id", cast="bigint"),
                    _img("province_id", cast="bigint"), _img("order_status"), _img("total_amount", cast="money"),
                    ct.alias("create_time"), ts_to_utc_date(ct).alias("create_date"),
                    ts_to_utc_hour(ct).alias("create_hour"), "ts_ms")


def user_profiles(changes_raw: DataFrame) -> DataFrame:
    """Latest known profile per user, deleted users included, and the time of its change."""
    u = latest_images(changes_raw, "user_info", ("insert", "read", "update"))
    return u.select(_img("id", cast="bigint"), _img("login_name"), _img("user_level"), _img("birthday"), _img("gender"),
                    _img("operate_time"), "ts_ms")
