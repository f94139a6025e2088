"""Underscore-separated visit action lines to typed rows.

A line carries 13 fields: date, user_id, session_id, page_id, action_time,
search_keyword, click_category_id, click_product_id, order_category_ids,
order_product_ids, pay_category_ids, pay_product_ids, city_id.  ``-1`` and
``null`` are the absent markers; the four list fields use ``,``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.functions.timecols import parse_utc_text

FIELDS = (
    "date", "user_id", "session_id", "page_id", "action_time", "search_keyword",
    "click_category_id", "click_product_id", "order_category_ids",
    "order_product_ids", "pay_category_ids", "pay_product_ids", "city_id",
)
ID_FIELDS = ("user_id", "page_id", "click_category_id", "click_product_id", "city_id")
LIST_FIELDS = ("order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids")
# Texts that stand for an absent value in a visit action line.
ABSENT = ("-1", "null")


def _absent_to_null(c: Column) -> Column:
    return F.when(c.isin(*ABSENT), F.lit(None).cast("string")).otherwise(c)


def _id_list(c: Column) -> Column:
    return F.transform(F.split(c, ","), lambda e: e.try_cast("bigint"))


def split_visit_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """Add ``fields`` (the split line) and ``accepted`` (exactly 13 fields)."""
    parts = F.split(F.col(col), "_", -1)
    return lines.withColumn("fields", parts).withColumn("accepted", F.size(parts) == len(FIELDS))


def parse_visit_actions(lines: DataFrame, col: str = "line") -> DataFrame:
    """Accepted lines as typed actions; repeated lines stay repeated rows."""
    s = split_visit_lines(lines, col).where("accepted")
    raw = {name: _absent_to_null(F.col("fields")[i]) for i, name in enumerate(FIELDS)}
    out = []
    for name in FIELDS:
        c = raw[name]
        if name == "date":
            c = F.try_to_date(c, "yyyy-MM-dd")
        elif name == "action_time":
            c = parse_utc_text(c)
        elif name in ID_FIELDS:
            c = c.try_cast("bigint")
        elif name in LIST_FIELDS:
            c = _id_list(c)
        out.append(c.alias(name))
    return s.select(*out)


def rejected_visit_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """Lines that do not carry exactly 13 fields, with their field count."""
    return (split_visit_lines(lines, col).where(~F.col("accepted"))
            .select(F.col(col), F.size("fields").alias("field_count")))


def count_rejected(lines: DataFrame, col: str = "line") -> DataFrame:
    """One row: accepted and rejected line counts (a single partial aggregate)."""
    s = split_visit_lines(lines, col)
    return s.agg(F.count_if("accepted").alias("accepted"),
                 F.count_if(~F.col("accepted")).alias("rejected"))
