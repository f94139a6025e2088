"""Clickstream, advertising and behaviour report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketflow.operators.relational import best_scores as two_best_grades
from marketflow.operators.relational import traffic_totals as phone_traffic
from marketflow.operators.relational import weighted_word_count as weighted_words
from marketflow.plans import clickstream as cs
from marketflow.session import pin_utc
from marketflow.sources.changes import current_table
from marketflow.sources.tables import read_table
from marketflow.sources import visit_actions as va


def _actions(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return va.parse_visit_actions(read_table(spark, root, "visit_actions"))


def parse_visit_actions(spark: SparkSession, root: str) -> DataFrame:
    """Typed visit actions from the raw underscore-separated lines."""
    return _actions(spark, root)


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    return cs.top_categories(_actions(spark, root))


def top_sessions_per_category(spark: SparkSession, root: str) -> DataFrame:
    return cs.top_sessions_per_category(_actions(spark, root))


def page_conversion(spark: SparkSession, root: str) -> DataFrame:
    return cs.page_conversion(_actions(spark, root))


def area_top_products(spark: SparkSession, root: str) -> DataFrame:
    products = current_table(read_table(spark, root, "db_changes"), "sku_info").select(
        F.col("id").try_cast("bigint").alias("product_id"), F.col("image")["sku_name"].alias("product_name"))
    return cs.area_top_products(_actions(spark, root), read_table(spark, root, "cities"), products)


def top_words_per_city(spark: SparkSession, root: str) -> DataFrame:
    return cs.top_words_per_city(_actions(spark, root))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    return cs.word_count(_actions(spark, root), "search_keyword", sep=" ")


def sample_visit_actions(spark: SparkSession, root: str) -> DataFrame:
    return cs.sample_rows(read_table(spark, root, "visit_actions").select("line"), 0.1, False, seed=42)


def top_ads_per_province(spark: SparkSession, root: str) -> DataFrame:
    return cs.top_ads_per_province(read_table(spark, root, "ad_clicks"))


def ad_clicks_by_province(spark: SparkSession, root: str) -> DataFrame:
    return cs.ad_clicks_by_province(read_table(spark, root, "ad_clicks"))


def hot_key_click_counts(spark: SparkSession, root: str) -> DataFrame:
    return cs.salted_user_clicks(read_table(spark, root, "ad_clicks"))


def channel_behavior_counts(spark: SparkSession, root: str) -> DataFrame:
    return cs.channel_behavior_counts(read_table(spark, root, "user_behavior"))


def page_view_count(spark: SparkSession, root: str) -> DataFrame:
    return cs.page_view_count(read_table(spark, root, "user_behavior"))


def unique_visitor_count(spark: SparkSession, root: str) -> DataFrame:
    return cs.unique_visitor_count(read_table(spark, root, "user_behavior"))


def weighted_word_count(spark: SparkSession, root: str) -> DataFrame:
    """The three search words with most weight; a search weighs as many actions as its session has."""
    actions = _actions(spark, root).select("session_id", "search_keyword")
    sizes = actions.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(F.count("*").alias("actions"))
    searches = actions.where(F.col("search_keyword").isNotNull()).join(sizes, "session_id", "left")
    top = weighted_words(searches.withColumn("actions", F.coalesce("actions", F.lit(1))), "search_keyword", "actions")
    ranks = Window.orderBy(F.desc("weight"), "word")  # three rows
    return top.select(F.row_number().over(ranks).cast("int").alias("rank"), "word", "weight")


def traffic_totals(spark: SparkSession, root: str) -> DataFrame:
    """Upload, download and total bytes of each phone."""
    return phone_traffic(read_table(spark, root, "traffic_log"))


def best_scores(spark: SparkSession, root: str) -> DataFrame:
    """Number of courses and two best grades of each student."""
    return two_best_grades(read_table(spark, root, "course_results"))


def hot_items(spark: SparkSession, root: str) -> DataFrame:
    """The three most viewed items of the past hour, for every five minutes."""
    return cs.hot_items(read_table(spark, root, "user_behavior"))


def considered_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders of a category that the session had clicked two to four times in the quarter of an hour before."""
    return cs.considered_orders(_actions(spark, root))
