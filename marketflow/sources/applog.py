"""Client log lines: strict JSON parsing with an explicit schema.

A usable record is a line that is one strict JSON object (no single quotes, no
truncation, no text around it) with a string ``common.mid`` and a numeric
``ts`` in epoch milliseconds.  Everything else is quarantined with its raw
text.  The schema is explicit so the same parser serves batch reads and
streams, and so a field of the wrong type becomes null instead of failing the
record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L = T.StringType(), T.LongType()

# A string field would take a number too, so the device id keeps its type.
COMMON = T.StructType([T.StructField(n, T.VariantType() if n == "mid" else S) for n in
                       ("ar", "ba", "ch", "is_new", "md", "mid", "os", "uid", "vc")])
START = T.StructType([T.StructField("entry", S), T.StructField("loading_time", L),
                      T.StructField("open_ad_id", L), T.StructField("open_ad_ms", L),
                      T.StructField("open_ad_skip_ms", L)])
PAGE = T.StructType([T.StructField("during_time", L), T.StructField("item", S),
                     T.StructField("item_type", S), T.StructField("last_page_id", S),
                     T.StructField("page_id", S), T.StructField("source_type", S)])
DISPLAY = T.StructType([T.StructField("display_type", S), T.StructField("item", S),
                        T.StructField("item_type", S), T.StructField("order", L),
                        T.StructField("pos_id", L)])
ACTION = T.StructType([T.StructField("action_id", S), T.StructField("item", S),
                       T.StructField("item_type", S), T.StructField("ts", L)])
ERR = T.StructType([T.StructField("error_code", L), T.StructField("msg", S)])
LOG_SCHEMA = T.StructType([
    T.StructField("common", COMMON), T.StructField("start", START),
    T.StructField("page", PAGE), T.StructField("displays", T.ArrayType(DISPLAY)),
    T.StructField("actions", T.ArrayType(ACTION)), T.StructField("err", ERR),
    T.StructField("ts", T.DoubleType()),  # any number; whole milliseconds come out exact
])
# Strict parsing: single-quoted pseudo-JSON and NaN literals are not JSON.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false",
                "allowNonNumericNumbers": "false"}

RAW_LOG_SCHEMA = T.StructType([T.StructField("log_id", L), T.StructField("received_at", T.TimestampType()),
                               T.StructField("line", S)])


def _in_brackets(line: Column) -> Column:
    """The line as an array's content: text after the object then makes it malformed."""
    return F.concat(F.lit("["), line, F.lit("]"))


def event_ms() -> Column:
    """Event time of a parsed line in epoch milliseconds; a fraction is cut off."""
    return F.col("j.ts").try_cast("bigint")


def device() -> Column:
    """Device id of a parsed line."""
    return F.try_variant_get("j.common.mid", "$", "string")


def parse_app_log(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``j`` (the parsed struct, null fields where absent or mistyped) and ``usable`` (a record).

    The parsed text comes out of ``explode``, whose one result row Spark keeps: of a plain column it would parse the line anew
    for every condition on ``usable``.
    """
    found = F.from_json(_in_brackets(F.col("line")), T.ArrayType(LOG_SCHEMA), JSON_OPTIONS)
    whole = (F.size("found") == 1) & (F.schema_of_variant("j.common.mid") == "STRING") & event_ms().isNotNull()
    return (raw.select("*", F.explode(F.array(found)).alias("found")).withColumn("j", F.get("found", F.lit(0)))
            .withColumn("usable", F.coalesce(whole, F.lit(False))).drop("found"))


def line_key() -> Column:
    """A digest that stands for the text of a line where copies are looked for."""
    return F.unhex(F.sha2("line", 256))


def quarantine_reason(line: Column) -> Column:
    """'not_json' when the text is not a strict JSON object, else 'missing_field'.

    Only evaluated for rows that already failed the record test, so the second
    (variant) parse touches the quarantined minority only.
    """
    v = F.try_parse_json(_in_brackets(line))
    one_object = F.schema_of_variant(v).startswith("ARRAY<OBJECT") & F.try_variant_get(v, "$[1]", "variant").isNull()
    return F.when(one_object, F.lit("missing_field")).otherwise(F.lit("not_json"))


def malformed_lines(raw: DataFrame) -> DataFrame:
    """Rows whose line is not a usable record, with the reason; all copies kept."""
    p = parse_app_log(raw)
    return (p.where(~F.col("usable"))
            .select("log_id", "received_at", "line", quarantine_reason(F.col("line")).alias("reason")))


def dedupe_lines(raw: DataFrame) -> DataFrame:
    """One row per distinct line: the first delivery (smallest log_id) and copies.

    A plain aggregate on the line text: partial aggregation removes repeats
    before the shuffle, and the line hash spreads even a hot device's lines.
    """
    return (raw.groupBy("line")
            .agg(F.min(F.struct("log_id", "received_at")).alias("first"), F.count(F.lit(1)).alias("copies"))
            .select(F.col("first.log_id").alias("log_id"), F.col("first.received_at").alias("received_at"),
                    "line", "copies"))


def flatten_record(p: DataFrame) -> DataFrame:
    """Typed top-level columns of a parsed usable record."""
    j = F.col("j")
    return p.select(
        "log_id", "received_at",
        device().alias("mid"), j["common"]["uid"].alias("uid"),
        j["common"]["is_new"].alias("claimed"), j["common"]["ch"].alias("ch"),
        j["common"]["ar"].alias("ar"), j["common"]["vc"].alias("vc"),
        event_ms().alias("ts_ms"), F.timestamp_millis(event_ms()).alias("ts"),
        j["start"].alias("start"), j["page"].alias("page"),
        j["displays"].alias("displays"), j["err"].alias("err"),
    )


def records(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Usable records, one per distinct line by default (first delivery)."""
    base = dedupe_lines(raw).drop("copies") if dedupe else raw
    p = parse_app_log(base).where("usable")
    return flatten_record(p)
