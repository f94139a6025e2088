"""Column derivations used across jobs: strings, numbers, JSON, arrays and maps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def derive_string_columns(df: DataFrame, col: str) -> DataFrame:
    """Split parts, prefix, length, a composite label, case folding and zero padding."""
    c = F.col(col)
    return df.select("*", F.split(c, "_").alias(col + "_parts"), F.substring(c, 1, 3).alias(col + "_prefix"),
                     F.length(c).alias(col + "_length"), F.concat_ws(":", F.lit(col), c).alias(col + "_label"),
                     F.upper(c).alias(col + "_upper"), F.lower(c).alias(col + "_lower"),
                     F.lpad(c, 8, "0").alias(col + "_padded"))


def floor_sqrt(col) -> Column:
    return F.floor(F.sqrt(F.col(col) if isinstance(col, str) else col)).cast("long")


def half_up_ratio(num, den, scale: int = 2) -> Column:
    """num/den rounded half up in decimal arithmetic; null when den is 0."""
    n = (F.col(num) if isinstance(num, str) else num).cast("decimal(20,0)")
    d = (F.col(den) if isinstance(den, str) else den).cast("decimal(20,0)")
    return F.round(F.try_divide(n, d), scale)


def extract_json_columns(df: DataFrame, col: str, schema: str, rewrite: dict[str, Column] | None = None) -> DataFrame:
    """Parse a JSON column, optionally rewrite fields, and serialise it again."""
    s = F.from_json(F.col(col), schema)
    for field, value in (rewrite or {}).items():
        s = s.withField(field, value)
    return df.withColumn(col + "_parsed", s).withColumn(col + "_json", F.to_json(F.col(col + "_parsed")))


def derive_array_columns(df: DataFrame, col: str, other: str | None = None) -> DataFrame:
    """Size, membership, slices, reversal, sorting, extremes, sum, product, sliding pairs and folds."""
    a = F.col(col)
    out = df.select(
        "*", F.size(a).alias("size"), F.array_contains(a, F.lit(1)).alias("has_1"), F.slice(a, 1, 2).alias("head2"),
        F.reverse(a).alias("reversed"), F.sort_array(a).alias("sorted"), F.array_min(a).alias("min"),
        F.array_max(a).alias("max"), F.aggregate(a, F.lit(0).cast("long"), lambda s, x: s + x).alias("sum"),
        F.aggregate(a, F.lit(1).cast("long"), lambda s, x: s * x).alias("product"),
        F.filter(a, lambda x: x % 2 == 0).alias("evens"), F.transform(a, lambda x: x * 2).alias("doubled"),
        F.arrays_zip(F.slice(a, F.lit(1), F.greatest(F.size(a) - 1, F.lit(0))),
                     F.slice(a, F.lit(2), F.greatest(F.size(a) - 1, F.lit(0)))).alias("sliding_pairs"),
        F.aggregate(a, F.lit(""), lambda s, x: F.concat(s, x.cast("string"))).alias("fold_left"),
        F.aggregate(F.reverse(a), F.lit(""), lambda s, x: F.concat(s, x.cast("string"))).alias("fold_right"))
    if other:
        b = F.col(other)
        out = out.select("*", F.concat(a, b).alias("concat"), F.array_intersect(a, b).alias("intersect"),
                         F.array_except(a, b).alias("diff"), F.arrays_zip(a, b).alias("zipped"))
    return out


def merge_count_maps(df: DataFrame, a: str, b: str, name: str = "merged") -> DataFrame:
    """Add two key -> count maps; a missing key counts 0."""
    return df.withColumn(name, F.map_zip_with(a, b, lambda k, x, y: F.coalesce(x, F.lit(0)) + F.coalesce(y, F.lit(0))))


def explode_json_array(df: DataFrame, col: str) -> DataFrame:
    """One string ``item`` per element of a JSON array text (objects stay JSON text)."""
    return df.select("*", F.explode(F.from_json(F.col(col), "array<string>")).alias("item"))
