"""General table operators: filters, joins, aggregates, sorts, set operations.

Each is a short composition of DataFrame calls; the names and contracts give
the warehouse jobs and users one vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketflow.operators.sizing import broadcast_if_small


def filter_by_field_count(df: DataFrame, col: str = "value", min_fields: int = 12, sep: str = " ") -> DataFrame:
    """Lines with at least ``min_fields`` separated fields (trailing empties ignored)."""
    return df.where(F.size(F.split(F.rtrim(F.col(col)), sep, -1)) >= min_fields)


def tag_by_first_char(df: DataFrame, col: str) -> DataFrame:
    """'number' for a leading ASCII digit, 'letter' for an ASCII letter, else null."""
    c = F.col(col)
    return df.withColumn("tag", F.when(c.rlike("^[0-9]"), "number").when(c.rlike("^[A-Za-z]"), "letter"))


def split_stream(df: DataFrame, routes: dict[str, Column]) -> dict[str, DataFrame]:
    """Named outputs; a row goes to every route whose predicate holds (one pass tags it)."""
    tags = F.filter(F.array(*[F.when(p, F.lit(name)) for name, p in routes.items()]), lambda t: t.isNotNull())
    tagged = df.withColumn("_tags", tags)
    return {name: tagged.where(F.array_contains("_tags", name)).drop("_tags") for name in routes}


def flatten_rows(df: DataFrame, col: str, sep: str | None = None, name: str = "item") -> DataFrame:
    """One row per list element, or per token when ``sep`` is given."""
    arr = F.split(F.col(col), sep) if sep is not None else F.col(col)
    return df.withColumn(name, F.explode(arr))


def shuffle_left_join(facts: DataFrame, dim: DataFrame, on: str) -> DataFrame:
    """Left join to a dimension that may repeat keys: one dimension row per key is used."""
    return facts.join(dim.dropDuplicates([on]), on, "left")


def broadcast_left_join(facts: DataFrame, dim: DataFrame, on: str, max_rows: int = 100_000) -> DataFrame:
    """Left join that broadcasts the dimension when its measured size allows."""
    return facts.join(broadcast_if_small(dim.dropDuplicates([on]), max_rows), on, "left")


def cogroup(key: str, **inputs: tuple[DataFrame, str]) -> DataFrame:
    """For every key in any input, each input's values (an empty array when absent)."""
    out = None
    for name, (df, col) in inputs.items():
        g = df.groupBy(key).agg(F.collect_list(col).alias(name))
        out = g if out is None else out.join(g, key, "full_outer")
    return out.select(key, *[F.coalesce(F.col(n), F.array().cast(out.schema[n].dataType)).alias(n) for n in inputs])


def semi_join(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    return df.join(keys, on, "left_semi")


def anti_join(df: DataFrame, seen: DataFrame, on: str) -> DataFrame:
    return df.join(seen, on, "left_anti")


def global_aggregate(df: DataFrame, aggs: list[Column]) -> DataFrame:
    return df.agg(*aggs)


def group_aggregate(df: DataFrame, keys: list, aggs: list[Column]) -> DataFrame:
    return df.groupBy(*keys).agg(*aggs)


def group_collect(df: DataFrame, key: str, col: str) -> DataFrame:
    """All values of each key, sorted."""
    return df.groupBy(key).agg(F.sort_array(F.collect_list(col)).alias(col + "s"))


def sum_of_group_maxima(df: DataFrame, key: str, bucket: str, col: str) -> DataFrame:
    """Maximum inside each (key, bucket), summed over buckets per key."""
    m = df.groupBy(key, bucket).agg(F.max(col).alias("_m"))
    return m.groupBy(key).agg(F.sum("_m").alias(col))


def weighted_word_count(df: DataFrame, col: str, weight: str, k: int = 3) -> DataFrame:
    """Each space-separated word counts its line's weight; the k heaviest words."""
    w = df.select(F.explode(F.split(F.col(col), " ")).alias("word"), F.col(weight).alias("w")).where("word <> ''")
    g = w.groupBy("word").agg(F.sum("w").alias("weight"))
    return g.orderBy(F.desc("weight"), "word").limit(k)


def traffic_totals(lines: DataFrame, col: str = "line") -> DataFrame:
    """Bytes per phone (field 2) of tab-separated lines: upload (third-last field), download (second-last) and total.

    Empty fields at a line's end don't count. Lines with fewer than five fields, and lines whose upload or download
    isn't a whole number of up to 2^31 - 1 in ASCII digits, are left out.
    """
    f = F.split(F.regexp_replace(col, r"\t+\z", ""), "\t", -1)
    size = lambda i: F.when(F.element_at(f, i).rlike(r"\A[0-9]+\z"), F.element_at(f, i).try_cast("long"))
    rows = lines.where(F.size(f) >= 5).select(F.get(f, 1).alias("phone"), size(-3).alias("up"), size(-2).alias("down"))
    g = rows.where(F.greatest("up", "down") <= 2**31 - 1).dropna().groupBy("phone").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    return g.withColumn("total", F.col("up") + F.col("down"))


def sort_rows(df: DataFrame, keys: list[Column]) -> DataFrame:
    return df.orderBy(*keys)


def top_k(df: DataFrame, order: list[Column], k: int, offset: int = 0) -> DataFrame:
    """Rows ``offset+1 .. offset+k`` in ``order`` (a required total order)."""
    return df.orderBy(*order).offset(offset).limit(k)


def union_all(*dfs: DataFrame) -> DataFrame:
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def intersect_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.intersect(b)


def subtract_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` equal to no row of ``b`` (nulls equal), keeping ``a``'s repeats."""
    cond = None
    for c in a.columns:
        e = a[c].eqNullSafe(b[c])
        cond = e if cond is None else cond & e
    return a.join(b, cond, "left_anti")


def zip_by_position(a: DataFrame, b: DataFrame, order_a: list[str], order_b: list[str]) -> DataFrame:
    """Pair the i-th rows of two equally long inputs.

    Positions come from a range repartition (sorted partitions) plus per-partition
    counts, so no single task sees a whole input.
    """
    def positioned(df, order, name):
        s = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_p", F.spark_partition_id())
        s = s.withColumn("_i", F.row_number().over(Window.partitionBy("_p").orderBy(*order)))
        sizes = s.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
        offs = sizes.select("_p", (F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)))
                            .alias("_off"))
        # One row per partition: small by construction.
        return s.join(F.broadcast(offs), "_p").select(
            (F.coalesce("_off", F.lit(0)) + F.col("_i")).alias("pos"), F.struct(*df.columns).alias(name))
    return positioned(a, order_a, "a").join(positioned(b, order_b, "b"), "pos")


def connect_streams(a: DataFrame, b: DataFrame, map_a: list[Column], map_b: list[Column]) -> DataFrame:
    """Merge two differently typed inputs, each through its own projection."""
    return a.select(*map_a, F.lit("a").alias("source")).unionByName(
        b.select(*map_b, F.lit("b").alias("source")), allowMissingColumns=True)


def running_reduce(df: DataFrame, key: str, order: list[Column], col: str, ts: str) -> DataFrame:
    """Latest time with the running sum and running maximum per key."""
    w = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.select(key, F.max(ts).over(w).alias("latest_" + ts), F.sum(col).over(w).alias("running_sum"),
                     F.max(col).over(w).alias("running_max"))


def best_scores(results: DataFrame, who: str = "student", course: str = "course", grade: str = "grade") -> DataFrame:
    """Per person: the number of distinct courses and the two highest grades; the second is null with a single course.

    Equal grades are counted before they meet, so a person with very many results is a few rows.
    """
    known = results.where(F.col(grade).isNotNull())
    courses = known.groupBy(who, course).agg(F.count("*").alias("n")).groupBy(who).agg(F.count(course).alias("courses"))
    grades = known.groupBy(who, grade).agg(F.count("*").alias("n")).groupBy(who).agg(
        F.sort_array(F.collect_list(F.struct(F.col(grade).alias("g"), "n")), asc=False).alias("top"))
    best, second = F.get("top", F.lit(0)), F.get("top", F.lit(1))
    own = F.when(F.col("courses") > 1, F.when(best["n"] > 1, best["g"]).otherwise(second["g"]))
    return courses.join(grades, who).select(who, "courses", best["g"].alias("best"), own.alias("second_best"))


def new_per_day(df: DataFrame, who: str, day: str) -> DataFrame:
    """Entities first seen on each date present in the data (0 when none)."""
    first = df.groupBy(who).agg(F.min(day).alias(day)).groupBy(day).agg(F.count(F.lit(1)).alias("n"))
    return df.select(day).distinct().join(first, day, "left").select(day, F.coalesce("n", F.lit(0)).alias("new"))
