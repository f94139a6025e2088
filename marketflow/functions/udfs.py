"""The Python extension surface: scalar, aggregate and table functions.

Built-in expressions are the production path; these register Python
functions for SQL use, vectorised through Arrow where Spark allows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import udtf


@F.pandas_udf(T.StringType())
def name_prefix(s: pd.Series) -> pd.Series:
    return "name:" + s


@F.pandas_udf(T.IntegerType())
def text_length(s: pd.Series) -> pd.Series:
    return s.str.len()


@F.pandas_udf(T.DoubleType())
def mean_udaf(v: pd.Series) -> float:
    """Mean from a (sum, count) reduction of one group's values."""
    n = v.count()
    return float(v.sum() / n) if n else None


@udtf(returnType=T.StructType([T.StructField("token", T.StringType())]))
class SplitTokens:
    """One row per token of a text split on a separator."""

    def eval(self, text: str, sep: str = "_"):
        if text is not None:
            for tok in text.split(sep):
                yield (tok,)


def register(spark: SparkSession) -> None:
    """Make the functions callable by name from SQL."""
    from marketflow.session import ship_code

    ship_code()
    spark.udf.register("name_prefix", name_prefix)
    spark.udf.register("text_length", text_length)
    spark.udf.register("mean_udaf", mean_udaf)
    spark.udtf.register("split_tokens", SplitTokens)


def udaf_average(df: DataFrame, key: str, col: str) -> DataFrame:
    from marketflow.session import ship_code

    ship_code()
    return df.groupBy(key).agg(mean_udaf(F.col(col).cast("double")).alias("avg"))


def map_partitions(df: DataFrame, fn, schema: str) -> DataFrame:
    """Run ``fn(partition_id, batches)`` once per partition, streaming its Arrow batches.

    Set-up and tear-down live inside ``fn``; batches are passed through as
    they arrive, so a partition is never held in memory whole.
    """
    from marketflow.session import ship_code

    ship_code()

    def run(batches):
        from pyspark import TaskContext

        yield from fn(TaskContext.get().partitionId(), batches)

    return df.mapInPandas(run, schema)
