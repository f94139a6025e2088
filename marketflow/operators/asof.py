"""The value of a switch at each event's time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.operators.latest import latest_before


def asof_switch(events: DataFrame, control: DataFrame, ts: str = "ts", bucket_ms: int = 3_600_000,
                ctl_ts: str = "ts", ctl_value: str = "value", spread: int = 64) -> DataFrame:
    """Events with ``switch``: the latest control value at or before their time, null if there is none.

    Of values set at the same time the largest counts. Events are dealt over ``spread`` groups in every time bucket, and
    each group gets all control rows, which are few by nature; so no task holds all events of a stretch of time.
    """
    group = F.pmod(F.xxhash64(*events.columns), F.lit(spread)).cast("int")
    groups = F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))
    states = control.select(groups.alias("_group"), F.col(ctl_ts).alias(ts), F.col(ctl_value).alias("_value"))
    found = latest_before(events.withColumn("_group", group), states, ["_group"], ts, F.col("_value"), bucket_ms, "_switch")
    return found.select(*events.columns, F.col("_switch._value").alias("switch"))


def apply_switch_logic(df: DataFrame, col: str = "vc") -> DataFrame:
    """Logic picked by the switch: '1' doubles the level, '2' flags high levels,
    any other value (or none yet) passes the level through."""
    sw = F.col("switch")
    return df.select("*",
                     F.when(sw == "1", F.lit("double")).when(sw == "2", F.lit("threshold"))
                      .otherwise(F.lit("passthrough")).alias("logic"),
                     F.when(sw == "1", F.col(col).cast("long") * 2)
                      .when(sw == "2", F.when(F.col(col) >= 60, F.lit(1)).otherwise(F.lit(0)).cast("long"))
                      .otherwise(F.col(col).cast("long")).alias("result"))
