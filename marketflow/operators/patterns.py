"""Patterns over keyed events: steps with repeats, three kinds of succession and a time limit.

A pattern is a list of ``Step``s. Its partial matches are rows: every step joins the rows that match so far to the
loops of the next step by key, time bucket and position. All matches are reported, overlapping ones too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Step:
    """``least`` to ``most`` successive events that meet ``condition``; none of them is skipped.

    ``after`` says where they begin, seen from the end of the step before: at the very ``next`` event, at the ``first``
    later one that meets the condition, or at ``any`` later one. With ``adjacent``, no other event lies between them.
    """

    name: str
    condition: Column
    after: str = "first"
    least: int = 1
    most: int = 1
    adjacent: bool = False


def _numbered(events: DataFrame, keys: list[str], time: str, order: list[Column], steps: list[Step], within: int) -> DataFrame:
    """Events with their position, and per step how many events up to them meet its condition.

    A match fits into two buckets of ``within`` time units, so each event also stands in the bucket before its own.
    No key, however busy, has more than two buckets of events in one place.
    """
    own = F.floor(F.col(time) / within)
    rows = events.select(*keys, F.col(time).alias("t"), F.struct(*order).alias("order"),
                         *(F.coalesce(s.condition, F.lit(False)).alias(f"is_{i}") for i, s in enumerate(steps)),
                         F.explode(F.array(own - 1, own)).alias("bucket"))
    ordered = Window.partitionBy(*keys, "bucket").orderBy("t", "order")
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(*keys, "bucket", "t", F.row_number().over(ordered).alias("pos"), *(f"is_{i}" for i in range(len(steps))),
                       F.array(*(F.count_if(f"is_{i}").over(upto) for i in range(len(steps)))).alias("seen"))


def _loops(rows: DataFrame, keys: list[str], i: int, step: Step) -> DataFrame:
    """Every run of ``least`` to ``most`` successive events of a step, by its last event."""
    ordered = Window.partitionBy(*keys, "bucket").orderBy("pos")
    begin = F.struct("t", "pos")
    runs = [F.struct(F.lit(n).alias("n"), (F.lag(begin, n - 1).over(ordered) if n > 1 else begin).alias("begin"))
            for n in range(step.least, step.most + 1)]
    found = (rows.where(f"is_{i}").select(*keys, "bucket", "t", "pos", "seen", F.array(*runs).alias("runs"))
             .select("*", F.explode("runs").alias("run")).where(F.col("run.begin").isNotNull()))
    if step.adjacent:
        found = found.where(F.col("pos") - F.col("run.begin.pos") == F.col("run.n") - 1)
    return found.select(*keys, "bucket", F.col("run.begin.t").alias("first_t"), F.col("run.begin.pos").alias("first_pos"),
                        (F.col("seen")[i] - F.col("run.n") + 1).alias("place"), F.col("t").alias("last_t"),
                        F.col("pos").alias("last_pos"), F.col("run.n").alias("n"), "seen")


def match_pattern(events: DataFrame, keys: list[str], time: str, steps: list[Step], within: int,
                  order: list[Column] | None = None) -> DataFrame:
    """All matches of ``steps`` whose last event is less than ``within`` time units after their first.

    Events of a key are ordered by the whole number ``time``, then by ``order``; equal ones in any order. Returns the
    keys and, for each step, ``<name>_first`` and ``<name>_last``, the times of its events, and ``<name>_n``, their
    number. Events with a null key or time match nothing.
    """
    known = events.where(F.col(time).isNotNull())
    for key in keys:
        known = known.where(F.col(key).isNotNull())
    rows = _numbered(known, keys, time, order or [F.lit(0)], steps, within)
    told = lambda s: [F.col("first_t").alias(f"{s.name}_first"), F.col("last_t").alias(f"{s.name}_last"), F.col("n").alias(f"{s.name}_n")]
    shared = [*keys, "bucket"]
    partial = (_loops(rows, keys, 0, steps[0]).where(F.floor(F.col("first_t") / within) == F.col("bucket"))
               .where(F.col("last_t") - F.col("first_t") < within)
               .select(*shared, F.col("first_t").alias("begun"), F.col("last_pos").alias("at"), F.col("seen").alias("passed"), *told(steps[0])))
    for i, step in enumerate(steps[1:], 1):
        succeeds = {"next": F.col("first_pos") == F.col("at") + 1,
                    "first": F.col("place") == F.col("passed")[i] + 1,
                    "any": F.col("first_pos") > F.col("at")}[step.after]
        loops = _loops(rows, keys, i, step)
        same = [partial[c] == loops[c] for c in shared]
        done = [c for c in partial.columns if c not in (*shared, "begun", "at", "passed")]
        joined = partial.join(loops, [*same, succeeds, F.col("last_t") - F.col("begun") < within])
        partial = joined.select(*(partial[c] for c in shared), "begun", F.col("last_pos").alias("at"), F.col("seen").alias("passed"),
                                *done, *told(step))
    return partial.drop("bucket", "begun", "at", "passed")
