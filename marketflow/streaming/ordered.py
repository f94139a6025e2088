"""Drive per-key state machines over a stream in event-time order.

Rows reach a stateful operator unsorted and in several micro-batches.  The
processor below keeps each key's not-yet-released rows in list state and
registers an event-time timer for them.  When the watermark passes, due rows
are released in order into the key's machine (kept pickled in value state),
then the machine is told how far event time has come so its own timers can
fire.  Output is final (append mode): nothing is emitted before the watermark
guarantees no earlier row can still arrive.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from marketflow.operators.machines import KeyedStep


def _py(v):
    """A plain Python value from a pandas cell (None for missing)."""
    if v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return None
    return v.item() if hasattr(v, "item") and not isinstance(v, (str, bytes)) else v


class OrderedMachineProcessor(StatefulProcessor):
    def __init__(self, row_schema: T.StructType, order: list[str], ts_col: str, unit_ms: int,
                 make_machine: Callable[[object], KeyedStep], out_cols: list[str]):
        self.row_schema, self.order, self.ts_col, self.unit_ms = row_schema, order, ts_col, unit_ms
        self.make_machine, self.out_cols = make_machine, out_cols
        self.names = [f.name for f in row_schema.fields]
        self.integral = [isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType))
                         for f in row_schema.fields]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buffer = handle.getListState("buffer", self.row_schema)
        self.machine = handle.getValueState("machine", "blob binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new, times = [], set()
        ts_pos = self.names.index(self.ts_col)
        for pdf in rows:
            for rec in pdf[self.names].itertuples(index=False, name=None):
                # Nullable integers arrive as floats from pandas; store them as ints.
                rec = tuple(int(v) if (isint and v is not None) else v
                            for v, isint in zip(map(_py, rec), self.integral))
                new.append(rec)
                times.add(int(rec[ts_pos]) * self.unit_ms)
        if new:
            self.buffer.appendList(new)
        for t in times:
            self.handle.registerTimer(t)
        return iter([])

    def _load(self, key) -> KeyedStep:
        machine = self.make_machine(key[0])
        if self.machine.exists():
            # State is the machine's plain attributes; the class comes from the factory.
            machine.__dict__.update(pickle.loads(self.machine.get()[0]))
        return machine

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        wm_ms = timerValues.getCurrentWatermarkInMs()
        rows = [dict(zip(self.names, r)) for r in self.buffer.get()] if self.buffer.exists() else []
        ts_i = self.ts_col
        due = [r for r in rows if int(r[ts_i]) * self.unit_ms <= wm_ms]
        rest = [r for r in rows if int(r[ts_i]) * self.unit_ms > wm_ms]
        due.sort(key=lambda r: tuple((r[c] is not None, r[c]) for c in self.order))
        machine = self._load(key)
        out: list[tuple] = []
        for r in due:
            out.extend(machine.push(r))
        out.extend(machine.advance(wm_ms // self.unit_ms))
        self.buffer.clear()
        if rest:
            self.buffer.put([tuple(r[c] for c in self.names) for r in rest])
        nxt = machine.pending_timer()
        if nxt is not None:
            self.handle.registerTimer(int(nxt) * self.unit_ms)
        self.machine.update((pickle.dumps(machine.__dict__),))
        if out:
            yield pd.DataFrame(out, columns=self.out_cols)

    def close(self) -> None:
        pass


def ordered_stream(stream: DataFrame, key: str, ts_col: str, unit_ms: int, order: list[str],
                   make_machine: Callable[[object], KeyedStep], out_schema: str,
                   columns: list[str] | None = None) -> DataFrame:
    """Apply ``make_machine(key)`` machines to a watermarked stream in key order.

    ``ts_col`` holds epoch time in units of ``unit_ms`` milliseconds (1 for
    ms, 1000 for seconds); the stream must already carry a watermark.
    """
    from marketflow.session import ship_code

    ship_code()
    columns = columns or [c for c in stream.columns]
    schema = T.StructType([stream.schema[c] for c in columns])
    out_cols = [f.strip().split(" ")[0] for f in out_schema.split(",")]
    proc = OrderedMachineProcessor(schema, order, ts_col, unit_ms, make_machine, out_cols)
    return stream.groupBy(key).transformWithStateInPandas(proc, out_schema, "append", "EventTime")
