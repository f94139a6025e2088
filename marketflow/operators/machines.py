"""Per-key state machines shared by batch scans and streams.

A machine sees one key's rows in order through ``push`` and learns that event
time has reached a point through ``advance`` (a watermark in batch-free
streams, infinity at the end of a batch input).  ``pending_timer`` tells a
streaming runner when the machine next wants to be woken.  Machines hold only
small state (a few values or a bounded heap) and pickle cheaply into a state
store.
"""

from __future__ import annotations

import heapq
import math


class KeyedStep:
    """Base machine: ``push`` rows in order, ``advance`` event time."""

    def push(self, row: dict) -> list[tuple]:
        raise NotImplementedError

    def advance(self, watermark) -> list[tuple]:
        return []

    def pending_timer(self):
        return None

    def finish(self) -> list[tuple]:
        return self.advance(math.inf)


class TopN(KeyedStep):
    """After each row, the n largest values so far (a bounded min-heap)."""

    def __init__(self, key, n, ts, col):
        self.key, self.n, self.ts, self.col, self.heap = key, n, ts, col, []

    def push(self, row):
        if "_prior" in row and not getattr(self, "seeded", False):
            # Start from the largest values of earlier rows handled elsewhere.
            self.seeded = True
            for p in row["_prior"] if row["_prior"] is not None else []:
                self._add(int(p))
        v = int(row[self.col])
        self._add(v)
        return [(row.get("_key_out", self.key), int(row[self.ts]), v, sorted(self.heap, reverse=True))]

    def _add(self, v):
        if len(self.heap) < self.n:
            heapq.heappush(self.heap, v)
        elif v > self.heap[0]:
            heapq.heapreplace(self.heap, v)


class RisingTimer(KeyedStep):
    """A rise arms a timer if none is set; a non-rise disarms it; time fires it."""

    def __init__(self, key, delay, ts, col):
        self.key, self.delay, self.ts, self.col = key, delay, ts, col
        self.last, self.timer, self.armed_at = 0, None, None

    def _fire(self):
        out = [(getattr(self, "out_key", self.key), self.armed_at, self.timer)]
        self.timer = self.armed_at = None
        return out

    def push(self, row):
        t, v = int(row[self.ts]), int(row[self.col])
        self.out_key = row.get("_key_out", self.key)
        out = self._fire() if self.timer is not None and self.timer <= t else []
        seed = row.get("_seed")
        # A missing seed arrives as None, or as NaN from a nullable pandas column.
        if seed is not None and seed == seed and not getattr(self, "seeded", False):
            self.seeded, self.last = True, int(seed)
        if v > self.last and self.timer is None:
            self.timer, self.armed_at = t + self.delay, t
        elif v <= self.last:
            self.timer = self.armed_at = None
        self.last = v
        return out

    def advance(self, watermark):
        return self._fire() if self.timer is not None and self.timer <= watermark else []

    def pending_timer(self):
        return self.timer


class FailurePairs(KeyedStep):
    """Adjacent failed logins less than ``within`` apart."""

    def __init__(self, key, within, ts="event_time", kind="event_type", ip="ip"):
        self.key, self.within, self.ts, self.kind, self.ip = key, within, ts, kind, ip
        self.prev = None

    def push(self, row):
        cur = (int(row[self.ts]), row[self.kind], row[self.ip])
        out = []
        if self.prev is not None and self.prev[1] == "fail" and cur[1] == "fail" and cur[0] - self.prev[0] < self.within:
            out.append((self.key, self.prev[0], cur[0], self.prev[2], cur[2]))
        self.prev = cur
        return out


class PaymentTimeout(KeyedStep):
    """Each creation is paid by the next event within ``within`` or times out."""

    def __init__(self, key, within, ts="event_time", kind="event_type", tx="tx_id"):
        self.key, self.within, self.ts, self.kind, self.tx = key, within, ts, kind, tx
        self.pending = None

    def push(self, row):
        t, kind = int(row[self.ts]), row[self.kind]
        out = []
        if self.pending is not None:
            c = self.pending
            if t - c < self.within:
                if kind == "pay":
                    out.append((self.key, c, "paid", t, row[self.tx]))
            else:
                out.append((self.key, c, "timeout", None, None))
        self.pending = t if kind == "create" else None
        return out

    def advance(self, watermark):
        if self.pending is not None and watermark >= self.pending + self.within:
            c, self.pending = self.pending, None
            return [(self.key, c, "timeout", None, None)]
        return []

    def pending_timer(self):
        return None if self.pending is None else self.pending + self.within


class DelayedEmit(KeyedStep):
    """One follow-up row per distinct time plus ``delay``, once time reaches it."""

    def __init__(self, key, delay, ts="ts"):
        self.key, self.delay, self.ts, self.due, self.done = key, delay, ts, set(), set()

    def push(self, row):
        f = int(row[self.ts]) + self.delay
        if f not in self.done:
            self.due.add(f)
        return []

    def advance(self, watermark):
        fired = sorted(f for f in self.due if f <= watermark)
        for f in fired:
            self.due.discard(f)
            self.done.add(f)
        # Fired times older than the watermark can no longer recur; forget them.
        if watermark != math.inf:
            self.done = {f for f in self.done if f > watermark - self.delay}
        return [(self.key, f) for f in fired]

    def pending_timer(self):
        return min(self.due) if self.due else None


class EntryBounce(KeyedStep):
    """An entry page is a bounce when the next page is an entry, absent, or >= within later."""

    def __init__(self, key, within, cols):
        self.key, self.within, self.cols, self.pending = key, within, cols, None

    def push(self, row):
        out = []
        t = int(row["ts_ms"])
        if self.pending is not None:
            if row["last_page_id"] is None or t >= int(self.pending["ts_ms"]) + self.within:
                out.append(tuple(self.pending[c] for c in self.cols))
            self.pending = None
        if row["last_page_id"] is None:
            self.pending = row
        return out

    def advance(self, watermark):
        if self.pending is not None and watermark >= int(self.pending["ts_ms"]) + self.within:
            out, self.pending = [tuple(self.pending[c] for c in self.cols)], None
            return out
        return []

    def pending_timer(self):
        return None if self.pending is None else int(self.pending["ts_ms"]) + self.within


class VisitorStatRows(KeyedStep):
    """One device's records in order -> zero-filled visitor-statistics rows.

    Repairs the new-visitor flag (only the first '1' claim keeps it), marks the
    first entry page of each UTC day as a visit, and emits a bounce for an
    entry followed by another entry, by nothing within ``within`` ms, or by a
    page at least ``within`` later.  Output rows are
    (vc, ch, ar, is_new, ts_ms, uv, pv, sv, uj, dur, log_id, mid).
    """

    DAY_MS = 86_400_000

    def __init__(self, key, within=10_000):
        self.key, self.within = key, within
        self.claimed, self.last_visit_day, self.pending = False, None, None

    def _repair(self, claimed):
        if claimed == "1":
            if self.claimed:
                return "0"
            self.claimed = True
            return "1"
        return "0" if claimed == "0" else None

    def _bounce(self):
        dims, t, log_id = self.pending
        self.pending = None
        return dims + (t, 0, 0, 0, 1, 0, log_id, self.key)

    def push(self, row):
        is_new = self._repair(row["claimed"])
        if not row["is_page"]:
            return []
        t, log_id = int(row["ts_ms"]), int(row["log_id"])
        dims = (row["vc"], row["ch"], row["ar"], is_new)
        entry = row["last_page_id"] is None
        out = []
        if self.pending is not None:
            if entry or t >= self.pending[1] + self.within:
                out.append(self._bounce())
            self.pending = None
        dur = row["during_time"]
        out.append(dims + (t, 0, 1, 1 if entry else 0, 0, 0 if dur is None else int(dur), log_id, self.key))
        if entry:
            day = t // self.DAY_MS
            if day != self.last_visit_day:
                self.last_visit_day = day
                out.append(dims + (t, 1, 0, 0, 0, 0, log_id, self.key))
            self.pending = (dims, t, log_id)
        return out

    def advance(self, watermark):
        if self.pending is not None and watermark >= self.pending[1] + self.within:
            return [self._bounce()]
        return []

    def pending_timer(self):
        return None if self.pending is None else self.pending[1] + self.within


class RepairFlag(KeyedStep):
    """One device's records in order: only the first '1' claim keeps the new-visitor flag."""

    def __init__(self, key):
        self.key, self.claimed = key, False

    def push(self, row):
        c = row["claimed"]
        if c == "1":
            flag = "0" if self.claimed else "1"
            self.claimed = True
        else:
            flag = "0" if c == "0" else None
        return [(int(row["log_id"]), row["line"], flag)]


class ReconcilePairs(KeyedStep):
    """Payments and receipts of one transaction in event-time order, matched first in, first out.

    FIFO matching in time order pairs the k-th payment with the k-th receipt.
    A side left without a partner ``retention`` after its time is reported
    alone.  Output rows are (tx_id, status, order_id, pay_time, pay_channel,
    receipt_time).
    """

    def __init__(self, key, retention):
        self.key, self.retention = key, retention
        self.pays, self.receipts = [], []

    def push(self, row):
        t = int(row["t"])
        if row["kind"] == "pay":
            if self.receipts:
                r_t, ch = self.receipts.pop(0)
                return [(self.key, "matched", int(row["order_id"]), t, ch, r_t)]
            self.pays.append((t, int(row["order_id"])))
        else:
            if self.pays:
                p_t, oid = self.pays.pop(0)
                return [(self.key, "matched", oid, p_t, row["pay_channel"], t)]
            self.receipts.append((t, row["pay_channel"]))
        return []

    def advance(self, watermark):
        out = []
        while self.pays and self.pays[0][0] + self.retention <= watermark:
            p_t, oid = self.pays.pop(0)
            out.append((self.key, "pay_only", oid, p_t, None, None))
        while self.receipts and self.receipts[0][0] + self.retention <= watermark:
            r_t, ch = self.receipts.pop(0)
            out.append((self.key, "receipt_only", None, None, ch, r_t))
        return out

    def pending_timer(self):
        times = [p[0] for p in self.pays[:1]] + [r[0] for r in self.receipts[:1]]
        return min(times) + self.retention if times else None
