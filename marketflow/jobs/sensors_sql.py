"""Reference SQL (DuckDB dialect) stating what the sensor jobs return.

Each constant is a plain restatement of a job's result over the raw
``sensor_readings`` table; the test suite runs it next to the Spark job.
"""

_ORDERED = """
WITH o AS (
  SELECT id, ts, vc,
         row_number() OVER (PARTITION BY id ORDER BY ts, vc NULLS FIRST) AS n
  FROM sensor_readings)
"""

TUMBLING_WINDOW_STATS = """
SELECT id, make_timestamp((ts // 60000) * 60000 * 1000) AS window_start,
       make_timestamp(((ts // 60000) * 60000 + 60000) * 1000) AS window_end,
       count(*) AS readings, sum(vc) AS vc_sum, max(vc) AS vc_max
FROM sensor_readings GROUP BY id, ts // 60000
"""

SLIDING_WINDOW_STATS = """
WITH r AS (SELECT id, vc, (ts // 30000) * 30000 AS s FROM sensor_readings),
e AS (SELECT id, vc, s AS ws FROM r UNION ALL SELECT id, vc, s - 30000 AS ws FROM r)
SELECT id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
       count(*) AS readings, sum(vc) AS vc_sum, max(vc) AS vc_max
FROM e GROUP BY id, ws
"""

SESSION_WINDOW_STATS = """
WITH o AS (
  SELECT id, ts, vc,
         CASE WHEN ts - lag(ts) OVER (PARTITION BY id ORDER BY ts) <= 120000 THEN 0 ELSE 1 END AS nw
  FROM sensor_readings),
g AS (SELECT *, sum(nw) OVER (PARTITION BY id ORDER BY ts, nw DESC ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT id, make_timestamp(min(ts) * 1000) AS session_start, make_timestamp((max(ts) + 120000) * 1000) AS session_end,
       count(*) AS readings, sum(vc) AS vc_sum, max(vc) AS vc_max
FROM g GROUP BY id, sid
"""

DYNAMIC_SESSION_WINDOW_STATS = """
WITH s AS (SELECT id, vc, ts AS st, ts + vc * 1000 AS en FROM sensor_readings WHERE vc IS NOT NULL),
o AS (SELECT *, max(en) OVER (PARTITION BY id ORDER BY st, en ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
      FROM s),
g AS (SELECT *, sum(CASE WHEN pm IS NULL OR st > pm THEN 1 ELSE 0 END)
                OVER (PARTITION BY id ORDER BY st, en ROWS UNBOUNDED PRECEDING) AS isl FROM o)
SELECT id, make_timestamp(min(st) * 1000) AS session_start, make_timestamp(max(en) * 1000) AS session_end,
       count(*) AS readings, sum(vc) AS vc_sum, max(vc) AS vc_max
FROM g GROUP BY id, isl
"""

COUNT_TUMBLING_WINDOW = _ORDERED + """
SELECT id, (n - 1) // 2 + 1 AS group_no, max(ts) AS last_ts, sum(vc) AS vc_sum
FROM o GROUP BY id, (n - 1) // 2 HAVING count(*) = 2
"""

COUNT_SLIDING_WINDOW = _ORDERED + """
, w AS (SELECT id, n, ts,
           count(*) OVER (PARTITION BY id ORDER BY n ROWS 4 PRECEDING) AS readings,
           sum(vc) OVER (PARTITION BY id ORDER BY n ROWS 4 PRECEDING) AS vc_sum FROM o)
SELECT id, n, ts, readings, vc_sum FROM w WHERE n % 2 = 0
"""

WINDOW_CONTENTS = """
SELECT id, make_timestamp((ts // 60000) * 60000 * 1000) AS window_start,
       make_timestamp(((ts // 60000) * 60000 + 60000) * 1000) AS window_end,
       list(struct_pack(ts := ts, vc := vc) ORDER BY ts, vc NULLS FIRST) AS contents
FROM sensor_readings GROUP BY id, ts // 60000
"""

OVER_UNBOUNDED = """
SELECT id, ts, vc,
       count(*) OVER (PARTITION BY id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt,
       sum(vc) OVER (PARTITION BY id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vc_sum
FROM sensor_readings
"""

OVER_ROWS = """
SELECT id, ts, vc, sum(vc) OVER (PARTITION BY id ORDER BY ts, vc NULLS FIRST ROWS 2 PRECEDING) AS vc_sum3
FROM sensor_readings
"""

OVER_TIME_RANGE = """
SELECT id, ts, vc, sum(vc) OVER (PARTITION BY id ORDER BY ts RANGE BETWEEN 3000 PRECEDING AND CURRENT ROW) AS vc_sum
FROM sensor_readings
"""

RUNNING_TOTAL = _ORDERED + """
SELECT id, ts, vc, coalesce(sum(vc) OVER (PARTITION BY id ORDER BY n ROWS UNBOUNDED PRECEDING), 0) AS total FROM o
"""

RUNNING_AVERAGE = _ORDERED + """
SELECT id, ts, vc, avg(vc) OVER (PARTITION BY id ORDER BY n ROWS UNBOUNDED PRECEDING) AS avg_vc FROM o
"""

RUNNING_MAX_BY = """
WITH o AS (SELECT id, ts, vc, row_number() OVER (PARTITION BY id ORDER BY ts, vc) AS n
           FROM sensor_readings WHERE vc IS NOT NULL),
p AS (SELECT a.id, a.n, a.ts, a.vc, arg_max(b.ts, b.vc::BIGINT * 1000000000 - b.n) AS max_ts, max(b.vc) AS max_vc
      FROM o a JOIN o b ON a.id = b.id AND b.n <= a.n GROUP BY a.id, a.n, a.ts, a.vc)
SELECT id, ts, vc, max_ts, max_vc FROM p
"""

JUMP_ALERT = """
WITH o AS (SELECT id, ts, vc, lag(vc, 1, 0) OVER (PARTITION BY id ORDER BY ts, vc) AS prev_vc
           FROM sensor_readings WHERE vc IS NOT NULL)
SELECT id, ts, vc, prev_vc FROM o WHERE abs(vc - prev_vc) > 10
"""

RUNNING_TOP_N = """
WITH o AS (SELECT id, ts, vc,
                  list(vc) OVER (PARTITION BY id ORDER BY ts, vc ROWS UNBOUNDED PRECEDING) AS seen
           FROM sensor_readings WHERE vc IS NOT NULL)
SELECT id, ts, vc, list_slice(list_reverse_sort(seen), 1, 3) AS top3 FROM o
"""

FLAG_REPEATED_VALUES = """
SELECT id, ts, vc, row_number() OVER (PARTITION BY id, vc ORDER BY ts) > 1 AS is_repeat
FROM sensor_readings WHERE vc IS NOT NULL
"""

AGGREGATE_CHANGELOG = _ORDERED + """
, t AS (SELECT id, n AS seq, coalesce(sum(vc) OVER (PARTITION BY id ORDER BY n ROWS UNBOUNDED PRECEDING), 0) AS total
        FROM o),
p AS (SELECT *, lag(total) OVER (PARTITION BY id ORDER BY seq) AS prev FROM t)
SELECT id, seq, true AS is_add, total FROM p
UNION ALL SELECT id, seq, false AS is_add, prev AS total FROM p WHERE seq > 1
"""

DELAYED_EMIT = "SELECT DISTINCT id, ts + 5000 AS fire_ts FROM sensor_readings"

TWO_BEST_PER_STATION = """
WITH o AS (SELECT id, vc, row_number() OVER (PARTITION BY id ORDER BY vc DESC) AS position
           FROM sensor_readings WHERE vc IS NOT NULL)
SELECT id, position, vc FROM o WHERE position <= 2
"""

RANK_WITHIN = """
WITH o AS (SELECT id, ts, vc, rank() OVER (PARTITION BY id ORDER BY vc DESC) AS rank
           FROM sensor_readings WHERE vc IS NOT NULL)
SELECT id, ts, vc, rank FROM o WHERE rank <= 3
"""

SEQUENCE_NEXT = _ORDERED + """
, p AS (SELECT a.id, a.ts AS a_ts, a.vc AS a_vc, b.ts AS b_ts, b.vc AS b_vc
        FROM o a JOIN o b ON a.id = b.id AND b.n = a.n + 1)
SELECT * FROM p WHERE a_vc >= 60 AND b_vc < 30
"""

SEQUENCE_FOLLOWED_BY = _ORDERED + """
, p AS (SELECT a.id, a.ts AS a_ts, a.vc AS a_vc, arg_min(b.ts, b.n) AS b_ts, arg_min(b.vc, b.n) AS b_vc
        FROM o a JOIN o b ON a.id = b.id AND b.n > a.n AND b.vc < 30
        WHERE a.vc >= 60 GROUP BY a.id, a.n, a.ts, a.vc)
SELECT * FROM p
"""

SEQUENCE_REPEAT = """
WITH h AS (SELECT id, ts, vc, row_number() OVER (PARTITION BY id ORDER BY ts, vc) AS k
           FROM sensor_readings WHERE vc >= 60)
SELECT a.id, a.ts AS first_ts, b.ts AS second_ts, a.vc AS first_vc, b.vc AS second_vc
FROM h a JOIN h b ON a.id = b.id AND b.k = a.k + 1
"""

SEQUENCE_GROUP = _ORDERED + """
SELECT a.id, a.ts AS t1, b.ts AS t2, c.ts AS t3, d.ts AS t4
FROM o a JOIN o b ON b.id = a.id AND b.n = a.n + 1
         JOIN o c ON c.id = a.id AND c.n = a.n + 2
         JOIN o d ON d.id = a.id AND d.n = a.n + 3
WHERE a.vc >= 60 AND b.vc < 30 AND c.vc >= 60 AND d.vc < 30
"""

ORACLES = {
    "tumbling_window_stats": TUMBLING_WINDOW_STATS,
    "sliding_window_stats": SLIDING_WINDOW_STATS,
    "session_window_stats": SESSION_WINDOW_STATS,
    "dynamic_session_window_stats": DYNAMIC_SESSION_WINDOW_STATS,
    "count_tumbling_window": COUNT_TUMBLING_WINDOW,
    "count_sliding_window": COUNT_SLIDING_WINDOW,
    "window_contents": WINDOW_CONTENTS,
    "over_unbounded": OVER_UNBOUNDED,
    "over_rows": OVER_ROWS,
    "over_time_range": OVER_TIME_RANGE,
    "running_total": RUNNING_TOTAL,
    "running_average": RUNNING_AVERAGE,
    "running_max_by": RUNNING_MAX_BY,
    "jump_alert": JUMP_ALERT,
    "running_top_n": RUNNING_TOP_N,
    "flag_repeated_values": FLAG_REPEATED_VALUES,
    "aggregate_changelog": AGGREGATE_CHANGELOG,
    "delayed_emit": DELAYED_EMIT,
    "two_best_per_station": TWO_BEST_PER_STATION,
    "rank_within": RANK_WITHIN,
    "sequence_next": SEQUENCE_NEXT,
    "sequence_followed_by": SEQUENCE_FOLLOWED_BY,
    "sequence_repeat": SEQUENCE_REPEAT,
    "sequence_group": SEQUENCE_GROUP,
}
