"""Reference SQL (DuckDB dialect) for the client-log jobs.

Records are restated with DuckDB's own JSON functions: a line is a record
when it is valid JSON whose top level is an object with a string
``common.mid`` and a numeric ``ts``.
"""

_NUMERIC = "('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')"


def _records(source: str) -> str:
    return f"""
recs0 AS (
  SELECT log_id, received_at, line,
         json_extract_string(line, '$.common.mid') AS mid, json_extract_string(line, '$.common.uid') AS uid,
         json_extract_string(line, '$.common.is_new') AS claimed, json_extract_string(line, '$.common.ch') AS ch,
         json_extract_string(line, '$.common.ar') AS ar, json_extract_string(line, '$.common.vc') AS vc,
         CAST(json_extract(line, '$.ts') AS BIGINT) AS ts_ms
  FROM {source}
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
    AND json_type(line, '$.common.mid') = 'VARCHAR' AND json_type(line, '$.ts') IN {_NUMERIC}),
claims AS (
  SELECT log_id, row_number() OVER (PARTITION BY mid ORDER BY ts_ms, log_id) AS k
  FROM recs0 WHERE claimed = '1'),
recs AS (
  SELECT r.*, make_timestamp(r.ts_ms * 1000) AS ts,
         CASE WHEN r.claimed = '1' THEN CASE WHEN c.k = 1 THEN '1' ELSE '0' END
              WHEN r.claimed = '0' THEN '0' END AS is_new
  FROM recs0 r LEFT JOIN claims c USING (log_id))
"""


_FIRSTS = """
firsts AS (SELECT min(log_id) AS log_id, arg_min(received_at, log_id) AS received_at, line, count(*) AS copies
           FROM app_log GROUP BY line)
"""

_PAGES = """
, pages AS (
  SELECT log_id, received_at, mid, uid, is_new, ch, ar, vc, ts, ts_ms,
         json_extract_string(line, '$.page.page_id') AS page_id,
         json_extract_string(line, '$.page.last_page_id') AS last_page_id,
         json_extract_string(line, '$.page.item') AS item, json_extract_string(line, '$.page.item_type') AS item_type,
         CASE WHEN json_type(line, '$.page.during_time') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract(line, '$.page.during_time') AS BIGINT) END AS during_time
  FROM recs WHERE json_type(line, '$.page') = 'OBJECT')
"""

_RECORDS = "WITH " + _FIRSTS + "," + _records("firsts")

DEDUPE_APP_LOG = "WITH " + _FIRSTS + " SELECT log_id, received_at, line, copies FROM firsts"

MALFORMED_LOG_QUARANTINE = f"""
WITH v AS (SELECT log_id, received_at, line,
                  CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_obj
           FROM app_log),
t AS (SELECT *, CASE WHEN is_obj THEN coalesce(json_type(line, '$.common.mid') = 'VARCHAR', false)
                                  AND coalesce(json_type(line, '$.ts') IN {_NUMERIC}, false) ELSE false END AS ok
      FROM v)
SELECT log_id, received_at, line, CASE WHEN is_obj THEN 'missing_field' ELSE 'not_json' END AS reason
FROM t WHERE NOT ok
"""

ERROR_LOG_SPLIT = "WITH " + _records("app_log") + """
SELECT log_id, mid, ts, coalesce(json_type(line, '$.err') = 'OBJECT', false) AS has_error,
       CASE WHEN json_type(line, '$.err') = 'OBJECT' THEN CAST(json_extract(line, '$.err.error_code') AS BIGINT) END
         AS error_code,
       CASE WHEN json_type(line, '$.err') = 'OBJECT' THEN length(json_extract_string(line, '$.err.msg')) END
         AS msg_length
FROM recs
"""

LAND_APP_LOG_BY_DAY = f"""
SELECT log_id,
       CASE WHEN coalesce(json_valid(line), false) AND json_type(line) = 'OBJECT' AND json_type(line, '$.ts') IN {_NUMERIC}
            THEN CAST(make_timestamp(CAST(json_extract(line, '$.ts') AS BIGINT) * 1000) AS DATE)
            ELSE CAST(timezone('UTC', received_at) AS DATE) END AS dt,
       line
FROM app_log
"""

REPAIR_NEW_VISITOR = _RECORDS + "SELECT log_id, mid, ts, claimed, is_new FROM recs"

APP_LOG_DETAIL_LAYER = _RECORDS + _PAGES + """
, starts AS (
  SELECT log_id, 'start' AS kind, 0 AS display_pos, mid, uid, is_new, ch, ar, vc, NULL AS page_id,
         NULL AS last_page_id, NULL AS item, NULL AS item_type, NULL::BIGINT AS during_time, ts
  FROM recs WHERE json_type(line, '$.start') = 'OBJECT'),
disp AS (
  SELECT r.log_id, r.mid, r.uid, r.is_new, r.ch, r.ar, r.vc, r.ts, r.line,
         unnest(range(0, CAST(coalesce(json_array_length(r.line, '$.displays'), 0) AS BIGINT))) AS i
  FROM recs r WHERE json_type(r.line, '$.page') = 'OBJECT' AND json_type(r.line, '$.displays') = 'ARRAY'),
displays AS (
  SELECT log_id, 'display' AS kind, CAST(i + 1 AS INTEGER) AS display_pos, mid, uid, is_new, ch, ar, vc,
         json_extract_string(line, '$.page.page_id') AS page_id, NULL AS last_page_id,
         json_extract_string(line, '$.displays[' || i || '].item') AS item,
         json_extract_string(line, '$.displays[' || i || '].item_type') AS item_type, NULL::BIGINT AS during_time, ts
  FROM disp)
SELECT * FROM starts
UNION ALL
SELECT log_id, 'page', 0, mid, uid, is_new, ch, ar, vc, page_id, last_page_id, item, item_type, during_time, ts
FROM pages
UNION ALL
SELECT * FROM displays
"""

_VISITS = """
, visits AS (
  SELECT mid, CAST(ts AS DATE) AS visit_date, log_id, ts, ch, ar, vc, is_new FROM pages
  WHERE last_page_id IS NULL
  QUALIFY row_number() OVER (PARTITION BY mid, CAST(ts AS DATE) ORDER BY ts_ms, log_id) = 1)
"""

_BOUNCES = """
, nxt AS (
  SELECT *, lead(ts_ms) OVER w AS n_ts, lead(last_page_id IS NULL) OVER w AS n_entry,
         lead(log_id) OVER w AS n_id
  FROM pages WINDOW w AS (PARTITION BY mid ORDER BY ts_ms, log_id)),
bounces AS (
  SELECT log_id, mid, ts, ch, ar, vc, is_new, ts_ms FROM nxt
  WHERE last_page_id IS NULL AND (n_id IS NULL OR n_entry OR n_ts >= ts_ms + 10000))
"""

UNIQUE_VISITS = _RECORDS + _PAGES + _VISITS + "SELECT * FROM visits"

BOUNCE_VISITS = _RECORDS + _PAGES + _BOUNCES + "SELECT log_id, mid, ts, ch, ar, vc, is_new FROM bounces"

_STAT_ROWS = """
, statrows AS (
  SELECT log_id, vc, ch, ar, is_new, ts, 0 AS uv, 1 AS pv, CASE WHEN last_page_id IS NULL THEN 1 ELSE 0 END AS sv,
         0 AS uj, coalesce(during_time, 0) AS dur FROM pages
  UNION ALL SELECT log_id, vc, ch, ar, is_new, ts, 1, 0, 0, 0, 0 FROM visits
  UNION ALL SELECT log_id, vc, ch, ar, is_new, ts, 0, 0, 0, 1, 0 FROM bounces)
"""

_WINDOWED = """
SELECT make_timestamp((epoch_ms(ts) // 10000) * 10000 * 1000) AS window_start,
       make_timestamp(((epoch_ms(ts) // 10000) * 10000 + 10000) * 1000) AS window_end,
       vc, ch, ar, is_new, sum(uv)::BIGINT AS uv_ct, sum(pv)::BIGINT AS pv_ct, sum(sv)::BIGINT AS sv_ct,
       sum(uj)::BIGINT AS uj_ct, sum(dur)::BIGINT AS dur_sum
FROM {src} GROUP BY 1, 2, vc, ch, ar, is_new
"""

VISITOR_STATS = _RECORDS + _PAGES + _VISITS + _BOUNCES + _STAT_ROWS + _WINDOWED.format(src="statrows")

REALTIME_VISITOR_DASHBOARD = _RECORDS + _PAGES + _VISITS + _BOUNCES + _STAT_ROWS + """
, wm AS (SELECT log_id, max(ts_ms) OVER (ORDER BY received_at, log_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 13000 AS wm_ms
         FROM recs),
counted AS (SELECT s.* FROM statrows s JOIN wm USING (log_id)
            WHERE wm.wm_ms IS NULL OR (epoch_ms(s.ts) // 10000) * 10000 + 10000 > wm.wm_ms)
""" + _WINDOWED.format(src="counted")

_LATENESS = _RECORDS + """
, c AS (
  SELECT log_id, ch, ts, ts_ms, received_at, (ts_ms // 5000) * 5000 AS ws,
         max(ts_ms) OVER (ORDER BY received_at, log_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS w
  FROM recs),
k AS (SELECT *, CASE WHEN w IS NULL OR w < ws + 5000 THEN 'on_time' WHEN w < ws + 7000 THEN 'late'
                     ELSE 'dropped' END AS status FROM c)
"""

ALLOWED_LATENESS_COUNTS = _LATENESS + """
SELECT ch, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       count(*) FILTER (WHERE status = 'on_time') AS on_time_ct, count(*) FILTER (WHERE status = 'late') AS late_ct,
       count(*) AS final_ct
FROM k WHERE status <> 'dropped' GROUP BY ch, ws
"""

LATE_ROWS = _LATENESS + """
SELECT log_id, ch, ts, received_at, make_timestamp(ws * 1000) AS window_start, make_timestamp(w * 1000) AS watermark
FROM k WHERE status = 'dropped'
"""

ORACLES = {
    "dedupe_app_log": DEDUPE_APP_LOG,
    "malformed_log_quarantine": MALFORMED_LOG_QUARANTINE,
    "error_log_split": ERROR_LOG_SPLIT,
    "land_app_log_by_day": LAND_APP_LOG_BY_DAY,
    "repair_new_visitor": REPAIR_NEW_VISITOR,
    "app_log_detail_layer": APP_LOG_DETAIL_LAYER,
    "unique_visits": UNIQUE_VISITS,
    "bounce_visits": BOUNCE_VISITS,
    "visitor_stats": VISITOR_STATS,
    "realtime_visitor_dashboard": REALTIME_VISITOR_DASHBOARD,
    "allowed_lateness_counts": ALLOWED_LATENESS_COUNTS,
    "late_rows": LATE_ROWS,
}
