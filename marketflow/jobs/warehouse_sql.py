"""Reference SQL (DuckDB dialect) for change-data, wide-table, statistics and
dashboard jobs."""

from marketflow.jobs import applog_sql

_NORM = """
norm AS (
  SELECT change_id, split_part(topic, '.', 2) AS database, split_part(topic, '.', 3) AS "table",
         CASE WHEN lower(op) = 'create' THEN 'insert' ELSE lower(op) END AS op,
         coalesce(before, MAP {}::MAP(VARCHAR, VARCHAR)) AS before,
         coalesce(after, MAP {}::MAP(VARCHAR, VARCHAR)) AS after, ts_ms
  FROM db_changes)
"""

_CURRENT = _NORM + """
, cur AS (
  SELECT "table", id, last.after AS image, last.ts_ms AS ts_ms FROM (
    SELECT "table", CASE WHEN op = 'delete' THEN before['id'] ELSE after['id'] END AS id,
           arg_max(struct_pack(op := op, after := after, ts_ms := ts_ms), (ts_ms, change_id)) AS last
    FROM norm GROUP BY ALL)
  WHERE id IS NOT NULL AND last.op <> 'delete')
"""

NORMALIZE_CHANGES = "WITH " + _NORM + "SELECT * FROM norm"

MATERIALIZE_CURRENT_TABLES = "WITH " + _CURRENT + "SELECT * FROM cur"

ROUTE_CHANGES_STATIC = "WITH " + _NORM + """
SELECT change_id,
       CASE WHEN "table" = 'order_info' AND op = 'insert' THEN 'order'
            WHEN "table" = 'order_detail' AND op = 'insert' THEN 'order_detail'
            WHEN "table" = 'user_info' AND op IN ('insert', 'update') THEN 'user' END AS target, after
FROM norm WHERE target IS NOT NULL
"""

_ROUTED = "WITH " + _NORM + """
, rules AS (SELECT DISTINCT ON (source_table, operate_type) source_table, operate_type, sink_type, sink_table,
                   list_transform(string_split(sink_columns, ','), lambda c: trim(c)) AS keep,
                   coalesce(sink_pk, 'id') AS sink_pk
            FROM route_rules),
routed AS (
  SELECT n.change_id, r.sink_type, r.sink_table,
         map_from_entries(list_filter(map_entries(n.after), lambda e: list_contains(r.keep, e.key))) AS columns,
         n.ts_ms, r.sink_pk
  FROM norm n JOIN rules r ON n."table" = r.source_table AND n.op = r.operate_type
  WHERE n.op <> 'delete')
"""

ROUTE_CHANGES_BY_RULES = _ROUTED + "SELECT change_id, sink_type, sink_table, columns, ts_ms FROM routed"

MAINTAIN_DIMENSION_TABLES = _ROUTED + """
, cells AS (SELECT sink_table, columns[sink_pk] AS pk, change_id, ts_ms, unnest(map_entries(columns)) AS e
            FROM routed WHERE sink_type = 'dim'),
latest AS (SELECT sink_table, pk, e.key AS col, arg_max(e.value, (ts_ms, change_id)) AS value
           FROM cells WHERE pk IS NOT NULL GROUP BY ALL)
SELECT sink_table, pk, map_from_entries(list(struct_pack(k := col, v := value) ORDER BY col)) AS columns
FROM latest WHERE value IS NOT NULL GROUP BY ALL
"""

USER_PROFILE_UPSERT = "WITH " + _NORM + """
, u AS (SELECT arg_max(after, (ts_ms, change_id)) AS a, arg_max(ts_ms, (ts_ms, change_id)) AS ts_ms
        FROM norm WHERE "table" = 'user_info' AND op IN ('insert', 'read', 'update') AND after['id'] IS NOT NULL
        GROUP BY after['id'])
SELECT TRY_CAST(a['id'] AS BIGINT) AS id, a['login_name'] AS login_name, a['user_level'] AS user_level,
       a['birthday'] AS birthday, a['gender'] AS gender, a['operate_time'] AS operate_time, ts_ms
FROM u
"""

PARTITION_USERS_BY_PHONE = "WITH " + _CURRENT + """
SELECT TRY_CAST(id AS BIGINT) AS id, image['phone_num'] AS phone_num,
       CASE WHEN image['phone_num'] LIKE '136%' THEN 0 WHEN image['phone_num'] LIKE '137%' THEN 1
            WHEN image['phone_num'] LIKE '138%' THEN 2 WHEN image['phone_num'] LIKE '139%' THEN 3 ELSE 4 END AS bucket
FROM cur WHERE "table" = 'user_info'
"""

_CELLS = "WITH " + _NORM + """
, uniq AS (SELECT min(change_id) AS change_id, any_value("table") AS "table", any_value(after) AS after,
                  any_value(ts_ms) AS ts_ms
           FROM norm WHERE op <> 'delete'
           GROUP BY database, "table", op, CAST(before AS VARCHAR), CAST(after AS VARCHAR), ts_ms),
cells AS (SELECT after['id'] AS row_key, "table" AS family, ts_ms AS version, change_id AS seq,
                 unnest(map_entries(after)) AS e FROM uniq),
ranked AS (SELECT row_key, family, e.key AS qualifier,
                  row_number() OVER (PARTITION BY row_key, family, e.key ORDER BY version DESC, seq DESC) AS rank,
                  version, e.value AS value
           FROM cells WHERE row_key IS NOT NULL)
"""

CELL_VERSIONS = _CELLS + "SELECT * FROM ranked WHERE rank <= 2"

CELL_RANGE_SCAN = _CELLS + """
SELECT row_key, qualifier, value, version FROM ranked
WHERE rank = 1 AND family = 'user_info' AND row_key >= '1000100' AND row_key < '1000200'
"""

_FIRST = """
, {name} AS (
  SELECT after['id'] AS id, arg_min(after, (ts_ms, change_id)) AS a, arg_min(ts_ms, (ts_ms, change_id)) AS ts_ms
  FROM norm WHERE "table" = '{table}' AND op = 'insert' AND after['id'] IS NOT NULL GROUP BY 1)
"""


def _dim(name: str, table: str) -> str:
    return f", {name} AS (SELECT TRY_CAST(id AS BIGINT) AS k, image AS m FROM cur WHERE \"table\" = '{table}')\n"


_WIDE = ("WITH " + _CURRENT + _FIRST.format(name="o", table="order_info") +
         _FIRST.format(name="d", table="order_detail") + _FIRST.format(name="pay", table="payment_info") +
         _dim("du", "user_info") + _dim("dp", "base_province") + _dim("ds", "sku_info") + _dim("dspu", "spu_info") +
         _dim("dtm", "base_trademark") + _dim("dc3", "base_category3") + """
, oi AS (SELECT TRY_CAST(a['id'] AS BIGINT) AS order_id, TRY_CAST(a['user_id'] AS BIGINT) AS user_id,
                TRY_CAST(a['province_id'] AS BIGINT) AS province_id, a['order_status'] AS order_status,
                TRY_CAST(a['total_amount'] AS DECIMAL(16,2)) AS total_amount,
                TRY_CAST(a['original_total_amount'] AS DECIMAL(16,2)) AS original_total_amount,
                TRY_CAST(a['feight_fee'] AS DECIMAL(16,2)) AS feight_fee,
                TRY_STRPTIME(a['create_time'], '%Y-%m-%d %H:%M:%S') AS create_time, ts_ms FROM o),
di AS (SELECT TRY_CAST(a['id'] AS BIGINT) AS detail_id, TRY_CAST(a['order_id'] AS BIGINT) AS order_id,
              TRY_CAST(a['sku_id'] AS BIGINT) AS sku_id, a['sku_name'] AS sku_name,
              TRY_CAST(a['sku_num'] AS BIGINT) AS sku_num, TRY_CAST(a['order_price'] AS DECIMAL(16,2)) AS order_price,
              TRY_CAST(a['split_total_amount'] AS DECIMAL(16,2)) AS split_total_amount,
              TRY_CAST(a['split_activity_amount'] AS DECIMAL(16,2)) AS split_activity_amount,
              TRY_CAST(a['split_coupon_amount'] AS DECIMAL(16,2)) AS split_coupon_amount,
              TRY_STRPTIME(a['create_time'], '%Y-%m-%d %H:%M:%S') AS detail_time, ts_ms FROM d),
wide AS (
  SELECT di.detail_id, oi.order_id, oi.user_id, di.sku_id, di.sku_num, di.order_price, di.split_total_amount,
         di.split_activity_amount, di.split_coupon_amount, oi.original_total_amount, oi.feight_fee, oi.province_id,
         oi.order_status, oi.create_time, CAST(oi.create_time AS DATE) AS create_date,
         strftime(oi.create_time, '%H') AS create_hour, du.m['gender'] AS user_gender,
         CAST(floor(date_diff('day', TRY_CAST(du.m['birthday'] AS DATE), DATE '2026-03-09') / 365) AS INTEGER)
           AS user_age,
         dp.m['name'] AS province_name, dp.m['area_code'] AS province_area_code, dp.m['iso_code'] AS province_iso_code,
         dp.m['iso_3166_2'] AS province_3166_2_code, ds.m['sku_name'] AS sku_name,
         TRY_CAST(ds.m['spu_id'] AS BIGINT) AS spu_id, dspu.m['spu_name'] AS spu_name,
         TRY_CAST(ds.m['tm_id'] AS BIGINT) AS tm_id, dtm.m['tm_name'] AS tm_name,
         TRY_CAST(ds.m['category3_id'] AS BIGINT) AS category3_id, dc3.m['name'] AS category3_name
  FROM oi JOIN di ON di.order_id = oi.order_id
    AND di.detail_time BETWEEN oi.create_time - INTERVAL 5 SECOND AND oi.create_time + INTERVAL 15 MINUTE
  LEFT JOIN du ON du.k = oi.user_id LEFT JOIN dp ON dp.k = oi.province_id LEFT JOIN ds ON ds.k = di.sku_id
  LEFT JOIN dspu ON dspu.k = TRY_CAST(ds.m['spu_id'] AS BIGINT) LEFT JOIN dtm ON dtm.k = TRY_CAST(ds.m['tm_id'] AS BIGINT)
  LEFT JOIN dc3 ON dc3.k = TRY_CAST(ds.m['category3_id'] AS BIGINT)),
pi AS (SELECT TRY_CAST(a['id'] AS BIGINT) AS payment_id, TRY_CAST(a['order_id'] AS BIGINT) AS order_id,
              TRY_CAST(a['user_id'] AS BIGINT) AS user_id, TRY_CAST(a['total_amount'] AS DECIMAL(16,2)) AS total_amount,
              a['payment_type'] AS payment_type,
              TRY_STRPTIME(a['create_time'], '%Y-%m-%d %H:%M:%S') AS payment_create_time,
              TRY_STRPTIME(a['callback_time'], '%Y-%m-%d %H:%M:%S') AS callback_time FROM pay),
pwide AS (
  SELECT pi.payment_id, w.detail_id, w.order_id, pi.user_id, pi.total_amount, pi.payment_type, pi.payment_create_time,
         pi.callback_time, w.sku_id, w.sku_name, w.split_total_amount, w.province_id, w.province_name, w.tm_id,
         w.category3_id, w.create_time
  FROM wide w JOIN pi ON pi.order_id = w.order_id
    AND pi.payment_create_time BETWEEN w.create_time - INTERVAL 5 SECOND AND w.create_time + INTERVAL 15 MINUTE),
sale AS (
  SELECT di.detail_id AS order_detail_id, oi.order_id, oi.order_status, oi.create_time, oi.user_id, di.sku_id,
         di.sku_name, di.order_price AS sku_price, du.m['gender'] AS user_gender, du.m['user_level'] AS user_level,
         CAST(floor(date_diff('day', TRY_CAST(du.m['birthday'] AS DATE), DATE '2026-03-09') / 365) AS INTEGER)
           AS user_age,
         CAST(oi.create_time AS DATE) AS dt
  FROM oi JOIN di ON di.order_id = oi.order_id AND abs(di.ts_ms - oi.ts_ms) <= 120000
  LEFT JOIN du ON du.k = oi.user_id)
""")

ORDER_WIDE = _WIDE + "SELECT * FROM wide"
PAYMENT_WIDE = _WIDE + "SELECT * FROM pwide"
SALE_DETAIL = _WIDE + "SELECT * FROM sale"

ORDER_REVENUE_FACTS = "WITH " + _NORM + """
, o AS (SELECT arg_max(after, (ts_ms, change_id)) AS a FROM norm
        WHERE "table" = 'order_info' AND op IN ('insert', 'read') AND after['id'] IS NOT NULL GROUP BY after['id'])
SELECT TRY_CAST(a['id'] AS BIGINT) AS order_id, TRY_CAST(a['user_id'] AS BIGINT) AS user_id,
       TRY_CAST(a['province_id'] AS BIGINT) AS province_id, a['order_status'] AS order_status,
       TRY_CAST(a['total_amount'] AS DECIMAL(16,2)) AS total_amount,
       TRY_STRPTIME(a['create_time'], '%Y-%m-%d %H:%M:%S') AS create_time,
       CAST(TRY_STRPTIME(a['create_time'], '%Y-%m-%d %H:%M:%S') AS DATE) AS create_date,
       strftime(TRY_STRPTIME(a['create_time'], '%Y-%m-%d %H:%M:%S'), '%H') AS create_hour
FROM o
"""

_PROVINCE_STATS = _WIDE + """
, ps AS (
  SELECT make_timestamp((epoch_ms(w.create_time) // 10000) * 10000000) AS window_start,
         make_timestamp(((epoch_ms(w.create_time) // 10000) * 10000 + 10000) * 1000) AS window_end,
         w.province_id, any_value(dp.m['name']) AS province_name, any_value(dp.m['area_code']) AS area_code,
         any_value(dp.m['iso_code']) AS iso_code, any_value(dp.m['iso_3166_2']) AS iso_3166_2,
         CAST(sum(w.split_total_amount) AS DECIMAL(20,2)) AS order_amount, count(DISTINCT w.order_id) AS order_count
  FROM wide w LEFT JOIN dp ON dp.k = w.province_id GROUP BY 1, 2, w.province_id)
"""

PROVINCE_STATS = _PROVINCE_STATS + "SELECT * FROM ps"
REALTIME_ORDER_STREAM = PROVINCE_STATS

REVENUE_BY_PROVINCE = _PROVINCE_STATS + """
SELECT province_id, any_value(province_name) AS province_name, CAST(sum(order_amount) AS DECIMAL(20,2)) AS order_amount
FROM ps WHERE province_id IS NOT NULL AND CAST(window_start AS DATE) = DATE '2026-03-04' GROUP BY province_id
"""

_DEVICES = """
, launches AS (SELECT *, CAST(make_timestamp(ts * 1000) AS DATE) AS dt FROM device_log WHERE log_type = 'startup'),
dau AS (SELECT mid, dt, make_timestamp(min(ts) * 1000) AS first_ts, strftime(make_timestamp(min(ts) * 1000), '%H')
               AS log_hour, count(*) AS launches FROM launches GROUP BY mid, dt),
firstday AS (SELECT mid, min(dt) AS dt FROM launches GROUP BY mid),
newdev AS (SELECT d.dt, count(f.mid) AS new_devices FROM (SELECT DISTINCT dt FROM launches) d
           LEFT JOIN firstday f USING (dt) GROUP BY d.dt)
"""

NEW_DEVICES_PER_DAY = "WITH x AS (SELECT 1)" + _DEVICES + "SELECT * FROM newdev"

DAILY_TOTALS = ORDER_REVENUE_FACTS.replace("SELECT TRY_CAST(a['id']", ", rev AS (SELECT TRY_CAST(a['id']", 1) + ")" + \
    _DEVICES + """
SELECT 'dau' AS metric, CAST(count(*) AS DECIMAL(20,2)) AS value FROM dau WHERE dt = DATE '2026-03-04'
UNION ALL SELECT 'new_mid', CAST(coalesce(sum(new_devices), 0) AS DECIMAL(20,2)) FROM newdev WHERE dt = DATE '2026-03-04'
UNION ALL SELECT 'order_amount', CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) FROM rev
          WHERE create_date = DATE '2026-03-04'
"""

HOURLY_VS_YESTERDAY = ORDER_REVENUE_FACTS.replace("SELECT TRY_CAST(a['id']", ", rev AS (SELECT TRY_CAST(a['id']", 1) + \
    ")" + _DEVICES + """
SELECT 'dau' AS metric, log_hour AS hour,
       CAST(count(*) FILTER (WHERE dt = DATE '2026-03-04') AS DECIMAL(20,2)) AS today,
       CAST(count(*) FILTER (WHERE dt = DATE '2026-03-03') AS DECIMAL(20,2)) AS yesterday
FROM dau WHERE dt IN (DATE '2026-03-04', DATE '2026-03-03') GROUP BY log_hour
UNION ALL
SELECT 'order_amount', create_hour,
       CAST(coalesce(sum(total_amount) FILTER (WHERE create_date = DATE '2026-03-04'), 0) AS DECIMAL(20,2)),
       CAST(coalesce(sum(total_amount) FILTER (WHERE create_date = DATE '2026-03-03'), 0) AS DECIMAL(20,2))
FROM rev WHERE create_date IN (DATE '2026-03-04', DATE '2026-03-03') GROUP BY create_hour
"""

_SEARCH = r"""
, words AS (SELECT *, list_filter(regexp_split_to_array(lower(sku_name), '[\s\x{0B}\x{85}\p{Z}]+'),
                                  lambda w: w <> '') AS ws FROM sale),
hits AS (SELECT * FROM words WHERE dt = DATE '2026-03-04' AND list_contains(ws, 'pro') AND list_contains(ws, 'phone'))
"""

SALE_SEARCH = _WIDE + _SEARCH + """
SELECT CAST(row_number() OVER (ORDER BY order_detail_id) AS INTEGER) AS pos, (SELECT count(*) FROM hits) AS total,
       order_detail_id, order_id, sku_id, sku_name, sku_price, user_gender, user_age
FROM hits QUALIFY pos <= 20
"""

SALE_DEMOGRAPHICS = _WIDE + _SEARCH + """
, c AS (SELECT count(*) AS n, count(*) FILTER (WHERE user_age < 20) AS u20,
               count(*) FILTER (WHERE user_age >= 30) AS o30, count(*) FILTER (WHERE user_gender = 'M') AS m FROM hits),
s AS (SELECT n, CASE WHEN n = 0 THEN 0 ELSE CAST((u20 * 2000 + n) // (2 * n) AS DECIMAL(6,1)) / 10 END AS a,
             CASE WHEN n = 0 THEN 0 ELSE CAST((o30 * 2000 + n) // (2 * n) AS DECIMAL(6,1)) / 10 END AS b,
             CASE WHEN n = 0 THEN 0 ELSE CAST((m * 2000 + n) // (2 * n) AS DECIMAL(6,1)) / 10 END AS c FROM c)
SELECT 'under_20' AS label, CAST(a AS DECIMAL(4,1)) AS share FROM s
UNION ALL SELECT '20_to_29', CAST(CASE WHEN n = 0 THEN 0 ELSE 100 - a - b END AS DECIMAL(4,1)) FROM s
UNION ALL SELECT '30_and_over', CAST(b AS DECIMAL(4,1)) FROM s
UNION ALL SELECT 'male', CAST(c AS DECIMAL(4,1)) FROM s
UNION ALL SELECT 'female', CAST(CASE WHEN n = 0 THEN 0 ELSE 100 - c END AS DECIMAL(4,1)) FROM s
"""

FACETED_SALE_SEARCH = _WIDE + r"""
, words AS (SELECT *, list_filter(regexp_split_to_array(lower(sku_name), '[\s\x{0B}\x{85}\p{Z}]+'),
                                  lambda w: w <> '') AS ws FROM sale),
hits AS (SELECT * FROM words WHERE user_gender = 'F' AND (list_contains(ws, 'phone') OR list_contains(ws, 'case'))),
b AS (SELECT user_level, count(*) AS count, max(user_age) AS max_age FROM hits GROUP BY user_level)
SELECT CAST(row_number() OVER (ORDER BY count DESC, user_level ASC NULLS LAST) AS INTEGER) AS rank, user_level, count,
       max_age, (SELECT count(*) FROM hits) AS total
FROM b QUALIFY rank <= 10
"""

DAILY_ACTIVE_DEVICES_KEYS = "WITH x AS (SELECT 1)" + _DEVICES + "SELECT mid, dt, first_ts, log_hour, launches FROM dau"

_HISTORY = "WITH " + _NORM + """
, once AS (
  SELECT "table", CASE WHEN op = 'delete' THEN before['id'] ELSE after['id'] END AS id, ts_ms, op, after,
         list_sort(map_entries(after)) AS cells, min(change_id) AS change_id
  FROM norm GROUP BY database, "table", op, before, after, ts_ms),
states AS (
  SELECT "table", id, ts_ms, op = 'delete' AS gone, after, CASE WHEN op <> 'delete' THEN cells END AS cells FROM once WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY "table", id, ts_ms ORDER BY change_id DESC) = 1),
marked AS (SELECT *, lag(cells) OVER (PARTITION BY "table", id ORDER BY ts_ms) IS NOT DISTINCT FROM cells AS same FROM states),
turns AS (SELECT *, lead(ts_ms) OVER (PARTITION BY "table", id ORDER BY ts_ms) AS until FROM marked WHERE NOT same),
history AS (SELECT "table", id, make_timestamp(ts_ms * 1000) AS valid_from, make_timestamp(until * 1000) AS valid_to, after AS image
            FROM turns WHERE NOT gone)
"""

ROW_HISTORY = _HISTORY + "SELECT * FROM history"

MISPRICED_LINES = _HISTORY + """
, lines AS (SELECT arg_min(after, (ts_ms, change_id)) AS a FROM norm WHERE "table" = 'order_detail' AND op = 'insert' GROUP BY after['id']),
priced AS (
  SELECT TRY_CAST(a['id'] AS BIGINT) AS detail_id, TRY_CAST(a['order_id'] AS BIGINT) AS order_id, TRY_CAST(a['sku_id'] AS BIGINT) AS sku_id,
         TRY_STRPTIME(a['create_time'], '%Y-%m-%d %H:%M:%S') AS create_time, TRY_CAST(a['order_price'] AS DECIMAL(16,2)) AS order_price,
         TRY_CAST(h.image['price'] AS DECIMAL(16,2)) AS list_price, TRY_CAST(a['sku_num'] AS BIGINT) AS sku_num, valid_from, valid_to
  FROM lines JOIN history h ON h."table" = 'sku_info' AND h.id = a['sku_id'])
SELECT detail_id, order_id, sku_id, create_time, order_price, list_price,
       CAST((order_price - list_price) * sku_num AS DECIMAL(20,2)) AS difference
FROM priced WHERE valid_from <= create_time AND (valid_to IS NULL OR create_time < valid_to) AND order_price <> list_price AND detail_id IS NOT NULL
"""

ORACLES = {
    "row_history": ROW_HISTORY,
    "mispriced_lines": MISPRICED_LINES,
    "normalize_changes": NORMALIZE_CHANGES,
    "materialize_current_tables": MATERIALIZE_CURRENT_TABLES,
    "route_changes_static": ROUTE_CHANGES_STATIC,
    "route_changes_by_rules": ROUTE_CHANGES_BY_RULES,
    "maintain_dimension_tables": MAINTAIN_DIMENSION_TABLES,
    "user_profile_upsert": USER_PROFILE_UPSERT,
    "partition_users_by_phone": PARTITION_USERS_BY_PHONE,
    "cell_versions": CELL_VERSIONS,
    "cell_range_scan": CELL_RANGE_SCAN,
    "order_wide": ORDER_WIDE,
    "payment_wide": PAYMENT_WIDE,
    "sale_detail": SALE_DETAIL,
    "order_revenue_facts": ORDER_REVENUE_FACTS,
    "province_stats": PROVINCE_STATS,
    "realtime_order_stream": REALTIME_ORDER_STREAM,
    "revenue_by_province": REVENUE_BY_PROVINCE,
    "new_devices_per_day": NEW_DEVICES_PER_DAY,
    "daily_totals": DAILY_TOTALS,
    "hourly_vs_yesterday": HOURLY_VS_YESTERDAY,
    "sale_search": SALE_SEARCH,
    "sale_demographics": SALE_DEMOGRAPHICS,
    "faceted_sale_search": FACETED_SALE_SEARCH,
}


def _first_rows(name: str, table: str) -> str:
    return f"""
, {name} AS (
  SELECT TRY_STRPTIME(a['create_time'], '%Y-%m-%d %H:%M:%S') AS ct, TRY_CAST(a['sku_id'] AS BIGINT) AS sku, a
  FROM (SELECT arg_min(after, (ts_ms, change_id)) AS a FROM norm
        WHERE "table" = '{table}' AND op = 'insert' AND after['id'] IS NOT NULL GROUP BY after['id']))
"""


_PRODUCT_STATS = (_WIDE + ", " + applog_sql._FIRSTS + "," + applog_sql._records("firsts") + applog_sql._PAGES +
                  _first_rows("fav", "favor_info") + _first_rows("cart", "cart_info") +
                  _first_rows("com", "comment_info") + _first_rows("ref", "order_refund_info") + """
, disp AS (SELECT r.ts, r.line,
                  unnest(range(0, CAST(coalesce(json_array_length(r.line, '$.displays'), 0) AS BIGINT))) AS i
           FROM recs r WHERE json_type(r.line, '$.page') = 'OBJECT' AND json_type(r.line, '$.displays') = 'ARRAY'),
ev AS (
  SELECT ts, TRY_CAST(json_extract_string(line, '$.displays[' || i || '].item') AS BIGINT) AS sku, 'display' AS kind,
         NULL::BIGINT AS oid, 0::DECIMAL(16,2) AS amt, 0 AS num FROM disp
  WHERE json_extract_string(line, '$.displays[' || i || '].item_type') = 'sku_id'
  UNION ALL SELECT ts, TRY_CAST(item AS BIGINT), 'click', NULL, 0, 0 FROM pages
  WHERE page_id = 'good_detail' AND item_type = 'sku_id'
  UNION ALL SELECT ct, sku, 'favor', NULL, 0, 0 FROM fav
  UNION ALL SELECT ct, sku, 'cart', NULL, 0, 0 FROM cart
  UNION ALL SELECT ct, sku, CASE WHEN a['appraise'] = '1201' THEN 'good' ELSE 'comment' END, NULL, 0, 0 FROM com
  UNION ALL SELECT create_time, sku_id, 'order', order_id, split_total_amount, sku_num FROM wide
  UNION ALL SELECT payment_create_time, sku_id, 'pay', order_id, split_total_amount, 0 FROM pwide
  UNION ALL SELECT ct, sku, 'refund', TRY_CAST(a['order_id'] AS BIGINT), TRY_CAST(a['refund_amount'] AS DECIMAL(16,2)), 0
  FROM ref),
pstats AS (
  SELECT make_timestamp((epoch_ms(ev.ts) // 10000) * 10000000) AS window_start,
         make_timestamp(((epoch_ms(ev.ts) // 10000) * 10000 + 10000) * 1000) AS window_end, ev.sku AS sku_id,
         any_value(ds.m['sku_name']) AS sku_name, any_value(TRY_CAST(ds.m['spu_id'] AS BIGINT)) AS spu_id,
         any_value(TRY_CAST(ds.m['tm_id'] AS BIGINT)) AS tm_id,
         any_value(TRY_CAST(ds.m['category3_id'] AS BIGINT)) AS category3_id,
         count(*) FILTER (WHERE kind = 'display') AS display_ct, count(*) FILTER (WHERE kind = 'click') AS click_ct,
         count(*) FILTER (WHERE kind = 'favor') AS favor_ct, count(*) FILTER (WHERE kind = 'cart') AS cart_ct,
         coalesce(sum(num) FILTER (WHERE kind = 'order'), 0) AS order_sku_num,
         CAST(coalesce(sum(amt) FILTER (WHERE kind = 'order'), 0) AS DECIMAL(20,2)) AS order_amount,
         count(DISTINCT oid) FILTER (WHERE kind = 'order') AS order_ct,
         CAST(coalesce(sum(amt) FILTER (WHERE kind = 'pay'), 0) AS DECIMAL(20,2)) AS payment_amount,
         count(DISTINCT oid) FILTER (WHERE kind = 'pay') AS paid_order_ct,
         CAST(coalesce(sum(amt) FILTER (WHERE kind = 'refund'), 0) AS DECIMAL(20,2)) AS refund_amount,
         count(DISTINCT oid) FILTER (WHERE kind = 'refund') AS refund_order_ct,
         count(*) FILTER (WHERE kind IN ('comment', 'good')) AS comment_ct,
         count(*) FILTER (WHERE kind = 'good') AS good_comment_ct
  FROM ev LEFT JOIN ds ON ds.k = ev.sku WHERE ev.sku IS NOT NULL GROUP BY 1, 2, 3),
today AS (SELECT * FROM pstats WHERE CAST(window_start AS DATE) = DATE '2026-03-04')
""")

PRODUCT_STATS = _PRODUCT_STATS + "SELECT * FROM pstats"

GMV_TOTAL = _PRODUCT_STATS + "SELECT CAST(coalesce(sum(order_amount), 0) AS DECIMAL(20,2)) AS gmv FROM today"

TOP_BRANDS = _PRODUCT_STATS + """
, g AS (SELECT tm_id, CAST(sum(order_amount) AS DECIMAL(20,2)) AS order_amount FROM today
        WHERE tm_id IS NOT NULL GROUP BY tm_id HAVING sum(order_amount) > 0)
SELECT CAST(row_number() OVER (ORDER BY g.order_amount DESC, g.tm_id) AS INTEGER) AS rank, g.tm_id,
       dtm.m['tm_name'] AS tm_name, g.order_amount
FROM g LEFT JOIN dtm ON dtm.k = g.tm_id QUALIFY rank <= 10
"""

TOP_CATEGORIES_BY_REVENUE = _PRODUCT_STATS + """
, g AS (SELECT category3_id, CAST(sum(order_amount) AS DECIMAL(20,2)) AS order_amount FROM today
        WHERE category3_id IS NOT NULL GROUP BY category3_id HAVING sum(order_amount) > 0)
SELECT CAST(row_number() OVER (ORDER BY g.order_amount DESC, g.category3_id) AS INTEGER) AS rank, g.category3_id,
       dc3.m['name'] AS category3_name, g.order_amount
FROM g LEFT JOIN dc3 ON dc3.k = g.category3_id QUALIFY rank <= 10
"""

TOP_PRODUCT_FAMILIES = _PRODUCT_STATS + """
, g AS (SELECT spu_id, CAST(sum(order_amount) AS DECIMAL(20,2)) AS order_amount, sum(order_ct) AS order_ct FROM today
        WHERE spu_id IS NOT NULL GROUP BY spu_id HAVING sum(order_amount) > 0)
SELECT CAST(row_number() OVER (ORDER BY g.order_amount DESC, g.spu_id) AS INTEGER) AS rank, g.spu_id,
       dspu.m['spu_name'] AS spu_name, g.order_amount, g.order_ct
FROM g LEFT JOIN dspu ON dspu.k = g.spu_id QUALIFY rank <= 10
"""

_VISITOR_DAY = "WITH vs AS (" + applog_sql.VISITOR_STATS + """),
d AS (SELECT * FROM vs WHERE CAST(window_start AS DATE) = DATE '2026-03-04')
"""

NEW_VS_RETURNING = _VISITOR_DAY + """
, s AS (SELECT f.is_new, coalesce(sum(uv_ct), 0)::BIGINT AS uv_ct, coalesce(sum(pv_ct), 0)::BIGINT AS pv_ct,
               coalesce(sum(sv_ct), 0)::BIGINT AS sv_ct, coalesce(sum(uj_ct), 0)::BIGINT AS uj_ct,
               coalesce(sum(dur_sum), 0)::BIGINT AS dur_sum
        FROM (VALUES ('1'), ('0')) f(is_new) LEFT JOIN d USING (is_new) GROUP BY f.is_new)
SELECT *,
  CAST(CASE WHEN uv_ct = 0 OR sv_ct = 0 THEN 0 ELSE ((uj_ct * 20000 + sv_ct) // (2 * sv_ct)) / 100 END
       AS DECIMAL(10,2)) AS bounce_rate,
  CAST(CASE WHEN uv_ct = 0 OR sv_ct = 0 THEN 0
            ELSE ((((dur_sum * 2 + sv_ct) // (2 * sv_ct)) * 2 + 100) // 200) / 10 END AS DECIMAL(12,1)) AS dur_per_sv,
  CAST(CASE WHEN uv_ct = 0 OR sv_ct = 0 THEN 0 ELSE ((pv_ct * 200 + sv_ct) // (2 * sv_ct)) / 100 END
       AS DECIMAL(10,2)) AS pv_per_sv
FROM s
"""

HOURLY_VISITORS = _VISITOR_DAY + """
SELECT lpad(CAST(h.h AS VARCHAR), 2, '0') AS hour, coalesce(sum(uv_ct), 0)::BIGINT AS uv,
       coalesce(sum(pv_ct), 0)::BIGINT AS pv, coalesce(sum(uv_ct) FILTER (WHERE is_new = '1'), 0)::BIGINT AS new_uv
FROM range(24) h(h) LEFT JOIN d ON hour(d.window_start) = h.h GROUP BY h.h
"""

ORACLES.update({
    "product_stats": PRODUCT_STATS,
    "gmv_total": GMV_TOTAL,
    "top_brands": TOP_BRANDS,
    "top_categories_by_revenue": TOP_CATEGORIES_BY_REVENUE,
    "top_product_families": TOP_PRODUCT_FAMILIES,
    "new_vs_returning": NEW_VS_RETURNING,
    "hourly_visitors": HOURLY_VISITORS,
})
