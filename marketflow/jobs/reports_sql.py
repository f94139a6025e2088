"""Reference SQL (DuckDB dialect) for the clickstream and traffic report jobs."""

# Visit action lines parsed as the jobs read them: 13 underscore-separated
# fields, '-1' and 'null' as absent markers, comma-separated id lists.
_ACTIONS = """
WITH s AS (
  SELECT list_transform(string_split(line, '_'), lambda x: CASE WHEN x IN ('-1', 'null') THEN NULL ELSE x END) AS f
  FROM visit_actions WHERE len(string_split(line, '_')) = 13),
actions AS (
  SELECT TRY_CAST(f[1] AS DATE) AS date, TRY_CAST(f[2] AS BIGINT) AS user_id, f[3] AS session_id,
         TRY_CAST(f[4] AS BIGINT) AS page_id, TRY_STRPTIME(f[5], '%Y-%m-%d %H:%M:%S') AS action_time,
         f[6] AS search_keyword, TRY_CAST(f[7] AS BIGINT) AS click_category_id,
         TRY_CAST(f[8] AS BIGINT) AS click_product_id,
         list_transform(string_split(f[9], ','), lambda x: TRY_CAST(x AS BIGINT)) AS order_category_ids,
         list_transform(string_split(f[10], ','), lambda x: TRY_CAST(x AS BIGINT)) AS order_product_ids,
         list_transform(string_split(f[11], ','), lambda x: TRY_CAST(x AS BIGINT)) AS pay_category_ids,
         list_transform(string_split(f[12], ','), lambda x: TRY_CAST(x AS BIGINT)) AS pay_product_ids,
         TRY_CAST(f[13] AS BIGINT) AS city_id
  FROM s)
"""

PARSE_VISIT_ACTIONS = _ACTIONS + "SELECT * FROM actions"

_CATEGORY_COUNTS = _ACTIONS + """
, ev AS (
  SELECT click_category_id AS category_id, 'click' AS kind FROM actions WHERE click_category_id IS NOT NULL
  UNION ALL
  SELECT unnest(order_category_ids) AS category_id, 'order' AS kind FROM actions
  WHERE click_category_id IS NULL AND order_category_ids IS NOT NULL
  UNION ALL
  SELECT unnest(pay_category_ids) AS category_id, 'pay' AS kind FROM actions
  WHERE click_category_id IS NULL AND order_category_ids IS NULL AND pay_category_ids IS NOT NULL),
c AS (
  SELECT category_id, count(*) FILTER (WHERE kind = 'click') AS click_count,
         count(*) FILTER (WHERE kind = 'order') AS order_count, count(*) FILTER (WHERE kind = 'pay') AS pay_count
  FROM ev WHERE category_id IS NOT NULL GROUP BY category_id),
top AS (
  SELECT row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS rank, *
  FROM c QUALIFY rank <= 10)
"""

TOP_CATEGORIES = _CATEGORY_COUNTS + "SELECT rank, category_id, click_count, order_count, pay_count FROM top"

TOP_SESSIONS_PER_CATEGORY = _CATEGORY_COUNTS + """
, k AS (SELECT click_category_id AS category_id, session_id, count(*) AS clicks FROM actions
        WHERE click_category_id IN (SELECT category_id FROM top) GROUP BY ALL)
SELECT category_id, row_number() OVER (PARTITION BY category_id ORDER BY clicks DESC, session_id) AS rank,
       session_id, clicks
FROM k QUALIFY rank <= 10
"""

PAGE_CONVERSION = _ACTIONS + """
, n AS (SELECT page_id, lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS nxt FROM actions),
t AS (SELECT page_id AS from_page, nxt AS to_page, count(*) AS transitions FROM n
      WHERE page_id BETWEEN 1 AND 6 AND nxt = page_id + 1 GROUP BY ALL),
v AS (SELECT page_id AS from_page, count(*) AS views FROM actions GROUP BY ALL)
SELECT t.from_page, t.to_page, t.transitions, v.views, 100.0 * t.transitions / v.views AS rate
FROM t JOIN v USING (from_page)
"""

AREA_TOP_PRODUCTS = _ACTIONS + """
, ch AS (SELECT after, before, lower(op) AS op, ts_ms, change_id FROM db_changes WHERE topic LIKE '%.sku_info'),
cur AS (SELECT CASE WHEN op = 'delete' THEN before['id'] ELSE after['id'] END AS id,
               arg_max(struct_pack(op := op, after := after), (ts_ms, change_id)) AS last
        FROM ch GROUP BY 1),
products AS (SELECT TRY_CAST(id AS BIGINT) AS product_id, last.after['sku_name'] AS product_name
             FROM cur WHERE id IS NOT NULL AND last.op <> 'delete'),
k AS (SELECT c.area, p.product_name, c.city_name FROM actions a
      JOIN cities c ON a.city_id = c.city_id JOIN products p ON p.product_id = a.click_product_id
      WHERE a.click_product_id IS NOT NULL),
pc AS (SELECT area, product_name, city_name, count(*) AS n FROM k GROUP BY ALL),
g AS (SELECT area, product_name, sum(n)::BIGINT AS clicks, count(*) AS cities FROM pc GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY area ORDER BY clicks DESC) AS rank FROM g QUALIFY rank <= 3),
top2 AS (SELECT pc.area, pc.product_name, pc.city_name, pc.n,
                row_number() OVER (PARTITION BY pc.area, pc.product_name ORDER BY pc.n DESC, pc.city_name) AS rn
         FROM pc QUALIFY rn <= 2),
rem AS (SELECT t.area, t.product_name,
               string_agg(t.city_name || ' ' || (100 * t.n // g.clicks)::VARCHAR || '%', ',' ORDER BY t.rn) AS txt,
               sum(100 * t.n // g.clicks) AS shown, any_value(g.cities) AS cities
        FROM top2 t JOIN g USING (area, product_name) GROUP BY ALL)
SELECT r.area, r.product_name, r.clicks, r.rank,
       CASE WHEN rem.cities > 2 THEN rem.txt || ',other ' || (100 - rem.shown)::VARCHAR || '%' ELSE rem.txt END
         AS city_remark
FROM r JOIN rem USING (area, product_name)
"""

TOP_ADS_PER_PROVINCE = """
WITH c AS (SELECT province, ad_id, count(*) AS clicks FROM ad_clicks GROUP BY ALL)
SELECT province, row_number() OVER (PARTITION BY province ORDER BY clicks DESC, ad_id) AS rank, ad_id, clicks
FROM c QUALIFY rank <= 3
"""

AD_CLICKS_BY_PROVINCE = "SELECT province, ad_id, count(*) AS clicks FROM ad_clicks GROUP BY ALL"

HOT_KEY_CLICK_COUNTS = "SELECT user_id, count(*) AS clicks, count(DISTINCT ad_id) AS ads FROM ad_clicks GROUP BY ALL"

CHANNEL_BEHAVIOR_COUNTS = "SELECT channel, behavior, count(*) AS ct FROM user_behavior GROUP BY ALL"

PAGE_VIEW_COUNT = "SELECT count(*) AS pv FROM user_behavior WHERE behavior = 'pv'"

UNIQUE_VISITOR_COUNT = "SELECT count(DISTINCT user_id) AS uv FROM user_behavior WHERE behavior = 'pv'"

TOP_WORDS_PER_CITY = _ACTIONS + r"""
, w AS (SELECT city_id, unnest(regexp_split_to_array(lower(search_keyword), '[\s\x{0B}\x{85}\p{Z}]+')) AS word
        FROM actions WHERE search_keyword IS NOT NULL AND city_id IS NOT NULL),
c AS (SELECT city_id, word, count(*) AS count FROM w WHERE word <> '' GROUP BY ALL)
SELECT city_id, row_number() OVER (PARTITION BY city_id ORDER BY count DESC, word) AS rank, word, count
FROM c QUALIFY rank <= 3
"""

WORD_COUNT = _ACTIONS + """
, w AS (SELECT unnest(string_split(search_keyword, ' ')) AS word FROM actions WHERE search_keyword IS NOT NULL)
SELECT word, count(*) AS count FROM w WHERE word <> '' GROUP BY ALL
"""

TRAFFIC_TOTALS = r"""
WITH f AS (SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM traffic_log),
     b AS (SELECT f[2] AS phone, f[-3] AS up, f[-2] AS down FROM f WHERE len(f) >= 5),
     n AS (SELECT phone, try_cast(up AS BIGINT) AS up, try_cast(down AS BIGINT) AS down FROM b
           WHERE regexp_full_match(up, '[0-9]+') AND regexp_full_match(down, '[0-9]+'))
SELECT phone, sum(up)::BIGINT, sum(down)::BIGINT, sum(up + down)::BIGINT FROM n
WHERE up <= 2147483647 AND down <= 2147483647 GROUP BY phone
"""

BEST_SCORES = """
SELECT student, count(DISTINCT course), max(grade),
       CASE WHEN count(DISTINCT course) > 1 THEN list_sort(list(grade), 'DESC')[2] END
FROM course_results WHERE grade IS NOT NULL GROUP BY student
"""

HOT_ITEMS = """
WITH w AS (SELECT unnest(range((ts // 300) * 300 - 3300, (ts // 300) * 300 + 1, 300)) AS s, item_id
           FROM user_behavior WHERE behavior = 'pv'),
     c AS (SELECT s, item_id, count(*) AS views FROM w GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY views DESC, item_id) AS rank FROM c)
SELECT make_timestamp(s * 1000000), make_timestamp((s + 3600) * 1000000), rank, item_id, views FROM r WHERE rank <= 3
"""

CONSIDERED_ORDERS = _ACTIONS + """
, a AS (SELECT DISTINCT * FROM actions WHERE session_id IS NOT NULL AND action_time IS NOT NULL),
c AS (SELECT session_id, click_category_id AS category_id, action_time AS t,
             row_number() OVER (PARTITION BY session_id, click_category_id ORDER BY action_time) AS k
      FROM a WHERE click_category_id IS NOT NULL),
o AS (SELECT session_id, unnest(list_distinct(order_category_ids)) AS category_id, action_time AS t FROM a)
SELECT f.session_id, f.category_id, f.t AS first_click, l.t AS last_click, l.k - f.k + 1 AS clicks, o.t AS order_time
FROM c f JOIN c l ON l.session_id = f.session_id AND l.category_id = f.category_id AND l.k BETWEEN f.k + 1 AND f.k + 3
JOIN o ON o.session_id = f.session_id AND o.category_id = f.category_id AND o.t > l.t AND o.t < f.t + INTERVAL 15 MINUTE
"""

ORACLES = {
    "considered_orders": CONSIDERED_ORDERS,
    "parse_visit_actions": PARSE_VISIT_ACTIONS,
    "top_categories": TOP_CATEGORIES,
    "top_sessions_per_category": TOP_SESSIONS_PER_CATEGORY,
    "page_conversion": PAGE_CONVERSION,
    "area_top_products": AREA_TOP_PRODUCTS,
    "top_ads_per_province": TOP_ADS_PER_PROVINCE,
    "ad_clicks_by_province": AD_CLICKS_BY_PROVINCE,
    "hot_key_click_counts": HOT_KEY_CLICK_COUNTS,
    "channel_behavior_counts": CHANNEL_BEHAVIOR_COUNTS,
    "page_view_count": PAGE_VIEW_COUNT,
    "unique_visitor_count": UNIQUE_VISITOR_COUNT,
    "top_words_per_city": TOP_WORDS_PER_CITY,
    "word_count": WORD_COUNT,
    "traffic_totals": TRAFFIC_TOTALS,
    "best_scores": BEST_SCORES,
    "hot_items": HOT_ITEMS,
}
