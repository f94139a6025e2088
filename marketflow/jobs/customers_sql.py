"""Reference SQL (DuckDB dialect) for the customer jobs."""

from marketflow.jobs.applog_sql import _PAGES, _RECORDS
from marketflow.jobs.warehouse_sql import _FIRST, _WIDE

# Materialised, so that no later filter reads a line before it is known to be valid JSON.
_LOG = (_RECORDS + _PAGES).replace("recs0 AS (", "recs0 AS MATERIALIZED (")

VISITS = _LOG + """
, marked AS (SELECT *, coalesce(max(CASE WHEN last_page_id IS NULL OR k = 1 THEN k END) OVER (
                         PARTITION BY mid ORDER BY k), 1) AS opened
             FROM (SELECT *, row_number() OVER (PARTITION BY mid ORDER BY ts_ms, log_id) AS k FROM pages))
SELECT arg_min(log_id, k) AS visit_id, mid, arg_max(uid, k) FILTER (WHERE uid IS NOT NULL) AS uid, min(ts) AS start_ts,
       max(ts) AS end_ts, count(*) AS pages, coalesce(sum(during_time), 0)::BIGINT AS dur_sum,
       list(page_id ORDER BY k)[1] AS entry_page, list(page_id ORDER BY k)[-1] AS exit_page, list(page_id ORDER BY k) AS path
FROM marked GROUP BY mid, opened
"""

_CREATED = "epoch_ms(TRY_STRPTIME(a['create_time'], '%Y-%m-%d %H:%M:%S'))"


def _inserts(name: str, table: str) -> str:
    return _FIRST.format(name=name, table=table)


# Continues a WITH list that already has the normalised changes, first inserts of orders, details and payments.
_OTHERS = _inserts("cart", "cart_info") + _inserts("favor", "favor_info") + _inserts("refund", "order_refund_info")
_LOG_CTES = ", " + _LOG.strip().removeprefix("WITH ")

PURCHASE_FUNNEL = _WIDE + _OTHERS + _LOG_CTES + f"""
, v AS (SELECT DISTINCT uid, TRY_CAST(item AS BIGINT) AS sku, ts_ms AS t FROM pages
        WHERE page_id = 'good_detail' AND item_type = 'sku_id' AND uid IS NOT NULL AND TRY_CAST(item AS BIGINT) IS NOT NULL),
c AS (SELECT a['user_id'] AS uid, TRY_CAST(a['sku_id'] AS BIGINT) AS sku, {_CREATED} AS t FROM cart),
b AS (SELECT DISTINCT o.a['user_id'] AS uid, TRY_CAST(d.a['sku_id'] AS BIGINT) AS sku, o.id,
             {_CREATED.replace("a[", "o.a[")} AS t FROM o JOIN d ON d.a['order_id'] = o.id),
p AS (SELECT a['order_id'] AS id, {_CREATED} AS t FROM pay),
s AS (SELECT v.uid, v.sku, v.t, c.t IS NOT NULL AS carted, b.t IS NOT NULL AS ordered, p.t IS NOT NULL AS paid
      FROM v LEFT JOIN c ON c.uid = v.uid AND c.sku = v.sku AND c.t >= v.t AND c.t < v.t + 86400000
      LEFT JOIN b ON b.uid = v.uid AND b.sku = v.sku AND b.t >= c.t AND b.t < v.t + 86400000
      LEFT JOIN p ON p.id = b.id AND p.t >= b.t AND p.t < v.t + 86400000)
SELECT CAST(make_timestamp(t * 1000) AS DATE) AS view_date, sku AS sku_id, count(DISTINCT uid) AS viewers,
       count(DISTINCT uid) FILTER (WHERE carted) AS carted, count(DISTINCT uid) FILTER (WHERE ordered) AS ordered,
       count(DISTINCT uid) FILTER (WHERE paid) AS paid
FROM s GROUP BY ALL
"""

BOUGHT_TOGETHER = _WIDE + """
, b AS (SELECT DISTINCT order_id, sku_id FROM di WHERE order_id IS NOT NULL AND sku_id IS NOT NULL),
n AS (SELECT sku_id, count(*) AS n FROM b GROUP BY 1),
pairs AS (SELECT x.sku_id AS sku_a, y.sku_id AS sku_b, count(*) AS orders
          FROM b x JOIN b y ON x.order_id = y.order_id AND x.sku_id < y.sku_id GROUP BY ALL)
SELECT sku_a, sku_b, orders, p.n AS orders_a, q.n AS orders_b, orders / p.n AS confidence_ab, orders / q.n AS confidence_ba,
       orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (p.n * q.n) AS lift
FROM pairs JOIN n p ON p.sku_id = sku_a JOIN n q ON q.sku_id = sku_b
"""

_MONEY = "coalesce({}, 0)::DECIMAL(20,2)"

ORDER_AUDIT = _WIDE + _OTHERS + f"""
, ri AS (SELECT TRY_CAST(a['order_id'] AS BIGINT) AS order_id, TRY_CAST(a['refund_amount'] AS DECIMAL(16,2)) AS amount FROM refund),
t AS (SELECT order_id, user_id, {_MONEY.format("total_amount")} AS total,
             {_MONEY.format("(SELECT sum(split_total_amount) FROM di WHERE di.order_id = oi.order_id)")} AS lines,
             {_MONEY.format("(SELECT sum(split_total_amount) FROM wide WHERE wide.order_id = oi.order_id)")} AS stored,
             {_MONEY.format("(SELECT sum(total_amount) FROM pi WHERE pi.order_id = oi.order_id)")} AS paid,
             {_MONEY.format("(SELECT sum(amount) FROM ri WHERE ri.order_id = oi.order_id)")} AS refunded FROM oi)
SELECT order_id, 'lines' AS finding, total AS expected, lines AS actual FROM t WHERE total <> lines
UNION ALL SELECT order_id, 'stored', total, stored FROM t WHERE total <> stored
UNION ALL SELECT order_id, 'payments', total, paid FROM t WHERE total <> paid AND order_id IN (SELECT order_id FROM pi)
UNION ALL SELECT order_id, 'refunds', paid, refunded FROM t WHERE refunded > paid
UNION ALL SELECT DISTINCT t.order_id, 'payer', NULL, NULL FROM t JOIN pi ON pi.order_id = t.order_id
          WHERE pi.user_id IS DISTINCT FROM t.user_id
UNION ALL SELECT DISTINCT x.order_id, 'no_order', NULL, NULL
          FROM (SELECT order_id FROM di UNION SELECT order_id FROM pi UNION SELECT order_id FROM ri) x
          WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM oi WHERE oi.order_id = x.order_id)
"""

CUSTOMER_PROFILES = _WIDE + _OTHERS + _LOG_CTES + """
, u AS (SELECT id, image['user_level'] AS user_level FROM cur WHERE "table" = 'user_info'),
c AS (SELECT a['user_id'] AS id, count(*) AS n FROM cart GROUP BY 1),
f AS (SELECT a['user_id'] AS id, count(*) AS n FROM favor GROUP BY 1),
lg AS (SELECT uid AS id, max(ts) AS last_seen FROM recs GROUP BY 1),
vw AS (SELECT uid AS id, count(*) AS n FROM pages WHERE page_id = 'good_detail' GROUP BY 1),
bo AS (SELECT user_id, count(*) AS n, sum(total_amount) AS amount, max(create_time) AS last FROM oi GROUP BY 1),
bp AS (SELECT oi.user_id, sum(pi.total_amount) AS amount FROM pi JOIN oi USING (order_id) GROUP BY 1),
br AS (SELECT oi.user_id, sum(TRY_CAST(a['refund_amount'] AS DECIMAL(16,2))) AS amount
       FROM refund JOIN oi ON oi.order_id = TRY_CAST(a['order_id'] AS BIGINT) GROUP BY 1),
cat AS (SELECT user_id, category3_id FROM wide WHERE category3_id IS NOT NULL GROUP BY user_id, category3_id
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY coalesce(sum(split_total_amount), 0) DESC, category3_id) = 1)
SELECT TRY_CAST(u.id AS BIGINT) AS user_id, u.user_level, coalesce(vw.n, 0) AS views, lg.last_seen, coalesce(c.n, 0) AS carts,
       coalesce(f.n, 0) AS favors, coalesce(bo.n, 0) AS orders, coalesce(bo.amount, 0)::DECIMAL(20,2) AS order_amount,
       bo.last AS last_order_time, coalesce(bp.amount, 0)::DECIMAL(20,2) AS paid_amount,
       coalesce(br.amount, 0)::DECIMAL(20,2) AS refund_amount, cat.category3_id AS top_category3_id
FROM u LEFT JOIN c ON c.id = u.id LEFT JOIN f ON f.id = u.id LEFT JOIN lg ON lg.id = u.id LEFT JOIN vw ON vw.id = u.id
LEFT JOIN bo ON bo.user_id = TRY_CAST(u.id AS BIGINT) LEFT JOIN bp ON bp.user_id = TRY_CAST(u.id AS BIGINT)
LEFT JOIN br ON br.user_id = TRY_CAST(u.id AS BIGINT) LEFT JOIN cat ON cat.user_id = TRY_CAST(u.id AS BIGINT)
"""

ORACLES = {
}
