"""Reference SQL (DuckDB dialect) for payment, login and order-timeout jobs."""

_PAYS = """
WITH p AS (SELECT tx_id, order_id, event_time AS pay_time FROM order_events
           WHERE event_type = 'pay' AND tx_id <> '')
"""

RECONCILE_PAYMENTS = """
WITH p AS (SELECT tx_id, order_id, event_time AS pay_time,
                  row_number() OVER (PARTITION BY tx_id ORDER BY event_time, order_id) AS k
           FROM order_events WHERE event_type = 'pay' AND tx_id <> ''),
r AS (SELECT tx_id, pay_channel, event_time AS receipt_time,
             row_number() OVER (PARTITION BY tx_id ORDER BY event_time, pay_channel) AS k FROM receipts)
SELECT coalesce(p.tx_id, r.tx_id) AS tx_id,
       CASE WHEN p.tx_id IS NOT NULL AND r.tx_id IS NOT NULL THEN 'matched'
            WHEN r.tx_id IS NULL THEN 'pay_only' ELSE 'receipt_only' END AS status,
       p.order_id, p.pay_time, r.pay_channel, r.receipt_time
FROM p FULL OUTER JOIN r ON p.tx_id = r.tx_id AND p.k = r.k
"""

PAY_RECEIPT_INTERVAL_JOIN = _PAYS + """
SELECT p.tx_id, p.order_id, p.pay_time, r.event_time AS receipt_time, r.pay_channel
FROM p JOIN receipts r ON p.tx_id = r.tx_id AND r.event_time BETWEEN p.pay_time - 5 AND p.pay_time + 5
"""

PAY_RECEIPT_OUTER_JOIN = _PAYS + """
, m AS (SELECT p.tx_id, p.order_id, p.pay_time, r.event_time AS receipt_time, r.pay_channel
        FROM p JOIN receipts r ON p.tx_id = r.tx_id AND abs(r.event_time - p.pay_time) <= 10)
SELECT * FROM m
UNION ALL
SELECT tx_id, order_id, pay_time, NULL, NULL FROM p
WHERE NOT EXISTS (SELECT 1 FROM receipts r WHERE r.tx_id = p.tx_id AND abs(r.event_time - p.pay_time) <= 10)
UNION ALL
SELECT tx_id, NULL, NULL, event_time, pay_channel FROM receipts r
WHERE NOT EXISTS (SELECT 1 FROM p WHERE r.tx_id = p.tx_id AND abs(r.event_time - p.pay_time) <= 10)
"""

LOGIN_FAILURE_BURSTS = """
WITH o AS (SELECT user_id, event_time, event_type, ip,
                  lead(event_time) OVER w AS t2, lead(event_type) OVER w AS e2, lead(ip) OVER w AS ip2
           FROM logins WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_type, ip))
SELECT user_id, event_time AS first_time, t2 AS second_time, ip AS first_ip, ip2 AS second_ip
FROM o WHERE event_type = 'fail' AND e2 = 'fail' AND t2 - event_time < 2
"""

ORDER_PAYMENT_TIMEOUT = """
WITH o AS (SELECT order_id, event_type, event_time, tx_id,
                  lead(event_type) OVER w AS e2, lead(event_time) OVER w AS t2, lead(tx_id) OVER w AS tx2
           FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY event_time, event_type, tx_id))
SELECT order_id, event_time AS create_time,
       CASE WHEN e2 = 'pay' AND t2 - event_time < 900 THEN 'paid' ELSE 'timeout' END AS status,
       CASE WHEN e2 = 'pay' AND t2 - event_time < 900 THEN t2 END AS pay_time,
       CASE WHEN e2 = 'pay' AND t2 - event_time < 900 THEN tx2 END AS tx_id
FROM o
WHERE event_type = 'create' AND NOT (e2 = 'create' AND t2 - event_time < 900 AND t2 IS NOT NULL)
"""

ORACLES = {
    "reconcile_payments": RECONCILE_PAYMENTS,
    "pay_receipt_interval_join": PAY_RECEIPT_INTERVAL_JOIN,
    "pay_receipt_outer_join": PAY_RECEIPT_OUTER_JOIN,
    "login_failure_bursts": LOGIN_FAILURE_BURSTS,
    "order_payment_timeout": ORDER_PAYMENT_TIMEOUT,
}
