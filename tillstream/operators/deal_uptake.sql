WITH d AS (SELECT DISTINCT order_id FROM order_items WHERE deal_id IS NOT NULL)
SELECT (dayofweek(o.order_date) + 1)::INTEGER AS weekday, hour(o.order_date)::INTEGER AS hour,
       count(*)::BIGINT AS orders, count(d.order_id)::BIGINT AS orders_with_deal,
       round(count(d.order_id)::DOUBLE / count(*), 4) AS deal_share
FROM order_headers o LEFT JOIN d ON d.order_id = o.id
WHERE o.order_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
