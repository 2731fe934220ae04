WITH r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn
                 FROM order_requests) WHERE rn = 1
), v AS (
  SELECT r.*,
    CASE WHEN items IS NULL OR len(items) = 0 THEN 'no items'
         WHEN len(list_filter(items, lambda x: x.type IS NULL OR x.type NOT IN ('product', 'deal'))) > 0 THEN 'unknown item type'
         WHEN len(list_filter(items, lambda x: x.quantity IS NULL OR x.quantity < 1)) > 0 THEN 'bad quantity'
         WHEN len(list_filter(items, lambda x: x.price IS NULL)) > 0 THEN 'missing price'
         WHEN is_walk_in IS NULL THEN 'walk-in flag missing'
         WHEN NOT is_walk_in AND coalesce(regexp_replace(customer.name, '^\s+|\s+$', '', 'g'), '') = '' THEN 'name required'
    END AS reason
  FROM r
), a AS (
  SELECT request_id, is_walk_in, row_number() OVER (ORDER BY placed_at, request_id) AS ord_rank
  FROM v WHERE reason IS NULL
), n AS (
  SELECT request_id, row_number() OVER (ORDER BY ord_rank) AS cust_rank FROM a WHERE NOT is_walk_in
)
SELECT v.request_id, v.reason IS NULL AS accepted, v.reason,
       (coalesce((SELECT max(id) FROM order_headers), 0) + a.ord_rank)::BIGINT AS order_id,
       (coalesce((SELECT max(id) FROM customers), 0) + n.cust_rank)::BIGINT AS customer_id,
       CASE WHEN a.request_id IS NOT NULL
            THEN date_trunc('second', (v.placed_at AT TIME ZONE 'UTC') + INTERVAL 5 HOUR) END AS order_date,
       CASE WHEN a.request_id IS NOT NULL
            THEN list_sum(list_transform(v.items, lambda x: x.price * x.quantity)) END::DECIMAL(18,2) AS total_amount,
       CASE WHEN a.request_id IS NOT NULL THEN len(v.items) END::INTEGER AS line_count
FROM v LEFT JOIN a ON a.request_id = v.request_id LEFT JOIN n ON n.request_id = v.request_id
