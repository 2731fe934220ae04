WITH r AS (
  SELECT request_id, arg_min(placed_at, received_at) AS placed_at FROM order_requests GROUP BY request_id
)
SELECT request_id,
       (coalesce((SELECT max(id) FROM order_headers), 0)
        + row_number() OVER (ORDER BY placed_at, request_id))::BIGINT AS new_id
FROM r
