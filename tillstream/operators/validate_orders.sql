SELECT request_id, received_at, reason IS NULL AS accepted, reason, name, phone, address FROM (
  SELECT r.*,
    CASE WHEN items IS NULL OR len(items) = 0 THEN 'no items'
         WHEN len(list_filter(items, lambda x: x.type IS NULL OR x.type NOT IN ('product', 'deal'))) > 0 THEN 'unknown item type'
         WHEN len(list_filter(items, lambda x: x.quantity IS NULL OR x.quantity < 1)) > 0 THEN 'bad quantity'
         WHEN len(list_filter(items, lambda x: x.price IS NULL)) > 0 THEN 'missing price'
         WHEN is_walk_in IS NULL THEN 'walk-in flag missing'
         WHEN NOT is_walk_in AND coalesce(regexp_replace(customer.name, '^\s+|\s+$', '', 'g'), '') = '' THEN 'name required'
    END AS reason,
    CASE WHEN is_walk_in = false THEN nullif(regexp_replace(customer.name, '^\s+|\s+$', '', 'g'), '') END AS name,
    CASE WHEN is_walk_in = false THEN nullif(regexp_replace(customer.phone, '[^0-9]', '', 'g'), '') END AS phone,
    CASE WHEN is_walk_in = false THEN nullif(regexp_replace(customer.address, '^\s+|\s+$', '', 'g'), '') END AS address
  FROM order_requests r
)
